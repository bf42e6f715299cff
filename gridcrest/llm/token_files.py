"""Write a corpus as compressed token ID files that support random access during training, and read them back.

A token folder contains `shards/*.pfor` and a Parquet `manifest` listing them in order. Shard layout (little-endian):

    blocks             see `gridcrest.llm.pfor`
    block offsets      int64: byte offset of each block, followed by the end offset of the last block
    document IDs       int64, ascending
    document offsets   int64: token offset of each document within the shard, followed by the total token count
    footer             block count and document count (int64 each), followed by 8 magic bytes
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gridcrest.llm.batches import (
    to_binary_array,
    bounded_ranges,
    lengths_to_offsets,
    slice_text_batches,
)
from gridcrest.llm.corpus import deduplicate_texts
from gridcrest.llm.pfor import BLOCK_SIZE, decode_blocks, encode_blocks
from gridcrest.llm.tokenization import ENCODE_BATCH_BYTES, TOKEN_ID_DTYPE, SharedEncoder
from gridcrest.session import create_local_dataframe
from gridcrest.sources.folders import Folder
from gridcrest.sources.landing import resolve_filesystem

MAGIC = b"GCPFOR01"
FOOTER_FORMAT = "<qq8s"
FOOTER_BYTES = struct.calcsize(FOOTER_FORMAT)
INDEX_ENTRY_DTYPE = np.dtype("<i8")
SHARD_SUMMARY_SCHEMA = (
    "first_doc_id long, last_doc_id long, n_docs long, n_tokens long, file string"
)
MANIFEST_SCHEMA = f"{SHARD_SUMMARY_SCHEMA}, start long"

CODEC_BATCH_TOKENS = 1024 * BLOCK_SIZE


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    percentile: float = 90,
) -> None:
    """Tokenize each text, append `end_id`, and write the result to a new token folder in ascending `doc_id` order.

    Each task streams one `doc_id` range into a uniquely named shard, and the manifest is written last, so orphaned
    files from failed or retried tasks are never read.

    A null or empty text produces only `end_id`, and texts are never truncated. See `deduplicate_documents` for null
    and duplicate ID handling. Other columns are ignored. Empty input produces a folder with no shards.
    """
    spark = docs.sparkSession
    if Folder(spark, folder).exists("manifest"):
        raise FileExistsError(f"{folder} already holds token files.")
    shard_folder = Folder(spark, f"{folder}/shards")
    shard_folder.create()
    write_partition = partial(
        _write_shard,
        shard_folder.path,
        SharedEncoder(spark, tokenizer_file),
        end_id,
        percentile,
    )
    sorted_docs = (
        deduplicate_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    summaries = sorted(
        sorted_docs.mapInArrow(write_partition, SHARD_SUMMARY_SCHEMA).collect()
    )
    start_offsets = accumulate((summary.n_tokens for summary in summaries), initial=0)
    manifest = [(*summary, start) for summary, start in zip(summaries, start_offsets)]
    create_local_dataframe(spark, manifest, MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token folder as one row per document: `doc_id`, `start` (global token offset) and binary `ids`."""
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    read_partition = partial(_read_shards, Folder(spark, f"{folder}/shards").path)
    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        read_partition, "doc_id long, start long, ids binary"
    )


class ShardWriter:
    """Appends documents to an open stream, buffering only the index and at most one partial block."""

    def __init__(self, stream: pa.NativeFile, percentile: float = 90):
        self._stream = stream
        self._percentile = percentile
        self._waiting = np.empty(0, TOKEN_ID_DTYPE)
        self._block_sizes = []
        self._doc_ids = []
        self._doc_sizes = []

    def append(
        self, doc_ids: np.ndarray, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._doc_ids.append(doc_ids.copy())
        self._doc_sizes.append(np.diff(offsets))
        token_ids = np.concatenate([self._waiting, token_ids])
        full_blocks, self._waiting = np.split(
            token_ids, [len(token_ids) // BLOCK_SIZE * BLOCK_SIZE]
        )
        self._write_blocks(full_blocks)

    def finish(self) -> dict[str, int]:
        """Flush the last block, write the index and footer, and return the shard summary."""
        self._write_blocks(self._waiting)
        block_sizes, doc_ids, doc_sizes = map(
            np.concatenate, (self._block_sizes, self._doc_ids, self._doc_sizes)
        )
        index = np.concatenate(
            [lengths_to_offsets(block_sizes), doc_ids, lengths_to_offsets(doc_sizes)]
        ).astype(INDEX_ENTRY_DTYPE)
        self._stream.write(
            index.tobytes()
            + struct.pack(FOOTER_FORMAT, len(block_sizes), len(doc_ids), MAGIC)
        )
        return dict(
            first_doc_id=doc_ids[0],
            last_doc_id=doc_ids[-1],
            n_docs=len(doc_ids),
            n_tokens=doc_sizes.sum(),
        )

    def _write_blocks(self, token_ids: np.ndarray) -> None:
        for start in range(0, len(token_ids), CODEC_BATCH_TOKENS):
            data, offsets = encode_blocks(
                token_ids[start : start + CODEC_BATCH_TOKENS], self._percentile
            )
            self._stream.write(data.tobytes())
            self._block_sizes.append(np.diff(offsets))


class ShardReader:
    """Random-access shard reader that works without Spark. `doc_ids[i]` spans `offsets[i]` to `offsets[i + 1]`."""

    def __init__(self, file: pa.NativeFile):
        footer_offset = file.size() - FOOTER_BYTES
        footer = file.read_at(FOOTER_BYTES, max(footer_offset, 0))
        if footer_offset < 0 or not footer.endswith(MAGIC):
            raise ValueError("This is no complete token shard.")
        n_blocks, n_docs, _ = struct.unpack(FOOTER_FORMAT, footer)
        index_bytes = (n_blocks + 2 * n_docs + 2) * INDEX_ENTRY_DTYPE.itemsize
        index = np.frombuffer(
            file.read_at(index_bytes, footer_offset - index_bytes), INDEX_ENTRY_DTYPE
        )
        self._file = file
        self._block_offsets, self.doc_ids, self.offsets = np.split(
            index, [n_blocks + 1, n_blocks + 1 + n_docs]
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token IDs at positions `[start, stop)`, reading only the blocks that contain them."""
        block_offsets = self._block_offsets[
            start // BLOCK_SIZE : (stop + BLOCK_SIZE - 1) // BLOCK_SIZE + 1
        ]
        data = np.frombuffer(
            self._file.read_at(block_offsets[-1] - block_offsets[0], block_offsets[0]),
            np.uint8,
        )
        return decode_blocks(data, block_offsets[:-1] - block_offsets[0])[
            start % BLOCK_SIZE :
        ][: stop - start]


def _write_shard(
    folder: str,
    encoder: SharedEncoder,
    end_id: int,
    percentile: float,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sliced_batches = slice_text_batches(batches, ENCODE_BATCH_BYTES)
    first_batch = next(sliced_batches, None)
    if first_batch is None:
        return
    filename = f"{first_batch['doc_id'][0].as_py():020d}-{uuid.uuid4().hex}.pfor"
    filesystem, path = resolve_filesystem(f"{folder}/{filename}")
    with filesystem.open_output_stream(path) as stream:
        writer = ShardWriter(stream, percentile)
        for batch in chain([first_batch], sliced_batches):
            writer.append(
                batch["doc_id"].to_numpy(), *encoder.encode(batch["text"], end_id)
            )
        summary = writer.finish()
    yield pa.RecordBatch.from_pylist([{**summary, "file": filename}])


def _read_shards(
    folder: str, manifest: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in manifest):
        filesystem, path = resolve_filesystem(f"{folder}/{entry['file']}")
        with filesystem.open_input_file(path) as file:
            reader = ShardReader(file)
            for start, stop in bounded_ranges(reader.offsets, CODEC_BATCH_TOKENS):
                offsets = reader.offsets[start : stop + 1]
                token_ids = to_binary_array(
                    reader.read(offsets[0], offsets[-1]), offsets - offsets[0]
                ).cast(pa.binary())
                start_offsets = entry["start"] + offsets[:-1]
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[start:stop],
                        "start": start_offsets,
                        "ids": token_ids,
                    }
                )
