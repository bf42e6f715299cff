"""Pack tokenized documents into training sequences using Harmonic bin packing (Lee and Lee, 1985)."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, inline, lit, pmod, substr, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from gridcrest.llm.batches import slice_text_batches
from gridcrest.llm.corpus import deduplicate_texts
from gridcrest.llm.tokenization import ENCODE_BATCH_BYTES, TOKEN_ID_DTYPE, SharedEncoder

PLACEMENT_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(PLACEMENT_TYPE),
    }
)

OUTPUT_BATCH_TOKENS = 1 << 20


class DocumentChunk(NamedTuple):
    """A contiguous slice of token `ids` at offset `start` in a document of `doc_tokens` tokens."""

    shard: int
    doc_id: int
    start: int
    doc_tokens: int
    ids: np.ndarray


@dataclass(frozen=True)
class HarmonicPacker:
    """Packs document chunks into sequences of up to `capacity` tokens, grouped by size class.

    A chunk is in class k if exactly k chunks of its length fit into `capacity`, and each sequence of that class holds
    k chunks. This needs one open sequence per class and no coordination, so shards of about `shard_docs` documents
    are packed independently. Sharding depends only on the document ids, so the result is deterministic. At the end
    of a shard, its open sequences are merged using first-fit decreasing.

    A document is split into full sequences first. If the remainder would leave more than `max_slack` tokens of its
    slot unused, it is split to fill a slot of the next class; with `max_slack=capacity` it is never split.
    """

    tokenizer_file: str
    capacity: int = 1024
    end_id: int = 0
    pad_id: int = 0
    max_slack: int = 16
    shard_docs: int = 2048

    def pack(self, docs: DataFrame) -> DataFrame:
        """Return one row per sequence: `sequence_id`, `n_tokens`, the binary `ids` and chunk metadata in `pieces`.

        Sequences are padded to `capacity` unless their length is a power of two. Each document ends with `end_id`, so
        a null or empty text yields only that token. Every token belongs to exactly one chunk, regardless of text
        length. See `deduplicate_documents` for how null and duplicate document ids are handled. Other columns are
        ignored, and empty input returns no rows.
        """
        spark = docs.sparkSession
        texts = deduplicate_texts(docs)
        n_shards = max(1, math.ceil(texts.count() / self.shard_docs))
        n_partitions = min(
            n_shards, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        pack_shards = partial(
            self._pack_shards, SharedEncoder(spark, self.tokenizer_file)
        )
        return (
            texts.withColumn(
                "shard", pmod(xxhash64("doc_id"), lit(n_shards)).cast("int")
            )
            .repartitionById(n_partitions, "shard")
            .sortWithinPartitions("shard", "doc_id")
            .mapInArrow(pack_shards, from_arrow_schema(SEQUENCE_SCHEMA))
        )

    def piece_lengths(self, n_tokens: int) -> Iterator[int]:
        """Yield the chunk lengths for a document of `n_tokens` tokens."""
        while n_tokens:
            length = min(n_tokens, self.capacity)
            size_class = self.capacity // length
            if self.capacity // size_class - length > self.max_slack:
                length = self.capacity // (size_class + 1)
            yield length
            n_tokens -= length

    def _pack_shards(
        self, encoder: SharedEncoder, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            self._sequence(shard << 32 | sequence_index, chunks)
            for shard, shard_chunks in groupby(
                self._pieces(encoder, batches), lambda chunk: chunk.shard
            )
            for sequence_index, chunks in enumerate(self._fill(shard_chunks))
        )
        for batch_rows in batched(rows, math.ceil(OUTPUT_BATCH_TOKENS / self.capacity)):
            yield pa.record_batch(list(zip(*batch_rows)), schema=SEQUENCE_SCHEMA)

    def _pieces(
        self, encoder: SharedEncoder, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[DocumentChunk]:
        for batch in slice_text_batches(batches, ENCODE_BATCH_BYTES):
            all_ids, offsets = encoder.encode(batch["text"], self.end_id)
            documents = zip(
                batch["shard"].to_pylist(),
                batch["doc_id"].to_pylist(),
                np.split(all_ids, offsets[1:-1]),
            )
            for shard, doc_id, ids in documents:
                start = 0
                for length in self.piece_lengths(len(ids)):
                    # Copy the slice: a view would keep the whole batch in memory while its sequence is open.
                    yield DocumentChunk(
                        shard,
                        doc_id,
                        start,
                        len(ids),
                        ids[start : start + length].copy(),
                    )
                    start += length

    def _fill(self, pieces: Iterable[DocumentChunk]) -> Iterator[list[DocumentChunk]]:
        open_bins = defaultdict(list)
        for chunk in pieces:
            size_class = self.capacity // len(chunk.ids)
            open_bins[size_class].append(chunk)
            if len(open_bins[size_class]) == size_class:
                yield open_bins.pop(size_class)
        merged_bins = []
        for open_bin in sorted(open_bins.values(), key=_count_tokens, reverse=True):
            target_bin = next(
                (
                    other
                    for other in merged_bins
                    if _count_tokens(other) + _count_tokens(open_bin) <= self.capacity
                ),
                None,
            )
            if target_bin is None:
                merged_bins.append(open_bin)
            else:
                target_bin.extend(open_bin)
        yield from merged_bins

    def _sequence(self, sequence_id: int, pieces: list[DocumentChunk]) -> tuple:
        ids = np.full(self.capacity, self.pad_id, TOKEN_ID_DTYPE)
        placements = []
        n_tokens = 0
        for chunk in pieces:
            ids[n_tokens : n_tokens + len(chunk.ids)] = chunk.ids
            placements.append(
                (chunk.doc_id, chunk.start, len(chunk.ids), chunk.doc_tokens, n_tokens)
            )
            n_tokens += len(chunk.ids)
        return (
            sequence_id,
            n_tokens,
            (ids[:n_tokens] if n_tokens.bit_count() == 1 else ids).tobytes(),
            placements,
        )


def explode_chunks(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per chunk, with its token `ids` and their CRC-32 checksum."""
    token_bytes = TOKEN_ID_DTYPE.itemsize
    ids = substr(
        "sequence",
        (token_bytes * col("offset") + 1).cast("int"),
        (token_bytes * col("length")).cast("int"),
    )
    chunks = sequences.select(
        "sequence_id", col("ids").alias("sequence"), inline("pieces")
    ).withColumn("ids", ids)
    return chunks.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _count_tokens(pieces: list[DocumentChunk]) -> int:
    return sum(len(chunk.ids) for chunk in pieces)
