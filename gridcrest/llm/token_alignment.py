"""Align the tokens of two tokenizers by coalescing their byte intervals, and count linked id pairs across the corpus.

Use the alignment to transfer per-token labels, logits or embeddings from one vocabulary to another.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat, count, inline, lit, when

from gridcrest.llm.batches import (
    to_binary_array,
    bounded_ranges,
    expand_lengths,
    flatten_bytes,
    lengths_to_offsets,
    slice_text_batches,
)
from gridcrest.llm.corpus import deduplicate_texts
from gridcrest.llm.execution import ScratchSpace
from gridcrest.llm.vocabularies import Vocabulary
from gridcrest.session import checkpoint

ALIGNMENT_SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "links array<struct<a: int, b: int, n: long>>"
)
ID_PAIR_KEYS = ["a", "b"]

# Separators that follow an id in `groups`: within a side, after side A, after side B, and at the end of a text.
SEPARATORS = (",", "|", ";", "")

# Approximate number of side A tokens per alignment batch, sized to keep the arrays in the CPU cache.
ALIGN_BATCH_TOKENS = 1 << 15
MAX_COMMON_PAIRS = 500_000


@dataclass(frozen=True)
class TokenAligner:
    """Aligns two tokenizers, each loaded from a byte-level `tokenizers` definition or a SentencePiece model file.

    Both encode each text with a leading space and treat special token strings as plain text.
    """

    file_a: str
    file_b: str

    def align(self, docs: DataFrame) -> DataFrame:
        """Return each document's token counts (`n_a`, `n_b`), its `groups` and `links`, and the number of each.

        A group ends at every token boundary shared by both sides. `groups` lists the ids in order, as in
        `1,2|7;3|8,9`. Each A token is linked to each B token in its group; `links` holds every distinct id pair with
        its occurrence count `n`.

        A text that is null, empty or doesn't round-trip exactly through both tokenizers has no tokens: all counts are
        0 and `groups` is empty. Texts are never truncated. For null and duplicate ids see `deduplicate_documents`.
        Other columns are ignored, and empty input produces no rows.
        """
        models = [Path(path).read_bytes() for path in (self.file_a, self.file_b)]
        models_broadcast = docs.sparkSession.sparkContext.broadcast({"models": models})
        prefixed = when(col("text") != "", concat(lit(" "), "text")).otherwise("")
        return (
            deduplicate_texts(docs)
            .withColumn("text", prefixed)
            .mapInArrow(partial(_align_batches, models_broadcast), ALIGNMENT_SCHEMA)
        )


def count_links(alignments: DataFrame) -> DataFrame:
    """Count documents (`n_docs`) per linked id pair (`a`, `b`). `is_best` flags the most frequent pairs for each `a`."""
    pairs = (
        alignments.select(inline("links"))
        .groupBy(ID_PAIR_KEYS)
        .agg(count("*").alias("n_docs"))
    )
    # Each window partition is bounded by the size of vocabulary B.
    return pairs.withColumn(
        "is_best", col("n_docs") == F.max("n_docs").over(Window.partitionBy("a"))
    )


def score_links(
    alignments: DataFrame, max_common_pairs: int = MAX_COMMON_PAIRS
) -> DataFrame:
    """Replace `links` with scores based on their corpus frequencies from `count_links`.

    `n_best` counts a document's links whose pair is flagged `is_best`, and `count_sum` sums `n_docs` over all its links.

    A pair is common if it accounts for more than 1 / `max_common_pairs` of all counts, so there are fewer than
    `max_common_pairs` of them. Common pairs are broadcast, which keeps hot keys out of the shuffle join on the rest.
    """
    score_aggs = [
        F.sum(col("n") * col("is_best").cast("long")).alias("n_best"),
        F.sum(col("n") * col("n_docs")).alias("count_sum"),
    ]
    with ScratchSpace(alignments.sparkSession, "token-links") as scratch:
        alignments = scratch.store(alignments)
        pairs = scratch.store(count_links(alignments))
        is_common = (
            col("n_docs")
            > (pairs.agg(F.sum("n_docs")).first()[0] or 0) // max_common_pairs
        )
        links = alignments.select("doc_id", inline("links"))
        common_pairs = broadcast(pairs.filter(is_common))
        rare_links = links.join(common_pairs, ID_PAIR_KEYS, "left_anti").join(
            pairs.filter(~is_common).hint("merge"), ID_PAIR_KEYS
        )
        scores = (
            links.join(common_pairs, ID_PAIR_KEYS)
            .unionByName(rare_links)
            .groupBy("doc_id")
            .agg(*score_aggs)
        )
        return checkpoint(
            alignments.drop("links")
            .join(scores, "doc_id", "left")
            .fillna(0, ["n_best", "count_sum"])
        )


def coalesce_intervals(widths_a: np.ndarray, widths_b: np.ndarray) -> list[np.ndarray]:
    """Return the alignment group index of each token in two tokenizations of the same bytes."""
    widths = np.concatenate([widths_a, widths_b])
    ends = np.concatenate([np.cumsum(widths_a), np.cumsum(widths_b)])
    starts = ends - widths
    is_b = np.arange(len(widths)) >= len(widths_a)
    order = np.lexsort((is_b, starts))
    max_ends = np.maximum.accumulate(ends[order])
    groups = np.zeros(len(order), np.int64)
    groups[order[1:]] = np.cumsum(starts[order[1:]] >= max_ends[:-1])
    return np.split(groups, [len(widths_a)])


@dataclass(frozen=True)
class _TokenizedTexts:
    """One tokenizer's output for a batch: flat token `ids`, per-text `offsets` into them, and each token's group."""

    ids: np.ndarray
    offsets: np.ndarray
    groups: np.ndarray


class _SliceAligner:
    """Aligns the texts of a slice as one concatenated sequence, since tokens never cross text boundaries."""

    def __init__(self, models: Iterable[bytes]):
        self._vocabularies = list(map(Vocabulary.load, models))
        n_ids = max(len(vocab.widths) for vocab in self._vocabularies)
        self._bits = n_ids.bit_length()
        self._numerals = pa.array(
            [f"{n}{sep}" for n in range(n_ids) for sep in SEPARATORS], pa.large_string()
        )

    def align(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        encoded = self._encode(batch["text"])
        for start, stop in bounded_ranges(encoded[0][1], ALIGN_BATCH_TOKENS):
            ids = [
                ids[offsets[start] : offsets[stop]].astype(np.int64)
                for ids, offsets in encoded
            ]
            offsets = [
                offsets[start : stop + 1] - offsets[start] for _, offsets in encoded
            ]
            groups = coalesce_intervals(
                *(
                    vocab.widths[side_ids]
                    for vocab, side_ids in zip(self._vocabularies, ids)
                )
            )
            columns = self._describe(*map(_TokenizedTexts, ids, offsets, groups))
            yield pa.record_batch({"doc_id": batch["doc_id"][start:stop], **columns})

    def _encode(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        encoded = [vocab.encode(texts) for vocab in self._vocabularies]
        is_lossless = np.logical_and(
            *(
                vocab.spells(*side, texts)
                for vocab, side in zip(self._vocabularies, encoded)
            )
        )
        return [
            (
                ids[is_lossless.repeat(np.diff(offsets))],
                lengths_to_offsets(is_lossless * np.diff(offsets)),
            )
            for ids, offsets in encoded
        ]

    def _describe(self, a: _TokenizedTexts, b: _TokenizedTexts) -> dict[str, object]:
        sizes_a = np.bincount(a.groups)
        sizes_b = np.bincount(b.groups)
        group_starts_a = lengths_to_offsets(sizes_a)
        group_starts_b = lengths_to_offsets(sizes_b)
        text_group_offsets = np.searchsorted(group_starts_a, a.offsets)
        return {
            "n_a": np.diff(a.offsets),
            "n_b": np.diff(b.offsets),
            "n_groups": np.diff(text_group_offsets),
            "n_links": np.diff(
                lengths_to_offsets(sizes_a * sizes_b)[text_group_offsets]
            ),
            "groups": self._written(a, b, group_starts_a, group_starts_b),
            "links": self._links(a, b, np.diff(text_group_offsets)),
        }

    def _written(
        self,
        a: _TokenizedTexts,
        b: _TokenizedTexts,
        group_starts_a: np.ndarray,
        group_starts_b: np.ndarray,
    ) -> pa.Array:
        string_indices = np.empty(len(a.ids) + len(b.ids), np.int64)
        text_offsets = a.offsets + b.offsets
        string_indices[np.arange(len(a.ids)) + group_starts_b[a.groups]] = a.ids * len(
            SEPARATORS
        )
        string_indices[np.arange(len(b.ids)) + group_starts_a[b.groups + 1]] = (
            b.ids * len(SEPARATORS)
        )
        string_indices[
            group_starts_a[1:] + group_starts_b[:-1] - 1
        ] += SEPARATORS.index("|")
        string_indices[group_starts_a[1:] + group_starts_b[1:] - 1] += SEPARATORS.index(
            ";"
        )
        string_indices[text_offsets[text_offsets > 0] - 1] += SEPARATORS.index(
            ""
        ) - SEPARATORS.index(";")
        data, byte_offsets = flatten_bytes(self._numerals.take(string_indices))
        return to_binary_array(data, byte_offsets[text_offsets]).cast(pa.string())

    def _links(
        self, a: _TokenizedTexts, b: _TokenizedTexts, n_groups: np.ndarray
    ) -> pa.Array:
        """Count links by pairing each group's distinct ids, avoiding quadratic cost on long runs of one character."""
        bits, mask = self._bits, (1 << self._bits) - 1
        keys_a, counts_a = np.unique(a.groups << bits | a.ids, return_counts=True)
        keys_b, counts_b = np.unique(b.groups << bits | b.ids, return_counts=True)
        groups = keys_a >> bits
        n_distinct_b = np.bincount(keys_b >> bits)
        left, positions = expand_lengths(n_distinct_b[groups])
        right = lengths_to_offsets(n_distinct_b)[groups][left] + positions

        text_indices, _ = expand_lengths(n_groups)
        keys = (text_indices[groups] << bits | keys_a & mask)[left] << bits | keys_b[
            right
        ] & mask
        order = np.argsort(keys)
        run_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        keys, counts = keys[order[run_starts]], np.add.reduceat(
            (counts_a[left] * counts_b[right])[order], run_starts
        )
        ids = [(keys >> shift & mask).astype(np.int32) for shift in (bits, 0)]
        offsets = np.searchsorted(
            keys >> 2 * bits, np.arange(len(n_groups) + 1)
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays([*ids, counts], [*ID_PAIR_KEYS, "n"])
        )


def _align_batches(
    shipped: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    worker_cache = shipped.value
    if "aligner" not in worker_cache:
        worker_cache["aligner"] = _SliceAligner(worker_cache["models"])
    for batch in slice_text_batches(batches):
        yield from worker_cache["aligner"].align(batch)
    # The Python worker outlives this stage, so release memory that the JVM needs for later stages.
    pa.default_memory_pool().release_unused()
