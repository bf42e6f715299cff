"""Detect benchmark contamination in a training corpus by searching a positional index for benchmark n-grams."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    zeroifnull,
)

from gridcrest.llm.corpus import merge_spans, deduplicate_documents, exclude_documents
from gridcrest.llm.execution import ScratchSpace, broadcast_if_small
from gridcrest.llm.positional_index import PositionalIndex
from gridcrest.llm.words import words
from gridcrest.session import checkpoint


@dataclass(frozen=True)
class Decontaminator:
    """Checks documents for overlap with a benchmark of (`item_id`, `text`) rows.

    Each item is split into n-grams of `window` words; a shorter item yields one n-gram, and an item without words
    yields none. A document word covered by any matching n-gram is a hit, and a document is contaminated if at least
    `min_percent` percent of its words are hits. `slop` lets matching words be displaced by up to that many positions.
    `near_slop` also reports looser matches from the same search, without affecting the `contaminated` flag.

    Null or empty documents have no words and are clean, as are all documents if the benchmark is empty. Benchmark
    rows with the same id form one item; rows with a null id produce hits but aren't listed. For null and duplicate
    document ids, see `deduplicate_documents`. Other columns are ignored, and an empty corpus produces no rows.
    """

    window: int = 13
    min_percent: int = 5
    slop: int = 0
    near_slop: int | None = None

    def report(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Build a temporary index of `docs` and run `report_from_index` on it."""
        with ScratchSpace(docs.sparkSession, "corpus-index") as scratch:
            return self.report_from_index(
                PositionalIndex.build(docs, scratch.new_path()), benchmark
            )

    def report_from_index(
        self, index: PositionalIndex, benchmark: DataFrame
    ) -> DataFrame:
        """Return each document's `n_words`, `n_hit`, matched word `spans`, sorted `item_ids` and `contaminated` flag.

        If `near_slop` is set, `n_near`, `near_spans` and `near_item_ids` are appended. These include the hits.
        """
        with ScratchSpace(benchmark.sparkSession, "decontamination") as scratch:
            ngrams = scratch.store(self._windows(benchmark))
            # Deduplicate n-grams across items so that each is searched for only once.
            phrases = (
                ngrams.select("terms")
                .distinct()
                .withColumn("phrase_id", monotonically_increasing_id())
            )
            phrases = scratch.store(phrases)
            matches = index.matches(phrases, max(self.slop, self.near_slop or 0))

            phrase_lengths = broadcast_if_small(
                phrases.select("phrase_id", size("terms").alias("length"))
            )
            doc_lengths = scratch.store(index.lengths())
            clamped_bounds = {
                "start": greatest("start", lit(0)).cast("long"),
                "end": least(col("start") + col("length"), "n_words"),
            }
            spans = (
                matches.join(phrase_lengths, "phrase_id")
                .join(doc_lengths, "doc_id")
                .withColumns(clamped_bounds)
            )
            item_lookup = scratch.lookup(
                ngrams.join(phrases, "terms").select("phrase_id", "item_id")
            )

            hits = spans.filter(col("distance") <= self.slop)
            n_hit = col("n_hit")
            report = _with_coverage(
                doc_lengths, hits, item_lookup, ("n_hit", "spans", "item_ids")
            )
            is_contaminated = (n_hit > 0) & (
                100 * n_hit >= self.min_percent * col("n_words")
            )
            report = report.withColumn("contaminated", is_contaminated)
            if self.near_slop is not None:
                report = _with_coverage(
                    report,
                    spans,
                    item_lookup,
                    ("n_near", "near_spans", "near_item_ids"),
                )
            return checkpoint(report)

    def clean(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop contaminated documents, preserving all columns."""
        docs = deduplicate_documents(docs)
        return exclude_documents(
            docs, self.report(docs, benchmark).filter("contaminated")
        )

    def _windows(self, benchmark: DataFrame) -> DataFrame:
        items = benchmark.select(
            col("item_id").cast("string"), words("text").alias("words")
        )
        start_positions = sequence(
            lit(1), greatest(size("words") - self.window + 1, lit(1))
        )
        return (
            items.filter(size("words") > 0)
            .withColumn("first", explode(start_positions))
            .select(
                "item_id", F.slice("words", col("first"), self.window).alias("terms")
            )
            .distinct()
        )


def _with_coverage(
    docs: DataFrame,
    spans: DataFrame,
    item_lookup: DataFrame,
    names: tuple[str, str, str],
) -> DataFrame:
    """Add each document's covered word count, merged spans and matching item ids as the columns in `names`."""
    item_matches = (
        spans.select("phrase_id", "doc_id").distinct().join(item_lookup, "phrase_id")
    )
    items = item_matches.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("items")
    )
    merged = merge_spans(spans).withColumnRenamed("spans", "merged")
    coverage_cols = (
        zeroifnull("covered"),
        coalesce("merged", array()),
        coalesce("items", array()),
    )
    joined = docs.join(merged, "doc_id", "left").join(items, "doc_id", "left")
    return joined.select(
        *docs.columns,
        *(column.alias(name) for column, name in zip(coverage_cols, names)),
    )
