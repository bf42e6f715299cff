"""Deduplicate runs of lines using a suffix array over line ids, keeping the first occurrence."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    btrim,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    get,
    isnull,
    lag,
    least,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zeroifnull,
)

from gridcrest.llm.corpus import merge_spans, deduplicate_documents, deduplicate_texts
from gridcrest.llm.execution import ScratchSpace
from gridcrest.llm.lcp_intervals import longest_previous_factors
from gridcrest.llm.suffix_array import build_suffix_array
from gridcrest.llm.words import bind
from gridcrest.session import checkpoint

WHITE_SPACE = " \t\n\x0b\f\r"

# Matches a newline followed by a non-blank line.
LINE_START = r"\n(?=[^\S\n]*\S)"


@dataclass(frozen=True)
class LineDeduplicator:
    """Removes every run of lines that has an earlier occurrence, regardless of its length or frequency.

    An occurrence is earlier if it is in a document with a smaller id or starts earlier in the same document, so the
    first occurrence of every line is kept. Leading and trailing whitespace is ignored when comparing lines. Blank
    lines are not counted and do not break a run; they are kept or removed with the preceding line. To preserve short
    duplicates, such as braces in source code, raise `min_lines`: shorter runs are then kept unless they have at least
    `min_chars` characters.

    Null, empty and blank texts pass through unchanged, and texts are never truncated. See `deduplicate_documents`
    for null and duplicate ids. Other columns are never read, and an empty corpus returns no rows.
    """

    min_lines: int = 1
    min_chars: int = 50

    def report(self, docs: DataFrame) -> DataFrame:
        """Return each document's remaining `text`, `n_removed_lines`, `n_removed_chars`, `removed` spans and `runs`.

        The `runs` are maximal: extended by one line in either direction, they would have no earlier occurrence. Each
        has `start`, `n_lines` and the location of its first occurrence (`first_doc_id`, `first_start`). Runs can
        overlap, and the spans are their union. Line numbers are zero-based; leading blank lines count as one line.
        """
        texts = deduplicate_texts(docs)
        joined = texts.join(self._removals(texts, whole_runs=True), "doc_id", "left")
        return joined.withColumn(
            "remaining", _remove_lines(col("text"), col("spans"))
        ).select(
            "doc_id",
            col("remaining").alias("text"),
            zeroifnull("covered").alias("n_removed_lines"),
            zeroifnull(length("text") - length("remaining"))
            .cast("long")
            .alias("n_removed_chars"),
            coalesce("spans", array()).alias("removed"),
            coalesce("runs", array()).alias("runs"),
        )

    def clean(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate runs from `text`, preserving all columns and dropping documents that lose every line."""
        docs = deduplicate_documents(docs)
        rows = docs.select("doc_id", struct("*").alias("row"))
        joined = rows.join(
            self._removals(docs.select("doc_id", "text"), whole_runs=False),
            "doc_id",
            "left",
        )
        row = col("row").withField("text", _remove_lines(col("row.text"), col("spans")))
        return (
            joined.withColumn("row", row)
            .filter(isnull("spans") | col("row.text").rlike(r"\S"))
            .select("row.*")
        )

    def _removals(self, texts: DataFrame, whole_runs: bool) -> DataFrame:
        """Return the `runs` to remove from each affected document, their merged `spans` and the `covered` line count.

        If `whole_runs` is false, long runs are returned as overlapping segments of `min_lines` lines. These cover the
        same lines and avoid the passes over deeper LCP intervals.
        """
        with ScratchSpace(texts.sparkSession, "line-dedup") as scratch:
            lines = scratch.store(self._repeated_lines(texts, scratch))
            suffixes = build_suffix_array(
                lines.select("doc_id", "slot", "symbol"), scratch
            )
            if not whole_runs:
                suffixes = suffixes.withColumn("lcp", least("lcp", lit(self.min_lines)))
            factors = longest_previous_factors(suffixes, scratch)
            if self.min_lines > 1:
                factors = factors.join(lines, ["doc_id", "slot"]).filter(
                    "depth >= needed"
                )
            runs = scratch.store(_maximal_runs(factors))
            runs_by_doc = runs.groupBy("doc_id").agg(
                sort_array(collect_list("run")).alias("runs")
            )
            spans = merge_spans(runs.select("doc_id", "run.start", "end"))
            return checkpoint(spans.join(runs_by_doc.hint("merge"), "doc_id")).hint(
                "merge"
            )

    def _repeated_lines(self, texts: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Return duplicated lines with their id (`symbol`) and the minimum length of a run starting there (`needed`).

        A repeated run cannot contain a unique line, so unique lines are excluded from the suffix array.
        """
        raw_lines = texts.select(
            "doc_id", posexplode(split("text", LINE_START)).alias("slot", "line")
        )
        line = btrim("line", lit(WHITE_SPACE))
        digests = raw_lines.select(
            "doc_id",
            "slot",
            unhex(md5(line)).alias("digest"),
            length(line).alias("chars"),
        )
        lines = scratch.store(digests).filter("chars > 0")
        duplicate_digests = lines.groupBy("digest").count().filter("count > 1")
        ids = scratch.store(
            duplicate_digests.select(
                "digest", monotonically_increasing_id().alias("symbol")
            )
        )
        by_slot = Window.partitionBy("doc_id").orderBy("slot")
        below_min_chars = [
            (
                F.sum("chars").over(by_slot.rangeBetween(0, n_lines - 1))
                < self.min_chars
            ).cast("int")
            for n_lines in range(1, self.min_lines)
        ]
        return lines.join(ids, "digest").select(
            "doc_id", "slot", "symbol", sum(below_min_chars, lit(1)).alias("needed")
        )


def _maximal_runs(factors: DataFrame) -> DataFrame:
    """Return the `run` and its `end` for each `longest_previous_factors` row not contained in the preceding one."""
    previous_end = lag("end", default=0).over(
        Window.partitionBy("doc_id").orderBy("slot")
    )
    run = struct(
        col("slot").alias("start"),
        col("depth").alias("n_lines"),
        col("first.doc_id").alias("first_doc_id"),
        col("first.slot").alias("first_start"),
    )
    with_ends = factors.withColumn("end", col("slot") + col("depth")).withColumn(
        "end_above", previous_end
    )
    return with_ends.filter(col("end") > col("end_above")).select(
        "doc_id", run.alias("run"), "end"
    )


def _remove_lines(text: Column, spans: Column) -> Column:
    def concat_remaining_lines(lines: Column) -> Column:
        removed_indices = flatten(
            transform(spans, lambda span: sequence(span["start"], span["end"] - 1))
        )
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), removed_indices
        )
        return concat_ws("\n", transform(remaining_indices, lambda i: get(lines, i)))

    return when(spans.isNull(), text).otherwise(
        bind(split(text, LINE_START), concat_remaining_lines)
    )
