"""Build a generalised suffix array and its longest common prefix (LCP) array by distributed prefix doubling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    col,
    count,
    expr,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from gridcrest.llm.execution import ScratchSpace, running_totals


def build_suffix_array(symbols: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Sort all suffixes of the sequences in `symbols`, whose rows are (`doc_id`, `slot`, `symbol`).

    A sequence is a run of consecutive slots in a document, and symbols are non-negative longs. Returns each row's
    `doc_id`, `slot`, the `length` of the suffix that starts there, its 1-based `index` in the array (ties are broken
    by position) and `lcp`, the length of its longest common prefix with the previous suffix.
    """
    suffixes = running_totals(
        _rank_by_prefix_doubling(symbols, scratch),
        ["ranks", "doc_id", "slot"],
        scratch,
        index=lit(1),
    )
    return _with_lcp(scratch.store(suffixes), scratch)


def _rank_by_prefix_doubling(symbols: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Compute each suffix's sort key: the `ranks` of its first 1, 2, 4, ... symbols, up to its length.

    A sequence leaves the loop once the width reaches its size, so a few long ones don't force reprocessing the rest.
    """
    slot_window = Window.partitionBy("doc_id").orderBy("slot")
    sequence_window = Window.partitionBy("doc_id", "sequence_no")
    ranked = scratch.store(
        symbols.withColumn(
            "sequence_no", col("slot") - row_number().over(slot_window)
        ).select(
            "doc_id",
            "slot",
            count("*").over(sequence_window).alias("size"),
            (F.max("slot").over(sequence_window) - col("slot") + 1).alias("length"),
            col("symbol").alias("rank"),
            array("symbol").alias("ranks"),
        )
    )
    max_size = ranked.agg(F.max("size")).first()[0] or 0
    finished, width = [], 1
    while width < max_size:
        finished.append(ranked.filter(col("size") <= width))
        has_tail = col("length") > width
        tail = when(has_tail, lead("rank", width).over(slot_window)).otherwise(-1)
        half_ranks = (
            ranked.filter(col("size") > width)
            .withColumn("tail", tail)
            .withColumnRenamed("rank", "head")
        )
        # Deduplicate before sorting, so a substring repeated millions of times is one row. Ranks may have gaps.
        pairs = half_ranks.select("head", "tail").distinct().orderBy("head", "tail")
        doubled = half_ranks.join(
            pairs.withColumn("rank", monotonically_increasing_id()).hint("merge"),
            ["head", "tail"],
        )
        ranks = when(has_tail, array_append("ranks", col("rank"))).otherwise(
            col("ranks")
        )
        ranked = scratch.store(doubled.withColumn("ranks", ranks).drop("head", "tail"))
        width *= 2
    return reduce(DataFrame.unionByName, finished, ranked).select(
        "doc_id", "slot", "length", "ranks"
    )


def _with_lcp(suffixes: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Add `lcp`, the length of each suffix's longest common prefix with the previous suffix.

    Their ranks give the longest shared prefix whose length is a power of two. Each iteration advances both suffixes
    by that length and compares them again, resolving one bit of the LCP. Most pairs need only one iteration.
    """
    previous = suffixes.select(
        (col("index") + 1).alias("index"), struct("*").alias("other")
    )
    pairs = suffixes.join(previous, "index", "left").select(
        "doc_id",
        "slot",
        "length",
        "index",
        lit(0).alias("lcp"),
        least("length", zeroifnull("other.length")).alias("limit"),
        col("other.doc_id").alias("other_doc_id"),
        col("other.slot").alias("other_slot"),
        _count_shared_levels(col("ranks"), col("other.ranks")).alias("levels"),
    )
    resolved = []
    while True:
        step = when(col("levels") > 0, expr("shiftleft(1L, levels - 1)")).otherwise(0)
        pairs = scratch.store(
            pairs.withColumn("lcp", least(col("lcp") + step, "limit").cast("int"))
        )
        is_unresolved = (col("levels") > 1) & (col("lcp") < col("limit"))
        resolved.append(pairs.filter(~is_unresolved))
        pairs = pairs.filter(is_unresolved)
        if not pairs.count():
            return reduce(DataFrame.unionByName, resolved).select(
                "doc_id", "slot", "length", "index", "lcp"
            )
        for side in ("", "other_"):
            rank_lookup = suffixes.select("doc_id", "slot", "ranks").toDF(
                f"{side}doc_id", "ahead", f"{side}ranks"
            )
            advanced = pairs.withColumn("ahead", col(f"{side}slot") + col("lcp"))
            pairs = advanced.join(rank_lookup, [f"{side}doc_id", "ahead"]).drop("ahead")
        levels = _count_shared_levels(col("ranks"), col("other_ranks"))
        pairs = pairs.withColumn("levels", levels).drop("ranks", "other_ranks")


def _count_shared_levels(ranks: Column, other_ranks: Column) -> Column:
    matches = zip_with(ranks, other_ranks, lambda rank, other: rank == other)
    return zeroifnull(array_size(F.filter(matches, lambda is_match: is_match)))
