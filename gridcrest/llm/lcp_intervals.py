"""Compute the longest previous factor of each suffix from a suffix array's longest common prefix (LCP) intervals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, struct, when

from gridcrest.llm.execution import ScratchSpace, running_totals


def longest_previous_factors(suffixes: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return `doc_id`, `slot`, `depth` and `first` for each suffix whose first symbol also occurs earlier.

    `suffixes` is the output of `build_suffix_array`. `depth` is the length of the longest prefix that also starts at
    an earlier position, and `first` is the (`doc_id`, `slot`) of that prefix's first occurrence. They correspond to
    the depth and earliest member of the deepest enclosing LCP interval that contains an earlier suffix.

    Nesting depth can reach the sequence length, so intervals are bisected rather than traversed level by level. Each
    pass splits every unresolved interval at the midpoint of its depth range. The subintervals take the deeper half.
    The parent keeps the shallower half, with each subinterval represented by its earliest member. An interval with a
    single depth is resolved. This takes at most two passes plus one per bit of the longest prefix length, each over
    at most two rows per suffix. No interval has to fit in a single task.
    """
    members = suffixes.select(
        "index",
        struct("doc_id", "slot").alias("place"),
        "lcp",
        *_min_and_split_depths(lit(1), lit(1)),
    )
    resolved = []
    while True:
        is_boundary = col("lcp") < col("cut")
        # Intervals with the same minimum depth don't overlap, so this ordering keeps each one's members contiguous.
        numbered = scratch.store(
            running_totals(
                members, ["least", "index"], scratch, piece=is_boundary.cast("int")
            )
        )
        subintervals = scratch.store(_summarise_subintervals(numbered, is_boundary))
        is_nested = col("shallowest") < col("deepest")
        has_parent = col("least") < col("cut")

        leaf_intervals = subintervals.filter("shallowest = deepest").select(
            "piece", col("deepest").alias("depth"), "first"
        )
        resolved.append(
            numbered.join(leaf_intervals, "piece")
            .filter("place != first")
            .select("place.*", "depth", "first")
        )
        if subintervals.filter(is_nested | has_parent).isEmpty():
            return reduce(DataFrame.unionByName, resolved)

        nested_members = numbered.join(
            subintervals.filter(is_nested).select("piece", "shallowest", "deepest"),
            "piece",
        ).select(
            "index",
            "place",
            when(is_boundary, 0).otherwise(col("lcp")).alias("lcp"),
            *_min_and_split_depths(col("shallowest"), col("deepest")),
        )
        representatives = subintervals.filter(has_parent).select(
            "index",
            col("first").alias("place"),
            "lcp",
            *_min_and_split_depths(col("least"), col("cut") - 1),
        )
        members = nested_members.unionByName(representatives)


def _min_and_split_depths(
    min_depth: Column, max_depth: Column
) -> tuple[Column, Column]:
    """Return columns for an interval's minimum depth (`least`) and split depth (`cut`)."""
    return min_depth.alias("least"), shiftright(min_depth + max_depth + 1, 1).alias(
        "cut"
    )


def _summarise_subintervals(members: DataFrame, is_boundary: Column) -> DataFrame:
    """Return each subinterval's earliest member, depth range (null for singletons) and position in its parent."""
    inner_lcp = when(~is_boundary, col("lcp"))
    return members.groupBy("piece").agg(
        F.min("place").alias("first"),
        F.min(inner_lcp).alias("shallowest"),
        F.max(inner_lcp).alias("deepest"),
        *(F.min(name).alias(name) for name in ("index", "lcp", "least", "cut")),
    )
