"""Deterministic quantile binning of features, so that a tree's split candidates depend only on the data.

By default, MLlib picks split candidates from a sample that changes with the partitioning, and lets a rare
missing-value sentinel share a bin with the lowest real values.

The bin edges are exact, but need no global sort or shuffle of the values. The first pass counts values in coarse
ranges, and each later pass subdivides only the ranges that contain a cut point, until each of those holds a single
value. For 64-bit doubles, this takes at most seven passes and usually three. Counts are aggregated per group of rows,
such as a fold or a year, and a training split's counts are derived by subtraction, so any number of splits can share
the same passes.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, get, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridcrest.session import checkpoint

MISSING_BIN = 1

# Values in a coarse range share their sign, exponent and top six mantissa bits, so each range is about 1% wide.
COARSE_BITS = 18
# Each pass divides a range that contains a cut point into at most 2 ** REFINING_BITS subranges.
REFINING_BITS = 8

BinEdges = Sequence[Sequence[float]]
# Maps a slot (feature index) to the min and max sort keys of each range that still needs refining, in ascending order.
OpenRanges = Mapping[int, tuple[np.ndarray, np.ndarray]]

_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max
# Ranges recur across batches, so pre-aggregating several batches leaves Spark far fewer partial counts to merge.
_BATCHES_PER_COUNT = 6
# Above this many slots, projecting individual elements costs more than passing the whole array.
_MAX_SELECTED_SLOTS = 24
_GRID_CELLS = 2048
_RANGE_KEYS = ["slot", "start", "group"]
_COUNTS_SCHEMA = "slot bigint, start bigint, group int, n_rows bigint, positives bigint, low bigint, high bigint"
_CUT_POINTS_SCHEMA = (
    "slot bigint, edges array<array<double>>, lows array<bigint>, highs array<bigint>"
)


@dataclass(frozen=True)
class TrainingSplit:
    """A training set that excludes the `left_out` groups. `class_sizes` holds its row count per label."""

    left_out: Collection[int]
    class_sizes: Sequence[int]


def downsample_by_label(examples: DataFrame, fractions: Sequence[float]) -> DataFrame:
    """Deterministically sample about `fractions[label]` of each label's rows by hashing their `values`."""
    return examples.where(
        pmod(xxhash64("values"), lit(2**52))
        < 2**52 * get(lit(list(fractions)), "label")
    )


def find_edges(examples: DataFrame, class_sizes: Sequence[int], bins: int) -> BinEdges:
    """For each slot of the `values` array, return edges that divide its non-missing values into at most `bins` bins.

    The edges are class-balanced quantiles: both values of `label` carry the same total weight, so that peaks, which
    lie in the far tail of a feature, get enough bins. Each edge is the midpoint of two adjacent values. All rows are
    used, without sampling.
    """
    [edges] = find_split_edges(
        examples.withColumn("group", lit(0)), [TrainingSplit((), class_sizes)], bins
    )
    return edges


def find_split_edges(
    examples: DataFrame, splits: Sequence[TrainingSplit], bins: int
) -> list[BinEdges]:
    """Return the `find_edges` result for each of the `splits`, which select `examples` by their integer `group`."""
    schema = to_arrow_schema(StructType.fromDDL(_CUT_POINTS_SCHEMA))

    def select_slot_cut_points(counts: pa.Table) -> pa.Table:
        return pa.Table.from_pylist([_select_cut_points(counts, splits, bins)], schema)

    edges, pass_no = {}, 0
    counts = checkpoint(count_ranges(examples)).withColumn("pass_no", lit(pass_no))
    while True:
        # Collects one row per slot, with at most `bins` edges or open ranges for each split.
        slot_results = (
            counts.groupBy("slot")
            .applyInArrow(select_slot_cut_points, _CUT_POINTS_SCHEMA)
            .collect()
        )
        edges |= {row.slot: row.edges for row in slot_results}
        open_ranges = {
            row.slot: (np.array(row.lows), np.array(row.highs))
            for row in slot_results
            if row.lows
        }
        if not open_ranges:
            return [
                [edges[slot][split_idx] for slot in sorted(edges)]
                for split_idx in range(len(splits))
            ]
        pass_no += 1
        refined_counts = checkpoint(count_ranges(examples, open_ranges)).withColumn(
            "pass_no", lit(pass_no)
        )
        counts = counts.where(col("slot").isin(*open_ranges)).union(refined_counts)


def count_ranges(
    examples: DataFrame, open_ranges: OpenRanges | None = None
) -> DataFrame:
    """Aggregate the row count, positive count and min and max sort keys per slot, range and group in one pass.

    Uses the subranges of `open_ranges` if given, and the coarse ranges otherwise.
    """
    selected_slots = (
        list(open_ranges)
        if open_ranges and len(open_ranges) <= _MAX_SELECTED_SLOTS
        else []
    )
    values = (
        array(*(col("values")[slot] for slot in selected_slots))
        if selected_slots
        else col("values")
    )
    rows = examples.select(
        values.cast("array<double>").alias("values"), "label", col("group").cast("int")
    )
    sums = (F.sum(name).alias(name) for name in ("n_rows", "positives"))
    partial_counts = rows.mapInArrow(
        partial(_count_batches, open_ranges, selected_slots), _COUNTS_SCHEMA
    )
    return partial_counts.groupBy(_RANGE_KEYS).agg(
        *sums, F.min("low").alias("low"), F.max("high").alias("high")
    )


def bin_indices(values: Column, edges: BinEdges) -> Column:
    """Return the bin index of each element of `values`. Only nulls map to `MISSING_BIN`."""

    def assign_bins(rows: pa.Array) -> pa.Array:
        bins = bin_matrix(rows, edges)
        return pa.FixedSizeListArray.from_arrays(bins.ravel(), len(edges)).cast(
            pa.list_(pa.int32())
        )

    return arrow_udf(assign_bins, "array<int>")(values)


def bin_matrix(rows: pa.Array, edges: BinEdges) -> np.ndarray:
    """Return the `bin_indices` of a batch of arrays as a (rows, slots) matrix of the smallest dtype that fits."""
    bins = np.empty((len(edges), len(rows)), np.min_scalar_type(max_bin_index(edges)))
    for slot, values in enumerate(_to_feature_matrix(rows) if len(rows) else ()):
        bins[slot] = _grid_searchsorted(np.array(edges[slot]), values) + MISSING_BIN + 1
    bins = bins.T.copy()
    bins[
        rows.flatten().is_null().to_numpy(zero_copy_only=False).reshape(bins.shape)
    ] = MISSING_BIN
    return bins


def max_bin_index(edges: BinEdges) -> int:
    return MISSING_BIN + 1 + max(map(len, edges))


def _to_feature_matrix(rows: pa.Array) -> np.ndarray:
    """Convert equal-length arrays to a (slots, rows) matrix, with nulls as NaN."""
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1).T


def _grid_searchsorted(
    bounds: np.ndarray, values: np.ndarray, side: str = "left"
) -> np.ndarray:
    """Speed up `np.searchsorted` with a uniform grid lookup, searching only values whose cell contains a bound."""
    span = float(bounds[-1]) - float(bounds[0]) if len(bounds) else 0
    if not 0 < span < np.inf or _GRID_CELLS / span == np.inf:
        return np.searchsorted(bounds, values, side)

    # The mapping stays monotonic despite rounding. NaN maps to the last cell, above all bounds.
    @np.errstate(over="ignore")
    def to_cell_indices(points: np.ndarray) -> np.ndarray:
        positions = (points - float(bounds[0])) * (_GRID_CELLS / span) + 1
        return np.fmin(positions, _GRID_CELLS + 2).clip(0, np.inf).astype(np.intp)

    bounds_per_cell = np.bincount(to_cell_indices(bounds), minlength=_GRID_CELLS + 3)
    indices = np.where(bounds_per_cell, -1, bounds_per_cell.cumsum()).take(
        to_cell_indices(values)
    )
    unresolved = np.flatnonzero(indices < 0)
    indices[unresolved] = np.searchsorted(bounds, values[unresolved], side)
    return indices


def _flip_sortable_bits(bits: np.ndarray) -> np.ndarray:
    """Convert the bit patterns of doubles to order-preserving integer sort keys, or vice versa."""
    return bits ^ (bits >> 63 & _HIGHEST)


def _count_batches(
    open_ranges: OpenRanges | None,
    picked: Sequence[int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial range counts for batches whose `values` hold the `picked` slots, or all slots if that is empty.

    Each slot's values are sorted within each group and label, so a range is a contiguous run and only its endpoints
    need to be read.
    """
    for chunk in batched(filter(len, batches), _BATCHES_PER_COUNT):
        labels, groups = (
            np.concatenate([batch[name].to_numpy() for batch in chunk])
            for name in ("label", "group")
        )
        order = np.lexsort((labels, groups))
        labels, groups = labels[order], groups[order]
        class_offsets = _run_starts(labels, groups)
        matrices = [_to_feature_matrix(batch["values"]) for batch in chunk]
        for slot, *columns in zip(picked or range(len(matrices[0])), *matrices):
            if open_ranges and slot not in open_ranges:
                continue
            # Adding 0.0 normalises -0.0 to 0.0. Missing values get a sentinel key, so that every slot has a range.
            values = np.concatenate(columns)[order] + 0.0
            keys = _flip_sortable_bits(values.view(np.int64))
            keys[np.isnan(values)] = _LOWEST
            for class_keys in np.split(keys, class_offsets[1:]):
                class_keys.sort()
            offsets = _run_starts(keys, labels, groups)
            keys = keys[offsets]
            counts = np.diff(offsets, append=len(order))
            in_range, starts = (
                _assign_subranges(keys, *open_ranges[slot])
                if open_ranges
                else _coarse_ranges(keys)
            )
            if len(starts):
                yield _count_runs(
                    slot,
                    starts,
                    groups[offsets[in_range]],
                    labels[offsets[in_range]],
                    keys[in_range],
                    counts[in_range],
                )


def _run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of each row that differs from the previous one in any of `columns`."""
    return np.flatnonzero(
        np.append(
            True,
            reduce(np.logical_or, (column[1:] != column[:-1] for column in columns)),
        )
    )


def _count_runs(
    slot: int,
    starts: np.ndarray,
    groups: np.ndarray,
    labels: np.ndarray,
    keys: np.ndarray,
    key_counts: np.ndarray,
) -> pa.RecordBatch:
    """Aggregate counts by range, group and label. The `keys` of each combination must be contiguous and ascending."""
    first_indices = _run_starts(starts, groups, labels)
    n_rows = np.add.reduceat(key_counts, first_indices)
    last_indices = np.append(first_indices[1:], len(keys)) - 1
    ranges = (
        np.full(len(first_indices), slot),
        starts[first_indices],
        groups[first_indices],
    )
    stats = (
        n_rows,
        n_rows * labels[first_indices].astype(np.int64),
        keys[first_indices],
        keys[last_indices],
    )
    return pa.record_batch(
        [*ranges, *stats], names=[*_RANGE_KEYS, "n_rows", "positives", "low", "high"]
    )


def _coarse_ranges(keys: np.ndarray) -> tuple[slice, np.ndarray]:
    return slice(None), keys >> 64 - COARSE_BITS << 64 - COARSE_BITS


def _assign_subranges(
    keys: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the `keys` that fall in an open range, and the start of each one's subrange."""
    range_indices = _grid_searchsorted(lows, keys, "right") - 1
    rows = np.flatnonzero((range_indices >= 0) & (keys <= highs[range_indices]))
    lows, widths = (
        lows[range_indices[rows]],
        ((highs - lows >> REFINING_BITS) + 1)[range_indices[rows]],
    )
    return rows, keys[rows] - (keys[rows] - lows) % widths


def _select_cut_points(
    counts: pa.Table, splits: Sequence[TrainingSplit], bins: int
) -> dict:
    """Return one slot's bin edges per split, and its open ranges. The edges are final once no open ranges remain."""
    counts = counts.sort_by(
        [("low", "ascending"), ("group", "ascending"), ("pass_no", "descending")]
    )
    low = counts["low"].to_numpy()
    group = counts["group"].to_numpy()
    # Deduplicate on (low, group), keeping the latest pass: a refined range shares its per-group minimum with one of
    # its subranges, which supersedes it.
    is_finest = np.append(True, (low[1:] != low[:-1]) | (group[1:] != group[:-1])) & (
        low != _LOWEST
    )
    start, group, n_rows, positives, low, high = (
        counts[name].to_numpy()[is_finest]
        for name in ("start", "group", "n_rows", "positives", "low", "high")
    )
    _, offsets = np.unique(start, return_index=True)
    label_counts = np.column_stack([n_rows - positives, positives])
    totals = np.add.reduceat(label_counts, offsets)
    is_open = np.zeros(len(offsets), bool)
    edges = []
    for split in splits:
        is_held_out = np.isin(group, list(split.left_out))
        sizes = totals - np.add.reduceat(label_counts * is_held_out[:, None], offsets)
        nonempty = np.flatnonzero(sizes.any(axis=1))
        lows = np.minimum.reduceat(np.where(is_held_out, _HIGHEST, low), offsets)[
            nonempty
        ]
        highs = np.maximum.reduceat(np.where(is_held_out, _LOWEST, high), offsets)[
            nonempty
        ]
        cut_ranges = _ranges_with_cuts(
            sizes[nonempty], np.count_nonzero(lows < highs), split.class_sizes, bins
        )
        is_open[nonempty[cut_ranges]] |= lows[cut_ranges] < highs[cut_ranges]
        # No edge can lie above the maximum value, so a quantile that falls on it gets an edge just below it.
        left_ranges = np.setdiff1d(np.minimum(cut_ranges, len(nonempty) - 2), [-1])
        edges.append(
            (
                (
                    _flip_sortable_bits(highs[left_ranges]).view(float)
                    + _flip_sortable_bits(lows[left_ranges + 1]).view(float)
                )
                / 2
            ).tolist()
        )
    lows = np.minimum.reduceat(low, offsets)[is_open]
    highs = np.maximum.reduceat(high, offsets)[is_open]
    return {
        "slot": counts["slot"][0].as_py(),
        "edges": edges,
        "lows": lows,
        "highs": highs,
    }


def _ranges_with_cuts(
    sizes: np.ndarray, n_multivalued: int, class_sizes: Sequence[int], bins: int
) -> np.ndarray:
    """Return the indices of the ranges that contain a quantile, or of all ranges if each value may get its own bin.

    `sizes` holds each range's row count per label. `n_multivalued` is the number of ranges with more than one
    distinct value.
    """
    if len(sizes) + n_multivalued <= bins:
        return np.arange(len(sizes))
    cumulative_sizes = sizes.cumsum(axis=0)

    # Weight each row by the size of the opposite class. Python integers keep this exact for any table size.
    def cumulative_weight(range_idx: int) -> int:
        negatives, positives = cumulative_sizes[range_idx].tolist()
        return negatives * class_sizes[1] + positives * class_sizes[0]

    quantiles = (-(-step * cumulative_weight(-1) // bins) for step in range(1, bins))
    return np.unique(
        [bisect_left(range(len(sizes)), q, key=cumulative_weight) for q in quantiles]
    ).astype(int)
