"""Tests that histogram refinement finds the same bin edges as a full sort, at a cost independent of cardinality."""

import duckdb
import numpy as np
import pyarrow as pa

from gridcrest.operators import binning


def spy_on_passes(monkeypatch) -> list[tuple[bool, int]]:
    """Patch `count_ranges` to record, for each call, whether it is an initial pass and how many ranges it returns."""
    passes = []

    def count_ranges_spy(examples, open_ranges=None, original=binning.count_ranges):
        ranges_df = original(examples, open_ranges)
        passes.append((open_ranges is None, ranges_df.count()))
        return ranges_df

    monkeypatch.setattr(binning, "count_ranges", count_ranges_spy)
    return passes


def test_range_count_does_not_grow_with_cardinality(spark, monkeypatch):
    passes = spy_on_passes(monkeypatch)
    max_range_counts = []
    for n in (50_000, 2_000_000):
        df = spark.range(n, numPartitions=4).selectExpr(
            f"array(1 + id / {n}) AS values", "int(id % 2) AS label"
        )
        assert len(binning.find_edges(df, (n // 2, n // 2), bins=8)[0]) == 7
        max_range_counts.append(max(n_ranges for _, n_ranges in passes))
        passes.clear()
    assert max_range_counts[1] <= max_range_counts[0] <= 7 << binning.REFINING_BITS


def test_bin_matrix_matches_binary_search_and_rarely_falls_back_to_it(monkeypatch):
    normal_values = np.random.default_rng(0).normal(size=5000)
    cuts = np.linspace(-2, 2, 63)
    edges = [
        cuts,
        cuts * 1e-320,
        cuts * 8e307,
        1 + np.arange(9) * 2.0**-52,
        [-np.inf, 0, np.inf],
        [0.5],
        [],
    ]
    boundary_values = [np.nextafter(cuts, -9), np.nextafter(cuts, 9), *edges]
    values = np.concatenate(
        [normal_values, [np.nan, -0.0, -1.7e308, 1.7e308], *boundary_values]
    )
    expected = (
        np.column_stack(
            [np.searchsorted(feature_edges, values) for feature_edges in edges]
        )
        + binning.MISSING_BIN
        + 1
    )
    assert (
        binning.bin_matrix(pa.array([[value] * len(edges) for value in values]), edges)
        == expected
    ).all()

    searched_values, original = [], np.searchsorted
    monkeypatch.setattr(
        np,
        "searchsorted",
        lambda *args: searched_values.extend(args[1]) or original(*args),
    )
    binning.bin_matrix(pa.array([[value] for value in normal_values]), [cuts])
    assert len(searched_values) < len(normal_values) / 10


def test_values_are_deduplicated_per_group_and_label_before_range_assignment(
    monkeypatch,
):
    key_counts, original = [], binning._coarse_ranges
    monkeypatch.setattr(
        binning,
        "_coarse_ranges",
        lambda keys: key_counts.append(len(keys)) or original(keys),
    )
    rows = [
        {"values": [1 + n % 3 / 1000], "label": int(n % 10 == 0), "group": n % 7 // 6}
        for n in range(2100)
    ]
    counts = pa.Table.from_batches(
        binning._count_batches(None, [], iter([pa.RecordBatch.from_pylist(rows)]))
    )
    sums = (
        counts.group_by("group")
        .aggregate([("n_rows", "sum"), ("positives", "sum")])
        .sort_by("group")
    )
    assert sums.to_pydict() == {
        "group": [0, 1],
        "n_rows_sum": [1800, 300],
        "positives_sum": [180, 30],
    }
    assert [set(counts[bound].to_numpy().view(float)) for bound in ("low", "high")] == [
        {1.0},
        {1.002},
    ]
    assert key_counts == [3 * 2 * 2]
