"""Tests that histogram-based boosting matches MLlib's trees under any partitioning while caching far less data."""

import gc
import tracemalloc

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import col, expr

from gridcrest.operators import boosting
from gridcrest.operators.binning import MISSING_BIN, bin_indices

BIN_EDGES = [[cut + 0.5 for cut in range(20)]] * 3
N_ROWS = 6000


@pytest.fixture(scope="module")
def examples(spark):
    values_expr = "array(pmod(hash(id), 21), nullif(pmod(hash(id, 1), 21), 7), 2D * pmod(hash(id, 2), 10)) AS values"
    label_expr = "int(values[0] + coalesce(values[1], 25) + values[2] + pmod(hash(id, 3), 80) > 85) AS label"
    return spark.range(N_ROWS, numPartitions=2).selectExpr(values_expr, label_expr)


def train_trees(examples, tasks: int, trees: int):
    return boosting.boost(
        boosting.build_binned_blocks(examples, BIN_EDGES, tasks),
        BIN_EDGES,
        (N_ROWS, N_ROWS),
        2.3,
        trees,
        3,
        0.3,
    )


def test_scores_match_mllib_gbt(spark, examples):
    features = array_to_vector(bin_indices(col("values"), BIN_EDGES))
    df = examples.withColumns(
        {"features": features, "weight": expr("if(label = 1, 2.3D, 1D)")}
    )
    expected = GBTClassifier(
        weightCol="weight", maxIter=7, maxDepth=3, stepSize=0.3, maxBins=100
    ).fit(df)
    actual = boosting.to_mllib_model(
        spark, train_trees(examples, tasks=2, trees=7), len(BIN_EDGES)
    )
    scores = (
        model.transform(df).select(vector_to_array("probability")[1]).collect()
        for model in (actual, expected)
    )
    np.testing.assert_allclose(*scores, rtol=0, atol=1e-9)
    assert actual.totalNumNodes == expected.totalNumNodes


def test_driver_and_executor_aggregation_give_same_trees_without_leaking_cached_rdds(
    spark, examples
):
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    assert train_trees(examples, tasks=1, trees=2) == train_trees(
        examples, tasks=boosting.MAX_TASKS_COLLECTED + 1, trees=2
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_cached_row_uses_one_byte_per_feature_plus_margin(examples):
    blocks = boosting.build_binned_blocks(examples, BIN_EDGES, tasks=3).collect()
    assert sum(
        block.bins.nbytes + block.margins.nbytes for block in blocks
    ) == N_ROWS * (len(BIN_EDGES) + 8)


def test_only_nulls_use_missing_bin_and_bin_indices_can_exceed_one_byte(spark):
    df = spark.range(1).selectExpr(
        "array(NULL, double('nan'), -1D, 0D, 0.5D) AS values"
    )
    bins = df.select(bin_indices(col("values"), [list(range(300))] * 5)).first()[0]
    assert bins == [MISSING_BIN, 302, 2, 2, 3]


def test_builds_histogram_for_child_with_fewer_rows_regardless_of_weight(
    spark, monkeypatch
):
    df = spark.range(1000, numPartitions=1).selectExpr(
        "int(id < 10) AS label", "array(double(id < 50)) AS values"
    )
    weighted_counts = []

    def histograms_spy(*args, original=boosting._histograms):
        sums = original(*args)
        weighted_counts.append(sums[:, 0].sum())
        return sums

    monkeypatch.setattr(boosting, "_histograms", histograms_spy)
    boosting.boost(
        boosting.build_binned_blocks(df, [[0.5]], 1),
        [[0.5]],
        (990, 10),
        99.0,
        1,
        2,
        0.3,
    )
    assert weighted_counts == [990 + 10 * 99, 40 + 10 * 99]


def test_paired_feature_sums_match_per_feature_bincount():
    rng = np.random.default_rng(0)
    bins = rng.integers(66, size=(5, 9000), dtype=np.uint8)
    values = rng.integers(-99, 99, 9000).astype(float)
    for weights in (values, None):
        assert (
            boosting._sum_by_bin(bins, weights, 66)
            == [np.bincount(feature_bins, weights, 66) for feature_bins in bins]
        ).all()


def test_trees_are_independent_of_block_size(examples, monkeypatch):
    expected = train_trees(examples, tasks=1, trees=2)
    monkeypatch.setattr(boosting, "BLOCK_BYTES", 100)
    assert train_trees(examples, tasks=1, trees=2) == expected


def test_blocks_are_cached_deserialized_on_every_pass(examples, monkeypatch):
    storage_levels = []

    def histograms_spy(blocks, *args, original=boosting._histograms):
        storage_levels.append(blocks.getStorageLevel())
        return original(blocks, *args)

    monkeypatch.setattr(boosting, "_histograms", histograms_spy)
    monkeypatch.setattr(boosting, "_TREES_PER_UPDATE", 1)
    train_trees(examples, tasks=1, trees=2)
    assert storage_levels and all(
        level.deserialized and level.useMemory and level.useDisk
        for level in storage_levels
    )


def test_histogram_workers_exclude_imported_modules_from_gc(examples):
    def check_gc_tracking(blocks):
        list(
            boosting._build_histograms(
                boosting._Targets((1.0, 1.0), 1.0, [], True), (3, 23), [], [0], blocks
            )
        )
        yield any(obj is vars(np) for obj in gc.get_objects())

    assert boosting.build_binned_blocks(examples, BIN_EDGES, tasks=2).mapPartitions(
        check_gc_tracking
    ).collect() == [False, False]


def test_small_leaf_rows_are_batched_across_blocks(monkeypatch):
    rng = np.random.default_rng(0)
    batch_sizes = []
    original = boosting._sum_by_bin
    bins = rng.integers(20, size=(5, 40_000), dtype=np.uint8)
    margins = rng.normal(size=40_000)
    blocks = [
        boosting._Block(1, *parts)
        for parts in zip(np.hsplit(bins, 40), np.split(margins, 40))
    ]
    nodes = [
        boosting._Node(2, 0, 2, (1, 2), 0, 1.5),
        boosting._Node(1, 0, 1),
        boosting._Node(1, 0, 1),
    ]
    targets = boosting._Targets((1.0, 3.0), 2.0**-30, [], False)
    monkeypatch.setattr(boosting, "_settle_worker", lambda: None)
    monkeypatch.setattr(
        boosting,
        "_sum_by_bin",
        lambda *args: batch_sizes.append(len(args[1])) or original(*args),
    )
    [(_, (negatives, positives, totals))] = boosting._build_histograms(
        targets, (5, 20), nodes, [1], blocks
    )
    is_left = bins[0] < 2
    quantized_targets = targets.in_units(boosting._Block(1, bins, margins))
    assert not negatives.any()
    assert (
        positives == [np.bincount(feature_bins, is_left, 20) for feature_bins in bins]
    ).all()
    assert (
        totals
        == [
            np.bincount(feature_bins, is_left * quantized_targets, 20)
            for feature_bins in bins
        ]
    ).all()
    assert sum(batch_sizes) == is_left.sum() and len(batch_sizes) <= 5


def test_targets_allocate_one_array_and_do_not_mutate_margins():
    margins = np.random.default_rng(0).normal(size=50_000)
    block = boosting._Block(0, np.zeros((1, len(margins)), np.uint8), margins.copy())
    tracemalloc.start()
    actual = boosting._Targets((1.0, 3.0), 2.0**-30, [], False).in_units(block)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (actual == np.rint(-4 * 2.0**30 / (1 + np.exp(-2 * margins)))).all()
    assert (block.margins == margins).all() and peak_bytes < 1.5 * margins.nbytes
