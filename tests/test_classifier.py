"""Tests for the pooled and per-series classifiers, using synthetic data with known signals."""

import datetime as dt

import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from gridcrest.operators.binning import find_edges
from gridcrest.operators.boosting import boost
from gridcrest.operators.classifier import (
    BoostingSettings,
    FeatureMismatchError,
    ModelStore,
    Training,
    count_classes,
    fit_classifier,
    fit_classifiers,
    rank_features,
)
from gridcrest.operators.series_models import score_per_series
from gridcrest.session import session_settings
from tests.comparison import assert_same_rows

FEATURES = ("heat", "gauge", "constant")
SMALL_MODEL_SETTINGS = BoostingSettings(trees=3, depth=2)


@pytest.fixture(scope="module")
def planted(spark):
    """Rows labelled as peaks when `heat` is highest or `gauge` is null; non-null gauges include 0 and negatives."""
    df = spark.range(600, numPartitions=2).selectExpr(
        "id",
        "double(id % 20) AS heat",
        "if(id % 23 = 0, NULL, double(id % 7 - 3)) AS gauge",
        "1 AS constant",
    )
    return df.withColumn("label", expr("int(heat = 19 OR gauge IS NULL)"))


@pytest.fixture(scope="module")
def model(planted):
    return fit_classifier(planted, FEATURES, SMALL_MODEL_SETTINGS)


def test_detects_synthetic_peaks_and_distinguishes_nulls_from_values(model, planted):
    scored = model.score(planted).toPandas()
    assert list(scored.prediction) == list(scored.label) == list(scored.p1 > 0.5)
    assert list(scored.p0) == list(1 - scored.p1)
    assert model.positive_weight == (scored.label == 0).sum() / scored.label.sum()


def test_distributed_fit_is_independent_of_partitions_cores_and_concurrent_fits(
    spark, monkeypatch
):
    feature_names = [f"x{i}" for i in range(5)]
    df = spark.range(120_000, numPartitions=3).withColumns(
        {name: F.hash("id", lit(name)) for name in feature_names}
    )
    df = df.withColumn("label", expr("int(x0 / 3 + x1 / 3 + hash(id) / 3 > 1e9)"))

    def fit_and_score(cores, partitions, concurrent_fits):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        training = Training(
            df.repartition(partitions), count_classes(df), BoostingSettings(trees=3)
        )
        model = fit_classifiers([training] * concurrent_fits, feature_names)[0]
        return (
            model.score(df.where("id < 3000"))
            .select("id", "p1")
            .orderBy("id")
            .collect()
        )

    assert fit_and_score(cores=1, partitions=1, concurrent_fits=2) == fit_and_score(
        cores=64, partitions=7, concurrent_fits=1
    )


def test_rare_nulls_are_not_binned_with_lowest_values(spark):
    df = spark.range(50_000).selectExpr("if(id % 1000 = 7, NULL, id / 7) AS gauge")
    model = fit_classifier(
        df.withColumn("label", expr("int(gauge IS NULL OR gauge > 5000)")),
        ["gauge"],
        SMALL_MODEL_SETTINGS,
    )
    test_df = spark.createDataFrame([(None,), (-9.0,), (0.0,), (50.0,)], "gauge double")
    assert [row.prediction for row in model.score(test_df).collect()] == [1, 0, 0, 0]


@pytest.mark.parametrize("few_ranges", ["true", "false"])
def test_bin_edges_are_exact_class_weighted_quantiles(spark, few_ranges):
    features_sql = "double(id), double(id = 777), NULL, least(id, 10000), if(id < 3, id, double('nan')), 5, NULL"
    df = spark.range(40_100).selectExpr(
        f"array({features_sql}) AS values", "int(id >= 40000) AS label"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": few_ranges}
    ):
        edges = find_edges(df, (40_000, 100), bins=4)
    assert edges == [
        [19_999.5, 39_999.5, 40_049.5],
        [0.5],
        [],
        [9_999.5],
        [0.5, 1.5],
        [],
        [],
    ]


def test_max_rows_downsamples_majority_class_and_rebalances_weights(spark):
    df = spark.range(10_000).selectExpr("id AS heat", "int(id >= 9900) AS label")
    model = fit_classifier(
        df, ["heat"], BoostingSettings(trees=3, depth=2, max_rows=1000)
    )
    assert model.positive_weight == pytest.approx(500 / 100)
    # Only about one in twenty negative rows is sampled, so the decision boundary is approximate.
    assert (
        model.score(df)
        .where("prediction != label AND heat NOT BETWEEN 9800 AND 9899")
        .isEmpty()
    )


def test_split_counts_cover_all_internal_nodes(spark, model):
    counts = (
        rank_features(spark, FEATURES, model.splits()).toPandas().set_index("feature")
    )
    assert (
        counts.n_splits.sum()
        == (model.trees.totalNumNodes - SMALL_MODEL_SETTINGS.trees) / 2
    )
    assert counts.share.sum() == pytest.approx(1)
    assert (counts.n_splits["constant"], counts.importance_rank["constant"]) == (0, 3)


def test_model_save_load_round_trip(spark, model, planted, tmp_path):
    with pytest.raises(FileNotFoundError):
        ModelStore(spark, str(tmp_path)).load()
    ModelStore(spark, str(tmp_path)).save(model)
    reloaded = ModelStore(spark, str(tmp_path)).load()
    assert (reloaded.features, reloaded.settings, reloaded.positive_weight) == (
        FEATURES,
        SMALL_MODEL_SETTINGS,
        model.positive_weight,
    )
    assert_same_rows(reloaded.score(planted).toArrow(), model.score(planted).toArrow())


def test_rejects_missing_or_reordered_features(model, planted):
    with pytest.raises(FeatureMismatchError, match="gauge"):
        model.score(planted.drop("gauge"))
    with pytest.raises(FeatureMismatchError, match="order"):
        model.score(planted.select(*reversed(FEATURES)))


def test_fits_one_model_per_series_and_skips_untrainable_series(spark):
    daily_df = spark.range(900).selectExpr(
        "id div 300 AS series_id",
        "date_add('2024-01-01', int(id % 300)) AS delivery_date",
        "id * 7 % 300 AS heat",
    )
    # Series 0 peaks on hot days, series 1 peaks on cold days, series 2 never peaks, and series 3 has no history.
    train_df = daily_df.withColumn(
        "label",
        expr("int(series_id = 0 AND heat >= 295 OR series_id = 1 AND heat < 5)"),
    )
    future_df = spark.range(8).selectExpr(
        "id div 2 AS series_id",
        "date_add('2025-01-01', int(id % 2)) AS delivery_date",
        "id % 2 * 400 AS heat",
    )
    scored_df = score_per_series(train_df, future_df, ["heat"])
    rows = scored_df.orderBy("series_id", "delivery_date").collect()
    assert [row.prediction for row in rows] == [0, 1, 1, 0, None, None, None, None]
    assert [(row.positives, row.negatives, row.has_model) for row in rows[::2]] == [
        (5, 295, True),
        (5, 295, True),
        (0, 300, False),
        (0, 0, False),
    ]
    single_series_df = score_per_series(
        train_df.where("series_id = 1").repartition(3),
        future_df.where("series_id = 1"),
        ["heat"],
    )
    assert single_series_df.orderBy("delivery_date").collect() == rows[2:4]


def test_models_differing_only_in_tree_count_share_one_fit(model, planted, monkeypatch):
    boost_calls = []
    monkeypatch.setattr(
        "gridcrest.operators.classifier.boost",
        lambda *args: boost_calls.append(args[4:]) or boost(*args),
    )
    param_grid = [
        SMALL_MODEL_SETTINGS,
        BoostingSettings(trees=1, depth=2, learning_rate=0.1),
        BoostingSettings(trees=4, depth=2),
    ]
    class_counts = count_classes(planted)
    models = fit_classifiers(
        [Training(planted, class_counts, settings) for settings in param_grid], FEATURES
    )
    assert sorted(boost_calls) == [(1, 2, 0.1), (4, 2, 0.3)]
    assert [(fitted.settings, fitted.trees.getNumTrees) for fitted in models] == list(
        zip(param_grid, (3, 1, 4))
    )
    assert_same_rows(
        models[0].score(planted).toArrow(), model.score(planted).toArrow(), 0
    )
