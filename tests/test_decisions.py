"""Tests for calibration, SHAP explanations and alert thresholds against brute-force references."""

import math
import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, nullif

from gridcrest import plans
from gridcrest.operators.binning import bin_indices
from gridcrest.operators.calibration import Calibration, alert_thresholds
from gridcrest.operators.classifier import (
    BoostingSettings,
    feature_array,
    fit_classifier,
)
from gridcrest.operators.explanation import explain
from gridcrest.plans.decisions_sql import ALERT_THRESHOLDS_SQL, ISOTONIC_CHANCES_SQL
from gridcrest.session import session_settings
from gridcrest.sources.tables import Table
from tests.comparison import assert_same_rows, roc_auc, run_sql

SMALL_MODEL_SETTINGS = BoostingSettings(trees=3, depth=3)


def generate_random_cases(n: int) -> pa.Table:
    """Generate labelled scores with many ties for three lead times, the last of which has no positive labels."""
    rng = random.Random(8)
    rows = [
        {"lead_days": rng.randrange(3), "p1": rng.randrange(300) / 300}
        for _ in range(n)
    ]
    labelled = [
        {**row, "label": int(row["lead_days"] < 2 and rng.random() < row["p1"] ** 3)}
        for row in rows
    ]
    return pa.Table.from_pylist(
        labelled,
        pa.schema({"lead_days": pa.int32(), "p1": pa.float64(), "label": pa.int32()}),
    )


def test_calibration_matches_isotonic_regression_with_linear_interpolation(
    spark, tmp_path
):
    cases = generate_random_cases(2000)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        Calibration.fit(spark.createDataFrame(cases)).save(
            spark, str(tmp_path / "line")
        )
    calibration = Calibration.load(spark, str(tmp_path / "line"))
    expected = run_sql(ISOTONIC_CHANCES_SQL, str(tmp_path), cases=cases).sort_by("p1")
    scores_df = spark.range(-5, 1210).select((col("id") / 1200).alias("p1"))
    actual = scores_df.withColumn("chance", calibration.chance(col("p1"))).toPandas()
    np.testing.assert_allclose(
        actual.chance,
        np.interp(actual.p1, expected["p1"], expected["chance"]),
        atol=1e-12,
    )


def test_empty_input_returns_null_probability_and_no_thresholds(spark):
    empty_df = spark.createDataFrame(generate_random_cases(1)).limit(0)
    assert (
        spark.range(1).select(Calibration.fit(empty_df).chance(lit(0.5))).first()[0]
        is None
    )
    assert alert_thresholds(empty_df, [60]).isEmpty()
    with pytest.raises(ValueError, match="between 1 and 100"):
        alert_thresholds(empty_df, [0])


def test_alert_thresholds_match_exhaustive_search(spark, tmp_path):
    cases = generate_random_cases(900)
    actual = alert_thresholds(spark.createDataFrame(cases), [100, 60, 80, 60]).toArrow()
    assert_same_rows(actual, run_sql(ALERT_THRESHOLDS_SQL, str(tmp_path), cases=cases))
    assert actual["threshold"].null_count == 3


def test_peak_alert_thresholds_are_consistent_with_saved_cases(
    spark, messy_dir, tmp_path
):
    actual = plans.peak_alert_thresholds(
        spark, messy_dir, str(tmp_path), SMALL_MODEL_SETTINGS
    ).toArrow()
    cases = Table(spark, str(tmp_path / "alert_cases")).read().toArrow()
    assert len(actual) > 0 and cases["label"].null_count == 0
    assert_same_rows(actual, run_sql(ALERT_THRESHOLDS_SQL, messy_dir, cases=cases))


def test_full_size_models_meet_minimum_auc_on_archived_forecasts(
    spark, large_dir, tmp_path
):
    plans.peak_alert_thresholds(spark, large_dir, str(tmp_path))
    cases = Table(spark, str(tmp_path / "alert_cases")).read().toPandas()
    assert roc_auc(cases.label, cases.p1) >= 0.65


def expected_leaf_value(
    lines: list[str], bins: np.ndarray, weights: np.ndarray, known_bins: dict[int, int]
) -> float:
    """Consume one subtree of an MLlib debug string from `lines` and return its expected prediction.

    Splits on features missing from `known_bins` are averaged over the weighted training rows.
    """
    line = lines.pop(0)
    if "Predict" in line:
        return float(line.split(":")[1])
    feature, threshold = re.search(r"feature (\d+) <= (\S+)\)", line).groups()
    left_mask = bins[:, int(feature)] <= float(threshold)
    left = expected_leaf_value(lines, bins[left_mask], weights[left_mask], known_bins)
    lines.pop(0)
    right = expected_leaf_value(
        lines, bins[~left_mask], weights[~left_mask], known_bins
    )
    p_left = (
        known_bins[int(feature)] <= float(threshold)
        if int(feature) in known_bins
        else np.average(left_mask, weights=weights)
    )
    return p_left * left + (1 - p_left) * right


def test_contributions_match_brute_force_shapley_values(spark):
    feature_names = ["a", "b", "c", "d", "unused"]
    feature_exprs = {
        name: nullif(F.hash("id", lit(name)) % 6, lit(5)) for name in feature_names[:-1]
    } | {"unused": lit(1)}
    df = spark.range(800).withColumns(feature_exprs)
    df = df.withColumn(
        "label", expr("int(coalesce(a * b + c + d + hash(id) % 4 > 9, c IS NULL))")
    )
    model = fit_classifier(df, feature_names, BoostingSettings(trees=3, depth=5))
    training_rows = (
        df.orderBy("id")
        .select(bin_indices(feature_array(df, feature_names), model.edges), "label")
        .collect()
    )
    bins = np.array([row[0] for row in training_rows])
    weights = np.array(
        [model.positive_weight if row.label else 1.0 for row in training_rows]
    )
    trees = list(
        zip(model.trees.treeWeights, (tree.toDebugString for tree in model.trees.trees))
    )

    def log_odds(row_index: int, subset) -> float:
        known_bins = {feature: bins[row_index, feature] for feature in subset}
        return 2 * sum(
            weight
            * expected_leaf_value(text.splitlines()[1:], bins, weights, known_bins)
            for weight, text in trees
        )

    model_scores_df = model.score(df).selectExpr("id", "p1 AS own")
    for row in (
        explain(model, df.where("id < 12"), ["id"])
        .join(model_scores_df, "id")
        .collect()
    ):
        feature = feature_names.index(row.feature)
        other_features = [other for other in range(5) if other != feature]
        shapley_value = sum(
            (log_odds(row.id, [*subset, feature]) - log_odds(row.id, subset))
            / (5 * math.comb(4, size))
            for size in range(5)
            for subset in combinations(other_features, size)
        )
        assert (row.contribution, row.base, row.p1) == pytest.approx(
            (shapley_value, log_odds(row.id, []), row.own), abs=1e-9
        )
        assert row.feature != "unused" or row.contribution == 0
