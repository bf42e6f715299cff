"""End-to-end tests for the outlook jobs. The main job uses a full-size model; the others use small ensembles."""

import datetime as dt

import pytest

from gridcrest import plans
from gridcrest.operators.classifier import BoostingSettings, SingleClassError
from gridcrest.plans.feature_sets_sql import (
    DAILY_SCORING_SET_LEGACY_SQL,
    DAILY_SCORING_SET_SQL,
    DAILY_TRAINING_SET_SQL,
)
from gridcrest.plans.maintenance_sql import MERGE_DEMAND_DOWNLOADS_SQL
from gridcrest.sources.tables import Table
from tests.comparison import assert_consistent_predictions, assert_matches_sql, roc_auc
from tests.samples import make_demand_row

SMALL_MODEL_SETTINGS = BoostingSettings(trees=4)
STEP_SQL = (
    "row_number() OVER (PARTITION BY series_id ORDER BY delivery_date)::INT AS step"
)


def test_daily_outlook_covers_scoring_set_and_scores_warm_days_higher(
    spark, medium_dir, tmp_path
):
    Table(spark, str(tmp_path / "daily_outlook")).overwrite(spark.range(3))
    outlook_df = plans.daily_peak_outlook(spark, medium_dir, str(tmp_path))
    expected_sql = f"SELECT series_id, delivery_date, {STEP_SQL}, demand_max, temp_max FROM ({DAILY_SCORING_SET_SQL})"
    assert_matches_sql(
        Table(spark, str(tmp_path / "daily_outlook")).read(), expected_sql, medium_dir
    )
    predictions = outlook_df.toPandas()
    assert_consistent_predictions(predictions)
    is_warm = predictions.temp_max > predictions.temp_max.median()
    assert predictions.p1[is_warm].mean() > predictions.p1[~is_warm].mean()


def test_daily_outlook_raises_on_single_class_history(spark, make_tables):
    with pytest.raises(SingleClassError):
        plans.daily_peak_outlook(
            spark,
            make_tables(
                demand_history=[make_demand_row(1, dt.date(2025, 1, 1), 1, 5.0)]
            ),
        )


def test_daily_classifier_meets_minimum_auc_on_training_set(spark, medium_dir):
    scored_df = plans.fit_daily_classifier(
        spark, medium_dir, settings=BoostingSettings(trees=15)
    )
    weight_sql = "CASE label WHEN 0 THEN 1 ELSE sum(1 - label) OVER () / sum(label) OVER () END AS weight"
    expected_sql = f"SELECT series_id, delivery_date, label, {weight_sql} FROM ({DAILY_TRAINING_SET_SQL})"
    assert_matches_sql(scored_df, expected_sql, medium_dir)
    predictions = scored_df.toPandas()
    assert_consistent_predictions(predictions)
    assert roc_auc(predictions.label, predictions.p1) >= 0.95


def test_per_series_outlook_reports_training_class_counts(spark, messy_dir):
    outlook_df = plans.per_series_peak_outlook(spark, messy_dir)
    expected_sql = f"""
        SELECT series_id, s.delivery_date, count(*) FILTER (label = 1) AS positives,
               count(*) FILTER (label = 0) AS negatives, positives > 0 AND negatives > 0 AS has_model
        FROM ({DAILY_SCORING_SET_SQL}) s LEFT JOIN ({DAILY_TRAINING_SET_SQL}) USING (series_id) GROUP BY 1, 2"""
    assert_matches_sql(outlook_df, expected_sql, messy_dir)
    predictions = outlook_df.toPandas()
    assert_consistent_predictions(predictions[predictions.has_model])
    assert (
        predictions[~predictions.has_model][["prediction", "p0", "p1"]]
        .isna()
        .all(axis=None)
    )


def test_legacy_daily_outlook_covers_legacy_scoring_set(spark, messy_dir):
    outlook_df = plans.daily_peak_outlook_legacy(
        spark, messy_dir, settings=SMALL_MODEL_SETTINGS
    )
    expected_sql = f"SELECT series_id, delivery_date, {STEP_SQL}, demand_max, temp_max FROM ({DAILY_SCORING_SET_LEGACY_SQL})"
    assert_matches_sql(outlook_df, expected_sql, messy_dir)
    assert_consistent_predictions(outlook_df.toPandas())
