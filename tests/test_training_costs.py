"""Test training optimizations: hourly arrays are not flattened, and independent steps run concurrently."""

import threading

import numpy as np
import pytest

from gridcrest import plans
from gridcrest.operators import classifier
from gridcrest.operators.classifier import (
    BoostingSettings,
    FeatureMismatchError,
    feature_array,
)
from gridcrest.operators.features import (
    DAILY_COLUMNS,
    DAILY_FEATURES,
    HOURLY_FEATURES,
    flatten_daily_features,
)

STUMP_SETTINGS = BoostingSettings(trees=1, depth=1)


@pytest.fixture
def layouts(monkeypatch) -> set[tuple[str, ...]]:
    """Record the feature column layouts that classifiers use during the test."""
    recorded_layouts = set()

    def spy_feature_columns(rows, features, original=classifier.feature_columns):
        recorded_layouts.add(tuple(original(rows, features)))
        return original(rows, features)

    monkeypatch.setattr(classifier, "feature_columns", spy_feature_columns)
    return recorded_layouts


@pytest.fixture
def until_binning(monkeypatch):
    """Interrupt training at the binning step and return a context manager that expects the interruption."""

    def raise_interrupted(*_):
        raise InterruptedError

    monkeypatch.setattr(classifier, "find_edges", raise_interrupted)
    monkeypatch.setattr(classifier, "find_split_edges", raise_interrupted)
    return pytest.raises(InterruptedError)


def make_barrier_stub():
    """Return a stub that raises InterruptedError if two calls run concurrently, or BrokenBarrierError on timeout."""
    barrier = threading.Barrier(2, timeout=60)

    def wait_and_interrupt(*_):
        barrier.wait()
        raise InterruptedError

    return wait_and_interrupt


def test_hourly_arrays_and_flattened_columns_produce_same_features(spark, messy_dir):
    daily_df = plans.daily_training_set(spark, messy_dir).localCheckpoint()
    array_features, flattened_features = (
        df.orderBy("series_id", "delivery_date")
        .select(feature_array(df, DAILY_FEATURES))
        .collect()
        for df in (daily_df, flatten_daily_features(daily_df))
    )
    assert array_features == flattened_features and any(
        None in values for (values,) in array_features
    )
    with pytest.raises(FeatureMismatchError, match="temp_23"):
        feature_array(daily_df.drop("temp_hours"), DAILY_FEATURES)
    with pytest.raises(FeatureMismatchError, match="order"):
        feature_array(daily_df.select(*reversed(DAILY_COLUMNS)), DAILY_FEATURES)


def test_hourly_features_do_not_compute_per_hour_timestamps(spark, small_dir, capsys):
    plans.hourly_training_set(spark, small_dir).select(
        *HOURLY_FEATURES, "label"
    ).explain()
    post_explode_plan, _ = capsys.readouterr().out.split("Generate explode", 1)
    assert "weekday" in post_explode_plan and "timestamp" not in post_explode_plan


def test_alert_thresholds_use_hourly_arrays(spark, medium_dir, layouts):
    assert not plans.peak_alert_thresholds(
        spark, medium_dir, settings=STUMP_SETTINGS
    ).isEmpty()
    assert layouts == {DAILY_COLUMNS}


def test_daily_outlook_trains_and_scores_on_hourly_arrays(spark, small_dir, layouts):
    assert not plans.daily_peak_outlook(
        spark, small_dir, settings=STUMP_SETTINGS
    ).isEmpty()
    assert layouts == {DAILY_COLUMNS}


def test_saved_classifier_trains_and_scores_on_hourly_arrays(spark, small_dir, layouts):
    assert not plans.fit_daily_classifier(
        spark, small_dir, settings=STUMP_SETTINGS
    ).isEmpty()
    assert layouts == {DAILY_COLUMNS}
