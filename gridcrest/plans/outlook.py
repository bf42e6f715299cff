"""Outlook jobs that predict the probability of each upcoming day or hour being one of the year's five demand peaks.

Predictions are published as keyed CSV under `<output_dir>/<name>`, and registered in the Spark catalog as
`catalog_table` if provided. A rerun replaces them atomically.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridcrest.operators.calibration import Calibration
from gridcrest.operators.classifier import (
    OUTLOOK_SETTINGS,
    BoostingSettings,
    ModelStore,
    PeakClassifier,
    class_weight,
    fit_classifier,
)
from gridcrest.operators.features import (
    DAILY_FEATURES,
    HOURLY_FEATURES,
    flatten_daily_features,
    hourly_scoring_rows,
    hourly_training_rows,
    build_daily_measures,
)
from gridcrest.operators.peaks import TOP_DAYS
from gridcrest.operators.profiles import HOURLY_MEASURES, SERIES_DAY
from gridcrest.operators.seasonal import fit_seasonal
from gridcrest.operators.series_models import score_per_series
from gridcrest.operators.timeseries import with_horizon_step
from gridcrest.plans.feature_sets import (
    daily_scoring_set,
    daily_scoring_set_legacy,
    daily_training_set,
    daily_training_set_legacy,
)
from gridcrest.plans.forecasting import next_day
from gridcrest.session import (
    checkpoint,
    run_in_parallel,
    resolve_job_folder,
    get_shared_folder,
)
from gridcrest.sources.forecast_xml import WHOLE_AREA
from gridcrest.sources.inputs import Inputs
from gridcrest.stores.publication import publish

PREDICTION_COLUMNS = ("prediction", "p0", "p1")


def train_daily(
    training: DataFrame, settings: BoostingSettings = OUTLOOK_SETTINGS
) -> PeakClassifier:
    """Fit the daily classifier on a daily training set."""
    return fit_classifier(checkpoint(training), DAILY_FEATURES, settings)


def while_training(
    train_fn: Callable[[], PeakClassifier], rows: DataFrame
) -> tuple[PeakClassifier, DataFrame]:
    """Return the trained model and checkpointed `rows`, computed in parallel to use cores that boosting leaves idle."""
    get_shared_folder(rows.sparkSession)
    return tuple(
        run_in_parallel(rows.sparkSession, call, [train_fn, partial(checkpoint, rows)])
    )


def score_forecast_days(model: PeakClassifier, scoring: DataFrame) -> DataFrame:
    """Score a daily scoring set and add each day's forecast horizon `step` within its series."""
    scored = model.score(scoring).select(
        *SERIES_DAY, "demand_max", "temp_max", *PREDICTION_COLUMNS
    )
    scored_with_step = with_horizon_step(scored, "series_id", "delivery_date")
    return scored_with_step.select(
        *SERIES_DAY, "step", "demand_max", "temp_max", *PREDICTION_COLUMNS
    )


def score_forecast_hours(
    model: PeakClassifier, forecast: DataFrame, midnight_hour: int = 24
) -> DataFrame:
    """Score an hourly forecast of the six measures."""
    scored = model.score(hourly_scoring_rows(forecast, midnight_hour))
    return scored.select(
        "series_id", "ts", "step", "hour_ending", "demand", *PREDICTION_COLUMNS
    )


def score_each_series(
    training: DataFrame, scoring: DataFrame, settings: BoostingSettings
) -> DataFrame:
    """Score a daily scoring set with one classifier per series, and include each series' training class counts."""
    scored = score_per_series(
        *map(flatten_daily_features, (training, scoring)), DAILY_FEATURES, settings
    )
    return scored.select(
        *SERIES_DAY, "positives", "negatives", "has_model", *PREDICTION_COLUMNS
    )


def daily_peak_outlook(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = OUTLOOK_SETTINGS,
    area: str = WHOLE_AREA,
    peaks: int = TOP_DAYS,
    catalog_table: str | None = None,
    calibration_dir: str | None = None,
) -> DataFrame:
    """Predict the probability of a top-five peak per series and upcoming day, using the latest published forecasts.

    A single classifier is trained on the history of all series. Writes `daily_outlook`. If `calibration_dir` points to
    a calibration saved by `calibrate_peak_chances`, the calibrated probability is added as `chance`.
    """
    calibration = Calibration.load(spark, calibration_dir) if calibration_dir else None
    train_fn = partial(
        train_daily, daily_training_set(spark, data_dir, peaks), settings
    )
    outlook = score_forecast_days(
        *while_training(train_fn, daily_scoring_set(spark, data_dir, area))
    )
    if calibration:
        outlook = outlook.withColumn("chance", calibration.chance(col("p1")))
    return publish(
        outlook,
        f"{resolve_job_folder(spark, 'daily_peak_outlook', output_dir)}/daily_outlook",
        catalog_table,
    )


def daily_peak_outlook_legacy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = OUTLOOK_SETTINGS,
) -> DataFrame:
    """Build the daily outlook from legacy features, to show how their quirks affect the predictions.

    Writes `daily_outlook_legacy`.
    """
    train_fn = partial(
        train_daily, daily_training_set_legacy(spark, data_dir), settings
    )
    outlook = score_forecast_days(
        *while_training(train_fn, daily_scoring_set_legacy(spark, data_dir))
    )
    return publish(
        outlook,
        f"{resolve_job_folder(spark, 'daily_peak_outlook_legacy', output_dir)}/daily_outlook_legacy",
    )


def per_series_peak_outlook(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = OUTLOOK_SETTINGS,
    area: str = WHOLE_AREA,
    peaks: int = TOP_DAYS,
    catalog_table: str | None = None,
) -> DataFrame:
    """Build the daily outlook with an independently trained classifier for each series.

    Writes `per_series_outlook`.
    """
    training = daily_training_set(spark, data_dir, peaks)
    scoring = daily_scoring_set(spark, data_dir, area)
    folder = resolve_job_folder(spark, "per_series_peak_outlook", output_dir)
    return publish(
        score_each_series(training, scoring, settings),
        f"{folder}/per_series_outlook",
        catalog_table,
    )


def hourly_peak_outlook(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = OUTLOOK_SETTINGS,
    peaks: int = TOP_DAYS,
    catalog_table: str | None = None,
) -> DataFrame:
    """Predict the probability that each of a series' next 24 hours falls in a yearly peak band, using only history.

    The hours are forecast with trend and seasonality models and then classified. Writes `hourly_outlook`.
    """
    inputs = Inputs(spark, data_dir)
    days = checkpoint(
        build_daily_measures(inputs.demand, inputs.weather, inputs.series, peaks)
    )
    train_fn = partial(
        fit_classifier, hourly_training_rows(days), HOURLY_FEATURES, settings
    )
    outlook = score_forecast_hours(
        *while_training(train_fn, next_day(fit_seasonal(days, HOURLY_MEASURES)))
    )
    return publish(
        outlook,
        f"{resolve_job_folder(spark, 'hourly_peak_outlook', output_dir)}/hourly_outlook",
        catalog_table,
    )


def hourly_peak_outlook_legacy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = OUTLOOK_SETTINGS,
) -> DataFrame:
    """Build the hourly outlook with legacy labels around midnight, scoring midnight as hour 0.

    Writes `hourly_outlook_legacy`.
    """
    inputs = Inputs(spark, data_dir)
    days = checkpoint(
        build_daily_measures(
            inputs.demand, inputs.weather, inputs.series, midnight_labels=True
        )
    )
    train_fn = partial(
        fit_classifier, hourly_training_rows(days), HOURLY_FEATURES, settings
    )
    outlook = score_forecast_hours(
        *while_training(train_fn, next_day(fit_seasonal(days, HOURLY_MEASURES))),
        midnight_hour=0,
    )
    return publish(
        outlook,
        f"{resolve_job_folder(spark, 'hourly_peak_outlook_legacy', output_dir)}/hourly_outlook_legacy",
    )


def fit_daily_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = OUTLOOK_SETTINGS,
) -> DataFrame:
    """Train the daily classifier, save it to `daily_model`, and score the history with the reloaded model."""
    training = checkpoint(daily_training_set(spark, data_dir))
    store = ModelStore(
        spark,
        f"{resolve_job_folder(spark, 'fit_daily_classifier', output_dir)}/daily_model",
    )
    store.save(fit_classifier(training, DAILY_FEATURES, settings))
    model = store.load()
    weight = class_weight(model.positive_weight).alias("weight")
    return model.score(training).select(
        *SERIES_DAY, "label", weight, *PREDICTION_COLUMNS
    )
