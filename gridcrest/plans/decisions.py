"""Decision support jobs for the daily outlook: probability calibration, feature attribution and alert thresholds."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, year

from gridcrest.operators.calibration import Calibration, alert_thresholds
from gridcrest.operators.classifier import (
    OUTLOOK_SETTINGS,
    BoostingSettings,
    count_classes,
)
from gridcrest.operators.explanation import explain
from gridcrest.operators.features import DAILY_FEATURES
from gridcrest.operators.holdout import score_by_earlier_years
from gridcrest.operators.peaks import TOP_DAYS
from gridcrest.operators.profiles import SERIES_DAY
from gridcrest.plans.backtests import outlook_forecast_backtest
from gridcrest.plans.feature_sets import daily_scoring_set, daily_training_set
from gridcrest.plans.outlook import train_daily, while_training
from gridcrest.session import checkpoint, resolve_job_folder
from gridcrest.sources.forecast_xml import WHOLE_AREA
from gridcrest.sources.tables import Table
from gridcrest.stores.archive import ISSUE

# Recall targets corresponding to three, four or all five of a year's peaks.
TARGET_PERCENTS = (60, 80, 100)


def calibrate_peak_chances(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = OUTLOOK_SETTINGS,
    area: str = WHOLE_AREA,
    peaks: int = TOP_DAYS,
) -> DataFrame:
    """Calibrate the classifier's inflated scores to peak probabilities using held-out years.

    Returns historical (`past`) days, each scored by a model trained on earlier years, and forecast (`coming`) days.
    The mapping is saved to `calibration` so that later runs can reuse it with `Calibration.load`.
    """
    history = checkpoint(daily_training_set(spark, data_dir, peaks))
    upcoming = checkpoint(daily_scoring_set(spark, data_dir, area))
    count_classes(history).require_both("Training data")
    past = history.withColumns(
        {"kind": lit("past"), "test_year": year("delivery_date")}
    )
    # A far-future sentinel year makes forecast days use the full-history model and the same binning as past days.
    upcoming = upcoming.withColumns(
        {"kind": lit("coming"), "test_year": lit(dt.MAXYEAR + 1)}
    )
    scored = score_by_earlier_years(
        past,
        past.unionByName(upcoming, allowMissingColumns=True),
        DAILY_FEATURES,
        settings,
    )
    daily_scores = checkpoint(scored.select("kind", *SERIES_DAY, "label", "p1"))
    calibration = Calibration.fit(daily_scores.filter(col("kind") == "past"))
    calibration.save(
        spark,
        f"{resolve_job_folder(spark, 'calibrate_peak_chances', output_dir)}/calibration",
    )
    return daily_scores.withColumn("chance", calibration.chance(col("p1")))


def explain_peak_outlook(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = OUTLOOK_SETTINGS,
    area: str = WHOLE_AREA,
    peaks: int = TOP_DAYS,
) -> DataFrame:
    """Return the contribution of each of the 111 features to each forecast day's peak score."""
    train = partial(train_daily, daily_training_set(spark, data_dir, peaks), settings)
    model, upcoming = while_training(train, daily_scoring_set(spark, data_dir, area))
    return explain(model, upcoming, SERIES_DAY)


def peak_alert_thresholds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = OUTLOOK_SETTINGS,
    target_percents: Sequence[int] = TARGET_PERCENTS,
) -> DataFrame:
    """Find the threshold that meets each recall target with the fewest false alarms, per lead time.

    Evaluates the labelled days from `outlook_forecast_backtest` and writes them to `alert_cases`.
    """
    folder = resolve_job_folder(spark, "peak_alert_thresholds", output_dir)
    labelled_days = outlook_forecast_backtest(spark, data_dir, folder, settings).filter(
        isnotnull("label")
    )
    cases = labelled_days.select(*ISSUE, "delivery_date", "lead_days", "label", "p1")
    return alert_thresholds(
        Table(spark, f"{folder}/alert_cases").overwrite(cases).read(), target_percents
    )
