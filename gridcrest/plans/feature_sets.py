"""Jobs that build the training and scoring sets for the classifiers.

The `_legacy` jobs keep quirks of the single-region scripts that users migrate from, so that old and new
results can be reconciled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    col,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
)

from gridcrest.functions.clock import hour_ending
from gridcrest.operators.features import (
    daily_scoring_rows,
    daily_training_rows,
    hourly_training_rows,
    build_daily_measures,
)
from gridcrest.operators.peaks import (
    TOP_DAYS,
    band_size,
    daily_peaks,
    label_top_days,
    get_midnight_band_hours,
    peak_band_label,
    with_band_centre,
)
from gridcrest.operators.profiles import SERIES_DAY, demand_days, unpivot_reported_hours
from gridcrest.operators.roc import assign_folds
from gridcrest.session import checkpoint
from gridcrest.sources.forecast_xml import WHOLE_AREA, parse_forecast_documents
from gridcrest.sources.inputs import Inputs
from gridcrest.sources.weather_json import parse_weather_responses


def daily_training_set(
    spark: SparkSession, data_dir: str, peaks: int = TOP_DAYS
) -> DataFrame:
    """Build 111 demand, calendar and weather features per series and day, labelling each year's top `peaks` days 1."""
    inputs = Inputs(spark, data_dir)
    return daily_training_rows(
        inputs.demand, inputs.weather, inputs.series, peaks=peaks
    )


def daily_training_set_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily training set with legacy means, which count the daily maximum twice."""
    inputs = Inputs(spark, data_dir)
    return daily_training_rows(
        inputs.demand, inputs.weather, inputs.series, mean_includes_max=True
    )


def daily_scoring_set(
    spark: SparkSession, data_dir: str, area: str = WHOLE_AREA
) -> DataFrame:
    """Build the 111 daily features per series and forecast day from the latest demand and weather forecasts."""
    inputs = Inputs(spark, data_dir)
    return daily_scoring_rows(
        *parse_forecasts(inputs, area), inputs.series, inputs.stations
    )


def daily_scoring_set_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily scoring set with legacy means, weather in UTC, and hour 24 rolled into the next day."""
    inputs = Inputs(spark, data_dir)
    return daily_scoring_rows(
        *parse_forecasts(inputs),
        inputs.series,
        None,
        roll_hour_24=True,
        mean_includes_max=True,
    )


def hourly_training_set(
    spark: SparkSession, data_dir: str, peaks: int = TOP_DAYS
) -> DataFrame:
    """Build ten features per series and hour, labelled 1 within three hours of each top day's peak."""
    inputs = Inputs(spark, data_dir)
    return hourly_training_rows(
        build_daily_measures(inputs.demand, inputs.weather, inputs.series, peaks)
    )


def hourly_training_set_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly training set with legacy labels: 00:00 and 21:00 to 23:00 of each top calendar day."""
    inputs = Inputs(spark, data_dir)
    return hourly_training_rows(
        build_daily_measures(
            inputs.demand, inputs.weather, inputs.series, midnight_labels=True
        )
    )


def peak_band_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours labelled positive by the current (around the peak) or legacy (around midnight) scheme."""
    demand = Inputs(spark, data_dir).demand
    top_day_hours = unpivot_reported_hours(
        with_band_centre(demand_days(demand)).filter(isnotnull("band_centre"))
    )
    peak_band = top_day_hours.filter(peak_band_label() == 1).select(
        "series_id", "ts", lit(1).alias("at_peak")
    )
    midnight_band = get_midnight_band_hours(demand).withColumn("at_peak", lit(0))
    return (
        peak_band.unionByName(midnight_band)
        .groupBy("series_id", "ts")
        .agg(
            hour_ending("ts").alias("hour_ending"),
            F.max("at_peak").alias("peak_label"),
            F.max(1 - col("at_peak")).alias("midnight_label"),
        )
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts and positive-class weights per series for the daily and hourly training sets."""
    days = with_band_centre(demand_days(Inputs(spark, data_dir).demand))
    peak_days = count("band_centre")
    peak_hours = F.sum(band_size())
    grains = array(
        _class_balance_struct("daily", positives=peak_days, rows=count("peak_demand")),
        _class_balance_struct(
            "hourly", positives=peak_hours, rows=F.sum(bit_count("hour_mask"))
        ),
    )
    per_series = (
        days.groupBy("series_id")
        .agg(grains.alias("grains"))
        .select("series_id", inline("grains"))
    )
    per_series = checkpoint(per_series.filter(col("positives") + col("negatives") > 0))
    pooled_weight = try_divide(F.sum("negatives"), F.sum("positives")).alias(
        "pooled_weight"
    )
    weights_by_grain = per_series.groupBy("grain").agg(pooled_weight)
    weighted = per_series.withColumn(
        "series_weight", try_divide("negatives", "positives")
    )
    return weighted.join(broadcast(weights_by_grain), "grain")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled days to ten unshuffled folds, stratified to spread each series' few top days evenly."""
    labelled_days = label_top_days(
        daily_peaks(Inputs(spark, data_dir).demand).repartition("series_id")
    )
    return assign_folds(labelled_days, "delivery_date").select(
        *SERIES_DAY, "label", "fold"
    )


def parse_forecasts(
    inputs: Inputs, area: str = WHOLE_AREA
) -> tuple[DataFrame, DataFrame]:
    """Parse the demand forecast documents and the weather forecast responses."""
    documents = parse_forecast_documents(inputs.forecast_documents, area)
    return documents, parse_weather_responses(inputs.weather_responses, "forecast")


def _class_balance_struct(grain: str, positives: Column, rows: Column) -> Column:
    return struct(
        lit(grain).alias("grain"),
        positives.alias("positives"),
        (rows - positives).alias("negatives"),
    )
