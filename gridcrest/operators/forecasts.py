"""Select the latest published forecasts, interpolate weather to hourly resolution, and compute error metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    get,
    inline,
    isnull,
    lit,
    sqrt,
)

from gridcrest.functions.clock import add_hours, from_unix_seconds
from gridcrest.operators.profiles import FORECAST_WEATHER
from gridcrest.operators.timeseries import interpolate_linear, get_latest_records
from gridcrest.sources.forecast_xml import has_valid_entries

HORIZON_HOURS = 120
HPA_PER_KPA = 10
SECONDS_PER_HOUR = 3600
# Issue date takes precedence over fetch time because forecasts can arrive out of order.
DOCUMENT_RECENCY_COLUMNS = ("issue_date", "fetched_at", "document_id")
RESPONSE_RECENCY_COLUMNS = ("fetched_at", "response_id")


def get_latest_documents(documents: DataFrame) -> DataFrame:
    """Return the latest parsed demand forecast with at least one valid entry for each series."""
    return get_latest_records(
        documents.filter(has_valid_entries()), ["series_id"], DOCUMENT_RECENCY_COLUMNS
    )


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest parsed weather forecast with at least one sample for each station."""
    return get_latest_records(
        responses.filter(isnull("reason")), ["station_id"], RESPONSE_RECENCY_COLUMNS
    )


def get_latest_forecast_ids(
    documents: DataFrame, responses: DataFrame, series: DataFrame
) -> DataFrame:
    """Return the `document_id` and `response_id` of the latest forecasts for each series, or null where missing."""
    return (
        series.join(
            get_latest_documents(documents).select("series_id", "document_id"),
            "series_id",
            "left",
        )
        .join(
            get_latest_responses(responses).select("station_id", "response_id"),
            "station_id",
            "left",
        )
        .select("series_id", "document_id", "response_id")
    )


def interpolate_hourly_weather(
    responses: DataFrame, stations: DataFrame | None = None, hours: int = HORIZON_HOURS
) -> DataFrame:
    """Resample each parsed weather forecast to `hours` interpolated hourly rows, with pressure in kPa.

    `step` 1 is the time of the first listed sample. Samples off the hourly grid are dropped, and those with the same
    timestamp are averaged. `ts_local` is `ts_utc` in the station's standard time, or UTC if it is not in `stations`.
    """
    if stations is None:
        responses = responses.withColumn("utc_offset_hours", lit(0))
    else:
        responses = responses.join(
            stations.select("station_id", "utc_offset_hours"), "station_id", "left"
        )
    metadata_columns = [
        "response_id",
        "station_id",
        "fetched_at",
        "utc_offset_hours",
        "start",
    ]
    elapsed = col("dt") - col("start")
    # Repartition whole responses up front so the aggregation and the interpolation share one shuffle.
    samples = (
        responses.repartition("response_id")
        .withColumn("start", get("samples", 0)["dt"])
        .select(*metadata_columns, inline("samples"))
        .filter(
            elapsed.between(0, (hours - 1) * SECONDS_PER_HOUR)
            & (elapsed % SECONDS_PER_HOUR == 0)
        )
        .withColumn("pressure", col("pressure_hpa") / HPA_PER_KPA)
        .groupBy(
            *metadata_columns,
            (elapsed / SECONDS_PER_HOUR + 1).cast("int").alias("step"),
        )
        .agg(*(avg(name).alias(name) for name in FORECAST_WEATHER.values()))
    )
    return (
        interpolate_linear(
            samples,
            ["response_id"],
            "step",
            list(FORECAST_WEATHER.values()),
            until=hours,
        )
        .withColumn(
            "ts_utc",
            from_unix_seconds(col("start") + (col("step") - 1) * SECONDS_PER_HOUR),
        )
        .withColumn(
            "ts_local", add_hours("ts_utc", coalesce("utc_offset_hours", lit(0)))
        )
        .drop("start", "utc_offset_hours", "n_filled")
    )


def error_statistics(
    forecast: str = "forecast", actual: str = "actual"
) -> list[Column]:
    """Return the aggregate expressions `n_hours`, `bias`, `mae` and `rmse`, where error is forecast minus actual."""
    error = col(forecast) - col(actual)
    return [
        count(error).alias("n_hours"),
        avg(error).alias("bias"),
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
    ]
