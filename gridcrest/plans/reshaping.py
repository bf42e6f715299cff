"""Jobs that reshape historical data: daily pivots, weather joins, unpivoting and resampling to a regular grid."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, datediff, hour, to_date

from gridcrest.functions.clock import epoch_hour, from_epoch_hour, is_on_the_hour
from gridcrest.functions.hour_arrays import (
    HOURS_ENDING,
    hour_columns,
    hours_mean,
    hours_statistics,
    known_hours,
)
from gridcrest.operators.features import build_daily_measures, profile_columns
from gridcrest.operators.joins import (
    join_weather_readings,
    join_station_days,
    with_station_id,
)
from gridcrest.operators.profiles import (
    DEMAND_MEASURES,
    FORECAST_WEATHER,
    HOURLY_MEASURES,
    SERIES_HOUR,
    WEATHER_MEASURES,
    aggregate_calendar_days,
    filter_valid_hours,
    demand_days,
    filter_demand_readings,
    pivot_forecast_days,
    pivot_hours,
    unpivot_reported_hours,
    weather_days,
)
from gridcrest.operators.timeseries import fill_missing_dates, interpolate_linear
from gridcrest.sources.inputs import Inputs


def demand_day_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot demand to one row per series and day, with 24 hourly columns and summary statistics.

    `legacy_mean` counts the daily maximum twice, for comparison with legacy features.
    """
    daily = demand_days(filter_demand_readings(Inputs(spark, data_dir).demand))
    extra_cols = {
        "n_hours": known_hours("demand_hours"),
        "legacy_mean": hours_mean("demand_hours", includes_max=True),
    }
    return _with_demand_columns(daily, extra_cols)


def forecast_day_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot archived forecasts to 24 hourly columns per issue and day, keeping the first value for duplicate hours."""
    daily = pivot_forecast_days(
        Inputs(spark, data_dir).demand_forecasts, ["series_id", "issue_date"], "line_no"
    )
    return _with_demand_columns(
        daily.withColumn("lead_days", datediff("delivery_date", "issue_date")), {}
    )


def weather_day_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per station and day with hourly arrays and statistics for temperature, humidity and pressure."""
    daily = weather_days(Inputs(spark, data_dir).weather)
    return daily.select(
        "station_id", "reading_date", *profile_columns(*FORECAST_WEATHER)
    )


def join_demand_with_readings(
    inputs: Inputs, columns: Sequence[str], col_fn: Callable[[str], Column] = col
) -> DataFrame:
    """Left join demand rows with a valid date and hour to their station's weather `columns` at the end of the hour.

    `col_fn` maps each weather column and demand measure name to the expression selected before the join.
    """
    demand = filter_valid_hours(inputs.demand).select(
        *SERIES_HOUR, *map(col_fn, DEMAND_MEASURES)
    )
    return join_weather_readings(
        demand,
        inputs.weather.select("station_id", "ts", *map(col_fn, columns)),
        inputs.series,
    )


def join_hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each demand row to the weather at the end of its hour. Duplicates are not averaged, so they fan out."""
    return join_demand_with_readings(
        Inputs(spark, data_dir), [*WEATHER_MEASURES, "conditions"]
    ).select(
        "series_id",
        "ts",
        "hour_ending",
        *DEMAND_MEASURES,
        "station_id",
        "matched",
        *WEATHER_MEASURES,
        "conditions",
    )


def resample_daily_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute maximum demand and weather values per series and calendar day, adding rows for missing dates.

    Hour 24 counts toward the next day. Weather is included only for hours that have a demand row.
    """
    inputs = Inputs(spark, data_dir)
    measures = ("temperature", "humidity")
    readings = inputs.weather.filter(is_on_the_hour("ts")).withColumn(
        "reading_date", to_date("ts")
    )
    daily_weather = pivot_hours(
        readings,
        ["station_id", "reading_date"],
        hour("ts"),
        {name: name for name in measures},
        "max(value)",
    )
    daily_demand = with_station_id(
        aggregate_calendar_days(inputs.demand), inputs.series
    )
    daily_max = join_station_days(
        daily_demand, daily_weather.drop("hour_mask"), "calendar_date"
    ).selectExpr(
        "series_id",
        "calendar_date",
        "n_rows",
        *(f"{name}_max" for name in DEMAND_MEASURES),
        *(
            f"array_max(filter({m}_hours, (_, hour) -> bit_get(hour_mask, hour) = 1)) AS {m}_max"
            for m in measures
        ),
    )
    return fill_missing_dates(daily_max, ["series_id"], "calendar_date").fillna(
        0, ["n_rows"]
    )


def unpivot_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each series' six hourly measures to long format, with `metric`, timestamp `ds` and value `y`."""
    inputs = Inputs(spark, data_dir)
    hourly = unpivot_reported_hours(
        build_daily_measures(inputs.demand, inputs.weather, inputs.series),
        HOURLY_MEASURES,
    )
    unpivoted = hourly.unpivot(
        ["series_id", "ts"], list(HOURLY_MEASURES), "metric", "y"
    )
    return unpivoted.select("series_id", "metric", col("ts").alias("ds"), "y")


def interpolate_weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station's history to a regular hourly grid, linearly interpolating missing readings.

    Duplicates are averaged first, so each station's window partition has at most one row per hour.
    """
    hourly = (
        Inputs(spark, data_dir)
        .weather.filter(is_on_the_hour("ts"))
        .groupBy("station_id", epoch_hour("ts").alias("hour"))
        .agg(*(avg(name).alias(name) for name in WEATHER_MEASURES))
    )
    interpolated = interpolate_linear(hourly, ["station_id"], "hour", WEATHER_MEASURES)
    return interpolated.select(
        "station_id", from_epoch_hour("hour").alias("ts"), *WEATHER_MEASURES, "n_filled"
    )


def _with_demand_columns(daily: DataFrame, extra_cols: dict[str, Column]) -> DataFrame:
    columns = {
        **hour_columns("demand", HOURS_ENDING),
        **hours_statistics("demand"),
        **extra_cols,
    }
    return daily.withColumns(columns).drop("demand_hours", "hour_mask")
