"""Day profiles: hourly rows pivoted into one row per day with an hour array per measure.

Nearly every job starts here. The pivot uses partial aggregation, so duplicates of a hot series are combined
map-side, and all downstream shuffles, windows and joins process days instead of hours. The result has at most
one row per series or station and calendar day, which bounds the size of every downstream window and group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    hour,
    isnotnull,
    lit,
    posexplode,
    sequence,
    to_date,
)

from gridcrest.functions.clock import add_hours, hour_end, is_on_the_hour
from gridcrest.functions.hour_arrays import HOURS_PER_DAY, hour_mask, hours_statistics

SERIES_DAY = ("series_id", "delivery_date")
SERIES_HOUR = (*SERIES_DAY, "hour_ending")
DEMAND_MEASURES = ("market_demand", "demand")
WEATHER_MEASURES = ("temperature", "dew_point", "humidity", "pressure")
HOURLY_MEASURES = (*DEMAND_MEASURES, *WEATHER_MEASURES)
# The measures available in weather forecasts, keyed by the prefix of their daily features.
FORECAST_WEATHER = {"temp": "temperature", "hum": "humidity", "press": "pressure"}


def filter_valid_hours(demand_df: DataFrame) -> DataFrame:
    """Keep rows with a non-null delivery date and an hour ending from 1 to 24."""
    return demand_df.filter(
        isnotnull("delivery_date") & col("hour_ending").between(1, HOURS_PER_DAY)
    )


def filter_demand_readings(demand_df: DataFrame) -> DataFrame:
    """Keep rows with a valid date and hour and a non-null demand."""
    return filter_valid_hours(demand_df).filter(isnotnull("demand"))


def pivot_hours(
    df: DataFrame,
    keys: Sequence[str],
    slot: Column,
    measures: Mapping[str, str],
    aggregate: str = "avg(value)",
    within: Sequence[str] = (),
) -> DataFrame:
    """Pivot to one row per `keys`, with an hour array `<prefix>_hours` for each `prefix: column` in `measures`.

    `slot` is a row's array index, 0 to 23, and `aggregate` is the SQL aggregate applied to `value` in each slot.
    Bit `slot` of `hour_mask` is set if the slot had any row, even an all-null one. If the input is already
    partitioned by the `within` columns, they are added to the grouping keys to avoid another shuffle.
    """
    keys = [*keys, *within]
    slots_sql = ", ".join(
        f"{aggregate} FILTER (WHERE slot = {i})" for i in range(HOURS_PER_DAY)
    )
    hour_array = expr(f"array({slots_sql})")
    mask = hour_mask("slot").alias("hour_mask")
    df = df.withColumn("slot", slot)
    if len(measures) == 1:
        [(prefix, column)] = measures.items()
        return (
            df.withColumn("value", col(column))
            .groupBy(*keys)
            .agg(hour_array.alias(f"{prefix}_hours"), mask)
        )
    # In wide format, several measures make the aggregate too large for codegen. Long format runs twice as fast.
    stacked_df = df.select(
        "*", posexplode(array(*measures.values())).alias("measure", "value")
    )
    array_exprs = [
        expr(f"first(hours) FILTER (WHERE measure = {i}) AS {p}_hours")
        for i, p in enumerate(measures)
    ]
    per_measure_df = stacked_df.groupBy(*keys, "measure").agg(
        hour_array.alias("hours"), mask
    )
    # Repartitioning by the leading key lets downstream joins and windows on that key avoid a shuffle.
    partitioned_df = per_measure_df if within else per_measure_df.repartition(keys[0])
    return partitioned_df.groupBy(*keys).agg(
        *array_exprs, bit_or("hour_mask").alias("hour_mask")
    )


def merge_hour_arrays(
    daily_df: DataFrame, keys: Sequence[str], aggregate: str
) -> DataFrame:
    """Merge `demand_hours` element-wise across rows with the same `keys`, aggregating each non-null `value`."""
    slots_df = daily_df.select(
        "*", posexplode("demand_hours").alias("slot", "demand")
    ).filter(isnotnull("demand"))
    return pivot_hours(
        slots_df, keys, col("slot"), {"demand": "demand"}, aggregate
    ).drop("hour_mask")


def unpivot_hours(daily_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Explode each delivery day into 24 rows with `hour_ending`, `ts` and each `<measure>_hours` as `<measure>`."""
    return (
        daily_df.withColumn(
            "hour_ending", explode(sequence(lit(1), lit(HOURS_PER_DAY)))
        )
        .withColumns(
            {name: expr(f"get({name}_hours, hour_ending - 1)") for name in measures}
        )
        .withColumn("ts", hour_end())
        .drop(*(f"{name}_hours" for name in measures))
    )


def unpivot_reported_hours(
    daily_df: DataFrame, measures: Sequence[str] = ()
) -> DataFrame:
    """Apply `unpivot_hours` and keep only the hours that had a source row."""
    return unpivot_hours(daily_df, measures).filter(
        bit_get("hour_mask", col("hour_ending") - 1) == 1
    )


def demand_days(
    demand_df: DataFrame,
    measures: Sequence[str] = ("demand",),
    within: Sequence[str] = (),
) -> DataFrame:
    """Pivot demand to one row per series and delivery date, keeping all-null days and averaging duplicates."""
    slot = col("hour_ending") - 1
    return pivot_hours(
        filter_valid_hours(demand_df),
        SERIES_DAY,
        slot,
        {m: m for m in measures},
        within=within,
    )


def pivot_forecast_days(
    forecasts_df: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Pivot to one row per `keys` and forecast day, taking each hour's first non-null demand by `order_by`."""
    return pivot_hours(
        filter_demand_readings(forecasts_df),
        [*keys, "delivery_date"],
        col("hour_ending") - 1,
        {"demand": "demand"},
        aggregate=f"min_by(value, {order_by})",
    )


def weather_days(
    readings_df: DataFrame,
    keys: Sequence[str] = ("station_id",),
    ts_col: str = "ts",
    mean_includes_max: bool = False,
) -> DataFrame:
    """Pivot temperature, humidity and pressure by clock hour and add their statistics per `keys` and `reading_date`."""
    valid_df = readings_df.filter(
        isnotnull(ts_col) & coalesce(*FORECAST_WEATHER.values()).isNotNull()
    )
    dated_df = valid_df.withColumn("reading_date", to_date(ts_col))
    daily_df = pivot_hours(
        dated_df, [*keys, "reading_date"], hour(ts_col), FORECAST_WEATHER
    ).drop("hour_mask")
    for prefix in FORECAST_WEATHER:
        daily_df = daily_df.withColumns(hours_statistics(prefix, mean_includes_max))
    return daily_df


def pivot_weather_by_hour_ending(
    weather_df: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Pivot on-the-hour readings by hour ending to match demand, so midnight is hour 24 of the previous day."""
    readings_df = weather_df.filter(is_on_the_hour("ts")).withColumn(
        "hour_start", add_hours("ts", lit(-1))
    )
    return pivot_hours(
        readings_df.withColumn("reading_date", to_date("hour_start")),
        ["station_id", "reading_date"],
        hour("hour_start"),
        {name: name for name in WEATHER_MEASURES},
        within=within,
    ).drop("hour_mask")


def aggregate_daily_max_temperature(weather_df: DataFrame) -> DataFrame:
    """Return the maximum temperature reading as `heat` per station and `reading_date`."""
    return (
        weather_df.filter(isnotnull("ts") & isnotnull("temperature"))
        .groupBy("station_id", to_date("ts").alias("reading_date"))
        .agg(F.max("temperature").alias("heat"))
    )


def aggregate_calendar_days(demand_df: DataFrame) -> DataFrame:
    """Return row counts and maximum readings per series and `calendar_date`, the date on which an hour ends.

    Here `hour_mask` is indexed by clock hour.
    """
    return (
        filter_valid_hours(demand_df)
        .groupBy(
            "series_id",
            expr("date_add(delivery_date, int(hour_ending = 24)) AS calendar_date"),
        )
        .agg(
            count("*").alias("n_rows"),
            *(F.max(name).alias(f"{name}_max") for name in DEMAND_MEASURES),
            hour_mask("hour_ending % 24").alias("hour_mask"),
        )
    )
