"""Zone loads: the latest demand of a zone's series, summed by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct

from gridcrest.functions.clock import hour_end
from gridcrest.operators.peaks import top_days
from gridcrest.operators.profiles import unpivot_hours
from gridcrest.operators.versions import current_days, day_versions

ZONE_SERIES = ("zone_id", "series_id")


def build_zone_series_days(demand_df: DataFrame) -> DataFrame:
    """Return one row per zone, series and day with the latest demand for each hour."""
    return current_days(day_versions(demand_df, ZONE_SERIES), ZONE_SERIES)


def aggregate_zone_hours(series_days_df: DataFrame) -> DataFrame:
    """Return the total demand and series count per zone and hour. Map-side aggregation avoids skew from large zones."""
    return (
        unpivot_hours(series_days_df, ["demand"])
        .filter(isnotnull("demand"))
        .groupBy("zone_id", "delivery_date", "hour_ending")
        .agg(F.sum("demand").alias("zone_demand"), count("*").alias("n_series"))
        .withColumn("ts", hour_end())
    )


def find_zone_peaks(series_days_df: DataFrame) -> DataFrame:
    """Return the peak hour of each of a zone's top days per year, breaking ties by earliest hour."""
    peak = F.max(
        struct(
            "zone_demand",
            (-col("hour_ending")).alias("earliness"),
            "hour_ending",
            "n_series",
        )
    )
    daily_df = (
        aggregate_zone_hours(series_days_df)
        .groupBy("zone_id", "delivery_date")
        .agg(peak.alias("peak"))
    )
    return top_days(
        daily_df.withColumn("peak_demand", col("peak.zone_demand")), key="zone_id"
    ).selectExpr(
        "zone_id",
        "peak_year",
        "peak_rank",
        "delivery_date",
        "peak.hour_ending AS peak_hour",
        "peak.zone_demand",
        "peak.n_series",
    )
