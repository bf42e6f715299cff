"""Jobs that analyse historical peaks: top days, timing, temperature response and each series' contribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    floor,
    get,
    isnotnull,
    lit,
    map_from_entries,
    median,
    struct,
    try_divide,
    try_element_at,
    year,
)

from gridcrest.functions.clock import calendar_features
from gridcrest.functions.hour_arrays import HOURS_PER_DAY, known_hours
from gridcrest.operators.clustering import cluster_shapes
from gridcrest.operators.joins import join_salted, join_station_days, with_station_id
from gridcrest.operators.peaks import (
    TOP_DAYS,
    daily_peaks,
    label_top_days,
    top_days,
    with_day_peak,
    with_running_threshold,
)
from gridcrest.operators.profiles import (
    SERIES_DAY,
    aggregate_daily_max_temperature,
    demand_days,
    filter_demand_readings,
)
from gridcrest.operators.zones import find_zone_peaks, build_zone_series_days
from gridcrest.session import checkpoint, resolve_job_folder, estimate_num_partitions
from gridcrest.sources.inputs import Inputs
from gridcrest.sources.tables import Table

TEMPERATURE_BIN_DEGREES = 2


def top_days_per_year(
    spark: SparkSession, data_dir: str, peaks: int = TOP_DAYS
) -> DataFrame:
    """Return the highest-demand days per series and year (five by default), with the hour of each peak."""
    return top_days(daily_peaks(Inputs(spark, data_dir).demand), k=peaks).select(
        "series_id",
        "peak_year",
        "peak_rank",
        "delivery_date",
        "peak_hour",
        "peak_demand",
        "n_hours",
    )


def running_peak_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's year-to-date top-five threshold, and whether the day entered and remained in the top five."""
    days = label_top_days(
        with_running_threshold(daily_peaks(Inputs(spark, data_dir).demand))
    )
    return days.select(
        *SERIES_DAY,
        "peak_demand",
        "peak_to_beat",
        "entered",
        (col("label") == 1).alias("stayed"),
    )


def peak_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily peaks and top-five peaks by month, by weekday and by hour."""
    days = label_top_days(daily_peaks(Inputs(spark, data_dir).demand))
    return (
        days.withColumns(calendar_features("delivery_date"))
        .unpivot("label", ["month", "weekday", "peak_hour"], "dimension", "bucket")
        .groupBy("dimension", "bucket")
        .agg(
            count("*").alias("n_days"),
            F.sum("label").alias("n_top_days"),
            avg("label").alias("top_rate"),
        )
    )


def temperature_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each series' daily peaks and top days by daily maximum temperature, in two-degree bins."""
    inputs = Inputs(spark, data_dir)
    days = label_top_days(with_station_id(daily_peaks(inputs.demand), inputs.series))
    temp_bin = floor(col("heat") / TEMPERATURE_BIN_DEGREES) * TEMPERATURE_BIN_DEGREES
    return (
        join_station_days(days, aggregate_daily_max_temperature(inputs.weather))
        .filter(isnotnull("heat"))
        .groupBy("series_id", temp_bin.cast("int").alias("temp_bin"))
        .agg(
            count("*").alias("n_days"),
            F.sum("label").alias("n_top_days"),
            avg("peak_demand").alias("mean_peak"),
            median("peak_demand").alias("median_peak"),
            F.max("peak_demand").alias("max_peak"),
        )
    )


def zone_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's five peak hours per year, on distinct days, using the latest demand readings of its series."""
    inputs = Inputs(spark, data_dir)
    peaks = find_zone_peaks(build_zone_series_days(inputs.demand)).join(
        inputs.zones, "zone_id", "left"
    )
    return peaks.select(
        "zone_id",
        "peak_year",
        "peak_rank",
        "zone_name",
        "delivery_date",
        "peak_hour",
        "zone_demand",
        "n_series",
    )


def series_peak_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' share of zone load in the year's five peak hours, which timely alerts can help reduce."""
    days = checkpoint(build_zone_series_days(Inputs(spark, data_dir).demand))
    peaks = (
        find_zone_peaks(days)
        .groupBy("zone_id", "peak_year")
        .agg(
            map_from_entries(collect_list(struct("delivery_date", "peak_hour"))).alias(
                "peak_hours"
            ),
            F.sum("zone_demand").alias("zone_total"),
        )
    )
    demand_at_peak = get(
        "demand_hours", try_element_at("peak_hours", col("delivery_date")) - 1
    )
    days = days.withColumn("peak_year", year("delivery_date"))
    return (
        join_salted(
            days, peaks, ["zone_id", "peak_year"], salt_from="series_id", how="left"
        )
        .groupBy("zone_id", "peak_year", "series_id", "zone_total")
        .agg(
            count(demand_at_peak).cast("int").alias("n_peak_hours"),
            coalesce(F.sum(demand_at_peak), lit(0.0)).alias("coincident_demand"),
        )
        .withColumn("share", try_divide("coincident_demand", "zone_total"))
        .drop("zone_total")
    )


def load_shape_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster all complete days into six load shapes, to show which shapes are associated with peaks.

    A load shape is a day's 24 hourly values divided by its peak. Writes centroids and cluster sizes to `shape_centres`.
    """
    demand = Inputs(spark, data_dir).demand
    days = with_day_peak(demand_days(filter_demand_readings(demand)))
    num_partitions = estimate_num_partitions(spark, demand.count())
    # Each clustering iteration reads the partitions from the labelling shuffle, so a large history needs more of them.
    if num_partitions > spark.sparkContext.defaultParallelism:
        days = days.repartition(num_partitions, "series_id")
    days = label_top_days(days)
    shapes = days.filter(
        (known_hours("demand_hours") == HOURS_PER_DAY) & (col("peak_demand") > 0)
    ).select(
        *SERIES_DAY,
        (col("label") == 1).alias("is_top_day"),
        expr("transform(demand_hours, demand -> demand / peak_demand) AS shape"),
    )
    clustered, centroids = cluster_shapes(checkpoint(shapes))
    Table(
        spark,
        f"{resolve_job_folder(spark, 'load_shape_clusters', output_dir)}/shape_centres",
    ).overwrite(centroids)
    return clustered.drop("shape")
