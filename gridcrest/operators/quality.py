"""Data quality: null profiling, demand row validation, coverage and gap detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    isnotnull,
    isnull,
    lag,
    lit,
    map_from_entries,
    posexplode,
    struct,
    try_divide,
    try_element_at,
    when,
)

from gridcrest.functions.clock import day_start_hour, from_epoch_hour
from gridcrest.functions.hour_arrays import HOURS_PER_DAY, hour_mask
from gridcrest.operators.profiles import SERIES_DAY, SERIES_HOUR, filter_demand_readings
from gridcrest.session import MAX_BROADCAST_ROWS, broadcast_if_small, checkpoint

SPARSE_THRESHOLD = 0.8


def profile_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its null count and null fraction, computed in a single pass."""
    counts_df = df.agg(
        count("*").alias("n_rows"), *(count(name).alias(name) for name in columns)
    )
    return (
        counts_df.unpivot("n_rows", list(columns), "column_name", "n_values")
        .select(
            "column_name", "n_rows", (col("n_rows") - col("n_values")).alias("n_null")
        )
        .withColumn("null_fraction", try_divide("n_null", "n_rows"))
    )


def presence(name: str) -> Column:
    """Replace non-null values with true, which preserves the column's nulls at minimal shuffle size."""
    return when(isnotnull(name), True).alias(name)


def drop_sparse_columns(
    df: DataFrame,
    columns: Sequence[str],
    threshold: float = SPARSE_THRESHOLD,
    outline: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Drop the `columns` with a null fraction of at least `threshold`; also return the profile with a `kept` flag.

    If given, `outline` is profiled instead of `df`. It must have the same rows, with the `presence` of each column.
    """
    should_keep = coalesce(col("null_fraction") < threshold, lit(False))
    profile_df = checkpoint(
        profile_nulls(df if outline is None else outline, columns).withColumn(
            "kept", should_keep
        )
    )
    sparse_cols = [row.column_name for row in profile_df.collect() if not row.kept]
    return df.drop(*sparse_cols), profile_df


def validate_demand(demand_df: DataFrame, series_df: DataFrame) -> DataFrame:
    """Add a rejection `reason` to all but one valid row per series and hour. Requires a stable, unique `row_id`.

    Deduplication keeps the latest version. It uses a partial aggregate rather than a window and joins back only
    duplicated hours, so a heavily duplicated hour never skews a single task. Only days with more rows than
    hours are checked for duplicates, and rows are joined by day, which keeps the shuffles small.
    """
    version = struct("loaded_at", "demand", "market_demand", "row_id")
    has_duplicates = (count("*") > bit_count(hour_mask("hour_ending"))).alias(
        "has_repeats"
    )
    duplicate_days_df = (
        filter_demand_readings(demand_df)
        .groupBy(*SERIES_DAY)
        .agg(has_duplicates)
        .filter("has_repeats")
        .drop("has_repeats")
    )
    duplicate_hours_df = (
        filter_demand_readings(demand_df)
        .join(broadcast_if_small(duplicate_days_df), list(SERIES_DAY), "left_semi")
        .groupBy(*SERIES_HOUR)
        .agg(F.max(version).alias("winner"), count("*").alias("n_versions"))
        .filter(col("n_versions") > 1)
    )
    latest_by_hour = map_from_entries(
        collect_list(struct("hour_ending", "winner"))
    ).alias("winners")
    latest_df = broadcast_if_small(
        duplicate_hours_df.groupBy(*SERIES_DAY).agg(latest_by_hour),
        MAX_BROADCAST_ROWS // HOURS_PER_DAY,
    )
    known_series_df = series_df.select("series_id", lit(True).alias("is_listed"))
    matches_latest = expr(
        "demand = winner.demand AND market_demand <=> winner.market_demand"
    )
    reason = (
        when(isnull("delivery_date"), "no_date")
        .when(
            isnull("hour_ending") | ~col("hour_ending").between(1, HOURS_PER_DAY),
            "bad_hour",
        )
        .when(isnull("is_listed"), "unknown_series")
        .when(isnull("demand"), "no_demand")
        .when(
            col("row_id") != col("winner.row_id"),
            when(matches_latest, "repeat").otherwise("superseded"),
        )
    )
    return (
        demand_df.join(known_series_df, "series_id", "left")
        .join(latest_df, list(SERIES_DAY), "left")
        .withColumn("winner", try_element_at("winners", col("hour_ending")))
        .select(*demand_df.columns, reason.alias("reason"))
        .drop("row_id")
    )


def compute_download_coverage(
    expected_df: DataFrame, daily_df: DataFrame, files_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Compare each period's `expected_hours` with its total `hours` in `daily_df`, and count its downloaded files."""
    known_hours_df = daily_df.groupBy(*keys).agg(
        F.sum("hours").cast("int").alias("known_hours")
    )
    file_counts_df = files_df.groupBy(*keys).agg(
        count("*").cast("int").alias("n_files")
    )
    status = (
        when(col("known_hours") == 0, "missing")
        .when(col("known_hours") == col("expected_hours"), "complete")
        .otherwise("incomplete")
    )
    coverage_df = expected_df.join(known_hours_df, keys, "left").join(
        file_counts_df, keys, "left"
    )
    return coverage_df.fillna(0, ["known_hours", "n_files"]).withColumn(
        "status", status
    )


def find_demand_gaps(demand_df: DataFrame) -> DataFrame:
    """Return each maximal run of missing hours between two demand readings of a series.

    Each day is aggregated to a bitmask of its hours with demand. Only days that are incomplete or follow a gap
    are exploded back into hours.
    """
    date_window = Window.partitionBy("series_id").orderBy("delivery_date")
    prev_known_hour = lag(day_start_hour() + col("last_hour")).over(date_window)
    candidate_days_df = (
        filter_demand_readings(demand_df)
        .groupBy(*SERIES_DAY)
        .agg(
            hour_mask("hour_ending").alias("known"),
            F.max("hour_ending").alias("last_hour"),
        )
        .withColumns({"day_start": day_start_hour(), "previous": prev_known_hour})
        .filter(
            (bit_count("known") < HOURS_PER_DAY) | (col("previous") < col("day_start"))
        )
    )
    known_hours_sql = "transform(filter(sequence(1, 24), hour -> bit_get(known, hour) = 1), hour -> day_start + hour)"
    return (
        candidate_days_df.withColumn(
            "hours", expr(f"array_prepend({known_hours_sql}, previous)")
        )
        .select("series_id", "hours", posexplode("hours").alias("place", "before"))
        .withColumn("after", get("hours", col("place") + 1))
        .filter(col("after") - col("before") > 1)
        .select(
            "series_id",
            from_epoch_hour(col("before") + 1).alias("first_missing"),
            from_epoch_hour(col("after") - 1).alias("last_missing"),
            (col("after") - col("before") - 1).alias("n_hours"),
        )
    )
