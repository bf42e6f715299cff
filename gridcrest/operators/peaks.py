"""Daily peaks, each year's top days, and the labels derived from them.

Every window is partitioned by series or zone and year, so a window partition has at most 366 rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    bit_count,
    bit_get,
    col,
    collect_list,
    desc_nulls_last,
    explode,
    expr,
    get,
    hour,
    isnotnull,
    isnull,
    least,
    lit,
    map_from_entries,
    row_number,
    sort_array,
    struct,
    to_date,
    try_element_at,
    when,
    year,
)

from gridcrest.functions.clock import add_hours, hour_end
from gridcrest.functions.hour_arrays import hour_mask
from gridcrest.operators.profiles import (
    SERIES_DAY,
    aggregate_calendar_days,
    demand_days,
    filter_demand_readings,
)

TOP_DAYS = 5
BAND_RADIUS = 3
# The clock hours that legacy labels mark as positive on a top day, regardless of its peak hour.
MIDNIGHT_BAND = (0, 21, 22, 23)


def with_day_peak(daily_df: DataFrame) -> DataFrame:
    """Add the maximum of `demand_hours` as `peak_demand`, and the first hour reaching it as `peak_hour`."""
    peak = array_max("demand_hours")
    return daily_df.withColumns(
        {
            "peak_demand": peak,
            "peak_hour": array_position("demand_hours", peak).cast("int"),
        }
    )


def daily_peaks(demand_df: DataFrame) -> DataFrame:
    """Return the peak demand, peak hour and non-null hour count for each series and day with demand data."""
    daily_df = with_day_peak(demand_days(filter_demand_readings(demand_df)))
    return daily_df.select(
        *SERIES_DAY, "peak_hour", "peak_demand", bit_count("hour_mask").alias("n_hours")
    )


def rank_days(
    daily_df: DataFrame,
    key: str = "series_id",
    peak: str = "peak_demand",
    day: str = "delivery_date",
) -> DataFrame:
    """Add `peak_year` and the day's 1-based `peak_rank` within that year, breaking ties by earliest date."""
    rank_window = Window.partitionBy(key, "peak_year").orderBy(
        desc_nulls_last(peak), day
    )
    return _with_peak_year(daily_df, day).withColumn(
        "peak_rank", row_number().over(rank_window)
    )


def top_days(
    daily_df: DataFrame, key: str = "series_id", k: int = TOP_DAYS
) -> DataFrame:
    """Return the `k` days with the highest `peak_demand` per key and year, including incomplete years."""
    return rank_days(daily_df, key).filter(col("peak_rank") <= k)


def label_top_days(
    daily_df: DataFrame,
    peak: str = "peak_demand",
    day: str = "delivery_date",
    k: int = TOP_DAYS,
) -> DataFrame:
    """Add `label`: 1 for the `k` highest non-null peaks per series and year, else 0."""
    is_top = (col("peak_rank") <= k) & isnotnull(peak)
    ranked_df = rank_days(daily_df, peak=peak, day=day)
    return ranked_df.withColumn("label", is_top.cast("int")).drop(
        "peak_year", "peak_rank"
    )


def with_band_centre(daily_df: DataFrame, k: int = TOP_DAYS) -> DataFrame:
    """Add `band_centre` to day profiles: the peak hour on top days, null otherwise."""
    labelled_df = label_top_days(with_day_peak(daily_df), k=k)
    return labelled_df.withColumn(
        "band_centre", when(col("label") == 1, col("peak_hour"))
    ).drop("label")


def peak_band_label(radius: int = BAND_RADIUS) -> Column:
    """Return 1 where `hour_ending` is within `radius` hours of its day's `band_centre`, else 0."""
    return when(F.abs(col("hour_ending") - col("band_centre")) <= radius, 1).otherwise(
        0
    )


def band_size(radius: int = BAND_RADIUS) -> Column:
    """Count a day's reported hours that `peak_band_label` marks as positive, without exploding to hourly rows."""
    band_mask_sql = f"shiftright(shiftleft({2 ** (2 * radius + 1) - 1}L, band_centre - 1), {radius})"
    return expr(f"coalesce(bit_count(hour_mask & {band_mask_sql}), 0)")


def get_midnight_band_hours(demand_df: DataFrame, k: int = TOP_DAYS) -> DataFrame:
    """Return the `series_id` and `ts` of positive legacy labels: fixed hours of the top *calendar* days."""
    labelled_df = label_top_days(
        aggregate_calendar_days(demand_df), peak="demand_max", day="calendar_date", k=k
    )
    return (
        labelled_df.filter(col("label") == 1)
        .withColumn("clock_hour", explode(lit(list(MIDNIGHT_BAND))))
        .filter(bit_get("hour_mask", "clock_hour") == 1)
        .select("series_id", hour_end("calendar_date", "clock_hour").alias("ts"))
    )


def with_midnight_labels(daily_df: DataFrame, demand_df: DataFrame) -> DataFrame:
    """Add `midnight_mask` to day profiles: a bitmask of positive legacy labels by hour ending, or null if none.

    Each series' few labelled days are collected into one row, so the join needn't reshuffle the profiles by date.
    """
    hour_start = add_hours("ts", lit(-1))
    masks_df = (
        get_midnight_band_hours(demand_df)
        .withColumns({"delivery_date": to_date(hour_start), "slot": hour(hour_start)})
        .groupBy(*SERIES_DAY)
        .agg(hour_mask("slot").alias("mask"))
        .groupBy("series_id")
        .agg(
            map_from_entries(collect_list(struct("delivery_date", "mask"))).alias(
                "masks"
            )
        )
    )
    mask = try_element_at("masks", col("delivery_date"))
    return (
        daily_df.join(masks_df, "series_id", "left")
        .withColumn("midnight_mask", mask)
        .drop("masks")
    )


def midnight_band_label() -> Column:
    """Return 1 where the bit for `hour_ending` is set in its day's `midnight_mask`, else 0."""
    return when(bit_get("midnight_mask", col("hour_ending") - 1) == 1, 1).otherwise(0)


def with_running_threshold(daily_df: DataFrame, k: int = TOP_DAYS) -> DataFrame:
    """Add `peak_to_beat`, the year's `k`-th highest prior peak, and `entered`, whether the day entered the top `k`.

    A new peak's candidate for rank n + 1 is the lesser of that peak and the current value at rank n. Each rank
    is the running maximum of its candidates, so `k` passes over one sorted window are enough.
    """
    prior_days_window = (
        Window.partitionBy("series_id", "peak_year")
        .orderBy("delivery_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_df = _with_peak_year(daily_df)
    candidate = col("peak_demand")
    for _ in range(k):
        daily_df = daily_df.withColumn(
            "peak_to_beat", F.max(candidate).over(prior_days_window)
        )
        candidate = when(
            isnotnull("peak_to_beat"), least("peak_demand", "peak_to_beat")
        )
    return daily_df.withColumn("entered", exceeds_threshold("peak_demand"))


def exceeds_threshold(peak: str) -> Column:
    """Check whether `peak` qualifies as a top day: it exceeds `peak_to_beat`, or there is no threshold yet."""
    return isnull("peak_to_beat") | (col(peak) > col("peak_to_beat"))


def collect_peak_records(daily_df: DataFrame, k: int = TOP_DAYS) -> DataFrame:
    """Collect all days that were ever in the top `k` into `records` per series and `peak_year`, highest first."""
    return (
        with_running_threshold(daily_df, k)
        .filter("entered")
        .groupBy("series_id", "peak_year")
        .agg(
            sort_array(
                collect_list(struct("peak_demand", "delivery_date")), asc=False
            ).alias("records")
        )
    )


def with_threshold_at_issue(
    forecasts_df: DataFrame, records_df: DataFrame, k: int = TOP_DAYS
) -> DataFrame:
    """Add the point-in-time `peak_to_beat` for the year of `delivery_date`, using only days before `issue_date`."""
    prior_records = F.filter(
        "records", lambda record: record["delivery_date"] < col("issue_date")
    )
    return (
        _with_peak_year(forecasts_df)
        .join(records_df, ["series_id", "peak_year"], "left")
        .withColumn("peak_to_beat", get(prior_records, k - 1)["peak_demand"])
        .drop("peak_year", "records")
    )


def _with_peak_year(df: DataFrame, day: str = "delivery_date") -> DataFrame:
    """Add `peak_year` only if it is missing, so that Spark can reuse an existing partitioning on it."""
    return df if "peak_year" in df.columns else df.withColumn("peak_year", year(day))
