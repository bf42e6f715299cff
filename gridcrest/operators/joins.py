"""Joins that handle the data skew caused by one station serving a large share of all series.

The series and weather tables both grow with the data, so broadcast hints are only applied after a row count check.
Spark broadcasts automatically only when one side is below its size threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    ceil,
    coalesce,
    col,
    count,
    explode,
    hour,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    pmod,
    sequence,
    to_date,
    unix_date,
    when,
    xxhash64,
    year,
)

from gridcrest.functions.clock import (
    add_hours,
    hour_end,
    hour_ending,
    is_on_the_hour,
    from_utc_ntz,
)
from gridcrest.functions.hour_arrays import HOURS_ENDING, hour_mask
from gridcrest.operators.bundles import bundle, unbundle
from gridcrest.operators.profiles import (
    DEMAND_MEASURES,
    SERIES_DAY,
    SERIES_HOUR,
    WEATHER_MEASURES,
    filter_valid_hours,
)
from gridcrest.session import broadcast_if_small, checkpoint, estimate_num_partitions

ROWS_PER_SALT = 1000
SERIES_PER_COPY = 16


def with_station_id(rows: DataFrame, series: DataFrame) -> DataFrame:
    """Add each series' `station_id`, or null if it has no station or is missing from `series`."""
    return rows.join(series.select("series_id", "station_id"), "series_id", "left")


def join_station_days(
    days: DataFrame,
    station_days: DataFrame,
    date_column: str = "delivery_date",
    within: Sequence[str] = (),
) -> DataFrame:
    """Left-join `station_days`, keyed by `station_id` and `reading_date`, on the station and `date_column`.

    The join key is the epoch day rather than the date that `station_days` was grouped by. This forces a separate
    exchange on each side, which adaptive query execution (AQE) needs to split a hot station's skewed partitions.
    Inputs that are co-partitioned by the `within` columns are joined without a shuffle.
    """
    left = days.withColumn("day_no", unix_date(date_column))
    right = station_days.withColumn("day_no", unix_date("reading_date")).drop(
        "reading_date"
    )
    return left.join(right, [*within, "station_id", "day_no"], "left").drop("day_no")


def join_station_times(rows: DataFrame, station_times: DataFrame, ts: str) -> DataFrame:
    """Inner-join `station_times` on `station_id` and `ts`, using a derived join key as in `join_station_days`."""
    right = station_times.withColumn("instant", from_utc_ntz("ts")).drop("ts")
    return (
        rows.withColumn("instant", from_utc_ntz(ts))
        .join(right, ["station_id", "instant"])
        .drop("instant")
    )


def join_salted(
    rows: DataFrame,
    details: DataFrame,
    keys: Sequence[str],
    salt_from: str,
    how: str = "inner",
) -> DataFrame:
    """Join narrow `rows` to `details` on `keys`, salting each key with one salt value per `ROWS_PER_SALT` rows.

    AQE sizes partitions by input bytes, so it misses skew where a small input fans out to many wide rows.
    Only the details of skewed keys are replicated, and the partition count is fixed to prevent AQE coalescing.
    """
    salts = checkpoint(
        rows.groupBy(*keys).agg(ceil(count("*") / ROWS_PER_SALT).alias("n_salts"))
    )
    # Rows with a null join key never match, so they can go to any partition.
    salt = coalesce(pmod(xxhash64(salt_from), "n_salts"), xxhash64(salt_from))
    salted = rows.join(salts, list(keys), "left").withColumn("salt", salt)
    replicas = details.join(salts, list(keys)).withColumn(
        "salt", explode(sequence(lit(0), col("n_salts") - 1))
    )
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (
        side.drop("n_salts").repartition(n_partitions, *keys, "salt")
        for side in (salted, replicas)
    )
    return left.join(right.hint("merge"), [*keys, "salt"], how).drop("salt")


def join_weather_readings(
    hours: DataFrame, weather: DataFrame, series: DataFrame
) -> DataFrame:
    """Left-join each row from `filter_valid_hours` to all readings of its series' station at the hour's end, `ts`.

    Both sides are joined as daily bundles that include all their columns, so drop unneeded columns first.
    Partitioning by station and date spreads a hot station across partitions.
    """
    join_keys = ["station_id", "delivery_date"]
    delivery_date = to_date(add_hours("ts", lit(-1)))
    derived_columns = {
        "delivery_date": delivery_date,
        "reading_hour": hour_ending("ts"),
        "matched": lit(True),
    }
    readings = (
        weather.filter(is_on_the_hour("ts"))
        .withColumns(derived_columns)
        .drop("ts", "loaded_at")
    )
    # A day can span several bundles, so no single bundle shows that an hour is missing. Add a placeholder row per gap.
    gaps = (
        readings.groupBy(join_keys)
        .agg(hour_mask("reading_hour").alias("hour_mask"))
        .withColumn("reading_hour", explode(lit(list(HOURS_ENDING))))
        .filter(bit_get("hour_mask", "reading_hour") == 0)
        .drop("hour_mask")
    )
    n_partitions = estimate_num_partitions(
        hours.sparkSession, hours.count() + weather.count()
    )
    stations = broadcast_if_small(series.select("series_id", "station_id"))
    left = with_station_id(bundle(hours, SERIES_DAY), stations).repartition(
        n_partitions, *join_keys
    )
    right = bundle(
        readings.unionByName(gaps, allowMissingColumns=True), join_keys
    ).repartition(n_partitions, *join_keys)
    joined = unbundle(
        left.join(right.hint("merge"), join_keys, "left"),
        hours.drop(*SERIES_DAY).columns,
    )
    pairs = unbundle(
        joined, ["reading_hour", *readings.drop(*join_keys, "reading_hour").columns]
    )
    return (
        pairs.filter(
            isnull("reading_hour") | (col("reading_hour") == col("hour_ending"))
        )
        .withColumns({"ts": hour_end(), "matched": isnotnull("matched")})
        .drop("reading_hour")
    )


def colocate_by_station(
    demand: DataFrame, weather: DataFrame, series: DataFrame, n_partitions: int
) -> tuple[DataFrame, DataFrame]:
    """Co-partition each series and year of demand with its station's on-the-hour readings; `task` is the partition ID.

    Both inputs are shuffled once, as bundles. To avoid skew, a hot station's readings are replicated roughly once per
    `SERIES_PER_COPY` of its series.
    """
    stations = series.groupBy("series_id").agg(F.min("station_id").alias("station_id"))
    replica_counts = stations.groupBy("station_id").agg(
        ceil(count("*") / SERIES_PER_COPY).alias("n_copies")
    )
    base_partition = pmod(
        xxhash64("station_id", pmod(xxhash64("series_id"), "n_copies")),
        lit(n_partitions),
    )
    series_partitions = broadcast_if_small(
        stations.join(replica_counts, "station_id").select(
            "series_id", base_partition.alias("first_task")
        )
    )
    station_partitions = broadcast_if_small(
        series.join(series_partitions, "series_id")
        .select("station_id", "first_task")
        .distinct()
    )

    def repartition_rows(
        rows: DataFrame, day: Column, columns: Sequence[str]
    ) -> DataFrame:
        partition_id = pmod(col("first_task") + year(day), lit(n_partitions)).cast(
            "int"
        )
        bundles = bundle(rows.select(*columns, partition_id.alias("task")), ["task"])
        return unbundle(bundles.repartitionById(n_partitions, col("task")), columns)

    # Series without a station match no readings, so they can go to any partition.
    partition_or_hash = coalesce("first_task", F.hash("series_id"))
    hours = (
        filter_valid_hours(demand)
        .join(series_partitions, "series_id", "left")
        .withColumn("first_task", partition_or_hash)
    )
    readings = weather.filter(is_on_the_hour("ts")).join(
        station_partitions, "station_id"
    )
    return (
        repartition_rows(hours, col("delivery_date"), [*SERIES_HOUR, *DEMAND_MEASURES]),
        repartition_rows(
            readings, add_hours("ts", lit(-1)), ["station_id", "ts", *WEATHER_MEASURES]
        ),
    )


def join_as_of(
    rows: DataFrame, events: DataFrame, key: str, ts: str, value: str
) -> DataFrame:
    """Add the `value` of the key's latest event at or before each row's `ts`, breaking ties by the largest value.

    Instead of a range join, the distinct timestamps of rows and events are unioned into one timeline. Values are
    forward-filled within each hour and then across hours, so no window partition contains all of a key's rows.
    """
    timeline = (
        events.select(key, ts, value)
        .unionByName(rows.select(key, ts), allowMissingColumns=True)
        .groupBy(key, ts)
        .agg(F.max(value).alias(value))
        .withColumns({"day": to_date(ts), "hour": hour(ts)})
    )
    hour_keys = [key, "day", "hour"]
    earlier_hours = (
        Window.partitionBy(key)
        .orderBy("day", "hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_values = (
        timeline.groupBy(*hour_keys)
        .agg(max_by(value, when(isnotnull(value), col(ts))).alias("closing"))
        .select(
            *hour_keys,
            last("closing", ignorenulls=True).over(earlier_hours).alias("opening"),
        )
    )
    last_in_hour = last(value, ignorenulls=True).over(
        Window.partitionBy(*hour_keys).orderBy(ts)
    )
    filled = timeline.join(opening_values, hour_keys).select(
        key, ts, coalesce(last_in_hour, "opening").alias(value)
    )
    return rows.join(filled, [key, ts], "left")
