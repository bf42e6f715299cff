"""A stream-to-stream join of demand and weather."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    to_date,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gridcrest.functions.clock import (
    EPOCH,
    hour_end,
    from_utc_ntz,
    timestamp_ntz_literal,
)
from gridcrest.operators.joins import join_salted
from gridcrest.operators.profiles import filter_valid_hours
from gridcrest.session import MAX_BROADCAST_ROWS, resolve_job_folder, session_settings
from gridcrest.sources.inputs import Inputs
from gridcrest.sources.tables import Table
from gridcrest.streaming.feeds import REPLAY_DELIVERIES, Arrivals, Feed, StagedFeed

# A demand row and a weather reading match only if they were loaded within this many hours of each other.
MATCH_HOURS = 72
# Watermark delay: how far out of `loaded_at` order a feed may be.
OUT_OF_ORDER_HOURS = 1
SERIES_PER_SHARD = 1000
ROUTE_SALTS = 32
# Each state partition writes one file per micro-batch and stores a few days of data for this many series.
SERIES_PER_STATE_PARTITION = 1000
MIN_STATE_PARTITIONS = 8
BUCKETS_PER_STATE_PARTITION = 4
# A whole micro-batch stays in state until the next one, so a replay is split into batches of about this size.
REPLAY_ROWS_PER_STATE_PARTITION = 250_000

JOINED_ROWS_SCHEMA = (
    "series_id bigint, ts timestamp_ntz, demand double, demand_loaded_at timestamp_ntz, "
    "weather_loaded_at timestamp_ntz, temperature double, humidity double"
)

# State row layout for both sides, with timestamps in microseconds. Pandas conflates NaN and null, so nulls are flagged.
_VALUE_FIELDS = [
    ("first", "f8"),
    ("second", "f8"),
    ("has_first", "?"),
    ("has_second", "?"),
]
_JOIN_KEY_FIELDS = [("station_id", "i8"), ("shard", "i4"), ("ts", "i8")]
_STATE_ROW_DTYPE = np.dtype(
    [
        *_JOIN_KEY_FIELDS,
        ("loaded_at", "i8"),
        ("series_id", "i8"),
        *_VALUE_FIELDS,
        ("is_reading", "?"),
        ("is_due", "?"),
    ]
)
_JOINED_SCHEMA = (
    "series_id bigint, ts bigint, demand_loaded_at bigint, weather_loaded_at bigint, matched boolean, demand double, "
    "temperature double, humidity double, has_demand boolean, has_temperature boolean, has_humidity boolean"
)
_MICROSECOND = dt.timedelta(microseconds=1)
_MATCH_WINDOW_MICROSECONDS = dt.timedelta(hours=MATCH_HOURS) // _MICROSECOND


class DemandWeatherJoin:
    """Stateful left join of demand to weather readings by station and hour, whichever side arrives first.

    Both feeds must arrive in `loaded_at` order. Watermarks then evict rows that can no longer match, and
    an unmatched demand row is emitted once, with null weather. To avoid hot join keys, a station with many
    series is split into shards, and its readings are replicated to each shard.

    Join keys are hashed into buckets, and each bucket's buffered rows form a single state store value. Per-row
    writes, lookups and evictions would cost many times more than the matching itself.
    """

    def __init__(
        self, series: DataFrame, folder: str, series_per_shard: int = SERIES_PER_SHARD
    ):
        self._spark = series.sparkSession
        self._folder = folder
        self._clock = Feed(self._spark, f"{folder}/clock", "loaded_at timestamp_ntz")
        # Buffered rows are keyed by shard, so shard assignments are fixed on the first run.
        self._shards = Table(self._spark, f"{folder}/station_shards")
        self._routes = Table(self._spark, f"{folder}/series_routes")
        if not self._routes.version():
            self._assign_shards(series, series_per_shard)
        self.state_partitions = max(
            MIN_STATE_PARTITIONS,
            self._routes.read().count() // SERIES_PER_STATE_PARTITION,
        )

    def start(
        self,
        demand: DataFrame,
        weather: DataFrame,
        state_partitions: int | None = None,
        **trigger: object,
    ) -> StreamingQuery:
        """Start the query from its checkpoint; `trigger` is passed to `DataStreamWriter.trigger`.

        `state_partitions` is fixed on the first run. Its default is based on the series count; raise it to allow for growth.
        """
        writer = self._joined(demand, weather).writeStream.option(
            "checkpointLocation", f"{self._folder}/progress"
        )
        partitions = state_partitions or self.state_partitions
        with session_settings(
            self._spark, {"spark.sql.shuffle.partitions": str(partitions)}
        ):
            return (writer.trigger(**trigger) if trigger else writer).start(
                f"{self._folder}/joined", "parquet"
            )

    def catch_up(self, demand: DataFrame, weather: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(demand, weather, availableNow=True).awaitTermination()

    def declare_complete(self, until: dt.datetime) -> None:
        """Send a heartbeat marking both feeds complete before `until`, so idle feeds don't stall the watermark."""
        self._clock.deliver(
            self._spark.range(1, numPartitions=1).select(
                timestamp_ntz_literal(until).alias("loaded_at")
            )
        )

    def result(self) -> DataFrame:
        return self._spark.read.schema(JOINED_ROWS_SCHEMA).parquet(
            f"{self._folder}/joined"
        )

    def _assign_shards(self, series: DataFrame, series_per_shard: int) -> None:
        """Assign each series to a shard. Series without a station can't match, so each gets its own shard."""
        n_shards = ceil(count("*") / series_per_shard).cast("int").alias("n_shards")
        self._shards.overwrite(
            series.dropna(subset="station_id").groupBy("station_id").agg(n_shards)
        )
        routes = join_salted(
            series,
            self._shards.read(),
            ["station_id"],
            salt_from="series_id",
            how="left",
        )
        shard = coalesce(pmod(F.hash("series_id"), "n_shards"), F.hash("series_id"))
        self._routes.overwrite(
            routes.select("series_id", "station_id", shard.alias("shard"))
        )

    def _joined(self, demand: DataFrame, weather: DataFrame) -> DataFrame:
        hourly_demand = with_routes(
            filter_valid_hours(demand).withColumn("ts", hour_end()), self._routes.read()
        )
        readings = weather.where(isnotnull("ts")).join(
            self._shards.read(), "station_id"
        )
        exploded_shards = explode(sequence(lit(0), col("n_shards") - 1)).alias("shard")
        # Readings never have a negative shard, so rows without a station match nothing.
        shard = when(
            isnull("station_id"), F.hash("series_id").bitwiseOR(-(2**31))
        ).otherwise(col("shard"))
        left = hourly_demand.withColumns(
            {"station_id": zeroifnull("station_id"), "shard": shard}
        ).selectExpr(
            "station_id",
            "shard",
            "ts",
            "loaded_at",
            "series_id",
            "demand AS first",
            "false AS is_reading",
        )
        right = readings.select(
            "station_id", exploded_shards, "ts", "loaded_at", "temperature", "humidity"
        )
        right = right.withColumnsRenamed({"temperature": "first", "humidity": "second"})
        right = right.withColumns({"series_id": lit(0), "is_reading": lit(True)})
        bucket_hash = F.hash("station_id", "shard", to_date("ts"))
        combined = (
            self._watermarked(left)
            .unionByName(self._watermarked(right), allowMissingColumns=True)
            .withColumns(
                {
                    "bucket": pmod(
                        bucket_hash,
                        lit(BUCKETS_PER_STATE_PARTITION * self.state_partitions),
                    ),
                    "is_due": ~col("is_reading"),
                    **{name: _to_microseconds(name) for name in ("ts", "loaded_at")},
                    **{f"has_{name}": isnotnull(name) for name in ("first", "second")},
                }
            )
        )
        joined = combined.groupBy("bucket").applyInPandasWithState(
            _join_bucket,
            _JOINED_SCHEMA,
            "held binary",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )

        def restore_nulls_and_nans(name: str) -> Column:
            return when(col(f"has_{name}"), coalesce(name, lit(np.nan))).alias(name)

        return joined.select(
            "series_id",
            _from_microseconds("ts").alias("ts"),
            restore_nulls_and_nans("demand"),
            _from_microseconds("demand_loaded_at").alias("demand_loaded_at"),
            when(col("matched"), _from_microseconds("weather_loaded_at")).alias(
                "weather_loaded_at"
            ),
            restore_nulls_and_nans("temperature"),
            restore_nulls_and_nans("humidity"),
        )

    def _watermarked(self, df: DataFrame) -> DataFrame:
        """Add a watermark to `df` that heartbeats from the clock feed advance without taking part in the join.

        Catalyst pushes a filter below the watermark unless it references the event-time column, so the filter
        that drops the heartbeats must reference `arrival`.
        """
        heartbeats = self._clock.stream().selectExpr("loaded_at", "true AS tick")
        return (
            df.unionByName(heartbeats, allowMissingColumns=True)
            .withColumn("arrival", from_utc_ntz("loaded_at"))
            .withWatermark("arrival", f"{OUT_OF_ORDER_HOURS} hours")
            .where(isnull("tick") | isnull("arrival"))
            .drop("tick")
        )


def with_routes(
    hourly_demand: DataFrame,
    routes: DataFrame,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left join each row to its series' route, avoiding skew from hot series.

    Adaptive query execution can't split skewed keys in a stateful stream. Routes are broadcast if they have at most
    `max_broadcast_rows` rows; otherwise the join is salted, with each route replicated `ROUTE_SALTS` times.
    """
    if routes.count() <= max_broadcast_rows:
        return hourly_demand.join(broadcast(routes), "series_id", "left")
    salted_demand = hourly_demand.withColumn(
        "salt", pmod(F.hash("ts", "loaded_at", "demand"), lit(ROUTE_SALTS))
    )
    salted_routes = routes.withColumn(
        "salt", explode(sequence(lit(0), lit(ROUTE_SALTS - 1)))
    )
    return salted_demand.join(
        salted_routes.hint("merge"), ["series_id", "salt"], "left"
    ).drop("salt")


def stream_demand_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay demand and weather as two streams, joining rows of the same station and hour loaded within 72 hours."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_job_folder(spark, "stream_demand_weather_join")
    readings = inputs.weather.select(
        "station_id", "ts", "temperature", "humidity", "loaded_at"
    )
    join = DemandWeatherJoin(inputs.series, folder)
    arrivals = Arrivals.of("loaded_at", inputs.demand, readings)
    n_batches = REPLAY_DELIVERIES + arrivals.rows // (
        REPLAY_ROWS_PER_STATE_PARTITION * join.state_partitions
    )
    batch_boundaries = arrivals.starts(n_batches)[1:]
    demand = StagedFeed(
        inputs.demand, "loaded_at", batch_boundaries, f"{folder}/demand"
    )
    weather = StagedFeed(readings, "loaded_at", batch_boundaries, f"{folder}/weather")
    for batch_index in range(n_batches):
        demand.release(batch_index)
        weather.release(batch_index)
        if batch_index == len(batch_boundaries):
            join.declare_complete(
                arrivals.last + dt.timedelta(hours=MATCH_HOURS + OUT_OF_ORDER_HOURS + 1)
            )
        join.catch_up(demand.stream(), weather.stream())
    return join.result()


def _join_bucket(
    _: tuple, batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Join a bucket's new rows with each other and with its buffered rows, and evict rows that can no longer match.

    `is_due` marks demand rows that have not been emitted yet.
    """
    buffered_rows = np.frombuffer(
        state.get[0] if state.exists else b"", _STATE_ROW_DTYPE
    )
    new_rows = (
        np.rec.fromarrays(
            [batch[name] for name in _STATE_ROW_DTYPE.names], _STATE_ROW_DTYPE
        )
        for batch in batches
    )
    rows = np.concatenate([buffered_rows, *new_rows])
    join_keys = pd.DataFrame({name: rows[name] for name, _ in _JOIN_KEY_FIELDS})
    join_sides = (
        join_keys[rows["is_reading"] == is_reading].reset_index()
        for is_reading in (False, True)
    )
    demand_idx, weather_idx = (
        pd.merge(*join_sides, on=list(join_keys))[["index_x", "index_y"]].to_numpy().T
    )
    in_window = (
        np.abs(rows["loaded_at"][demand_idx] - rows["loaded_at"][weather_idx])
        <= _MATCH_WINDOW_MICROSECONDS
    )
    is_new_match = in_window & (
        np.maximum(demand_idx, weather_idx) >= len(buffered_rows)
    )
    demand_idx = demand_idx[is_new_match]
    weather_idx = weather_idx[is_new_match]
    rows["is_due"][demand_idx] = False

    expiry_ms = (rows["loaded_at"] + _MATCH_WINDOW_MICROSECONDS) // 1000 + 1
    is_retained = expiry_ms > state.getCurrentWatermarkMs()
    if is_retained.any():
        state.update((rows.compress(is_retained).tobytes(),))
        state.setTimeoutTimestamp(int(expiry_ms[is_retained].min()))
    else:
        state.remove()
    unmatched_idx = np.flatnonzero(rows["is_due"] & ~is_retained)
    if len(demand_idx) or len(unmatched_idx):
        matched = np.arange(len(demand_idx) + len(unmatched_idx)) < len(demand_idx)
        yield _build_joined_rows(
            rows.take(np.append(demand_idx, unmatched_idx)),
            rows.take(np.append(weather_idx, unmatched_idx)),
            matched,
        )


def _build_joined_rows(
    demand_rows: np.ndarray, weather_rows: np.ndarray, matched: np.ndarray
) -> pd.DataFrame:
    """Build output rows in `_JOINED_SCHEMA`; `weather_rows` are valid only where `matched` is true."""
    return pd.DataFrame(
        {
            "series_id": demand_rows["series_id"],
            "ts": demand_rows["ts"],
            "demand_loaded_at": demand_rows["loaded_at"],
            "weather_loaded_at": weather_rows["loaded_at"],
            "matched": matched,
            "demand": demand_rows["first"],
            "temperature": weather_rows["first"],
            "humidity": weather_rows["second"],
            "has_demand": demand_rows["has_first"],
            "has_temperature": weather_rows["has_first"] & matched,
            "has_humidity": weather_rows["has_second"] & matched,
        }
    )


def _to_microseconds(time: str) -> Column:
    return call_function(
        "div", col(time) - timestamp_ntz_literal(EPOCH), lit(_MICROSECOND)
    )


def _from_microseconds(micros_col: str) -> Column:
    return timestamp_ntz_literal(EPOCH) + lit(_MICROSECOND) * col(micros_col)
