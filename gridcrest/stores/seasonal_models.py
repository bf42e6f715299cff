"""Persisted trend and seasonality models, and the partial sums used to update them incrementally."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, lit, to_date, xxhash64

from gridcrest.functions.clock import add_hours, timestamp_ntz_literal
from gridcrest.operators.features import build_daily_measures
from gridcrest.operators.joins import colocate_by_station, join_salted
from gridcrest.operators.profiles import (
    HOURLY_MEASURES,
    SERIES_DAY,
    SERIES_HOUR,
    filter_valid_hours,
)
from gridcrest.operators.seasonal import (
    MODEL_FIELDS,
    PARTIAL_SUMS,
    SUM_KEY,
    revise_sums,
    solve_sums,
    stack_measures,
    sum_days,
)
from gridcrest.session import broadcast_if_small, checkpoint, estimate_num_partitions
from gridcrest.sources.tables import PrepartitionedTable, Table
from gridcrest.stores.incremental import Touched
from gridcrest.stores.provenance import Stage

_MODEL_KEY = ["series_id", "metric"]


class _IncrementalTable:
    """A history table split into processed and new rows at the last update's high-water mark, if there is one.

    `extent` holds the current row count and latest load time. The `new` rows are found in a single scan of the `keys`
    and `loaded_at` columns. The total row count comes from the file footers.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], prev_extent: dict | None):
        n_processed, loaded_until = (
            (prev_extent["rows"], prev_extent["loaded_until"])
            if prev_extent
            else (None, str(dt.datetime.min))
        )
        self.rows = rows
        self.was_known = col("loaded_at") <= timestamp_ntz_literal(
            dt.datetime.fromisoformat(loaded_until)
        )
        self.new = (
            checkpoint(rows.filter(~self.was_known).select(*keys, "loaded_at"))
            if prev_extent
            else rows
        )
        n_new, max_loaded_at = self.new.agg(count("*"), F.max("loaded_at")).first()
        self.extent = {
            "rows": rows.count(),
            "loaded_until": str(max_loaded_at or loaded_until),
        }
        self.has_only_grown = self.extent["rows"] - n_new == n_processed


class SeasonalModelStore:
    """Stores a model for each series and measure, along with its partial sums by year.

    Sums and models carry a fingerprint of their input days, so only those whose inputs changed are recomputed.
    `fit_no` identifies the update that fitted a model.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.sums = PrepartitionedTable(
            spark, f"{path}/sums", PARTIAL_SUMS, col("year")
        )
        model_schema = (
            f"series_id bigint, {MODEL_FIELDS}, fingerprint bigint, fit_no int"
        )
        self._models = Table(spark, f"{path}/models", model_schema)
        self._stations = Table(
            spark, f"{path}/stations", "series_id bigint, station_id bigint"
        )
        self._stage = Stage(
            spark, path, "update", [self.sums, self._models, self._stations]
        )

    def is_new(self) -> bool:
        return not self._models.version()

    def update(self, demand: DataFrame, weather: DataFrame, series: DataFrame) -> None:
        """Process the history rows loaded since the last update, reading values only for the affected days.

        A new store aggregates the full history. If the last update was interrupted, or rows with earlier load times
        were added or deleted, the full history is compared with the stored sums instead.
        """
        prev_inputs = self._stage.record().get("made_from", {})
        stations = self._stations.conform(series)
        demand_table = _IncrementalTable(demand, SERIES_HOUR, prev_inputs.get("demand"))
        weather_table = _IncrementalTable(
            weather, ["station_id", "ts"], prev_inputs.get("weather")
        )

        def run_update() -> None:
            if demand_table.has_only_grown and weather_table.has_only_grown:
                self._take_in(demand_table, weather_table, stations)
            elif self.sums.version():
                self.refresh(build_daily_measures(demand, weather, stations))
            else:
                self._fill(
                    demand,
                    weather,
                    stations,
                    demand_table.extent["rows"] + weather_table.extent["rows"],
                )
            self._stations.overwrite(stations)

        stations_hash = stations.agg(
            bit_xor(xxhash64("series_id", "station_id"))
        ).first()[0]
        self._stage.ensure(
            {
                "demand": demand_table.extent,
                "weather": weather_table.extent,
                "stations": stations_hash,
            },
            run_update,
        )

    def revise(self, before: DataFrame, after: DataFrame) -> None:
        """Replace the `before` rows of `build_daily_measures` with the `after` rows. Only changed days are needed."""
        revised_sums = revise_sums(
            self.sums.read(),
            *(stack_measures(days, HOURLY_MEASURES) for days in (before, after)),
        )
        self.sums.replace_groups(checkpoint(revised_sums), SUM_KEY)
        self._solve()

    def refresh(self, days: DataFrame) -> None:
        """Sync the store to exactly the given `build_daily_measures` output, detecting changes by fingerprint."""
        days = checkpoint(stack_measures(days, HOURLY_MEASURES))
        stored_sums = self.sums.read()
        fingerprints = checkpoint(_aggregate_fingerprints(days, SUM_KEY))
        changed_days = days.join(
            fingerprints.join(stored_sums, fingerprints.columns, "left_anti"),
            SUM_KEY,
            "left_semi",
        )
        self.sums.overwrite(
            stored_sums.join(
                fingerprints, fingerprints.columns, "left_semi"
            ).unionByName(sum_days(changed_days))
        )
        self._solve()

    def read(self) -> DataFrame:
        return self._models.read().drop("fingerprint")

    def _fill(
        self, demand: DataFrame, weather: DataFrame, stations: DataFrame, n_rows: int
    ) -> None:
        """Run the initial load. With no sums to compare against, days are summed in-task without being materialised."""
        num_partitions = estimate_num_partitions(demand.sparkSession, n_rows)
        partition_cols = ["task"]
        colocated = colocate_by_station(demand, weather, stations, num_partitions)
        days = build_daily_measures(
            *colocated, broadcast_if_small(stations), within=partition_cols
        )
        self.sums.overwrite(
            sum_days(
                stack_measures(days, HOURLY_MEASURES, partition_cols), partition_cols
            )
        )
        self._solve()

    def _take_in(
        self, demand: _IncrementalTable, weather: _IncrementalTable, stations: DataFrame
    ) -> None:
        # Timestamps are hour-ending, so a midnight reading belongs to the previous day.
        reading_day = to_date(add_hours("ts", lit(-1)))
        station_days = (
            weather.new.select("station_id", reading_day.alias("delivery_date"))
            .dropna()
            .distinct()
        )
        weather_series_days = join_salted(
            stations, station_days, ["station_id"], salt_from="series_id"
        )
        changed_keys = (
            filter_valid_hours(demand.new)
            .select(*SERIES_DAY)
            .union(weather_series_days.select(*SERIES_DAY))
        )
        prev_stations = self._stations.read()
        remapped_series = broadcast_if_small(
            stations.subtract(prev_stations).union(prev_stations.subtract(stations))
        )
        if not remapped_series.isEmpty():
            changed_keys = changed_keys.union(
                filter_valid_hours(demand.rows)
                .join(remapped_series, "series_id", "left_semi")
                .select(*SERIES_DAY)
            )

        affected = Touched.by(changed_keys, SERIES_DAY)
        if affected.days:
            start_ts = timestamp_ntz_literal(
                dt.datetime.combine(min(affected.days), dt.time())
            )
            hours = checkpoint(
                affected.select(
                    demand.rows.filter(col("delivery_date").isin(affected.days))
                )
            )
            readings = weather.rows.filter(
                (col("ts") > start_ts) & reading_day.isin(affected.days)
            )
            before = build_daily_measures(
                hours.filter(demand.was_known),
                readings.filter(weather.was_known),
                prev_stations,
            )
            self.revise(before, build_daily_measures(hours, readings, stations))

    def _solve(self) -> None:
        sums = self.sums.read()
        stored_models = self._models.read()
        fingerprints = checkpoint(_aggregate_fingerprints(sums, _MODEL_KEY))
        changed_sums = sums.join(
            fingerprints.join(stored_models, fingerprints.columns, "left_anti"),
            _MODEL_KEY,
            "left_semi",
        )
        refitted = (
            solve_sums(changed_sums)
            .join(fingerprints, _MODEL_KEY)
            .withColumn("fit_no", lit(self._models.version() + 1))
        )
        self._models.overwrite(
            stored_models.join(
                fingerprints, fingerprints.columns, "left_semi"
            ).unionByName(refitted)
        )


def _aggregate_fingerprints(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(keys).agg(bit_xor("fingerprint").alias("fingerprint"))
