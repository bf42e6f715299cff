"""Streaming jobs for metered demand. Their results don't depend on the order or batching of the rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    year,
)

from gridcrest.functions.clock import add_hours, timestamp_ntz_literal
from gridcrest.functions.hour_arrays import hour_mask
from gridcrest.operators.peaks import top_days, with_day_peak
from gridcrest.operators.profiles import SERIES_DAY, filter_demand_readings
from gridcrest.operators.versions import (
    collapse_copies,
    collapse_day_versions,
    collapse_demand,
    current_days,
    day_versions,
)
from gridcrest.operators.zones import ZONE_SERIES, aggregate_zone_hours
from gridcrest.session import checkpoint, resolve_job_folder
from gridcrest.sources.demand_csv import DEMAND_LINES_SCHEMA, parse_demand_files
from gridcrest.sources.inputs import Inputs
from gridcrest.sources.landing import land_files, stream_landed_files
from gridcrest.sources.schemas import DEMAND_FILES_SCHEMA, DEMAND_HISTORY_SCHEMA
from gridcrest.sources.tables import ValidatedTable
from gridcrest.stores.incremental import (
    GatheredIncrementalTable,
    IncrementalTable,
    RevisedTable,
    Touched,
)
from gridcrest.streaming.feeds import Arrivals, MicroBatchJob, replay

# A day's rows are due the next morning. Rows loaded at least this many hours after the day starts count as late.
LATE_AFTER_HOURS = 48

_SERIES_YEAR = ("series_id", "peak_year")
_DAY_VERSION_SCHEMA = "series_id bigint, delivery_date date, loaded_at timestamp_ntz, demand_hours array<double>"


class DemandFileLoader(MicroBatchJob):
    """Appends the lines of each landed demand file to a table exactly once, quarantining invalid lines."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.lines = ValidatedTable(
            spark, f"{folder}/demand_lines", DEMAND_LINES_SCHEMA
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.lines.append(parse_demand_files(batch), batch_id)

    def result(self) -> DataFrame:
        return (
            self.lines.accepted()
            .groupBy(*SERIES_DAY)
            .agg(
                count("*").alias("n_lines"),
                count_distinct("file_id").alias("n_files"),
                bit_count(hour_mask("hour_ending")).alias("n_hours"),
                F.sum("demand").alias("demand_sum"),
                F.max("demand").alias("demand_max"),
            )
        )


class CurrentDemand(MicroBatchJob):
    """Upserts the latest version of each hourly reading and tracks when the hour was first loaded."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "series_id bigint, delivery_date date, hour_ending int, market_demand double, demand double, "
            "loaded_at timestamp_ntz, first_loaded_at timestamp_ntz"
        )
        deduplicate = partial(
            collapse_demand, time="loaded_at", lowest=["first_loaded_at"]
        )
        self._hours = GatheredIncrementalTable(
            spark, f"{folder}/current_demand", schema, deduplicate
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._hours.add(
            filter_demand_readings(batch).withColumn(
                "first_loaded_at", col("loaded_at")
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._hours.read()


class DailyDemand(MicroBatchJob):
    """Maintains daily statistics over distinct readings. Duplicates are dropped no matter how late they arrive."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "series_id bigint, delivery_date date, n_readings bigint, n_late bigint, "
            "demand_max double, demand_mean double, demand_min double"
        )
        self._readings = GatheredIncrementalTable(
            spark, f"{folder}/readings", DEMAND_HISTORY_SCHEMA, collapse_copies
        )
        self._days = RevisedTable(spark, f"{folder}/daily_demand", schema, SERIES_DAY)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        readings = filter_demand_readings(batch)
        self._readings.add(readings, batch_id)
        deadline = add_hours(
            col("delivery_date").cast("timestamp_ntz"), lit(LATE_AFTER_HOURS)
        )
        affected = Touched.by(readings, SERIES_DAY)
        daily_stats = (
            self._readings.read(affected.coarse_if_large("series_id"))
            .groupBy(*SERIES_DAY)
            .agg(
                count("*").alias("n_readings"),
                count_if(col("loaded_at") >= deadline).alias("n_late"),
                F.max("demand").alias("demand_max"),
                avg("demand").alias("demand_mean"),
                F.min("demand").alias("demand_min"),
            )
        )
        self._days.add(affected.select(daily_stats), batch_id)

    def result(self) -> DataFrame:
        return self._days.read()


class TopDays(MicroBatchJob):
    """Maintains each series' top days per year. All daily peaks are retained, as a revision can change the ranking."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        year_fields = "series_id bigint, peak_year int"
        peak_fields = "delivery_date date, peak_hour int, peak_demand double"
        self._versions = IncrementalTable(
            spark, f"{folder}/day_versions", _DAY_VERSION_SCHEMA, collapse_day_versions
        )
        self._peaks = RevisedTable(
            spark, f"{folder}/daily_peaks", f"{year_fields}, {peak_fields}", SERIES_DAY
        )
        self._top = RevisedTable(
            spark,
            f"{folder}/top_days",
            f"{year_fields}, peak_rank int, {peak_fields}",
            _SERIES_YEAR,
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        versions = checkpoint(day_versions(batch, ["series_id"]))
        self._versions.add(versions, batch_id)
        affected = Touched.by(versions, SERIES_DAY)
        peaks = with_day_peak(
            current_days(self._versions.read(affected), ["series_id"])
        )
        self._peaks.add(peaks.withColumn("peak_year", year("delivery_date")), batch_id)
        self._top.add(
            top_days(self._peaks.read(affected.whole_years(*_SERIES_YEAR))), batch_id
        )

    def result(self) -> DataFrame:
        return self._top.read()


class ZoneLoad(MicroBatchJob):
    """Maintains each zone's hourly load. A revised reading replaces the series' previous contribution to the total."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        load_schema = "zone_id bigint, delivery_date date, ts timestamp_ntz, zone_demand double, n_series bigint"
        version_schema = f"zone_id bigint, {_DAY_VERSION_SCHEMA}"
        self._versions = IncrementalTable(
            spark, f"{folder}/day_versions", version_schema, collapse_day_versions
        )
        self._loads = RevisedTable(
            spark, f"{folder}/zone_load", load_schema, ["zone_id", "ts"]
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        versions = checkpoint(day_versions(batch, ZONE_SERIES))
        self._versions.add(versions, batch_id)
        days = current_days(
            self._versions.read(Touched.by(versions, ["zone_id", "delivery_date"])),
            ZONE_SERIES,
        )
        affected_hours = Touched.by(
            filter_demand_readings(batch), ["zone_id", "delivery_date", "hour_ending"]
        )
        self._loads.add(affected_hours.select(aggregate_zone_hours(days)), batch_id)

    def result(self) -> DataFrame:
        return self._loads.read().drop("delivery_date")


def stream_demand_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the demand downloads through a watched landing folder, and summarise the loaded lines per day."""
    files = Inputs(spark, data_dir).demand_files
    loader = DemandFileLoader(spark, resolve_job_folder(spark, "stream_demand_files"))
    landing_dir = f"{loader.folder}/landing"
    in_first_period = col("fetched_at") < timestamp_ntz_literal(
        Arrivals.of("fetched_at", files).starts(2)[1]
    )
    for period_filter in (in_first_period, ~in_first_period):
        land_files(files.filter(period_filter), landing_dir)
        loader.catch_up(stream_landed_files(spark, landing_dir, DEMAND_FILES_SCHEMA))
    return loader.result()


def stream_demand_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the demand history into a table that holds the latest version of every hour."""
    job = CurrentDemand(spark, resolve_job_folder(spark, "stream_demand_upsert"))
    return replay(job, Inputs(spark, data_dir).demand, "loaded_at")


def stream_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the demand history into daily statistics that ignore duplicates and count late-arriving readings."""
    job = DailyDemand(spark, resolve_job_folder(spark, "stream_daily_demand"))
    return replay(job, Inputs(spark, data_dir).demand, "loaded_at")


def stream_top_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the demand history into each series' top five peak days per year, using the latest revisions."""
    job = TopDays(spark, resolve_job_folder(spark, "stream_top_days"))
    return replay(job, Inputs(spark, data_dir).demand, "loaded_at")


def stream_zone_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the demand history into each zone's total hourly load, using the latest revisions."""
    job = ZoneLoad(spark, resolve_job_folder(spark, "stream_zone_load"))
    return replay(job, Inputs(spark, data_dir).demand, "loaded_at")
