"""Resumable ingestion of history files, with one batch per download date."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    octet_length,
    to_date,
    when,
)

from gridcrest.session import run_in_parallel
from gridcrest.sources.demand_csv import DEMAND_LINES_SCHEMA, parse_demand_files
from gridcrest.sources.tables import ValidatedTable, Table
from gridcrest.sources.weather_csv import WEATHER_LINES_SCHEMA, parse_weather_files

LEDGER_SCHEMA = (
    "source string, file_id bigint, batch_date date, n_bytes bigint, good_lines bigint, bad_lines bigint, "
    "first_ts timestamp_ntz, last_ts timestamp_ntz, status string"
)
_FILE_KEY = ["source", "file_id"]


@dataclass(frozen=True)
class _Source:
    files: DataFrame
    parse: Callable[[DataFrame], DataFrame]
    lines: ValidatedTable


class FileLoader:
    """Loads demand and weather files into line tables and records each file in a ledger.

    Lines are written with the next ledger version as their batch ID. If the job fails before the ledger
    is updated, the retry reuses that ID and overwrites those lines.
    """

    def __init__(self, demand_files: DataFrame, weather_files: DataFrame, folder: str):
        self._spark = demand_files.sparkSession
        self.demand = ValidatedTable(
            self._spark, f"{folder}/demand", DEMAND_LINES_SCHEMA
        )
        self.weather = ValidatedTable(
            self._spark, f"{folder}/weather", WEATHER_LINES_SCHEMA
        )
        self.ledger = Table(
            self._spark, f"{folder}/ledger", LEDGER_SCHEMA, col("batch_date")
        )
        self._sources = [
            _Source(
                _with_batch_metadata(demand_files, "demand"),
                parse_demand_files,
                self.demand,
            ),
            _Source(
                _with_batch_metadata(weather_files, "weather"),
                parse_weather_files,
                self.weather,
            ),
        ]

    def run(self) -> None:
        """Load all files not yet recorded in the ledger, oldest date first."""
        for batch_date in self.pending_dates():
            self.write_lines(batch_date)
            self.record(batch_date)

    def pending_dates(self) -> list[dt.date]:
        demand, weather = (
            source.files.select(*_FILE_KEY, "batch_date") for source in self._sources
        )
        pending_files = demand.union(weather).join(
            self.ledger.read(), _FILE_KEY, "left_anti"
        )
        return sorted(
            batch_date
            for (batch_date,) in pending_files.select("batch_date").distinct().collect()
        )

    def write_lines(self, batch_date: dt.date) -> None:
        batch_id = self.ledger.version() + 1
        run_in_parallel(
            self._spark,
            lambda source: source.lines.append(
                source.parse(self._unrecorded(source, batch_date)), batch_id
            ),
            self._sources,
        )

    def record(self, batch_date: dt.date) -> None:
        """Record the files for `batch_date` in the ledger, with counts computed from the written lines."""
        batch_id = self.ledger.version() + 1
        demand, weather = (
            self._entries(source, batch_date, batch_id) for source in self._sources
        )
        self.ledger.append(demand.unionByName(weather), batch_id)

    def _unrecorded(self, source: _Source, batch_date: dt.date) -> DataFrame:
        recorded_files = self.ledger.read([batch_date.isoformat()])
        return source.files.filter(col("batch_date") == batch_date).join(
            recorded_files, _FILE_KEY, "left_anti"
        )

    def _entries(
        self, source: _Source, batch_date: dt.date, batch_id: int
    ) -> DataFrame:
        line_stats = (
            source.lines.read(batch=batch_id)
            .groupBy("file_id")
            .agg(
                count_if(isnull("reason")).alias("good_lines"),
                count("reason").alias("bad_lines"),
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
            )
        )
        files = self._unrecorded(source, batch_date).select(
            *_FILE_KEY,
            "batch_date",
            octet_length("body").alias("n_bytes"),
            col("body").endswith("\n").alias("whole"),
        )
        status = (
            when(col("good_lines") == 0, "empty")
            .when(col("whole"), "loaded")
            .otherwise("cut_off")
        )
        return (
            files.join(line_stats, "file_id", "left")
            .fillna(0, ["good_lines", "bad_lines"])
            .withColumn("status", status)
        )


def _with_batch_metadata(files: DataFrame, source: str) -> DataFrame:
    return files.withColumns(
        {"source": lit(source), "batch_date": to_date("fetched_at")}
    )
