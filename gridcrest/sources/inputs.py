"""Input datasets that jobs read from a data folder."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, to_date, xxhash64

from gridcrest.functions.clock import timestamp_ntz_literal
from gridcrest.session import (
    run_in_parallel,
    create_local_dataframe,
    repartition_small_scan,
)
from gridcrest.sources import schemas
from gridcrest.sources.file_scan import fingerprint_files
from gridcrest.sources.folders import Folder
from gridcrest.sources.landing import read_landed_files


@dataclass(frozen=True)
class Inputs:
    """Lazy access to `<folder>/<name>.parquet`; only the inputs a job uses need to exist.

    Each download dataset may instead be a landing folder `<folder>/<name>/` of raw files. Metadata missing from a
    file's path falls back to defaults: `series_id` and `station_id` for the IDs, forecast for the weather response
    kind, and the fetch date for the issue date. The two IDs are also used when the series table is missing.
    `fetched_before` is an exclusive UTC cutoff for downloads. History file columns are read by position, or by
    header name if `demand_header` specifies the area's demand column.
    """

    spark: SparkSession
    folder: str
    fetched_before: dt.datetime | None = None
    series_id: int | None = None
    station_id: int | None = None
    demand_header: str | None = None

    @cached_property
    def zones(self) -> DataFrame:
        return self.table("grid_zones", schemas.GRID_ZONES_SCHEMA)

    @cached_property
    def stations(self) -> DataFrame:
        return self.table("weather_stations", schemas.WEATHER_STATIONS_SCHEMA)

    @cached_property
    def series(self) -> DataFrame:
        if self.series_id is not None and not self.has_table("demand_series"):
            return create_local_dataframe(
                self.spark,
                [(self.series_id, None, self.station_id, None)],
                schemas.DEMAND_SERIES_SCHEMA,
            )
        return self.table("demand_series", schemas.DEMAND_SERIES_SCHEMA)

    @cached_property
    def demand(self) -> DataFrame:
        return self.table("demand_history", schemas.DEMAND_HISTORY_SCHEMA)

    @cached_property
    def weather(self) -> DataFrame:
        return self.table("weather_history", schemas.WEATHER_HISTORY_SCHEMA)

    @cached_property
    def demand_forecasts(self) -> DataFrame:
        return self.table("demand_forecasts", schemas.DEMAND_FORECASTS_SCHEMA)

    @cached_property
    def demand_files(self) -> DataFrame:
        return self._downloads("demand_files", schemas.DEMAND_FILES_SCHEMA)

    @cached_property
    def weather_files(self) -> DataFrame:
        return self._downloads("weather_files", schemas.WEATHER_FILES_SCHEMA)

    @cached_property
    def forecast_documents(self) -> DataFrame:
        return self._downloads("forecast_documents", schemas.FORECAST_DOCUMENTS_SCHEMA)

    @cached_property
    def weather_responses(self) -> DataFrame:
        return self._downloads("weather_responses", schemas.WEATHER_RESPONSES_SCHEMA)

    @cached_property
    def archived_responses(self) -> DataFrame:
        return self._downloads(
            "archived_weather_responses", schemas.WEATHER_RESPONSES_SCHEMA
        )

    def has_table(self, name: str) -> bool:
        return Folder(self.spark, self.folder).exists(f"{name}.parquet")

    def is_landing_folder(self, name: str) -> bool:
        return not self.has_table(name) and Folder(self.spark, self.folder).exists(name)

    def table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    def revised_downloads(self, name: str, schema: str) -> DataFrame:
        """Return downloads with a `revision` that changes with the body and is computed without opening landed files."""
        if self.is_landing_folder(name):
            return self._downloads(name, f"{schema}, revision bigint")
        return self._downloads(name, schema).withColumn("revision", xxhash64("body"))

    def fingerprints(self, *names: str) -> dict[str, object]:
        """Return a fingerprint for each named input that changes whenever any of its files change."""

        def fingerprint_input(name: str) -> dict[str, object] | None:
            location = f"{self.folder}/{name}"
            if self.is_landing_folder(name):
                return fingerprint_files(self.spark, location, with_hidden=True)
            return (
                fingerprint_files(self.spark, f"{location}.parquet")
                if self.has_table(name)
                else None
            )

        return dict(zip(names, run_in_parallel(self.spark, fingerprint_input, names)))

    def _downloads(self, name: str, schema: str) -> DataFrame:
        if self.is_landing_folder(name):
            df = self._with_defaults(
                read_landed_files(self.spark, f"{self.folder}/{name}", schema)
            )
        else:
            table = self.table(name, schema)
            df = repartition_small_scan(table, key=table.columns[0])
        return (
            df.filter(col("fetched_at") < timestamp_ntz_literal(self.fetched_before))
            if self.fetched_before
            else df
        )

    def _with_defaults(self, files: DataFrame) -> DataFrame:
        defaults = {
            "series_id": lit(self.series_id),
            "station_id": lit(self.station_id),
            "kind": lit("forecast"),
            "issue_date": to_date("fetched_at"),
        }
        return files.withColumns(
            {
                name: coalesce(name, defaults[name])
                for name in files.columns
                if name in defaults
            }
        )
