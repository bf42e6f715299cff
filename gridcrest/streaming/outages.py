"""Sessionize station readings into contiguous runs. The gaps are outages, when the models have no weather input."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, hour, to_date, when

from gridcrest.session import resolve_job_folder
from gridcrest.sources.inputs import Inputs
from gridcrest.streaming.feeds import MicroBatchJob, replay

# A gap of at least this many hours ends a run.
OUTAGE_HOURS = 3


class StationRuns(MicroBatchJob):
    """Maintains each station's runs. Runs are mergeable, so each batch appends its own; a late row can bridge two."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "station_id bigint, first_ts timestamp_ntz, last_ts timestamp_ntz, n_readings bigint"
        self._runs = self.table("station_runs", schema)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Readings in the same three-hour bucket always share a run, so pre-aggregate to sort at most eight rows a day.
        buckets = (
            batch.dropna(subset=["ts", "temperature"])
            .groupBy("station_id", to_date("ts"), floor(hour("ts") / OUTAGE_HOURS))
            .agg(
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
                count("*").alias("n_readings"),
            )
        )
        self._runs.append(_merge_runs(buckets), batch_id, _merge_runs)

    def result(self) -> DataFrame:
        return _merge_runs(self._runs.read())


def stream_station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the weather history into each station's runs of readings, each with the preceding outage's duration."""
    job = StationRuns(spark, resolve_job_folder(spark, "stream_station_outages"))
    readings = Inputs(spark, data_dir).weather.select(
        "station_id", "ts", "temperature", "loaded_at"
    )
    return replay(job, readings, "loaded_at")


def _merge_runs(pieces: DataFrame) -> DataFrame:
    station_window = Window.partitionBy("station_id").orderBy("first_ts")
    gap = col("first_ts") - F.max("last_ts").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        pieces.withColumn("pause", gap)
        .withColumn(
            "outage",
            when(col("pause") >= dt.timedelta(hours=OUTAGE_HOURS), col("pause")),
        )
        .withColumn("run_no", count("outage").over(station_window))
        .groupBy("station_id", "run_no")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("n_readings").alias("n_readings"),
            expr("bigint(max(outage)) div 60 AS outage_minutes"),
        )
        .drop("run_no")
    )
