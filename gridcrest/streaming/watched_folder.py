"""Streaming ingestion from an externally populated landing folder, with reconciliation to backfill missed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from gridcrest.session import (
    broadcast_if_small,
    checkpoint,
    resolve_job_folder,
    session_settings,
)
from gridcrest.sources.accounting import DEMAND, HistorySource
from gridcrest.sources.landing import (
    filter_files,
    read_landed_files,
    stream_landed_files,
)
from gridcrest.sources.tables import ValidatedTable, Table
from gridcrest.streaming.feeds import MicroBatchJob

_DOWNLOAD_KEY = ["file_id", "path", "fetched_at"]
_FILE_KEY = [*_DOWNLOAD_KEY, "revision"]
_LEDGER_ENTRY_SCHEMA = "file_id bigint, path string, fetched_at timestamp_ntz, revision bigint, good_lines bigint, bad_lines bigint"
# Identifies one read of a file. The streaming read sorts before all sweeps (backfills) of that path, numbered from 1.
_FILE_READ_KEY = ["path", "sweep_no"]
_STREAM_SWEEP_NO = 0
_MAX_BROADCAST_PATHS = 50_000
# The default open cost counts every file as at least 4 MB, which packs only a few small files into each task.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "262144"}


class _IngestSink:
    """Appends parsed lines and a ledger of their source files, both under the same batch ID."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        source: HistorySource,
        owner_id: int | None,
    ):
        line_schema = f"{source.line_schema}, path string, sweep_no int"
        self.lines = ValidatedTable(spark, f"{folder}/{source.name}_lines", line_schema)
        self.ledger = Table(
            spark, f"{folder}/ledger", f"{_LEDGER_ENTRY_SCHEMA}, sweep_no int"
        )
        self._source, self._owner_id = source, owner_id

    def add(self, files: DataFrame, batch_id: int, sweep_no: int) -> None:
        owner_col = self._source.owner
        files = files.withColumn("sweep_no", lit(sweep_no))
        lines = self._source.parse(
            files.withColumn(owner_col, coalesce(owner_col, lit(self._owner_id)))
        )
        reject_reason = coalesce(
            "reason", when(isnull(owner_col), self._source.unknown_owner)
        )
        self.lines.append(lines.withColumn("reason", reject_reason), batch_id)
        count_exprs = count_if(isnull("reason")).alias("good_lines"), count(
            "reason"
        ).alias("bad_lines")
        line_counts = self.lines.read(batch=batch_id).groupBy("path").agg(*count_exprs)
        self.ledger.append(
            files.join(line_counts, "path", "left").fillna(
                0, ["good_lines", "bad_lines"]
            ),
            batch_id,
        )


class WatchedFolder(MicroBatchJob):
    """Ingests each history file in `landing_dir` exactly once, regardless of its name or age.

    Spark's file stream ingests most files, but skips hidden files, empty files and new content at a path it has already
    processed. `reconcile` finds those and backfills them in a sweep. Copy tools also use hidden names for incomplete
    files, so a file is backfilled only when a second reconciliation finds it unchanged. Files whose path has no series
    or station ID default to `owner_id`; if that is not set, their lines are quarantined.

    New content at a path that encodes its `fetched_at` is treated as the same download (e.g. one first ingested while
    partially written) and replaces the earlier lines. At any other path it is a new download, whose lines are appended.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        folder: str,
        source: HistorySource = DEMAND,
        owner_id: int | None = None,
    ):
        super().__init__(spark, folder)
        self._landing = landing_dir
        self._schema = f"{source.file_schema}, path string, revision bigint"
        self._streamed = _IngestSink(spark, f"{folder}/streamed", source, owner_id)
        self._swept = _IngestSink(spark, f"{folder}/swept", source, owner_id)
        self._report = self.table(
            "reconciliation",
            f"{_LEDGER_ENTRY_SCHEMA}, status string, is_present boolean",
        )

    def stream(self) -> DataFrame:
        return stream_landed_files(self.spark, self._landing, self._schema)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._streamed.add(batch, batch_id, _STREAM_SWEEP_NO)

    def result(self) -> DataFrame:
        """Return the valid lines from the latest read of each download."""
        lines = self._streamed.lines.accepted().union(self._swept.lines.accepted())
        replaced = (
            self._taken().filter(col("status") == "replaced").select(_FILE_READ_KEY)
        )
        return lines.join(
            broadcast_if_small(replaced, _MAX_BROADCAST_PATHS),
            _FILE_READ_KEY,
            "left_anti",
        ).drop(*_FILE_READ_KEY)

    def reconcile(self, active_query: StreamingQuery | None = None) -> DataFrame:
        """Run the stream until it catches up, or wait for `active_query` to, then reconcile files against the ledgers.

        Writes and returns one row per file that is present or was ever ingested, with its `status` (streamed, swept or
        waiting) and an `is_present` flag. Superseded reads of a download are listed as replaced.
        """
        with session_settings(self.spark, _SMALL_FILE_SETTINGS):
            return self._reconcile(active_query)

    def _reconcile(self, active_query: StreamingQuery | None) -> DataFrame:
        # List files before the stream catches up, so any listed file it skips is one it will never ingest.
        files = read_landed_files(self.spark, self._landing, self._schema)
        listed_files = checkpoint(files.select(_FILE_KEY))
        if active_query:
            active_query.processAllAvailable()
        else:
            self.catch_up(self.stream())

        is_replaced = col("status") == "replaced"
        waiting = self._report.read().filter(col("status") == "waiting")
        missed_files = listed_files.join(
            self._taken().filter(~is_replaced), _FILE_KEY, "left_anti"
        )
        stable_files = broadcast_if_small(
            missed_files.join(waiting, _FILE_KEY, "left_semi"), _MAX_BROADCAST_PATHS
        )
        if not stable_files.isEmpty():
            sweep_no = self._swept.ledger.version() + 1
            self._swept.add(filter_files(files, stable_files), sweep_no, sweep_no)

        ingested = self._taken()
        report = listed_files.withColumn("is_present", lit(True)).join(
            ingested.filter(~is_replaced), _FILE_KEY, "full"
        )
        report = report.unionByName(
            ingested.filter(is_replaced), allowMissingColumns=True
        )
        return self._report.overwrite(
            report.fillna({"status": "waiting", "is_present": False})
        ).read()

    def _taken(self) -> DataFrame:
        sweep_no = col("sweep_no")
        is_replaced = sweep_no < F.max(sweep_no).over(Window.partitionBy(_DOWNLOAD_KEY))
        status = (
            when(is_replaced, "replaced")
            .when(sweep_no == _STREAM_SWEEP_NO, "streamed")
            .otherwise("swept")
        )
        return (
            self._streamed.ledger.read()
            .union(self._swept.ledger.read())
            .withColumn("status", status)
        )


def reconcile_demand_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    series_id: int | None = None,
) -> DataFrame:
    """Ingest new files from the `demand_files` landing folder and report the ingestion status of every file.

    Rerun with the same `output_dir` to resume; files that the stream skips are backfilled on the second run.
    """
    folder = resolve_job_folder(spark, "reconcile_demand_files", output_dir)
    return WatchedFolder(
        spark, f"{data_dir}/demand_files", f"{folder}/watched_demand", DEMAND, series_id
    ).reconcile()
