"""Jobs that incrementally update stored tables.

Given the same `output_dir`, each job resumes from the existing tables, so a rerun after an interruption produces
the same result as an uninterrupted run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, when

from gridcrest.functions.clock import DEFAULT_AS_OF, recent_years, timestamp_ntz_literal
from gridcrest.session import resolve_job_folder
from gridcrest.sources.forecast_xml import WHOLE_AREA, parse_forecast_documents
from gridcrest.sources.inputs import Inputs
from gridcrest.sources.tables import Table
from gridcrest.stores.archive import ISSUE, ForecastArchive, archive_name
from gridcrest.stores.downloaded_history import DownloadedHistory
from gridcrest.stores.file_ledger import FileLoader
from gridcrest.stores.history import YearlyDemandStore
from gridcrest.stores.labels import PeakLabelStore

# Default watermark for incremental jobs: the time the derived tables were last updated.
DEFAULT_LAST_UPDATE = dt.datetime(2025, 6, 15)


def refresh_demand_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Overwrite entire series-years of stored demand from new files, retaining the last three years.

    Returns a summary of each stored series-year; `file_id` is null where the existing rows were retained. Files with a
    null `series_id` or `report_year` are written to `unassigned_files` with a reason.
    """
    inputs = Inputs(spark, data_dir)
    folder = resolve_job_folder(spark, "refresh_demand_history", output_dir)
    reason = when(isnull("series_id"), "unknown_series").when(
        isnull("report_year"), "unknown_year"
    )
    unassigned_files = (
        inputs.demand_files.drop("body")
        .withColumn("reason", reason)
        .filter(isnotnull("reason"))
    )
    Table(spark, f"{folder}/unassigned_files").overwrite(unassigned_files)
    store = YearlyDemandStore(spark, f"{folder}/yearly_demand")
    store.seed(inputs.demand)
    store.refresh(inputs.demand_files.filter(reason.isNull()), recent_years(as_of))
    return (
        store.read()
        .groupBy("series_id", "delivery_year")
        .agg(
            F.max("file_id").alias("file_id"),
            count("*").alias("n_rows"),
            F.sum("demand").alias("demand_sum"),
            F.min("delivery_date").alias("first_date"),
            F.max("delivery_date").alias("last_date"),
        )
    )


def merge_demand_downloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Upsert downloaded demand records into the stored history, keeping the latest version of each hour."""
    history = DownloadedHistory(
        spark, resolve_job_folder(spark, "merge_demand_downloads", output_dir)
    )
    history.update_demand(Inputs(spark, data_dir), recent_years(as_of))
    return history.demand.read()


def merge_weather_downloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Upsert monthly station downloads into the stored weather history; nulls never overwrite existing values."""
    history = DownloadedHistory(
        spark, resolve_job_folder(spark, "merge_weather_downloads", output_dir)
    )
    history.update_weather(Inputs(spark, data_dir), recent_years(as_of))
    return history.weather.read()


def archive_forecast_issues(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    area: str = WHOLE_AREA,
) -> DataFrame:
    """Upsert new and republished demand forecasts into the CSV archive, and summarise each forecast issue."""
    inputs = Inputs(spark, data_dir)
    archive = ForecastArchive(
        spark,
        f"{resolve_job_folder(spark, 'archive_forecast_issues', output_dir)}/forecast_archive",
    )
    archive.seed(inputs.demand_forecasts)
    archive.add(parse_forecast_documents(inputs.forecast_documents, area))
    return (
        archive.read()
        .groupBy(*ISSUE)
        .agg(
            archive_name().alias("archive_name"),
            F.max("document_id").alias("document_id"),
            count("*").alias("n_lines"),
            F.min("delivery_date").alias("first_date"),
            F.max("delivery_date").alias("last_date"),
            F.sum("demand").alias("demand_sum"),
        )
    )


def load_new_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load history files not yet in the ledger, in batches, and return the ledger with one row per file."""
    loader = _create_file_loader(
        Inputs(spark, data_dir), resolve_job_folder(spark, "load_new_files", output_dir)
    )
    loader.run()
    return loader.ledger.read()


def resume_file_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate a worst-case failure of `load_new_files` to verify crash recovery on the real storage.

    The first batch is interrupted after its lines are written. The load then runs twice; the second run is a no-op.
    """
    folder = resolve_job_folder(spark, "resume_file_load", output_dir)
    interrupted_loader = _create_file_loader(Inputs(spark, data_dir), folder)
    for batch_date in interrupted_loader.pending_dates()[:1]:
        interrupted_loader.write_lines(batch_date)
    load_new_files(spark, data_dir, folder)
    return load_new_files(spark, data_dir, folder)


def update_peak_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: dt.datetime = DEFAULT_LAST_UPDATE,
) -> DataFrame:
    """Update the stored top-day labels with demand rows loaded at or after `since`, and return the changed days."""
    history = Inputs(spark, data_dir).demand
    is_new = col("loaded_at") >= timestamp_ntz_literal(since)
    store = PeakLabelStore(
        spark,
        f"{resolve_job_folder(spark, 'update_peak_labels', output_dir)}/peak_labels",
    )
    store.seed(history.filter(~is_new))
    return store.update(history, history.filter(is_new))


def _create_file_loader(inputs: Inputs, folder: str) -> FileLoader:
    return FileLoader(inputs.demand_files, inputs.weather_files, f"{folder}/file_load")
