"""Outlooks for regions whose history files are in flat folders, with no series, station or year in the path."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    count_if,
    lit,
    regexp_extract,
    struct,
    substr,
    zeroifnull,
)

from gridcrest.functions.clock import DEFAULT_AS_OF, recent_years
from gridcrest.operators.classifier import OUTLOOK_SETTINGS, BoostingSettings
from gridcrest.operators.features import daily_scoring_rows, daily_training_rows
from gridcrest.operators.peaks import TOP_DAYS
from gridcrest.operators.profiles import SERIES_DAY, filter_demand_readings
from gridcrest.operators.versions import (
    collapse_demand,
    collapse_weather,
    weather_versions,
)
from gridcrest.plans.feature_sets import parse_forecasts
from gridcrest.plans.outlook import score_each_series
from gridcrest.session import (
    broadcast_if_small,
    run_in_parallel,
    resolve_job_folder,
    create_local_dataframe,
)
from gridcrest.sources.accounting import (
    DEMAND,
    STATUSES,
    WEATHER,
    HistorySource,
    LoadedFiles,
    load_files,
)
from gridcrest.sources.forecast_xml import WHOLE_AREA
from gridcrest.sources.inputs import Inputs
from gridcrest.sources.landing import read_landed_files
from gridcrest.sources.schemas import DOWNLOAD_LOG_SCHEMA, REGIONS_SCHEMA
from gridcrest.stores.publication import publish


@dataclass(frozen=True)
class RegionFolders:
    """File locations for `regions`: each region's `demand_folder` and `weather_folder`, relative to the two roots.

    An empty folder name means the root itself, and regions with the same station share its files. The optional
    `download_log` supplies file IDs and fetch times; unlogged files fall back to their modification time.
    """

    regions: DataFrame
    demand_root: str
    weather_root: str
    download_log: DataFrame | None = None

    def files(self, source: HistorySource) -> DataFrame:
        """Read all files under the source's root with null report periods. Owner is null outside region folders."""
        root = getattr(self, f"{source.name}_root")
        files = read_landed_files(
            self.regions.sparkSession, root, f"{source.file_schema}, path string"
        )
        files = files.withColumn("file_name", substr("path", lit(2)))
        listing = self._as_logged(
            files.select("file_name", "file_id", "fetched_at"), source
        )
        folder = btrim(f"{source.name}_folder", lit("/")).alias("folder")
        owners = self.regions.select(folder, source.owner).dropna().distinct()
        with_folder = listing.withColumn(
            "folder", regexp_extract("file_name", "(?s)(.*)/", 1)
        )
        with_owner = broadcast_if_small(
            with_folder.join(owners, "folder", "left").drop("folder")
        )
        null_periods = {
            "report_year": lit(None).cast("int"),
            "report_month": lit(None).cast("date"),
        }
        # Join the file bodies last so they are shuffled at most once, and never on a skewed key.
        return (
            files.select("file_name", "body")
            .join(with_owner, "file_name")
            .withColumns(null_periods)
        )

    def _as_logged(self, listing: DataFrame, source: HistorySource) -> DataFrame:
        if self.download_log is None:
            return listing
        log = self.download_log.filter(col("source") == source.name).groupBy(
            col("path").alias("file_name")
        )
        joined = listing.join(
            log.agg(F.max(struct("fetched_at", "file_id")).alias("latest")),
            "file_name",
            "left",
        )
        return joined.select(
            "file_name",
            *(coalesce(f"latest.{c}", c).alias(c) for c in ("file_id", "fetched_at")),
        )


def run_regions(
    folders: RegionFolders,
    inputs: Inputs,
    output_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    settings: BoostingSettings = OUTLOOK_SETTINGS,
    area: str = WHOLE_AREA,
    peaks: int = TOP_DAYS,
    catalog_table: str | None = None,
) -> DataFrame:
    """For each region, load the last three calendar years of history, train a classifier and publish the outlook.

    `inputs` provides the forecast downloads and the station list. Writes the parsed lines and file audit tables for
    both sources, plus `region_outlook`, which includes each region's file counts by status and line counts by source.
    """
    regions = folders.regions.select("series_id", "station_id").distinct()

    def load_source(source: HistorySource) -> LoadedFiles:
        return load_files(
            source.by_header(inputs.demand_header),
            folders.files(source),
            recent_years(as_of),
            output_dir,
        )

    demand, weather = run_in_parallel(
        regions.sparkSession, load_source, [DEMAND, WEATHER]
    )
    hourly_demand = collapse_demand(filter_demand_readings(demand.lines), "fetched_at")
    weather_readings = collapse_weather(
        weather_versions(weather.lines, "fetched_at", is_new=True)
    )
    scored = score_each_series(
        daily_training_rows(hourly_demand, weather_readings, regions, peaks=peaks),
        daily_scoring_rows(*parse_forecasts(inputs, area), regions, inputs.stations),
        settings,
    )
    counts = _count_region_files(regions, demand.account, weather.account)
    columns = [*SERIES_DAY, *counts.columns[1:], *scored.columns[2:]]
    return publish(
        scored.join(counts, "series_id").select(columns),
        f"{output_dir}/region_outlook",
        catalog_table,
    )


def flat_folder_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
    settings: BoostingSettings = OUTLOOK_SETTINGS,
    area: str = WHOLE_AREA,
    peaks: int = TOP_DAYS,
    series_id: int | None = None,
    station_id: int | None = None,
    demand_header: str | None = None,
    catalog_table: str | None = None,
) -> DataFrame:
    """Build and publish an independent outlook per region from flat download folders, recording every file's status.

    If `series_id` is set, there is a single region with files directly under `demand_files` and `weather_files`.
    Otherwise, the `regions` table maps each region to its subfolders. The `download_log` table is used if it exists.
    If `demand_header` is set, columns are matched by header name instead of by position.
    """
    inputs = Inputs(
        spark,
        data_dir,
        series_id=series_id,
        station_id=station_id,
        demand_header=demand_header,
    )
    if series_id is None:
        regions = inputs.table("regions", REGIONS_SCHEMA)
    else:
        regions = create_local_dataframe(
            spark, [(series_id, station_id, "", "")], REGIONS_SCHEMA
        )
    log = (
        inputs.table("download_log", DOWNLOAD_LOG_SCHEMA)
        if inputs.has_table("download_log")
        else None
    )
    folders = RegionFolders(
        regions, f"{data_dir}/demand_files", f"{data_dir}/weather_files", log
    )
    output_dir = resolve_job_folder(spark, "flat_folder_run", output_dir)
    return run_regions(
        folders, inputs, output_dir, as_of, settings, area, peaks, catalog_table
    )


def _count_region_files(
    regions: DataFrame, demand_audit: DataFrame, weather_audit: DataFrame
) -> DataFrame:
    """Count each region's files by status and retained lines by source, using the two file audit tables."""
    status_counts = [
        count_if(col("status") == status).alias(status) for status in STATUSES
    ]
    totals = struct(*status_counts, F.sum("kept_lines").alias("lines"))
    for source, audit in ((DEMAND, demand_audit), (WEATHER, weather_audit)):
        regions = regions.join(
            audit.groupBy(source.owner).agg(totals.alias(source.name)),
            source.owner,
            "left",
        )
    return regions.select(
        "series_id",
        *(
            (zeroifnull(f"demand.{s}") + zeroifnull(f"weather.{s}")).alias(f"files_{s}")
            for s in STATUSES
        ),
        *(
            zeroifnull(f"{name}.lines").alias(f"{name}_lines")
            for name in ("demand", "weather")
        ),
    )
