"""Jobs that ingest raw downloads into typed tables. Malformed input is quarantined and never fails a load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit, to_date

from gridcrest.functions.clock import DEFAULT_AS_OF, in_years, recent_years
from gridcrest.operators.forecasts import interpolate_hourly_weather
from gridcrest.operators.profiles import FORECAST_WEATHER
from gridcrest.session import checkpoint, run_in_parallel, resolve_job_folder
from gridcrest.sources.accounting import DEMAND, WEATHER, HistorySource, load_files
from gridcrest.sources.by_header import (
    AREA_DEMAND,
    Dialect,
    demand_dialect,
    stack_by_header,
    weather_dialect,
)
from gridcrest.sources.forecast_xml import (
    FORECAST_ENTRIES_SCHEMA,
    WHOLE_AREA,
    forecast_entries,
    parse_forecast_documents,
)
from gridcrest.sources.inputs import Inputs
from gridcrest.sources.landing import land_files, read_landed_files
from gridcrest.sources.tables import ValidatedTable, Table
from gridcrest.sources.weather_json import (
    WEATHER_SAMPLES_SCHEMA,
    parse_weather_responses,
    explode_weather_samples,
)
from gridcrest.stores.archive import archive_name

SERVICE_HISTORY_YEARS = 4


def load_recent_service_history(inputs: Inputs, as_of: dt.date) -> DataFrame:
    """Return the last four years of weather service readings, plus one row per unparseable response."""
    samples = explode_weather_samples(
        parse_weather_responses(inputs.weather_responses, "history")
    )
    is_recent = in_years(to_date("ts_utc"), recent_years(as_of, SERVICE_HISTORY_YEARS))
    return samples.filter(is_recent | isnotnull("reason"))


def load_demand_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
    series_id: int | None = None,
) -> DataFrame:
    """Load the yearly demand CSV files for the last three calendar years, one row per valid line.

    Writes `demand_lines`, including invalid lines with file, line number and reason, and `demand_account`, which
    records each file's load status. Files with no series in their path use `series_id` if given, or are quarantined.
    """
    inputs = Inputs(spark, data_dir, series_id=series_id)
    folder = resolve_job_folder(spark, "load_demand_files", output_dir)
    return load_files(
        DEMAND, _read_via_landing_folder(inputs, DEMAND), recent_years(as_of), folder
    ).lines.drop("fetched_at")


def load_weather_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
    station_id: int | None = None,
) -> DataFrame:
    """Load the monthly station CSV files for the last three calendar years, one row per valid line.

    Writes `weather_lines`, including invalid lines with file, line number and reason, and `weather_account`, which
    records each file's load status. Files with no station in their path use `station_id` if given, or are quarantined.
    """
    inputs = Inputs(spark, data_dir, station_id=station_id)
    folder = resolve_job_folder(spark, "load_weather_files", output_dir)
    return load_files(
        WEATHER, _read_via_landing_folder(inputs, WEATHER), recent_years(as_of), folder
    ).lines.drop("fetched_at")


def account_history_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
    series_id: int | None = None,
    station_id: int | None = None,
) -> DataFrame:
    """Load all demand and weather files and report each as loaded, outside the year range or quarantined."""
    inputs = Inputs(spark, data_dir, series_id=series_id, station_id=station_id)
    folder = resolve_job_folder(spark, "account_history_files", output_dir)

    def load_and_audit(source: HistorySource) -> DataFrame:
        return _tag_source(
            source,
            load_files(
                source, source.files(inputs), recent_years(as_of), folder
            ).account,
        )

    demand, weather = run_in_parallel(spark, load_and_audit, [DEMAND, WEATHER])
    return demand.union(weather)


def load_files_by_header(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    demand_header: str = AREA_DEMAND,
    series_id: int | None = None,
    station_id: int | None = None,
) -> DataFrame:
    """Union demand and weather CSV files by header name, allowing reordered, extra or missing columns."""
    inputs = Inputs(spark, data_dir, series_id=series_id, station_id=station_id)
    folder = resolve_job_folder(spark, "load_files_by_header", output_dir)
    return union_files_by_header(
        inputs.demand_files, inputs.weather_files, folder, demand_header
    )


def union_files_by_header(
    demand: DataFrame, weather: DataFrame, folder: str, demand_header: str = AREA_DEMAND
) -> DataFrame:
    """Write `demand_by_header` and `weather_by_header`, each with all source columns and its quarantined rows.

    Returns the union of their valid rows, with a `source` column and the series or station ID as `owner_id`.
    """
    source_specs = [
        (DEMAND, demand, demand_dialect(demand_header)),
        (WEATHER, weather, weather_dialect()),
    ]

    def load_source(spec: tuple[HistorySource, DataFrame, Dialect]) -> DataFrame:
        source, files, dialect = spec
        rows = stack_by_header(
            _tag_source(source, files.select(*source.identity, "body")), dialect
        )
        return (
            ValidatedTable(rows.sparkSession, f"{folder}/{source.name}_by_header")
            .overwrite(rows)
            .accepted()
        )

    demand_rows, weather_rows = run_in_parallel(
        demand.sparkSession, load_source, source_specs
    )
    return demand_rows.unionByName(weather_rows, allowMissingColumns=True)


def load_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    area: str = WHOLE_AREA,
) -> DataFrame:
    """Flatten the 35-day XML demand forecasts, one row per valid entry.

    Writes `forecast_entries`, including quarantined rows, and every document's dates, hours and MW to `forecast_csv`.
    """
    folder = resolve_job_folder(spark, "load_demand_forecast", output_dir)
    parsed = parse_forecast_documents(Inputs(spark, data_dir).forecast_documents, area)
    entries = _load(
        forecast_entries(parsed), f"{folder}/forecast_entries", FORECAST_ENTRIES_SCHEMA
    )
    csv_export = entries.select(
        "document_id",
        "series_id",
        "issue_date",
        "delivery_date",
        "hour_ending",
        "demand",
    )
    Table(
        spark, f"{folder}/forecast_csv", partition_by=archive_name(), file_format="csv"
    ).overwrite(csv_export)
    return entries


def hourly_weather_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Interpolate each three-hourly weather forecast to 120 hourly rows, with UTC and station-local timestamps.

    Responses that yield no hourly rows are written to `response_quarantine` with a rejection reason.
    """
    inputs = Inputs(spark, data_dir)
    folder = resolve_job_folder(spark, "hourly_weather_forecast", output_dir)
    parsed = checkpoint(parse_weather_responses(inputs.weather_responses, "forecast"))
    Table(spark, f"{folder}/response_quarantine").overwrite(
        parsed.filter(isnotnull("reason")).drop("samples")
    )
    hourly_weather = interpolate_hourly_weather(parsed, inputs.stations)
    return hourly_weather.select(
        "response_id",
        "step",
        "station_id",
        "ts_utc",
        "ts_local",
        *FORECAST_WEATHER.values(),
    )


def load_service_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Flatten the weather service's history responses for the last four calendar years, one row per sample.

    Writes `service_history`, including unparseable responses with a rejection reason.
    """
    folder = resolve_job_folder(spark, "load_service_history", output_dir)
    return _load(
        load_recent_service_history(Inputs(spark, data_dir), as_of),
        f"{folder}/service_history",
        WEATHER_SAMPLES_SCHEMA,
    )


def _read_via_landing_folder(inputs: Inputs, source: HistorySource) -> DataFrame:
    """Read the source files from a landing folder, staging them there first if they are stored in a table."""
    if inputs.is_landing_folder(f"{source.name}_files"):
        return source.files(inputs)
    landing_folder = resolve_job_folder(inputs.spark, f"{source.name}_files")
    land_files(source.files(inputs), landing_folder)
    return read_landed_files(inputs.spark, landing_folder, source.file_schema)


def _tag_source(source: HistorySource, df: DataFrame) -> DataFrame:
    return df.select(lit(source.name).alias("source"), "*").withColumnRenamed(
        source.owner, "owner_id"
    )


def _load(validated_df: DataFrame, path: str, schema: str) -> DataFrame:
    return (
        ValidatedTable(validated_df.sparkSession, path, schema)
        .overwrite(validated_df)
        .accepted()
    )
