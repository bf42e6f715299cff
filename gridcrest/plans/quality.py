"""Data quality jobs that validate the inputs before models use them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_distinct,
    array_size,
    avg,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    struct,
    to_date,
    transform,
    trunc,
    when,
    xxhash64,
)

from gridcrest.functions.clock import (
    DEFAULT_AS_OF,
    add_hours,
    day_start_hour,
    is_on_the_hour,
    recent_years,
)
from gridcrest.functions.hour_arrays import HOURS_PER_DAY, hour_mask
from gridcrest.operators.features import stack_daily_features, fill_missing_features
from gridcrest.operators.forecasts import DOCUMENT_RECENCY_COLUMNS
from gridcrest.operators.profiles import (
    DEMAND_MEASURES,
    SERIES_DAY,
    filter_demand_readings,
)
from gridcrest.operators.quality import (
    compute_download_coverage,
    drop_sparse_columns,
    find_demand_gaps,
    presence,
    validate_demand,
)
from gridcrest.operators.timeseries import get_latest_records
from gridcrest.plans.feature_sets import daily_scoring_set, daily_training_set
from gridcrest.plans.ingest import load_recent_service_history
from gridcrest.plans.reshaping import join_demand_with_readings
from gridcrest.session import checkpoint, resolve_job_folder
from gridcrest.sources.forecast_xml import (
    FORECAST_DAYS,
    WHOLE_AREA,
    good_entries,
    parse_forecast_documents,
)
from gridcrest.sources.inputs import Inputs
from gridcrest.sources.schemas import STATION_COLUMNS
from gridcrest.sources.tables import ValidatedTable, Table
from gridcrest.sources.weather_csv import (
    NUMBER_LABELS,
    TEXT_LABELS,
    parse_weather_preambles,
)

# Station files report coordinates to two decimal places.
POSITION_TOLERANCE = 0.005
MAX_UTC_OFFSET_HOURS = 12
RANGE_TOLERANCE = 1e-6


def quarantine_demand_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep one valid demand row per hour, quarantine the rest with a reason, and count both per series.

    Writes `screened_demand`, whose accepted and quarantined rows together make up the full history.
    """
    inputs = Inputs(spark, data_dir)
    # The file path and row index distinguish exact duplicates and are deterministic across task retries.
    row_id = struct(xxhash64("_metadata.file_path"), "_metadata.row_index")
    table = ValidatedTable(
        spark,
        f"{resolve_job_folder(spark, 'quarantine_demand_rows', output_dir)}/screened_demand",
    )
    validated = table.overwrite(
        validate_demand(inputs.demand.withColumn("row_id", row_id), inputs.series)
    ).read()
    counts = validated.groupBy(
        "series_id", coalesce("reason", lit("clean")).alias("verdict")
    ).agg(count("*").alias("n_rows"))
    return counts.withColumn(
        "share", expr("n_rows / sum(n_rows) OVER (PARTITION BY series_id)")
    )


def demand_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every run of consecutive missing hours within a demand series, since a gap can hide a peak."""
    return find_demand_gaps(Inputs(spark, data_dir).demand)


def history_year_bounds(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Report the year range of each series, registered or not, and its day count in the three-year training window."""
    inputs = Inputs(spark, data_dir)
    has_reading = isnotnull("demand") & col("hour_ending").between(1, HOURS_PER_DAY)
    days = inputs.demand.select(
        "series_id", when(has_reading, col("delivery_date")).alias("day")
    ).distinct()
    days_per_year = days.groupBy("series_id", F.year("day").alias("year")).agg(
        count("day").alias("days")
    )
    registered_series = inputs.series.select(
        "series_id", lit(0).alias("days"), lit(True).alias("listed")
    )
    return (
        days_per_year.unionByName(registered_series, allowMissingColumns=True)
        .groupBy("series_id")
        .agg(
            (count("listed") > 0).alias("is_listed"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            count("year").cast("int").alias("n_years"),
            F.sum("days").alias("n_days"),
            F.sum(
                when(col("year").isin(*recent_years(as_of)), col("days")).otherwise(0)
            ).alias("window_days"),
        )
    )


def sparse_column_filter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile null rates in demand joined with weather; a column is `kept` if it is less than 80% null.

    Writes the joined rows with their keys and the retained columns to `dense_hours`.
    """
    columns = [*DEMAND_MEASURES, *STATION_COLUMNS]
    keys = ["series_id", "station_id", "ts", "hour_ending"]
    inputs = Inputs(spark, data_dir)
    joined = join_demand_with_readings(inputs, STATION_COLUMNS).select(*keys, *columns)
    dense, null_profile = drop_sparse_columns(
        joined,
        columns,
        outline=join_demand_with_readings(inputs, STATION_COLUMNS, presence),
    )
    Table(
        spark,
        f"{resolve_job_folder(spark, 'sparse_column_filter', output_dir)}/dense_hours",
    ).overwrite(dense)
    return null_profile


def audit_forecast_documents(
    spark: SparkSession, data_dir: str, area: str = WHOLE_AREA
) -> DataFrame:
    """Report whether each XML forecast is parseable and complete, and whether scoring would use it."""
    valid_hours = transform(
        good_entries(),
        lambda entry: day_start_hour(entry.delivery_date) + entry.hour_ending,
    )
    counts = (
        parse_forecast_documents(Inputs(spark, data_dir).forecast_documents, area)
        .withColumn("hours", valid_hours)
        .withColumn("good_entries", array_size("hours"))
        .withColumn("bad_entries", array_size("entries") - col("good_entries"))
        .withColumn("n_hours", array_size(array_distinct("hours")))
    )
    documents = checkpoint(counts.drop("entries", "hours"))
    latest = get_latest_records(
        documents.filter(col("good_entries") > 0),
        ["series_id"],
        DOCUMENT_RECENCY_COLUMNS,
    )
    status = (
        when(~col("readable"), "unreadable")
        .when(col("good_entries") == 0, "empty")
        .when(col("n_hours") == FORECAST_DAYS * HOURS_PER_DAY, "complete")
        .otherwise("incomplete")
    )
    return documents.join(
        latest.select("document_id", lit(True).alias("current")), "document_id", "left"
    ).select(
        "document_id",
        "series_id",
        status.alias("status"),
        "n_blocks",
        "good_entries",
        "bad_entries",
        "n_hours",
        isnotnull("current").alias("is_current"),
    )


def weather_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the station metadata from each weather file's preamble and check it against the stations table."""
    inputs = Inputs(spark, data_dir)
    stations = inputs.stations.select(
        "station_id", struct("station_name", *NUMBER_LABELS.values()).alias("listed")
    )
    has_mismatch = col("station_name") != col("listed.station_name")
    for name in NUMBER_LABELS.values():
        has_mismatch |= F.abs(col(name) - col(f"listed.{name}")) > POSITION_TOLERANCE
    is_match = when(
        isnotnull("header_line") & isnotnull("listed"), ~has_mismatch.eqNullSafe(True)
    )
    return (
        parse_weather_preambles(inputs.weather_files)
        .join(stations, "station_id", "left")
        .select(
            "file_id",
            "station_id",
            "header_line",
            *TEXT_LABELS.values(),
            *NUMBER_LABELS.values(),
            is_match.alias("matches_list"),
        )
    )


def weather_month_coverage(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Report each registered station's monthly coverage in the training window, to find months to download again."""
    inputs = Inputs(spark, data_dir)
    start_dates = [
        dt.date(year, month, 1)
        for year in recent_years(as_of)
        for month in range(1, 13)
    ]
    expected = _expected_hours_per_period(
        inputs.stations.select("station_id"), start_dates, 1, as_of
    )
    window_start, window_end = (
        lit(day).cast("timestamp_ntz") for day in (start_dates[0], as_of)
    )
    observed = (
        inputs.weather.filter((col("ts") >= window_start) & (col("ts") < window_end))
        .filter(is_on_the_hour("ts") & isnotnull("temperature"))
        .groupBy("station_id", to_date("ts").alias("day"))
        .agg(bit_count(hour_mask("hour(ts)")).alias("hours"))
        .withColumn("report_month", trunc("day", "month"))
    )
    files = inputs.weather_files.withColumn(
        "report_month", trunc("report_month", "month")
    )
    expected_months = expected.withColumnRenamed("start", "report_month")
    return compute_download_coverage(
        expected_months, observed, files, ["station_id", "report_month"]
    )


def demand_year_coverage(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Report each registered series' yearly coverage in the training window, to find years to download again."""
    inputs = Inputs(spark, data_dir)
    start_dates = [dt.date(year, 1, 1) for year in recent_years(as_of)]
    expected = _expected_hours_per_period(
        inputs.series.select("series_id"), start_dates, 12, as_of
    )
    observed = (
        filter_demand_readings(inputs.demand)
        .filter(
            (col("delivery_date") >= start_dates[0]) & (col("delivery_date") < as_of)
        )
        .groupBy(*SERIES_DAY)
        .agg(bit_count(hour_mask("hour_ending")).alias("hours"))
        .withColumn("report_year", F.year("delivery_date"))
    )
    expected_years = expected.select(
        "series_id", F.year("start").alias("report_year"), "expected_hours"
    )
    return compute_download_coverage(
        expected_years, observed, inputs.demand_files, ["series_id", "report_year"]
    )


def weather_clock_check(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare the weather service's UTC history with each station's readings at every whole-hour offset.

    The offset with the lowest `mae` should match the UTC offset in the stations table.
    """
    inputs = Inputs(spark, data_dir)

    def aggregate_mean_temperature(
        readings: DataFrame, ts_column: str, output_column: str
    ) -> DataFrame:
        non_null_readings = readings.filter(isnotnull("temperature"))
        return non_null_readings.groupBy("station_id", ts_column).agg(
            avg("temperature").alias(output_column)
        )

    candidate_offsets = sequence(lit(-MAX_UTC_OFFSET_HOURS), lit(MAX_UTC_OFFSET_HOURS))
    # Force a sort-merge join: Spark estimates the size of the exploded samples from the compressed responses,
    # and would otherwise broadcast them regardless of row count.
    return (
        aggregate_mean_temperature(
            load_recent_service_history(inputs, as_of), "ts_utc", "service"
        )
        .withColumn("shift_hours", explode(candidate_offsets))
        .withColumn("ts", add_hours("ts_utc", "shift_hours"))
        .join(
            aggregate_mean_temperature(inputs.weather, "ts", "own").hint("merge"),
            ["station_id", "ts"],
        )
        .groupBy("station_id", "shift_hours")
        .agg(
            count("*").alias("n_pairs"),
            avg(F.abs(col("service") - col("own"))).alias("mae"),
        )
        .join(
            inputs.stations.select("station_id", "utc_offset_hours"),
            "station_id",
            "left",
        )
        .withColumn(
            "is_listed_offset", col("shift_hours").eqNullSafe(col("utc_offset_hours"))
        )
        .drop("utc_offset_hours")
    )


def scoring_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per feature, the scoring values that are null or outside their series' training range.

    A unit or time zone error shows up as a feature that is mostly out of range.
    """
    training_ranges = (
        stack_daily_features(daily_training_set(spark, data_dir))
        .groupBy("series_id", "feature_no")
        .agg(F.min("value").alias("lowest"), F.max("value").alias("highest"))
    )
    range_status = (
        when(isnull("value"), "n_missing")
        .when(isnull("lowest"), "n_no_history")
        .when(col("lowest") - col("value") > RANGE_TOLERANCE, "n_below")
        .when(col("value") - col("highest") > RANGE_TOLERANCE, "n_above")
        .otherwise("n_inside")
    )
    count_columns = ["n_missing", "n_no_history", "n_below", "n_above", "n_inside"]
    counts = (
        stack_daily_features(daily_scoring_set(spark, data_dir))
        .join(training_ranges, ["series_id", "feature_no"], "left")
        .groupBy("feature_no")
        .agg(*(count_if(range_status == name).alias(name) for name in count_columns))
    )
    return fill_missing_features(counts, count_columns)


def _expected_hours_per_period(
    entities: DataFrame, start_dates: list[dt.date], period_months: int, as_of: dt.date
) -> DataFrame:
    """Return one row per entity and period starting before `as_of`, with its `start` and expected hours to date."""
    periods = entities.withColumn(
        "start", explode(lit([start for start in start_dates if start < as_of]))
    )
    elapsed_days = datediff(
        least(add_months("start", period_months), lit(as_of)), "start"
    )
    return periods.withColumn("expected_hours", elapsed_days * HOURS_PER_DAY)
