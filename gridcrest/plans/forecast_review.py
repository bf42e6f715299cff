"""Jobs that summarise published forecasts and evaluate them against actuals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    bit_count,
    col,
    count,
    count_if,
    datediff,
    get,
    isnotnull,
    lag,
    lit,
    max_by,
    posexplode,
    try_divide,
    when,
)

from gridcrest.functions.clock import hour_end
from gridcrest.operators.forecasts import (
    HORIZON_HOURS,
    get_latest_documents,
    get_latest_responses,
    error_statistics,
    interpolate_hourly_weather,
)
from gridcrest.operators.joins import join_salted, join_station_times
from gridcrest.operators.peaks import (
    BAND_RADIUS,
    exceeds_threshold,
    daily_peaks,
    label_top_days,
    collect_peak_records,
    with_day_peak,
    with_threshold_at_issue,
)
from gridcrest.operators.profiles import (
    FORECAST_WEATHER,
    SERIES_DAY,
    SERIES_HOUR,
    demand_days,
    filter_demand_readings,
    pivot_forecast_days,
    unpivot_hours,
)
from gridcrest.plans.feature_sets import parse_forecasts
from gridcrest.session import checkpoint, resolve_job_folder
from gridcrest.sources.forecast_xml import (
    WHOLE_AREA,
    forecast_entries,
    good_entries,
    parse_forecast_areas,
)
from gridcrest.sources.inputs import Inputs
from gridcrest.sources.tables import ValidatedTable
from gridcrest.sources.weather_json import parse_weather_responses


def forecast_horizon_max(
    spark: SparkSession, data_dir: str, area: str = WHOLE_AREA
) -> DataFrame:
    """Return the five-day demand and weather forecast maxima for each listed series, with their source IDs."""
    inputs = Inputs(spark, data_dir)
    documents, responses = parse_forecasts(inputs, area)
    demand = get_latest_documents(documents).select(
        "series_id",
        "document_id",
        array_max(F.slice(good_entries(), 1, HORIZON_HOURS)["demand"]).alias(
            "demand_max"
        ),
    )
    weather = (
        interpolate_hourly_weather(get_latest_responses(responses))
        .groupBy("station_id", "response_id")
        .agg(
            *(
                F.max(name).alias(f"{prefix}_max")
                for prefix, name in FORECAST_WEATHER.items()
            )
        )
    )
    with_weather = join_salted(
        inputs.series, weather, ["station_id"], salt_from="series_id", how="left"
    )
    return with_weather.join(demand, "series_id", "left").select(
        "series_id",
        "document_id",
        "response_id",
        "demand_max",
        *(f"{prefix}_max" for prefix in FORECAST_WEATHER),
    )


def forecast_horizon_hours(
    spark: SparkSession, data_dir: str, area: str = WHOLE_AREA
) -> DataFrame:
    """Return the five-day forecasts in long format for charting: one row per listed series, metric and hour."""
    inputs = Inputs(spark, data_dir)
    documents, responses = parse_forecasts(inputs, area)
    demand = (
        get_latest_documents(documents)
        .select(
            "series_id",
            posexplode(F.slice(good_entries(), 1, HORIZON_HOURS)).alias(
                "position", "entry"
            ),
        )
        .select(
            "series_id",
            lit("demand").alias("metric"),
            (col("position") + 1).alias("step"),
            hour_end("entry.delivery_date", "entry.hour_ending").alias("ts"),
            col("entry.demand").alias("value"),
        )
        .join(inputs.series, "series_id", "left_semi")
    )
    station_hours = interpolate_hourly_weather(
        get_latest_responses(responses), inputs.stations
    )
    weather = (
        join_salted(inputs.series, station_hours, ["station_id"], salt_from="series_id")
        .withColumnRenamed("ts_local", "ts")
        .unpivot(
            ["series_id", "step", "ts"],
            list(FORECAST_WEATHER.values()),
            "metric",
            "value",
        )
    )
    return demand.unionByName(weather)


def area_forecast_peaks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    area: str = WHOLE_AREA,
) -> DataFrame:
    """Return each area's forecast peak per document and day, and its coincident demand at the main `area`'s peak.

    Writes `area_entries`, including invalid entries and unparseable documents with a rejection reason.
    """
    folder = resolve_job_folder(spark, "area_forecast_peaks", output_dir)
    parsed = forecast_entries(
        parse_forecast_areas(Inputs(spark, data_dir).forecast_documents)
    )
    entries = (
        ValidatedTable(spark, f"{folder}/area_entries").overwrite(parsed).accepted()
    )
    sort_key = "shiftleft(bigint(block_no), 32) + entry_no"
    days = with_day_peak(
        pivot_forecast_days(
            entries, ["document_id", "area", "series_id", "issue_date"], sort_key
        )
    )
    day_window = Window.partitionBy("document_id", "delivery_date")
    main_peak_hour = F.max(when(col("area") == area, col("peak_hour"))).over(day_window)
    return days.select(
        "document_id",
        "area",
        "delivery_date",
        "series_id",
        "issue_date",
        bit_count("hour_mask").alias("n_hours"),
        "peak_demand",
        "peak_hour",
        get("demand_hours", main_peak_hour - 1).alias("demand_at_main_peak"),
    )


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each day's forecast peak demand and peak hour between consecutive archived issues."""
    issue_window = Window.partitionBy(*SERIES_DAY).orderBy("issue_date")
    return with_day_peak(_build_forecast_days(Inputs(spark, data_dir))).select(
        *SERIES_DAY,
        "issue_date",
        "peak_demand",
        "peak_hour",
        lag("issue_date").over(issue_window).alias("previous_issue"),
        (col("peak_demand") - lag("peak_demand").over(issue_window)).alias(
            "peak_change"
        ),
        (col("peak_hour") - lag("peak_hour").over(issue_window)).alias("hour_shift"),
    )


def demand_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for archived demand forecasts by series and lead time; `wape` is relative to actuals."""
    inputs = Inputs(spark, data_dir)
    forecasts = _build_forecast_days(inputs).withColumnRenamed(
        "demand_hours", "forecast_hours"
    )
    days = forecasts.join(_build_actual_days(inputs), list(SERIES_DAY))
    wape = try_divide(
        F.sum(F.abs(col("forecast") - col("actual"))), F.sum(F.abs("actual"))
    )
    return (
        unpivot_hours(days, ["forecast", "actual"])
        .dropna(subset=["forecast", "actual"])
        .groupBy("series_id", "lead_days")
        .agg(*error_statistics(), wape.alias("wape"))
    )


def forecast_as_of_day_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each hour's latest forecast issued before its delivery date to the actual, for leakage-free backtests."""
    inputs = Inputs(spark, data_dir)
    latest_forecasts = (
        unpivot_hours(
            _build_forecast_days(inputs).filter(col("lead_days") > 0), ["demand"]
        )
        .filter(isnotnull("demand"))
        .groupBy(*SERIES_HOUR)
        .agg(
            F.max("issue_date").alias("issue_date"),
            max_by("demand", "issue_date").alias("forecast"),
        )
    )
    return latest_forecasts.join(
        _build_actual_days(inputs), list(SERIES_DAY), "left"
    ).select(
        *SERIES_HOUR,
        "issue_date",
        datediff("delivery_date", "issue_date").alias("lead_days"),
        "forecast",
        get("actual_hours", col("hour_ending") - 1).alias("actual"),
    )


def peak_call_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a simple threshold rule for predicting the top days, by lead time.

    The rule flags a day whose forecast peak would rank in the year's top five as of the issue date.
    """
    inputs = Inputs(spark, data_dir)
    actual = checkpoint(label_top_days(daily_peaks(inputs.demand)))
    forecast = with_day_peak(_build_forecast_days(inputs)).withColumnsRenamed(
        {"peak_demand": "forecast_peak", "peak_hour": "forecast_hour"}
    )
    cases = with_threshold_at_issue(
        forecast.join(actual, list(SERIES_DAY)), collect_peak_records(actual)
    )
    is_predicted_peak = exceeds_threshold("forecast_peak")
    is_actual_peak = col("label") == 1
    in_band = F.abs(col("forecast_hour") - col("peak_hour")) <= BAND_RADIUS
    return cases.groupBy("lead_days").agg(
        count("*").alias("n_cases"),
        count_if(is_predicted_peak & is_actual_peak).alias("hits"),
        count_if(is_predicted_peak & ~is_actual_peak).alias("false_alarms"),
        count_if(~is_predicted_peak & is_actual_peak).alias("misses"),
        count_if(is_predicted_peak & is_actual_peak & in_band).alias("band_hits"),
    )


def weather_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of interpolated weather forecasts against observations, by station, metric and lead day."""
    inputs = Inputs(spark, data_dir)
    metrics = list(FORECAST_WEATHER.values())
    actual = inputs.weather.groupBy("station_id", "ts").agg(
        *(avg(name).alias(f"actual_{name}") for name in metrics)
    )
    forecast = interpolate_hourly_weather(
        parse_weather_responses(inputs.weather_responses, "forecast"), inputs.stations
    )
    stack_args = ", ".join(f"'{name}', {name}, actual_{name}" for name in metrics)
    return (
        join_station_times(forecast, actual, "ts_local")
        .selectExpr(
            "station_id",
            "int(ceil(step / 24)) AS lead_day",
            f"stack({len(metrics)}, {stack_args}) AS (metric, forecast, actual)",
        )
        .dropna(subset=["forecast", "actual"])
        .groupBy("station_id", "metric", "lead_day")
        .agg(*error_statistics())
    )


def _build_forecast_days(inputs: Inputs) -> DataFrame:
    days = pivot_forecast_days(
        inputs.demand_forecasts, ["series_id", "issue_date"], "line_no"
    )
    return days.withColumn("lead_days", datediff("delivery_date", "issue_date"))


def _build_actual_days(inputs: Inputs) -> DataFrame:
    return demand_days(filter_demand_readings(inputs.demand)).select(
        *SERIES_DAY, col("demand_hours").alias("actual_hours")
    )
