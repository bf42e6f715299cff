"""Streaming jobs for published forecasts. Their results don't depend on the order or batching of the downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, isnotnull, struct, to_date

from gridcrest.operators.forecasts import (
    DOCUMENT_RECENCY_COLUMNS,
    RESPONSE_RECENCY_COLUMNS,
    interpolate_hourly_weather,
)
from gridcrest.operators.peaks import (
    exceeds_threshold,
    daily_peaks,
    collect_peak_records,
    with_day_peak,
    with_threshold_at_issue,
)
from gridcrest.operators.profiles import (
    FORECAST_WEATHER,
    SERIES_HOUR,
    pivot_forecast_days,
)
from gridcrest.session import checkpoint, resolve_job_folder, repartition_small_scan
from gridcrest.sources.forecast_xml import (
    WHOLE_AREA,
    forecast_entries,
    parse_forecast_documents,
)
from gridcrest.sources.inputs import Inputs
from gridcrest.sources.tables import accepted
from gridcrest.sources.weather_json import parse_weather_responses
from gridcrest.stores.incremental import IncrementalTable, RevisedTable, Touched
from gridcrest.streaming.feeds import MicroBatchJob, replay

ALERT_DAYS = 6

_STATION_HOUR = ("station_id", "day", "ts_utc")


class LatestDemandForecast(MicroBatchJob):
    """Maintains the latest forecast for each hour. Hours missing from a newer document keep their previous value."""

    def __init__(self, spark: SparkSession, folder: str, area: str = WHOLE_AREA):
        super().__init__(spark, folder)
        self._area = area
        schema = (
            "series_id bigint, delivery_date date, hour_ending int, demand double, "
            "issue_date date, document_id bigint, fetched_at timestamp_ntz, entry_no int"
        )
        self._hours = IncrementalTable(
            spark, f"{folder}/latest_demand_forecast", schema, _get_latest_entries
        )
        self.quarantine = self.table(
            "quarantine",
            "document_id bigint, entry_no int, reason string, raw_text string",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        entries = forecast_entries(
            checkpoint(
                parse_forecast_documents(
                    repartition_small_scan(batch, "document_id"), self._area
                )
            )
        )
        self.quarantine.append(entries.filter(isnotnull("reason")), batch_id)
        self._hours.add(accepted(entries), batch_id)

    def result(self) -> DataFrame:
        return self._hours.read().drop("fetched_at", "entry_no")


class LatestWeatherForecast(MicroBatchJob):
    """Maintains each station's hourly forecast, taking all of an hour's values from the latest response covering it.

    Rows from older responses are also retained, so that a redelivered response is counted only once.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        hour_fields = (
            "station_id bigint, ts_utc timestamp_ntz, response_id bigint, step int, "
            "temperature double, humidity double, pressure double, day date"
        )
        self._all = IncrementalTable(
            spark,
            f"{folder}/response_hours",
            f"{hour_fields}, fetched_at timestamp_ntz",
            _deduplicate_hours,
            "day",
        )
        self._latest = RevisedTable(
            spark,
            f"{folder}/latest_weather_forecast",
            f"{hour_fields}, n_responses bigint",
            _STATION_HOUR,
            "day",
        )
        self.quarantine = self.table(
            "quarantine", "response_id bigint, station_id bigint, reason string"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        parsed = checkpoint(parse_weather_responses(batch, "forecast"))
        self.quarantine.append(parsed.filter(isnotnull("reason")), batch_id)
        new_hours = checkpoint(
            interpolate_hourly_weather(parsed).withColumn("day", to_date("ts_utc"))
        )
        self._all.add(new_hours, batch_id)
        latest_forecast = F.max(
            struct(*RESPONSE_RECENCY_COLUMNS, "step", *FORECAST_WEATHER.values())
        ).alias("winner")
        candidates = self._all.read(Touched.by(new_hours, _STATION_HOUR, "day"))
        latest_hours = candidates.groupBy(*_STATION_HOUR).agg(
            latest_forecast, count("*").alias("n_responses")
        )
        self._latest.add(latest_hours.select("*", "winner.*"), batch_id)

    def result(self) -> DataFrame:
        return self._latest.read().drop("day")


class PeakAlerts(MicroBatchJob):
    """Appends an alert for each of a forecast's first six days whose peak would rank in the year's top five."""

    def __init__(self, history: DataFrame, folder: str, area: str = WHOLE_AREA):
        super().__init__(history.sparkSession, folder)
        self._area = area
        self._records = checkpoint(collect_peak_records(daily_peaks(history)))
        self._alerts = self.table(
            "peak_alerts",
            "document_id bigint, delivery_date date, series_id bigint, issue_date date, "
            "forecast_peak double, peak_hour int, peak_to_beat double",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        entries = accepted(
            forecast_entries(
                parse_forecast_documents(
                    repartition_small_scan(batch, "document_id"), self._area
                )
            )
        )
        entries_in_horizon = entries.filter(
            datediff("delivery_date", "issue_date").between(0, ALERT_DAYS - 1)
        )
        forecast_peaks = with_day_peak(
            pivot_forecast_days(
                entries_in_horizon,
                ["document_id", "series_id", "issue_date"],
                "entry_no",
            )
        )
        alerts = with_threshold_at_issue(forecast_peaks, self._records).filter(
            exceeds_threshold("peak_demand")
        )
        self._alerts.append(
            alerts.withColumnRenamed("peak_demand", "forecast_peak"), batch_id
        )

    def result(self) -> DataFrame:
        return self._alerts.read()


def stream_latest_demand_forecast(
    spark: SparkSession, data_dir: str, area: str = WHOLE_AREA
) -> DataFrame:
    """Replay the XML forecasts into a table of the latest forecast for each hour."""
    job = LatestDemandForecast(
        spark, resolve_job_folder(spark, "stream_latest_demand_forecast"), area
    )
    return replay(job, Inputs(spark, data_dir).forecast_documents, "fetched_at")


def stream_latest_weather_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the weather API responses into a table of each station's latest hourly forecast."""
    job = LatestWeatherForecast(
        spark, resolve_job_folder(spark, "stream_latest_weather_forecast")
    )
    return replay(job, Inputs(spark, data_dir).weather_responses, "fetched_at")


def stream_peak_alerts(
    spark: SparkSession, data_dir: str, area: str = WHOLE_AREA
) -> DataFrame:
    """Replay the XML forecasts and alert on days forecast to exceed the fifth-highest peak of the year to date."""
    inputs = Inputs(spark, data_dir)
    job = PeakAlerts(
        inputs.demand, resolve_job_folder(spark, "stream_peak_alerts"), area
    )
    return replay(job, inputs.forecast_documents, "fetched_at")


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    precedence = struct(
        *DOCUMENT_RECENCY_COLUMNS,
        (-col("entry_no")).alias("earliness"),
        "entry_no",
        "demand",
    )
    return (
        entries.groupBy(*SERIES_HOUR)
        .agg(F.max(precedence).alias("winner"))
        .select(*SERIES_HOUR, "winner.*")
    )


def _deduplicate_hours(hours: DataFrame) -> DataFrame:
    return hours.dropDuplicates(["response_id", "step"])
