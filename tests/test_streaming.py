"""Test that streaming results are independent of row order and unaffected by failure recovery."""

import datetime as dt
import json
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, floor, rand, spark_partition_id

from gridcrest import streaming
from gridcrest.operators.classifier import BoostingSettings
from gridcrest.session import session_settings
from gridcrest.sources.inputs import Inputs
from gridcrest.stores.labels import PeakLabelStore
from gridcrest.streaming import results_sql
from gridcrest.streaming.demand import (
    CurrentDemand,
    DailyDemand,
    DemandFileLoader,
    TopDays,
    ZoneLoad,
)
from gridcrest.streaming.forecasts import LatestDemandForecast, LatestWeatherForecast
from gridcrest.streaming.outages import StationRuns
from gridcrest.streaming.weather_join import with_routes
from tests.comparison import assert_matches_sql
from tests.samples import (
    MORNING_TS,
    at,
    make_demand_row,
    make_forecast_xml_block,
    make_forecast_xml,
    make_weather_sample,
)

SMALL_MODEL_SETTINGS = BoostingSettings(trees=2)
# Top days are rewritten five at a time, and a weather forecast writes 120 hourly rows to each of two tables.
ROWS_WRITTEN_PER_INPUT_ROW = {
    DemandFileLoader: 1,
    CurrentDemand: 1,
    DailyDemand: 2,
    TopDays: 7,
    ZoneLoad: 2,
    StationRuns: 1,
    LatestDemandForecast: 1,
    LatestWeatherForecast: 240,
}


@pytest.fixture
def one_row(spark, make_tables):
    day = dt.date(2025, 7, 2)
    common_fields = {"series_id": 1, "station_id": 1, "fetched_at": MORNING_TS}
    document = make_forecast_xml([make_forecast_xml_block(day, [(1, 5)])])
    response = json.dumps({"list": [make_weather_sample(MORNING_TS)]})
    data_dir = make_tables(
        demand_history=[make_demand_row(1, day, 17, 9999.0)],
        weather_history=[
            {
                **common_fields,
                "ts": MORNING_TS,
                "temperature": 1.0,
                "loaded_at": MORNING_TS,
            }
        ],
        demand_files=[
            {
                **common_fields,
                "file_id": 99,
                "report_year": 2025,
                "file_name": "a",
                "body": f"\n\n\n\n{day},1,2,3",
            }
        ],
        forecast_documents=[
            {**common_fields, "document_id": 99, "issue_date": day, "body": document}
        ],
        weather_responses=[
            {**common_fields, "response_id": 99, "kind": "forecast", "body": response}
        ],
    )
    return Inputs(spark, data_dir)


def count_rows_written(directory) -> int:
    return sum(
        pq.read_metadata(path).num_rows for path in directory.rglob("part-*.parquet")
    )


@pytest.mark.parametrize(
    ("job_type", "source", "sql"),
    [
        (DemandFileLoader, "demand_files", results_sql.STREAM_DEMAND_FILES_SQL),
        (CurrentDemand, "demand", results_sql.STREAM_DEMAND_UPSERT_SQL),
        (DailyDemand, "demand", results_sql.STREAM_DAILY_DEMAND_SQL),
        (TopDays, "demand", results_sql.STREAM_TOP_DAYS_SQL),
        (ZoneLoad, "demand", results_sql.STREAM_ZONE_LOAD_SQL),
        (StationRuns, "weather", results_sql.STREAM_STATION_OUTAGES_SQL),
        (
            LatestDemandForecast,
            "forecast_documents",
            results_sql.STREAM_LATEST_DEMAND_FORECAST_SQL,
        ),
        (
            LatestWeatherForecast,
            "weather_responses",
            results_sql.STREAM_LATEST_WEATHER_FORECAST_SQL,
        ),
    ],
    ids=[
        "files",
        "current",
        "daily",
        "top",
        "zones",
        "runs",
        "demand_forecast",
        "weather_forecast",
    ],
)
def test_stream_tolerates_reordering_replay_and_compaction_and_writes_incrementally(
    spark, messy_dir, one_row, tmp_path, monkeypatch, job_type, source, sql
):
    source_df = (
        getattr(Inputs(spark, messy_dir), source)
        .withColumn("batch", floor(rand(5) * 3))
        .checkpoint()
    )
    with monkeypatch.context() as patch:
        patch.setattr("gridcrest.sources.tables.MERGE_WIDTH", 2)
        for batch_id in (0, 1, 2, 2):
            job_type(spark, str(tmp_path)).process(
                source_df.filter(col("batch") == batch_id).drop("batch"), batch_id
            )
    assert_matches_sql(job_type(spark, str(tmp_path)).result(), sql, messy_dir)

    count_before = count_rows_written(tmp_path)
    job_type(spark, str(tmp_path)).process(getattr(one_row, source), 3)
    assert (
        count_rows_written(tmp_path) - count_before
        == ROWS_WRITTEN_PER_INPUT_ROW[job_type]
    )


def test_new_peak_rewrites_only_new_and_displaced_peak_days(
    spark, messy_dir, one_row, tmp_path
):
    history_df = Inputs(spark, messy_dir).demand
    store = PeakLabelStore(spark, str(tmp_path))
    store.seed(history_df)
    count_before = count_rows_written(tmp_path)
    assert store.update(history_df.union(one_row.demand), one_row.demand).count() == 2
    assert count_rows_written(tmp_path) - count_before == 2


@pytest.mark.parametrize("max_broadcast_rows", [10, 9])
def test_route_join_spreads_skewed_key_across_partitions(spark, max_broadcast_rows):
    demand_df = spark.range(9000, numPartitions=8).selectExpr(
        "if(id % 3 < 2, 0, id % 20) AS series_id",
        "timestamp_seconds(id) AS ts",
        "ts AS loaded_at",
        "1D AS demand",
    )
    routes_df = spark.range(10).selectExpr("id AS series_id", "id + 100 AS station_id")
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        routed_df = with_routes(demand_df, routes_df, max_broadcast_rows)
        rows = routed_df.select(
            "series_id", "station_id", spark_partition_id().alias("task")
        ).collect()
    assert len(rows) == 9000 and max(Counter(row.task for row in rows).values()) < 3000
    assert all(
        row.station_id == (row.series_id + 100 if row.series_id < 10 else None)
        for row in rows
    )


def test_join_window_is_72_hours_across_dst_transitions(spark, make_tables):
    spring = dt.date(2025, 3, 7)
    autumn = dt.date(2024, 11, 1)
    data_dir = make_tables(
        demand_series=[{"series_id": 1, "zone_id": 1, "station_id": 1}],
        demand_history=[
            make_demand_row(1, day, 1, 5.0, loaded_at=at(day, 33))
            for day in (spring, autumn)
        ],
        weather_history=[
            {
                "station_id": 1,
                "ts": at(day, 1),
                "temperature": float(lag),
                "loaded_at": at(day, 33 + lag),
            }
            for day in (spring, autumn)
            for lag in (72, 73)
        ],
    )
    assert [
        row.temperature
        for row in streaming.stream_demand_weather_join(spark, data_dir).collect()
    ] == [72, 72]
