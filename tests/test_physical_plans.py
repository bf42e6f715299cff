"""Tests for the physical plan properties that scalability depends on."""

import json
import re

import pytest
from pyspark.sql.functions import spark_partition_id

from gridcrest import plans
from gridcrest.operators.joins import join_station_days
from gridcrest.operators.profiles import aggregate_daily_max_temperature
from gridcrest.session import broadcast_if_small, session_settings
from tests.samples import MORNING_TS, make_weather_sample

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_physical_plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "job",
    [
        plans.daily_training_set,
        plans.daily_scoring_set,
        plans.hourly_training_set,
        plans.forecast_horizon_max,
        plans.interpolate_weather_gaps,
        plans.series_peak_shares,
        plans.weather_clock_check,
    ],
)
def test_core_jobs_stay_distributed_and_in_the_jvm(spark, small_dir, capsys, job):
    with session_settings(spark, NO_BROADCAST_CONF):
        plan = get_physical_plan(job(spark, small_dir), capsys)
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition|Python|InArrow|InPandas", plan
    )


def children(node) -> list:
    return [node.children().apply(i) for i in range(node.children().size())]


def find_station_joins(node):
    if (
        node.nodeName() == "SortMergeJoin"
        and "station_id" in node.leftKeys().toString()
    ):
        yield node
    for child in children(node):
        yield from find_station_joins(child)


@pytest.mark.parametrize(
    "job",
    [
        plans.daily_training_set,
        plans.daily_scoring_set,
        plans.hourly_training_set,
        plans.join_hourly_weather,
        plans.forecast_horizon_hours,
        plans.weather_forecast_accuracy,
    ],
)
def test_station_joins_have_exchanges_on_both_sides_for_skew_splitting(
    spark, small_dir, job
):
    with session_settings(spark, NO_BROADCAST_CONF):
        joins = list(
            find_station_joins(
                job(spark, small_dir)._jdf.queryExecution().executedPlan().initialPlan()
            )
        )
    assert joins
    for join in joins:
        left, right = (children(sort)[0] for sort in children(join))
        # Each station's latest response joins to one row of the station table, so that join has no hot key.
        is_one_to_one = (
            "recency" in left.simpleString(99)
            and "utc_offset_hours" in right.output().toString()
        )
        assert is_one_to_one or left.nodeName() == right.nodeName() == "Exchange"


def test_top_days_prunes_columns_pushes_down_filters_and_shuffles_only_daily_rows(
    spark, small_dir, capsys
):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(plans.top_days_per_year(spark, small_dir), capsys)
    assert (
        "struct<series_id:bigint,delivery_date:date,hour_ending:int,demand:double>"
        in plan
    )
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(hour_ending,24\)", plan)
    assert re.findall(r"Exchange hashpartitioning\(series_id#\w+, (\w+)#", plan) == [
        "peak_year",
        "delivery_date",
    ]
    assert re.search(r"WindowGroupLimit.*Partial", plan)


def test_each_download_is_parsed_once(spark, small_dir, capsys):
    plan = get_physical_plan(plans.daily_scoring_set(spark, small_dir), capsys)
    # A JSON body is parsed in three steps: the envelope, the sample list and each sample.
    assert (plan.count("from_xml("), plan.count("from_json(")) == (1, 3)


def test_broadcast_if_small_respects_max_rows(spark, capsys):
    for n_rows, join_strategy in ((10, "BroadcastHashJoin"), (11, "SortMergeJoin")):
        assert join_strategy in get_physical_plan(
            spark.range(99).join(
                broadcast_if_small(spark.range(n_rows), max_rows=10), "id"
            ),
            capsys,
        )


def test_aqe_splits_skewed_station_partition(spark, capsys):
    days_df = spark.range(60_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS series_id",
        "if(id % 3 < 2, 0, id) AS station_id",
        "DATE '2025-07-01' AS delivery_date",
    )
    noon_sql = "TIMESTAMP_NTZ '2025-07-01 12:00' AS ts"
    weather_df = spark.range(100).selectExpr(
        "id AS station_id", noon_sql, "30D AS temperature"
    )
    low_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, NO_BROADCAST_CONF | low_threshold_conf):
        joined_df = join_station_days(
            days_df.checkpoint(),
            aggregate_daily_max_temperature(weather_df.checkpoint()),
        )
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in get_physical_plan(joined_df, capsys)


def test_skewed_station_is_spread_across_partitions_with_default_skew_thresholds(
    spark, make_tables
):
    response = {
        "kind": "forecast",
        "fetched_at": MORNING_TS,
        "body": json.dumps({"list": [make_weather_sample(MORNING_TS)]}),
    }
    data_dir = make_tables(
        demand_series=[
            {"series_id": n, "zone_id": 1, "station_id": max(1, n - 19_900)}
            for n in range(20_000)
        ],
        weather_responses=[{"response_id": 1, "station_id": 1, **response}],
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        hours_df = plans.forecast_horizon_hours(spark, data_dir)
        partition_sizes = [
            row["count"]
            for row in hours_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert (
        sum(partition_sizes) == 19_902 * 360
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_shifted_weather_samples_are_not_broadcast_despite_small_size_estimate(
    spark, small_dir, capsys
):
    plan = get_physical_plan(plans.weather_clock_check(spark, small_dir), capsys)
    assert re.findall(r"(\w+Join) \[station_id#\w+, ts#", plan) == ["SortMergeJoin"]


@pytest.mark.parametrize(
    "job", [plans.hourly_peak_outlook_legacy, plans.daily_peak_outlook_legacy]
)
def test_legacy_outlooks_prepare_scoring_set_concurrently_with_training(
    spark, small_dir, monkeypatch, job
):
    def abort_job(train, df):
        raise InterruptedError

    monkeypatch.setattr(plans.outlook, "while_training", abort_job)
    monkeypatch.setattr(
        plans.outlook,
        "fit_classifier",
        lambda *_: pytest.fail("Training ran on its own."),
    )
    monkeypatch.setattr(plans.outlook, "checkpoint", lambda df: df)
    with pytest.raises(InterruptedError):
        job(spark, small_dir)
