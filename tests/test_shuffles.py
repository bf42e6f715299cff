"""Tests that hourly rows are shuffled as daily rows, or at least partitioned by day, to keep shuffles small."""

import datetime as dt
import re
from contextlib import suppress
from pathlib import Path
from types import SimpleNamespace

import pytest

from gridcrest import plans
from gridcrest.functions.clock import hour_end
from gridcrest.operators.features import build_daily_measures
from gridcrest.operators.joins import colocate_by_station, join_weather_readings
from gridcrest.operators.profiles import DEMAND_MEASURES, WEATHER_MEASURES
from gridcrest.session import session_settings
from gridcrest.streaming.demand import CurrentDemand
from tests.comparison import assert_same_rows

N_HOURS = 48_000


@pytest.fixture(scope="module")
def hours(spark):
    """Return 100 days of hourly demand for 20 series."""
    return spark.range(N_HOURS, numPartitions=2).selectExpr(
        "id div 2400 AS series_id",
        "1L AS zone_id",
        "date_add('2025-01-01', int(id div 24 % 100)) AS delivery_date",
        "int(id % 24 + 1) AS hour_ending",
        "double(pmod(hash(id), 50)) AS market_demand",
        "double(pmod(hash(id, 1), 50)) AS demand",
        "to_timestamp_ntz(date_add(delivery_date, 1)) AS loaded_at",
    )


def measure_shuffle_bytes(spark, action) -> int:
    """Return the total size of the shuffle files left by `action()`, with auto-broadcast joins disabled."""
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    total_bytes = 0
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        action()
    for path in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            total_bytes += path.stat().st_size
    return total_bytes


def get_shuffle_keys(spark, capsys, build_df) -> list[list[str]]:
    """Return the keys of each hash shuffle in the plan of `build_df()`, last first, with auto-broadcast joins disabled."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        df = build_df()
        capsys.readouterr()
        df.explain()
    shuffles = re.findall("Exchange hashpartitioning(.*)", capsys.readouterr().out)
    return [re.findall(r"(\w+)#", keys) for keys in shuffles]


def test_legacy_label_join_does_not_shuffle_by_timestamp(spark, small_dir, capsys):
    shuffle_keys = get_shuffle_keys(
        spark, capsys, lambda: plans.hourly_training_set_legacy(spark, small_dir)
    )
    assert shuffle_keys and not any("ts" in key for key in shuffle_keys)


def test_latest_version_join_does_not_shuffle_by_hour(
    spark, messy_dir, capsys, monkeypatch
):
    monkeypatch.setattr(
        "gridcrest.operators.quality.broadcast_if_small",
        lambda df, *_: df.hint("merge"),
    )
    demand_df, series_df = (
        spark.read.parquet(f"{messy_dir}/demand_{name}.parquet")
        for name in ("history", "series")
    )
    demand_df = demand_df.selectExpr("*", "_metadata.row_index AS row_id")
    shuffle_keys = get_shuffle_keys(
        spark, capsys, lambda: plans.quality.validate_demand(demand_df, series_df)
    )
    assert shuffle_keys and not any("hour_ending" in key for key in shuffle_keys)


def test_current_demand_batch_stays_within_shuffle_size_limit(spark, hours, tmp_path):
    assert (
        measure_shuffle_bytes(
            spark, lambda: CurrentDemand(spark, str(tmp_path)).process(hours, 0)
        )
        < 10 * N_HOURS
    )


def test_weather_join_shuffles_less_than_hourly_join_and_handles_split_days_and_gaps(
    spark, hours
):
    series_df = spark.range(19).selectExpr(
        "id AS series_id", "nullif(id % 4, 3) AS station_id"
    )
    # Readings have random half-hour timestamps, so some hours have several readings and others have none.
    weather_df = spark.range(6000, numPartitions=3).selectExpr(
        "id % 2 AS station_id",
        "timestampadd(MINUTE, 30 * pmod(hash(id), 4000), TIMESTAMP_NTZ '2025-01-01') AS ts",
        "nullif(id % 30, 7) AS temperature",
    )
    with_station_df = hours.join(series_df, "series_id", "left").withColumn(
        "ts", hour_end()
    )
    results = []
    expected_df = with_station_df.join(
        weather_df.selectExpr("*", "true AS matched"), ["station_id", "ts"], "left"
    ).fillna(False)
    daily_join_bytes = measure_shuffle_bytes(
        spark,
        lambda: results.append(
            join_weather_readings(hours, weather_df, series_df).toArrow()
        ),
    )
    hourly_join_bytes = measure_shuffle_bytes(
        spark,
        lambda: assert_same_rows(
            results[0].select(expected_df.columns), expected_df.toArrow()
        ),
    )
    assert daily_join_bytes < 0.8 * hourly_join_bytes


def test_clustering_partition_count_scales_with_input_size(
    spark, small_dir, monkeypatch
):
    min_partitions = 3 * spark.sparkContext.defaultParallelism

    def check_partitions_and_abort(shapes_df):
        assert shapes_df.rdd.getNumPartitions() >= min_partitions
        raise InterruptedError

    n_hours = spark.read.parquet(f"{small_dir}/demand_history.parquet").count()
    monkeypatch.setattr("gridcrest.session.HOURS_PER_TASK", n_hours // min_partitions)
    monkeypatch.setattr(plans.peaks, "cluster_shapes", check_partitions_and_abort)
    with pytest.raises(InterruptedError):
        plans.load_shape_clusters(spark, small_dir)


@pytest.fixture(scope="module")
def history(spark, hours):
    """Return hourly demand, weather for four stations and the series-to-station mapping.

    The measure values are synthetic and incompressible; `n_bytes` is their raw size.
    """
    weather_df = spark.range(N_HOURS // 5, numPartitions=2).selectExpr(
        "id div 2400 AS station_id",
        "timestampadd(HOUR, id % 2400, TIMESTAMP_NTZ '2025-01-01') AS ts",
        *(f"sin(hash(id, '{name}')) AS {name}" for name in WEATHER_MEASURES),
        "ts AS loaded_at",
    )
    noise_exprs = (
        f"sin(hash(series_id, delivery_date, hour_ending, '{name}')) AS {name}"
        for name in DEMAND_MEASURES
    )
    demand_df = hours.drop(*DEMAND_MEASURES).selectExpr("*", *noise_exprs)
    series_df = spark.range(20).selectExpr("id AS series_id", "id % 4 AS station_id")
    return SimpleNamespace(
        demand=demand_df,
        weather=weather_df,
        series=series_df,
        n_bytes=8 * (2 * N_HOURS + 4 * N_HOURS // 5),
    )


def test_sparse_column_filter_shuffles_each_value_once(
    spark, history, tmp_path, monkeypatch
):
    monkeypatch.setattr(plans.quality, "Inputs", lambda *_: history)
    monkeypatch.setattr(plans.quality, "STATION_COLUMNS", WEATHER_MEASURES)
    profile, output_dir = [], str(tmp_path)
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: profile.extend(
            plans.sparse_column_filter(spark, "", output_dir).collect()
        ),
    )
    # The last hour of each series has no weather reading.
    expected = dict.fromkeys(DEMAND_MEASURES, (N_HOURS, 0)) | dict.fromkeys(
        WEATHER_MEASURES, (N_HOURS, 20)
    )
    assert {row.column_name: (row.n_rows, row.n_null) for row in profile} == expected
    assert shuffle_bytes < 1.6 * history.n_bytes


def test_colocate_by_station_splits_skewed_station_and_preserves_daily_measures(
    spark, history, monkeypatch
):
    monkeypatch.setattr("gridcrest.operators.joins.SERIES_PER_COPY", 2)
    # Series 0 maps to two stations, 1 has a duplicate mapping, 18 has a null station and 19 is missing.
    station_sql = "CASE id WHEN 18 THEN NULL WHEN 19 THEN 2L ELSE 1L END AS station_id"
    series_df = spark.range(21).selectExpr("id % 19 AS series_id", station_sql)
    # Shift demand back to cover the last day of the previous year, which the first (midnight) reading belongs to.
    demand_df = history.demand.withColumn(
        "delivery_date", history.demand.delivery_date - 3
    )
    colocated_df = build_daily_measures(
        *colocate_by_station(demand_df, history.weather, series_df, 5),
        series_df,
        within=["task"],
    )
    baseline_df = build_daily_measures(demand_df, history.weather, series_df)
    actual, expected = (
        df.drop("band_centre").toArrow() for df in (colocated_df, baseline_df)
    )
    assert sorted(map(str, actual.drop_columns("task").to_pylist())) == sorted(
        map(str, expected.to_pylist())
    )
    assert max(
        actual.group_by("task").aggregate([([], "count_all")])["count_all"].to_pylist()
    ) < 0.7 * len(actual)
