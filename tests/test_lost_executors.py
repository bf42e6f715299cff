"""Tests that previously prepared results remain correct after executor loss."""

import pytest

from gridcrest import plans
from gridcrest.operators import binning
from gridcrest.plans.baselines_sql import ROC_CURVE_SQL
from gridcrest.plans.peaks_sql import SERIES_PEAK_SHARES_SQL
from tests.comparison import assert_matches_sql


def lose_executor_data(spark):
    """Simulate executor loss by dropping cached blocks and shuffle output."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def test_bin_edges_are_unchanged_by_executor_loss_before_each_pass(spark, monkeypatch):
    df = (
        spark.range(20_000)
        .selectExpr("array(1 + id / 1e6) AS values", "int(id % 2) AS label")
        .checkpoint()
    )
    expected_edges = binning.find_edges(df, (10_000, 10_000), bins=8)

    def count_ranges_after_executor_loss(
        *args, original_count_ranges=binning.count_ranges
    ):
        lose_executor_data(spark)
        return original_count_ranges(*args)

    monkeypatch.setattr(binning, "count_ranges", count_ranges_after_executor_loss)
    assert binning.find_edges(df, (10_000, 10_000), bins=8) == expected_edges


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (plans.roc_curve, ROC_CURVE_SQL),
        (plans.series_peak_shares, SERIES_PEAK_SHARES_SQL),
    ],
    ids=["roc_curve", "series_peak_shares"],
)
def test_checkpointed_results_survive_executor_loss(spark, messy_dir, job, sql):
    result_df = job(spark, messy_dir)
    lose_executor_data(spark)
    assert_matches_sql(result_df, sql, messy_dir)
