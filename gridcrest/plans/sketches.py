"""Single-pass approximate aggregations using fixed-size, mergeable sketches with small, documented errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    map_from_arrays,
    percentile_approx,
    substring_index,
    trunc,
    xxhash64,
    year,
)

from gridcrest.operators import roc
from gridcrest.operators.features import stack_daily_features, fill_missing_features
from gridcrest.operators.profiles import SERIES_HOUR, filter_demand_readings
from gridcrest.plans.baselines import score_by_relative_demand
from gridcrest.plans.feature_sets import daily_training_set
from gridcrest.sources.inputs import Inputs

DURATION_PERMILLES = (100, 500, 900, 950, 990, 999)
FEATURE_PERCENTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
# 2**14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_LG_K = 14


def approx_load_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly demand quantiles per zone and year, mostly in the upper tail, with rank error below 0.0005."""
    quantiles = percentile_approx(
        "demand", [permille / 1000 for permille in DURATION_PERMILLES], accuracy=5000
    )
    return (
        filter_demand_readings(Inputs(spark, data_dir).demand)
        .groupBy("zone_id", year("delivery_date").alias("delivery_year"))
        .agg(count("*").alias("n_values"), quantiles.alias("quantiles"))
        .withColumn(
            "by_permille", map_from_arrays(lit(list(DURATION_PERMILLES)), "quantiles")
        )
        .select("*", explode("by_permille").alias("permille", "demand"))
        .select("zone_id", "delivery_year", "permille", "n_values", "demand")
    )


def approx_reported_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and estimate distinct series-hours per zone by month, year and overall; excess rows are duplicates.

    Only the monthly sketches are built from rows. Yearly and overall estimates merge those sketches.
    """
    sketch = hll_sketch_agg(xxhash64(*SERIES_HOUR), DISTINCT_SKETCH_LG_K)
    month = col("month").cast("string")
    periods = array(
        substring_index(month, "-", 2), substring_index(month, "-", 1), lit("all")
    )
    return (
        filter_demand_readings(Inputs(spark, data_dir).demand)
        .groupBy("zone_id", trunc("delivery_date", "month").alias("month"))
        .agg(count("*").alias("n_rows"), sketch.alias("hours"))
        .withColumn("period", explode(periods))
        .groupBy("zone_id", "period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("hours")).alias("approx_hours"),
        )
    )


def approx_hourly_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 100-point ROC curve for all hours scored by relative demand, accurate to 0.002 in TPR and FPR."""
    sketch = roc.sketch_scores(score_by_relative_demand(spark, data_dir))
    return roc.interpolate_roc_curves(roc.compute_roc_steps(sketch)).drop("fold")


def approx_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the 111 daily features: exact null counts and ranges, and percentiles with rank error below 0.002."""
    percentiles = percentile_approx(
        "value", list(FEATURE_PERCENTILES.values()), accuracy=1500
    )
    profile = (
        stack_daily_features(daily_training_set(spark, data_dir))
        .groupBy("feature_no")
        .agg(
            count("value").alias("n_values"),
            count_if(isnull("value")).alias("n_null"),
            F.min("value").alias("min_value"),
            *(percentiles[i].alias(name) for i, name in enumerate(FEATURE_PERCENTILES)),
            F.max("value").alias("max_value"),
        )
    )
    return fill_missing_features(profile, ["n_values", "n_null"])
