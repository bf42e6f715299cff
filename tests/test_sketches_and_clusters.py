"""Tests that approximate results stay within their stated error bounds and that clusters are stable."""

import numpy as np
import pytest

from gridcrest import plans
from gridcrest.operators.clustering import cluster_shapes, run_kmeans
from gridcrest.plans.baselines_sql import RELATIVE_DEMAND_SCORES_SQL
from gridcrest.plans.common_sql import DEMAND_READINGS_SQL
from gridcrest.plans.feature_sets_sql import DAILY_TRAINING_SET_SQL
from gridcrest.plans.quality_sql import TRAINING_VALUES_SQL
from gridcrest.sources.tables import Table
from tests.comparison import assert_matches_sql, run_sql


def assert_quantile(values, estimate, quantile, rank_error):
    assert np.isclose(values, estimate, rtol=0, atol=1e-9).any()
    assert np.mean(values < estimate - 1e-9) <= quantile + rank_error
    assert np.mean(values <= estimate + 1e-9) >= quantile - rank_error


def test_approx_load_duration_quantiles_are_within_error_bounds(spark, medium_dir):
    readings = run_sql(
        f"SELECT zone_id, year(delivery_date) AS year, demand FROM ({DEMAND_READINGS_SQL})",
        medium_dir,
    )
    groups = readings.to_pandas().groupby(["zone_id", "year"]).demand
    rows = plans.approx_load_duration(spark, medium_dir).collect()
    assert len(rows) == 6 * groups.ngroups
    for row in rows:
        values = groups.get_group((row.zone_id, row.delivery_year))
        assert row.n_values == len(values)
        assert_quantile(values, row.demand, row.permille / 1000, 0.0005)


def test_approx_distinct_hours_are_within_error_bounds(spark, messy_dir):
    estimates = plans.approx_reported_hours(spark, messy_dir).toPandas()
    exact_sql = f"""
        SELECT zone_id, period, count(*) AS n_rows, count(DISTINCT (series_id, ts)) AS hours
        FROM (SELECT *, unnest([strftime(delivery_date, '%Y-%m'), strftime(delivery_date, '%Y'), 'all']) AS period
              FROM ({DEMAND_READINGS_SQL})) GROUP BY ALL"""
    merged = estimates.merge(run_sql(exact_sql, messy_dir).to_pandas(), how="outer")
    assert (
        (merged.approx_hours - merged.hours).abs() <= np.maximum(0.05 * merged.hours, 2)
    ).all()


def test_approx_feature_percentiles_are_within_error_bounds(spark, messy_dir):
    features = (
        run_sql(TRAINING_VALUES_SQL, messy_dir).to_pandas().groupby("feature").value
    )
    rows = plans.approx_feature_profile(spark, messy_dir).collect()
    assert len(rows) == features.ngroups == 111
    for row in rows:
        values = features.get_group(row.feature)
        assert (row.n_values, row.n_null) == (values.count(), values.isna().sum())
        assert (row.min_value, row.max_value) == pytest.approx(
            (values.min(), values.max())
        )
        for estimate, quantile in ((row.p01, 0.01), (row.p50, 0.5), (row.p99, 0.99)):
            assert_quantile(values.dropna(), estimate, quantile, 0.002)


def test_approx_roc_curve_is_within_error_bounds_despite_ties(spark, messy_dir):
    hourly_scores = run_sql(RELATIVE_DEMAND_SCORES_SQL, messy_dir).to_pandas()
    counts = (
        hourly_scores.groupby(["score", "label"])
        .size()
        .unstack(fill_value=0)
        .sort_index(ascending=False)
    )
    fpr, tpr = (
        np.append(0, counts[label].cumsum() / counts[label].sum()) for label in (0, 1)
    )
    curve = (
        plans.approx_hourly_roc(spark, messy_dir).toPandas().sort_values("grid_index")
    )
    assert list(curve.grid_index) == list(range(100))
    assert curve.tpr.is_monotonic_increasing and (curve.tpr.min(), curve.tpr.max()) == (
        0,
        1,
    )
    assert (curve.tpr >= np.interp(curve.fpr - 0.002, fpr, tpr) - 0.002).all()
    assert (curve.tpr <= np.interp(curve.fpr + 0.002, fpr, tpr) + 0.002).all()


def test_load_shapes_are_assigned_to_nearest_centroid(spark, small_dir, tmp_path):
    clustered_df = plans.load_shape_clusters(spark, small_dir, str(tmp_path))
    complete_days_sql = f"FROM ({DAILY_TRAINING_SET_SQL}) WHERE list_count(demand_hours) = 24 AND demand_max > 0"
    assert_matches_sql(
        clustered_df,
        f"SELECT series_id, delivery_date, label = 1 AS is_top_day {complete_days_sql}",
        small_dir,
    )
    days = clustered_df.toPandas().merge(
        run_sql(complete_days_sql, small_dir).to_pandas()
    )
    shapes = np.stack(days.demand_hours / days.demand_max)
    cluster_means = np.stack(
        [shapes[days.cluster == cluster].mean(axis=0) for cluster in range(6)]
    )
    distances = np.linalg.norm(shapes[:, None] - cluster_means, axis=2)
    np.testing.assert_allclose(
        days.distance, distances[days.index, days.cluster], atol=1e-9
    )
    assert np.mean(distances.argmin(axis=1) == days.cluster) >= 0.99
    centroids = (
        Table(spark, str(tmp_path / "shape_centres"))
        .read()
        .toPandas()
        .sort_values("cluster")
    )
    np.testing.assert_allclose(np.stack(centroids.centre), cluster_means)
    assert (
        list(centroids.n_days)
        == list(np.bincount(days.cluster))
        == sorted(centroids.n_days, reverse=True)
    )


def test_few_distinct_shapes_produce_one_cluster_each(spark):
    shapes_df = spark.range(60).selectExpr(
        "array_repeat(double(id % 3) / 7, 24) AS shape"
    )
    for clustered_df, centroids_df in (
        cluster_shapes(shapes_df),
        run_kmeans(shapes_df, seeds=[[9.0] * 24, [10.0] * 24]),
    ):
        assert [row.n_days for row in centroids_df.collect()] == [20, 20, 20]
        assert clustered_df.where("distance > 1e-9").isEmpty()
