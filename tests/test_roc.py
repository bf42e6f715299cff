"""Tests for ROC analysis against hand-computed values, a brute-force reference and MLlib."""

import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from gridcrest.operators import roc
from gridcrest.session import session_settings

SCORES_SCHEMA = "fold int, label int, score double"


def test_roc_curve_matches_hand_computed_values(spark):
    steps_df = roc.compute_roc_steps(
        spark.createDataFrame(
            [(0, 1, 0.9), (0, 0, 0.7), (0, 1, 0.6), (0, 0, 0.2)], SCORES_SCHEMA
        )
    )
    points = [
        (row.fpr, row.tpr)
        for row in roc.compute_roc_points(steps_df).orderBy("point").collect()
    ]
    assert points == [(0, 0), (0, 0.5), (0.5, 0.5), (0.5, 1), (1, 1)]
    assert roc.compute_fold_auc(steps_df).first().auc == 0.75
    assert [
        row.tpr
        for row in roc.interpolate_roc_curves(steps_df, 5)
        .orderBy("grid_index")
        .collect()
    ] == [0, 0.5, 1, 1, 1]


def test_single_class_folds_have_null_auc_and_are_excluded_from_summary(spark):
    rows = [(0, 1, 3.0), (0, 0, 3.0), (1, 1, 1.0), (1, 0, None), (2, 0, 1.0)]
    steps_df = roc.compute_roc_steps(spark.createDataFrame(rows, SCORES_SCHEMA))
    assert dict(roc.compute_fold_auc(steps_df).select("fold", "auc").collect()) == {
        0: 0.5,
        1: None,
        2: None,
    }
    assert tuple(roc.summarize_auc(steps_df).first()) == pytest.approx((1, 0.5, 0.5, 0))


def test_running_totals_are_exact_across_range_partitions(spark):
    rng = random.Random(3)
    rows = [
        (rng.randrange(2), label, round(rng.gauss(label, 1), 2))
        for label in [0] * 900 + [1] * 100
    ]
    scores_df = spark.createDataFrame(rows, SCORES_SCHEMA)
    many_partitions_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "23",
    }
    with session_settings(spark, many_partitions_conf):
        steps_df = roc.compute_roc_steps(scores_df)
    auc_by_fold = dict(roc.compute_fold_auc(steps_df).select("fold", "auc").collect())
    for fold in (0, 1):
        positives, negatives = (
            [s for f, label, s in rows if (f, label) == (fold, target_label)]
            for target_label in (1, 0)
        )
        u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
        assert auc_by_fold[fold] == pytest.approx(
            u_statistic / len(positives) / len(negatives), abs=1e-12
        )
        sorted_steps = (
            steps_df.filter(f"fold = {fold}")
            .orderBy("point")
            .select("point", "score")
            .collect()
        )
        assert list(map(tuple, sorted_steps)) == list(
            enumerate(sorted({*positives, *negatives}, reverse=True), start=1)
        )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    # MLlib would rank -0.0 below 0.0; adding zero normalizes -0.0 to 0.0.
    first_fold_df = scores_df.filter("fold = 0").selectExpr(
        "label", "score + 0 AS score"
    )
    assert auc_by_fold[0] == pytest.approx(evaluator.evaluate(first_fold_df))


def test_assign_folds_puts_remainder_rows_in_first_folds(spark):
    df = spark.range(15).selectExpr("id", "1 AS series_id", "1 AS label")
    folds = [row.fold for row in roc.assign_folds(df, "id").orderBy("id").collect()]
    assert folds == [0, 0, 1, 1, 2, 2, 3, 3, 4, 4, 5, 6, 7, 8, 9]
