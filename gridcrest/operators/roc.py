"""Fold assignment and exact ROC analysis for any DataFrame with `fold`, `label` (0 or 1) and `score`.

A fold may have more distinct scores than one task can sort, so curves are computed over range partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    ntile,
    sequence,
    spark_partition_id,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from gridcrest.session import checkpoint

FOLDS = 10
GRID_POINTS = 100


def assign_folds(df: DataFrame, order_by: str, folds: int = FOLDS) -> DataFrame:
    """Add a stratified `fold`: near-equal blocks per series and label in `order_by` order, larger blocks first."""
    class_window = Window.partitionBy("series_id", "label").orderBy(order_by)
    return df.withColumn("fold", ntile(folds).over(class_window) - 1)


def fill_missing_folds(
    per_fold_df: DataFrame, count_cols: list[str], folds: int = FOLDS
) -> DataFrame:
    """Add a row for every fold missing from `per_fold_df`, and fill nulls in `count_cols` with 0."""
    all_folds_df = per_fold_df.sparkSession.range(folds, numPartitions=1).select(
        col("id").cast("int").alias("fold")
    )
    return all_folds_df.join(per_fold_df, "fold", "left").fillna(0, count_cols)


def compute_roc_steps(scores_df: DataFrame) -> DataFrame:
    """Return one row per fold and distinct score, the input to every ROC curve and AUC in this module.

    `point` ranks the scores in descending order. `new_positives` and `new_negatives` count the rows at the score,
    `true_positives` and `false_positives` those at or above it, and `positives` and `negatives` are fold totals.
    Cumulative sums are computed within balanced range partitions, then offset by the preceding partitions' totals.
    """
    score_counts_df = (
        scores_df.filter(isnotnull("score"))
        .groupBy("fold", "score")
        .agg(
            F.sum("label").alias("new_positives"),
            F.sum(1 - col("label")).alias("new_negatives"),
        )
    )
    # Range boundaries are sampled, so checkpoint to ensure both branches below see the same partitions.
    partitioned_df = checkpoint(
        score_counts_df.repartitionByRange("fold", desc("score")).withColumn(
            "range_no", spark_partition_id()
        )
    )
    increments = {
        "point": lit(1),
        "true_positives": col("new_positives"),
        "false_positives": col("new_negatives"),
    }
    fold_window = Window.partitionBy("fold")
    offsets = [
        (F.sum(name).over(fold_window.orderBy("range_no")) - col(name)).alias(name)
        for name in increments
    ]
    offsets_df = (
        partitioned_df.groupBy("fold", "range_no")
        .agg(*(F.sum(expr).alias(name) for name, expr in increments.items()))
        .select(
            "fold",
            "range_no",
            struct(*offsets).alias("start"),
            F.sum("true_positives").over(fold_window).alias("positives"),
            F.sum("false_positives").over(fold_window).alias("negatives"),
        )
    )
    range_window = (
        Window.partitionBy("fold", "range_no")
        .orderBy(desc("score"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        name: col(f"start.{name}") + F.sum(expr).over(range_window)
        for name, expr in increments.items()
    }
    return (
        partitioned_df.join(offsets_df, ["fold", "range_no"])
        .withColumns(totals)
        .drop("range_no", "start")
    )


def compute_roc_points(steps_df: DataFrame) -> DataFrame:
    """Return the ROC curve of every fold that has both classes, starting with point 0 at the origin."""
    roc_point = struct(
        "point", col("score").alias("threshold"), "true_positives", "false_positives"
    )
    origin = F.expr(
        "named_struct('point', 0L, 'threshold', double(NULL), 'true_positives', 0L, 'false_positives', 0L)"
    )
    points = when(col("point") == 1, array(origin, roc_point)).otherwise(
        array(roc_point)
    )
    return (
        _filter_two_class_folds(steps_df)
        .select("fold", inline(points), "positives", "negatives")
        .withColumn("tpr", col("true_positives") / col("positives"))
        .withColumn("fpr", col("false_positives") / col("negatives"))
        .drop("positives", "negatives")
    )


def compute_fold_auc(steps_df: DataFrame) -> DataFrame:
    """Compute each fold's `auc`: the probability that a positive scores above a negative, counting ties as half."""
    concordant_pairs = col("new_negatives") * (
        col("true_positives") - col("new_positives") / 2
    )
    total_pairs = col("positives").cast("double") * col("negatives")
    return steps_df.groupBy("fold", "positives", "negatives").agg(
        try_divide(F.sum(concordant_pairs), total_pairs).alias("auc")
    )


def interpolate_roc_curves(
    steps_df: DataFrame, n_points: int = GRID_POINTS
) -> DataFrame:
    """Interpolate each curve's `tpr` on a uniform FPR grid. Vertical segments use their maximum, but FPR 0 gives 0.

    Every segment generates the grid points it covers. Positions are compared as integers, in units of
    1 / (negatives * intervals), so a grid point exactly on a vertex is never missed.
    """
    n_intervals = n_points - 1
    segments_df = (
        _filter_two_class_folds(steps_df)
        .filter(col("new_negatives") > 0)
        .withColumn(
            "left", (col("false_positives") - col("new_negatives")) * n_intervals
        )
        .withColumn("first_index", F.expr("(left + negatives - 1) div negatives"))
        .withColumn(
            "last_index",
            F.expr(
                f"if(false_positives = negatives, {n_intervals}, (false_positives * {n_intervals} - 1) div negatives)"
            ),
        )
    )
    index = col("grid_index")
    remaining_fraction = 1 - (index * col("negatives") - col("left")) / (
        col("new_negatives") * n_intervals
    )
    tpr = (col("true_positives") - remaining_fraction * col("new_positives")) / col(
        "positives"
    )
    return (
        segments_df.filter(col("first_index") <= col("last_index"))
        .withColumn("grid_index", explode(sequence("first_index", "last_index")))
        .select(
            "fold",
            index.cast("int").alias("grid_index"),
            (index / n_intervals).alias("fpr"),
            when(index == 0, 0.0)
            .when(index == n_intervals, 1.0)
            .otherwise(tpr)
            .alias("tpr"),
        )
    )


def compute_mean_roc_curve(
    steps_df: DataFrame, n_points: int = GRID_POINTS
) -> DataFrame:
    """Average the folds' curves on the grid, with a band of one population standard deviation clipped to [0, 1]."""
    return (
        interpolate_roc_curves(steps_df, n_points)
        .groupBy("grid_index", "fpr")
        .agg(
            count("*").cast("int").alias("n_folds"),
            avg("tpr").alias("mean_tpr"),
            stddev_pop("tpr").alias("std_tpr"),
        )
        .withColumn("lower_tpr", greatest(col("mean_tpr") - col("std_tpr"), lit(0.0)))
        .withColumn("upper_tpr", least(col("mean_tpr") + col("std_tpr"), lit(1.0)))
    )


def summarize_auc(steps_df: DataFrame, n_points: int = GRID_POINTS) -> DataFrame:
    """Return one row with the AUC of the mean curve and the mean and standard deviation of the fold AUCs.

    The AUC of the mean curve is not the same as the mean of the fold AUCs.
    """
    n_intervals = n_points - 1
    trapezoid_weight = (
        when(col("grid_index").isin(0, n_intervals), 0.5).otherwise(1.0) / n_intervals
    )
    areas_df = compute_mean_roc_curve(steps_df, n_points).select(
        (col("mean_tpr") * trapezoid_weight).alias("strip")
    )
    return areas_df.unionByName(
        compute_fold_auc(steps_df).select("auc"), allowMissingColumns=True
    ).agg(
        count("auc").cast("int").alias("n_folds"),
        F.sum("strip").alias("mean_curve_auc"),
        avg("auc").alias("mean_fold_auc"),
        stddev_pop("auc").alias("auc_std"),
    )


def sketch_scores(scores_df: DataFrame, n_quantiles: int = 2000) -> DataFrame:
    """Approximate the score distribution of each fold and label with evenly spaced quantiles, in a single pass.

    Quantiles are observed scores, so ties are preserved and the TPR and FPR errors are at most 1 / `n_quantiles`.
    """
    percentiles_sql = ", ".join(
        f"{(i + 0.5) / n_quantiles}D" for i in range(n_quantiles)
    )
    sketch = F.expr(
        f"approx_percentile(score, array({percentiles_sql}), {n_quantiles * 5})"
    )
    sketches_df = scores_df.groupBy("fold", "label").agg(sketch.alias("scores"))
    return sketches_df.select("fold", "label", explode("scores").alias("score"))


def _filter_two_class_folds(steps_df: DataFrame) -> DataFrame:
    return steps_df.filter((col("positives") > 0) & (col("negatives") > 0))
