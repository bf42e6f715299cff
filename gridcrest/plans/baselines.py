"""Simple baseline rankings of days and hours that a peak classifier must outperform."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, count_if, isnotnull, isnull, lit

from gridcrest.operators import roc
from gridcrest.operators.classifier import ClassCounts, class_weight
from gridcrest.operators.joins import join_station_days, with_station_id
from gridcrest.operators.peaks import peak_band_label, with_band_centre
from gridcrest.operators.profiles import (
    aggregate_daily_max_temperature,
    demand_days,
    filter_demand_readings,
    unpivot_hours,
)
from gridcrest.plans.feature_sets import daily_training_set, stratified_folds
from gridcrest.session import checkpoint, create_local_dataframe
from gridcrest.sources.inputs import Inputs

# The logistic baseline's features, scaled to similar ranges so that one regularization strength suits them all.
LOGISTIC_TERMS = {
    "temp_max": "temp_max / 10",
    "hum_mean": "hum_mean / 100",
    "weekend": "double(weekday >= 5)",
}
LOGISTIC_PENALTY = 0.001


def score_by_max_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's `fold` and `label`, with its maximum temperature as `score` (null if there is no reading)."""
    inputs = Inputs(spark, data_dir)
    daily_df = join_station_days(
        with_station_id(stratified_folds(spark, data_dir), inputs.series),
        aggregate_daily_max_temperature(inputs.weather),
    )
    return daily_df.select("fold", "label", col("heat").alias("score"))


def score_by_relative_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-null hour's peak-band `label`, scored by demand relative to the series maximum, as one fold."""
    daily_df = demand_days(filter_demand_readings(Inputs(spark, data_dir).demand))
    max_demand = F.max(array_max("demand_hours")).over(Window.partitionBy("series_id"))
    labelled_df = with_band_centre(daily_df.withColumn("record", max_demand)).filter(
        col("record") > 0
    )
    return (
        unpivot_hours(labelled_df, ["demand"])
        .filter(isnotnull("demand"))
        .select(
            lit(0).alias("fold"),
            peak_band_label().alias("label"),
            (col("demand") / col("record")).alias("score"),
        )
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fold's ROC curve for the baseline that ranks days by maximum temperature."""
    return roc.compute_roc_points(
        roc.compute_roc_steps(score_by_max_temperature(spark, data_dir))
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fold's exact ROC AUC for the temperature baseline; `unscored` counts days without a temperature."""
    scores_df = checkpoint(score_by_max_temperature(spark, data_dir))
    unscored_df = scores_df.groupBy("fold").agg(
        count_if(isnull("score")).alias("unscored")
    )
    count_cols = ["positives", "negatives", "unscored"]
    per_fold_df = unscored_df.join(
        roc.compute_fold_auc(roc.compute_roc_steps(scores_df)), "fold", "left"
    )
    return roc.fill_missing_folds(per_fold_df, count_cols).select(
        "fold", *count_cols, "auc"
    )


def roc_on_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each fold's ROC curve for the temperature baseline at 100 evenly spaced false positive rates."""
    return roc.interpolate_roc_curves(
        roc.compute_roc_steps(score_by_max_temperature(spark, data_dir))
    )


def mean_roc_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the temperature baseline's mean ROC curve across folds, with a band of one standard deviation."""
    return roc.compute_mean_roc_curve(
        roc.compute_roc_steps(score_by_max_temperature(spark, data_dir))
    )


def auc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the temperature baseline in one row: mean-curve AUC, and fold AUC mean and standard deviation."""
    return roc.summarize_auc(
        roc.compute_roc_steps(score_by_max_temperature(spark, data_dir))
    )


def hourly_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of the relative-demand baseline over all hours of all series."""
    auc_df = roc.compute_fold_auc(
        roc.compute_roc_steps(score_by_relative_demand(spark, data_dir))
    )
    return roc.fill_missing_folds(auc_df, ["positives", "negatives"], folds=1).drop(
        "fold"
    )


def logistic_peak_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of a class-weighted logistic regression for top days; empty if a class is missing."""
    feature_exprs = [f"{sql} AS {name}" for name, sql in LOGISTIC_TERMS.items()]
    training_df = daily_training_set(spark, data_dir).selectExpr(
        "label", *feature_exprs
    )
    # Series that share a station have the same features, so collapse duplicate rows and weight them by count.
    grouped_df = checkpoint(
        training_df.dropna().groupBy("label", *LOGISTIC_TERMS).count()
    )
    counts_by_label = dict(grouped_df.groupBy("label").sum("count").collect())
    counts = ClassCounts(
        positives=counts_by_label.get(1, 0), negatives=counts_by_label.get(0, 0)
    )
    coefficients = {}
    if counts.has_both:
        weighted_df = grouped_df.withColumn(
            "weight", col("count") * class_weight(counts.positive_weight)
        )
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=LOGISTIC_PENALTY,
            standardization=False,
            maxIter=500,
            tol=1e-10,
        )
        model = estimator.fit(
            VectorAssembler(
                inputCols=list(LOGISTIC_TERMS), outputCol="features"
            ).transform(weighted_df)
        )
        coefficients = {
            "intercept": model.intercept,
            **dict(zip(LOGISTIC_TERMS, model.coefficients.toArray())),
        }
    coefficient_rows = [
        (term, float(value), counts.rows) for term, value in coefficients.items()
    ]
    return create_local_dataframe(
        spark, coefficient_rows, "term string, coefficient double, n_days bigint"
    )
