"""A separate gradient-boosted tree classifier for every series.

MLlib needs hundreds of Spark jobs per model, which doesn't scale to millions of models. Instead, Spark groups
the rows by series and each task trains locally on its groups, which have at most one row per calendar day.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from gridcrest.operators.classifier import (
    OUTLOOK_SETTINGS,
    BoostingSettings,
    feature_array,
    with_prediction,
)
from gridcrest.operators.profiles import SERIES_DAY

# A series has only five peaks a year. L2 regularization and a minimum Hessian sum per leaf limit overfitting.
LEAF_L2_PENALTY = 1.0
MIN_LEAF_HESSIAN = 1.0
MIN_GAIN = 1e-6

# Lower than any real feature value, so a split can isolate missing values.
MISSING_SENTINEL = -1e300

_SCORES_SCHEMA = "series_id bigint, delivery_date date, positives bigint, negatives bigint, p1 double"


def score_per_series(
    training_df: DataFrame,
    scoring_df: DataFrame,
    features: Sequence[str],
    settings: BoostingSettings = OUTLOOK_SETTINGS,
) -> DataFrame:
    """Train one model per series on its rows in `training_df`, and score its rows in `scoring_df`.

    A series whose training data lacks either class gets no model and null probabilities.
    """
    labelled_df = training_df.select(
        *SERIES_DAY, "label", feature_array(training_df, features).alias("features")
    )
    unlabelled_df = scoring_df.select(
        *SERIES_DAY, feature_array(scoring_df, features).alias("features")
    )

    def score_series(table: pa.Table) -> pa.Table:
        table = table.sort_by("delivery_date")
        labels = table["label"].to_numpy().astype(float)
        is_unlabelled = np.isnan(labels)
        positives = int(np.sum(labels == 1))
        negatives = int(np.sum(labels == 0))
        result = table.filter(is_unlabelled).select(SERIES_DAY)
        probabilities = pa.nulls(len(result), pa.float64())
        if positives and negatives and len(result):
            feature_matrix = (
                table["features"]
                .combine_chunks()
                .flatten()
                .fill_null(MISSING_SENTINEL)
                .to_numpy()
                .reshape(len(table), -1)
            )
            weights = np.select(
                [labels == 1, labels == 0], [negatives / positives, 1.0], default=0.0
            )
            probabilities = pa.array(
                _fit_predict_boosted_trees(
                    feature_matrix, labels == 1, weights, settings
                )[is_unlabelled]
            )
        for name, count in (("positives", positives), ("negatives", negatives)):
            result = result.append_column(name, pa.array(np.full(len(result), count)))
        return result.append_column("p1", probabilities)

    # Boosting costs far more per byte than adaptive query execution assumes, so set the partition count explicitly.
    spark = training_df.sparkSession
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        2 * spark.sparkContext.defaultParallelism,
    )
    combined_df = labelled_df.unionByName(
        unlabelled_df, allowMissingColumns=True
    ).repartition(n_partitions, "series_id")
    scores_df = combined_df.groupBy("series_id").applyInArrow(
        score_series, _SCORES_SCHEMA
    )
    return with_prediction(scores_df.withColumn("has_model", isnotnull("p1")))


def _fit_predict_boosted_trees(
    feature_matrix: np.ndarray,
    is_peak: np.ndarray,
    weights: np.ndarray,
    settings: BoostingSettings,
) -> np.ndarray:
    """Fit trees by Newton boosting on the logistic loss and return probabilities. Zero-weight rows are only scored."""
    bin_edges = np.quantile(
        feature_matrix[weights > 0],
        np.linspace(0, 1, settings.bins)[:-1],
        axis=0,
        method="lower",
    )
    bins = np.column_stack(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(bin_edges.T, feature_matrix.T)
        ]
    )
    hist_indices = bins + settings.bins * np.arange(feature_matrix.shape[1])
    log_odds = np.zeros(len(feature_matrix))
    for _ in range(settings.trees):
        probabilities = 1 / (1 + np.exp(-log_odds))
        gradient = weights * (probabilities - is_peak)
        hessian = weights * probabilities * (1 - probabilities)
        nodes = [(np.arange(len(feature_matrix)), 0)]
        while nodes:
            rows, depth = nodes.pop()
            can_split = (
                depth < settings.depth and hessian[rows].sum() >= 2 * MIN_LEAF_HESSIAN
            )
            left_mask = (
                _find_best_split(
                    hist_indices[rows], gradient[rows], hessian[rows], settings.bins
                )
                if can_split
                else None
            )
            if left_mask is None:
                log_odds[rows] -= (
                    settings.learning_rate
                    * gradient[rows].sum()
                    / (hessian[rows].sum() + LEAF_L2_PENALTY)
                )
            else:
                nodes += [(rows[left_mask], depth + 1), (rows[~left_mask], depth + 1)]
    return 1 / (1 + np.exp(-log_odds))


def _find_best_split(
    hist_indices: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, n_bins: int
) -> np.ndarray | None:
    """Return the left child's row mask for the highest-gain split, or None if no split reaches `MIN_GAIN`."""
    n_features = hist_indices.shape[1]

    def cumulative_histogram(weights: np.ndarray) -> np.ndarray:
        histogram = np.bincount(
            hist_indices.ravel(), np.repeat(weights, n_features), n_features * n_bins
        )
        return histogram.reshape(n_features, n_bins).cumsum(axis=1).ravel()

    left_gradient = cumulative_histogram(gradient)
    left_hessian = cumulative_histogram(hessian)
    right_gradient = gradient.sum() - left_gradient
    right_hessian = hessian.sum() - left_hessian
    split_scores = left_gradient**2 / (
        left_hessian + LEAF_L2_PENALTY
    ) + right_gradient**2 / (right_hessian + LEAF_L2_PENALTY)
    split_scores[np.minimum(left_hessian, right_hessian) < MIN_LEAF_HESSIAN] = 0
    best_split = int(split_scores.argmax())
    if (
        split_scores[best_split]
        - gradient.sum() ** 2 / (hessian.sum() + LEAF_L2_PENALTY)
        < MIN_GAIN
    ):
        return None
    return hist_indices[:, best_split // n_bins] <= best_split
