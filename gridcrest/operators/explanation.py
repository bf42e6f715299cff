"""Exact Shapley (SHAP) values of the peak classifier's log-odds, following Lundberg, Erion and Lee (2018).

A split on an excluded feature averages its branches by their training weight (cover). Each leaf is therefore weighted
by a product over the features on its path: the cover fraction for an excluded feature, otherwise 1 if the row meets
its split conditions and 0 if not. The Shapley values of such a product are integrals of low-degree polynomials, which
Gauss-Legendre quadrature computes exactly with a few points. Only the trees are collected to the driver; rows are
explained on the executors without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import aggregate, arrays_zip, col, exp, inline, lit

from gridcrest.operators.binning import bin_indices
from gridcrest.operators.classifier import PeakClassifier, feature_array
from gridcrest.session import resolve_job_folder

# MLlib's logistic loss defines the margin as half the log-odds.
_LOG_ODDS_PER_MARGIN = 2

# Maps each feature on a path to (exclusive lower bin bound, inclusive upper bin bound, cover fraction).
_Path = Mapping[int, tuple[float, float, float]]


@dataclass(frozen=True)
class _Leaf:
    log_odds: float
    path: _Path


def explain(model: PeakClassifier, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per input row and `feature`, with its `value` and `contribution` and the row's `log_odds` and `p1`.

    `base` is the log-odds with all features excluded. An input row's contributions sum to `log_odds - base`.
    """
    leaves = _read_leaves(rows.sparkSession, model)
    base = math.fsum(
        leaf.log_odds * math.prod(cover for *_, cover in leaf.path.values())
        for leaf in leaves
    )
    values = rows.select(*keys, feature_array(rows, model.features).alias("value"))
    return (
        values.withColumn("bins", bin_indices(col("value"), model.edges))
        .mapInArrow(
            partial(_with_contributions, leaves),
            f"{values.schema.toDDL()}, contribution array<double>",
        )
        .withColumns({"feature": lit(list(model.features)), "base": lit(base)})
        .withColumn(
            "log_odds", aggregate("contribution", "base", lambda acc, x: acc + x)
        )
        .select(
            *keys,
            inline(arrays_zip("feature", "value", "contribution")),
            "base",
            "log_odds",
        )
        .withColumn("p1", 1 / (1 + exp(-col("log_odds"))))
    )


def _read_leaves(spark: SparkSession, model: PeakClassifier) -> list[_Leaf]:
    """Save the model and read back its leaves, since MLlib exposes node training weights only in a saved model."""
    folder = resolve_job_folder(spark, "explained_trees")
    model.trees.save(folder)
    nodes = {
        (tree, node.id): node
        for tree, node in spark.read.parquet(f"{folder}/data").collect()
    }
    tree_weights = model.trees.treeWeights

    def iter_leaves(tree: int, node: Row, path: _Path) -> Iterator[_Leaf]:
        if node.leftChild < 0:
            yield _Leaf(
                _LOG_ODDS_PER_MARGIN * tree_weights[tree] * node.prediction, path
            )
            return
        feature, [threshold] = (
            node.split.featureIndex,
            node.split.leftCategoriesOrThreshold,
        )
        low, high, cover = path.get(feature, (-math.inf, math.inf, 1.0))
        left = nodes[tree, node.leftChild]
        right = nodes[tree, node.rightChild]
        for child, bounds in (
            (left, (low, min(high, threshold))),
            (right, (max(low, threshold), high)),
        ):
            child_fraction = child.impurityStats[0] / (
                left.impurityStats[0] + right.impurityStats[0]
            )
            yield from iter_leaves(
                tree, child, {**path, feature: (*bounds, cover * child_fraction)}
            )

    return [
        leaf
        for tree in range(len(tree_weights))
        for leaf in iter_leaves(tree, nodes[tree, 0], {})
    ]


def _with_contributions(
    leaves: Sequence[_Leaf], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        bins = batch["bins"].flatten().to_numpy().reshape(len(batch), -1).T.copy()
        shap_values = pa.FixedSizeListArray.from_arrays(
            _compute_shap_values(leaves, bins).T.ravel(), len(bins)
        )
        yield batch.drop_columns("bins").append_column(
            "contribution", shap_values.cast(pa.list_(pa.float64()))
        )


def _compute_shap_values(leaves: Sequence[_Leaf], bins: np.ndarray) -> np.ndarray:
    """Compute SHAP values for a batch. Both `bins` and the result have shape (n_features, n_rows)."""
    points, weights = np.polynomial.legendre.leggauss(
        max(1, *((len(leaf.path) + 1) // 2 for leaf in leaves))
    )
    shap_values = np.zeros(bins.shape)
    for leaf in (leaf for leaf in leaves if leaf.path):
        features = list(leaf.path)
        lower_bounds, upper_bounds, covers = np.array(list(leaf.path.values())).T[
            :, :, None
        ]
        deltas = (
            (bins[features] > lower_bounds) & (bins[features] <= upper_bounds)
        ) - covers
        # Scale each feature's delta by the expected product over the others, each included with the same probability.
        for probability, weight in zip((points + 1) / 2, weights / 2):
            factors = covers + probability * deltas
            shap_values[features] += (
                leaf.log_odds * weight * deltas * (factors.prod(axis=0) / factors)
            )
    return shap_values
