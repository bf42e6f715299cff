"""Calibrate the class-weighted classifier's scores into peak probabilities, and select alert thresholds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    explode,
    expr,
    lit,
    struct,
    when,
    zeroifnull,
)

from gridcrest.operators import roc
from gridcrest.session import checkpoint, create_local_dataframe
from gridcrest.sources.tables import Table

_KNOT_SCHEMA = "p1 double, chance double"


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing piecewise linear map from score `p1` to peak probability `chance`, clamped at both ends.

    Each probability level has at most two knots. The levels are distinct fractions whose denominators sum to the
    number of examples, so n examples give at most about n^(2/3) levels, and in practice far fewer.
    """

    scores: Sequence[float]
    chances: Sequence[float]

    @classmethod
    def fit(cls, predictions: DataFrame) -> Calibration:
        """Fit the `label` of held-out `predictions` by least squares, using MLlib's parallel isotonic regression."""
        aggregations = avg("label").alias("label"), count("*").cast("double").alias(
            "weight"
        )
        by_score = checkpoint(predictions.groupBy("p1").agg(*aggregations))
        if by_score.isEmpty():
            return cls((), ())
        model = IsotonicRegression(featuresCol="p1", weightCol="weight").fit(by_score)
        return cls(
            model.boundaries.toArray().tolist(), model.predictions.toArray().tolist()
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Calibration:
        knots = Table(spark, path).read().toArrow().sort_by("p1")
        return cls(knots["p1"].to_pylist(), knots["chance"].to_pylist())

    def save(self, spark: SparkSession, path: str) -> None:
        Table(spark, path).overwrite(
            create_local_dataframe(
                spark, list(zip(self.scores, self.chances)), _KNOT_SCHEMA
            )
        )

    def chance(self, score: Column) -> Column:
        """Return the calibrated probability for `score`, or null if the calibration was fitted on no data."""
        if not self.scores:
            return lit(None).cast("double")
        scores = np.array(self.scores)
        probabilities = np.array(self.chances)

        def interpolate(values: pa.Array) -> pa.Array:
            calibrated = np.interp(
                values.to_numpy(zero_copy_only=False), scores, probabilities
            )
            return pa.array(calibrated.clip(0, 1), from_pandas=True)

        return arrow_udf(interpolate, "double")(score)


def alert_thresholds(
    predictions: DataFrame, target_percents: Sequence[int]
) -> DataFrame:
    """For each `lead_days` and target recall in percent, return the highest `p1` threshold that reaches that recall.

    Rows with tied scores get the same alert decision. A lead time with no peaks (label 1) gets a null `threshold` and
    zero hits, false alarms and misses.
    """
    if not target_percents or not all(
        0 < percent <= 100 for percent in target_percents
    ):
        raise ValueError(
            f"Target shares must lie between 1 and 100 percent, but are {list(target_percents)}."
        )
    roc_steps = roc.compute_roc_steps(
        predictions.select(
            col("lead_days").alias("fold"), "label", col("p1").alias("score")
        )
    )
    meets_target_recall = (col("new_positives") > 0) & expr(
        "100 * true_positives >= target_percent * positives"
    )
    operating_point = F.max(
        when(meets_target_recall, struct("score", "true_positives", "false_positives"))
    )
    hits = zeroifnull(operating_point["true_positives"])
    return (
        roc_steps.withColumn(
            "target_percent", explode(lit(sorted(set(target_percents))))
        )
        .groupBy(
            col("fold").alias("lead_days"), "target_percent", "positives", "negatives"
        )
        .agg(
            operating_point["score"].alias("threshold"),
            hits.alias("hits"),
            zeroifnull(operating_point["false_positives"]).alias("false_alarms"),
            (col("positives") - hits).alias("misses"),
        )
    )
