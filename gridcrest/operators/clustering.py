"""K-means clustering of daily load shapes, refined until assignments converge and no cluster is empty."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    arrow_udf,
    col,
    count,
    count_if,
    get,
    lit,
    max_by,
)

from gridcrest.functions.hour_arrays import HOURS_PER_DAY
from gridcrest.session import create_local_dataframe

N_CLUSTERS = 6
MAX_MISASSIGNED_FRACTION = 0.005
SEED = 26
# Floating-point error alone can put identical shapes this far from their mean.
SHAPE_DISTANCE_TOLERANCE = 1e-9

Centroids = list[list[float]]


def cluster_shapes(
    shapes: DataFrame, k: int = N_CLUSTERS
) -> tuple[DataFrame, DataFrame]:
    """Cluster rows by their `shape` hour array. The input should be stored or checkpointed.

    Returns the rows with their `cluster` and `distance` to its centroid, and the centroids with their cluster sizes.
    Clusters are numbered by descending size. There are fewer than `k` only if there are fewer distinct shapes.
    MLlib stops based on centroid movement and may leave clusters empty, so `run_kmeans` refines its centroids.
    """
    if shapes.isEmpty():
        return run_kmeans(shapes, [], k)
    kmeans = KMeans(k=k, seed=SEED, maxIter=100, tol=3e-4)
    model = kmeans.fit(shapes.select(array_to_vector(col("shape")).alias("features")))
    return run_kmeans(shapes, np.array(model.clusterCenters()).tolist(), k)


def run_kmeans(
    shapes: DataFrame, seeds: Centroids, k: int = N_CLUSTERS
) -> tuple[DataFrame, DataFrame]:
    """Run Lloyd's algorithm from `seeds` until almost every row is assigned to its nearest centroid."""
    while True:
        assigned = shapes.withColumn(
            "seed", _nearest_centroid(_centroid_distances(seeds))
        )
        mean = Summarizer.mean(array_to_vector(col("shape")))
        cluster_stats = (
            assigned.groupBy("seed")
            .agg(count("*").alias("n_days"), mean.alias("mean"))
            .collect()
        )
        clusters = sorted(
            cluster_stats, key=lambda cluster: (-cluster.n_days, cluster.seed)
        )
        centroids = [c.mean.toArray().tolist() for c in clusters]
        sizes = [c.n_days for c in clusters]
        cluster_id = (
            array_position(
                lit([c.seed for c in clusters]).cast("array<int>"), col("seed")
            )
            - 1
        )
        rows = assigned.withColumns(
            {
                "cluster": cluster_id.cast("int"),
                "distances": _centroid_distances(centroids),
            }
        )
        n_misassigned, max_distance, outlier = rows.agg(
            count_if(array_min("distances") < get("distances", "cluster")),
            F.max(array_min("distances")),
            max_by("shape", array_min("distances")),
        ).first()
        if 0 < len(centroids) < k and max_distance > SHAPE_DISTANCE_TOLERANCE:
            seeds = [*centroids, outlier]
        elif n_misassigned > MAX_MISASSIGNED_FRACTION * sum(sizes):
            seeds = centroids
        else:
            break
    summary = list(zip(range(k), sizes, centroids))
    return (
        rows.select(
            *shapes.columns, "cluster", get("distances", "cluster").alias("distance")
        ),
        create_local_dataframe(
            shapes.sparkSession,
            summary,
            "cluster int, n_days bigint, centre array<double>",
        ),
    )


def _nearest_centroid(distances: Column) -> Column:
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _centroid_distances(centroids: Centroids) -> Column:
    """Return the Euclidean distance from `shape` to each centroid. NumPy is far faster than nested array lambdas."""

    @arrow_udf("array<double>")
    def compute_distances(shapes: pa.Array) -> pa.Array:
        points = shapes.flatten().to_numpy().reshape(-1, 1, HOURS_PER_DAY)
        distances = np.linalg.norm(points - np.array(centroids), axis=2)
        return pa.ListArray.from_arrays(
            np.arange(len(shapes) + 1) * len(centroids), distances.ravel()
        )

    return compute_distances("shape")
