"""Cluster similar products for browsing and for partitioning a vector index."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.functions.vectors import (
    DIMENSIONS,
    distance,
    aggregate_elementwise,
    unit_vectors,
)
from cardmill.plans.evaluation import checkpoint, checkpoint_with_count

_MAX_ITERATIONS = 40
_CONVERGENCE_TOLERANCE = 0.005


class Clustering(NamedTuple):
    """``members`` has ``id``, ``cluster`` and ``distance``; ``centres`` has one row per cluster."""

    members: DataFrame
    centres: DataFrame


def cluster_vectors(
    vectors: DataFrame,
    num_clusters: int = 20,
    seed: int = 0,
    dimensions: int = DIMENSIONS,
) -> Clustering:
    """Run k-means on the valid, L2-normalized embeddings, with at most ``num_clusters``."""
    points, num_points = checkpoint_with_count(
        unit_vectors(vectors.select("id", "embedding"), dimensions)
    )
    if min(num_clusters, num_points) > 1:
        features = points.withColumn("features", array_to_vector("unit"))
        # The default solver fails if there are fewer distinct vectors than clusters.
        k_means = KMeans(
            k=num_clusters,
            maxIter=_MAX_ITERATIONS,
            tol=_CONVERGENCE_TOLERANCE,
            solver="row",
        )
        model = k_means.setSeed(seed).fit(features)
        assignments = model.transform(features).withColumnRenamed(
            "prediction", "cluster"
        )
    else:
        assignments = points.withColumn("cluster", F.lit(0))

    # Recompute the centroids, because the fitted ones lag the final assignment by one iteration.
    centroids = checkpoint(
        assignments.groupBy("cluster").agg(
            aggregate_elementwise("avg", "unit", dimensions).alias("centre"),
            F.count("*").alias("members"),
        )
    )
    members = assignments.join(F.broadcast(centroids), "cluster").select(
        "id", "cluster", distance("unit", "centre").alias("distance")
    )
    return Clustering(members, centroids)
