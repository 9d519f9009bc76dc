"""Detect products whose embedding fits another category much better than their own."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.functions.vectors import (
    DIMENSIONS,
    as_matrix,
    aggregate_elementwise,
    row_chunks,
    unit_vectors,
)
from cardmill.plans.evaluation import checkpoint, checkpoint_with_count
from cardmill.plans.ordering import with_position

CENTROIDS_PER_PASS = 100_000

# Floating-point tolerance for comparing sums of unit vectors and cosine similarities.
_ROUNDING_TOLERANCE = 1e-12


def find_misclassified_products(
    products: DataFrame,
    vectors: DataFrame,
    margin: float = 0.1,
    min_members: int = 5,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Score embedded products by cosine similarity to their own and the nearest category centroid.

    A product is flagged ``misfiled`` if the nearest centroid scores more than ``margin`` higher. A
    category needs ``min_members`` embedded products to have a centroid. At most
    ``CENTROIDS_PER_PASS`` centroids are broadcast at a time, with one pass over the products each.
    """
    normalized = unit_vectors(vectors.select("id", "embedding"), dimensions)
    points = checkpoint(products.select("id", "category_id").join(normalized, "id"))
    centroids, num_centroids = checkpoint_with_count(
        points.dropna(subset="category_id")
        .groupBy("category_id")
        .agg(
            aggregate_elementwise("avg", "unit", dimensions).alias("centre"),
            F.count("*").alias("members"),
        )
        .filter(
            (F.col("members") >= min_members)
            & F.exists("centre", lambda x: F.abs(x) > _ROUNDING_TOLERANCE)
        )
    )

    scored = points.selectExpr(
        "*",
        "double(NULL) AS own_similarity",
        "bigint(NULL) AS best_category_id",
        "double(NULL) AS best_similarity",
    )
    if num_centroids > CENTROIDS_PER_PASS:
        ranked = with_position(centroids, ["category_id"])
        for offset in range(0, num_centroids, CENTROIDS_PER_PASS):
            batch = ranked.filter(
                F.col("position").between(offset, offset + CENTROIDS_PER_PASS - 1)
            )
            scored = checkpoint(_compare_with_centroids(scored, batch))
    elif num_centroids:
        scored = _compare_with_centroids(scored, centroids)

    similarity_gap = F.col("best_similarity") - F.col("own_similarity")
    return scored.drop("unit").withColumn(
        "misfiled", F.coalesce(similarity_gap > margin, F.lit(False))
    )


def _compare_with_centroids(scored: DataFrame, centroids: DataFrame) -> DataFrame:
    """Update the three result columns from a batch of centroids.

    The batch's category ids must be greater than those of all previous batches.
    """
    centroid_table = (
        centroids.select("category_id", "centre").toArrow().sort_by("category_id")
    )
    matrix = as_matrix(centroid_table["centre"])
    broadcast_centroids = scored.sparkSession.sparkContext.broadcast(
        (
            centroid_table["category_id"].to_numpy(),
            matrix / np.linalg.norm(matrix, axis=1, keepdims=True),
        )
    )

    @F.arrow_udf("own double, category long, best double")
    def match(category_ids: pa.Array, vectors: pa.Array) -> pa.Array:
        centroid_ids, unit_centroids = broadcast_centroids.value
        own_idx = (
            pc.index_in(category_ids, pa.array(centroid_ids)).fill_null(-1).to_numpy()
        )
        return pa.concat_arrays(
            list(
                _match_centroids(
                    as_matrix(vectors), own_idx, centroid_ids, unit_centroids
                )
            )
        )

    keep_current_best = (
        F.col("best_similarity") >= F.col("_match.best") - _ROUNDING_TOLERANCE
    )
    updated_columns = {
        "own_similarity": F.coalesce("own_similarity", "_match.own"),
        "best_category_id": F.when(
            keep_current_best, F.col("best_category_id")
        ).otherwise(F.col("_match.category")),
        "best_similarity": F.greatest("best_similarity", "_match.best"),
    }
    matched = scored.withColumn("_match", match("category_id", "unit"))
    return matched.withColumns(updated_columns).drop("_match")


def _match_centroids(
    vectors: np.ndarray,
    own_idx: np.ndarray,
    centroid_ids: np.ndarray,
    unit_centroids: np.ndarray,
) -> Iterator[pa.StructArray]:
    for chunk in row_chunks(len(vectors), len(centroid_ids)):
        scores = vectors[chunk] @ unit_centroids.T
        best_scores = scores.max(axis=1)
        best_idx = (scores >= best_scores[:, None] - _ROUNDING_TOLERANCE).argmax(axis=1)
        own_scores = pa.array(
            scores[np.arange(len(scores)), own_idx[chunk]], mask=own_idx[chunk] < 0
        )
        yield pa.StructArray.from_arrays(
            [own_scores, centroid_ids[best_idx], best_scores],
            ["own", "category", "best"],
        )
