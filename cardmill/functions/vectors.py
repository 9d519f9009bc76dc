"""Embedding operations on array columns, and on matrices inside Arrow tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.plans.evaluation import evaluate_once

DIMENSIONS = 32

_CHUNK_CELLS = 2**18
_MIN_CHUNK_ROWS = 16


def length(vector: Column | str) -> Column:
    """Return the L2 norm of a vector, or null if any element is null."""
    return F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def distance(left: Column | str, right: Column | str) -> Column:
    """Return the Euclidean distance between two vectors."""
    return length(F.zip_with(left, right, lambda a, b: a - b))


def unit_vectors(rows: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Replace ``embedding`` with an L2-normalized ``unit`` column.

    Drops rows whose embedding has the wrong size, has null or non-finite elements, or is all zeros.
    """
    sized_df = rows.filter(F.size("embedding") == dimensions)
    norm = F.col("_length")
    return (
        evaluate_once(sized_df, "_length", length("embedding"))
        .filter((norm > 0) & (norm < float("inf")))
        .withColumn("unit", F.transform("embedding", lambda x: x / norm))
        .drop("embedding", "_length")
    )


def aggregate_elementwise(
    agg_func: str, column: str, dimensions: int = DIMENSIONS
) -> Column:
    """Apply an aggregate function such as ``sum`` or ``avg`` element-wise to a vector column."""
    agg_exprs = (f"{agg_func}({column}[{index}])" for index in range(dimensions))
    return F.expr(f"array({', '.join(agg_exprs)})")


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width_if_empty: int = DIMENSIONS
) -> np.ndarray:
    """Convert an Arrow column of equal-length vectors to a matrix with one row per vector."""
    width = len(vectors[0]) if len(vectors) else width_if_empty
    return pc.list_flatten(vectors).to_numpy().reshape(-1, width)


def as_lists(values: np.ndarray | pa.Array, list_size: int) -> pa.ListArray:
    """Convert ``values`` to an Arrow list array with ``list_size`` consecutive values per list."""
    flat = values.ravel() if isinstance(values, np.ndarray) else values
    return pa.ListArray.from_arrays(
        np.arange(0, len(flat) + 1, list_size, dtype=np.int32), flat
    )


def row_chunks(rows: int, columns: int) -> list[slice]:
    """Split a ``rows`` by ``columns`` matrix into row slices to limit memory use per chunk."""
    chunk_size = max(_MIN_CHUNK_ROWS, _CHUNK_CELLS // columns)
    return [slice(start, start + chunk_size) for start in range(0, rows, chunk_size)]


def top_k_similar(
    queries: np.ndarray, corpus: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return each query's top ``k`` corpus indices and dot products, breaking ties by row order."""
    indices = np.empty((len(queries), min(k, len(corpus))), np.intp)
    exact_scores = np.empty(indices.shape)
    for chunk in row_chunks(len(queries), len(corpus)):
        scores = queries[chunk] @ corpus.T
        for rank in range(indices.shape[1]):
            indices[chunk, rank] = scores.argmax(axis=1)
            scores[np.arange(len(scores)), indices[chunk, rank]] = -np.inf
        exact_scores[chunk] = np.einsum(
            "qd,qkd->qk", queries[chunk], corpus[indices[chunk]], dtype=float
        )
    return indices, exact_scores
