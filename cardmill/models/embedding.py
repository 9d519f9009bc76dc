"""Text embeddings by latent semantic analysis of the catalog's own text.

The leading singular vectors of the TF-IDF matrix are found by randomized subspace iteration (Halko,
Martinsson and Tropp, 2011). The matrix stays on the executors. Every term, however rare, is hashed
to one of ``NUM_FEATURES`` columns, and only arrays with a row per column in use are collected and
broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.functions.text import terms
from cardmill.functions.vectors import (
    DIMENSIONS,
    as_lists,
    as_matrix,
    aggregate_elementwise,
)
from cardmill.plans.evaluation import checkpoint_with_count
from cardmill.plans.partitioning import coalesce_to_cores
from cardmill.sources.storage import PathLike
from cardmill.sources.tables import write_table

NUM_FEATURES = 2**17

_PASSES = 2
_OVERSAMPLING_DIMENSIONS = 16
# Down-weight the first component, which mostly captures what all texts have in common.
_LEADING_WEIGHT = 0.25


def _hash_terms(text_col: Column | str) -> Column:
    hashed = F.transform(
        terms(text_col), lambda term: F.pmod(F.xxhash64(term), F.lit(NUM_FEATURES))
    )
    return F.array_distinct(hashed)


@dataclass(frozen=True)
class TextEmbedder:
    """LSA model: the sorted term hashes in use, with each one's IDF weight and loadings."""

    keys: np.ndarray
    weights: np.ndarray
    directions: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        text_col: str,
        dimensions: int = DIMENSIONS,
        seed: int = 0,
    ) -> TextEmbedder:
        """Fit the model on all terms in ``text_col``."""
        corpus, num_documents = checkpoint_with_count(
            documents.select(_hash_terms(text_col).alias("keys"))
        )
        vocabulary = (
            corpus.select(F.explode("keys").alias("key"))
            .groupBy("key")
            .count()
            .toArrow()
            .sort_by("key")
        )
        idf = np.log1p(num_documents / vocabulary["count"].to_numpy())
        shape = (len(vocabulary), dimensions + _OVERSAMPLING_DIMENSIONS)
        initial_directions = np.random.default_rng(seed).normal(size=shape)
        model = cls(vocabulary["key"].to_numpy(), idf, initial_directions)
        for _ in range(_PASSES if len(vocabulary) else 0):
            model = replace(model, directions=model._refined_directions(corpus))

        component_weights = np.r_[_LEADING_WEIGHT, np.ones(dimensions - 1)]
        return replace(
            model, directions=model.directions[:, :dimensions] * component_weights
        )

    @classmethod
    def load(cls, spark: SparkSession, path: PathLike) -> TextEmbedder:
        saved = spark.read.parquet(str(path)).toArrow().sort_by("key")
        directions = as_matrix(saved["direction"])
        return cls(saved["key"].to_numpy(), saved["weight"].to_numpy(), directions)

    def save(self, spark: SparkSession, path: PathLike) -> None:
        directions = as_lists(self.directions, self.directions.shape[1])
        model = pa.table(
            {"key": self.keys, "weight": self.weights, "direction": directions}
        )
        write_table(spark.createDataFrame(model), path)

    def with_embedding(self, documents: DataFrame, text_col: str) -> DataFrame:
        """Add the L2-normalized ``embedding`` of ``text_col``; zero for out-of-vocabulary text."""
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self._arrays())

        @F.arrow_udf("array<float>")
        def embed(term_hashes: pa.Array) -> pa.Array:
            vocabulary, idf, directions = broadcast_model.value
            row_idx, term_idx, values = _tf_idf(term_hashes, vocabulary, idf)
            vectors = _sparse_matmul(
                row_idx, term_idx, values, directions, len(term_hashes)
            ).T
            norms = np.linalg.norm(vectors, axis=1, keepdims=True)
            normalized = vectors / np.where(norms > 0, norms, 1)
            return as_lists(normalized.astype(np.float32), len(directions))

        return documents.withColumn("embedding", embed(_hash_terms(text_col)))

    def _arrays(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.keys, self.weights, np.ascontiguousarray(self.directions.T)

    def _refined_directions(self, corpus: DataFrame) -> np.ndarray:
        """Orthonormalize ``X.T @ X @ directions`` for corpus X, largest singular value first."""
        broadcast_model = corpus.sparkSession.sparkContext.broadcast(self._arrays())
        num_components = self.directions.shape[1]

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            vocabulary, idf, directions = broadcast_model.value
            sums = np.zeros_like(directions)
            for batch in batches:
                row_idx, term_idx, values = _tf_idf(batch["keys"], vocabulary, idf)
                projected = _sparse_matmul(
                    row_idx, term_idx, values, directions, len(batch)
                )
                sums += _sparse_matmul(
                    term_idx, row_idx, values, projected, len(vocabulary)
                )
            nonzero_terms = np.flatnonzero(sums.any(axis=0))
            yield pa.record_batch(
                {
                    "term": nonzero_terms,
                    "sums": as_lists(sums.T[nonzero_terms], num_components),
                }
            )

        totals = (
            coalesce_to_cores(corpus)
            .mapInArrow(compute_partial_sums, "term long, sums array<double>")
            .groupBy("term")
            .agg(aggregate_elementwise("sum", "sums", num_components).alias("sums"))
            .toArrow()
        )
        product = np.zeros_like(self.directions)
        product[totals["term"].to_numpy()] = as_matrix(totals["sums"], num_components)
        basis = np.linalg.svd(product, full_matrices=False).U
        return np.pad(basis, ((0, 0), (0, num_components - basis.shape[1])))


def _tf_idf(
    term_hashes: pa.ListArray, vocabulary: np.ndarray, idf: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return a batch's TF-IDF matrix as COO ``(row, term, value)`` arrays, rows L2-normalized."""
    flat_hashes = term_hashes.flatten().to_numpy()
    term_idx = np.searchsorted(vocabulary, flat_hashes)
    in_vocab = term_idx < len(vocabulary)
    in_vocab[in_vocab] = vocabulary[term_idx[in_vocab]] == flat_hashes[in_vocab]
    row_idx = term_hashes.value_parent_indices().to_numpy()[in_vocab]
    term_idx = term_idx[in_vocab]
    norms = np.sqrt(np.bincount(row_idx, idf[term_idx] ** 2))
    return row_idx, term_idx, idf[term_idx] / norms[row_idx]


def _sparse_matmul(
    row_idx: np.ndarray,
    col_idx: np.ndarray,
    values: np.ndarray,
    vectors: np.ndarray,
    num_rows: int,
) -> np.ndarray:
    """Multiply a COO matrix by each row of ``vectors``, using memory linear in its entries."""
    return np.array(
        [
            np.bincount(row_idx, values * vector[col_idx], num_rows)
            for vector in vectors
        ],
        float,
    )
