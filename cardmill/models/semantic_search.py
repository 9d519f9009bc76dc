"""Semantic search for text queries, using an embedding model trained on the indexed documents.

The search is exact. Distinct query vectors are broadcast in batches of bounded size, each task
keeps its top k documents per query, and only those are shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.functions.vectors import as_matrix, row_chunks
from cardmill.models.embedding import TextEmbedder
from cardmill.plans.evaluation import checkpoint_with_count
from cardmill.plans.grouping import top_per_group
from cardmill.plans.joins import lookup_join
from cardmill.plans.partitioning import coalesce_to_cores
from cardmill.sources.storage import Location, PathLike, replacing
from cardmill.sources.tables import snapshot

QUERIES_PER_PASS = 20_000

_DECIMALS = 7


@dataclass(frozen=True)
class SemanticIndex:
    """A persisted text model and the indexed documents with their ``embedding``."""

    model: TextEmbedder
    documents: DataFrame

    @classmethod
    def build(
        cls, documents: DataFrame, path: PathLike, dimensions: int = 96
    ) -> "SemanticIndex":
        """Fit on the ``text_index`` of all documents, then save the model and the embeddings."""
        spark = documents.sparkSession
        model = TextEmbedder.fit(documents, "text_index", dimensions)
        with replacing(Location(spark, path)) as output_dir:
            model.save(spark, output_dir / "model")
            model.with_embedding(documents, "text_index").write.parquet(
                str(output_dir / "documents")
            )
        return cls(model, spark.read.parquet(f"{path}/documents"))

    @classmethod
    def load(cls, spark: SparkSession, path: PathLike) -> "SemanticIndex":
        model = TextEmbedder.load(spark, f"{path}/model")
        return cls(model, spark.read.parquet(f"{path}/documents"))

    def search(
        self,
        queries: DataFrame,
        text_col: str,
        among: Column | str = "true",
        k: int = 10,
    ) -> DataFrame:
        """Join each row of ``queries`` to the ``k`` documents most similar to its ``text_col``.

        ``among`` filters the documents. Adds ``query_embedding``, the cosine ``similarity``, the
        1-based rank ``place`` (ties broken by lowest id) and the ``document``. Zero vectors match
        nothing.
        """
        is_nonzero = F.exists("embedding", lambda value: value != 0)
        candidates = self.documents.filter(among).filter(is_nonzero)
        embedded_queries = snapshot(
            self.model.with_embedding(queries.dropna(subset=text_col), text_col)
        )
        keyed_queries = embedded_queries.filter(is_nonzero).withColumn(
            "query", F.sha2(F.to_json("embedding"), 256)
        )
        distinct_queries, num_queries = checkpoint_with_count(
            keyed_queries.select("query", "embedding").distinct()
        )

        num_passes = max(1, math.ceil(num_queries / QUERIES_PER_PASS))
        batch_id = F.pmod(F.hash("query"), F.lit(num_passes))
        query_batches = (
            distinct_queries.filter(batch_id == i).toArrow() for i in range(num_passes)
        )
        hits = reduce(
            DataFrame.union,
            [_select_top_hits(candidates, batch, k) for batch in query_batches],
        )
        document_structs = candidates.select("id", F.struct("*").alias("document"))
        enriched_hits = lookup_join(
            document_structs, hits, "id", spread_by="id", how="inner"
        ).drop("id")
        keyed_queries = keyed_queries.withColumnRenamed("embedding", "query_embedding")
        results = lookup_join(
            keyed_queries,
            enriched_hits,
            "query",
            spread_by=queries.columns[0],
            how="inner",
        )
        return results.drop("query")


def _select_top_hits(candidates: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    query_batch = queries["query"].combine_chunks(), as_matrix(queries["embedding"])
    broadcast_queries = candidates.sparkSession.sparkContext.broadcast(query_batch)

    def select_partition_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        query_keys, query_vectors = broadcast_queries.value
        top_scores = np.full((len(query_keys), k), -np.inf)
        top_ids = np.zeros((len(query_keys), k), np.int64)
        for batch in batches:
            doc_vectors = as_matrix(batch["embedding"])
            doc_ids = batch["id"].to_numpy()
            for chunk in (
                row_chunks(len(batch), len(query_keys)) if len(query_keys) else ()
            ):
                chunk_scores = (
                    query_vectors @ doc_vectors[chunk].T.astype(float)
                ).round(_DECIMALS)
                update_idx = np.flatnonzero(
                    chunk_scores.max(axis=1) >= top_scores[:, -1]
                )
                merged_scores = np.hstack(
                    [top_scores[update_idx], chunk_scores[update_idx]]
                )
                merged_ids = np.hstack(
                    [top_ids[update_idx], np.tile(doc_ids[chunk], (len(update_idx), 1))]
                )
                order = np.lexsort([merged_ids, -merged_scores])[:, :k]
                top_scores[update_idx] = np.take_along_axis(merged_scores, order, 1)
                top_ids[update_idx] = np.take_along_axis(merged_ids, order, 1)
        is_hit = np.isfinite(top_scores)
        hit_query_keys = query_keys.take(is_hit.nonzero()[0])
        yield pa.record_batch(
            {
                "query": hit_query_keys,
                "id": top_ids[is_hit],
                "similarity": top_scores[is_hit],
            }
        )

    vectors = coalesce_to_cores(candidates.select("id", "embedding"))
    partial_top_k = vectors.mapInArrow(
        select_partition_top_k, "query string, id long, similarity double"
    )
    return snapshot(
        top_per_group(partial_top_k, ["query"], [F.desc("similarity"), "id"], k)
    )
