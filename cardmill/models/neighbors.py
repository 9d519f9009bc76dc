"""Batch approximate nearest neighbor search over all products, using an inverted file (IVF) index.

Every point is assigned a home cell from :mod:`cardmill.models.cells`. It probes its nearest cells,
is compared with all their points, and keeps the top k. An exact search on a small sample first
calibrates the probe limits needed for the target recall, so one pass is enough.

Comparing vectors is far cheaper than shuffling them. Cell size therefore grows with the square root
of the catalog size, which keeps the probes per point low. Duplicate vectors share one result.
"""

import logging
import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.functions.vectors import (
    DIMENSIONS,
    as_lists,
    as_matrix,
    top_k_similar,
    row_chunks,
    unit_vectors,
)
from cardmill.models.cells import POINTS_PER_CELL, Cells, sample
from cardmill.plans.evaluation import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
)
from cardmill.plans.grouping import top_per_group
from cardmill.plans.joins import salted_join
from cardmill.plans.partitioning import coalesce_to_cores, spread

log = logging.getLogger(__name__)

_SAMPLE_POINTS = 400
# The target cell size is this factor times the square root of the point count.
_CELL_GROWTH_FACTOR = 8
# Use brute-force search if all points fit in this many minimum-size cells.
_MIN_CELLS = 8
# A neighbor counts as correct if its similarity is this close to the true neighbor's.
_TOLERANCE = 5e-5
# Unit vectors that quantize to the same grid point count as duplicates (cosine error under 5e-5).
_GRID_STEPS = 2**18
_PROBE_SCHEMA = "cell int, visitor boolean, id long, unit array<float>"
_NEIGHBOR_LIST_SCHEMA = (
    "id long, others array<long>, cosines array<double>, compared long"
)


def find_similar_products(
    products: DataFrame,
    vectors: DataFrame,
    num_neighbors: int = 5,
    recall: float = 0.97,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Return each embedded product's top neighbors: ``place``, ``neighbor_id``, ``similarity``."""
    product_vectors = checkpoint(
        vectors.select("id", "embedding")
        .join(products.select("id"), "id", "left_semi")
        .transform(unit_vectors, dimensions)
        .withColumn(
            "grid", F.transform("unit", lambda x: F.rint(x * _GRID_STEPS).cast("int"))
        )
        .selectExpr(
            "id",
            "concat(hex(xxhash64(grid)), ' ', hex(xxhash64('second half', grid))) AS point",
            "CAST(unit AS ARRAY<FLOAT>) AS unit",
        )
    )
    # Fetch one extra candidate, because each product matches itself. Ties break by lowest id, so
    # only the first k duplicates of a vector can ever be returned as neighbors.
    k = num_neighbors + 1
    points, num_points = checkpoint_with_count(
        top_per_group(product_vectors, ["point"], ["id"], k)
    )
    neighbor_lists = _find_nearest_neighbors(
        points.select("id", "unit"), num_points, k, recall
    )

    candidates = F.slice(F.arrays_zip("others", "cosines"), 1, k).alias("found")
    candidates_by_point = (
        points.filter("place = 1")
        .join(neighbor_lists, "id")
        .select("point", candidates)
    )
    neighbors = F.slice(
        F.filter("found", lambda candidate: candidate["others"] != F.col("id")),
        1,
        num_neighbors,
    )
    return (
        salted_join(
            product_vectors.drop("unit"), candidates_by_point, "point", spread_by="id"
        )
        .select("id", F.posexplode(neighbors))
        .selectExpr(
            "id",
            "pos + 1 AS place",
            "col.others AS neighbor_id",
            "col.cosines AS similarity",
        )
    )


def _find_nearest_neighbors(
    points: DataFrame, num_points: int, k: int, recall: float
) -> DataFrame:
    """Return ``k`` neighbors (``others``) per ``id``, including itself, with their ``cosines``."""
    min_cell_size = max(POINTS_PER_CELL, 2 * k + 2)
    if num_points <= _MIN_CELLS * min_cell_size:
        return _search_cells(
            points.selectExpr("0 AS cell", "false AS visitor", "id", "unit"), 1, k
        )

    points = points.withColumn("lot", F.hash("id"))
    cells = Cells.fit(
        points,
        num_points,
        max(min_cell_size, _CELL_GROWTH_FACTOR * math.isqrt(num_points)),
    )
    assignments = _assign_probes(
        points, cells, lambda ranked_cells, _: np.zeros(ranked_cells.shape, bool)
    )
    counts_by_cell = dict(assignments.groupBy("cell").count().collect())
    cell_sizes = np.array([counts_by_cell.get(cell, 0) for cell in range(len(cells))])
    max_rank, max_distance_gap = _estimate_probe_limits(
        points, num_points, cells, k, recall
    )

    def should_probe(ranked_cells: np.ndarray, distance_gaps: np.ndarray) -> np.ndarray:
        needs_candidates = (
            cell_sizes[ranked_cells].cumsum(axis=1) - cell_sizes[ranked_cells] < k
        )
        return needs_candidates | (np.arange(len(cells)) <= max_rank) & (
            distance_gaps <= max_distance_gap
        )

    results = _search_cells(_assign_probes(points, cells, should_probe), len(cells), k)
    neighbor_lists, metrics = checkpoint_with_metrics(
        results, compared=F.avg("compared")
    )
    log.info("%d cells, %d comparisons a point", len(cells), metrics["compared"])
    return neighbor_lists


def _estimate_probe_limits(
    points: DataFrame, num_points: int, cells: Cells, k: int, recall: float
) -> tuple[int, float]:
    """Estimate the maximum cell rank and distance gap to probe.

    Each limit may account for half of the allowed recall loss.
    """
    queries = sample(points, num_points, _SAMPLE_POINTS).toArrow().sort_by("id")
    query_vectors = as_matrix(queries["unit"])
    ranked_cells, distance_gaps = cells.ranked(query_vectors, queries["lot"].to_numpy())
    cell_ranks = ranked_cells.argsort(axis=1)

    def score_by_similarity(batch: pa.RecordBatch) -> np.ndarray:
        return top_k_similar(query_vectors, as_matrix(batch["unit"]), k)[1]

    thresholds = (
        _top_k_scores(points, score_by_similarity, len(query_vectors), k)[:, -1:]
        - _TOLERANCE
    )

    def score_by_cell_rank(batch: pa.RecordBatch) -> np.ndarray:
        candidates = as_matrix(batch["unit"])
        is_neighbor = query_vectors @ candidates.T >= thresholds
        has_match = is_neighbor.any(axis=0)
        home_cells = cells.ranked(
            candidates[has_match], batch["lot"].to_numpy()[has_match]
        )[0][:, 0]
        return -np.where(
            is_neighbor[:, has_match], cell_ranks[:, home_cells], len(cells) - 1
        )

    # The first result of each sampled query is its self-match.
    ranks = -_top_k_scores(points, score_by_cell_rank, len(query_vectors), k)[
        :, min(1, k - 1) :
    ].astype(int)
    quantile = min(1, (1 + recall) / 2)
    required_limits = ranks, np.take_along_axis(distance_gaps, ranks, 1)
    return tuple(
        np.quantile(values, quantile, method="higher") for values in required_limits
    )


def _assign_probes(
    points: DataFrame,
    cells: Cells,
    should_probe: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> DataFrame:
    """Emit each point for its home ``cell``, and as a ``visitor`` for each other probed cell."""

    def emit_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in (
                batch[chunk] for chunk in row_chunks(len(batch), len(cells))
            ):
                ranked_cells, distance_gaps = cells.ranked(
                    as_matrix(sub_batch["unit"]), sub_batch["lot"].to_numpy()
                )
                row_idx, rank = np.nonzero(
                    should_probe(ranked_cells, distance_gaps)
                    | (np.arange(len(cells)) == 0)
                )
                probe_columns = {
                    "cell": ranked_cells[row_idx, rank].astype(np.int32),
                    "visitor": rank > 0,
                }
                yield pa.record_batch(
                    probe_columns
                    | {name: sub_batch[name].take(row_idx) for name in ("id", "unit")}
                )

    return points.mapInArrow(emit_probes, _PROBE_SCHEMA)


def _search_cells(visits: DataFrame, num_cells: int, k: int) -> DataFrame:
    """Find the top ``k`` neighbors for each probe in ``visits`` and merge them per point.

    A task holds one cell's points in memory and streams the probes from other cells.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, is_visitor), group in groupby(
            _split_by_cell_and_role(batches), _cell_and_role
        ):
            if not is_visitor:
                group = list(group)
                cell_points = pa.Table.from_batches(group).sort_by("id")
                ids = cell_points["id"].to_numpy()
                vectors = as_matrix(cell_points["unit"]).astype(float)
            for batch in group:
                top_idx, scores = top_k_similar(
                    as_matrix(batch["unit"]).astype(float), vectors, k
                )
                yield pa.record_batch(
                    {
                        "id": batch["id"],
                        "others": as_lists(ids[top_idx], top_idx.shape[1]),
                        "cosines": as_lists(
                            scores.clip(-1, 1).round(9), top_idx.shape[1]
                        ),
                        "compared": np.full(len(batch), len(ids)),
                    }
                )

    partitioned = visits.repartitionById(num_cells, "cell").sortWithinPartitions(
        "cell", "visitor"
    )
    return _merge_neighbor_lists(
        partitioned.mapInArrow(search_partition, _NEIGHBOR_LIST_SCHEMA), k
    )


def _split_by_cell_and_role(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split sorted probe batches into slices with a single :func:`_cell_and_role` key each."""
    for batch in batches:
        group_keys = batch["cell"].to_numpy() * 2 + batch["visitor"].to_numpy(
            zero_copy_only=False
        )
        starts = np.flatnonzero(np.diff(group_keys, prepend=-1)).tolist()
        yield from (batch[start:end] for start, end in pairwise([*starts, len(batch)]))


def _cell_and_role(visits: pa.RecordBatch) -> tuple[int, bool]:
    return visits["cell"][0].as_py(), visits["visitor"][0].as_py()


def _merge_neighbor_lists(partial_lists: DataFrame, k: int) -> DataFrame:
    """Merge each point's partial neighbor lists into a single top-``k`` list."""

    def truncate_to_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            neighbor_ids, scores = (
                batch[name].flatten().to_numpy() for name in ("others", "cosines")
            )
            list_lengths = batch["others"].value_lengths().to_numpy()
            yield _build_neighbor_lists(
                batch["id"], neighbor_ids, scores, list_lengths, batch["compared"], k
            )

    return (
        spread(partial_lists, "id")
        .groupBy("id")
        .agg(
            F.collect_list(F.struct("others", "cosines")).alias("met"),
            F.sum("compared").alias("compared"),
        )
        .selectExpr(
            "id",
            "flatten(met.others) AS others",
            "flatten(met.cosines) AS cosines",
            "compared",
        )
        .mapInArrow(truncate_to_top_k, _NEIGHBOR_LIST_SCHEMA)
    )


def _build_neighbor_lists(
    ids: np.ndarray,
    neighbor_ids: np.ndarray,
    scores: np.ndarray,
    list_lengths: np.ndarray,
    comparison_counts: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Build deduplicated top-``k`` lists from flattened candidates, split by ``list_lengths``.

    Each list is sorted by descending similarity, with ties broken by lowest id.
    """
    row_idx = np.repeat(np.arange(len(ids)), list_lengths)
    order = np.lexsort([neighbor_ids, -scores, row_idx])
    order = order[
        (np.diff(neighbor_ids[order], prepend=0) != 0)
        | (np.diff(row_idx, prepend=-1) != 0)
    ]
    order = order[
        np.arange(len(order)) - row_idx[order].searchsorted(row_idx[order]) < k
    ]
    offsets = row_idx[order].searchsorted(np.arange(len(ids) + 1)).astype(np.int32)
    neighbor_ids, scores = (
        pa.ListArray.from_arrays(offsets, values[order])
        for values in (neighbor_ids, scores)
    )
    return pa.record_batch(
        {
            "id": ids,
            "others": neighbor_ids,
            "cosines": scores,
            "compared": comparison_counts,
        }
    )


def _top_k_scores(
    points: DataFrame,
    score_fn: Callable[[pa.RecordBatch], np.ndarray],
    num_queries: int,
    k: int,
) -> np.ndarray:
    """Return one row per query with its ``k`` highest ``score_fn`` scores over all points."""

    def select_partition_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_scores = np.empty((num_queries, 0))
        for batch in batches:
            top_scores = np.sort(np.hstack([top_scores, score_fn(batch)]))[:, -k:]
        query_idx = np.repeat(np.arange(num_queries), top_scores.shape[1])
        yield pa.record_batch({"trial": query_idx, "score": top_scores.ravel()})

    partial_top_k = coalesce_to_cores(points).mapInArrow(
        select_partition_top_k, "trial long, score double"
    )
    global_top_k = top_per_group(
        partial_top_k, ["trial"], [F.desc("score")], k
    ).toArrow()
    sorted_scores = global_top_k.sort_by(
        [("trial", "ascending"), ("place", "ascending")]
    )
    return sorted_scores["score"].to_numpy().reshape(num_queries, k)
