"""Graph algorithms whose iteration count is logarithmic in the size of the graph.

Each iteration is written to shared storage, which truncates lineage and limits recomputation after
executor loss to part of one iteration. Nodes with a high in-degree are salted like any hot key.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.plans.evaluation import checkpoint, observe_metrics
from cardmill.plans.joins import salted_join
from cardmill.sources.storage import Location, unique_name, working_folder
from cardmill.sources.tables import write_table

ROWS_PER_TASK = 250_000

_BATCHES_IN_MEMORY = 200


def _save_with_count(
    rows: DataFrame, work_dir: Location, predicate: str = "true"
) -> tuple[DataFrame, int]:
    rows, observation = observe_metrics(rows, rows=F.count_if(F.expr(predicate)))
    return write_table(rows, work_dir / unique_name()), observation.get["rows"]


def _look_up(
    rows: DataFrame, size: int, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left join to ``lookup``, skipping hot key detection if all ``size`` rows fit in one task."""
    if size <= ROWS_PER_TASK:
        return rows.join(lookup, key, "left")
    return salted_join(rows, lookup, key, spread_by=spread_by)


def _join_next_hop(walks: DataFrame, open_count: int) -> DataFrame:
    """Join each open walk to the walk starting at its current target, as the ``ahead`` struct."""
    next_hops = walks.select(
        F.col("node").alias("target"), F.struct("*").alias("ahead")
    )
    return _look_up(walks.filter("open"), open_count, next_hops, "target", "node")


def follow_pointers(pointers: DataFrame) -> DataFrame:
    """Resolve ``(node, target)`` pointers, at most one per node, to their terminal nodes.

    Returns each ``node`` with its final ``target`` and the number of ``hops``. Both are null if the
    node leads into a cycle. Pointer jumping doubles the distance covered in each iteration.
    """
    walks = pointers.selectExpr("node", "target", "1L AS hops", "true AS open")
    with working_folder(pointers.sparkSession) as work_dir:
        walks, open_count = _save_with_count(walks, work_dir, "open")
        previous_open_count = None
        # The shortest finite walk ends in each iteration, so no progress means only cycles remain.
        while open_count not in (0, previous_open_count):
            advanced = _join_next_hop(walks, open_count).selectExpr(
                "node",
                "coalesce(ahead.target, target) AS target",
                "hops + coalesce(ahead.hops, 0) AS hops",
                "coalesce(ahead.open, false) AS open",
            )
            previous_open_count = open_count
            walks, open_count = _save_with_count(
                advanced.union(walks.filter("NOT open")), work_dir, "open"
            )
        resolved = [
            F.when(~F.col("open"), F.col(name)).alias(name)
            for name in ("target", "hops")
        ]
        return checkpoint(walks.select("node", *resolved))


def list_ancestors(parents: DataFrame) -> DataFrame:
    """Return each node's ``ancestors``, nearest first, given a ``(node, parent)`` row per node.

    A list ends at a node with a null parent. On a cycle, it ends just before the first repeated
    node and ``looped`` is set. Each iteration doubles the length of the lists.
    """
    walks = parents.selectExpr(
        "node",
        "array(node) AS path",
        "parent AS target",
        "false AS looped",
        "parent IS NOT NULL AS open",
    )
    with working_folder(parents.sparkSession) as work_dir:
        walks, open_count = _save_with_count(walks, work_dir, "open")
        while open_count:
            # No new nodes follow the first repeat, so deduplicating truncates the path there.
            combined_path = F.concat("path", "ahead.path")
            path = F.array_distinct(combined_path)
            has_cycle = F.col("ahead.looped") | (F.size(path) < F.size(combined_path))
            advanced = _join_next_hop(walks, open_count).select(
                "node",
                path,
                "ahead.target",
                has_cycle,
                F.col("ahead.open") & ~has_cycle,
            )
            walks, open_count = _save_with_count(
                walks.filter("NOT open").union(advanced), work_dir, "open"
            )
        ancestors = F.slice("path", 2, F.size("path")).alias("ancestors")
        return checkpoint(walks.select("node", ancestors, "looped"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its component ``label``, given undirected ``(a, b)`` edges.

    Each iteration finds the local components of each edge partition, contracts every node into one
    of its local components, and keeps the edges between different contracted nodes. Nodes merge by
    lowest pseudo-random rank, so the graph shrinks by a steady factor regardless of topology.
    """
    with working_folder(edges.sparkSession) as work_dir:
        mappings = []
        edges, edge_count = _save_with_count(edges.select("a", "b"), work_dir)
        while edge_count or not mappings:
            mappings.append(
                _save_with_count(
                    _merge_nodes(edges, edge_count, seed=len(mappings)), work_dir
                )
            )
            edges, edge_count = _save_with_count(
                _contract_edges(edges, edge_count, mappings[-1][0]), work_dir
            )

        labels, _ = mappings.pop()
        for mapping, node_count in reversed(mappings):
            relabelled = _look_up(
                mapping, node_count, labels.toDF("label", "later"), "label", "node"
            )
            labels = relabelled.select(
                "node", F.coalesce("later", "label").alias("label")
            )
        return checkpoint(labels)


def _merge_nodes(edges: DataFrame, size: int, seed: int) -> DataFrame:
    return (
        edges.coalesce(size // ROWS_PER_TASK + 1)
        .mapInArrow(
            partial(_local_components, seed=seed), "node long, label long, rank long"
        )
        .groupBy("node")
        .agg(F.min_by("label", "rank").alias("label"))
    )


def _contract_edges(edges: DataFrame, size: int, mapping: DataFrame) -> DataFrame:
    edges = _look_up(edges, size, mapping.toDF("a", "a_label"), "a", "b")
    edges = _look_up(edges, size, mapping.toDF("b", "b_label"), "b", "a")
    return (
        edges.filter("a_label != b_label")
        .selectExpr("least(a_label, b_label) AS a", "greatest(a_label, b_label) AS b")
        .distinct()
    )


def _local_components(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Label each node with the lowest-ranked node reachable within a bounded chunk of edges."""
    while chunk := list(islice(batches, _BATCHES_IN_MEMORY)):
        edges = pa.Table.from_batches(chunk)
        endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
        ranks, first_index, inverse = np.unique(
            _rank(endpoints, seed), return_index=True, return_inverse=True
        )
        a, b = np.split(inverse, 2)

        root = np.arange(len(ranks))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        nodes = endpoints[first_index]
        yield pa.record_batch(
            {"node": nodes, "label": nodes[root], "rank": ranks[root]}
        )


def _rank(nodes: np.ndarray, seed: int) -> np.ndarray:
    """Map node ids to ranks using a pseudo-random permutation of the 64-bit integers."""
    mixed = nodes.astype(np.uint64)
    for factor in np.random.default_rng(seed).integers(2**64, size=2, dtype=np.uint64):
        mixed = (mixed ^ (mixed >> np.uint64(32))) * (factor | np.uint64(1))
    return mixed.view(np.int64)
