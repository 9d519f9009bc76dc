"""Near-duplicate detection using DartMinHash LSH, verified by exact similarity.

Documents with a matching signature band share an LSH *bucket*. Grouping needs only a spanning set
of edges, so a bucket's candidate pairs are never materialised:

1. Deduplicate documents with identical shingles.
2. Compare each document with one *hub*, the most central document in its buckets. For copies of a
   single original, the hub is that original, so a group of any size is resolved in linear time.
3. If a bucket still contains several groups, compare the documents outside its largest group with
   all the others. This produces the same groups as an all-pairs comparison within the bucket.

Comparisons are partitioned into *tiles* with a bounded word count, and each tile emits only edges
that merge two groups. Text is shuffled only for documents that share a bucket.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.llm.batches import (
    SLICE_BYTES,
    chain,
    cuts,
    list_array,
    concat_ranges,
    row_slices,
)
from cardmill.llm.corpus import join_packed_docs, select_texts, sanitized_text
from cardmill.llm.darts import WeightedSets, band_keys, compute_signatures
from cardmill.plans.graphs import connected_components
from cardmill.plans.joins import lookup_join
from cardmill.plans.partitioning import spread
from cardmill.sources.storage import Location, working_folder
from cardmill.sources.tables import snapshot, write_table

# Approximate number of shingles on each side of a tile. A single long document may exceed it.
TILE_SHINGLES = 100_000

# Approximate working memory per signature, expressed as equivalent bytes of text.
_SIGNATURE_BYTES = 2_000
_BYTES_PER_SHINGLE = 8
_SIGNATURE_SCHEMA = "key struct<doc_id: long, variant: int>, digest binary, weight long, buckets array<long>"


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    similarity: float = 0.8,
    bands: int = 25,
    rows_per_band: int = 5,
) -> DataFrame:
    """Assign each row to a near-duplicate group.

    Returns ``doc_id``, ``class_id`` (the group's smallest id), ``group_size``, ``kept`` and ``key``,
    the join key for :func:`drop_near_duplicates`, derived from the row's id and text.

    Groups are the connected components of pairs with a weighted Jaccard similarity of at least
    ``similarity``, over lower-cased word shingles weighted by frequency. There are no false-positive
    edges. With the defaults, 1 in 20,000 pairs at the threshold shares no band and is missed.

    A text shorter than one shingle matches only texts with the same words, so null and blank texts
    form one group. Duplicate rows are all counted, and exactly one row per group is ``kept``. Null
    ids sort last. Texts are never truncated, and each comparison runs within one task. Other columns
    are ignored regardless of name, and empty input returns no rows.
    """
    signature_fn = partial(
        _compute_batch_signatures,
        width=shingle_words,
        bands=bands,
        rows_per_band=rows_per_band,
    )
    link_fn = partial(_link_similar_docs, width=shingle_words, similarity=similarity)
    texts = select_texts(docs).withColumn("key", _row_key())
    with working_folder(docs.sparkSession) as work_dir:
        signatures = texts.drop("doc_id").mapInArrow(signature_fn, _SIGNATURE_SCHEMA)
        signatures = signatures.withColumn("node", F.monotonically_increasing_id())
        signatures = write_table(signatures, work_dir / "signed")

        duplicate_digests = (
            signatures.groupBy("digest")
            .agg(F.min("node").alias("original"), F.count("*").alias("rows"))
            .filter("rows > 1")
            .drop("rows")
        )
        signatures = lookup_join(
            signatures, duplicate_digests, "digest", spread_by="node"
        ).withColumn("original", F.coalesce("original", "node"))
        components = _find_components(
            texts, signatures.filter("node = original"), link_fn, work_dir
        )
        members = lookup_join(
            signatures,
            components.toDF("original", "label"),
            "original",
            spread_by="node",
        ).selectExpr("key", "node", "coalesce(label, original) AS label")
        return snapshot(
            _with_representatives(write_table(members, work_dir / "members"))
        )


def drop_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked ``kept`` by :func:`near_duplicate_groups`, unchanged."""
    duplicate_keys = (
        groups.filter("group_size > 1")
        .groupBy("key")
        .agg(F.bool_or("kept").alias("one_stays"), F.bool_and("kept").alias("all_stay"))
    )
    duplicate_keys = snapshot(duplicate_keys.filter("NOT all_stay").drop("all_stay"))
    retained_docs = join_packed_docs(
        docs, _row_key(), duplicate_keys.select("key"), "left_anti"
    ).select("row.*")
    keys_to_dedupe = duplicate_keys.filter("one_stays").select("key")
    if keys_to_dedupe.isEmpty():
        return retained_docs
    representative = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    duplicate_rows = join_packed_docs(docs, _row_key(), keys_to_dedupe, "left_semi")
    return retained_docs.union(
        duplicate_rows.groupBy("key").agg(representative).select("row.*")
    )


def _row_key() -> Column:
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.hash(sanitized_text()).alias("variant"))


def _compute_batch_signatures(
    batches: Iterator[pa.RecordBatch], width: int, bands: int, rows_per_band: int
) -> Iterator[pa.RecordBatch]:
    for batch in row_slices(batches, per_row=_SIGNATURE_BYTES):
        sets = WeightedSets.of_shingles(batch["text"], width)
        bucket_keys = band_keys(compute_signatures(sets, bands * rows_per_band), bands)
        weighted_shingles = np.split(
            chain(sets.elements, sets.weights), sets.offsets[1:-1]
        )
        yield pa.record_batch(
            {
                "key": batch["key"],
                "digest": list(map(xxhash.xxh3_128_digest, weighted_shingles)),
                "weight": sets.totals,
                "buckets": list_array(
                    bucket_keys.ravel(), np.arange(len(batch) + 1) * bands
                ),
            }
        )


def _find_components(
    texts: DataFrame, signatures: DataFrame, link_fn: partial, work_dir: Location
) -> DataFrame:
    """Return the ``node`` and component ``label`` of each document with at least one edge."""
    banded = signatures.select("node", "weight", F.explode("buckets").alias("bucket"))
    shared_buckets = banded.groupBy("bucket").count().filter("count > 1")
    bucket_members = lookup_join(
        banded, shared_buckets, "bucket", spread_by="node", how="inner"
    )
    bucket_members = write_table(bucket_members, work_dir / "seats")

    candidates = bucket_members.groupBy("node").agg(F.sum("count").alias("centrality"))
    candidates = candidates.join(signatures.select("node", "key", "weight"), "node")
    candidate_texts = lookup_join(
        texts, candidates, "key", spread_by="text", how="inner"
    )
    candidate_texts = candidate_texts.select(
        "node", "weight", "centrality", "text"
    ).dropDuplicates(["node"])
    nodes = write_table(candidate_texts, work_dir / "nodes")

    def find_edges(tiles: DataFrame) -> DataFrame:
        tiles_with_text = tiles.join(nodes.select("node", "weight", "text"), "node")
        return (
            spread(tiles_with_text, "tile")
            .groupBy("tile")
            .agg(
                F.collect_list(F.struct("label", "probe", "target", "text")).alias(
                    "members"
                ),
                F.sum("weight").alias("weight"),
            )
            .select("members", "weight")
            .mapInArrow(link_fn, "a long, b long")
        )

    hub_components = connected_components(find_edges(_hub_tiles(bucket_members, nodes)))
    labelled = bucket_members.join(hub_components, "node", "left")
    labelled = labelled.withColumn("label", F.coalesce("label", "node"))
    cross_group_edges = find_edges(
        _outsider_tiles(write_table(labelled, work_dir / "labelled"))
    )
    return connected_components(cross_group_edges.union(hub_components))


def _slice_count(weight: Column) -> Column:
    return F.ceil(F.sum(weight) / TILE_SHINGLES)


def _all_slice_ids(slices: str) -> Column:
    return F.sequence(F.lit(0), F.col(slices) - 1)


def _node_slice_id(slices: str) -> Column:
    return F.pmod(F.xxhash64("node"), slices)


def _hub_tiles(bucket_members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build tiles with one hub as the probe and a slice of its assigned documents as the targets."""
    with_centrality = bucket_members.join(nodes.select("node", "centrality"), "node")
    hubs = with_centrality.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node")).alias("best")
    )
    hub_assignments = snapshot(
        lookup_join(bucket_members, hubs, "bucket", spread_by="node")
        .groupBy("node", "weight")
        .agg(F.max("best")["node"].alias("hub"))
        .filter("node != hub")
    )
    slice_counts = hub_assignments.groupBy("hub").agg(
        _slice_count(F.col("weight")).alias("slices")
    )
    targets = lookup_join(
        hub_assignments, slice_counts, "hub", spread_by="node"
    ).select("hub", _node_slice_id("slices").alias("slice"), "node")
    probes = slice_counts.select("hub", F.explode(_all_slice_ids("slices")), "hub")
    return targets.union(probes).selectExpr(
        "struct(hub, slice) AS tile",
        "node",
        "node AS label",
        "node = hub AS probe",
        "node != hub AS target",
    )


def _outsider_tiles(bucket_members: DataFrame) -> DataFrame:
    """Build tiles that compare documents outside a bucket's largest group with the whole bucket.

    Each probe slice is paired with each target slice. Buckets with identical members, such as
    several matching bands of one pair, share their tiles.
    """
    largest_group = F.max(F.struct("weight", "label"))
    multi_group_buckets = (
        bucket_members.groupBy("bucket", "label")
        .agg(
            F.sum("weight").alias("weight"),
            F.bit_xor(F.xxhash64("node")).alias("company"),
        )
        .groupBy("bucket")
        .agg(
            largest_group["label"].alias("largest"),
            F.ceil((F.sum("weight") - largest_group["weight"]) / TILE_SHINGLES).alias(
                "rows"
            ),
            _slice_count(F.col("weight")).alias("columns"),
            F.bit_xor("company").alias("company"),
        )
        .filter("rows > 0")
    )
    members = lookup_join(
        bucket_members, multi_group_buckets, "bucket", spread_by="node", how="inner"
    )
    probes = members.filter("label != largest").select(
        "*",
        _node_slice_id("rows").alias("row"),
        F.explode(_all_slice_ids("columns")).alias("column"),
        F.lit(True).alias("probe"),
    )
    targets = members.select(
        "*", F.explode(_all_slice_ids("rows")), _node_slice_id("columns"), F.lit(False)
    )
    return (
        probes.union(targets)
        .groupBy(F.struct("company", "row", "column").alias("tile"), "node", "label")
        .agg(F.bool_or("probe").alias("probe"), (~F.bool_and("probe")).alias("target"))
    )


def _link_similar_docs(
    batches: Iterator[pa.RecordBatch], width: int, similarity: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in cuts(
            batch["weight"].to_numpy(), SLICE_BYTES // _BYTES_PER_SHINGLE
        ):
            tiles = batch["members"][start:end]
            labels, probes, targets, texts = tiles.flatten().flatten()
            labels, probes, targets = (
                column.to_numpy(zero_copy_only=False)
                for column in (labels, probes, targets)
            )
            sets = WeightedSets.of_shingles(texts, width)
            offsets = tiles.offsets.to_numpy()
            edges = []
            for tile_start, tile_end in pairwise(offsets - offsets[0]):
                tile = slice(tile_start, tile_end)
                edges += _spanning_links(
                    sets[tile], labels[tile], probes[tile], targets[tile], similarity
                )
            a, b = np.array(edges, np.int64).reshape(-1, 2).T
            yield pa.record_batch({"a": a, "b": b})


def _spanning_links(
    sets: WeightedSets,
    labels: np.ndarray,
    probes: np.ndarray,
    targets: np.ndarray,
    similarity: float,
) -> Iterator[tuple[int, int]]:
    """Compare each probe with the targets outside its group and yield the label pairs to merge."""
    encoded = pa.array(sets.elements).dictionary_encode()
    codes = encoded.indices.to_numpy()
    totals = sets.totals
    sizes = np.diff(sets.offsets)
    # Only shingles in several of the tile's groups can overlap. This upper bound prunes most pairs.
    shingle_labels = np.repeat(labels, sizes)
    reference_labels = np.zeros(len(encoded.dictionary), np.int64)
    reference_labels[codes] = shingle_labels
    in_multiple_groups = (
        np.bincount(codes, shingle_labels != reference_labels[codes]) > 0
    )
    max_overlap = np.add.reduceat(
        sets.weights * in_multiple_groups[codes], sets.offsets[:-1]
    )

    def meets_threshold(
        intersection: np.ndarray, probe: int, candidates: np.ndarray | slice
    ) -> np.ndarray:
        return (
            intersection / (totals[probe] + totals[candidates] - intersection)
            >= similarity
        )

    labels, probe_weights = labels.copy(), np.zeros(len(encoded.dictionary), np.int64)
    for probe in np.flatnonzero(probes & (max_overlap / totals >= similarity)):
        may_match = meets_threshold(
            np.minimum(max_overlap, max_overlap[probe]), probe, slice(None)
        )
        candidates = np.flatnonzero(targets & may_match & (labels != labels[probe]))
        if len(candidates):
            probe_slice = slice(*sets.offsets[probe : probe + 2])
            candidate_shingles = concat_ranges(
                sets.offsets[candidates], sizes[candidates]
            )
            probe_weights[codes[probe_slice]] = sets.weights[probe_slice]
            overlap = np.minimum(
                probe_weights[codes[candidate_shingles]],
                sets.weights[candidate_shingles],
            )
            probe_weights[codes[probe_slice]] = 0
            intersection = np.add.reduceat(
                overlap, np.cumsum(sizes[candidates]) - sizes[candidates]
            )
            matched_labels = np.unique(
                labels[candidates[meets_threshold(intersection, probe, candidates)]]
            )
            yield from ((labels[probe], label) for label in matched_labels)
            labels[np.isin(labels, matched_labels)] = labels[probe]


def _with_representatives(members: DataFrame) -> DataFrame:
    doc_id = F.col("key.doc_id")
    representative = F.min(
        F.struct(doc_id.isNull().alias("last"), doc_id, "key.variant", "node")
    )
    groups = members.groupBy("label").agg(
        representative.alias("first"), F.count("*").alias("size")
    )
    groups = groups.filter("size > 1").selectExpr(
        "label", "first.doc_id AS class_id", "first.node AS keeper", "size"
    )
    return lookup_join(members, groups, "label", spread_by="node").selectExpr(
        "key.doc_id",
        "coalesce(class_id, key.doc_id) AS class_id",
        "coalesce(size, 1L) AS group_size",
        "coalesce(keeper = node, true) AS kept",
        "key",
    )
