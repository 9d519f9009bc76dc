"""Compress vectors into short codes with product quantisation, using exact integer arithmetic.

Vectors are split into equal-length subvectors (``part``). Each subspace (``position``) has a
codebook of centroids (``entry``) trained with Lloyd's algorithm. Subvectors are stored in a table
on shared storage, bucketed by subspace, assigned centroid and a salt that mitigates skew from large
clusters. Each iteration computes partial sums within the buckets and shuffles only the subvectors
whose nearest centroid changed. Only the codebooks are collected to the driver.
"""

import hashlib
import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.errors import ConfigurationError, InputError
from cardmill.llm.batches import list_array
from cardmill.llm.corpus import workspace
from cardmill.plans.evaluation import observe_metrics
from cardmill.plans.joins import lookup_join
from cardmill.sources.buckets import Buckets
from cardmill.sources.storage import Location
from cardmill.sources.tables import snapshot

log = logging.getLogger(__name__)

# Target number of vector components per bucket.
BUCKET_COMPONENTS = 2**21

_PARTITION_KEYS = ["position", "entry", "salt"]
# Enough salt values to keep buckets balanced even if all subvectors map to one centroid.
_SALTS_PER_BUCKET = 8
_MAX_LONG = 2**63 - 1


@dataclass(frozen=True)
class Codebooks:
    """A product quantiser's integer centroids, indexed by subspace, centroid and component."""

    entries: np.ndarray

    @property
    def sha256(self) -> str:
        """The SHA-256 digest of all components, formatted as comma-separated decimals."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.flat)).encode()
        ).hexdigest()

    def nearest(
        self, position: int, parts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each subvector's nearest centroid index and squared distance.

        Ties go to the lowest index. Falls back to Python integers if the distance summed over a
        full vector could overflow int64.
        """
        centroids = self.entries[position]
        max_diff = sum(
            int(np.abs(values).max(initial=0)) for values in (parts, centroids)
        )
        if max_diff**2 * self.entries[:, 0].size > _MAX_LONG:
            parts, centroids = parts.astype(object), centroids.astype(object)
        partial_distances = (centroids**2).sum(axis=1) - 2 * (parts @ centroids.T)
        return partial_distances.argmin(axis=1), partial_distances.min(axis=1) + (
            parts**2
        ).sum(axis=1)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Reconstruct an integer vector from each row of centroid indices."""
        return np.hstack(
            [
                codebook[indices]
                for codebook, indices in zip(self.entries, codes.T, strict=True)
            ]
        )


def to_integer_vectors(embeddings: DataFrame, scale: int = 4096) -> DataFrame:
    """Return a snapshot of ``vec_id``, ``label`` and ``vector`` (``embedding`` times ``scale``).

    Components are rounded down. Rows are dropped if the embedding is null or contains a null or
    non-finite value. Null and duplicate ids are kept, and extra columns are ignored regardless of
    name. ``label`` is null if the input has no such column.
    """
    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(components, lambda component: F.abs(component) < math.inf)
    label = F.col("label") if "label" in embeddings.columns else F.lit(None).cast("int")

    def scale_and_floor(component: Column) -> Column:
        return F.greatest(F.floor(component * scale), F.lit(-_MAX_LONG))

    return snapshot(
        embeddings.filter(is_finite).select(
            "vec_id",
            label.alias("label"),
            F.transform(components, scale_and_floor).alias("vector"),
        )
    )


def fit_codebooks(
    vectors: DataFrame, *, positions: int = 8, entries: int = 16, rounds: int = 6
) -> Codebooks:
    """Train one codebook per subspace on the output of :func:`to_integer_vectors`.

    Centroids are seeded from the vectors with the smallest ids, with nulls last and ties broken by
    vector. Fewer than ``entries`` vectors yield fewer centroids, and empty input yields no
    codebooks. Each iteration sets every centroid to the floored mean of its assigned subvectors.
    Empty clusters keep their centroid. Rows are not deduplicated.

    Only non-empty vectors of the most common dimension are used, with ties going to the smaller
    dimension. It must be a multiple of ``positions``, and every component must fit in int64.
    """
    if min(positions, entries) < 1:
        raise ConfigurationError("There must be at least one position and one entry")
    length = F.size("vector").alias("length")
    max_abs = F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))
    length_stats = vectors.groupBy(length).agg(F.count("*").alias("count"), max_abs)
    most_common = (
        length_stats.filter("length > 0").orderBy(F.desc("count"), "length").first()
    )
    if most_common is None:
        return Codebooks(np.zeros((0, 0, 0), np.int64))
    dimension, count, max_abs = most_common
    if dimension % positions:
        raise ConfigurationError(
            f"Vectors of length {dimension} have no {positions} equal parts"
        )
    if max_abs == _MAX_LONG:
        raise InputError(
            "A component is too large for a 64-bit integer; choose a smaller scale"
        )

    vectors = vectors.filter(length == dimension)
    seeds = (
        vectors.orderBy(F.asc_nulls_last("vec_id"), "vector")
        .select("vector")
        .take(entries)
    )
    codebooks = Codebooks(
        np.array(seeds).reshape(len(seeds), positions, -1).swapaxes(0, 1)
    )
    bucket_spec = Buckets(
        _PARTITION_KEYS, math.ceil(count * dimension / BUCKET_COMPONENTS)
    )
    sum_type = "long" if max_abs * count <= _MAX_LONG else "decimal(28)"

    with workspace(vectors.sparkSession) as work_dir:
        subvectors = _split_subvectors(
            vectors, positions, dimension // positions, bucket_spec.count
        )
        for iteration in range(rounds):
            subvectors = _reassign_subvectors(
                subvectors, codebooks, bucket_spec, work_dir / f"round-{iteration}"
            )
            codebooks = _update_codebooks(subvectors, codebooks, sum_type)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Return ``vec_id``, ``label``, the nearest-centroid ``codes`` and the total squared ``error``.

    ``codes`` and ``error`` are null if the vector's dimension does not match the codebooks.
    ``error`` is also null if it overflows int64. No shuffle is required.
    """
    positions, _, width = codebooks.entries.shape

    @F.arrow_udf("codes array<int>, error long")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            valid_vectors = batch.drop_null()
            subvectors = (
                valid_vectors.flatten()
                .to_numpy()
                .reshape(len(valid_vectors), positions, width)
            )
            codes = np.zeros(subvectors.shape[:2], np.int32)
            errors = np.zeros(len(subvectors), np.int64)
            for position in range(positions):
                codes[:, position], distances = codebooks.nearest(
                    position, subvectors[:, position]
                )
                errors = errors + distances
            errors = pa.array(errors, pa.int64(), mask=errors > _MAX_LONG)
            codes = list_array(codes.ravel(), np.arange(len(codes) + 1) * positions)
            null_mask = batch.is_null().to_numpy(zero_copy_only=False)
            results = pa.StructArray.from_arrays([codes, errors], ["codes", "error"])
            yield results.take(pa.array(np.cumsum(~null_mask) - 1, mask=null_mask))

    has_valid_dimension = (F.size("vector") == positions * width) & F.lit(positions > 0)
    encoded_df = vectors.withColumn(
        "coded", encode_batches(F.when(has_valid_dimension, F.col("vector")))
    )
    return encoded_df.select("vec_id", "label", "coded.*")


def with_label_error(encoded_df: DataFrame) -> DataFrame:
    """Add ``label_error``, the total ``error`` per label. Null labels form their own group."""
    encoded_df = snapshot(encoded_df).withColumn("key", F.struct("label"))
    totals = encoded_df.groupBy("key").agg(F.try_sum("error").alias("label_error"))
    return lookup_join(encoded_df, totals, "key", spread_by="vec_id").drop("key")


def _split_subvectors(
    vectors: DataFrame, positions: int, width: int, buckets: int
) -> DataFrame:
    """Explode vectors into rows of ``position``, ``part``, ``salt`` and an unassigned ``entry``.

    The salt is derived from the row's position in the snapshot, so duplicate rows are also
    distributed across buckets.
    """
    salt = F.pmod(
        F.hash(F.monotonically_increasing_id()), F.lit(buckets * _SALTS_PER_BUCKET)
    )
    slices = F.array(
        *[F.slice("vector", i * width + 1, width) for i in range(positions)]
    )
    return vectors.withColumn("salt", salt).select(
        F.posexplode(slices).alias("position", "part"), F.lit(-1).alias("entry"), "salt"
    )


def _reassign_subvectors(
    parts: DataFrame, codebooks: Codebooks, bucket_spec: Buckets, table: Location
) -> DataFrame:
    """Write subvectors bucketed by nearest centroid, shuffling only the reassigned ones."""
    width = codebooks.entries.shape[2]

    @F.arrow_udf("int")
    def find_nearest_centroid(positions: pa.Array, values: pa.Array) -> pa.Array:
        positions = positions.to_numpy()
        values = values.flatten().to_numpy().reshape(-1, width)
        centroid_ids = np.zeros(len(values), np.int32)
        for position in np.unique(positions):
            mask = positions == position
            centroid_ids[mask], _ = codebooks.nearest(position, values[mask])
        return pa.array(centroid_ids)

    # Mark the UDF nondeterministic so the filters below do not each repeat the centroid search.
    nearest_df = parts.withColumn(
        "nearest", find_nearest_centroid.asNondeterministic()("position", "part")
    )
    output_cols = ["position", F.col("nearest").alias("entry"), "salt", "part"]
    unchanged_df = (
        nearest_df.filter("nearest = entry")
        .select(*output_cols)
        .withColumn("moved", F.lit(False))
    )
    reassigned_df = bucket_spec.deal(
        nearest_df.filter("nearest != entry").select(*output_cols)
    )
    assignments, observation = observe_metrics(
        unchanged_df.union(reassigned_df.withColumn("moved", F.lit(True))),
        moved=F.count_if("moved"),
        parts=F.count("*"),
    )
    assignments = assignments.drop("moved")
    bucket_spec.write(assignments, table)
    log.info("%(moved)d of %(parts)d parts changed their owner", observation.get)
    return bucket_spec.read(table, assignments.schema)


def _update_codebooks(
    assignments: DataFrame, codebooks: Codebooks, sum_type: str
) -> Codebooks:
    """Recompute the centroids, collecting one row per centroid component to the driver."""
    sums = (
        assignments.select(
            *_PARTITION_KEYS, F.posexplode("part").alias("component", "value")
        )
        .groupBy(*_PARTITION_KEYS, "component")
        .agg(
            F.sum(F.col("value").cast(sum_type)).alias("total"),
            F.count("*").alias("members"),
        )
        .groupBy("position", "entry", "component")
        .agg(F.sum("total"), F.sum("members"))
    )
    centroids = codebooks.entries.copy()
    for position, centroid_id, component, total, cluster_size in sums.collect():
        centroids[position, centroid_id, component] = int(total) // cluster_size
    return Codebooks(centroids)
