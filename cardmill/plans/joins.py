"""Joins that handle key skew on the left side.

Both joins inspect the data before choosing a plan, so calling them triggers Spark jobs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.plans.evaluation import checkpoint_with_metrics
from cardmill.plans.partitioning import coalesce_to_cores, shuffle_partitions

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
MAX_HOT_KEYS = 1_000

# Salt bucket size as a fraction of an average partition, small enough for buckets to hash evenly.
_SLICE_PARTITION_FRACTION = 1 / 8
# A sample is enough to detect hot keys. Missing one affects performance, not correctness.
_SKETCH_FRACTION = 0.1
_SALT = "_salt"


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, *, spread_by: str, how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``lookup``, salting the hot keys of ``rows`` to spread them across tasks.

    Hot keys are detected with a sketch. Only their rows are salted, and only their ``lookup`` rows
    replicated. ``spread_by`` names a column that varies within a key; the salt is derived from its
    hash, so task retries are deterministic. Right and full joins are not supported.
    """
    key_hash = F.xxhash64(F.col(key).cast(rows.schema[key].dataType))
    hot_keys = _hot_key_salt_counts(rows.select(key_hash.alias("digest")))
    if not hot_keys:
        return rows.join(lookup, key, how)

    hot_salt_count = F.expr(
        f"map({', '.join(f'{k}L, {n}' for k, n in hot_keys.items())})"
    )[key_hash]
    salt_count = F.when(key_hash.isin(list(hot_keys)), hot_salt_count).otherwise(1)
    salted = rows.withColumn(_SALT, F.pmod(F.hash(spread_by), salt_count))
    replicated = lookup.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted.join(replicated, [key, _SALT], how).drop(_SALT)


def _hot_key_salt_counts(key_hashes: DataFrame) -> dict[int, int]:
    """Return the salt bucket count for each key hash that would fill at least half a partition."""
    sample = key_hashes.sample(_SKETCH_FRACTION, seed=0)
    sketch = F.expr(f"approx_top_k(digest, {MAX_HOT_KEYS})")
    frequent_keys, total = coalesce_to_cores(sample).agg(sketch, F.count("*")).first()
    bucket_size = max(
        1,
        total / shuffle_partitions(key_hashes.sparkSession) * _SLICE_PARTITION_FRACTION,
    )
    salt_counts = {key: round(count / bucket_size) for key, count in frequent_keys}
    return {
        key: count
        for key, count in salt_counts.items()
        if count * _SLICE_PARTITION_FRACTION >= 0.5
    }


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str, *, spread_by: str, how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup table that is usually small, such as one with a row per category.

    The table is checkpointed and its size measured. Up to ``MAX_BROADCAST_BYTES`` it is broadcast
    to avoid shuffling ``rows``; larger tables fall back to :func:`salted_join`.
    """
    row_bytes = F.octet_length(F.to_json(F.struct(*lookup.columns)))
    lookup, metrics = checkpoint_with_metrics(lookup, size=F.sum(row_bytes))
    if (metrics["size"] or 0) <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), key, how)
    return salted_join(rows, lookup, key, spread_by=spread_by, how=how)
