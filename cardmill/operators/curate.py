"""Transformations that turn unvalidated product records into curated dataset rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.errors import InputError
from cardmill.functions.quality import DEFAULT_GATE, QualityGate
from cardmill.plans.grouping import Order, last_per_key
from cardmill.plans.ordering import with_position
from cardmill.schemas import LITE_DATASET
from cardmill.sources.state import select_state_keys
from cardmill.sources.tables import conform_to_schema

SHARD_COUNT = 10
DEDUP_KEY = "dedup_key"


def project_lite(records: DataFrame) -> DataFrame:
    """Select the twelve lite dataset columns in schema order, filling missing ones with null."""
    return conform_to_schema(records, LITE_DATASET)


def apply_quality_gate(
    records: DataFrame, gate: QualityGate = DEFAULT_GATE
) -> DataFrame:
    """Return the records that pass every check in ``gate``."""
    return records.filter(F.isnull(gate.fault()))


def assign_shards(
    records: DataFrame, order_by: Sequence[str], shard_count: int = SHARD_COUNT
) -> DataFrame:
    """Add a zero-based ``position`` and a round-robin ``shard`` (``position % shard_count``)."""
    return with_position(records, order_by).withColumn(
        "shard", F.col("position") % shard_count
    )


def with_dedup_key(records: DataFrame) -> DataFrame:
    """Add ``dedup_key``, the id cast to string so that 7 and "7" match. A null id fails the job.

    :func:`dedup_keep_last` and :func:`filter_new_records` add the key if it is missing. Add it
    beforehand so that they share a single shuffle.
    """
    if "id" not in records.columns:
        raise InputError("The records need an id column")
    if DEDUP_KEY in records.columns:
        return records
    null_id_error = F.raise_error("A record without an id cannot be deduplicated")
    return records.withColumn(
        DEDUP_KEY, F.coalesce(F.col("id").cast("string"), null_id_error)
    )


def dedup_keep_last(records: DataFrame, order_by: Order) -> DataFrame:
    """Deduplicate by id, keeping the last record according to ``order_by``."""
    return last_per_key(with_dedup_key(records), [DEDUP_KEY], order_by).select(
        *records.columns
    )


def filter_new_records(records: DataFrame, state: DataFrame) -> DataFrame:
    """Return the records whose id, cast to string, does not exactly match an ``id`` in ``state``.

    The state grows without bound, so the anti join has no broadcast hint.
    """
    existing_keys = select_state_keys(state).distinct().toDF(DEDUP_KEY)
    return (
        with_dedup_key(records)
        .join(existing_keys, DEDUP_KEY, "left_anti")
        .select(*records.columns)
    )
