"""Derive each product's current state from repeated crawls.

The input is a table of product records with ``record_id``, ``crawl_id`` and ``fetched_at``. Rows
with the same ``record_id`` are duplicates, and late-arriving rows are ordered by ``fetched_at``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.errors import ConfigurationError
from cardmill.functions.quality import (
    DEFAULT_GATE,
    QualityGate,
    has_min_length,
    is_non_zero,
)
from cardmill.functions.text import digest
from cardmill.operators.curate import (
    SHARD_COUNT,
    filter_new_records,
    apply_quality_gate,
)
from cardmill.plans.evaluation import evaluate_once
from cardmill.plans.grouping import last_per_key
from cardmill.schemas import PRODUCT_ATTRIBUTES, PRODUCT_FIELDS
from cardmill.sources.tables import conform_to_schema

RECORD_ORDER = ("fetched_at", "record_id")


def latest_valid_records(
    records: DataFrame, gate: QualityGate = DEFAULT_GATE
) -> DataFrame:
    """Return the latest record per id among those that pass the quality gate."""
    return last_per_key(apply_quality_gate(records, gate), ["id"], RECORD_ORDER)


def _field_changed(name: str) -> Column:
    return ~F.equal_null(f"loaded.{name}", f"latest.{name}")


def _pack_as_struct(df: DataFrame, name: str) -> DataFrame:
    return df.select("id", F.struct("*").alias(name))


def stale_fields(products: DataFrame, records: DataFrame) -> DataFrame:
    """List the changed fields of each loaded product that differs from its latest valid record."""
    changed_fields = F.array(
        *[F.when(_field_changed(name), name) for name in PRODUCT_ATTRIBUTES]
    )
    loaded, valid = (
        df.withColumn("description", digest("description"))
        for df in (products, apply_quality_gate(records))
    )
    return (
        _pack_as_struct(last_per_key(valid, ["id"], RECORD_ORDER), "latest")
        .join(_pack_as_struct(loaded, "loaded"), "id")
        .select(
            "id",
            "latest.record_id",
            "latest.fetched_at",
            F.array_compact(changed_fields).alias("changed_fields"),
            F.try_subtract("latest.price", "loaded.price").alias("price_change"),
        )
        .filter(F.size("changed_fields") > 0)
    )


def changed_records(products: DataFrame, records: DataFrame) -> DataFrame:
    """Return the latest valid records that are new or changed relative to ``products``.

    ``action`` is inserted or updated. Only fields present in ``products`` are compared.
    """
    fields = [name for name in PRODUCT_FIELDS if name in products.columns]
    content = F.struct(
        *[digest(c).alias(c) if c == "description" else c for c in fields]
    )
    latest = conform_to_schema(
        latest_valid_records(records), products.select(*fields).schema
    )
    loaded = products.select("id", content.alias("loaded"))
    action = F.when(F.isnull("loaded"), "inserted").when(
        content != F.col("loaded"), "updated"
    )
    compared = evaluate_once(latest.join(loaded, "id", "left"), "action", action)
    # Deduplicate: state drift can cause an id to be loaded twice and match twice in the join.
    return compared.dropna(subset="action").select(*fields, "action").distinct()


def apply_changes(
    products: DataFrame, changes: DataFrame, shard_count: int = SHARD_COUNT
) -> DataFrame:
    """Upsert the result of :func:`changed_records` into ``products``.

    Columns absent from ``changes``, including ``shard``, keep their existing values. New products
    are sharded by a hash of their id, so the result does not depend on arrival order.
    """
    updates = _pack_as_struct(changes.filter("action = 'updated'"), "_update")
    updated_columns = {
        name: F.when(F.isnull("_update"), F.col(name)).otherwise(
            F.col(f"_update.{name}")
        )
        for name in changes.drop("id", "action").columns
    }
    merged = products.join(updates, "id", "left").withColumns(updated_columns)
    shard = F.pmod(F.xxhash64("id"), F.lit(shard_count))
    inserts = (
        changes.filter("action = 'inserted'").drop("action").withColumn("shard", shard)
    )
    return conform_to_schema(merged, products.schema).union(
        conform_to_schema(inserts, products.schema)
    )


def get_last_seen(records: DataFrame, recent_crawls: int) -> DataFrame:
    """Return each ``id`` seen in a crawl, with its ``last_crawl_id`` and a ``gone`` flag.

    An id counts as seen when its record has a name or a price. It is gone if it was not seen in
    any of the last ``recent_crawls`` crawls.
    """
    if recent_crawls < 1:
        raise ConfigurationError("At least one crawl must count as recent")
    recent = (
        records.select("crawl_id")
        .distinct()
        .orderBy(F.desc("crawl_id"))
        .limit(recent_crawls)
    )
    return (
        records.filter("id IS NOT NULL AND (name IS NOT NULL OR price IS NOT NULL)")
        .groupBy("id")
        .agg(F.max("crawl_id").alias("last_crawl_id"))
        .withColumn(
            "gone", F.col("last_crawl_id") < recent.agg(F.min("crawl_id")).scalar()
        )
    )


def consolidate_records(
    records: DataFrame, gate: QualityGate = DEFAULT_GATE
) -> DataFrame:
    """Merge records into one per product, taking the latest valid value of each field."""
    checks = {name: F.isnotnull(name) for name in PRODUCT_ATTRIBUTES} | {
        "name": has_min_length("name", gate.min_name_length),
        "description": has_min_length("description", gate.min_description_length),
        "price": is_non_zero("price"),
        "sale_price": is_non_zero("sale_price"),
    }
    order = F.struct(*RECORD_ORDER)
    by_id = records.filter(F.col("id") != 0).groupBy("id")
    latest = by_id.agg(
        *[F.max_by(c, F.when(cond, order)).alias(c) for c, cond in checks.items()]
    )
    # Aggregate separately, or the distinct count would first shuffle the text of every record.
    crawl_stats = by_id.agg(
        F.count_distinct("record_id").alias("records"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )
    return latest.join(crawl_stats, "id")


def refetch_queue(
    records: DataFrame, state: DataFrame, gate: QualityGate = DEFAULT_GATE
) -> DataFrame:
    """Return crawled ids that never passed the quality gate and are not loaded."""
    attempt_stats = (
        records.filter(F.col("id") > 0)
        .select("id", *RECORD_ORDER, gate.fault().alias("fault"))
        .distinct()
        .groupBy("id")
        .agg(
            F.count("*").alias("tries"),
            F.max("fetched_at").alias("last_tried"),
            F.max_by("fault", F.struct(*RECORD_ORDER)).alias("reason"),
            F.bool_or(F.isnull("fault")).alias("passed"),
        )
    )
    return filter_new_records(attempt_stats.filter("NOT passed").drop("passed"), state)
