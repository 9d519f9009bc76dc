"""Queries for the individual load steps, feed validation and id state checks."""

from pyspark.sql import DataFrame, SparkSession

from cardmill.jobs import load, maintain
from cardmill.operators import curate, feed, recrawls, state
from cardmill.plans.evaluation import checkpoint
from cardmill.plans.ordering import with_position
from cardmill.sources.id_files import write_id_list
from cardmill.sources.state import read_state
from cardmill.sources.storage import scratch_folder
from cardmill.sources.tables import read_table, table_path


def quality_gate(spark: SparkSession, tables: str) -> DataFrame:
    """Return the crawled records with a valid id, price, name and description."""
    return curate.apply_quality_gate(read_table(spark, tables, "product_records"))


def assign_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each valid record to a shard in arrival order, counting duplicate rows once."""
    record_keys = quality_gate(spark, tables).select("record_id", "id").distinct()
    return curate.assign_shards(record_keys, ["record_id"])


def dedup_keep_last(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate valid records by id, keeping the last in arrival order."""
    return curate.dedup_keep_last(quality_gate(spark, tables), ["record_id"])


def new_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Return the records to append: the last valid record for each id not yet in the state."""
    loaded_ids = read_state(spark, table_path(tables, "loaded_ids"))
    return curate.filter_new_records(dedup_keep_last(spark, tables), loaded_ids)


def clean_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Build the lite catalog from crawled records: validated, sharded and deduplicated by id."""
    shards = assign_shards(spark, tables).select("record_id", "shard")
    return curate.project_lite(dedup_keep_last(spark, tables).join(shards, "record_id"))


def audit_feed_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Report whether a full load would drop each feed line and why; quarantine invalid lines."""
    lines = read_table(spark, tables, "feed_lines")
    return load.audit_feed(lines, "line_id", scratch_folder(spark, "feed_quarantine"))


def repair_feed_records(spark: SparkSession, tables: str) -> DataFrame:
    """Recover prices and descriptions from the payloads in the feed without recrawling."""
    return feed.repair_feed_records(read_table(spark, tables, "feed_lines"), "line_id")


def merge_state(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the dataset's ids into the state, save it, and return each id with its position."""
    products = read_table(spark, tables, "products")
    state_path = table_path(tables, "loaded_ids")
    output_path = scratch_folder(spark, "state")
    return with_position(
        maintain.save_merged_state(products, state_path, output_path), ["id"]
    )


def state_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ids that are inconsistent between the state and the dataset."""
    loaded_ids = read_table(spark, tables, "loaded_ids")
    return state.reconcile_state(loaded_ids, read_table(spark, tables, "products"))


def refetch_queue(spark: SparkSession, tables: str) -> DataFrame:
    """Write an id file of products that never passed the quality gate, and return the reasons."""
    records = read_table(spark, tables, "product_records")
    queue = checkpoint(
        recrawls.refetch_queue(records, read_table(spark, tables, "loaded_ids"))
    )
    write_id_list(queue, scratch_folder(spark, "refetch_ids"), "id")
    return queue
