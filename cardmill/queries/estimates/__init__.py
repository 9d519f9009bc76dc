"""Approximate queries based on data sketches."""

from pyspark.sql import DataFrame, SparkSession

from cardmill.jobs.publish import record_crawl_reach
from cardmill.operators import sketches
from cardmill.operators.ids import distinct_ids
from cardmill.sources.storage import scratch_folder
from cardmill.sources.tables import read_table


def approx_crawl_reach(spark: SparkSession, tables: str) -> DataFrame:
    """Save per-crawl sketches and estimate distinct products, suppliers and cumulative products."""
    records = read_table(spark, tables, "product_records")
    return record_crawl_reach(records, scratch_folder(spark, "crawl_sketches"))


def approx_price_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate price quantiles per category, for the price bands of a search filter."""
    return sketches.price_quantiles(read_table(spark, tables, "products"))


def approx_most_requested_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Find heavy hitters: ids that account for at least 1% of a source's requests."""
    return sketches.most_requested_ids(read_table(spark, tables, "responses"))


def approx_loaded_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Save a Bloom filter of the loaded ids and check which input ids may already be loaded."""
    filter_path = scratch_folder(spark, "loaded_filter")
    sketches.LoadedIdBloomFilter.build(read_table(spark, tables, "loaded_ids")).save(
        filter_path
    )
    input_ids = distinct_ids(read_table(spark, tables, "id_lines"))
    return sketches.LoadedIdBloomFilter.load(spark, filter_path).screen(input_ids)
