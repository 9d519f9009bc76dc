"""Queries that run the streaming jobs until all available table files are processed."""

from pyspark.sql import DataFrame, SparkSession

from cardmill.sources.storage import scratch_folder
from cardmill.sources.tables import table_path
from cardmill.streaming import listings, prices, responses


def _files(tables: str, name: str) -> str:
    # File streams require a directory or glob. This glob matches the table as a file or directory.
    return table_path(tables, f"{{{name}}}")


def stream_extract_products(spark: SparkSession, tables: str) -> DataFrame:
    """Build product records incrementally by streaming the request log."""
    output = scratch_folder(spark, "extracted_products")
    responses.stream_extract_products(
        spark, _files(tables, "responses"), output
    ).awaitTermination()
    return responses.extracted_products_table(spark, output).read()


def stream_crawl_health(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate request, failure and rate-limit metrics per source and ten-minute window."""
    output = scratch_folder(spark, "crawl_health")
    responses.stream_crawl_health(
        spark, _files(tables, "responses"), output
    ).awaitTermination()
    return responses.crawl_health_table(spark, output).read()


def stream_price_watch(spark: SparkSession, tables: str) -> DataFrame:
    """Track each product's current, previous and lowest price."""
    output = scratch_folder(spark, "price_watch")
    prices.stream_price_watch(
        spark, _files(tables, "product_records"), output
    ).awaitTermination()
    return prices.price_watch_table(spark, output).read().drop("latest")


def stream_discovered_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Return distinct listed product ids not yet loaded, each with a response that lists it."""
    pages_glob = _files(tables, "catalog_responses")
    state_path = table_path(tables, "loaded_ids")
    output = scratch_folder(spark, "discovered_ids")
    listings.stream_discovered_ids(
        spark, pages_glob, state_path, output
    ).awaitTermination()
    return listings.read_discovered_ids(spark, output)
