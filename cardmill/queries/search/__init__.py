"""Queries that publish products for display and search."""

from pyspark.sql import DataFrame, SparkSession

from cardmill.jobs import publish
from cardmill.operators import documents, search
from cardmill.sources.storage import scratch_folder
from cardmill.sources.tables import read_table, write_table


def build_normalized_products(spark: SparkSession, tables: str) -> DataFrame:
    """Write the normalized product table: clean text, category names and standardized fields."""
    return publish.publish_normalized_products(
        read_table(spark, tables, "products"),
        read_table(spark, tables, "categories"),
        scratch_folder(spark, "normalized_products"),
    )


def build_index_docs(spark: SparkSession, tables: str) -> DataFrame:
    """Write the search index documents: combined text, metadata and an optional embedding."""
    return publish.publish_index_docs(
        read_table(spark, tables, "products"),
        read_table(spark, tables, "categories"),
        scratch_folder(spark, "index_docs"),
        read_table(spark, tables, "product_vectors"),
    )


def refresh_index_docs(spark: SparkSession, tables: str) -> DataFrame:
    """Write the minimal change set needed to update the search index after recrawls."""
    products = read_table(spark, tables, "products")
    changes = documents.index_changes(
        products, read_table(spark, tables, "product_records")
    )
    return write_table(changes, scratch_folder(spark, "index_changes"))


def index_term_postings(spark: SparkSession, tables: str) -> DataFrame:
    """Write the inverted index over the products' text."""
    postings = search.build_term_postings(read_table(spark, tables, "products"))
    return write_table(postings, scratch_folder(spark, "postings"))


def keyword_search(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top ten keyword matches for each user-entered category name."""
    selectors = read_table(spark, tables, "category_selectors")
    queries = selectors.selectExpr("selector_id AS query_id", "name AS text")
    results = search.keyword_search(read_table(spark, tables, "products"), queries)
    return results.withColumnRenamed("query_id", "selector_id")


def attribute_facets(spark: SparkSession, tables: str) -> DataFrame:
    """Write the attributes from archived info cards, and count their values per category."""
    return publish.publish_attributes(
        read_table(spark, tables, "payloads"),
        read_table(spark, tables, "products"),
        scratch_folder(spark, "attributes"),
    )
