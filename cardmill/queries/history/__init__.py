"""Queries that track product and price changes across crawls."""

from pyspark.sql import DataFrame, SparkSession

from cardmill.operators import recrawls, trends
from cardmill.sources.tables import read_table


def field_completeness(spark: SparkSession, tables: str) -> DataFrame:
    """Measure each field's completeness per crawl, to detect a broken parser or source."""
    return trends.field_completeness(read_table(spark, tables, "product_records"))


def stale_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Find products that changed after loading, which append-only loads never update."""
    products = read_table(spark, tables, "products")
    return recrawls.stale_fields(products, read_table(spark, tables, "product_records"))


def consolidate_records(spark: SparkSession, tables: str) -> DataFrame:
    """Merge partial records from crawls with failed sources into one best record per product."""
    return recrawls.consolidate_records(read_table(spark, tables, "product_records"))


def price_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return each product's price history as intervals of unchanged prices."""
    return trends.price_history(read_table(spark, tables, "product_records"))


def category_price_index(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a like-for-like price index per category, unaffected by assortment churn."""
    return trends.category_price_index(read_table(spark, tables, "product_records"))


def assortment_churn(spark: SparkSession, tables: str) -> DataFrame:
    """Report new, retained, returning and dropped products per crawl, to detect partial crawls."""
    return trends.assortment_churn(read_table(spark, tables, "product_records"))


def inflated_discounts(spark: SparkSession, tables: str) -> DataFrame:
    """Find discounts that increased only because the list price was raised."""
    return trends.inflated_discounts(read_table(spark, tables, "product_records"))


def recrawl_priority(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the probability that each product's prices are stale, to prioritize recrawls."""
    return trends.recrawl_priority(read_table(spark, tables, "product_records"))
