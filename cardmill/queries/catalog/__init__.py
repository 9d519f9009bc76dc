"""Reports on the loaded products."""

from pyspark.sql import DataFrame, SparkSession

from cardmill.operators import assortment, relations
from cardmill.sources.tables import read_table


def category_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize assortment and prices by category, by parent category and overall."""
    return assortment.category_rollup(read_table(spark, tables, "products"))


def top_products_per_category(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten most reviewed products per category, with one variant per product."""
    return assortment.top_products_per_category(read_table(spark, tables, "products"))


def supplier_scorecard(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize each supplier's assortment, reviews and prices relative to its categories."""
    return assortment.supplier_scorecard(read_table(spark, tables, "products"))


def brand_spellings(spark: SparkSession, tables: str) -> DataFrame:
    """Map each spelling of a brand to its canonical form."""
    return assortment.brand_spellings(read_table(spark, tables, "products"))


def price_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Find implausible prices that passed the data quality checks."""
    return assortment.price_outliers(read_table(spark, tables, "products"))


def variant_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group variants by root, with each group's price range and lead variant."""
    return relations.variant_groups(read_table(spark, tables, "products"))


def product_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Return each variant with its group's aggregates, for roots too large to fit in one row."""
    return relations.product_variants(read_table(spark, tables, "products"))


def product_families(spark: SparkSession, tables: str) -> DataFrame:
    """Group variants and relisted cards into families so a catalog can show each product once."""
    return relations.product_families(read_table(spark, tables, "products"))


def category_tree(spark: SparkSession, tables: str) -> DataFrame:
    """Build the category tree from the products' parent ids, with the products under each node."""
    return relations.category_tree(read_table(spark, tables, "products"))
