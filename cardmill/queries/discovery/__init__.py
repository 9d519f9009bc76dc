"""Queries that discover product ids from marketplace categories and their listing pages."""

from pyspark.sql import DataFrame, SparkSession

from cardmill.jobs import discover
from cardmill.operators import categories, listings
from cardmill.plans.evaluation import checkpoint
from cardmill.sources import id_files
from cardmill.sources.storage import scratch_folder
from cardmill.sources.tables import read_table, table_path


def load_categories(spark: SparkSession, tables: str) -> DataFrame:
    """Return the valid entries of each category file, or the reason the file was rejected."""
    files = read_table(spark, tables, "category_files")
    return discover.parse_category_lists(
        files, scratch_folder(spark, "skipped_categories")
    )


def find_categories(spark: SparkSession, tables: str) -> DataFrame:
    """Resolve each selector to a category, flagging ambiguous and failed lookups."""
    selectors = read_table(spark, tables, "category_selectors")
    return categories.find_categories(
        selectors, read_table(spark, tables, "categories")
    )


def catalog_page_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Return the product ids and success status of each listing response."""
    return discover.read_listing_pages(read_table(spark, tables, "catalog_responses"))


def resolve_catalog_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Return each listing page's ids, using the fallback region if the base region has none."""
    return listings.resolve_catalog_pages(
        read_table(spark, tables, "catalog_responses")
    )


def pending_catalog_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Return pending listing requests: unfetched or failed pages, and fallbacks for empty ones."""
    names = ("categories", "catalog_responses")
    pending = listings.pending_catalog_requests(
        *[read_table(spark, tables, name) for name in names]
    )
    return pending.drop("page_url", "regions")


def discover_product_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Export the distinct ids listed in the selected categories, in numeric order."""
    return discover.discover_product_ids(
        read_table(spark, tables, "category_selectors"),
        read_table(spark, tables, "categories"),
        table_path(tables, "catalog_responses"),
        scratch_folder(spark, "discovered_ids"),
    )


def export_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Export the ids from all listing pages as one JSON array, in numeric order."""
    listed_ids = listings.listed_ids(read_table(spark, tables, "catalog_responses"))
    return id_files.export_ids(
        listed_ids, scratch_folder(spark, "listed_ids"), as_array=True
    )


def export_id_array(spark: SparkSession, tables: str) -> DataFrame:
    """Export the catalog's ids to a single JSON array file and read it back."""
    path = scratch_folder(spark, "catalog_ids") / "ids.json"
    id_files.export_ids(
        read_table(spark, tables, "products"), path, as_array=True, one_file=True
    )
    return id_files.read_exported_ids(spark, path)


def crawl_frontier(spark: SparkSession, tables: str) -> DataFrame:
    """Write an id file of the listed products that have never been loaded or requested."""
    names = ("catalog_responses", "loaded_ids", "responses")
    frontier = listings.crawl_frontier(
        *[read_table(spark, tables, name) for name in names]
    )
    frontier = checkpoint(frontier)
    id_files.write_id_list(frontier, scratch_folder(spark, "frontier_ids"), "id")
    return frontier


def category_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Report the dataset's coverage of the marketplace's listed products, per category."""
    names = ("catalog_responses", "products")
    return listings.category_coverage(
        *[read_table(spark, tables, name) for name in names]
    )
