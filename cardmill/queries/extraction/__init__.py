"""Queries that extract product fields and records from raw payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.functions.json_values import members
from cardmill.jobs import extract
from cardmill.operators import (
    cards,
    crawl_reports,
    descriptions,
    profiling,
    records,
    relations,
    responses,
)
from cardmill.operators.ids import distinct_ids
from cardmill.schemas import CONTENT, INFO, PRODUCT_FIELDS, SOURCES
from cardmill.sources import feeds
from cardmill.sources.storage import scratch_folder
from cardmill.sources.tables import read_table, table_path, write_table


def _read_cards(spark: SparkSession, tables: str) -> DataFrame:
    return cards.with_card(read_table(spark, tables, "payloads"))


def join_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Write the payload archive: each input id with the raw text of its three payloads."""
    ids = distinct_ids(read_table(spark, tables, "id_lines"))
    joined = responses.join_sources(ids, read_table(spark, tables, "responses"))
    return write_table(
        joined.select("nm_id", *SOURCES), scratch_folder(spark, "payload_archive")
    )


def extract_products(spark: SparkSession, tables: str) -> DataFrame:
    """Extract each input id's product fields, colours, sizes, images and index text."""
    ids = distinct_ids(read_table(spark, tables, "id_lines"))
    products = records.extract_products(
        ids, read_table(spark, tables, "responses"), extras=True
    )
    return products.select("nm_id", *PRODUCT_FIELDS, *records.EXTRA_FIELDS)


def collect_product_records(spark: SparkSession, tables: str) -> DataFrame:
    """Return one record with its payloads per line of the id list, in line order."""
    lines = read_table(spark, tables, "id_lines")
    return extract.collect_product_records(lines, table_path(tables, "responses"))


def write_jsonl(spark: SparkSession, tables: str) -> DataFrame:
    """Re-extract the payload archive into a JSONL feed and read the records back."""
    archive = read_table(spark, tables, "payloads")
    feed_path = scratch_folder(spark, "feed")
    feeds.write_jsonl(records.extract_archived(archive), feed_path)
    return feeds.read_jsonl(spark, feed_path).select(*PRODUCT_FIELDS)


def primary_product(spark: SparkSession, tables: str) -> DataFrame:
    """List the card's JSON keys for each payload that has a card, to inspect the source schema."""
    cards_df = _read_cards(spark, tables).filter("has_card")
    return cards_df.select(
        "payload_id", F.sort_array(F.map_keys(members("card"))).alias("members")
    )


def flatten_cards(spark: SparkSession, tables: str) -> DataFrame:
    """Flatten the loosely typed fields of each payload's card into typed columns."""
    flattened = cards.flatten_cards(_read_cards(spark, tables))
    return flattened.select("payload_id", "has_card", *cards.CARD_FIELDS)


def backfill_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill each card's missing prices from its first size that has a price."""
    backfilled = cards.backfill_prices(cards.flatten_cards(_read_cards(spark, tables)))
    return backfilled.select("payload_id", "price", "sale_price")


def size_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row per card and size, with the size-level prices that the flat record omits."""
    sizes = cards.size_prices(_read_cards(spark, tables))
    return sizes.select(
        "payload_id", "size_index", "nm_id", "size_name", "price", "sale_price"
    )


def variant_names(spark: SparkSession, tables: str) -> DataFrame:
    """Return each card's colour names and size names."""
    return cards.with_variant_names(_read_cards(spark, tables)).select(
        "payload_id", "colors", "sizes"
    )


def image_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Return the image URLs of each payload's product, one per photo."""
    return cards.with_image_urls(_read_cards(spark, tables)).select(
        "payload_id", "id", "image_urls"
    )


def find_nested_text(spark: SparkSession, tables: str) -> DataFrame:
    """Find the first text or description field, at any depth, in each info and content payload."""
    unpivot_expr = (
        f"stack(2, '{INFO}', {INFO}, '{CONTENT}', {CONTENT}) AS (source, payload)"
    )
    texts = read_table(spark, tables, "payloads").selectExpr("payload_id", unpivot_expr)
    return descriptions.with_nested_text(
        texts, "payload", ["text", "description"]
    ).drop("payload")


def info_description(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the description from each info card."""
    descriptions_df = descriptions.with_info_description(
        read_table(spark, tables, "payloads")
    )
    return descriptions_df.select("payload_id", "description")


def content_description(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the description and its priority tier from each content payload."""
    descriptions_df = descriptions.with_content_description(
        read_table(spark, tables, "payloads")
    )
    return descriptions_df.select("payload_id", "description", "tier")


def payload_path_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile every JSON path and type in the payload archive, to detect schema drift."""
    return profiling.profile_payload_paths(read_table(spark, tables, "payloads"))


def resolve_id_redirects(spark: SparkSession, tables: str) -> DataFrame:
    """Resolve each archived id to its canonical id after all card merges."""
    return relations.resolve_id_redirects(read_table(spark, tables, "payloads"))


def id_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Report the drop-off at each stage from input id to loadable record."""
    names = ("id_lines", "responses")
    return crawl_reports.id_funnel(*[read_table(spark, tables, name) for name in names])


def warning_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count extraction and load warnings for each of the five warning types."""
    names = ("id_lines", "responses", "payloads", "feed_lines")
    return crawl_reports.warning_report(
        *[read_table(spark, tables, name) for name in names]
    )
