"""Discover product ids from the listing pages of selected categories."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.errors import InputError
from cardmill.jobs.crawl import fetch_listing_pages
from cardmill.operators import categories as category_lists
from cardmill.operators import listings
from cardmill.plans.evaluation import (
    checkpoint,
    checkpoint_with_metrics,
    observe_metrics,
)
from cardmill.plans.joins import lookup_join
from cardmill.schemas import CATALOG_RESPONSES
from cardmill.sources.category_files import read_category_files
from cardmill.sources.id_files import export_ids
from cardmill.sources.storage import PathLike, side_table_path
from cardmill.sources.tables import read_parquet, write_and_count, write_table
from cardmill.sources.transport import Client

log = logging.getLogger(__name__)

_FILE_ERRORS = {
    "missing": "does not exist",
    "bad_json": "is not JSON",
    "not_list": "does not hold a JSON array",
    "no_valid_entries": "has no valid category",
}
_SELECTOR_PROBLEMS = {
    "no_selector": "give neither an id nor a name",
    "not_found": "match no category",
    "ambiguous": "match several categories, of which the first is used",
}


def parse_category_lists(files_df: DataFrame, report_path: PathLike) -> DataFrame:
    """Return the valid entries in the category files and write skipped ones to ``report_path``.

    An invalid file produces a single row with its ``error``.
    """
    parsed_df = checkpoint(category_lists.parse_category_files(files_df))
    count_exprs = {
        reason: F.count_if(F.col("reason") == reason)
        for reason in category_lists.SKIP_REASONS
    }
    skipped_df, observation = observe_metrics(
        category_lists.skipped_entries(parsed_df), **count_exprs
    )
    write_table(skipped_df, report_path)
    for reason, count in observation.get.items():
        if count:
            log.warning(
                "Skipped %d category entries as %s; see %s", count, reason, report_path
            )
    return category_lists.valid_entries(parsed_df)


def load_categories(
    spark: SparkSession, path: PathLike, report_path: PathLike
) -> DataFrame:
    """Load the valid entries of a category file, with their file order in ``pos``.

    Raises :class:`InputError` if there are no valid entries.
    """
    entries_df = parse_category_lists(read_category_files(spark, [path]), report_path)
    if error := entries_df.first()["error"]:
        raise InputError(f"The category file {path} {_FILE_ERRORS[error]}")
    return entries_df.drop("file_id", "error")


def select_categories(
    selectors: DataFrame,
    categories: DataFrame,
    report_path: PathLike,
    *,
    strict: bool = False,
) -> DataFrame:
    """Return the distinct categories matched by ``selectors``.

    Empty, unmatched and ambiguous selectors are written to ``report_path``. With ``strict``, an
    empty or unmatched selector raises :class:`InputError`.
    """
    if category_lists.usable_categories(categories).isEmpty():
        raise InputError("The category list has no entry with an id and a name")
    matches_df, issue_counts = checkpoint_with_metrics(
        category_lists.find_categories(selectors, categories),
        **{
            outcome: F.count_if(F.col("outcome") == outcome)
            for outcome in _SELECTOR_PROBLEMS
        },
    )
    write_table(matches_df.filter("outcome != 'found'"), report_path)
    for outcome, count in issue_counts.items():
        if count and strict and outcome != "ambiguous":
            raise InputError(f"{count} selectors {_SELECTOR_PROBLEMS[outcome]}")
        if count:
            log.warning(
                "%d selectors %s; see %s",
                count,
                _SELECTOR_PROBLEMS[outcome],
                report_path,
            )
    return (
        matches_df.dropna(subset="id").select("pos", "id", "name", "shard").distinct()
    )


def read_listing_pages(responses_df: DataFrame) -> DataFrame:
    """Return distinct listing responses with ``success`` and ``ids``; warn on invalid id types."""
    pages_df, metrics = checkpoint_with_metrics(
        listings.with_page_ids(responses_df)
        .select(
            "response_id",
            "cat_id",
            "page",
            "region_rank",
            "success",
            "ids",
            "unexpected_ids",
        )
        .distinct(),
        unexpected=F.sum("unexpected_ids"),
    )
    if metrics["unexpected"]:
        log.warning(
            "Skipped %d listed ids of an unexpected type", metrics["unexpected"]
        )
    return pages_df.drop("unexpected_ids")


def discover_product_ids(
    selectors: DataFrame,
    categories: DataFrame,
    response_log: PathLike,
    output: PathLike,
    *,
    as_array: bool = False,
    one_file: bool = False,
    strict: bool = False,
    client: Client | None = None,
    pages: int = 1,
    endpoint: listings.ListingEndpoint = listings.DEFAULT_LISTING_ENDPOINT,
) -> DataFrame:
    """Export the distinct product ids in the selected categories and return them with positions.

    With a ``client``, the first ``pages`` pages of each category are fetched if missing from
    ``response_log``. Empty, unmatched and ambiguous selectors are written to the table
    ``<output>.selectors``. Failed pages are skipped and written to ``<output>.failed_pages``.
    """
    selected_df = select_categories(
        selectors, categories, side_table_path(output, "selectors"), strict=strict
    )
    crawlable_df = selected_df.dropna(subset="shard")
    if client:
        responses_df = fetch_listing_pages(
            crawlable_df, response_log, client, pages, endpoint
        )
    else:
        responses_df = read_parquet(
            crawlable_df.sparkSession, response_log, CATALOG_RESPONSES
        )

    category_ids_df = crawlable_df.select(F.col("id").alias("cat_id"))
    filtered_df = lookup_join(
        responses_df, category_ids_df, "cat_id", spread_by="page", how="left_semi"
    )
    resolved_df = checkpoint(listings.resolve_catalog_pages(filtered_df))
    report_path = side_table_path(output, "failed_pages")
    _, failed_count = write_and_count(
        resolved_df.filter("NOT success").select("cat_id", "page"), report_path
    )
    if failed_count:
        log.warning(
            "%d listing pages failed and are left out; see %s",
            failed_count,
            report_path,
        )
    product_ids_df = resolved_df.select(F.explode("ids").alias("id"))
    return export_ids(product_ids_df, output, as_array=as_array, one_file=one_file)
