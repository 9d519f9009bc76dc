"""Discover product ids from category listing pages."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from urllib.parse import urlencode

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.functions import json_values as J
from cardmill.functions.text import fill_template
from cardmill.operators.categories import deduplicate_categories
from cardmill.operators.curate import filter_new_records
from cardmill.operators.responses import has_success_status
from cardmill.plans.evaluation import evaluate_once
from cardmill.plans.partitioning import spread

BASE_REGION = 0
FALLBACK_REGION = 1

_PAGES_PER_RANGE = 1_000


@dataclass(frozen=True)
class ListingEndpoint:
    """Listing page URL template and the query parameters for the base and fallback regions."""

    url: str = (
        "https://catalog.example.com/catalog/{shard}/catalog?cat={cat_id}&page={page}"
    )
    base_params: Mapping[str, str] = field(default_factory=dict)
    fallback_params: Mapping[str, str] = field(default_factory=dict)

    def request_columns(self) -> dict[str, Column]:
        """Build request columns from ``shard``, ``cat_id``, ``page`` and ``region_rank``.

        Returns ``page_url``, the ``regions`` parameter, and the full ``url`` with all parameters.
        Fallback parameters are merged with the base parameters and take precedence.
        """

        def select_by_region(
            get_value: Callable[[Mapping[str, str]], str | None],
        ) -> Column:
            base = get_value(self.base_params)
            fallback = get_value({**self.base_params, **self.fallback_params})
            is_base_region = F.col("region_rank") == BASE_REGION
            return F.when(is_base_region, base).otherwise(fallback).cast("string")

        page_url = fill_template(
            self.url, **{c: F.col(c) for c in ("shard", "cat_id", "page")}
        )
        separator = "&" if "?" in self.url else "?"
        query = select_by_region(
            lambda params: separator + urlencode(params) if params else ""
        )
        regions = select_by_region(lambda params: params.get("regions"))
        return {
            "url": F.concat(page_url, query),
            "page_url": page_url,
            "regions": regions,
        }


DEFAULT_LISTING_ENDPOINT = ListingEndpoint()


def with_page_ids(responses: DataFrame) -> DataFrame:
    """Replace each ``body`` with ``success``, its sorted distinct ``ids`` and ``unexpected_ids``.

    Success requires a 2xx status, a JSON content type and a JSON body, which may list no products.
    Valid ids are integers or digit strings; ``unexpected_ids`` counts all other non-null ids.
    """
    is_json_success = has_success_status() & F.col("content_type").rlike("(?i)json")
    parsed = J.with_json(
        responses, "_page", F.when(is_json_success, F.col("body")), levels=4
    )

    products = F.try_variant_get(
        "_page", "$.data.products", "array<struct<id:variant>>"
    )
    raw_ids = F.filter(products["id"], J.is_present)
    ids = F.coalesce(
        F.transform(raw_ids, lambda value: J.as_identifier(value)), F.array()
    )
    columns = {
        "success": F.isnotnull("_page"),
        "ids": F.sort_array(F.array_distinct(F.array_compact("_read"))),
        "unexpected_ids": F.size(F.filter("_read", F.isnull)),
    }
    return (
        evaluate_once(parsed, "_read", ids)
        .withColumns(columns)
        .drop("body", "_page", "_read")
    )


def listed_ids(responses: DataFrame) -> DataFrame:
    """Return one row per response and listed ``id``, across all regions."""
    pages = with_page_ids(responses.filter(has_success_status()))
    return pages.select(
        "response_id", "cat_id", "page", "fetched_at", F.explode("ids").alias("id")
    )


def _latest_per_region(responses: DataFrame) -> DataFrame:
    """Return each page's ids from its latest ``base`` and ``fallback`` success, or null if none."""

    def latest_ids(region: int) -> Column:
        is_region_success = F.col("success") & (F.col("region_rank") == region)
        return F.max_by("ids", F.when(is_region_success, F.col("response_id")))

    return (
        with_page_ids(responses)
        .groupBy("cat_id", "page")
        .agg(
            latest_ids(BASE_REGION).alias("base"),
            latest_ids(FALLBACK_REGION).alias("fallback"),
        )
    )


def resolve_catalog_pages(responses: DataFrame) -> DataFrame:
    """Return one row per page with ``success``, the ``region_rank`` used and its ``ids``.

    The fallback region is used when the base page is empty, but not when it failed.
    """
    success = F.isnotnull("base")
    use_fallback = (F.array_size("base") == 0) & F.isnotnull("fallback")
    return _latest_per_region(responses).select(
        "cat_id",
        "page",
        success.alias("success"),
        F.when(use_fallback, FALLBACK_REGION)
        .when(success, BASE_REGION)
        .alias("region_rank"),
        F.coalesce(F.when(use_fallback, F.col("fallback")), "base", F.array()).alias(
            "ids"
        ),
    )


def pending_catalog_requests(
    categories: DataFrame,
    responses: DataFrame,
    endpoint: ListingEndpoint = DEFAULT_LISTING_ENDPOINT,
    min_pages: int = 1,
    known_pages: DataFrame | None = None,
) -> DataFrame:
    """Return pending listing requests: ``cat_id``, ``page``, ``region_rank`` and request columns.

    For each category with a shard, pages run from 1 to the highest page in ``responses`` or
    ``known_pages``, and at least to ``min_pages``. A page's base request is pending until it
    succeeds. If the base page is empty, its fallback request is then pending.
    """
    seen = responses.select("cat_id", "page")
    seen = (
        seen if known_pages is None else seen.union(known_pages.select(*seen.columns))
    )
    max_pages = seen.groupBy("cat_id").agg(F.max("page").alias("last"))
    page_bounds = (
        deduplicate_categories(categories)
        .select(F.col("id").alias("cat_id"), "shard")
        .dropna()
        .join(max_pages, "cat_id", "left")
        .withColumn("last", F.greatest("last", F.lit(min_pages)).cast("long"))
    )
    # Explode in two steps so that no single task generates every page of a very large category.
    range_starts = F.sequence(F.lit(1), "last", F.lit(_PAGES_PER_RANGE))
    pages = (
        page_bounds.withColumn("first", F.explode(range_starts))
        .transform(spread, "cat_id", "first")
        .withColumn("last", F.least("last", F.col("first") + (_PAGES_PER_RANGE - 1)))
        .withColumn("page", F.explode(F.sequence("first", "last").cast("array<int>")))
    )
    pending_region = F.when(F.isnull("base"), BASE_REGION).when(
        (F.array_size("base") == 0) & F.isnull("fallback"), FALLBACK_REGION
    )
    return (
        pages.join(_latest_per_region(responses), ["cat_id", "page"], "left")
        .withColumn("region_rank", pending_region)
        .dropna(subset="region_rank")
        .withColumns(endpoint.request_columns())
        .select("cat_id", "page", "region_rank", "url", "page_url", "regions")
    )


def crawl_frontier(
    listings: DataFrame, state: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return listed products that were never loaded or requested, with their listing statistics."""
    listing_stats = (
        listed_ids(listings)
        .filter(F.col("id") > 0)
        .groupBy("id")
        .agg(
            F.count_distinct("cat_id").alias("categories"),
            F.min("page").alias("best_page"),
            F.min("fetched_at").alias("first_seen"),
        )
    )
    requested_ids = responses.select(F.col("nm_id").alias("id")).distinct()
    return filter_new_records(
        listing_stats.join(requested_ids, "id", "left_anti"), state
    )


def category_coverage(listings: DataFrame, products: DataFrame) -> DataFrame:
    """Compare the products listed on the marketplace with those loaded, per category."""
    loaded = products.select(
        "id", F.col("category_id").alias("filed_in"), F.lit(True).alias("held")
    )
    listed_counts = (
        listed_ids(listings)
        .select(F.col("cat_id").alias("category_id"), "id")
        .distinct()
        .join(loaded, "id", "left")
        .groupBy("category_id")
        .agg(
            F.count("*").alias("listed"),
            F.count("held").alias("loaded"),
            F.count_if(F.col("filed_in") == F.col("category_id")).alias("filed_here"),
        )
    )
    product_counts = (
        products.groupBy("category_id").agg(F.count("*").alias("own")).dropna()
    )
    return (
        listed_counts.join(product_counts, "category_id", "full")
        .fillna(0)
        .selectExpr(
            "category_id",
            "listed",
            "loaded",
            "loaded - filed_here AS filed_elsewhere",
            "own - filed_here AS unlisted",
            "try_divide(loaded, listed) AS coverage",
        )
    )
