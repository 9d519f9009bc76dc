"""Trends in field completeness, prices and product assortment across crawls.

The input is a table of product records, as in :mod:`cardmill.operators.recrawls`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardmill.operators.recrawls import RECORD_ORDER
from cardmill.plans.grouping import last_per_key
from cardmill.plans.joins import lookup_join
from cardmill.plans.ordering import with_position, with_streak_number
from cardmill.schemas import PRODUCT_FIELDS

_PRICES = ("price", "sale_price")
_MICROS_PER_DAY = 86_400_000_000


def field_completeness(records: DataFrame) -> DataFrame:
    """Compute each field's fill rate per crawl, along with its rate in the previous crawl."""
    string_columns = {name for name, dtype in records.dtypes if dtype == "string"}
    filled_flags = [
        (F.col(name) != "" if name in string_columns else F.isnotnull(name)).alias(name)
        for name in PRODUCT_FIELDS
    ]
    per_crawl = (
        records.select("record_id", "crawl_id", *filled_flags)
        .distinct()
        .groupBy("crawl_id")
        .agg(
            F.count("*").alias("records"),
            *[F.count_if(c).alias(c) for c in PRODUCT_FIELDS],
        )
    )
    # Each window partition holds only one row per crawl.
    field_window = Window.partitionBy("field").orderBy("crawl_id")
    return (
        per_crawl.unpivot(
            ["crawl_id", "records"], list(PRODUCT_FIELDS), "field", "filled"
        )
        .selectExpr(
            "crawl_id", "field", "records", "filled", "filled / records AS share"
        )
        .withColumn("previous_share", F.lag("share").over(field_window))
    )


def _price_versions(records: DataFrame) -> DataFrame:
    """Deduplicate priced records and add a ``version`` that increments on each price change."""
    observations = records.filter("id != 0 AND price != 0").select(
        "id", *RECORD_ORDER, *_PRICES
    )
    return with_streak_number(
        observations.distinct(), ["id"], RECORD_ORDER, _PRICES, "version"
    )


def price_history(records: DataFrame) -> DataFrame:
    """Build each product's SCD Type 2 price history, versioned from 1; the last is open-ended."""
    periods = (
        _price_versions(records)
        .groupBy("id", "version", *_PRICES)
        .agg(F.min("fetched_at").alias("valid_from"), F.count("*").alias("records"))
    )
    # Self-join on version instead of `lead`, whose window would hold a product's entire history.
    next_periods = periods.selectExpr(
        "id", "version - 1 AS version", "valid_from AS valid_to"
    )
    return periods.join(next_periods, ["id", "version"], "left").select(
        "id", "version", *_PRICES, "valid_from", "valid_to", "records"
    )


def inflated_discounts(records: DataFrame, min_gain: float = 0.05) -> DataFrame:
    """Find changes where the discount grew by at least ``min_gain`` with no drop in sale price.

    This happens when a seller raises the list price only to advertise a larger discount.
    """
    offers = price_history(records).filter("sale_price BETWEEN 1 AND price")
    previous_offers = offers.selectExpr(
        "id",
        "version + 1 AS version",
        "price AS old_price",
        "sale_price AS old_sale_price",
    )
    return (
        offers.join(previous_offers, ["id", "version"])
        .selectExpr(
            "id",
            "version",
            "valid_from AS changed_at",
            "old_price",
            "old_sale_price",
            "price",
            "sale_price",
            "old_sale_price / old_price - sale_price / price AS discount_gain",
        )
        .filter(
            (F.col("sale_price") >= F.col("old_sale_price"))
            & (F.col("discount_gain") >= min_gain)
        )
    )


def recrawl_priority(records: DataFrame, prior_days: float = 30) -> DataFrame:
    """Estimate ``stale_chance``, the probability that a product's prices changed since last seen.

    Changes are modeled as a Poisson process with a per-product rate. The rate is smoothed with a
    prior of one change in ``prior_days``, so a single observation is enough.
    """
    latest_micros = records.agg(F.max(F.unix_micros("fetched_at"))).first()[0]
    days_ago = (F.lit(latest_micros) - F.unix_micros("fetched_at")) / _MICROS_PER_DAY
    change_rate = (F.col("changes") + 1) / (F.col("days_watched") + prior_days)
    return (
        _price_versions(records)
        .groupBy("id")
        .agg(
            (F.max("version") - 1).alias("changes"),
            (F.max(days_ago) - F.min(days_ago)).alias("days_watched"),
            F.min(days_ago).alias("days_unseen"),
        )
        .withColumn("stale_chance", 1 - F.exp(-change_rate * F.col("days_unseen")))
    )


def _crawl_sequence(records: DataFrame) -> DataFrame:
    """Assign each ``crawl_id`` a consecutive sequence number, ``step``."""
    return with_position(records.select("crawl_id").distinct(), ["crawl_id"], "step")


def assortment_churn(records: DataFrame) -> DataFrame:
    """Count total, ``new``, ``kept``, ``returned`` and ``gone`` products per crawl.

    Kept and gone are relative to the previous crawl. Returned products reappear after a gap.
    """
    crawl_steps = _crawl_sequence(records)
    product_crawls = records.filter("id > 0").select("id", "crawl_id").distinct()
    # Each window partition holds at most one row per crawl.
    gap = F.col("step") - F.lag("step").over(Window.partitionBy("id").orderBy("step"))
    counts = (
        lookup_join(product_crawls, crawl_steps, "crawl_id", spread_by="id")
        .select("step", gap.alias("gap"))
        .groupBy("step")
        .agg(
            F.count("*").alias("products"),
            F.count_if(F.isnull("gap")).alias("new"),
            F.count_if(F.col("gap") == 1).alias("kept"),
            F.count_if(F.col("gap") > 1).alias("returned"),
        )
    )
    previous_counts = counts.selectExpr(
        "step + 1 AS step", "products AS products_before"
    )
    return (
        crawl_steps.join(counts, "step", "left")
        .join(previous_counts, "step", "left")
        .fillna(0)
        .selectExpr(
            "crawl_id",
            "products",
            "new",
            "kept",
            "returned",
            "products_before - kept AS gone",
        )
    )


def category_price_index(records: DataFrame) -> DataFrame:
    """Compute each category's chained price index (base 100) from products in adjacent crawls."""
    priced = records.filter("id > 0 AND price > 0")
    latest_prices = last_per_key(
        priced.select("id", "crawl_id", *RECORD_ORDER, "price", "category_id"),
        ["id", "crawl_id"],
        RECORD_ORDER,
    )

    # In both windows, each partition holds at most one row per crawl.
    product_window = Window.partitionBy("id").orderBy("step")
    category_window = Window.partitionBy("category_id").orderBy("crawl_id")
    is_adjacent = F.lag("step").over(product_window) == F.col("step") - 1
    log_ratio = F.when(
        is_adjacent, F.log(F.col("price") / F.lag("price").over(product_window))
    )
    return (
        lookup_join(latest_prices, _crawl_sequence(records), "crawl_id", spread_by="id")
        .select("category_id", "crawl_id", log_ratio.alias("change"))
        .dropna()
        .groupBy("category_id", "crawl_id")
        .agg(F.count("*").alias("matched"), F.avg("change").alias("change"))
        .select(
            "category_id",
            "crawl_id",
            "matched",
            F.exp("change").alias("link"),
            (F.exp(F.sum("change").over(category_window)) * 100).alias("price_index"),
        )
    )
