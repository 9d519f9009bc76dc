"""Reports on the loaded products: assortment, prices, suppliers and brands."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.functions.text import spelling_key
from cardmill.plans.evaluation import checkpoint
from cardmill.plans.grouping import median_of_histogram, medians, top_per_group
from cardmill.plans.joins import lookup_join, salted_join
from cardmill.plans.ordering import with_running_total

_CATEGORY_KEYS = ("category_parent_id", "category_id")


def category_medians(products: DataFrame) -> DataFrame:
    """Return the exact ``median`` and the count (``size``) of positive prices per category."""
    priced = products.filter("price > 0 AND category_id IS NOT NULL")
    return medians(priced, ["category_id"], "price")


def _rollup_node(level: str, *grouping_keys: str) -> Column:
    key_cols = [
        name if name in grouping_keys else F.lit(None).alias(name)
        for name in _CATEGORY_KEYS
    ]
    return F.struct(F.lit(level).alias("level"), *key_cols)


def _explode_rollup_levels(rows: DataFrame) -> DataFrame:
    """Explode each row into one per rollup ``node``: category, parent category and grand total."""
    nodes = [
        _rollup_node("category", *_CATEGORY_KEYS),
        _rollup_node("parent", "category_parent_id"),
        _rollup_node("total"),
    ]
    return rows.withColumn("node", F.explode(F.array(*nodes)))


def category_rollup(products: DataFrame) -> DataFrame:
    """Roll up assortment and price statistics of priced products by category, parent and total.

    Products are pre-aggregated per category before being exploded to the three levels.
    """
    priced = products.filter("price > 0")
    discount = F.expr(
        "CASE WHEN sale_price BETWEEN 1 AND price THEN 1 - sale_price / price END"
    )
    aggregations = {
        "products": F.count("*"),
        "discounted": F.count(discount),
        "discount": F.sum(discount),
    }
    # A zero-count placeholder row keeps the grand total in the result when no product has a price.
    empty_total = products.sparkSession.sql("SELECT 0 AS products")
    empty_total = empty_total.withColumn("node", _rollup_node("total"))
    histogram = (
        priced.groupBy(*_CATEGORY_KEYS, "price")
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
        .transform(_explode_rollup_levels)
        .unionByName(empty_total, allowMissingColumns=True)
        .groupBy("node", "price")
        .agg(*[F.sum(name).alias(name) for name in aggregations])
    )
    price_stats = (
        with_running_total(histogram, ["node"], ["price"], F.col("products"))
        .groupBy("node")
        .agg(
            F.sum("products").alias("products"),
            F.min("price").alias("min_price"),
            median_of_histogram("price").alias("median_price"),
            F.max("price").alias("max_price"),
            F.try_divide(F.sum("discount"), F.sum("discounted")).alias("mean_discount"),
        )
    )
    distinct_counts = (
        priced.unpivot(list(_CATEGORY_KEYS), ["brand", "supplier"], "role", "maker")
        .dropna(subset="maker")
        .distinct()
        .transform(_explode_rollup_levels)
        .select("node", "role", "maker")
        .distinct()
        .groupBy("node")
        .agg(
            *[
                F.count_if(F.col("role") == role).alias(f"{role}s")
                for role in ("brand", "supplier")
            ]
        )
    )
    return (
        price_stats.join(distinct_counts, "node", "left")
        .fillna(0, ["brands", "suppliers"])
        .select(
            "node.*",
            "products",
            "brands",
            "suppliers",
            "min_price",
            "median_price",
            "max_price",
            "mean_discount",
        )
    )


def top_products_per_category(products: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each category's most reviewed products, deduplicated to the most reviewed variant."""
    reviewed = products.filter("category_id IS NOT NULL AND feedbacks > 0")
    by_reviews = [F.desc("feedbacks"), "id"]
    has_root = F.coalesce(F.col("root") > 0, F.lit(False))
    variant_keys = [
        "category_id",
        has_root,
        F.when(has_root, F.col("root")).otherwise(F.col("id")),
    ]
    top_variants = top_per_group(reviewed, variant_keys, by_reviews, 1)
    return top_per_group(top_variants, ["category_id"], by_reviews, top_n).select(
        "category_id", "place", "id", "name", "feedbacks", "rating", "price"
    )


def supplier_scorecard(products: DataFrame) -> DataFrame:
    """Summarize each supplier's assortment, reviews and price level (1 is the category median)."""
    reviews = F.when(F.col("feedbacks") > 0, F.col("feedbacks"))
    rated_reviews = F.when(F.col("rating").between(1, 5), reviews.cast("double"))
    log_price = F.when(F.col("price") > 0, F.log("price"))
    per_category = (
        products.dropna(subset="supplier")
        .groupBy("supplier", "category_id")
        .agg(
            F.count("*").alias("products"),
            F.sum(reviews).alias("reviews"),
            F.sum(rated_reviews).alias("rated_reviews"),
            F.sum(rated_reviews * F.col("rating")).alias("stars"),
            F.count(log_price).alias("priced"),
            F.sum(log_price).alias("log_prices"),
        )
    )

    category_sort_key = F.when(
        F.isnotnull("category_id"), F.struct(-F.col("products"), "category_id")
    )
    log_price_level = F.try_divide(
        F.sum(F.col("log_prices") - F.col("priced") * F.log("median")),
        F.sum(F.when(F.isnotnull("median"), F.col("priced"))),
    )
    return (
        lookup_join(
            per_category,
            category_medians(products),
            "category_id",
            spread_by="supplier",
        )
        .groupBy("supplier")
        .agg(
            F.sum("products").alias("products"),
            F.count("category_id").alias("categories"),
            F.min_by("category_id", category_sort_key).alias("main_category_id"),
            F.zeroifnull(F.sum("reviews")).alias("feedbacks"),
            F.try_divide(F.sum("stars"), F.sum("rated_reviews")).alias("rating"),
            F.exp(log_price_level).alias("price_level"),
        )
    )


def price_outliers(
    products: DataFrame, factor: float = 10, min_prices: int = 5
) -> DataFrame:
    """Return the products with an invalid or outlying price, along with the ``reason``.

    A price is too high or too low if it differs from the category median by more than ``factor``
    times. This check only applies to categories with at least ``min_prices`` prices.
    """
    eligible_medians = category_medians(products).filter(F.col("size") >= min_prices)
    price, median = F.col("price"), F.col("median")
    reason = (
        F.when(price <= 0, "not_positive")
        .when(price > median * factor, "too_high")
        .when(price * float(factor) < median, "too_low")
        .when(F.col("sale_price") > price, "sale_above_price")
    )
    columns = ("id", "category_id", "price", "sale_price")
    return (
        lookup_join(
            products.select(*columns), eligible_medians, "category_id", spread_by="id"
        )
        .select(*columns, median.alias("median_price"), reason.alias("reason"))
        .dropna(subset="reason")
    )


def brand_spellings(products: DataFrame) -> DataFrame:
    """Map each spelling of a brand to its ``canonical`` (most frequent) spelling."""
    spellings = checkpoint(
        products.groupBy("brand")
        .agg(F.count("*").alias("products"))
        .withColumn("brand_key", spelling_key("brand"))
    ).filter("brand_key != ''")
    canonical_brands = spellings.groupBy("brand_key").agg(
        F.min_by("brand", F.struct(-F.col("products"), "brand")).alias("canonical"),
        F.sum("products").alias("key_products"),
    )
    return salted_join(
        spellings, canonical_brands, "brand_key", spread_by="brand"
    ).select("brand", "brand_key", "canonical", "products", "key_products")
