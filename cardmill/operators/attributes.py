"""Extract the attributes in info cards' ``options``, which the flat product record omits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.functions import json_values as J
from cardmill.functions.text import stripped_or_null
from cardmill.plans.evaluation import evaluate_once
from cardmill.plans.grouping import last_per_key
from cardmill.plans.joins import lookup_join
from cardmill.schemas import INFO


def product_attributes(payloads: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per product ``id``, ``attribute`` and ``value``, with its ``category_id``.

    Attributes come from the product's latest archived info card with an ``options`` array, even an
    empty one. An entry is valid if its ``name`` and ``value`` are non-blank strings; both are
    trimmed. Only the extracted pairs are shuffled, from one card per id and task.
    """

    def parse_option(option: Column) -> Column:
        name, value = (
            stripped_or_null(J.as_string(option, path))
            for path in ("$.name", "$.value")
        )
        return F.struct(name.alias("attribute"), value.alias("value"))

    pairs = F.transform(J.elements("info", "$.options"), parse_option)
    valid_pairs = F.filter(
        pairs, lambda pair: pair["attribute"].isNotNull() & pair["value"].isNotNull()
    )
    parsed_cards = (
        J.with_json(
            payloads.select("payload_id", "nm_id", INFO), "info", INFO, levels=3
        )
        .transform(evaluate_once, "pairs", F.array_distinct(valid_pairs))
        .filter("pairs IS NOT NULL")
        .selectExpr("nm_id AS id", "payload_id", "pairs")
    )
    return (
        last_per_key(parsed_cards, ["id"], ["payload_id"])
        .join(products.select("id", "category_id"), "id")
        .select("id", "category_id", F.inline("pairs"))
    )


def attribute_facets(attributes: DataFrame) -> DataFrame:
    """Compute search facet counts from the output of :func:`product_attributes`.

    For each category, attribute and value, ``products`` counts the products with that value and
    ``with_attribute`` those with any value for the attribute. Null is treated as its own category.
    """
    keyed_attributes = attributes.withColumn(
        "facet", F.struct("category_id", "attribute")
    )
    value_counts = keyed_attributes.groupBy("facet", "value").agg(
        F.count("*").alias("products")
    )
    totals = keyed_attributes.groupBy("facet").agg(
        F.count_distinct("id").alias("with_attribute")
    )
    facets = lookup_join(value_counts, totals, "facet", spread_by="value", how="inner")
    return facets.select("facet.*", "value", "products", "with_attribute")
