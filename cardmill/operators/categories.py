"""Parse the marketplace's category list and look up categories."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.functions import json_values as J
from cardmill.plans.grouping import first_per_key
from cardmill.plans.joins import lookup_join

SKIP_REASONS = ("not_object", "no_numeric_id", "no_name")

_FIELDS = ("pos", "id", "name", "shard")


def _parse_entry(value: Column, index: Column) -> Column:
    category_id = J.as_identifier(value, "$.id")
    name = J.as_string(value, "$.name")
    skip_reason = (
        F.when(~J.is_object(value), "not_object")
        .when(F.isnull(category_id), "no_numeric_id")
        .when(F.coalesce(name, F.lit("")) == "", "no_name")
    )
    return F.struct(
        index.alias("pos"),
        category_id.alias("id"),
        name.alias("name"),
        J.as_string(value, "$.shard").alias("shard"),
        skip_reason.alias("skipped"),
    )


def parse_category_files(files: DataFrame) -> DataFrame:
    """Replace each file's ``body`` with its parsed ``entries`` and a file-level ``error``.

    The error is missing, bad_json, not_list or no_valid_entries, or null for a usable file.
    Invalid entries record the reason in their ``skipped`` field.
    """
    parsed = J.with_json(files, "_list", "body", levels=2)
    error = (
        F.when(F.isnull("body"), "missing")
        .when(F.isnull("_list"), "bad_json")
        .when(F.isnull("entries"), "not_list")
        .when(
            F.forall("entries", lambda entry: F.isnotnull(entry["skipped"])),
            "no_valid_entries",
        )
    )
    return (
        parsed.withColumn("entries", F.transform(J.elements("_list"), _parse_entry))
        .withColumn("error", error)
        .drop("body", "_list")
    )


def valid_entries(parsed: DataFrame) -> DataFrame:
    """Return one row per valid entry, plus one error row with ``pos`` -1 per unusable file."""
    valid = F.filter("entries", lambda entry: F.isnull(entry["skipped"]))
    entries = parsed.select("file_id", F.inline_outer(valid), "error")
    return entries.drop("skipped").fillna({"pos": -1})


def skipped_entries(parsed: DataFrame) -> DataFrame:
    """Return one row per invalid entry, with the ``reason`` it was skipped."""
    entries = parsed.select("file_name", F.inline("entries")).filter(
        F.isnotnull("skipped")
    )
    return entries.select("file_name", "pos", F.col("skipped").alias("reason"))


def usable_categories(categories: DataFrame) -> DataFrame:
    """Return the categories with a non-null id and a non-empty name."""
    return categories.filter(F.isnotnull("id") & (F.col("name") != "")).select(*_FIELDS)


def deduplicate_categories(categories: DataFrame) -> DataFrame:
    """Deduplicate categories by id, keeping the first usable row in list order."""
    return first_per_key(usable_categories(categories), ["id"], ["pos"])


def with_category_name(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Add the ``category`` name for each product's ``category_id``, or null if unmatched."""
    names = deduplicate_categories(categories).selectExpr(
        "id AS category_id", "name AS category"
    )
    return lookup_join(products, names, "category_id", spread_by="id")


def find_categories(selectors: DataFrame, categories: DataFrame) -> DataFrame:
    """Look up each selector by ``cat_id``, or by case-insensitive ``name`` if ``cat_id`` is null.

    Returns the first match in list order, the number of ``matches``, and the ``outcome``: found,
    ambiguous, not_found or no_selector.
    """
    name_key = F.concat(F.lit("name:"), F.lower(F.nullif("name", F.lit(""))))

    def build_id_key(column: str) -> Column:
        return F.concat(F.lit("id:"), F.col(column).cast("string"))

    lookup = (
        usable_categories(categories)
        .withColumn("key", F.explode(F.array(build_id_key("id"), name_key)))
        .groupBy("key")
        .agg(F.count("*").alias("matches"), F.min(F.struct(*_FIELDS)).alias("first"))
    )
    selector_keys = selectors.select(
        "selector_id", F.coalesce(build_id_key("cat_id"), name_key).alias("key")
    )
    outcome = (
        F.when(F.isnull("key"), "no_selector")
        .when(F.isnull("matches"), "not_found")
        .when(F.col("matches") == 1, "found")
        .otherwise("ambiguous")
    )
    return lookup_join(selector_keys, lookup, "key", spread_by="selector_id").select(
        "selector_id",
        outcome.alias("outcome"),
        F.zeroifnull("matches").alias("matches"),
        "first.*",
    )
