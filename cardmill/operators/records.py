"""Build product records from the payloads of the three sources."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.functions.json_values import json_parser, nullify_non_objects
from cardmill.functions.readings import TwoPassParser, with_parsed_columns
from cardmill.functions.text import text_index
from cardmill.operators import cards
from cardmill.operators.descriptions import content_extractor, info_extractor
from cardmill.operators.responses import join_sources, resolve_described_payloads
from cardmill.plans.joins import lookup_join
from cardmill.plans.partitioning import spread
from cardmill.schemas import CARD, CONTENT, INFO, SOURCES

EXTRA_FIELDS = ("colors", "sizes", "image_urls", "text_index")


def build_records(payloads: DataFrame, *, extras: bool = False) -> DataFrame:
    """Add the product fields to the result of :func:`resolve_payloads`.

    Also adds ``needs_content``, the flags from :func:`~cardmill.operators.cards.with_card`, and
    the ``EXTRA_FIELDS`` columns if ``extras`` is set.
    """
    return _assemble_records(
        with_parsed_columns(payloads, _payload_extractors(F.isnull("description"))),
        extras,
    )


def _payload_extractors(needs_content: Column) -> dict[str, TwoPassParser]:
    card_parser = json_parser(CARD, cards.RESPONSE_PARSE_DEPTH)
    return {"_content": content_extractor(needs_content), "_answer": card_parser}


def _assemble_records(parsed: DataFrame, extras: bool = False) -> DataFrame:
    """Replace the :func:`_payload_extractors` columns of resolved payloads with product fields."""
    records = (
        parsed.withColumn("needs_content", F.isnull("description"))
        .withColumn("description", F.coalesce("description", "_content.text"))
        .drop("_content")
        .transform(cards.with_card_of, "_answer")
        .transform(cards.flatten_cards)
        .transform(cards.backfill_prices)
    )
    if extras:
        records = cards.with_image_urls(cards.with_variant_names(records))
        records = records.withColumn("text_index", text_index())
    return records.drop("card")


def extract_products(
    ids: DataFrame, responses: DataFrame, *, extras: bool = False
) -> DataFrame:
    """Extract one record, with its payloads, per ``nm_id``. The input ids must be distinct.

    An id whose requests all failed still gets a record containing only the id. Other columns of
    ``ids`` are passed through.
    """
    return build_records(join_sources(ids, responses), extras=extras)


def record_warnings(records: DataFrame, *keys: str) -> DataFrame:
    """Return one row per extracted record and warning ``kind``, with the record's ``error``.

    ``retry`` is set on all rows of a record that satisfies :func:`is_retryable`.
    """
    card_failed, info_failed, content_failed = (
        F.col("failed")[s] for s in (CARD, INFO, CONTENT)
    )
    conditions = {
        "card_failed": card_failed,
        "info_failed": info_failed,
        "content_failed": content_failed & F.col("needs_content"),
        "card_without_product": F.col("lacks_product"),
        "missing_description": F.isnull("description"),
        "raised_error": F.isnotnull("error"),
    }
    kinds = F.array_compact(
        F.array(*[F.when(cond, kind) for kind, cond in conditions.items()])
    )
    retry = is_retryable().alias("retry")
    return records.select(*keys, F.explode(kinds).alias("kind"), retry, "error")


def is_retryable() -> Column:
    """Check for a failed card, a transport error, or no description with failed info or content."""
    card_failed, info_failed, content_failed = (
        F.col("failed")[s] for s in (CARD, INFO, CONTENT)
    )
    return (
        card_failed
        | F.isnotnull("error")
        | F.isnull("description") & (info_failed | content_failed)
    )


def extract_archived(payloads: DataFrame) -> DataFrame:
    """Extract one record per row of a payload archive, treating malformed JSON as ``{}``.

    Use this to reprocess old payloads after an extraction fix without recrawling. Payloads are
    validated and parsed in one step, so each task needs only one Python worker.
    """
    parsed = nullify_non_objects(
        payloads,
        SOURCES,
        _info=info_extractor(),
        **_payload_extractors(F.isnull("_info")),
    )
    columns = {
        "description": F.when(F.isnotnull(INFO), F.col("_info.text")),
        "_content": F.when(F.isnotnull(CONTENT), F.col("_content")),
        "_answer": F.when(F.isnotnull(CARD), F.col("_answer")),
    }
    return _assemble_records(
        resolve_described_payloads(parsed.withColumns(columns).drop("_info"))
    )


def deduplicate_requests(requests: DataFrame, order_by: str) -> DataFrame:
    """Return one row per ``nm_id``, including null, with ``first_row`` and a ``repeats`` flag."""
    return requests.groupBy("nm_id").agg(
        F.struct(*[F.min_by(c, order_by).alias(c) for c in requests.columns]).alias(
            "first_row"
        ),
        (F.count("*") > 1).alias("repeats"),
    )


def restore_duplicates(
    records: DataFrame, requests: DataFrame, order_by: str
) -> DataFrame:
    """Undo :func:`deduplicate_requests` after extraction, pairing each request with its record.

    First occurrences come directly from ``records``. Only records with duplicate requests are
    joined, and the rows of a hot key are distributed across tasks.
    """
    record_columns = records.drop("nm_id", "first_row", "repeats").columns
    first_rows = records.select(f"first_row.{order_by}")
    duplicates = spread(requests.join(first_rows, order_by, "left_anti"), order_by)

    # Wrap the id in a struct to make the join null-safe.
    join_key = F.struct("nm_id").alias("key")
    lookup = records.filter("repeats").select(join_key, *record_columns)
    restored = lookup_join(
        duplicates.select("*", join_key), lookup, "key", spread_by=order_by
    )
    return records.select("first_row.*", *record_columns).unionByName(
        restored.drop("key")
    )
