"""Validate, audit and repair the lines of a JSONL product feed."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.functions import json_values as J
from cardmill.functions.json_rescue import may_be_json
from cardmill.functions.quality import DEFAULT_GATE, QualityGate
from cardmill.operators import cards
from cardmill.operators.descriptions import with_description
from cardmill.plans.evaluation import evaluate_once, observe_metrics
from cardmill.schemas import CARD, CONTENT, INFO
from cardmill.sources.feeds import parse_feed
from cardmill.sources.storage import Location
from cardmill.sources.tables import write_table

_NEEDS_REPARSE = "_doubted"


def validate_feed(
    lines: DataFrame, gate: QualityGate = DEFAULT_GATE, *, second_reading: bool = True
) -> DataFrame:
    """Parse feed lines and set ``fault`` to the parse or quality gate failure, or null if valid."""
    parsed = parse_feed(lines, second_reading=second_reading)
    return parsed.withColumn("fault", F.coalesce("fault", gate.fault()))


def save_validated_feed(
    lines: DataFrame,
    output_dir: Location,
    transform: Callable[[DataFrame], DataFrame],
    gate: QualityGate = DEFAULT_GATE,
) -> DataFrame:
    """Write ``transform(validate_feed(lines))`` to ``output_dir`` and return the saved rows.

    The first pass parses in the JVM only and flags rejected lines that may still be JSON. Only
    those lines are reparsed in Python, from the saved table, so the feed is scanned once and a
    typical feed starts no Python worker. ``transform`` must operate row by row and pass unknown
    columns through.
    """
    needs_reparse = (F.col("fault") == "malformed") & may_be_json(
        lines.sparkSession, "line"
    )
    validated = validate_feed(lines, gate, second_reading=False)
    validated = validated.withColumn(
        _NEEDS_REPARSE, F.when(needs_reparse, F.struct(*lines.columns))
    )
    validated, observation = observe_metrics(
        transform(validated), doubted=F.count(_NEEDS_REPARSE)
    )
    saved = write_table(validated, output_dir / "first")
    if not observation.get["doubted"]:
        return saved.drop(_NEEDS_REPARSE)
    to_reparse = saved.filter(F.isnotnull(_NEEDS_REPARSE)).select(f"{_NEEDS_REPARSE}.*")
    # Materialize first, or a `transform` that calls Python would double the workers per task.
    reparsed = write_table(validate_feed(to_reparse, gate), output_dir / "again")
    second_pass = write_table(transform(reparsed), output_dir / "second")
    return (
        saved.filter(F.isnull(_NEEDS_REPARSE))
        .drop(_NEEDS_REPARSE)
        .unionByName(second_pass)
    )


def classify_feed_lines(parsed: DataFrame, order_by: str) -> DataFrame:
    """Return each line's full-load ``verdict``: its fault if any, otherwise superseded or kept."""
    # Join on the line rather than the id to avoid skew from heavily duplicated ids.
    latest = (
        parsed.filter(F.isnull("fault"))
        .groupBy("id")
        .agg(F.max(order_by).alias(order_by))
    )
    flagged = parsed.join(
        latest.select(order_by, F.lit("kept").alias("kept")), order_by, "left"
    )
    verdict = F.coalesce("fault", "kept", F.lit("superseded"))
    return flagged.select(order_by, "id", verdict.alias("verdict"))


def repair_feed_records(lines: DataFrame, key: str) -> DataFrame:
    """Backfill null prices and descriptions from the payloads stored under ``sources``.

    Returns only the repaired lines, with ``key``, ``id``, both resulting values, and a flag per
    value indicating whether it was filled. Non-null values, even 0 or empty, are never overwritten.
    """
    fields = ("id", "price", "description")
    recovered = (
        parse_feed(lines, fields)
        .filter("fault IS NULL AND (price IS NULL OR description IS NULL)")
        .select(
            key, "line", F.col("id").alias("nm_id"), F.struct(*fields).alias("stated")
        )
        .transform(_with_stored_payloads)
        .transform(cards.flatten_cards)
        .transform(cards.backfill_prices)
        .transform(with_description)
    )

    repairable_fields = ("price", "description")
    repair = F.struct(
        *[F.coalesce(f"stated.{name}", name).alias(name) for name in repairable_fields],
        *[
            (F.isnull(f"stated.{name}") & F.isnotnull(name)).alias(f"{name}_repaired")
            for name in repairable_fields
        ],
    )
    return (
        evaluate_once(recovered, "repair", repair)
        .select(key, "stated.id", "repair.*")
        .filter("price_repaired OR description_repaired")
    )


def _with_stored_payloads(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with the ``card`` and the info and content payloads in its ``sources``."""
    # VARIANT does not preserve the key order that the description search depends on, so extract
    # these two payloads from the raw JSON text instead.
    raw_json = F.from_json(
        J.trim_json("line"), f"sources struct<{INFO}:string,{CONTENT}:string>"
    )
    payloads = {
        source: F.when(
            J.is_object("_record", f"$.sources.{source}"), F.col(f"_texts.{source}")
        )
        for source in (INFO, CONTENT)
    }
    card = cards.primary_product(J.member("_record", f"$.sources.{CARD}"))
    return (
        J.with_json(lines, "_record", "line", levels=2 + cards.RESPONSE_PARSE_DEPTH)
        .withColumn("_texts", raw_json["sources"])
        .withColumns({"card": card, **payloads})
        .drop("line", "_record", "_texts")
    )
