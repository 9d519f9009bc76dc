"""Reduce the request log to one payload per id and source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.functions.json_values import is_present, trim_json, with_json
from cardmill.operators.descriptions import with_info_description
from cardmill.plans.joins import lookup_join
from cardmill.schemas import CONTENT, SOURCES

EMPTY_PAYLOAD = "{}"
# If an id and source have several ok responses, the first in this sort order is used.
RESPONSE_ORDER = ("attempt", "response_id")


def has_success_status() -> Column:
    """Check whether ``status`` is 2xx. Redirects count as failures."""
    return F.col("status").between(200, 299)


def with_outcome(responses: DataFrame, levels: int = 0) -> DataFrame:
    """Add ``outcome``, an ``ok`` flag and ``answer``, the body parsed for access ``levels`` deep.

    The outcome is transport_error, http_error, bad_json or ok. Any JSON except ``null`` is ok, so
    ``{}`` and ``[]`` also stop retries. The bodies of failed requests are not parsed.
    """
    is_transport_error = F.isnotnull("error") | F.isnull("status")
    success_body = F.when(~is_transport_error & has_success_status(), F.col("body"))
    outcome = (
        F.when(is_transport_error, "transport_error")
        .when(~has_success_status(), "http_error")
        .when(is_present("answer"), "ok")
        .otherwise("bad_json")
    )
    parsed = with_json(responses, "answer", success_body, levels)
    return parsed.withColumns({"outcome": outcome, "ok": is_present("answer")})


def ok_responses(responses: DataFrame, levels: int = 0) -> DataFrame:
    """Return the ok rows of :func:`with_outcome`, pushing cheap predicates down to the scan."""
    http_successes = responses.filter(F.isnull("error") & has_success_status())
    return with_outcome(http_successes, levels).filter("ok")


def classify_responses(responses: DataFrame) -> DataFrame:
    """Return the ``outcome`` of each response, dropping duplicate deliveries."""
    columns = ("response_id", "nm_id", "source", "attempt", "outcome")
    return with_outcome(responses).select(*columns).distinct()


def _earliest_ok(condition: Column | bool = True) -> Column:
    return F.min(F.when(F.col("ok") & condition, F.struct(*RESPONSE_ORDER, "body")))


def first_success(responses: DataFrame) -> DataFrame:
    """Return the earliest ok response per id and source; the body is ``{}`` if there is none."""
    return (
        with_outcome(responses)
        .groupBy("nm_id", "source")
        .agg(_earliest_ok().alias("first"))
        .select("nm_id", "source", "first.*")
        .fillna({"body": EMPTY_PAYLOAD})
    )


def first_ok_bodies(classified: DataFrame) -> DataFrame:
    """Return each id's earliest ok body per source, or null, from :func:`with_outcome` rows.

    Uses a single aggregation with a map-side combine, so it handles hot keys and works on streams.
    """
    bodies = [
        _earliest_ok(F.col("source") == source)["body"].alias(source)
        for source in SOURCES
    ]
    return classified.groupBy("nm_id").agg(*bodies)


def resolve_payloads(bodies: DataFrame) -> DataFrame:
    """Convert the columns of :func:`first_ok_bodies` to payloads and add the info ``description``.

    Missing or non-object bodies become ``{}``. Content also becomes ``{}`` when the info card has
    a description, since the crawl does not need to request it.
    """
    return resolve_described_payloads(with_info_description(bodies))


def resolve_described_payloads(bodies: DataFrame) -> DataFrame:
    """Like :func:`resolve_payloads`, for rows that already have the info card's ``description``."""

    def resolve_payload(source: str) -> Column:
        is_needed = F.isnull("description") if source == CONTENT else True
        is_object = trim_json(source).startswith("{")
        return F.when(is_object & is_needed, F.col(source)).otherwise(EMPTY_PAYLOAD)

    return bodies.withColumns({source: resolve_payload(source) for source in SOURCES})


def join_sources(ids: DataFrame, responses: DataFrame) -> DataFrame:
    """Join ``ids``, which must be distinct, to their three payloads; see :func:`resolve_payloads`.

    The ``failed`` struct flags each source that has no ok response.
    """
    bodies = ids.join(first_ok_bodies(ok_responses(responses)), "nm_id", "left")
    failed = F.struct(*[F.isnull(source).alias(source) for source in SOURCES])
    return resolve_payloads(bodies.withColumn("failed", failed))


def failed_ids(responses: DataFrame) -> DataFrame:
    """Return the ids whose last request to at least one source was fatal, with an ``error``."""
    if "fatal" not in responses.columns:
        responses = responses.withColumn("fatal", F.lit(False))
    fatal_errors = responses.filter("fatal").select("nm_id", "response_id", "error")
    if fatal_errors.isEmpty():
        return fatal_errors.select("nm_id", "error").limit(0)
    fatal_ids = fatal_errors.select("nm_id").distinct()
    history = lookup_join(
        responses, fatal_ids, "nm_id", spread_by="response_id", how="left_semi"
    )
    latest = history.groupBy("nm_id", "source").agg(
        F.max("response_id").alias("response_id")
    )
    unresolved_errors = fatal_errors.join(latest, "response_id", "left_semi")
    return unresolved_errors.groupBy("nm_id").agg(F.min("error").alias("error"))
