"""Plan crawl requests. Retries and fallbacks are represented as table rows rather than loops."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.functions.ids import HOST_BOUNDS
from cardmill.functions.text import fill_template
from cardmill.operators.descriptions import with_info_description
from cardmill.operators.ids import route_ids
from cardmill.operators.responses import RESPONSE_ORDER, with_outcome
from cardmill.plans.partitioning import spread
from cardmill.schemas import CARD, CONTENT, INFO, SOURCES


@dataclass(frozen=True)
class Endpoints:
    """URL templates and retry policy for the three sources.

    URLs may use ``{nm_id}``, ``{vol}``, ``{part}`` and the two-digit ``{host}``. Each source gets
    ``max_tries`` tries: the card reuses one URL, the info card moves to the next host each time,
    and each content try goes through all of its URLs in order. Failed tries use exponential
    backoff starting at ``backoff_s``.
    """

    card_url: str = (
        "https://card.example.com/cards/v2/detail"
        "?appType=1&curr=rub&dest=-1257786&spp=0&nm={nm_id}"
    )
    info_url: str = (
        "http://basket-{host}.example.com/vol{vol}/part{part}/{nm_id}/info/ru/card.json"
    )
    content_urls: tuple[str, ...] = (
        "https://content.example.com/content/v2/cards/details?nm={nm_id}",
        "https://content.example.com/content/v1/cards/detail?nm={nm_id}",
    )
    host_bounds: tuple[int, ...] = HOST_BOUNDS
    max_tries: int = 4
    backoff_s: float = 0.5

    def attempt_limits(self) -> dict[str, Column]:
        """Return the maximum number of requests per source, for rows from :func:`route_ids`."""
        return {
            CARD: F.lit(self.max_tries),
            INFO: F.least(F.size("hosts"), F.lit(self.max_tries)),
            CONTENT: F.lit(self.max_tries * len(self.content_urls)),
        }


DEFAULT_ENDPOINTS = Endpoints()


def plan_requests(
    ids: DataFrame, endpoints: Endpoints = DEFAULT_ENDPOINTS
) -> DataFrame:
    """Plan every ``attempt`` per ``nm_id`` and ``source``: ``host``, ``url``, ``wait_after_s``."""
    sources = [
        F.struct(F.lit(source).alias("source"), limit.alias("attempts_left"))
        for source, limit in endpoints.attempt_limits().items()
    ]
    routed = route_ids(spread(ids.select("nm_id"), "nm_id"), endpoints.host_bounds)
    pending = routed.select(
        "*", F.lit(1).alias("next_attempt"), F.inline(F.array(*sources))
    )
    return _explode_attempts(pending, endpoints)


def plan_owed_requests(
    owed: DataFrame, endpoints: Endpoints = DEFAULT_ENDPOINTS
) -> DataFrame:
    """Like :func:`plan_requests`, but only for the pending attempts from :func:`owed_requests`."""
    return _explode_attempts(
        route_ids(spread(owed, "nm_id"), endpoints.host_bounds), endpoints
    )


def _explode_attempts(routed: DataFrame, endpoints: Endpoints) -> DataFrame:
    source = F.col("source")
    attempt = F.col("attempt")
    remaining = F.expr("sequence(next_attempt, next_attempt + attempts_left - 1)")
    host = F.when(source == INFO, F.get("hosts", attempt - 1))
    attempts = routed.withColumn("attempt", F.explode(remaining)).withColumn(
        "host", host
    )

    url_fields = {name: F.col(name) for name in ("nm_id", "vol", "part")}
    url_fields["host"] = F.expr("concat(IF(host < 10, '0', ''), host)")
    url = F.when(source == CARD, fill_template(endpoints.card_url, **url_fields))
    url = url.when(source == INFO, fill_template(endpoints.info_url, **url_fields))
    for url_index, template in enumerate(endpoints.content_urls):
        uses_template = (attempt - 1) % len(endpoints.content_urls) == url_index
        url = url.when(uses_template, fill_template(template, **url_fields))

    tries = attempt / F.when(source == CONTENT, len(endpoints.content_urls)).otherwise(
        1
    )
    needs_backoff = (tries % 1 == 0) & (tries < endpoints.max_tries)
    backoff = F.when(
        needs_backoff, F.pow(F.lit(2), tries - 1) * endpoints.backoff_s
    ).otherwise(0.0)
    return attempts.select(
        "nm_id",
        "source",
        "attempt",
        "host",
        url.alias("url"),
        backoff.alias("wait_after_s"),
    )


def owed_requests(
    ids: DataFrame, responses: DataFrame, endpoints: Endpoints = DEFAULT_ENDPOINTS
) -> DataFrame:
    """Return the pending requests for a crawl of distinct ids, given its saved responses.

    Includes ``next_attempt`` and ``attempts_left`` for each ``nm_id`` and ``source`` that has
    neither succeeded nor exhausted its attempts. Content is pending only once the info card
    requests have finished without yielding a description.
    """
    return pending_requests_from_progress(ids, crawl_progress(responses), endpoints)


def pending_requests_from_progress(
    ids: DataFrame, progress: DataFrame, endpoints: Endpoints
) -> DataFrame:
    """Compute :func:`owed_requests` from :func:`crawl_progress` output instead of responses."""
    id_progress = (
        ids.select("nm_id").join(progress, "nm_id", "left").fillna(0).fillna(False)
    )
    limits = endpoints.attempt_limits()
    remaining = {
        source: limits[source] - F.col(f"{source}_tried") for source in SOURCES
    }
    is_pending = {
        source: ~F.col(f"{source}_ok") & (remaining[source] > 0) for source in SOURCES
    }
    is_pending[CONTENT] &= ~is_pending[INFO] & ~F.col("described")
    sources = [
        F.struct(
            F.lit(source).alias("source"),
            (F.col(f"{source}_tried") + 1).alias("next_attempt"),
            remaining[source].alias("attempts_left"),
            is_pending[source].alias("owed"),
        )
        for source in SOURCES
    ]
    routed = route_ids(id_progress, endpoints.host_bounds)
    return (
        routed.select("nm_id", F.inline(F.array(*sources))).filter("owed").drop("owed")
    )


def update_progress(progress: DataFrame, new_responses: DataFrame) -> DataFrame:
    """Update ``progress`` with the responses to its pending requests."""
    combined = progress.union(crawl_progress(new_responses))
    return combined.groupBy("nm_id").agg(
        *[F.max(c).alias(c) for c in combined.columns[1:]]
    )


def crawl_progress(responses: DataFrame) -> DataFrame:
    """Summarize each id: the last attempt and ``ok`` flag per source, and a ``described`` flag.

    Bodies are reduced to flags before the shuffle.
    """
    is_info_ok = F.col("ok") & (F.col("source") == INFO)
    classified = with_outcome(responses).withColumn(
        INFO, F.when(is_info_ok, F.col("body"))
    )
    has_description = F.min_by(
        F.isnotnull("description"), F.when(is_info_ok, F.struct(*RESPONSE_ORDER))
    )

    aggregations = [has_description.alias("described")]
    for source in SOURCES:
        is_source = F.col("source") == source
        aggregations.append(
            F.max(F.when(is_source, F.col("attempt"))).alias(f"{source}_tried")
        )
        aggregations.append(F.bool_or(is_source & F.col("ok")).alias(f"{source}_ok"))
    return with_info_description(classified).groupBy("nm_id").agg(*aggregations)
