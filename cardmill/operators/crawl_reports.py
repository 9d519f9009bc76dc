"""Crawl diagnostics for tuning retries, routing and id probing."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardmill.functions import ids
from cardmill.functions.numbers import floor_divide
from cardmill.functions.quality import DEFAULT_GATE, GATE_ERRORS
from cardmill.functions.text import is_blank
from cardmill.operators.cards import primary_product, with_card
from cardmill.operators.descriptions import with_description
from cardmill.operators.ids import parse_id_lines
from cardmill.operators.records import build_records
from cardmill.operators.responses import (
    first_ok_bodies,
    ok_responses,
    resolve_payloads,
    with_outcome,
)
from cardmill.plans.evaluation import evaluate_once
from cardmill.plans.grouping import percentile_of_histogram, top_per_group
from cardmill.plans.ordering import with_running_total, with_streak_number
from cardmill.schemas import CARD, INFO
from cardmill.sources.feeds import UNREADABLE_ERRORS, parse_feed

FUNNEL_STAGES = ("not_requested", "card_failed", "no_product", *GATE_ERRORS, "loadable")
RATE_LIMITED = 429


def warning_report(
    id_lines: DataFrame,
    responses: DataFrame,
    payloads: DataFrame,
    feed_lines: DataFrame,
) -> DataFrame:
    """Count extraction and load ``warnings`` by ``kind``."""
    is_unresolvable = ~is_blank("line") & F.isnull(ids.resolve_id("line"))
    is_malformed = F.col("fault").isin(*UNREADABLE_ERRORS)
    counts = [
        id_lines.agg(F.count_if(is_unresolvable).alias("unresolvable_id")),
        with_outcome(responses)
        .filter("NOT ok")
        .agg(F.count_distinct("response_id").alias("failed_request")),
        with_card(with_description(payloads)).agg(
            F.count_if("lacks_product").alias("card_without_product"),
            F.count_if(F.isnull("description")).alias("missing_description"),
        ),
        parse_feed(feed_lines, fields=()).agg(
            F.count_if(is_malformed).alias("malformed_line")
        ),
    ]
    return reduce(
        DataFrame.union, (df.unpivot([], None, "kind", "warnings") for df in counts)
    )


def id_funnel(id_lines: DataFrame, responses: DataFrame) -> DataFrame:
    """Count the distinct ``ids`` that ended at, and that ``reached``, each of ``FUNNEL_STAGES``."""
    input_ids = parse_id_lines(id_lines).filter("nm_id > 0").select("nm_id").distinct()
    bodies = first_ok_bodies(with_outcome(responses)).withColumn(
        "card_ok", F.isnotnull(CARD)
    )
    records = build_records(resolve_payloads(input_ids.join(bodies, "nm_id", "left")))
    stage = (
        F.when(F.isnull("card_ok"), "not_requested")
        .when(~F.col("card_ok"), "card_failed")
        .when(~F.col("has_card"), "no_product")
        .otherwise(F.coalesce(DEFAULT_GATE.fault(), F.lit("loadable")))
    )
    step = F.col("step")
    stage_counts = [
        F.struct(
            F.lit(name).alias("stage"),
            F.count_if(step == position).alias("ids"),
            F.count_if(step >= position).alias("reached"),
        )
        for position, name in enumerate(FUNNEL_STAGES, start=1)
    ]
    with_step = evaluate_once(
        records, "step", F.array_position(F.lit(list(FUNNEL_STAGES)), stage)
    )
    return with_step.agg(F.array(*stage_counts).alias("stages")).select(
        F.inline("stages")
    )


def retry_yield(responses: DataFrame) -> DataFrame:
    """Compute success and latency metrics per source and attempt number."""
    group_keys = ["source", "attempt"]
    histogram = (
        with_outcome(responses)
        .select("response_id", *group_keys, "elapsed_ms", "ok")
        .distinct()
        .groupBy(*group_keys, "elapsed_ms")
        .agg(F.count("*").alias("requests"), F.count_if("ok").alias("successes"))
    )
    timed_requests = F.when(F.isnotnull("elapsed_ms"), F.col("requests")).otherwise(0)
    per_attempt = (
        with_running_total(histogram, group_keys, ["elapsed_ms"], timed_requests)
        .groupBy(*group_keys)
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("successes").alias("successes"),
            F.sum(F.col("elapsed_ms") * F.col("requests")).alias("total_ms"),
            percentile_of_histogram("elapsed_ms", 95).alias("p95_ms"),
        )
    )
    # Window partitions stay small: one row per attempt number.
    source_window = Window.partitionBy("source")
    running_successes = F.sum("successes").over(source_window.orderBy("attempt"))
    return per_attempt.select(
        *group_keys,
        "requests",
        "successes",
        (F.col("successes") / F.col("requests")).alias("success_rate"),
        F.try_divide(running_successes, F.sum("successes").over(source_window)).alias(
            "cumulative_share"
        ),
        "total_ms",
        "p95_ms",
    )


def crawl_health(responses: DataFrame, window: str = "10 minutes") -> DataFrame:
    """Compute request counts by outcome and mean latency per source and time window.

    Also supports streaming input. No watermark is set because late rows must not be dropped.
    """
    predicates = {
        "transport_errors": "outcome = 'transport_error'",
        "rate_limited": f"outcome = 'http_error' AND status = {RATE_LIMITED}",
        "http_errors": f"outcome = 'http_error' AND status != {RATE_LIMITED}",
        "bad_json": "outcome = 'bad_json'",
        "successes": "ok",
    }
    flags = [F.expr(predicate).alias(name) for name, predicate in predicates.items()]
    return (
        with_outcome(responses)
        .select("response_id", "source", "fetched_at", "elapsed_ms", *flags)
        .dropDuplicates(["response_id"])
        .groupBy(
            F.window("fetched_at", window)["start"].alias("window_start"), "source"
        )
        .agg(
            F.count("*").alias("requests"),
            *[F.count_if(name).alias(name) for name in predicates],
            F.avg("elapsed_ms").alias("mean_ms"),
        )
    )


def endpoint_outages(responses: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find streaks of requests during which a source or storage host was down or rate limiting."""
    endpoint_keys = ["source", "host"]
    order_by = ["fetched_at", "response_id"]
    is_down = F.expr(
        f"error IS NOT NULL OR status IS NULL OR status = {RATE_LIMITED} OR status >= 500"
    )
    timeline = responses.select(
        *endpoint_keys, *order_by, "nm_id", is_down.alias("down")
    ).distinct()
    return (
        with_streak_number(timeline, endpoint_keys, order_by, ["down"])
        .filter("down")
        .groupBy(*endpoint_keys, "streak")
        .agg(
            F.min_by("response_id", F.struct(*order_by)).alias("first_response_id"),
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            F.count("*").alias("failures"),
            F.count_distinct("nm_id").alias("ids"),
        )
        .filter(F.col("failures") >= min_failures)
        .select(
            "first_response_id",
            *endpoint_keys,
            "started_at",
            "ended_at",
            "failures",
            "ids",
        )
    )


def _successful_info_responses(responses: DataFrame) -> DataFrame:
    info_responses = responses.filter((F.col("source") == INFO) & F.isnotnull("host"))
    vol = ids.volume(F.col("nm_id"))
    return ok_responses(info_responses).select(
        "response_id", "nm_id", vol.alias("vol"), "host"
    )


def host_routing_audit(
    responses: DataFrame, bounds: tuple[int, ...] = ids.HOST_BOUNDS
) -> DataFrame:
    """Compare each primary host in the routing table with the hosts that served its info cards."""
    # Window partitions stay small: one row per host.
    primary_host_window = Window.partitionBy("primary_host")
    return (
        _successful_info_responses(responses)
        .distinct()
        .groupBy(
            ids.primary_host(F.col("vol"), bounds).alias("primary_host"),
            F.col("host").alias("served_by"),
        )
        .agg(F.count("*").alias("answers"), F.count_distinct("nm_id").alias("ids"))
        .withColumn("share", F.col("ids") / F.sum("ids").over(primary_host_window))
    )


def observed_host_ranges(responses: DataFrame) -> DataFrame:
    """Derive a routing table from the volume ranges in which the same host served the most ids."""
    grouped = _successful_info_responses(responses).groupBy("vol", "host")
    top_hosts = top_per_group(
        grouped.agg(F.count_distinct("nm_id").alias("ids")),
        ["vol"],
        [F.desc("ids"), "host"],
        1,
    )
    return (
        with_streak_number(top_hosts, [], ["vol"], ["host"])
        .groupBy("streak", "host")
        .agg(
            F.min("vol").alias("lo_vol"),
            F.max("vol").alias("hi_vol"),
            F.count("*").alias("vols"),
            F.sum("ids").alias("ids"),
        )
        .select("lo_vol", "hi_vol", "host", "vols", "ids")
    )


def probed_ids(responses: DataFrame) -> DataFrame:
    """Return the ids with a successful card response, flagged ``live`` if any had a product."""
    return (
        ok_responses(responses.filter(F.col("source") == CARD), levels=4)
        .select("nm_id", F.isnotnull(primary_product("answer")).alias("live"))
        .groupBy("nm_id")
        .agg(F.bool_or("live").alias("live"))
    )


def id_space_yield(responses: DataFrame, block_size: int = 10_000_000) -> DataFrame:
    """Compute the share of probed ids that are live products in each block of the id space."""
    block_start = floor_divide(F.col("nm_id"), block_size) * block_size
    return (
        probed_ids(responses)
        .groupBy(block_start.alias("block_start"))
        .agg(F.count("*").alias("probed"), F.count_if("live").alias("live"))
        .withColumn("live_rate", F.col("live") / F.col("probed"))
    )
