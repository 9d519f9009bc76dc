"""Resumable crawl jobs that send pending requests and append the responses to a log.

The same call starts or resumes a crawl. Requests are sent in batches (waves), within which each
task commits its responses in sub-batches. A task failure or interrupted crawl therefore repeats at
most the in-flight sub-batches. A batch is committed as a whole only on file systems that Python
tasks cannot access.
"""

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from functools import partial
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardmill.operators import listings
from cardmill.operators.requests import (
    DEFAULT_ENDPOINTS,
    Endpoints,
    crawl_progress,
    update_progress,
    pending_requests_from_progress,
    plan_owed_requests,
)
from cardmill.plans.evaluation import checkpoint, checkpoint_with_count, observe_metrics
from cardmill.schemas import CARD, CONTENT, INFO, LISTING_LOG, RESPONSES
from cardmill.sources.storage import (
    ARROW_SCHEMES,
    Location,
    PathLike,
    recover_interrupted_swap,
    quarantine_uncommitted,
    working_folder,
)
from cardmill.sources.tables import read_or_empty, write_table
from cardmill.sources.transport import Client

log = logging.getLogger(__name__)

REQUEST_BATCH_SIZE = 100_000

Step = Callable[[DataFrame], DataFrame]


def fetch_responses(
    ids: DataFrame,
    response_log: PathLike,
    client: Client,
    endpoints: Endpoints = DEFAULT_ENDPOINTS,
    wave_size: int = REQUEST_BATCH_SIZE,
) -> DataFrame:
    """Fetch the three sources for each distinct ``nm_id`` and return the full response log.

    Content is fetched last, and only for ids whose info card has no description. Progress is
    computed from a single scan of the log, then updated from the new info responses only.
    """
    spark = ids.sparkSession
    chain_by = ["nm_id", "source"]

    def fetch_pending(progress_df: DataFrame, sources: list[str], last_id: int) -> int:
        pending_df = pending_requests_from_progress(ids, progress_df, endpoints).filter(
            F.col("source").isin(sources)
        )
        plan_requests = partial(plan_owed_requests, endpoints=endpoints)
        batches = _batch_requests(
            pending_df, chain_by, wave_size, plan_requests, client.enrich
        )
        return _fetch_and_log_responses(
            client, batches, chain_by, RESPONSES, response_log, last_id
        )

    log_df, max_existing_id = _open_log(spark, response_log, RESPONSES)
    progress_df = (
        checkpoint(crawl_progress(log_df))
        if max_existing_id
        else crawl_progress(log_df)
    )
    last_id = fetch_pending(progress_df, [CARD, INFO], max_existing_id)
    is_new_info = (F.col("response_id") > max_existing_id) & (F.col("source") == INFO)
    new_info_df = read_or_empty(spark, response_log, RESPONSES).filter(is_new_info)
    fetch_pending(update_progress(progress_df, new_info_df), [CONTENT], last_id)
    return read_or_empty(spark, response_log, RESPONSES)


def fetch_listing_pages(
    categories: DataFrame,
    response_log: PathLike,
    client: Client,
    pages: int = 1,
    endpoint: listings.ListingEndpoint = listings.DEFAULT_LISTING_ENDPOINT,
    rate_limit_wait_s: float = 5.0,
    wave_size: int = REQUEST_BATCH_SIZE,
    known_pages: DataFrame | None = None,
) -> DataFrame:
    """Request each pending listing page of ``categories`` once and return the full response log.

    Pages that are empty in the base region are then requested from the fallback region. Failed
    pages remain pending for the next call. The page count per category is ``pages``, or the count
    indicated by the log or the ``(cat_id, page)`` rows of ``known_pages``.
    """
    spark = categories.sparkSession
    chain_by = ["cat_id", "page"]
    single_attempt_cols = {
        "attempt": F.lit(1),
        "wait_if_limited_s": F.lit(rate_limit_wait_s),
    }

    log_df, last_id = _open_log(spark, response_log, LISTING_LOG)
    for region in (listings.BASE_REGION, listings.FALLBACK_REGION):
        pending_df = listings.pending_catalog_requests(
            categories, log_df, endpoint, pages, known_pages
        )
        pending_df = pending_df.filter(F.col("region_rank") == region).withColumns(
            single_attempt_cols
        )
        batches = _batch_requests(pending_df, chain_by, wave_size, client.enrich)
        last_id = _fetch_and_log_responses(
            client, batches, chain_by, LISTING_LOG, response_log, last_id
        )
        log_df = read_or_empty(spark, response_log, LISTING_LOG)
    return log_df


def _open_log(
    spark: SparkSession, path: PathLike, schema: StructType
) -> tuple[DataFrame, int]:
    """Recover the log and return its responses and maximum ``response_id`` (0 if empty)."""
    recover_interrupted_swap(log_dir := Location(spark, path))
    quarantine_uncommitted(log_dir)
    log_df = read_or_empty(spark, path, schema)
    return log_df, (
        (log_df.agg(F.max("response_id")).first()[0] or 0) if log_df.inputFiles() else 0
    )


def _batch_requests(
    pending_df: DataFrame, keys: Sequence[str], wave_size: int, *transforms: Step | None
) -> Iterator[DataFrame]:
    """Checkpoint ``pending_df``, apply ``transforms`` and yield the requests in batches.

    Each batch covers about ``wave_size`` input rows. The transforms run once before batching;
    otherwise a join against a large table would scan and shuffle that table for every batch.
    """
    requests_df, pending_count = checkpoint_with_count(pending_df)
    if not (batch_count := math.ceil(pending_count / wave_size)):
        return
    for transform in filter(None, transforms):
        requests_df = transform(requests_df)
    if batch_count == 1:
        yield requests_df
        return
    with working_folder(pending_df.sparkSession) as staging_dir:
        batch_id_col = F.pmod(F.xxhash64(*keys), F.lit(batch_count))
        batched_df = requests_df.select(
            F.struct("*").alias("request"), batch_id_col.alias("wave")
        )
        batched_df = write_table(
            batched_df.hint("rebalance", "wave"), staging_dir / "owed", ["wave"]
        )
        for batch_id in range(batch_count):
            yield batched_df.filter(F.col("wave") == batch_id).select("request.*")


def _fetch_and_log_responses(
    client: Client,
    batches: Iterator[DataFrame],
    chain_by: Sequence[str],
    schema: StructType,
    response_log: PathLike,
    last_id: int,
) -> int:
    """Send each batch, append its responses with ids above ``last_id`` and return the last id."""
    # The batches are already enriched.
    client = replace(client, enrich=None)
    for batch_df in batches:
        log_dir = Location(batch_df.sparkSession, response_log)
        if urlsplit(log_dir.uri).scheme in ARROW_SCHEMES:
            file_stats_df = client.send_saving(
                batch_df, chain_by, schema, log_dir, last_id + 1
            )
            response_count, max_id = file_stats_df.agg(
                F.sum("answers"), F.max("last_id")
            ).first()
        else:
            responses_df = client.send(batch_df, chain_by, schema, last_id + 1)
            responses_df, observation = observe_metrics(
                responses_df, count=F.count("*"), last=F.max("response_id")
            )
            responses_df.write.parquet(str(log_dir), mode="append")
            response_count = observation.get["count"]
            max_id = observation.get["last"]
        last_id = max_id or last_id
        log.info("Saved %d answers to %s", response_count or 0, log_dir)
    return last_id
