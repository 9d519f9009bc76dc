"""Extract product records for the requested ids from a response log."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.errors import ExtractionError
from cardmill.jobs.crawl import fetch_responses
from cardmill.jobs.id_files import read_id_list
from cardmill.operators.ids import resolve_ids
from cardmill.operators.records import (
    EXTRA_FIELDS,
    deduplicate_requests,
    extract_products,
    record_warnings,
    restore_duplicates,
    is_retryable,
)
from cardmill.operators.requests import DEFAULT_ENDPOINTS, Endpoints
from cardmill.operators.responses import failed_ids
from cardmill.plans.evaluation import checkpoint_with_count, checkpoint_with_metrics
from cardmill.plans.ordering import with_position
from cardmill.schemas import PRODUCT_FIELDS, RESPONSES, SOURCES
from cardmill.sources.feeds import write_jsonl
from cardmill.sources.id_files import write_id_list
from cardmill.sources.lines import UTF_8, canonical_encoding
from cardmill.sources.storage import PathLike, side_table_path
from cardmill.sources.tables import read_parquet, write_table
from cardmill.sources.transport import Client, Transport

log = logging.getLogger(__name__)

# Broadcast up to this many requested ids to filter out unrelated responses before parsing.
MAX_BROADCAST_IDS = 2_000_000


@dataclass(frozen=True)
class Extraction:
    """Extraction result: the written ``records``, keyed by ``line_no``, and line counts.

    ``succeeded`` counts written records and ``failed`` counts lines dropped because of an error.
    ``warnings`` has one row per ``nm_id`` and warning ``kind``, with the id's first line number.
    """

    records: DataFrame
    succeeded: int
    failed: int
    warnings: DataFrame


def extract_to_jsonl(
    spark: SparkSession,
    id_file: PathLike,
    output: PathLike,
    response_log: PathLike,
    *,
    transport: Transport | None = None,
    max_concurrent: int = Client.max_concurrent,
    timeout_s: float = Client.timeout_s,
    endpoints: Endpoints = DEFAULT_ENDPOINTS,
    input_encoding: str = UTF_8,
    output_encoding: str = UTF_8,
    keep_order: bool = False,
    one_file: bool = False,
    allow_errors: bool = False,
) -> Extraction:
    """Overwrite the JSONL directory ``output`` with one record per integer line of ``id_file``.

    With a ``transport``, responses missing from ``response_log`` are fetched first; otherwise only
    the existing log is used. Non-integer lines are written to the table ``<output>.rejected``,
    warnings to the table ``<output>.warnings``, and retryable ids to the id file
    ``<output>.retry``.

    An id still produces a record if all of its requests failed. Ids for which the transport raised
    an unexpected error are excluded and, unless ``allow_errors`` is set, the job raises
    :class:`ExtractionError` after writing the other records. ``keep_order`` requires a sort.
    ``one_file`` writes ``output`` as a single file, which requires an extra copy.
    """
    output_encoding = canonical_encoding(output_encoding)
    client = Client(transport, max_concurrent, timeout_s) if transport else None
    lines_df = read_id_list(
        spark, id_file, side_table_path(output, "rejected"), input_encoding
    )
    requested_df = lines_df.dropna().selectExpr(
        "line_no", "nm_id AS listed_id", "CASE WHEN nm_id > 0 THEN nm_id END AS nm_id"
    )

    records_df, error_summary = _extract_records(
        requested_df, "line_no", response_log, client, endpoints
    )
    succeeded_df = restore_duplicates(records_df, requested_df, "line_no").filter(
        F.isnull("error")
    )
    output_df = succeeded_df.orderBy("line_no") if keep_order else succeeded_df
    written_count = write_jsonl(output_df, output, output_encoding, one_file=one_file)
    failed_count = requested_df.count() - written_count if error_summary else 0
    warnings_df = _write_warnings(records_df, requested_df, output)

    log.info(
        "Wrote %d records to %s; %d lines failed", written_count, output, failed_count
    )
    if failed_count and not allow_errors:
        raise ExtractionError(
            f"{failed_count} lines failed and {written_count} were written: {error_summary}"
        )
    written_df = succeeded_df.select(
        "line_no", F.col("listed_id").alias("nm_id"), *PRODUCT_FIELDS
    )
    return Extraction(written_df, written_count, failed_count, warnings_df)


def _write_warnings(
    records_df: DataFrame, requested_df: DataFrame, output: PathLike
) -> DataFrame:
    unresolvable_df = (
        requested_df.filter(F.isnull("nm_id"))
        .groupBy("listed_id")
        .agg(F.min("line_no"), F.lit("unresolvable_id"), F.lit(False), F.lit(None))
    )
    resolved_df = records_df.dropna(subset="nm_id")
    write_id_list(resolved_df.filter(is_retryable()), side_table_path(output, "retry"))
    warnings_df = record_warnings(resolved_df, "nm_id", "first_row.line_no").union(
        unresolvable_df
    )
    return write_table(warnings_df, side_table_path(output, "warnings"))


def collect_product_records(
    df: DataFrame,
    response_log: PathLike,
    *,
    column: str = "line",
    order_by: str = "line_no",
    client: Client | None = None,
    endpoints: Endpoints = DEFAULT_ENDPOINTS,
    extras: bool = False,
) -> DataFrame:
    """Return one record with its payloads per id, label or URL in ``column``, in input order.

    Rows without a resolvable id produce an empty record. With a ``client``, responses missing from
    ``response_log`` are fetched first. Failed requests are tolerated, but an unexpected error for
    any id raises :class:`ExtractionError`. ``extras`` adds colours, sizes, image URLs and the
    search index text.
    """
    requested_df = resolve_ids(df, column).select(order_by, "nm_id")
    requested_df = with_position(requested_df, [order_by])
    if unresolvable_count := requested_df.filter(F.isnull("nm_id")).count():
        log.warning("%d rows name no product id", unresolvable_count)

    records_df, error_summary = _extract_records(
        requested_df, order_by, response_log, client, endpoints, extras
    )
    if error_summary:
        raise ExtractionError(error_summary)
    columns = (
        order_by,
        "position",
        *PRODUCT_FIELDS,
        *SOURCES,
        *(EXTRA_FIELDS if extras else ()),
    )
    return (
        restore_duplicates(records_df, requested_df, order_by)
        .select(*columns)
        .orderBy("position")
    )


def _extract_records(
    requested_df: DataFrame,
    order_by: str,
    response_log: PathLike,
    client: Client | None,
    endpoints: Endpoints,
    extras: bool = False,
) -> tuple[DataFrame, str | None]:
    """Return one record per distinct id with an ``error`` column, and an error summary or None.

    Ids are deduplicated first, so each is fetched and extracted only once.
    """
    ids_df, id_count = checkpoint_with_count(
        deduplicate_requests(requested_df, order_by)
    )
    if client:
        responses_df = fetch_responses(
            ids_df.dropna(subset="nm_id"), response_log, client, endpoints
        )
    else:
        responses_df = read_parquet(ids_df.sparkSession, response_log, RESPONSES)

    filtered_df = responses_df
    if id_count <= MAX_BROADCAST_IDS:
        filtered_df = responses_df.join(
            F.broadcast(ids_df.select("nm_id")), "nm_id", "left_semi"
        )
    records_df = extract_products(ids_df, filtered_df, extras=extras)
    records_df, metrics = checkpoint_with_metrics(
        records_df.join(failed_ids(responses_df), "nm_id", "left"),
        cardless=F.count_if("lacks_product"),
        undescribed=F.count_if(F.isnotnull("nm_id") & F.isnull("description")),
        errors=F.count("error"),
        example=F.min("error"),
    )
    if metrics["cardless"]:
        log.warning(
            "The card source answered without a product for %d ids", metrics["cardless"]
        )
    if metrics["undescribed"]:
        log.warning("No source has a description for %d ids", metrics["undescribed"])
    error_summary = (
        f"{metrics['errors']} ids raised an error such as {metrics['example']}"
    )
    return records_df, error_summary if metrics["errors"] else None
