"""Streaming product extraction and health metrics over a crawl's response log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardmill.operators.crawl_reports import crawl_health
from cardmill.operators.records import build_records
from cardmill.operators.responses import first_ok_bodies, resolve_payloads, with_outcome
from cardmill.schemas import CRAWL_HEALTH, EXTRACTED_PRODUCT, RESPONSES
from cardmill.sources.storage import PathLike
from cardmill.streaming.keyed_table import KeyedTable, latest_by
from cardmill.streaming.running import AVAILABLE_NOW, TriggerOptions


def extracted_products_table(spark: SparkSession, path: PathLike) -> KeyedTable:
    """Return the table written by :func:`stream_extract_products`."""
    return KeyedTable(spark, path, EXTRACTED_PRODUCT, latest_by(["nm_id"]))


def crawl_health_table(spark: SparkSession, path: PathLike) -> KeyedTable:
    """Return the table written by :func:`stream_crawl_health`."""
    return KeyedTable(spark, path, CRAWL_HEALTH, latest_by(["window_start", "source"]))


def stream_extract_products(
    spark: SparkSession,
    response_log: PathLike,
    output: PathLike,
    trigger: TriggerOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert one product record per requested ID, allowing responses to arrive out of order.

    The streaming state holds the best response body so far for each ID and source. Each
    micro-batch extracts only the IDs it updated.
    """
    table = extracted_products_table(spark, output)

    def upsert_batch(bodies: DataFrame, batch_id: int) -> None:
        table.upsert(build_records(resolve_payloads(bodies)), batch_id)

    responses = trigger.reader(spark).schema(RESPONSES).parquet(str(response_log))
    writer = first_ok_bodies(with_outcome(responses)).writeStream.outputMode("update")
    return trigger.start(writer.foreachBatch(upsert_batch), table.progress_folder)


def stream_crawl_health(
    spark: SparkSession,
    response_log: PathLike,
    output: PathLike,
    trigger: TriggerOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain request, failure and rate-limit metrics per source and ten-minute window."""
    table = crawl_health_table(spark, output)
    responses = trigger.reader(spark).schema(RESPONSES).parquet(str(response_log))
    writer = crawl_health(responses).writeStream.outputMode("update")
    return trigger.start(writer.foreachBatch(table.upsert), table.progress_folder)
