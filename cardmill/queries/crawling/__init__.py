"""Queries for crawl planning and crawl diagnostics."""

from pyspark.sql import DataFrame, SparkSession

from cardmill.jobs import id_files
from cardmill.operators import crawl_reports, ids, requests, responses
from cardmill.sources.storage import scratch_folder
from cardmill.sources.tables import read_table, write_table


def generate_id_file(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return one random candidate id per line of the id list."""
    count = read_table(spark, tables, "id_lines").count()
    return id_files.generate_id_file(
        spark, count, scratch_folder(spark, "candidate_ids")
    )


def resolve_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the product id, if any, from each id list line (a number, label or URL)."""
    return ids.resolve_ids(read_table(spark, tables, "id_lines")).select(
        "line_no", "nm_id"
    )


def route_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Map each input id to its storage volume, primary host and fallback hosts."""
    return ids.route_ids(ids.distinct_ids(read_table(spark, tables, "id_lines")))


def plan_requests(spark: SparkSession, tables: str) -> DataFrame:
    """List every request a crawl of the id list might make, with its backoff delay on failure."""
    input_ids = ids.distinct_ids(read_table(spark, tables, "id_lines"))
    return requests.plan_requests(input_ids).drop("host")


def resume_fetch(spark: SparkSession, tables: str) -> DataFrame:
    """Write the pending requests of an interrupted crawl, excluding those already logged."""
    input_ids = ids.distinct_ids(read_table(spark, tables, "id_lines"))
    pending = requests.owed_requests(input_ids, read_table(spark, tables, "responses"))
    return write_table(pending, scratch_folder(spark, "owed_requests"))


def classify_responses(spark: SparkSession, tables: str) -> DataFrame:
    """Label each logged response as ok or with its failure type."""
    return responses.classify_responses(read_table(spark, tables, "responses"))


def first_success(spark: SparkSession, tables: str) -> DataFrame:
    """Return the earliest successful response for each id and source."""
    return responses.first_success(read_table(spark, tables, "responses"))


def retry_yield(spark: SparkSession, tables: str) -> DataFrame:
    """Report the marginal yield and cost of each retry, for tuning retry limits and timeouts."""
    return crawl_reports.retry_yield(read_table(spark, tables, "responses"))


def host_routing_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the routing table's hosts with the hosts that actually served the info cards."""
    return crawl_reports.host_routing_audit(read_table(spark, tables, "responses"))


def observed_host_ranges(spark: SparkSession, tables: str) -> DataFrame:
    """Infer a routing table from the hosts that served the info cards."""
    return crawl_reports.observed_host_ranges(read_table(spark, tables, "responses"))


def endpoint_outages(spark: SparkSession, tables: str) -> DataFrame:
    """Find the periods when a source or storage host was down or rate-limiting."""
    return crawl_reports.endpoint_outages(read_table(spark, tables, "responses"))


def id_space_yield(spark: SparkSession, tables: str) -> DataFrame:
    """Report which id ranges contain real products, to guide random probing."""
    return crawl_reports.id_space_yield(read_table(spark, tables, "responses"))
