"""Generate, validate, resolve and route product ids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from cardmill.errors import ConfigurationError
from cardmill.functions import ids
from cardmill.functions.numbers import parse_integer
from cardmill.functions.text import is_blank
from cardmill.plans.evaluation import evaluate_once


def generate_ids(
    spark: SparkSession,
    count: int,
    seed: int = 0,
    low: int = ids.MIN_PROBED_ID,
    high: int = ids.MAX_PROBED_ID,
) -> DataFrame:
    """Sample ``count`` ids uniformly with replacement, as a zero-based ``seq`` and ``nm_id``."""
    if count < 0 or low > high:
        raise ConfigurationError(f"Cannot draw {count} ids from {low} to {high}")
    sampled_id = ids.random_id("id", seed, low, high)
    return spark.range(count).select(
        F.col("id").alias("seq"), sampled_id.alias("nm_id")
    )


def parse_id_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and parse the rest into ``nm_id``, which is null for non-integers."""
    return lines.filter(~is_blank("line")).withColumn("nm_id", parse_integer("line"))


def classify_id_lines(parsed: DataFrame) -> DataFrame:
    """Assign each line from :func:`parse_id_lines` a ``verdict``: first, repeat or rejected."""
    # Join on the line rather than the id to avoid skew from heavily duplicated ids.
    earliest = parsed.groupBy("nm_id").agg(F.min("line_no").alias("line_no"))
    flagged = parsed.join(
        earliest.select("line_no", F.lit(True).alias("first")), "line_no", "left"
    )
    verdict = F.when(F.isnull("nm_id"), "rejected").when(F.col("first"), "first")
    return flagged.select(
        "line_no", "nm_id", verdict.otherwise("repeat").alias("verdict")
    )


def resolve_ids(df: DataFrame, column: str = "line") -> DataFrame:
    """Add ``nm_id`` from a column of positive integers, or of text such as labels and URLs."""
    data_type = df.schema[column].dataType
    if isinstance(data_type, StringType):
        resolved = ids.resolve_id(column)
    elif isinstance(data_type, IntegralType):
        resolved = F.when(F.col(column) > 0, F.col(column))
    else:
        resolved = F.lit(None)
    return evaluate_once(df, "nm_id", resolved.cast("long"))


def distinct_ids(df: DataFrame, column: str = "line") -> DataFrame:
    """Return the distinct non-null ``nm_id`` values from :func:`resolve_ids`."""
    return resolve_ids(df, column).select("nm_id").dropna().distinct()


def route_ids(df: DataFrame, bounds: Sequence[int] = ids.HOST_BOUNDS) -> DataFrame:
    """Add routing columns for ``nm_id``: ``vol``, ``part``, ``primary_host`` and ``hosts``."""
    nm_id, vol = F.col("nm_id"), F.col("vol")
    return (
        df.withColumns({"vol": ids.volume(nm_id), "part": ids.part(nm_id)})
        .withColumn("primary_host", ids.primary_host(vol, bounds))
        .withColumn(
            "hosts", ids.host_candidates(vol, F.col("primary_host"), len(bounds) + 1)
        )
    )
