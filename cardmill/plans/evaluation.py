"""Helpers that control how often Spark evaluates a column or DataFrame."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cardmill.session import shared_folder

_ANSI_SETTING = "spark.sql.ansi.enabled"


def evaluate_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse it instead of recomputing it.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference. Wrapping the value in a single-element generator blocks this predicate pushdown.
    """
    return rows.withColumn(name, F.explode(F.array(value)))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.get(F.transform(F.array(value), func), 0)


@contextmanager
def unchecked_arithmetic(spark: SparkSession) -> Iterator[None]:
    """Disable ANSI overflow checks, which cost more than a sum itself, for plans built in the block.

    Use only for arithmetic that cannot overflow, on tables written by this library.
    """
    previous_setting = spark.conf.get(_ANSI_SETTING)
    spark.conf.set(_ANSI_SETTING, "false")
    try:
        yield
    finally:
        spark.conf.set(_ANSI_SETTING, previous_setting)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that the next action on ``rows`` computes without an extra pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *metric_columns), observation


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint ``rows`` and compute aggregate metrics in the same pass."""
    rows, observation = observe_metrics(rows, **metrics)
    return checkpoint(rows), observation.get


def checkpoint_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and count them in the same pass."""
    rows, metrics = checkpoint_with_metrics(rows, rows=F.count("*"))
    return rows, metrics["rows"]
