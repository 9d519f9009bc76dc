"""Per-group top-k, deduplication and exact medians that reduce each group before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmill.plans.ordering import with_running_total

Order = Sequence[Column | str]


def top_per_group(
    rows: DataFrame,
    group_by: Sequence[Column | str],
    order_by: Order,
    top_k: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the first ``top_k`` rows of each group, ranked from 1 in ``output_col``.

    Spark plans a rank with a limit as a ``WindowGroupLimit`` on both sides of the shuffle, so a map
    task emits at most ``top_k`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn(output_col, row_number).filter(F.col(output_col) <= top_k)


def first_per_key(rows: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row per key by ``order_by``, using map-side aggregation."""
    return _one_per_key(rows, keys, order_by, F.min_by)


def last_per_key(rows: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the last row per key by ``order_by``, using map-side aggregation."""
    return _one_per_key(rows, keys, order_by, F.max_by)


def _one_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Order, agg_func: Callable
) -> DataFrame:
    # Keep the keys outside the struct so that a downstream join on them can reuse this shuffle.
    payload = F.struct(*[name for name in rows.columns if name not in keys])
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(payload, F.struct(*order_by)).alias("_row")
    )
    return deduplicated.select(
        *[name if name in keys else f"_row.{name}" for name in rows.columns]
    )


def median_of_histogram(value_col: str) -> Column:
    """Return an aggregate expression for the exact median of a cumulative histogram."""
    doubled_rank = F.col("running") * 2
    lower = F.min(F.when(doubled_rank >= F.col("total"), F.col(value_col)))
    upper = F.min(F.when(doubled_rank > F.col("total"), F.col(value_col)))
    return lower / 2 + upper / 2


def percentile_of_histogram(value_col: str, percent: int) -> Column:
    """Return an aggregate for the nearest-rank percentile; see :func:`median_of_histogram`."""
    return F.min(
        F.when(F.col("running") * 100 >= F.col("total") * percent, F.col(value_col))
    )


def medians(rows: DataFrame, group_by: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's ``size`` and exact ``median`` of a non-null column.

    Avoids Spark's built-in ``median``, which holds a group's distinct values in one task's memory.
    """
    histogram = rows.groupBy(*group_by, value_col).count()
    return (
        with_running_total(histogram, group_by, [value_col], F.col("count"))
        .groupBy(*group_by)
        .agg(
            median_of_histogram(value_col).alias("median"), F.max("total").alias("size")
        )
    )
