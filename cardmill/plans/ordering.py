"""Compute order-dependent columns without a window over an entire table or group.

Spark processes each window partition in a single task. Here the rows are first range-partitioned
into evenly sized *blocks*, so a large group spans many blocks. Windows then run over each *segment*
(the rows of one group within one block), and offsets from other segments are joined in from a small
table. Only one group can cross each block boundary, so that table has at most two rows per shuffle
partition and is safe to broadcast.

Range boundaries are sampled and differ between runs. The blocks are therefore checkpointed, so
calling these functions triggers Spark jobs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmill.plans.evaluation import checkpoint
from cardmill.plans.partitioning import shuffle_partitions

_BLOCK = "_block"
_GROUP = "_group"
_GROUP_BLOCK_KEYS = [_GROUP, _BLOCK]


def _range_partition(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    # Wrap the group key in a struct to make joins on it null-safe.
    group_key = F.struct(*group_by) if group_by else F.lit(0)
    blocks = rows.repartitionByRange(*group_by, *order_by)
    return blocks.withColumns({_BLOCK: F.spark_partition_id(), _GROUP: group_key})


def _repartition_by_block(blocks: DataFrame) -> DataFrame:
    """Repartition by block id to avoid the collisions of a window's default hash partitioning."""
    return blocks.repartitionById(shuffle_partitions(blocks.sparkSession), _BLOCK)


def with_position(
    rows: DataFrame, order_by: Sequence[str], output_col: str = "position"
) -> DataFrame:
    """Add a zero-based global row number and return the rows sorted by it.

    Requires one range shuffle. Only per-partition counts and first ids are collected to the driver.
    """
    indexed = checkpoint(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                _BLOCK: F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    blocks = sorted(
        indexed.groupBy(_BLOCK).agg(F.min(output_col), F.count("*")).collect()
    )

    offsets = [0] * (blocks[-1][_BLOCK] + 1 if blocks else 1)
    rows_before = 0
    for block, first_id, row_count in blocks:
        offsets[block] = rows_before - first_id
        rows_before += row_count
    offset = F.get(F.from_json(F.lit(str(offsets)), "array<long>"), _BLOCK)
    return indexed.withColumn(output_col, F.col(output_col) + offset).drop(_BLOCK)


def with_running_total(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[str], weight: Column
) -> DataFrame:
    """Add each group's inclusive cumulative sum (``running``) and ``total`` of ``weight``."""
    blocks = checkpoint(_range_partition(rows, group_by, order_by))

    group_window = Window.partitionBy(_GROUP)
    preceding_blocks = group_window.orderBy(_BLOCK).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        blocks.groupBy(*_GROUP_BLOCK_KEYS)
        .agg(F.sum(weight).alias("_sum"))
        .select(
            *_GROUP_BLOCK_KEYS,
            F.sum("_sum").over(preceding_blocks).alias("_before"),
            F.sum("_sum").over(group_window).alias("_overall"),
            F.count("*").over(group_window).alias("_pieces"),
        )
        .filter("_pieces > 1")
    )

    segment_window = Window.partitionBy(*_GROUP_BLOCK_KEYS)
    running_window = segment_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        _repartition_by_block(blocks)
        .join(F.broadcast(offsets), _GROUP_BLOCK_KEYS, "left")
        .select(
            *rows.columns,
            (
                F.sum(weight).over(running_window) + F.coalesce("_before", F.lit(0))
            ).alias("running"),
            F.coalesce("_overall", F.sum(weight).over(segment_window)).alias("total"),
        )
    )


def with_streak_number(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    tracked_cols: Sequence[str],
    output_col: str = "streak",
) -> DataFrame:
    """Number each group's streaks from 1, starting a new one whenever ``tracked_cols`` change."""
    value = F.struct(*tracked_cols)
    segment_window = Window.partitionBy(*_GROUP_BLOCK_KEYS).orderBy(*order_by)
    starts_streak = ~value.eqNullSafe(F.lag(value).over(segment_window))
    blocks = checkpoint(
        _repartition_by_block(_range_partition(rows, group_by, order_by))
        .withColumn(output_col, starts_streak.cast("long"))
        .withColumn(
            output_col,
            F.sum(output_col).over(
                segment_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
    )

    group_window = Window.partitionBy(_GROUP).orderBy(_BLOCK)
    continues_streak = F.col("_first").eqNullSafe(F.lag("_last").over(group_window))
    offsets = (
        blocks.groupBy(*_GROUP_BLOCK_KEYS)
        .agg(
            F.max(output_col).alias("_streaks"),
            F.struct(*[F.min_by(c, output_col).alias(c) for c in tracked_cols]).alias(
                "_first"
            ),
            F.struct(*[F.max_by(c, output_col).alias(c) for c in tracked_cols]).alias(
                "_last"
            ),
        )
        .withColumn("_begun", F.col("_streaks") - continues_streak.cast("long"))
        .select(
            *_GROUP_BLOCK_KEYS,
            (F.sum("_begun").over(group_window) - F.col("_streaks")).alias("_shift"),
        )
        .filter("_shift > 0")
    )
    return blocks.join(F.broadcast(offsets), _GROUP_BLOCK_KEYS, "left").select(
        *rows.columns,
        (F.col(output_col) + F.coalesce("_shift", F.lit(0))).alias(output_col),
    )
