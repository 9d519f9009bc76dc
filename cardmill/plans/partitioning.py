"""Set partition counts where Spark's estimate from input size would be wrong."""

from pyspark.sql import DataFrame, SparkSession


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition a small DataFrame across all shuffle partitions ahead of a fan-out.

    AQE would otherwise coalesce the partitions by their current size. The keys must not be skewed.
    """
    return rows.repartition(shuffle_partitions(rows.sparkSession), *keys)


def coalesce_to_cores(rows: DataFrame) -> DataFrame:
    """Coalesce ``rows`` to about one partition per core, without a shuffle.

    Useful for aggregations that emit a large partial result per task. The number of results to
    merge then scales with cluster size rather than with the number of input splits.
    """
    spark = rows.sparkSession
    return rows.coalesce(
        max(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))
    )
