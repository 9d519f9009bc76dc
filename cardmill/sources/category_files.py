"""Reader for category list exports, which contain one JSON array per file."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.sources.storage import Location, PathLike


def read_category_files(spark: SparkSession, paths: Sequence[PathLike]) -> DataFrame:
    """Read each path into one row with a 1-based ``file_id``, ``file_name`` and ``body``.

    ``body`` holds the full file contents, or null if the file is missing.
    """

    def read_file(file_id: int, path: PathLike) -> DataFrame:
        if Location(spark, path).is_file():
            # Scanning an empty file returns no rows, so aggregate to guarantee exactly one.
            text_df = spark.read.text(str(path), wholetext=True)
            body_df = text_df.agg(F.coalesce(F.first("value"), F.lit("")).alias("body"))
        else:
            body_df = spark.range(1).select(F.lit(None).cast("string").alias("body"))
        return body_df.select(
            F.lit(file_id).cast("long").alias("file_id"),
            F.lit(str(path)).alias("file_name"),
            "body",
        )

    return reduce(
        DataFrame.union, (read_file(*entry) for entry in enumerate(paths, start=1))
    )
