"""Compaction of a crawl's request log, where each batch of each task writes a small file."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, TimestampType

from cardmill.errors import DatasetError, InputError
from cardmill.jobs.maintain import TARGET_FILE_BYTES
from cardmill.plans.evaluation import checkpoint
from cardmill.sources.footers import escape_glob_paths
from cardmill.sources.storage import (
    Location,
    PathLike,
    recover_interrupted_swap,
    patching,
)
from cardmill.sources.tables import quoted

log = logging.getLogger(__name__)

# Approximate uncompressed bytes sorted per task. One output file may hold many times this amount.
SORT_BYTES = 64 * 1024 * 1024

# Product request logs have nm_id; listing page logs have cat_id and page.
_SORT_COLUMNS = ("nm_id", "cat_id", "page", "response_id")


@dataclass(frozen=True)
class LogCompaction:
    """Counts of files ``merged`` and ``written``, distinct responses and duplicates removed."""

    merged: int = 0
    written: int = 0
    answers: int = 0
    copies: int = 0


def compact_log(
    spark: SparkSession, path: PathLike, target_file_bytes: int = TARGET_FILE_BYTES
) -> LogCompaction:
    """Compact the files under half the target size in a product or listing crawl's request log.

    Output is sorted by request key, so filters on id or category skip most files, and skewed ids
    are split by ``response_id``. Exact duplicate rows are removed. All other data is preserved,
    including undeclared columns, so the crawl's pending requests are unaffected. Larger files are
    not read, so the cost scales with the data crawled since the last compaction.

    Files are swapped in one commit, and only if the responses match. Do not run this concurrently
    with a crawl. A streaming reader of the log treats the compacted files as new input.
    """
    folder = Location(spark, path)
    recover_interrupted_swap(folder)
    if not folder.exists() or folder.is_file():
        raise InputError(f"No folder with a request log at {folder}")
    small_files = {
        name: size
        for name, size in folder.file_sizes().items()
        if name.endswith(".parquet")
        and name[0] not in "_."
        and size < target_file_bytes / 2
    }
    num_files = math.ceil(sum(small_files.values()) / target_file_bytes)
    if len(small_files) <= num_files:
        return LogCompaction()

    df = spark.read.parquet(
        *escape_glob_paths(folder, sorted(small_files)), mergeSchema=True
    )
    if "response_id" not in df.columns:
        raise InputError(f"{folder} is no request log, as it has no response_id")
    sort_cols = [name for name in _SORT_COLUMNS if name in df.columns]
    before = _fingerprint(df)
    with patching(folder) as patch:
        _deduplicate_and_sort(df, sort_cols, num_files, before.size).write.parquet(
            str(patch.added), mode="append"
        )
        compacted_df = spark.read.schema(df.schema).parquet(str(patch.added))
        after = _fingerprint(compacted_df)
        num_written = len(compacted_df.inputFiles())
        if (
            not after.rows == after.answers == before.answers
            or after.hashes != before.hashes
        ):
            raise DatasetError(
                f"The merged files at {patch.added} differ from the originals"
            )
        patch.retired += small_files

    summary = LogCompaction(
        len(small_files), num_written, before.answers, before.rows - before.answers
    )
    log.info("%s: %s", folder, summary)
    return summary


def _deduplicate_and_sort(
    rows: DataFrame, sort_cols: Sequence[str], files: int, size: int
) -> DataFrame:
    """Deduplicate and sort ``rows`` (``size`` bytes in total) into one partition per output file.

    Range partitions of bounded size are sorted, checkpointed and then coalesced. Adjacent ranges
    share a file, unless the shared storage reports data locality, which Spark groups by instead.
    """
    num_ranges = files * max(1, math.ceil(size / files / SORT_BYTES))
    # Range partitioning colocates duplicates, so one shuffle serves both the distinct and the sort.
    sorted_df = (
        rows.repartitionByRange(num_ranges, *sort_cols)
        .distinct()
        .sortWithinPartitions(*sort_cols)
    )
    return sorted_df if num_ranges == files else checkpoint(sorted_df).coalesce(files)


def _fingerprint(rows: DataFrame) -> Row:
    """Return the row count, uncompressed size, and the count and checksum of distinct responses.

    Response bodies are not shuffled.
    """
    digest = F.xxhash64(
        *map(quoted, rows.columns), *[F.isnull(quoted(c)) for c in rows.columns]
    )
    row_size = sum(map(_estimate_bytes, rows.schema))
    return (
        rows.select("response_id", digest.alias("digest"), row_size.alias("size"))
        .groupBy("response_id", "digest")
        .agg(F.count("*").alias("rows"), F.sum("size").alias("size"))
        .agg(
            *[
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("rows", "size")
            ],
            F.count("*").alias("answers"),
            F.sum(F.col("digest").cast("decimal(38,0)")).alias("hashes"),
        )
        .first()
    )


def _estimate_bytes(column: StructField) -> Column:
    """Estimate the in-memory size of each value in ``column``."""
    slot_bytes = F.lit(8).cast("long")
    if isinstance(column.dataType, NumericType | TimestampType):
        return slot_bytes
    return slot_bytes + F.zeroifnull(
        F.octet_length(F.col(quoted(column.name)).cast("string"))
    )
