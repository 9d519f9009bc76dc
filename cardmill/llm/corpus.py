"""Corpus table schemas, and column expressions shared across operators."""

import pickle
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardmill.plans.joins import lookup_join
from cardmill.sources.storage import Location, PathLike, working_folder
from cardmill.sources.tables import read_parquet, table_path

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality long",
}

WORD_CHARACTER = r"[\p{L}\p{N}\p{M}]"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, folder: PathLike, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``folder`` using its schema in :data:`TABLES`."""
    return read_parquet(
        spark, table_path(folder, name), StructType.fromDDL(TABLES[name])
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Location]:
    """Yield a scratch directory for an operator that materializes many intermediate steps.

    Within the context, Spark deletes a step's shuffle files as soon as its output is written instead
    of waiting for garbage collection, so local disks hold shuffle data for one step at a time.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with working_folder(spark) as work_dir:
            yield work_dir
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)


class _PickledByValue:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object with its class definition, which executors may not have."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cleaned by :func:`sanitized_text`."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitized_text().alias("text")
    )


def normalized_words(text: Column | str) -> Column:
    """Tokenize into lowercased runs of letters and digits, ignoring case and punctuation."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"{WORD_CHARACTER}+"), 0)


def join_packed_docs(
    docs: DataFrame, join_key: Column, lookup: DataFrame, how: str = "left"
) -> DataFrame:
    """Pack each document into a ``row`` struct and join it to ``lookup`` on ``join_key``.

    Packing prevents column name collisions between the two sides. Texts are shuffled only if the
    measured size of ``lookup`` is too large to broadcast.
    """
    packed = docs.select(join_key.alias("key"), F.struct("*").alias("row"))
    return lookup_join(packed, lookup, "key", spread_by="row.text", how=how)


def exclude_doc_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``ids`` (null-safe anti join)."""
    join_key = F.struct(F.col("doc_id").cast("long").alias("doc_id"))
    return join_packed_docs(
        docs, join_key, ids.select(join_key.alias("key")), "left_anti"
    ).select("row.*")
