"""Discover new product IDs for extraction from a stream of listing pages."""

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardmill.functions.numbers import parse_digits
from cardmill.operators.listings import listed_ids
from cardmill.plans.partitioning import shuffle_partitions
from cardmill.schemas import CATALOG_RESPONSES, DISCOVERED_ID
from cardmill.sources.buckets import Buckets
from cardmill.sources.state import read_state
from cardmill.sources.storage import Location, PathLike, scratch_folder
from cardmill.sources.tables import read_or_empty
from cardmill.streaming.running import AVAILABLE_NOW, TriggerOptions

_BATCHES_IN_MEMORY = 200


def read_discovered_ids(spark: SparkSession, path: PathLike) -> DataFrame:
    """Read the IDs written by :func:`stream_discovered_ids`."""
    return read_or_empty(spark, path, DISCOVERED_ID)


def stream_discovered_ids(
    spark: SparkSession,
    response_log: PathLike,
    state_path: PathLike,
    output: PathLike,
    trigger: TriggerOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append listed IDs that are not yet loaded to the Parquet folder ``output``, exactly once.

    The loader state is snapshotted into buckets when the query starts. Each task deduplicates IDs
    before the shuffle, and only previously unseen IDs are looked up in their bucket. The state is
    never shuffled or broadcast by a micro-batch.
    """
    responses = (
        trigger.reader(spark).schema(CATALOG_RESPONSES).parquet(str(response_log))
    )
    observations = listed_ids(responses).filter("id > 0").select(*DISCOVERED_ID.names)
    pre_deduplicated = observations.mapInArrow(one_sighting_per_id, DISCOVERED_ID)
    buckets = Buckets(["id"], shuffle_partitions(spark))
    loaded_ids = _read_loaded_ids(spark, state_path, buckets)
    new_ids = buckets.absent(pre_deduplicated.dropDuplicates(["id"]), loaded_ids)
    writer = new_ids.writeStream.format("parquet").option("path", str(output))
    return trigger.start(writer, Location(spark, output) / "_progress")


def one_sighting_per_id(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate IDs within bounded chunks of batches, keeping the lowest ``response_id``.

    This provides the map-side combine that a streaming ``dropDuplicates`` lacks.
    """
    for chunk in batched(batches, _BATCHES_IN_MEMORY):
        deduped = (
            pa.Table.from_batches(chunk)
            .group_by("id")
            .aggregate([("response_id", "min")])
        )
        yield from deduped.rename_columns(DISCOVERED_ID.names).to_batches()


def _read_loaded_ids(
    spark: SparkSession, state_path: PathLike, buckets: Buckets
) -> DataFrame:
    """Return a bucketed snapshot of the loaded IDs as integers.

    Non-canonical values such as "0123" match no ID and are dropped.
    """
    parsed_id = parse_digits(F.col("id"))
    state = read_state(spark, state_path)
    snapshot_dir = scratch_folder(spark, "loaded")
    ids = state.filter(parsed_id.cast("string") == F.col("id")).select(
        parsed_id.alias("id")
    )
    buckets.write(buckets.deal(ids), snapshot_dir)
    return buckets.read(snapshot_dir, ids.schema)
