"""The id state: a table of the ids considered already loaded, stored as strings."""

import logging
import math
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.plans.evaluation import checkpoint
from cardmill.schemas import STATE
from cardmill.sources.buckets import Buckets, parse_bucket_id
from cardmill.sources.storage import Location, PathLike, patching, replacing
from cardmill.sources.tables import (
    conform_to_schema,
    empty_table,
    read_if_written,
    write_table,
)

log = logging.getLogger(__name__)

# When the average bucket exceeds this size, the state is rebucketed into twice the buckets needed.
BUCKET_BYTES = 16 * 1024 * 1024
# This many similarly sized files in a bucket are compacted into one file of the next tier.
FILES_PER_TIER = 8
LOWEST_TIER_BYTES = 64 * 1024
# A lookup of up to this many ids can be pushed down as an IN filter, enabling bucket pruning.
MAX_NAMED_IDS = 4_096

_BYTES_PER_ID = 8
_FILE_NAME = "_metadata.file_name"


def select_state_keys(rows: DataFrame) -> DataFrame:
    """Select the non-null ``id`` values, cast to the state schema, without deduplicating."""
    return conform_to_schema(rows, STATE).filter(F.isnotnull("id"))


def read_state(spark: SparkSession, path: PathLike) -> DataFrame:
    """Read the distinct non-null ids; empty if the state is missing or has no ``id`` column."""
    return _read_stored_keys(Location(spark, path)).distinct()


def write_state(ids: DataFrame, path: PathLike) -> DataFrame:
    """Overwrite the state with the distinct ``id`` values, sorted as strings ("10" before "2")."""
    # Range partitioning co-locates equal ids, so one shuffle serves both the distinct and the sort.
    sorted_df = (
        select_state_keys(ids)
        .repartitionByRange("id")
        .distinct()
        .sortWithinPartitions("id")
    )
    return write_table(sorted_df, path)


class IdState:
    """A bucketed id state that supports appends without shuffling the stored ids.

    Ids are hash-bucketed, and the bucket count is stored in the ``_buckets`` file. A lookup
    shuffles only its own rows to match. An append adds one lexicographically sorted file to each
    affected bucket. Size-tiered compaction keeps the number of files per bucket low and rewrites
    each id only a logarithmic number of times. Other readers see a plain Parquet directory. An
    unbucketed state is bucketed on its first lookup or update.
    """

    def __init__(self, folder: Location):
        self.folder = folder
        self._count_file = folder / "_buckets"

    def unknown(self, rows: DataFrame, max_rows: int) -> DataFrame:
        """Return the rows whose ``id``, cast to string, has no exact match in the state.

        ``max_rows`` is an upper bound on the input row count. Inputs too small to touch nearly
        every bucket scan only the matching buckets, so the cost of a small append or micro-batch
        is independent of the state size.
        """
        if not self.folder.exists():
            return rows
        buckets = self._with_room_for(max_rows)
        keyed_df = rows.select(
            F.col("id").cast("string").alias("id"), F.struct("*").alias("row")
        )
        state_df = buckets.read(self.folder, STATE)
        if max_rows <= min(MAX_NAMED_IDS, 2 * (buckets.count - 1)):
            keyed_df = checkpoint(keyed_df)
            ids = keyed_df.select("id").dropna().distinct().collect()
            state_df = state_df.filter(F.col("id").isin([key for (key,) in ids]))
        return buckets.absent(keyed_df, state_df).select("row.*")

    def replace(self, ids: DataFrame, max_rows: int | None = None) -> None:
        """Overwrite the state with the distinct ``id`` values. ``max_rows`` avoids a count."""
        self._write_anew(
            ids, (ids.count() if max_rows is None else max_rows) * _BYTES_PER_ID
        )

    def extend(
        self, ids: DataFrame, into: Location | None = None, by: str | None = None
    ) -> None:
        """Append ids known to be absent from the state, at a cost independent of its size.

        The files can be staged in the directory ``into``, partitioned by the column ``by``. They
        then take effect when the caller moves them into the state.
        """
        if not self.folder.exists():
            self._count_file.write_bytes(
                b"%d" % _bucket_count(ids.count() * _BYTES_PER_ID)
            )
        buckets = self._with_room_for(0)
        partition_cols = [by] if by else []
        keys = ids.select(F.col("id").cast("string"), *partition_cols).dropna(
            subset="id"
        )
        buckets.write(buckets.deal(keys), into or self.folder, partition_cols)

    def remove(self, ids: DataFrame, into: Location) -> list[str]:
        """Return the names of files containing ``ids``, and write their other ids to ``into``."""
        buckets = self._with_room_for(0)
        deletes = buckets.deal(select_state_keys(ids)).hint("shuffle_hash")
        state_df = buckets.read(self.folder, STATE)
        matched_df = state_df.select("id", _FILE_NAME).join(deletes, "id", "left_semi")
        files = [
            name for (name,) in matched_df.select("file_name").distinct().collect()
        ]
        buckets.write(
            state_df.filter(F.col(_FILE_NAME).isin(files)).join(deletes, "id", "anti"),
            into,
        )
        return files

    def merge_tiers(self) -> None:
        """Compact every full tier without a shuffle. No ids are lost if this is interrupted."""
        while files := self._files_of_full_tiers():
            buckets = self._buckets()
            with patching(self.folder) as patch:
                ids = buckets.read(self.folder, STATE).filter(
                    F.col(_FILE_NAME).isin(files)
                )
                buckets.write(ids.distinct(), patch.added)
                patch.retired += files
            log.info("%s: merged %d files", self.folder, len(files))

    def _files_of_full_tiers(self) -> list[str]:
        tiers = defaultdict(list)
        for name, size in self.folder.file_sizes().items():
            if (bucket := parse_bucket_id(name)) is not None:
                tier = math.ceil(
                    math.log(max(size / LOWEST_TIER_BYTES, 1), FILES_PER_TIER)
                )
                tiers[bucket, tier].append(name)
        return [
            name
            for names in tiers.values()
            if len(names) >= FILES_PER_TIER
            for name in names
        ]

    def _buckets(self) -> Buckets | None:
        stored_count = self._count_file.exists() and self._count_file.read_bytes()
        return Buckets(["id"], int(stored_count)) if stored_count else None

    def _with_room_for(self, num_new_ids: int) -> Buckets:
        size = self.folder.size() + num_new_ids * _BYTES_PER_ID
        buckets = self._buckets()
        if buckets and size <= buckets.count * BUCKET_BYTES:
            return buckets
        return self._write_anew(_read_stored_keys(self.folder), size)

    def _write_anew(self, ids: DataFrame, size: int) -> Buckets:
        buckets = Buckets(["id"], _bucket_count(size))
        with replacing(self.folder) as folder:
            buckets.write(buckets.deal(select_state_keys(ids)).distinct(), folder)
            (folder / self._count_file.name).write_bytes(b"%d" % buckets.count)
        return buckets


def _bucket_count(size: int) -> int:
    return max(1, math.ceil(2 * size / BUCKET_BYTES))


def _read_stored_keys(state: Location) -> DataFrame:
    state_df = read_if_written(state.spark.read, state)
    return (
        empty_table(state.spark, STATE)
        if state_df is None
        else select_state_keys(state_df)
    )
