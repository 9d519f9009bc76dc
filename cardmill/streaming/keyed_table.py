"""A merge-on-read Parquet table for micro-batch upserts.

Each batch writes only its own rows to ``batch=<number>``, so its cost does not grow with the table.
Readers merge the batches into one row per key. Periodically a batch writes a full snapshot instead,
after which earlier partitions are no longer read and can be expired. A replayed batch overwrites
its own partition, so every batch takes effect exactly once.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardmill.plans.grouping import last_per_key
from cardmill.sources.storage import Location, PathLike, replacing
from cardmill.sources.tables import conform_to_schema, empty_table

MergeFunction = Callable[[DataFrame], DataFrame]

_BATCH_PREFIX = "batch="
_COMMIT_FILE = "_COMMITTED"
_SNAPSHOT = b"whole"
_DELTA = b"changes"


def latest_by(keys: Sequence[str]) -> MergeFunction:
    """Return the standard merge function, which keeps each key's row from its latest batch."""
    return lambda df: last_per_key(df, keys, ["batch"])


class KeyedTable:
    """A table with one row per key. ``fold`` merges row versions that carry a ``batch`` column."""

    def __init__(
        self,
        spark: SparkSession,
        path: PathLike,
        schema: StructType,
        fold: MergeFunction,
        rewrite_every: int = 32,
    ):
        self.spark = spark
        self.folder = Location(spark, path)
        self.progress_folder = self.folder / "_progress"
        self.schema = schema
        self.fold = fold
        self.rewrite_every = rewrite_every

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        batches = self._batches_in_force()
        df = self._read_batches(batches)
        return conform_to_schema(self.fold(df) if len(batches) > 1 else df, self.schema)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch of rows with unique keys. Can be passed to ``foreachBatch``."""
        df = conform_to_schema(df, self.schema)
        is_snapshot = batch_id % self.rewrite_every == 0
        if is_snapshot and (previous := self._batches_in_force(before=batch_id)):
            versions = df.withColumn("batch", F.lit(batch_id)).union(
                self._read_batches(previous)
            )
            df = conform_to_schema(self.fold(versions), self.schema)
        with replacing(self.folder / f"{_BATCH_PREFIX}{batch_id}") as folder:
            df.write.parquet(str(folder))
            (folder / _COMMIT_FILE).write_bytes(_SNAPSHOT if is_snapshot else _DELTA)

    def _read_batches(self, folders: Sequence[Location]) -> DataFrame:
        read_schema = StructType(list(self.schema)).add("batch", "long")
        if not folders:
            return empty_table(self.spark, read_schema)
        reader = self.spark.read.schema(read_schema).option(
            "basePath", str(self.folder)
        )
        return reader.parquet(*map(str, folders))

    def _batches_in_force(self, before: float = float("inf")) -> list[Location]:
        """List committed batch directories, newest first, back through the latest snapshot."""
        names = (child.name for child in self.folder.children())
        batch_ids = [
            int(name.removeprefix(_BATCH_PREFIX))
            for name in names
            if name.startswith(_BATCH_PREFIX)
        ]
        active_batches = []
        for batch_id in sorted(batch_ids, reverse=True):
            folder = self.folder / f"{_BATCH_PREFIX}{batch_id}"
            if batch_id < before and (folder / _COMMIT_FILE).exists():
                active_batches.append(folder)
                if (folder / _COMMIT_FILE).read_bytes() == _SNAPSHOT:
                    break
        return active_batches
