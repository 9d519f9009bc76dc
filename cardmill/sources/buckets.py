"""Parquet directories hash-bucketed by key into a fixed number of buckets.

A bucketed scan is already partitioned by the key, so joins and aggregations on that key do not
shuffle the stored rows. Spark reads bucketing metadata only from its catalog, so the directory is
registered as a table while a read is planned or a write runs, and the table is then dropped.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardmill.sources.storage import Location
from cardmill.sources.tables import quoted

_BUCKET_FILE_PATTERN = re.compile(r"part-.*_([0-9]+)\.c[0-9]+\..*")


@dataclass(frozen=True)
class Buckets:
    """Bucketing specification: ``count`` buckets, hashed on the ``keys`` columns."""

    keys: Sequence[str]
    count: int

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by the bucket keys into one partition per bucket."""
        return df.repartition(self.count, *map(quoted, self.keys))

    def write(
        self, df: DataFrame, folder: Location, partition_by: Sequence[str] = ()
    ) -> None:
        """Append ``df`` to ``folder`` as bucket files sorted by key.

        This does not shuffle: each task writes one file for every bucket it has rows for. Call
        :meth:`deal` first if ``df`` is not already partitioned by bucket.
        """
        columns = [
            *(name for name in df.columns if name not in partition_by),
            *partition_by,
        ]
        with self._registered(folder, df.schema, partition_by) as table:
            df.select(*map(quoted, columns)).write.insertInto(table, overwrite=False)

    def read(self, folder: Location, schema: StructType) -> DataFrame:
        """Read the current contents of ``folder`` as a bucketed table."""
        with self._registered(folder, schema) as table:
            return folder.spark.table(table)

    def absent(self, df: DataFrame, stored_df: DataFrame) -> DataFrame:
        """Anti-join a batch or streaming ``df`` by key against ``stored_df`` from :meth:`read`.

        Only ``df`` is shuffled, and it is the build side of the per-bucket hash join. The stored
        keys stream through as the probe side without being sorted, buffered, shuffled or broadcast.
        """
        stored_keys = stored_df.select(
            *map(quoted, self.keys), F.lit(True).alias("_stored")
        )
        joined = (
            self.deal(df)
            .hint("shuffle_hash")
            .join(stored_keys, list(self.keys), "left")
        )
        return joined.filter(F.isnull("_stored")).select(*map(quoted, df.columns))

    @contextmanager
    def _registered(
        self, folder: Location, schema: StructType, partition_by: Sequence[str] = ()
    ) -> Iterator[str]:
        """Register an external table over ``folder`` and yield its name.

        The table is dropped on exit, which does not delete the data files.
        """
        table = f"cardmill_{uuid.uuid4().hex}"
        keys = ", ".join(map(quoted, self.keys))
        partition_ddl = (
            f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
            * bool(partition_by)
        )
        escaped_path = re.sub(r"['\\]", r"\\\g<0>", str(folder.parent / folder.name))
        folder.spark.sql(
            f"CREATE TABLE {table} ({schema.toNullable().toDDL()}) USING parquet {partition_ddl} "
            f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.count} BUCKETS "
            f"LOCATION '{escaped_path}'"
        )
        try:
            yield table
        finally:
            folder.spark.sql(f"DROP TABLE {table}")


def parse_bucket_id(file_name: str) -> int | None:
    """Return the bucket id of a file written by :meth:`Buckets.write`, otherwise None."""
    match = _BUCKET_FILE_PATTERN.fullmatch(file_name)
    return match and int(match[1])
