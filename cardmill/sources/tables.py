"""Read and write Parquet tables."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from cardmill.plans.evaluation import observe_metrics
from cardmill.schemas import TABLES
from cardmill.sources.storage import Location, PathLike, replacing, scratch_folder

MAX_BYTES_FOR_ONE_TASK = 8 * 1024 * 1024

_HASH_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}


def table_path(folder: PathLike, name: str) -> str:
    """Return a table's path under ``folder``: a single file or a directory of part files."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: PathLike, name: str) -> DataFrame:
    """Read a table listed in :data:`cardmill.schemas.TABLES` with its declared schema."""
    return read_parquet(spark, table_path(folder, name), TABLES[name])


def read_parquet(spark: SparkSession, path: PathLike, schema: StructType) -> DataFrame:
    """Read the table at ``path``, filling columns missing from the files with nulls.

    A large single file with one row group is not splittable. It is repartitioned across the cores
    so that one task does not have to parse or tokenize all of it.
    """
    df = spark.read.schema(schema).parquet(str(path))
    file = Location(spark, path)
    if (
        file.is_file()
        and file.size() > MAX_BYTES_FOR_ONE_TASK
        and file.row_groups() == 1
    ):
        num_partitions = spark.sparkContext.defaultParallelism
        return df.repartition(num_partitions, F.col("_metadata.row_index"))
    return df


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return conform_to_schema(spark.range(0).limit(0).select(), schema)


def create_small_table(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame through Arrow, so reading it does not start a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def read_or_empty(spark: SparkSession, path: PathLike, schema: StructType) -> DataFrame:
    """Read the table at ``path``, or return an empty DataFrame if it does not exist."""
    if not Location(spark, path).exists():
        return empty_table(spark, schema)
    return read_parquet(spark, path, schema)


def read_if_written(reader: DataFrameReader, table: Location) -> DataFrame | None:
    """Read a table with schema inference, or return None if it has no files to infer from."""
    if read_or_empty(table.spark, table, StructType()).inputFiles():
        return reader.parquet(str(table))
    return None


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark treats it literally, including any dots."""
    return "`" + name.replace("`", "``") + "`"


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing ones with nulls."""
    types = {field.name: field.dataType for field in rows.schema}

    def conform_column(field: StructField) -> Column | str:
        if types.get(field.name) == field.dataType:
            return quoted(field.name)
        value = F.col(quoted(field.name)) if field.name in types else F.lit(None)
        return value.cast(field.dataType).alias(field.name, metadata=field.metadata)

    return rows.select(*map(conform_column, schema))


def write_table(
    rows: DataFrame,
    path: PathLike,
    partition_by: Sequence[str] = (),
    *,
    hashes: bool = False,
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return a DataFrame that reads it back.

    Set ``hashes`` for tables of mostly hash values. This disables dictionary encoding and
    statistics, which only add overhead for such data.
    """
    spark = rows.sparkSession
    options = _HASH_OPTIONS if hashes else {}
    with replacing(Location(spark, path)) as folder:
        rows.write.options(**options).parquet(
            str(folder), partitionBy=list(partition_by) or None
        )
    return spark.read.schema(rows.schema).parquet(str(path))


def write_and_count(
    rows: DataFrame, path: PathLike, *, hashes: bool = False
) -> tuple[DataFrame, int]:
    """Like :func:`write_table`, but also return the row count, computed in the same pass."""
    rows, metrics = observe_metrics(rows, rows=F.count("*"))
    return write_table(rows, path, hashes=hashes), metrics.get["rows"]


def snapshot(rows: DataFrame) -> DataFrame:
    """Truncate lineage by materializing ``rows`` as Parquet in the shared directory.

    Unlike a checkpoint, this allows column pruning and gives the planner size statistics.
    """
    return write_table(rows, scratch_folder(rows.sparkSession, "snapshot"))
