"""Schema discovery from Parquet footers, for directories with mixed schemas or partitioning.

A loader that infers types on every run causes schema drift: one null turns a run's integers into
doubles, and an all-null column has no type at all. Spark infers a directory's schema from one file
and fails on the others. Here the executors read every footer, and each group of files with the same
schema and partition columns is scanned separately.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import from_arrow_type

from cardmill.errors import DatasetError
from cardmill.sources.storage import Location, arrow_file_system
from cardmill.sources.tables import quoted, create_small_table

NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
# Struct column holding the ``file_path`` and ``file_size`` of a row's source file.
FILE = "_file"

_FOOTERS_PER_TASK = 200
# The types Spark uses for unsigned integers, by bit width.
_UNSIGNED_TYPE_MAP = {
    8: ShortType(),
    16: IntegerType(),
    32: LongType(),
    64: DecimalType(20),
}


@dataclass(frozen=True)
class FileGroup:
    """Data ``files``, as relative paths, that share a ``schema`` and partition columns."""

    schema: StructType
    partition_by: tuple[str, ...]
    files: tuple[str, ...]
    rows: int

    @classmethod
    def from_json(cls, data: dict) -> FileGroup:
        schema = StructType.fromJson(data["schema"])
        return cls(schema, tuple(data["partition_by"]), (*data["files"],), data["rows"])

    def to_json(self) -> dict:
        return vars(self) | {"schema": self.schema.jsonValue()}

    def scan(
        self, folder: Location, files: Sequence[str]
    ) -> tuple[DataFrame, dict[str, tuple[Column, DataType]]]:
        """Return a scan of ``files`` and a mapping from column name to expression and type.

        Partition values are read as strings. Names that differ only in case require a
        case-sensitive session, so such files are read in a new one and must be written through it.
        """
        spark = folder.spark
        if _has_case_collisions(self.schema):
            spark = spark.newSession()
            spark.conf.set("spark.sql.caseSensitive", "true")
        read_schema = StructType(
            [field for field in self.schema if field.dataType != NullType()]
        )
        df = spark.read.schema(read_schema).parquet(*escape_glob_paths(folder, files))

        columns = {
            field.name: (F.col(quoted(field.name)), field.dataType)
            for field in read_schema
        }
        path_parts = F.split(get_file_column(df)["file_path"], "/")
        for offset, name in enumerate(reversed(self.partition_by), 2):
            encoded = F.regexp_replace(
                _url_decode(F.element_at(path_parts, -offset)), "^[^=]*=", ""
            )
            columns[name] = (
                F.when(encoded != NULL_PARTITION_VALUE, _url_decode(encoded)),
                StringType(),
            )
        return df, columns


def take_census(folder: Location, files: Sequence[str]) -> list[FileGroup]:
    """Group ``files`` under ``folder`` by schema and partitioning; raise if any is not Parquet.

    Executors open the files through Arrow file systems and read only the footers. The result
    collected to the driver has one entry per file, like the input listing.
    """
    uri = folder.uri

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = arrow_file_system(uri)
        for batch in filter(len, batches):
            footers = [
                _read_footer(fs, f"{root}/{file}") for file in batch["file"].to_pylist()
            ]
            schemas, row_counts = zip(*footers)
            yield pa.record_batch(
                [*batch.columns, pa.array(schemas, pa.string()), row_counts],
                ["file", "folders", "schema", "rows"],
            )

    listing = [
        (file, [name for name, _ in parse_partition_values(file)]) for file in files
    ]
    listing_ddl = "file string, folders array<string>"
    groups = (
        create_small_table(folder.spark, listing, StructType.fromDDL(listing_ddl))
        .repartition(len(files) // _FOOTERS_PER_TASK + 1)
        .mapInArrow(read_footers, f"{listing_ddl}, schema string, rows long")
        .groupBy("schema", "folders")
        .agg(F.sort_array(F.collect_list("file")).alias("files"), F.sum("rows"))
        .collect()
    )
    if invalid := [
        file for group in groups if group.schema is None for file in group.files
    ]:
        raise DatasetError(
            f"Not Parquet: {len(invalid)} files, such as {folder / min(invalid)}"
        )
    return [
        FileGroup(
            StructType.fromJson(json.loads(schema)),
            tuple(partition_by),
            tuple(paths),
            row_count,
        )
        for schema, partition_by, paths, row_count in sorted(groups)
    ]


def parse_partition_values(file: str) -> list[tuple[str, str]]:
    """Return (column, encoded value) for each partition directory in a relative file path."""
    dirs = re.search(r"(?:^|/)((?:[^/=]*=[^/]*/)*)[^/]*$", file)[1].split("/")[:-1]
    return [
        (unquote(name), value) for name, value in (part.split("=", 1) for part in dirs)
    ]


def get_file_column(scan_df: DataFrame) -> Column:
    """Build the :data:`FILE` column for a file scan, even if a data column shadows ``_metadata``."""
    metadata = scan_df.metadataColumn("_metadata")
    fields = [metadata[name].alias(name) for name in ("file_path", "file_size")]
    return F.struct(*fields).alias(FILE)


def escape_glob_paths(folder: Location, entries: Sequence[str]) -> list[str]:
    """Return the paths of ``entries`` under ``folder``, escaping glob characters in each entry."""
    return [
        f"{folder}/" + re.sub(r"[][{}*?\\]", r"\\\g<0>", entry) for entry in entries
    ]


def _read_footer(fs: pa.fs.FileSystem, path: str) -> tuple[str | None, int]:
    with fs.open_input_file(path) as file:
        try:
            footer = pq.read_metadata(file)
        except pa.ArrowInvalid:
            return None, 0
    return (
        _to_spark_type(pa.struct(footer.schema.to_arrow_schema())).json(),
        footer.num_rows,
    )


def _to_spark_type(kind: pa.DataType) -> DataType:
    """Convert an Arrow type to the type Spark reads it as, with all nested fields nullable."""
    if pa.types.is_struct(kind):
        return StructType(
            [StructField(field.name, _to_spark_type(field.type)) for field in kind]
        )
    if pa.types.is_map(kind):
        return MapType(_to_spark_type(kind.key_type), _to_spark_type(kind.item_type))
    if pa.types.is_nested(kind):
        return ArrayType(_to_spark_type(kind.value_type))
    if pa.types.is_unsigned_integer(kind):
        return _UNSIGNED_TYPE_MAP[kind.bit_width]
    return from_arrow_type(kind)


def _has_case_collisions(kind: DataType) -> bool:
    """Return whether any struct has two field names that differ only in case."""
    if isinstance(kind, StructType):
        has_collision = len({name.lower() for name in kind.names}) < len(kind)
        return has_collision or any(
            _has_case_collisions(field.dataType) for field in kind
        )
    return isinstance(kind, ArrayType) and _has_case_collisions(kind.elementType)


def _url_decode(name: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)
