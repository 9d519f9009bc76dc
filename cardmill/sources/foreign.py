"""Read externally written files with mismatched types, and report lossy conversions.

Each file group is a single scan with conversions as column expressions, so no rows are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NullType, StringType, StructField, StructType

from cardmill.functions.conversions import (
    CONVERSION_ERRORS,
    conversion_error,
    converted,
)
from cardmill.sources.footers import FileGroup, get_file_column
from cardmill.sources.layout import Layout
from cardmill.sources.storage import Location, scratch_folder
from cardmill.sources.tables import write_table

UNCONVERTED_SCHEMA = "id long, column string, stored_type string, value string, fault string, file string"
TYPE_PROFILE_SCHEMA = (
    "column string, stored_type string, read_type string, files long, rows long, filled long, "
    + ", ".join(f"{error} long" for error in CONVERSION_ERRORS)
)


class ConvertingScan:
    """Reads ``files`` from one file ``group`` and converts them to the schema of ``layout``."""

    def __init__(
        self, folder: Location, group: FileGroup, files: Sequence[str], layout: Layout
    ):
        self._spark = folder.spark
        self._schema = layout.schema
        self._files = len(files)
        self._scan, stored_cols = group.scan(folder, files)
        self._stored = {
            layout.column_for(name).name: col for name, col in stored_cols.items()
        }

    def rows(self) -> DataFrame:
        """Return the rows converted to the layout's schema, plus the ``_file`` column."""
        columns = [self._converted(field) for field in self._schema]
        return self._in_own_session(
            self._scan.select(*columns, get_file_column(self._scan))
        )

    def unconverted(self) -> DataFrame:
        """Return one :data:`UNCONVERTED_SCHEMA` row per value with a conversion error.

        ``value`` is the stored value as text. Only the id and columns whose types differ are read.
        """

        def build_error_entry(field: StructField) -> Column:
            (value, dtype), error = self._as_stored(field), self._fault(field)
            labels = F.lit(field.name), F.lit(dtype.simpleString())
            return F.when(
                error.isNotNull(), F.array(*labels, _as_text(value, dtype), error)
            )

        errors = F.explode(
            F.array_compact(F.array(*map(build_error_entry, self._schema)))
        )
        file_col = get_file_column(self._scan)["file_path"].alias("file")
        errors_df = self._scan.select(
            self._converted(self._schema["id"]), file_col, errors.alias("of")
        )
        errors_df = errors_df.select("id", *[F.col("of")[i] for i in range(4)], "file")
        return self._in_own_session(
            errors_df.toDF(*StructType.fromDDL(UNCONVERTED_SCHEMA).names)
        )

    def profile(self) -> DataFrame:
        """Return one :data:`TYPE_PROFILE_SCHEMA` row per column; missing columns are ``void``."""

        def build_column_stats(field: StructField) -> Column:
            value, dtype = self._as_stored(field)
            labels = field.name, dtype.simpleString(), field.dataType.simpleString()
            error_counts = [
                F.count_if(self._fault(field) == error) for error in CONVERSION_ERRORS
            ]
            totals = F.lit(self._files), F.count("*"), F.count(value)
            return F.struct(*map(F.lit, labels), *totals, *error_counts).cast(
                f"struct<{TYPE_PROFILE_SCHEMA}>"
            )

        stats_df = self._scan.agg(
            F.array(*map(build_column_stats, self._schema)).alias("columns")
        )
        return self._in_own_session(stats_df.select(F.inline("columns")))

    def _as_stored(self, field: StructField) -> tuple[Column, DataType]:
        return self._stored.get(field.name, (F.lit(None), NullType()))

    def _converted(self, field: StructField) -> Column:
        return converted(*self._as_stored(field), field.dataType).alias(field.name)

    def _fault(self, field: StructField) -> Column:
        return conversion_error(*self._as_stored(field), field.dataType)

    def _in_own_session(self, df: DataFrame) -> DataFrame:
        """Return ``df`` in the dataset's session, copying it through temporary files if needed.

        A file group with names that differ only in case is scanned in a separate session.
        """
        if df.sparkSession is self._spark:
            return df
        write_table(df, temp_dir := scratch_folder(self._spark, "converted"))
        return self._spark.read.schema(df.schema).parquet(str(temp_dir))


def _as_text(value: Column, dtype: DataType) -> Column:
    return F.make_valid_utf8(converted(value, dtype, StringType()))
