"""Read and write product id files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.errors import InputError
from cardmill.functions.text import is_blank
from cardmill.plans.ordering import with_position
from cardmill.sources.lines import UTF_8, read_lines, write_lines
from cardmill.sources.storage import PathLike


def read_id_lines(
    spark: SparkSession, path: PathLike, encoding: str = UTF_8
) -> DataFrame:
    """Read the non-blank lines of an id file as ``line`` and a 1-based ``line_no``.

    Raises if the file is missing or contains only blank lines.
    """
    lines_df = (
        with_position(read_lines(spark, path, encoding), ["seq"])
        .filter(~is_blank("line"))
        .select((F.col("position") + 1).alias("line_no"), "line")
    )
    if lines_df.isEmpty():
        raise InputError(f"No ids in {path}")
    return lines_df


def write_id_list(
    ids: DataFrame, path: PathLike, column: str = "nm_id", *, one_file: bool = False
) -> int:
    """Overwrite ``path`` with one id per line and return the line count.

    The output is a directory, or a single file with ``one_file``.
    """
    return write_lines(
        ids.select(F.col(column).cast("string")), path, one_file=one_file
    )


def export_ids(
    ids: DataFrame, path: PathLike, *, as_array: bool = False, one_file: bool = False
) -> DataFrame:
    """Write the distinct ``id`` values in numeric order and return them with their ``position``.

    The output is JSONL by default, or one JSON array with ``as_array``. Either way, tasks write in
    parallel, and concatenating the part files in order (``cat part-*``) gives the full document.
    With ``one_file``, the parts are then merged into a single file at ``path``.
    """
    ranked_df = with_position(ids.select("id").dropna().distinct(), ["id"])
    lines_df = (
        _to_json_array_lines(ranked_df)
        if as_array
        else ranked_df.select(F.col("id").cast("string"))
    )
    write_lines(lines_df, path, one_file=one_file)
    return ranked_df


def read_exported_ids(spark: SparkSession, path: PathLike) -> DataFrame:
    """Read each ``id`` and its ``position`` from a JSONL or JSON array export.

    Unlike a JSON reader, this splits one large array across tasks at its line breaks. An element
    that is not a 64-bit integer fails the job.
    """
    element = F.col("element")
    parsed_id = F.col("element").try_cast("long")
    invalid_id_error = F.raise_error(
        F.format_string("Not an id in %s: %s", "file", element)
    )
    elements = F.regexp_extract_all("line", F.lit(r"[^\[\],\s]+"), 0)
    ids = (
        read_lines(spark, path)
        .select("seq", "file", F.posexplode(elements).alias("place", "element"))
        .select("seq", "place", F.coalesce(parsed_id, invalid_id_error).alias("id"))
    )
    return with_position(ids, ["seq", "place"]).select("id", "position")


def _to_json_array_lines(ranked_df: DataFrame) -> DataFrame:
    count = ranked_df.count()
    if not count:
        return ranked_df.sparkSession.range(1, numPartitions=1).select(F.lit("[]"))
    prefix = F.when(F.col("position") == 0, "[").otherwise(" ")
    suffix = F.when(F.col("position") == count - 1, "]").otherwise(",")
    return ranked_df.select(F.concat(prefix, F.col("id").cast("string"), suffix))
