"""Read and write line-delimited text files in any encoding, preserving line order."""

import codecs
import json
import re
from collections.abc import Iterable
from urllib.parse import unquote

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardmill.errors import ConfigurationError, InputError
from cardmill.plans.evaluation import observe_metrics
from cardmill.sources.one_file import concat_part_files
from cardmill.sources.storage import Location, PathLike, replacing, working_folder
from cardmill.sources.tables import create_small_table

UTF_8 = "utf-8"

# Encodings whose endianness is given by a byte order mark (BOM) at the start of the file.
_BOM_ENCODINGS = ("utf-16", "utf-32")


def read_lines(spark: SparkSession, path: PathLike, encoding: str = UTF_8) -> DataFrame:
    """Read a file, directory or glob into the columns ``line``, ``file`` and the sort key ``seq``.

    Files are ordered by a natural sort of their paths, so ``part-9`` precedes ``part-10``.
    Lines are split on line feeds; a preceding carriage return is preserved.
    """
    encoding = canonical_encoding(encoding)
    try:
        if encoding in _BOM_ENCODINGS:
            encoding += _detect_byte_order(spark, path)
        text_df = spark.read.text(str(path), lineSep=_line_feed(encoding))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise InputError(f"Input not found: {path}") from None
    lines = with_line_order(select_lines(text_df), text_df.inputFiles())
    return (
        lines
        if encoding == UTF_8
        else lines.withColumn("line", _decode_column("line", encoding))
    )


def select_lines(text_df: DataFrame) -> DataFrame:
    """Select each line with its source file and split offset from a batch or streaming scan."""
    return text_df.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("line"),
    )


def with_line_order(lines: DataFrame, files: Iterable[str]) -> DataFrame:
    """Add a ``seq`` column that sorts the output of :func:`select_lines` in file order.

    ``files`` is the listing used to plan the scan, so it is small enough to broadcast. A single
    task reads each split sequentially, so its row counter orders the lines within the split. Must
    be called before any shuffle.
    """

    def natural_sort_key(path: str) -> tuple[list, str]:
        parts = re.split(r"([0-9]+)", path)
        return [
            int(part) if index % 2 else part for index, part in enumerate(parts)
        ], path

    # Normalize URIs: the listing includes an empty authority (":///"), but the scan may omit it.
    paths = sorted({path.replace(":///", ":/") for path in files}, key=natural_sort_key)
    indexed_df = lines.withColumn("counter", F.monotonically_increasing_id())
    rank = F.lit(0)
    if len(paths) > 1:
        schema = StructType.fromDDL("_rank int, _path string")
        ranks = F.broadcast(
            create_small_table(lines.sparkSession, list(enumerate(paths)), schema)
        )
        indexed_df = indexed_df.join(
            ranks, F.expr("replace(file, ':///', ':/') = _path"), "left"
        )
        rank = F.coalesce(
            "_rank", F.raise_error(F.concat(F.lit("Not in the listing: "), "file"))
        )
    seq = F.struct(rank.alias("file"), "split", "counter")
    return indexed_df.withColumn("seq", seq).drop("_rank", "_path", "split", "counter")


def write_lines(
    lines: DataFrame, path: PathLike, encoding: str = UTF_8, *, one_file: bool = False
) -> int:
    """Overwrite the directory ``path`` with a one-column DataFrame as text; return the line count.

    Row order is preserved. Characters the encoding cannot represent are written as JSON escapes.
    With ``one_file``, the part files are concatenated into a single file at ``path``; see
    :mod:`cardmill.sources.one_file`.
    """
    encoding = canonical_encoding(encoding)
    if encoding in _BOM_ENCODINGS:
        encoding += "-le"
    if encoding != UTF_8:
        lines = lines.select(_encode_column(lines.columns[0], encoding))
    lines, metrics = observe_metrics(lines, lines=F.count("*"))
    with replacing(Location(lines.sparkSession, path)) as target:
        if one_file:
            with working_folder(target.spark, inside=target.parent) as work_dir:
                lines.write.text(str(work_dir / "parts"), lineSep=_line_feed(encoding))
                concat_part_files(work_dir / "parts", work_dir / "joined")
                (work_dir / "joined").move_to(target)
        else:
            lines.write.text(str(target), lineSep=_line_feed(encoding))
    return metrics.get["lines"]


def canonical_encoding(encoding: str) -> str:
    """Return Python's canonical name for an encoding; raise ``ConfigurationError`` if unknown."""
    try:
        return codecs.lookup(encoding).name.removesuffix("-sig")
    except LookupError:
        raise ConfigurationError(f"Unknown encoding: {encoding}") from None


def _detect_byte_order(spark: SparkSession, path: PathLike) -> str:
    files = sorted(spark.read.text(str(path)).inputFiles())
    header = Location(spark, unquote(files[0])).read_bytes(4) if files else b""
    return (
        "-be"
        if header.startswith((codecs.BOM_UTF16_BE, codecs.BOM_UTF32_BE))
        else "-le"
    )


def _line_feed(encoding: str) -> str:
    return "\n".encode(encoding).decode("ascii")


# Spark's text source does not validate bytes, so other encodings pass through it unchanged and
# are converted in Arrow batches.


def _decode_column(col_name: str, encoding: str) -> Column:
    @F.arrow_udf("string")
    def decode(lines: pa.Array) -> pa.Array:
        texts = (line.decode(encoding, "replace") for line in lines.to_pylist())
        return pa.array(
            [text.removeprefix("\N{BYTE ORDER MARK}") for text in texts], pa.string()
        )

    return decode(F.col(col_name).cast("binary"))


def _encode_column(col_name: str, encoding: str) -> Column:
    def json_escape(error: UnicodeEncodeError) -> tuple[str, int]:
        return json.dumps(error.object[error.start : error.end])[1:-1], error.end

    @F.arrow_udf("binary")
    def encode(lines: pa.Array) -> pa.Array:
        codecs.register_error("json_escape", json_escape)
        encoded = [line.encode(encoding, "json_escape") for line in lines.to_pylist()]
        return pa.array(encoded, pa.binary())

    return encode(col_name).cast("string")
