"""The JSONL feed passed from extraction to loading, with one product record per line."""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from cardmill.errors import InputError
from cardmill.functions import json_values as J
from cardmill.functions.numbers import parse_decimal, parse_whole_number
from cardmill.functions.text import is_blank
from cardmill.schemas import PRODUCT, PRODUCT_FIELDS, SOURCES
from cardmill.sources.lines import (
    UTF_8,
    read_lines,
    select_lines,
    with_line_order,
    write_lines,
)
from cardmill.sources.storage import Location, PathLike

RUN_ID_COLUMN = "run_id"
DONE_SUFFIX = ".done"
UNREADABLE_ERRORS = ("malformed", "not_object")

_RUN_NAME_PATTERN = r"(?:.*/|^)run(?:_id)?[-_=](-?[0-9]+)"
# Maps each declared type to the raw type extracted from the JSON and the parser applied to it.
_FIELD_PARSERS = {
    LongType(): (StringType(), parse_whole_number),
    DoubleType(): (StringType(), parse_decimal),
    StringType(): (VariantType(), J.as_string),
}
# `sources` is serialized between the string fields and the numeric fields.
_PAYLOAD_INSERT_INDEX = PRODUCT_FIELDS.index("price")


def read_jsonl(spark: SparkSession, path: PathLike) -> DataFrame:
    """Read every line of a UTF-8 feed, with line order in ``seq``; see :func:`parse_feed`."""
    return parse_feed(read_lines(spark, path))


def read_runs(spark: SparkSession, *paths: PathLike) -> DataFrame:
    """Read a landing directory or specific runs as lines, with ``run_id`` and line order ``seq``.

    A run is a file or a directory of files with a name such as ``run-7.jsonl`` or ``run_id=7``.
    """
    lines_df = scan_runs(spark.read, [str(path) for path in paths])
    return with_line_order(lines_df, lines_df.inputFiles())


def list_landed_runs(landing_dir: Location) -> dict[int, list[Location]]:
    """Return the files and directories in ``landing_dir``, grouped by run id."""
    runs = defaultdict(list)
    for run_id, entry in _iter_run_entries(landing_dir):
        if not entry.name.endswith(DONE_SUFFIX):
            runs[run_id].append(entry)
    return dict(runs)


def list_done_markers(landing_dir: Location) -> dict[int, Location]:
    """Return the completion markers in ``landing_dir``, such as ``run-7.done``, by run id."""
    entries = _iter_run_entries(landing_dir)
    return {
        run_id: entry for run_id, entry in entries if entry.name.endswith(DONE_SUFFIX)
    }


def _iter_run_entries(landing_dir: Location) -> Iterator[tuple[int, Location]]:
    if not landing_dir.exists():
        raise InputError(f"Input not found: {landing_dir}")
    for entry in landing_dir.children():
        if match := re.match(_RUN_NAME_PATTERN, entry.name):
            yield int(match[1]), entry
        elif not entry.name.startswith(("_", ".")):
            raise InputError(f"No run number in the name of {entry}")


def scan_runs(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    """Build the scan used by :func:`read_runs`, from either a batch or a streaming reader."""
    lines_df = select_lines(reader.text(paths, lineSep="\n", recursiveFileLookup=True))
    run_id = F.regexp_extract(
        F.substring_index("file", "/", -2), _RUN_NAME_PATTERN, 1
    ).try_cast("long")
    missing_id_error = F.raise_error(
        F.concat(F.lit("No run number in the name of "), "file")
    )
    return lines_df.withColumn(RUN_ID_COLUMN, F.coalesce(run_id, missing_id_error))


def parse_feed(
    lines_df: DataFrame,
    fields: Sequence[str] = PRODUCT_FIELDS,
    *,
    second_reading: bool = True,
) -> DataFrame:
    """Parse the product ``fields`` from each ``line``, setting ``fault`` if it isn't a JSON object.

    Quoted numbers are parsed as numbers, and missing or mistyped fields are null. ``fault`` is
    blank, malformed or not_object. With the fallback parser (``second_reading``) disabled, any line
    that the JVM parser rejects is malformed.
    """
    record = F.col("_record")
    parsers = {name: _FIELD_PARSERS[PRODUCT[name].dataType] for name in fields}
    raw_fields = [
        StructField(name, raw_type) for name, (raw_type, _) in parsers.items()
    ]
    parsed_cols = [
        parse(record[name]).alias(name) for name, (_, parse) in parsers.items()
    ]

    parsed_df = J.with_json_fields(
        lines_df,
        "_record",
        "line",
        StructType(raw_fields),
        otherwise="_other",
        second_reading=second_reading,
    )
    parse_error = (
        F.when(F.isnotnull("_record"), None)
        .when(F.isnotnull("_other"), "not_object")
        .when(is_blank("line"), "blank")
        .otherwise("malformed")
    )
    return parsed_df.select(*lines_df.columns, *parsed_cols, parse_error.alias("fault"))


def write_jsonl(
    df: DataFrame, path: PathLike, encoding: str = UTF_8, *, one_file: bool = False
) -> int:
    """Overwrite ``path`` with one :func:`to_feed_line` per row and return the line count.

    The output is a directory, or a single file with ``one_file``.
    """
    return write_lines(
        df.select(to_feed_line().alias("line")), path, encoding, one_file=one_file
    )


def to_feed_line() -> Column:
    """Serialize a row's product fields and three payload columns as one line of JSON.

    Null fields and non-ASCII text are preserved. The payloads, which must be JSON, are inserted
    under ``sources`` as raw text, because their key order determines which description is found.
    """
    payloads = F.zip_with(F.lit(list(SOURCES)), F.array(*SOURCES), _json_member)
    return F.concat(
        F.lit("{"),
        _json_members(PRODUCT_FIELDS[:_PAYLOAD_INSERT_INDEX]),
        F.lit(',"sources":{'),
        F.array_join(payloads, ","),
        F.lit("},"),
        _json_members(PRODUCT_FIELDS[_PAYLOAD_INSERT_INDEX:]),
        F.lit("}"),
    )


def _json_members(names: Sequence[str]) -> Column:
    return F.btrim(
        F.to_json(F.struct(*names), {"ignoreNullFields": "false"}), F.lit("{}")
    )


def _json_member(name: Column, payload: Column) -> Column:
    # Unescaped line breaks in JSON can only be formatting, so they are safe to remove.
    single_line = F.replace(F.replace(J.trim_json(payload), F.lit("\n")), F.lit("\r"))
    return F.concat(F.lit('"'), name, F.lit('":'), F.coalesce(single_line, F.lit("{}")))
