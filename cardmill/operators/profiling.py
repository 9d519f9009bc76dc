"""Profile payload structure to detect schema drift in a source."""

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.functions.json_walk import (
    extract_typed_paths,
    replace_unpaired_surrogates,
)
from cardmill.schemas import SOURCES

_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_NUMBER = r"(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+(?![0-9.eE])"
# Each pattern is anchored to its previous match and captures the text up to the next value. It
# never matches inside an object key, and leaves malformed JSON unchanged from the error onward.
_TO_NEXT_STRING_VALUE = rf'\G((?:[^"]++|{_STRING}(?=\s*+:))*+){_STRING}'
_TO_NEXT_NUMBER = rf'\G((?:[^"0-9]++|{_STRING})*+){_NUMBER}'

_PATH_COUNTS = pa.list_(
    pa.struct({"path": pa.string(), "json_type": pa.string(), "n": pa.int64()})
)


def profile_payload_paths(payloads: DataFrame) -> DataFrame:
    """Return occurrence count, payload count and first payload id per source, JSON path and type.

    Payloads that differ only in their values are grouped first, so each distinct structure is
    traversed only once.
    """
    stack_args = ", ".join(f"'{source}', {source}" for source in SOURCES)
    shapes = (
        payloads.selectExpr(
            "payload_id", f"stack({len(SOURCES)}, {stack_args}) AS (source, text)"
        )
        .dropna()
        .groupBy("source", _mask_values("text").alias("shape"))
        .agg(F.count("*").alias("payloads"), F.min("payload_id").alias("payload_id"))
    )
    return (
        shapes.select(
            "source", "payloads", "payload_id", F.inline_outer(_path_counts("shape"))
        )
        .groupBy("source", "path", "json_type")
        .agg(
            F.sum(F.col("n") * F.col("payloads")).alias("occurrences"),
            F.sum("payloads").alias("payloads"),
            F.min("payload_id").alias("first_payload_id"),
        )
    )


def _mask_values(column: str) -> Column:
    """Replace every JSON string value with an empty string and every number with 0."""
    without_strings = F.regexp_replace(column, _TO_NEXT_STRING_VALUE, '$1""')
    return F.regexp_replace(without_strings, _TO_NEXT_NUMBER, r"$1\0")


def _path_counts(column: str) -> Column:
    def count_paths(document: str) -> list[tuple[str, str, int]]:
        counts = Counter(extract_typed_paths(document))
        return [
            (replace_unpaired_surrogates(path), kind, n)
            for (path, kind), n in counts.items()
        ]

    @F.arrow_udf("array<struct<path:string,json_type:string,n:long>>")
    def path_counts(documents: pa.Array) -> pa.Array:
        return pa.array(
            map(count_paths, documents.to_pylist()), _PATH_COUNTS, size=len(documents)
        )

    return path_counts(column)
