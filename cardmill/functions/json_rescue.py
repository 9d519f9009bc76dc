"""Python fallback parser for potentially valid JSON that the JVM parser rejects.

The JVM parser fails at 1,000 nesting levels, 1,000 digits, keys of 50,000 characters and strings of
20 million, and on duplicate keys unless the session allows them. Such input is decoded in Python
and returned as a typed *outline*: the keys and items of its top levels, with strings unchanged and
other values as JSON with deduplicated keys. Spark built-ins then convert the outline to a variant.
"""

import json
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cardmill.functions.json_walk import decode, replace_unpaired_surrogates
from cardmill.session import DUPLICATE_KEYS_SETTING

# Input shorter than this cannot reach any JVM parser limit.
_MIN_PARSER_LIMIT = 1_000
# The closing quote is optional, so matching never restarts inside a truncated string.
_NON_BRACKET_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"?|[^\[\]{}"]++'


def may_be_json(spark: SparkSession, rejected_text: Column | str) -> Column:
    """Check whether the fallback parser might accept text that the JVM parser rejected.

    The check runs in the JVM. It excludes truncated text and text too short to hit a parser limit.
    """
    brackets = F.regexp_replace(rejected_text, _NON_BRACKET_PATTERN, "")
    is_balanced = F.length(F.translate(brackets, "]}", "")) * 2 == F.length(brackets)
    return _may_exceed_parser_limit(spark, rejected_text) & is_balanced


def _may_exceed_parser_limit(spark: SparkSession, text: Column | str) -> Column:
    """Check whether ``text`` may hit a limit; always true if the session rejects duplicate keys."""
    allows_duplicate_keys = spark.conf.get(DUPLICATE_KEYS_SETTING) == "true"
    return (
        F.octet_length(text) >= _MIN_PARSER_LIMIT
        if allows_duplicate_keys
        else F.lit(True)
    )


def parse_outline(
    spark: SparkSession, text: Column | str, rejected: Column, levels: int
) -> Column:
    """Parse ``text`` into an outline for rows that were ``rejected`` but contain valid JSON.

    Rows that do not need the fallback pass null to the UDF. An outline holds a ``string``, the
    ``items`` of an array, the ``names`` and ``items`` of an object, or any non-string value as
    ``json``. Items are themselves outlines, nested up to ``levels`` deep.
    """
    leaf_fields = {"string": pa.string(), "json": pa.string()}
    dtype = pa.struct(leaf_fields)
    for _ in range(levels):
        dtype = pa.struct(
            leaf_fields | {"names": pa.list_(pa.string()), "items": pa.list_(dtype)}
        )

    @F.arrow_udf(from_arrow_type(dtype))
    def reparse_json(texts: pa.Array) -> pa.Array:
        if texts.null_count == len(texts):
            return pa.nulls(len(texts), dtype)
        return pa.array(
            [_try_parse_outline(text, levels) for text in texts.to_pylist()], dtype
        )

    rejected &= _may_exceed_parser_limit(spark, text)
    return reparse_json(
        F.when(rejected, F.col(text) if isinstance(text, str) else text)
    )


def outline_to_variant(outline_column: str, levels: int) -> Column:
    """Convert a :func:`parse_outline` result of depth ``levels`` to a variant.

    No data is dropped. A deeper array or object that itself exceeds the parser's limits becomes a
    single-element array containing its JSON text.
    """

    def build_sql(node: str, levels: int) -> str:
        candidates = [
            f"try_parse_json({node}.json)",
            f"CAST({node}.string AS variant)",
            f"if({node}.json IS NULL, NULL, to_variant_object(array({node}.json)))",
        ]
        if levels:
            items = f"transform({node}.items, item{levels} -> {build_sql(f'item{levels}', levels - 1)})"
            as_object = f"to_variant_object(map_from_arrays({node}.names, items))"
            container = (
                f"if({node}.names IS NULL, to_variant_object(items), {as_object})"
            )
            candidates.append(f"transform(array({items}), items -> {container})[0]")
        return f"coalesce({', '.join(candidates)})"

    return F.when(
        F.isnotnull(outline_column), F.expr(build_sql(outline_column, levels))
    )


class _RawJson(str):
    """A serialised JSON fragment, as opposed to a decoded string value."""


def _number(written: str) -> _RawJson:
    """Return a numeric literal unchanged or, if too long, as the double Spark would parse it to."""
    if len(written) < _MIN_PARSER_LIMIT:
        return _RawJson(written)
    return _RawJson(f"{float(written):.17e}".replace("inf", "1e999"))


def _try_parse_outline(text: str | None, levels: int) -> dict | None:
    try:
        return (
            None
            if text is None
            else _build_outline(decode(text, parse_number=_number), levels)
        )
    except ValueError:
        return None


def _build_outline(value: Any, levels: int) -> dict:
    if type(value) is str:
        return {"string": replace_unpaired_surrogates(value)}
    if levels and type(value) is dict:
        fields = {
            replace_unpaired_surrogates(name): _build_outline(item, levels - 1)
            for name, item in value.items()
        }
        return {"names": list(fields), "items": list(fields.values())}
    if levels and type(value) is list:
        return {"items": [_build_outline(item, levels - 1) for item in value]}
    return {"json": "".join(_pieces(value))}


def _pieces(value: Any) -> Iterator[str]:
    """Serialise a value as JSON fragments. Unlike ``json.dumps``, this has no depth limit."""
    stack = [value]
    while stack:
        match stack.pop():
            case _RawJson() as fragment:
                yield fragment
            case list() | dict() as container if container:
                is_dict = type(container) is dict
                stack.append(_RawJson("}" if is_dict else "]"))
                for index, item in reversed(list(enumerate(container))):
                    prefix = "," if index else "{" if is_dict else "["
                    prefix += f"{json.dumps(item)}:" if is_dict else ""
                    stack += [container[item] if is_dict else item, _RawJson(prefix)]
            case other:
                yield json.dumps(other)
