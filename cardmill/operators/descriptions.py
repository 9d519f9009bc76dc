"""Extract text from JSON payloads with varying schemas.

Most text is at the top level of its payload and is extracted in the JVM. The remaining payloads
are sent to a Python UDF for a nested search only if they might contain one of the target keys.
"""

import operator
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VariantType

from cardmill.functions.json_values import as_string, with_json_fields_jvm_only
from cardmill.functions.json_walk import decode_or_none, first_text
from cardmill.functions.readings import TwoPassParser, with_parsed_columns
from cardmill.functions.text import is_blank
from cardmill.schemas import CONTENT, INFO

# The keys that hold a description in a content payload, and the arrays under its `data` that
# hold product entries, both in priority order.
CONTENT_TEXT_KEYS = ("description", "descriptionText", "description_html", "text")
CONTENT_ARRAY_KEYS = ("products", "cards", "list")

_DESCRIPTION = "description"
_MATCH_TYPE = pa.struct({"label": pa.string(), "text": pa.string()})

TextFinder = Callable[[Any], tuple[str, str] | None]


def with_nested_text(rows: DataFrame, column: str, names: Sequence[str]) -> DataFrame:
    """Add the first non-blank text under any of ``names`` as ``found``, and its key as ``member``.

    An object's own keys are checked first, in the order of ``names``; then its values are searched
    depth-first, in document order. The text is not stripped, and there is no depth limit.
    """
    search = partial(first_text, names=tuple(names))
    parsed = with_parsed_columns(
        rows, {"_find": _find(F.col(column), names, names[0], search)}
    )
    columns = {"member": F.col("_find.label"), "found": F.col("_find.text")}
    return parsed.withColumns(columns).drop("_find")


def with_info_description(rows: DataFrame) -> DataFrame:
    """Add the info card's ``description`` field, whether top-level or nested."""
    parsed = with_parsed_columns(rows, {"_find": info_extractor()})
    return parsed.withColumn(_DESCRIPTION, F.col("_find.text")).drop("_find")


def with_content_description(
    rows: DataFrame, output_column: str = _DESCRIPTION
) -> DataFrame:
    """Add the description from the content payload, and the ``tier`` in which it was found.

    The tiers are (1) the top-level ``description``, (2) the product entries under ``data``,
    (3) the rest of ``data``, and (4) the rest of the payload.
    """
    parsed = with_parsed_columns(rows, {"_find": content_extractor(F.lit(True))})
    columns = {
        output_column: F.col("_find.text"),
        "tier": F.col("_find.label").cast("int"),
    }
    return parsed.withColumns(columns).drop("_find")


def with_description(rows: DataFrame) -> DataFrame:
    """Add ``description`` from the info card, falling back to the content payload."""
    parsers = {
        "_info": info_extractor(),
        "_content": content_extractor(F.isnull("_info")),
    }
    description = F.coalesce("_info.text", "_content.text")
    return (
        with_parsed_columns(rows, parsers)
        .withColumn(_DESCRIPTION, description)
        .drop(*parsers)
    )


def info_extractor() -> TwoPassParser:
    """Build a parser that produces a struct whose ``text`` is the info card's description."""
    return _find(F.col(INFO), [_DESCRIPTION], _DESCRIPTION, _search_info)


def content_extractor(condition: Column) -> TwoPassParser:
    """Like :func:`info_extractor`, but for the content payload of rows matching ``condition``."""
    return _find(
        F.when(condition, F.col(CONTENT)), CONTENT_TEXT_KEYS, "1", _search_content
    )


def _search_info(document: Any) -> tuple[str, str] | None:
    return first_text(document, [_DESCRIPTION]) if type(document) is dict else None


def _search_content(document: Any) -> tuple[str, str] | None:
    matches = (
        (tier, first_text(scope, CONTENT_TEXT_KEYS))
        for tier, scope in _content_tiers(document)
    )
    return next(((tier, match[1]) for tier, match in matches if match), None)


def _content_tiers(document: Any) -> Iterator[tuple[str, Any]]:
    """Yield the ``(tier, scope)`` pairs to search in a content payload, narrowest first."""

    def typed_or_empty(expected_type: type, value: Any) -> Any:
        return value if type(value) is expected_type else expected_type()

    payload = typed_or_empty(dict, document)
    data = typed_or_empty(dict, payload.get("data"))
    yield "1", {_DESCRIPTION: typed_or_empty(str, payload.get(_DESCRIPTION))}
    for key in CONTENT_ARRAY_KEYS:
        yield "2", [
            typed_or_empty(dict, entry) for entry in typed_or_empty(list, data.get(key))
        ]
    yield "3", data
    yield "4", payload


def _find(
    payload: Column, names: Sequence[str], top_label: str, search: TextFinder
) -> TwoPassParser:
    """Build a parser for the ``label`` and ``text`` that ``search`` finds in the JSON ``payload``.

    Non-blank text under the top-level key ``names[0]`` short-circuits the search and is labeled
    ``top_label``.
    """

    @F.arrow_udf("label string, text string")
    def search_nested(payloads: pa.Array) -> pa.Array:
        matches = [
            search(decode_or_none(text)) if text else None
            for text in payloads.to_pylist()
        ]
        return pa.array(matches, _MATCH_TYPE)

    # This prefilter is safe: a key appears in raw JSON either verbatim or with backslash escapes.
    may_contain_key = reduce(
        operator.or_, (F.contains(payload, F.lit(token)) for token in (*names, "\\"))
    )
    candidate = F.when(may_contain_key, payload)
    top_level_schema = StructType().add(names[0], VariantType())

    def parse_top_level(rows: DataFrame, name: str) -> DataFrame:
        match = F.struct(F.lit(top_label).alias("label"), F.col(name).alias("text"))
        return (
            with_json_fields_jvm_only(rows, name, candidate, top_level_schema)
            .withColumn(name, as_string(F.col(name)[names[0]]))
            .withColumn(name, F.when(~is_blank(name), match))
        )

    return TwoPassParser(
        parse_top_level,
        lambda _, name: search_nested(F.when(F.isnull(name), candidate)),
    )
