"""Strict JSON parsing and typed accessors for loosely typed fields.

An accessor takes a ``VARIANT`` and a JSON path, and returns null if the path is missing or its
value cannot be converted.

Spark's parsers stop after the first value and ignore trailing content. Input is therefore parsed as
the first element of an array, and accepted only if the second is a *sentinel*: the input's hash.

For duplicate keys the last value wins, and there is no depth or length limit. Parsing runs in the
JVM; only rejected input falls back to :mod:`cardmill.functions.json_rescue`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from cardmill.functions.json_rescue import parse_outline, outline_to_variant
from cardmill.functions.numbers import parse_decimal, parse_digits, parse_integer
from cardmill.functions.readings import TwoPassParser, with_parsed_columns
from cardmill.functions.text import strip, stripped_or_null
from cardmill.plans.evaluation import evaluate_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def trim_json(text: Column | str) -> Column:
    """Trim whitespace around JSON text. Most input starts and ends with braces, so needs no scan."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.startswith("{") & text.endswith("}"), text).otherwise(
        strip(text)
    )


def with_json(
    rows: DataFrame, name: str, text: Column | str, levels: int = 1
) -> DataFrame:
    """Parse ``text`` into the variant column ``name``; null unless it is exactly one JSON value.

    ``levels`` is the number of arrays and objects that the caller's longest path traverses. These
    stay queryable regardless of their siblings or children. Deeper ones do too, unless they
    themselves exceed the JVM parser's limits, in which case they are kept as JSON text.
    """
    return with_parsed_columns(rows, {name: json_parser(text, levels)})


def json_parser(text: Column | str, levels: int) -> TwoPassParser:
    """Build the two-pass parser used by :func:`with_json`."""
    return TwoPassParser(
        lambda rows, name: with_json_within_limits(rows, name, text),
        lambda spark, name: parse_outline(spark, text, F.isnull(name), levels),
        lambda jvm_col, fallback_col: F.coalesce(
            jvm_col, outline_to_variant(fallback_col, levels)
        ),
    )


def with_json_within_limits(
    rows: DataFrame, name: str, text: Column | str
) -> DataFrame:
    """Parse like :func:`with_json` but in the JVM only, for callers with their own fallback."""
    sentinel = F.xxhash64(text)
    wrapped_json = F.concat(
        F.lit("["), trim_json(text), F.lit(","), sentinel, F.lit("]")
    )
    is_valid = F.try_variant_get(name, "$[1]", "long") == sentinel
    parsed_df = rows.withColumn(name, F.try_parse_json(wrapped_json))
    return evaluate_once(parsed_df, name, F.when(is_valid, member(name, "$[0]")))


def with_json_fields(
    rows: DataFrame,
    name: str,
    text: str,
    schema: StructType,
    *,
    otherwise: str | None = None,
    second_reading: bool = True,
) -> DataFrame:
    """Parse selected fields of ``text`` into ``name``; null unless it is exactly one JSON object.

    Other fields are validated but not materialised, which makes this faster than :func:`with_json`.
    Each field of ``schema`` is a variant, or a string that holds non-string values as JSON text.
    ``otherwise`` names an additional column that holds the text as a variant where ``name`` is null.
    If ``second_reading`` is false, no Python runs and text that the JVM rejects counts as invalid.
    """
    variant_col = otherwise or "_whole"
    parsed_df = with_json_fields_jvm_only(rows, name, text, schema)
    fallback = F.col(variant_col).try_cast(parsed_df.schema[name].dataType)
    with_variant = with_json if second_reading else with_json_within_limits
    parsed_df = with_variant(
        parsed_df, variant_col, F.when(F.isnull(name), F.col(text))
    )
    parsed_df = evaluate_once(parsed_df, name, F.coalesce(name, fallback))
    return parsed_df if otherwise else parsed_df.drop(variant_col)


def nullify_non_objects(
    rows: DataFrame, columns: Sequence[str], **others: TwoPassParser
) -> DataFrame:
    """Set each value in ``columns`` to null unless it is exactly one JSON object.

    The fallback parsers of all columns share one Python worker. So do the parsers in ``others``,
    which add their columns from the original values.
    """
    check_cols = {col: f"_{col}_checked" for col in columns}
    parsers = {check: _object_check_parser(col) for col, check in check_cols.items()}
    validated = {
        col: F.when(F.col(check), F.col(col)) for col, check in check_cols.items()
    }
    return (
        with_parsed_columns(rows, parsers | others)
        .withColumns(validated)
        .drop(*check_cols.values())
    )


def _object_check_parser(text: str) -> TwoPassParser:
    """Build a parser that returns true where ``text`` is exactly one JSON object."""
    return TwoPassParser(
        lambda rows, name: with_json_fields_jvm_only(rows, name, text, StructType()),
        lambda spark, name: parse_outline(spark, text, F.isnull(name), levels=0),
        lambda jvm_col, fallback_col: F.isnotnull(jvm_col)
        | F.col(fallback_col)["json"].startswith("{"),
    )


def with_json_fields_jvm_only(
    rows: DataFrame, name: str, text: Column | str, schema: StructType
) -> DataFrame:
    """Parse like :func:`with_json_fields` in the JVM only, for callers with their own fallback."""
    sentinel = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(
        F.lit('{"items":['),
        trim_json(text),
        F.lit(',{"_seal":"'),
        sentinel,
        F.lit('"}]}'),
    )
    item_schema = StructType(list(schema)).add("_seal", "string")
    wrapper_schema = (
        StructType().add("items", ArrayType(item_schema)).add("corrupt", "string")
    )
    is_valid = (
        F.expr(f"IF({name}.corrupt IS NULL, get({name}.items, 1)._seal, NULL)")
        == sentinel
    )
    parsed_df = rows.withColumn(
        name, F.from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS)
    )
    return evaluate_once(parsed_df, name, F.when(is_valid, F.get(f"{name}.items", 0)))


def member(value: Column | str, path: str) -> Column:
    """Return the variant at ``path``."""
    return F.try_variant_get(value, path, "variant")


def elements(value: Column | str, path: str = "$") -> Column:
    """Return the elements of an array as variants."""
    return F.try_variant_get(value, path, "array<variant>")


def members(value: Column | str, path: str = "$") -> Column:
    """Return the fields of an object as a map from name to variant."""
    return F.try_variant_get(value, path, "map<string,variant>")


def is_object(value: Column | str, path: str = "$") -> Column:
    """Check whether the value at ``path`` is an object. Never returns null."""
    return F.isnotnull(F.try_variant_get(value, path, "struct<>"))


def is_present(value: Column | str) -> Column:
    """Check whether a variant is neither SQL null nor JSON null. Never returns null."""
    return F.isnotnull(value) & ~F.is_variant_null(value)


def is_unset(value: Column | str, path: str) -> Column:
    """Check whether a field is missing, null, false, zero or empty. Never returns null."""
    json_text = F.coalesce(F.to_json(member(value, path)), F.lit("null"))
    return json_text.isin("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")


def _variant_type(value: Column | str, path: str) -> Column:
    return F.schema_of_variant(member(value, path))


def as_text(value: Column | str, path: str) -> Column:
    """Extract a string unchanged, or any other non-null value as JSON text."""
    return F.try_variant_get(value, path, "string")


def as_string(value: Column | str, path: str = "$") -> Column:
    """Extract a string unchanged; other types return null."""
    return F.when(_variant_type(value, path) == "STRING", as_text(value, path))


def as_label(value: Column | str, path: str) -> Column:
    """Extract a trimmed, non-blank string, or an integer as a string."""
    is_label = _variant_type(value, path).isin("STRING", "BIGINT")
    return F.when(is_label, stripped_or_null(as_text(value, path)))


def _number_or_quoted(
    value: Column | str, path: str, dtype: str, parsed_string: Column
) -> Column:
    value_type = _variant_type(value, path)
    number = F.try_variant_get(value, path, dtype)
    return F.when(value_type == "STRING", parsed_string).when(
        value_type != "BOOLEAN", number
    )


def as_double(value: Column | str, path: str) -> Column:
    """Extract a number or numeric string as a double."""
    return _number_or_quoted(value, path, "double", parse_decimal(as_text(value, path)))


def as_integer(value: Column | str, path: str = "$") -> Column:
    """Truncate a number or parse an integer string: 9.5 returns 9 and ``"9.5"`` returns null."""
    return _number_or_quoted(value, path, "long", parse_integer(as_text(value, path)))


def as_truncated(value: Column | str, path: str) -> Column:
    """Truncate a number or numeric string toward zero: both 9.5 and ``"9.5"`` return 9."""
    text = as_text(value, path)
    parsed_string = F.coalesce(
        parse_integer(text), parse_decimal(text).try_cast("long")
    )
    return _number_or_quoted(value, path, "long", parsed_string)


def as_identifier(value: Column | str, path: str = "$") -> Column:
    """Extract an integer or digit string as a long; padded strings and fractions return null."""
    value_type = _variant_type(value, path)
    return F.when(value_type == "BIGINT", F.try_variant_get(value, path, "long")).when(
        value_type == "STRING", parse_digits(as_text(value, path))
    )
