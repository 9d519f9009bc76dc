"""Losslessly preserve a feed's extra fields: those not declared in the schema.

The most frequent fields get typed columns, named by
:func:`cardmill.sources.layout.build_extra_field`. The ``overflow`` map stores the original JSON
text of every field that cannot round-trip through a typed column:

* a field with no column, or whose value the column cannot represent exactly;
* an explicit null, which a column cannot distinguish from a missing field;
* an object missing some of its column's struct fields. It is also stored in the column, with
  nulls for those fields.

A field was therefore present in the input line if and only if it is in the overflow map or its
column is not null.
"""

from collections.abc import Iterator, Sequence
from decimal import Decimal
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    FractionalType,
    LongType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_type

from cardmill.functions import json_values as J
from cardmill.functions.json_walk import (
    replace_unpaired_surrogates,
    parse_fields_with_raw_text,
)
from cardmill.schemas import RAW_DATASET
from cardmill.sources.layout import OVERFLOW_FIELD, build_extra_field, member_of
from cardmill.sources.tables import conform_to_schema, quoted

# Wide schemas slow Parquet down, so fields beyond this limit are stored in the overflow map.
TYPED_COLUMNS = 200

_CHUNK_CHARACTERS = 2**17
_DECLARED_FIELDS = (*RAW_DATASET.names, "sources")
# A JSON value's first character identifies its type. Any other character starts a number.
_JSON_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def infer_extended_schema(
    schema: StructType,
    lines: DataFrame,
    required: Sequence[str] = (),
    *,
    others: bool = True,
) -> StructType:
    """Extend ``schema`` with columns for the extra fields in ``lines``, plus the overflow map.

    Each column's type is inferred from the values of the field's most frequent JSON type. Columns
    and names are assigned to ``required`` fields first, then by frequency. If ``others`` is false,
    only required fields get a column and no overflow map is added.
    """
    known_keys = [key for key in map(member_of, schema) if key is not None]
    max_new_columns = max(TYPED_COLUMNS - len(known_keys), len(required))
    new_columns: list[StructField] = []
    for key, data_type in _infer_common_field_types(
        lines, known_keys, max_new_columns, required, others
    ).items():
        new_columns.append(
            build_extra_field(
                key, data_type, [column.name for column in (*schema, *new_columns)]
            )
        )
    overflow = (
        [OVERFLOW_FIELD] if others and OVERFLOW_FIELD.name not in schema.names else []
    )
    return StructType([*schema, *sorted(new_columns, key=member_of), *overflow])


def _infer_common_field_types(
    lines: DataFrame,
    known_keys: Sequence[str],
    count: int,
    required: Sequence[str],
    others: bool,
) -> dict[str, DataType]:
    """Infer column types for up to ``count`` extra fields that are not in ``known_keys``."""
    json_type = F.regexp_replace(
        F.schema_of_variant("value"), r"(?s)<.*|BIGINT|DOUBLE|DECIMAL.*", ""
    )
    non_null_count = F.count_if(~F.is_variant_null("value")).alias("values")
    is_required = F.col("key").isin(*required)
    top_fields = (
        J.with_json(lines.select("line"), "record", "line")
        .select(F.explode(J.members("record")))
        .where(
            ~F.col("key").isin("", *_DECLARED_FIELDS, *known_keys)
            & (is_required | others)
        )
        .groupBy("key", json_type.alias("kind"))
        .agg(non_null_count, F.schema_of_variant_agg("value").alias("type"))
        .groupBy("key")
        .agg(
            F.max_by("type", F.struct("values", "kind")),
            F.sum("values").alias("values"),
        )
        .orderBy(~is_required, F.desc("values"), F.desc("key"))
        .take(count)
    )
    types = {}
    for key, type_ddl, _ in top_fields:
        data_type = DataType.fromDDL(type_ddl.replace("OBJECT<", "STRUCT<"))
        # Required fields are used as partition columns, which cannot be arrays or structs.
        types[key] = (
            _to_parquet_type(data_type, levels=0)
            if key in required
            else _to_parquet_type(data_type)
        )
    return types


def evolve_schema(
    rows: DataFrame, schema: StructType, pinned: Sequence[str]
) -> StructType:
    """Return ``schema`` with its extra columns re-inferred from the current data in ``rows``.

    A field that remains among the most frequent keeps its column name and position. Columns in
    ``pinned``, and those given a non-JSON type by another writer, are left unchanged.
    """
    evolvable = {
        member_of(column): column for column in _evolvable_columns(schema, pinned)
    }
    known_keys = [
        key for key in map(member_of, schema) if key not in (None, *evolvable)
    ]
    lines = rows.select(_fields_to_json_object(list(evolvable.values())).alias("line"))
    types = _infer_common_field_types(
        lines, known_keys, max(TYPED_COLUMNS - len(known_keys), 0), (), others=True
    )

    columns = [
        (
            StructField(column.name, types[key], metadata=column.metadata)
            if key in types
            else column
        )
        for key, column in zip(map(member_of, schema), schema)
        if key in types or key not in evolvable
    ]
    for key in sorted(types.keys() - evolvable.keys()):
        used_names = [column.name for column in (*schema, *columns)]
        columns.append(build_extra_field(key, types[key], used_names))
    return StructType(columns)


def migrate_to_schema(
    rows: DataFrame, before: StructType, after: StructType, pinned: Sequence[str]
) -> DataFrame:
    """Redistribute the extra fields of ``rows`` between the overflow map and ``after``'s columns."""
    evolvable = _evolvable_columns(before, pinned)
    extras_schema = StructType([*_evolvable_columns(after, pinned), OVERFLOW_FIELD])
    passthrough = [
        quoted(column.name)
        for column in before
        if column not in (*evolvable, OVERFLOW_FIELD)
    ]
    migrated = rows.select(
        *passthrough,
        project_raw(_fields_to_json_object(evolvable), extras_schema).alias("_extras"),
    )
    return conform_to_schema(migrated.select(*passthrough, "_extras.*"), after)


def _evolvable_columns(schema: StructType, pinned: Sequence[str]) -> list[StructField]:
    return [
        column
        for column in schema
        if member_of(column) not in (None, *_DECLARED_FIELDS)
        and column.name not in pinned
        and _to_parquet_type(column.dataType) == column.dataType
    ]


def _fields_to_json_object(columns: Sequence[StructField]) -> Column:
    """Serialize the fields in ``columns`` and the overflow map as a single JSON object."""

    def serialize_entry(member: Column) -> Column:
        return F.concat(_json_text(member["key"]), F.lit(":"), member["value"])

    entries = F.map_entries(extra_fields_map(StructType([*columns, OVERFLOW_FIELD])))
    return F.concat(
        F.lit("{"), F.array_join(F.transform(entries, serialize_entry), ","), F.lit("}")
    )


def project_raw(line: Column, schema: StructType) -> Column:
    """Parse a JSON object into a struct of the extra columns and overflow map of ``schema``.

    Together they hold all undeclared fields except ``sources``.
    """
    columns = {
        member_of(column): column for column in schema if member_of(column) is not None
    }
    typed_fields = [
        StructField(column.name, column.dataType) for column in columns.values()
    ]
    extras_schema = StructType(
        [*typed_fields, *(column for column in schema if column == OVERFLOW_FIELD)]
    )

    def parse_line(text: str) -> dict:
        row, overflow = {}, {}
        for key, (value, raw_json) in parse_fields_with_raw_text(text).items():
            if key in _DECLARED_FIELDS:
                continue
            try:
                row[columns[key].name] = _cast_losslessly(value, columns[key].dataType)
                is_lossless = value is not None and _has_all_fields(
                    value, columns[key].dataType
                )
            except (KeyError, TypeError):
                is_lossless = False
            if not is_lossless:
                overflow[key.encode("utf-8", "backslashreplace").decode()] = raw_json
        return row | {OVERFLOW_FIELD.name: list(overflow.items()) or None}

    @F.arrow_udf(extras_schema)
    def parse_extra_fields(lines: pa.Array) -> pa.Array:
        arrow_type = to_arrow_type(extras_schema)
        parsed_chunks = (
            [parse_line(text) if text else None for text in chunk]
            for chunk in _chunk_lines(lines)
        )
        return pa.concat_arrays([pa.array(rows, arrow_type) for rows in parsed_chunks])

    return parse_extra_fields(line)


def _chunk_lines(lines: pa.Array) -> Iterator[list[str | None]]:
    """Yield lines in small chunks, since they use far more memory once parsed to Python objects."""
    chunk, char_count = [], 0
    for line in lines:
        if char_count >= _CHUNK_CHARACTERS:
            yield chunk
            chunk, char_count = [], 0
        chunk.append(text := line.as_py())
        char_count += len(text or "")
    yield chunk


def extra_field_json(schema: StructType, member: str) -> Column:
    """Return the extra field ``member`` as JSON text, or null if absent from the input line."""
    typed_json = [_as_json(column) for column in schema if member_of(column) == member]
    return F.coalesce(_overflow_column(schema)[member], *typed_json)


def extra_fields_map(schema: StructType) -> Column:
    """Return a map from each extra field present in a row's input line to its JSON text."""
    columns = [column for column in schema if member_of(column) is not None]
    typed_map = F.create_map(
        *[part for c in columns for part in (F.lit(member_of(c)), _as_json(c))]
    )
    overflow = _overflow_column(schema)

    def is_only_in_column(member: Column, text: Column) -> Column:
        return text.isNotNull() & overflow[member].isNull()

    return F.map_concat(
        F.map_filter(typed_map.cast(OVERFLOW_FIELD.dataType), is_only_in_column),
        overflow,
    )


def explode_extra_fields(rows: DataFrame) -> DataFrame:
    """Return one row per ``id`` and extra field (``member``), from typed columns and overflow.

    Each row has the JSON type (``kind``), the ``json`` text, and whether it is stored in the
    overflow map (``spilled``). Scalars are also exposed as ``text``, ``number`` or ``flag``,
    depending on their type; ``items`` is the size of an array or object.
    """
    fields = extra_fields_map(rows.schema)
    overflow = _overflow_column(rows.schema)
    first_char = F.substring("json", 1, 1)
    json_type = F.coalesce(
        *[
            F.when(first_char == c, name)
            for c, name in _JSON_TYPE_BY_FIRST_CHAR.items()
        ],
        F.lit("number"),
    )
    key_count = F.size(F.array_distinct(F.json_object_keys("json")))
    item_count = F.when(first_char == "[", F.json_array_length("json")).when(
        first_char == "{", key_count
    )
    # Overflow fields come last in the map, so they come first in the reversed entries.
    entries = F.posexplode(F.reverse(F.map_entries(fields))).alias("place", "entry")
    return (
        rows.withColumn("_spilled", F.size(overflow))
        .select("id", "_spilled", entries)
        .selectExpr(
            "id", "entry.key AS member", "entry.value AS json", "place < _spilled"
        )
        .toDF("id", "member", "json", "spilled")
        .withColumns(
            {
                "kind": json_type,
                "text": F.when(
                    first_char == '"', J.as_text(F.try_parse_json("json"), "$")
                ),
                "number": F.when(
                    json_type == "number", F.col("json").try_cast("double")
                ),
                "flag": F.when(json_type == "boolean", first_char == "t"),
                "items": item_count.cast("long"),
            }
        )
    )


def profile_extra_fields(rows: DataFrame) -> DataFrame:
    """Count ``products`` and overflow values (``spilled``) per extra field and JSON type.

    A frequent field that is mostly in the overflow map has either changed type or appeared after
    the typed columns were assigned.
    """
    counts = F.count("*").alias("products"), F.count_if("spilled").alias("spilled")
    return explode_extra_fields(rows).groupBy("member", "kind").agg(*counts)


def _overflow_column(schema: StructType) -> Column:
    empty_map = F.create_map().cast(OVERFLOW_FIELD.dataType)
    return (
        F.coalesce(OVERFLOW_FIELD.name, empty_map)
        if OVERFLOW_FIELD.name in schema.names
        else empty_map
    )


def _as_json(column: StructField) -> Column:
    value = F.col(quoted(column.name))
    return F.when(value.isNotNull(), _json_text(value))


def _json_text(value: Column) -> Column:
    json_array = F.to_json(F.array(value), {"ignoreNullFields": "false"})
    return json_array.substr(F.lit(2), F.length(json_array) - 2)


def _to_parquet_type(kind: DataType, levels: int = 8) -> DataType:
    """Map ``kind`` to a plain Parquet-compatible type, using strings for unsupported types."""
    if levels and isinstance(kind, ArrayType):
        return ArrayType(_to_parquet_type(kind.elementType, levels - 1))
    if levels and isinstance(kind, StructType) and 0 < len(kind) <= TYPED_COLUMNS:
        fields = {field.name.lower(): field for field in kind}.values()
        return StructType(
            [
                StructField(f.name, _to_parquet_type(f.dataType, levels - 1))
                for f in fields
            ]
        )
    if isinstance(kind, DecimalType) and not kind.scale:
        return LongType()
    if isinstance(kind, FractionalType):
        return DoubleType()
    return kind if isinstance(kind, LongType | BooleanType) else StringType()


def _cast_losslessly(value: Any, kind: DataType) -> Any:
    """Cast a JSON value with ``Decimal`` numbers to type ``kind``; raise ``TypeError`` if lossy."""
    match value, kind:
        case (None, _) | (bool(), BooleanType()):
            return value
        case str(), StringType() if value == replace_unpaired_surrogates(value):
            return value
        case Decimal(), LongType() if (
            -(2**63) <= value < 2**63 and value == value.to_integral()
        ):
            return int(value)
        case Decimal(), DoubleType() if value.is_finite():
            if Decimal(str(float(value))) == value:
                return float(value)
        case list(), ArrayType():
            return [_cast_losslessly(item, kind.elementType) for item in value]
        case dict(), StructType() if value.keys() <= set(kind.names):
            return {
                name: _cast_losslessly(item, kind[name].dataType)
                for name, item in value.items()
            }
    raise TypeError


def _has_all_fields(value: Any, kind: DataType) -> bool:
    """Check that every object in a value castable to ``kind`` has all of its struct's fields."""
    match value:
        case list():
            return all(_has_all_fields(item, kind.elementType) for item in value)
        case dict():
            return all(
                f.name in value and _has_all_fields(value[f.name], f.dataType)
                for f in kind
            )
    return True
