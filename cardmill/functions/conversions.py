"""Type coercion for columns that were stored with different data types."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from cardmill.functions.numbers import parse_decimal, parse_integer, parse_whole_number

# Conversion error codes. Alphabetical order matches increasing severity.
CONVERSION_ERRORS = ("imprecise", "rounded", "unfit")

_EXACT_BITS = {FloatType(): 24, DoubleType(): 53}


def common_type(first: DataType, second: DataType) -> DataType:
    """Return a common type by widening numerics and merging structs, falling back to string."""
    match first, second:
        case (NullType(), other) | (other, NullType()):
            return other
        case _ if first == second:
            return first
        case IntegralType(), IntegralType():
            return LongType()
        case NumericType(), NumericType() if DecimalType not in (
            type(first),
            type(second),
        ):
            return DoubleType()
        case ArrayType(), ArrayType():
            return ArrayType(common_type(first.elementType, second.elementType))
        case StructType(), StructType():
            fields = {field.name: field.dataType for field in first}
            for field in second:
                existing_type = fields.get(field.name, NullType())
                fields[field.name] = common_type(existing_type, field.dataType)
            return StructType(
                [StructField(name, fields[name]) for name in sorted(fields)]
            )
    return StringType()


def to_storable_type(dtype: DataType) -> DataType:
    """Replace null types and structs that Spark could not read back with string, recursively."""
    match dtype:
        case ArrayType():
            return ArrayType(to_storable_type(dtype.elementType))
        case StructType() if (
            0 < len(dtype) == len({name.lower() for name in dtype.names})
        ):
            return StructType(
                [StructField(f.name, to_storable_type(f.dataType)) for f in dtype]
            )
        case StructType() | NullType():
            return StringType()
    return dtype


def converted(value: Column, from_type: DataType, to_type: DataType) -> Column:
    """Cast ``value`` from ``from_type`` to ``to_type``, returning null if it cannot be converted.

    Integers are converted from base-10 strings or from whole numbers that fit in 64 bits. Struct
    fields are matched by name, and arrays and structs are serialised as JSON when cast to string.
    """
    match from_type, to_type:
        case _ if from_type == to_type:
            return value
        case StringType(), LongType():
            return F.coalesce(parse_integer(value), parse_whole_number(value))
        case StringType(), DoubleType():
            return parse_decimal(value)
        case FloatType() | DoubleType(), LongType():
            return F.when((value % 1 == 0) & (value < 2.0**63), value.try_cast(to_type))
        case DecimalType(), LongType():
            return F.when(value % 1 == 0, value.try_cast(to_type))
        case (
            (NumericType(), NumericType())
            | (AtomicType(), StringType())
            | (StringType(), AtomicType())
        ):
            return value.try_cast(to_type)
        case ArrayType() | StructType() | MapType(), StringType():
            return F.to_json(value)
        case ArrayType(), ArrayType():
            item_types = from_type.elementType, to_type.elementType
            return F.transform(value, lambda item: converted(item, *item_types))
        case StructType(), StructType():
            types = {field.name: field.dataType for field in from_type}
            fields = (
                converted(
                    value[f.name], types.get(f.name, NullType()), f.dataType
                ).alias(f.name)
                for f in to_type
            )
            return F.when(value.isNotNull(), F.struct(*fields))
    return F.lit(None).cast(to_type)


def conversion_error(value: Column, from_type: DataType, to_type: DataType) -> Column:
    """Return the error code for a :func:`converted` value, or null if the conversion is safe.

    ``unfit`` means the value becomes null, and ``rounded`` means an integer changes value.
    ``imprecise`` means an integer was stored in a float so large that it may have been rounded on
    write. Arrays and structs report the most severe error among their elements or fields.
    """
    no_error = F.lit(None).cast("string")
    match from_type, to_type:
        case _ if from_type in (to_type, NullType()):
            return no_error
        case ArrayType(), ArrayType():
            item_types = from_type.elementType, to_type.elementType
            return F.array_max(
                F.transform(value, lambda item: conversion_error(item, *item_types))
            )
        case StructType(), StructType():
            types = {field.name: field.dataType for field in to_type}
            field_errors = (
                conversion_error(
                    value[f.name], f.dataType, types.get(f.name, NullType())
                )
                for f in from_type
            )
            return F.array_max(F.array(no_error, *field_errors))

    result = converted(value, from_type, to_type)
    error = F.when(value.isNotNull() & result.isNull(), "unfit")
    match from_type, to_type:
        case IntegralType(), DoubleType():
            return error.when(
                ~converted(result, to_type, LongType()).eqNullSafe(value), "rounded"
            )
        case FloatType() | DoubleType(), LongType():
            return error.when(
                F.abs(value) >= 2.0 ** _EXACT_BITS[from_type], "imprecise"
            )
    return error
