"""Encode values in the format expected by the target.

Null properties and null elements of scalar arrays are replaced with their type's default.
Null fields inside an object remain null and are omitted from the JSON.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

# SQL literals that replace nulls of each scalar type, and the time suffix appended to dates.
DEFAULTS = {
    StringType(): "''",
    BooleanType(): "false",
    IntegerType(): "0",
    LongType(): "0L",
    DoubleType(): "0.0D",
    DateType(): "DATE '1970-01-01'",
}
MIDNIGHT_UTC = "T00:00:00Z"


def get_default_value(data_type: DataType) -> Column:
    """Return the default for a null scalar or array. Null objects have none and are omitted."""
    if isinstance(data_type, ArrayType):
        return F.array().cast(data_type)
    return F.expr(DEFAULTS[data_type])


def encode_property(value: Column, data_type: DataType) -> Column:
    """Encode a top-level value of the given type."""
    if isinstance(data_type, StructType):
        return _encode(value, data_type)
    return _encode(F.coalesce(value, get_default_value(data_type)), data_type)


def encode_blob(content: Column) -> Column:
    """Encode bytes as RFC 4648 base64, removing the line breaks that Spark inserts."""
    return F.replace(F.base64(content), F.lit("\r\n"), F.lit(""))


def get_encoded_type(data_type: DataType) -> DataType:
    """Return the output type of :func:`encode_property`: the input type with dates as strings."""
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, get_encoded_type(f.dataType)) for f in data_type]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(get_encoded_type(data_type.elementType))
    return StringType() if isinstance(data_type, DateType) else data_type


def _encode(value: Column, data_type: DataType) -> Column:
    if _is_passthrough_type(data_type):
        return value
    if isinstance(data_type, DateType):
        return F.concat(value.cast("string"), F.lit(MIDNIGHT_UTC))
    if isinstance(data_type, StructType):
        fields = [_encode(value[f.name], f.dataType).alias(f.name) for f in data_type]
        return F.when(value.isNotNull(), F.struct(*fields))
    element_type = data_type.elementType
    if isinstance(element_type, StructType):
        value = F.array_compact(value)
        if _is_passthrough_type(element_type):
            return value
    return F.transform(value, lambda element: encode_property(element, element_type))


def _is_passthrough_type(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_passthrough_type(f.dataType) for f in data_type)
    return not isinstance(data_type, (DateType, ArrayType))


def flatten_values(value: Column, data_type: DataType, path: Column) -> Column:
    """Recursively flatten an encoded ``value`` into one entry per non-null value.

    Returns an array of (value_path, value_kind, text_value, number_value, bool_value) structs,
    including entries for nested containers and for ``value`` itself.
    """
    if isinstance(data_type, StructType):
        field_entries = [
            flatten_values(
                value[f.name], f.dataType, F.concat(path, F.lit(f".{f.name}"))
            )
            for f in data_type
        ]
        entries = F.concat(_make_value_entry(path, "object"), *field_entries)
    elif isinstance(data_type, ArrayType):

        def flatten_element(element: Column, index: Column) -> Column:
            element_path = F.concat(path, F.lit("["), index.cast("string"), F.lit("]"))
            return flatten_values(element, data_type.elementType, element_path)

        entries = F.concat(
            _make_value_entry(path, "list"),
            F.flatten(F.transform(value, flatten_element)),
        )
    elif isinstance(data_type, BooleanType):
        entries = _make_value_entry(path, "boolean", flag=value)
    elif isinstance(data_type, NumericType):
        entries = _make_value_entry(path, "number", number=value)
    else:
        entries = _make_value_entry(path, "text", text=value)
    return F.when(value.isNotNull(), entries).otherwise(F.array())


def _make_value_entry(
    path: Column,
    kind: str,
    text: Column | None = None,
    number: Column | None = None,
    flag: Column | None = None,
) -> Column:
    return F.array(
        F.struct(
            path.alias("value_path"),
            F.lit(kind).alias("value_kind"),
            F.lit(text).cast("string").alias("text_value"),
            F.lit(number).cast("double").alias("number_value"),
            F.lit(flag).cast("boolean").alias("bool_value"),
        )
    )
