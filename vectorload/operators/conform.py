"""Conform a DataFrame to a class schema, matching nested fields by name and validating casts.

Names and types are validated while the query plan is built, so a schema mismatch fails before
any rows are read.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    CharType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
    VariantType,
)

from vectorload import classes
from vectorload.classes import ClassDefinition
from vectorload.errors import SchemaMismatchError, UnsupportedTypeError
from vectorload.functions.columns import column
from vectorload.functions.encoding import encode_blob
from vectorload.functions.faults import ValidationCheck, build_validation_columns
from vectorload.options import Roles

_TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)
_STRING_TYPES = (StringType, CharType, VarcharType)
# Maps each scalar target type to the source types that may be cast to it.
_ALLOWED_SOURCE_TYPES = {
    StringType(): (*_STRING_TYPES, NumericType, BooleanType, *_TEMPORAL_TYPES),
    IntegerType(): (NumericType,),
    DoubleType(): (NumericType,),
    FloatType(): (NumericType,),
    BooleanType(): (BooleanType,),
    DateType(): _TEMPORAL_TYPES,
}


class _CastResult(NamedTuple):
    value: Column
    overflowed: Column | None = None


def role_schema(roles: Roles) -> StructType:
    """Return the schema of the id and vector columns required by ``roles``."""
    role_types = [
        (roles.vector, classes.VECTOR_TYPE),
        (roles.id, StringType()),
        *((name, classes.VECTOR_TYPE) for name in roles.vectors.values()),
        *((name, classes.MULTI_VECTOR_TYPE) for name in roles.multi_vectors.values()),
    ]
    fields = {
        name.lower(): StructField(name, dtype) for name, dtype in role_types if name
    }
    return StructType(list(fields.values()))


def drop_role_properties(definition: ClassDefinition, roles: Roles) -> ClassDefinition:
    """Return the class definition without the properties used as id or vector columns."""
    role_names = {name.lower() for name in role_schema(roles).names}
    remaining = (
        prop for prop in definition.properties if prop.name.lower() not in role_names
    )
    return ClassDefinition(definition.name, tuple(remaining))


def target_schema(definition: ClassDefinition, roles: Roles = Roles()) -> StructType:
    """Return the expected input schema: properties, followed by id and vector columns."""
    return StructType(
        drop_role_properties(definition, roles).schema.fields
        + role_schema(roles).fields
    )


def document_schema(definition: ClassDefinition, roles: Roles = Roles()) -> StructType:
    """Return the schema for parsing a JSON document into a row that :func:`conform` accepts."""
    return StructType(
        drop_role_properties(definition, roles).json_schema.fields
        + role_schema(roles).fields
    )


def conform(
    df: DataFrame,
    definition: ClassDefinition,
    roles: Roles = Roles(),
    add: Sequence[Column] = (),
) -> DataFrame:
    """Select and cast the columns of :func:`target_schema`, preserving nulls.

    A number that overflows its target type becomes null and is flagged as ``out_of_range``. The
    side columns of ``roles`` pass through, and the ``add`` columns are selected with them. Any
    other extra column raises an error, as does a missing column.

    In addition to strings, geo properties accept structs, phone properties accept structs or
    variants, and blob properties accept binary values.
    """
    property_types = {
        prop.name: prop.data_type
        for prop in drop_role_properties(definition, roles).properties
    }
    target = target_schema(definition, roles)
    source_fields = match_fields_by_name(df.schema, target, "", roles.side_columns)
    casts = {
        f.name: _cast_property(
            source_fields[f.name], f.dataType, property_types.get(f.name)
        )
        for f in target
    }
    cast_names = {name.lower() for name in casts}
    overflow_checks = [
        ValidationCheck(cast.overflowed, name, "out_of_range")
        for name, cast in casts.items()
        if cast.overflowed is not None
    ]
    return df.select(
        *add,
        *(
            column(name)
            for name in roles.side_columns
            if name.lower() not in cast_names
        ),
        *(cast.value.alias(name) for name, cast in casts.items()),
        *(
            value.alias(name)
            for name, value in build_validation_columns(overflow_checks).items()
        ),
    )


def match_fields_by_name(
    source: StructType,
    target: StructType,
    prefix: str,
    side_columns: Iterable[str] = (),
) -> dict[str, StructField]:
    """Map each target field name to the matching source field, ignoring order and case."""
    by_name = {f.name.lower(): f for f in source}
    expected = {name.lower(): name for name in (*target.names, *side_columns)}
    mismatches = {
        "extra": [f.name for f in source if f.name.lower() not in expected],
        "missing": [name for lower, name in expected.items() if lower not in by_name],
        "repeated": [f.name for f in source if by_name[f.name.lower()] is not f],
    }
    errors = [
        f"{kind} columns: {', '.join(prefix + name for name in names)}"
        for kind, names in mismatches.items()
        if names
    ]
    if errors:
        raise SchemaMismatchError(
            f"The input does not fit the class; {'; '.join(errors)}"
        )
    return {name: by_name[name.lower()] for name in target.names}


def require_castable(source: DataType, target: DataType, path: str) -> None:
    if not isinstance(source, _ALLOWED_SOURCE_TYPES.get(target, ())):
        raise UnsupportedTypeError(
            f"Column {path} is {source.simpleString()}, which cannot be sent; "
            f"convert it to {target.simpleString()}"
        )


def _cast_property(
    field: StructField, target: DataType, property_type: str | None
) -> _CastResult:
    value = column(field.name)
    if property_type == classes.BLOB and isinstance(field.dataType, BinaryType):
        return _CastResult(encode_blob(value))
    if property_type == classes.GEO and isinstance(field.dataType, StructType):
        target = classes.GEO_TYPE
    if property_type == classes.PHONE and isinstance(
        field.dataType, (StructType, VariantType)
    ):
        return _CastResult(value)
    return _cast(value, field.dataType, target, field.name)


def _cast(value: Column, source: DataType, target: DataType, path: str) -> _CastResult:
    if source.simpleString() == target.simpleString():
        return _CastResult(value)
    if isinstance(source, NullType):
        return _CastResult(value.cast(target))
    if isinstance(source, StructType) and isinstance(target, StructType):
        return _cast_struct(value, source, target, path)
    if isinstance(source, ArrayType) and isinstance(target, ArrayType):
        return _cast_array(value, source, target, path)
    require_castable(source, target, path)
    if target == IntegerType() and not isinstance(source, (ByteType, ShortType)):
        narrowed = value.try_cast(target)
        # A range predicate can be evaluated against Parquet statistics; a try_cast cannot.
        is_integral = isinstance(source, IntegralType)
        out_of_range = (
            ~value.between(*classes.INT_RANGE) if is_integral else narrowed.isNull()
        )
        return _CastResult(narrowed, value.isNotNull() & out_of_range)
    return _CastResult(value.cast(target))


def _cast_struct(
    value: Column, source: StructType, target: StructType, path: str
) -> _CastResult:
    fields = match_fields_by_name(source, target, f"{path}.")
    casts = {
        name: _cast(
            value[f.name], f.dataType, target[name].dataType, f"{path}.{f.name}"
        )
        for name, f in fields.items()
    }
    converted = F.struct(*(cast.value.alias(name) for name, cast in casts.items()))
    overflows = [
        cast.overflowed for cast in casts.values() if cast.overflowed is not None
    ]
    overflowed = functools.reduce(operator.or_, overflows) if overflows else None
    return _CastResult(F.when(value.isNotNull(), converted), overflowed)


def _cast_array(
    value: Column, source: ArrayType, target: ArrayType, path: str
) -> _CastResult:
    def cast_element(element: Column) -> _CastResult:
        return _cast(element, source.elementType, target.elementType, f"{path}[]")

    can_overflow = cast_element(value[0]).overflowed is not None
    if not can_overflow and not _contains_struct(target):
        return _CastResult(value.cast(target))
    converted = F.transform(value, lambda element: cast_element(element).value)
    if not can_overflow:
        return _CastResult(converted)
    overflowed = F.exists(value, lambda element: cast_element(element).overflowed)
    return _CastResult(converted, value.isNotNull() & overflowed)


def _contains_struct(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _contains_struct(data_type.elementType)
    return isinstance(data_type, StructType)
