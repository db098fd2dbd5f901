"""Strict JSON parsing and typed extraction that handles type mismatches per value.

``from_json`` coerces numbers to strings, accepts trailing garbage and can drop the siblings of a
malformed value. The text is therefore parsed into a variant once, and each value is extracted
only if its JSON type is compatible with the requested Spark type.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from vectorload.classes import GEO_TYPE, MULTI_VECTOR_TYPE, VECTOR_TYPE
from vectorload.functions.columns import evaluate_once

# Maps Spark's variant type names to JSON types.
KINDS = {
    "VOID": "null",
    "STRING": "text",
    "BOOLEAN": "boolean",
    "BIGINT": "integer",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "ARRAY": "list",
    "OBJECT": "object",
}

# Spark's parser stops after the first value. To detect trailing content, the text is parsed as
# ``[text, marker]``: the marker is the second element only if the text was exactly one value.
_END_MARKER = "end-of-text-7c1f0b6e5a9d4e32"

# Without an exponent, -0.0 is stored in a variant as a decimal, which has no negative zero.
# The first pattern is a cheap pre-check; the second matches through the next such literal
# outside a string.
_NEGATIVE_ZERO = r"-0\.00*+(?![0-9eE])"
_UP_TO_NEGATIVE_ZERO = (
    r'\G(?:[^"-]++|"(?:[^"\\]++|\\.)*+"|-(?!0\.0++(?![0-9eE])))*+-0\.0++'
)

_NUMBERS_OR_NULLS = "VOID|BIGINT|DECIMAL|DOUBLE"
_MAX_NESTING_DEPTH = 1000


def with_json(
    rows: DataFrame, name: str, text: Column, *, signed_zeros: bool = False
) -> DataFrame:
    """Parse ``text`` and add it as the variant column ``name``.

    The column is null unless the text is exactly one standard JSON value. See ``session`` for
    duplicate key handling. ``signed_zeros`` preserves the sign of -0.0 at the cost of a regex scan.
    """
    if signed_zeros:
        text_with_exponents = F.regexp_replace(text, _UP_TO_NEGATIVE_ZERO, "$0e0")
        text = F.when(text.rlike(_NEGATIVE_ZERO), text_with_exponents).otherwise(text)
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_MARKER}"]')))
    is_single_value = F.try_variant_get(name, "$[1]", "string") == _END_MARKER
    value = F.when(is_single_value, F.try_variant_get(name, "$[0]", "variant"))
    return evaluate_once(rows, name, parsed).withColumn(name, value)


def decode_utf8(content: Column) -> Column:
    """Decode bytes to a string, or return null if they are not valid UTF-8."""
    return F.try_validate_utf8(content.cast("string"))


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is null, empty or only JSON whitespace."""
    return text.isNull() | text.rlike(r"\A[ \t\r\n]*+\z")


def is_object(value: Column, path: str = "$") -> Column:
    return F.try_variant_get(value, path, "struct<>").isNotNull()


def has_duplicate_keys(text: Column) -> Column:
    """Check whether ``text`` is a JSON object with duplicate top-level keys. Never returns null."""
    keys = F.json_object_keys(text)
    return F.coalesce(
        F.array_size(keys) > F.array_size(F.array_distinct(keys)), F.lit(False)
    )


def kind_of(value: Column) -> Column:
    """Return the value's JSON type as named in ``KINDS``, or null if the value is missing."""
    type_name = F.substring_index(
        F.substring_index(F.schema_of_variant(value), "<", 1), "(", 1
    )
    map_args = ", ".join(f"'{name}', '{kind}'" for name, kind in KINDS.items())
    return F.try_element_at(F.expr(f"map({map_args})"), type_name)


def members(value: Column, path: str = "$") -> Column:
    """Return a JSON object's members as a map, or null for any other type."""
    return F.try_variant_get(value, path, "map<string,variant>")


def get_array_elements(value: Column, path: str = "$") -> Column:
    """Return a JSON array's elements as an array of variants, or null for any other type."""
    return F.try_variant_get(value, path, "array<variant>")


def build_member_path(name: str, parent_path: str = "$") -> str:
    return f"{parent_path}['{name}']" if '"' in name else f'{parent_path}["{name}"]'


def read_value(
    document: Column, data_type: DataType, path: str = "$", any_case: bool = False
) -> Column:
    """Extract the value at ``path`` as ``data_type``, or null if it is missing or incompatible.

    Field names are case-sensitive unless ``any_case`` is set. An incompatible field or element
    becomes null without affecting its siblings, except in a vector, where the whole vector
    becomes null. A variant ``data_type`` accepts any JSON object.
    """

    def extract_as(target_type: str) -> Column:
        return F.try_variant_get(document, path, target_type)

    if isinstance(data_type, StructType):
        fields = read_fields(document, data_type, path, any_case)
        aliased_fields = [value.alias(name) for name, value in fields.items()]
        return F.when(is_object(document, path), F.struct(*aliased_fields))
    if isinstance(data_type, VariantType):
        return F.when(is_object(document, path), extract_as("variant"))
    # Only JSON strings can be cast to binary, so no separate type check is needed.
    if data_type == StringType():
        return extract_as("binary").cast("string")
    if data_type == DateType():
        return extract_as("binary").cast("string").try_cast("date")
    if data_type == ArrayType(StringType()):
        return extract_as("array<binary>").cast(data_type)

    actual_type = F.schema_of_variant(extract_as("variant"))
    if data_type == VECTOR_TYPE:
        is_compatible = actual_type.rlike(rf"\AARRAY<({_NUMBERS_OR_NULLS})")
    elif data_type == MULTI_VECTOR_TYPE:
        is_compatible = actual_type.rlike(
            rf"\AARRAY<(VOID|ARRAY<({_NUMBERS_OR_NULLS}))"
        )
    elif isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        return F.transform(
            get_array_elements(document, path),
            lambda e: read_value(e, element_type, "$", any_case),
        )
    elif data_type == BooleanType():
        is_compatible = actual_type == "BOOLEAN"
    elif isinstance(data_type, IntegralType):
        is_compatible = actual_type == "BIGINT"
    else:
        is_compatible = actual_type.rlike(rf"\A({_NUMBERS_OR_NULLS})")
    return F.when(is_compatible, extract_as(data_type.simpleString()))


def read_fields(
    document: Column, schema: StructType, path: str = "$", any_case: bool = False
) -> dict[str, Column]:
    """Extract each field in ``schema`` from the object at ``path`` using :func:`read_value`.

    All fields are null if there is no object at that path.
    """

    def read_field(field: StructField) -> Column:
        if not any_case:
            return read_value(
                document, field.dataType, build_member_path(field.name, path)
            )
        lower_name = field.name.lower()
        matches = F.map_filter(
            members(document, path), lambda key, _: F.lower(key) == lower_name
        )
        return read_value(
            F.get(F.map_values(matches), 0), field.dataType, "$", any_case
        )

    return {field.name: read_field(field) for field in schema}


def holds_fractions(data_type: DataType) -> bool:
    """Check whether the type is or contains a fractional type (float, double or decimal)."""
    if isinstance(data_type, StructType):
        return any(holds_fractions(f.dataType) for f in data_type)
    if isinstance(data_type, ArrayType):
        return holds_fractions(data_type.elementType)
    return isinstance(data_type, FractionalType)


def has_bad_coordinates(document: Column) -> Column:
    """Check whether an object has a latitude or longitude that is neither numeric nor null."""
    latitude_kind, longitude_kind = (
        kind_of(F.try_variant_get(document, build_member_path(name), "variant"))
        for name in GEO_TYPE.names
    )
    allowed = ["null", "integer", "number"]
    return F.coalesce(
        ~(latitude_kind.isin(allowed) & longitude_kind.isin(allowed)), F.lit(False)
    )


def extract_key_paths(documents: Column, text: Column) -> Column:
    """Return the distinct lowercase dotted paths of all keys in an array of ``documents``.

    Paths omit array indices. ``text`` is the JSON that the documents were parsed from.
    """
    nodes = _flatten_json(documents, text, F.lower, lambda path, _: path)
    return F.array_compact(F.array_distinct(nodes["path"]))


def leaves(document: Column, text: Column) -> Column:
    """Return every string, number and boolean as (path, value), with paths like a[0].b."""

    def append_index(path: Column, index: Column) -> Column:
        return F.concat(path, F.lit("["), index.cast("string"), F.lit("]"))

    nodes = _flatten_json(F.array(document), text, lambda key: key, append_index)
    return F.filter(nodes, lambda node: node["value"].isNotNull())


def build_depth_sequence(text: Column) -> Column:
    """Build an array with one element per possible nesting level of the JSON ``text``.

    The depth is bounded by the number of opening brackets and by Spark's parser limit.
    """
    stripped = F.replace(F.replace(text, F.lit("[")), F.lit("{"))
    bracket_count = F.octet_length(text) - F.octet_length(stripped)
    return F.array_repeat(
        F.lit(0), F.least(bracket_count, F.lit(_MAX_NESTING_DEPTH)) + 1
    )


def _flatten_json(
    documents: Column,
    text: Column,
    format_key: Callable[[Column], Column],
    build_element_path: Callable[[Column, Column], Column],
) -> Column:
    """Flatten ``documents`` into (path, value) nodes. Array and object nodes have a null value.

    The traversal is breadth-first, one nesting level per step.
    """

    def make_node(path: Column, value: Column) -> Column:
        return F.struct(path.alias("path"), value.alias("value"))

    def get_children(parent: Column) -> Column:
        path, value = parent["path"], parent["value"]

        def member_to_node(member: Column) -> Column:
            return make_node(
                F.concat_ws(".", path, format_key(member["key"])), member["value"]
            )

        return F.coalesce(
            F.transform(F.map_entries(members(value)), member_to_node),
            F.transform(
                get_array_elements(value),
                lambda element, i: make_node(build_element_path(path, i), element),
            ),
            F.array(),
        )

    def nullify_non_scalar(node: Column) -> Column:
        # Only strings cast to binary, and only numbers and booleans always cast to boolean.
        value = node["value"]
        as_binary, as_bool = (
            F.try_variant_get(value, "$", t) for t in ("binary", "boolean")
        )
        return make_node(
            node["path"], F.when(as_binary.isNotNull() | as_bool.isNotNull(), value)
        )

    def make_state(level: Column, visited: Column) -> Column:
        return F.struct(level.alias("level"), visited.alias("seen"))

    def visit_level(state: Column, _: Column) -> Column:
        level = state["level"]
        visited = F.concat(state["seen"], F.transform(level, nullify_non_scalar))
        next_state = make_state(F.flatten(F.transform(level, get_children)), visited)
        return F.when(F.size(level) == 0, state).otherwise(next_state)

    nodes_type = "array<struct<path:string,value:variant>>"
    initial = make_state(
        F.transform(documents, lambda d: make_node(F.lit(None), d)), F.array()
    )
    initial = initial.cast(f"struct<level:{nodes_type},seen:{nodes_type}>")
    return F.aggregate(
        build_depth_sequence(text), initial, visit_level, lambda state: state["seen"]
    )
