"""Infer a class definition for each topic from all of its messages.

Values are typed as text, boolean, object, int (an integer literal within 32 bits) or number. An
array whose non-null elements share one of these types is an array of that type, and ints mixed with
numbers are widened to number. Nulls and all other arrays are untyped, as is anything inside them.
"""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vectorload.classes import INT_RANGE, OBJECT, OBJECT_LIST, ClassDefinition, Property
from vectorload.errors import SchemaMismatchError
from vectorload.functions import json_values

# Maps Spark's variant type names to property types.
_TYPE_MAPPING = {
    "STRING": "text",
    "BOOLEAN": "boolean",
    "BIGINT": "int",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "OBJECT": OBJECT,
}
_PROPERTY_KEY = ["topic", "property_path"]


def property_types(messages: DataFrame) -> DataFrame:
    """Return data_type, value_count, misfit_count and ``keys`` per topic and dotted property_path.

    data_type is the most frequent type, with ties broken by byte order. If a path has any number
    values, its ints are widened to number, and likewise for arrays. Messages that are not a single
    JSON object are ignored. Each message is parsed once, and only counts are shuffled.
    """
    text = json_values.decode_utf8(F.col("msg_value"))
    parsed = json_values.with_json(
        messages.select("topic", "msg_value"), "document", text
    )
    values = parsed.select(
        "topic", F.inline(_extract_typed_values(F.col("document"), text))
    )
    counts = values.groupBy("topic", "keys", "data_type").count()
    counts = counts.withColumn("property_path", F.array_join("keys", "."))

    widened = F.replace("data_type", F.lit("int"), F.lit("number"))
    observed_types = F.collect_set("data_type").over(Window.partitionBy(*_PROPERTY_KEY))
    should_widen = F.array_contains(observed_types, widened)
    counts = counts.withColumn(
        "data_type", F.when(should_widen, widened).otherwise(F.col("data_type"))
    )
    counts = counts.groupBy(*_PROPERTY_KEY, "data_type").agg(
        F.sum("count").alias("count"), F.min("keys").alias("keys")
    )
    return counts.groupBy(*_PROPERTY_KEY).agg(
        F.min_by("data_type", F.struct(-F.col("count"), "data_type")).alias(
            "data_type"
        ),
        F.sum("count").alias("value_count"),
        (F.sum("count") - F.max("count")).alias("misfit_count"),
        F.min("keys").alias("keys"),
    )


def infer_classes(
    type_stats: DataFrame, max_properties: int = 100_000
) -> dict[str, ClassDefinition]:
    """Build a class named after each topic from the output of :func:`property_types`.

    Properties are ordered by descending frequency. Empty objects and properties whose parent is not
    inferred as an object are omitted. Raises ``SchemaMismatchError`` if ``max_properties`` is
    exceeded, for example when data values are used as JSON keys.
    """
    rows = type_stats.sort(F.desc("value_count"), *_PROPERTY_KEY).take(
        max_properties + 1
    )
    if len(rows) > max_properties:
        raise SchemaMismatchError(
            f"The messages have more than {max_properties} different keys"
        )
    children = defaultdict(list)
    for row in rows:
        children[row.topic, tuple(row["keys"][:-1])].append(
            (row["keys"][-1], row.data_type)
        )

    def build_properties(
        topic: str, parent_path: tuple[str, ...]
    ) -> tuple[Property, ...]:
        properties = []
        for name, data_type in children[topic, parent_path]:
            if data_type not in (OBJECT, OBJECT_LIST):
                properties.append(Property(name, data_type))
            elif nested := build_properties(topic, (*parent_path, name)):
                properties.append(Property(name, data_type, nested))
        return tuple(properties)

    return {
        topic: ClassDefinition(
            re.sub(r"[\W_]", "", topic.title()), build_properties(topic, ())
        )
        for topic in sorted({row.topic for row in rows})
    }


def _extract_typed_values(document: Column, text: Column) -> Column:
    """Return the path (``keys``) and ``data_type`` of each typed value, in breadth-first order."""

    def get_typed_members(keys: Column, value: Column) -> Column:
        def describe_member(member: Column) -> Column:
            return F.struct(
                F.array_append(keys, member["key"]).alias("keys"),
                _infer_data_type(member["value"]).alias("data_type"),
                member["value"].alias("value"),
            )

        members = F.transform(
            F.map_entries(json_values.members(value)), describe_member
        )
        return F.coalesce(
            F.filter(members, lambda node: node["data_type"].isNotNull()), F.array()
        )

    def get_children(parent: Column) -> Column:
        objects = F.coalesce(
            json_values.get_array_elements(parent["value"]), F.array(parent["value"])
        )
        children = F.flatten(
            F.transform(objects, lambda obj: get_typed_members(parent["keys"], obj))
        )
        return F.when(parent["data_type"].startswith(OBJECT), children).otherwise(
            F.array()
        )

    def visit_level(state: Column, _: Column) -> Column:
        level = state["level"]
        seen = F.concat(
            state["seen"], F.transform(level, lambda node: node.dropFields("value"))
        )
        next_level = F.flatten(F.transform(level, get_children))
        next_state = F.struct(next_level.alias("level"), seen.alias("seen"))
        return F.when(F.size(level) == 0, state).otherwise(next_state)

    fields_ddl = "keys array<string>, data_type string"
    initial_state = F.struct(
        get_typed_members(F.array().cast("array<string>"), document), F.array()
    ).cast(
        f"struct<level array<struct<{fields_ddl}, value variant>>, seen array<struct<{fields_ddl}>>>"
    )
    return F.aggregate(
        json_values.build_depth_sequence(text),
        initial_state,
        visit_level,
        lambda state: state["seen"],
    )


def _infer_data_type(value: Column) -> Column:
    def to_property_type(schema: Column) -> Column:
        integers = F.coalesce(
            F.try_variant_get(value, "$", "array<long>"),
            F.array(F.try_variant_get(value, "$", "long")),
        )
        overflows_int = F.exists(integers, lambda number: ~number.between(*INT_RANGE))
        case_expr = F
        for prefix, suffix in (("", ""), ("ARRAY<", "[]")):
            case_expr = case_expr.when(
                schema.startswith(f"{prefix}BIGINT") & overflows_int, f"number{suffix}"
            )
            for name, data_type in _TYPE_MAPPING.items():
                case_expr = case_expr.when(
                    schema.startswith(prefix + name), data_type + suffix
                )
        return case_expr

    # Bind the schema to a lambda variable so that it is evaluated only once.
    return F.transform(F.array(F.schema_of_variant(value)), to_property_type)[0]
