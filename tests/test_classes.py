import pytest

from tests.helpers import create_df, sort_rows, collect_rows
from vectorload import ClassDefinition, Property, define_class
from vectorload.jobs.tables import SCHEMAS
from vectorload.operators.catalog import resolve_column_types
from vectorload.operators.conform import target_schema
from vectorload.options import Roles


@pytest.mark.parametrize(
    ("class_type", "spark_type"),
    [
        ("text", "string"),
        ("string[]", "array<string>"),
        ("int", "int"),
        ("number[]", "array<double>"),
        ("boolean[]", "array<boolean>"),
        ("date", "date"),
        ("object", "struct<>"),
        ("object[]", "array<struct<>>"),
        ("geoCoordinates", "string"),
        ("blob", "string"),
        ("uuid[]", "string"),
        ("SomeOtherClass", "string"),
    ],
)
def test_maps_property_types_to_spark_types(class_type, spark_type):
    assert Property("p", class_type).spark_type.simpleString() == spark_type


def test_class_definition_round_trips_through_dict():
    shelf = define_class("Shelf", name="text", books=[{"author": {"born": "date"}}])
    assert ClassDefinition.from_dict(shelf.to_dict()) == shelf
    assert (
        ClassDefinition.from_dict({"class": "Bare", "properties": None}).properties
        == ()
    )


def test_role_columns_are_appended_and_override_same_named_properties():
    roles = Roles(
        id="key", vector="v", vectors={"a": "w", "b": "w"}, multi_vectors={"c": "m"}
    )
    assert target_schema(
        define_class("C", key="text", n="int"), roles
    ).simpleString() == (
        "struct<n:int,v:array<float>,key:string,w:array<float>,m:array<array<float>>>"
    )


def test_catalog_orders_siblings_and_skips_unreachable_properties(spark):
    properties = [
        (1, "A", None, 1, "top", ["object[]", "text"]),
        (4, "A", 1, 2, "later", ["int[]"]),
        (3, "B", 1, 2, "tied", ["object"]),
        (2, "A", 1, 7, "we<,ird", [None]),
        (5, "A", 4, 1, "under_a_list", ["int"]),
        (6, "A", 99, 1, "orphan", ["int"]),
        (7, "A", 8, 1, "ring", ["object"]),
        (8, "A", 7, 1, "ring", ["object"]),
        (9, "A", None, 2, "bare", []),
    ]
    assert collect_rows(
        resolve_column_types(create_df(spark, properties, SCHEMAS["class_properties"]))
    ) == sort_rows(
        [
            (
                1,
                "A",
                "top",
                1,
                "array<struct<tied:struct<>,later:array<int>,we<,ird:string>>",
            ),
            (2, "A", "top.we<,ird", 2, "string"),
            (3, "B", "top.tied", 2, "struct<>"),
            (4, "A", "top.later", 2, "array<int>"),
            (9, "A", "bare", 1, "string"),
        ]
    )


def test_catalog_resolves_nesting_beyond_default_spark_recursion_limit(spark):
    depth = 105
    properties = [
        (n, "A", n - 1 if n else None, 1, "x", ["object"]) for n in range(depth)
    ]
    types_by_depth = dict(
        collect_rows(
            resolve_column_types(
                create_df(spark, properties, SCHEMAS["class_properties"])
            ),
            "depth_no",
            "column_type",
        )
    )
    assert types_by_depth[depth] == "struct<>"
    assert types_by_depth[1] == "struct<x:" * (depth - 1) + "struct<>" + ">" * (
        depth - 1
    )
