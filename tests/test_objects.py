import datetime
import json
import math
import uuid

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import EMPTY, NOTE, create_df, sort_rows, collect_rows, make_uuid
from vectorload import ClassDefinition, Property, define_class
from vectorload.functions import ids
from vectorload.operators.objects import (
    accepted,
    build_objects,
    payload,
    with_generated_ids,
)
from vectorload.options import Roles

SCALARS = {
    "text": (st.text(max_size=4), ""),
    "int": (st.integers(-(2**31), 2**31 - 1), 0),
    "number": (st.floats(allow_nan=False, allow_infinity=False), 0.0),
    "boolean": (st.booleans(), False),
    "date": (st.dates(), datetime.date(1970, 1, 1)),
}


def property_lists(depth):
    leaf_types = st.sampled_from([*SCALARS, *(f"{name}[]" for name in SCALARS)])
    spec_strategy = st.tuples(leaf_types, st.just(()))
    if depth:
        spec_strategy |= st.tuples(
            st.sampled_from(["object", "object[]"]), property_lists(depth - 1)
        )
    return st.lists(spec_strategy, min_size=1, max_size=4).map(
        lambda specs: tuple(Property(f"p{n}", *spec) for n, spec in enumerate(specs))
    )


def values_of(prop):
    base_type = prop.data_type.removesuffix("[]")
    if base_type == "object":
        base_strategy = st.fixed_dictionaries(
            {child.name: values_of(child) for child in prop.nested}
        )
    else:
        base_strategy = SCALARS[base_type][0]
    return st.none() | (
        base_strategy
        if base_type == prop.data_type
        else st.lists(st.none() | base_strategy, max_size=3)
    )


def reference_encode(prop, value):
    """Compute the expected encoding of a property value or array element in pure Python."""
    base_type = prop.data_type.removesuffix("[]")
    if base_type != prop.data_type:
        element = Property(prop.name, base_type, prop.nested)
        return [
            reference_encode(element, v)
            for v in value or ()
            if v is not None or base_type != "object"
        ]
    if base_type == "object":
        non_null_children = [
            child for child in prop.nested if value[child.name] is not None
        ]
        return {
            child.name: reference_encode(child, value[child.name])
            for child in non_null_children
        }
    value = SCALARS[base_type][1] if value is None else value
    return f"{value.isoformat()}T00:00:00Z" if base_type == "date" else value


@settings(
    max_examples=20,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.data())
def test_nested_class_encoding_matches_reference_implementation(spark, data):
    definition = ClassDefinition("C", data.draw(property_lists(3)))
    row_strategy = st.tuples(*map(values_of, definition.properties))
    rows = data.draw(st.lists(row_strategy, min_size=4, max_size=8))
    objects_df = build_objects(
        create_df(spark, rows, definition.schema.toDDL()), definition
    )
    assert [
        json.loads(row.properties_json)
        for row in objects_df.select("properties_json").collect()
    ] == [
        {
            prop.name: reference_encode(prop, value)
            for prop, value in zip(definition.properties, row)
            if value is not None or prop.data_type != "object"
        }
        for row in rows
    ]


def collect_payloads(df, definition, roles):
    objects_df = accepted(build_objects(df, definition, roles))
    return [json.loads(text) for (text,) in collect_rows(objects_df, payload(roles))]


def test_payload_with_every_role(spark):
    roles = Roles(
        id="key",
        tenant='t"1',
        vector="v",
        vectors={"plain": "tokens", "Again": "tokens"},
        multi_vectors={"tokens": "m"},
    )
    title = 'a "b" \\ }\n é😀'
    df = create_df(
        spark,
        [(title, None, make_uuid(1), [0.5], [1.0, 2.0], [[3.0], []])],
        "title string, stars int, key string, v array<double>, "
        "tokens array<float>, m array<array<float>>",
    )
    assert collect_payloads(df, NOTE, roles) == [
        {
            "class": "Note",
            "id": make_uuid(1),
            "tenant": 't"1',
            "vector": [0.5],
            "properties": {"title": title, "stars": 0},
            "vectors": {
                "plain": [1.0, 2.0],
                "Again": [1.0, 2.0],
                "tokens": [[3.0], []],
            },
        }
    ]


def test_role_columns_are_excluded_from_properties(spark):
    df = create_df(spark, [(make_uuid(1), 2)], "title string, stars int")
    assert collect_payloads(df, NOTE, Roles(id="title")) == [
        {"class": "Note", "id": make_uuid(1), "properties": {"stars": 2}}
    ]


def test_geo_and_phone_encode_as_objects_from_json_strings_or_structs(spark):
    definition = define_class("C", geo="geoCoordinates", phone="phoneNumber")
    json_df = create_df(
        spark,
        [
            (
                '{"longitude": 2, "latitude": null, "x": 1}',
                '{"input": "1", "valid": true}',
            ),
            (" ", None),
        ],
        "geo string, phone string",
    )
    struct_df = create_df(
        spark,
        [((2.0, None), ("1", True)), (None, None)],
        "geo struct<longitude float, latitude double>, phone struct<input string, valid boolean>",
    )
    expected = [{"geo": {"longitude": 2.0}, "phone": {"input": "1", "valid": True}}, {}]
    for df in (json_df, struct_df):
        assert [
            obj["properties"] for obj in collect_payloads(df, definition, Roles())
        ] == expected


def test_reports_all_validation_errors_per_row(spark):
    definition = define_class("C", n="int", geo="geoCoordinates", phone="phoneNumber")
    roles = Roles(
        id="key",
        tenant_column="t",
        require_tenant=True,
        vector="v",
        multi_vectors={"x": "m"},
    )
    df = create_df(
        spark,
        [
            (1, None, None, make_uuid(1), "a", [math.nan, None], [[]]),
            (2**40, '{"latitude": "1"}', "[]", None, "", None, [None]),
            (None, "{", "{} {}", make_uuid(1) + "\n", None, [], None),
        ],
        "n bigint, geo string, phone string, key string, t string, "
        "v array<float>, m array<array<float>>",
    )
    assert [
        row.reason
        for row in build_objects(df, definition, roles)
        .select("_faults.reason")
        .collect()
    ] == [
        [],
        [
            "out_of_range",
            "bad_coordinates",
            "bad_json",
            "null_id",
            "no_tenant",
            "null_vector",
            "null_multi_vector",
        ],
        ["bad_json", "bad_json", "invalid_id", "no_tenant", "null_multi_vector"],
    ]


def test_generated_ids_are_unique_and_deterministic_per_seed(spark):
    objects_df = build_objects(spark.range(0, 50, numPartitions=4).drop("id"), EMPTY)
    first_ids, same_seed_ids, other_seed_ids = (
        collect_rows(with_generated_ids(objects_df, seed), "object_id")
        for seed in (1, 1, 2**50)
    )
    assert first_ids == same_seed_ids and len({*first_ids, *other_seed_ids}) == 100


def test_derived_ids_are_uuid5_of_escaped_keys(spark):
    keys = [("a", "b/c"), ("a/b", "c"), ("é", "%2F"), ("a", None)]
    roles = Roles(id_from=("x", "y"), id_namespace=uuid.NAMESPACE_DNS)
    objects_df = build_objects(
        create_df(spark, keys, "x string, y string"), EMPTY, roles
    )
    names = ["a/b%2Fc", "a%2Fb/c", "é/%252F"]
    assert collect_rows(objects_df, "object_id", "_faults.reason") == sort_rows(
        [
            *((str(uuid.uuid5(uuid.NAMESPACE_DNS, name)), []) for name in names),
            (None, ["null_id"]),
        ]
    )


VALID_ID = "0123abcd-0000-ffff-ffff-0123456789ab"


@pytest.mark.parametrize(
    ("text", "verdict", "repaired"),
    [
        (VALID_ID.upper(), "ok", VALID_ID),
        (None, "missing", None),
        ("", "malformed", None),
        (VALID_ID + "\n", "malformed", VALID_ID),
        (f" {{{VALID_ID}}}", "malformed", VALID_ID),
        ("urn:uuid:" + VALID_ID.replace("-", ""), "malformed", VALID_ID),
        ("URN:UUID:" + VALID_ID, "malformed", None),
        ("urn:uuid:urn:uuid:" + VALID_ID, "malformed", None),
        (VALID_ID.replace("1", "١"), "malformed", None),
        (VALID_ID[:-1], "malformed", None),
    ],
)
def test_classifies_and_normalizes_ids(spark, text, verdict, repaired):
    id_col = F.col("text")
    df = create_df(spark, [(text,)], "text string")
    assert collect_rows(df, ids.classify_id(id_col), ids.normalize_uuid(id_col)) == [
        (verdict, repaired)
    ]
