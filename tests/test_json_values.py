import datetime
import json
import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from tests.helpers import MESSAGES, NOTE, create_df, message, collect_rows, make_uuid
from vectorload import define_class
from vectorload.functions import json_values
from vectorload.operators.messages import (
    Route,
    decode_messages,
    build_message_objects,
    build_routed_objects,
)
from vectorload.options import Roles

# The malformed JSON in this file is synthetic test data.


def evaluate(spark, texts, build_expr, **parse_options):
    df = create_df(spark, [(text,) for text in texts], "text string")
    parsed_df = json_values.with_json(df, "document", F.col("text"), **parse_options)
    return (
        parsed_df.select(build_expr(F.col("document"))).toArrow().column(0).to_pylist()
    )


def read(spark, texts, type_name, **read_options):
    data_type = DataType.fromDDL(type_name)
    return evaluate(
        spark,
        texts,
        lambda d: json_values.read_value(d, data_type, **read_options),
        signed_zeros=True,
    )


def test_duplicate_key_uses_last_value(spark):
    texts = ['{"a":1,"a":2}', '{"a":3,"b":{"c":1,"c":2}}']
    assert read(spark, texts, "a int") == [{"a": 2}, {"a": 3}]


def test_parsing_requires_single_valid_json_value(spark):
    valid = {
        "{}": "object",
        " [1]\r\n": "list",
        "null": "null",
        '"x"': "text",
        "1e3": "number",
    }
    invalid = [
        None,
        "",
        " ",
        "{} x",
        "{},{}",
        "{}]",
        '{},"x"]',
        "{a:1}",
        "{'a':1}",
        '{"a":1,}',
        "NaN",
    ]
    invalid += ["01", '"\t"', "﻿{}", "{} // note", '{"a":']
    assert evaluate(spark, [*valid, *invalid], json_values.kind_of) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


@pytest.mark.parametrize(
    ("type_name", "values"),
    [
        (
            "string",
            {'"5"': "5", '""': "", "5": None, "true": None, "[]": None, "null": None},
        ),
        (
            "int",
            {
                "-2147483648": -(2**31),
                "2147483648": None,
                "1.0": None,
                "1e2": None,
                '"1"': None,
            },
        ),
        (
            "double",
            {"1": 1.0, "2.5e-1": 0.25, "1" + "0" * 40: 1e40, '"1"': None, "true": None},
        ),
        ("boolean", {"false": False, "0": None, '"true"': None}),
        (
            "date",
            {
                '"2025-03-01T00:00:00Z"': datetime.date(2025, 3, 1),
                '"soon"': None,
                "5": None,
            },
        ),
        ("array<string>", {'["a",1,null,["b"]]': ["a", None, None, None], '"a"': None}),
        ("array<int>", {'[1,"2",3.5]': [1, None, None], "{}": None}),
        (
            "array<float>",
            {"[1,null,0.5]": [1, None, 0.5], "[]": [], '[1,"2"]': None, "[[1]]": None},
        ),
        (
            "array<array<float>>",
            {"[[1],[],null]": [[1], [], None], "[1]": None, '[["1"]]': None},
        ),
        (
            "struct<a:int,b:string>",
            {
                '{"a":"x","b":"y"}': {"a": None, "b": "y"},
                '{"A":1}': {"a": None, "b": None},
                "[]": None,
            },
        ),
    ],
)
def test_read_value_returns_null_on_type_mismatch(spark, type_name, values):
    assert read(spark, list(values), type_name) == list(values.values())


JSON_STRATEGY = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-(2**33), 2**33)
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text('a"\\-0.é\n😀', max_size=6),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.sampled_from("abAc"), inner),
    max_leaves=8,
)


def reference_read_value(value, data_type):
    """Compute the expected result of reading ``value`` as ``data_type`` in pure Python."""
    if isinstance(data_type, StructType):
        is_object = isinstance(value, dict)
        return (
            {
                f.name: reference_read_value(value.get(f.name), f.dataType)
                for f in data_type
            }
            if is_object
            else None
        )
    if isinstance(data_type, ArrayType):
        return (
            [reference_read_value(v, data_type.elementType) for v in value]
            if isinstance(value, list)
            else None
        )
    matches_type = {
        "string": type(value) is str,
        "boolean": type(value) is bool,
        "int": type(value) is int and -(2**31) <= value < 2**31,
        "double": type(value) in (int, float),
    }
    return value if matches_type[data_type.simpleString()] else None


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.fixed_dictionaries(dict.fromkeys("abcde", JSON_STRATEGY)),
        min_size=40,
        max_size=40,
    )
)
def test_read_value_matches_reference_implementation(spark, documents):
    type_name = """
        a string, b double, c array<int>, d struct<a boolean, b array<string>>,
        e array<struct<a double, c int>>"""
    texts = [
        json.dumps(document, ensure_ascii=n % 2 == 0)
        for n, document in enumerate(documents)
    ]
    schema = DataType.fromDDL(type_name)
    assert read(spark, texts, type_name) == [
        reference_read_value(document, schema) for document in documents
    ]


def test_supports_case_insensitive_field_names(spark):
    actual = read(
        spark,
        ['{"A":[{"FirstName":"x"}]}'],
        "a array<struct<firstName string>>",
        any_case=True,
    )
    assert actual == [{"a": [{"firstName": "x"}]}]


def test_preserves_negative_zero_without_modifying_strings(spark):
    text = '{"t":"-0.0 \\" -0.0","v":[-0.0,-0.01,0.0,-0.00,-0.0e0],"n":-0.0}'
    (actual,) = read(spark, [text], "t string, v array<float>, n double")
    assert actual["t"] == '-0.0 " -0.0'
    assert [math.copysign(1, x) for x in [*actual["v"], actual["n"]]] == [
        -1,
        -1,
        1,
        -1,
        -1,
        -1,
    ]


def test_long_strings_are_not_truncated(spark):
    long_text = "é\\n" * 400_000
    assert read(spark, [f'["{long_text}"]'], "array<string>") == [["é\n" * 400_000]]


def test_extracts_key_paths_at_any_depth(spark):
    texts = [
        '{"A":{"b":[[{"C":null}],{"d":{}}]},"a":1,"":{"":2}}',
        "{}",
        '{"x":' * 40 + "1" + "}" * 40,
    ]
    key_paths = evaluate(
        spark, texts, lambda d: json_values.extract_key_paths(F.array(d), F.col("text"))
    )
    assert list(map(sorted, key_paths)) == [
        ["", ".", "a", "a.b", "a.b.c", "a.b.d"],
        [],
        [".".join("x" * n) for n in range(1, 41)],
    ]


def test_rejected_messages_report_first_applicable_reason(spark):
    expected_reasons = {
        None: "no_value",
        b"": "no_value",
        b"[{}]": "not_an_object",
        b'{"key": "%s", "v": [], "title": "\xff"}'
        % make_uuid(1).encode(): "not_an_object",
        b'{"KEY": "x"}': "no_id",
        b'{"key": 7, "v": []}': "no_id",
        b'{"key": "x"}': "bad_id",
        b'{"key": "%s", "v": ["1"]}' % make_uuid(1).encode(): "no_vector",
        b'{"key": "%s", "v": [null], "stars": "many"}' % make_uuid(1).encode(): None,
    }
    messages_df = create_df(
        spark, [message(n, value) for n, value in enumerate(expected_reasons)], MESSAGES
    )
    objects_df = build_message_objects(
        messages_df, Route(NOTE, Roles(id="key", vector="v"))
    )
    assert collect_rows(
        objects_df, "source.offset_no", F.get("_faults.reason", 0), "source.msg_value"
    ) == [
        (n, reason, value) for n, (value, reason) in enumerate(expected_reasons.items())
    ]


def test_property_can_share_name_with_message_column(spark):
    definition = define_class(
        "C", topic="text", geo="geoCoordinates", phone="phoneNumber"
    )
    value = {
        "topic": "inner",
        "geo": {"latitude": 1, "longitude": "?"},
        "phone": {"input": "1"},
    }
    messages_df = create_df(
        spark, [message(0, value), message(1, value, topic="stray")], MESSAGES
    )
    assert collect_rows(
        decode_messages(messages_df.limit(1), Route(definition)), "topic"
    ) == [("inner",)]
    routed_df = build_routed_objects(messages_df, {"notes": Route(definition)})
    assert collect_rows(routed_df, "properties_json", "_faults.reason") == [
        ('{"topic":"inner","geo":{"latitude":1.0},"phone":{"input":"1"}}', []),
        (None, ["unknown_topic"]),
    ]
