"""Test schema inference against a pure-Python reference that traverses every message."""

import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq

import vectorload
from tests.helpers import MESSAGES, create_df, message, sort_rows, collect_rows
from vectorload import ClassDefinition, define_class
from vectorload.jobs.audits.topics import infer_class_definitions
from vectorload.jobs.tables import stream_topics
from vectorload.operators.inference import property_types, infer_classes
from vectorload.streaming.queries import AVAILABLE_NOW_TRIGGER

TYPE_NAMES = {str: "text", bool: "boolean", dict: "object", int: "int", float: "number"}


def get_type_name(value):
    if isinstance(value, list):
        item_types = {
            get_type_name(item) if not isinstance(item, list) else "list"
            for item in value
        } - {None}
        item_types = {"number"} if item_types == {"int", "number"} else item_types
        return (
            f"{item_types.pop()}[]"
            if len(item_types) == 1 and item_types != {"list"}
            else None
        )
    if type(value) is int and not -(2**31) <= value < 2**31:
        return "number"
    return TYPE_NAMES.get(type(value))


def reference_infer_types(messages):
    counts_by_path = defaultdict(Counter)

    def count_types(topic, prefix, fields):
        for key, value in fields.items():
            if type_name := get_type_name(value):
                counts_by_path[topic, prefix + key][type_name] += 1
                for child in {"object": [value], "object[]": value}.get(type_name, ()):
                    count_types(topic, f"{prefix}{key}.", child or {})

    for topic, payload in messages:
        try:
            document = json.loads((payload or b"").decode(), parse_constant=int)
        except (ValueError, RecursionError):
            continue
        count_types(topic, "", document if isinstance(document, dict) else {})
    for path, type_counts in counts_by_path.items():
        for suffix in ("", "[]"):
            if f"number{suffix}" in type_counts:
                type_counts[f"number{suffix}"] += type_counts.pop(f"int{suffix}", 0)
        inferred_type = min(
            type_counts, key=lambda type_name: (-type_counts[type_name], type_name)
        )
        yield *path, inferred_type, type_counts.total(), type_counts.total() - type_counts[
            inferred_type
        ]


def test_inferred_classes_match_reference_and_support_loading(runs, tables, target):
    result_df, work_dir = runs(infer_class_definitions)
    messages = pq.read_table(
        f"{tables}/topic_messages.parquet", columns=["topic", "msg_value"]
    )
    assert collect_rows(result_df) == sort_rows(
        reference_infer_types(zip(*messages.to_pydict().values()))
    )
    assert not (work_dir / "target").exists()

    (definition_file,) = (work_dir / "definitions" / "topic=people").glob("part-*")
    target.create_classes(
        ClassDefinition.from_dict(json.loads(definition_file.read_text()))
    )
    options = {
        "className": "People",
        "path": target.path,
        "checkpointLocation": f"{work_dir}/state",
    }
    people_stream = stream_topics(target.spark, tables, "people")
    vectorload.load_messages(
        people_stream, options, trigger=AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    assert (
        target.read("People").filter("""properties_json LIKE '%"zipcode":%'""").count()
        > 100
    )


def test_infers_types_for_mixed_nested_and_boundary_values(spark):
    # All messages are synthetic, including the malformed ones.
    payloads = [
        b'{"a": 2147483647, "b": 2147483648, "c": 1.0, "d": [1, null], "e": "x", "e": true}',
        b'{"d": [1, 2.5], "f": [1, "1"], "g": [[{"h": 1}]], "i": [null], "j": [true, 1], "k": {}}',
        b'{"m": [{"n": {"o": [3e0]}}, null, {"n": 1, "N": []}], "p": [{"q": 1}, 2]}',
        b'{"r": [4294967296]}',
        b'{"s": {"t": 1}, "s.t": "dotted", "u": 99999999999999999999999, "a": "tie", "v": -0}',
        b'[{"a": 1}]',
        b'{"a": 1} {"a": 1}',
        None,
    ]
    messages = [
        message(n, payload, topic="my_topic") for n, payload in enumerate(payloads)
    ]
    types_df = property_types(create_df(spark, messages, MESSAGES))
    assert collect_rows(types_df.drop("keys")) == sort_rows(
        reference_infer_types(("my_topic", p) for p in payloads)
    )
    expected = {
        "a": "int",
        "d": "number[]",
        "b": "number",
        "c": "number",
        "e": "boolean",
    }
    expected |= {
        "m": [{"n": "int"}],
        "r": "number[]",
        "s": {"t": "int"},
        "u": "number",
        "v": "int",
    }
    assert infer_classes(types_df) == {"my_topic": define_class("MyTopic", **expected)}
