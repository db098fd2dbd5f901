"""Test restoring a full export against a pure-Python reference implementation."""

import json
import re

import pyarrow.parquet as pq

from tests.helpers import (
    NOTE,
    write_stream_file,
    create_df,
    sort_rows,
    collect_rows,
    make_uuid,
)
from vectorload import ObjectTable, read_quarantine, restore
from vectorload.functions.ids import UUID_PATTERN
from vectorload.jobs.loads.existing import restore_all_classes
from vectorload.jobs.tables import SCHEMAS, read_table
from vectorload.operators.catalog import read_definitions

PYTHON_TYPES = {"int": (int,), "number": (int, float), "boolean": (bool,)}
DEFAULTS = {"int": 0, "number": 0, "boolean": False, "date": "1970-01-01T00:00:00Z"}


def fit(value, data_type, nested_properties, use_default):
    if data_type.endswith("[]") and data_type != "uuid[]":
        if not isinstance(value, list):
            return [] if use_default else None
        conformed = (
            fit(element, data_type[:-2], nested_properties, True) for element in value
        )
        return [element for element in conformed if element is not None]
    if data_type in ("object", "geoCoordinates", "phoneNumber"):
        if not isinstance(value, dict) or data_type != "object":
            return value if isinstance(value, dict) else None
        return {
            p.name: fit(value.get(p.name), p.data_type, p.nested, False)
            for p in nested_properties
        }
    if type(value) in PYTHON_TYPES.get(data_type, (str,)) and (
        data_type != "int" or -(2**31) <= value < 2**31
    ):
        return value
    return DEFAULTS.get(data_type, "") if use_default else None


def flatten(value, path):
    if isinstance(value, dict):
        for key, child in value.items():
            yield from flatten(child, f"{path}.{key}" if path else key)
    elif isinstance(value, list):
        for index, child in enumerate(value):
            yield from flatten(child, f"{path}[{index}]")
    elif isinstance(value, bool):
        yield path, None, None, value
    elif isinstance(value, str):
        yield path, value, None, None
    elif value is not None:
        yield path, None, float(value), None


def reference_restore(spark, data_dir):
    definitions = read_definitions(read_table(spark, data_dir, "class_properties"))
    properties_by_class = {
        definition.name: definition.properties for definition in definitions
    }
    for row in pq.read_table(f"{data_dir}/stored_objects.parquet").to_pylist():
        try:
            parsed = json.loads(row["properties_json"] or "", parse_constant=int)
        except ValueError:
            continue
        is_valid = row["class_name"] in properties_by_class and re.fullmatch(
            UUID_PATTERN, row["object_id"]
        )
        if is_valid and isinstance(parsed, dict):
            properties = properties_by_class[row["class_name"]]
            conformed = {
                p.name: fit(parsed.get(p.name), p.data_type, p.nested, True)
                for p in properties
            }
            for leaf in flatten(conformed, ""):
                yield row["class_name"], row["tenant_name"], row["object_id"], *leaf


def test_restored_sample_matches_reference(spark, runs, tables):
    assert collect_rows(runs(restore_all_classes)[0]) == sort_rows(
        reference_restore(spark, tables)
    )


def test_restore_conforms_all_types_and_is_idempotent(spark, tmp_path):
    data_types = [
        "date",
        "date[]",
        "uuid[]",
        "geoCoordinates",
        "object[]",
        "object",
        "int[]",
    ]
    properties = [
        (n, "A", None, n, f"p{n}", [data_type])
        for n, data_type in enumerate(data_types)
    ]
    properties += [(10, "A", 4, 0, "n", ["int"]), (11, "A", 4, 1, "n", ["text"])]
    # Synthetic test data.
    properties_json = '{"p0":"soon","p1":[1],"p2":["u"],"p3":{"x":[0,null,"a"]},"p4":[1,{"n":2},{"n":"2"}]}'
    objects = [
        (make_uuid(1), "A", "t", properties_json, [0.5]),
        (make_uuid(2), "A", None, '{"p5":{"z":1},"p6":[1.5,3000000000,7]}', None),
        (make_uuid(3), "B", None, "{}", None),
        ("bad", "A", None, "{}", None),
        (make_uuid(4), "A", None, "[]", None),
    ]
    for name, rows in {
        "class_properties": properties,
        "stored_objects": objects,
    }.items():
        write_stream_file(tmp_path / f"{name}.parquet", rows, SCHEMAS[name])
    work_dir = tmp_path / "work"
    for _ in range(2):
        result = collect_rows(restore_all_classes(spark, str(tmp_path), str(work_dir)))
        assert result == sort_rows(reference_restore(spark, str(tmp_path)))
        reasons = collect_rows(
            read_quarantine(spark, str(work_dir / "quarantine")), "reason"
        )
        assert reasons == [("bad_json",), ("invalid_id",), ("unknown_class",)]
    assert ("A", "t", make_uuid(1), "p4[0].n", None, 2.0, None) in result
    stored_df = ObjectTable(spark, str(work_dir / "target")).current("A")
    assert collect_rows(stored_df, "object_id", "vector") == [
        (make_uuid(1), [0.5]),
        (make_uuid(2), None),
    ]


def test_shared_quarantine_preserves_rejected_rows_from_each_export(
    spark, tmp_path, target
):
    schema = "object_id string, class_name string, tenant_name string, properties_json string"
    options = {"path": target.path, "quarantine": str(tmp_path / "quarantine")}
    for invalid_id in ("first", "second", "first"):
        export_df = create_df(
            spark, [(invalid_id, "Note", None, "{}")], f"{schema}, vector array<float>"
        )
        assert collect_rows(restore(export_df, [NOTE], options), "object_id") == [
            (invalid_id,)
        ]
    quarantine_df = read_quarantine(spark, options["quarantine"])
    assert collect_rows(quarantine_df, "object_id") == [("first",), ("second",)]
