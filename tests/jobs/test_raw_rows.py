"""Test that the data source and ``load`` produce the same objects and rejects from raw rows."""

import json

import pytest

import vectorload
from tests.helpers import (
    NOTE,
    RecordingClient,
    create_df,
    sort_rows,
    read_recorded_requests,
    collect_rows,
    make_uuid,
)
from vectorload import define_class
from vectorload.jobs.classes import FULL_ARTICLE, VENUE
from vectorload.jobs.tables import read_table

ARRAY_CLASS = define_class(
    "Lists",
    scores="number[]",
    daily_views="int[]",
    review_flags="boolean[]",
    review_dates="date[]",
    updated_at="date",
    rating="number",
    price="int",
    stars="text",
)
CASES = [
    (
        FULL_ARTICLE,
        "articles",
        [*reversed(FULL_ARTICLE.property_names), "id_col", "embedding"],
    ),
    (ARRAY_CLASS, "articles", ARRAY_CLASS.property_names),
    (
        VENUE,
        "places",
        ["title TITLE", "geo_json geo", "phone_json phone", "photo", "details"],
    ),
]


@pytest.mark.parametrize(("definition", "table", "columns"), CASES)
def test_data_source_write_of_raw_rows_matches_load(
    spark, tables, tmp_path, definition, table, columns
):
    vectorload.register(spark)
    df = read_table(spark, tables, table).selectExpr(*columns)
    results = []
    roles = {"id": "id_col", "vector": "embedding"} if "id_col" in columns else {}
    for write_method in ("load", "format"):
        target = vectorload.ObjectTable(spark, str(tmp_path / write_method))
        target.create_classes(definition)
        options = {
            "className": definition.name,
            "path": target.path,
            "tenant": "t",
            **roles,
        }
        options["quarantine"] = (tmp_path / f"{write_method}_rejects").as_uri()
        if write_method == "load":
            vectorload.load(df, options)
        else:
            df.write.format("vectorload").options(**options).mode("append").save()
        stored_df = target.read(definition.name)
        compared_columns = [
            "properties_json",
            "tenant_name",
            "vector",
            *(["object_id"] if roles else []),
        ]
        objects = [
            repr(
                (
                    json.dumps(
                        json.loads(properties_json, parse_int=float), sort_keys=True
                    ),
                    *rest,
                )
            )
            for properties_json, *rest in collect_rows(stored_df, *compared_columns)
        ]
        rejected_df = vectorload.read_quarantine(spark, options["quarantine"])
        results.append(
            (sorted(objects), collect_rows(rejected_df, "object_id", "faults"))
        )
        assert roles or stored_df.select("object_id").distinct().count() == len(objects)
    assert results[0] == results[1] and all(results[0])


def test_json_client_receives_same_payloads_for_raw_and_prepared_rows(spark, tmp_path):
    vectorload.register(spark)
    rows = [
        (make_uuid(1), None, "é", [0.5, None], [[1.0], []]),
        (make_uuid(2), 3, None, [], []),
    ]
    schema = (
        "k string, stars long, title string, v array<double>, m array<array<float>>"
    )
    df = create_df(spark, rows, schema)
    base_options = {
        "className": NOTE.name,
        "id": "k",
        "vectors:one": "v",
        "multiVectors:many": "m",
    }
    sent_payloads = []
    for input_type in ("prepared", "raw"):
        (requests_dir := tmp_path / input_type).mkdir()
        options = base_options | {
            "client": f"tests.helpers:{RecordingClient.__name__}",
            "host": str(requests_dir),
        }
        input_df = vectorload.prepare(df, options) if input_type == "prepared" else df
        input_df.write.format("vectorload").options(**options).mode("append").save()
        objects = (
            obj
            for request in read_recorded_requests(requests_dir)
            for obj in request["objects"]
        )
        sent_payloads.append(
            sort_rows(json.dumps(obj, sort_keys=True) for obj in objects)
        )
    assert sent_payloads[0] == sent_payloads[1] and len(sent_payloads[0]) == 2


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"path": "/local/folder"}, "local to each executor"),
        ({"className": "Other"}, "no class"),
    ],
)
def test_rejects_local_path_and_unknown_class(spark, target, change, complaint):
    vectorload.register(spark)
    writer = create_df(spark, [("a", 1)], "title string, stars int").write.format(
        "vectorload"
    )
    with pytest.raises(Exception, match=complaint):
        writer.options(**{"className": "Note", "path": target.path} | change).mode(
            "append"
        ).save()
