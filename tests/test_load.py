import json
import os
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

import vectorload
from tests.helpers import (
    RecordingClient,
    write_stream_file,
    create_df,
    sort_rows,
    collect_properties,
    read_recorded_requests,
    collect_rows,
    make_uuid,
)
from vectorload import load
from vectorload.operators import receipts
from vectorload.operators.conform import document_schema
from vectorload.options import Roles
from vectorload.sinks.folder import FolderClient
from vectorload.sources import json_files

NOTES_SCHEMA = "title string, stars bigint"
KEYED_NOTES_SCHEMA = f"{NOTES_SCHEMA}, key string, seq int"


@pytest.fixture
def to_table(target):
    return {"className": "Note", "path": target.path}


@pytest.fixture
def to_recorder(tmp_path):
    return {"className": "Note", "client": RecordingClient, "host": str(tmp_path)}


def test_requests_use_batch_size_and_connection_settings(spark, tmp_path, to_recorder):
    df = create_df(spark, [("same", None)] * 22, NOTES_SCHEMA).coalesce(1)
    # The API key and header are dummy test values.
    settings = {
        "apiKey": "k",
        "header:X-A": "b",
        "timeout": 7,
        "consistencyLevel": "ALL",
    }
    delivery = load(df, to_recorder | settings, batchSize=10, tenant="t")
    requests = read_recorded_requests(tmp_path)
    sent_objects = [obj for request in requests for obj in request.pop("objects")]
    assert (
        delivery.delivered,
        len({obj["id"] for obj in sent_objects}),
        len(requests),
    ) == (22, 22, 3)
    assert {(obj["tenant"], str(obj["properties"])) for obj in sent_objects} == {
        ("t", "{'title': 'same', 'stars': 0}")
    }
    assert requests[0] == {
        "consistency_level": "ALL",
        "headers": {"x-a": "b"},
        "secrets": {"apiKey": "k"},
        "timeout": 7,
    }


def test_requests_are_grouped_by_tenant(spark, tmp_path, to_recorder):
    tenants = ["a", None, "", "A"] * 5
    df = create_df(
        spark, [("x", 1, t) for t in tenants], f"{NOTES_SCHEMA}, owner string"
    )
    load(df, to_recorder, tenantColumn="owner", sendTasks=1)
    request_tenants = [
        [obj.get("tenant") for obj in r["objects"]]
        for r in read_recorded_requests(tmp_path)
    ]
    assert sort_rows(request_tenants) == sort_rows(
        [tenant] * 5 for tenant in tenants[:4]
    )


@pytest.mark.parametrize(
    ("change", "error"),
    [
        ({"mode": "overwrite"}, vectorload.OptionError),
        ({"mode": "ignore"}, vectorload.OptionError),
        ({"client": "no.such:Client"}, vectorload.OptionError),
        ({"className": "Missing"}, vectorload.ClassNotFoundError),
        ({"ignore": None}, vectorload.SchemaMismatchError),
        ({"vector": "key"}, vectorload.UnsupportedTypeError),
        ({"id": "key"}, vectorload.InvalidRowsError),
    ],
    ids=str,
)
def test_validation_errors_are_raised_before_sending(
    spark, tmp_path, to_recorder, change, error
):
    df = create_df(
        spark, [("a", 1, make_uuid(1), 1), ("b", 1, "nonsense", 2)], KEYED_NOTES_SCHEMA
    )
    with pytest.raises(error):
        load(df, to_recorder | {"ignore": "key, seq"}, **change)
    assert read_recorded_requests(tmp_path) == []


def test_connection_error_is_not_reported_as_missing_class(spark, to_recorder):
    class UnreachableClient(RecordingClient):
        def get_class(self, name):
            raise ConnectionError("no route")

    with pytest.raises(vectorload.DeliveryError, match="no route"):
        load(create_df(spark, [], NOTES_SCHEMA), to_recorder, client=UnreachableClient)


def test_strict_load_reports_invalid_id_and_exposes_all_rejected_rows(spark, to_table):
    df = create_df(
        spark, [("a", 1, f"bad-{n}", n) for n in range(30)], KEYED_NOTES_SCHEMA
    )
    with pytest.raises(
        vectorload.InvalidRowsError, match=r"'bad-\d+' \(key: invalid_id\)"
    ) as exc_info:
        load(df, to_table, id="key", ignore="seq")
    assert exc_info.value.rejected.count() == 30


def test_invalid_row_fails_task_without_prevalidation_unless_filtered_out(
    spark, tmp_path, target, to_table
):
    write_stream_file(
        tmp_path / "rows",
        [("a", 1, make_uuid(1), 1), ("b", 1, "nonsense", 2)],
        KEYED_NOTES_SCHEMA,
    )
    df = spark.read.parquet(str(tmp_path / "rows"))
    options = to_table | {"id": "key", "ignore": "seq", "checkFirst": False}
    with pytest.raises(vectorload.InvalidRowsError, match="nonsense.*invalid_id"):
        load(df, options)
    assert (
        load(df.join(create_df(spark, [(1,)], "seq int"), "seq"), options).delivered
        == 1
    )
    assert collect_rows(target.read("Note"), "object_id") == [(make_uuid(1),)]


def test_rejected_rows_are_quarantined_intact_and_never_supersede_valid_rows(
    spark, tmp_path, target, to_table
):
    rows = [
        ("old", 1, make_uuid(1), None),
        ("new", 2, make_uuid(1), 1),
        ("huge", 2**40, make_uuid(1), 2),
    ]
    quarantine_path = str(tmp_path / "quarantine")
    for _ in range(2):
        delivery = load(
            create_df(spark, rows, KEYED_NOTES_SCHEMA),
            to_table,
            id="key",
            orderBy="seq",
            quarantine=quarantine_path,
        )
        assert (delivery.delivered, delivery.rejected) == (1, 1)
    assert collect_properties(target.current("Note")) == {
        make_uuid(1): {"title": "new", "stars": 2}
    }
    quarantine_df = vectorload.read_quarantine(spark, quarantine_path)
    assert (
        collect_rows(quarantine_df, "source.*", "faults.reason")
        == [(*rows[2], ["out_of_range"])] * 2
    )


def test_keeps_last_row_per_id_within_task_without_order_by(spark, target, to_table):
    df = create_df(
        spark, [(str(n), n, make_uuid(n % 3), n) for n in range(11)], KEYED_NOTES_SCHEMA
    ).coalesce(1)
    load(df, to_table, id="key", ignore="seq", batchSize=2)
    assert {
        i: p["stars"] for i, p in collect_properties(target.current("Note")).items()
    } == {
        make_uuid(0): 9,
        make_uuid(1): 10,
        make_uuid(2): 8,
    }


def create_df_with_rejection(spark):
    rows = [("refuse" if n == 5 else "fine", n, make_uuid(n), n) for n in range(9)]
    return create_df(spark, rows, KEYED_NOTES_SCHEMA).coalesce(1)


def test_load_fails_after_batch_retries_are_exhausted(spark, to_recorder):
    with pytest.raises(
        vectorload.DeliveryError, match=f"not wanted .ids .'{make_uuid(5)}'"
    ):
        load(create_df_with_rejection(spark), to_recorder, id="key", ignore="seq")


def test_failed_load_persists_receipts_and_can_be_resumed(spark, tmp_path, to_recorder):
    path = str(tmp_path / "receipts")
    options = to_recorder | {
        "id": "key",
        "keep": "seq",
        "batchSize": 3,
        "receipts": path,
    }
    with pytest.raises(vectorload.DeliveryError, match=make_uuid(5)):
        load(create_df_with_rejection(spark), options)
    receipts_df = vectorload.read_receipts(spark, path)
    assert collect_rows(
        receipts.pending_objects(receipts_df), "object_id", "send_count"
    ) == [(make_uuid(5), 3)]

    corrected_df = create_df_with_rejection(spark).withColumn("title", F.lit("fine"))
    resumed = vectorload.resume(corrected_df, receipts_df, options)
    assert collect_rows(resumed.receipts, "trace.*") == [(5, 3), (6, 0), (7, 0), (8, 0)]
    request_count = len(read_recorded_requests(tmp_path))
    assert (
        vectorload.resume(
            corrected_df, vectorload.read_receipts(spark, path), options
        ).delivered
        == 0
    )
    assert (
        resumed.receipts.count() == 4
        and len(read_recorded_requests(tmp_path)) == request_count
    )


def test_task_can_abort_before_consuming_all_input(spark, tmp_path, target, to_table):
    class FailAfterFirstRequestClient(FolderClient):
        is_down = False

        def send(self, objects, consistency_level):
            if self.is_down:
                raise ConnectionError("unreachable")
            self.is_down = True
            return super().send(objects, consistency_level)

    df = spark.range(0, 200_000, numPartitions=2).selectExpr(
        "repeat('x', 200) title", "id stars"
    )
    receipts_path = str(tmp_path / "receipts")
    with pytest.raises(vectorload.DeliveryError, match="unreachable"):
        load(
            df,
            to_table,
            client=FailAfterFirstRequestClient,
            retriesBackoff=0,
            receipts=receipts_path,
        )
    assert vectorload.read_receipts(spark, receipts_path).count() == 2 * (100 + 3 * 100)
    assert target.read("Note").count() == 2 * 100
    assert load(df.limit(5), to_table).delivered == 5


def test_redelivery_stops_when_no_progress_is_made(spark, tmp_path, to_recorder):
    options = to_recorder | {
        "id": "key",
        "ignore": "seq",
        "receipts": str(tmp_path / "receipts"),
    }
    result = vectorload.redeliver(
        create_df_with_rejection(spark), str(tmp_path / "pending"), options
    )
    assert [(d.delivered, d.failed) for d in result.deliveries] == [(8, 1), (0, 1)]
    assert collect_rows(result.left_over, "object_id", "trace.earlier_sends") == [
        (make_uuid(5), 6)
    ]


def test_task_retry_is_idempotent_with_generated_ids(spark, tmp_path, target, to_table):
    class CrashingClient(FolderClient):
        def finish(self):
            if TaskContext.get().attemptNumber() == 0:
                self._write_buffered()
                Path(tmp_path, "died").touch()
                os._exit(1)
            super().finish()

    df = spark.range(0, 500, numPartitions=2).select(
        F.lit("x").alias("title"), F.col("id").alias("stars")
    )
    delivery = load(
        df, to_table, client=CrashingClient, receipts=str(tmp_path / "receipts")
    )
    properties_by_id = collect_properties(target.read("Note"))
    assert (tmp_path / "died").exists()
    assert sorted(p["stars"] for p in properties_by_id.values()) == list(range(500))
    assert target.read("Note").count() == delivery.delivered == 500
    assert collect_rows(delivery.receipts, "object_id") == sort_rows(
        (i,) for i in properties_by_id
    )


def test_task_writes_all_rows_when_input_exceeds_buffer_size(spark, target, to_table):
    class SmallBufferClient(FolderClient):
        buffer_bytes = 50_000

    df = spark.range(0, 25_000, numPartitions=1).selectExpr(
        "'x' title", "id stars", "string(id % 11) owner", "array(float(id), null) v"
    )
    load(df, to_table, client=SmallBufferClient, tenantColumn="owner", vector="v")
    assert collect_rows(target.read("Note"), "tenant_name", "vector") == collect_rows(
        df, "owner", "v"
    )


def test_empty_input_loads_no_rows(spark, tmp_path, target, to_table):
    output_paths = {name: str(tmp_path / name) for name in ("quarantine", "receipts")}
    delivery = load(
        create_df(spark, [], KEYED_NOTES_SCHEMA),
        to_table | output_paths,
        id="key",
        orderBy="seq",
    )
    assert (delivery.delivered, delivery.failed, delivery.rejected) == (0, 0, 0)
    assert delivery.receipts.count() == target.read("Note").count() == 0


def test_sync_is_idempotent_and_retains_orphans(spark, tmp_path, target, to_table):
    existing_rows = [
        (
            make_uuid(1),
            '{ "stars": 1, "title": "a", "other": 0 }',
            [1.0, float("nan"), None],
        ),
        (make_uuid(2), '{"title":"b"}', [1.0]),
        (make_uuid(3), '{"title":"c","stars":0}', [2.0]),
        (make_uuid(4), "{", None),
    ]
    existing_df = create_df(
        spark,
        existing_rows,
        "object_id string, properties_json string, vector array<float>",
    )
    target.append(existing_df.withColumn("class_name", F.lit("Note")))
    source_rows = [
        ("a", 1, make_uuid(1), existing_rows[0][2]),
        ("b", None, make_uuid(2), [1.0]),
        ("c", 0, make_uuid(3), [1.0]),
        ("e", 0, make_uuid(5), []),
    ]
    source_df = create_df(
        spark, source_rows, f"{NOTES_SCHEMA}, key string, v array<float>"
    )

    def run_sync(name):
        states_df = vectorload.sync(
            source_df,
            target.read("Note"),
            str(tmp_path / name),
            to_table,
            id="key",
            vector="v",
        )
        return [
            state for _, state in collect_rows(states_df, "object_id", "sync_state")
        ]

    assert run_sync("first") == ["unchanged", "changed", "changed", "orphan", "new"]
    assert run_sync("second") == [
        "unchanged",
        "unchanged",
        "unchanged",
        "orphan",
        "unchanged",
    ]
    assert target.read("Note").count() == 4 + 3


def test_geo_and_phone_are_loaded_from_json_and_compared_in_sync(
    spark, tmp_path, target, to_table
):
    shop = vectorload.define_class("Shop", geo="geoCoordinates", phone="phoneNumber")
    target.create_classes(shop)
    options = to_table | {"className": "Shop", "id": "key"}
    roles = Roles(id="key")
    expected = {"geo": {"latitude": 1.5}, "phone": {"input": "1", "valid": True}}

    def create_source_df(properties):
        files_df = create_df(
            spark,
            [(json.dumps({"key": make_uuid(1), **properties}),)],
            "file_text string",
        )
        return json_files.documents(
            json_files.parse_files(files_df), document_schema(shop, roles)
        )

    load(create_source_df(expected), options)
    assert collect_properties(target.read("Shop")) == {make_uuid(1): expected}
    for index, (source_properties, state) in enumerate(
        [(expected, "unchanged"), ({}, "changed")]
    ):
        states_df = vectorload.sync(
            create_source_df(source_properties),
            target.read("Shop"),
            f"{tmp_path}/{index}",
            options,
        )
        assert collect_rows(states_df, "sync_state") == [(state,)]


def test_data_source_accepts_only_valid_rows_in_append_mode(spark, target, to_table):
    vectorload.register(spark)
    df = create_df(
        spark,
        [("a", 1, make_uuid(1), 1), ("b", None, "nonsense", 2)],
        KEYED_NOTES_SCHEMA,
    )
    options = to_table | {"id": "key", "ignore": "seq"}

    def write(input_df, mode):
        input_df.write.format("vectorload").options(**options).mode(mode).save()

    valid_df = vectorload.prepare(df.filter("seq = 1"), options)
    write(valid_df, "append")
    for input_df, mode, error_pattern in [
        (valid_df, "overwrite", "Only the append mode"),
        (df.filter("seq = 2"), "append", "nonsense"),
        (df.withColumn("surplus", F.lit(1)), "append", "extra columns: surplus"),
        (vectorload.prepare(df.filter("seq = 2"), options), "append", "nonsense"),
    ]:
        with pytest.raises(Exception, match=error_pattern):
            write(input_df, mode)
    assert collect_properties(target.read("Note")) == {
        make_uuid(1): {"title": "a", "stars": 1}
    }
