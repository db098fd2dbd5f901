"""Tests that versioned writes keep the highest version of each ID without resending objects."""

import json

import pytest

import vectorload
from tests.helpers import (
    RecordingClient,
    create_df,
    collect_properties,
    read_recorded_requests,
    collect_rows,
    make_uuid,
)
from vectorload import OptionError, UnsupportedTypeError

NOTES_SCHEMA = "key string, title string, stars int, v long"


def create_single_shard_df(spark):
    note_exprs = ["string(id * id % 31) key", "'' title", "id stars"]
    return spark.range(0, 600, 1, 4).selectExpr(
        "'t' topic", "0L shard_no", "id offset_no", *note_exprs
    )


@pytest.mark.parametrize("batch_size", [1, 100])
def test_load_keeps_highest_version_until_overwritten_by_later_load(
    spark, target, batch_size
):
    versions = [5, 9, None, 7, -1]
    df = create_df(
        spark,
        [(make_uuid(n), "", v, v) for v in versions for n in (1, 2)],
        NOTES_SCHEMA,
    ).coalesce(1)
    options = {"className": "Note", "path": target.path, "id": "key", "version": "v"}
    vectorload.load(df, options, batchSize=batch_size)
    vectorload.load(create_df(spark, [(make_uuid(2), "", 3, 3)], NOTES_SCHEMA), options)
    properties_by_id = collect_properties(target.current("Note"))
    assert {key: values["stars"] for key, values in properties_by_id.items()} == {
        make_uuid(1): 9,
        make_uuid(2): 3,
    }


def test_resume_and_sync_send_highest_version(spark, tmp_path, target):
    def create_notes_df(note_id):
        return create_df(
            spark, [(make_uuid(note_id), "", v, v) for v in (5, 9, 7)], NOTES_SCHEMA
        ).coalesce(1)

    options = {"className": "Note", "path": target.path, "id": "key", "version": "v"}
    receipts_df = vectorload.load(
        create_notes_df(1), options, batchSize=1, receipts=str(tmp_path / "log")
    ).receipts
    vectorload.resume(create_notes_df(2), receipts_df, options)
    df = create_notes_df(1).union(create_notes_df(3))
    sync_states_df = vectorload.sync(
        df, target.read("Note"), str(tmp_path / "plan"), options
    )
    assert collect_rows(
        sync_states_df.filter("sync_state IN ('new', 'changed')"), "object_id"
    ) == [(make_uuid(3),)]
    assert collect_rows(target.current("Note"), "version") == [(9,)] * 3


def test_version_option_rejects_unversioned_target_and_non_integer_column(
    spark, tmp_path, target
):
    df = create_df(spark, [(make_uuid(1), "", 1, 1)], NOTES_SCHEMA)
    options = {"className": "Note", "id": "key", "version": "v"}
    with pytest.raises(OptionError, match="keeps what arrives last"):
        vectorload.load(df, options, client=RecordingClient, host=str(tmp_path))
    with pytest.raises(UnsupportedTypeError, match="must be an integer"):
        vectorload.load(df.withColumn("v", df.v / 2), options, path=target.path)


def test_parallel_shard_load_writes_each_batch_once(spark, tmp_path, target):
    df = create_single_shard_df(spark)
    options = {
        "className": "Note",
        "path": target.path,
        "receipts": str(tmp_path / "receipts"),
    }
    receipts_df = vectorload.load_by_shard(
        df,
        options,
        stretch_offsets=50,
        id="key",
        checkIds=False,
        batchSize=6,
        sendTasks=4,
    )
    batch_counts_df = (
        receipts_df.filter("outcome = 'ok'").groupBy("shard_batch_no").count()
    )
    assert receipts_df.select("task_no").distinct().count() > 1
    assert target.read("Note").count() == sum(
        n for (n,) in collect_rows(batch_counts_df, "count")
    )
    assert target.read("Note").select("run_id").distinct().count() == 1
    latest_offsets = collect_rows(df.groupBy("key").max("offset_no"))
    assert (
        collect_rows(target.current("Note"), "object_id", "version") == latest_offsets
    )


def test_unversioned_target_receives_shard_batches_once_in_order(spark, tmp_path):
    options = {
        "className": "Note",
        "client": RecordingClient,
        "host": str(tmp_path),
        "id": "key",
    }
    options |= {
        "receipts": str(tmp_path / "receipts"),
        "checkIds": False,
        "batchSize": 6,
    }
    receipts_df = vectorload.load_by_shard(
        create_single_shard_df(spark), options, stretch_offsets=50
    )
    batches = collect_rows(
        receipts_df.select("task_no", "batch_no", "shard_batch_no").distinct()
    )
    assert len({task_no for task_no, *_ in batches}) == 1 and all(
        batch_no == shard_batch_no for _, batch_no, shard_batch_no in batches
    )
    requests = read_recorded_requests(tmp_path)
    assert len(requests) == len(set(map(json.dumps, requests))) == len(batches)
