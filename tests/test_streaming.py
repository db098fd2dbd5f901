"""Tests for streaming across micro-batches, including late data, restarts and replays."""

import contextlib

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

import vectorload
from tests.helpers import (
    MESSAGES,
    at,
    write_stream_file,
    create_df,
    message,
    sort_rows,
    collect_properties,
    collect_rows,
    make_uuid,
)
from tests.test_hot_keys import generate_messages, reference_changed_messages
from tests.test_passes import with_read_counter
from vectorload.jobs.classes import CLASSES_BY_FOLDER
from vectorload.jobs.streams.files import reconcile_files, load_new_files
from vectorload.jobs.tables import SCHEMAS
from vectorload.jobs.workspace import Workspace
from vectorload.operators.messages import to_dead_letters
from vectorload.sources import topics
from vectorload.sources.parquet import stream_parquet
from vectorload.streaming import changes, progress
from vectorload.streaming import load as streaming_load
from vectorload.streaming.queries import AVAILABLE_NOW_TRIGGER, held

NOTES_SCHEMA = "stars bigint, title string"


def delete_checkpoint_commit(checkpoint_dir, epoch):
    """Delete an epoch's commit file so that the last micro-batch is replayed on restart."""
    for commit_file in (checkpoint_dir / "commits").glob(f"*{epoch}*"):
        commit_file.unlink()


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def options(tmp_path, target):
    return {
        "className": "Note",
        "path": target.path,
        "quarantine": str(tmp_path / "quarantine"),
        "checkpointLocation": str(tmp_path / "checkpoint"),
    }


@pytest.fixture
def crash_after_sending(monkeypatch):
    """Return a function that makes the next micro-batch fail after delivery but before commit."""

    def inject_failure():
        original_deliver = streaming_load.deliver_micro_batch

        def deliver_then_fail(*args):
            monkeypatch.setattr(streaming_load, "deliver_micro_batch", original_deliver)
            original_deliver(*args)
            raise RuntimeError("crash")

        monkeypatch.setattr(streaming_load, "deliver_micro_batch", deliver_then_fail)

    return inject_failure


@pytest.mark.parametrize(
    "change",
    [
        {"output_mode": "complete"},
        {"output_mode": "update"},
        {"checkpointLocation": None},
    ],
)
def test_stream_requires_append_mode_and_checkpoint(spark, inbox, options, change):
    with pytest.raises(vectorload.OptionError):
        vectorload.load_stream(
            stream_parquet(spark, str(inbox), NOTES_SCHEMA), options, **change
        )


def test_data_source_rejects_complete_output_mode(spark, inbox, target, options):
    vectorload.register(spark)
    write_stream_file(inbox, [(1, "a")], NOTES_SCHEMA)
    del options["quarantine"]
    stream_df = stream_parquet(spark, str(inbox), NOTES_SCHEMA)
    totals_df = stream_df.groupBy("title").agg(F.sum("stars").alias("stars"))
    writer = (
        vectorload.prepare(totals_df, options)
        .writeStream.format("vectorload")
        .options(**options)
    )
    with pytest.raises(Exception, match="Only the append mode"):
        writer.outputMode("complete").trigger(
            **AVAILABLE_NOW_TRIGGER
        ).start().awaitTermination()
    assert target.read("Note").count() == 0


def test_micro_batch_replay_does_not_duplicate_objects_or_rejects(
    spark, inbox, target, options, crash_after_sending
):
    def run_stream():
        stream_df = stream_parquet(spark, str(inbox), NOTES_SCHEMA)
        vectorload.load_stream(
            stream_df, options, trigger=AVAILABLE_NOW_TRIGGER, batchSize=6
        ).awaitTermination()

    original_conf = spark.conf.getAll
    for batch_id in range(2):
        write_stream_file(
            inbox, [(None, "same")] * 20 + [(2**40 + batch_id, "huge")], NOTES_SCHEMA
        )
        if batch_id:
            crash_after_sending()
            with pytest.raises(StreamingQueryException, match="crash"):
                run_stream()
        run_stream()
    assert target.read("Note").count() == 60
    assert (
        list(collect_properties(target.current("Note")).values())
        == [{"title": "same", "stars": 0}] * 40
    )
    quarantined_df = vectorload.read_quarantine(spark, options["quarantine"])
    assert collect_rows(quarantined_df, "source.stars") == [(2**40,), (2**40 + 1,)]
    assert spark.conf.getAll == original_conf


def test_late_or_rejected_message_does_not_overwrite_current_object(
    spark, tmp_path, inbox, target, options, crash_after_sending
):
    def make_note(offset, minute, key, title, **fields):
        return message(
            offset,
            {"key": make_uuid(key), "title": title, "v": [offset], **fields},
            minute=minute,
        )

    def run_stream():
        stream_df = stream_parquet(spark, str(inbox), MESSAGES)
        upsert_options = {
            "id": "key",
            "vector": "v",
            "orderBy": topics.RECENCY_COLUMNS,
            "receipts": str(tmp_path / "log"),
        }
        vectorload.load_messages(
            stream_df, options | upsert_options, trigger=AVAILABLE_NOW_TRIGGER
        ).awaitTermination()

    write_stream_file(
        inbox,
        [
            make_note(0, 5, 1, "kept"),
            make_note(1, 5, 2, "old", stars=3),
            make_note(2, 5, 3, "alone"),
        ],
        MESSAGES,
    )
    run_stream()
    write_stream_file(
        inbox,
        [
            make_note(3, 1, 1, "late"),
            make_note(4, 5, 2, "tied"),
            make_note(5, 9, 3, "bad", v=None),
        ],
        MESSAGES,
    )
    crash_after_sending()
    with pytest.raises(StreamingQueryException, match="crash"):
        run_stream()
    run_stream()
    assert collect_rows(
        target.current("Note"), "object_id", "properties_json", "vector"
    ) == [
        (make_uuid(1), '{"title":"kept","stars":0}', [0.0]),
        (make_uuid(2), '{"title":"tied","stars":0}', [4.0]),
        (make_uuid(3), '{"title":"alone","stars":0}', [2.0]),
    ]
    receipts_df = vectorload.read_receipts(spark, str(tmp_path / "log"))
    counts_df = receipts_df.groupBy("object_id").agg(
        F.max("trace.row_count"), F.count("*")
    )
    assert collect_rows(counts_df) == [
        (make_uuid(1), 1, 1),
        (make_uuid(2), 2, 3),
        (make_uuid(3), 1, 1),
    ]
    unchanged_df = vectorload.read_unchanged(spark, str(tmp_path / "log"))
    assert collect_rows(unchanged_df, "object_id", "trace.row_count") == [
        (make_uuid(1), 2)
    ]
    dead_letters_df = to_dead_letters(
        vectorload.read_quarantine(spark, options["quarantine"])
    )
    assert collect_rows(dead_letters_df) == [
        (*make_note(5, 9, 3, "bad", v=None), "no_vector")
    ]


def test_routes_support_different_id_and_vector_options(spark, inbox, target, options):
    payload = {"key": make_uuid(1), "title": "t", "v": [1]}
    write_stream_file(
        inbox, [message(n, payload, topic=t) for n, t in enumerate("aabbc")], MESSAGES
    )
    routes = {
        "a": {"className": "Note", "id": "key", "vector": "v", "orderBy": "offset_no"},
        "b": {"className": "Empty"},
    }
    stream_df = stream_parquet(spark, str(inbox), MESSAGES)
    vectorload.route_messages(
        stream_df, routes, options, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    assert collect_rows(target.current("Note"), "object_id", "vector") == [
        (make_uuid(1), [1.0])
    ]
    assert (
        collect_rows(target.current("Empty"), "properties_json", "vector")
        == [("{}", None)] * 2
    )
    dead_letters_df = to_dead_letters(
        vectorload.read_quarantine(spark, options["quarantine"])
    )
    assert collect_rows(dead_letters_df, "topic", "reason") == [("c", "unknown_topic")]


def test_last_value_state_survives_restarts_replays_and_snapshots(
    spark, tmp_path, inbox, monkeypatch
):
    monkeypatch.setattr(changes, "SNAPSHOT_EVERY", 2)
    messages = list(generate_messages(3))
    forwarded = []

    def run_stream():
        def collect_changes(changes_df):
            forwarded.extend(
                collect_rows(changes_df, "shard_no", "offset_no", "skipped_before")
            )

        stream_df = stream_parquet(spark, str(inbox), MESSAGES)
        changes.forward_changes(
            stream_df, collect_changes, str(tmp_path / "c"), AVAILABLE_NOW_TRIGGER, 40
        ).awaitTermination()

    for batch in (messages[:220], messages[220:240], messages[240:260], messages[260:]):
        write_stream_file(inbox, batch, MESSAGES)
        run_stream()
    expected = sort_rows(reference_changed_messages(messages))
    assert sort_rows(forwarded) == expected
    delete_checkpoint_commit(tmp_path / "c", 3)
    run_stream()
    assert len(forwarded) > len(expected) and sort_rows(set(forwarded)) == expected


def test_micro_batch_is_scanned_once_before_forwarding(
    spark, tmp_path, inbox, monkeypatch
):
    counters, reads_before_forwarding = [], []

    @contextlib.contextmanager
    def hold_and_count_reads(df):
        with held(df):
            instrumented_df, counter = with_read_counter(df)
            counters.append(counter)
            yield instrumented_df

    monkeypatch.setattr(changes, "held", hold_and_count_reads)
    write_stream_file(
        inbox, [message(n, b"same", key=f"k{n % 3}") for n in range(10)], MESSAGES
    )
    changes.forward_changes(
        stream_parquet(spark, str(inbox), MESSAGES),
        lambda _: reads_before_forwarding.append(
            sum(counter.value for counter in counters)
        ),
        str(tmp_path / "c"),
        AVAILABLE_NOW_TRIGGER,
    ).awaitTermination()
    assert reads_before_forwarding == [10]


def test_last_value_state_handles_empty_keyless_and_duplicate_messages(
    spark, tmp_path, inbox
):
    forwarded = []
    for batch in (
        [],
        [message(0, None, key="a"), message(1, b"", key=""), message(1, b"", key="")],
        [message(2, b"no key")],
        [
            message(3, None, key="a"),
            message(4, b"", key="a"),
            message(2**62, None, key=""),
        ],
    ):
        write_stream_file(inbox, batch, MESSAGES)
        changes.forward_changes(
            stream_parquet(spark, str(inbox), MESSAGES),
            lambda changes_df: forwarded.append(
                collect_rows(changes_df, "offset_no", "skipped_before")
            ),
            str(tmp_path / "c"),
            AVAILABLE_NOW_TRIGGER,
        ).awaitTermination()
    assert forwarded == [[], [(0, 0), (1, 0)], [], [(4, 1), (2**62, 1)]]


def test_last_value_state_older_than_snapshot_is_deleted(
    spark, tmp_path, inbox, monkeypatch
):
    monkeypatch.setattr(changes, "SNAPSHOT_EVERY", 2)
    forwarded = []
    for offset in range(4):
        write_stream_file(
            inbox, [message(offset, b"same", key=f"k{offset % 3}")], MESSAGES
        )
    changes.forward_changes(
        stream_parquet(spark, str(inbox), MESSAGES, maxFilesPerTrigger="1"),
        lambda changes_df: forwarded.extend(collect_rows(changes_df, "msg_key")),
        str(tmp_path / "c"),
        AVAILABLE_NOW_TRIGGER,
    ).awaitTermination()
    assert sorted(forwarded) == [("k0",), ("k1",), ("k2",)]
    retained_partitions = (tmp_path / "c" / "last_values").glob("epoch=*")
    assert sorted(partition.name for partition in retained_partitions) == [
        "epoch=2",
        "epoch=3",
    ]


def test_checkpoint_preserves_bucket_count_and_lists_obsolete_paths(
    spark, tmp_path, inbox, monkeypatch
):
    monkeypatch.setattr(changes, "SNAPSHOT_EVERY", 1)
    forwarded, checkpoint = [], str(tmp_path / "c")

    def run_stream(**kwargs):
        changes.forward_changes(
            stream_parquet(spark, str(inbox), MESSAGES),
            lambda changes_df: forwarded.extend(collect_rows(changes_df, "msg_key")),
            checkpoint,
            AVAILABLE_NOW_TRIGGER,
            **kwargs,
        ).awaitTermination()

    for batch_id, kwargs in enumerate([{"buckets": 3}, {}, {"buckets": 3}]):
        batch = [
            message(10 * batch_id + n, b"same", key=f"k{n}")
            for n in range(6 + batch_id)
        ]
        write_stream_file(inbox, batch, MESSAGES)
        run_stream(**kwargs)
    assert sorted(forwarded) == [(f"k{n}",) for n in range(8)]
    assert changes.obsolete_paths(spark, checkpoint) == [
        f"{checkpoint}/last_values/epoch=0"
    ]
    with pytest.raises(vectorload.OptionError, match="3 buckets, not 4"):
        run_stream(buckets=4)


def test_progress_deduplicates_receipts_and_counts_late_arrivals(
    spark, tmp_path, inbox
):
    def make_receipt(attempt, outcome, minute):
        return (1, 0, 1, attempt, "Note", None, "x", outcome, None, at(minute))

    table_path = str(tmp_path / "progress")
    schema = SCHEMAS["send_log"]
    receipts = [
        make_receipt(1, "request_error", 59),
        make_receipt(2, "OK", 60),
        make_receipt(4, "ok", 60_000),
    ]

    def run_stream():
        stream_df = stream_parquet(spark, str(inbox), schema)
        progress.track_progress(
            stream_df, table_path, str(tmp_path / "c"), AVAILABLE_NOW_TRIGGER
        ).awaitTermination()

    other_tenant_receipt = (*receipts[2][:5], "tenant", *receipts[2][6:])
    for batch in (
        receipts * 50,
        [receipts[0], make_receipt(3, "ok", 0), other_tenant_receipt],
    ):
        write_stream_file(inbox, batch, schema)
        run_stream()
    delete_checkpoint_commit(tmp_path / "c", 1)
    run_stream()
    assert collect_rows(progress.read_progress(spark, table_path)) == sort_rows(
        [
            ("Note", at(0), 2, 1, 1, 1, 0),
            ("Note", at(60), 1, 1, 0, 0, 1),
            ("Note", at(60_000), 2, 2, 2, 0, 0),
        ]
    )


def test_each_new_file_is_loaded_once(spark, tmp_path, inbox):
    workspace = Workspace(spark, str(tmp_path / "work"), *CLASSES_BY_FOLDER.values())
    file_batches = [
        {
            "books/a b+.json": '[\n{"title": "x"},\r\n{"title": "x"}]',
            "authors/cut": '[{"genre":',
            "books/none": "[]",
        },
        {"authors/a b+.json": '{"genre": 1}', "books/empty": "", "other/a": "{}"},
    ]
    for batch in file_batches:
        for name, text in batch.items():
            (inbox / name).parent.mkdir(exist_ok=True)
            (inbox / name).write_text(text)
        load_new_files(workspace, str(inbox))
    manifest = [tuple(name.split("/")) for batch in file_batches for name in batch]
    reconciled_df = reconcile_files(
        workspace, create_df(spark, manifest, "folder_name string, file_name string")
    )
    assert collect_rows(
        reconciled_df, "class_name", "file_name", "is_loaded", "object_count"
    ) == [
        ("AuthorList", "a b+.json", True, 1),
        ("AuthorList", "cut", False, 0),
        ("Book", "a b+.json", True, 2),
        ("Book", "empty", False, 0),
        ("Book", "none", True, 0),
    ]


def test_kafka_records_convert_to_messages_with_utc_timestamps(spark):
    kafka_df = spark.sql(
        "SELECT X'6b' AS key, X'00' AS value, 't' AS topic, 3 AS partition, 9L AS offset,"
        " TIMESTAMP '2025-03-09 02:00:00Z' AS timestamp"
    )
    assert collect_rows(topics.from_kafka(kafka_df)) == [("t", 3, 9, at(0), "k", b"\0")]


def test_stale_micro_batch_is_counted_but_not_sent(
    spark, tmp_path, inbox, target, options
):
    upsert_options = {
        "id": "key",
        "orderBy": topics.RECENCY_COLUMNS,
        "receipts": str(tmp_path / "log"),
    }
    latest_messages = [
        message(n, {"key": make_uuid(n), "stars": 1}, minute=9) for n in range(3)
    ]
    stale_messages = [
        message(10 + n, {"key": make_uuid(n % 2), "stars": 2}, minute=n)
        for n in range(5)
    ]
    for batch in (latest_messages, [*stale_messages, latest_messages[2]]):
        write_stream_file(inbox, batch, MESSAGES)
        stream_df = stream_parquet(spark, str(inbox), MESSAGES)
        vectorload.load_messages(
            stream_df, options | upsert_options, trigger=AVAILABLE_NOW_TRIGGER
        ).awaitTermination()
    assert (
        collect_rows(target.read("Note"), "properties_json")
        == [('{"title":"","stars":1}',)] * 3
    )
    assert vectorload.read_receipts(spark, upsert_options["receipts"]).count() == 3
    counts = collect_rows(
        vectorload.read_unchanged(spark, upsert_options["receipts"]), "trace.row_count"
    )
    assert counts == [(2,), (3,), (4,)]
