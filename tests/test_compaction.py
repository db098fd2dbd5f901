"""Tests for object table snapshots and lookups by ID."""

import hashlib
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import vectorload
from tests.helpers import collect_plan_metrics, create_df, collect_rows
from vectorload.functions.ids import md5_id
from vectorload.sources.snapshots import Manifest

OBJECTS_SCHEMA = (
    "class_name string, tenant_name string, object_id string, properties_json string"
)
RESULT_COLUMNS = [
    "class_name",
    "tenant_name",
    "object_id",
    "properties_json",
    "version_count",
]


@pytest.fixture
def history(spark, target):
    initial_rows = [
        ("Note", None, "a", "1"),
        ("Note", "", "a", "1"),
        ("Empty", None, "a", "1"),
    ]
    target.append(
        create_df(spark, [*initial_rows, ("Note", "t", "b", "1")], OBJECTS_SCHEMA)
    )
    target.append(
        create_df(
            spark, [("Note", None, "a", "2"), ("Note", "t", "c", "2")], OBJECTS_SCHEMA
        )
    )
    return target


def sum_plan_metric(df, node_prefix, metric_name):
    return sum(
        metrics[metric_name]
        for node, _, metrics in collect_plan_metrics(df)
        if node.startswith(node_prefix)
    )


def test_compaction_preserves_results_and_avoids_shuffle_on_read(history):
    def collect_results():
        lookup_df = history.current(
            "Note", tenants=[None, "t"], ids=["a", "c", "unknown"]
        )
        return collect_rows(history.all_current()), collect_rows(lookup_df)

    before = collect_results()
    assert sorted(history.compact()) == ["Empty", "Note"] and history.compact() == []
    assert collect_results() == before and [len(rows) for rows in before] == [5, 2]
    assert history.read("Note").count() == 4
    assert not [
        node
        for node, *_ in collect_plan_metrics(history.current("Note"))
        if "Exchange" in node
    ]


def test_upserts_replace_compacted_objects_and_only_changed_class_is_recompacted(
    spark, history
):
    history.compact()
    updates_df = create_df(
        spark, [("a", "new", 1), ("d", "new", 2)], "id string, title string, stars int"
    )
    vectorload.load(
        updates_df, className="Note", path=history.path, id="id", checkIds=False
    )
    merged = collect_rows(history.all_current(), *RESULT_COLUMNS)
    assert ("Note", None, "a", '{"title":"new","stars":1}', 3) in merged and len(
        merged
    ) == 6
    assert history.compact() == ["Note"]

    obsolete = history.obsolete_paths()
    for path in obsolete:
        Path(path.removeprefix("file:")).unlink()
    assert (
        len(obsolete) >= 5
        and collect_rows(history.all_current(), *RESULT_COLUMNS) == merged
    )


def test_compaction_rewrites_only_affected_files_until_max_snapshots_is_reached(
    spark, history
):
    def append_and_compact(*row):
        history.append(create_df(spark, [row], OBJECTS_SCHEMA))
        rows_before = collect_rows(history.all_current())
        files_before = set(Manifest.latest(history.path).files)
        assert history.compact(max_snapshots=3) == ["Note"]
        assert collect_rows(history.all_current()) == rows_before
        return files_before - set(Manifest.latest(history.path).files)

    history.compact()
    (rewritten,) = append_and_compact("Note", "t", "b", "3")
    assert rewritten.may_hold(["b"])
    assert [path for path in history.obsolete_paths() if "_snapshots" in path] == [
        f"{history.path}/_snapshots/{rewritten.snapshot}/{rewritten.name}"
    ]
    assert append_and_compact("Note", "t", "new", "4") == set()
    (rewritten,) = append_and_compact("Note", "t", "new", "5")
    assert (
        rewritten.first_id == "new"
        and append_and_compact("Note", "t", "newer", "6") == set()
    )
    assert not [
        node
        for node, *_ in collect_plan_metrics(history.current("Note"))
        if "Exchange" in node
    ]
    assert collect_rows(history.current("Note", ids=["b", "new"]), "version_count") == [
        (2,),
        (2,),
    ]
    assert history.current("Note", ids=["unknown"]).count() == 0

    assert len(append_and_compact("Note", None, "a", "7")) == 3
    files = Manifest.latest(history.path).files
    assert len({file.snapshot for file in files if file.class_name == "Note"}) == 1


def test_failed_compaction_and_concurrent_write_cause_no_data_loss(
    spark, history, monkeypatch
):
    before = collect_rows(history.all_current(), *RESULT_COLUMNS)
    original_publish = Manifest.publish

    def fail_publish(manifest, table):
        raise OSError("crash")

    monkeypatch.setattr(Manifest, "publish", fail_publish)
    with pytest.raises(OSError, match="crash"):
        history.compact()
    assert collect_rows(history.all_current(), *RESULT_COLUMNS) == before

    def publish_after_concurrent_write(manifest, table):
        history.append(create_df(spark, [("Note", "t", "b", "3")], OBJECTS_SCHEMA))
        original_publish(manifest, table)

    monkeypatch.setattr(Manifest, "publish", publish_after_concurrent_write)
    history.compact()
    assert collect_rows(history.current("Note", ids=["b"]), *RESULT_COLUMNS) == [
        ("Note", "t", "b", "3", 2)
    ]
    assert sum("_snapshots" in path for path in history.obsolete_paths()) == 1


def test_id_lookups_scan_and_shuffle_small_fraction_of_class(spark, target):
    objects_df = spark.range(0, 60_000, 1, 4).select(
        F.lit("Note").alias("class_name"),
        F.lit(None).cast("string").alias("tenant_name"),
        md5_id(F.col("id").cast("string")).alias("object_id"),
        F.array(F.col("id").cast("float")).alias("vector"),
    )
    target.append(objects_df)
    ids = [str(uuid.UUID(hashlib.md5(str(n).encode()).hexdigest())) for n in range(12)]
    expected = sorted((([float(n)],) for n in range(12)), key=repr)
    fetched_df = target.fetch(
        "Note", objects_df.filter("vector[0] < 12").union(objects_df.limit(1))
    )
    assert collect_rows(fetched_df, "vector") == expected
    assert sum_plan_metric(fetched_df, "Exchange", "shuffleRecordsWritten") < 600
    assert (
        sum_plan_metric(target.current("Note", ids=ids), "Scan", "numOutputRows")
        == 60_000
    )

    target.compact(row_group_bytes=16 << 10)
    assert collect_rows(target.current("Note", ids=ids), "vector") == expected
    assert (
        sum_plan_metric(target.current("Note", ids=ids), "Scan", "numOutputRows") < 6000
    )
    assert sum_plan_metric(target.current("Note", ids=ids[:1]), "Scan", "numFiles") == 1
    assert sum_plan_metric(target.current("Note"), "Scan", "numFiles") > 1

    target.append(objects_df.filter("vector[0] < 100"))
    assert target.current("Note").filter("version_count = 2").count() == 100
    assert (
        sum_plan_metric(target.current("Note"), "Exchange", "shuffleRecordsWritten")
        < 600
    )
