"""Tests for input scan counts during loads and shuffle volume during resumed loads."""

import pytest
from pyspark.sql import functions as F

import vectorload
from tests.helpers import (
    NOTE,
    RecordingClient,
    collect_plan_metrics,
    create_df,
    collect_properties,
    collect_rows,
    make_uuid,
)
from vectorload import DeliveryError, storage
from vectorload.functions.ids import md5_id
from vectorload.jobs.tables import SCHEMAS
from vectorload.operators.objects import OBJECT_KEY, accepted, build_objects
from vectorload.operators.receipts import REQUEST_KEY, find_pending_keys, unacknowledged
from vectorload.operators.reconcile import content_digest
from vectorload.operators.sieve import BloomFilter
from vectorload.options import Roles
from vectorload.plans import sync as syncing
from vectorload.plans.ordered import load_by_shard
from vectorload.plans.recovery import redeliver, resume

NOTES_SCHEMA = (
    "key string, title string, stars long, t int, tags map<string, array<int>>"
)


def with_read_counter(df):
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@pytest.mark.parametrize("keyed", [False, True])
def test_writes_target_and_quarantine_in_single_scan(spark, tmp_path, target, keyed):
    valid_rows = [(make_uuid(1), "old", 1, 1, None), (make_uuid(1), "new", 2, 2, None)]
    invalid_rows = [(make_uuid(1), "wide", 2**40, 3, {"a": [1]})] + [
        (None, "no id", 0, 0, None)
    ] * 3
    df, rows_read = with_read_counter(
        create_df(spark, valid_rows + invalid_rows, NOTES_SCHEMA).coalesce(1)
    )
    options = {
        "className": "Note",
        "path": target.path,
        "quarantine": str(tmp_path / "rejects"),
    }
    if keyed:
        options |= {"orderBy": "t", "receipts": str(tmp_path / "receipts")}
    delivery = vectorload.load(df, options, id="key", ignore=["t", "tags"])

    assert (rows_read.value, delivery.delivered, delivery.rejected) == (6, 1, 4)
    assert collect_properties(target.read("Note")) == {
        make_uuid(1): {"title": "new", "stars": 2}
    }
    quarantine_df = vectorload.read_quarantine(spark, options["quarantine"])
    assert collect_rows(quarantine_df, "source.*") == collect_rows(
        create_df(spark, invalid_rows, NOTES_SCHEMA)
    )
    assert not keyed or collect_rows(
        delivery.receipts, "outcome", "trace.row_count"
    ) == [("ok", 2)]


@pytest.mark.parametrize(
    "plan", ["resume", "redeliver", "sync", "by_shard", "by_position"]
)
def test_load_plans_quarantine_rows_without_extra_scan(spark, tmp_path, target, plan):
    notes = [
        (make_uuid(n % 5), "a", 2**40 if n == 7 else n, "notes", 0, n) for n in range(8)
    ]
    position_cols = ["topic", "shard_no", "offset_no"]
    schema = "key string, title string, stars long, topic string, shard_no long, offset_no long"
    df, rows_read = with_read_counter(create_df(spark, notes, schema).coalesce(1))
    options = {name: str(tmp_path / name) for name in ("quarantine", "receipts")}
    options |= {"className": "Note", "path": target.path}
    keyed_options = {**options, "id": "key", "keep": position_cols}
    plan_path = str(tmp_path / "plan")
    plans = {
        "resume": lambda: resume(
            df, create_df(spark, [], SCHEMAS["send_log"]), keyed_options
        ),
        "redeliver": lambda: redeliver(df, plan_path, keyed_options),
        "sync": lambda: syncing.sync(df, target.read("Note"), plan_path, keyed_options),
        "by_shard": lambda: load_by_shard(df, options, id="key"),
        "by_position": lambda: load_by_shard(
            df.drop("key"), options, idFrom=position_cols
        ),
    }
    plans[plan]()
    assert rows_read.value <= 2 * len(notes)
    assert target.current("Note").count() == (7 if plan == "by_position" else 5)
    quarantine_df = vectorload.read_quarantine(spark, options["quarantine"])
    assert collect_rows(quarantine_df, "source.offset_no") == [(7,)]


def test_strict_resume_reports_invalid_rows_without_sending(spark, target):
    df = create_df(
        spark,
        [(make_uuid(1), "a", 1), ("odd", "b", 2)],
        "key string, title string, stars int",
    )
    receipts_df = create_df(spark, [], SCHEMAS["send_log"])
    with pytest.raises(vectorload.InvalidRowsError, match="'odd'"):
        resume(df, receipts_df, className="Note", path=target.path, id="key")
    assert target.read("Note").count() == 0


def test_sync_shuffles_only_changed_payloads(spark, tmp_path, target, monkeypatch):
    def create_notes_df(first_component):
        return spark.range(0, 5000, 1, 4).select(
            md5_id(F.col("id").cast("string")).alias("key"),
            F.lit("same").alias("title"),
            F.col("id").alias("stars"),
            F.array(first_component, F.col("id") / 3).alias("embedding"),
        )

    def deliver_with_metrics(objects, options):
        shuffles = [
            rest for node, *rest in collect_plan_metrics(objects) if node == "Exchange"
        ]
        shuffle_record_counts.extend(
            metrics["shuffleRecordsWritten"] for _, metrics in shuffles
        )
        return original_deliver(objects, options)

    shuffle_record_counts = []
    original_deliver = syncing.deliver
    monkeypatch.setattr(syncing, "deliver", deliver_with_metrics)
    options = {
        "className": "Note",
        "path": target.path,
        "id": "key",
        "vector": "embedding",
    }
    vectorload.load(create_notes_df(F.lit(0.0)), options)
    updated_df = create_notes_df(F.when(F.col("id") % 100 == 0, 1.0).otherwise(-0.0))
    states_df = syncing.sync(
        updated_df, target.read("Note"), str(tmp_path / "plan"), options
    )
    assert collect_rows(states_df.groupBy("sync_state").count()) == [
        ("changed", 50),
        ("unchanged", 4950),
    ]
    assert target.read("Note").count() == 5050 and max(shuffle_record_counts) < 150


def test_digest_ignores_key_order_but_not_vector_shape(spark):
    rows = [
        (0, "{}", [("a", [0.0]), ("b", [1.0])], [("m", [[1.0, 2.0], [3.0]])]),
        (1, "{}", [("b", [1.0]), ("a", [-0.0])], [("m", [[1.0, 2.0], [3.0]])]),
        (2, "{}", [("a", [0.0]), ("b", [1.0])], [("m", [[1.0], [2.0, 3.0]])]),
        (3, "{}", [("a", [0.0, None]), ("b", [1.0])], [("m", [[1.0, 2.0], [3.0]])]),
        (4, "{}", None, None),
    ]
    vector_schema = "vectors map<string, array<float>>, multi_vectors map<string, array<array<float>>>"
    objects_df = create_df(
        spark, rows, f"n int, properties_json string, {vector_schema}"
    )
    digests = dict(
        collect_rows(objects_df, "n", content_digest(["vectors", "multi_vectors"]))
    )
    assert digests[0] == digests[1] and len(set(digests.values()) - {None}) == 4


@pytest.mark.parametrize("tables", [("quarantine", "receipts"), ("quarantine",)])
def test_failed_load_still_quarantines_all_rejected_rows(spark, tmp_path, tables):
    df = spark.range(0, 25_000, 1, 1).select(
        F.when(F.col("id") % 5 > 0, md5_id(F.col("id").cast("string"))).alias("key"),
        F.lit("refuse").alias("title"),
        F.col("id").alias("stars"),
    )
    output_paths = {name: str(tmp_path / name) for name in tables}
    options = {
        "className": "Note",
        "client": RecordingClient,
        "host": str(tmp_path),
        **output_paths,
    }
    with pytest.raises(DeliveryError, match="not wanted"):
        vectorload.load(df, options, id="key", retries=0)
    assert vectorload.read_quarantine(spark, output_paths["quarantine"]).count() == 5000


def test_write_split_writes_all_outputs_in_single_scan(spark, tmp_path):
    df, rows_read = with_read_counter(spark.range(10))
    split_col = F.when(F.col("id") < 3, "low").otherwise("high")
    tables = storage.write_split(df, str(tmp_path), split_col, ["low", "high", "none"])
    assert [table.count() for table in tables] == [3, 7, 0] and rows_read.value == 10
    assert sorted(path.name for path in tmp_path.iterdir()) == ["high", "low", "none"]


@pytest.mark.parametrize("max_words", [2, 1000])
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, max_words):
    df = spark.range(5000).selectExpr("nullif(id % 3, 0) AS a", "string(id) AS b")
    keys_df = df.filter("b LIKE '%00'")
    bloom_filter = BloomFilter(keys_df, max_words)
    assert set(collect_rows(keys_df)) <= set(collect_rows(bloom_filter.passed(df)))
    assert collect_rows(
        bloom_filter.passed(df).union(bloom_filter.held_back(df))
    ) == collect_rows(df)


def test_resumed_load_shuffles_only_pending_payloads(spark):
    source_df = spark.range(0, 20_000, 1, 4).select(
        md5_id(F.col("id").cast("string")).alias("key"),
        F.lit("x" * 50).alias("title"),
        F.col("id").alias("stars"),
    )
    objects_df = accepted(
        build_objects(source_df, NOTE, Roles(id="key", keep=("stars",)))
    )
    outcome = F.when(F.col("trace.stars") % 100 > 0, "ok").otherwise("object_error")
    request_key_cols = [F.lit(1).alias(name) for name in REQUEST_KEY]
    receipts_df = objects_df.select(
        *OBJECT_KEY, *request_key_cols, outcome.alias("outcome")
    )

    def count_shuffled_payloads(df):
        shuffles = [
            rest for node, *rest in collect_plan_metrics(df) if node == "Exchange"
        ]
        return sum(
            metrics["shuffleRecordsWritten"]
            for output, metrics in shuffles
            if "value" in output
        )

    keys_df = find_pending_keys(objects_df, receipts_df)
    assert (
        "to_json"
        not in keys_df._jdf.queryExecution().optimizedPlan().toString().lower()
    )
    pending_df = unacknowledged(
        objects_df, [], receipts_df, storage.materialize(keys_df)
    )
    actual = collect_rows(pending_df, "trace.stars", "earlier_sends")
    assert sorted(actual) == [(stars, 1) for stars in range(0, 20_000, 100)]
    assert (
        count_shuffled_payloads(keys_df) == 0
        and 200 <= count_shuffled_payloads(pending_df) < 600
    )
