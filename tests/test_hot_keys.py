"""Tests for operators that split skewed keys or shards, checked against sequential reference code."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import vectorload
from tests.helpers import (
    MESSAGES,
    create_df,
    message,
    sort_rows,
    collect_properties,
    collect_rows,
    make_uuid,
)
from vectorload.operators import batching, changes, groups
from vectorload.operators.repair import classify_id_repairs
from vectorload.streaming.queries import filled_in


def test_latest_by_key_returns_whole_rows_orders_nulls_lowest_and_keeps_null_keys(
    spark,
):
    rows = [
        ("a", 1, "old"),
        ("a", 2, None),
        ("a", None, "undated"),
        (None, None, "only"),
    ]
    latest_df = groups.latest_by_key(
        create_df(spark, rows, "k string, t int, v string"),
        ["k"],
        ["t"],
        n=F.count("*"),
    )
    assert collect_rows(latest_df) == [("a", 2, None, 3), (None, None, "only", 1)]


def test_align_latest_by_key_is_null_safe_full_outer_join(spark):
    left_df = create_df(
        spark, [(None, 1), (None, 2), ("", None), ("l", 3)], "k string, t int"
    )
    right_df = create_df(spark, [(None, "x"), ("r", None)], "k string, v string")
    assert collect_rows(
        groups.align_latest_by_key(["k"], a=(left_df, ["t"]), b=(right_df, []))
    ) == sort_rows(
        [
            (None, {"t": 2}, {"v": "x"}),
            ("", {"t": None}, None),
            ("l", {"t": 3}, None),
            ("r", None, {"v": None}),
        ]
    )


def test_with_group_best_adds_group_aggregates_to_every_row(spark):
    df = spark.range(3000).select(
        "id", F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("k")
    )
    result_df = groups.with_group_best(df, "k", F.min, F.col("id"), spread_by="id")
    assert collect_rows(
        result_df.groupBy("k", "group_size", "group_best").count()
    ) == sort_rows([(None, 1000, 0, 1000), (1, 1000, 1, 1000), (2, 1000, 2, 1000)])


@pytest.mark.parametrize(
    ("span", "fan_out"), [(0, 2), (50, 4), (2**64, groups.FAN_OUT)]
)
def test_exclusive_running_totals_match_reference_for_any_block_size(
    spark, span, fan_out
):
    rng, rows, expected = random.Random(1), [], []
    for key in ("a", None):
        positions = {
            -(2**63),
            2**63 - 1,
            *range(-9, 9),
            *(n**9 for n in range(-60, 60)),
        }
        preceding_values = []
        for position in (None, *sorted(positions)):
            value = rng.choice([None, *range(-5, len(rows))])
            rows.append((key, position, value, value))
            running_totals = (
                (sum(preceding_values), max(preceding_values))
                if preceding_values
                else (None, None)
            )
            expected.append((key, position, *running_totals))
            preceding_values += [] if value is None else [value]
    rng.shuffle(rows)
    df = create_df(spark, rows, "k string, place long, total long, most long")
    aggregations = {"total": F.sum, "most": F.max}
    result_df = groups.exclusive_running_totals(
        df, ["k"], "place", aggregations, span, fan_out
    )
    assert collect_rows(result_df) == sort_rows(expected)


def test_running_totals_distribute_sparse_hot_key_across_tasks(spark):
    df = spark.range(20_000).selectExpr(
        "'hot' AS k", "id * 1000003 AS place", "1L AS n"
    )
    span = groups.estimate_max_span(df, ["k"], F.col("place"))
    result_df = groups.exclusive_running_totals(df, ["k"], "place", {"n": F.sum}, span)
    is_correct = F.expr("coalesce(n, 0) * 1000003 = place")
    grouped_by_task = result_df.withColumn("task", F.spark_partition_id()).groupBy(
        "task"
    )
    with filled_in(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        counts = dict(
            collect_rows(grouped_by_task.agg(F.count_if(is_correct)))
        ).values()
    assert sum(counts) == 20_000 and max(counts) < 4000


@pytest.mark.parametrize("count", [0, 300])
def test_row_numbers_are_consecutive_across_dense_and_sparse_ranges(spark, count):
    df = spark.range(count).selectExpr(
        "id % 2 AS k", "id", "bigint(pow(id - 100, 3)) AS at"
    )
    numbered_df = groups.number_rows(
        df, ["k"], F.expr("at div 5000"), "at", "n", fan_out=12
    )
    assert collect_rows(numbered_df, "id", "n") == sort_rows(
        (n, n // 2 + 1) for n in range(count)
    )


def test_id_repairs_do_not_overwrite_existing_objects(spark):
    unused_id = make_uuid(1)
    existing_id = make_uuid(2)
    rejected_rows = [
        (f" {unused_id}", 5, 1),
        (f"{{{unused_id}}}", None, 2),
        (f"{unused_id} ", 5, 3),
        (f" {existing_id}", 1, 4),
        (None, 1, 5),
    ]
    existing_df = create_df(
        spark, [(existing_id,), (existing_id,), (make_uuid(3),)], "id string"
    )
    result_df = classify_id_repairs(
        create_df(spark, rejected_rows, "id string, t int, n int"),
        "id",
        ["t", "n"],
        existing_df,
    )
    assert collect_rows(result_df, "n", "repair_state") == [
        (1, "replaced"),
        (2, "replaced"),
        (3, "reloaded"),
        (4, "taken"),
        (5, "unrepairable"),
    ]


def generate_skewed_shards(seed, num_keys):
    """Yield rows with offset gaps, a hot key, long single-key runs and a single-message shard."""
    rng = random.Random(seed)
    for shard, (count, start_offset) in enumerate([(700, -40), (300, 2**40), (1, 0)]):
        offset = start_offset
        for n in range(count):
            offset += rng.choice([1, 1, 1, 2, 30])
            is_hot = rng.random() < 0.35 or 200 < n < 290
            yield shard, offset, "hot" if is_hot else f"k{rng.randrange(num_keys)}"


@pytest.mark.parametrize(
    ("size", "width", "keys"), [(1, 64, 5), (7, 16, 12), (7, 300, 500), (40, 50, 45)]
)
def test_parallel_shard_batching_matches_sequential_batching(
    spark, tmp_path, target, size, width, keys
):
    rows = list(generate_skewed_shards(size, keys))
    expected = []
    for shard in range(3):
        batch_no, index_by_key = 1, {}
        for _, offset, key in (row for row in rows if row[0] == shard):
            if len(index_by_key) == size:
                batch_no, index_by_key = batch_no + 1, {}
            if key in index_by_key:
                expected[index_by_key[key]] = (
                    *expected[index_by_key[key]][:3],
                    "replaced",
                )
            index_by_key[key] = len(expected)
            expected.append((shard, offset, batch_no, "ok"))

    random.Random(0).shuffle(rows)
    receipts_df = vectorload.load_by_shard(
        create_df(
            spark, rows, "shard_no bigint, offset_no bigint, key string"
        ).withColumn("topic", F.lit("t")),
        {
            "className": "Empty",
            "path": target.path,
            "receipts": str(tmp_path / "receipts"),
        },
        stretch_offsets=width,
        id="key",
        checkIds=False,
        batchSize=size,
        sendTasks=3,
    )
    actual = collect_rows(
        receipts_df, "shard_no", "trace.offset_no", "shard_batch_no", "outcome"
    )
    assert set(actual) <= set(expected)
    assert [row for row in actual if row[3] == "ok"] == sort_rows(
        r for r in expected if r[3] == "ok"
    )
    counts_df = receipts_df.groupBy("shard_no", "shard_batch_no").agg(
        F.sum("trace.message_count")
    )
    expected_counts = Counter((shard, batch_no) for shard, _, batch_no, _ in expected)
    assert collect_rows(counts_df) == sort_rows(
        (*batch, count) for batch, count in expected_counts.items()
    )


def test_hot_key_run_is_deduplicated_before_sending_and_keeps_latest_message(
    spark, tmp_path, target
):
    key = F.expr("if(id BETWEEN 400 AND 20000, 'hot', concat('k', id % 7))")
    df = spark.range(20_400).select(
        F.lit("t").alias("topic"),
        F.lit(0).cast("long").alias("shard_no"),
        F.col("id").alias("offset_no"),
        key.alias("key"),
        key.alias("title"),
        F.col("id").alias("stars"),
    )
    options = {
        "className": "Note",
        "path": target.path,
        "receipts": str(tmp_path / "receipts"),
    }
    receipts_df = vectorload.load_by_shard(
        df,
        options,
        stretch_offsets=100,
        id="key",
        checkIds=False,
        batchSize=5,
        sendTasks=4,
    )
    assert receipts_df.count() < 1100
    assert collect_rows(receipts_df.agg(F.sum("trace.message_count"))) == [(20_400,)]
    stars_by_id = {
        i: properties["stars"]
        for i, properties in collect_properties(target.current("Note")).items()
    }
    assert stars_by_id == dict(collect_rows(df.groupBy("key").max("stars")))


def test_sparse_offsets_are_segmented_by_row_count(spark):
    df = spark.range(1000).selectExpr(
        "'t' topic",
        "0L shard_no",
        "id * id * id * 1000000 offset_no",
        "string(id) object_id",
    )
    boundaries = batching.find_batch_boundaries(df, size=4, width=100)
    segment_sizes_df = (
        batching.with_segments(df, boundaries, width=100)
        .groupBy("first_batch_no")
        .count()
    )
    expected = [
        (1, 4),
        *((2 + 25 * segment_no, 100) for segment_no in range(9)),
        (227, 96),
    ]
    assert collect_rows(segment_sizes_df) == sort_rows(expected)


def test_unique_ids_are_batched_without_python_udfs(spark):
    df = spark.range(50).selectExpr("'t' topic", "id % 2 shard_no", "id * id offset_no")
    segmented_df = batching.with_fixed_size_segments(df, size=4, width=9)
    assert "Arrow" not in segmented_df._jdf.queryExecution().executedPlan().toString()
    assert collect_rows(
        segmented_df.filter("shard_no = 1").groupBy("first_batch_no").count()
    ) == [
        (1, 8),
        (3, 8),
        (5, 8),
        (7, 1),
    ]


def generate_messages(seed):
    rng = random.Random(seed)
    for shard, offset, key in generate_skewed_shards(seed, 20):
        value = rng.choice([b"a"] * 8 + [b"b", b"", None])
        yield message(offset, value, shard=shard, key=None if key == "k0" else key)


def reference_changed_messages(messages):
    last_values, skipped_counts = {}, defaultdict(int)
    for offset, _, shard, _, key, value in messages:
        if (shard, key) in last_values and last_values[shard, key] == value:
            skipped_counts[shard, key] += 1
        elif key is not None:
            last_values[shard, key] = value
            yield shard, offset, skipped_counts.pop((shard, key), 0)


@pytest.mark.parametrize(
    ("width", "fan_out"), [(1, 10**6), (25, 10**6), (10**6, 10**6), (1, 20), (25, 20)]
)
def test_detects_changes_across_offset_ranges_and_batches(spark, width, fan_out):
    messages = list(generate_messages(width))
    state, actual = [], []
    for batch in (messages[:240], messages[240:260], messages[260:]):
        marked_df = changes.mark_changes(create_df(spark, batch, MESSAGES), width)
        links_df = changes.link_offset_ranges(
            marked_df, create_df(spark, state, changes.STATE_SCHEMA), fan_out
        )
        actual += collect_rows(
            changes.select_changed_messages(marked_df, links_df),
            "shard_no",
            "offset_no",
            "skipped_before",
        )
        state = list(
            {
                row[:3]: row
                for row in state + collect_rows(changes.compute_updated_state(links_df))
            }.values()
        )
    assert sort_rows(actual) == sort_rows(reference_changed_messages(messages))
