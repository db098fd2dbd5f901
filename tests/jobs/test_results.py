"""Test each job's result against its reference SQL, or a pure-Python reference if it has none."""

import json
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from importlib import resources

import pyarrow.parquet as pq
import pytest
from tests.helpers import MESSAGES, write_stream_file, message, sort_rows, collect_rows
from vectorload.jobs import discover_jobs

JOBS = discover_jobs()
TESTED_WITHOUT_SQL = {
    "requests_per_task",
    "sized_batches",
    "restore_all_classes",
    "infer_class_definitions",
    "approx_object_counts",
    "approx_message_size_quantiles",
    "approx_hot_ids",
    "deliver_to_remote_cluster",
    "load_with_target_vectorizer",
}


def test_readme_lists_all_jobs():
    readme = (
        resources.files("vectorload.jobs")
        .joinpath("README.md")
        .read_text(encoding="utf-8")
    )
    assert sorted(re.findall(r"^\| \[`(\w+)`\]", readme, re.MULTILINE)) == sorted(JOBS)


def test_payloads_contain_exactly_the_expected_fields(runs):
    for row in runs(JOBS["build_object_payloads"])[0].collect():
        payload = json.loads(row.payload)
        assert payload.pop("vector") == pytest.approx(row.sent_vector, rel=1e-6)
        assert payload == {
            "class": "Article",
            "tenant": "tenant_a",
            "id": row.object_id,
            "properties": {
                "title": row.sent_title,
                "keywords": row.sent_keywords,
                "published_on": row.sent_published_on,
            },
        }


def read_messages(tables):
    return (
        pq.read_table(f"{tables}/topic_messages.parquet")
        .sort_by("offset_no")
        .to_pylist()
    )


def test_sized_batches_match_reference(runs, tables):
    messages_by_shard = defaultdict(list)
    expected = []
    for msg in read_messages(tables):
        messages_by_shard[msg["topic"], msg["shard_no"]].append(msg)
    for shard, messages in messages_by_shard.items():
        batch_no, size_by_key, offsets = 1, {}, []
        for msg in messages:
            key = msg["offset_no"] if msg["msg_key"] is None else msg["msg_key"]
            size_by_key[key] = len(msg["msg_value"] or b"")
            offsets.append(msg["offset_no"])
            if len(size_by_key) == 100 or msg is messages[-1]:
                counts = (len(offsets), len(size_by_key), sum(size_by_key.values()))
                expected.append((*shard, batch_no, offsets[0], offsets[-1], *counts))
                batch_no = batch_no + 1
                size_by_key = {}
                offsets = []
    assert collect_rows(runs(JOBS["sized_batches"])[0]) == sort_rows(expected)


def test_each_task_sends_full_batches_then_remainder(runs, tables):
    batch_sizes_by_task = defaultdict(dict)
    for task_no, batch_no, object_count in collect_rows(
        runs(JOBS["requests_per_task"])[0]
    ):
        batch_sizes_by_task[task_no][batch_no] = object_count
    for batch_sizes in batch_sizes_by_task.values():
        full_batches, remainder = divmod(sum(batch_sizes.values()), 100)
        assert batch_sizes == dict(
            enumerate([100] * full_batches + [remainder] * (remainder > 0), 1)
        )
    total_sent = sum(
        count
        for batch_sizes in batch_sizes_by_task.values()
        for count in batch_sizes.values()
    )
    assert total_sent == pq.read_table(f"{tables}/articles.parquet").num_rows


@pytest.fixture(scope="module", params=["sample", "many keys"])
def topic_tables(request, spark, tables, tmp_path_factory):
    """Provide the sample tables, or a topic with too many distinct keys for exact sketches."""
    if request.param == "sample":
        return tables
    data_dir = tmp_path_factory.mktemp("many_keys")
    keys = [f"k{n}" for n in range(117_000)] + ["hot"] * 60_000
    keys += ["just hot"] * 900 + ["just cold"] * 440 + [""] * 1000
    rows = [
        message(n, b"x" * (n % 37), key=key, minute=n % 3000)
        for n, key in enumerate(keys)
    ]
    for part in range(3):
        write_stream_file(data_dir / "topic_messages.parquet", rows[part::3], MESSAGES)
    return str(data_dir)


def test_distinct_id_estimates_are_within_five_percent(spark, topic_tables):
    keys_by_period = defaultdict(list)
    for msg in read_messages(topic_tables):
        for period in (msg["sent_at"].date().isoformat(), "all"):
            keys_by_period[msg["topic"], period].append(msg["msg_key"])
    result = collect_rows(JOBS["approx_object_counts"](spark, topic_tables))
    assert [row[:2] for row in result] == sort_rows(keys_by_period)
    for topic, period, count, null_key_count, estimate in result:
        keys = keys_by_period[topic, period]
        assert (count, null_key_count) == (len(keys), keys.count(None))
        assert estimate == pytest.approx(len(set(keys) - {None}), rel=0.05)


def test_size_percentile_rank_error_is_within_half_a_percent(spark, topic_tables):
    sizes_by_topic = defaultdict(list)
    for msg in read_messages(topic_tables):
        if msg["msg_value"] is not None:
            sizes_by_topic[msg["topic"]].append(len(msg["msg_value"]))
    result = collect_rows(JOBS["approx_message_size_quantiles"](spark, topic_tables))
    assert [row[:2] for row in result] == sort_rows(
        (t, p) for t in sizes_by_topic for p in (50, 90, 99)
    )
    for topic, percentile, count, max_size, size in result:
        sorted_sizes = sorted(sizes_by_topic[topic])
        assert (count, max_size) == (
            len(sorted_sizes),
            sorted_sizes[-1],
        ) and size in sorted_sizes
        assert bisect_left(sorted_sizes, size) <= (percentile + 0.5) / 100 * count
        assert bisect_right(sorted_sizes, size) >= (percentile - 0.5) / 100 * count


def test_hot_ids_include_all_heavy_hitters_and_exclude_infrequent_keys(
    spark, topic_tables
):
    keyed_messages = [
        msg for msg in read_messages(topic_tables) if msg["msg_key"] is not None
    ]
    key_counts = Counter((msg["topic"], msg["msg_key"]) for msg in keyed_messages)
    topic_totals = Counter(msg["topic"] for msg in keyed_messages)
    result = collect_rows(JOBS["approx_hot_ids"](spark, topic_tables))
    hot_keys = {
        key for key, count in key_counts.items() if count >= topic_totals[key[0]] / 200
    }
    assert hot_keys <= {row[:2] for row in result}
    for topic, key, estimate, total in result:
        assert total == topic_totals[topic]
        assert (
            abs(estimate - key_counts[topic, key])
            <= total / 400
            <= key_counts[topic, key]
        )
