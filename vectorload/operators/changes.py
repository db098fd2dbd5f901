"""Change detection: find messages whose value differs from the previous one with the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vectorload.operators.groups import (
    FAN_OUT,
    exclusive_running_totals,
    estimate_max_span,
)
from vectorload.sources.topics import (
    SHARD_COLUMNS,
    OFFSET_RANGE_SIZE,
    offset_range_index,
)

MESSAGE_KEY = ["msg_key", *SHARD_COLUMNS]
# Per-key state: the digest of the latest value and the number of times it was repeated.
STATE_SCHEMA = (
    "msg_key string, topic string, shard_no bigint, digest binary, skipped bigint"
)

_OFFSET_RANGE_KEY = [*MESSAGE_KEY, "stretch"]
_CHANGE_COLUMNS = ["stretch", "digest", "rank", "change", "earlier_change"]


def mark_changes(messages: DataFrame, width: int = OFFSET_RANGE_SIZE) -> DataFrame:
    """Compare each keyed message with the previous one, within ranges of ``width`` offsets.

    Each window partition holds a single offset range of a key, which limits skew from hot keys.
    Comparisons across range boundaries are resolved by :func:`link_offset_ranges`.
    """
    digest = F.coalesce(F.unhex(F.sha2("msg_value", 256)), F.lit(b""))
    keyed = messages.filter(F.col("msg_key").isNotNull()).withColumns(
        {"stretch": offset_range_index(width), "digest": digest}
    )
    window = Window.partitionBy(*_OFFSET_RANGE_KEY).orderBy("offset_no")
    rank = F.row_number().over(window)
    marked = keyed.withColumns(
        {
            "rank": rank,
            "change": F.when(F.col("digest") != F.lag("digest").over(window), rank),
        }
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return marked.withColumn("earlier_change", F.max("change").over(preceding_window))


def link_offset_ranges(
    marked: DataFrame, state: DataFrame, fan_out: int = FAN_OUT, span: int | None = None
) -> DataFrame:
    """Return one row per key and offset range, linking it to the key's preceding ranges.

    Ranks count a key's messages from the last forwarded one in ``state``, which is treated as a
    range preceding all others. No task processes much more than ``fan_out`` ranges per key, even if
    offsets are so sparse that each message has its own range. ``marked`` is evaluated eagerly
    unless ``span``, the maximum span of a shard's ranges, is provided.
    """
    ranges = marked.groupBy(*_OFFSET_RANGE_KEY).agg(
        F.count("*").alias("size"),
        F.min_by("digest", "rank").alias("first"),
        F.max_by("digest", "rank").alias("last"),
        F.max("change").alias("last_change"),
    )
    state_ranges = state.select(
        *MESSAGE_KEY,
        (F.col("skipped") + 1).alias("size"),
        F.col("digest").alias("first"),
        F.col("digest").alias("last"),
    )
    if span is None:
        span = estimate_max_span(marked, SHARD_COLUMNS, F.col("stretch"))
    linked = ranges.unionByName(state_ranges, allowMissingColumns=True).withColumns(
        {"start": F.col("size"), "before": F.struct("stretch", "last")}
    )
    linked = exclusive_running_totals(
        linked, MESSAGE_KEY, "stretch", {"start": F.sum, "before": F.max}, span, fan_out
    )
    linked = linked.withColumns(
        {
            "start": F.coalesce("start", F.lit(0)),
            "opens_changed": ~F.col("first").eqNullSafe(F.col("before.last")),
        }
    ).drop("before")
    forwarded_rank = F.col("start") + F.coalesce(
        "last_change", F.when(F.col("opens_changed"), 1)
    )
    linked = linked.withColumns(
        {"own_forward": forwarded_rank, "earlier_forward": forwarded_rank}
    )
    linked = exclusive_running_totals(
        linked, MESSAGE_KEY, "stretch", {"earlier_forward": F.max}, span, fan_out
    )
    return linked.filter(F.col("stretch").isNotNull())


def select_changed_messages(marked: DataFrame, links: DataFrame) -> DataFrame:
    """Return each key's first message and every change, with a skipped_before duplicate count."""
    start = F.col("start")
    rank = F.col("rank")
    starts_with_change = F.col("opens_changed")
    candidates = marked.filter(F.col("change").isNotNull() | (rank == 1))
    linked = candidates.join(
        links.select(*_OFFSET_RANGE_KEY, "start", "opens_changed", "earlier_forward"),
        _OFFSET_RANGE_KEY,
    )
    previous_rank = F.coalesce(
        start + F.col("earlier_change"),
        F.when((rank > 1) & starts_with_change, start + 1),
        "earlier_forward",
    )
    output_cols = [name for name in marked.columns if name not in _CHANGE_COLUMNS]
    return linked.filter((rank > 1) | starts_with_change).select(
        *output_cols,
        F.coalesce(start + rank - previous_rank - 1, F.lit(0)).alias("skipped_before"),
    )


def compute_updated_state(links: DataFrame) -> DataFrame:
    """Return the updated state for each key that received messages."""
    last_forwarded_rank = F.max(F.coalesce("own_forward", "earlier_forward"))
    return links.groupBy(*MESSAGE_KEY).agg(
        F.max_by("last", "stretch").alias("digest"),
        (F.max(F.col("start") + F.col("size")) - last_forwarded_rank).alias("skipped"),
    )
