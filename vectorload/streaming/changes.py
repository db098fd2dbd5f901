"""Streaming change detection: forward only the messages that change a key's value."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vectorload import storage
from vectorload.errors import OptionError
from vectorload.operators import changes
from vectorload.operators.groups import latest_by_key, estimate_max_span
from vectorload.sources.topics import SHARD_COLUMNS, OFFSET_RANGE_SIZE
from vectorload.streaming.queries import held, start_query

# Full state snapshot interval, in micro-batches. The batches in between write only changed keys.
SNAPSHOT_EVERY = 16
DEFAULT_BUCKETS = 16
_EPOCH, _BUCKET_COUNT = "epoch=", "_buckets="


def forward_changes(
    messages: DataFrame,
    forward: Callable[[DataFrame], object],
    checkpoint: str,
    trigger: Mapping[str, Any] | None = None,
    stretch_offsets: int = OFFSET_RANGE_SIZE,
    buckets: int | None = None,
) -> StreamingQuery:
    """Start a query that calls ``forward`` with the keyed messages that change their key's value.

    Messages must arrive in offset order within each shard. Keys never expire. The latest value per
    key is stored in a state table under the checkpoint, because Spark's keyed state would route
    all messages for a hot key through one task. A micro-batch reads only the buckets containing
    its keys, so increase ``buckets`` for small micro-batches over a large key space. The bucket
    count is recorded in the checkpoint on the first run, and a different value is rejected later.
    State written by this run before the last snapshot is deleted; use :func:`obsolete_paths` to
    list state left by earlier runs.
    """
    if not checkpoint:
        raise OptionError("A streaming load needs a checkpointLocation")
    state_dir = _folder(checkpoint)
    written_epochs = set()
    num_buckets = _resolve_bucket_count(messages.sparkSession, state_dir, buckets)
    bucket_col = F.pmod(F.hash(*changes.MESSAGE_KEY), F.lit(num_buckets)).alias(
        "bucket"
    )

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        spark = batch_df.sparkSession
        snapshot_epoch = _previous_snapshot_epoch(epoch_id)
        # Exclude the current epoch so a replay ignores its own output and appends identical rows.
        history_df = _read_history(spark, state_dir, range(snapshot_epoch, epoch_id))
        with held(changes.mark_changes(batch_df, stretch_offsets)) as marked_df:
            keys_df = marked_df.select(*changes.MESSAGE_KEY).distinct()
            span, batch_buckets = _compute_span_and_buckets(marked_df, bucket_col)
            prior_state_df = history_df.filter(F.col("bucket").isin(batch_buckets))
            prior_state_df = prior_state_df.join(
                keys_df, changes.MESSAGE_KEY, "left_semi"
            )
            with held(
                changes.link_offset_ranges(
                    marked_df, _get_latest_values(prior_state_df), span=span
                )
            ) as links_df:
                forward(changes.select_changed_messages(marked_df, links_df))
                state_df = changes.compute_updated_state(links_df).withColumn(
                    "epoch", F.lit(epoch_id)
                )
                state_df = state_df.withColumn("bucket", bucket_col)
                if epoch_id and epoch_id % SNAPSHOT_EVERY == 0:
                    state_df = _get_latest_values(state_df.unionByName(history_df))
                if not storage.exists(spark, f"{state_dir}/{_EPOCH}{epoch_id}"):
                    written_epochs.add(epoch_id)
                writer = (
                    state_df.drop("epoch")
                    .hint("rebalance", "bucket")
                    .write.mode("append")
                )
                writer.partitionBy("bucket").parquet(f"{state_dir}/{_EPOCH}{epoch_id}")
        for obsolete_epoch in [
            epoch for epoch in written_epochs if epoch < snapshot_epoch
        ]:
            storage.remove(spark, f"{state_dir}/{_EPOCH}{obsolete_epoch}")
            written_epochs.remove(obsolete_epoch)

    return start_query(messages, process_batch, checkpoint, trigger)


def obsolete_paths(spark: SparkSession, checkpoint: str) -> list[str]:
    """Return the state directories that no micro-batch will read again, even on replay.

    They are safe to delete at any time.
    """
    state_dir = _folder(checkpoint)
    epochs = _numbers(spark, state_dir, _EPOCH)
    snapshot_epoch = _previous_snapshot_epoch(max(epochs, default=0))
    return [
        f"{state_dir}/{_EPOCH}{epoch}" for epoch in epochs if epoch < snapshot_epoch
    ]


def _folder(checkpoint: str) -> str:
    return f"{checkpoint}/last_values"


def _previous_snapshot_epoch(epoch_id: int) -> int:
    return max(epoch_id - 1, 0) // SNAPSHOT_EVERY * SNAPSHOT_EVERY


def _numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    names = storage.list_names(spark, folder)
    return sorted(
        int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
    )


def _resolve_bucket_count(spark: SparkSession, folder: str, wanted: int | None) -> int:
    """Return the bucket count recorded in ``folder``, creating its marker file if missing.

    Existing state without a marker file uses the default count.
    """
    if wanted is not None and wanted < 1:
        raise OptionError("buckets must be positive")
    stored_counts = _numbers(spark, folder, _BUCKET_COUNT)
    if not stored_counts:
        is_new = not _numbers(spark, folder, _EPOCH)
        stored_counts = [wanted if wanted and is_new else DEFAULT_BUCKETS]
        storage.create_marker_file(spark, f"{folder}/{_BUCKET_COUNT}{stored_counts[0]}")
    if wanted not in (None, stored_counts[0]):
        raise OptionError(
            f"This checkpoint keeps its keys in {stored_counts[0]} buckets, not {wanted}"
        )
    return stored_counts[0]


def _compute_span_and_buckets(
    marked_df: DataFrame, bucket_col: Column
) -> tuple[int, list[int]]:
    """Compute a micro-batch's span of offset ranges and its key buckets in a single pass."""
    observation = Observation()
    # Project first, because Spark does not prune columns below an observation.
    projected_df = marked_df.select(*SHARD_COLUMNS, "stretch", bucket_col)
    observed_df = projected_df.observe(
        observation, F.collect_set("bucket").alias("buckets")
    )
    span = estimate_max_span(observed_df, SHARD_COLUMNS, F.col("stretch"), default=None)
    # Spark optimizes an empty relation out of the plan, along with its observation.
    return (0, []) if span is None else (span, observation.get["buckets"])


def _read_history(spark: SparkSession, folder: str, epochs: range) -> DataFrame:
    schema = f"{changes.STATE_SCHEMA}, epoch bigint, bucket int"
    if not epochs:
        return spark.createDataFrame([], schema).limit(0)
    partition_paths = [f"{folder}/{_EPOCH}{epoch}" for epoch in epochs]
    return (
        spark.read.schema(schema).option("basePath", folder).parquet(*partition_paths)
    )


def _get_latest_values(history_df: DataFrame) -> DataFrame:
    return latest_by_key(history_df, [*SHARD_COLUMNS, "msg_key"], ["epoch"])
