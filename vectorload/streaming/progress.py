"""Progress metrics for running loads, aggregated from their receipt stream."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vectorload.operators.receipts import is_ok
from vectorload.sinks.sender import REQUEST_ERROR
from vectorload.streaming.queries import start_query

_HOURLY_KEY_COLUMNS = ["class_name", "hour_start"]
_COUNT_COLUMNS = [
    "send_count",
    "retry_count",
    "ok_count",
    "request_errors",
    "object_errors",
]


def track_progress(
    receipts: DataFrame,
    table_path: str,
    checkpoint: str,
    trigger: Mapping[str, Any] | None = None,
) -> StreamingQuery:
    """Start a query that appends each micro-batch's counts per class and hour to ``table_path``.

    Duplicate receipts are counted once however late they arrive, so there is no watermark and
    every receipt is kept in state.
    """

    def append_counts(batch_df: DataFrame, epoch_id: int) -> None:
        counts_df = count_by_hour(batch_df).withColumn(
            "epoch", F.lit(epoch_id).cast("bigint")
        )
        counts_df.write.mode("append").parquet(table_path)

    return start_query(
        _deduplicate_receipts(receipts), append_counts, checkpoint, trigger
    )


def read_progress(spark: SparkSession, table_path: str) -> DataFrame:
    """Return totals per class and hour from a table written by :func:`track_progress`."""
    # Drop duplicate rows appended by replayed micro-batches.
    counts_df = spark.read.parquet(table_path).distinct()
    return counts_df.groupBy(*_HOURLY_KEY_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def count_by_hour(receipts: DataFrame) -> DataFrame:
    """Count sends, retries and errors per class and clock hour. Expects deduplicated receipts."""
    logged_at = F.col("logged_at")
    # Build the timestamp from its components, because truncation would use the session time zone.
    hour_start = F.make_timestamp_ntz(
        F.year(logged_at),
        F.month(logged_at),
        F.dayofmonth(logged_at),
        F.hour(logged_at),
        F.lit(0),
        F.lit(0),
    )
    request_failed = F.col("outcome") == REQUEST_ERROR
    return receipts.groupBy("class_name", hour_start.alias("hour_start")).agg(
        F.count("*").alias("send_count"),
        F.count_if(F.col("attempt_no") > 1).alias("retry_count"),
        F.count_if(is_ok()).alias("ok_count"),
        F.count_if(request_failed).alias("request_errors"),
        F.count_if(~is_ok() & ~request_failed).alias("object_errors"),
    )


def _deduplicate_receipts(receipts: DataFrame) -> DataFrame:
    """Emit each receipt once, in the first micro-batch that contains it.

    ``dropDuplicates`` would shuffle all duplicates of a receipt to one task, whereas partial
    aggregation combines them before the shuffle. In a stream, ``current_timestamp`` is the batch
    timestamp, so a receipt is new if all its occurrences so far have the same timestamp.
    """
    timestamped_df = receipts.withColumn("arrived", F.current_timestamp())
    grouped = timestamped_df.groupBy(*receipts.columns)
    return grouped.agg((F.min("arrived") == F.max("arrived")).alias("is_new")).filter(
        "is_new"
    )
