"""Helpers for message topics, either live or archived as a table.

A *message* has the columns topic, shard_no, offset_no, sent_at, msg_key and msg_value (bytes).
The first three form its unique key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARD_COLUMNS = ["topic", "shard_no"]
POSITION_COLUMNS = [*SHARD_COLUMNS, "offset_no"]
# Sort key that orders messages from oldest to newest.
RECENCY_COLUMNS = ["sent_at", "shard_no", "offset_no"]

# Order-dependent processing of a shard is split into ranges of this many offsets. Offsets are
# unique within a shard, so this caps the messages per range regardless of shard size.
OFFSET_RANGE_SIZE = 1 << 17


def offset_range_index(width: int = OFFSET_RANGE_SIZE) -> Column:
    return F.expr(f"offset_no div {int(width)}")


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the message schema."""
    return records.select(
        "topic",
        F.col("partition").cast("bigint").alias("shard_no"),
        F.col("offset").alias("offset_no"),
        F.convert_timezone(None, F.lit("UTC"), "timestamp").alias("sent_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )
