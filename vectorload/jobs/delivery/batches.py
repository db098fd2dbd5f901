"""Jobs that run a load and report its batching behaviour from the receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorload.functions import ids
from vectorload.jobs.classes import HEADLINE, RAW_MESSAGE
from vectorload.jobs.tables import read_table
from vectorload.jobs.workspace import Workspace
from vectorload.operators.receipts import summarise_batch_outcomes
from vectorload.options import DEFAULT_BATCH_SIZE
from vectorload.plans.load import load
from vectorload.plans.ordered import load_by_shard
from vectorload.sources.topics import POSITION_COLUMNS, SHARD_COLUMNS


def requests_per_task(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Load all articles and return one row per request.

    Each task sends full batches and at most one partial batch. The assignment of rows to tasks
    depends on the table's file layout.
    """
    workspace = Workspace(spark, work_dir, HEADLINE)
    articles = read_table(spark, data_dir, "articles").select("title")
    result = load(
        articles, workspace.options(HEADLINE, receipts=True), batchSize=batch_size
    )
    batches = summarise_batch_outcomes(result.receipts, ["task_no", "batch_no"])
    return batches.select("task_no", "batch_no", "object_count")


def sized_batches(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Send each shard's messages in batches of ``batch_size`` distinct keys.

    Messages are deduplicated by key within a batch, keeping the latest. Each message with a null
    key becomes a separate object. Returns one row per batch.
    """
    workspace = Workspace(spark, work_dir, RAW_MESSAGE)
    fallback_id = ids.uuid5(ids.build_composite_key(*map(F.col, POSITION_COLUMNS)))
    messages = read_table(spark, data_dir, "topic_messages").select(
        *POSITION_COLUMNS,
        "msg_value",
        F.coalesce("msg_key", fallback_id).alias("object_id"),
        F.coalesce(F.octet_length("msg_value"), F.lit(0)).alias("value_bytes"),
    )
    receipts = load_by_shard(
        messages,
        workspace.options(RAW_MESSAGE, receipts=True),
        id="object_id",
        checkIds=False,
        checkFirst=False,
        keep="value_bytes",
        batchSize=batch_size,
    )
    is_first_attempt = F.col("attempt_no") == 1
    return (
        receipts.filter(F.col("attempt_no") <= 1)
        .groupBy(*SHARD_COLUMNS, F.col("shard_batch_no").alias("batch_no"))
        .agg(
            F.min("trace.first_offset").alias("first_offset"),
            F.max("trace.offset_no").alias("last_offset"),
            F.sum("trace.message_count").alias("message_count"),
            F.count_if(is_first_attempt).cast("int").alias("object_count"),
            F.sum(F.when(is_first_attempt, F.col("trace.value_bytes"))).alias(
                "payload_bytes"
            ),
        )
    )
