"""Queries over the receipt log, which has one row per object per request.

Its columns are run_id, task_no, batch_no and attempt_no (the request key); class_name, tenant_name
and object_id (the object key); outcome, error_text and logged_at. Duplicate rows may occur and are
counted once. An object is acknowledged if any of its rows has the outcome ``ok``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorload.operators.groups import null_safe_join, latest_by_key
from vectorload.operators.objects import OBJECT_KEY
from vectorload.operators.sieve import BloomFilter
from vectorload.options import DEFAULT_RETRIES
from vectorload.sinks.sender import OK, REQUEST_ERROR

REQUEST_KEY = ["run_id", "task_no", "batch_no", "attempt_no"]


def is_ok() -> Column:
    return F.col("outcome") == OK


def find_pending_keys(objects: DataFrame, log: DataFrame) -> DataFrame:
    """Return the distinct keys of ``objects`` not acknowledged in ``log``. Shuffles only keys."""
    object_keys = objects.select(*OBJECT_KEY, F.lit(False).alias("ok"))
    all_keys = object_keys.union(log.filter(is_ok()).select(*OBJECT_KEY, F.lit(True)))
    return (
        all_keys.groupBy(*OBJECT_KEY)
        .agg(F.bool_or("ok").alias("ok"))
        .filter("NOT ok")
        .drop("ok")
    )


def unacknowledged(
    objects: DataFrame,
    order_by: Sequence[Column],
    log: DataFrame,
    pending_keys: DataFrame,
) -> DataFrame:
    """Return the latest row of each object not acknowledged in ``log``, with its earlier_sends.

    ``pending_keys`` is the result of :func:`find_pending_keys`. A Bloom filter drops nearly all
    other rows at scan time, before encoding, so the shuffle scales with the pending objects.
    """
    objects, log = map(BloomFilter(pending_keys).passed, (objects, log))
    sends = (
        log.select(*OBJECT_KEY, *REQUEST_KEY, is_ok().alias("ok"))
        .distinct()
        .drop(*REQUEST_KEY)
    )
    candidates = objects.withColumn("is_due", F.lit(True))
    latest = latest_by_key(
        candidates.unionByName(sends, allowMissingColumns=True),
        OBJECT_KEY,
        ["is_due", *order_by],
        earlier_sends=F.count("ok"),
        acknowledgements=F.count_if("ok"),
    )
    pending = latest.filter(F.col("is_due") & (F.col("acknowledgements") == 0))
    return pending.select(*objects.columns, "earlier_sends")


def pending_objects(log: DataFrame) -> DataFrame:
    """Return the objects that were sent but never acknowledged, each with its latest response.

    All rows of such an object are failures, so only failures are aggregated. For the far more
    numerous successful rows, only the keys are shuffled.
    """
    response_columns = ["logged_at", *REQUEST_KEY, "outcome", "error_text"]
    failures = log.filter(~is_ok()).select(*OBJECT_KEY, *response_columns).distinct()
    failed_objects = failures.groupBy(*OBJECT_KEY).agg(
        F.count("*").alias("send_count"),
        F.count_distinct("run_id").alias("run_count"),
        F.max(F.struct(*response_columns)).alias("last"),
    )
    acknowledged = log.filter(is_ok()).select(*OBJECT_KEY).distinct()
    return null_safe_join(failed_objects, acknowledged, OBJECT_KEY, "left_anti").select(
        *OBJECT_KEY,
        "send_count",
        "run_count",
        F.col("last.outcome").alias("last_outcome"),
        F.col("last.error_text").alias("last_error"),
        F.col("last.logged_at").alias("last_logged_at"),
    )


def find_final_failures(log: DataFrame, retries: int = DEFAULT_RETRIES) -> DataFrame:
    """Return each run's objects that failed after exhausting their retries, with their errors."""
    return (
        log.filter(~is_ok() & (F.col("attempt_no") > retries))
        .groupBy("run_id", *OBJECT_KEY, "outcome", "error_text")
        .agg(F.max("logged_at").alias("logged_at"))
    )


def summarise_failures(failures: DataFrame) -> DataFrame:
    """Aggregate the result of :func:`find_final_failures` to one row per class and error."""
    return failures.groupBy("class_name", "outcome", "error_text").agg(
        F.count_distinct(F.struct("tenant_name", "object_id")).alias("object_count"),
        F.count_distinct("run_id").alias("run_count"),
        F.min("object_id").alias("first_object_id"),
        F.max("logged_at").alias("last_logged_at"),
    )


def report_runs(log: DataFrame) -> DataFrame:
    """Count requests, object outcomes and objects delivered on retry, per run and class."""
    run_key = ["run_id", "class_name"]
    request_stats = (
        log.groupBy(*run_key, *REQUEST_KEY[1:])
        .agg(
            F.bool_or(F.col("outcome") == REQUEST_ERROR).alias("failed"),
            F.min("logged_at").alias("first"),
            F.max("logged_at").alias("last"),
        )
        .groupBy(*run_key)
        .agg(
            F.count("*").alias("request_count"),
            F.count_if("failed").alias("failed_requests"),
            F.min("first").alias("started_at"),
            F.max("last").alias("ended_at"),
        )
    )
    object_stats = (
        log.select(*OBJECT_KEY, *REQUEST_KEY, is_ok().alias("ok"))
        .distinct()
        .groupBy("run_id", *OBJECT_KEY)
        .agg(
            F.count("*").alias("sends"),
            F.bool_or("ok").alias("delivered"),
            F.bool_or(F.col("ok") & (F.col("attempt_no") == 1)).alias("at_once"),
        )
        .groupBy(*run_key)
        .agg(
            F.sum("sends").alias("send_count"),
            F.count("*").alias("object_count"),
            F.count_if("delivered").alias("delivered_count"),
            F.count_if(F.col("delivered") & ~F.col("at_once")).alias("rescued_count"),
            F.count_if(~F.col("delivered")).alias("failed_count"),
        )
    )
    return request_stats.join(object_stats, run_key).select(
        *run_key,
        "request_count",
        "failed_requests",
        *object_stats.columns[2:],
        "started_at",
        "ended_at",
    )


def summarise_object_outcomes(receipts: DataFrame) -> DataFrame:
    """Summarise one write per object: attempts, delivery status and, if undelivered, last error."""
    return receipts.groupBy(*OBJECT_KEY).agg(
        F.count("*").cast("int").alias("attempts"),
        F.bool_or(is_ok()).alias("delivered"),
        F.when(~F.bool_or(is_ok()), F.max_by("error_text", "attempt_no")).alias(
            "error_text"
        ),
    )


def summarise_batch_outcomes(
    receipts: DataFrame, batch_key: Sequence[str]
) -> DataFrame:
    """Count the attempts, pauses and object outcomes of one write, grouped by ``batch_key``."""
    object_count = F.count_if(F.col("attempt_no") == 1)
    delivered_count = F.count_if(is_ok())
    counts = {
        "object_count": object_count,
        "attempts": F.max("attempt_no"),
        "pauses": F.size(F.collect_set(F.when(F.col("paused"), F.col("attempt_no")))),
        "objects_sent": F.count_if(F.col("attempt_no") > 0),
        "delivered_count": delivered_count,
        "failed_count": object_count - delivered_count,
    }
    return receipts.groupBy(*batch_key).agg(
        *(n.cast("int").alias(name) for name, n in counts.items())
    )
