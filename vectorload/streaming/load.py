"""Streaming load: run the batch load steps, keeping state across micro-batches.

Delivery is at-least-once. A replayed micro-batch sends the same objects with the same ids, and
its rejected rows are quarantined only once. Generated ids are also stable, provided the replay
uses the same partitioning.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vectorload import storage
from vectorload.errors import OptionError
from vectorload.functions.faults import HAS_ERRORS_COLUMN, build_validation_columns
from vectorload.operators.objects import (
    OBJECT_KEY,
    accepted,
    get_latest_objects,
    rejected,
    vector_columns,
)
from vectorload.options import LoadOptions, require_append
from vectorload.plans.load import plan_objects, quarantine_rejects
from vectorload.sinks.delivery import deliver, new_run_id
from vectorload.streaming.queries import held, get_query_id, start_query

_IS_UNCHANGED = "_is_unchanged"
# Subdirectory of the receipts path that receipt readers ignore.
_UNCHANGED_PATH = "_unsent/unchanged"


def load_stream(
    rows: DataFrame,
    options: Mapping[str, Any] | None = None,
    /,
    output_mode: str = "append",
    trigger: Mapping[str, Any] | None = None,
    **extra_options: Any,
) -> StreamingQuery:
    """Start a query that appends typed rows to a class, using the same options as ``load``.

    ``checkpointLocation`` is required. ``trigger`` holds the arguments for Spark's ``trigger``.
    With ``orderBy``, a row never overwrites one with the same id and a greater ordering value,
    however late it arrives, and ties go to the earlier micro-batch. An object is sent only when
    its latest record changes; see :func:`read_unchanged`.
    """
    require_append(output_mode)
    load_options = LoadOptions.of(options, **extra_options)
    return deliver_stream(plan_objects(rows, load_options), [load_options], trigger)


def deliver_stream(
    objects: DataFrame,
    loads: Sequence[LoadOptions],
    trigger: Mapping[str, Any] | None = None,
) -> StreamingQuery:
    """Start delivering a streaming DataFrame of objects. ``loads`` holds the per-class options.

    All classes share the first entry's target, quarantine, receipts and checkpoint.
    """
    if any(load.roles.version for load in loads):
        raise OptionError(
            "A version only orders the rows of one write; a stream needs orderBy"
        )
    objects = _resolve_latest_with_state(objects, loads)

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        with held(batch_df):
            deliver_micro_batch(batch_df, loads, f"{get_query_id(batch_df)}-{epoch_id}")

    return start_query(objects, process_batch, loads[0].checkpoint, trigger)


def _resolve_latest_with_state(
    objects: DataFrame, loads: Sequence[LoadOptions]
) -> DataFrame:
    """Deduplicate classes that have an ``orderBy`` to the latest record per id seen so far.

    The target is last-write-wins, so the latest records are kept in state. Rejected rows and other
    classes bypass the state store, and only rejected rows keep their ``source``. A record is
    flagged as unchanged if it came from an earlier micro-batch. The check uses the batch
    timestamp, which the checkpoint preserves across replays.
    """
    is_rejected = F.col(HAS_ERRORS_COLUMN)
    pruned_df = objects.withColumn("source", F.when(is_rejected, F.col("source")))
    ordered_loads = [load for load in loads if load.roles.order_by]
    if not ordered_loads:
        return pruned_df
    has_order_by = F.col("class_name").isin([load.class_name for load in ordered_loads])
    batch_time = F.unix_micros(F.current_timestamp())
    arrival_time = F.col("_arrived")
    timestamped_df = accepted(objects.filter(has_order_by)).withColumn(
        "_arrived", batch_time
    )
    latest_df = get_latest_objects(
        timestamped_df, ordered_loads[0].roles.order_by, -arrival_time
    )
    latest_df = latest_df.withColumns(
        {_IS_UNCHANGED: arrival_time != batch_time, **build_validation_columns([])}
    ).drop("_arrived")
    return latest_df.unionByName(
        pruned_df.filter(is_rejected | ~has_order_by), allowMissingColumns=True
    )


def deliver_micro_batch(
    objects: DataFrame, loads: Sequence[LoadOptions], name: str
) -> None:
    """Quarantine a micro-batch's rejected rows and deliver its accepted objects.

    Generated ids are seeded from ``name``, so the same name produces the same ids.
    """
    quarantine_rejects(rejected(objects), loads[0], part=name)
    if _IS_UNCHANGED in objects.columns:
        is_unchanged = F.col(_IS_UNCHANGED).eqNullSafe(True)
        if loads[0].receipts:
            run_id = F.lit(new_run_id()).alias("run_id")
            unchanged_df = objects.filter(is_unchanged).select(
                run_id, *OBJECT_KEY, "trace"
            )
            storage.write_once(
                unchanged_df, f"{loads[0].receipts}/{_UNCHANGED_PATH}", f"part={name}"
            )
        objects = objects.filter(~is_unchanged)
    # Group classes with the same vector columns so each group is delivered in one job.
    loads_by_columns = defaultdict(list)
    for load in loads:
        loads_by_columns[tuple(vector_columns(load.roles))].append(load)
    for load_group in loads_by_columns.values():
        class_names = [load.class_name for load in load_group]
        seed = int.from_bytes(
            hashlib.sha256(f"{name} {class_names}".encode()).digest()[:7], "big"
        )
        group_df = objects.filter(F.col("class_name").isin(class_names))
        deliver(
            accepted(group_df),
            load_group[0],
            id_seed=seed,
            is_mixed=len(load_group) > 1,
        )


def read_unchanged(spark: SparkSession, receipts: str) -> DataFrame | None:
    """Return one row for each time an object was skipped because it received only stale rows.

    Skipped objects produce no request or receipt. Like a receipt, each row has a run_id, the
    object key and a ``trace``, whose row_count includes the stale rows. Return None if no stream
    with an ``orderBy`` has used this ``receipts`` directory.
    """
    path = f"{receipts}/{_UNCHANGED_PATH}"
    return (
        spark.read.parquet(path).drop("part") if storage.exists(spark, path) else None
    )
