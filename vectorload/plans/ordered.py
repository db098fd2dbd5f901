"""Load archived messages, reproducing the batches of one consumer per shard."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorload import storage
from vectorload.errors import OptionError
from vectorload.operators import batching
from vectorload.operators.batching import SEGMENT_KEY
from vectorload.operators.objects import traced
from vectorload.options import LoadOptions
from vectorload.plans.load import validate_and_save_keys, plan_objects, validate_objects
from vectorload.sinks.delivery import (
    resolve_client_class,
    deliver,
    register_pickle_by_value,
)
from vectorload.sinks.sender import REQUEST_GROUP
from vectorload.sources.topics import POSITION_COLUMNS, OFFSET_RANGE_SIZE


def load_by_shard(
    df: DataFrame,
    options: Mapping[str, Any] | None = None,
    /,
    stretch_offsets: int = OFFSET_RANGE_SIZE,
    **extra_options: Any,
) -> DataFrame:
    """Load rows with topic, shard_no and offset_no columns, and return the receipts.

    Each shard is split into batches in offset order. Within a batch, a duplicate id replaces the
    earlier row. The batches match those of a single task per shard, but large shards are sent by
    multiple tasks in parallel. Each batch is sent once. Objects are versioned by offset, so the
    highest offset for an id wins regardless of task order. Targets without versioning can only
    guarantee this if a shard arrives in order, so for them each shard is sent by a single task
    unless ids are guaranteed to be unique.

    The returned receipts cover every batch, including replaced rows. They have the extra columns
    topic, shard_no and shard_batch_no (the 1-based batch number within the shard). A receipt may
    also represent a run of replaced rows; its trace records their message_count and first_offset.
    """
    load_options = LoadOptions.of(options, **extra_options)
    roles = replace(
        load_options.roles, keep=(*POSITION_COLUMNS, *load_options.roles.keep)
    )
    if (
        load_options.receipts is None
        or roles.generates_ids
        or roles.order_by
        or roles.tenant_column
    ):
        raise OptionError(
            "A load by shard needs receipts and ids, and no orderBy or tenantColumn"
        )
    if roles.version:
        raise OptionError("A load by shard takes its versions from offset_no")
    ids_may_repeat = not set(POSITION_COLUMNS) <= set(roles.id_from)
    if ids_may_repeat and resolve_client_class(load_options).keeps_versions:
        roles = replace(roles, version="offset_no")
    load_options = replace(load_options, roles=roles)
    position_cols = {name: F.col("trace")[name] for name in POSITION_COLUMNS}
    objects_df = plan_objects(df, load_options).withColumns(position_cols)

    sizes = (load_options.batch_size, stretch_offsets)
    with storage.Scratch(df.sparkSession) as scratch:
        if not ids_may_repeat:
            valid_df, keys_df, _ = validate_and_save_keys(
                objects_df, load_options, POSITION_COLUMNS, scratch
            )
            segmented_df = batching.with_fixed_size_segments(
                valid_df, *sizes, positions=keys_df
            )
        elif not roles.version:
            segmented_df = batching.with_shard_segments(
                validate_objects(objects_df, load_options)[0]
            )
        else:
            register_pickle_by_value()
            valid_df, keys_df, _ = validate_and_save_keys(
                objects_df, load_options, [*POSITION_COLUMNS, "object_id"], scratch
            )
            # Materialize the boundaries so Spark knows their size and can broadcast them if small.
            boundaries_df = scratch.save(
                batching.find_batch_boundaries(keys_df, *sizes, save=scratch.save)
            )
            segmented_df = batching.with_segments(
                valid_df, boundaries_df, stretch_offsets
            )
        receipts_df = _send(segmented_df, load_options)
    shard_batch_no = F.col("trace.first_batch_no") + F.col("batch_in_group") - 1
    return receipts_df.select(
        "trace.topic",
        "trace.shard_no",
        shard_batch_no.cast("int").alias("shard_batch_no"),
        "*",
    )


def _send(segmented_df: DataFrame, options: LoadOptions) -> DataFrame:
    for name in ("first_batch_no", "message_count", "first_offset"):
        segmented_df = traced(segmented_df, name, F.col(name))
    partition_args = [options.send_tasks] if options.send_tasks else []
    sorted_df = (
        segmented_df.repartition(*partition_args, *SEGMENT_KEY)
        .sortWithinPartitions(*SEGMENT_KEY, "offset_no")
        .withColumn(REQUEST_GROUP, F.struct(*SEGMENT_KEY))
    )
    return deliver(sorted_df, options, with_replaced=True).receipts
