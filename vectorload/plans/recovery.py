"""Recover from a partial load by resuming or redelivering. Both require stable ids."""

from __future__ import annotations

import itertools
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorload import storage
from vectorload.errors import OptionError
from vectorload.operators.objects import OBJECT_KEY, accepted, rank_columns, traced
from vectorload.operators.receipts import find_pending_keys, unacknowledged
from vectorload.options import LoadOptions
from vectorload.plans.load import (
    deduplicate_by_id,
    validate_and_save_keys,
    plan_objects,
    prepare_for_delivery,
)
from vectorload.sinks.delivery import Delivery, deliver


def resume(
    rows: DataFrame,
    receipts_df: DataFrame,
    options: Mapping[str, Any] | None = None,
    /,
    **extra_options: Any,
) -> Delivery:
    """Load ``rows`` like ``load``, skipping objects already acknowledged in ``receipts_df``.

    Pending objects are identified from keys alone, which are read in the same pass that
    quarantines rejects. Only then are the pending rows fetched and encoded. Each id is sent once.
    The new receipts record each object's earlier_sends count in their trace.
    """
    load_options = _with_stable_ids(LoadOptions.of(options, **extra_options))
    class_receipts_df = receipts_df.filter(
        F.col("class_name") == load_options.class_name
    )
    with storage.Scratch(rows.sparkSession) as scratch:
        validated = validate_and_save_keys(
            plan_objects(rows, load_options), load_options, OBJECT_KEY, scratch
        )
        pending_keys_df = scratch.save(
            find_pending_keys(validated.keys, class_receipts_df)
        )
        pending_df = _select_pending_objects(
            validated.sendable, load_options, class_receipts_df, pending_keys_df
        )
        return replace(deliver(pending_df, load_options), rejected=validated.rejected)


@dataclass(frozen=True)
class Redelivery:
    """Result of :func:`redeliver`: the deliveries in order and any undelivered objects."""

    deliveries: list[Delivery]
    left_over: DataFrame


def redeliver(
    rows: DataFrame,
    checkpoint_dir: str,
    options: Mapping[str, Any] | None = None,
    /,
    **extra_options: Any,
) -> Redelivery:
    """Load ``rows``, then retry failed objects until none remain or a delivery makes no progress.

    After each delivery, the remaining objects are derived from its receipts and written under
    ``checkpoint_dir``, so each delivery reads only what it sends and the query plan does not grow
    between iterations. The first delivery also quarantines rejects.
    """
    load_options = _with_stable_ids(
        LoadOptions.of(options, **extra_options, onFailure="record")
    )
    objects_df = plan_objects(rows, load_options)
    zero_sends = F.lit(0).cast("bigint")
    to_send_df = traced(
        prepare_for_delivery(objects_df, load_options), "earlier_sends", zero_sends
    )
    remaining_df = traced(
        deduplicate_by_id(accepted(objects_df), load_options.roles),
        "earlier_sends",
        zero_sends,
    )
    deliveries = []
    for delivery_no in itertools.count(1):
        delivery = deliver(to_send_df, load_options)
        deliveries.append(delivery)
        receipts_df = delivery.receipts
        with storage.Scratch(rows.sparkSession) as scratch:
            # With onFailure="record" every key has a receipt, so the receipts also supply the keys.
            pending_keys_df = scratch.save(find_pending_keys(receipts_df, receipts_df))
            pending_df = _select_pending_objects(
                remaining_df,
                load_options,
                receipts_df,
                pending_keys_df,
                F.col("trace.earlier_sends"),
            )
            to_send_df = remaining_df = storage.write_table(
                pending_df, f"{checkpoint_dir}/after={delivery_no}"
            )
        if delivery.failed == 0 or delivery.delivered == 0:
            return Redelivery(deliveries, remaining_df)


def _with_stable_ids(options: LoadOptions) -> LoadOptions:
    if options.roles.generates_ids:
        raise OptionError("Generated ids differ from load to load; give id or idFrom")
    return options


def _select_pending_objects(
    objects_df: DataFrame,
    options: LoadOptions,
    receipts_df: DataFrame,
    pending_keys_df: DataFrame,
    prior_sends: Column | int = 0,
) -> DataFrame:
    """Return pending objects, tracing their logged sends plus ``prior_sends`` as earlier_sends."""
    pending_df = unacknowledged(
        objects_df, rank_columns(options.roles), receipts_df, pending_keys_df
    )
    total_sends = F.col("earlier_sends") + prior_sends
    return traced(pending_df, "earlier_sends", total_sends).drop("earlier_sends")
