"""Incrementally sync a class with its source by sending only new and changed objects."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorload import storage
from vectorload.errors import OptionError
from vectorload.operators.conform import drop_role_properties
from vectorload.operators.groups import null_safe_join, latest_by_key
from vectorload.operators.objects import (
    OBJECT_KEY,
    build_objects,
    rank_columns,
    vector_columns,
)
from vectorload.operators.reconcile import compare_digests, content_digest
from vectorload.operators.sieve import BloomFilter
from vectorload.options import LoadOptions
from vectorload.plans.load import validate_and_save_keys
from vectorload.sinks.delivery import deliver, fetch_class_definition


def sync(
    rows: DataFrame,
    held: DataFrame,
    diff_path: str,
    options: Mapping[str, Any] | None = None,
    /,
    **extra_options: Any,
) -> DataFrame:
    """Upsert the objects in ``rows`` that are new or changed relative to ``held``. Never deletes.

    ``held`` is the target's current contents, with the object table's schema. Returns the
    sync_state of every object on either side. The diff is written to ``diff_path`` before anything
    is sent, so the result is unaffected by later changes to the target.

    Only digests are compared; source digests are computed in the same pass that quarantines
    rejects. Vectors are included if the options specify any. A second pass fetches the objects to
    send, so the shuffle of properties and vectors scales with the number of changes.
    """
    load_options = LoadOptions.of(options, **extra_options)
    roles = load_options.roles
    if roles.generates_ids:
        raise OptionError("Generated ids match no stored object; give id or idFrom")
    definition = fetch_class_definition(rows.sparkSession, load_options)
    vector_cols = vector_columns(roles)
    rank_cols = (
        value.alias(f"rank_{i}")
        for i, value in enumerate([F.lit(0), *rank_columns(roles)])
    )
    order_cols = [
        F.struct(*rank_cols).alias("rank"),
        content_digest(vector_cols).alias("digest"),
    ]
    target_df = held.filter(F.col("class_name") == load_options.class_name)
    with storage.Scratch(rows.sparkSession) as scratch:
        objects_df = build_objects(rows, definition, roles)
        valid_df, digests_df, _ = validate_and_save_keys(
            objects_df, load_options, [*OBJECT_KEY, *order_cols], scratch
        )
        diff_df = compare_digests(
            digests_df, target_df, drop_role_properties(definition, roles), vector_cols
        )
        saved_diff_df = storage.write_table(diff_df, diff_path)

    upsert_keys_df = saved_diff_df.filter(
        F.col("sync_state").isin("new", "changed")
    ).select(*OBJECT_KEY)
    candidates_df = latest_by_key(
        BloomFilter(upsert_keys_df).passed(valid_df), OBJECT_KEY, order_cols
    )
    deliver(
        null_safe_join(candidates_df, upsert_keys_df, OBJECT_KEY, "left_semi"),
        load_options,
    )
    return saved_diff_df
