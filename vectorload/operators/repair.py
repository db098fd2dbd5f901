"""Classify rows rejected for an invalid id by whether they can be repaired and reloaded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorload.functions.ids import normalize_uuid
from vectorload.operators.groups import with_group_best


def classify_id_repairs(
    rejects: DataFrame, id_column: str, order_by: Sequence[str], existing_ids: DataFrame
) -> DataFrame:
    """Add repaired_id and repair_state to each row, so that a reload overwrites nothing.

    A row is ``unrepairable`` if its id cannot be normalised to a UUID, and ``taken`` if the
    repaired id is in the single-column ``existing_ids``. Among the remaining rows for a repaired
    id, the highest by ``order_by`` is ``reloaded`` and the rest are ``replaced``. The last column
    of ``order_by`` must be unique across rows.
    """
    repaired = rejects.withColumns(
        {"repaired_id": normalize_uuid(F.col(id_column)), "_in_use": F.lit(False)}
    )
    # Each id already in use adds a sentinel row that ranks above all others in its group.
    conflicting_ids = (
        existing_ids.toDF("repaired_id")
        .distinct()
        .join(repaired.select("repaired_id").distinct(), "repaired_id", "left_semi")
        .withColumn("_in_use", F.lit(True))
    )
    sort_key = F.struct("_in_use", *order_by)
    candidates = repaired.unionByName(conflicting_ids, allowMissingColumns=True)
    ranked = with_group_best(
        candidates, "repaired_id", F.max, sort_key, spread_by=order_by[-1]
    )
    state = (
        F.when(F.col("repaired_id").isNull(), "unrepairable")
        .when(F.col("group_best._in_use"), "taken")
        .when(sort_key == F.col("group_best"), "reloaded")
        .otherwise("replaced")
    )
    return ranked.filter(~F.col("_in_use")).select(
        *rejects.columns, "repaired_id", state.alias("repair_state")
    )
