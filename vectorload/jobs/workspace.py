"""Working directories and the target object table for a single job run."""

from __future__ import annotations

import functools
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorload import storage
from vectorload.classes import ClassDefinition
from vectorload.errors import CountMismatchError
from vectorload.operators.groups import align_latest_by_key
from vectorload.operators.objects import OBJECT_KEY
from vectorload.operators.receipts import is_ok
from vectorload.plans.load import read_quarantine
from vectorload.sinks.delivery import read_receipts
from vectorload.sources.object_table import (
    KEY_COLUMNS,
    WRITE_ORDER,
    ObjectTable,
    with_properties,
)
from vectorload.streaming.load import read_unchanged


class Workspace:
    """A job workspace that creates the given classes in a target table under ``work_dir``."""

    def __init__(
        self, spark: SparkSession, work_dir: str | None, *classes: ClassDefinition
    ):
        self.spark = spark
        self.root = work_dir or storage.new_folder_path(spark)
        self.target = ObjectTable(spark, self.path("target"))
        self._started_empty = not storage.exists(spark, self.target.path)
        self.target.create_classes(*classes)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def options(
        self,
        definition: ClassDefinition | None = None,
        *,
        quarantine: bool = False,
        receipts: bool = False,
        checkpoint: str | None = None,
    ) -> dict[str, Any]:
        """Build load options for this workspace's target and the requested directories."""
        return {
            "className": definition and definition.name,
            "path": self.target.path,
            "quarantine": self.path("quarantine") if quarantine else None,
            "receipts": self.path("receipts") if receipts else None,
            "checkpointLocation": checkpoint and self.path(checkpoint),
        }

    def save(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        return storage.write_table(df, self.path(name), partition_by)

    def quarantine(self) -> DataFrame:
        return read_quarantine(self.spark, self.path("quarantine"))

    def receipts(self) -> DataFrame:
        return read_receipts(self.spark, self.path("receipts"))

    def loaded(self, definition: ClassDefinition) -> DataFrame:
        """Like :meth:`current`, but skip the shuffle for a new target. The run must write unique ids."""
        if not self._started_empty:
            return self.current(definition)
        return with_properties(self.target.read(definition.name), definition)

    def current(self, definition: ClassDefinition) -> DataFrame:
        """Return the current objects of a class with their ``properties``."""
        return with_properties(self.target.current(definition.name), definition)

    def traced(
        self, *definitions: ClassDefinition, only: str | None = None
    ) -> DataFrame:
        """Return the :meth:`current` objects of one class, each with its latest ``trace``.

        If ``only`` is set, object content is omitted and the trace contains just the latest value
        of that field. Multiple classes can then be passed, sharing a single scan of the receipts.
        """
        traces_df = self.receipts().filter(is_ok())
        if (
            unchanged_df := read_unchanged(self.spark, self.path("receipts"))
        ) is not None:
            traces_df = traces_df.select(*unchanged_df.columns).union(unchanged_df)
        class_names = [definition.name for definition in definitions]
        key_columns = OBJECT_KEY if len(class_names) > 1 else KEY_COLUMNS
        class_traces_df = traces_df.filter(
            F.col("class_name").isin(class_names)
        ).select(*key_columns, "run_id", "trace")
        stored_df = functools.reduce(
            lambda acc, df: acc.unionByName(df), map(self.target.read, class_names)
        )
        if only:
            value = F.col("trace")[only]
            class_traces_df = class_traces_df.filter(value.isNotNull()).withColumn(
                "trace", F.struct(value.alias(only))
            )
            stored_df = stored_df.select(*key_columns, *WRITE_ORDER)
        aligned_df = align_latest_by_key(
            key_columns,
            held=(stored_df, WRITE_ORDER),
            receipt=(class_traces_df, ["run_id"]),
        )
        objects_df = aligned_df.filter(F.col("held").isNotNull()).select(
            *key_columns, "held.*", "receipt.trace"
        )
        return objects_df if only else with_properties(objects_df, *definitions)

    def check_count(self, definition: ClassDefinition, expected: int) -> None:
        """Raise ``CountMismatchError`` if the :meth:`loaded` count differs from ``expected``."""
        actual = self.loaded(definition).count()
        if actual != expected:
            raise CountMismatchError(
                f"{definition.name} holds {actual} objects, not {expected}"
            )
