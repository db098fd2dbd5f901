"""Incremental loading of JSON files from the books and authors folders of an input directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorload import storage
from vectorload.jobs.classes import CLASSES_BY_FOLDER
from vectorload.jobs.tables import micro_batch_bytes
from vectorload.jobs.workspace import Workspace
from vectorload.streaming.json_folders import load_json_folders, small_file_settings
from vectorload.streaming.queries import AVAILABLE_NOW_TRIGGER, filled_in

_CLASS_NAMES = {
    folder: definition.name for folder, definition in CLASSES_BY_FOLDER.items()
}
_FILE_KEY_COLUMNS = ["class_name", "file_name"]


def load_new_files(workspace: Workspace, input_dir: str) -> None:
    """Load the files that have arrived since the last call with this workspace, then stop."""
    options = workspace.options(receipts=True, checkpoint="checkpoint")
    with filled_in(workspace.spark, small_file_settings(workspace.spark)):
        load_json_folders(
            workspace.spark,
            input_dir,
            _CLASS_NAMES,
            workspace.path("file_log"),
            options,
            AVAILABLE_NOW_TRIGGER,
            maxBytesPerTrigger=str(micro_batch_bytes(workspace.spark)),
        ).awaitTermination()


def reconcile_files(workspace: Workspace, expected: DataFrame) -> DataFrame:
    """Return each ``expected`` file with its is_loaded flag and its object_count in the target.

    ``expected`` has folder_name and file_name columns; files in unwatched folders are excluded. The
    list is required because empty files never appear in a stream.
    """
    watched = expected.filter(F.col("folder_name").isin(list(_CLASS_NAMES)))
    files = watched.withColumn("class_name", F.col("folder_name")).replace(
        _CLASS_NAMES, subset=["class_name"]
    )
    if not storage.exists(workspace.spark, workspace.path("file_log")):
        return files.withColumns(
            {"is_loaded": F.lit(False), "object_count": F.lit(0).cast("long")}
        )

    file_log = workspace.spark.read.parquet(workspace.path("file_log"))
    metrics = _select_with_file_key(
        file_log, "file_id", F.col("reason").isNull().alias("is_loaded")
    )
    for definition in CLASSES_BY_FOLDER.values():
        loaded = _select_with_file_key(
            workspace.traced(definition), "trace.file_id", F.lit(1).alias("objects")
        )
        metrics = metrics.unionByName(loaded, allowMissingColumns=True)
    file_stats = metrics.groupBy(*_FILE_KEY_COLUMNS).agg(
        F.bool_or("is_loaded").alias("is_loaded"),
        F.count("objects").alias("object_count"),
    )
    return files.join(file_stats, _FILE_KEY_COLUMNS, "left").fillna(
        {"is_loaded": False, "object_count": 0}
    )


def _select_with_file_key(df: DataFrame, file_id_col: str, metric: Column) -> DataFrame:
    # File ids are URIs, where "+" is literal. Escape it so url_decode does not turn it into a space.
    encoded_name = F.replace(
        F.substring_index(file_id_col, "/", -1), F.lit("+"), F.lit("%2B")
    )
    return df.select(
        "class_name", F.url_decode(encoded_name).alias("file_name"), metric
    )
