"""Streaming ingestion of JSON files, with each input folder mapped to a class."""

from __future__ import annotations

import functools
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vectorload import storage
from vectorload.functions.json_values import holds_fractions
from vectorload.operators.conform import document_schema
from vectorload.operators.objects import build_objects
from vectorload.options import LoadOptions
from vectorload.sinks.delivery import fetch_class_definition
from vectorload.sources import json_files
from vectorload.streaming.load import deliver_micro_batch
from vectorload.streaming.queries import held, get_query_id, start_query


def load_json_folders(
    spark: SparkSession,
    input_dir: str,
    classes_by_folder: Mapping[str, str],
    file_log_path: str,
    options: Mapping[str, Any],
    trigger: Mapping[str, Any] | None = None,
    **reader_options: str,
) -> StreamingQuery:
    """Start a query that loads documents from new files in the given folders of ``input_dir``.

    The checkpoint tracks processed files, so each is loaded once. The table at ``file_log_path``
    gets one row per file: file_id, class_name, document_count, and the reason if it was skipped.
    Receipts trace every object to its file_id. See also :func:`small_file_settings`.
    """
    routes = {
        folder: LoadOptions.of(options, className=class_name, keep="file_id")
        for folder, class_name in classes_by_folder.items()
    }
    definitions = {
        route.class_name: fetch_class_definition(spark, route)
        for route in routes.values()
    }
    shared_options = next(iter(routes.values()))
    schemas = {
        name: document_schema(d, shared_options.roles)
        for name, d in definitions.items()
    }
    file_streams = [
        json_files.stream_files(
            spark, f"{input_dir}/{folder}", **reader_options
        ).withColumn("class_name", F.lit(name))
        for folder, name in classes_by_folder.items()
    ]
    signed_zeros = any(map(holds_fractions, schemas.values()))
    files_df = json_files.parse_files(
        _union(file_streams), signed_zeros=signed_zeros
    ).drop("file_text")

    def build_class_objects(batch_df: DataFrame, class_name: str) -> DataFrame:
        class_df = batch_df.filter(F.col("class_name") == class_name)
        documents_df = json_files.documents(
            class_df, schemas[class_name], keep=["file_id"]
        )
        objects = build_objects(
            documents_df, definitions[class_name], shared_options.roles
        )
        return objects.withColumn("source", F.to_json("source"))

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        batch_name = f"{get_query_id(batch_df)}-{epoch_id}"
        with held(batch_df):
            objects = _union([build_class_objects(batch_df, name) for name in schemas])
            deliver_micro_batch(objects, list(routes.values()), batch_name)
            document_count = F.coalesce(F.array_size("documents"), F.lit(0)).alias(
                "document_count"
            )
            file_log_df = batch_df.select(
                "file_id", "class_name", document_count, "reason"
            )
            storage.write_once(file_log_df, file_log_path, f"part={batch_name}")

    return start_query(files_df, process_batch, shared_options.checkpoint, trigger)


def small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return the recommended session settings for ingesting many small files.

    By default, Spark runs one listing task per file and reads at most 32 files per task.
    """
    parallelism = spark.sparkContext.defaultParallelism
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(parallelism),
        "spark.sql.files.openCostInBytes": "64k",
    }


def _union(dfs: list[DataFrame]) -> DataFrame:
    return functools.reduce(lambda a, b: a.unionByName(b), dfs)
