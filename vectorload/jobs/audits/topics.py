"""Pre-load audits of the size, skew and schema of the message topics."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorload.jobs.classes import CLASSES_BY_TOPIC
from vectorload.jobs.tables import read_table
from vectorload.jobs.workspace import Workspace
from vectorload.operators import inference, topic_profile
from vectorload.operators.groups import latest_by_key
from vectorload.sources.topics import RECENCY_COLUMNS


def latest_by_id(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compact the message history into a table of the latest message per key, ready to load."""
    keyed_df = read_table(spark, data_dir, "topic_messages").filter(
        F.col("msg_key").isNotNull()
    )
    latest_df = latest_by_key(
        keyed_df, ["topic", "msg_key"], RECENCY_COLUMNS, replaced_count=F.count("*") - 1
    )
    return (
        Workspace(spark, work_dir)
        .save("latest", latest_df)
        .select(
            "topic",
            "msg_key",
            "shard_no",
            "offset_no",
            "sent_at",
            F.octet_length("msg_value").alias("value_bytes"),
            "replaced_count",
        )
    )


def infer_class_definitions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Infer each topic's class definition from its messages and count type mismatches.

    Each class is written as JSON under ``definitions``, in the target's schema format. Nothing is
    created in the target.
    """
    workspace = Workspace(spark, work_dir)
    messages = read_table(spark, data_dir, "topic_messages")
    types_df = workspace.save("property_types", inference.property_types(messages))
    inferred_classes = inference.infer_classes(types_df)
    rows = [
        (topic, json.dumps(definition.to_dict()))
        for topic, definition in inferred_classes.items()
    ]
    definitions_df = spark.createDataFrame(rows, "topic string, definition string")
    definitions_df.coalesce(1).write.partitionBy("topic").text(
        workspace.path("definitions")
    )
    return types_df.drop("keys")


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message fields that have drifted from their class, and when each was first seen."""
    return topic_profile.detect_schema_drift(
        read_table(spark, data_dir, "topic_messages"),
        read_table(spark, data_dir, "class_properties"),
        {topic: definition.name for topic, definition in CLASSES_BY_TOPIC.items()},
        ignore=["id_column", "embedding"],
    )


def approx_object_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each topic's daily and total object counts, for sizing the target."""
    return topic_profile.estimate_ids(read_table(spark, data_dir, "topic_messages"))


def approx_message_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate message size quantiles per topic, for tuning batch size (in objects, not bytes)."""
    return topic_profile.estimate_sizes(
        read_table(spark, data_dir, "topic_messages"), [50, 90, 99]
    )


def approx_hot_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys worth deduplicating before a load, at a threshold of 1/200 of their topic."""
    return topic_profile.estimate_hot_keys(
        read_table(spark, data_dir, "topic_messages"), 200
    )
