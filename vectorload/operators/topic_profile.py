"""Profile message topics: key cardinality, message size, key skew and schema drift.

The estimates use mergeable sketches, so shuffle size does not grow with the message count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorload.functions import json_values

# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# The relative rank error of a percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 10_000


def estimate_ids(messages: DataFrame) -> DataFrame:
    """Count messages, null keys and approximate distinct keys per topic, by day and for 'all'."""
    key = F.col("msg_key")
    # Hash the key first, because the sketch would skip an empty key.
    key_hash = F.when(key.isNotNull(), F.xxhash64(key))
    daily_stats = messages.groupBy("topic", F.to_date("sent_at").alias("day")).agg(
        F.count("*").alias("messages"),
        F.count_if(key.isNull()).alias("keyless"),
        F.hll_sketch_agg(key_hash, _HLL_PRECISION).alias("sketch"),
    )
    periods = F.explode(F.array(F.col("day").cast("string"), F.lit("all")))
    return (
        daily_stats.withColumn("period_name", periods)
        .groupBy("topic", "period_name")
        .agg(
            F.sum("messages").alias("message_count"),
            F.sum("keyless").alias("keyless_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimated_ids"),
        )
    )


def estimate_sizes(messages: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Estimate percentiles of the byte length of each topic's non-null values."""
    size = F.octet_length("msg_value")
    quantiles = F.percentile_approx(
        size, [p / 100 for p in percentiles], _RANK_ACCURACY
    )
    topic_stats = (
        messages.filter(F.col("msg_value").isNotNull())
        .groupBy("topic")
        .agg(
            F.count("*").alias("message_count"),
            F.max(size).alias("max_bytes"),
            quantiles.alias("sizes"),
        )
    )
    size_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "sizes")
    return topic_stats.select(
        "*", F.explode(size_by_percentile).alias("percentile_no", "size_bytes")
    ).select("topic", "percentile_no", "message_count", "max_bytes", "size_bytes")


def estimate_hot_keys(messages: DataFrame, share_denominator: int) -> DataFrame:
    """Find the keys with roughly ``1 / share_denominator`` or more of a topic's keyed messages.

    No key with that share is missed, and none with less than half of it is reported. The
    frequent-items sketch tracks 50 keys per possible hot key, which bounds its error to 7% of
    the share; the reporting threshold is 75% of the share.
    """
    top_k = F.expr(
        f"approx_top_k(msg_key, {2 * share_denominator}, {50 * share_denominator})"
    )
    topic_stats = (
        messages.filter(F.col("msg_key").isNotNull())
        .groupBy("topic")
        .agg(F.count("*").alias("keyed_messages"), top_k.alias("top"))
    )
    key_counts = topic_stats.select(
        "topic", F.inline("top").alias("msg_key", "estimated_count"), "keyed_messages"
    )
    return key_counts.filter(
        F.col("estimated_count") >= F.col("keyed_messages") * (0.75 / share_denominator)
    )


def detect_schema_drift(
    messages: DataFrame,
    class_properties: DataFrame,
    classes_by_topic: Mapping[str, str],
    ignore: Sequence[str] = (),
) -> DataFrame:
    """Report ``unknown``, ``absent`` or ``mistyped`` top-level fields per topic, with time ranges.

    Messages are first grouped by shape (field names and JSON types), so only the few distinct
    shapes are compared with the class. Messages that are not a JSON object are excluded.
    """
    routed = messages.filter(F.col("topic").isin(list(classes_by_topic)))
    parsed = json_values.with_json(
        routed, "document", json_values.decode_utf8(F.col("msg_value"))
    )
    shape = F.transform_values(
        json_values.members(F.col("document")), lambda _, v: _refined_json_kind(v)
    )
    shapes = (
        parsed.filter(json_values.is_object(F.col("document")))
        .groupBy("topic", F.map_entries(shape).alias("shape"))
        .agg(
            F.count("*").alias("messages"),
            F.min("sent_at").alias("first"),
            F.max("sent_at").alias("last"),
        )
    )
    class_name = F.try_element_at(
        F.map_from_arrays(
            F.lit(list(classes_by_topic)), F.lit(list(classes_by_topic.values()))
        ),
        F.col("topic"),
    )
    # One row per class mapped to a topic, so the broadcast is no larger than those definitions.
    class_schemas = F.broadcast(
        _kinds_by_class(class_properties, list(classes_by_topic.values()))
    )
    joined = shapes.withColumn("class_name", class_name).join(
        class_schemas, "class_name", "left"
    )
    expected_kinds = F.coalesce(
        "wanted", F.create_map().cast("map<string,array<string>>")
    )
    drift_by_field = F.map_zip_with(
        F.map_from_entries("shape"),
        expected_kinds,
        lambda _, actual, expected: _classify_drift(actual, expected),
    )
    return (
        joined.select("*", F.explode(drift_by_field).alias("field_name", "problem"))
        .filter(F.col("problem").isNotNull() & ~F.col("field_name").isin(list(ignore)))
        .groupBy("topic", "field_name", "problem")
        .agg(
            F.sum("messages").alias("message_count"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )


def _refined_json_kind(value: Column) -> Column:
    """Return a value's JSON type, classifying integers wider than 32 bits as ``number``."""
    kind = json_values.kind_of(value)
    overflows_int32 = F.try_variant_get(value, "$", "int").isNull()
    return (
        F.when(kind != "integer", kind)
        .when(overflows_int32, "number")
        .otherwise("integer")
    )


def _kinds_by_class(
    class_properties: DataFrame, class_names: Sequence[str]
) -> DataFrame:
    """Build a map per class from each top-level property to the JSON types it accepts."""
    property_type = F.min_by(F.get("data_types", 0), "property_id")
    kinds = (
        F.when(property_type == "int", F.lit(["integer"]))
        .when(property_type == "number", F.lit(["integer", "number"]))
        .when(property_type.isin("boolean", "object"), F.array(property_type))
        .when(property_type.endswith("[]"), F.lit(["list"]))
        .otherwise(F.lit(["text"]))
    )
    return (
        class_properties.filter(
            F.col("parent_id").isNull() & F.col("class_name").isin(class_names)
        )
        .groupBy("class_name", "property_name")
        .agg(kinds.alias("kinds"))
        .groupBy("class_name")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("property_name", "kinds"))
            ).alias("wanted")
        )
    )


def _classify_drift(actual_kind: Column, expected_kinds: Column) -> Column:
    return (
        F.when(expected_kinds.isNull(), "unknown")
        .when(actual_kind.isNull(), "absent")
        .when(
            (actual_kind != "null") & ~F.array_contains(expected_kinds, actual_kind),
            "mistyped",
        )
    )
