"""Reconcile a target's objects against the source and the receipt log, and find duplicates.

``target`` always has the schema of the object table. Tenants and ids are compared without
normalisation, and a null tenant matches only null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from vectorload.classes import ClassDefinition
from vectorload.functions import json_values, vectors
from vectorload.functions.encoding import get_encoded_type
from vectorload.functions.ids import is_uuid
from vectorload.operators.groups import (
    null_safe_join,
    align_latest_by_key,
    with_group_best,
)
from vectorload.operators.objects import OBJECT_KEY, IGNORE_NULLS_OPTIONS
from vectorload.operators.receipts import is_ok

_TENANT_OBJECT_KEY = ["tenant_name", "object_id"]


def with_stored_fields(target: DataFrame, schema: StructType) -> DataFrame:
    """Parse properties_json into the struct column ``stored``, tolerating malformed input.

    The struct is null unless the text is a single JSON object. Fields of the wrong type are null.
    """
    has_fractional_fields = json_values.holds_fractions(schema)
    parsed = json_values.with_json(
        target, "stored", F.col("properties_json"), signed_zeros=has_fractional_fields
    )
    return parsed.withColumn("stored", json_values.read_value(F.col("stored"), schema))


def fetch_by_id(requests: DataFrame, target: DataFrame) -> DataFrame:
    """Look up each distinct (tenant_name, object_id) of ``requests`` among one class's objects."""
    lookup_keys = requests.select(*_TENANT_OBJECT_KEY).distinct()
    joined = null_safe_join(
        lookup_keys,
        target.withColumn("is_found", F.lit(True)),
        _TENANT_OBJECT_KEY,
        "left",
    )
    return joined.withColumn("is_found", F.col("is_found").isNotNull())


def compare_counts(source: DataFrame, target: DataFrame) -> DataFrame:
    """Compare source row and distinct valid id counts with one class's object count, per tenant."""
    valid_id = F.when(is_uuid(F.col("object_id")), F.col("object_id"))
    source_counts = source.groupBy("tenant_name").agg(
        F.count("*").alias("source_rows"),
        F.count_distinct(valid_id).alias("source_ids"),
    )
    target_counts = target.groupBy("tenant_name").agg(
        F.count("*").alias("stored_count")
    )
    missing_count = F.col("source_ids") - F.col("stored_count")
    return (
        null_safe_join(source_counts, target_counts, ["tenant_name"], "full")
        .fillna(0)
        .withColumns(
            {"missing_count": missing_count, "is_complete": missing_count == 0}
        )
    )


def find_unmatched_writes(log: DataFrame, target: DataFrame) -> DataFrame:
    """Return the objects for which the receipt log and the target disagree.

    An object is ``lost`` if acknowledged but not stored, ``unacknowledged`` if stored although only
    failures were logged, and ``unlogged`` if stored without any receipt.
    """
    combined = log.select(*OBJECT_KEY, "logged_at", is_ok().alias("ok")).unionByName(
        target.select(*OBJECT_KEY, "stored_at", F.lit(True).alias("held")),
        allowMissingColumns=True,
    )
    is_stored = F.bool_or("held").isNotNull()
    is_acknowledged = F.bool_or("ok")
    finding = (
        F.when(~is_stored & is_acknowledged, "lost")
        .when(is_stored & is_acknowledged.isNull(), "unlogged")
        .when(is_stored & ~is_acknowledged, "unacknowledged")
    )
    return (
        combined.groupBy(*OBJECT_KEY)
        .agg(
            finding.alias("finding"),
            F.max("logged_at").alias("last_logged_at"),
            F.max("stored_at").alias("stored_at"),
        )
        .filter(F.col("finding").isNotNull())
    )


def compare_vectors(
    source: DataFrame, order_by: Sequence[str], target: DataFrame
) -> DataFrame:
    """Compare each stored vector of one class with the latest non-null source vector for its key.

    The verdict is the first of ``no_vector``, ``other_length``, ``broken``, ``equal`` and
    ``different`` that applies. Objects present on only one side are excluded.
    """
    source_vectors = source.filter(F.col("vector").isNotNull()).select(
        *_TENANT_OBJECT_KEY, "vector", *order_by
    )
    pairs = align_latest_by_key(
        _TENANT_OBJECT_KEY,
        source=(source_vectors, order_by),
        held=(target.select(*_TENANT_OBJECT_KEY, "vector"), []),
    ).filter(F.col("source").isNotNull() & F.col("held").isNotNull())
    expected = F.col("source.vector")
    actual = F.col("held.vector")
    verdict = (
        F.when(actual.isNull(), "no_vector")
        .when(F.size(expected) != F.size(actual), "other_length")
        .when(
            vectors.has_invalid_elements(expected)
            | vectors.has_invalid_elements(actual),
            "broken",
        )
        .when(expected == actual, "equal")
        .otherwise("different")
    )
    difference = F.when(F.col("verdict") == "equal", 0.0).when(
        F.col("verdict") == "different", vectors.max_abs_difference(expected, actual)
    )
    compared = pairs.withColumn("verdict", verdict)
    return compared.select(
        *_TENANT_OBJECT_KEY, "verdict", difference.alias("max_difference")
    )


def content_digest(
    vector_columns: Sequence[str], properties: Column | str = "properties_json"
) -> Column:
    """Hash an object's ``properties`` JSON text together with its ``vector_columns``.

    The order of named vectors and the sign of zero elements do not affect the digest.
    """

    def normalize_vector(vector: Column) -> Column:
        return F.transform(vector, lambda x: (x + 0.0).cast("float"))

    def normalize_map(name: str, normalize: Callable[[Column], Column]) -> Column:
        return F.sort_array(
            F.map_entries(F.transform_values(name, lambda _, value: normalize(value)))
        )

    normalized = {
        "vector": normalize_vector(F.col("vector")),
        "vectors": normalize_map("vectors", normalize_vector),
        "multi_vectors": normalize_map(
            "multi_vectors",
            lambda multi_vector: F.transform(multi_vector, normalize_vector),
        ),
    }
    serialized = (
        F.to_json(F.struct(normalized[name].alias(name))) for name in vector_columns
    )
    return _digest(F.concat(properties, *serialized))


def compare_digests(
    source_digests: DataFrame,
    target: DataFrame,
    definition: ClassDefinition,
    vector_columns: Sequence[str],
) -> DataFrame:
    """Compare each id's latest source and target digests in one shuffle, without payload columns.

    ``source_digests`` has each source row's key, its ``rank`` and its :func:`content_digest` over
    ``vector_columns`` as ``digest``, which also breaks ties. Returns each key's sync_state:
    ``new``, ``changed``, ``unchanged`` or ``orphan``. Key order and whitespace in the stored
    properties are ignored.
    """
    schema = get_encoded_type(definition.json_schema)
    normalized_json = F.to_json("stored", IGNORE_NULLS_OPTIONS)
    candidate_digests = F.array(
        content_digest(vector_columns), content_digest(vector_columns, normalized_json)
    )
    order_by = [
        name for name in ("run_id", "version", "stored_at") if name in target.columns
    ]
    target_digests = with_stored_fields(target, schema).select(
        *OBJECT_KEY, candidate_digests.alias("spellings"), *order_by
    )
    pairs = align_latest_by_key(
        OBJECT_KEY,
        source=(source_digests, ["rank", "digest"]),
        held=(target_digests, order_by),
    )
    state = (
        F.when(F.col("held").isNull(), "new")
        .when(F.col("source").isNull(), "orphan")
        .when(F.array_contains("held.spellings", F.col("source.digest")), "unchanged")
        .otherwise("changed")
    )
    return pairs.select(*OBJECT_KEY, state.alias("sync_state"))


def fingerprint_contents(target: DataFrame, definition: ClassDefinition) -> DataFrame:
    """Hash the tenant and properties of each object in one class into the column ``content``.

    Objects whose properties are not a JSON object are excluded.
    """
    schema = get_encoded_type(definition.json_schema)
    parsed = json_values.with_json(target, "document", F.col("properties_json"))
    # Adding zero converts -0.0 to 0.0, so both produce the same hash.
    fields = [
        (value + 0.0 if schema[name].dataType == DoubleType() else value).alias(name)
        for name, value in json_values.read_fields(F.col("document"), schema).items()
    ]
    content = F.to_json(F.struct("tenant_name", F.struct(*fields).alias("properties")))
    return parsed.filter(json_values.is_object(F.col("document"))).select(
        *_TENANT_OBJECT_KEY, "stored_at", _digest(content).alias("content")
    )


def find_duplicate_objects(fingerprints: DataFrame) -> DataFrame:
    """Return all but the earliest stored object per ``content``, with that one's id as kept_id."""
    sort_key = F.struct("stored_at", "object_id")
    grouped = with_group_best(
        fingerprints, "content", F.min, sort_key, spread_by="object_id"
    )
    duplicates = grouped.filter(F.col("group_size") > 1)
    return duplicates.filter(
        F.col("object_id") != F.col("group_best.object_id")
    ).select(
        *_TENANT_OBJECT_KEY,
        F.col("group_best.object_id").alias("kept_id"),
        F.col("group_size").alias("copy_count"),
    )


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))
