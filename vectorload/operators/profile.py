"""Profile a DataFrame before loading to find data quality issues the load would silently ignore."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField

from vectorload.functions import vectors
from vectorload.functions.columns import column
from vectorload.functions.encoding import get_default_value
from vectorload.functions.ids import is_uuid


def count_default_substitutions(df: DataFrame) -> DataFrame:
    """Count, per column, the nulls a load replaces with a default and the values already equal to it.

    The two are indistinguishable after the load. All columns are counted in a single pass.
    """

    def build_counts(field: StructField) -> Column:
        value = column(field.name)
        null_elements = F.lit(0)
        if isinstance(field.dataType, ArrayType):
            null_elements = F.array_size(value) - F.array_size(F.array_compact(value))
        return F.struct(
            F.lit(field.name).alias("property_name"),
            F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("defaulted_count"),
            F.count_if(value == get_default_value(field.dataType)).alias(
                "lookalike_count"
            ),
            F.coalesce(F.sum(null_elements), F.lit(0)).alias("null_element_count"),
        )

    return df.agg(F.array(*map(build_counts, df.schema)).alias("all")).select(
        F.inline("all")
    )


def explode_vectors(df: DataFrame) -> DataFrame:
    """Explode vector and multi-vector columns into one (source_name, vector) row per vector."""

    def build_vector_entry(field: StructField) -> Column:
        value = column(field.name)
        if not isinstance(field.dataType.elementType, ArrayType):
            value = F.array(value)
        return F.struct(
            F.lit(field.name).alias("source_name"),
            value.cast("array<array<double>>").alias("all"),
        )

    unpivoted = df.select(F.inline(F.array(*map(build_vector_entry, df.schema))))
    return unpivoted.select("source_name", F.explode("all").alias("vector"))


def profile_vectors(df: DataFrame) -> DataFrame:
    """Count the output of :func:`explode_vectors` by source and length (-1 for null vectors).

    is_usual flags each source's most frequent positive length, with ties going to the shorter one.
    """
    vector = F.col("vector")
    length = F.col("vector_length")
    counts = df.groupBy(
        "source_name",
        F.coalesce(F.array_size(vector), F.lit(-1)).alias("vector_length"),
    ).agg(
        F.count("*").alias("vector_count"),
        F.count_if(vectors.has_invalid_elements(vector)).alias("broken_count"),
        F.count_if(vectors.is_zero(vector)).alias("zero_count"),
    )
    frequency_window = Window.partitionBy("source_name").orderBy(
        (length > 0).desc(), F.desc("vector_count"), length
    )
    is_most_frequent = F.row_number().over(frequency_window) == 1
    return counts.withColumn("is_usual", (length > 0) & is_most_frequent)


def find_conflicting_ids(
    df: DataFrame,
    *,
    id: str,
    tenant: str,
    content: Sequence[str],
    time: str,
    row_key: str,
) -> DataFrame:
    """Return the valid ids, lowercased, whose rows differ in id casing, tenant or content.

    Rows that share a ``row_key`` count once. is_tied indicates that the latest rows by ``time``
    differ in content, so the conflict cannot be resolved by time. Only a hash of the content is
    shuffled.
    """
    content_hash = F.unhex(
        F.sha2(F.to_json(F.struct(*content), {"ignoreNullFields": "false"}), 256)
    )
    versions = df.filter(is_uuid(F.col(id))).select(
        F.lower(id).alias("folded_id"),
        id,
        tenant,
        time,
        row_key,
        content_hash.alias("_version"),
    )
    # Pre-aggregate by casing, tenant and version to spread a frequently updated id over many tasks.
    version_stats = versions.groupBy("folded_id", id, tenant, "_version").agg(
        F.count_distinct(row_key).alias("_rows"), F.max(time).alias("_time")
    )
    # The latest rows agree if their min and max versions are equal. Ordering by age, nulls last,
    # finds the min in the same aggregation that finds the max.
    age = F.lit("1970-01-01").cast(df.schema[time].dataType) - F.col("_time")
    min_latest_version = F.min(F.struct(age.isNull(), age, "_version"))["_version"]
    max_latest_version = F.max(F.struct("_time", "_version"))["_version"]
    count_columns = ["spelling_count", "tenant_count", "version_count"]
    return (
        version_stats.groupBy("folded_id")
        .agg(
            F.sum("_rows").alias("row_count"),
            F.count_distinct(id).alias("spelling_count"),
            F.count_distinct(F.struct(tenant)).alias("tenant_count"),
            F.count_distinct("_version").alias("version_count"),
            (min_latest_version != max_latest_version).alias("is_tied"),
        )
        .filter(F.greatest(*count_columns) > 1)
    )
