"""Jobs that preview how column role options affect the resulting objects."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorload.classes import ClassDefinition
from vectorload.functions.faults import ERRORS_COLUMN, VALIDATION_COLUMNS
from vectorload.functions.ids import is_uuid
from vectorload.jobs.classes import ARTICLE, FULL_ARTICLE, HEADLINE, PASSAGE
from vectorload.jobs.inputs import MULTI_VECTORS, NAMED_VECTORS
from vectorload.jobs.tables import read_table
from vectorload.operators.conform import conform, target_schema
from vectorload.operators.objects import accepted, build_objects, with_generated_ids
from vectorload.options import LoadOptions, Roles


def _build_object_df(
    df: DataFrame, definition: ClassDefinition, options: dict[str, Any]
) -> DataFrame:
    """Build the object DataFrame using ``options``, tracing row_id and ignoring extra columns."""
    load_options = LoadOptions.of(
        options, className=definition.name, keep="row_id", ignore=df.columns
    )
    return build_objects(df, definition, load_options.roles)


def conform_to_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform articles to the schema required by their class and column roles, preserving nulls."""
    roles = Roles(id="id_col", vector="embedding", keep=("row_id",))
    required_columns = {"row_id", *target_schema(FULL_ARTICLE, roles).names}
    articles = read_table(spark, data_dir, "articles")
    selected_df = articles.select(
        [name for name in articles.columns if name in required_columns]
    )
    return conform(selected_df, FULL_ARTICLE, roles).drop(*VALIDATION_COLUMNS)


def preview_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each article's object key, property names, vector length and validation errors."""
    options = {"id": "id_col", "vector": "embedding", "tenantColumn": "tenant_name"}
    errors = F.transform(
        ERRORS_COLUMN, lambda e: F.concat_ws(": ", e["column_name"], e["reason"])
    )
    return _build_object_df(
        read_table(spark, data_dir, "articles"), ARTICLE, options
    ).select(
        "trace.row_id",
        "class_name",
        "tenant_name",
        "object_id",
        F.json_object_keys("properties_json").alias("property_names"),
        F.array_size("vector").alias("vector_length"),
        F.sort_array(errors).alias("faults"),
    )


def assign_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a fixed tenant to every object, regardless of the tenant in the source row."""
    objects = _build_object_df(
        read_table(spark, data_dir, "articles"), HEADLINE, {"tenant": "tenant_a"}
    )
    return objects.select("trace.row_id", "class_name", "tenant_name")


def id_from_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles with a valid source id, which is used unchanged as the object id."""
    objects = _build_object_df(
        read_table(spark, data_dir, "articles"), HEADLINE, {"id": "id_col"}
    )
    return accepted(objects).select("trace.row_id", "object_id")


def id_generated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and generated ids to show that every row, even a duplicate, gets a unique UUID."""
    objects = with_generated_ids(
        _build_object_df(read_table(spark, data_dir, "articles"), HEADLINE, {})
    )
    return objects.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("object_id").alias("distinct_ids"),
        F.count_if(is_uuid(F.col("object_id"))).alias("valid_ids"),
    )


def vector_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use an array of doubles of any length as the default vector, cast to 32-bit floats."""
    objects = _build_object_df(
        read_table(spark, data_dir, "passages"), PASSAGE, {"vector": "body_vector"}
    )
    return accepted(objects).select(
        "trace.row_id", F.col("vector").alias("vector_values")
    )


def vectors_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each passage's named vectors, with one source column mapped to two vector names."""
    options = NAMED_VECTORS | {"vectors:forSearch": "title_vector"}
    objects = _build_object_df(
        read_table(spark, data_dir, "passages"), PASSAGE, options
    )
    named_vectors = F.explode("vectors").alias("vector_name", "vector_values")
    return accepted(objects).select("trace.row_id", named_vectors)


def vectors_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each passage's multi-vectors into one row per vector, with its name and position."""
    objects = _build_object_df(
        read_table(spark, data_dir, "passages"), PASSAGE, MULTI_VECTORS
    )
    multi_vectors = F.explode("multi_vectors").alias("vector_name", "listed")
    indexed_vectors = F.posexplode("listed").alias("vector_no", "vector_values")
    return (
        accepted(objects)
        .select("trace.row_id", multi_vectors)
        .select("row_id", "vector_name", indexed_vectors)
    )
