"""Jobs that preview how each data type is encoded."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorload.classes import ClassDefinition, define_class
from vectorload.functions import encoding, json_values
from vectorload.functions.faults import VALIDATION_COLUMNS, HAS_ERRORS_COLUMN
from vectorload.jobs.classes import VENUE_DETAILS
from vectorload.jobs.tables import read_table
from vectorload.operators.objects import encode_properties
from vectorload.options import Roles


def _encoded(df: DataFrame, definition: ClassDefinition) -> DataFrame:
    """Return the row_id, encoded class properties and validation errors of each row."""
    selected_df = df.select("row_id", *definition.property_names)
    return encode_properties(selected_df, definition, Roles(keep=("row_id",)))


def _preview_encoding(
    spark: SparkSession, data_dir: str, table: str, **types: Any
) -> DataFrame:
    return _encoded(
        read_table(spark, data_dir, table), define_class("Preview", **types)
    )


def encode_scalars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode strings, booleans and numbers. Nulls become '', false or 0; the rest is unchanged."""
    types = {
        "title": "text",
        "is_public": "boolean",
        "page_count": "int",
        "price": "number",
    }
    return _preview_encoding(spark, data_dir, "articles", **types).drop(
        *VALIDATION_COLUMNS
    )


def encode_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode dates as midnight UTC strings in any session time zone. Nulls become the epoch."""
    return _preview_encoding(spark, data_dir, "articles", published_on="date").drop(
        *VALIDATION_COLUMNS
    )


def encode_text_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode string arrays. Null arrays become empty and null elements become ''."""
    return _preview_encoding(spark, data_dir, "articles", keywords="text[]").drop(
        *VALIDATION_COLUMNS
    )


def encode_numeric_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode number and integer arrays. Null arrays become empty and null elements become 0."""
    encoded_df = _preview_encoding(
        spark, data_dir, "articles", scores="number[]", daily_views="int[]"
    )
    return encoded_df.drop(*VALIDATION_COLUMNS)


def encode_bool_date_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode boolean and date arrays: null booleans as false, dates as midnight UTC strings."""
    encoded_df = _preview_encoding(
        spark, data_dir, "articles", review_flags="boolean[]", review_dates="date[]"
    )
    return encoded_df.drop(*VALIDATION_COLUMNS)


def encode_nested_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON keys of an encoded nested object. Null fields are omitted, not defaulted."""
    encoded_df = _encoded(read_table(spark, data_dir, "places"), VENUE_DETAILS)
    return encoded_df.select(
        "row_id", F.json_object_keys(F.to_json("details")).alias("sent_fields")
    )


def encode_object_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode an object array property. Null arrays become empty and null elements are dropped."""
    (details,) = VENUE_DETAILS.properties
    definition = ClassDefinition("Inspected", details.nested[-1:])
    places = read_table(spark, data_dir, "places").select(
        "row_id", "details.inspections"
    )
    return _encoded(places, definition).select(
        "row_id", "inspections.passed", "inspections.held_on"
    )


def encode_deep_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode deeply nested objects and return one row per value. Null fields are omitted."""
    encoded_df = _encoded(read_table(spark, data_dir, "places"), VENUE_DETAILS)
    encoded_type = encoding.get_encoded_type(VENUE_DETAILS.schema["details"].dataType)
    values = encoding.flatten_values(F.col("details"), encoded_type, F.lit("details"))
    return encoded_df.select("row_id", F.inline(values))


def encode_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode coordinates from both structs and JSON strings into the same output schema."""
    encoded_df = _preview_encoding(
        spark, data_dir, "places", geo="geoCoordinates", geo_json="geoCoordinates"
    )
    geo_by_format = F.explode(
        F.create_map(F.lit("nested"), "geo", F.lit("text"), "geo_json")
    )
    exploded_df = encoded_df.select("row_id", geo_by_format.alias("given_as", "sent"))
    return exploded_df.filter(F.col("sent").isNotNull()).select(
        "row_id", "given_as", "sent.*"
    )


def encode_geo_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode JSON string coordinates with a status: ``ok``, ``omitted`` (blank) or ``malformed``."""
    geo = F.col("geo_json")
    status = (
        F.when(F.col(HAS_ERRORS_COLUMN), "malformed")
        .when(geo.isNull(), "omitted")
        .otherwise("ok")
    )
    encoded_df = _preview_encoding(spark, data_dir, "places", geo_json="geoCoordinates")
    return encoded_df.select("row_id", status.alias("geo_status"), "geo_json.*")


def encode_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode JSON string phone numbers and return one row per key, preserving each value's type."""
    encoded_df = _preview_encoding(spark, data_dir, "places", phone_json="phoneNumber")
    fields_df = encoded_df.select(
        "row_id",
        F.explode(json_values.members(F.col("phone_json"))).alias(
            "field_name", "value"
        ),
    ).withColumn("kind", json_values.kind_of(F.col("value")))
    kind = F.col("kind")
    value_kind = (
        F.when(kind == "integer", "number")
        .when(kind.isin("list", "object"), "nested")
        .otherwise(kind)
    )

    def extract_if_kind(expected_kind: str, target_type: str) -> Column:
        return F.when(
            value_kind == expected_kind, F.try_variant_get("value", "$", target_type)
        )

    return fields_df.select(
        "row_id",
        "field_name",
        value_kind.alias("value_kind"),
        extract_if_kind("text", "string").alias("text_value"),
        extract_if_kind("number", "double").alias("number_value"),
        extract_if_kind("boolean", "boolean").alias("bool_value"),
    )


def encode_blob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base64-encode each photo's bytes, falling back to the source's base64 string unchanged."""
    photo = F.col("photo")
    photo_base64 = F.col("photo_base64")
    blob_source = (
        F.when(photo.isNotNull(), "binary")
        .when(photo_base64.isNotNull(), "text")
        .otherwise("none")
    )
    blob_text = F.coalesce(encoding.encode_blob(photo), photo_base64, F.lit(""))
    places = read_table(spark, data_dir, "places")
    return places.select(
        "row_id", blob_source.alias("blob_source"), blob_text.alias("blob_text")
    )
