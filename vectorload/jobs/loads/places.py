"""Jobs that load coordinates, phone numbers, blobs and deeply nested objects.

Ids are generated during the load, and write receipts map each object back to its source row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorload.functions.encoding import encode_blob
from vectorload.jobs.classes import PLACE, VENUE
from vectorload.jobs.tables import read_table
from vectorload.jobs.workspace import Workspace
from vectorload.plans.load import load


def load_places_geo(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load places with coordinates in a struct column. Missing coordinates never default to 0."""
    workspace = Workspace(spark, work_dir, PLACE)
    rows = read_table(spark, data_dir, "places").select("row_id", *PLACE.property_names)
    load(rows, workspace.options(PLACE, receipts=True), keep="row_id")
    return workspace.traced(PLACE).select(
        "trace.row_id",
        "properties.title",
        F.col("properties.geo").isNotNull().alias("has_geo"),
        "properties.geo.*",
    )


def load_venues(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load full place records: coordinates and phone parsed from JSON, a photo and nested details.

    Rows with malformed JSON or coordinates of the wrong type are quarantined.
    """
    workspace = Workspace(spark, work_dir, VENUE)
    rows = read_table(spark, data_dir, "places").select(
        "row_id",
        "title",
        F.col("geo_json").alias("geo"),
        F.col("phone_json").alias("phone"),
        F.coalesce(encode_blob(F.col("photo")), "photo_base64").alias("photo"),
        "details",
    )
    load(rows, workspace.options(VENUE, quarantine=True, receipts=True), keep="row_id")
    return workspace.traced(VENUE).select(
        "trace.row_id",
        "properties.title",
        "properties.geo.*",
        F.try_variant_get("properties.phone", "$.input", "string").alias("phone_input"),
        "properties.photo",
        F.array_size("properties.details.inspections").alias("inspection_count"),
    )
