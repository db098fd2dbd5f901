"""Jobs that preview how rows are conformed to a class schema and built into objects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorload.classes import define_class
from vectorload.functions.faults import HAS_ERRORS_COLUMN
from vectorload.functions.vectors import has_invalid_elements
from vectorload.jobs.tables import read_table
from vectorload.operators.catalog import resolve_column_types
from vectorload.operators.conform import conform
from vectorload.operators.objects import accepted, build_objects, payload
from vectorload.options import Roles

ARTICLE_FIGURES = define_class(
    "ArticleFigures",
    stars="int",
    page_count="int",
    word_count="int",
    rating="number",
    price="number",
)
DATED_ARTICLE = define_class(
    "Article", title="text", keywords="text[]", published_on="date"
)


def derive_target_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the required column type for every class property, including nested properties."""
    return resolve_column_types(read_table(spark, data_dir, "class_properties"))


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast numeric columns to the class's types, flagging overflows instead of wrapping around."""
    articles = read_table(spark, data_dir, "articles").select(
        "row_id", *ARTICLE_FIGURES.property_names
    )
    return conform(articles, ARTICLE_FIGURES, Roles(keep=("row_id",))).select(
        "row_id",
        "stars",
        "page_count",
        "word_count",
        F.col(HAS_ERRORS_COLUMN).alias("overflowed"),
        "rating",
        "price",
    )


def build_object_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed JSON payload for each article with an id and a finite embedding."""
    roles = Roles(
        id="id_col",
        check_ids=False,
        tenant="tenant_a",
        vector="embedding",
        keep=("row_id",),
    )
    articles = (
        read_table(spark, data_dir, "articles")
        .filter(~has_invalid_elements(F.col("embedding")))
        .select("row_id", "id_col", "embedding", *DATED_ARTICLE.property_names)
    )
    payload_schema = """
        vector array<float>,
        properties struct<title string, keywords array<string>, published_on string>"""
    return (
        accepted(build_objects(articles, DATED_ARTICLE, roles))
        .select("trace.row_id", "object_id", payload(roles).alias("payload"))
        .withColumn("sent", F.from_json("payload", payload_schema))
        .select(
            "row_id",
            "object_id",
            "payload",
            *(
                F.col("sent.properties")[p].alias(f"sent_{p}")
                for p in DATED_ARTICLE.property_names
            ),
            F.col("sent.vector").alias("sent_vector"),
        )
    )
