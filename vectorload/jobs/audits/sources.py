"""Pre-load audits of the typed tables for data issues that would fail a load or go undetected."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorload import storage
from vectorload.classes import ClassDefinition, define_class
from vectorload.functions.ids import classify_id
from vectorload.jobs.classes import ARTICLE, FULL_ARTICLE, PASSAGE
from vectorload.jobs.inputs import MULTI_VECTORS, NAMED_VECTORS
from vectorload.jobs.tables import read_table
from vectorload.jobs.workspace import Workspace
from vectorload.operators import profile
from vectorload.operators.objects import build_objects, rejected
from vectorload.options import LoadOptions

VENUE_FEED = define_class(
    "VenueFeed", geo_json="geoCoordinates", phone_json="phoneNumber"
)

# Maps validation error reasons to their labels in the dry-run report, where the two differ.
REASON_LABELS = {
    "invalid_id": "bad_id",
    "out_of_range": "int_overflow",
    "bad_coordinates": "bad_coordinate",
}


def validate_ids(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate article ids and split the rows into accepted and rejected tables in one scan."""
    workspace = Workspace(spark, work_dir)
    articles = read_table(spark, data_dir, "articles")
    classified_df = articles.withColumn("verdict", classify_id(F.col("id_col")))
    split_key = F.when(F.col("verdict") == "ok", "accepted").otherwise("rejected")
    accepted_df, rejected_df = storage.write_split(
        classified_df, workspace.root, split_key, ["accepted", "rejected"]
    )
    return accepted_df.union(rejected_df).select("row_id", "id_col", "verdict")


def validate_payloads(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Dry-run a load of three tables and quarantine the full rows that would fail a write.

    Returns one row per invalid column of each source row. Nothing is sent.
    """
    workspace = Workspace(spark, work_dir)

    def dry_run(
        table: str, definition: ClassDefinition, options: dict[str, str]
    ) -> DataFrame:
        df = read_table(spark, data_dir, table)
        roles = LoadOptions.of(
            options, className=definition.name, ignore=df.columns
        ).roles
        quarantined_df = workspace.save(
            f"quarantine/{table}", rejected(build_objects(df, definition, roles))
        )
        return quarantined_df.select(
            F.lit(table).alias("source_table"), "source.row_id", F.inline("faults")
        )

    error_dfs = [
        dry_run("articles", ARTICLE, {"id": "id_col", "vector": "embedding"}),
        dry_run("passages", PASSAGE, NAMED_VECTORS | MULTI_VECTORS),
        dry_run("places", VENUE_FEED, {}),
    ]
    all_errors = functools.reduce(lambda a, b: a.union(b), error_dfs)
    return all_errors.replace(REASON_LABELS, subset=["reason"]).distinct()


def default_substitution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per article property, the nulls a load would fill and values equal to the default."""
    articles = read_table(spark, data_dir, "articles")
    return profile.count_default_substitutions(
        articles.select(*FULL_ARTICLE.property_names)
    )


def vector_health_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile vector dimensions and invalid or all-zero vectors, which a load does not check."""
    articles = read_table(spark, data_dir, "articles").select("embedding")
    passages = read_table(spark, data_dir, "passages").select(
        *NAMED_VECTORS.values(), *MULTI_VECTORS.values()
    )
    return profile.profile_vectors(
        profile.explode_vectors(articles).union(profile.explode_vectors(passages))
    )


def conflicting_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find article ids with conflicting rows that would overwrite content or split an object."""
    return profile.find_conflicting_ids(
        read_table(spark, data_dir, "articles"),
        id="id_col",
        tenant="tenant_name",
        content=["title", "content"],
        time="updated_at",
        row_key="row_id",
    )
