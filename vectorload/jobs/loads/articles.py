"""Jobs that load the articles table into empty classes."""

from __future__ import annotations

import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorload.errors import InvalidRowsError
from vectorload.functions.ids import is_uuid
from vectorload.jobs.classes import ARTICLE, FULL_ARTICLE, HEADLINE, OWN_VECTOR
from vectorload.jobs.inputs import OWN_IDS_AND_VECTORS, PER_TENANT, read_article_rows
from vectorload.jobs.tables import REVISION_ORDER, read_table
from vectorload.jobs.workspace import Workspace
from vectorload.operators.groups import align_latest_by_key
from vectorload.operators.messages import Route, decode_messages
from vectorload.options import Roles
from vectorload.plans.load import load
from vectorload.sources.topics import RECENCY_COLUMNS

log = logging.getLogger(__name__)


def load_articles(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load each row as a new object with a generated id.

    Rows whose word count overflows a 32-bit integer are quarantined.
    """
    workspace = Workspace(spark, work_dir, FULL_ARTICLE)
    rows = read_table(spark, data_dir, "articles").select(
        "row_id", *FULL_ARTICLE.property_names
    )
    load(rows, workspace.options(FULL_ARTICLE, quarantine=True), ignore="row_id")
    return workspace.loaded(FULL_ARTICLE).select("object_id", "properties.*")


def load_articles_with_ids_and_vectors(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the latest revision of each article with its source id and embedding.

    Rows with an invalid id, a missing embedding or an out-of-range word count are quarantined.
    """
    workspace = Workspace(spark, work_dir, ARTICLE)
    options = workspace.options(ARTICLE, quarantine=True)
    load(read_article_rows(spark, data_dir), options, **OWN_IDS_AND_VECTORS)
    return workspace.loaded(ARTICLE).select(
        "object_id", "properties.*", F.col("vector").alias("vector_values")
    )


def load_articles_for_tenant(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write to one class twice: all articles for one tenant and public articles for another."""
    workspace = Workspace(spark, work_dir, HEADLINE)
    articles = read_table(spark, data_dir, "articles")
    for tenant, rows in {
        "tenant_a": articles,
        "tenant_b": articles.filter("is_public"),
    }.items():
        load(
            rows.select("title", "id_col", *REVISION_ORDER),
            workspace.options(HEADLINE, quarantine=True),
            tenant=tenant,
            id="id_col",
            orderBy=REVISION_ORDER,
        )
    return workspace.loaded(HEADLINE).select(
        "tenant_name", "object_id", "properties.title"
    )


def load_all_tenants(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the articles of all tenants in a single write and reconcile row counts per tenant.

    Each row is rejected, replaced by a later revision, or loaded. The replaced count is derived
    from the source, quarantine and target counts, so a lost row would be reported as replaced.
    """
    workspace = Workspace(spark, work_dir, ARTICLE)
    rows = read_article_rows(spark, data_dir, "tenant_name")
    load(
        rows,
        workspace.options(ARTICLE, quarantine=True),
        **PER_TENANT,
        requireTenant=True,
    )

    def tag_origin(
        df: DataFrame, origin: str, tenant_col: str, word_count: Any = 0
    ) -> DataFrame:
        return df.select(
            tenant_col,
            F.lit(origin).alias("found_in"),
            F.lit(word_count).alias("words"),
        )

    tagged = (
        tag_origin(rows, "source", "tenant_name")
        .union(tag_origin(workspace.quarantine(), "quarantine", "source.tenant_name"))
        .union(
            tag_origin(
                workspace.loaded(ARTICLE),
                "target",
                "tenant_name",
                F.col("properties.word_count"),
            )
        )
    )
    input_count, rejected_count, loaded_count = (
        F.count_if(F.col("found_in") == origin)
        for origin in ("source", "quarantine", "target")
    )
    return tagged.groupBy("tenant_name").agg(
        input_count.alias("input_rows"),
        rejected_count.alias("rejected_rows"),
        (input_count - rejected_count - loaded_count).alias("replaced_rows"),
        loaded_count.alias("object_count"),
        F.sum("words").alias("total_words"),
    )


def load_fails_on_invalid_ids(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run a strict load, which writes nothing if any id is invalid, and return a failure report.

    The error message lists only a sample of the invalid ids. The report lists all of them, and is
    empty if the load succeeds.
    """
    workspace = Workspace(spark, work_dir, HEADLINE)
    rows = read_table(spark, data_dir, "articles").select(
        "title", "id_col", *REVISION_ORDER
    )
    try:
        load(rows, workspace.options(HEADLINE), id="id_col", orderBy=REVISION_ORDER)
        invalid = rows.limit(0)
    except InvalidRowsError as error:
        log.info("The strict load failed: %s", error)
        invalid = error.rejected.select("source.*")
    report = invalid.groupBy("id_col").agg(
        F.count("*").alias("row_count"), F.min("row_id").alias("first_row_id")
    )
    return workspace.save("failure_report", report)


def attach_late_vectors(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Join each article to its latest embedding from the vectors topic and load it.

    Articles without an embedding are staged in a table so they can be loaded once it arrives.
    """
    workspace = Workspace(spark, work_dir, HEADLINE)
    articles = read_table(spark, data_dir, "articles").select(
        F.col("id_col").alias("object_id"), "title", *REVISION_ORDER
    )
    messages = read_table(spark, data_dir, "topic_messages").filter(
        F.col("topic") == "vectors"
    )
    roles = Roles(id="id_column", vector="embedding", keep=tuple(RECENCY_COLUMNS))
    embeddings = decode_messages(messages, Route(OWN_VECTOR, roles)).select(
        F.col("id_column").alias("object_id"), "embedding", *RECENCY_COLUMNS
    )
    aligned = align_latest_by_key(
        ["object_id"],
        article=(articles.filter(is_uuid(F.col("object_id"))), REVISION_ORDER),
        offer=(embeddings.filter(F.col("embedding").isNotNull()), RECENCY_COLUMNS),
    )
    state = (
        F.when(F.col("offer").isNull(), "held_back").otherwise("ready").alias("state")
    )
    staged = aligned.filter(F.col("article").isNotNull()).select(
        "object_id", "article.title", "offer.embedding", state
    )
    staged = workspace.save("articles", staged, "state")

    ready = staged.filter(F.col("state") == "ready").drop("state")
    load(
        ready,
        workspace.options(HEADLINE),
        id="object_id",
        vector="embedding",
        checkFirst=False,
    )
    loaded = workspace.loaded(HEADLINE).select(
        "object_id", "properties.title", F.lit(True), "vector"
    )
    pending = staged.filter(F.col("state") == "held_back").select(
        "object_id", F.coalesce("title", F.lit("")), F.lit(False), "embedding"
    )
    return loaded.union(pending).toDF(
        "object_id", "title", "is_loaded", "vector_values"
    )


def load_versioned_articles(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write all article revisions without a shuffle, leaving deduplication to the target.

    Uses row_id as the version, so the target keeps the most recently extracted revision. Returns
    the current objects in the target.
    """
    workspace = Workspace(spark, work_dir, HEADLINE)
    articles = read_table(spark, data_dir, "articles")
    rows = articles.select("title", "id_col", "tenant_name", "row_id")
    options = workspace.options(HEADLINE, quarantine=True)
    load(rows, options, id="id_col", tenantColumn="tenant_name", version="row_id")
    row_id = F.col("version").alias("row_id")
    return workspace.current(HEADLINE).select(
        "tenant_name", "object_id", row_id, "properties.title"
    )
