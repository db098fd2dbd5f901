"""Streaming jobs for sources that already have a typed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorload.classes import define_class
from vectorload.jobs.classes import ARTICLE
from vectorload.jobs.inputs import PER_TENANT
from vectorload.jobs.tables import REVISION_ORDER, stream_table
from vectorload.jobs.workspace import Workspace
from vectorload.sources.object_table import KEY_COLUMNS
from vectorload.streaming.load import load_stream
from vectorload.streaming.progress import read_progress, track_progress
from vectorload.streaming.queries import AVAILABLE_NOW_TRIGGER

TAGGED_ARTICLE = define_class(
    "TaggedArticle",
    title="text",
    content="text",
    word_count="int",
    keywords="text[]",
    is_public="boolean",
)


def stream_typed_rows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream articles in batches of six, conforming and validating them as in a batch load."""
    workspace = Workspace(spark, work_dir, TAGGED_ARTICLE)
    load_stream(
        stream_table(spark, data_dir, "articles").select(
            "row_id", *TAGGED_ARTICLE.property_names
        ),
        workspace.options(TAGGED_ARTICLE, quarantine=True, checkpoint="checkpoint"),
        trigger=AVAILABLE_NOW_TRIGGER,
        ignore="row_id",
        batchSize=6,
    ).awaitTermination()
    return workspace.current(TAGGED_ARTICLE).select("object_id", "properties.*")


def stream_keyed_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert a stream of article revisions, keeping the latest revision per tenant and id."""
    workspace = Workspace(spark, work_dir, ARTICLE)
    columns = [
        *ARTICLE.property_names,
        "id_col",
        "embedding",
        "tenant_name",
        *REVISION_ORDER,
    ]
    load_stream(
        stream_table(spark, data_dir, "articles").select(columns),
        workspace.options(ARTICLE, quarantine=True, checkpoint="checkpoint")
        | PER_TENANT,
        trigger=AVAILABLE_NOW_TRIGGER,
    ).awaitTermination()
    return workspace.current(ARTICLE).select(
        *KEY_COLUMNS,
        "properties.title",
        "properties.word_count",
        F.col("vector").alias("vector_values"),
    )


def stream_delivery_progress(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the send log and count sends, retries and errors per class and hour."""
    workspace = Workspace(spark, work_dir)
    log_df = stream_table(spark, data_dir, "send_log")
    track_progress(
        log_df,
        workspace.path("progress"),
        workspace.path("checkpoint"),
        AVAILABLE_NOW_TRIGGER,
    ).awaitTermination()
    return read_progress(spark, workspace.path("progress"))
