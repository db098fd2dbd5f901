"""Jobs that load through Spark's batch and streaming writers using the ``vectorload`` format."""

from __future__ import annotations

import functools
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorload import storage
from vectorload.classes import define_class
from vectorload.errors import CountMismatchError
from vectorload.functions.ids import build_composite_key, md5_id, uuid5
from vectorload.jobs.classes import PASSAGE, PLACE, VENUE_DETAILS
from vectorload.jobs.inputs import NAMED_VECTORS
from vectorload.jobs.tables import read_table, stream_table
from vectorload.jobs.workspace import Workspace
from vectorload.plans.load import load, prepare
from vectorload.sinks.data_source import FORMAT, register
from vectorload.streaming.load import load_stream
from vectorload.streaming.queries import AVAILABLE_NOW_TRIGGER

# Every property's type differs from that of its source column in the articles table.
RECAST_ARTICLE = define_class(
    "RecastArticle",
    row_id="text",
    is_public="text",
    price="text",
    published_on="text",
    updated_at="text",
    updated_on="date",
    stars="int",
    rating="int",
    word_count="number",
    daily_views="number[]",
)
WRITE_PATHS = ("load", "stream", "format", "stream_format")


def append_with_writer(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append raw place rows with ``write.format``, using ids derived from row_id."""
    workspace = Workspace(spark, work_dir, PLACE)
    register(spark)
    object_id = uuid5(build_composite_key(F.col("row_id"))).alias("id")
    rows = read_table(spark, data_dir, "places").select("geo", "title", object_id)
    writer = rows.write.format(FORMAT).options(
        className=PLACE.name, path=workspace.target.path, id="id"
    )
    writer.mode("append").save()
    return workspace.loaded(PLACE).select(
        "object_id", "properties.title", "properties.geo.*"
    )


def append_with_stream_writer(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Prepare nested place details in the JVM and append them with ``writeStream.format``."""
    workspace = Workspace(spark, work_dir, VENUE_DETAILS)
    register(spark)
    options = {"className": VENUE_DETAILS.name, "path": workspace.target.path}
    rows = stream_table(spark, data_dir, "places").select("row_id", "details")
    requests = prepare(rows, options, idFrom="row_id")
    writer = (
        requests.writeStream.format(FORMAT)
        .options(**options)
        .trigger(**AVAILABLE_NOW_TRIGGER)
    )
    writer.option(
        "checkpointLocation", workspace.path("checkpoint")
    ).start().awaitTermination()
    details = F.col("properties.details")
    return workspace.current(VENUE_DETAILS).select(
        "object_id",
        details["seats"].alias("seats"),
        details["inspections"]["held_on"].alias("inspection_dates"),
    )


def stream_format_vectors(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream raw passages through ``writeStream.format``, with named vectors and a multi-vector.

    Rows with a missing vector are quarantined. Returns the current objects in the target.
    """
    workspace = Workspace(spark, work_dir, PASSAGE)
    register(spark)
    object_id = md5_id(
        F.concat(F.lit("Passage:"), F.col("row_id").cast("string"))
    ).alias("id")
    rows = stream_table(spark, data_dir, "passages").select(
        object_id, "title", *NAMED_VECTORS.values(), "token_vectors"
    )
    options = {
        "className": PASSAGE.name,
        "path": workspace.target.path,
        "id": "id",
        **NAMED_VECTORS,
        "multiVectors:multi": "token_vectors",
        "quarantine": storage.resolve_path(spark, workspace.path("quarantine")),
        "checkpointLocation": workspace.path("checkpoint"),
    }
    writer = rows.writeStream.format(FORMAT).options(**options).outputMode("append")
    writer.trigger(**AVAILABLE_NOW_TRIGGER).start().awaitTermination()
    multi_vector = F.col("multi_vectors")["multi"]
    return workspace.current(PASSAGE).select(
        "object_id",
        "properties.title",
        *(
            F.col("vectors")[name].alias(f"{name}_values")
            for name in ("regular", "regular2")
        ),
        F.transform(multi_vector, lambda vector: F.size(vector)).alias("multi_lengths"),
        F.flatten(multi_vector).alias("multi_values"),
    )


def load_with_casts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load articles through all four write paths, casting columns to the target property types.

    Rows whose rating is not a valid 32-bit integer are quarantined, and the job fails unless all
    write paths reject the same rows. Returns the objects loaded by each write path.
    """
    definitions = {
        write_path: replace(RECAST_ARTICLE, name=f"Recast_{write_path}")
        for write_path in WRITE_PATHS
    }
    workspace = Workspace(spark, work_dir, *definitions.values())
    register(spark)
    batch_df, stream_df = (
        read(spark, data_dir, "articles")
        .withColumn("updated_on", F.col("updated_at"))
        .select(*RECAST_ARTICLE.property_names)
        for read in (read_table, stream_table)
    )

    def build_options(write_path: str) -> dict[str, str]:
        return {
            "className": definitions[write_path].name,
            "path": workspace.target.path,
            "quarantine": storage.resolve_path(spark, workspace.path("quarantine")),
            "checkpointLocation": workspace.path(f"checkpoints/{write_path}"),
        }

    load(batch_df, build_options("load"))
    load_stream(
        stream_df, build_options("stream"), trigger=AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    batch_df.write.format(FORMAT).options(**build_options("format")).mode(
        "append"
    ).save()
    writer = stream_df.writeStream.format(FORMAT).options(
        **build_options("stream_format")
    )
    writer.trigger(**AVAILABLE_NOW_TRIGGER).start().awaitTermination()

    rejected = workspace.quarantine().groupBy("source.row_id", "faults")
    rejected = rejected.agg(F.count_distinct("class_name").alias("paths"))
    if mismatch := rejected.filter(F.col("paths") != len(WRITE_PATHS)).first():
        raise CountMismatchError(f"Only some write paths rejected {mismatch}")
    loaded_dfs = [
        workspace.loaded(definition).select(
            F.lit(write_path).alias("write_path"), "properties.*"
        )
        for write_path, definition in definitions.items()
    ]
    return functools.reduce(lambda acc, df: acc.union(df), loaded_dfs)
