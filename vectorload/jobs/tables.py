"""Schemas and readers for the jobs' input tables. Timestamps are timezone-naive UTC.

    articles           article revisions; rows with the same row_id are exact duplicates
    passages           texts with multiple embeddings each
    places             venues with geo, phone, blob and deeply nested values
    movie_lines        CSV files, one row per line
    json_files         multi-line JSON files, one row per file
    topic_messages     an archive of JSON messages from four topics
    send_log           delivery receipts from previous loads
    stored_objects     an export of the target's objects after those loads
    class_properties   the target's class definitions, one row per property

The schema of any other table is inferred from its files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorload.session import configure
from vectorload.sources.parquet import stream_parquet

SCHEMAS = {
    "articles": """
        row_id bigint, id_col string, tenant_name string, updated_at timestamp_ntz, title string,
        content string, word_count bigint, keywords array<string>, scores array<double>,
        daily_views array<int>, review_flags array<boolean>, review_dates array<date>,
        published_on date, is_public boolean, stars tinyint, page_count smallint, rating float,
        price double, embedding array<float>""",
    "passages": """
        row_id bigint, title string, title_vector array<float>, body_vector array<double>,
        token_vectors array<array<float>>, patch_vectors array<array<float>>""",
    "places": """
        row_id bigint, title string, geo struct<latitude double, longitude double>,
        geo_json string, phone_json string, photo binary, photo_base64 string,
        details struct<seats int, floor_area double, note string, inspections array<struct<
            passed boolean, held_on date, readings array<double>,
            remark struct<tag string, weight double>>>>""",
    "movie_lines": "file_id bigint, line_no bigint, line_text string",
    "json_files": "file_id bigint, folder_name string, file_text string",
    "topic_messages": """
        offset_no bigint, topic string, shard_no bigint, sent_at timestamp_ntz, msg_key string,
        msg_value binary""",
    "send_log": """
        run_id bigint, task_no int, batch_no int, attempt_no int, class_name string,
        tenant_name string, object_id string, outcome string, error_text string,
        logged_at timestamp_ntz""",
    "stored_objects": """
        object_id string, class_name string, tenant_name string, properties_json string,
        stored_vector array<float>, stored_at timestamp_ntz""",
    "class_properties": """
        property_id bigint, class_name string, parent_id bigint, ordinal_no int,
        property_name string, data_types array<string>""",
}

# Ordering columns for article revisions; the latest revision sorts last.
REVISION_ORDER = ["updated_at", "row_id"]

# Maximum backlog bytes to read per core in one micro-batch.
_BACKLOG_BYTES_PER_CORE = 256 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure(spark)
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(_path(data_dir, name))


def micro_batch_bytes(spark: SparkSession) -> int:
    return _BACKLOG_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table from the beginning in size-limited micro-batches."""
    path = _path(data_dir, name)
    max_bytes = str(micro_batch_bytes(spark))
    return stream_parquet(
        configure(spark), path, SCHEMAS[name], maxBytesPerTrigger=max_bytes
    )


def stream_topics(spark: SparkSession, data_dir: str, *topics: str) -> DataFrame:
    return stream_table(spark, data_dir, "topic_messages").filter(
        F.col("topic").isin(*topics)
    )


def read_export(
    spark: SparkSession, data_dir: str, class_name: str | None = None
) -> DataFrame:
    """Read the exported objects in the object table's schema, optionally filtered by class."""
    export_df = read_table(spark, data_dir, "stored_objects")
    objects_df = export_df.withColumnRenamed("stored_vector", "vector")
    return (
        objects_df
        if class_name is None
        else objects_df.filter(F.col("class_name") == class_name)
    )


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
