"""Jobs that compact an object table and look up objects by id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorload.classes import define_class
from vectorload.jobs.tables import read_export, read_table
from vectorload.jobs.workspace import Workspace
from vectorload.operators.objects import OBJECT_KEY, accepted, build_objects
from vectorload.options import Roles
from vectorload.sources.object_table import KEY_COLUMNS, ObjectTable, with_properties

ARTICLE_TEXT = define_class("Article", title="text", content="text")

_REVISION_ROLES = Roles(
    id="id_col", tenant_column="tenant_name", vector="embedding", version="row_id"
)


def compact_object_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, appends: int = 3
) -> DataFrame:
    """Append the export followed by all article revisions, then compact to one row per object.

    Returns the compacted objects with the number of versions dropped for each.
    """
    table = _append_all_versions(Workspace(spark, work_dir), data_dir, appends)
    table.compact()
    compacted = table.all_current().withColumnRenamed("version", "row_id")
    is_revision = F.col("row_id").isNotNull()
    json_text = F.col("properties_json")
    compacted = compacted.withColumns(
        {
            "kept_json": F.when(~is_revision, json_text),
            "properties_json": F.when(is_revision, json_text),
        }
    )
    return with_properties(compacted, ARTICLE_TEXT).select(
        *OBJECT_KEY,
        (F.col("version_count") - 1).alias("dropped_versions"),
        "row_id",
        "properties.*",
        "kept_json",
        F.col("vector").alias("vector_values"),
    )


def look_up_most_revised(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, top_n: int = 10
) -> DataFrame:
    """Look up the ``top_n`` most revised article ids in the compacted table, with their vectors.

    Ids are ranked by version count across all tenants, with ties broken by id. The ranking reads no
    property or vector columns, and the lookup scans only the row groups containing those ids.
    """
    table = _append_all_versions(Workspace(spark, work_dir), data_dir, appends=1)
    table.compact()
    version_counts = (
        table.current(ARTICLE_TEXT.name).groupBy("object_id").sum("version_count")
    )
    ids = [
        row[0]
        for row in version_counts.sort(F.desc("sum(version_count)"), "object_id").take(
            top_n
        )
    ]
    matched = table.current(ARTICLE_TEXT.name, ids=ids)
    return matched.selectExpr(
        *KEY_COLUMNS, "version_count", "version AS row_id", "vector AS vector_values"
    )


def _append_all_versions(
    workspace: Workspace, data_dir: str, appends: int
) -> ObjectTable:
    workspace.target.append(read_export(workspace.spark, data_dir))
    columns = [
        "row_id",
        "id_col",
        "tenant_name",
        "embedding",
        *ARTICLE_TEXT.property_names,
    ]
    articles = read_table(workspace.spark, data_dir, "articles").select(*columns)
    min_id, max_id = (
        bound or 0 for bound in articles.agg(F.min("row_id"), F.max("row_id")).first()
    )
    bounds = [min_id + (max_id + 1 - min_id) * i // appends for i in range(appends + 1)]
    for start, end in zip(bounds, bounds[1:]):
        batch = articles.filter(F.col("row_id").between(start, end - 1)).dropDuplicates(
            ["row_id"]
        )
        workspace.target.append(
            accepted(build_objects(batch, ARTICLE_TEXT, _REVISION_ROLES))
        )
    return workspace.target
