"""Load jobs that operate on objects already stored in the target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType

from vectorload.classes import define_class
from vectorload.errors import CountMismatchError
from vectorload.functions import json_values
from vectorload.jobs.classes import ARTICLE
from vectorload.jobs.inputs import PER_TENANT, read_article_rows
from vectorload.jobs.tables import read_export, read_table
from vectorload.jobs.workspace import Workspace
from vectorload.operators.catalog import read_definitions
from vectorload.operators.reconcile import with_stored_fields
from vectorload.plans.load import load
from vectorload.plans.restore import restore
from vectorload.plans.sync import sync
from vectorload.sources.object_table import KEY_COLUMNS, change_type_since

SHORT_ARTICLE = define_class("ShortArticle", title="text", word_count="int")

_VALUE_COLUMNS = {
    "text_value": StringType(),
    "number_value": DoubleType(),
    "bool_value": BooleanType(),
}


def upsert_stored_articles(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert articles into a copy of the stored objects.

    Returns every resulting Article with its change type: replaced, inserted or kept.
    """
    workspace = Workspace(spark, work_dir, ARTICLE)
    baseline = workspace.target.append(read_export(spark, data_dir))
    rows = read_article_rows(spark, data_dir, "tenant_name")
    load(rows, workspace.options(ARTICLE, quarantine=True), **PER_TENANT)
    return with_stored_fields(
        workspace.target.current(ARTICLE.name), ARTICLE.schema
    ).select(
        *KEY_COLUMNS,
        change_type_since(baseline).alias("change_kind"),
        "stored.*",
        F.col("vector").alias("vector_values"),
    )


def sync_changed_articles(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sync only new and changed source rows to a copy of the stored articles.

    Returns each object's state before the sync. Orphaned objects (no source row) are not deleted.
    """
    workspace = Workspace(spark, work_dir, ARTICLE)
    workspace.target.append(read_export(spark, data_dir, ARTICLE.name))
    sync_states = sync(
        read_article_rows(spark, data_dir, "tenant_name"),
        workspace.target.read(ARTICLE.name),
        workspace.path("comparison"),
        workspace.options(ARTICLE, quarantine=True),
        **PER_TENANT,
    )
    return sync_states.select(*KEY_COLUMNS, "sync_state")


def migrate_to_named_vectors(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Migrate the exported articles to a class with fewer properties and a named vector.

    Ids and tenants are preserved. Objects without a vector or a valid id are quarantined. The job
    fails unless the migrated and quarantined counts sum to the source class's object count.
    """
    workspace = Workspace(spark, work_dir, SHORT_ARTICLE)
    export = read_export(spark, data_dir, ARTICLE.name)
    result = load(
        with_stored_fields(export, SHORT_ARTICLE.schema)
        .select("*", "stored.*")
        .drop("stored"),
        workspace.options(SHORT_ARTICLE, quarantine=True)
        | {"vectors:regular": "vector"},
        id="object_id",
        tenantColumn="tenant_name",
        ignore=["class_name", "properties_json", "stored_at"],
    )
    workspace.check_count(SHORT_ARTICLE, export.count() - result.rejected)
    return workspace.loaded(SHORT_ARTICLE).select(
        *KEY_COLUMNS,
        "properties.*",
        F.explode("vectors").alias("vector_name", "vector_values"),
    )


def object_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the export to an object table and read articles with no tenant, including vectors."""
    table = Workspace(spark, work_dir).target
    table.append(read_export(spark, data_dir))
    articles = table.read(ARTICLE.name, tenants=[None, ""])
    return articles.select(
        *KEY_COLUMNS, "properties_json", F.col("vector").alias("vector_values")
    )


def object_table_by_class(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the export to an object table in two appends and read the articles back.

    The read prunes both the other classes' files and the vector columns.
    """
    table = Workspace(spark, work_dir).target
    export = read_export(spark, data_dir)
    table.append(export.filter(F.col("vector").isNull()))
    table.append(export.filter(F.col("vector").isNotNull()))
    articles = table.read(ARTICLE.name, with_vectors=False)
    return articles.select(*KEY_COLUMNS, "properties_json", "stored_at")


def restore_all_classes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Restore the entire target from its export, using class definitions read at runtime.

    The job fails unless the restored and rejected counts sum to the export count for each class and
    tenant. Returns every text, number and boolean value in the target, with its JSON path.
    """
    definitions = read_definitions(read_table(spark, data_dir, "class_properties"))
    workspace = Workspace(spark, work_dir, *definitions)
    export = read_export(spark, data_dir)
    rejected = restore(export, definitions, workspace.options(quarantine=True))
    restored = workspace.target.all_current()
    group_cols = ["class_name", "tenant_name"]

    processed = (
        restored.select(*group_cols)
        .union(rejected.select(*group_cols))
        .withColumn("n", F.lit(-1))
    )
    count_deltas = (
        export.select(*group_cols, F.lit(1)).toDF(*processed.columns).union(processed)
    )
    if (
        mismatches := count_deltas.groupBy(*group_cols)
        .agg(F.sum("n").alias("n"))
        .filter("n != 0")
        .take(1)
    ):
        raise CountMismatchError(
            f"Restored and rejected objects do not add up: {mismatches[0]}"
        )

    json_text = F.col("properties_json")
    parsed = json_values.with_json(restored, "document", json_text, signed_zeros=True)
    leaves = F.inline(json_values.leaves(F.col("document"), json_text))
    return parsed.select("class_name", *KEY_COLUMNS, leaves).select(
        "class_name",
        *KEY_COLUMNS,
        F.col("path").alias("value_path"),
        *(
            json_values.read_value(F.col("value"), data_type).alias(name)
            for name, data_type in _VALUE_COLUMNS.items()
        ),
    )
