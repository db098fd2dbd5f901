"""Recovery jobs for loads that left unsent objects or rejected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorload.functions.ids import is_uuid
from vectorload.jobs.classes import ARTICLE, HEADLINE
from vectorload.jobs.inputs import PER_TENANT, read_article_rows
from vectorload.jobs.tables import REVISION_ORDER, read_table
from vectorload.jobs.workspace import Workspace
from vectorload.operators.repair import classify_id_repairs
from vectorload.plans.load import load
from vectorload.plans.recovery import resume
from vectorload.sources.object_table import KEY_COLUMNS


def resume_failed_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Send and return the articles that were not acknowledged in any previous load."""
    workspace = Workspace(spark, work_dir, ARTICLE)
    resume(
        read_article_rows(spark, data_dir, "tenant_name"),
        read_table(spark, data_dir, "send_log"),
        workspace.options(ARTICLE, quarantine=True, receipts=True),
        **PER_TENANT,
    )
    return workspace.traced(ARTICLE).select(
        *KEY_COLUMNS, "trace.row_id", "properties.title", "trace.earlier_sends"
    )


def repair_and_reload_rejects(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Repair and reload articles whose id is a misformatted UUID, without overwriting any object.

    Returns the repair status of every row with an invalid id. Rows that cannot be repaired, or
    whose repaired id collides with another article's, stay in quarantine.
    """
    workspace = Workspace(spark, work_dir, HEADLINE)
    articles = read_table(spark, data_dir, "articles")
    has_valid_id = is_uuid(F.col("id_col"))
    rejected_df = (
        articles.filter(~has_valid_id)
        .select("id_col", "title", *REVISION_ORDER)
        .distinct()
    )
    existing_ids = articles.filter(has_valid_id).select("id_col")
    classified_df = classify_id_repairs(
        workspace.save("rejects", rejected_df), "id_col", REVISION_ORDER, existing_ids
    )
    classified_df = workspace.save("triaged", classified_df)

    repair_state = F.col("repair_state")
    workspace.save(
        "quarantine", classified_df.filter(repair_state.isin("unrepairable", "taken"))
    )
    repaired_df = classified_df.filter(repair_state == "reloaded").select(
        "title", "repaired_id"
    )
    load(repaired_df, workspace.options(HEADLINE), id="repaired_id", checkFirst=False)
    return classified_df.select("row_id", "id_col", "repaired_id", "repair_state")
