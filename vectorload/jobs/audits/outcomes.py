"""Post-load audits that summarise receipts and reconcile the target with them and the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorload.jobs.classes import ARTICLE, BULLETIN
from vectorload.jobs.tables import REVISION_ORDER, read_export, read_table
from vectorload.jobs.workspace import Workspace
from vectorload.operators import receipts, reconcile


def pending_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return objects that were submitted by a load but never acknowledged by the target."""
    return receipts.pending_objects(read_table(spark, data_dir, "send_log"))


def failure_summary(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Summarise the distinct errors remaining after retries, and save the failed ids to a table."""
    failures = receipts.find_final_failures(read_table(spark, data_dir, "send_log"))
    return receipts.summarise_failures(
        Workspace(spark, work_dir).save("failed_ids", failures)
    )


def load_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report requests, deliveries, failures and retry outcomes for each load run."""
    return receipts.report_runs(read_table(spark, data_dir, "send_log"))


def lost_and_unlogged_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects that are acknowledged but missing, or stored but unacknowledged."""
    send_log = read_table(spark, data_dir, "send_log")
    return reconcile.find_unmatched_writes(send_log, read_export(spark, data_dir))


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the target's article count with the source's valid id count, per tenant."""
    return reconcile.compare_counts(
        _read_articles(spark, data_dir), _read_stored_articles(spark, data_dir)
    )


def fetch_objects_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the stored article and its vector for each (tenant, id) in the source."""
    lookup_df = _read_articles(spark, data_dir).filter(F.col("object_id").isNotNull())
    return reconcile.fetch_by_id(
        lookup_df, _read_stored_articles(spark, data_dir)
    ).select(
        "tenant_name",
        "object_id",
        "is_found",
        "properties_json",
        "stored_at",
        F.col("vector").alias("vector_values"),
    )


def verify_stored_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored article's vector with its latest revision's and report any difference."""
    source_df = _read_articles(spark, data_dir)
    return reconcile.compare_vectors(
        source_df, REVISION_ORDER, _read_stored_articles(spark, data_dir)
    )


def replayed_duplicates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find bulletins that a replay duplicated under a new id, and identify the copy to keep.

    Nothing is deleted.
    """
    bulletins = read_export(spark, data_dir, BULLETIN.name)
    fingerprints = reconcile.fingerprint_contents(bulletins, BULLETIN)
    return reconcile.find_duplicate_objects(
        Workspace(spark, work_dir).save("fingerprints", fingerprints)
    )


def _read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    column_mapping = {"id_col": "object_id", "embedding": "vector"}
    return read_table(spark, data_dir, "articles").withColumnsRenamed(column_mapping)


def _read_stored_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, data_dir, ARTICLE.name)
