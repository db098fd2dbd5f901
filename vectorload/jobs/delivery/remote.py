"""Load jobs that require a live database, configured through ``connection``."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from vectorload.errors import OptionError
from vectorload.jobs.classes import ARTICLE
from vectorload.jobs.inputs import OWN_IDS_AND_VECTORS, read_article_rows
from vectorload.jobs.tables import REVISION_ORDER
from vectorload.jobs.workspace import Workspace
from vectorload.operators.receipts import summarise_object_outcomes
from vectorload.options import LoadOptions
from vectorload.plans.load import load


def deliver_to_remote_cluster(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    connection: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Load articles into a secured, replicated database with quorum consistency.

    ``connection`` provides the host and credentials. It can also override consistencyLevel or set
    a ``client`` to use a different transport. Returns each object's outcome.
    """
    workspace = Workspace(spark, work_dir, ARTICLE)
    options = _options(workspace, connection, consistencyLevel="QUORUM")
    result = load(read_article_rows(spark, data_dir), options, **OWN_IDS_AND_VECTORS)
    return summarise_object_outcomes(result.receipts).drop("class_name", "tenant_name")


def load_with_target_vectorizer(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    connection: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Load articles without embeddings so that the target's vectorizer generates them.

    ``connection`` must include the model provider's API key as a ``header:`` option, which is
    sent with every request. Returns each object's outcome.
    """
    workspace = Workspace(spark, work_dir, ARTICLE)
    options = _options(workspace, connection)
    if not LoadOptions.of(options).connection.headers:
        raise OptionError("Give the model provider's key as a header: option")
    articles = read_article_rows(spark, data_dir).drop("embedding")
    result = load(articles, options, id="id_col", orderBy=REVISION_ORDER)
    return summarise_object_outcomes(result.receipts).drop("class_name", "tenant_name")


def _options(
    workspace: Workspace, connection: Mapping[str, Any] | None, **defaults: Any
) -> dict[str, Any]:
    if not connection:
        raise OptionError("This job needs the connection options of a database")
    base_options = workspace.options(ARTICLE, quarantine=True, receipts=True)
    return {**base_options, "path": None, **defaults, **connection}
