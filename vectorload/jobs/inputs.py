"""Source readers and column role options shared by multiple jobs."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from vectorload.jobs.classes import ARTICLE, BULLETIN, GAME, OWN_VECTOR, PERSON
from vectorload.jobs.tables import REVISION_ORDER, read_table
from vectorload.sources.topics import POSITION_COLUMNS, RECENCY_COLUMNS

# Load articles with their source ids and embeddings, keeping the latest revision per id.
OWN_IDS_AND_VECTORS: dict[str, Any] = {
    "id": "id_col",
    "vector": "embedding",
    "orderBy": REVISION_ORDER,
}
PER_TENANT: dict[str, Any] = {**OWN_IDS_AND_VECTORS, "tenantColumn": "tenant_name"}

NAMED_VECTORS = {"vectors:regular": "title_vector", "vectors:regular2": "body_vector"}
MULTI_VECTORS = {
    "multiVectors:multi": "token_vectors",
    "multiVectors:multi2": "patch_vectors",
}

# Bulletins have no id. Other messages include one, and the latest message per id is kept.
_KEYED_OPTIONS = {"id": "id_column", "orderBy": RECENCY_COLUMNS}
ROUTES: dict[str, dict[str, Any]] = {
    "bulletins": {"className": BULLETIN.name, "idFrom": POSITION_COLUMNS},
    "games": {"className": GAME.name, **_KEYED_OPTIONS},
    "people": {"className": PERSON.name, **_KEYED_OPTIONS},
    "vectors": {"className": OWN_VECTOR.name, **_KEYED_OPTIONS, "vector": "embedding"},
}


def read_article_rows(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read the Article columns required by ``OWN_IDS_AND_VECTORS``, plus ``extra_columns``."""
    articles = read_table(spark, data_dir, "articles")
    return articles.select(
        *ARTICLE.property_names, "id_col", "embedding", *REVISION_ORDER, *extra_columns
    )


def read_article_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct non-null article ids, including malformed ones."""
    return read_table(spark, data_dir, "articles").select("id_col").dropna().distinct()
