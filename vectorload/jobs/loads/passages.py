"""Jobs that load objects with multiple vectors.

Ids are generated during the load, and write receipts map each object back to its source row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorload.jobs.classes import PASSAGE
from vectorload.jobs.inputs import MULTI_VECTORS, NAMED_VECTORS
from vectorload.jobs.tables import read_table
from vectorload.jobs.workspace import Workspace
from vectorload.plans.load import load


def load_named_vectors(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load passages with two named vectors and return one row per vector.

    Rows missing either vector are quarantined.
    """
    passages = _load_passages(spark, data_dir, work_dir, NAMED_VECTORS)
    return passages.select(
        "row_id", "title", F.explode("vectors").alias("vector_name", "vector_values")
    ).select("row_id", "vector_name", "title", "vector_values")


def load_mixed_vectors(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load passages with two named vectors and two multi-vectors.

    Returns one row per individual vector.
    """
    passages = _load_passages(spark, data_dir, work_dir, NAMED_VECTORS | MULTI_VECTORS)

    def wrap_in_array(_: Column, vector: Column) -> Column:
        return F.array(vector)

    vectors_by_name = F.map_concat(
        F.transform_values("vectors", wrap_in_array), "multi_vectors"
    )
    per_name = passages.select(
        "row_id",
        "title",
        F.map_keys("multi_vectors").alias("multi_names"),
        F.explode(vectors_by_name).alias("vector_name", "listed"),
    )
    is_multi = F.array_contains("multi_names", F.col("vector_name")).alias("is_multi")
    per_vector = per_name.select(
        "*", F.posexplode("listed").alias("vector_no", "vector_values")
    )
    return per_vector.select(
        "row_id", "vector_name", "vector_no", is_multi, "title", "vector_values"
    )


def _load_passages(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None,
    vector_options: Mapping[str, str],
) -> DataFrame:
    workspace = Workspace(spark, work_dir, PASSAGE)
    rows = read_table(spark, data_dir, "passages").select(
        "row_id", "title", *vector_options.values()
    )
    load(
        rows,
        workspace.options(PASSAGE, quarantine=True, receipts=True) | vector_options,
        keep="row_id",
    )
    loaded = workspace.traced(PASSAGE)
    return loaded.select("trace.row_id", "properties.title", "vectors", "multi_vectors")
