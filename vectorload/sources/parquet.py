"""Parquet source for loads."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType | str, **reader_options: str
) -> DataFrame:
    """Read a Parquet file or folder as a stream, starting with its existing rows."""
    # The file stream source rejects a path to a single file, but accepts a glob matching only it.
    pattern = re.sub(r"(\w)/*\Z", r"[\1]", path)
    return spark.readStream.schema(schema).options(**reader_options).parquet(pattern)
