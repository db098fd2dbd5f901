"""Recommended Spark session configuration for this library."""

from __future__ import annotations

from pyspark.sql import SparkSession

SPARK_CONF = {
    # Keep the last value of a duplicate JSON key. Otherwise Spark treats the JSON as malformed.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Lower Spark's 64 MB default: the JVM and Python each hold multiple copies of an Arrow batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply any ``SPARK_CONF`` settings that are not already set, and return the session.

    Spark reads these at execution time, so they remain set and also affect your own queries. The
    built-in jobs call this function; operators and loads never do.
    """
    for name, value in SPARK_CONF.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark
