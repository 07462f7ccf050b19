"""SparkSession builder and recommended configuration for the jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A full cohort plan overflows the default codegen cache, and streaming queries rerun it every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the call site of every column expression slows down building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession with the recommended settings, extended or overridden by ``settings``."""
    merged_settings = RECOMMENDED_SETTINGS | dict(settings or {})
    return (
        SparkSession.builder.appName("firstdose")
        .config(map=merged_settings)
        .getOrCreate()
    )
