"""Flag duplicate records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull


def with_duplicate_flag(records: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``is_repeat``, which is true if a record with a lower ``row_no`` has the same key under null-safe equality.

    First occurrences are found by aggregation and joined back on the unique ``row_no``, so a large group of
    duplicates is distributed across all tasks instead of being sorted in one.
    """
    first_occurrences = (
        records.groupBy(*key).agg(F.min("row_no").alias("_first")).select("_first")
    )
    flagged = records.join(first_occurrences, col("row_no") == col("_first"), "left")
    return flagged.withColumn("is_repeat", isnull("_first")).drop("_first")
