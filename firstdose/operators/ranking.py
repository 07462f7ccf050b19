"""Distributed ranking within groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from firstdose.operators.joins import null_safe_join
from firstdose.sources.workspace import materialize


def with_group_rank(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based rank in its group (``place``) and the ``group_size``. ``order_by`` must have no ties.

    A global sort spreads a large group over consecutive partitions. Only the per-partition row counts are then
    summed within each group to compute the rank offsets.
    """
    position_columns = {
        "_run": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    sorted_rows = materialize(
        df.orderBy(*group_by, *order_by).withColumns(position_columns)
    )
    counts = sorted_rows.groupBy(*group_by, "_run").agg(
        count("*").alias("_length"), F.min("_position").alias("_first")
    )
    window = Window.partitionBy(*group_by)
    n_preceding = F.sum("_length").over(window.orderBy("_run")) - col("_length")
    offsets = counts.select(
        *group_by,
        "_run",
        (n_preceding - col("_first")).alias("_shift"),
        F.sum("_length").over(window).alias("group_size"),
    )
    ranked = null_safe_join(sorted_rows, offsets, [*group_by, "_run"]).withColumn(
        "place", col("_position") + col("_shift")
    )
    return ranked.drop("_run", "_position", "_shift")
