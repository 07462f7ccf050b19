"""Distributed two-pass prefix sums that avoid moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from firstdose.sources.workspace import materialize


def with_offsets(
    df: DataFrame, order_by: Sequence[Column | str], **values: Column
) -> DataFrame:
    """Add an exclusive prefix sum column for each named expression in ``values``. ``order_by`` must have no ties.

    The rows are range-partitioned and materialized so that both passes see the same partitions, even if executors
    are lost in between. The first pass computes partition totals. Only these totals, one row per shuffle partition,
    are processed in a single task and broadcast. The second pass adds the running sum within each partition.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    totals = partitioned_df.groupBy("_range").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    partition_start = struct(
        *(
            _exclusive_cumsum(col(name), Window.orderBy("_range")).alias(name)
            for name in values
        )
    )
    joined_df = partitioned_df.join(
        broadcast(totals.select("_range", partition_start.alias("_start"))), "_range"
    )
    window_spec = Window.partitionBy("_range").orderBy(*order_by)
    offsets = {
        name: col("_start")[name] + _exclusive_cumsum(value, window_spec)
        for name, value in values.items()
    }
    return joined_df.withColumns(offsets).drop("_range", "_start")


def split_into_windows(
    df: DataFrame, position_col: str, size_col: str, width: int, window_col: str
) -> DataFrame:
    """Split contiguous spans of a stream at every multiple of ``width``, returning one row per segment.

    Each input row starts at ``position_col`` and must have a positive ``size_col``. Each segment gets its window
    index in ``window_col``, its ``offset`` within that window, its ``start`` within the input row and its ``length``.
    """
    window_ids = expr(
        f"sequence({position_col} DIV {width}, ({position_col} + {size_col} - 1) DIV {width})"
    )
    window_start = col(window_col) * width
    start = greatest(col(position_col), window_start)
    end = least(col(position_col) + col(size_col), window_start + width)
    segments = df.withColumn(window_col, explode(window_ids))
    return segments.withColumns(
        {
            "offset": start - window_start,
            "start": start - col(position_col),
            "length": end - start,
        }
    )


def _exclusive_cumsum(value: Column, window_spec: WindowSpec) -> Column:
    return coalesce(
        F.sum(value).over(window_spec.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0),
    )
