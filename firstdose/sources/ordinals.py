"""Derive row numbers from file positions for source tables that have none.

Rows are ordered by file path, then by position in the file. Spark provides both at scan time, regardless of how files
are split into tasks. No global sort is needed: only per-file or per-split summaries go to one task to compute offsets.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
)

from firstdose.sources import workspace


def is_file_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is a batch file scan with at most filters and projections applied."""
    try:
        df.metadataColumn("_metadata")
    except AnalysisException:
        return False
    return not df.isStreaming


def with_row_numbers(df: DataFrame, output_col: str = "row_no") -> DataFrame:
    """Add a 1-based row number in storage order across all input files. ``df`` must satisfy ``is_file_scan``.

    Numbers are consecutive unless ``df`` is filtered. Parquet exposes a row index, so row counts need no data columns.
    Other formats do not, so their rows are assigned IDs as each split is read and materialized to keep the IDs stable.
    """
    metadata = df.metadataColumn("_metadata")
    if "row_index" in df.select(metadata).schema[0].dataType.names:
        indexed = df.withColumns(
            {
                "_file": metadata["file_path"],
                "_split": lit(0),
                "_place": metadata["row_index"],
            }
        )
        first_index = lit(0)
    else:
        position_columns = {
            "_split": metadata["file_block_start"],
            "_place": monotonically_increasing_id(),
        }
        indexed = workspace.materialize(
            df.withColumns({"_file": metadata["file_path"]} | position_columns)
        )
        first_index = F.min("_place")
    split_bounds = indexed.groupBy("_file", "_split").agg(
        first_index.alias("first"), F.max("_place").alias("last")
    )
    decoded_path = url_decode(replace("_file", lit("+"), lit("%2B")))
    last_row_number = F.sum(col("last") - col("first") + 1).over(
        Window.orderBy(decoded_path, "_split")
    )
    offsets = split_bounds.select(
        "_file", "_split", (last_row_number - col("last")).alias("_shift")
    )
    can_broadcast = (
        max(len(df.inputFiles()), len(indexed.inputFiles()))
        <= workspace.MAX_BROADCAST_ROWS
    )
    joined = indexed.join(
        broadcast(offsets) if can_broadcast else offsets.hint("merge"),
        ["_file", "_split"],
    )
    return joined.withColumn(output_col, col("_place") + col("_shift")).drop(
        "_file", "_split", "_place", "_shift"
    )
