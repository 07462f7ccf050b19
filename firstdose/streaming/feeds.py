"""Streaming sources that read registry rows from a landing folder or replay an existing table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from firstdose.functions.dates import entered_before


def read_landing_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, regardless of file age."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    return reader.option("maxFileAge", "36500d").parquet(folder)


def replay_as_stream(
    table: DataFrame, folder: str, delivery_dates: Sequence[date]
) -> DataFrame:
    """Replay a table's rows unchanged as a stream, for example to backfill a live table.

    Rows are written to ``folder``, partitioned into deliveries by entry time, and read back in roughly one
    micro-batch per delivery. An empty table produces one empty micro-batch.
    """
    delivery_index = sum(
        (
            (~entered_before(delivery_date)).cast("int")
            for delivery_date in delivery_dates
        ),
        lit(0),
    )
    table.withColumn("delivery", delivery_index).write.partitionBy("delivery").parquet(
        folder
    )
    spark = table.sparkSession
    n_files = len(spark.read.schema(table.schema).parquet(folder).inputFiles())
    if not n_files:
        table.write.parquet(f"{folder}/empty_delivery")
    return read_landing_stream(
        spark, folder, table.schema, max(1, ceil(n_files / (len(delivery_dates) + 1)))
    )
