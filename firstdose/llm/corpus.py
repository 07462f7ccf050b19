"""Helpers for reading a corpus folder and joining id-level results back to full documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, min_by, struct, to_json, xxhash64


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from a corpus folder: ``documents``, ``labels`` or ``pages``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def row_key(*extra_cols: str) -> Column:
    """Build a compact, non-null document key from ``doc_id``, a hash of ``text`` and ``extra_cols``."""
    return struct("doc_id", xxhash64("text").alias("text_hash"), *extra_cols)


def deduplicate_by_key(docs_df: DataFrame, key: Column) -> DataFrame:
    """Return one row per distinct ``key``, with the key as ``row_key`` and the full row as a ``document`` struct.

    Per-document results grow with the corpus, so they are joined to this table by sort-merge, never by broadcast.
    Duplicates are combined map-side, and joining on ``row_key`` does not reshuffle the text. If rows differ only in
    non-key columns, the row whose JSON serialization of those columns sorts first is kept.
    """
    # Match stored keys, whose fields are all nullable. Otherwise the join would cast the key and shuffle again.
    nullable_key = key.cast(docs_df.select(key).schema.toNullable()[0].dataType)
    keyed_df = docs_df.select(
        nullable_key.alias("row_key"), struct("*").alias("document")
    )
    tiebreaker = to_json(col("document").dropFields("text"))
    return (
        keyed_df.groupBy("row_key")
        .agg(min_by("document", tiebreaker).alias("document"))
        .hint("merge")
    )
