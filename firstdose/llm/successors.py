"""Pair each document with its successor by id, using one shuffle of the texts and no global window.

Texts are range-partitioned into buckets at id quantiles, so buckets stay balanced even when ids are sparse. The first
row of each bucket is replicated to the previous bucket, so every row's successor is in the same window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    expr,
    get,
    lead,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    struct,
    when,
)

from firstdose.llm.expressions import text_or_empty

BUCKETS_PER_TASK = 16

# Each bucket's first id is a literal in the query plan. Past this cap, buckets get larger; results are unaffected.
MAX_BUCKETS = 1 << 16


def with_successors(docs: DataFrame, **derived: Column) -> DataFrame:
    """Return ``doc_id``, ``text`` and the ``next_text`` by ascending id, wrapping from the last document to the first.

    ``derived`` columns are computed from the text once, after the shuffle. Each is added under its own name, along
    with the successor's value as ``next_<name>``.

    Null texts are treated as empty, null ids sort first, and ties on id are broken by text. There is one output row
    per input row, including duplicates, and a single row is its own successor. Other columns are dropped, and empty
    input produces empty output.
    """
    window = Window.partitionBy("bucket").orderBy("borrowed", "doc_id", "text")
    df = _assign_buckets(docs.select("doc_id", text_or_empty().alias("text")))
    df = df.withColumn("next_text", lead("text").over(window)).withColumns(derived)
    df = df.withColumns({f"next_{name}": lead(name).over(window) for name in derived})
    return df.where("borrowed = 0").drop("bucket", "borrowed")


def _assign_buckets(texts: DataFrame) -> DataFrame:
    """Assign a ``bucket``, and copy rows with each bucket's first id to the previous one, flagged as ``borrowed``."""
    n_buckets = min(
        BUCKETS_PER_TASK
        * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        MAX_BUCKETS,
    )
    probabilities = expr(
        f"array({', '.join(f'{i / n_buckets}D' for i in range(n_buckets))})"
    )
    (quantiles,) = texts.agg(
        percentile_approx("doc_id", probabilities, 8 * n_buckets)
    ).first()
    # Quantiles are rounded to doubles, so they may not match actual ids.
    min_ids = texts.groupBy(_binary_search_index(sorted(quantiles or ()))).agg(
        F.min(struct("doc_id")).alias("first")
    )
    first_ids = [row["first"].doc_id for row in min_ids.orderBy("first").collect()] or [
        None
    ]
    bucket = col("own")
    prev_bucket = when(
        col("doc_id").eqNullSafe(get(_to_array_literal(first_ids), bucket)),
        pmod(bucket - 1, len(first_ids)),
    )
    buckets = posexplode(array_compact(array(bucket, prev_bucket))).alias(
        "borrowed", "bucket"
    )
    return texts.withColumn("own", _binary_search_index(first_ids)).select(
        "doc_id", "text", buckets
    )


def _binary_search_index(ids: Sequence[int | None]) -> Column:
    """Binary search ascending ``ids`` for the index of the last one <= ``doc_id``. Return 0 if there is none."""

    def advance(idx: Column, step: Column) -> Column:
        return when(
            get(_to_array_literal(ids), idx + step) <= col("doc_id"), idx + step
        ).otherwise(idx)

    return aggregate(
        lit([1 << bit for bit in range(len(ids).bit_length(), -1, -1)]), lit(0), advance
    )


def _to_array_literal(ids: Sequence[int | None]) -> Column:
    return expr(
        f"array({', '.join('NULL' if doc_id is None else f'{doc_id}L' for doc_id in ids)})"
    ).cast("array<bigint>")
