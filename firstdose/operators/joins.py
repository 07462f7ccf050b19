"""Skew-safe joins for tables with hot keys, and null-safe joins for nullable keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    struct,
)

from firstdose.functions.names import quoted
from firstdose.sources.workspace import is_broadcastable

ROWS_PER_SALT_BUCKET = 5_000
MAX_SALT_BUCKETS = 10_000
MAX_HOT_KEYS = 10_000
SIEVE_WORD_BITS = 20


def find_hot_keys(
    rows: DataFrame, key: str, rows_per_slice: int = ROWS_PER_SALT_BUCKET
) -> DataFrame:
    """Return the keys with too many rows for one task, each with its number of salt buckets in ``_slices``.

    The result is capped at ``MAX_HOT_KEYS`` rows, so it is safe to broadcast. A key excluded by the cap
    accounts for less than ``1 / MAX_HOT_KEYS`` of the rows and is joined without salting.
    """
    return find_hot_keys_by_load(
        rows.where(col(key).isNotNull()).groupBy(key).count(),
        key,
        col("count"),
        rows_per_slice,
    )


def find_hot_keys_by_load(
    key_stats: DataFrame,
    key: str,
    load: Column,
    load_per_bucket: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Like ``find_hot_keys``, but for a table with one row per key and a precomputed ``load``."""
    n_buckets = least(ceil(load / load_per_bucket), lit(MAX_SALT_BUCKETS)).cast("int")
    hot_keys = (
        key_stats.where(load > load_per_bucket)
        .orderBy(load.desc(), key)
        .limit(MAX_HOT_KEYS)
    )
    return hot_keys.select(key, n_buckets.alias("_slices"))


def salted_join(
    rows: DataFrame,
    facts: DataFrame,
    key: str,
    hot_keys: DataFrame,
    spread_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join on ``key``, salting the ``hot_keys`` to distribute their rows across tasks.

    Only the ``facts`` rows of hot keys are replicated. The salt is a hash of ``spread_by`` rather than a random number,
    so a task retried after executor loss partitions its rows identically. Both sides grow with the data, so a
    sort-merge join is hinted: it can spill, and a low size estimate cannot trigger a broadcast of either side.
    """
    salted, replicated = salt_join_inputs(rows, facts, key, hot_keys, spread_by)
    return salted.join(replicated.hint("merge"), [key, "_slice"], how).drop("_slice")


def salt_join_inputs(
    rows: DataFrame,
    facts: DataFrame,
    key: str,
    hot_keys: DataFrame,
    spread_by: Column,
    bucket_divisor: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Return the inputs of a ``salted_join``: ``rows`` with a ``_slice`` salt, and ``facts`` replicated per salt value.

    When ``facts`` is large and expensive to replicate, ``bucket_divisor`` reduces the salt bucket count by that factor.
    """
    hot_keys = broadcast(hot_keys)
    n_buckets = coalesce(ceil(col("_slices") / bucket_divisor).cast("int"), lit(1))
    salted = rows.join(hot_keys, key, "left").withColumn(
        "_slice", pmod(F.hash(spread_by), n_buckets)
    )
    replicated = facts.join(hot_keys, key, "left").withColumn(
        "_slice", explode(sequence(lit(0), n_buckets - 1))
    )
    return salted.drop("_slices"), replicated.drop("_slices")


def lookup(
    rows: DataFrame,
    facts: DataFrame,
    key: str,
    spread_by: Column,
    *,
    small: bool | None = None,
) -> DataFrame:
    """Inner join to materialized ``facts``: broadcast if ``small`` (by default based on a count), otherwise salted."""
    if is_broadcastable(facts) if small is None else small:
        return rows.join(broadcast(facts), key)
    return salted_join(rows, facts, key, find_hot_keys(rows, key), spread_by)


def bloom_filter_rows(rows: DataFrame, patients: DataFrame) -> DataFrame:
    """Prefilter ``rows`` to ``patients`` without a shuffle. False positives remain, so an exact join must follow.

    The Bloom filter sets one hashed bit per patient in at most ``2**SIEVE_WORD_BITS`` words, so it is safe to
    broadcast. It rejects most other rows for up to tens of millions of patients and becomes less selective beyond that.
    """
    return _apply_bloom_filter(rows, patients, passing=True)


def bloom_rejected_rows(rows: DataFrame, patients: DataFrame) -> DataFrame:
    """Return the rows that ``bloom_filter_rows`` rejects. A patient's rows are never split between the two results."""
    return _apply_bloom_filter(rows, patients, passing=False)


def _apply_bloom_filter(
    rows: DataFrame, patients: DataFrame, *, passing: bool
) -> DataFrame:
    id_types = {dict(df.dtypes)["id"] for df in (rows, patients)}
    if id_types not in ({"int"}, {"bigint"}, {"string"}):
        # Skip the filter: equal IDs of different types, or IDs equal only by collation, would hash differently.
        return rows if passing else rows.limit(0)
    word = f"shiftrightunsigned(xxhash64(id), {64 - SIEVE_WORD_BITS})"
    bit = "shiftleft(1L, int(xxhash64(id) & 63))"
    bitmap = patients.groupBy(expr(f"{word} AS _word")).agg(
        expr(f"bit_or({bit}) AS _bits")
    )
    is_bit_set = expr(f"_word = {word} AND _bits & {bit} != 0")
    return rows.join(
        broadcast(bitmap), is_bit_set, "left_semi" if passing else "left_anti"
    )


def filter_to_patients(rows: DataFrame, patients: DataFrame) -> DataFrame:
    """Filter to the distinct, materialized ``patients`` using a broadcast join if small, otherwise a salted join."""
    if is_broadcastable(patients):
        return rows.join(broadcast(patients), "id", "left_semi")
    candidates = bloom_filter_rows(rows, patients)
    return salted_join(
        candidates,
        patients,
        "id",
        find_hot_keys(candidates, "id"),
        struct(*map(quoted, rows.columns)),
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``key`` using null-safe equality. Each key column appears once, taken from whichever side has it."""
    right_aliases = {name: f"_right_{index}" for index, name in enumerate(key)}
    join_conditions = [
        col(quoted(name)).eqNullSafe(col(alias))
        for name, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), join_conditions, how)
    if how in ("right", "full"):
        joined = joined.withColumns(
            {
                name: coalesce(quoted(name), alias)
                for name, alias in right_aliases.items()
            }
        )
    return joined.drop(*right_aliases.values())
