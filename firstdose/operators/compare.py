"""Compare two tables by key to produce a per-column summary, a detailed diff or a change log."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    bit_count,
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    greatest,
    inline,
    isnull,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import (
    AtomicType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from firstdose.functions.digests import row_hash, sum_of_hashes
from firstdose.functions.labels import Codebook, codebook_of
from firstdose.functions.names import quoted
from firstdose.layout import SchemaError
from firstdose.operators.joins import SIEVE_WORD_BITS, null_safe_join
from firstdose.sources.workspace import materialize

_KEY_STATUSES = ("only_new", "only_production", "ambiguous", "matched")
KEY_COUNTS = tuple(f"n_{status}" for status in _KEY_STATUSES)

# Split mismatched buckets that average more than _CROWDED_ROWS rows per side into parts of about _ROWS_PER_PART rows.
_CROWDED_ROWS, _ROWS_PER_PART = 128, 32

_SPARE_BITS = 64 - SIEVE_WORD_BITS - 6
_WORD = "shiftright(_bucket, 6)"
_BIT = "shiftleft(1L, int(_bucket & 63))"


def with_patient_id(df: DataFrame) -> DataFrame:
    """Rename the legacy system's ``subject_number`` column to ``id``, unless ``id`` already exists."""
    return df if "id" in df.columns else df.withColumnRenamed("subject_number", "id")


def _differs(one: str, other: str, name: str, common_type: str | None = None) -> Column:
    left, right = (
        col(side)[name].cast(common_type) if common_type else col(side)[name]
        for side in (one, other)
    )
    return ~left.eqNullSafe(right)


def _common_type(one: DataType, other: DataType) -> str | None:
    """Return the type to cast both sides to for comparison, or None if they are directly comparable."""

    def both_are(*types: type) -> bool:
        return isinstance(one, types) and isinstance(other, types)

    if one == other or both_are(NumericType):
        return None
    if both_are(NumericType, BooleanType):
        return "double"
    return (
        "timestamp_ntz"
        if both_are(DateType, TimestampNTZType, TimestampType)
        else "string"
    )


@dataclass(frozen=True)
class _MerkleLevel:
    """One Merkle tree level: its ``bucket`` expression and a bitmap of mismatched buckets (``disputed``).

    The bitmap stores one bit per bucket in 64-bit words, so it has at most a million rows and is safe to broadcast.
    """

    bucket: Column
    disputed: DataFrame

    def differing(self, rows: DataFrame) -> DataFrame:
        return self._sifted(rows, "left_semi")

    def agreeing(self, rows: DataFrame) -> DataFrame:
        return self._sifted(rows, "left_anti")

    def _sifted(self, rows: DataFrame, how: str) -> DataFrame:
        bitmap = broadcast(self.disputed.select("_word", "_bits"))
        is_bit_set = expr(f"_word = {_WORD} AND _bits & {_BIT} != 0")
        return rows.withColumn("_bucket", self.bucket).join(bitmap, is_bit_set, how)


@dataclass(frozen=True)
class Comparison:
    """A comparison of a new table with production, joined on ``key``. Rows with a null in the key are excluded.

    A key is *matched* if each side has exactly one row for it. With multiple rows on either side it is
    *ambiguous* and its values are not compared, so duplicate keys never cause join fan-out.

    With ``mostly_equal``, the tables are first compared using a Merkle tree of per-bucket digests. Large mismatched
    buckets, such as those of a placeholder patient ID, are split and compared again, and only rows in buckets that
    still differ are shuffled with their values. This costs one extra scan per level and does not affect the results.
    """

    new: DataFrame
    production: DataFrame
    key: Sequence[str]
    mostly_equal: bool = False

    def __post_init__(self) -> None:
        for side, df in (("new", self.new), ("production", self.production)):
            missing = [name for name in self.key if name not in df.columns]
            if missing:
                raise SchemaError(
                    f"the {side} table lacks the key columns {', '.join(missing)}"
                )

    def column_status(self) -> dict[str, str]:
        """Classify each non-key column as ``compared``, ``type_mismatch``, ``only_new`` or ``only_production``.

        Only string versus non-string counts as a type mismatch. Other types are cast to a common type.
        """
        new, production = (
            {c.name: c.dataType for c in df.schema}
            for df in (self.new, self.production)
        )

        def get_status(name: str) -> str:
            if name not in production:
                return "only_new"
            if name not in new:
                return "only_production"
            is_type_mismatch = isinstance(new[name], StringType) != isinstance(
                production[name], StringType
            )
            return "type_mismatch" if is_type_mismatch else "compared"

        return {
            name: get_status(name) for name in new | production if name not in self.key
        }

    def summary(self, codebooks: tuple[Codebook, Codebook] | None = None) -> DataFrame:
        """Return one row per non-key column with its status, count of differing matched keys and label conflict flag.

        Labels are read from the tables unless both ``codebooks`` are provided. Every row also includes the
        key counts by status.
        """
        new_labels, production_labels = codebooks or (
            codebook_of(self.new),
            codebook_of(self.production),
        )
        kind = col("kind")

        def summarize_column(name: str, status: str) -> Column:
            n_different = lit(None).cast("bigint")
            if status == "compared":
                n_different = count_if((kind == "matched") & self._differs(name))
            label_conflict = new_labels.get(name) != production_labels.get(name)
            return struct(lit(name), lit(status), n_different, lit(label_conflict))

        summaries = array(
            *(
                summarize_column(name, status)
                for name, status in self.column_status().items()
            )
        ).cast(
            "array<struct<column_name: string, status: string, n_different: bigint, label_conflict: boolean>>"
        )
        key_counts = (
            count_if(kind == value).alias(name)
            for value, name in zip(_KEY_STATUSES, KEY_COUNTS, strict=True)
        )
        return (
            self._keys()
            .agg(summaries.alias("lines"), *key_counts)
            .select(inline("lines"), *KEY_COUNTS)
        )

    def differences(self) -> DataFrame:
        """Return one row per unmatched or ambiguous key, and one per differing value with both sides as strings."""

        def build_value_diff(name: str) -> Column:
            values = (col(side)[name].cast("string") for side in ("new", "production"))
            return when(self._differs(name), struct(lit("value"), lit(name), *values))

        diff_schema = "array<struct<kind: string, column_name: string, new_value: string, production_value: string>>"
        value_diffs = array(*map(build_value_diff, self._compared())).cast(diff_schema)
        key_diff = array(struct("kind", lit(None), lit(None), lit(None))).cast(
            diff_schema
        )
        diffs = when(col("kind") == "matched", value_diffs).otherwise(key_diff)
        return self._keys().select("key.*", inline(diffs)).where("kind IS NOT NULL")

    def _differs(self, name: str) -> Column:
        types = (df.schema[name].dataType for df in (self.new, self.production))
        return _differs("new", "production", name, _common_type(*types))

    def _compared(self) -> list[str]:
        return [
            name
            for name, status in self.column_status().items()
            if status == "compared"
        ]

    def _by_digests(self) -> bool:
        """Return whether to use digests. Keys that need a cast, like 7 and '07', could hash to different buckets."""
        types = (
            (self.new.schema[name].dataType, self.production.schema[name].dataType)
            for name in self.key
        )
        return self.mostly_equal and not any(_common_type(*pair) for pair in types)

    def _alike(self, name: str) -> Column:
        """Cast a column to the common type of both sides so that equal values have equal hashes."""
        new, production = (
            df.select(quoted(name)) for df in (self.new, self.production)
        )
        types = [df.schema[0].dataType for df in (new, production)]
        if types[0] == types[1]:
            return col(quoted(name))
        return col(quoted(name)).cast(
            _common_type(*types) or new.union(production).schema[0].dataType
        )

    def _bucket(self, n_parts: int) -> Column:
        """Return a row's bucket, splitting rows that share a key prefix (all but the last column) into ``n_parts``.

        These rows tend to be co-located, so most top-level digests are fully aggregated on the map side.
        """
        key = [self._alike(name) for name in self.key]
        part = pmod(row_hash(key), lit(n_parts))
        return shiftrightunsigned(row_hash([*(key[:-1] or key), part]), _SPARE_BITS)

    @cached_property
    def _levels(self) -> list[_MerkleLevel]:
        """The Merkle tree levels, built top-down until mismatched buckets are small or a level prunes too few rows.

        Each level must halve the candidate rows, which is impossible if most of them differ or share one key.
        """
        levels, n_parts, prev_n_rows = [], 1, math.inf
        while True:
            levels.append(self._level_below(levels, self._bucket(n_parts)))
            size_aggs = F.sum(bit_count("_bits")), F.sum("n_rows"), F.max("largest")
            n_buckets, n_rows, max_bucket_size = (
                levels[-1].disputed.agg(*size_aggs).first()
            )
            if (
                not n_buckets
                or n_rows <= n_buckets * _CROWDED_ROWS
                or 2 * n_rows > prev_n_rows
            ):
                return levels
            n_parts = min(n_parts * math.ceil(max_bucket_size / _ROWS_PER_PART), 2**62)
            prev_n_rows = n_rows

    def _level_below(
        self, above: Sequence[_MerkleLevel], bucket: Column
    ) -> _MerkleLevel:
        """Build the next level by comparing digests per ``bucket`` for the rows not pruned by the levels ``above``."""
        types = {column.name: column.dataType for column in self.new.schema}
        values = [
            (
                self._alike(name)
                if isinstance(types[name], AtomicType)
                else to_json(self._alike(name))
            )
            for name in (*self.key, *self._compared())
        ]
        new, production = (
            self._in_dispute(df, above)
            .select(bucket, lit(sign), row_hash(values))
            .toDF("_bucket", "sign", "hash")
            for df, sign in ((self.new, 1), (self.production, -1))
        )
        signed_hash = col("sign") * shiftright("hash", 1)
        differs = ((F.sum("sign") != 0) | (sum_of_hashes(signed_hash) != 0)).alias(
            "differs"
        )
        larger_side_count = expr("(count(*) + abs(sum(sign))) DIV 2 AS n")
        buckets = (
            new.union(production)
            .groupBy("_bucket")
            .agg(differs, larger_side_count)
            .where("differs")
        )
        word_aggs = (
            expr(f"bit_or({_BIT}) AS _bits"),
            F.sum("n").alias("n_rows"),
            F.max("n").alias("largest"),
        )
        return _MerkleLevel(
            bucket,
            materialize(buckets.groupBy(expr(f"{_WORD} AS _word")).agg(*word_aggs)),
        )

    def _in_dispute(self, df: DataFrame, levels: Sequence[_MerkleLevel]) -> DataFrame:
        """Return the rows with non-null keys whose buckets are mismatched at every given level."""
        non_null_rows = df.dropna(subset=[quoted(name) for name in self.key])
        return reduce(lambda rows, level: level.differing(rows), levels, non_null_rows)

    def _settled_keys(self) -> DataFrame:
        """Return each ``key`` in a matching bucket at any level, with its ``kind``. Only one side needs to be read."""
        levels = self._levels
        matching = (
            level.agreeing(self._in_dispute(self.new, levels[:depth]))
            for depth, level in enumerate(levels)
        )
        keys = reduce(DataFrame.union, matching).groupBy(*map(quoted, self.key))
        kind = when(count("*") > 1, "ambiguous").otherwise("matched")
        return (
            keys.agg(kind.alias("_kind"))
            .select(struct(*map(quoted, self.key)), "_kind")
            .toDF("key", "kind")
        )

    def _keys(self) -> DataFrame:
        """Return each ``key`` with its ``kind`` and, unless pruned by digest, its ``new`` and ``production`` values."""
        key = [quoted(name) for name in self.key]
        values = struct(*map(quoted, self._compared()))

        def aggregate_by_key(df: DataFrame, side: str) -> DataFrame:
            groups = self._in_dispute(
                df, self._levels if self._by_digests() else []
            ).groupBy(*key)
            return groups.agg(
                count("*").alias(f"_n_{side}"), any_value(values).alias(f"_{side}")
            )

        kind = (
            when(isnull("_n_production"), "only_new")
            .when(isnull("_n_new"), "only_production")
            .when(greatest("_n_new", "_n_production") > 1, "ambiguous")
            .otherwise("matched")
        )
        joined = aggregate_by_key(self.new, "new").join(
            aggregate_by_key(self.production, "production"), list(self.key), "full"
        )
        keys = joined.select(struct(*key), kind, "_new", "_production").toDF(
            "key", "kind", "new", "production"
        )
        return (
            keys.unionByName(self._settled_keys(), allowMissingColumns=True)
            if self._by_digests()
            else keys
        )


def changed_rows(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the change log between two snapshots of a table whose ``key`` is unique but nullable.

    The result has one row per changed key with ``change_kind`` (insert, delete or update), the ``changed_columns``
    of an update in code point order, and the values from ``after``.
    """
    value_columns = [name for name in after.columns if name not in key]
    old = before.select(*key, struct(*value_columns).alias("_before"))
    new = after.select(*key, struct(*value_columns).alias("_after"))
    changed = null_safe_join(old, new, key, "full").where("NOT _before <=> _after")
    kind = (
        when(isnull("_before"), "insert")
        .when(isnull("_after"), "delete")
        .otherwise("update")
    )
    changed_columns = concat_ws(
        ",",
        *(
            when(_differs("_before", "_after", name), name)
            for name in sorted(value_columns)
        ),
    )
    return changed.select(
        *key,
        kind.alias("change_kind"),
        when(kind == "update", changed_columns).alias("changed_columns"),
        "_after.*",
    )


def upserted_rows(changes: DataFrame) -> DataFrame:
    """Return the inserts and updates from ``changed_rows``, without the change metadata columns."""
    return changes.where("change_kind != 'delete'").drop(
        "change_kind", "changed_columns"
    )


def deleted_rows(changes: DataFrame) -> DataFrame:
    """Return the deletes from ``changed_rows``."""
    return changes.where("change_kind = 'delete'")
