"""Unique key checks that validate exactly the rows used downstream.

The pipeline steps assume these keys are unique: a duplicate row number would assign a follow-up to two visits, and a
duplicate drug name would double its events. Rows are grouped by key with map-side partial aggregation, so even a row
duplicated a billion times does not overload a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    assert_true,
    col,
    concat,
    count,
    isnotnull,
    lit,
    struct,
    to_json,
)

from firstdose.functions.labels import codebook_of, with_labels
from firstdose.functions.names import quoted
from firstdose.sources.workspace import materialize


@dataclass(frozen=True)
class Violation:
    """A ``rule`` that a table violates for ``n_keys`` distinct keys. ``example`` holds one of those keys as JSON."""

    table_name: str
    rule: str
    n_keys: int
    example: str

    def __str__(self) -> str:
        return f"{self.table_name} breaks the rule '{self.rule}' for {self.n_keys} keys, like {self.example}"


class CardinalityError(ValueError):
    """Raised when keys that must be unique have duplicates. ``violations`` lists every violated rule."""

    def __init__(self, violations: Sequence[Violation]) -> None:
        super().__init__("; ".join(map(str, violations)))
        self.violations = tuple(violations)


@dataclass(frozen=True)
class UniqueKey:
    """A uniqueness constraint on the given ``columns`` of a table.

    The first column identifies the entity, such as the patient. Rows where it is null are not violations and are
    dropped from the validated table. The other columns use null-safe equality.
    """

    table_name: str
    columns: Sequence[str]

    @property
    def rule(self) -> str:
        """A human-readable description of the constraint."""
        return f"one row per {' and '.join(self.columns)}"

    def enforced(self, rows: DataFrame) -> DataFrame:
        """Return the rows with a lazy uniqueness check. The first duplicate fails the job, so nothing is committed."""
        error_message = concat(
            lit(f"{self.table_name} breaks the rule '{self.rule}' at "), self._as_json()
        )
        validated = self._grouped(rows).where(
            assert_true(col("_copies") == 1, error_message).isNull()
        )
        return self._ungrouped(validated, rows)

    def staged(self, rows: DataFrame) -> tuple[DataFrame, Violation | None]:
        """Materialize the rows and return a deduplicated snapshot with any violation. The check shuffles only the keys.

        Anything built from the snapshot uses exactly the rows that were validated, even if the source changes.
        """
        key = [quoted(name) for name in self.columns]
        snapshot = materialize(rows.where(isnotnull(key[0])))
        duplicate_keys = self._grouped(snapshot.select(*key)).where("_copies > 1")
        n_keys, example = duplicate_keys.agg(count("*"), F.min(self._as_json())).first()
        if not n_keys:
            return snapshot, None
        return self._ungrouped(self._grouped(snapshot), rows), Violation(
            self.table_name, self.rule, n_keys, example
        )

    def _grouped(self, rows: DataFrame) -> DataFrame:
        key = [quoted(name) for name in self.columns]
        value_aggs = (
            any_value(quoted(name)).alias(name)
            for name in rows.columns
            if name not in self.columns
        )
        return (
            rows.where(isnotnull(key[0]))
            .groupBy(*key)
            .agg(count("*").alias("_copies"), *value_aggs)
        )

    def _as_json(self) -> Column:
        return to_json(
            struct(*map(quoted, self.columns)), {"ignoreNullFields": "false"}
        )

    @staticmethod
    def _ungrouped(grouped: DataFrame, original: DataFrame) -> DataFrame:
        return with_labels(
            grouped.select(*map(quoted, original.columns)), codebook_of(original)
        )
