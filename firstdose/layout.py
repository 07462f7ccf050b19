"""Mapping from the logical column roles used by the cohort steps to a registry's column names."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from firstdose.functions.dates import cast_to_date
from firstdose.functions.names import quoted
from firstdose.sources.ordinals import is_file_scan, with_row_numbers

REASONS = (
    "reason_1",
    "reason_2",
    "reason_3",
    "reason_1_category",
    "reason_2_category",
    "reason_3_category",
)
MEASURES = (
    "tender_joints",
    "swollen_joints",
    "pt_global",
    "md_global",
    "pt_pain",
    "disability",
    "esr",
)
VISIT_KEY = ("id", "visitdate", "indexn", "index_total")

_DATE_ROLES = {
    "visitdate",
    "generic_start_date",
    "generic_stop_date",
    "switch_date",
    "init_date",
    "first_stop_date",
}
_TEXT_ROLES = {"generic_key", "druggrp"}


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type, or an output column already exists."""


@dataclass(frozen=True)
class Layout:
    """Maps each role to a source column name, which defaults to the role name.

    Date roles accept dates, timestamps and manually entered date strings. ``row_no`` records the source row order,
    since DataFrames are unordered. It is used as a tiebreaker and must be unique within a patient. It is optional
    for DataFrames read directly from files; see ``numbered``.
    Set ``switch_date`` if the registry stores switch dates in a different column from other start dates.
    """

    id: str = "id"
    row_no: str = "row_no"

    visitdate: str = "visitdate"
    indexn: str = "indexn"
    index_total: str = "index_total"

    generic_key: str = "generic_key"
    init_generic: str = "init_generic"
    generic_start_date: str = "generic_start_date"
    generic_stop_date: str = "generic_stop_date"
    switch_date: str | None = None
    drug_category: str = "drug_category"
    reason_1: str = "reason_1"
    reason_2: str = "reason_2"
    reason_3: str = "reason_3"
    reason_1_category: str = "reason_1_category"
    reason_2_category: str = "reason_2_category"
    reason_3_category: str = "reason_3_category"

    init_date: str = "init_date"
    druggrp: str = "druggrp"
    first_stop_date: str = "first_stop_date"

    def name(self, role: str) -> str:
        """Return the source column name for a role."""
        if role == "switch_date" and self.switch_date is None:
            return self.generic_start_date
        return getattr(self, role)

    def names(self) -> set[str]:
        """Return the source column names for all roles."""
        return {self.name(role.name) for role in fields(self)}

    def numbered(self, df: DataFrame) -> DataFrame:
        """Add ``row_no`` in source row order if the column is missing and ``df`` is a direct file scan."""
        if self.row_no in df.columns or not is_file_scan(df):
            return df
        return with_row_numbers(df, self.row_no)

    def column(self, df: DataFrame, role: str) -> Column:
        """Return the column for a role, casting date roles to dates and drug names to unlabelled strings."""
        name = self.name(role)
        if name not in df.columns:
            raise SchemaError(
                f"column '{name}' (role {role}) is missing; the table has {', '.join(df.columns)}"
            )
        column = expr(quoted(name))
        if role in _DATE_ROLES:
            return cast_to_date(column, df.schema[name].dataType)
        return column.cast("string") if role in _TEXT_ROLES else column

    def select(
        self, df: DataFrame, *roles: str, carry: Sequence[str] = ()
    ) -> DataFrame:
        """Select the columns for ``roles``, aliased to their role names, then the ``carry`` columns unchanged."""
        df = self.numbered(df) if "row_no" in roles else df
        return df.select(
            *(self.column(df, role) for role in roles), *map(quoted, carry)
        ).toDF(*roles, *carry)


def require_columns_absent(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``SchemaError`` if any of the columns already exist, e.g. because a step was applied twice."""
    existing_columns = {name.lower() for name in df.columns}
    conflicts = [name for name in names if name.lower() in existing_columns]
    if conflicts:
        raise SchemaError(
            f"the table already has {', '.join(conflicts)}; drop or rename them before this step"
        )
