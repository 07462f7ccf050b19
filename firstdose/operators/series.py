"""Helpers for applying a step to any table of visits.

A series is the rows of one patient, or of one patient and drug in a stacked table. A step aggregates each series
to one row, computes its result there, and joins the result back. That join is salted: rows are hashed into salt
buckets (``_slice``), and each result is replicated only to the buckets that contain rows of its series. This
spreads a catch-all patient ID or heavily duplicated rows over many tasks, while a small series gets no more
replicas than it has rows. The salt is a hash of ``row_no``, or of the day alone if the table has no ``row_no``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    lit,
    pmod,
)

from firstdose.functions.calendars import first_date_on_or_after
from firstdose.functions.names import quoted
from firstdose.layout import Layout
from firstdose.operators.joins import null_safe_join


@dataclass(frozen=True)
class Series:
    """An input table with helper columns for the series ``key``, the date (``_day``) and the salt (``_slice``)."""

    rows: DataFrame
    key: Sequence[str]
    own_columns: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        layout: Layout,
        date_col: Column,
        per: Sequence[str],
        n_slices: int = 512,
    ) -> Series:
        """Split ``df`` into series keyed by patient and the ``per`` columns, which may include ``_day``."""
        key_columns = {"_id": layout.column(df, "id")} | {
            f"_per_{i}": col(quoted(name)) for i, name in enumerate(per)
        }
        salt_source = (
            layout.column(df, "row_no") if layout.row_no in df.columns else col("_day")
        )
        salted = df.withColumn("_day", date_col).withColumns(
            key_columns | {"_slice": pmod(F.hash(salt_source), lit(n_slices))}
        )
        return cls(salted, list(key_columns), [quoted(name) for name in df.columns])

    def reduced(self, *aggregates: Column, per_day: Sequence[Column] = ()) -> DataFrame:
        """Aggregate each series to one row with the patient's ``id`` and the ``aggregates``.

        If ``per_day`` is given, rows are pre-aggregated by day and ``aggregates`` apply to the daily results.
        """
        df, salts = self.rows, collect_set("_slice")
        if per_day:
            df = df.groupBy(*self.key, "_day").agg(salts.alias("_slices"), *per_day)
            salts = array_distinct(flatten(collect_list("_slices")))
        return (
            df.groupBy(*self.key)
            .agg(salts.alias("_slices"), *aggregates)
            .withColumn("id", col("_id"))
        )

    def extended(
        self,
        series_results: DataFrame,
        facts: Iterable[str],
        columns: Mapping[str, Column],
    ) -> DataFrame:
        """Return the input table plus ``columns``, derived from each row and its ``facts`` in ``series_results``."""
        replicated = series_results.select(
            *self.key, explode("_slices").alias("_slice"), *facts
        )
        joined = null_safe_join(self.rows, replicated, [*self.key, "_slice"], "left")
        return joined.select(
            *self.own_columns, *(column.alias(name) for name, column in columns.items())
        )


def with_reporting_visit(
    series: DataFrame,
    visit_col: str,
    event_date_col: str,
    source_columns: Mapping[str, str],
) -> DataFrame:
    """Add ``visit_col``, the first visit on or after an event, and ``source_columns`` (null if there is no visit)."""
    with_visit = series.withColumn(
        visit_col, first_date_on_or_after(col("calendar"), col(event_date_col))
    )
    return with_visit.withColumns(
        {
            name: expr(f"if({visit_col} IS NULL, NULL, {source})")
            for name, source in source_columns.items()
        }
    )


def event_status_columns(
    visit_col: str, date_col: str, value_columns: Iterable[str]
) -> tuple[Column, Column, dict[str, Column]]:
    """Build the status, as of ``date_col``, of an event reported at ``visit_col``. Null dates count as latest.

    Returns a 0/1 flag for the reporting visit, a cumulative 0/1 flag for that or any later visit, and the
    ``value_columns``, which are null unless the cumulative flag is 1.
    """
    is_reported = f"coalesce({date_col}, {visit_col}) >= {visit_col}"
    masked_values = {
        name: expr(f"if({is_reported}, {name}, NULL)") for name in value_columns
    }
    return (
        expr(f"if({date_col} = {visit_col}, 1, 0)"),
        expr(f"if({is_reported}, 1, 0)"),
        masked_values,
    )
