"""As-of lookups using a union and a window instead of a range join.

Lookup rows (probes) are unioned with the same patient's dated events and scanned once in date order, so the
cost is the sum of their sizes rather than the product. Callers pre-aggregate both sides to one row per day or
per drug, which bounds each patient's partition regardless of their record count. A patient with very many
drugs can still have too many probes, possibly all on one day. Those probes are salted, and the events are
replicated to each salt bucket.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, last, struct

from firstdose.operators.joins import salt_join_inputs

# Per drug, a scan is far cheaper than calendar lookups, so salt buckets here are larger than in the calendar join.
_COARSENING_FACTOR = 25


@dataclass(frozen=True)
class Timeline:
    """The union of probes and events. Within a day, probes sort first, then events by their ``tie_break`` fields."""

    rows: DataFrame
    tie_break: Sequence[str] = ()
    scanned_by: Sequence[str] = ("id",)

    @classmethod
    def of(
        cls,
        probes: DataFrame,
        probe_date_col: str,
        events: DataFrame,
        event_date_col: str,
        tie_break: Sequence[str] = (),
        many_drugs: DataFrame | None = None,
    ) -> Timeline:
        """Build a timeline from ``probes`` and ``events``, both keyed by patient ``id``.

        If ``many_drugs`` (see ``patients_with_many_drugs``) is given, those patients' probes are salted by ``druggrp``.
        """
        payload = struct(*(name for name in events.columns if name != "id"))
        event_rows = events.select(
            "id", col(event_date_col).alias("_day"), payload.alias("_event")
        )
        partition_keys = ["id"]
        if many_drugs is not None:
            probes, event_rows = salt_join_inputs(
                probes, event_rows, "id", many_drugs, col("druggrp"), _COARSENING_FACTOR
            )
            partition_keys.append("_slice")
        combined = probes.withColumn("_day", col(probe_date_col)).unionByName(
            event_rows, allowMissingColumns=True
        )
        return cls(combined, tie_break, partition_keys)

    @property
    def event(self) -> Column:
        """An event's columns as a struct; null on probes."""
        return col("_event")

    @property
    def earlier(self) -> WindowSpec:
        """Window over the events strictly before a probe's date, with the nearest last."""
        return self._rows_ahead(self._order())

    @property
    def onward(self) -> WindowSpec:
        """Window over the events on or after a probe's date, with the nearest last.

        The sort order is reversed because Spark evaluates a growing frame in one pass, but recomputes a
        shrinking frame for every row.
        """
        return self._rows_ahead([key.desc() for key in self._order()])

    def nearest(self, window: WindowSpec) -> Column:
        """Return the nearest event in the ``earlier`` or ``onward`` window."""
        return last(self.event, ignorenulls=True).over(window)

    def with_columns(self, **columns: Column) -> Timeline:
        """Add columns, usually aggregates of ``event`` over the ``earlier`` or ``onward`` window."""
        return replace(self, rows=self.rows.withColumns(columns))

    def probes(self) -> DataFrame:
        """Return only the probe rows, including any added columns."""
        return self.rows.where(self.event.isNull()).drop("_day", "_event", "_slice")

    def _order(self) -> list[Column]:
        return [
            col("_day"),
            self.event.isNotNull(),
            *(self.event[name] for name in self.tie_break),
        ]

    def _rows_ahead(self, sort_keys: list[Column]) -> WindowSpec:
        return (
            Window.partitionBy(*self.scanned_by)
            .orderBy(*sort_keys)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
