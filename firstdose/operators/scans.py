"""Skew-tolerant running aggregates over each patient's ordered rows.

A hot patient's rows are range-partitioned across all tasks into consecutive *segments*, whose boundaries may fall
within a day. The first pass aggregates each segment to one row, then runs a prefix scan over those totals to get each
segment's carry-in. The second pass scans the segments in parallel, each seeded with its carry-in as the first row.
All other patients use a plain window function.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, isnull, lit, spark_partition_id

from firstdose.operators.joins import find_hot_keys
from firstdose.sources.workspace import materialize

MAX_UNCUT_ROWS = 100_000

RunningAggregate = tuple[Callable[[str], Column], Column]
"""An aggregate function that can merge its own partial results (e.g. ``sum``, ``min``, ``max``) and its input column.

To get the latest event, use the ``max`` of a struct that starts with the sort keys and is null on non-event rows.
"""


@dataclass(frozen=True)
class Scan:
    """A prefix scan per ``id`` in ascending ``order``, split into regular rows (``uncut``) and hot-key ``segments``."""

    order: Sequence[str]
    uncut: DataFrame
    segments: DataFrame | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        order: Sequence[str],
        *,
        sized_like: DataFrame | None = None,
    ) -> Scan:
        """Count rows per patient and range-partition the hot keys: patients with more than ``MAX_UNCUT_ROWS`` rows.

        ``sized_like`` is a proxy table that is cheaper to count and has about as many rows per hot key, or more.
        Which patients are treated as hot does not affect the result.
        """
        hot_ids = [
            row.id
            for row in find_hot_keys(
                rows if sized_like is None else sized_like, "id", MAX_UNCUT_ROWS
            ).collect()
        ]
        if not hot_ids:
            return cls(order, rows)
        is_hot = col("id").isin(hot_ids)
        segments = (
            rows.where(is_hot)
            .repartitionByRange("id", *order)
            .withColumn("_segment", spark_partition_id())
        )
        return cls(order, rows.where(isnull("id") | ~is_hot), segments)

    def with_earlier(self, **aggregates: RunningAggregate) -> Scan:
        """Add or replace columns that aggregate the patient's preceding rows. They are null on the first row."""
        input_columns = {name: column for name, (_, column) in aggregates.items()}
        regular_df = self.uncut.withColumns(input_columns)
        regular_df = regular_df.withColumns(
            _aggregate_preceding_rows(
                aggregates, Window.partitionBy("id").orderBy(*self.order)
            )
        )
        if self.segments is None:
            return replace(self, uncut=regular_df)
        # Materialize so that both passes see the same segments, even if executors are lost in between.
        segments = materialize(self.segments.withColumns(input_columns))
        return replace(
            self,
            uncut=regular_df,
            segments=self._scanned_with_carries(segments, aggregates),
        )

    def rows(self) -> DataFrame:
        """Return the union of regular and hot-key rows, including any added columns."""
        return (
            self.uncut
            if self.segments is None
            else self.uncut.unionByName(self.segments.drop("_segment"))
        )

    def _scanned_with_carries(
        self, segments: DataFrame, aggregates: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        segment_key = "id", "_segment"
        totals = segments.groupBy(*segment_key).agg(
            *(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items())
        )
        carry_ins = totals.withColumns(
            _aggregate_preceding_rows(
                aggregates, Window.partitionBy("id").orderBy("_segment")
            )
        )
        seeded = segments.withColumn("_is_row", lit(True)).unionByName(
            carry_ins, allowMissingColumns=True
        )
        # Hash partitioning would assign several segments to some tasks and none to others.
        partitioned = seeded.repartitionById(
            int(seeded.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "_segment",
        )
        window = Window.partitionBy(*segment_key).orderBy("_is_row", *self.order)
        return (
            partitioned.withColumns(_aggregate_preceding_rows(aggregates, window))
            .where("_is_row")
            .drop("_is_row")
        )


def _aggregate_preceding_rows(
    aggregates: Mapping[str, RunningAggregate], window: WindowSpec
) -> dict[str, Column]:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return {
        name: agg_fn(name).over(preceding_window)
        for name, (agg_fn, _) in aggregates.items()
    }
