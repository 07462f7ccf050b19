"""Step 4: find the first switch to another eligible drug, on or after the initiated drug's stop date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, isnotnull, last, struct, when

from firstdose.functions.calendars import collect_dates
from firstdose.functions.names import clean_name
from firstdose.layout import Layout, require_columns_absent
from firstdose.operators.series import (
    Series,
    event_status_columns,
    with_reporting_visit,
)
from firstdose.operators.timeline import Timeline
from firstdose.protocol import DEFAULT_CATEGORIES

# Maps each output column to its source field in the new drug's start record.
_SOURCE_COLUMNS = {
    "switchname": "switch.generic_key",
    "switch_start_date": "switch.switch_date",
}
SWITCH_COLUMNS = ("first_switch", *_SOURCE_COLUMNS, "cumswitch")


def keep_first_two_drugs_per_day(starts: DataFrame, date_col: str) -> DataFrame:
    """Keep the rows of each patient's first two ``drug`` values per day.

    A switch is to the first drug by name other than the stopped one, so it always ranks in the top two.
    """
    drug_rank = dense_rank().over(Window.partitionBy("id", date_col).orderBy("drug"))
    return starts.withColumn("_place", drug_rank).where("_place <= 2").drop("_place")


def _switch_candidates(
    exposures: DataFrame, categories: Sequence[int], layout: Layout
) -> DataFrame:
    records = layout.select(
        exposures, "id", "row_no", "generic_key", "switch_date", "drug_category"
    )
    eligible = records.where(
        "id IS NOT NULL AND generic_key IS NOT NULL AND switch_date IS NOT NULL"
    ).where(col("drug_category").isin(*categories))
    starts = eligible.groupBy("id", "switch_date", "generic_key").agg(
        F.min("row_no").alias("row_no")
    )
    return keep_first_two_drugs_per_day(
        starts.withColumn("drug", clean_name("generic_key")), "switch_date"
    )


def with_switch(
    series: DataFrame,
    stop_date_col: str,
    exposures: DataFrame,
    categories: Sequence[int],
    layout: Layout,
    hot_keys: DataFrame | None = None,
) -> DataFrame:
    """Add ``switch``: the first start on or after ``stop_date_col`` of a drug other than the row's ``druggrp``.

    This is the next start, unless that is a restart of the same drug. In that case it is the next start where
    the drug name changes, which the same window scan finds regardless of the number of restarts in between.
    """
    starts = _switch_candidates(exposures, categories, layout)
    timeline = Timeline.of(
        series,
        stop_date_col,
        starts,
        "switch_date",
        tie_break=["drug", "row_no"],
        many_drugs=hot_keys,
    )
    forward_window = timeline.onward
    next_start = col("_next")
    timeline = timeline.with_columns(_next=timeline.nearest(forward_window))
    drug_change = when(next_start["drug"] != timeline.event["drug"], next_start)
    timeline = timeline.with_columns(
        _next_other=last(drug_change, ignorenulls=True).over(forward_window)
    )
    switch_start = when(
        next_start["drug"] != clean_name("druggrp"), next_start
    ).otherwise(col("_next_other"))
    return (
        timeline.probes()
        .withColumn("switch", when(isnotnull(stop_date_col), switch_start))
        .drop("_next", "_next_other")
    )


def with_switch_visit(series: DataFrame) -> DataFrame:
    """Add the ``switch_visit`` and the switch's values to rows with a ``calendar`` and a ``switch``.

    The added columns are null if there is no visit on or after the switch.
    """
    return with_reporting_visit(
        series, "switch_visit", "switch.switch_date", _SOURCE_COLUMNS
    )


def switch_columns(date_col: str) -> dict[str, Column]:
    """Build the status columns, as of ``date_col``, for the switch found by ``with_switch_visit``."""
    first_switch, cumswitch, value_columns = event_status_columns(
        "switch_visit", date_col, _SOURCE_COLUMNS
    )
    return {"first_switch": first_switch, **value_columns, "cumswitch": cumswitch}


def add_first_switch(
    visits: DataFrame,
    exposures: DataFrame,
    *,
    categories: Sequence[int] = DEFAULT_CATEGORIES,
    per: Sequence[str] = (),
    layout: Layout = Layout(),
) -> DataFrame:
    """Flag in ``visits`` the first start of another drug in ``categories`` on or after the stop.

    The stop date and the stopped drug come from the patient's first dated row that has both a
    ``first_stop_date`` and a ``druggrp``. Name comparison ignores case and surrounding whitespace.
    ``first_switch`` is 1 on rows of the first visit day on or after the new start. ``cumswitch`` is 1 on those
    rows, later rows and undated rows, all of which get ``switchname`` and ``switch_start_date``. No rows are
    dropped. For a table stacked over drugs, pass ``per=["druggrp"]``.
    """
    require_columns_absent(visits, (*SWITCH_COLUMNS, "switch_visit"))
    visits = layout.numbered(visits)
    visit_date, row_no, stop_date, drug = (
        layout.column(visits, role)
        for role in ("visitdate", "row_no", "first_stop_date", "druggrp")
    )
    series = Series.of(visits, layout, visit_date, per)
    has_stop_info = visit_date.isNotNull() & stop_date.isNotNull() & drug.isNotNull()
    sortable_stop = struct(
        visit_date.alias("day"),
        row_no.alias("row_no"),
        stop_date.alias("stop_date"),
        drug.alias("drug"),
    )
    first_stop = F.min(when(has_stop_info, sortable_stop))
    series_stops = series.reduced(
        collect_dates("_day").alias("calendar"),
        first_stop["stop_date"].alias("stop_date"),
        first_stop["drug"].alias("druggrp"),
    )
    series_results = with_switch_visit(
        with_switch(series_stops, "stop_date", exposures, categories, layout)
    )
    return series.extended(
        series_results, ("switch_visit", *_SOURCE_COLUMNS), switch_columns("_day")
    )
