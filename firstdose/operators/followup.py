"""Step 5: select the visit that represents each follow-up time point."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    coalesce,
    col,
    datediff,
    explode_outer,
    expr,
    get,
    lit,
    map_keys,
    min_by,
    struct,
    transform,
    when,
)

from firstdose.layout import Layout, require_columns_absent
from firstdose.operators.series import Series
from firstdose.operators.visits import collect_day_map, day_row_summary
from firstdose.protocol import (
    DEFAULT_WINDOWS,
    FollowupWindow,
    check_windows,
    windows_overlap,
)

FOLLOWUP_COLUMNS = ("fu_days", "fu_grp")


def window_array(windows: Sequence[FollowupWindow]) -> Column:
    """Return the windows as a literal array of structs with the fields of ``FollowupWindow``."""
    structs = (
        ", ".join(f"{value:d} AS {name}" for name, value in asdict(window).items())
        for window in windows
    )
    return array(*(expr(f"struct({fields})") for fields in structs))


def choose_followups(
    fu_days: Column, stop_day: Column, windows: Sequence[FollowupWindow]
) -> Column:
    """Select a visit day for each window. ``fu_days`` and ``stop_day`` are measured in days since initiation.

    If the drug was stopped by the end of the window, select the window's first visit on or after the stop, falling
    back to the last one before it. Otherwise select the visit nearest the target day, breaking ties by the later
    date.

    The result has one element per window, null if the window has no visit. Each is a struct with the selected
    ``fu_days`` and an ``after_stop`` flag, which is true when the day's first row should be used instead of its last.
    """

    def select_visit(window: Column) -> Column:
        is_stopped = coalesce(stop_day <= window["last_day"], lit(False))
        reference_day = when(is_stopped, stop_day).otherwise(window["target_day"])

        def build_sort_key(day: Column) -> Column:
            return struct(
                (is_stopped & (day < reference_day)).alias("before_stop"),
                F.abs(day - reference_day).alias("distance"),
                (-day).alias("lateness"),
                day.alias("fu_days"),
                (is_stopped & (day >= reference_day)).alias("after_stop"),
            )

        days_in_window = F.filter(
            fu_days, lambda day: day.between(window["first_day"], window["last_day"])
        )
        return array_min(transform(days_in_window, build_sort_key))

    return transform(window_array(windows), select_visit)


def chosen_row(selection: Column, day_summary: Column) -> Column:
    """Return the selected visit's ``row_no`` from its day's ``day_row_summary``."""
    return when(selection["after_stop"], day_summary["first"]).otherwise(
        day_summary["last"]
    )


def followup_group(
    selected_rows: Column, row_no: Column, windows: Sequence[FollowupWindow]
) -> Column:
    """Return a row's ``fu_grp``. A row selected by multiple windows is exploded into one row per window."""
    groups = [
        when(get(selected_rows, index) == row_no, window.fu_grp)
        for index, window in enumerate(windows)
    ]
    if windows_overlap(windows):
        return explode_outer(array_except(array(*groups), array(lit(None))))
    return coalesce(*groups)


def add_followup_visits(
    df: DataFrame,
    windows: Sequence[FollowupWindow] = DEFAULT_WINDOWS,
    *,
    per: Sequence[str] = (),
    layout: Layout = Layout(),
) -> DataFrame:
    """Add ``fu_days`` to a visits table and set ``fu_grp`` on the row selected for each window.

    A patient's stop day is their earliest ``first_stop_date``, in days since the ``init_date`` of their first row.
    All rows are preserved. For a table that combines multiple drugs, pass ``per=["druggrp"]``.
    """
    require_columns_absent(df, FOLLOWUP_COLUMNS)
    check_windows(windows)
    df = layout.numbered(df)
    visit_date, row_no, init_date, stop_date = (
        layout.column(df, role)
        for role in ("visitdate", "row_no", "init_date", "first_stop_date")
    )
    series = Series.of(df, layout, datediff(visit_date, init_date), per)
    aggregated = series.reduced(
        collect_day_map("_day", "rows").alias("day_rows"),
        datediff(F.min("stop"), min_by("init", "rows.first")).alias("stop_day"),
        per_day=[
            day_row_summary(row_no).alias("rows"),
            F.min(stop_date).alias("stop"),
            min_by(init_date, row_no).alias("init"),
        ],
    )
    day_rows = col("day_rows")
    selections = choose_followups(map_keys(day_rows), col("stop_day"), windows)
    selected_rows = transform(
        selections,
        lambda selection: chosen_row(selection, day_rows[selection["fu_days"]]),
    )
    output_columns = {
        "fu_days": col("_day"),
        "fu_grp": followup_group(col("_chosen"), row_no, windows),
    }
    return series.extended(
        aggregated.withColumn("_chosen", selected_rows), ["_chosen"], output_columns
    )
