"""Step 1: find each first initiation and select its baseline visit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, datediff, last_day, least, trunc, when

from firstdose.functions.calendars import (
    evaluate_once,
    first_date_on_or_after,
    last_date_before,
)
from firstdose.functions.dates import same_month

BASELINE_COLUMNS = (
    "id",
    "visitdate",
    "init_date",
    "base_visit",
    "indexn",
    "index_total",
    "druggrp",
)


def is_initiation() -> Column:
    """Return whether an exposure record is flagged as an initiation."""
    return col("init_generic") == 1


def first_initiation() -> Column:
    """Aggregate a patient's records for one drug to the earliest start date flagged as an initiation."""
    return F.min(when(is_initiation(), col("generic_start_date")))


def baseline_range(init_date: Column, cutoff_days: int) -> tuple[Column, Column]:
    """Return the first and last eligible baseline dates, spanning the initiation month and the lookback period."""
    return least(trunc(init_date, "month"), date_sub(init_date, cutoff_days)), last_day(
        init_date
    )


def choose_baseline(
    init_date: Column, prev_visit: Column, next_visit: Column, cutoff_days: int
) -> Column:
    """Select the baseline from ``prev_visit`` (last before initiation) and ``next_visit`` (first on or after it).

    Use the nearest visit in the initiation month, breaking ties by the later date. If there is none, fall back to
    the previous visit if it is at most ``cutoff_days`` before initiation. Otherwise return null.
    """
    days_since_prev = datediff(init_date, prev_visit)
    prev_in_month = same_month(prev_visit, init_date)
    return (
        when(
            prev_in_month & (days_since_prev < datediff(next_visit, init_date)),
            prev_visit,
        )
        .when(same_month(next_visit, init_date), next_visit)
        .when(prev_in_month | (days_since_prev <= cutoff_days), prev_visit)
    )


def with_base_visit(initiations: DataFrame, cutoff_days: int) -> DataFrame:
    """Add ``base_visit`` to rows with an ``init_date`` and a ``calendar``. It is null if no visit qualifies."""
    calendar = col("calendar")
    init_date = col("init_date")
    adjacent_visits = initiations.withColumns(
        {
            "_before": last_date_before(calendar, init_date),
            "_onward": first_date_on_or_after(calendar, init_date),
        }
    )
    base_visit = choose_baseline(init_date, col("_before"), col("_onward"), cutoff_days)
    return adjacent_visits.withColumn("base_visit", evaluate_once(base_visit)).drop(
        "_before", "_onward"
    )
