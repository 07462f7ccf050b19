"""Date lookups on a calendar, which is a sorted array of distinct event dates.

Calendar size is bounded by the date range (about 3,650 entries per decade), regardless of a patient's row count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    collect_set,
    exists,
    explode,
    get,
    sort_array,
)


def collect_dates(date_col: Column | str) -> Column:
    """Aggregate dates into a calendar, ignoring nulls. Dates are deduplicated map-side, before the shuffle."""
    return sort_array(collect_set(date_col))


def first_date_on_or_after(dates: Column, reference_date: Column) -> Column:
    """Return the earliest date in the array on or after ``reference_date``."""
    return get(F.filter(dates, lambda d: d >= reference_date), 0)


def last_date_before(dates: Column, reference_date: Column) -> Column:
    """Return the latest date in the array strictly before ``reference_date``."""
    return array_max(F.filter(dates, lambda d: d < reference_date))


def has_date_between(dates: Column, start_date: Column, end_date: Column) -> Column:
    """Check whether the array contains a date between ``start_date`` and ``end_date``, inclusive."""
    return exists(dates, lambda d: d.between(start_date, end_date))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a generator so that Spark evaluates it once per row.

    Catalyst inlines regular column expressions into the filters that use them, including lambdas evaluated for
    every array element, which would make a lookup quadratic. Generator output is never inlined.
    """
    return explode(array(expr))
