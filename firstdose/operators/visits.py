"""Aggregate visit records into distinct visits, visit days and per-patient calendars.

Each aggregation uses a map-side combine, so the records of a catch-all patient ID are never all shuffled
to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    map_from_entries,
    map_keys,
    sort_array,
    struct,
    when,
)

from firstdose.functions.calendars import collect_dates
from firstdose.functions.names import quoted
from firstdose.layout import VISIT_KEY
from firstdose.operators.joins import find_hot_keys

DRUGS_PER_SALT_BUCKET = 20


def is_valid_visit() -> Column:
    """Return whether a visit record has both a patient ID and a date."""
    return col("id").isNotNull() & col("visitdate").isNotNull()


def latest_value_aggregates(columns: Sequence[str]) -> list[Column]:
    """Build aggregates that take each column from the group's record with the highest ``row_no``, even if null."""
    return [expr(f"max_by({name}, row_no) AS {name}") for name in map(quoted, columns)]


def distinct_visits(visits: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Deduplicate valid visits. If ``row_no`` is present, keep its minimum and the latest ``extra_columns`` values."""
    valid_visits = visits.where(is_valid_visit())
    if "row_no" not in visits.columns:
        return valid_visits.select(*VISIT_KEY).distinct()
    return valid_visits.groupBy(*VISIT_KEY).agg(
        F.min("row_no").alias("row_no"), *latest_value_aggregates(extra_columns)
    )


def visit_days(visits: DataFrame) -> DataFrame:
    """Return the distinct ``(id, visitdate)`` pairs of valid visits."""
    return visits.where(is_valid_visit()).select("id", "visitdate").distinct()


def latest_record_per_day(visits: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` from the latest record for each patient and visit day."""
    return (
        visits.where(is_valid_visit())
        .groupBy("id", "visitdate")
        .agg(*latest_value_aggregates(columns))
    )


def visit_calendars(visits: DataFrame) -> DataFrame:
    """Return one row per patient with the ``calendar`` of their visit days."""
    return (
        visits.where(is_valid_visit())
        .groupBy("id")
        .agg(collect_dates("visitdate").alias("calendar"))
    )


def patients_with_many_drugs(records: DataFrame, drug_col: str) -> DataFrame:
    """Find the hot keys for the join between each patient's distinct drugs and their calendar."""
    return find_hot_keys(
        records.select("id", drug_col).distinct(), "id", DRUGS_PER_SALT_BUCKET
    )


def day_row_summary(row_no: Column | str) -> Column:
    """Aggregate the rows of one day into their ``count`` and their ``first`` and ``last`` row number."""
    return struct(
        count("*").alias("count"),
        F.min(row_no).alias("first"),
        F.max(row_no).alias("last"),
    )


def collect_day_map(date_col: str, value_col: str) -> Column:
    """Aggregate one row per day into a date-ordered map of date to value. Its size is bounded like a calendar's."""
    return map_from_entries(
        sort_array(
            collect_list(when(col(date_col).isNotNull(), struct(date_col, value_col)))
        )
    )


def detailed_calendars(visits: DataFrame) -> DataFrame:
    """Build ``visit_calendars`` from distinct visits, plus ``day_rows``: the ``day_row_summary`` of each visit day."""
    daily_summaries = visits.groupBy("id", "visitdate").agg(
        day_row_summary("row_no").alias("rows")
    )
    patients = daily_summaries.groupBy("id").agg(
        collect_day_map("visitdate", "rows").alias("day_rows")
    )
    return patients.withColumn("calendar", map_keys("day_rows"))
