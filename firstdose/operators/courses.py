"""Aggregate exposure records into drug courses and lines of therapy by normalized drug name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, struct, when, zeroifnull

from firstdose.functions.names import clean_name
from firstdose.operators.scans import Scan


def named_starts(
    exposures: DataFrame, categories: Sequence[int] | None = None
) -> DataFrame:
    """Return records with a patient ID, start date and normalized ``drug`` name, optionally filtered by category."""
    records = (
        exposures
        if categories is None
        else exposures.where(col("drug_category").isin(*categories))
    )
    normalized = records.withColumn("drug", clean_name("generic_key"))
    return normalized.where(
        "id IS NOT NULL AND generic_start_date IS NOT NULL AND drug != ''"
    )


def drug_courses(
    exposures: DataFrame,
    categories: Sequence[int] | None = None,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per patient, drug and ``start_date``, with any extra aggregates passed in ``also``.

    ``stop_date`` is the earliest stop on or after the start date, or null if the course is ongoing.
    """
    start = col("generic_start_date")
    stop = col("generic_stop_date")
    courses = named_starts(exposures, categories).groupBy(
        "id", "drug", start.alias("start_date")
    )
    return courses.agg(F.min(when(stop >= start, stop)).alias("stop_date"), *also)


def first_starts(exposures: DataFrame, categories: Sequence[int]) -> DataFrame:
    """Return one row per patient and eligible drug with its ``first_start``."""
    starts = named_starts(exposures, categories)
    return starts.groupBy("id", "drug").agg(
        F.min("generic_start_date").alias("first_start")
    )


def therapy_lines(exposures: DataFrame, categories: Sequence[int]) -> DataFrame:
    """Number each patient's eligible drugs by first start date. Restarting a drug does not begin a new line."""
    order_by = "first_start", "drug"
    scan = Scan.of(first_starts(exposures, categories), order_by, sized_like=exposures)
    lines = scan.with_earlier(
        n_earlier=(F.sum, lit(1)), previous=(F.max, struct(*order_by))
    ).rows()
    return lines.select(
        "id",
        (zeroifnull("n_earlier") + 1).cast("int").alias("line_no"),
        "drug",
        "first_start",
        col("previous.drug").alias("previous_drug"),
        datediff("first_start", "previous.first_start").alias("days_since_previous"),
    )
