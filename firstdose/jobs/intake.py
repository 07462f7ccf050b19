"""Ingest a visit delivery whose dates are manually entered strings."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from firstdose.functions.dates import parse_day
from firstdose.layout import VISIT_KEY
from firstdose.operators.repeats import with_duplicate_flag
from firstdose.sources.schemas import validate_schema
from firstdose.sources.store import publish
from firstdose.sources.workspace import materialize, run_concurrently


def classify_delivery(raw_df: DataFrame) -> DataFrame:
    """Parse ``visitdate``, keep the raw string as ``visitdate_text``, and assign the first matching ``status``."""
    raw_date = col("visitdate_text")
    parsed_df = raw_df.withColumn("visitdate_text", col("visitdate")).withColumn(
        "visitdate", parse_day(raw_date)
    )
    status = (
        when(isnull("id"), "no_id")
        .when(raw_date.isNull() | (raw_date == ""), "no_date")
        .when(isnull("visitdate"), "bad_date")
        .when(col("is_repeat"), "repeat")
        .otherwise("accepted")
    )
    return (
        with_duplicate_flag(parsed_df, VISIT_KEY)
        .withColumn("status", status)
        .drop("is_repeat")
    )


def ingest_delivery(raw_df: DataFrame, folder: str) -> DataFrame:
    """Write accepted rows to ``<folder>/visits`` and rejected rows to ``<folder>/quarantine``.

    Returns the key and status of every input row, read back from the two tables.
    """
    validate_schema(raw_df.schema, "visits_b")
    classified_df = materialize(classify_delivery(raw_df))
    is_accepted = col("status") == "accepted"
    accepted_df, quarantined_df = run_concurrently(
        raw_df.sparkSession,
        [
            partial(
                publish,
                classified_df.where(is_accepted).drop("status", "visitdate_text"),
                f"{folder}/visits",
            ),
            partial(publish, classified_df.where(~is_accepted), f"{folder}/quarantine"),
        ],
    )
    columns = ("row_no", *VISIT_KEY, "status")
    return (
        accepted_df.withColumn("status", lit("accepted"))
        .select(*columns)
        .union(quarantined_df.select(*columns))
    )
