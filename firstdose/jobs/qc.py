"""Final quality check of a monthly run: compare the new table with production."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from firstdose.functions.labels import codebook_of, with_labels
from firstdose.jobs.all_drugs import DRUG_FOLDER
from firstdose.jobs.snapshots import Cut
from firstdose.operators.compare import KEY_COUNTS, Comparison, with_patient_id
from firstdose.sources.store import publish, read_table_or_parquet

COMPARISON_KEY = ("id", "druggrp", "visitdate")

# Error code used in the registries' reports for a column that is a string in only one of the two tables.
TYPE_MISMATCH_CODE = 106


def run_quality_check(
    spark: SparkSession,
    cut: Cut,
    new_path: str,
    production_path: str,
    report_date: date,
    key: Sequence[str] = COMPARISON_KEY,
    *,
    null_text_is_empty: bool = False,
) -> DataFrame:
    """Compare the values, types and labels of two stored tables, and return one row per column.

    The report is written to the cut's ``QC`` folder under ``report_date`` and includes both paths and the key.
    Set ``null_text_is_empty`` if a table came from a format that cannot represent null strings.
    """
    new_df, production_df = (
        with_patient_id(read_table_or_parquet(spark, path)).drop(DRUG_FOLDER)
        for path in (new_path, production_path)
    )
    if null_text_is_empty:
        new_df, production_df = (
            with_labels(df.fillna(""), codebook_of(df))
            for df in (new_df, production_df)
        )
    report_df = Comparison(new_df, production_df, key, mostly_equal=True).summary()
    annotated_df = report_df.withColumns(
        {
            "error_code": when(
                col("status") == "type_mismatch", TYPE_MISMATCH_CODE
            ).otherwise(0),
            "new_path": lit(new_path),
            "production_path": lit(production_path),
            "key_columns": lit(list(key)),
            "report_date": lit(report_date),
        }
    )
    stored_df = publish(
        annotated_df, f"{cut.folder}/QC/comparison_{report_date.isoformat()}"
    )
    return stored_df.select(
        "column_name",
        "status",
        "error_code",
        "n_different",
        "label_conflict",
        *KEY_COUNTS,
    )
