"""Publish baseline cohorts as views that analysts can query with SQL."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from firstdose.functions.names import to_drug_list, cohort_view_name
from firstdose.jobs.all_drugs import StackedTable
from firstdose.plans.cohort import Cohort, Step


def publish_cohorts(cohort: Cohort, drugs: Sequence[str], path: str) -> dict[str, str]:
    """Write the drugs' baseline cohorts to ``path`` in one pass and register a temporary view for each.

    Returns the view name for each drug. Republishing replaces existing views, and empty cohorts also get a view.
    """
    view_names = {drug: cohort_view_name(drug) for drug in to_drug_list(drugs)}
    if len({view_name.lower() for view_name in view_names.values()}) < len(view_names):
        raise ValueError(
            f"some of these drugs would be published under one name: {view_names}"
        )
    table = StackedTable(cohort.visits.sparkSession, path)
    table.replace(replace(cohort, drugs=drugs).table(Step.BASELINE), drugs)
    for drug, view_name in view_names.items():
        table.read(drug).createOrReplaceTempView(view_name)
    return view_names


def describe_published(spark: SparkSession, view_names: dict[str, str]) -> DataFrame:
    """Return the row count, patient count and initiation date range of each published view."""

    def describe_view(drug: str, view_name: str) -> DataFrame:
        return spark.table(view_name).agg(
            lit(drug).alias("druggrp"),
            lit(view_name).alias("published_name"),
            count("*").alias("n_rows"),
            count_distinct("id").alias("n_patients"),
            F.min("init_date").alias("first_init"),
            F.max("init_date").alias("last_init"),
        )

    return reduce(
        DataFrame.union,
        (describe_view(drug, view_name) for drug, view_name in view_names.items()),
    )
