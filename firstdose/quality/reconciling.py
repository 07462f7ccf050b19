"""Reconcile cohorts after a registry migrates its visits from a legacy system to a new one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, when

from firstdose.plans.cohort import Cohort, Step
from firstdose.sources.store import publish


def reconcile_cohorts(new: Cohort, legacy: Cohort, folder: str) -> DataFrame:
    """Return one row per initiator in either baseline cohort, with both baselines, both visit counts and a ``status``.

    The cohorts share their drug records. Visits need no row numbers and are matched by date only, so the index columns
    may differ in type. Writes the legacy ``cohorts``, ``initiators`` and ``status_counts`` under ``folder``.
    """
    tables = {
        "new": new.table(Step.BASELINE),
        "legacy": publish(legacy.table(Step.BASELINE), f"{folder}/cohorts"),
    }
    key_cols = ("id", "druggrp", "init_date")
    new_df, legacy_df = (
        df.selectExpr(*key_cols, "visitdate", f"base_visit AS {side}")
        for side, df in tables.items()
    )
    daily_counts = (
        new_df.unionByName(legacy_df, allowMissingColumns=True)
        .groupBy(*key_cols, "visitdate")
        .agg(
            *(F.max(side).alias(side) for side in tables),
            *(count(side).alias(f"n_{side}") for side in tables),
        )
    )
    comparison = daily_counts.groupBy(*key_cols).agg(
        *(F.max(side).alias(f"{side}_base_visit") for side in tables),
        *(F.sum(f"n_{side}").alias(f"n_{side}_visits") for side in tables),
        count_if(col("n_legacy") == 0).alias("n_days_only_new"),
        count_if(col("n_new") == 0).alias("n_days_only_legacy"),
    )
    status = (
        when(isnull("legacy_base_visit"), "only_new")
        .when(isnull("new_base_visit"), "only_legacy")
        .when(expr("new_base_visit != legacy_base_visit"), "baseline_moved")
        .when(
            expr(
                "n_new_visits != n_legacy_visits OR n_days_only_new + n_days_only_legacy > 0"
            ),
            "visits_differ",
        )
        .otherwise("same")
    )
    initiators = publish(
        comparison.withColumn("status", status), f"{folder}/initiators"
    )
    publish(
        initiators.groupBy("druggrp", "status").agg(count("*").alias("n_initiators")),
        f"{folder}/status_counts",
    )
    return initiators
