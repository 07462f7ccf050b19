"""Survival analysis of time on drug. Curves are computed from counts per drug and day, not from patient-level rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    isnotnull,
    lag,
    lit,
    product,
    sqrt,
    try_divide,
    when,
    year,
)

from firstdose.functions.reasons import category_name
from firstdose.plans.cohort import Cohort, Step

STOP_CAUSES = ("effectiveness", "safety", "other", "unknown")
DAYS_PER_YEAR = 365.25


def compute_time_on_drug(cohort: Cohort) -> DataFrame:
    """Return one row per initiator with the ``stopped`` event flag, the stop ``cause`` and the ``days`` observed.

    Initiators with no stop observed at a visit are censored at their last visit. Negative durations are excluded.
    """
    durations = cohort.initiators(Step.STOP).select(
        *("id", "druggrp", "init_date", "base_visit"),
        isnotnull("first_stop_date").alias("stopped"),
        coalesce(category_name(col("stop_reason_1_category")), lit("unknown")).alias(
            "cause"
        ),
        datediff(coalesce("first_stop_date", "last_visit"), "init_date").alias("days"),
    )
    return durations.where("days >= 0")


def _cumulative_window() -> WindowSpec:
    return Window.partitionBy("druggrp").orderBy("days")


def build_life_table(durations: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``n_stops``, ``n_at_risk``, ``survival`` and ``extra_aggs`` per drug and day with a stop or censoring."""
    n_at_risk = F.sum("n_leaving").over(
        Window.partitionBy("druggrp").orderBy(desc("days"))
    )
    return (
        durations.groupBy("druggrp", "days")
        .agg(
            count("*").alias("n_leaving"),
            count_if("stopped").alias("n_stops"),
            *extra_aggs,
        )
        .withColumn("n_at_risk", n_at_risk)
        .withColumn(
            "survival",
            product(1 - col("n_stops") / col("n_at_risk")).over(_cumulative_window()),
        )
    )


def estimate_survival_curve(durations: DataFrame) -> DataFrame:
    """Return the Kaplan-Meier estimate and Greenwood's standard error for each drug and day with a stop."""
    n_stops = col("n_stops")
    n_at_risk = col("n_at_risk").cast("double")
    survival = col("survival")
    greenwood_sum = F.sum(try_divide(n_stops, n_at_risk * (n_at_risk - n_stops))).over(
        _cumulative_window()
    )
    return (
        build_life_table(durations)
        .where(n_stops > 0)
        .withColumn("std_error", when(survival > 0, survival * sqrt(greenwood_sum)))
        .select(
            "druggrp",
            col("days").alias("stop_day"),
            "n_at_risk",
            "n_stops",
            "survival",
            "std_error",
        )
    )


def estimate_cumulative_incidence(
    durations: DataFrame, horizons: Sequence[int] = (183, 365, 548, 730)
) -> DataFrame:
    """Return the Aalen-Johansen cumulative incidence per drug, cause and horizon, with causes as competing risks."""
    cause_counts = (
        count_if(col("stopped") & (col("cause") == cause)).alias(cause)
        for cause in STOP_CAUSES
    )
    previous_survival = lag("survival", default=1.0).over(_cumulative_window())
    stops_by_cause = (
        build_life_table(durations, *cause_counts)
        .withColumn("share_per_stop", previous_survival / col("n_at_risk"))
        .unpivot(
            ["druggrp", "days", "share_per_stop"], list(STOP_CAUSES), "cause", "stops"
        )
        .withColumn("horizon_days", explode(lit(sorted(set(horizons)))))
    )
    stops_in_horizon = when(col("days") <= col("horizon_days"), col("stops")).otherwise(
        0
    )
    return stops_by_cause.groupBy("druggrp", "cause", "horizon_days").agg(
        F.sum(stops_in_horizon).alias("n_stops"),
        F.sum(stops_in_horizon * col("share_per_stop")).alias("incidence"),
    )


def compute_stop_rates(durations: DataFrame) -> DataFrame:
    """Compute stops per 100 person-years by drug and initiation year, with per-drug subtotals and a grand total."""
    totals = (
        durations.withColumn("init_year", year("init_date"))
        .rollup("druggrp", "init_year")
        .agg(
            count("*").alias("n_initiators"),
            count_if("stopped").alias("n_stops"),
            (F.sum("days") / DAYS_PER_YEAR).alias("person_years"),
        )
    )
    return totals.withColumn(
        "rate", try_divide(100 * col("n_stops"), col("person_years"))
    )
