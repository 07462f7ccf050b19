"""Compare two drugs on weighted response and persistence rates at each follow-up."""

from __future__ import annotations

from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, sqrt, when

from firstdose.functions.scores import RESPONSES, with_responses
from firstdose.models.propensity import build_treatment_arms, weight_arms
from firstdose.plans.cohort import Cohort
from firstdose.plans.measures import covariates, followup_measures
from firstdose.sources.store import publish
from firstdose.sources.workspace import create_small_dataframe

OUTCOMES = ("on_drug", *RESPONSES)


def compare_outcomes(
    cohort: Cohort, drug: str, comparator: str, output_dir: str
) -> DataFrame:
    """Return arm sizes, weighted rates, the rate difference and its standard error per time point and outcome.

    Patients are weighted by ``weight_arms``. Those who discontinued are imputed as non-responders, so that dropout
    after treatment failure does not favour a drug. The underlying rows are written to ``<output_dir>/analysis``.
    """
    cohort = replace(cohort, drugs=(drug, comparator))
    weights = weight_arms(
        build_treatment_arms(covariates(cohort), drug, comparator), output_dir
    )
    arms = weights.withColumn(
        "druggrp", when(col("treated") == 1, drug).otherwise(comparator)
    )
    visits = with_responses(followup_measures(cohort, carry=["stop_visit"])).withColumn(
        "on_drug", lit(1)
    )
    outcomes = (
        expr(f"if(visitdate >= stop_visit, 0, {name}) AS {name}") for name in OUTCOMES
    )
    analysis = visits.join(arms, ["id", "druggrp"]).select(
        "id", "treated", "weight", "fu_grp", *outcomes
    )
    analysis = publish(analysis, f"{output_dir}/analysis")

    unpivoted = analysis.unpivot(
        ["fu_grp", "treated", "weight"], list(OUTCOMES), "outcome", "value"
    ).dropna()
    (n_treated, rate_treated, var_treated), (n_comp, rate_comp, var_comp) = (
        _arm_aggregates(1),
        _arm_aggregates(0),
    )
    rates = unpivoted.groupBy("fu_grp", "outcome").agg(
        n_treated.alias("n_treated"),
        n_comp.alias("n_comparator"),
        rate_treated.alias("rate_treated"),
        rate_comp.alias("rate_comparator"),
        (rate_treated - rate_comp).alias("difference"),
        sqrt(var_treated + var_comp).alias("std_error"),
    )
    grid_rows = product((window.fu_grp for window in cohort.protocol.windows), OUTCOMES)
    grid = create_small_dataframe(
        analysis.sparkSession, grid_rows, "fu_grp int, outcome string"
    )
    return grid.join(rates, ["fu_grp", "outcome"], "left").fillna(
        0, ["n_treated", "n_comparator"]
    )


def _arm_aggregates(treated: int) -> tuple[Column, Column, Column]:
    """Build aggregates for one arm's size, rate and variance. The outcome is binary, so one pass computes all three."""
    weight = when(col("treated") == treated, col("weight"))
    value = col("value")
    rate = F.sum(weight * value) / F.sum(weight)
    sum_of_squares = (
        F.sum(weight**2 * value) * (1 - rate) ** 2
        + F.sum(weight**2 * (1 - value)) * rate**2
    )
    return count(weight), rate, sum_of_squares / F.sum(weight) ** 2
