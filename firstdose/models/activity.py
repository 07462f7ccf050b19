"""Estimate each drug's adjusted change in disease activity with a linear mixed model over all post-initiation visits.

The fixed effects are drug, half-year of follow-up, baseline activity, age, sex and prior drugs. Random intercepts are
fitted for the baseline clinic and for the patient nested within it. Visits after discontinuation are still attributed
to the initiated drug.

Each patient has one intercept per initiated drug. The same visits can count toward several drugs, each with its own
baseline, so a shared intercept would absorb the differences between drugs. Standard errors are clustered by patient
instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    sqrt,
)

from firstdose.functions.names import clean_name
from firstdose.functions.scores import ACTIVITY_MEASURES, disease_activity
from firstdose.models.fitting import Z_95
from firstdose.models.nested import fit_nested_intercepts
from firstdose.plans.cohort import Cohort
from firstdose.plans.measures import covariates
from firstdose.sources.workspace import materialize

_COVARIATES = ("base_activity", "age", "female", "n_prior_drugs")
# Half-years are zero-indexed; this one and all later ones share a single effect.
_LAST_HALF_YEAR = 4
_ESTIMATES = (
    *("adjusted_change", "std_error", "ci_low", "ci_high"),
    *("difference", "difference_std_error"),
    *("clinic_sd", "patient_sd", "residual_sd", "patient_correlation"),
)


def activity_changes(cohort: Cohort) -> DataFrame:
    """Return one row per initiator and follow-up visit with a non-null activity ``change``, including covariates."""
    baseline = covariates(cohort).select(
        *(
            "id",
            "druggrp",
            "init_date",
            "base_visit",
            "site_id",
            "age",
            "n_prior_drugs",
        ),
        expr("int(sex = 'F') AS female"),
        disease_activity().alias("base_activity"),
    )
    visits = cohort.visits_of(baseline, ACTIVITY_MEASURES).where(
        "visitdate > greatest(init_date, base_visit)"
    )
    return visits.select(
        *("id", "druggrp", "site_id", *_COVARIATES),
        expr(
            f"least(datediff(visitdate, init_date) DIV 183, {_LAST_HALF_YEAR}) AS half_year"
        ),
        (disease_activity() - col("base_activity")).alias("change"),
    ).where("change IS NOT NULL")


def _centre_covariates(df: DataFrame) -> list[Column]:
    """Mean-centre the covariates so that drug effects are estimated at an average visit."""
    terms = [col(name) for name in _COVARIATES]
    terms += [
        expr(f"double(half_year = {half_year})")
        for half_year in range(1, _LAST_HALF_YEAR + 1)
    ]
    means = df.agg(*map(avg, terms)).first()
    return [
        coalesce(term - lit(mean), lit(0.0))
        for term, mean in zip(terms, means, strict=True)
    ]


def compare_drugs(changes: DataFrame, comparator: str) -> DataFrame:
    """Return the raw change, adjusted change and ``difference`` from the comparator for every drug, however rare.

    Drug names are normalized and missing covariates are mean-imputed. Every row repeats the three standard deviations
    and the within-patient correlation between drugs. Estimates are null if there are too few visits to leave residual
    degrees of freedom. Raises ``ValueError`` if the input is non-empty but has no visits for the comparator.
    """
    df = materialize(changes.withColumn("drug", clean_name("druggrp")))
    comparator = df.sparkSession.range(1).select(clean_name(lit(comparator))).first()[0]
    if df.where(col("drug") == comparator).isEmpty() and not df.isEmpty():
        raise ValueError(
            f"the comparator '{comparator}' has no visit with a known change, so nothing can be compared"
        )
    raw_stats = df.groupBy("drug").agg(
        count_distinct("id", "druggrp").alias("n_initiators"),
        count("*").alias("n_visits"),
        avg("change").alias("mean_change"),
    )
    features = {f"x{i}": term for i, term in enumerate(_centre_covariates(df))}
    fit = fit_nested_intercepts(df.withColumns(features), list(features), "change")
    if fit is None:
        return raw_stats.withColumns(
            {name: lit(None).cast("double") for name in _ESTIMATES}
        )
    change = col("effect")
    std_error = sqrt("effect_variance")
    estimates = (
        *(change, std_error, change - Z_95 * std_error, change + Z_95 * std_error),
        *("difference", sqrt("difference_variance")),
        *(*map(lit, fit.deviations), "patient_correlation"),
    )
    joined = raw_stats.join(fit.drug_effects(comparator), "drug")
    return joined.select(*raw_stats.columns, *estimates).toDF(
        *raw_stats.columns, *_ESTIMATES
    )
