"""Propensity score weighting and matching, to make the initiators of two drugs comparable."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    exp,
    expr,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    struct,
    try_divide,
    when,
    year,
)

from firstdose.models.fitting import (
    Derivatives,
    cross_products,
    linear_predictor,
    maximise,
    with_scaled_covariates,
)
from firstdose.models.normal import to_symmetric_matrix
from firstdose.operators.ranking import with_group_rank
from firstdose.sources.store import publish
from firstdose.sources.workspace import (
    broadcast_if_small,
    materialize,
    run_concurrently,
    create_small_dataframe,
)

INPUTS = ("age", "female", "pt_global", "n_prior_drugs", "init_year")
_TERMS = ("1", *INPUTS)
_STRATUM = ("n_prior_drugs", "init_year")
_CENTRE_YEAR = 2020


def build_treatment_arms(
    covariates: DataFrame, drug: str, comparator: str
) -> DataFrame:
    """Return one row per patient, for the first of the two drugs they initiated, with ``treated`` and ``INPUTS``."""
    is_comparator = col("druggrp") == comparator
    baseline = struct(
        "druggrp", "init_date", "age", "sex", "pt_global", "n_prior_drugs"
    )
    first_initiation = min_by(baseline, struct("init_date", is_comparator))
    patients = (
        covariates.where(col("druggrp").isin(drug, comparator))
        .groupBy("id")
        .agg(first_initiation.alias("first"))
    )
    features = with_scaled_covariates(patients.select("id", "first.*"))
    features = features.withColumn("init_year", year("init_date") - _CENTRE_YEAR)
    return features.select("id", (~is_comparator).cast("int").alias("treated"), *INPUTS)


def fit_propensity(arms: DataFrame) -> np.ndarray | None:
    """Fit the intercept and slopes of a logistic regression of ``treated``, with a unit ridge penalty on the slopes.

    Returns ``None`` if either arm is empty. The coefficients are rounded to eleven decimals to remove floating-point
    differences caused by summation order, so the same rows give the same scores.
    """
    if arms.select("treated").distinct().count() < 2:
        return None
    agg_exprs = [
        expr("sum(treated * score - greatest(score, 0) - log1p(exp(-abs(score))))"),
        array(*(expr(f"sum((treated - chance) * {term})") for term in _TERMS)),
        cross_products(INPUTS, "chance * (1 - chance)"),
    ]

    def evaluate(coefficients: np.ndarray) -> Derivatives:
        logit = linear_predictor(_TERMS, coefficients)
        log_likelihood, gradient, information = (
            arms.withColumns({"score": logit, "chance": _sigmoid(logit)})
            .agg(*agg_exprs)
            .first()
        )
        return log_likelihood, np.array(gradient), to_symmetric_matrix(information)

    return maximise(evaluate, ridge=np.array([0.0] + [1.0] * len(INPUTS))).round(11)


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + exp(-logit))


def _with_propensity(arms: DataFrame, coefficients: np.ndarray | None) -> DataFrame:
    if coefficients is None:
        return arms.withColumn("propensity", lit(None).cast("double")).where(lit(False))
    return arms.withColumn(
        "propensity", _sigmoid(linear_predictor(_TERMS, coefficients))
    )


def covariate_balance(patients: DataFrame, weights: Mapping[str, Column]) -> DataFrame:
    """Return each covariate's weighted mean per arm, for each of the named weights."""
    weighted = patients.withColumns(dict(weights)).unpivot(
        ["treated", *weights], list(INPUTS), "input", "value"
    )
    means = (
        try_divide(F.sum(col(name) * col("value")), F.sum(name)).alias(name)
        for name in weights
    )
    return weighted.groupBy("input", "treated").agg(*means)


def weight_arms(arms: DataFrame, folder: str) -> DataFrame:
    """Return each patient's propensity score and untrimmed inverse probability weight.

    Writes the model to ``<folder>/coefficients`` and the arm means before and after weighting to ``<folder>/balance``.
    """
    spark, arms = arms.sparkSession, materialize(arms)
    coefficients = fit_propensity(arms)
    arm_probability = when(col("treated") == 1, col("propensity")).otherwise(
        1 - col("propensity")
    )
    weighted = _with_propensity(arms, coefficients).withColumn(
        "weight", try_divide(lit(1), arm_probability)
    )
    terms = (
        []
        if coefficients is None
        else zip(("intercept", *INPUTS), coefficients, strict=True)
    )
    reports = {
        "coefficients": create_small_dataframe(
            spark, terms, "term string, coefficient double"
        ),
        "balance": covariate_balance(
            weighted, {"mean_before": lit(1), "mean_after": col("weight")}
        ),
    }
    run_concurrently(
        spark,
        (
            partial(publish, report, f"{folder}/{name}")
            for name, report in reports.items()
        ),
    )
    return weighted.select("id", "treated", "propensity", "weight")


def match_arms(arms: DataFrame, folder: str, caliper: float = 0.02) -> DataFrame:
    """Return each patient's propensity score and match, and write the covariate balance to ``<folder>/balance``."""
    arms = materialize(arms)
    matched = materialize(
        with_partners(_with_propensity(arms, fit_propensity(arms)), caliper)
    )
    weights = {"mean_before": lit(1), "mean_after": isnotnull("partner_id").cast("int")}
    publish(covariate_balance(matched, weights), f"{folder}/balance")
    return matched.select("id", "treated", "propensity", "partner_id")


def with_partners(scored: DataFrame, caliper: float) -> DataFrame:
    """Add ``partner_id`` by matching the arms 1:1 within strata and the caliper until no eligible pair remains.

    Greedy matching would process each stratum in a single task. Instead, propensity scores are split into bins as
    wide as the caliper and all patients are ranked once, across tasks:

    1. Any pair in a bin is within the caliper, so the smaller arm is matched by rank to the middle of the larger.
    2. A bin's unmatched patients all belong to one arm and can only match into an adjacent bin. At each boundary
       they are matched outwards, nearest first; distances only grow, so once one exceeds the caliper the rest do too.
       Even boundaries go first and odd ones second, each consuming a bin from its own end.

    Each window partition below holds at most two rows.
    """
    binned = scored.withColumn("bin", floor(col("propensity") / caliper))
    ranked = with_group_rank(
        binned, [*_STRATUM, "bin", "treated"], ["propensity", "id"]
    )
    n_pairs = least(count_if(col("treated") == 1), count_if(col("treated") == 0))
    bins = ranked.groupBy(*_STRATUM, "bin").agg(n_pairs.alias("n_pairs"))
    patients = ranked.join(broadcast_if_small(bins), [*_STRATUM, "bin"])

    rank = col("place")
    bin_id = col("bin")
    n_pairs = col("n_pairs")
    n_unmatched = col("group_size") - n_pairs
    within_bin_rank = rank - floor(n_unmatched / 2)
    rank_from_bottom = when(within_bin_rank < 0, rank).otherwise(rank - n_pairs)
    rank_from_top = n_unmatched - 1 - rank_from_bottom

    patients = _match_round(
        patients.withColumn("partner_id", lit(None)), bin_id, within_bin_rank, caliper
    )
    for parity in (0, 1):
        uses_lower_boundary = bin_id % 2 == parity
        boundary = when(uses_lower_boundary, bin_id).otherwise(bin_id + 1)
        patients = _match_round(
            patients,
            boundary,
            when(uses_lower_boundary, rank_from_bottom).otherwise(rank_from_top),
            caliper,
        )
    return patients.select(*scored.columns, "partner_id")


def _match_round(
    patients: DataFrame, block_key: Column, pair_rank: Column, caliper: float
) -> DataFrame:
    """Pair unmatched patients of opposite arms with the same stratum, ``block_key`` and ``pair_rank``, within the caliper."""
    is_unmatched = isnull("partner_id")
    is_treated = col("treated") == 1
    pair_window = Window.partitionBy(
        *_STRATUM, block_key, pair_rank, when(~is_unmatched, col("id"))
    )

    def get_candidate(in_arm: Column) -> Column:
        return F.max(when(in_arm, struct("id", "propensity"))).over(pair_window)

    candidate = when(is_treated, get_candidate(~is_treated)).otherwise(
        get_candidate(is_treated)
    )
    within_caliper = F.abs(col("other.propensity") - col("propensity")) <= caliper
    with_candidates = patients.withColumn("other", candidate)
    return with_candidates.withColumn(
        "partner_id", coalesce("partner_id", when(within_caliper, col("other.id")))
    ).drop("other")
