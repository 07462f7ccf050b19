"""Cox proportional hazards model of drug discontinuation, stratified by drug."""

from __future__ import annotations

from functools import partial
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, exp

from firstdose.models.fitting import (
    Derivatives,
    linear_predictor,
    maximise,
    product_terms,
    with_scaled_covariates,
)
from firstdose.models.normal import to_symmetric_matrix
from firstdose.sources.workspace import materialize, create_small_dataframe

TERMS = ("age", "female", "pt_global", "n_prior_drugs")


def _risk_sets(rows: DataFrame, coefficients: np.ndarray) -> DataFrame:
    """Sum the risk-weighted ``product_terms`` over the risk set of each drug and day with ``stops``.

    The results, ``s0``, ``s1``, ..., are cumulative sums over each drug's daily aggregates rather than its patients.
    """
    sums = {
        f"s{i}": f"sum(risk * {term})" for i, term in enumerate(product_terms(TERMS))
    }
    daily_totals = (
        rows.withColumn("risk", exp(linear_predictor(TERMS, coefficients)))
        .groupBy("druggrp", "days")
        .agg(
            count_if("stopped").alias("stops"),
            *(F.expr(f"{expr} AS {name}") for name, expr in sums.items()),
        )
    )
    cumulative_sums = (
        f"sum({name}) OVER (PARTITION BY druggrp ORDER BY days DESC) AS {name}"
        for name in sums
    )
    return daily_totals.selectExpr("stops", *cumulative_sums).where("stops > 0")


def _partial_likelihood(
    rows: DataFrame, event_sums: np.ndarray, coefficients: np.ndarray
) -> Derivatives:
    """Compute Breslow's log partial likelihood and its derivatives from each risk set's term means and covariances."""
    moments = [f"try_divide(s{i}, s0)" for i in range(1, len(product_terms(TERMS)))]
    means = moments[: len(TERMS)]
    second_moments = moments[len(TERMS) :]
    pairs = zip(second_moments, combinations_with_replacement(means, 2), strict=True)
    covariances = (
        f"{mean_xy} - {mean_x} * {mean_y}" for mean_xy, (mean_x, mean_y) in pairs
    )
    event_terms = ("coalesce(ln(s0), double('nan'))", *means, *covariances)
    totals = (
        _risk_sets(rows, coefficients)
        .selectExpr(*(f"sum(stops * ({term}))" for term in event_terms))
        .first()
    )
    log_risk, expected, information = np.split(
        np.array(totals, dtype=float), [1, 1 + len(TERMS)]
    )
    return (
        coefficients @ event_sums - log_risk[0],
        event_sums - expected,
        to_symmetric_matrix(information),
    )


def hazard_ratios(initiators: DataFrame) -> DataFrame:
    """Estimate one hazard ratio per term, with a ridge penalty of 1.

    ``initiators`` must have covariates, ``days`` and ``stopped``.
    """
    df = materialize(
        with_scaled_covariates(initiators).select("druggrp", "days", "stopped", *TERMS)
    )
    n_initiators, n_events, *event_sums = df.selectExpr(
        "count(*)",
        "count_if(stopped)",
        *(f"sum({term}) FILTER (WHERE stopped)" for term in TERMS),
    ).first()
    coefficients = np.zeros(len(TERMS))
    if n_events:
        coefficients = maximise(
            partial(_partial_likelihood, df, np.array(event_sums)),
            ridge=np.ones(len(TERMS)),
        )
    return create_small_dataframe(
        df.sparkSession,
        (
            (term, ratio, n_initiators, n_events)
            for term, ratio in zip(TERMS, np.exp(coefficients), strict=True)
        ),
        "term string, hazard_ratio double, n_initiators bigint, n_stops bigint",
    )
