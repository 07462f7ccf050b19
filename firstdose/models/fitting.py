"""Shared model utilities: covariate scaling, the train/test split, cross-product sums and Newton's method."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

Derivatives = tuple[float, np.ndarray, np.ndarray]
"""A log likelihood, its gradient and its information matrix."""

Z_95 = NormalDist().inv_cdf(0.975)

_MAX_EVALUATIONS = 100
_STEP_TOLERANCE = 1e-6
_EPSILON = 1e-10


def with_scaled_covariates(covariates: DataFrame) -> DataFrame:
    """Drop rows missing ``age`` or ``pt_global``, divide both by 10, and add a 0/1 ``female`` indicator."""
    return covariates.dropna(subset=["age", "pt_global"]).withColumns(
        {
            "age": col("age") / 10,
            "female": expr("int(sex <=> 'F')"),
            "pt_global": col("pt_global") / 10,
        }
    )


def fold() -> Column:
    """Assign every fifth patient ID to ``test`` and the rest to ``train``, so no patient appears in both sets."""
    return when(col("id") % 5 == 0, "test").otherwise("train")


def product_terms(features: Sequence[str]) -> list[str]:
    """Return SQL for the pairwise products of the intercept and features, as a row-major upper triangle."""
    factors = [f"double({name})" for name in ("1", *features)]
    return [
        f"{left} * {right}" for left, right in combinations_with_replacement(factors, 2)
    ]


def cross_products(features: Sequence[str], weight: str = "1") -> Column:
    """Aggregate the weighted ``product_terms`` into an array, which ``to_symmetric_matrix`` unpacks."""
    return expr(
        f"array({', '.join(f'sum({weight} * {term})' for term in product_terms(features))})"
    )


def maximise(
    evaluate: Callable[[np.ndarray], Derivatives], ridge: np.ndarray
) -> np.ndarray:
    """Find the coefficients that maximise a concave log likelihood minus ``sum(ridge * coefficients**2) / 2``.

    Uses Newton's method with step halving, which takes about five evaluations of one Spark aggregation each.
    Convergence is quadratic, so the error remaining after the final step is below 1e-11.
    """
    best = np.zeros(len(ridge))
    best_objective = -np.inf
    step = np.zeros(len(ridge))
    for _ in range(_MAX_EVALUATIONS):
        candidate = best + step
        objective, gradient, information = evaluate(candidate)
        objective -= ridge @ candidate**2 / 2
        if not (
            np.isfinite(information).all()
            and objective >= best_objective - _EPSILON * abs(best_objective)
        ):
            step /= 2
            continue
        best, best_objective = candidate, objective
        step = np.linalg.solve(information + np.diag(ridge), gradient - ridge * best)
        if np.abs(
            step
        ).max() < _STEP_TOLERANCE and step @ information @ step < _EPSILON * (
            1 + abs(objective)
        ):
            return best + step
    raise ArithmeticError(
        f"no convergence after {_MAX_EVALUATIONS} passes; look for extreme values in the inputs"
    )


def linear_predictor(features: Sequence[str], coefficients: Sequence[float]) -> Column:
    """Return the dot product of the features and their coefficients."""
    return expr(
        " + ".join(
            f"{value:.17e} * {name}"
            for name, value in zip(features, coefficients, strict=True)
        )
    )
