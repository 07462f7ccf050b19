"""A linear mixed model with a fixed effect per drug, and random intercepts for clinics and the series nested in them.

A series is one patient's visits under one initiated drug name. With ``Z`` the inputs and the outcome, ``s`` a series'
column sums over its ``n`` rows, and ``p`` the ratio of series variance to residual variance, the series intercepts
are eliminated from the normal equations in closed form::

    Z' V^-1 Z = Z'Z - sum over series of p / (1 + n p) s s'

A series has one drug, so the drug block of those equations is diagonal, and each drug is eliminated independently in
the task that holds its sums. The reduced system has one row per clinic and input, regardless of the number of drugs
and patients. The two variance components are estimated by restricted maximum likelihood (REML).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    get,
    greatest,
    lit,
    sqrt,
    when,
)

from firstdose.models.fitting import cross_products, linear_predictor
from firstdose.models.normal import to_symmetric_matrix
from firstdose.operators.joins import lookup, null_safe_join
from firstdose.sources.workspace import (
    collect_bounded,
    materialize,
    ship_package,
    create_small_dataframe,
)

MAX_CLINICS = 3_000

_INVERSE_GOLDEN_RATIO = (np.sqrt(5) - 1) / 2
_BRACKET_WIDTH = 2e-3
_EPSILON = 1e-9


@dataclass(frozen=True)
class MixedFit:
    """A fitted linear mixed model.

    Attributes:
        series: the materialized ``id``, ``drug``, ``clinic`` index, ``size`` and column sums of each series.
        drugs: the materialized ``lines`` of each drug: flattened ``(clinic, size, series count, *column sums)`` rows.
        coefficients: the clinic intercepts followed by the input slopes, with their ``covariance``.
        deviations: the clinic, series and residual standard deviations.
    """

    series: DataFrame
    drugs: DataFrame
    columns: Sequence[str]
    coefficients: np.ndarray
    covariance: np.ndarray
    deviations: tuple[float, float, float]

    def drug_effects(self, comparator: str) -> DataFrame:
        """Return each drug's ``effect`` and ``difference`` from the comparator, each with a ``_variance`` column.

        A patient's series share visits, so the variances are clustered by patient: they account for the
        ``patient_correlation`` between the residuals of one patient's series, which is estimated over all drugs.
        """
        effects = materialize(self._with_adjustment_variances(comparator))
        n_slopes = len(self.columns) - 1
        residual_variance = self.deviations[2] ** 2
        intercepts, slopes = np.split(
            self.coefficients, [len(self.coefficients) - n_slopes]
        )
        offset = col("effect") + get(lit(intercepts), "clinic")
        residual = linear_predictor(self.columns, [*-slopes, 1]) / col("size") - offset
        sqrt_weight = sqrt(col("size") / (1 + col("size") * float(self._series_ratio)))
        scored = lookup(self.series, effects, "drug", col("id")).withColumns(
            {"root": sqrt_weight, "score": sqrt_weight * residual}
        )

        patients = scored.groupBy("id").agg(
            *map(expr, ("count(*) n", "sum(score) total", "sum(score * score) own"))
        )
        correlation_expr = expr(
            "try_divide(sum((total * total - own) / (n - 1)), sum(own))"
        )
        correlation = min(
            max(patients.where("n > 1").agg(correlation_expr).first()[0] or 0.0, 0.0),
            1.0,
        )

        patient_weights = scored.groupBy("id", "drug").agg(
            F.sum("root").alias("root"), expr("sum(root * root) AS weight")
        )
        comparator_weights = patient_weights.where(
            col("drug") == comparator
        ).selectExpr("id", "root AS compared_root")
        sums = (
            patient_weights.join(comparator_weights, "id", "left")
            .groupBy("drug")
            .agg(
                F.sum("weight").alias("weight"),
                F.sum(
                    (1 - correlation) * col("weight") + correlation * col("root") ** 2
                ).alias("with_itself"),
                F.sum(
                    correlation * col("root") * coalesce("compared_root", lit(0.0))
                ).alias("with_comparator"),
            )
        )
        sums = materialize(
            sums.withColumn("own", col("with_itself") / col("weight") ** 2)
        )
        comparator_row = sums.where(col("drug") == comparator).first()
        diff_variance = (
            col("own")
            + comparator_row.own
            - 2 * col("with_comparator") / (col("weight") * comparator_row.weight)
        )
        diff_variance = when(col("drug") == comparator, 0.0).otherwise(
            greatest(diff_variance, lit(0.0))
        )
        return effects.join(sums, "drug").select(
            *("drug", "effect", "difference"),
            (col("effect_variance") + col("own") * residual_variance).alias(
                "effect_variance"
            ),
            (col("difference_variance") + diff_variance * residual_variance).alias(
                "difference_variance"
            ),
            lit(correlation).alias("patient_correlation"),
        )

    @property
    def _series_ratio(self) -> float:
        return (self.deviations[1] / self.deviations[2]) ** 2

    def _with_adjustment_variances(self, comparator: str) -> DataFrame:
        """Return the effects and differences, with the variance contributed by the clinic intercepts and slopes."""
        ratio = self._series_ratio
        covariance = self.covariance
        adjustment = np.append(-self.coefficients, 1)
        n_clinics = len(adjustment) - len(self.columns)
        n_columns = len(self.columns)

        def compute_weighted_means(drug_stats: np.ndarray) -> np.ndarray:
            weights, sums = _sum_by_clinic(drug_stats, ratio, n_clinics, n_columns)
            return np.append(weights, sums.sum(axis=0)) / weights.sum()

        comparator_means = compute_weighted_means(
            np.array(self.drugs.where(col("drug") == comparator).first().lines)
        )

        def estimate_effects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                means = np.array(
                    [
                        compute_weighted_means(drug_stats)
                        for drug_stats in batch["lines"]
                    ]
                )
                for name, contrasts in (
                    ("effect", means),
                    ("difference", means - comparator_means),
                ):
                    batch[name] = contrasts @ adjustment
                    batch[f"{name}_variance"] = (
                        (contrasts[:, :-1] @ covariance * contrasts[:, :-1])
                        .sum(axis=1)
                        .clip(0)
                    )
                yield batch.drop(columns="lines")

        schema = "drug string, effect double, effect_variance double, difference double, difference_variance double"
        return self.drugs.mapInPandas(estimate_effects, schema)


class _NormalEquations:
    """The normal equations for clinics, inputs and outcome, after eliminating series and drugs."""

    def __init__(
        self, matrix: np.ndarray, n_clinics: int, log_determinant: float
    ) -> None:
        self.products = matrix[n_clinics:, n_clinics:]
        self._log_determinant = log_determinant
        eigenvalues, self._axes = np.linalg.eigh(matrix[:n_clinics, :n_clinics])
        self._values, self._cross = (
            eigenvalues.clip(0),
            self._axes.T @ matrix[:n_clinics, n_clinics:],
        )

    def solve(
        self, clinic_ratio: float, rank: int, dof: float
    ) -> tuple[float, float, np.ndarray, np.ndarray]:
        """Return the REML deviance, the residual variance, the slopes, and their unscaled covariance."""
        products = (
            self.products - self._cross.T * self._shrinkage(clinic_ratio) @ self._cross
        )
        eigenvalues, eigenvectors = (
            part[..., len(products) - 1 - rank :]
            for part in np.linalg.eigh(products[:-1, :-1])
        )
        inverse = eigenvectors / eigenvalues @ eigenvectors.T
        slopes = inverse @ products[:-1, -1]
        variance = (products[-1, -1] - slopes @ products[:-1, -1]) / dof
        log_determinant = (
            self._log_determinant
            + np.log1p(clinic_ratio * self._values).sum()
            + np.log(eigenvalues).sum()
        )
        return dof * np.log(variance) + log_determinant, variance, slopes, inverse

    def with_clinics(
        self, clinic_ratio: float, slopes: np.ndarray, inverse: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the clinic intercepts followed by the slopes, and their joint unscaled covariance."""
        scaled_eigenvectors = self._axes * self._shrinkage(clinic_ratio)
        clinic_effects = scaled_eigenvectors @ self._cross
        jacobian = np.vstack((-clinic_effects[:, :-1], np.eye(len(slopes))))
        covariance = jacobian @ inverse @ jacobian.T
        covariance[: len(clinic_effects), : len(clinic_effects)] += (
            scaled_eigenvectors @ self._axes.T
        )
        return np.append(clinic_effects @ np.append(-slopes, 1), slopes), covariance

    def _shrinkage(self, clinic_ratio: float) -> np.ndarray:
        return clinic_ratio / (1 + clinic_ratio * self._values)


def optimise_variance_ratio(deviance: Callable[[float], float]) -> float:
    """Find the non-negative variance ratio that minimises the deviance, by golden-section search.

    The search runs over ``g`` from 0 to 1, which maps to a standard deviation ratio of ``g / (1 - g)``.
    Raises ``ArithmeticError`` if the ratio is unbounded or the deviance is not finite.
    """

    def evaluate(point: float) -> tuple[float, float, float]:
        ratio = (point / (1 - point)) ** 2
        return deviance(ratio), point, ratio

    low = 0.0
    high = 1.0
    left = evaluate(1 - _INVERSE_GOLDEN_RATIO)
    right = evaluate(_INVERSE_GOLDEN_RATIO)
    while high - low > _BRACKET_WIDTH:
        if left[0] <= right[0] + _EPSILON * abs(right[0]):
            high, right = right[1], left
            left = evaluate(high - _INVERSE_GOLDEN_RATIO * (high - low))
        else:
            low, left = left[1], right
            right = evaluate(low + _INVERSE_GOLDEN_RATIO * (high - low))
    if high == 1 or not np.isfinite(left[0]):
        raise ArithmeticError(
            "no convergence: the residual variance vanishes beside that of the clinics or series"
        )
    return min(left, right)[2]


def _sum_by_clinic(
    drug_stats: np.ndarray, series_ratio: float, n_clinics: int, n_columns: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a drug's weight and weighted column sums for each clinic."""
    clinic, size, count, sums = np.split(
        drug_stats.reshape(-1, 3 + n_columns), [1, 2, 3], axis=1
    )
    totals = np.zeros((n_clinics, 1 + n_columns))
    np.add.at(
        totals,
        clinic[:, 0].astype(int),
        np.hstack((count * size, sums)) / (1 + size * series_ratio),
    )
    return totals[:, 0], totals[:, 1:]


def _drug_terms(
    drugs: DataFrame, series_ratio: float, n_clinics: int, n_columns: int
) -> tuple[np.ndarray, float]:
    """Sum the drugs' contributions to the normal matrix and log determinant, per partition and then by a shuffle."""
    size = n_clinics + n_columns

    def aggregate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matrix = np.zeros((size, size))
        log_determinant = 0.0
        for drug_stats in (
            drug_stats for batch in batches for drug_stats in batch["lines"]
        ):
            weights, sums = _sum_by_clinic(
                drug_stats, series_ratio, n_clinics, n_columns
            )
            totals = np.append(weights, sums.sum(axis=0))
            nonzero = np.flatnonzero(totals)
            matrix[np.diag_indices(n_clinics)] += weights
            matrix[:n_clinics, n_clinics:] += sums
            matrix[np.ix_(nonzero, nonzero)] -= (
                np.outer(totals[nonzero], totals[nonzero]) / weights.sum()
            )
            log_determinant += np.log(weights.sum())
        flat = np.append(matrix[np.triu_indices(size)], log_determinant)
        yield pd.DataFrame({"place": np.flatnonzero(flat), "value": flat[flat != 0]})

    partial_sums = drugs.select("lines").mapInPandas(
        aggregate_partition, "place bigint, value double"
    )
    indices, values = partial_sums.groupBy("place").sum("value").toArrow().columns
    flat = np.zeros(size * (size + 1) // 2 + 1)
    flat[indices.to_numpy()] = values.to_numpy()
    return to_symmetric_matrix(flat[:-1]), flat[-1]


def _aggregate_series_and_drugs(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame, int]:
    """Return the ``series`` and ``drugs`` aggregates for a ``MixedFit``, and the number of clinics."""
    sites = collect_bounded(df.select("site_id").distinct(), "the list of clinics")
    if len(sites) > MAX_CLINICS:
        raise ValueError(
            f"{len(sites)} clinics are too many to solve for at once; the limit is {MAX_CLINICS}"
        )
    site_indices = ((site.site_id, i) for i, site in enumerate(sites))
    clinics = create_small_dataframe(
        df.sparkSession,
        site_indices,
        f"{df.select('site_id').schema.toDDL()}, clinic int",
    )
    totals = [F.sum(name).alias(name) for name in columns]
    series = df.groupBy("site_id", "id", "druggrp", "drug").agg(
        F.count("*").alias("size"), *totals
    )
    series = materialize(null_safe_join(series, broadcast(clinics), ["site_id"]))
    grouped_series = series.groupBy("drug", "clinic", "size").agg(
        F.count("*").alias("count"), *totals
    )
    drug_stats = flatten(collect_list(array("clinic", "size", "count", *columns))).cast(
        "array<double>"
    )
    return (
        series,
        materialize(grouped_series.groupBy("drug").agg(drug_stats.alias("lines"))),
        len(sites),
    )


def fit_nested_intercepts(
    df: DataFrame, inputs: Sequence[str], outcome: str
) -> MixedFit | None:
    """Fit ``outcome`` on ``drug`` and ``inputs``, with random intercepts for ``site_id`` and nested ``(id, druggrp)``.

    Collinear inputs are allowed. Returns ``None`` if there are no rows, or if drugs and inputs fit them exactly.
    """
    columns = [*inputs, outcome]
    series, drugs, n_clinics = _aggregate_series_and_drugs(df, columns)
    if not n_clinics:
        return None
    ship_package(df.sparkSession)
    row_products = to_symmetric_matrix(df.agg(cross_products(columns)).first()[0])
    by_size = collect_bounded(
        series.groupBy("size").agg(cross_products(columns)),
        "the list of series' lengths",
    )
    sizes = np.array([size for size, _ in by_size])
    series_products = np.array([to_symmetric_matrix(sums) for _, sums in by_size])

    @lru_cache(maxsize=4)
    def build_equations(series_ratio: float) -> _NormalEquations:
        matrix, log_determinant = _drug_terms(
            drugs, series_ratio, n_clinics, len(columns)
        )
        factors = 1 + sizes * series_ratio
        matrix[n_clinics:, n_clinics:] += (
            row_products - np.tensordot(series_ratio / factors, series_products, 1)
        )[1:, 1:]
        return _NormalEquations(
            matrix,
            n_clinics,
            log_determinant + series_products[:, 0, 0] @ np.log(factors),
        )

    ols_products = build_equations(0.0).products
    tolerance = _EPSILON * np.trace(row_products)
    rank = int((np.linalg.eigvalsh(ols_products[:-1, :-1]) > tolerance).sum())
    if (np.linalg.eigvalsh(ols_products) > tolerance).sum() <= rank:
        return None
    dof = row_products[0, 0] - drugs.count() - rank

    def fit_clinic_ratio(series_ratio: float) -> float:
        return optimise_variance_ratio(
            lambda ratio: build_equations(series_ratio).solve(ratio, rank, dof)[0]
        )

    series_ratio = optimise_variance_ratio(
        lambda ratio: build_equations(ratio).solve(fit_clinic_ratio(ratio), rank, dof)[
            0
        ]
    )
    ratios = np.array([fit_clinic_ratio(series_ratio), series_ratio, 1])
    _, variance, slopes, inverse = build_equations(series_ratio).solve(
        ratios[0], rank, dof
    )
    coefficients, covariance = build_equations(series_ratio).with_clinics(
        ratios[0], slopes, inverse
    )
    std_devs = tuple(np.sqrt(variance * ratios).tolist())
    return MixedFit(
        series, drugs, columns, coefficients, variance * covariance, std_devs
    )
