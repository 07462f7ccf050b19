"""Matrix algebra on cross-product sums, for fitting and sampling from normal models inside Spark tasks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import isqrt

import numpy as np

MAX_ITERATIONS = 20_000
_TOLERANCE = 1e-4


def to_symmetric_matrix(triangle: Sequence[float]) -> np.ndarray:
    """Build a symmetric matrix from its upper triangle, given in row-major order."""
    size = isqrt(2 * len(triangle))
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = triangle
    return matrix + np.triu(matrix, 1).T


def unpack_patterns(patterns: np.ndarray, size: int) -> np.ndarray:
    """Unpack missingness bitmasks into a boolean mask with one row per pattern."""
    return (patterns[:, None] >> np.arange(size)) & 1 == 1


@dataclass(frozen=True)
class Normal:
    """A multivariate normal model, or a stack of them along the first axis."""

    mean: np.ndarray
    covariance: np.ndarray

    def given_the_rest(self, missing: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return two matrices per pattern for the distribution of the missing values given the observed ones.

        Both multiply from the right. The first maps a row ``(1, *values)`` to its conditional mean. The second maps
        standard normal noise to deviations from that mean.
        """
        precision = np.linalg.inv(self.covariance)[..., None, :, :]
        mean = self.mean[..., None, None, :]
        identity = np.eye(missing.shape[1])
        both_missing = missing[:, :, None] & missing[:, None, :]
        cov_factor = (
            np.linalg.cholesky(
                np.linalg.inv(np.where(both_missing, precision, identity))
            ).mT
            * both_missing
        )
        slopes = identity - precision @ cov_factor.mT @ cov_factor
        mean_transform = np.zeros(
            (*slopes.shape[:-2], len(identity) + 1, len(identity) + 1)
        )
        (
            mean_transform[..., 0, 0],
            mean_transform[..., :1, 1:],
            mean_transform[..., 1:, 1:],
        ) = (1, mean - mean @ slopes, slopes)
        return mean_transform, np.concatenate(
            (np.zeros_like(cov_factor[..., :1]), cov_factor), axis=-1
        )


@dataclass(frozen=True)
class SufficientStats:
    """Sufficient statistics for rows with missing values, together with a prior.

    Attributes:
        missing: the missingness patterns.
        products: for each pattern, the cross-products of ``(1, *values)``.
        prior: the shrinkage target. Its mean has the weight of one row, and its covariance that of ``prior_rows``.
    """

    missing: np.ndarray
    products: np.ndarray
    prior: Normal
    prior_rows: int

    def fit(self, max_iterations: int = MAX_ITERATIONS) -> tuple[Normal, int]:
        """Fit by expectation maximisation (EM) and return the model and the number of iterations."""
        model = self.prior
        counts = self.products[:, :1, :1]
        for iteration in range(1, max_iterations + 1):
            mean_transform, noise_transform = model.given_the_rest(self.missing)
            completed = (
                mean_transform.mT @ self.products @ mean_transform
                + counts * noise_transform.mT @ noise_transform
            )
            mean, scatter = self._with_prior(completed)
            previous = model
            model = Normal(mean, scatter / (counts.sum() + self.prior_rows))
            if (
                max(
                    abs(mean - previous.mean).max(),
                    abs(model.covariance - previous.covariance).max(),
                )
                < _TOLERANCE
            ):
                return model, iteration
        raise ArithmeticError(
            f"no convergence after {max_iterations} iterations; too many values may be missing"
        )

    def draw(self, n_draws: int, rng: np.random.Generator) -> Normal:
        """Sample a stack of models from the observed-data posterior by data augmentation.

        Each chain alternates between drawing the missing values and the parameters. It mixes at the rate at which EM
        converges, so it runs for as many steps. Individual rows are not needed: a pattern's rows can be rotated into
        a few rows with the same cross-products plus a remainder of zero rows, whose noise sums to a Wishart matrix.
        """
        (model, n_steps), size = self.fit(), self.missing.shape[1]
        counts = np.rint(self.products[:, 0, 0])
        eigenvalues, eigenvectors = np.linalg.eigh(self.products)
        row_mask = (np.arange(size + 1)[::-1] < counts[:, None])[..., None]
        rotated = np.sqrt(eigenvalues.clip(0))[..., None] * eigenvectors.mT
        n_zero_rows = np.broadcast_to(
            (counts - size - 1).clip(0), (n_draws, len(counts))
        )
        for _ in range(n_steps):
            mean_transform, noise_transform = model.given_the_rest(self.missing)
            noise = rng.standard_normal((n_draws, len(counts), size + 1, size))
            rows = row_mask * (rotated @ mean_transform + noise @ noise_transform)
            remainder = _wishart_root(n_zero_rows, size, rng) @ noise_transform
            mean, scatter = self._with_prior(rows.mT @ rows + remainder.mT @ remainder)
            dof = np.full(n_draws, counts.sum() + self.prior_rows + size + 1)
            cov_factor = np.linalg.solve(
                _wishart_root(dof, size, rng).mT, np.linalg.cholesky(scatter).mT
            )
            shift = (rng.standard_normal((n_draws, 1, size)) @ cov_factor)[
                :, 0
            ] / np.sqrt(counts.sum() + 1)
            model = Normal(mean + shift, cov_factor.mT @ cov_factor)
        return model

    def _with_prior(self, completed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Combine all patterns' completed cross-products with the prior, and return the mean and scatter matrix."""
        prior_row = np.append(1, self.prior.mean)
        total = completed.sum(axis=-3) + np.outer(prior_row, prior_row)
        mean = total[..., :1, 1:] / total[..., :1, :1]
        return (
            mean[..., 0, :],
            total[..., 1:, 1:]
            - total[..., 1:, :1] @ mean
            + self.prior_rows * self.prior.covariance,
        )


def draw_missing(
    rows: np.ndarray, pattern: int, models: Normal, seeds: np.ndarray
) -> np.ndarray:
    """Return one copy of the rows per stacked model, drawing the pattern's missing values given the observed ones."""
    n_models, size = models.mean.shape
    mean_transform, noise_transform = (
        part[:, 0]
        for part in models.given_the_rest(unpack_patterns(np.array([pattern]), size))
    )
    noise = (
        _seeded_standard_normal(seeds, n_models * size)
        .reshape(len(rows), n_models, size)
        .swapaxes(0, 1)
    )
    return (
        np.column_stack((np.ones(len(rows)), rows)) @ mean_transform
        + noise @ noise_transform
    )[..., 1:]


def _wishart_root(dof: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """Sample triangular factors of standard Wishart matrices with ``dof`` degrees of freedom (Bartlett's method)."""
    row_dof = dof[..., None] - np.arange(size)
    diagonal = np.sqrt(rng.chisquare(np.maximum(row_dof, 1)))[..., None] * np.eye(size)
    return (np.triu(rng.standard_normal(diagonal.shape), 1) + diagonal) * (row_dof > 0)[
        ..., None
    ]


def _seeded_standard_normal(seeds: np.ndarray, n_columns: int) -> np.ndarray:
    """Generate standard normal values that depend only on each row's seed, using SplitMix64 and Box-Muller."""
    bits = (
        seeds.astype(np.uint64)[:, None]
        + np.arange(1, 2 * n_columns + 1, dtype=np.uint64) * 0x9E3779B97F4A7C15
    )
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    uniform = (((bits ^ (bits >> 31)) >> 12) + 0.5) / 2**52
    return np.sqrt(-2 * np.log(uniform[:, :n_columns])) * np.cos(
        2 * np.pi * uniform[:, n_columns:]
    )
