"""Document quality classifier based on a sparse rule ensemble (RuleFit; Friedman and Popescu, 2008).

Shallow gradient-boosted trees are trained on text statistics, and the path to each node becomes a candidate rule.
L1-regularised (lasso) logistic regression fits the rule weights, shrinking most to zero. The remaining rules are
compiled into a single column expression, so scoring is a scan with no Python UDF or shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit, when

from firstdose.llm.rules import (
    MAX_EXAMPLES,
    Examples,
    Rule,
    best_condition,
    required_counts,
    labelled_examples,
)
from firstdose.llm.text_statistics import with_counts

_LEARNING_RATE = 0.2
# Candidate L1 penalties, in units of 1 / sqrt(n_examples).
_PENALTIES = (0.8, 0.4, 0.2, 0.1, 0.05)
_TOLERANCE = 1e-6
_MAX_STEPS = 200_000


@dataclass(frozen=True)
class RuleEnsemble:
    """Logistic model: the log odds are ``intercept`` plus the weights of matching rules. ``print`` lists the terms."""

    intercept: float
    weights: dict[Rule, float]

    @classmethod
    def learn(
        cls, docs: DataFrame, labels: DataFrame, *, max_examples: int = MAX_EXAMPLES
    ) -> RuleEnsemble:
        """Fit the model on at most ``max_examples`` labelled documents, using text features only."""
        return cls.fit(labelled_examples(docs, labels, max_examples))

    @classmethod
    def fit(
        cls, examples: Examples, *, n_trees: int = 30, depth: int = 3, seed: int = 0
    ) -> RuleEnsemble:
        """Generate rules on 75% of the examples, tune the penalty on the rest, and refit the weights on all of them.

        If either class is missing, the model has no rules and predicts the smoothed positive rate.
        """
        if examples.good.all() or not examples.good.any():
            return cls(_prior_log_odds(examples), {})
        train, validation = examples.split(every=4)
        rules = _deduplicate_rules(
            _tree_paths(train, n_trees, depth, np.random.default_rng(seed)), train
        )
        train_groups = _CoverageGroups.of(rules, train)
        validation_groups = _CoverageGroups.of(rules, validation)
        penalty = min(
            _PENALTIES,
            key=lambda candidate: validation_groups.loss(train_groups.lasso(candidate)),
        )
        intercept, *weights = (
            _CoverageGroups.of(rules, examples).lasso(penalty).tolist()
        )
        return cls(
            intercept,
            {
                rule: weight
                for rule, weight in zip(rules, weights, strict=True)
                if weight
            },
        )

    def column(self, counts: Column) -> Column:
        """Return the predicted probability that a document is good, given its ``text_counts`` struct."""
        terms = [
            when(rule.column(counts), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-_balanced_sum([lit(self.intercept), *terms])))

    def scores(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the ``score`` of each full text. Null and empty texts are scored with all counts 0.

        Duplicate rows are preserved, other columns are ignored, and empty input produces empty output.
        """
        counts_df = with_counts(docs, required_counts(self.weights))
        return counts_df.select(
            "document.doc_id", self.column(col("counts")).alias("score")
        )

    def __str__(self) -> str:
        terms = sorted(self.weights.items(), key=lambda term: -abs(term[1]))
        return "\n".join(
            [
                f"{self.intercept:+.3f}",
                *(f"{weight:+.3f} if {rule}" for rule, weight in terms),
            ]
        )


def _tree_paths(
    examples: Examples, n_trees: int, depth: int, rng: np.random.Generator
) -> Iterator[Rule]:
    """Train boosted trees and yield a rule per non-root node. Each tree samples half of the examples and features."""
    log_odds = np.full(len(examples), _prior_log_odds(examples))
    feature_names = list(examples.features)
    for _ in range(n_trees):
        probs = _sigmoid(log_odds)
        residuals = examples.good - probs
        hessians = probs * (1 - probs)
        sample_mask = rng.random(len(examples)) < 0.5
        features = rng.permutation(feature_names)[
            : (len(feature_names) + 1) // 2
        ].tolist()
        stack = [Rule()]
        while stack:
            node = stack.pop()
            covered = node.covers(examples)
            in_bag = covered & sample_mask
            split_features = features if len(node.conditions) < depth else []
            children = _split(
                node,
                examples.where(in_bag),
                residuals[in_bag],
                hessians[in_bag],
                split_features,
            )
            if not children:
                log_odds[covered] += (
                    _LEARNING_RATE
                    * residuals[in_bag].sum()
                    / (hessians[in_bag].sum() + 1)
                )
            stack += children
            yield from children


def _split(
    node: Rule,
    examples: Examples,
    residuals: np.ndarray,
    hessians: np.ndarray,
    features: list[str],
) -> list[Rule]:
    """Return the two children of the split with the highest second-order gain, or none if no gain is positive."""
    total_residual = residuals.sum()
    total_hessian = hessians.sum()

    def gain(child_residual: np.ndarray, child_hessian: np.ndarray) -> np.ndarray:
        sibling_score = (total_residual - child_residual) ** 2 / (
            total_hessian - child_hessian + 1
        )
        return (
            child_residual**2 / (child_hessian + 1)
            + sibling_score
            - total_residual**2 / (total_hessian + 1)
        )

    condition = best_condition(examples, (residuals, hessians), gain, features)
    return (
        [node.narrowed(replace(condition, above=above)) for above in (False, True)]
        if condition
        else []
    )


def _deduplicate_rules(rules: Iterator[Rule], examples: Examples) -> list[Rule]:
    """Deduplicate rules with identical or complementary coverage, keeping the one with the fewest conditions."""
    rules_by_coverage: dict[bytes, Rule] = {}
    for rule in sorted(rules, key=lambda candidate: len(candidate.conditions)):
        covered = rule.covers(examples)
        rules_by_coverage.setdefault(np.packbits(covered ^ covered[0]).tobytes(), rule)
    return list(rules_by_coverage.values())


@dataclass(frozen=True)
class _CoverageGroups:
    """Example counts grouped by the set of matching rules. ``met`` has one row per group and one column per rule."""

    met: np.ndarray
    n_all: np.ndarray
    n_good: np.ndarray

    @classmethod
    def of(cls, rules: Sequence[Rule], examples: Examples) -> _CoverageGroups:
        matches = np.array([rule.covers(examples) for rule in (Rule(), *rules)]).T
        _, first_idx, group_ids = np.unique(
            np.packbits(matches, axis=1), axis=0, return_index=True, return_inverse=True
        )
        return cls(
            matches[first_idx, 1:].astype(float),
            np.bincount(group_ids),
            np.bincount(group_ids, examples.good),
        )

    def loss(self, weights: np.ndarray) -> float:
        """Return the negative log likelihood. ``weights`` holds the intercept followed by the rule weights."""
        log_odds = weights[0] + self.met @ weights[1:]
        return float(self.n_all @ np.logaddexp(0, log_odds) - self.n_good @ log_odds)

    def lasso(self, penalty: float) -> np.ndarray:
        """Fit the intercept and L1-penalised weights using accelerated proximal gradient descent with restarts."""
        n_examples = self.n_all.sum()
        support = self.n_all @ self.met / n_examples
        design = np.column_stack((np.ones(len(self.met)), self.met - support))
        step = (
            4
            * n_examples
            / np.linalg.eigvalsh(design.T @ (self.n_all[:, None] * design))[-1]
        )
        shrinkage = (
            step * penalty / np.sqrt(n_examples) * (np.arange(design.shape[1]) > 0)
        )
        weights = lookahead = np.zeros(design.shape[1])
        momentum = 0
        for _ in range(_MAX_STEPS):
            updated = (
                lookahead
                - step
                * (self.n_all * _sigmoid(design @ lookahead) - self.n_good)
                @ design
                / n_examples
            )
            thresholded = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
            if np.abs(thresholded - lookahead).max() < _TOLERANCE * step:
                return np.concatenate(
                    ([thresholded[0] - support @ thresholded[1:]], thresholded[1:])
                )
            momentum = (
                0
                if (lookahead - thresholded) @ (thresholded - weights) > 0
                else momentum + 1
            )
            weights, lookahead = thresholded, thresholded + momentum / (
                momentum + 3
            ) * (thresholded - weights)
        raise RuntimeError(f"the lasso has not converged after {_MAX_STEPS} steps")


def _prior_log_odds(examples: Examples) -> float:
    return float(np.log((examples.good.sum() + 1) / ((~examples.good).sum() + 1)))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(log_odds / 2))


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum columns pairwise so the expression tree stays shallow even with many terms."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]
