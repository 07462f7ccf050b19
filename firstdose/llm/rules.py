"""Threshold rules and bounded sampling of training data, shared by the two quality models."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64

from firstdose.llm.text_statistics import (
    FEATURES,
    counts_for_features,
    feature,
    with_counts,
)

MAX_EXAMPLES = 20_000


@dataclass(frozen=True, order=True)
class Condition:
    """A threshold predicate: ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, values: Column | np.ndarray) -> Column | np.ndarray:
        """Evaluate the condition on a Spark column or NumPy array of feature values."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions. An empty rule matches everything."""

    conditions: tuple[Condition, ...] = ()

    def narrowed(self, condition: Condition) -> Rule:
        """Return a new rule with ``condition`` appended."""
        return Rule((*self.conditions, condition))

    def covers(self, examples: Examples) -> np.ndarray:
        """Return a boolean mask of the examples that match the rule."""
        masks = (
            condition.holds(examples.features[condition.feature])
            for condition in self.conditions
        )
        return reduce(np.logical_and, masks, np.ones(len(examples), bool))

    def column(self, counts: Column) -> Column:
        """Return a boolean column indicating whether a ``text_counts`` struct matches the rule."""
        predicates = (
            condition.holds(feature(counts, condition.feature))
            for condition in self.conditions
        )
        return reduce(lambda acc, predicate: acc & predicate, predicates, lit(True))

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions)) or "always"


def required_counts(rules: Iterable[Rule]) -> set[str]:
    """Return the names of the counts needed to evaluate ``rules``."""
    return counts_for_features(
        condition.feature for rule in rules for condition in rule.conditions
    )


@dataclass(frozen=True)
class Examples:
    """Labelled documents in shuffled order, stored as one array per feature and the boolean label array ``good``."""

    features: dict[str, np.ndarray]
    good: np.ndarray

    def __len__(self) -> int:
        return len(self.good)

    def where(self, mask: np.ndarray) -> Examples:
        """Return the examples selected by ``mask``."""
        return Examples(
            {name: values[mask] for name, values in self.features.items()},
            self.good[mask],
        )

    def split(self, every: int) -> tuple[Examples, Examples]:
        """Return a stratified (train, holdout) split that holds out one in ``every`` examples of each class."""
        holdout_mask = (
            np.where(self.good, np.cumsum(self.good), np.cumsum(~self.good)) % every
            == 0
        )
        return self.where(~holdout_mask), self.where(holdout_mask)


def is_held_out(doc_id: Column | str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout set reserved for model evaluation."""
    id_column = col(doc_id) if isinstance(doc_id, str) else doc_id
    return coalesce(crc32(id_column.cast("string")) % 5 == 0, lit(False))


def labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int,
    eligible: Callable[[Column], Column] | None = None,
) -> Examples:
    """Collect features for at most ``max_examples`` documents whose ``quality`` in ``labels`` is 0 or 1.

    Sampling is by id hash and bounds both the broadcast and the collect. Null ids and labels are skipped. Duplicate
    ids are counted once, with their lowest label. ``eligible`` is an optional filter on a document's counts.
    """
    valid_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    matched_labels = valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sample = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    counts_df = with_counts(
        docs.select("doc_id", "text").join(broadcast(sample), "doc_id"),
        counts_for_features(FEATURES),
    )
    counts_df = counts_df.groupBy("document.doc_id", "document.quality").agg(
        F.min("counts").alias("counts")
    )
    if eligible is not None:
        counts_df = counts_df.where(eligible(col("counts")))
    feature_cols = (feature(col("counts"), name) for name in FEATURES)
    rows = sorted(
        counts_df.select(xxhash64("doc_id"), "quality", *feature_cols).collect()
    )
    matrix = np.array([row[1:] for row in rows], float).reshape(
        len(rows), 1 + len(FEATURES)
    )
    return Examples(
        dict(zip(FEATURES, matrix[:, 1:].T.copy(), strict=True)), matrix[:, 0] == 1
    )


def best_condition(
    examples: Examples,
    stats: Sequence[np.ndarray],
    score_fn: Callable[..., np.ndarray],
    features: Iterable[str],
) -> Condition | None:
    """Return the condition with the highest positive score, or None if no score is positive.

    ``score_fn`` receives the sum of each array in ``stats`` over the matching examples. Candidate thresholds are the
    midpoints between adjacent values. Ties are broken by the widest relative margin between those values, since a new
    document is least likely to cross it.
    """
    best, best_rank = None, (0.0, np.inf)
    for name in features:
        order = np.argsort(examples.features[name], kind="stable")
        values = examples.features[name][order]
        split_indices = np.flatnonzero(values[:-1] < values[1:])
        if not len(split_indices):
            continue
        left_sums = [np.cumsum(stat[order])[split_indices] for stat in stats]
        right_sums = [
            stat.sum() - left_sum
            for stat, left_sum in zip(stats, left_sums, strict=True)
        ]
        for above, sums in ((True, right_sums), (False, left_sums)):
            scores = np.round(score_fn(*sums), 9)
            low, high = values[split_indices[scores.argmax()] :][:2]
            rank = (scores.max(), (high - low) / (abs(high) + abs(low)))
            if rank > best_rank:
                best = Condition(name, above, float((low + high) / 2))
                best_rank = rank
    return best
