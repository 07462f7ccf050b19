"""Quality filtering with two fixed base rules followed by a decision list learned by sequential covering.

Each rule is grown one condition at a time on two thirds of the examples and pruned on the remaining third. It is
accepted if it reduces the description length of the labels by more than its own length (Cohen, 1995), and the examples
it covers are then removed. The list compiles to one ``CASE WHEN``, so filtering is a scan without Python or a shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from firstdose.llm.rules import (
    MAX_EXAMPLES,
    Examples,
    Rule,
    best_condition,
    required_counts,
    labelled_examples,
)
from firstdose.llm.text_statistics import with_counts

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class BaseRules:
    """Quality thresholds that every document must meet, regardless of the labels."""

    min_words: int = 50
    max_repeated_percent: int = 50

    def reason(self, counts: Column) -> Column:
        """Return the rejection reason for a ``text_counts`` struct, or null if it passes."""
        is_repetitive = (
            100 * counts["n_repeat_words"]
            > self.max_repeated_percent * counts["n_words"]
        )
        return when(counts["n_words"] < self.min_words, "too short").when(
            is_repetitive, "too repetitive"
        )


@dataclass(frozen=True)
class DecisionList:
    """Document rejection rules in evaluation order. Use ``print`` to display them."""

    rules: tuple[Rule, ...] = ()
    base: BaseRules = BaseRules()

    @classmethod
    def learn(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        *,
        base: BaseRules = BaseRules(),
        max_examples: int = MAX_EXAMPLES,
    ) -> DecisionList:
        """Take up to ``max_examples`` labelled documents and learn rules from those that pass the base rules.

        If there are no labels or only one class, no rules are learned and only the base rules apply.
        """
        examples = labelled_examples(
            docs_df,
            labels_df,
            max_examples,
            lambda counts: base.reason(counts).isNull(),
        )
        return cls(learn_rules(examples), base)

    def reason(self, counts: Column) -> Column:
        """Return a description of the first rule that rejects a ``text_counts`` struct, or null if none does."""
        rejection_reason = self.base.reason(counts)
        for rule in self.rules:
            rejection_reason = rejection_reason.when(rule.column(counts), str(rule))
        return rejection_reason

    def verdicts(self, docs_df: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, ``BASE_COUNTS``, ``base_failed``, ``kept`` and rejection ``reason``.

        Counts cover the full text. Null and empty texts are rejected as too short. Duplicate rows are preserved.
        Other columns are ignored regardless of name, and empty input produces empty output.
        """
        counts = col("counts")
        return with_counts(
            docs_df, {*BASE_COUNTS, *required_counts(self.rules)}
        ).select(
            "document.doc_id",
            *(counts[name].alias(name) for name in BASE_COUNTS),
            self.base.reason(counts).isNotNull().alias("base_failed"),
            self.reason(counts).isNull().alias("kept"),
            self.reason(counts).alias("reason"),
        )

    def keep(self, docs_df: DataFrame) -> DataFrame:
        """Return the documents that no rule rejects, preserving all columns."""
        counts_df = with_counts(
            docs_df, {"n_repeat_words", *required_counts(self.rules)}
        )
        return counts_df.where(self.reason(col("counts")).isNull()).select("document.*")

    def __str__(self) -> str:
        return "\n".join(
            [
                f"reject unless {self.base}",
                *(f"reject if {rule}" for rule in self.rules),
                "else keep",
            ]
        )


def learn_rules(examples: Examples) -> tuple[Rule, ...]:
    """Learn rejection rules one at a time on the uncovered examples, until a candidate fails the acceptance test."""
    rules = []
    while True:
        grow_set, prune_set = examples.split(every=3)
        rule = _prune_rule(_grow_rule(grow_set), prune_set)
        if not _should_accept_rule(rule, examples):
            return tuple(rules)
        rules.append(rule)
        examples = examples.where(~rule.covers(examples))


def _grow_rule(examples: Examples) -> Rule:
    """Greedily add conditions by information gain until the rule covers no good examples or no gain is possible."""
    rule = Rule()
    while examples.good.any() and not examples.good.all():
        bad_fraction = 1 - examples.good.mean()

        def information_gain(
            n_bad: np.ndarray, n_good: np.ndarray, prior: float = bad_fraction
        ) -> np.ndarray:
            return n_bad * np.log2(np.maximum(n_bad, 1) / (n_bad + n_good) / prior)

        condition = best_condition(
            examples,
            (~examples.good, examples.good),
            information_gain,
            examples.features,
        )
        if condition is None:
            break
        rule = rule.narrowed(condition)
        examples = examples.where(rule.covers(examples))
    return rule


def _prune_rule(rule: Rule, examples: Examples) -> Rule:
    """Return the shortest prefix of the rule that minimizes errors on the held-out examples."""

    def count_errors(candidate: Rule) -> int:
        return int((candidate.covers(examples) == examples.good).sum())

    prefixes = (
        Rule(rule.conditions[:length]) for length in range(1, len(rule.conditions) + 1)
    )
    return min(prefixes, key=count_errors, default=rule)


def _should_accept_rule(rule: Rule, examples: Examples) -> bool:
    """Return whether the rule covers mostly bad examples and saves more label bits than it costs to encode."""
    covered = rule.covers(examples)
    if not rule.conditions or 2 * examples.good[covered].sum() >= covered.sum():
        return False
    bits_saved = (
        _label_description_length(examples.good)
        - _label_description_length(examples.good[covered])
        - _label_description_length(examples.good[~covered])
    )
    return bits_saved > len(rule.conditions) * math.log2(
        2 * len(examples.features) * len(examples)
    )


def _label_description_length(labels: np.ndarray) -> float:
    return -sum(
        count * math.log2(count / len(labels))
        for count in (int(labels.sum()), int((~labels).sum()))
        if count
    )
