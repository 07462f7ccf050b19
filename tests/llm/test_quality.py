"""Tests that text statistics match reference implementations and both quality models generalize to unseen documents."""

from __future__ import annotations

import re
import unicodedata
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from firstdose.llm import queries, rule_ensemble
from firstdose.llm.corpus import read_table
from firstdose.llm.decision_list import DecisionList, learn_rules
from firstdose.llm.rule_ensemble import RuleEnsemble
from firstdose.llm.rules import (
    Condition,
    Examples,
    Rule,
    is_held_out,
    labelled_examples,
)
from firstdose.llm.text_statistics import (
    FEATURES,
    counts_for_features,
    feature,
    with_counts,
)
from firstdose.sources.workspace import create_small_dataframe
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
    split_words,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def reference_base_counts(text: str | None) -> tuple:
    tokens, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    base_failed = len(tokens) < 50 or 100 * len(repeated) > 50 * len(tokens)
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        base_failed,
    )


def reference_features(text: str | None) -> dict[str, float]:
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, _ = (
        reference_base_counts(text)
    )
    char_counts = Counter(text)
    n_lines = sum(bool(split_words(line)) for line in (text or "").split("\n"))
    ratios = {
        "words": (n_words, 1),
        "word_length": (word_chars, n_words),
        "line_length": (n_words, n_lines),
        "distinct_word_share": (len(set(split_words(text))), n_words),
        "repeated_word_share": (n_repeat_words, n_words),
        "repeated_line_share": (n_dup_lines, n_lines),
        "symbols_per_word": (n_symbols, n_words),
        "stops_per_word": (sum(char_counts[char] for char in ".,;:"), n_words),
        "exclamations_per_word": (char_counts["!"] + char_counts["?"], n_words),
        "capital_share": (
            sum(n for c, n in char_counts.items() if unicodedata.category(c) == "Lu"),
            word_chars,
        ),
        "digit_share": (sum(char_counts[digit] for digit in "0123456789"), word_chars),
    }
    return {
        name: numerator / max(denominator, 1)
        for name, (numerator, denominator) in ratios.items()
    }


def make_noisy_examples(seed: int, noise: float) -> Examples:
    """Generate examples labelled bad if both symbols and capitals are high, or if many lines are repeated.

    Each label is flipped with probability ``noise``.
    """
    rng = np.random.default_rng(seed)
    names = ("symbols_per_word", "capital_share", "repeated_line_share", "digit_share")
    symbols, capitals, repeated_lines, _ = values = rng.random((4, 3000))
    is_bad = ((symbols > 0.7) & (capitals > 0.6)) | (repeated_lines > 0.9)
    return Examples(
        dict(zip(names, values, strict=True)), ~is_bad ^ (rng.random(3000) < noise)
    )


def read_held_out_labels(corpus_dir: str) -> dict[int, int]:
    rows = read_rows(corpus_dir, "labels")
    return {
        row["doc_id"]: row["quality"]
        for row in rows
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    }


def test_base_counts_match_reference_on_edge_cases_and_thresholds(spark):
    words = [f"w{n}" for n in range(60)]
    half_repeated = " ".join(words[:15] + words[15:45] + words[:15])
    texts = [
        *(" ".join(words[:n]) for n in (49, 50)),
        half_repeated,
        f"{half_repeated} w15",
        "a a a",
        "a a a a",
    ]
    rows = [*make_edge_case_rows(), *((100 + n, text) for n, text in enumerate(texts))]
    verdicts = DecisionList().verdicts(documents(spark, rows)).collect()
    assert Counter(row[:7] for row in verdicts) == Counter(
        (row[0], *reference_base_counts(row[1])) for row in rows
    )
    reasons = {row.doc_id: row.reason for row in verdicts}
    assert [reasons[n] for n in range(100, 104)] == [
        "too short",
        None,
        None,
        "too repetitive",
    ]


def test_first_matching_rule_applies_and_kept_documents_are_unchanged(spark):
    symbol_rule, uppercase_rule = (
        Rule((Condition(name, True, 0.5),))
        for name in ("symbols_per_word", "capital_share")
    )
    text = generate_text(1, 80)
    uppercase = generate_text(1, 80).upper()
    docs_df = documents(
        spark,
        [
            (1, text),
            (2, uppercase),
            (3, uppercase.replace(" ", "# ")),
            (4, "LOUD"),
            (5, None),
        ],
    )
    model = DecisionList((symbol_rule, uppercase_rule))
    assert [
        (row.kept, row.reason) for row in sorted(model.verdicts(docs_df).collect())
    ] == [
        (True, None),
        (False, "capital_share > 0.5"),
        (False, "symbols_per_word > 0.5"),
        (False, "too short"),
        (False, "too short"),
    ]
    assert model.keep(docs_df).collect() == docs_df.where("doc_id = 1").collect()


def test_sequential_covering_recovers_rules_from_noisy_labels():
    rules = learn_rules(make_noisy_examples(1, noise=0.05))
    holdout = make_noisy_examples(2, noise=0)
    rejected = np.any([rule.covers(holdout) for rule in rules], axis=0)
    assert len(rules) <= 4 and (rejected != holdout.good).mean() > 0.985


def test_sequential_covering_learns_no_rules_from_pure_noise():
    assert learn_rules(make_noisy_examples(3, noise=0.5)) == ()


def test_ensemble_is_sparse_and_accurate():
    model = RuleEnsemble.fit(make_noisy_examples(1, noise=0.05))
    holdout = make_noisy_examples(2, noise=0)
    log_odds = model.intercept + sum(
        weight * rule.covers(holdout) for rule, weight in model.weights.items()
    )
    assert len(model.weights) < 60 and ((log_odds > 0) == holdout.good).mean() > 0.985


def test_lasso_satisfies_kkt_conditions():
    examples = make_noisy_examples(1, noise=0.05)
    penalty = 0.2
    rules = [
        Rule((Condition(name, True, cutoff),))
        for name in examples.features
        for cutoff in (0.3, 0.6, 0.7, 0.9)
    ]
    intercept, *weights = rule_ensemble._CoverageGroups.of(rules, examples).lasso(
        penalty
    )
    coverage = np.array([rule.covers(examples) for rule in rules], float)
    residuals = examples.good - 1 / (1 + np.exp(-intercept - weights @ coverage))
    gradient = coverage @ residuals / np.sqrt(len(examples)) / penalty
    active = np.array(weights) != 0
    assert abs(residuals.mean()) < 1e-5 and 0 < active.sum() < len(rules)
    assert (
        gradient[active] == pytest.approx(np.sign(weights)[active], abs=0.01)
        and max(abs(gradient[~active])) < 1.01
    )


def test_features_scores_and_verdicts_match_reference(spark, odd, larger_sample):
    docs_df, labels_df = (
        read_table(spark, larger_sample, name) for name in ("documents", "labels")
    )
    counts_df = with_counts(
        odd.select("text").union(docs_df.select("text")), counts_for_features(FEATURES)
    )
    for text, *actual in counts_df.select(
        "document.text", *(feature(col("counts"), f) for f in FEATURES)
    ).collect():
        assert dict(zip(FEATURES, actual, strict=True)) == reference_features(text)

    def matches(rule: Rule, values: dict[str, float]) -> bool:
        return all(
            (values[cond.feature] > cond.threshold) == cond.above
            for cond in rule.conditions
        )

    decision_list = DecisionList.learn(docs_df, labels_df)
    model = RuleEnsemble.learn(docs_df, labels_df)
    kept = dict(decision_list.verdicts(docs_df).select("doc_id", "kept").collect())
    scores = dict(model.scores(docs_df).collect())
    assert decision_list.rules and model.weights
    for row in read_rows(larger_sample):
        values = reference_features(row["text"])
        rejected = reference_base_counts(row["text"])[-1] or any(
            matches(rule, values) for rule in decision_list.rules
        )
        log_odds = model.intercept + sum(
            weight for rule, weight in model.weights.items() if matches(rule, values)
        )
        assert kept[row["doc_id"]] != rejected and scores[
            row["doc_id"]
        ] == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_lasso_raises_if_not_converged(monkeypatch):
    monkeypatch.setattr(rule_ensemble, "_MAX_STEPS", 2)
    with pytest.raises(RuntimeError, match="converged"):
        RuleEnsemble.fit(make_noisy_examples(1, noise=0.05))


def test_compiled_rule_scores_match_weights_on_edge_cases(odd):
    min_words_rule = Rule((Condition("words", True, 69.5),))
    model = RuleEnsemble(
        -1.0,
        {
            min_words_rule: 3.0,
            min_words_rule.narrowed(Condition("words", False, 200.0)): -0.5,
        },
    )
    log_odds = {
        n: -1
        + 3 * (len(split_words(t)) >= 70)
        - 0.5 * (70 <= len(split_words(t)) <= 200)
        for n, t, _ in make_edge_case_rows()
    }
    scores = model.scores(odd).collect()
    assert len(scores) == len(make_edge_case_rows())
    assert dict(scores) == pytest.approx(
        {n: 1 / (1 + np.exp(-value)) for n, value in log_odds.items()}
    )


def test_training_sample_is_bounded_and_skips_unusable_labels(spark, odd):
    labels_df = create_small_dataframe(
        spark,
        [(1, 1), (2, 0), (5, None), (8, 1), (8, 0), (None, 1), (999, 0)],
        LABELS_SCHEMA,
    )
    assert sorted(labelled_examples(odd, labels_df, 100).good) == [False, False, True]
    assert len(labelled_examples(odd, labels_df, 2)) == 2


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0)], [(1, 1), (8, 0)]])
def test_too_few_labels_fall_back_to_base_rules_and_constant_score(spark, odd, labels):
    labels = create_small_dataframe(spark, labels, LABELS_SCHEMA)
    assert DecisionList.learn(odd, labels).rules == ()
    (score,) = {
        row.score for row in RuleEnsemble.learn(odd, labels).scores(odd).collect()
    }
    assert 0 < score < 1


def test_empty_input_returns_no_rows(spark, no_documents):
    labels_df = create_small_dataframe(spark, [(1, 1)], LABELS_SCHEMA)
    assert (
        DecisionList.learn(no_documents, labels_df).verdicts(no_documents).count() == 0
    )
    assert RuleEnsemble.learn(no_documents, labels_df).scores(no_documents).count() == 0


def test_verdicts_use_full_text_counts_and_match_held_out_labels(spark, larger_sample):
    verdicts = queries.quality_verdicts(spark, larger_sample).collect()
    labels = read_held_out_labels(larger_sample)
    expected = {
        (row["doc_id"], *reference_base_counts(row["text"]))
        for row in read_rows(larger_sample)
    }
    assert {row[:7] for row in verdicts} == expected
    assert not any(row.kept and row.base_failed for row in verdicts)
    eval_rows = [
        row for row in verdicts if row.doc_id in labels and not row.base_failed
    ]
    accuracy = np.mean([row.kept == labels[row.doc_id] for row in eval_rows])
    assert accuracy >= 0.95 and accuracy > np.mean(
        [labels[row.doc_id] for row in eval_rows]
    )


def test_scores_match_held_out_labels_without_leakage(spark, larger_sample, tmp_path):
    scores = sorted(queries.quality_scores(spark, larger_sample).collect())
    labels = read_held_out_labels(larger_sample)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scores
    )
    eval_rows = [row for row in scores if row.doc_id in labels]
    assert (
        np.mean(
            [row.held_out and row.predicted == labels[row.doc_id] for row in eval_rows]
        )
        >= 0.95
    )
    flipped_label = (
        when(is_held_out(), 1 - col("quality"))
        .otherwise(col("quality"))
        .alias("quality")
    )
    for name, column in (("labels", flipped_label), ("documents", "text")):
        read_table(spark, larger_sample, name).select("doc_id", column).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert sorted(queries.quality_scores(spark, str(tmp_path)).collect()) == scores
