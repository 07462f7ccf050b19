"""Test that a source mix meets its targets overall and in each sliding window, regardless of partitioning."""

from __future__ import annotations

from collections import Counter
from itertools import cycle

import pytest

from firstdose.llm import queries
from firstdose.llm.mixing import plan_mix
from firstdose.operators.joins import ROWS_PER_SALT_BUCKET
from firstdose.sources import workspace
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
    split_words,
)
from tests.support import assert_tables_equal


def compute_redistributed_targets(source_sizes: Counter) -> dict:
    """Assign weights 1, 2, 3 cyclically, cap each target at three times its source size and redistribute the excess."""
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, capped_targets = dict(zip(sorted_sources, cycle((1, 2, 3)))), {}
    while True:
        remaining_words = source_sizes.total() - sum(capped_targets.values())
        targets = {
            source: remaining_words * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        newly_capped = {
            source: 3 * source_sizes[source]
            for source in targets
            if targets[source] > 3 * source_sizes[source]
        }
        if not newly_capped:
            return targets | capped_targets
        capped_targets |= newly_capped
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in newly_capped
        }


def assert_meets_targets(report: list, rows: list[tuple]) -> None:
    source_sizes, sampled_words = Counter(), Counter()
    for _, text, source in rows:
        source_sizes[source] += len(split_words(text))
    targets = compute_redistributed_targets(source_sizes)
    assert Counter((row.doc_id, row.size) for row in report) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    for row in report:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=0.501)


@pytest.fixture(scope="module")
def three_sources(spark):
    sources = ["big"] * 300 + ["middle"] * 100 + ["small"] * 40 + ["unwanted"] * 10
    docs = documents(
        spark,
        [
            (doc_id, generate_text(doc_id, 20), source)
            for doc_id, source in enumerate(sources)
        ],
    )
    return docs, plan_mix(docs, {"big": 5, "middle": 3, "small": 2}, block_words=10)


def test_query_meets_target_word_counts(spark, sample):
    rows = [(row["doc_id"], row["text"], row["source"]) for row in read_rows(sample)]
    assert_meets_targets(queries.source_mix(spark, sample).collect(), rows)


def test_edge_case_mix_is_independent_of_partitioning_and_join_strategy(
    odd, monkeypatch
):
    mix = plan_mix(odd, (1, 2, 3), block_words=64)
    report = mix.report().toArrow()
    mixed_df = mix.documents(odd)
    assert_meets_targets(mix.report().collect(), make_edge_case_rows())
    assert mixed_df.columns == odd.columns
    assert mixed_df.where("doc_id = 8").count() == 2 * 3
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", 0)
    repartitioned_mix = plan_mix(odd.repartition(5, "text"), (1, 2, 3), block_words=64)
    assert_tables_equal(repartitioned_mix.report(), report)
    assert repartitioned_mix.documents(odd).collect() == mixed_df.collect()


def test_every_window_of_slots_approximates_source_weights(three_sources):
    pieces = three_sources[1].pieces().collect()
    slot_sizes = Counter()
    for piece in pieces:
        slot_sizes[piece.slot, piece.source] += piece.length
    assert (
        set(slot_sizes.values()) == {10}
        and len({slot for slot, _ in slot_sizes}) == len(slot_sizes) == 900
    )
    schedule = [source for _, source in sorted(slot_sizes)]
    for start in range(800):
        window_counts = Counter(schedule[start : start + 100])
        assert window_counts == pytest.approx(
            {"big": 50, "middle": 30, "small": 20}, abs=4
        )


def test_documents_are_intact_interleaved_and_evenly_upsampled(three_sources):
    docs, mix = three_sources
    mixed_rows = mix.documents(docs).collect()
    assert all(row.text == generate_text(row.doc_id, 20) for row in mixed_rows)
    assert Counter(row.source for row in mixed_rows) == {
        "big": 225,
        "middle": 135,
        "small": 90,
    }
    assert Counter(row.source for row in mixed_rows[:50]) == pytest.approx(
        {"big": 25, "middle": 15, "small": 10}, abs=2
    )
    small_doc_ids = [row.doc_id for row in mixed_rows if row.source == "small"]
    assert (
        sorted(small_doc_ids[:40])
        == sorted(small_doc_ids[40:80])
        != small_doc_ids[:40]
        != small_doc_ids[40:80]
    )


def test_heavily_duplicated_rows_count_as_separate_documents(spark):
    n_copies = 2 * ROWS_PER_SALT_BUCKET
    docs = documents(
        spark,
        [(-1, "the same", "copied")] * n_copies
        + [(doc_id, f"text {doc_id}") for doc_id in range(n_copies)],
    )
    mixed_df = plan_mix(docs, {"copied": 3, "web": 1}).documents(docs)
    doc_counts = Counter(row.doc_id for row in mixed_df.select("doc_id").collect())
    assert doc_counts.pop(-1) == 3 * n_copies // 2
    assert list(doc_counts.values()) == [1] * (n_copies // 2)


def test_empty_input_returns_empty_mix(no_documents):
    mix = plan_mix(no_documents, (1, 2, 3))
    assert mix.report().count() == mix.documents(no_documents).count() == 0


def test_rejects_negative_weights(odd):
    with pytest.raises(ValueError, match="negative"):
        plan_mix(odd, {"web": -1})
