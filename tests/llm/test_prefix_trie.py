"""Tests of the prefix trie against a reference built from tuples of turns. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from collections.abc import Iterable

import pytest
from pyspark.sql.functions import col, greatest, lit

from firstdose.llm.digests import member_digests
from firstdose.llm.prefix_trie import PrefixTrie, number_turns
from firstdose.llm.queries import trie_report
from firstdose.sources.workspace import materialize, create_small_dataframe
from tests.llm.support import generate_text, split_words
from tests.support import to_sorted_tuples

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def digest(ids: Iterable[int]) -> str:
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def group_turns_by_conversation(rows: Iterable[tuple]) -> dict[int, list[tuple]]:
    """Map each non-null conversation ID to its (role, text) pairs in turn order."""
    turns_by_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_id[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_id.items()
    }


def reference_trie_report(conversations: dict[int, list[tuple]]) -> list[tuple]:
    """Compute the expected ``trie_report`` rows in pure Python."""
    members = defaultdict(list)
    children = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in filter(None, members):
        children[node[:-1]].append(node)
    rows = []
    for node, ids in members.items():
        subtree = [prefix for prefix in members if prefix[: len(node)] == node]
        n_leaves = sum(not children[prefix] for prefix in subtree)
        saved_tokens = sum(
            (len(members[prefix]) - 1) * len(split_words(prefix[-1][1]))
            for prefix in subtree
            if prefix
        )
        terminal_digest = digest(
            conv_id for conv_id in ids if len(conversations[conv_id]) == len(node)
        )
        parent = min(members[node[:-1]]) if node else None
        rows.append(
            (
                min(ids),
                len(node),
                parent,
                len(ids),
                len(children[node]),
                n_leaves,
                saved_tokens,
                terminal_digest,
            )
        )
    return sorted(rows, key=lambda row: row[:2])


def make_edge_case_turns() -> list[tuple]:
    """Build turns with branches at every depth, duplicates, nulls, ties and ambiguous role/text concatenations."""
    rng, rows = random.Random(5), []
    replies = [
        ("user", "a b"),
        ("usera", " b"),
        (None, "a\tb c"),
        ("", None),
        ("", ""),
        ("bot", "é"),
    ]
    for conv_id in [*range(-3, 45), 5000, 2**40]:
        shared_prefix_length = rng.choice([0, 1, 3, 4, 8, 9, 31, 32, 33])
        rows += [
            (conv_id, 10 * turn, "user", "the same words")
            for turn in range(shared_prefix_length)
        ]
        for _ in range(rng.choice([0, 0, 1, 2, 5])):
            reply = rng.choice(replies)
            rows += [
                (conv_id, rng.choice([None, 700, 700, 701, 702]), *reply)
            ] * rng.choice([1, 1, 2])
    return [
        *rows,
        (None, 0, "user", "lost"),
        *((conv_id, 0, "user", generate_text(1, 30_000)) for conv_id in (60, 61)),
    ]


@pytest.mark.parametrize(("band_height", "long_above"), [(3, 8), (32, 5_000), (64, 1)])
def test_edge_cases_match_reference_across_band_heights_and_length_thresholds(
    spark, band_height, long_above
):
    extra_cols = {
        name: lit("extra")
        for name in ("depth", "node", "slot", "content", "n_tied", "with.dot")
    }
    turns_df = materialize(
        create_small_dataframe(spark, make_edge_case_turns(), TURNS_SCHEMA)
        .withColumns(extra_cols)
        .repartition(3)
    )
    conv_ids_df = create_small_dataframe(
        spark, [(-7,), (-7,), (60,), (None,)], "conv_id bigint"
    )
    report_df = trie_report(
        PrefixTrie.of(
            turns_df,
            conversations=conv_ids_df,
            band_height=band_height,
            long_above=long_above,
        )
    )
    assert [dtype for _, dtype in report_df.dtypes] == ["bigint"] * 7 + ["string"]
    assert to_sorted_tuples(report_df) == reference_trie_report(
        group_turns_by_conversation(make_edge_case_turns()) | {-7: []}
    )


def test_empty_input_has_no_root_node(spark):
    assert (
        trie_report(
            PrefixTrie.of(create_small_dataframe(spark, [], TURNS_SCHEMA))
        ).count()
        == 0
    )


def test_long_conversation_is_split_into_runs_and_bands(spark):
    session, length = spark.newSession(), 20_000
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    turns_df = session.range(2 * length + 1).selectExpr(
        "id % 2 AS conv_id", "id AS turn", "'' AS role", "'a b' AS text"
    )
    assert (
        number_turns(turns_df).where("conv_id = 1").select("depth").distinct().count()
        == length
    )
    nodes_df = PrefixTrie.of(turns_df).nodes()
    expected_saved_tokens = (
        greatest(lit(length + 1) - greatest("depth", lit(1)), lit(0)) * 2
    )
    is_correct = (
        (col("saved_tokens") == expected_saved_tokens)
        & (col("n_leaves") == 1)
        & (col("conv_id") == 0)
    )
    assert to_sorted_tuples(nodes_df.groupBy(is_correct).count()) == [
        (True, length + 2)
    ]


def test_member_digests_hash_large_groups_in_sorted_order(spark):
    ids = range(-30_000, 90_000, 3)
    members_df = (
        spark.range(ids.start, ids.stop, ids.step)
        .selectExpr("id % 1000 = 0 AS few", "id")
        .repartition(5)
    )
    expected = [
        (group_key, digest(n for n in ids if (n % 1000 == 0) == group_key))
        for group_key in (False, True)
    ]
    assert to_sorted_tuples(member_digests(members_df, "few", "id")) == expected
