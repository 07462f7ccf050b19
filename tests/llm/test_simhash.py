"""Tests of SimHash fingerprints, the Gray-order index and connected components against brute-force references."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from firstdose.llm import queries
from firstdose.llm.components import connected_components
from firstdose.llm.gray_index import GrayIndex
from firstdose.llm.simhash import drop_near_duplicates, near_duplicate_groups
from firstdose.sources.workspace import materialize, create_small_dataframe
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
    split_words,
)


def reference_simhash(text: str | None) -> int:
    tokens = [word.encode().lower() for word in split_words(text)]
    shingle_starts = range(max(len(tokens) - 2, 1)) if tokens else ()
    hashes = np.array(
        [xxh64_intdigest(b" ".join(tokens[n : n + 3]), 42) for n in shingle_starts],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_component_roots(vertices, edges) -> dict:
    """Map each vertex to the smallest vertex in its connected component, using union-find."""
    parent = {vertex: vertex for vertex in vertices}

    def find_root(vertex):
        while parent[vertex] != vertex:
            parent[vertex] = vertex = parent[parent[vertex]]
        return vertex

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {vertex: find_root(vertex) for vertex in vertices}


def find_near_duplicate_pairs(fingerprints: np.ndarray, max_distance: int):
    for i, fingerprint in enumerate(fingerprints):
        for j in np.flatnonzero(
            np.bitwise_count(fingerprints[:i] ^ fingerprint) <= max_distance
        ):
            yield i, j


@pytest.mark.parametrize("max_distance", [1, 3])
def test_index_preserves_connectivity_and_prunes_most_page_pairs(spark, max_distance):
    rng = random.Random(max_distance)

    def flip_bits(value: int, max_flips: int, bits: range = range(64)) -> int:
        return value ^ sum(
            1 << bit for bit in rng.sample(bits, rng.randint(1, max_flips))
        )

    originals = [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4000))]
    cluster = [flip_bits(originals[5], 7, range(20, 64)) for _ in range(4000)]
    fingerprints = np.unique(
        np.array(
            [*originals, *(flip_bits(value, 4) for value in originals), *cluster],
            np.uint64,
        )
    )
    signed = fingerprints.view(np.int64).tolist()
    index = GrayIndex.build(
        materialize(create_small_dataframe(spark, zip(signed), "fingerprint bigint")),
        max_distance,
    )
    expected = find_component_roots(
        signed,
        (
            (signed[a], signed[b])
            for a, b in find_near_duplicate_pairs(fingerprints, max_distance)
        ),
    )
    assert find_component_roots(signed, index.links().collect()) == expected
    assert index.height == 2 and index.page_pairs().count() < 4 * index.pages.count()


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, n) for n in range(1000, 13000)),
        (-1, -2),
        (-2, -1),
    ]
    actual_df = connected_components(
        create_small_dataframe(
            spark, [*edges, (-5, -5), (7, None)], "a bigint, b bigint"
        )
    )
    assert dict(actual_df.collect()) == find_component_roots(
        {vertex for edge in edges for vertex in edge}, edges
    )


def assert_matches_brute_force(spark, corpus_dir: str) -> list[tuple]:
    rows = read_rows(corpus_dir)
    ids = [row["doc_id"] for row in rows]
    fingerprints = np.array([reference_simhash(row["text"]) for row in rows], np.uint64)
    roots = find_component_roots(
        ids, ((ids[a], ids[b]) for a, b in find_near_duplicate_pairs(fingerprints, 3))
    )
    sizes = Counter(roots.values())
    expected = [
        (n, f"{value:016x}", roots[n], sizes[roots[n]])
        for n, value in zip(ids, fingerprints, strict=True)
    ]
    assert sorted(queries.simhash_groups(spark, corpus_dir).collect()) == sorted(
        expected
    )
    return expected


def test_simhash_groups_query_matches_brute_force_on_sample(spark, larger_sample):
    assert any(
        size > 1 for *_, size in assert_matches_brute_force(spark, larger_sample)
    )


def test_simhash_groups_query_links_small_edits_transitively(spark, tmp_path):
    versions = [
        " ".join(split_words(generate_text(seed, 500))[start:])
        for seed in range(5)
        for start in range(0, 120, 2)
    ]
    documents(spark, list(enumerate(versions))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    _, fingerprints, components, _ = zip(
        *assert_matches_brute_force(spark, str(tmp_path)), strict=True
    )
    assert 3 * len(set(components)) < len(set(fingerprints))


def test_assigns_fingerprint_and_group_to_each_edge_case_row(odd):
    component_by_id = {3: 2, 4: 2, 9: 1}
    expected = Counter(
        (n, reference_simhash(text), component_by_id.get(n, n))
        for n, text, _ in make_edge_case_rows()
    )
    actual = near_duplicate_groups(odd).collect()
    assert (
        Counter(
            (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
        )
        == expected
    )


def test_deduplication_keeps_one_unmodified_document_per_group(spark):
    docs_df = documents(
        spark,
        [
            *make_edge_case_rows(),
            (20, generate_text(7, 40_000) + " one more line"),
            (None, generate_text(1, 200)),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [1, 2, 5, 6, 7, 8, -10, None, 2**40]
    )
    assert deduped_df.columns == docs_df.columns and set(deduped_df.collect()) <= set(
        docs_df.collect()
    )


def test_empty_input_returns_no_groups(no_documents):
    assert (
        near_duplicate_groups(no_documents).count()
        == drop_near_duplicates(no_documents).count()
        == 0
    )
