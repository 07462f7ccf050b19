"""A hierarchical Gray-order index that finds all pairs of 64-bit fingerprints within a small Hamming distance.

When sorted by Gray rank, adjacent fingerprints share most of their leading bits. Consecutive fingerprints are grouped
into pages, consecutive pages into nodes, and so on up to a root. Each node stores a ``mask`` of the bits common to all
its fingerprints and the ``pattern`` of those bits, so masks only grow with depth. The search traverses node pairs
top-down. Once two nodes differ in more bits than allowed, all fingerprint pairs in their subtrees are pruned.

A single sort order would prune poorly, because the differences may all be in the leading bits. The bits are therefore
split into blocks, with one tree for each combination of leading blocks that leaves ``max_distance`` trailing blocks.
Two matching fingerprints agree on all ``lead`` bits of at least one tree, so each tree requires those bits to be equal.

Pages have a fixed size, so a dense cluster of similar fingerprints produces more page pairs, never a larger task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_or,
    bitwise_not,
    col,
    collect_list,
    element_at,
    expr,
    inline,
    lit,
    max_by,
    min_by,
    shiftrightunsigned,
    sort_array,
    struct,
)

from firstdose.llm.batches import lengths_to_offsets
from firstdose.llm.offsets import with_offsets
from firstdose.sources.workspace import materialize, ship_package

PAGE_SIZE = 256
FAN_OUT = 16
LEADING_BLOCKS = 2

_FAN_OUT_IN_PAGE = 4
_PAGE_PAIRS_PER_BATCH = 32
_SIGN_BIT = -(1 << 63)


@dataclass(frozen=True)
class GrayIndex:
    """The materialized leaf ``pages`` of all trees. Each tree has ``height`` levels of nodes above its pages."""

    pages: DataFrame
    height: int
    max_distance: int

    @classmethod
    def build(cls, fingerprints: DataFrame, max_distance: int) -> GrayIndex:
        """Build the index from a materialized DataFrame of distinct, non-null ``fingerprint`` values."""
        if not 0 <= max_distance <= 64 - LEADING_BLOCKS:
            raise ValueError(
                f"max_distance must lie between 0 and {64 - LEADING_BLOCKS}"
            )
        n_fingerprints = max(fingerprints.count(), 1)
        ranked = fingerprints.select(
            "fingerprint", inline(array(*_bit_permutations(max_distance)))
        )
        for shift in (1, 2, 4, 8, 16, 32):
            ranked = ranked.withColumn(
                "rank", col("rank").bitwiseXOR(shiftrightunsigned("rank", shift))
            )
        indexed = with_offsets(
            ranked, ["lead", col("rank").bitwiseXOR(lit(_SIGN_BIT))], place=lit(1)
        )
        pages = indexed.groupBy(
            "lead", expr(f"place % {n_fingerprints} DIV {PAGE_SIZE}").alias("page")
        ).agg(
            sort_array(collect_list(struct("place", "fingerprint")))[
                "fingerprint"
            ].alias("members"),
            bit_and("fingerprint").alias("set_in_all"),
            bit_or("fingerprint").alias("set_in_any"),
        )
        pages = pages.withColumns(
            {"first": element_at("members", 1), "last": element_at("members", -1)}
        )
        height = 0
        while PAGE_SIZE * FAN_OUT**height < n_fingerprints:
            height += 1
        return cls(materialize(pages), height, max_distance)

    def nodes(self, level: int) -> DataFrame:
        """Return the nodes ``level`` levels above the pages.

        The columns are ``lead``, ``node``, ``mask``, ``pattern``, ``first`` and ``last``.
        """
        return self.pages.groupBy(
            "lead", expr(f"page DIV {FAN_OUT**level}").alias("node")
        ).agg(
            bitwise_not(bit_and("set_in_all").bitwiseXOR(bit_or("set_in_any"))).alias(
                "mask"
            ),
            bit_and("set_in_all").alias("pattern"),
            min_by("first", "page").alias("first"),
            max_by("last", "page").alias("last"),
        )

    def page_pairs(self) -> DataFrame:
        """Return each tree's candidate page pairs (``one``, ``other``), including every page paired with itself."""
        pairs = self.nodes(self.height).selectExpr(
            "lead", "node AS one", "node AS other"
        )
        same_prefix = (
            "a.node = b.node OR (a.node < b.node AND (a.last ^ b.first) & lead = 0)"
        )
        min_distance = expr("bit_count((a.pattern ^ b.pattern) & a.mask & b.mask)")
        for level in reversed(range(self.height)):
            children = self.nodes(level).selectExpr(
                "lead", f"node DIV {FAN_OUT}", "struct(*)"
            )
            pairs = pairs.join(children.toDF("lead", "one", "a"), ["lead", "one"])
            pairs = pairs.join(children.toDF("lead", "other", "b"), ["lead", "other"])
            pairs = pairs.where(same_prefix).where(min_distance <= self.max_distance)
            pairs = pairs.selectExpr("lead", "a.node AS one", "b.node AS other")
        return pairs

    def links(self) -> DataFrame:
        """Return fingerprint edges (``one``, ``other``) with the same connected components as all matching pairs.

        Each task reduces its matching pairs to a spanning forest, so a dense cluster yields few edges.
        """
        ship_package(self.pages.sparkSession)
        pairs = self.page_pairs()
        for side in ("one", "other"):
            members = self.pages.selectExpr(
                "lead", f"page AS {side}", f"members AS {side}_members"
            )
            pairs = pairs.join(members.hint("merge"), ["lead", side])
        search = partial(_search_pages, max_distance=self.max_distance)
        return pairs.mapInArrow(
            lambda batches: search(batches), "one bigint, other bigint"
        )


def _bit_permutations(max_distance: int) -> Iterator[Column]:
    """Yield each tree's ``lead`` bit mask and, as ``rank``, the fingerprint with those bits moved to the front."""
    n_blocks = max_distance + LEADING_BLOCKS
    blocks = [
        range(64 * block // n_blocks, 64 * (block + 1) // n_blocks)
        for block in reversed(range(n_blocks))
    ]
    for leading_blocks in combinations(blocks, LEADING_BLOCKS):
        permuted_sql = "0L"
        for block in (
            *leading_blocks,
            *(block for block in blocks if block not in leading_blocks),
        ):
            block_sql = f"shiftrightunsigned(fingerprint, {block.start}) & {(1 << len(block)) - 1}L"
            permuted_sql = f"shiftleft({permuted_sql}, {len(block)}) | ({block_sql})"
        prefix_mask = np.uint64(
            sum(1 << bit for block in leading_blocks for bit in block)
        ).view(np.int64)
        yield struct(
            lit(int(prefix_mask)).cast("bigint").alias("lead"),
            expr(permuted_sql).alias("rank"),
        )


def _search_pages(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Continue the traversal within each page pair, down to individual fingerprints."""
    a_child, b_child = np.divmod(np.arange(_FAN_OUT_IN_PAGE**2), _FAN_OUT_IN_PAGE)
    for batch in batches:
        for offset in range(0, batch.num_rows, _PAGE_PAIRS_PER_BATCH):
            pairs = batch.slice(offset, _PAGE_PAIRS_PER_BATCH)
            prefix_masks = pairs["lead"].to_numpy().view(np.uint64)
            a_levels = _levels(pairs["one_members"])
            b_levels = _levels(pairs["other_members"])
            a = b = np.arange(pairs.num_rows)
            for depth, ((a_mask, a_pattern), (b_mask, b_pattern)) in enumerate(
                zip(a_levels, b_levels, strict=True), 1
            ):
                a = (a[:, None] * _FAN_OUT_IN_PAGE + a_child).ravel()
                b = (b[:, None] * _FAN_OUT_IN_PAGE + b_child).ravel()
                diff_bits = (a_pattern[a] ^ b_pattern[b]) & a_mask[a] & b_mask[b]
                same_prefix = (
                    diff_bits & prefix_masks[a // _FAN_OUT_IN_PAGE**depth] == 0
                )
                is_candidate = same_prefix & (
                    np.bitwise_count(diff_bits) <= max_distance
                )
                a, b = a[is_candidate], b[is_candidate]
            yield _build_spanning_forest(
                a_pattern[a].view(np.int64), b_pattern[b].view(np.int64)
            )


def _levels(pages: pa.Array) -> Sequence[tuple[np.ndarray, np.ndarray]]:
    """Return the masks and patterns of in-page nodes, top level first. Short pages are padded with their last value."""
    offsets = lengths_to_offsets(pc.list_value_length(pages).to_numpy())
    indices = np.minimum(
        offsets[:-1, None] + np.arange(PAGE_SIZE), offsets[1:, None] - 1
    )
    set_in_all = set_in_any = (
        pages.flatten().to_numpy().view(np.uint64)[indices.ravel()]
    )
    levels = []
    while len(set_in_all) > len(pages):
        levels.append((~(set_in_all ^ set_in_any), set_in_all))
        set_in_all = np.bitwise_and.reduce(
            set_in_all.reshape(-1, _FAN_OUT_IN_PAGE), axis=1
        )
        set_in_any = np.bitwise_or.reduce(
            set_in_any.reshape(-1, _FAN_OUT_IN_PAGE), axis=1
        )
    return levels[::-1]


def _build_spanning_forest(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Link each fingerprint to the smallest fingerprint in its connected component."""
    is_distinct = src != dst
    vertices, endpoints = np.unique(
        np.concatenate((src[is_distinct], dst[is_distinct])), return_inverse=True
    )
    a, b = endpoints.reshape(2, -1)
    root = np.arange(len(vertices))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    is_non_root = vertices != vertices[root]
    return pa.record_batch(
        {"one": vertices[is_non_root], "other": vertices[root][is_non_root]}
    )
