"""Build a trie of shared conversation prefixes and measure the savings from deduplicating them.

A node is a prefix of turns, keyed by a SHA-256 hash truncated to 128 bits, so equal prefixes are grouped by an
aggregation and the trie is never traversed. Depths are split into fixed-height bands, and no step collects more than
one band of one conversation. For subtree totals, a node is exploded only to its ancestors within its band. The band
roots form a trie that is ``band_height`` times shallower; its totals are computed recursively and propagated to the
parent bands. A node is therefore replicated at most ``band_height`` times, and the number of rounds is logarithmic in
the length of the longest conversation.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    lead,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    row_number,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    unhex,
    when,
)

from firstdose.llm.expressions import WORD_PATTERN, text_or_empty
from firstdose.operators.joins import (
    ROWS_PER_SALT_BUCKET,
    find_hot_keys_by_load,
    salted_join,
)
from firstdose.sources.workspace import broadcast_if_small, materialize

BAND_HEIGHT = 32

_KEY_BYTES = 16
_ROOT_KEY = bytes(_KEY_BYTES)
_SUM_COLUMNS = ("n_leaves", "saved_tokens")


@dataclass(frozen=True)
class PrefixTrie:
    """A prefix trie of depth ``max_depth``, stored as the ``paths`` of its conversations.

    ``paths`` has one row per ``conv_id`` and ``depth`` (from 0), with the ``node`` and ``parent`` keys, the ``n_words``
    of the turn leading to the node, and an ``is_end`` flag marking the conversation's last node.
    """

    paths: DataFrame
    max_depth: int
    band_height: int = BAND_HEIGHT

    @classmethod
    def of(
        cls,
        turns: DataFrame,
        *,
        conversations: DataFrame | None = None,
        band_height: int = BAND_HEIGHT,
        long_above: int = ROWS_PER_SALT_BUCKET,
    ) -> PrefixTrie:
        """Build the trie from rows with ``conv_id``, ``turn``, ``role`` and ``text`` columns.

        Turns are ordered by ``turn``, nulls first, with ties broken by role and then text. A null role or text is
        treated as empty, and duplicate rows count as separate turns. Rows with a null ``conv_id`` are dropped, as are
        other columns. ``conversations`` may list additional ids, which have no turns and end at the root. With no
        conversations the trie has no nodes, not even a root. ``band_height`` and ``long_above`` do not affect results.
        """
        if band_height < 2:
            raise ValueError("a band must be at least two turns high")
        lengths = _conversation_lengths(turns, conversations)
        max_depth = lengths.agg(F.max("length")).first()[0] or 0
        keyed_turns = _with_prefix_keys(
            number_turns(turns, lengths=lengths, long_above=long_above),
            max_depth,
            band_height,
        )
        members = lengths.selectExpr("conv_id", "length = 0 AS is_end")
        roots = members.withColumns(
            {"depth": lit(0), "node": lit(_ROOT_KEY), "n_words": lit(0)}
        )
        return cls(
            materialize(keyed_turns.unionByName(roots, allowMissingColumns=True)),
            max_depth,
            band_height,
        )

    def ends(self) -> DataFrame:
        """Return each ``conv_id`` with its terminal ``node``. Conversations that share one are exact duplicates."""
        return self.paths.where("is_end").select("conv_id", "node")

    def nodes(self) -> DataFrame:
        """Return one row per ``node``. A node's members are the conversations that start with its prefix.

        - ``conv_id``: the smallest member id, which together with ``depth`` identifies the node;
        - ``parent_conv_id``: the parent's smallest member id;
        - ``n_convs`` and ``n_children``: the number of members and children;
        - ``n_leaves``: the number of leaves in the node's subtree, which includes the node itself;
        - ``saved_tokens``: the words saved in that subtree by storing each node's last turn once for all its members.
        """
        grouped = self.paths.groupBy("node", "parent", "depth", "n_words")
        counts = count("*").alias("n_convs"), count_if(~col("is_end")).alias(
            "n_going_on"
        )
        nodes = materialize(grouped.agg(F.min("conv_id").alias("conv_id"), *counts))
        node_metrics = nodes.select(
            "conv_id",
            "depth",
            (col("n_going_on") == 0).cast("bigint").alias("n_leaves"),
            ((col("n_convs") - 1) * col("n_words")).alias("saved_tokens"),
        )
        subtree_metrics = _propagate_to_ancestors(
            node_metrics, self.paths, self.max_depth, self.band_height
        )
        children = nodes.where("depth > 0").selectExpr(
            "parent AS node", "true AS is_child"
        )
        contributions = subtree_metrics.unionByName(children, allowMissingColumns=True)
        totals = contributions.groupBy("node").agg(
            count("is_child").alias("n_children"), *_sum_expressions()
        )
        parents = nodes.where("n_going_on > 0").selectExpr(
            "node AS parent", "conv_id AS parent_conv_id", "n_going_on"
        )
        hot_keys = find_hot_keys_by_load(parents, "parent", col("n_going_on"))
        with_parents = salted_join(
            nodes, parents.drop("n_going_on"), "parent", hot_keys, col("node"), "left"
        )
        with_totals = with_parents.join(totals.hint("merge"), "node")
        return with_totals.select(
            "node",
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            *_SUM_COLUMNS,
        )


def number_turns(
    turns: DataFrame,
    *,
    lengths: DataFrame | None = None,
    long_above: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Return each turn's ``conv_id``, ``digest``, ``n_words``, ``depth`` (as in ``PrefixTrie.of``) and ``is_end``.

    A typical conversation is numbered in a single task, which can also split it into bands. One with more than
    ``long_above`` turns is distributed across tasks. These are detected from the materialized ``lengths``, which are
    computed if not provided. Each text is read once, and shuffled only if it is needed as a tie-breaker.
    """
    rows = turns.where("conv_id IS NOT NULL").select(
        struct("conv_id", "turn").alias("slot"),
        *(text_or_empty(name).alias(name) for name in ("role", "text")),
    )
    ties = materialize(
        rows.groupBy("slot").agg(count("*").alias("n_tied")).where("n_tied > 1")
    )
    tie_break = when(isnotnull("n_tied"), struct("role", "text")).alias("tie_break")
    digest = _hash_key(lit(b"turn"), _hash_key(col("role")), col("text")).alias(
        "digest"
    )
    n_words = regexp_count("text", lit(WORD_PATTERN)).alias("n_words")
    hashed_turns = rows.join(broadcast_if_small(ties), "slot", "left").select(
        "slot.*", tie_break, digest, n_words
    )
    hot_keys = find_hot_keys_by_load(
        _conversation_lengths(turns) if lengths is None else lengths,
        "conv_id",
        col("length"),
        long_above,
    )
    if hot_keys.isEmpty():
        return _number_short_conversations(hashed_turns)
    flagged = materialize(
        hashed_turns.join(
            broadcast(hot_keys.selectExpr("conv_id", "true AS is_long")),
            "conv_id",
            "left",
        )
    )
    return _number_short_conversations(flagged.where("is_long IS NULL")).union(
        _number_long_conversations(flagged.where("is_long"))
    )


def _conversation_lengths(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    turn_counts = turns.select("conv_id", lit(1).alias("length"))
    if conversations is not None:
        turn_counts = turn_counts.union(conversations.select("conv_id", lit(0)))
    return materialize(
        turn_counts.dropna().groupBy("conv_id").agg(F.sum("length").alias("length"))
    )


def _number_short_conversations(turns: DataFrame) -> DataFrame:
    window = Window.partitionBy("conv_id").orderBy("turn", "tie_break")
    depth = row_number().over(window).cast("bigint")
    is_end = lead("conv_id").over(window).isNull()
    return turns.select(
        "conv_id", "digest", "n_words", depth.alias("depth"), is_end.alias("is_end")
    )


def _number_long_conversations(turns: DataFrame) -> DataFrame:
    """Number turns by range partitioning, so the window only sums each conversation's per-partition row counts."""
    sort_columns = ("conv_id", "turn", "tie_break")
    sorted_turns = turns.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    position_columns = spark_partition_id().alias(
        "range"
    ), monotonically_increasing_id().alias("place")
    indexed = materialize(
        sorted_turns.select("conv_id", *position_columns, "digest", "n_words")
    )
    partition_stats = indexed.groupBy("conv_id", "range").agg(
        F.min("place").alias("first"), count("*").alias("length")
    )
    window = Window.partitionBy("conv_id")
    n_preceding = F.sum("length").over(window.orderBy("range")) - col("length")
    total = F.sum("length").over(window)
    offsets = partition_stats.select(
        "conv_id",
        "range",
        (n_preceding + 1 - col("first")).alias("shift"),
        total.alias("total"),
    )
    numbered = indexed.join(offsets.hint("merge"), ["conv_id", "range"]).withColumn(
        "depth", expr("place + shift")
    )
    return numbered.selectExpr(
        "conv_id", "digest", "n_words", "depth", "depth = total AS is_end"
    )


def _with_prefix_keys(turns: DataFrame, max_depth: int, band_height: int) -> DataFrame:
    """Replace each turn's ``digest`` with its ``node`` and ``parent`` keys.

    A key is the hash of the band's root key and the band's digests up to that turn. Band root keys are computed
    recursively, treating each band as a single turn.
    """
    sorted_turns = sort_array(
        collect_list(struct("depth", "digest", "n_words", "is_end"))
    )
    bands = turns.groupBy(
        "conv_id", expr(f"(depth - 1) DIV {band_height} + 1 AS band")
    ).agg(sorted_turns.alias("turns"))
    bands = bands.withColumn(
        "digests", aggregate("turns.digest", lit(b""), lambda acc, x: concat(acc, x))
    )
    if max_depth < band_height:
        bands = bands.withColumns({"band_root": lit(_ROOT_KEY), "next_root": lit(None)})
    else:
        bands = materialize(bands)
        band_digest = _hash_key(lit(b"band"), col("digests"))
        bands_as_turns = bands.select(
            "conv_id", band_digest, lit(0), "band", lit(False)
        ).toDF(*turns.columns)
        roots = _with_prefix_keys(
            bands_as_turns, math.ceil(max_depth / band_height), band_height
        )
        roots = roots.selectExpr(
            "conv_id", "depth AS band", "parent AS band_root", "node AS next_root"
        )
        bands = bands.join(roots.hint("merge"), ["conv_id", "band"])

    def build_key(n_turns: Column) -> Column:
        in_band_key = _hash_key(
            col("band_root"), substring("digests", 1, n_turns * _KEY_BYTES)
        )
        return (
            when(n_turns == 0, col("band_root"))
            .when(n_turns == band_height, col("next_root"))
            .otherwise(in_band_key)
        )

    exploded = bands.select("*", posexplode("turns").alias("n_before", "turn"))
    keys = build_key(col("n_before") + 1).alias("node"), build_key(
        col("n_before")
    ).alias("parent")
    return exploded.select(
        "conv_id", "turn.depth", *keys, "turn.n_words", "turn.is_end"
    )


def _propagate_to_ancestors(
    metrics: DataFrame, paths: DataFrame, max_depth: int, band_height: int
) -> DataFrame:
    """Propagate ``metrics``, keyed by ``conv_id`` and ``depth``, so each ``node``'s rows sum to its subtree total."""
    band = expr(f"depth DIV {band_height}")
    if max_depth >= band_height:
        band_roots = paths.where(col("depth") % band_height == 0).withColumn(
            "depth", band
        )
        band_totals = metrics.groupBy("conv_id", band.alias("depth")).agg(
            *_sum_expressions()
        )
        root_metrics = _propagate_to_ancestors(
            band_totals, band_roots, max_depth // band_height, band_height
        ).where("depth > 0")
        root_totals = root_metrics.groupBy("node", "depth").agg(
            F.min("conv_id").alias("conv_id"), *_sum_expressions()
        )
        parent_metrics = root_totals.withColumn("depth", col("depth") * band_height - 1)
        metrics = metrics.unionByName(parent_metrics.drop("node"))
    band_paths = paths.groupBy("conv_id", band.alias("band")).agg(
        collect_list(struct("depth", "node")).alias("chain")
    )
    joined = metrics.withColumn("band", band).join(
        band_paths.hint("merge"), ["conv_id", "band"]
    )
    ancestors = F.filter("chain", lambda node: node["depth"] <= col("depth"))
    return joined.select("conv_id", *_SUM_COLUMNS, inline(ancestors))


def _sum_expressions() -> list[Column]:
    return [F.sum(name).alias(name) for name in _SUM_COLUMNS]


def _hash_key(*parts: Column) -> Column:
    return substring(
        unhex(sha2(concat(*(part.cast("binary") for part in parts)), 256)),
        1,
        _KEY_BYTES,
    )
