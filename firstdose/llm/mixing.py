"""Weighted source mixing using a low-discrepancy schedule.

Each source's documents are reshuffled every epoch, concatenated and split into blocks with a fixed word count. The
mix is a sequence of slots. Slot ``i`` receives the next block from the source whose cumulative weight interval
contains the ``i``-th van der Corput point. Any contiguous range of slots therefore approximates the target
proportions, and the full mix meets each source's target word count exactly.

Uses only DataFrame functions. No step sorts an entire source, or even the list of sources, in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    conv,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    lpad,
    monotonically_increasing_id,
    regexp_count,
    reverse,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from firstdose.llm.corpus import deduplicate_by_key, row_key
from firstdose.llm.expressions import WORD_PATTERN, text_or_empty
from firstdose.llm.offsets import split_into_windows, with_offsets
from firstdose.operators.joins import find_hot_keys_by_load, find_hot_keys, salted_join
from firstdose.sources.workspace import (
    broadcast_if_small,
    is_broadcastable,
    materialize,
)

Weights = Mapping[str | None, float] | Sequence[float]
"""Weights by source name (0 if unlisted), or a sequence assigned round-robin in code point order, nulls last."""

_POINTS_PER_CELL = 256


@dataclass(frozen=True)
class Mix:
    """A mixing plan created by ``plan_mix``.

    Attributes:
        sizes: materialized table of each document's ``size``, ``row_key``, unique ``row_no`` and ``source_key``.
        sources: materialized table of ``source``, ``weight``, ``source_size`` and ``target`` per ``source_key``.
    """

    sizes: DataFrame
    sources: DataFrame
    block_words: int
    seed: int

    def schedule(self) -> DataFrame:
        """Assign each ``block`` to a ``slot``. Block numbers are global, and each source starts at its ``first_block``.

        Scaled by a power of two, the van der Corput points are the bit-reversed slot numbers. They cover every integer
        in the range once, so each source gets exactly its block count. Points beyond the last source's range are
        dropped, which leaves gaps in the slot numbers.
        """
        n_blocks = self.sources.agg(F.sum("n_blocks")).first()[0] or 0
        n_bits = max(n_blocks - 1, 1).bit_length()
        point = conv(reverse(lpad(F.bin("id"), n_bits, "0")), 2, 10).cast("bigint")
        points = self.sizes.sparkSession.range(1 << n_bits).select(
            col("id").alias("slot"), point.alias("point")
        )
        points = points.withColumn("cell", expr(f"point DIV {_POINTS_PER_CELL}"))
        active_sources = self.sources.where("n_blocks > 0")
        block_ranges = active_sources.selectExpr(
            "first_block", "first_block + n_blocks - 1 AS last_block"
        )
        cells = expr(
            f"sequence(first_block DIV {_POINTS_PER_CELL}, last_block DIV {_POINTS_PER_CELL})"
        )
        candidates = points.join(
            broadcast_if_small(block_ranges.withColumn("cell", explode(cells))), "cell"
        )
        slots = candidates.where("point BETWEEN first_block AND last_block").select(
            "first_block", "slot"
        )
        return with_offsets(slots, ["first_block", "slot"], block=lit(1)).select(
            "slot", "block"
        )

    def pieces(self) -> DataFrame:
        """Return one row per document segment in the mix.

        A segment covers ``length`` words of a document from word ``start`` and is placed at ``offset`` in ``slot``.
        Each row also has the ``epoch`` and the document's ``doc_id``, ``source``, ``size``, ``row_no`` and ``row_key``.
        """
        doc_epochs = self._with_source("n_epochs").where("size > 0 AND n_epochs > 0")
        doc_epochs = doc_epochs.withColumn(
            "epoch", explode(sequence(lit(1), "n_epochs"))
        ).drop("n_epochs")
        shuffle_order = [
            "source_key",
            "epoch",
            xxhash64(lit(self.seed), "epoch", "row_key"),
            "row_key",
            "row_no",
        ]
        stream_df = with_offsets(doc_epochs, shuffle_order, in_stream=col("size"))
        stream_df = self._with_source(
            "first_word", "n_words", "first_block", rows=stream_df
        )
        offset_in_source = col("in_stream") - col("first_word")
        positioned_df = stream_df.withColumns(
            {
                "position": col("first_block") * self.block_words + offset_in_source,
                "taken": least("size", col("n_words") - offset_in_source),
            }
        )
        segments = split_into_windows(
            positioned_df.where("taken > 0"),
            "position",
            "taken",
            self.block_words,
            "block",
        )
        doc_cols = (
            "row_key.doc_id",
            "row_key.source",
            "size",
            "row_no",
            "row_key",
            "epoch",
        )
        scheduled_df = segments.join(self.schedule().hint("merge"), "block")
        return scheduled_df.select("slot", "offset", "start", "length", *doc_cols)

    def report(self) -> DataFrame:
        """Return usage statistics for each document.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and ``first_slot``.
        ``taken`` is the number of words the document contributes to the mix, including repeats.
        """
        usage_df = (
            self.pieces()
            .groupBy("row_no")
            .agg(F.sum("length").alias("taken"), F.min("slot").alias("first_slot"))
        )
        report_df = self._with_source("source", "source_size", "target").join(
            usage_df.hint("merge"), "row_no", "left"
        )
        words_used = coalesce("taken", lit(0)).alias("taken")
        return report_df.select(
            "row_key.doc_id",
            "size",
            "source_size",
            "target",
            words_used,
            "source",
            "first_slot",
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the selected ``docs`` with all their columns, in mix order, with one row per occurrence.

        Texts are never truncated: a document that crosses its source's target is included if at least half of it fits.
        """
        doc_epochs = self.pieces().groupBy("row_no", "epoch", "row_key", "size")
        doc_epochs = doc_epochs.agg(
            F.sum("length").alias("taken"),
            F.min(struct("slot", "offset")).alias("place"),
        )
        doc_epochs = materialize(
            doc_epochs.where("2 * taken >= size").select("row_key", "place")
        )
        unique_docs = deduplicate_by_key(docs, row_key("source"))
        hot_keys = find_hot_keys(doc_epochs, "row_key")
        # Salting adds another shuffle of the texts and is only needed when a row repeats thousands of times.
        if hot_keys.isEmpty():
            mixed_df = doc_epochs.join(unique_docs, "row_key")
        else:
            mixed_df = salted_join(
                doc_epochs, unique_docs, "row_key", hot_keys, col("place")
            )
        return mixed_df.orderBy("place.slot", "place.offset").select("document.*")

    def _with_source(self, *columns: str, rows: DataFrame | None = None) -> DataFrame:
        """Join the given ``sources`` columns onto ``rows`` (default: ``sizes``)."""
        rows = self.sizes if rows is None else rows
        lookup_df = self.sources.select("source_key", *columns)
        if is_broadcastable(lookup_df):
            return rows.join(broadcast(lookup_df), "source_key")
        hot_keys = find_hot_keys_by_load(self.sources, "source_key", col("n_docs"))
        return salted_join(rows, lookup_df, "source_key", hot_keys, col("row_no"))


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``share`` times the total word count of ``docs``, allocated across sources by ``weights``.

    Each source is read at most ``max_epochs`` times. Any shortfall is redistributed to the other sources by weight,
    and the mix is smaller if all sources are exhausted. The result is deterministic for the same documents and
    ``seed``, regardless of partitioning.

    Null is treated as a separate source. Null and empty texts have no words and are never selected. Long texts span
    multiple blocks. Duplicate rows count as separate documents. Extra columns are ignored, and empty input produces
    an empty mix.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or share < 0
        or max_epochs < 1
        or block_words < 1
    ):
        raise ValueError(
            "weights and share must not be negative, and max_epochs and block_words must be positive"
        )
    sizes = docs.select(
        row_key("source").alias("row_key"),
        monotonically_increasing_id().alias("row_no"),
        coalesce(concat(lit("named "), "source"), lit("unnamed")).alias("source_key"),
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint").alias("size"),
    )
    sizes = materialize(sizes)
    sources = sizes.groupBy("source_key", "row_key.source")
    sources = sources.agg(
        F.sum("size").alias("source_size"), count("*").alias("n_docs")
    )
    word_budget = share * (sizes.agg(F.sum("size")).first()[0] or 0)
    sources = _with_targets(_with_weights(sources, weights), word_budget, max_epochs)
    n_words = F.round("target").cast("bigint")
    sources = sources.withColumns(
        {
            "n_words": n_words,
            "n_blocks": ceil(n_words / block_words),
            "n_epochs": ceil(n_words / greatest("source_size", lit(1))),
        }
    )
    stream_size = col("n_epochs") * col("source_size")
    sources = with_offsets(
        sources, ["source_key"], first_block=col("n_blocks"), first_word=stream_size
    )
    return Mix(sizes, materialize(sources), block_words, seed)


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_exprs = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*weight_exprs, lit(0.0)))
    round_robin_weight = get(
        lit([float(weight) for weight in weights]),
        (col("rank") % len(weights)).cast("int"),
    )
    return (
        with_offsets(sources, ["source_key"], rank=lit(1))
        .withColumn("weight", round_robin_weight)
        .drop("rank")
    )


def _with_targets(sources: DataFrame, word_budget: float, max_epochs: int) -> DataFrame:
    """Add ``target = min(capacity, weight * scale)``, with the scale chosen so that targets sum to ``word_budget``.

    Sources are exhausted in order of capacity per unit weight. Each source gives a candidate scale by assuming that
    exactly the preceding sources are exhausted. No candidate exceeds the true scale and one equals it, so the scale
    is their maximum.
    """
    capacity = col("source_size") * max_epochs
    weight = col("weight")
    usable_capacity = when(weight > 0, capacity).otherwise(0)
    exhaustion_order = [try_divide(capacity, weight), "source_key"]
    ranked_df = with_offsets(
        sources, exhaustion_order, supply_ahead=usable_capacity, weight_ahead=weight
    )
    total_weight = ranked_df.agg(F.sum(weight)).first()[0] or 0.0
    candidate_scale = try_divide(
        float(word_budget) - col("supply_ahead"), total_weight - col("weight_ahead")
    )
    scale = ranked_df.agg(F.max(candidate_scale)).first()[0] or 0.0
    return ranked_df.withColumn("target", least(capacity, weight * scale)).drop(
        "supply_ahead", "weight_ahead"
    )
