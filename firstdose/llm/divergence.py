"""Audit term frequency divergence between the sources of each language.

Each task tokenises texts into sparse term counts: a single ``bytes.translate`` lowercases letters and replaces
separators with spaces, and a ``Counter`` per document gives both term and document frequencies. Only those counts are
shuffled.

A term's *share* is its relative frequency in a source or language, in parts per billion, smoothed so it is never zero:
``1 + floor(10**9 * (count + 2) / (total + 2 * terms))``. The divergence between two shares ``p`` and ``q`` is
``floor((p - q)**2 / (p + q))``, and its sum over all terms is the triangular discrimination. All arithmetic is on
integers, so results do not depend on summation order.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from firstdose.llm.batches import group_batches
from firstdose.llm.expressions import text_or_empty
from firstdose.operators.joins import lookup
from firstdose.sources.workspace import materialize, ship_package

SCALE = 10**9
PSEUDO_COUNT = 2

SOURCES_PER_TILE = 64
TERMS_PER_SHARD = 1 << 13

_SEPARATORS = bytes(
    byte for byte in range(0x80) if chr(byte) not in string.ascii_letters
)
_NORMALISATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_TEXT_BYTES_PER_AGGREGATION = 1 << 24


def term_counts(docs: DataFrame) -> DataFrame:
    """Count occurrences (``n``) and document frequency (``n_docs``) per ``lang``, ``source`` and ``term``.

    A term is a run of ASCII letters and non-ASCII characters, with A to Z lowercased. Each source also has an
    empty-term row whose ``n_docs`` is its total document count. A null text, language or source is treated as empty.
    """
    ship_package(docs.sparkSession)
    origin_cols = (
        text_or_empty(col(name).cast("string")).alias(name)
        for name in ("lang", "source")
    )
    texts = docs.select(*origin_cols, text_or_empty().cast("binary").alias("text"))
    counts = texts.mapInArrow(
        _count_partition_terms,
        "lang string, source string, term string, n bigint, n_docs bigint",
    )
    # Counts are already pre-aggregated per task. Repartition first to avoid a redundant map-side aggregation.
    keys = "lang", "source", "term"
    return (
        counts.repartition(*keys)
        .groupBy(*keys)
        .agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    )


@dataclass(frozen=True)
class SourceProfiles:
    """Per-source term shares over each language's vocabulary. ``origin`` is a struct of ``lang`` and ``source``.

    Attributes:
        sources: one row per ``origin``, with its language's ``n_sources`` and ``n_terms``, and its ``absent_share``:
            the smoothed share of a term that never occurs in the source.
        shares: one row per ``origin`` and observed ``term``, with its source-level ``share`` and its ``lang_share``.
    """

    sources: DataFrame
    shares: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, *, min_docs: int = 10) -> SourceProfiles:
        """Build profiles from full texts, keeping terms that occur in at least ``min_docs`` of a language's documents.

        A null ``text``, ``lang`` or ``source`` is treated as empty, and a source with no terms still gets a profile.
        Rows are not deduplicated. Other columns are ignored, and empty input produces no profiles.
        """
        # Spark sorts fastest when the first key has high cardinality, so the language goes last, here and below.
        by_term = Window.partitionBy("term", "lang")
        is_term = col("term") != ""
        lang_totals = {
            "lang_n": F.sum("n").over(by_term),
            "lang_docs": F.sum("n_docs").over(by_term),
        }
        counts = term_counts(docs).withColumns(
            lang_totals | {"first_source": F.min("source").over(by_term)}
        )
        vocab_counts = materialize(
            counts.where(~is_term | (col("lang_docs") >= min_docs)).select(
                struct("lang", "source").alias("origin"),
                *("term", "n", "lang_n"),
                (is_term & (col("source") == col("first_source"))).alias("is_first"),
            )
        )
        totals = vocab_counts.groupBy("origin").agg(
            F.sum("n").alias("total"), count_if("is_first").alias("n_firsts")
        )
        by_lang = Window.partitionBy("origin.lang")
        lang_aggs = {
            "n_sources": F.count("*"),
            "n_terms": F.sum("n_firsts"),
            "lang_total": F.sum("total"),
        }
        totals = totals.withColumns(
            {name: agg.over(by_lang) for name, agg in lang_aggs.items()}
        ).drop("n_firsts")
        sources = materialize(
            totals.withColumn("absent_share", _scaled_frequency("0", "total"))
        )
        shares = lookup(
            vocab_counts.where(is_term).drop("is_first"), sources, "origin", col("term")
        )
        shares = shares.withColumns(
            {
                "share": _scaled_frequency("n", "total"),
                "lang_share": _scaled_frequency("lang_n", "lang_total"),
            }
        )
        return cls(sources, shares)

    def divergences(
        self,
        *,
        sources_per_tile: int = SOURCES_PER_TILE,
        terms_per_shard: int = TERMS_PER_SHARD,
    ) -> DataFrame:
        """Return the vocabulary-wide ``divergence`` and its ``rank`` per ``lang``, ``source`` and ``other`` source.

        Ranks start at 1 within each source, by descending divergence with ties broken by name. If the vocabulary is
        empty, every divergence is 0. A language with a single source produces no rows.

        Each language's source-term matrix is hash-partitioned into source tiles and term shards. A task aggregates one
        shard of a tile pair in memory, avoiding a self-join on the term. Tile and shard sizes do not affect the result.
        """
        n_tiles = ceil(col("n_sources") / sources_per_tile)
        n_shards = greatest(ceil(col("n_terms") / terms_per_shard), lit(1))
        base_cols = ("origin.lang", "origin.source", "n_sources", "n_terms")
        observed = self.shares.select(
            *base_cols, "term", "share", pmod(xxhash64("term"), n_shards).alias("shard")
        )
        all_shards = explode(sequence(lit(0), n_shards - 1))
        absent = self.sources.select(*base_cols, lit(None), "absent_share", all_shards)
        cells = observed.union(absent).withColumn(
            "tile", pmod(xxhash64("source"), n_tiles)
        )
        cells = cells.withColumn("partner", explode(sequence(lit(0), n_tiles - 1)))
        cells = cells.withColumns(
            {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
        )
        blocks = cells.drop("n_sources", "partner").groupBy(
            "shard", "low", "high", "lang"
        )
        partial_sums = blocks.applyInArrow(
            _sum_block_divergences,
            "lang string, source string, other string, divergence bigint",
        )
        totals = partial_sums.groupBy("lang", "source", "other").agg(
            F.sum("divergence").alias("divergence")
        )
        return _with_rank(totals, "other")

    def telling_terms(self, top_n: int = 10) -> DataFrame:
        """Return the ``top_n`` overrepresented terms per ``lang`` and ``source``: ``term``, ``divergence``, ``rank``.

        A term is overrepresented if it occurs in the source with a larger share than in the language. Ties are broken
        by term.
        """
        divergence = expr(
            "(share - lang_share) * (share - lang_share) DIV (share + lang_share)"
        )
        candidates = self.shares.where("share > lang_share").select(
            "origin.*", "term", divergence.alias("divergence")
        )
        return _with_rank(candidates, "term").where(col("rank") <= top_n)


def _scaled_frequency(count: str, total: str) -> Column:
    """Return the smoothed relative frequency in parts per billion.

    Above about nine billion occurrences the product overflows 64 bits, so it falls back to much slower decimals.
    """
    numerator = f"{count} + {PSEUDO_COUNT}"
    denominator = f"greatest({total} + {PSEUDO_COUNT} * n_terms, 1)"
    bigint_sql, decimal_sql = (
        f"CAST({numerator} AS {dtype}) * {SCALE} DIV {denominator}"
        for dtype in ("BIGINT", "DECIMAL(20, 0)")
    )
    return expr(f"1 + if({numerator} <= {2**63 // SCALE}, {bigint_sql}, {decimal_sql})")


def _with_rank(rows: DataFrame, tiebreaker: str) -> DataFrame:
    window = Window.partitionBy("source", "lang").orderBy(
        desc("divergence"), tiebreaker
    )
    return rows.withColumn("rank", row_number().over(window))


def _count_partition_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for group in group_batches(batches, _TEXT_BYTES_PER_AGGREGATION):
        origin_ids: dict[tuple[str, str], int] = {}
        doc_terms = pa.Table.from_batches(
            [_count_document_terms(batch, origin_ids) for batch in group]
        )
        totals = doc_terms.group_by(["origin", "term"], use_threads=False).aggregate(
            [("n", "sum"), ("n", "count")]
        )
        langs, sources = (
            pa.array(names, pa.string()) for names in zip(*origin_ids, strict=True)
        )
        for chunk in totals.to_batches(1 << 16):
            keys = (
                langs.take(chunk["origin"]),
                sources.take(chunk["origin"]),
                chunk["term"].cast(pa.string()),
            )
            yield pa.record_batch(
                [*keys, chunk["n_sum"], chunk["n_count"]],
                ["lang", "source", "term", "n", "n_docs"],
            )


def _count_document_terms(
    batch: pa.RecordBatch, origin_ids: dict[tuple[str, str], int]
) -> pa.RecordBatch:
    """Return one count per document and term, adding unseen (language, source) pairs to ``origin_ids`` in place."""
    terms = []
    counts = []
    doc_origin_ids = []
    lengths = []
    for lang, source, text in zip(
        *(column.to_pylist() for column in batch.columns), strict=True
    ):
        counter = Counter(text.translate(_NORMALISATION_TABLE).split())
        counter[b""] = 0
        terms += counter
        counts += counter.values()
        doc_origin_ids.append(origin_ids.setdefault((lang, source), len(origin_ids)))
        lengths.append(len(counter))
    origin = np.repeat(np.array(doc_origin_ids, np.int32), lengths)
    return pa.record_batch(
        {
            "origin": origin,
            "term": pa.array(terms, pa.binary()),
            "n": pa.array(counts, pa.int32()),
        }
    )


def _sum_block_divergences(cells: pa.Table) -> pa.Table:
    """Compute one shard's partial divergences for the source pairs across two tiles, or within one tile.

    The first shard adds a baseline that treats the whole vocabulary as absent from both sources. Each shard then
    corrects the baseline for the terms observed in its tiles, so unobserved terms need no cell.
    """
    key = cells.slice(0, 1).to_pylist()[0]
    absent = cells.filter(cells["term"].is_null())
    observed = cells.filter(cells["term"].is_valid())
    sources = absent["source"].combine_chunks()
    terms = observed["term"].unique()
    absent_shares = absent["share"].to_numpy()
    tiles = absent["tile"].to_numpy()
    shares = np.repeat(absent_shares[:, None], len(terms), axis=1)
    shares[
        _lookup_indices(observed["source"], sources),
        _lookup_indices(observed["term"], terms),
    ] = observed["share"].to_numpy()
    n_absent = (key["n_terms"] if key["shard"] == 0 else 0) - len(terms)

    pair_mask = np.triu((tiles[:, None] != tiles) | (key["low"] == key["high"]), 1)
    sums = n_absent * _divergence(absent_shares[:, None], absent_shares)
    for source_idx, right in enumerate(pair_mask):
        sums[source_idx, right] += _divergence(shares[source_idx], shares[right]).sum(
            axis=1
        )
    left, right = pair_mask.nonzero()
    return pa.table(
        {
            "lang": pa.repeat(key["lang"], 2 * len(left)),
            "source": sources.take(np.append(left, right)),
            "other": sources.take(np.append(right, left)),
            "divergence": np.tile(sums[pair_mask], 2),
        }
    )


def _divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _lookup_indices(values: pa.ChunkedArray, value_set: pa.Array) -> np.ndarray:
    return pc.index_in(values, value_set).to_numpy()
