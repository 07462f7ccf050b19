"""I-Match document fingerprints with randomised lexicons (Chowdhury et al., 2002; Kolcz et al., 2004).

The lexicon contains the terms whose inverse document frequency (IDF) is within a range: common words carry little
information, and rare ones are often noise. A signature is the hash of a text's sorted, distinct lexicon terms, so it is
invariant to word order, case, punctuation and terms outside the range. Changing a single lexicon term changes the
signature, so additional signatures each use a random subset of the lexicon, which may exclude that term.

A fingerprint is the hexadecimal signatures joined by dashes. A signature is empty if the text has no terms in its
subset.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    arrow_udf,
    coalesce,
    collect_list,
    count,
    explode,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh64_hexdigest, xxh64_intdigest

from firstdose.functions.names import quoted
from firstdose.llm.batches import lengths_to_offsets, iter_hash_chunks
from firstdose.llm.expressions import text_or_empty
from firstdose.operators.joins import find_hot_keys_by_load, salted_join
from firstdose.sources.workspace import is_broadcastable, materialize, ship_package

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"

DEFAULT_IDF_RANGE = (math.log(10), math.log(10_000))
"""Selects terms that occur in at most 1 in 10 documents and at least 1 in 10,000."""

DEFAULT_SUBSET_FRACTIONS = (
    1.0,
    *(0.5**exponent for exponent in range(1, 12) for _ in range(4)),
)
"""The fraction of the lexicon in each subset. Large subsets detect near-duplicates; small ones estimate overlap."""

_TERMS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Lexicon:
    """The materialized ``term`` hashes in an IDF range with their ``n_docs``, and each signature's subset fraction."""

    terms: DataFrame
    shares: Sequence[float] = DEFAULT_SUBSET_FRACTIONS

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        idf_band: tuple[float, float] = DEFAULT_IDF_RANGE,
        shares: Sequence[float] = DEFAULT_SUBSET_FRACTIONS,
    ) -> Lexicon:
        """Build a lexicon of the terms whose IDF, ``ln(total documents / document frequency)``, is within ``idf_band``.

        Duplicate rows count as separate documents. Empty input produces an empty lexicon.
        """
        if (
            not shares
            or shares[0] != 1
            or not all(0 < fraction <= 1 for fraction in shares)
        ):
            raise ValueError(
                "the first share must be 1, and the others above 0 and at most 1"
            )
        by_term = docs.select(
            explode(hash_terms("text")["hashes"]).alias("term")
        ).groupBy("term")
        idf = log(lit(docs.count()) / F.col("n_docs"))
        return cls(
            materialize(
                by_term.agg(count("*").alias("n_docs")).where(idf.between(*idf_band))
            ),
            tuple(shares),
        )

    def with_fingerprint(
        self, docs: DataFrame, terms: Column | None = None, name: str = "fingerprint"
    ) -> DataFrame:
        """Add or replace column ``name`` with the fingerprint of ``terms``, which defaults to ``hash_terms("text")``.

        Identical texts get identical fingerprints. A text with no lexicon terms, such as an empty or null one, falls
        back to the full-text hash as its only signature, so it matches only exact duplicates.

        All rows are preserved, including duplicates, as are all other columns regardless of their names.
        """
        return self.with_fingerprints(
            docs, {name: hash_terms("text") if terms is None else terms}
        )

    def with_fingerprints(
        self, docs: DataFrame, versions: Mapping[str, Column]
    ) -> DataFrame:
        """Add several fingerprint columns. ``versions`` maps each output column name to a ``hash_terms`` expression.

        The lexicon is broadcast if it is small enough. Otherwise it is joined to a narrow table of all versions' terms,
        with the same result. In that case the documents are computed once and shuffled once.
        """
        ship_package(docs.sparkSession)
        lexicon_bc = self._broadcast
        fractions = self.shares

        @arrow_udf("string")
        def fingerprint(terms: pa.Array, text_hashes: pa.Array) -> pa.Array:
            return _compute_fingerprints(
                terms,
                text_hashes,
                fractions,
                None if lexicon_bc is None else lexicon_bc.value,
            )

        if lexicon_bc is not None:
            return docs.withColumns(
                {
                    name: fingerprint(col["hashes"], col["text_hash"])
                    for name, col in versions.items()
                }
            )
        document = F.col("document")
        for i, name in enumerate(versions):
            terms = coalesce(F.col("terms")[i], array())
            document = document.withField(
                name, fingerprint(terms, F.col("text_hashes")[i])
            )
        return (
            self._joined_terms(docs, versions)
            .select(document.alias("document"))
            .select("document.*")
        )

    @cached_property
    def _broadcast(self) -> Broadcast[np.ndarray] | None:
        if not is_broadcastable(self.terms):
            return None
        terms = self.terms.select("term").toArrow()["term"].to_numpy()
        return self.terms.sparkSession.sparkContext.broadcast(terms.view(np.uint64))

    def _joined_terms(
        self, docs: DataFrame, versions: Mapping[str, Column]
    ) -> DataFrame:
        """Return each row as a ``document`` struct, with the ``text_hashes`` and lexicon ``terms`` of its versions."""
        doc_cols = (
            lit(False).alias(name) if name in versions else F.col(quoted(name))
            for name in docs.columns
        )
        docs_with_id = docs.select(
            monotonically_increasing_id(), struct(*doc_cols), array(*versions.values())
        )
        rows = materialize(docs_with_id.toDF("row", "document", "versions"))
        doc_terms = rows.select(
            "row", posexplode("versions.hashes").alias("version", "hashes")
        )
        doc_terms = doc_terms.select("row", "version", explode("hashes").alias("term"))
        hot_keys = find_hot_keys_by_load(self.terms, "term", F.col("n_docs"))
        matched_terms = salted_join(
            doc_terms, self.terms.select("term"), "term", hot_keys, F.col("row")
        )
        term_lists = (
            collect_list(when(F.col("version") == i, F.col("term")))
            for i in range(len(versions))
        )
        terms = (
            matched_terms.groupBy("row")
            .agg(array(*term_lists).alias("terms"))
            .hint("merge")
        )
        return rows.selectExpr(
            "row", "document", "versions.text_hash AS text_hashes"
        ).join(terms, "row", "left")


def hash_terms(text: Column | str) -> Column:
    """Return a struct of fingerprint inputs: the distinct term ``hashes`` and the ``text_hash`` of the full text."""
    terms = regexp_extract_all(lower(text_or_empty(text)), lit(TERM_PATTERN), 0)
    hashes = array_distinct(transform(terms, lambda term: xxhash64(term)))
    return struct(
        hashes.alias("hashes"), xxhash64(text_or_empty(text)).alias("text_hash")
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching signatures, from 0 to 1, ignoring those that are empty in both fingerprints."""

    def compare_signatures(left_sig: Column, right_sig: Column) -> Column:
        return when((left_sig != "") | (right_sig != ""), left_sig == right_sig)

    match_flags = array_compact(
        zip_with(split(left, "-"), split(right, "-"), compare_signatures)
    )
    return size(array_remove(match_flags, False)) / size(match_flags)


def _compute_fingerprints(
    terms: pa.Array,
    text_hashes: pa.Array,
    fractions: Sequence[float],
    lexicon: np.ndarray | None,
) -> pa.Array:
    """Compute a fingerprint for each list of distinct term hashes, restricted to ``lexicon`` if provided."""
    fingerprints = []
    for _, hashes, lengths in iter_hash_chunks(terms, _TERMS_PER_BATCH):
        in_lexicon = (
            np.ones(len(hashes), bool)
            if lexicon is None
            else np.asarray(pc.is_in(hashes, pa.array(lexicon)))
        )
        hashes, offsets = _filter_hashes(
            hashes, lengths_to_offsets(lengths), in_lexicon
        )
        for start, end in pairwise(offsets):
            hashes[start:end].sort()
        signatures = [
            _compute_signatures(hashes, offsets, seed, fraction)
            for seed, fraction in enumerate(fractions)
        ]
        fingerprints += map("-".join, zip(*signatures, strict=True))
    fallbacks = text_hashes.to_numpy().view(np.uint64).tolist()
    results = (
        fp if fp.strip("-") else f"{fallback:016x}{fp}"
        for fp, fallback in zip(fingerprints, fallbacks, strict=True)
    )
    return pa.array(results, pa.string())


def _compute_signatures(
    hashes: np.ndarray, offsets: Sequence[int], seed: int, fraction: float
) -> list[str]:
    """Compute each text's signature for one lexicon subset.

    Terms are sampled by multiplicative hashing, with an odd multiplier derived from the subset's ``seed``.
    """
    rehashed = hashes * np.uint64(xxh64_intdigest(b"", seed=seed) | 1)
    hashes, offsets = _filter_hashes(
        hashes, offsets, rehashed <= np.uint64(math.ceil(fraction * 2**64) - 1)
    )
    buffer = memoryview(hashes)
    return [
        xxh64_hexdigest(buffer[start:end], seed) if start < end else ""
        for start, end in pairwise(offsets)
    ]


def _filter_hashes(
    hashes: np.ndarray, offsets: Sequence[int], mask: np.ndarray
) -> tuple[np.ndarray, list[int]]:
    indices = np.flatnonzero(mask)
    return hashes[indices], np.searchsorted(indices, offsets).tolist()
