"""Near-duplicate detection with SimHash: texts that share most shingles have fingerprints close in Hamming distance.

Documents are first grouped by exact fingerprint. The Gray-order index then finds edges between the distinct
fingerprints, and each connected component of that graph is a group of near duplicates.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from firstdose.llm.batches import lengths_to_offsets, iter_hash_chunks
from firstdose.llm.components import connected_components
from firstdose.llm.corpus import deduplicate_by_key, row_key
from firstdose.llm.expressions import bind, text_or_empty, split_words
from firstdose.llm.gray_index import GrayIndex
from firstdose.operators.joins import find_hot_keys_by_load, salted_join
from firstdose.sources.workspace import materialize, ship_package

_HASHES_PER_CHUNK = 1 << 16


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each document's ``row_key`` and 64-bit SimHash ``fingerprint``.

    A fingerprint bit is set if it is set in the XXH64 hashes of more than half of the shingles, counting duplicates.
    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces. A shorter text forms a
    single shingle. Null texts and texts with no words have fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def hash_shingles(words: Column) -> Column:
        def hash_shingle_at(start: Column) -> Column:
            return xxhash64(
                concat_ws(
                    " ",
                    *(get(words, start + offset) for offset in range(shingle_words)),
                )
            )

        starts = sequence(lit(0), greatest(size(words) - shingle_words, lit(0)))
        return when(size(words) > 0, transform(starts, hash_shingle_at)).otherwise(
            array()
        )

    ship_package(docs.sparkSession)
    lowercased = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    hashes_df = docs.select(
        row_key().alias("row_key"),
        bind(split_words(lowercased), hash_shingles).alias("hashes"),
    )
    return hashes_df.mapInArrow(
        _bitwise_majority_vote,
        hashes_df.drop("hashes").schema.add("fingerprint", "long"),
    )


def near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's ``doc_id``, SimHash ``fingerprint``, ``component_id`` and ``component_size``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, with no false negatives.
    ``component_id`` is the smallest id in the connected component, and is null only if all its ids are null. Texts
    with no words all have fingerprint zero, so they share a group. Duplicate rows are preserved. Other columns are
    ignored regardless of name, and empty input produces empty output.
    """
    doc_hashes = _materialize_fingerprints(docs, shingle_words)
    hash_roots, groups = _group_fingerprints(doc_hashes, max_distance)
    hot_roots = find_hot_keys_by_load(groups, "root", col("n_fingerprints"))
    components = groups.select(
        "root", col("first.row_key.doc_id").alias("component_id"), "component_size"
    )
    hash_groups = salted_join(
        hash_roots.select("fingerprint", "root"),
        components,
        "root",
        hot_roots,
        col("fingerprint"),
    )
    hot_hashes = find_hot_keys_by_load(hash_roots, "fingerprint", col("n_docs"))
    doc_groups = salted_join(
        doc_hashes, hash_groups, "fingerprint", hot_hashes, col("row_no")
    )
    return doc_groups.select(
        "row_key.doc_id", "fingerprint", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one document per group in ``near_duplicate_groups``, preserving all its columns.

    The document with the smallest id is kept, with nulls ordered last. Exact duplicate rows are also removed.
    """
    _, groups = _group_fingerprints(
        _materialize_fingerprints(docs, shingle_words), max_distance
    )
    return (
        groups.select("first.row_key")
        .join(deduplicate_by_key(docs, row_key()), "row_key")
        .select("document.*")
    )


def _materialize_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    return materialize(
        fingerprints(docs, shingle_words).withColumn(
            "row_no", monotonically_increasing_id()
        )
    )


def _group_fingerprints(
    doc_hashes: DataFrame, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct fingerprints with their component ``root``, and the groups with their ``first`` document."""
    sort_key = struct(isnull("row_key.doc_id").alias("lacks_id"), "row_key")
    vertices = materialize(
        doc_hashes.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("n_docs")
        )
    )
    roots = connected_components(GrayIndex.build(vertices, max_distance).links())
    hash_roots = vertices.join(
        roots.withColumnRenamed("vertex", "fingerprint").hint("merge"),
        "fingerprint",
        "left",
    )
    hash_roots = materialize(
        hash_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    groups = hash_roots.groupBy("root").agg(
        F.min("first").alias("first"),
        F.sum("n_docs").alias("component_size"),
        count("*").alias("n_fingerprints"),
    )
    return hash_roots, materialize(groups)


def _bitwise_majority_vote(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce each list of hashes to a fingerprint of the bits set in more than half of them."""
    for batch in batches:
        simhashes = np.zeros((batch.num_rows, 8), np.uint8)
        for rows, hashes, lengths in iter_hash_chunks(
            batch["hashes"], _HASHES_PER_CHUNK
        ):
            nonempty = np.flatnonzero(lengths)
            starts, half = lengths_to_offsets(lengths)[nonempty], lengths[nonempty] // 2
            for byte_idx, octets in enumerate(
                np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8).T)
            ):
                votes = [
                    np.add.reduceat((octets >> bit) & 1, starts, dtype=np.int32)
                    for bit in range(8)
                ]
                simhashes[rows.start + nonempty, byte_idx] = np.packbits(
                    np.array(votes) > half, axis=0, bitorder="little"
                )[0]
        yield batch.drop_columns("hashes").append_column(
            "fingerprint", pa.array(simhashes.view(np.int64).ravel())
        )
