"""Sequence packing: concatenate all documents' token ids and split them into fixed-length training sequences.

The first pass tokenizes each partition locally and materializes the ids with their partition-local offsets. Prefix
sums over the partition totals convert these to global offsets, which the second pass uses to split the stream.
Neither texts nor ids are shuffled, and only the final sequence needs padding.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    lpad,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
)

from firstdose.llm.batches import split_by_text_size
from firstdose.llm.expressions import text_or_empty
from firstdose.llm.offsets import split_into_windows, with_offsets
from firstdose.llm.vocabularies import broadcast_file, load_encoder
from firstdose.sources.workspace import broadcast_if_small, materialize

ID_TYPE = np.dtype("<u4")
"""The dtype of token ids in binary ``ids`` columns. Decode with ``numpy.frombuffer(ids, ID_TYPE)``."""


def file_order(docs: DataFrame) -> Column:
    """Return a ``section`` sort key for ``pack`` that orders rows by file path and position within the file.

    Scan partitions do not preserve this order because Spark assigns files to them by size. If ``docs`` is not read
    directly from files, the key is a constant and ordering falls back to partition order.
    """
    try:
        metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return lit("")
    return concat_ws(
        " ",
        metadata["file_path"],
        lpad(metadata["file_block_start"].cast("string"), 19, "0"),
    )


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    length: int = 1024,
    end_id: int = 0,
    section: Column | None = None,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each and pack the ids into sequences of ``length`` tokens.

    Documents are ordered by ``section`` (a string key shared by long runs of rows), then by partition, then by input
    order. The result has one row per document segment:

    - ``doc_id``, ``doc_tokens`` and ``doc_position``, the document's token offset in the stream;
    - the segment's ``start`` within the document, its ``length`` and its ``ids`` as bytes (see ``ID_TYPE``);
    - its ``sequence_id`` and its ``offset`` within that sequence, both zero-based and without gaps.

    Null and empty texts produce only ``end_id``. Long texts span multiple sequences. Duplicate rows are packed
    separately and differ in ``doc_position``. Extra columns are ignored, and empty input produces an empty result.
    """
    if length < 1:
        raise ValueError("a sequence holds at least one token")
    encoded_df = materialize(
        _encoded(docs, tokenizer_path, end_id, lit("") if section is None else section)
    )
    run_keys = ["section", "partition"]
    run_totals = encoded_df.groupBy(*run_keys).agg(F.sum("doc_tokens").alias("tokens"))
    run_offsets = materialize(
        with_offsets(run_totals, run_keys, run_position=col("tokens"))
    )
    positioned_df = encoded_df.join(broadcast_if_small(run_offsets), run_keys)
    positioned_df = positioned_df.withColumn(
        "doc_position", col("run_position") + col("position_in_run")
    )
    segments = split_into_windows(
        positioned_df, "doc_position", "doc_tokens", length, "sequence_id"
    )
    byte_offset, n_bytes = (
        (col(name) * ID_TYPE.itemsize).cast("int") for name in ("start", "length")
    )
    ids = substring("ids", byte_offset + 1, n_bytes).alias("ids")
    return segments.select(
        "doc_id",
        "doc_tokens",
        "doc_position",
        "start",
        "length",
        ids,
        "sequence_id",
        "offset",
    )


def assemble_sequences(
    segments: DataFrame, *, length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Aggregate the segments from ``pack`` into one row per sequence.

    The columns are ``sequence_id``, ``n_tokens``, ``ids`` and the segment ``boundaries``. A short sequence is padded
    to ``length`` with ``pad_id``, unless its token count is a power of two.
    """
    segment = struct("offset", "length", "doc_id", "start", "ids")
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(segment)).alias("pieces"),
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, segment_ids: concat(acc, segment_ids)
    )
    padded_ids = rpad(
        ids, length * ID_TYPE.itemsize, lit(np.array([pad_id], ID_TYPE).tobytes())
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        when(bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
        transform("pieces", lambda boundary: boundary.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _encoded(
    docs: DataFrame, tokenizer_path: str, end_id: int, section: Column
) -> DataFrame:
    """Tokenize each document and compute its offset within its run (the rows sharing a section and partition)."""
    vocab_broadcast = broadcast_file(docs.sparkSession, tokenizer_path)
    end_bytes = np.array([end_id], ID_TYPE).tobytes()

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        section_offsets: Counter[str] = Counter()
        for batch in split_by_text_size(batches):
            encoder = load_encoder(vocab_broadcast.value)
            ids = [
                encoder.encode(text).astype(ID_TYPE).tobytes() + end_bytes
                for text in batch["text"].to_pylist()
            ]
            token_counts = [len(id_bytes) // ID_TYPE.itemsize for id_bytes in ids]
            positions = []
            for name, n_tokens in zip(
                batch["section"].to_pylist(), token_counts, strict=True
            ):
                positions.append(section_offsets[name])
                section_offsets[name] += n_tokens
            passthrough_cols = {
                name: batch[name] for name in ("doc_id", "section", "partition")
            }
            yield pa.record_batch(
                passthrough_cols
                | {"position_in_run": positions, "doc_tokens": token_counts, "ids": ids}
            )

    texts = docs.select(
        "doc_id",
        coalesce(section.cast("string"), lit("")).alias("section"),
        spark_partition_id().alias("partition"),
        text_or_empty().alias("text"),
    )
    token_fields_ddl = "position_in_run bigint, doc_tokens bigint, ids binary"
    return texts.mapInArrow(
        encode_batches, f"{texts.drop('text').schema.toDDL()}, {token_fields_ddl}"
    )
