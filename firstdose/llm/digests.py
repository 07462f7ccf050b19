"""Streaming digests of id lists that may be too large to collect in memory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, collect_set, shiftright, sort_array
from pyspark.sql.pandas.types import to_arrow_schema

from firstdose.sources.workspace import ship_package

_ID_RANGE_BITS = 12
_ROWS_PER_BATCH = 10_000


def member_digests(members_df: DataFrame, group_col: str, member_col: str) -> DataFrame:
    """Compute the SHA-256 hex ``digest`` of each group's distinct integer ids, sorted ascending and comma-separated.

    Ids are bucketed by range and serialized in parallel across the cluster. Each group's chunks must then be hashed
    in order, but they are streamed, so memory use is constant regardless of group size.
    """
    ship_package(members_df.sparkSession)
    serialized_ids = array_join(
        sort_array(collect_set(member_col)).cast("array<string>"), ","
    ).cast("binary")
    id_bucket = shiftright(member_col, _ID_RANGE_BITS).alias("stretch")
    chunks_df = members_df.groupBy(group_col, id_bucket).agg(
        serialized_ids.alias("ids")
    )
    schema = members_df.select(group_col).schema.add("digest", "string")
    arrow_schema = to_arrow_schema(schema)

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(
                *(column.to_pylist() for column in batch.columns), strict=True
            )
        )
        digests = (
            (key, _hash_chunks(ids for _, ids in group_rows))
            for key, group_rows in groupby(rows, itemgetter(0))
        )
        for digest_batch in batched(digests, _ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*digest_batch, strict=True)), arrow_schema)

    sorted_df = chunks_df.repartition(group_col).sortWithinPartitions(
        group_col, "stretch"
    )
    return sorted_df.drop("stretch").mapInArrow(hash_partition, schema)


def _hash_chunks(chunks: Iterator[bytes]) -> str:
    digest = hashlib.sha256(next(chunks))
    for chunk in chunks:
        digest.update(b"," + chunk)
    return digest.hexdigest()
