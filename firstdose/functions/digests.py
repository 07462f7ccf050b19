"""Order-independent checksums for comparing sets of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64


def row_hash(columns: Sequence[Column]) -> Column:
    """Compute a 64-bit hash of scalar columns. Spark's hash skips nulls, so null flags capture their positions."""
    return xxhash64(*(part for column in columns for part in (column.isNull(), column)))


def sum_of_hashes(hashes: Column) -> Column:
    """Sum row hashes without overflow. Unlike with XOR, pairs of duplicate rows do not cancel out."""
    return F.sum(hashes.cast("decimal(20, 0)"))
