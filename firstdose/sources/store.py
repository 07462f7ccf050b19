"""Output tables with atomic commits.

Spark's overwrite mode deletes the old table before the new one exists. Here every change is written to a
new folder, and a small commit file then lists the folders that make up the table. A job that fails midway
leaves an unreferenced folder and an unchanged table. Upserts are merge-on-read: only changed rows are stored,
and readers apply them with one anti-join. When too many folders accumulate, the newest are compacted. Files
are never deleted; ``unused_folders`` lists the candidates for cleanup.

A table supports a single writer and any number of concurrent readers.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from firstdose.functions.names import quoted
from firstdose.layout import SchemaError
from firstdose.sources.files import HadoopFolder

MAX_FOLDERS = 8
HOT_KEY_ROW_THRESHOLD = 5_000
MAX_HOT_KEYS = 10_000

_PART_COLUMN = "stored_part"
_TOMBSTONE_COLUMN = "stored_as_removed"
_POSITION_COLUMN = "stored_place"


@dataclass(frozen=True)
class _Commit:
    """Metadata for one table version. ``parts`` maps each data folder, oldest first, to its upsert key."""

    version: int
    schema: dict
    file_format: str
    partition_by: list[str]
    parts: dict[str, list[str]]
    built_by: dict | None = None


class StoredTable:
    """A versioned table at ``path``. Column metadata, including labels, is preserved in every file format."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._commits = HadoopFolder(spark, f"{path}/_commits")

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._latest() is not None

    def version(self) -> int:
        """Return the number of committed writes."""
        latest = self._latest()
        return latest.version if latest else 0

    def built_by(self) -> dict | None:
        """Return the provenance metadata from the last ``replace``, or None if the table does not exist."""
        latest = self._latest()
        return latest.built_by if latest else None

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        commit = self._required()
        return _drop_tombstones(self._current(commit, list(commit.parts)))

    def replace(
        self,
        rows: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        built_by: dict | None = None,
    ) -> None:
        """Atomically overwrite the table with ``rows``."""
        empty_commit = _Commit(
            self.version(),
            rows.schema.jsonValue(),
            file_format,
            list(partition_by),
            {},
            built_by,
        )
        self._add(empty_commit, rows, ())

    def append(self, rows: DataFrame) -> DataFrame:
        """Append rows, creating the table if needed, and return them as read back from storage."""
        return self.upsert(rows, ())

    def upsert(
        self, rows: DataFrame, key: Sequence[str], *, remove: DataFrame | None = None
    ) -> DataFrame:
        """Upsert ``rows``, replacing all existing rows with the same ``key``, and return them as read back from storage.

        Existing rows whose key is in ``remove`` are deleted. Key comparison is null-safe. The table is created if
        needed, and the operation is idempotent.
        """
        base_commit = self._extending(rows)
        if remove is not None:
            rows = rows.unionByName(
                remove.select(*key, lit(True).alias(_TOMBSTONE_COLUMN)),
                allowMissingColumns=True,
            )
        commit = self._add(base_commit, rows, key)
        if len(commit.parts) > MAX_FOLDERS:
            # Compact a folder only once the newer ones add up to its size, so large folders are rarely rewritten.
            sizes = [
                HadoopFolder(self.spark, self._folder(part)).size()
                for part in commit.parts
            ]
            self._merge(
                commit,
                next(
                    (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
                    -2,
                ),
            )
        return _drop_tombstones(self._scan(commit, list(commit.parts)[-1:]))

    def compact(self) -> None:
        """Compact the table into one folder, so readers have no upserts left to apply."""
        self._merge(self._required(), 0)

    def folders(self) -> list[str]:
        """Return the active data folders. After ``replace`` or ``compact`` there is only one, readable by any tool."""
        return [self._folder(part) for part in self._required().parts]

    def unused_folders(self) -> list[str]:
        """Return folders from superseded or uncommitted writes, for cleanup under the owner's retention policy."""
        active_folders = set(self.folders())
        all_folders = (
            f"{self.path}/{name}"
            for name in HadoopFolder(self.spark, self.path).names()
            if name.startswith(_PART_COLUMN)
        )
        return [folder for folder in all_folders if folder not in active_folders]

    def _latest(self) -> _Commit | None:
        commit_files = [
            name for name in self._commits.names() if name.endswith(".json")
        ]
        return (
            _Commit(**json.loads(self._commits.read_text(commit_files[-1])))
            if commit_files
            else None
        )

    def _required(self) -> _Commit:
        latest = self._latest()
        if latest is None:
            raise FileNotFoundError(f"no finished table at {self.path}")
        return latest

    def _extending(self, rows: DataFrame) -> _Commit:
        base_commit = self._latest() or _Commit(
            0, rows.schema.jsonValue(), "parquet", [], {}
        )
        stored_dtypes = {
            column.name: column.dataType.simpleString()
            for column in StructType.fromJson(base_commit.schema)
        }
        if stored_dtypes != dict(rows.dtypes):
            raise SchemaError(
                f"{self.path} holds {stored_dtypes}, but the new rows have {dict(rows.dtypes)}"
            )
        return base_commit

    def _add(
        self, base_commit: _Commit, rows: DataFrame, key: Sequence[str]
    ) -> _Commit:
        version = base_commit.version + 1
        part = f"{version:09d}-{uuid4().hex[:12]}"
        rows.write.format(base_commit.file_format).partitionBy(
            *base_commit.partition_by
        ).save(self._folder(part))
        commit = replace(
            base_commit, version=version, parts=base_commit.parts | {part: list(key)}
        )
        self._commits.create_text(f"{version:09d}.json", json.dumps(asdict(commit)))
        return commit

    def _merge(self, commit: _Commit, first: int) -> None:
        """Compact the folders from index ``first`` onward, or all folders if those have different upsert keys."""
        parts = list(commit.parts)
        key = commit.parts[parts[-1]]
        first = first if all(commit.parts[part] == key for part in parts[first:]) else 0
        rows = self._current(commit, parts[first:])
        rows = (rows.drop(_PART_COLUMN) if first else _drop_tombstones(rows)).hint(
            "rebalance", *commit.partition_by
        )
        self._add(
            replace(commit, parts={part: commit.parts[part] for part in parts[:first]}),
            rows,
            key,
        )

    def _current(self, commit: _Commit, parts: Sequence[str]) -> DataFrame:
        """Return the rows and tombstones in ``parts`` that are not superseded by a later folder in ``parts``."""
        rows = self._scan(commit, parts)
        for key in dict.fromkeys(
            tuple(commit.parts[part]) for part in parts[1:] if commit.parts[part]
        ):
            upserts = self._scan(
                commit, [part for part in parts[1:] if tuple(commit.parts[part]) == key]
            )
            rows = _drop_superseded_rows(rows, upserts, key)
        return rows

    def _scan(self, commit: _Commit, parts: Sequence[str]) -> DataFrame:
        schema = (
            StructType.fromJson(commit.schema)
            .add(_TOMBSTONE_COLUMN, "boolean")
            .add(_PART_COLUMN, "string")
        )
        reader = (
            self.spark.read.format(commit.file_format)
            .schema(schema)
            .option("basePath", self.path)
        )
        return reader.load([self._folder(part) for part in parts])

    def _folder(self, part: str) -> str:
        return f"{self.path}/{_PART_COLUMN}={part}"


def _drop_superseded_rows(
    rows: DataFrame, upserts: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Drop rows whose key appears in a later folder of ``upserts``.

    A hot key, such as a placeholder patient ID, would skew the anti-join by sorting all its versions in one task.
    Hot keys are resolved with a broadcast join, and their current rows are salted to pass through the anti-join unmatched.
    """
    key_aliases = [f"_key_{i}" for i in range(len(key))]
    latest_parts = (
        upserts.groupBy(*key)
        .agg(F.max(_PART_COLUMN), count("*"))
        .toDF(*key_aliases, "_newest", "_n_rows")
    )
    hot_keys = (
        latest_parts.where(col("_n_rows") > HOT_KEY_ROW_THRESHOLD)
        .orderBy(desc("_n_rows"), *key_aliases)
        .limit(MAX_HOT_KEYS)
    )
    keys_match = [
        col(name).eqNullSafe(col(alias))
        for name, alias in zip(key, key_aliases, strict=True)
    ]
    is_superseded = col(_PART_COLUMN) < col("_newest")
    joined = rows.withColumn(_POSITION_COLUMN, F.hash("_metadata")).join(
        broadcast(hot_keys), keys_match, "left"
    )
    salt = when(isnotnull("_newest"), col(_POSITION_COLUMN)).alias(_POSITION_COLUMN)
    salted = joined.where(isnull("_newest") | ~is_superseded).select(
        *map(quoted, rows.columns), salt
    )
    # xxhash64 skips nulls, so only unsalted rows can match.
    hashes_match = xxhash64(*key, _POSITION_COLUMN) == xxhash64(*key_aliases)
    # Referencing the count here too lets both joins reuse one scan and shuffle of the upserts.
    return salted.join(
        latest_parts.where("_n_rows > 0"),
        [hashes_match, *keys_match, is_superseded],
        "left_anti",
    ).drop(_POSITION_COLUMN)


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.where(isnull(_TOMBSTONE_COLUMN)).drop(_PART_COLUMN, _TOMBSTONE_COLUMN)


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and return it as read back from storage."""
    table = StoredTable(rows.sparkSession, path)
    table.replace(rows)
    return table.read()


def read_table_or_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored table, falling back to plain Parquet written by another system."""
    table = StoredTable(spark, path)
    return table.read() if table.exists() else spark.read.parquet(path)
