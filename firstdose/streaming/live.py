"""Manage streaming queries that write to a stored table."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from firstdose.sources.files import HadoopFolder
from firstdose.sources.store import StoredTable

ROWS_PER_STATE_KEY = 500

# Late data is always accepted, so state never expires and must stay off the executor heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the RocksDB settings not already configured on the session. Queries copy them at startup."""
    unset_keys = [
        name for name in _ROCKSDB_STATE_SETTINGS if spark.conf.get(name, None) is None
    ]
    for name in unset_keys:
        spark.conf.set(name, _ROCKSDB_STATE_SETTINGS[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


@dataclass
class LiveTable:
    """A stored table and the streaming queries that maintain it.

    The table, checkpoints and auxiliary tables share one ``folder``. Restarting with it resumes from the checkpoints.

    Attributes:
        every: trigger interval, such as ``"5 minutes"``. If omitted, the queries process all available data
            and then terminate.
        expected_rows: estimated total row count of the streams. If set, several patients or stops share each state key,
            which makes large batches much cheaper than using one key each. The key count is fixed on the first run.
    """

    spark: SparkSession
    folder: str
    every: str | None = None
    expected_rows: int | None = None
    queries: list[StreamingQuery] = field(default_factory=list, init=False)

    def stored(self, name: str = "table") -> StoredTable:
        """Return the output table, which is created by the first micro-batch, or a named auxiliary table."""
        return StoredTable(self.spark, f"{self.folder}/{name}")

    def n_state_keys(self) -> int:
        """Return the number of state keys that patients or stops are hashed into."""
        folder = HadoopFolder(self.spark, self.folder)
        file_name = "state_keys.txt"
        if file_name not in folder.names():
            n_keys = (
                2**62
                if self.expected_rows is None
                else self.expected_rows // ROWS_PER_STATE_KEY + 1
            )
            folder.create_text(file_name, str(n_keys))
        return int(folder.read_text(file_name))

    def start(self, writer: DataStreamWriter, name: str) -> None:
        """Start a query with its own checkpoint location under ``folder``."""
        triggered_writer = (
            writer.trigger(processingTime=self.every)
            if self.every
            else writer.trigger(availableNow=True)
        )
        with _use_rocksdb_state_store(self.spark):
            self.queries.append(
                triggered_writer.option(
                    "checkpointLocation", f"{self.folder}/checkpoints/{name}"
                ).start()
            )

    def maintain(
        self, changes: DataFrame, process_batch: Callable[[DataFrame], object]
    ) -> LiveTable:
        """Start a query that calls ``process_batch`` on each micro-batch of new or updated rows."""
        self.start(
            changes.writeStream.outputMode("update").foreachBatch(
                lambda batch, _: process_batch(batch)
            ),
            "table",
        )
        return self

    def wait(self) -> DataFrame:
        """Wait for the queries to terminate and return the table. If one fails, the others are stopped."""
        try:
            for query in self.queries:
                query.awaitTermination()
        finally:
            self.stop()
        return self.stored().read()

    def stop(self) -> None:
        """Stop the queries. Any in-flight micro-batch is reprocessed on restart."""
        for query in self.queries:
            query.stop()
