"""Commit protocol for data sources whose tasks write whole files directly to their final paths."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from uuid import uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)

from firstdose.sources.files import HadoopFolder, ArrowFolder
from firstdose.sources.workspace import ship_package


def append_with_data_source(
    source: type[DataSource], rows: DataFrame, path: str, **options: str | int | bool
) -> None:
    """Append using a Python data source. Spark resolves it from the thread's active session, not the DataFrame's."""
    spark = rows.sparkSession
    ship_package(spark)
    spark.dataSource.register(source)
    jvm_session_class = spark._jvm.SparkSession
    previous_session = jvm_session_class.getActiveSession()
    jvm_session_class.setActiveSession(spark._jsparkSession)
    try:
        rows.write.format(source.name()).mode("append").save(
            HadoopFolder(spark, path).qualified(), **options
        )
    finally:
        if previous_session.isDefined():
            jvm_session_class.setActiveSession(previous_session.get())


@contextmanager
def batches_by_count(spark: SparkSession, batch_size: int | None) -> Iterator[None]:
    """Use Arrow batches of ``batch_size`` rows, if given, for this thread's jobs. Intended for rows of known width.

    Spark otherwise recomputes every column's size after each row, which nearly doubles the cost of writing a wide table.
    Has no effect if the session already configures either batch limit.
    """
    sc = spark.sparkContext
    prefix = "spark.sql.execution.arrow"
    limits = {
        f"{prefix}.maxRecordsPerBatch": str(batch_size),
        f"{prefix}.maxBytesPerBatch": str(2**31 - 1),
    }
    should_override = batch_size is not None and all(
        spark.conf.get(name, None) is None for name in limits
    )
    previous_properties = {
        name: sc.getLocalProperty(name) for name in limits if should_override
    }
    try:
        for name in previous_properties:
            sc.setLocalProperty(name, limits[name])
        yield
    finally:
        for name, value in previous_properties.items():
            sc.setLocalProperty(name, value)


@dataclass
class FileCommitMessage(WriterCommitMessage):
    """Names of the files written by one task attempt, in write order."""

    names: list[str]


@dataclass
class WholeFileWriter(DataSourceArrowWriter):
    """Appends files to the folder ``path``, with file names that sort in row order.

    Each task attempt includes its ID in its file names and deletes its files on failure. Job commit renames nothing:
    it deletes files left by lost or duplicate attempts and adds an empty ``_committed`` marker. Job abort deletes all
    files from this write and leaves other files untouched.
    """

    path: str
    suffix: str
    write_id: str = field(default_factory=lambda: uuid4().hex, init=False)

    @abstractmethod
    def files(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Iterable[bytes]]:
        """Yield the content of each of a task's files. Each is fully consumed before the next is requested."""

    def write(self, batches: Iterator[pa.RecordBatch]) -> FileCommitMessage:
        task_context = TaskContext.get()
        folder = ArrowFolder(self.path)
        file_names = []
        attempt_suffix = f"{self.write_id}-{task_context.taskAttemptId()}{self.suffix}"
        try:
            for content in self.files(batches):
                file_names.append(
                    f"part-{task_context.partitionId():07d}-{len(file_names):05d}-{attempt_suffix}"
                )
                folder.create(file_names[-1], content)
        except BaseException:
            folder.remove_own(attempt_suffix)
            raise
        return FileCommitMessage(file_names)

    def commit(self, messages: list[FileCommitMessage]) -> None:
        folder = ArrowFolder(self.path)
        folder.remove_own(
            self.write_id, (name for message in messages for name in message.names)
        )
        folder.create(f"_committed-{self.write_id}", [])

    def abort(self, messages: list[FileCommitMessage | None]) -> None:
        ArrowFolder(self.path).remove_own(self.write_id)
