"""Job utilities for shared scratch space, size checks and concurrent writes."""

from __future__ import annotations

import io
import tempfile
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import TypeVar
from uuid import uuid4
from zipfile import ZipFile

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firstdose.sources.files import HadoopFolder

Result = TypeVar("Result")

MAX_BROADCAST_ROWS = 1_000_000
MAX_COLLECTED_ROWS = 100_000
MAX_CONCURRENT_JOBS = 6

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_PACKAGE_ARCHIVE = "firstdose-modules.zip"


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="firstdose-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """An unused path in the cluster's shared folder, ``spark.checkpoint.dir``."""
    return f"{_shared_folder(spark)}/firstdose/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it is computed once and survives executor loss."""
    path = new_work_folder(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether a narrow table is small enough to broadcast. Intended for stored tables, where counting is cheap."""
    return rows.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table ``is_broadcastable``; otherwise leave it to a regular shuffle join."""
    return broadcast(rows) if is_broadcastable(rows) else rows


def collect_bounded(rows: DataFrame, description: str) -> list[Row]:
    """Collect a table whose size is independent of the patient count. Raise rather than truncate if it exceeds the limit."""
    collected = rows.limit(MAX_COLLECTED_ROWS + 1).collect()
    if len(collected) > MAX_COLLECTED_ROWS:
        raise ValueError(f"{description} has more than {MAX_COLLECTED_ROWS} rows")
    return collected


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a single-partition DataFrame from local rows, preserving order. Arrow avoids starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(1)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors, once per application, so they can import it without installing it."""
    sc = spark.sparkContext
    submitted_as_archive = not _PACKAGE_DIR.is_dir()
    if submitted_as_archive or any(
        name.endswith(_PACKAGE_ARCHIVE) for name in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
    folder = HadoopFolder(spark, new_work_folder(spark, "modules"))
    folder.create(_PACKAGE_ARCHIVE, buffer.getvalue())
    sc.addPyFile(f"{folder.path}/{_PACKAGE_ARCHIVE}")


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently, so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
