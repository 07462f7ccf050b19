"""File I/O and directory listings on shared file systems, for both the driver and Python workers."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from io import BufferedReader
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import SparkSession

_READ_AHEAD_BYTES = 1 << 18


class HadoopFolder:
    """A folder on HDFS, an object store or a mounted disk, accessed through Spark's Hadoop client."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toString()

    def is_file(self) -> bool:
        """Return whether the path points to a file rather than a folder."""
        return self._files.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into memory."""
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Write ``text`` to a new UTF-8 file using ``create``."""
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically by renaming a temporary file. Raise ``FileExistsError`` if it already exists."""
        temp_name = f"_draft-{uuid4().hex}"
        stream = self._files.create(self._new_path(self._path, temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file. Raise ``FileExistsError`` if the target already exists."""
        target = self._new_path(self._path, new_name)
        if self._files.exists(target) or not self._files.rename(
            self._new_path(self._path, name), target
        ):
            raise FileExistsError(
                f"{target.toString()} was written by another run in the meantime"
            )


class ArrowFolder:
    """A folder accessed through PyArrow file systems, for Python workers, which have no Hadoop client."""

    def __init__(self, path: str) -> None:
        self._files, self._path = _resolve_arrow_path(path)

    @classmethod
    def sizes(cls, paths: Sequence[str]) -> dict[str, int]:
        """Return the size in bytes of each file in ``paths``, listing each parent folder only once."""
        folders = {path.rpartition("/")[0] for path in paths}
        file_sizes = {
            f"{folder}/{name}": size
            for folder in folders
            for name, size in cls(folder)._listing().items()
        }
        return {path: file_sizes[path] for path in paths}

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        return sorted(self._listing())

    def create(self, name: str, chunks: Iterable[bytes]) -> None:
        """Write ``chunks`` to the temporary file ``_draft-<name>.tmp`` and rename it to ``name`` once complete."""
        self._files.create_dir(self._path)
        temp_path = f"{self._path}/_draft-{name}.tmp"
        with self._files.open_output_stream(temp_path, compression=None) as stream:
            for chunk in chunks:
                stream.write(chunk)
        self._files.move(temp_path, f"{self._path}/{name}")

    def remove_own(self, run_id: str, keep: Iterable[str] = ()) -> None:
        """Delete this run's files, identified by the random ``run_id`` in their names, except those in ``keep``."""
        for name in {name for name in self.names() if run_id in name}.difference(keep):
            self._files.delete_file(f"{self._path}/{name}")

    def _listing(self) -> dict[str, int]:
        file_infos = self._files.get_file_info(
            FileSelector(self._path, allow_not_found=True)
        )
        return {info.base_name: info.size for info in file_infos}


def open_in_task(path: str) -> BinaryIO:
    """Open a file for buffered random-access reads, resolving the path the same way as ``ArrowFolder``."""
    filesystem, file_path = _resolve_arrow_path(path)
    return BufferedReader(filesystem.open_input_file(file_path), _READ_AHEAD_BYTES)


def _resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    uri = f"file:{path}" if path.startswith("/") else re.sub(r"^s3[an]:", "s3:", path)
    return FileSystem.from_uri(quote(uri, safe=":/@"))
