"""Paths on any Spark-supported file system, and versioned outputs with atomic commits."""

from __future__ import annotations

import re
import uuid
from collections import deque
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


class StoragePath:
    """A file or directory on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)

    @classmethod
    def of_uri(cls, spark: SparkSession, uri: str) -> StoragePath:
        """Build a path from a percent-encoded URI, as reported by Spark."""
        return cls(spark, unquote(uri))

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def excerpts(self, offsets: Iterable[int], length: int) -> list[bytes]:
        """Read up to ``length`` bytes from this file at each of the ``offsets``."""
        file_system, path = self._resolve()
        chunks = []
        with closing(file_system.open(path)) as stream:
            for offset in offsets:
                stream.seek(offset)
                chunks.append(stream.readNBytes(length))
        return chunks

    def folder_names(self) -> list[str]:
        """Return the sorted names of the immediate subdirectories, or an empty list if the path does not exist."""
        file_system, path = self._resolve()
        entries = file_system.listStatus(path) if file_system.exists(path) else []
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def create(self, content: bytes = b"") -> None:
        """Create a small file, failing if it already exists."""
        file_system, path = self._resolve()
        with closing(file_system.create(path, False)) as stream:
            stream.write(content)

    def create_temporary(self) -> None:
        """Create a directory that is deleted on application exit, failing if it already exists."""
        file_system, path = self._resolve()
        if file_system.exists(path):
            raise FileExistsError(self.path)
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)


class VersionedFolder:
    """An output directory that resolves to its latest committed version.

    Each run writes to a new numbered subdirectory and commits it by writing a marker file last. Readers therefore
    see either the old version or the new one, never a mix, and a failed run has no visible effect and can safely be
    retried. Nothing is renamed or overwritten, so this is safe on object stores and with concurrent readers.

    Versions from earlier runs are always retained. A writer that commits many versions, such as a stream, can set
    ``keep`` to retain only the most recent of its own.
    """

    COMPLETE = "_COMPLETE"
    _NAME = re.compile(r"v(\d{8})-[0-9a-f]{8}")

    def __init__(self, spark: SparkSession, path: str, keep: int | None = None) -> None:
        self.root = StoragePath(spark, path)
        self._keep = keep
        self._own_versions: deque[StoragePath] = deque()

    def _names(self) -> list[str]:
        return [name for name in self.root.folder_names() if self._NAME.fullmatch(name)]

    def versions(self) -> Iterator[StoragePath]:
        """Yield the committed versions, newest first."""
        for name in reversed(self._names()):
            if (self.root / name / self.COMPLETE).exists():
                yield self.root / name

    def current(self) -> StoragePath:
        version = next(self.versions(), None)
        if version is None:
            raise FileNotFoundError(
                f"nothing complete has been written to {self.root.path}"
            )
        return version

    @contextmanager
    def new_version(self) -> Iterator[StoragePath]:
        """Yield a directory to write to, and commit it as the current version if the block exits without error."""
        latest_number = max(
            (int(self._NAME.fullmatch(name)[1]) for name in self._names()), default=0
        )
        version = self.root / f"v{latest_number + 1:08d}-{uuid.uuid4().hex[:8]}"
        yield version
        (version / self.COMPLETE).create()

        self._own_versions.append(version)
        if self._keep and len(self._own_versions) > self._keep:
            file_system, expired_path = self._own_versions.popleft()._resolve()
            file_system.delete(expired_path, True)


def save_table(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` as a new version of a Parquet table and return a DataFrame that reads that version."""
    spark = rows.sparkSession
    with VersionedFolder(spark, folder).new_version() as version:
        rows.write.parquet(version.path)
    return spark.read.schema(rows.schema).parquet(version.path)


def load_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current version of a table written by ``save_table``."""
    return spark.read.parquet(VersionedFolder(spark, folder).current().path)
