"""File operations missing from the DataFrame API, for any file system that Spark supports."""

import os
import uuid
from contextlib import suppress

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _to_local_path(path: str) -> str | None:
    """Return the OS path for a :meth:`HadoopFileSystem.absolute` path on a local or mounted disk, otherwise None.

    Direct OS calls are much faster than calls into the JVM.
    """
    return (
        path.removeprefix("file:")
        if path.startswith("file:/") and not path.startswith("file://")
        else None
    )


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``location``: HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._spark = spark
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        # Bypass local checksum files, as Hadoop cannot build their paths for file names containing a colon.
        if is_instance_of(
            spark.sparkContext._gateway,
            self._system,
            "org.apache.hadoop.fs.LocalFileSystem",
        ):
            self._system = self._system.getRawFileSystem()

    def exists(self, path: str) -> bool:
        return (
            os.path.exists(local_path)
            if (local_path := _to_local_path(path))
            else self._system.exists(self._path(path))
        )

    def absolute(self, path: str) -> str:
        """Return ``path`` fully qualified with its scheme, making it independent of the working directory."""
        return self._system.makeQualified(self._path(path)).toString()

    def is_folder(self, path: str) -> bool:
        return self._system.getFileStatus(self._path(path)).isDirectory()

    def names(self, path: str) -> list[str]:
        """List a directory's entry names non-recursively, including hidden ones. For a file, list its own name."""
        entries = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.listStatus(self._path(path))
        )
        # Fetch all paths as one string, because a JVM call per entry would take longer than the listing itself.
        joined_paths = (
            self._java("scala.collection.immutable.ArraySeq")
            .unsafeWrapArray(entries)
            .mkString("\0")
        )
        return sorted(
            entry.rpartition("/")[2] for entry in joined_paths.split("\0") if entry
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def rename(self, source: str, target: str) -> None:
        """Rename a file, raising ``FileExistsError`` if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if _to_local_path(source) and _to_local_path(target):
            # If the OS rename fails, fall back to Hadoop, which also supports cross-device moves.
            with suppress(OSError):
                return os.rename(_to_local_path(source), _to_local_path(target))
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def move_once(self, source: str, target: str) -> None:
        """Move ``source`` to ``target`` idempotently, tolerating a concurrent move by another process."""
        if not self.exists(target):
            self.make_folder(target.rpartition("/")[0])
            try:
                self.rename(source, target)
            except (OSError, Py4JJavaError):
                if not self.exists(target):
                    raise

    def copy(self, source: str, target: str) -> None:
        """Copy a file to a new path, which may be on another file system."""
        target_fs = HadoopFileSystem(self._spark, target)._system
        hadoop_conf = self._system.getConf()
        copy = self._java("org.apache.hadoop.fs.FileUtil").copy
        copy(
            self._system,
            self._path(source),
            target_fs,
            self._path(target),
            False,
            False,
            hadoop_conf,
        )

    def alias(self, source: str, target: str) -> None:
        """Create a symlink to ``source`` at ``target``, falling back to a copy if symlinks are unavailable."""
        if _to_local_path(source) and _to_local_path(target):
            with suppress(OSError):
                return os.symlink(_to_local_path(source), _to_local_path(target))
        self.copy(source, target)

    def _java(self, class_name: str):
        return getattr(self._spark._jvm, class_name)
