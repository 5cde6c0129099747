"""Access to the drop folder where booking systems deliver plain or gzipped JSON Lines files.

Producers must write with a different extension and rename on completion. Only a file's extension and
contents determine whether it is accepted, regardless of its prefix. Files are never modified or deleted.
"""

import re
import uuid
import zlib
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradesieve import schema
from tradesieve.session import (
    create_empty_dataframe,
    prefer_driver_listing,
    new_scratch_path,
    create_small_dataframe,
)
from tradesieve.sources.filesystem import HadoopFileSystem

ENDINGS = (".jsonl", ".jsonl.gz")

# Gzip files up to this size are validated together in one job. Each larger file is streamed in a separate job.
GZIP_BYTES_IN_MEMORY = 128 * 1024 * 1024

# Spark skips names starting with a dot or underscore, expands glob characters, and fails on colons.
_NEEDS_ALIAS = re.compile(r"^[._]|[:*?\[\]{}\\]")

# Spark reports file names percent-encoded, but leaves plus signs unescaped.
_FILE_NAME = "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"

_DECOMPRESSORS = ("org.apache.hadoop.io.compress.", "java.util.zip.")
_PARALLEL_REQUESTS = 16

_SCANNED_LINE = schema.build_schema(
    file_name=schema.TEXT, split_start=schema.INTEGER, line_text=schema.TEXT
)
_ALIAS = schema.build_schema(file_name=schema.TEXT, delivered_as=schema.TEXT)


class FileReadResult(NamedTuple):
    """The ``lines`` read from a set of files, and the names of any permanently ``unreadable`` files.

    ``lines`` has the columns ``file_name``, ``line_text`` and ``split_start``, the byte offset of the
    input split that contains the line.
    """

    lines: DataFrame
    unreadable: set[str]


def _base_name(path: str) -> str:
    return path.rpartition("/")[2]


class DropFolder:
    """A snapshot of the file listing at ``path`` (a directory or a single file), taken at construction."""

    def __init__(
        self, spark: SparkSession, path: str, endings: Sequence[str] = ENDINGS
    ):
        self._spark = spark
        self._files = HadoopFileSystem(spark, str(path))
        path = self._files.absolute(str(path))
        self._folder = path if self._files.is_folder(path) else path.rpartition("/")[0]
        self.names = [
            name for name in self._files.names(path) if name.endswith(tuple(endings))
        ]

    def open(self, file_names: Collection[str]) -> FileReadResult:
        """Build a scan of only the given files, reporting corrupt gzip files and directories as unreadable."""
        aliases = self._make_aliases(
            [name for name in file_names if _NEEDS_ALIAS.search(name)]
        )
        paths = {
            name: aliases.get(name, f"{self._folder}/{name}") for name in file_names
        }
        corrupt_names = _find_corrupt_gzip_files(
            self._spark, [path for path in paths.values() if path.endswith(".gz")]
        )
        lines = _read_lines(
            self._spark,
            [path for path in paths.values() if _base_name(path) not in corrupt_names],
        )
        scanned_names = {unquote(_base_name(uri)) for uri in lines.inputFiles()}
        unreadable_names = {
            name
            for name, path in paths.items()
            if _base_name(path) not in scanned_names
        }
        return FileReadResult(
            self._under_delivered_names(lines, aliases) if aliases else lines,
            unreadable_names,
        )

    def move(self, file_names: Iterable[str], target: str) -> None:
        """Move the given files to the ``target`` directory, adding a random suffix on a name collision."""
        target = self._files.absolute(target)

        def move_file(name: str) -> None:
            suffix = (
                f".{uuid.uuid4().hex[:8]}"
                if self._files.exists(f"{target}/{name}")
                else ""
            )
            self._files.rename(f"{self._folder}/{name}", f"{target}/{name}{suffix}")

        self._files.make_folder(target)
        with ThreadPoolExecutor(_PARALLEL_REQUESTS) as pool:
            list(pool.map(move_file, file_names))

    def _make_aliases(self, file_names: Sequence[str]) -> dict[str, str]:
        if not file_names:
            return {}
        scratch_path = new_scratch_path(self._spark, "aliases")
        scratch_fs = HadoopFileSystem(self._spark, scratch_path)
        alias_dir = scratch_fs.absolute(scratch_path)
        aliases = {
            name: f"{alias_dir}/{uuid.uuid4().hex}.{name.rpartition('.')[2]}"
            for name in file_names
        }
        scratch_fs.make_folder(alias_dir)
        with ThreadPoolExecutor(_PARALLEL_REQUESTS) as pool:
            list(
                pool.map(
                    self._files.alias,
                    (f"{self._folder}/{name}" for name in aliases),
                    aliases.values(),
                )
            )
        return aliases

    def _under_delivered_names(
        self, lines: DataFrame, aliases: Mapping[str, str]
    ) -> DataFrame:
        alias_records = [
            {"file_name": _base_name(alias), "delivered_as": name}
            for name, alias in aliases.items()
        ]
        joined_df = lines.join(
            F.broadcast(create_small_dataframe(self._spark, alias_records, _ALIAS)),
            "file_name",
            "left",
        )
        return joined_df.withColumn(
            "file_name", F.coalesce("delivered_as", "file_name")
        ).drop("delivered_as")


def _read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    if not paths:
        return create_empty_dataframe(spark, _SCANNED_LINE)
    with prefer_driver_listing(spark):
        text_df = spark.read.text(paths, lineSep="\n")
    line_expr = (
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text"
    )
    return text_df.selectExpr(
        _FILE_NAME, "_metadata.file_block_start AS split_start", line_expr
    )


def _find_corrupt_gzip_files(spark: SparkSession, paths: list[str]) -> set[str]:
    """Return the names of the gzip files in ``paths`` that cannot be fully decompressed."""

    def is_valid_gzip(content: pa.Buffer) -> bool:
        decompressor = zlib.decompressobj(31)
        chunk_size = 16 * 1024
        try:
            for offset in range(0, len(content), chunk_size):
                remaining = content[offset : offset + chunk_size]
                while len(remaining):
                    decompressor = (
                        zlib.decompressobj(31) if decompressor.eof else decompressor
                    )
                    decompressor.decompress(remaining)
                    remaining = decompressor.unused_data
        except zlib.error:
            return False
        return decompressor.eof

    def select_corrupt_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["file_name"]).filter(
                [not is_valid_gzip(content.as_buffer()) for content in batch["content"]]
            )

    if not paths:
        return set()
    with prefer_driver_listing(spark):
        files_df = (
            spark.read.format("binaryFile")
            .load(paths)
            .selectExpr(_FILE_NAME, "length", "content")
        )
    fits_in_memory = F.col("length") <= GZIP_BYTES_IN_MEMORY
    corrupt_names = {
        row.file_name
        for row in files_df.filter(fits_in_memory)
        .mapInArrow(select_corrupt_files, "file_name string")
        .collect()
    }
    large_file_names = {
        row.file_name
        for row in files_df.filter(~fits_in_memory).select("file_name").collect()
    }
    return corrupt_names | {
        _base_name(path)
        for path in paths
        if _base_name(path) in large_file_names and not _can_decompress(spark, path)
    }


def _can_decompress(spark: SparkSession, path: str) -> bool:
    """Return whether a file can be decompressed. Other errors may be transient and are re-raised."""
    try:
        _read_lines(spark, [path]).count()
    except Py4JJavaError as exc:
        cause = exc.java_exception
        while cause.getCause() is not None:
            cause = cause.getCause()
        frames = cause.getStackTrace()
        if len(frames) and frames[0].getClassName().startswith(_DECOMPRESSORS):
            return False
        raise
    return True


def write_json_lines(lines: DataFrame, output_dir: str) -> None:
    """Write a column of JSON strings to a new ``output_dir`` as ``.jsonl`` files for the loader."""
    lines.write.text(output_dir, compression="none")
    fs = HadoopFileSystem(lines.sparkSession, output_dir)
    for name in fs.names(output_dir):
        if name.endswith(".txt"):
            fs.rename(
                f"{output_dir}/{name}",
                f"{output_dir}/{name.removesuffix('.txt')}{ENDINGS[0]}",
            )
