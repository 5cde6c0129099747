"""Parquet tables with atomic commits.

Overwriting a Parquet directory empties it first, and a failed append can leave partial output behind.
Every write therefore goes to a new directory and is committed by a versioned JSON manifest listing the
directories that make up the table. A job that fails before the commit has no effect on readers.

A read is always a plain scan of those directories. Updates rewrite the affected partitions (copy-on-write).

Files are never deleted or overwritten. A table is meant to have one writer at a time.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradesieve.errors import WriteConflictError
from tradesieve.operators.skew import KeySet
from tradesieve.session import (
    cached,
    default_settings,
    create_empty_dataframe,
    prefer_driver_listing,
)
from tradesieve.sources.filesystem import HadoopFileSystem

# Number of buckets assigned to a keyed table on its first write. Defaults to one per core.
NUM_BUCKETS_KEY = "spark.tradesieve.tableBuckets"

# An upsert compacts files below this size with its new rows. Larger files are rewritten by the tasks that read them.
SMALL_FILE_BYTES = 512 * 1024

PARTITION_COLUMN = "partition"
_UNDATED_PARTITION = "undated"

# Each partition is written to a separate file, so even small writes benefit from parallelism.
_PARALLEL_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k"
}

# Concurrent writers let unordered writes skip the sort. A task sorts only if it has more partitions than this limit.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

# The manifest marks a write as complete, so Spark's _SUCCESS file is not needed.
_NO_SUCCESS_MARKER_SETTINGS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

_PENDING = "pending"
_APPENDS = "appends"
_REWRITES = "rewrites"

# Limit the input split size: sorting needs about ten times the Parquet size in memory.
_IN_MEMORY_SORT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "32m"}

Transform = Callable[[DataFrame], DataFrame]


class WriterProgress(NamedTuple):
    """The position of a ``writer``, committed with the data so that a restart can skip completed writes."""

    writer: str
    position: int | str


class RowUpdate(NamedTuple):
    """A row-level update. ``change`` must only modify rows matching ``where`` and keep them in their partitions."""

    where: Column
    change: Transform


class LookupResult(NamedTuple):
    """The lookup ``keys``, including duplicates, and the matching ``stored`` rows."""

    keys: DataFrame
    stored: DataFrame


@dataclass(frozen=True)
class _TablePart:
    folder: str
    partition: str | None = None
    in_order: bool = False


@dataclass(frozen=True)
class _TableManifest:
    version: int = 0
    parts: Sequence[_TablePart] = ()
    appended: Sequence[str] = ()
    progress: dict[str, int | str] = field(default_factory=dict)
    buckets: int | None = None


class Table:
    """A versioned table at ``path`` with a declared ``schema``. Reads are empty until the first write.

    A table with a ``key`` supports upserts and is partitioned into hash buckets of that key. A table
    without one supports appends and is partitioned by the date expression ``period``, if given.

    Passing a :class:`WriterProgress` makes a write idempotent: it is skipped if already committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
        period: Column | None = None,
        parquet_options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self._period = period
        self._parquet_options = {
            **_NO_SUCCESS_MARKER_SETTINGS,
            **(parquet_options or {}),
        }
        self._files = HadoopFileSystem(spark, path)
        self._newest_seen = _TableManifest()
        self._first_buckets = int(
            spark.conf.get(NUM_BUCKETS_KEY, str(spark.sparkContext.defaultParallelism))
        )

    @property
    def version(self) -> int:
        """The current table version, equal to the number of commits."""
        return self._contents().version

    @property
    def partition(self) -> Column:
        """The expression that computes a row's partition value as a string."""
        return self._partition_in(self._contents())

    @property
    def buckets(self) -> int:
        """The number of hash buckets in a keyed table."""
        return self._contents().buckets or self._first_buckets

    def appends_folder(self) -> str:
        """Return the directory that holds only committed appends, for use as a streaming source."""
        self._files.make_folder(f"{self.path}/{_APPENDS}")
        self._expose(self._contents())
        return f"{self.path}/{_APPENDS}"

    def progress(self, writer: str) -> int | str | None:
        """Return the last position committed by ``writer``, if any."""
        return self._contents().progress.get(writer)

    def has_done(self, step: WriterProgress | None) -> bool:
        position = self.progress(step.writer) if step else None
        return position is not None and position >= step.position

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot at ``version``. Later writes do not affect the result."""
        return self._scan(
            part.folder
            for part in self._load(self.version if version is None else version).parts
        )

    def appended(self, after_version: int, end_version: int | None = None) -> DataFrame:
        """Read appends in ``(after_version, end_version]``, by default up to the latest. Older files are not opened."""
        versions = range(
            after_version + 1,
            (self.version if end_version is None else end_version) + 1,
        )
        return self._scan(
            folder for version in versions for folder in self._load(version).appended
        )

    def partitions(self) -> list[str]:
        """Return the sorted partition values that have a directory."""
        return sorted({part.partition for part in self._contents().parts} - {None})

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of the rows in ``df``."""
        return set(df.agg(F.collect_set(self.partition)).first()[0])

    def by_partition(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by table partition to avoid one file per task per partition. Large partitions are split."""
        return (
            df.withColumn(PARTITION_COLUMN, self.partition)
            .hint("rebalance", PARTITION_COLUMN)
            .drop(PARTITION_COLUMN)
        )

    def untidy_partitions(self) -> set[str]:
        """Return partitions that need compaction: those that are not one sorted write or that contain adopted rows."""
        parts = self._contents().parts
        write_counts = Counter(part.partition for part in parts)
        uncompacted = {
            part.partition
            for part in parts
            if write_counts[part.partition] > 1 or not part.in_order
        }
        if None in uncompacted:
            uncompacted |= self.partitions_of(self.read_partitions(()))
        return uncompacted - {None}

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read ``partitions`` plus all adopted data. Other directories are pruned without being listed."""
        return self._scan(self.folders(partitions))

    def look_up(self, df: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in ``df``, scanning only the matching buckets."""
        if not self.folders():
            return self.read()
        keys = self._keys_of(df)
        return keys.pick(self.read_partitions(keys.summary))

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the current snapshot's data directories, or only those :meth:`read_partitions` would scan."""
        parts = self._contents().parts
        return [
            self._location(part.folder)
            for part in parts
            if partitions is None or _matches_partitions(part, partitions)
        ]

    def adopt(self, dataset_path: str) -> None:
        """Initialize a new table from an existing Parquet dataset, which is never copied or modified."""
        folder = HadoopFileSystem(self.spark, dataset_path).absolute(dataset_path)
        self._commit(_TableManifest(), [_TablePart(folder)], None, [folder])

    def note(self, step: WriterProgress) -> None:
        """Commit ``step`` as its writer's position, regardless of the previous one, without changing any data."""
        manifest = self._contents()
        self._commit(manifest, manifest.parts, step)

    def replace(self, df: DataFrame, step: WriterProgress | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        if not self.has_done(step):
            manifest = self._contents()
            self._commit(
                manifest,
                self._write(df, manifest, self._by_key if self.key else None),
                step,
            )

    def append(self, df: DataFrame, step: WriterProgress | None = None) -> None:
        """Append ``df`` to the table."""
        if self.key:
            raise ValueError(f"{self.path} has a key; upsert into it instead")
        if not self.has_done(step):
            manifest = self._contents()
            parts = self._write(df, manifest, area=_APPENDS)
            self._commit(
                manifest,
                [*manifest.parts, *parts],
                step,
                [part.folder for part in parts],
            )

    def rewrite(
        self,
        partitions: Collection[str],
        transform: Transform,
        step: WriterProgress | None = None,
        arrange: Transform | None = None,
        in_pieces: bool = False,
    ) -> None:
        """Rewrite the rows of :meth:`read_partitions` with ``transform``, leaving other directories unchanged.

        ``arrange`` repartitions and sorts the output, which at that point includes ``PARTITION_COLUMN``.
        Set ``in_pieces`` if it leaves the partitions fragmented, to mark them as needing compaction.
        """
        if not self.has_done(step):
            manifest = self._contents()
            parts = self._write(
                transform(self.read_partitions(partitions)), manifest, arrange
            )
            parts = (
                [replace(part, in_order=False) for part in parts]
                if in_pieces
                else parts
            )
            self._commit(
                manifest,
                [
                    *(
                        part
                        for part in manifest.parts
                        if not _matches_partitions(part, partitions)
                    ),
                    *parts,
                ],
                step,
            )

    def update(self, update: RowUpdate) -> None:
        """Rewrite the partitions affected by ``update``, if any. Only adopted data requires a shuffle."""
        if partitions := self.partitions_of(self.read().filter(update.where)):
            arrange = self._by_key if self.folders(()) else self._sorted
            self.rewrite(partitions, update.change, arrange=arrange)

    def upsert(
        self,
        df: DataFrame,
        keep: Column | bool = True,
        step: WriterProgress | None = None,
        others: RowUpdate | None = None,
        found: LookupResult | None = None,
    ) -> None:
        """For each key in ``df``, replace all stored rows with the incoming rows that satisfy ``keep``.

        A key with no such row is deleted. ``others`` is applied to the remaining rows in the same commit.
        Rows in large files are already bucketed, so only candidates for replacement are shuffled.

        If exactly the keys of ``df`` were looked up since the last write, pass the result as ``found`` to
        identify the rows to replace. ``df`` is then evaluated only for the write.
        """
        if not self.key:
            raise ValueError(f"{self.path} has no key to upsert by")
        if not self.folders():
            self.replace(df.filter(F.lit(keep)), step)
        elif not self.has_done(step):
            changes_df = self._conform(df, F.lit(keep).alias("_kept"))
            with nullcontext() if found else cached(changes_df):
                keys = self._keys_of(found.stored if found else changes_df)
                upserts_df = changes_df.filter("_kept").drop("_kept")
                affected_partitions = (
                    self.partitions_of(found.keys) if found else set(keys.summary)
                )
                if others and (
                    other_partitions := set(self.partitions()) - affected_partitions
                ):
                    affected_partitions |= self.partitions_of(
                        self.read_partitions(other_partitions).filter(others.where)
                    )

                def apply_row_update(existing_df: DataFrame) -> DataFrame:
                    return others.change(existing_df) if others else existing_df

                def merge(existing_df: DataFrame) -> DataFrame:
                    return keys.omit(apply_row_update(existing_df)).unionByName(
                        upserts_df
                    )

                def merge_with_partial_shuffle(existing_df: DataFrame) -> DataFrame:
                    in_small_file = F.col("_metadata.file_size") < SMALL_FILE_BYTES
                    unmatched_df, candidates_df = keys.sift(
                        existing_df.filter(~in_small_file).select(existing_df.columns)
                    )
                    to_shuffle_df = candidates_df.unionByName(
                        existing_df.filter(in_small_file).select(existing_df.columns)
                    )
                    return apply_row_update(unmatched_df).unionByName(
                        self.by_partition(merge(to_shuffle_df))
                    )

                if self._has_large_buckets(affected_partitions):
                    with default_settings(self.spark, _IN_MEMORY_SORT_SETTINGS):
                        self.rewrite(
                            affected_partitions,
                            merge_with_partial_shuffle,
                            step,
                            self._sorted,
                            in_pieces=True,
                        )
                else:
                    self.rewrite(affected_partitions, merge, step, self._by_key)

    def rebucket(self, num_buckets: int) -> None:
        """Repartition the table into ``num_buckets`` buckets, preserving all rows and writer progress."""
        if not self.key:
            raise ValueError(f"{self.path} has no key to bucket by")
        rebucketed_manifest = replace(self._contents(), buckets=num_buckets)
        self._commit(
            rebucketed_manifest,
            self._write(self.read(), rebucketed_manifest, self._by_key),
            None,
        )

    def _partition_in(self, manifest: _TableManifest) -> Column:
        if self.key:
            return F.pmod(
                F.xxhash64(*self.key), manifest.buckets or self._first_buckets
            ).cast("string")
        return F.coalesce(F.lit(self._period).cast("string"), F.lit(_UNDATED_PARTITION))

    def _keys_of(self, df: DataFrame) -> KeySet:
        return KeySet(df, *self.key, summary=F.collect_set(self.partition))

    def _by_key(self, df: DataFrame) -> DataFrame:
        return self._sorted(df.hint("rebalance", PARTITION_COLUMN))

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(PARTITION_COLUMN, *self.key)

    def _has_large_buckets(self, partitions: Collection[str]) -> bool:
        """Return whether any of ``partitions`` may hold a large file. False if there is adopted (unbucketed) data."""
        sizes = (self._files.size(folder) for folder in self.folders(partitions))
        return not self.folders(()) and any(size >= SMALL_FILE_BYTES for size in sizes)

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        if locations := list(map(self._location, folders)):
            with prefer_driver_listing(self.spark):
                return self.spark.read.schema(self.schema).parquet(*locations)
        return create_empty_dataframe(self.spark, self.schema)

    def _conform(self, df: DataFrame, *extra_columns: Column) -> DataFrame:
        """Validate and select the schema's columns, so that a type mismatch fails on write, not on a later read."""
        actual_fields = {column.simpleString() for column in df.schema}
        if missing_fields := [
            column.simpleString()
            for column in self.schema
            if column.simpleString() not in actual_fields
        ]:
            raise TypeError(f"rows for {self.path} lack {', '.join(missing_fields)}")
        return df.select(*self.schema.names, *extra_columns)

    def _write(
        self,
        df: DataFrame,
        manifest: _TableManifest,
        arrange: Transform | None = None,
        area: str = _REWRITES,
    ) -> list[_TablePart]:
        """Write one directory per partition. Appends are staged so that streams cannot see them before the commit."""
        write_id = f"{manifest.version + 1:08d}-{uuid.uuid4().hex[:12]}"
        folder = f"{self.path}/{_PENDING if area == _APPENDS else area}/{write_id}"
        df = self._conform(df, self._partition_in(manifest).alias(PARTITION_COLUMN))
        df = arrange(df) if arrange else df
        if not self.key and self._period is None:
            df.drop(PARTITION_COLUMN).write.options(**self._parquet_options).parquet(
                folder
            )
            return [
                _TablePart(
                    f"{area}/{write_id}",
                    _UNDATED_PARTITION,
                    in_order=arrange is not None,
                )
            ]
        with default_settings(
            df.sparkSession,
            (
                _PARALLEL_WRITE_SETTINGS
                if arrange
                else _PARALLEL_WRITE_SETTINGS | _UNSORTED_WRITE_SETTINGS
            ),
        ):
            df.write.options(**self._parquet_options).partitionBy(
                PARTITION_COLUMN
            ).parquet(folder)
        return [
            _TablePart(
                f"{area}/{write_id}/{entry}",
                entry.removeprefix(f"{PARTITION_COLUMN}="),
                in_order=arrange is not None,
            )
            for entry in self._files.names(folder)
            if entry.startswith(f"{PARTITION_COLUMN}=")
        ]

    def _commit(
        self,
        base_manifest: _TableManifest,
        parts: Sequence[_TablePart],
        step: WriterProgress | None,
        appended_folders: Sequence[str] = (),
    ) -> None:
        progress = {**base_manifest.progress, **dict([step] if step else [])}
        new_manifest = _TableManifest(
            base_manifest.version + 1,
            parts,
            appended_folders,
            progress,
            base_manifest.buckets or self._first_buckets,
        )
        try:
            self._files.create_text(
                self._version_file(new_manifest.version),
                json.dumps(asdict(new_manifest)),
            )
        except FileExistsError as exc:
            raise WriteConflictError(
                f"{self.path} already has a version {new_manifest.version}"
            ) from exc
        self._expose(new_manifest)

    def _expose(self, manifest: _TableManifest) -> None:
        """Move a committed append out of staging. If the writer failed first, the next reader completes the move."""
        if manifest.appended and manifest.appended[0].startswith(f"{_APPENDS}/"):
            write_id = manifest.appended[0].split("/")[1]
            self._files.move_once(
                f"{self.path}/{_PENDING}/{write_id}",
                f"{self.path}/{_APPENDS}/{write_id}",
            )
        self._newest_seen = manifest

    def _contents(self) -> _TableManifest:
        """Return the latest manifest. Versions are contiguous, so an exponential search avoids a directory listing."""
        version, stride = self._newest_seen.version, 1
        while stride:
            if self._files.exists(self._version_file(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if version > self._newest_seen.version:
            self._expose(self._load(version))
        return self._newest_seen

    def _load(self, version: int) -> _TableManifest:
        if version == self._newest_seen.version:
            return self._newest_seen
        if version == 0:
            return _TableManifest()
        raw_manifest = json.loads(self._files.read_text(self._version_file(version)))
        return _TableManifest(
            **{
                **raw_manifest,
                "parts": [_TablePart(**part) for part in raw_manifest["parts"]],
            }
        )

    def _version_file(self, version: int) -> str:
        return f"{self.path}/_versions/{version:08d}.json"

    def _location(self, folder: str) -> str:
        return folder if ":/" in folder else f"{self._absolute_path}/{folder}"

    @cached_property
    def _absolute_path(self) -> str:
        return self._files.absolute(self.path)


def _matches_partitions(part: _TablePart, partitions: Collection[str]) -> bool:
    return part.partition is None or part.partition in partitions
