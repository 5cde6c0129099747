"""Load each file in the drop folder into the landing table atomically and exactly once.

Rows are appended to the landing table before their files are recorded in the load history. The history
tracks the last landing version it covers, so if a job fails between the two writes, the missing records
are rebuilt from the landing rows and no file is loaded twice.
"""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tradesieve import schema
from tradesieve.errors import JobResult
from tradesieve.functions.clock import moment
from tradesieve.functions.payload import is_blank
from tradesieve.operators.files import (
    get_file_outcomes,
    add_line_numbers,
    classify_quarantined_lines,
    summarize_scanned_lines,
)
from tradesieve.session import (
    cached,
    checkpoint_dataframe,
    default_settings,
    create_small_dataframe,
)
from tradesieve.sources.dropfolder import ENDINGS, DropFolder, write_json_lines
from tradesieve.sources.store import Store
from tradesieve.sources.tables import WriterProgress

log = logging.getLogger(__name__)

# Larger backlogs are loaded in batches to limit the number of file names in one query plan.
FILES_PER_PORTION = 50_000

# Rebalance before writing when input files average fewer rows than this, to avoid small Parquet files.
SMALL_FILE_ROWS = 10_000

# Spark's default open cost adds 4 MB per file, which would launch a task for every 32 small files.
_MANY_FILES_PER_TASK = {"spark.sql.files.openCostInBytes": "256k"}

_ACCOUNTED_FOR = "landing version"
_LISTED = schema.build_schema(file_name=schema.TEXT, unreadable=schema.INTEGER)


class Shelves(NamedTuple):
    """Destination folders for processed and quarantined files, on the same file system as the drop folder."""

    processed: str
    quarantine: str

    @classmethod
    def under(cls, base_path: str) -> "Shelves":
        return cls(*(f"{base_path}/{name}" for name in cls._fields))


@dataclass(frozen=True)
class LoadResult(JobResult):
    """Summary of one load. The load is considered failed if any file was quarantined."""

    files_loaded: int = 0
    rows_loaded: int = 0
    quarantined: tuple[str, ...] = ()

    def __add__(self, other: "LoadResult") -> "LoadResult":
        return LoadResult(
            self.files_loaded + other.files_loaded,
            self.rows_loaded + other.rows_loaded,
            self.quarantined + other.quarantined,
        )

    @property
    def problems(self) -> list[str]:
        file_names = ", ".join(self.quarantined)
        return (
            [f"{len(self.quarantined)} file(s) quarantined: {file_names}"]
            if self.quarantined
            else []
        )


def summarize_outcomes(outcomes_df: DataFrame) -> LoadResult:
    """Aggregate per-file outcomes into a :class:`LoadResult`."""
    is_loaded = F.col("status") == schema.LOADED
    quarantined_files_agg = F.sort_array(
        F.collect_list(
            F.when(F.col("status") == schema.QUARANTINED, F.col("file_name"))
        )
    )
    files_loaded, rows_loaded, quarantined_files = outcomes_df.agg(
        F.count_if(is_loaded), F.zeroifnull(F.sum("rows_loaded")), quarantined_files_agg
    ).first()
    return LoadResult(files_loaded, rows_loaded, tuple(quarantined_files))


def load_files(
    store: Store,
    path: str,
    loaded_at: datetime,
    suffixes: Sequence[str] = ENDINGS,
    shelves: Shelves | None = None,
) -> LoadResult:
    """Load new files from ``path`` (a folder or a single file) and record each as loaded or quarantined.

    Recorded files are never retried, and nothing is written if there are no new files. If ``shelves`` is set,
    files are moved to those folders once recorded, so the next load lists only new files; otherwise they stay
    in place. A transient failure aborts the load and leaves its files in place to be retried.
    """
    return load_folder(
        store,
        DropFolder(store.spark, path, suffixes),
        loaded_at,
        shelves,
        FILES_PER_PORTION,
    )


def load_folder(
    store: Store,
    folder: DropFolder,
    loaded_at: datetime,
    shelves: Shelves | None,
    files_per_batch: int,
) -> LoadResult:
    """Load files as in :func:`load_files`, from a ``folder`` that has already been listed."""
    backfill_load_history(store)
    result = LoadResult()
    for batch in batched(
        _get_file_statuses(store, folder, recorded_too=bool(shelves)), files_per_batch
    ):
        batch_result = load_file_batch(
            store, folder, [name for name, status in batch if status is None], loaded_at
        )
        if shelves:
            quarantined_files = {
                *batch_result.quarantined,
                *(name for name, status in batch if status == schema.QUARANTINED),
            }
            folder.move(
                [name for name, _ in batch if name not in quarantined_files],
                shelves.processed,
            )
            folder.move(quarantined_files, shelves.quarantine)
        result += batch_result
    return result


def _build_file_listing(
    store: Store, file_names: Sequence[str], unreadable: Collection[str] = ()
) -> DataFrame:
    records = [
        {"file_name": name, "unreadable": int(name in unreadable)}
        for name in file_names
    ]
    return create_small_dataframe(store.spark, records, _LISTED)


def _get_file_statuses(
    store: Store, folder: DropFolder, recorded_too: bool
) -> list[Row]:
    """Return file names and statuses from one load history scan. Recorded files are omitted unless ``recorded_too``."""
    recorded_df = store.load_history.read().filter(
        F.col("status").isin(schema.LOADED, schema.QUARANTINED)
    )
    files_df = _build_file_listing(store, folder.names).join(
        recorded_df, "file_name", "left" if recorded_too else "left_anti"
    )
    if recorded_too:
        return files_df.groupBy("file_name").agg(F.min("status")).collect()
    return files_df.select("file_name", F.lit(None)).collect()


def load_file_batch(
    store: Store, folder: DropFolder, file_names: Sequence[str], loaded_at: datetime
) -> LoadResult:
    """Validate a bounded batch of new files in one scan, then load the valid files in a second scan."""
    if not file_names:
        return LoadResult()
    delivery = folder.open(file_names)
    file_stats_df = _build_file_listing(store, file_names, delivery.unreadable).join(
        summarize_scanned_lines(delivery.lines), "file_name", "left"
    )
    validated_df = get_file_outcomes(
        file_stats_df.withColumn("errors", F.coalesce("errors", "unreadable"))
    )
    with default_settings(store.spark, _MANY_FILES_PER_TASK), cached(
        validated_df
    ) as outcomes_df:
        result, progress = summarize_outcomes(outcomes_df), None
        if result.rows_loaded:
            valid_files_df = F.broadcast(
                outcomes_df.filter(F.col("status") == schema.LOADED)
            )
            landing_df = (
                delivery.lines.join(valid_files_df, "file_name", "left_semi")
                .filter(~is_blank(F.col("line_text")))
                .selectExpr("line_text AS raw_payload", "file_name AS source_file_name")
                .withColumn("loaded_at", moment(loaded_at))
            )
            files_are_small = result.rows_loaded < result.files_loaded * SMALL_FILE_ROWS
            store.landing.append(
                landing_df.hint("rebalance") if files_are_small else landing_df
            )
            progress = WriterProgress(_ACCOUNTED_FOR, store.landing.version)
        record_outcomes(store, outcomes_df.coalesce(1), loaded_at, progress)
    for problem in result.problems:
        log.warning(problem)
    return result


def record_outcomes(
    store: Store,
    outcomes_df: DataFrame,
    settled_at: datetime,
    step: WriterProgress | None = None,
) -> None:
    """Append per-file outcomes to the load history."""
    store.load_history.append(
        outcomes_df.withColumn("settled_at", moment(settled_at)), step
    )


def backfill_load_history(store: Store) -> None:
    """Add missing load history records for landing rows from an interrupted load or from imported data."""
    recorded_version = store.load_history.progress(_ACCOUNTED_FOR) or 0
    landing_version = store.landing.version
    if recorded_version == landing_version:
        return
    grouped_by_file = store.landing.appended(recorded_version, landing_version).groupBy(
        F.col("source_file_name").alias("file_name")
    )
    missing_records_df = grouped_by_file.agg(
        F.lit(schema.LOADED).alias("status"),
        F.count("*").alias("rows_parsed"),
        F.count("*").alias("rows_loaded"),
        F.lit(0).cast("bigint").alias("errors"),
        F.lit(None).cast("bigint").alias("first_error_line"),
        F.min("loaded_at").alias("settled_at"),
    )
    store.load_history.append(
        missing_records_df, WriterProgress(_ACCOUNTED_FOR, landing_version)
    )


def write_salvage(lines: DataFrame, outcomes_df: DataFrame, target: str) -> DataFrame:
    """Split the quarantined files in ``outcomes_df`` into valid and invalid lines, and return each line's verdict.

    Valid lines are written to ``target/resend`` as files that load cleanly. Invalid lines are written to
    ``target/repair`` with their file name and line number. Neither folder may already exist.
    """
    classified_lines_df = checkpoint_dataframe(
        classify_quarantined_lines(lines, outcomes_df)
    )
    write_json_lines(
        classified_lines_df.filter(F.col("verdict") == "SALVAGED").select("line_text"),
        f"{target}/resend",
    )
    classified_lines_df.filter(F.col("verdict") == "BAD").select(
        *schema.FILE_LINE.names
    ).write.json(f"{target}/repair")
    return classified_lines_df


def salvage_quarantined(store: Store, drop_folder: str, target: str) -> DataFrame:
    """Run :func:`write_salvage` on the store's quarantined files that are still in ``drop_folder``."""
    folder = DropFolder(store.spark, drop_folder)
    history_df = store.load_history.read()
    malformed_files_df = history_df.filter(F.col("first_error_line").isNotNull())
    available_files_df = _build_file_listing(store, folder.names).join(
        malformed_files_df, "file_name", "left_semi"
    )
    delivery = folder.open([row.file_name for row in available_files_df.collect()])
    return write_salvage(add_line_numbers(delivery.lines), history_df, target)
