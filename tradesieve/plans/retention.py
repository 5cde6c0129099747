"""Archive audit entries that are past their retention period."""

import calendar
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradesieve import schema
from tradesieve.functions.clock import moment
from tradesieve.functions.rules import STANDARD_RULES, Rules
from tradesieve.operators.classification import classify, is_rejected
from tradesieve.plans.marts import log_rejections
from tradesieve.session import cached
from tradesieve.sources.store import Store
from tradesieve.sources.tables import WriterProgress

_ARCHIVE_MOVE_KEY = "archive move"


def get_retention_cutoff(run_time: datetime, years: int) -> datetime:
    """Return ``run_time`` minus ``years`` years. 29 February falls back to the 28th in non-leap years."""
    year = run_time.year - years
    return run_time.replace(
        year=year, day=min(run_time.day, calendar.monthrange(year, run_time.month)[1])
    )


def archive_rejections(store: Store, run_time: datetime, years: int = 1) -> None:
    """Move entries rejected more than ``years`` years before ``run_time`` from the log to the archive.

    Entries are first appended to the archive with a progress marker holding the log version and cutoff.
    Their keys are then saved so they still count as logged, and finally they are deleted from the log. A run
    that finds an unfinished move completes it before starting its own, so no entry is lost or archived twice.
    Only the log partition for the cutoff month is rewritten.
    """
    _finish_archive_move(store)
    log_version = store.rejections.version
    cutoff = get_retention_cutoff(run_time, years)
    expired_df = _read_entries_before(store, cutoff)
    if not expired_df.isEmpty():
        store.archive.append(
            store.archive.by_partition(expired_df),
            WriterProgress(
                _ARCHIVE_MOVE_KEY, f"{log_version:012d} {cutoff.isoformat()}"
            ),
        )
        _finish_archive_move(store)


def _read_entries_before(store: Store, cutoff: datetime) -> DataFrame:
    months = {
        month for month in store.rejections.partitions() if month <= cutoff.isoformat()
    }
    return store.rejections.read_partitions(months).filter(
        F.col("rejected_at") < moment(cutoff)
    )


def _finish_archive_move(store: Store) -> None:
    log_table = store.rejections
    progress = WriterProgress(
        _ARCHIVE_MOVE_KEY, store.archive.progress(_ARCHIVE_MOVE_KEY)
    )
    if progress.position is None or log_table.has_done(progress):
        return
    log_version, cutoff = progress.position.split()
    log_version, cutoff = int(log_version), datetime.fromisoformat(cutoff)
    is_expired = F.col("rejected_at") < moment(cutoff)

    def drop_archived_entries(entries_df: DataFrame) -> DataFrame:
        return log_table.by_partition(
            entries_df.filter(~is_expired).unionByName(
                log_table.appended(log_version).filter(is_expired)
            )
        )

    store.archived_keys.append(
        log_table.read(log_version)
        .filter(is_expired)
        .select(*schema.LOG_KEY_COLUMNS)
        .dropna(),
        progress,
    )
    affected_partitions = (
        log_table.partitions_of(_read_entries_before(store, cutoff))
        if log_table.partitions()
        else ()
    )
    log_table.rewrite(affected_partitions, drop_archived_entries, progress)


def log_with_retention(
    store: Store,
    messages_df: DataFrame,
    run_time: datetime,
    years: int = 1,
    rules: Rules = STANDARD_RULES,
) -> None:
    """Archive expired log entries, then log the rejections in ``messages_df``."""
    archive_rejections(store, run_time, years)
    with cached(classify(messages_df, rules).filter(is_rejected())) as rejected_df:
        log_rejections(store, rejected_df, run_time)


def read_entries_by_tier(store: Store) -> DataFrame:
    """Read all audit entries with a ``tier`` column: ``hot`` for the log, ``cold`` for the archive."""
    hot_df = store.rejections.read().withColumn("tier", F.lit("hot"))
    return hot_df.unionByName(store.archive.read().withColumn("tier", F.lit("cold")))
