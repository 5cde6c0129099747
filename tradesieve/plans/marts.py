"""Transform job that builds the valid trades table and the rejection log from the landing table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradesieve.functions.clock import moment
from tradesieve.functions.precedence import has_complete_key
from tradesieve.functions.rules import STANDARD_RULES, Rules
from tradesieve.operators.classification import classify
from tradesieve.operators.facts import (
    get_accepted_trades,
    filter_unlogged_entries,
    rejected_trades,
    valid_trades,
)
from tradesieve.operators.replay import replay_rejection_log
from tradesieve.operators.skew import KeySet
from tradesieve.operators.staging import stage_messages
from tradesieve.session import ensure_min_partitions, checkpoint_dataframe
from tradesieve.sources.store import Store
from tradesieve.sources.tables import WriterProgress

# Temporary view name that exposes each relation to SQL users.
VIEWS = {
    "staged": "staged_trades",
    "classified": "classified_trades",
    "valid": "valid_trades",
    "rejected": "rejected_trades",
}

_STAGED_VERSION_KEY = "landing version"
_BUILT_VERSION_KEY = "built from messages version"


def get_last_built_version(store: Store) -> int:
    """Return the message table version used for the last full build of both fact tables."""
    return store.valid_trades.progress(_BUILT_VERSION_KEY) or 0


def renamed_keys(store: Store) -> dict[str, str]:
    """Return the payload key aliases registered by repairs, as a mapping from alias to field name."""
    return (
        dict(store.renamed_keys.read().collect()) if store.renamed_keys.version else {}
    )


def exclude_withdrawn_files(store: Store, messages_df: DataFrame) -> DataFrame:
    """Filter out messages whose source file has been withdrawn."""
    if not store.withdrawn_files.version:
        return messages_df
    return KeySet(store.withdrawn_files.read(), "source_file_name").omit(messages_df)


def read_effective_messages(store: Store) -> DataFrame:
    """Read all staged messages except those from withdrawn files."""
    return exclude_withdrawn_files(store, store.messages.read())


def stage_landed(store: Store, strict: bool = False) -> DataFrame:
    """Incrementally stage new landing rows and return :func:`read_effective_messages`. Old JSON is not reparsed."""
    staged_version = store.messages.progress(_STAGED_VERSION_KEY) or 0
    landing_version = store.landing.version
    if staged_version < landing_version:
        new_rows_df = (
            store.landing.appended(staged_version, landing_version)
            if staged_version
            else store.landing.read(landing_version)
        )
        staged_df = stage_messages(
            ensure_min_partitions(new_rows_df),
            strict=strict,
            aliases=renamed_keys(store),
        )
        # Only the first run can encounter imported data, whose files are not partitioned by load day.
        store.messages.append(
            staged_df if staged_version else store.messages.by_partition(staged_df),
            WriterProgress(_STAGED_VERSION_KEY, landing_version),
        )
    return read_effective_messages(store)


def rebuild_valid_trades(
    store: Store,
    messages_df: DataFrame,
    run_time: datetime,
    rules: Rules = STANDARD_RULES,
) -> None:
    """Rebuild the valid trades table from the full history in ``messages_df``."""
    store.valid_trades.replace(valid_trades(messages_df, run_time, rules))


def append_unlogged(
    store: Store, entries_df: DataFrame, step: WriterProgress | None = None
) -> None:
    """Append entries whose key is not yet in the log or its archive, plus all entries with an incomplete key."""
    if store.rejections.version:
        entries_df = filter_unlogged_entries(entries_df, store.logged_keys())
    store.rejections.append(entries_df, step)


def log_rejections(store: Store, classified_df: DataFrame, run_time: datetime) -> None:
    """Idempotently log the rejected messages for the run at ``run_time``, so an interrupted run can be retried.

    Entries with an incomplete key cannot be matched across runs, so every run logs them again. To avoid
    duplicates on a retry, those already logged with this run time are subtracted using ``exceptAll``.
    """
    entries_df = rejected_trades(classified_df, run_time)
    log_table = store.rejections
    run_partitions = {run_time.date().replace(day=1).isoformat()}
    already_logged_df = log_table.read_partitions(run_partitions).filter(
        (F.col("rejected_at") == moment(run_time)) & ~has_complete_key()
    )
    if log_table.folders(run_partitions) and not already_logged_df.isEmpty():
        entries_df = entries_df.filter(has_complete_key()).unionByName(
            entries_df.filter(~has_complete_key()).exceptAll(already_logged_df)
        )
    append_unlogged(store, entries_df)


def write_facts(store: Store, classified_df: DataFrame, run_time: datetime) -> None:
    """Overwrite the valid trades table and append to the log, using one classification of all stored messages."""
    store.valid_trades.replace(get_accepted_trades(classified_df, run_time))
    log_rejections(store, classified_df, run_time)
    store.valid_trades.note(WriterProgress(_BUILT_VERSION_KEY, store.messages.version))


def read_stored_relations(
    store: Store, classified_df: DataFrame
) -> dict[str, DataFrame]:
    """Return the store's four relations, keyed by the names used in data quality checks."""
    return {
        "staged": read_effective_messages(store),
        "classified": classified_df,
        "valid": store.valid_trades.read(),
        "rejected": store.rejections.read(),
    }


def register_views(store: Store, classified_df: DataFrame) -> None:
    """Register the current snapshot of each relation as a temporary view, using the names in ``VIEWS``."""
    for relation, df in read_stored_relations(store, classified_df).items():
        df.createOrReplaceTempView(VIEWS[relation])


def build_marts(
    store: Store,
    run_time: datetime,
    rules: Rules = STANDARD_RULES,
    strict: bool = False,
) -> None:
    """Stage and classify all landing data, write both fact tables and register the views."""
    classified_df = checkpoint_dataframe(classify(stage_landed(store, strict), rules))
    write_facts(store, classified_df, run_time)
    register_views(store, classified_df)


def backfill_log(
    store: Store, messages_df: DataFrame, rules: Rules = STANDARD_RULES
) -> None:
    """Backfill the rejection log by replaying a run at the end of each load day. The store must have no log yet."""
    if store.rejections.version:
        raise ValueError(
            f"{store.root} already has a rejection log; backfill into a new store"
        )
    store.rejections.append(
        store.rejections.by_partition(replay_rejection_log(messages_df, rules))
    )
