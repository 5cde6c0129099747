"""The incremental daily job for high volumes. Work scales with the new files, and each run records change metrics."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradesieve import schema
from tradesieve.functions.clock import moment
from tradesieve.functions.measures import combine_totals, total_notional
from tradesieve.functions.rules import STANDARD_RULES, Rules
from tradesieve.operators.checks import standard_suite
from tradesieve.operators.classification import classify
from tradesieve.operators.comparison import count_changes
from tradesieve.operators.facts import to_messages
from tradesieve.operators.skew import KeySet
from tradesieve.plans.daily import DailyRunResult, record_run
from tradesieve.plans.incremental import run_increment, resolve_processed_version
from tradesieve.plans.load import (
    Shelves,
    load_files,
    backfill_load_history,
    summarize_outcomes,
)
from tradesieve.plans.marts import exclude_withdrawn_files, stage_landed
from tradesieve.plans.quality import run_and_record_checks
from tradesieve.session import cached
from tradesieve.sources.dropfolder import ENDINGS
from tradesieve.sources.store import Store
from tradesieve.sources.tables import WriterProgress

_RUN_STARTED_KEY = "run begun"


class _StartVersions(NamedTuple):
    """The table versions at the start of a run's first attempt."""

    messages: int
    contenders: int
    load_history: int
    valid_trades: int
    rejections: int


def _resolve_start_versions(store: Store, run_time: datetime) -> _StartVersions:
    saved_run_time, *versions = (
        store.run_changes.progress(_RUN_STARTED_KEY) or "never"
    ).split()
    if saved_run_time == run_time.isoformat():
        return _StartVersions(*map(int, versions))
    backfill_load_history(store)
    tables = (
        store.contenders,
        store.load_history,
        store.valid_trades,
        store.rejections,
    )
    start_versions = _StartVersions(
        resolve_processed_version(store), *(table.version for table in tables)
    )
    store.run_changes.note(
        WriterProgress(
            _RUN_STARTED_KEY,
            " ".join([run_time.isoformat(), *map(str, start_versions)]),
        )
    )
    return start_versions


def run_daily_increment(
    store: Store,
    drop_folder: str,
    run_time: datetime,
    rules: Rules = STANDARD_RULES,
    *,
    strict: bool = False,
    endings: Sequence[str] = ENDINGS,
    shelves: Shelves | None = None,
) -> DailyRunResult:
    """Load new files from ``drop_folder``, update and check the affected trades, and expire matured trades.

    Quarantined files and failed checks are reported at the end and do not block any step. Run metrics are
    written to ``store.run_changes``. They are computed against the table versions at the start of the first
    attempt, so a restart with the same ``run_time`` records the whole run exactly once.
    """
    start_versions = _resolve_start_versions(store, run_time)
    load_files(store, drop_folder, run_time, endings, shelves)
    stage_landed(store, strict)
    run_increment(store, run_time, rules)

    new_messages = exclude_withdrawn_files(
        store, store.messages.appended(start_versions.messages)
    )
    affected_keys = KeySet(new_messages, "trade_id")
    new_rejections = store.rejections.appended(start_versions.rejections)
    before, after = (
        affected_keys.pick(store.valid_trades.read(version))
        for version in (start_versions.valid_trades, None)
    )
    load_result = summarize_outcomes(
        store.load_history.appended(start_versions.load_history)
    )
    with cached(
        affected_keys.pick(store.contenders.read(start_versions.contenders))
    ) as prior_contenders:
        classified = classify(new_messages.unionByName(prior_contenders), rules)
        relations = {
            "staged": classified,
            "classified": classified,
            "valid": after,
            "rejected": new_rejections,
        }
        result = DailyRunResult(
            load_result,
            run_and_record_checks(store, relations, standard_suite(rules), run_time),
        )

    run_metrics = combine_totals(
        new_rejections.agg(F.count("*").alias("new_rejections")),
        count_changes(to_messages(before), to_messages(after)),
        _compute_book_totals(store.valid_trades.read()),
    )
    load_metrics = {
        "run_at": moment(run_time),
        "files_loaded": F.lit(load_result.files_loaded).cast("bigint"),
        "files_quarantined": F.lit(len(load_result.quarantined)).cast("bigint"),
        "rows_landed": F.lit(load_result.rows_loaded).cast("bigint"),
    }
    store.run_changes.upsert(run_metrics.withColumns(load_metrics))
    record_run(store, result, run_time)
    return result


def _compute_book_totals(trades: DataFrame) -> DataFrame:
    is_active = F.col("trade_status") == schema.ACTIVE
    return trades.agg(
        F.count_if(is_active).alias("active_trades"),
        F.count_if(F.col("trade_status") == schema.EXPIRED).alias("expired_trades"),
        total_notional(F.when(is_active, F.col("notional"))).alias("active_notional"),
    )
