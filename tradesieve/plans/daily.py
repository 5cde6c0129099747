"""The daily job: load files, build the fact tables, run data quality checks and expire matured trades."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from tradesieve.errors import JobResult
from tradesieve.functions.rules import STANDARD_RULES, Rules
from tradesieve.operators.classification import classify
from tradesieve.plans.expiry import expire_trades
from tradesieve.plans.load import LoadResult, Shelves, load_files
from tradesieve.plans.marts import stage_landed, write_facts
from tradesieve.plans.quality import CheckReport, check_candidate, check_stored
from tradesieve.session import cached, create_small_dataframe
from tradesieve.sources.dropfolder import ENDINGS
from tradesieve.sources.store import Store


@dataclass(frozen=True)
class DailyRunResult(JobResult):
    """The result of a daily run. Any quarantined file or failed check marks the run as failed."""

    load: LoadResult
    checks: CheckReport

    @property
    def problems(self) -> list[str]:
        return self.load.problems + self.checks.problems


def run_daily(
    store: Store,
    drop_folder: str,
    run_time: datetime,
    rules: Rules = STANDARD_RULES,
    *,
    strict: bool = False,
    gate: bool = False,
    endings: Sequence[str] = ENDINGS,
    shelves: Shelves | None = None,
) -> DailyRunResult:
    """Bring ``store`` up to date with ``drop_folder``.

    Bad data does not abort the run. Valid files are loaded and both fact tables are written before
    the run is recorded and returned as failed. Failed checks skip the expiry step, and with ``gate``
    also leave the fact tables unchanged. With ``strict``, an unparseable value fails the run immediately.

    To restart an interrupted run, call this again with the same ``run_time``.
    """
    load_result = load_files(store, drop_folder, run_time, endings, shelves)
    with cached(classify(stage_landed(store, strict), rules)) as classified:
        if gate:
            check_report = check_candidate(store, classified, run_time, rules)
            if check_report.succeeded:
                write_facts(store, classified, run_time)
        else:
            write_facts(store, classified, run_time)
            check_report = check_stored(store, classified, run_time, rules)
    if check_report.succeeded:
        expire_trades(store, run_time)
    result = DailyRunResult(load_result, check_report)
    record_run(store, result, run_time)
    return result


def record_run(store: Store, result: DailyRunResult, run_time: datetime) -> None:
    """Append ``result`` to the run history."""
    entry = {
        "run_time": run_time,
        "status": "SUCCEEDED" if result.succeeded else "FAILED",
        "files_loaded": result.load.files_loaded,
        "rows_loaded": result.load.rows_loaded,
        "problems": "\n".join(result.problems),
    }
    store.run_history.append(
        create_small_dataframe(store.spark, [entry], store.run_history.schema)
    )
