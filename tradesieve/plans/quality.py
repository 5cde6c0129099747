"""Run data quality checks and publish the valid trades table only if they pass."""

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradesieve import schema
from tradesieve.errors import JobResult
from tradesieve.functions.clock import moment
from tradesieve.functions.rules import STANDARD_RULES, Rules
from tradesieve.operators.checks import (
    REQUIRED_FIELDS,
    Relations,
    Subset,
    CheckSuite,
    run_checks,
    standard_suite,
)
from tradesieve.operators.classification import classify, is_rejected, is_valid
from tradesieve.operators.facts import get_accepted_trades, trade_status
from tradesieve.plans.marts import read_stored_relations
from tradesieve.session import cached, create_small_dataframe
from tradesieve.sources.store import Store
from tradesieve.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CheckReport(JobResult):
    """Results of a check suite, one per check. The run is considered failed if any check reports a failure."""

    results: list[dict[str, Any]]

    @property
    def problems(self) -> list[str]:
        template = (
            "check {check_name} on {relation}.{column_name} found {failures} failure(s)"
        )
        return [
            template.format(**result) for result in self.results if result["failures"]
        ]


@dataclass(frozen=True)
class PublishResult(JobResult):
    """Result of a publish attempt. The candidate table was published if and only if ``succeeded`` is true."""

    candidate_rows: int
    checks: CheckReport

    @property
    def problems(self) -> list[str]:
        return self.checks.problems


def run_and_record_checks(
    store: Store, relations: Relations, suite: CheckSuite, run_time: datetime
) -> CheckReport:
    """Run every check in ``suite`` and append the results to the store's check history."""
    report = CheckReport(run_checks(relations, suite).toArrow().to_pylist())
    results_df = create_small_dataframe(
        store.spark, report.results, schema.CHECK_RESULT
    ).coalesce(1)
    store.check_history.append(results_df.withColumn("checked_at", moment(run_time)))
    if not report.succeeded:
        log.warning(
            "the run at %s failed %d of %d checks",
            run_time,
            len(report.problems),
            len(report.results),
        )
    return report


def check_stored(
    store: Store,
    classified_df: DataFrame,
    run_time: datetime,
    rules: Rules = STANDARD_RULES,
) -> CheckReport:
    """Run the standard checks on the stored tables and on the classification they were built from."""
    return run_and_record_checks(
        store,
        read_stored_relations(store, classified_df),
        standard_suite(rules),
        run_time,
    )


def build_candidate_relations(
    classified_df: DataFrame, run_time: datetime
) -> Relations:
    """Return the four relations a build would produce, backed by one DataFrame so a single scan checks them all."""
    candidate_df = classified_df.withColumns(
        {
            "trade_status": trade_status(run_time),
            "rejection_reason": F.col("disposition"),
        }
    )
    valid_subset = Subset(candidate_df, is_valid())
    rejected_subset = Subset(candidate_df, is_rejected())
    return {
        "staged": candidate_df,
        "classified": candidate_df,
        "valid": valid_subset,
        "rejected": rejected_subset,
    }


def check_candidate(
    store: Store,
    classified_df: DataFrame,
    run_time: datetime,
    rules: Rules = STANDARD_RULES,
) -> CheckReport:
    """Run the standard checks on the tables that ``classified_df`` would produce, without writing those tables."""
    return run_and_record_checks(
        store,
        build_candidate_relations(classified_df, run_time),
        standard_suite(rules),
        run_time,
    )


def validate_and_publish(
    store: Store,
    messages_df: DataFrame,
    run_time: datetime,
    rules: Rules = STANDARD_RULES,
) -> PublishResult:
    """Rebuild the valid trades table from ``messages_df``, keeping the existing table if any check fails."""
    with cached(classify(messages_df, rules)) as classified_df:
        report = check_candidate(store, classified_df, run_time, rules)
        candidate_df = get_accepted_trades(classified_df, run_time)
        if report.succeeded:
            store.valid_trades.replace(candidate_df)
        return PublishResult(candidate_df.count(), report)


def get_incomplete_messages_table(store: Store) -> Table:
    """Return the table of messages excluded by the last call to :func:`quarantine_incomplete_messages`."""
    return store.table("incomplete_messages", schema.MESSAGE)


def quarantine_incomplete_messages(store: Store, messages_df: DataFrame) -> DataFrame:
    """Quarantine messages with a null required field and return the remaining messages."""
    is_incomplete = reduce(or_, (F.col(name).isNull() for name in REQUIRED_FIELDS))
    get_incomplete_messages_table(store).replace(messages_df.filter(is_incomplete))
    return messages_df.filter(~is_incomplete)
