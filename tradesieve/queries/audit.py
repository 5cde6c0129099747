"""Queries that write, rebuild, archive and inspect the rejection log."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradesieve.functions.clock import moment, rejection_month
from tradesieve.functions.measures import total_notional
from tradesieve.operators import classification, replay
from tradesieve.plans import marts, retention
from tradesieve.queries import sql
from tradesieve.queries.defaults import INCREMENT_TIMES, MONTH_END, MONTH_START
from tradesieve.reports import estimates
from tradesieve.session import cached
from tradesieve.sources.datasets import (
    get_dataset_path,
    read_rejection_log,
    read_messages,
)
from tradesieve.sources.store import Store


def append_rejection_log(
    spark: SparkSession, data_dir: str, run_time: datetime = MONTH_END
) -> DataFrame:
    """Append rejected messages that are not yet logged and return the updated log."""
    store = Store.scratch(spark)
    store.rejections.adopt(get_dataset_path(data_dir, "rejection_log"))
    classified_df = classification.classify(read_messages(spark, data_dir))
    with cached(classified_df.filter(classification.is_rejected())) as rejected_df:
        marts.log_rejections(store, rejected_df, run_time)
    return store.rejections.read()


APPEND_REJECTION_LOG_SQL = f"""
SELECT * FROM rejection_log
UNION ALL
SELECT {sql.FACT_COLUMNS}, disposition, TIMESTAMP '{MONTH_END}'
FROM {sql.classified()} ANTI JOIN rejection_log USING (trade_id, version, source_file_name)
WHERE starts_with(disposition, 'REJECTED_')
"""


def backfill_rejection_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the rejection log table by replaying daily runs over the full history, and return it."""
    store = Store.scratch(spark)
    marts.backfill_log(store, read_messages(spark, data_dir))
    return store.rejections.read()


BACKFILL_REJECTION_LOG_SQL = (
    f"SELECT * FROM {sql.rejection_log_after_runs(sql.DAILY_RUN_SNAPSHOTS)}"
)


def audit_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discrepancies between the log produced by daily runs and the current classification."""
    return replay.find_log_discrepancies(read_messages(spark, data_dir))


AUDIT_LOG_RECONCILIATION_SQL = f"""
WITH written AS (
    SELECT trade_id, version, source_file_name, count(*) AS n, min(rejection_reason) AS reason
    FROM ({BACKFILL_REJECTION_LOG_SQL}) GROUP BY ALL),
today AS (
    SELECT trade_id, version, source_file_name, count(*) AS n, min(disposition) AS reason
    FROM {sql.classified()} WHERE starts_with(disposition, 'REJECTED_') GROUP BY ALL)
SELECT trade_id, version, source_file_name, coalesce(written.n, 0) AS logged, coalesce(today.n, 0) AS rejected_now,
       written.reason AS logged_reason, today.reason AS current_reason,
       CASE WHEN logged < rejected_now THEN 'MISSING_ENTRIES'
            WHEN logged > rejected_now THEN 'SURPLUS_ENTRIES'
            WHEN logged_reason <> current_reason THEN 'REASON_CHANGED' END AS finding
FROM written FULL JOIN today USING (trade_id, version, source_file_name)
WHERE trade_id IS NOT NULL AND version IS NOT NULL AND finding IS NOT NULL
"""


def archive_rejection_log(
    spark: SparkSession, data_dir: str, run_time: datetime = MONTH_START, years: int = 1
) -> DataFrame:
    """Archive expired audit entries and return the entries in both the hot and cold tiers."""
    store = Store.scratch(spark)
    store.rejections.adopt(get_dataset_path(data_dir, "rejection_log"))
    retention.archive_rejections(store, run_time, years)
    return retention.read_entries_by_tier(store)


ARCHIVE_REJECTION_LOG_SQL = f"""
SELECT *, if(rejected_at < TIMESTAMP '{MONTH_START}' - INTERVAL 1 YEAR, 'cold', 'hot') AS tier FROM rejection_log
"""


def rolling_log_retention(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = INCREMENT_TIMES,
    years: int = 1,
) -> DataFrame:
    """Summarize the log by tier and month after each run archives expired entries and logs new rejections."""
    store, log_snapshots = Store.scratch(spark), []
    store.rejections.append(
        store.rejections.by_partition(read_rejection_log(spark, data_dir))
    )
    for run_time, messages_df in replay.iter_run_snapshots(
        read_messages(spark, data_dir), run_times
    ):
        retention.log_with_retention(store, messages_df, run_time, years)
        log_snapshots.append(
            retention.read_entries_by_tier(store).withColumn("run_at", moment(run_time))
        )
    return (
        reduce(DataFrame.union, log_snapshots)
        .groupBy("run_at", "tier", rejection_month().alias("rejected_month"))
        .agg(
            F.count("*").alias("entries"),
            F.count_distinct("trade_id").alias("trades"),
            total_notional().alias("notional"),
        )
    )


ROLLING_LOG_RETENTION_SQL = f"""
WITH runs AS (SELECT unnest([{sql.quote_values(INCREMENT_TIMES)}])::TIMESTAMP AS run_time),
seen AS (SELECT * FROM trade_messages JOIN runs ON {sql.first_run_time("loaded_at", INCREMENT_TIMES)} <= run_time),
entries AS (
    SELECT *, TIMESTAMP '-infinity' AS since FROM rejection_log
    UNION ALL
    SELECT *, rejected_at FROM {sql.rejection_log_after_runs("seen")}
    ANTI JOIN rejection_log USING (trade_id, version, source_file_name))
SELECT run_time AS run_at, if(rejected_at < run_time - INTERVAL 1 YEAR, 'cold', 'hot') AS tier,
       date_trunc('month', rejected_at)::DATE AS rejected_month, count(*) AS entries,
       count(DISTINCT trade_id) AS trades, {sql.TOTAL_NOTIONAL} AS notional
FROM entries JOIN runs ON since <= run_time
GROUP BY ALL
"""


def rejection_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible stratified sample of 25 audit entries per month and rejection reason."""
    return estimates.sample_log_for_review(read_rejection_log(spark, data_dir))
