"""Queries for monitoring feed health."""

from pyspark.sql import DataFrame, SparkSession

from tradesieve.operators.classification import classify
from tradesieve.queries import sql
from tradesieve.reports import deliveries, estimates
from tradesieve.sources.datasets import read_messages


def file_disposition_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each loaded file's message count with its valid, superseded and rejected counts."""
    return deliveries.count_dispositions_by_file(
        classify(read_messages(spark, data_dir))
    )


FILE_DISPOSITION_RECONCILIATION_SQL = f"""
SELECT source_file_name, min(loaded_at) AS first_loaded_at, count(*) AS messages,
       count(*) FILTER (disposition = 'VALID_CURRENT') AS valid_current,
       count(*) FILTER (disposition = 'SUPERSEDED_SAME_VERSION') AS superseded,
       count(*) FILTER (disposition = 'REJECTED_LOWER_VERSION') AS lower_version,
       count(*) FILTER (disposition = 'REJECTED_INVALID_NOTIONAL') AS invalid_notional,
       count(*) FILTER (disposition = 'REJECTED_INVALID_CURRENCY') AS invalid_currency,
       count(*) FILTER (disposition = 'REJECTED_INVALID_DATES') AS invalid_dates,
       count(*) FILTER (disposition = 'REJECTED_PAST_MATURITY') AS past_maturity
FROM {sql.classified()}
GROUP BY source_file_name
"""


def source_daily_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily volume, corrections and rejections by source system, with a rolling 7-day invalid rate."""
    return deliveries.build_source_scorecard(classify(read_messages(spark, data_dir)))


SOURCE_DAILY_SCORECARD_SQL = f"""
SELECT *, 100 * invalid / messages AS invalid_pct,
       100 * sum(invalid) OVER week / sum(messages) OVER week AS invalid_pct_7d
FROM (SELECT source_system, loaded_at::DATE AS load_day, count(*) AS messages, count(DISTINCT trade_id) AS trades,
             count(*) FILTER (disposition = 'SUPERSEDED_SAME_VERSION') AS superseded,
             count(*) FILTER (starts_with(disposition, 'REJECTED_')) AS rejected,
             rejected - count(*) FILTER (disposition = 'REJECTED_LOWER_VERSION') AS invalid
      FROM {sql.classified()} GROUP BY source_system, load_day)
WINDOW week AS (PARTITION BY source_system ORDER BY load_day RANGE INTERVAL 6 DAYS PRECEDING)
"""


def late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files loaded more than three hours after their latest event timestamp."""
    return deliveries.find_late_files(read_messages(spark, data_dir))


LATE_FILES_SQL = """
SELECT source_file_name, loaded_at, max(event_timestamp) FILTER (event_timestamp <= loaded_at) AS newest_event,
       date_sub('second', newest_event, loaded_at) AS delay_seconds, count(*) AS messages
FROM trade_messages
GROUP BY source_file_name, loaded_at
HAVING loaded_at > newest_event + INTERVAL 3 HOURS
"""


def feed_silence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivery gaps longer than three hours for each source system."""
    return deliveries.find_delivery_gaps(read_messages(spark, data_dir))


FEED_SILENCE_GAPS_SQL = """
SELECT source_system, silent_from, silent_until, date_sub('second', silent_from, silent_until) AS silent_seconds,
       resumed_messages
FROM (SELECT source_system, loaded_at AS silent_from,
             coalesce(lead(loaded_at) OVER loads, (SELECT max(loaded_at) FROM trade_messages)) AS silent_until,
             coalesce(lead(count(*)) OVER loads, 0) AS resumed_messages
      FROM trade_messages
      WHERE source_system IS NOT NULL
      GROUP BY source_system, loaded_at
      WINDOW loads AS (PARTITION BY source_system ORDER BY loaded_at))
WHERE silent_until > silent_from + INTERVAL 3 HOURS
"""


def source_resend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate message counts and the longest resend delay for each source system."""
    return deliveries.count_duplicate_messages(read_messages(spark, data_dir))


SOURCE_RESEND_COUNTS_SQL = """
SELECT source_system, sum(copies)::BIGINT AS messages, messages - count(*) AS resends, max(copies) AS most_copies,
       max(spread) AS longest_spread_seconds, 100 * resends / messages AS resend_pct
FROM (SELECT * EXCLUDE (source_file_name, loaded_at), count(*) AS copies,
             date_sub('second', min(loaded_at), max(loaded_at)) AS spread
      FROM trade_messages GROUP BY ALL)
GROUP BY source_system
"""


def approx_distinct_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct trades and counterparties, plus rolling 7-day and cumulative distinct trades."""
    return estimates.estimate_distinct_counts(read_messages(spark, data_dir))


def approx_load_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate load delay quantiles by source system and day."""
    return estimates.estimate_load_delay_quantiles(read_messages(spark, data_dir))


def runaway_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: trade IDs that each account for more than 0.1% of all messages."""
    return estimates.find_heavy_hitter_trades(read_messages(spark, data_dir))
