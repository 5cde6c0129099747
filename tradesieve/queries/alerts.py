"""Queries that evaluate, replay and explain rejection alerts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tradesieve.queries import sql
from tradesieve.queries.defaults import MONTH_START
from tradesieve.reports import alerts
from tradesieve.sources.datasets import read_rejection_log, read_messages, read_trades


def rejection_alert(
    spark: SparkSession,
    data_dir: str,
    checked_at: datetime = MONTH_START,
    window_minutes: int = alerts.ALERT_WINDOW_MINUTES,
    threshold: int = alerts.ALERT_THRESHOLD,
) -> DataFrame:
    """Return one row if rejections logged in the window before ``checked_at`` exceed ``threshold``, otherwise none."""
    return alerts.evaluate_rejection_alert(
        read_rejection_log(spark, data_dir), checked_at, window_minutes, threshold
    )


REJECTION_ALERT_SQL = f"""
SELECT * FROM (
    SELECT TIMESTAMP '{MONTH_START}' AS checked_at,
           count(*) FILTER (rejected_at + INTERVAL 1 HOUR > TIMESTAMP '{MONTH_START}') AS rejections
    FROM rejection_log)
WHERE rejections > 10
"""


def alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the hourly alert over the entire log, including hours with no rejections."""
    return alerts.build_alert_history(read_rejection_log(spark, data_dir))


ALERT_HISTORY_SQL = f"""
WITH entries AS (SELECT {sql.HOURLY_TICK} AS tick, rejected_at FROM rejection_log)
SELECT tick, count(rejected_at) AS rejections, if(rejections > 10, 'TRIGGERED', 'CONDITION_FALSE') AS state
FROM (SELECT unnest(generate_series(min(tick), max(tick), INTERVAL 1 HOUR)) AS tick FROM entries)
LEFT JOIN entries USING (tick)
GROUP BY tick
"""


def rejection_spike_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top rejection reason and its top booking system for each hour in which the alert fires."""
    return alerts.find_spike_causes(read_rejection_log(spark, data_dir))


REJECTION_SPIKE_DRIVERS_SQL = f"""
SELECT tick, rejections, rejection_reason AS top_reason, reason_rejections,
       reason_rejections / rejections AS reason_share,
       source_system AS top_source, source_rejections
FROM (SELECT {sql.HOURLY_TICK} AS tick, rejection_reason, source_system,
             count(*) OVER (PARTITION BY tick) AS rejections,
             count(*) OVER (PARTITION BY tick, rejection_reason) AS reason_rejections,
             count(*) OVER (PARTITION BY tick, rejection_reason, source_system) AS source_rejections
      FROM rejection_log)
WHERE rejections > 10
QUALIFY row_number() OVER (
    PARTITION BY tick ORDER BY reason_rejections DESC, rejection_reason, source_rejections DESC, source_system) = 1
"""


def rejection_ratio_alert(
    spark: SparkSession, data_dir: str, limit_percent: float = 10
) -> DataFrame:
    """Report whether each daily run's new rejections exceed ``limit_percent`` percent of its valid trades."""
    return alerts.compute_rejection_ratios(
        read_messages(spark, data_dir), limit_percent
    )


REJECTION_RATIO_ALERT_SQL = f"""
SELECT load_day, valid_trades, coalesce(logged, 0) AS new_rejections,
       (100.0 * new_rejections / nullif(valid_trades, 0))::DOUBLE AS pct,
       new_rejections * 10 > valid_trades AS triggered
FROM (SELECT load_day, run_time, count(*) FILTER (disposition = 'VALID_CURRENT') AS valid_trades
      FROM {sql.classified(sql.DAILY_RUN_SNAPSHOTS, "load_day, trade_id")} GROUP BY ALL)
LEFT JOIN (SELECT rejected_at AS run_time, count(*) AS logged
           FROM {sql.rejection_log_after_runs(sql.DAILY_RUN_SNAPSHOTS)} GROUP BY ALL)
USING (run_time)
"""


def latest_run_ratio_alert(
    spark: SparkSession, data_dir: str, limit_percent: float = 10
) -> DataFrame:
    """Report whether the latest run's logged rejections exceed ``limit_percent`` percent of stored valid trades."""
    return alerts.compute_latest_run_ratio(
        read_trades(spark, data_dir), read_rejection_log(spark, data_dir), limit_percent
    )


LATEST_RUN_RATIO_ALERT_SQL = """
SELECT run_at, (SELECT count(*) FROM trade_book) AS valid_trades, new_rejections,
       (100.0 * new_rejections / nullif((SELECT count(*) FROM trade_book), 0))::DOUBLE AS pct,
       new_rejections * 10 > (SELECT count(*) FROM trade_book) AS triggered
FROM (SELECT run_at, count(*) FILTER (logged) AS new_rejections
      FROM (SELECT processed_at AS run_at, false AS logged FROM trade_book
            UNION ALL SELECT rejected_at, true FROM rejection_log)
      GROUP BY run_at ORDER BY run_at DESC LIMIT 1)
"""


def rejection_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag, per booking system and hour, invalid message counts that are far above that system's baseline."""
    return alerts.detect_rate_spikes(read_messages(spark, data_dir))


REJECTION_RATE_SPIKES_SQL = f"""
SELECT *, (coalesce(sum(invalid) OVER week, 0) + 1) / (coalesce(sum(messages) OVER week, 0) + 2) AS baseline,
       messages * baseline + 4 * sqrt(messages * baseline * (1 - baseline)) AS limit_count,
       invalid > 10 AND invalid > limit_count AS spike
FROM (SELECT source_system, date_trunc('hour', loaded_at) AS load_hour, count(*) AS messages,
             count({sql.first_rule_violation()}) AS invalid
      FROM trade_messages GROUP BY ALL)
WINDOW week AS (PARTITION BY source_system ORDER BY load_hour
                RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING)
"""
