"""Queries for the status dashboard."""

from pyspark.sql import DataFrame, SparkSession

from tradesieve.functions.display import REASON_LABELS
from tradesieve.plans.dashboard import refresh_dashboard
from tradesieve.queries import sql
from tradesieve.reports import dashboard
from tradesieve.sources.datasets import (
    get_dataset_path,
    read_rejection_log,
    read_trades,
)
from tradesieve.sources.store import Store


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize all six dashboard panels and return the headline metrics."""
    store = Store.scratch(spark)
    store.valid_trades.adopt(get_dataset_path(data_dir, "trade_book"))
    store.rejections.adopt(get_dataset_path(data_dir, "rejection_log"))
    return refresh_dashboard(store)["headline"]


DASHBOARD_REFRESH_SQL = f"""
SELECT active_trades, expired_trades, rejected_messages, active_trades + expired_trades + rejected_messages AS total,
       total_notional, format('{{:,}}', active_trades) AS active_text, format('{{:,}}', expired_trades) AS expired_text,
       format('{{:,}}', rejected_messages) AS rejected_text,
       format('${{:,}}', round_even(total_notional, 0)::BIGINT) AS notional_text
FROM (SELECT count(*) FILTER (trade_status = 'ACTIVE') AS active_trades,
             count(*) FILTER (trade_status = 'EXPIRED') AS expired_trades,
             (SELECT count(*) FROM rejection_log) AS rejected_messages, {sql.TOTAL_NOTIONAL} AS total_notional
      FROM trade_book)
"""


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and percentages of active trades, expired trades and rejected messages."""
    return dashboard.status_breakdown(
        dashboard.count_by_status(
            read_trades(spark, data_dir), read_rejection_log(spark, data_dir)
        )
    )


STATUS_BREAKDOWN_SQL = """
SELECT status, n, coalesce(100.0 * n / nullif(sum(n) OVER (), 0), 0)::DOUBLE AS pct,
       format('{} ({}%)', status, round_even(pct, 0)::BIGINT) AS legend
FROM (SELECT 'Active' AS status, count(*) AS n FROM trade_book WHERE trade_status = 'ACTIVE'
      UNION ALL SELECT 'Expired', count(*) FROM trade_book WHERE trade_status = 'EXPIRED'
      UNION ALL SELECT 'Rejected', count(*) FROM rejection_log)
"""


def rejection_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged rejections by reason and add display labels."""
    return dashboard.rejection_reasons(read_rejection_log(spark, data_dir))


REJECTION_REASON_COUNTS_SQL = f"""
SELECT rejection_reason, coalesce(MAP {REASON_LABELS}[rejection_reason], rejection_reason) AS label, count(*) AS n,
       row_number() OVER (ORDER BY count(*), rejection_reason) AS place
FROM rejection_log
GROUP BY rejection_reason
"""


def active_notional_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum active notional by currency and add abbreviated amount labels."""
    return dashboard.notional_by_currency(read_trades(spark, data_dir))


ACTIVE_NOTIONAL_BY_CURRENCY_SQL = f"""
SELECT currency, notional,
       CASE WHEN abs(notional) >= 1e9 THEN format('${{:,.1f}}B', notional::DOUBLE / 1e9)
            WHEN abs(notional) >= 1e6 THEN format('${{:,.1f}}M', notional::DOUBLE / 1e6)
            WHEN abs(notional) >= 1e3 THEN format('${{:,.1f}}K', notional::DOUBLE / 1e3)
            ELSE format('${{:,}}', round_even(notional, 0)::BIGINT) END AS label,
       row_number() OVER (ORDER BY notional DESC, currency) AS place
FROM (SELECT currency, {sql.TOTAL_NOTIONAL} AS notional
      FROM trade_book WHERE trade_status = 'ACTIVE' AND currency IS NOT NULL GROUP BY currency)
"""


def recent_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recently logged rejections."""
    return dashboard.recent_rejections(read_rejection_log(spark, data_dir))


RECENT_REJECTIONS_SQL = """
SELECT row_number() OVER (ORDER BY rejected_at DESC, trade_id, version, source_file_name, rejection_reason) AS place,
       trade_id, version, rejection_reason, rejected_at, source_file_name,
       strftime(rejected_at, '%Y-%m-%d %H:%M') AS rejected_text
FROM rejection_log
QUALIFY place <= 50
"""


def recent_valid_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 most recently processed valid trades."""
    return dashboard.recent_trades(read_trades(spark, data_dir))


RECENT_VALID_TRADES_SQL = """
SELECT row_number() OVER (ORDER BY processed_at DESC, trade_id, version, source_file_name, trade_status,
                                   maturity_date, counterparty, notional, currency) AS place,
       trade_id, version, trade_status, maturity_date, counterparty, notional, currency,
       format('${}{:,}{}', if(notional < 0, '-', ''), floor(abs(notional))::HUGEINT, right(notional::VARCHAR, 3))
           AS notional_text
FROM trade_book
QUALIFY place <= 200
"""
