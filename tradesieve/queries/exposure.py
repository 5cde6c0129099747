"""Queries for notional and counterparty exposure."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tradesieve.operators.facts import valid_trades
from tradesieve.queries import sql
from tradesieve.queries.defaults import MONTH_END
from tradesieve.reports import estimates, exposure
from tradesieve.sources.datasets import read_messages, read_trades


def daily_active_notional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time active notional by currency as of the end of each day."""
    return exposure.daily_active_notional(read_messages(spark, data_dir))


DAILY_ACTIVE_NOTIONAL_SQL = f"""
SELECT load_day, currency, count(*) AS active_trades, {sql.TOTAL_NOTIONAL} AS notional
FROM {sql.classified(sql.DAILY_RUN_SNAPSHOTS, "load_day, trade_id")}
WHERE disposition = 'VALID_CURRENT' AND currency IS NOT NULL AND (maturity_date < load_day) IS NOT TRUE
GROUP BY ALL
"""


def daily_notional_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each currency's daily change in active notional into bookings, amendments and removals."""
    return exposure.compute_notional_movements(read_messages(spark, data_dir))


DAILY_NOTIONAL_MOVEMENTS_SQL = f"""
WITH runs AS (
    SELECT loaded_at::DATE AS load_day, lead(load_day) OVER (ORDER BY load_day) AS next_day
    FROM trade_messages GROUP BY load_day),
today AS MATERIALIZED (
    SELECT load_day, {{'id': trade_id, 'lane': version IS NULL}}::JSON::VARCHAR AS lane, currency, maturity_date,
           coalesce(notional, 0) AS notional
    FROM {sql.classified(sql.DAILY_RUN_SNAPSHOTS, "load_day, trade_id")}
    WHERE disposition = 'VALID_CURRENT' AND currency IS NOT NULL AND (maturity_date < load_day) IS NOT TRUE),
before AS (
    SELECT next_day AS load_day, lane, currency, notional, (maturity_date < next_day) IS TRUE AS matured
    FROM today JOIN runs USING (load_day) WHERE next_day IS NOT NULL),
movements AS (
    SELECT load_day, today.currency, if(NOT before.matured, 'amended', 'booked') AS kind, today.notional AS amount
    FROM today LEFT JOIN before USING (load_day, lane)
    UNION ALL
    SELECT load_day, before.currency,
           CASE WHEN matured THEN 'matured' WHEN today.currency IS NULL THEN 'invalidated' ELSE 'amended' END,
           -before.notional
    FROM before LEFT JOIN today USING (load_day, lane)
    UNION ALL SELECT load_day, currency, 'opening', notional FROM before
    UNION ALL SELECT load_day, currency, 'closing', notional FROM today
    UNION ALL SELECT DISTINCT runs.load_day, currency, 'none', 0 FROM today JOIN runs ON runs.load_day > today.load_day)
SELECT load_day, currency,
       coalesce(sum(amount) FILTER (kind = 'opening'), 0) AS opening,
       coalesce(sum(amount) FILTER (kind = 'booked'), 0) AS booked,
       coalesce(sum(amount) FILTER (kind = 'amended'), 0) AS amended,
       coalesce(sum(amount) FILTER (kind = 'invalidated'), 0) AS invalidated,
       coalesce(sum(amount) FILTER (kind = 'matured'), 0) AS matured,
       coalesce(sum(amount) FILTER (kind = 'closing'), 0) AS closing
FROM movements
GROUP BY load_day, currency
"""


def maturity_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return maturing and remaining active notional by currency and maturity month."""
    return exposure.maturity_ladder(read_trades(spark, data_dir))


MATURITY_LADDER_SQL = f"""
SELECT *, coalesce(sum(notional) OVER (PARTITION BY currency ORDER BY maturity_month NULLS LAST
                                       ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS remaining_notional
FROM (SELECT currency, date_trunc('month', maturity_date)::DATE AS maturity_month, count(*) AS trades,
             {sql.TOTAL_NOTIONAL} AS notional
      FROM trade_book WHERE trade_status = 'ACTIVE' AND currency IS NOT NULL GROUP BY ALL)
"""


def top_counterparty_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 counterparties by active notional in each currency, with their share of the total."""
    return exposure.get_top_counterparties(read_trades(spark, data_dir))


TOP_COUNTERPARTY_EXPOSURE_SQL = """
SELECT currency, row_number() OVER (PARTITION BY currency ORDER BY notional DESC, counterparty_key) AS place,
       counterparty_key, trades, notional,
       notional::DOUBLE / nullif(sum(notional) OVER (PARTITION BY currency), 0)::DOUBLE AS share
FROM (SELECT currency, lower(trim(regexp_replace(counterparty, ' +', ' ', 'g'), ' ')) AS counterparty_key,
             count(*) AS trades, sum(notional) AS notional
      FROM trade_book
      WHERE trade_status = 'ACTIVE' AND currency IS NOT NULL AND notional IS NOT NULL AND counterparty_key <> ''
      GROUP BY ALL)
QUALIFY place <= 10
"""


def book_notional_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of trade counts, counterparty counts and notional over currency, instrument and status."""
    return exposure.build_notional_cube(read_trades(spark, data_dir))


BOOK_NOTIONAL_CUBE_SQL = f"""
SELECT grouping(currency) = 0 AS by_currency, grouping(instrument_type) = 0 AS by_instrument,
       grouping(trade_status) = 0 AS by_status, currency, instrument_type, trade_status,
       count(*) AS trades, count(DISTINCT counterparty) AS counterparties, {sql.TOTAL_NOTIONAL} AS notional
FROM trade_book
GROUP BY CUBE (currency, instrument_type, trade_status)
HAVING trades > 0
"""


def duplicate_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deals that are double-counted because they are booked under multiple trade IDs."""
    return exposure.duplicate_bookings(read_trades(spark, data_dir))


DUPLICATE_BOOKINGS_SQL = f"""
SELECT *, count(*) OVER deal AS bookings, min(trade_id) OVER deal AS first_trade_id
FROM (SELECT DISTINCT trade_id, {", ".join(exposure.DEAL_KEY_COLUMNS)} FROM trade_book)
WHERE COLUMNS(*) IS NOT NULL
WINDOW deal AS (PARTITION BY {", ".join(exposure.DEAL_KEY_COLUMNS)})
QUALIFY bookings > 1
"""


def counterparty_link_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group counterparty names into connected components linked by shared trade IDs."""
    return exposure.group_linked_counterparties(read_messages(spark, data_dir))


COUNTERPARTY_LINK_GROUPS_SQL = """
WITH RECURSIVE named AS (
    SELECT DISTINCT trade_id, counterparty FROM trade_messages WHERE trim(counterparty, ' ') <> ''),
links AS (
    SELECT DISTINCT a.counterparty AS one, b.counterparty AS other FROM named AS a JOIN named AS b USING (trade_id)),
reach AS (
    SELECT counterparty, counterparty AS reached FROM named
    UNION
    SELECT counterparty, other FROM reach JOIN links ON reached = one)
SELECT counterparty, min(reached) AS group_name, count(DISTINCT reached) AS group_size FROM reach GROUP BY counterparty
"""


def counterparty_group_exposure(
    spark: SparkSession, data_dir: str, run_time: datetime = MONTH_END
) -> DataFrame:
    """Sum active notional by currency and linked counterparty group."""
    messages = read_messages(spark, data_dir)
    return exposure.compute_group_exposure(
        valid_trades(messages, run_time), exposure.group_linked_counterparties(messages)
    )


COUNTERPARTY_GROUP_EXPOSURE_SQL = f"""
SELECT group_name, currency, count(DISTINCT counterparty) AS names, count(*) AS trades,
       {sql.TOTAL_NOTIONAL} AS notional, max(name_notional) AS largest_name_notional
FROM (SELECT *, coalesce(sum(notional) OVER (PARTITION BY counterparty, currency), 0) AS name_notional
      FROM {sql.valid_table()} WHERE trade_status = 'ACTIVE' AND currency IS NOT NULL)
LEFT JOIN ({COUNTERPARTY_LINK_GROUPS_SQL}) USING (counterparty)
GROUP BY group_name, currency
"""


def approx_notional_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate notional quantiles by currency and instrument."""
    return estimates.estimate_notional_quantiles(read_trades(spark, data_dir))
