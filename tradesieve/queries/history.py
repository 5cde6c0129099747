"""Queries for trade version history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tradesieve import schema
from tradesieve.operators import comparison, replay, versions
from tradesieve.plans import layout
from tradesieve.queries import sql
from tradesieve.queries.defaults import MID_MONTH, MONTH_END
from tradesieve.reports import amendments
from tradesieve.sources.datasets import read_messages
from tradesieve.sources.store import Store


def valid_trade_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of valid trades, with one row per validity period."""
    term_columns = ["counterparty", "notional", "currency", "price", "maturity_date"]
    periods = versions.validity_periods(read_messages(spark, data_dir))
    return periods.select(
        "trade_id",
        "valid_from",
        "valid_to",
        "version",
        *term_columns,
        "source_file_name",
    )


_LEADING_ON_ARRIVAL = f"""(
    SELECT * FROM {sql.classified(sql.load_snapshots(sql.KEYED_MESSAGES), "moment, trade_id")}
    WHERE loaded_at = moment AND disposition NOT IN ('REJECTED_LOWER_VERSION', 'SUPERSEDED_SAME_VERSION'))"""

VALID_TRADE_HISTORY_SQL = f"""
SELECT trade_id, loaded_at AS valid_from, lead(moment) OVER (PARTITION BY trade_id ORDER BY moment) AS valid_to,
       version, counterparty, notional, currency, price, maturity_date, source_file_name
FROM {_LEADING_ON_ARRIVAL}
QUALIFY disposition = 'VALID_CURRENT'
"""


def rejection_repair_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long each trade was excluded from the valid table before a valid message corrected it."""
    return versions.find_invalid_periods(read_messages(spark, data_dir))


REJECTION_REPAIR_TIMES_SQL = f"""
WITH leaders AS MATERIALIZED {_LEADING_ON_ARRIVAL}
SELECT trade_id, repaired_at, min(loaded_at) AS invalid_from, first(source_system ORDER BY loaded_at) AS source_system,
       first(disposition ORDER BY loaded_at) AS rejection_reason, count(*) AS invalid_leaders,
       date_sub('second', invalid_from, repaired_at) AS repair_seconds
FROM (SELECT *, (SELECT min(s.loaded_at) FROM leaders AS s
                 WHERE s.trade_id = m.trade_id AND s.loaded_at > m.loaded_at AND s.disposition = 'VALID_CURRENT'
                ) AS repaired_at
      FROM leaders AS m WHERE disposition <> 'VALID_CURRENT')
GROUP BY trade_id, repaired_at
"""


def valid_trade_changes(
    spark: SparkSession,
    data_dir: str,
    since: datetime = MID_MONTH,
    run_time: datetime = MONTH_END,
) -> DataFrame:
    """Return the inserts, updates, deletes and expiries of valid trades between two runs."""
    return comparison.get_changes_between(
        read_messages(spark, data_dir), since, run_time
    )


VALID_TRADE_CHANGES_SQL = f"""
WITH known AS (SELECT * FROM {sql.KEYED_MESSAGES} WHERE loaded_at <= TIMESTAMP '{MID_MONTH}')
SELECT coalesce(o.trade_id, n.trade_id) AS trade_id,
       CASE WHEN o.trade_id IS NULL THEN 'INSERT'
            WHEN n.trade_id IS NULL THEN 'DELETE'
            WHEN o IS DISTINCT FROM n THEN 'UPDATE'
            WHEN n.maturity_date >= DATE '{MID_MONTH.date()}' AND n.maturity_date < DATE '{MONTH_END.date()}'
                THEN 'EXPIRE'
       END AS change,
       o.version AS old_version, n.version AS new_version, o.notional AS old_notional, n.notional AS new_notional
FROM {sql.valid_messages("known")} AS o FULL JOIN {sql.valid_messages(sql.KEYED_MESSAGES)} AS n ON o.trade_id = n.trade_id
WHERE change IS NOT NULL
"""


def vanished_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades missing from the valid table because an invalid message took precedence over a valid one."""
    return amendments.vanished_trades(read_messages(spark, data_dir))


VANISHED_TRADES_SQL = f"""
WITH ordered AS (
    SELECT *, {sql.first_rule_violation()} AS fault,
           row_number() OVER (PARTITION BY trade_id ORDER BY version DESC, {sql.WINNER_ORDER_BY}) AS n
    FROM {sql.KEYED_MESSAGES})
SELECT trade_id, w.version AS rejected_version, w.fault AS rejection_reason, w.source_file_name AS rejected_file,
       s.version AS sound_version, s.notional AS sound_notional, s.currency AS sound_currency,
       s.source_file_name AS sound_file
FROM (SELECT * FROM ordered WHERE n = 1 AND fault IS NOT NULL) AS w
JOIN (SELECT * FROM ordered WHERE fault IS NULL QUALIFY n = min(n) OVER (PARTITION BY trade_id)) AS s USING (trade_id)
"""


def lower_version_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify lower-version rejections as stale on arrival, superseded in the same load or amended later."""
    return amendments.lower_version_causes(read_messages(spark, data_dir))


LOWER_VERSION_CAUSES_SQL = """
SELECT *, CASE WHEN overtaken_at < loaded_at THEN 'STALE_ON_ARRIVAL'
               WHEN overtaken_at = loaded_at THEN 'SAME_LOAD'
               ELSE 'AMENDED_LATER' END AS cause
FROM (SELECT trade_id, version, source_system, source_file_name, loaded_at,
             (SELECT min(h.loaded_at) FROM trade_messages AS h
              WHERE h.trade_id IS NOT DISTINCT FROM m.trade_id AND h.version > m.version) AS overtaken_at
      FROM trade_messages AS m)
WHERE overtaken_at IS NOT NULL
"""


def amendment_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level changes in each amendment, with old and new values."""
    return amendments.find_field_changes(read_messages(spark, data_dir))


AMENDMENT_FIELD_CHANGES_SQL = f"""
WITH winners AS (
    SELECT * FROM {sql.KEYED_MESSAGES}
    QUALIFY row_number() OVER (PARTITION BY trade_id, version ORDER BY {sql.WINNER_ORDER_BY}) = 1)
""" + sql.union_all(
    [
        f"""SELECT trade_id, version, lag(version) OVER trade AS previous_version, '{column}' AS field,
                   lag({column}::VARCHAR) OVER trade AS old_value, {column}::VARCHAR AS new_value
            FROM winners
            WINDOW trade AS (PARTITION BY trade_id ORDER BY version)
            QUALIFY previous_version IS NOT NULL AND old_value IS DISTINCT FROM new_value"""
        for column in schema.TRADE_TERM_COLUMNS
    ]
)


def version_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing versions, which may indicate lost messages."""
    return amendments.version_gaps(read_messages(spark, data_dir))


VERSION_GAPS_SQL = f"""
SELECT trade_id, first_missing, version - 1 AS last_missing, next_loaded_at
FROM (SELECT trade_id, version, min(loaded_at) AS next_loaded_at,
             lag(version) OVER (PARTITION BY trade_id ORDER BY version) + 1 AS first_missing
      FROM {sql.KEYED_MESSAGES}
      GROUP BY trade_id, version)
WHERE first_missing < version
"""


def contested_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find same-version corrections where the selected message conflicts with a tied or later-loaded one."""
    return amendments.contested_corrections(read_messages(spark, data_dir))


CONTESTED_CORRECTIONS_SQL = f"""
WITH compared AS (
    SELECT *, struct_pack({", ".join(schema.TRADE_TERM_COLUMNS)}) AS terms, first(m) OVER rivals AS winner,
           terms IS DISTINCT FROM first(terms) OVER rivals AS rival
    FROM {sql.KEYED_MESSAGES} AS m
    WINDOW rivals AS (PARTITION BY trade_id, version ORDER BY {sql.WINNER_ORDER_BY}))
SELECT trade_id, version, count(*) AS messages,
       count(*) FILTER (rival AND loaded_at > winner.loaded_at) AS later_rivals,
       count(*) FILTER (rival AND loaded_at = winner.loaded_at
                        AND event_timestamp IS NOT DISTINCT FROM winner.event_timestamp) AS tied_rivals,
       min(winner.source_file_name) AS winner_file, min(winner.notional) AS winner_notional
FROM compared
GROUP BY trade_id, version
HAVING later_rivals + tied_rivals > 0
"""


def clustered_version_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history clustered by trade and look up prior versions of trades from the latest load day."""
    store = Store.scratch(spark)
    layout.cluster_history(store, read_messages(spark, data_dir))
    return amendments.compare_latest_load_to_history(
        layout.get_clustered_history_table(store).read()
    )


CLUSTERED_VERSION_LOOKBACK_SQL = """
SELECT trade_id, count(*) FILTER (is_new) AS new_messages, max(version) FILTER (is_new) AS new_version,
       count(*) FILTER (NOT is_new) AS earlier_messages, max(version) FILTER (NOT is_new) AS existing_version,
       min(loaded_at) AS first_loaded_at
FROM (SELECT *, loaded_at::DATE = max(loaded_at::DATE) OVER () AS is_new FROM trade_messages)
WHERE trade_id IS NOT NULL
GROUP BY trade_id
HAVING new_messages > 0
"""


def daily_merge_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades that daily incremental merges incorrectly reinsert but a full rebuild excludes."""
    return replay.find_merge_drift(read_messages(spark, data_dir))


DAILY_MERGE_DRIFT_SQL = f"""
WITH RECURSIVE numbered AS (SELECT *, dense_rank() OVER (ORDER BY loaded_at::DATE) AS run FROM {sql.KEYED_MESSAGES}),
winners AS (
    SELECT *, {sql.first_rule_violation()} AS fault,
           rank() OVER (PARTITION BY trade_id ORDER BY version DESC, {sql.WINNER_ORDER_BY}) AS strength,
           dense_rank() OVER (PARTITION BY trade_id ORDER BY run) AS turn
    FROM numbered
    QUALIFY row_number() OVER (PARTITION BY trade_id, run ORDER BY version DESC, {sql.WINNER_ORDER_BY}) = 1),
merges AS (
    SELECT DISTINCT trade_id, 0::BIGINT AS turn, NULL::BIGINT AS held FROM winners
    UNION ALL
    SELECT w.trade_id, w.turn, CASE WHEN held < w.strength THEN held WHEN w.fault IS NULL THEN w.strength END
    FROM merges JOIN winners AS w ON w.trade_id = merges.trade_id AND w.turn = merges.turn + 1)
SELECT kept.trade_id, kept.version, kept.notional, kept.currency, kept.source_file_name, kept.loaded_at,
       truth.version AS true_version, truth.fault AS true_reason
FROM (SELECT * FROM merges QUALIFY turn = max(turn) OVER (PARTITION BY trade_id)) AS final
JOIN winners AS kept ON kept.trade_id = final.trade_id AND kept.strength = final.held
JOIN winners AS truth ON truth.trade_id = final.trade_id AND truth.strength = 1 AND truth.fault IS NOT NULL
"""
