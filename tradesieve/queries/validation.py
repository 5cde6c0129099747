"""Queries that classify messages and maintain the valid trades table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradesieve import schema
from tradesieve.functions.clock import moment
from tradesieve.functions.rules import STANDARD_RULES, trade_rules
from tradesieve.operators import classification, comparison, facts
from tradesieve.operators.replay import iter_run_snapshots
from tradesieve.plans import backout, expiry, incremental, marts
from tradesieve.queries import sql
from tradesieve.queries.defaults import INCREMENT_TIMES, MID_MONTH, MONTH_END
from tradesieve.sources.datasets import get_dataset_path, read_messages, read_trades
from tradesieve.sources.store import Store

# The standard currency list with INR replaced by CNY.
PROPOSED_CURRENCIES = ("USD", "EUR", "GBP", "JPY", "AUD", "CHF", "CNY")


def classify_messages(
    spark: SparkSession, data_dir: str, currencies: Sequence[str] = schema.CURRENCIES
) -> DataFrame:
    """Assign one of the seven dispositions to each message."""
    return classification.classify(
        read_messages(spark, data_dir), trade_rules(currencies)
    )


CLASSIFY_MESSAGES_SQL = f"SELECT * FROM {sql.classified()}"


def version_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message with its trade's highest version and its recency rank within its own version."""
    columns = [
        "trade_id",
        "version",
        "event_timestamp",
        "loaded_at",
        "source_file_name",
    ]
    return classification.rank_versions(read_messages(spark, data_dir).select(*columns))


VERSION_RANKING_SQL = f"""
SELECT trade_id, version, event_timestamp, loaded_at, source_file_name,
       max(version) OVER (PARTITION BY trade_id) AS max_version,
       row_number() OVER (PARTITION BY trade_id, version ORDER BY {sql.WINNER_ORDER_BY}) AS version_rank
FROM trade_messages
"""


def refresh_valid_trades(
    spark: SparkSession, data_dir: str, run_time: datetime = MONTH_END
) -> DataFrame:
    """Rebuild the stored valid trades table from all messages and return it."""
    store = Store.scratch(spark)
    marts.rebuild_valid_trades(store, read_messages(spark, data_dir), run_time)
    return store.valid_trades.read()


REFRESH_VALID_TRADES_SQL = f"SELECT * FROM {sql.valid_table()}"


def rejected_messages(
    spark: SparkSession, data_dir: str, run_time: datetime = MONTH_END
) -> DataFrame:
    """Return all currently rejected messages in the rejection log schema, whether or not they are logged."""
    return facts.rejected_trades(classify_messages(spark, data_dir), run_time)


REJECTED_MESSAGES_SQL = f"""
SELECT {sql.FACT_COLUMNS}, disposition AS rejection_reason, TIMESTAMP '{MONTH_END}' AS rejected_at
FROM {sql.classified()}
WHERE starts_with(disposition, 'REJECTED_')
"""


def revalidate_trade_book(
    spark: SparkSession, data_dir: str, currencies: Sequence[str] = schema.CURRENCIES
) -> DataFrame:
    """Return stored trades that no longer pass validation after manual edits or a rule change."""
    classified = classification.classify(
        facts.to_messages(read_trades(spark, data_dir)), trade_rules(currencies)
    )
    return classified.filter(~classification.is_valid())


REVALIDATE_TRADE_BOOK_SQL = f"""
WITH stored ({sql.MESSAGE_COLUMNS}) AS (SELECT * EXCLUDE (trade_status, processed_at) FROM trade_book)
SELECT * FROM {sql.classified("stored")} WHERE disposition <> 'VALID_CURRENT'
"""


def valid_trades_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = MID_MONTH
) -> DataFrame:
    """Return a point-in-time snapshot of the valid trades table."""
    return facts.valid_trades(
        read_messages(spark, data_dir).filter(F.col("loaded_at") <= moment(as_of)),
        as_of,
    )


VALID_TRADES_AS_OF_SQL = f"""
WITH known AS (SELECT * FROM trade_messages WHERE loaded_at <= TIMESTAMP '{MID_MONTH}')
SELECT * FROM {sql.valid_table("known", MID_MONTH)}
"""


def _after_increments(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime]
) -> Store:
    root = Store.scratch(spark).root
    for run_time, snapshot in iter_run_snapshots(
        read_messages(spark, data_dir), run_times
    ):
        store = Store(spark, root)
        incremental.import_messages(store, snapshot)
        incremental.run_increment(store, run_time)
    return Store(spark, root)


def incremental_valid_trades(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = INCREMENT_TIMES
) -> DataFrame:
    """Return the valid trades table after incremental runs at ``run_times``.

    The last run processes all remaining messages.
    """
    return _after_increments(spark, data_dir, run_times).valid_trades.read()


INCREMENTAL_VALID_TRADES_SQL = f"""
SELECT rebuilt.* REPLACE (last_run AS processed_at)
FROM {sql.valid_table()} AS rebuilt
JOIN (SELECT trade_id, max({sql.first_run_time("loaded_at", INCREMENT_TIMES)}) AS last_run
      FROM trade_messages GROUP BY ALL) AS runs
  ON rebuilt.trade_id IS NOT DISTINCT FROM runs.trade_id
"""


def incremental_rejection_log(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = INCREMENT_TIMES
) -> DataFrame:
    """Return the rejection log after incremental runs at ``run_times``.

    The last run processes all remaining messages.
    """
    return _after_increments(spark, data_dir, run_times).rejections.read()


INCREMENTAL_REJECTION_LOG_SQL = f"""
WITH taken AS (SELECT *, {sql.first_run_time("loaded_at", INCREMENT_TIMES)} AS taken_at FROM trade_messages),
seen AS (
    SELECT taken.* EXCLUDE (taken_at), run_time
    FROM taken JOIN (SELECT DISTINCT trade_id AS touched, taken_at AS run_time FROM taken)
      ON trade_id IS NOT DISTINCT FROM touched AND taken_at <= run_time)
SELECT * FROM {sql.rejection_log_after_runs("seen")}
"""


def merge_into_trade_book(
    spark: SparkSession, data_dir: str, run_time: datetime = MONTH_END
) -> DataFrame:
    """Merge all messages into the stored valid trades table and return it."""
    store = Store.scratch(spark)
    store.valid_trades.adopt(get_dataset_path(data_dir, "trade_book"))
    incremental.merge_messages(store, read_messages(spark, data_dir), run_time)
    return store.valid_trades.read()


def mark_expired_trades(
    spark: SparkSession, data_dir: str, run_time: datetime = MONTH_END
) -> DataFrame:
    """Mark matured trades as expired in the stored valid trades table and return it."""
    store = Store.scratch(spark)
    store.valid_trades.adopt(get_dataset_path(data_dir, "trade_book"))
    expiry.expire_trades(store, run_time)
    return store.valid_trades.read()


MARK_EXPIRED_TRADES_SQL = f"""
SELECT * REPLACE (if(maturity_date < DATE '{MONTH_END.date()}', 'EXPIRED', trade_status) AS trade_status)
FROM trade_book
"""

MERGE_INTO_TRADE_BOOK_SQL = f"""
WITH stored AS (
    SELECT *, EXISTS (FROM trade_messages AS m WHERE m.trade_id IS NOT DISTINCT FROM book.trade_id) AS touched
    FROM ({MARK_EXPIRED_TRADES_SQL}) AS book),
contenders AS (
    SELECT * FROM trade_messages
    UNION ALL SELECT * EXCLUDE (trade_status, processed_at, touched) FROM stored WHERE touched)
SELECT * FROM {sql.valid_table("contenders")}
UNION ALL SELECT * EXCLUDE (touched) FROM stored WHERE NOT touched
"""


def currency_list_change_impact(
    spark: SparkSession, data_dir: str, currencies: Sequence[str] = PROPOSED_CURRENCIES
) -> DataFrame:
    """Return the messages whose disposition changes if ``currencies`` replaces the standard list."""
    changed = comparison.compare_rule_sets(
        read_messages(spark, data_dir), STANDARD_RULES, trade_rules(currencies)
    )
    return changed.select(
        "trade_id",
        "version",
        "currency",
        "notional",
        "source_file_name",
        "old_disposition",
        "new_disposition",
    )


CURRENCY_LIST_CHANGE_IMPACT_SQL = f"""
SELECT trade_id, version, currency, notional, source_file_name, disposition AS old_disposition,
       coalesce({sql.first_rule_violation(PROPOSED_CURRENCIES)}, 'VALID_CURRENT') AS new_disposition
FROM {sql.classified()}
WHERE disposition NOT IN ('REJECTED_LOWER_VERSION', 'SUPERSEDED_SAME_VERSION') AND disposition <> new_disposition
"""


def back_out_bad_files(
    spark: SparkSession, data_dir: str, run_time: datetime = MONTH_END
) -> DataFrame:
    """Roll back files with mostly invalid messages and report the valid trades restored, removed or replaced."""
    return backout.back_out_bad_batches(
        Store.scratch(spark), read_messages(spark, data_dir), run_time
    )


BACK_OUT_BAD_FILES_SQL = f"""
WITH kept AS (
    SELECT * FROM trade_messages
    QUALIFY 2 * count({sql.first_rule_violation()}) OVER (PARTITION BY source_file_name)
        <= count(*) OVER (PARTITION BY source_file_name))
SELECT coalesce(o.trade_id, n.trade_id) AS trade_id, coalesce(o.version, n.version) AS version,
       CASE WHEN o.loaded_at IS NULL THEN 'RESTORED'
            WHEN n.loaded_at IS NULL THEN 'REMOVED'
            ELSE 'REPLACED' END AS change,
       o.source_file_name AS old_file, o.notional AS old_notional,
       n.source_file_name AS new_file, n.notional AS new_notional
FROM {sql.valid_messages()} AS o
FULL JOIN {sql.valid_messages("kept")} AS n
    ON o.trade_id IS NOT DISTINCT FROM n.trade_id AND o.version IS NOT DISTINCT FROM n.version
WHERE o IS DISTINCT FROM n
"""
