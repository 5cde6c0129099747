"""Build rows for the two fact tables: valid trades and the rejection log."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradesieve import schema
from tradesieve.functions.clock import date_literal, moment
from tradesieve.functions.precedence import has_complete_key
from tradesieve.functions.rules import STANDARD_RULES, Rules
from tradesieve.operators.classification import current_messages, is_rejected, is_valid
from tradesieve.operators.skew import HotKeys, KeySet


def has_matured(run_time: datetime) -> Column:
    """Return whether a trade's maturity date is strictly before the run date."""
    return F.col("maturity_date") < date_literal(run_time)


def trade_status(run_time: datetime) -> Column:
    """Return ``EXPIRED`` for a matured trade and ``ACTIVE`` otherwise, including when the maturity date is null."""
    return F.when(has_matured(run_time), schema.EXPIRED).otherwise(schema.ACTIVE)


def to_trades(messages: DataFrame, run_time: datetime) -> DataFrame:
    """Convert messages to the valid table schema for a run at ``run_time``."""
    return messages.withColumnRenamed("status", "booking_status").withColumns(
        {"trade_status": trade_status(run_time), "processed_at": moment(run_time)}
    )


def to_messages(facts: DataFrame) -> DataFrame:
    """Convert rows from either fact table back to the message schema."""
    return facts.withColumnRenamed("booking_status", "status").select(
        *schema.MESSAGE.names
    )


def valid_trades(
    messages: DataFrame, run_time: datetime, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return the valid table produced by a full rebuild from ``messages``."""
    return to_trades(current_messages(messages, rules), run_time)


def get_accepted_trades(classified: DataFrame, run_time: datetime) -> DataFrame:
    """Return the same result as :func:`valid_trades` from messages that are already classified."""
    return to_trades(classified.filter(is_valid()).drop("disposition"), run_time)


def filter_active_trades(trades: DataFrame) -> DataFrame:
    """Return the valid table rows whose stored status is exactly ``ACTIVE``."""
    return trades.filter(F.col("trade_status") == schema.ACTIVE)


def to_log_entries(rejected: DataFrame, rejected_at: Column) -> DataFrame:
    """Convert classified messages to the rejection log schema."""
    renamed = rejected.withColumnsRenamed(
        {"status": "booking_status", "disposition": "rejection_reason"}
    )
    return renamed.withColumn("rejected_at", rejected_at).select(
        *schema.REJECTION.names
    )


def rejected_trades(classified: DataFrame, run_time: datetime) -> DataFrame:
    """Return a log entry for every rejected message, including duplicates."""
    return to_log_entries(classified.filter(is_rejected()), moment(run_time))


def filter_unlogged_entries(entries: DataFrame, rejection_log: DataFrame) -> DataFrame:
    """Anti-join ``entries`` against ``rejection_log`` on trade ID, version and file.

    Entries are not deduplicated. Null join keys never match, so an entry without a trade ID or
    version is always kept. For small batches, the log is scanned without a full shuffle, regardless of its size.
    Otherwise its keys are shuffled once, for both deduplication and the join.
    """
    join_keys = list(schema.LOG_KEY_COLUMNS)
    entry_keys = KeySet(entries, *join_keys)
    logged_keys = rejection_log.select(join_keys).dropna()
    if entry_keys.is_small:
        return entry_keys.attach(
            entries, entry_keys.pick(logged_keys).distinct(), "left_anti"
        )
    hot_key_filter = HotKeys.find(entries.filter(has_complete_key()), join_keys).test
    is_hot = F.lit(False) if hot_key_filter is None else hot_key_filter
    shuffle_joined = entries.filter(has_complete_key() & ~is_hot).join(
        logged_keys.distinct(), join_keys, "left_anti"
    )
    logged_hot_keys = F.broadcast(logged_keys.filter(is_hot).distinct())
    broadcast_joined = entries.filter(~has_complete_key() | is_hot).join(
        logged_hot_keys, join_keys, "left_anti"
    )
    return shuffle_joined.unionByName(broadcast_joined).select(entries.columns)


def is_due_to_expire(run_time: datetime) -> Column:
    return has_matured(run_time) & (F.col("trade_status") != schema.EXPIRED)


def mark_expired(trades: DataFrame, run_time: datetime) -> DataFrame:
    """Mark matured trades as ``EXPIRED``. Other columns are unchanged, and trades are never reactivated."""
    status = F.when(is_due_to_expire(run_time), schema.EXPIRED).otherwise(
        F.col("trade_status")
    )
    return trades.withColumn("trade_status", status)
