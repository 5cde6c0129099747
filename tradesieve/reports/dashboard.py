"""Status dashboard panels. Statuses are reported as stored, and rows are not deduplicated."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradesieve import schema
from tradesieve.functions import display
from tradesieve.functions.measures import (
    percent,
    make_struct,
    combine_totals,
    total_notional,
)
from tradesieve.operators.facts import filter_active_trades
from tradesieve.session import checkpoint_dataframe


def sort_and_rank(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort the rows and add a 1-based row number as ``place``.

    Intended for small inputs: one row per code, or already limited to the top N.
    """
    return df.withColumn(
        "place", F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    )


def _get_latest_rows(
    df: DataFrame, time_column: str, tie_breakers: Sequence[str], limit: int
) -> DataFrame:
    """Return the latest ``limit`` rows, ranked.

    All rows from a run share one timestamp, so ``tie_breakers`` determine most of the order.
    """
    order_by = [F.desc(time_column), *map(F.asc_nulls_last, tie_breakers)]
    return sort_and_rank(
        df.select(time_column, *tie_breakers).orderBy(*order_by).limit(limit), order_by
    )


def count_by_status(trades: DataFrame, log: DataFrame) -> DataFrame:
    """Return one row with the active, expired and rejected counts, their sum and the total notional.

    The notional includes expired trades and is summed across currencies without conversion.
    """
    trade_totals = trades.agg(
        F.count_if(F.col("trade_status") == schema.ACTIVE).alias("active_trades"),
        F.count_if(F.col("trade_status") == schema.EXPIRED).alias("expired_trades"),
        total_notional().alias("total_notional"),
    )
    return combine_totals(
        trade_totals, log.agg(F.count("*").alias("rejected_messages"))
    ).selectExpr(
        "active_trades",
        "expired_trades",
        "rejected_messages",
        "active_trades + expired_trades + rejected_messages AS total",
        "total_notional",
    )


def format_headline(counts: DataFrame) -> DataFrame:
    """Add display text for the four headline tiles to the output of :func:`count_by_status`."""
    return counts.withColumns(
        {
            "active_text": display.format_count(F.col("active_trades")),
            "expired_text": display.format_count(F.col("expired_trades")),
            "rejected_text": display.format_count(F.col("rejected_messages")),
            "notional_text": display.format_money(F.col("total_notional"), 0),
        }
    )


def status_breakdown(counts: DataFrame) -> DataFrame:
    """Unpivot the output of :func:`count_by_status` into three rows with each status's percentage.

    Superseded messages are not counted under any status.
    """
    count_columns = {
        "Active": "active_trades",
        "Expired": "expired_trades",
        "Rejected": "rejected_messages",
    }
    status_structs = F.array(
        *(
            make_struct(status=status, n=F.col(column))
            for status, column in count_columns.items()
        )
    )
    return (
        counts.select(F.inline(status_structs), "total")
        .select(
            "status",
            "n",
            F.coalesce(percent(F.col("n"), F.col("total")), F.lit(0.0)).alias("pct"),
        )
        .withColumn(
            "legend",
            F.format_string("%s (%s)", "status", display.format_percent(F.col("pct"))),
        )
    )


def rejection_reasons(log: DataFrame) -> DataFrame:
    """Count the entries for each rejection reason present in the log, least frequent first."""
    label = display.reason_label(F.col("rejection_reason")).alias("label")
    counts = (
        log.groupBy("rejection_reason")
        .agg(F.count("*").alias("n"))
        .select("rejection_reason", label, "n")
    )
    return sort_and_rank(counts, ["n", "rejection_reason"])


def compute_currency_exposure(trades: DataFrame) -> DataFrame:
    """Return the count and total notional of active trades per non-null currency, largest notional first."""
    totals = (
        filter_active_trades(trades)
        .filter(F.col("currency").isNotNull())
        .groupBy("currency")
        .agg(F.count("*").alias("active_trades"), total_notional().alias("notional"))
    )
    return sort_and_rank(totals, [F.desc("notional"), "currency"])


def notional_by_currency(trades: DataFrame) -> DataFrame:
    """Return the notionals from :func:`compute_currency_exposure` with a compact label for each chart bar."""
    label = display.format_compact_money(F.col("notional")).alias("label")
    return compute_currency_exposure(trades).select(
        "currency", "notional", label, "place"
    )


def recent_rejections(log: DataFrame, limit: int = 50) -> DataFrame:
    """Return the most recently logged rejections."""
    return _get_latest_rows(
        log, "rejected_at", [*schema.LOG_KEY_COLUMNS, "rejection_reason"], limit
    ).select(
        "place",
        "trade_id",
        "version",
        "rejection_reason",
        "rejected_at",
        "source_file_name",
        display.format_minute(F.col("rejected_at")).alias("rejected_text"),
    )


def recent_trades(trades: DataFrame, limit: int = 200) -> DataFrame:
    """Return the most recently processed valid trades, regardless of status."""
    detail_columns = [
        "trade_status",
        "maturity_date",
        "counterparty",
        "notional",
        "currency",
    ]
    return _get_latest_rows(
        trades,
        "processed_at",
        ["trade_id", "version", "source_file_name", *detail_columns],
        limit,
    ).select(
        "place",
        "trade_id",
        "version",
        *detail_columns,
        display.format_money(F.col("notional"), 2).alias("notional_text")
    )


def build_panels(trades: DataFrame, log: DataFrame) -> dict[str, DataFrame]:
    """Build all dashboard panels, keyed by name. Status counts are computed eagerly because two panels use them."""
    counts = checkpoint_dataframe(count_by_status(trades, log))
    return {
        "headline": format_headline(counts),
        "status_breakdown": status_breakdown(counts),
        "rejection_reasons": rejection_reasons(log),
        "notional_by_currency": notional_by_currency(trades),
        "recent_rejections": recent_rejections(log),
        "recent_trades": recent_trades(trades),
    }
