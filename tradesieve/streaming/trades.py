"""Streaming jobs that maintain the valid trades and active notional tables.

Both use the same stateful aggregation to track each trade's leaders: its highest-precedence versioned and
unversioned messages. Invalid leaders stay in state so that a stale message cannot restore a deleted trade.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradesieve import schema
from tradesieve.functions.clock import utc_now
from tradesieve.functions.measures import non_null_array, total_notional
from tradesieve.functions.precedence import (
    pack_by_precedence,
    is_unversioned,
    unpacked_columns,
)
from tradesieve.functions.rules import STANDARD_RULES, Rules, passes_rules
from tradesieve.operators.facts import to_trades, has_matured
from tradesieve.plans.expiry import build_expiry_update
from tradesieve.session import cached
from tradesieve.sources.store import Store
from tradesieve.sources.tables import WriterProgress, Table
from tradesieve.streaming.runner import LARGE_STATE_SETTINGS, Clock, start

POSITION_SCHEMA = schema.build_schema(
    trade_id=schema.TEXT,
    currency=schema.TEXT,
    maturity_date=schema.DATE,
    notional=schema.MONEY,
)
MATURITY_LADDER_SCHEMA = schema.build_schema(
    currency=schema.TEXT,
    maturity_date=schema.DATE,
    trades=schema.INTEGER,
    notional=schema.MONEY,
)
TOTALS_SCHEMA = schema.build_schema(
    currency=schema.TEXT, active_trades=schema.INTEGER, notional=schema.MONEY
)


def stream_changed_leaders(messages: DataFrame) -> DataFrame:
    """Stream all leaders of each trade that appears in a micro-batch. Hot keys are reduced map-side."""
    leader_aggs = [
        F.max(F.when(condition, pack_by_precedence()))
        for condition in (~is_unversioned(), is_unversioned())
    ]
    return (
        messages.groupBy("trade_id")
        .agg(non_null_array(leader_aggs).alias("leaders"))
        .select("trade_id", F.explode("leaders").alias("leader"))
        .select(*unpacked_columns("leader"))
    )


def maintain_valid_trades(
    store: Store,
    messages: DataFrame,
    *,
    rules: Rules = STANDARD_RULES,
    clock: Clock = utc_now,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert and delete rows in the valid trades table from ``messages``, which may arrive out of order.

    The first batch after startup and the first of each day also expire matured trades outside the batch.
    """
    last_expiry_date = None

    def upsert_trades(leaders_df: DataFrame, step: WriterProgress) -> None:
        nonlocal last_expiry_date
        now = clock()
        expiry_update = (
            build_expiry_update(now) if last_expiry_date != now.date() else None
        )
        store.valid_trades.upsert(
            to_trades(leaders_df, now),
            keep=passes_rules(rules),
            step=step,
            others=expiry_update,
        )
        last_expiry_date = now.date()

    changes_df = stream_changed_leaders(messages)
    return start(
        store,
        "valid_trades",
        changes_df,
        upsert_trades,
        last_written=store.valid_trades,
        interval=interval,
        settings=LARGE_STATE_SETTINGS,
    )


def get_active_notional_table(store: Store) -> Table:
    """Return the table of active trade counts and notional per currency, as of the last batch."""
    return store.table("active_notional", TOTALS_SCHEMA)


def maintain_active_notional(
    store: Store,
    messages: DataFrame,
    *,
    rules: Rules = STANDARD_RULES,
    clock: Clock = utc_now,
    interval: str | None = None,
) -> StreamingQuery:
    """Refresh :func:`get_active_notional_table` after each batch of ``messages``.

    Each batch subtracts its trades' previous positions and adds their current ones. Totals are stored
    per maturity date, so matured trades are excluded without being reprocessed.
    """
    positions_table = store.table("positions", POSITION_SCHEMA, ["trade_id"])
    ladder_table = store.table("notional_by_maturity", MATURITY_LADDER_SCHEMA)

    def update_totals(leaders_df: DataFrame, step: WriterProgress) -> None:
        is_eligible = passes_rules(rules) & F.col("currency").isNotNull()
        with cached(
            leaders_df.select(*POSITION_SCHEMA.names, is_eligible.alias("counts"))
        ) as updates_df:
            prior_positions_df = positions_table.look_up(updates_df)
            ladder_table.replace(
                _apply_ladder_deltas(
                    ladder_table.read(),
                    added=updates_df.filter("counts"),
                    removed=prior_positions_df,
                ),
                step,
            )
            unmatured_df = ladder_table.read().filter(
                ~has_matured(clock()) | F.col("maturity_date").isNull()
            )
            total_aggs = [
                F.sum("trades").alias("active_trades"),
                total_notional().alias("notional"),
            ]
            get_active_notional_table(store).replace(
                unmatured_df.groupBy("currency").agg(*total_aggs), step
            )
            positions_table.upsert(updates_df, keep=F.col("counts"), step=step)

    changes_df = stream_changed_leaders(messages)
    return start(
        store,
        "active_notional",
        changes_df,
        update_totals,
        last_written=positions_table,
        interval=interval,
        settings=LARGE_STATE_SETTINGS,
    )


def _apply_ladder_deltas(
    ladder_df: DataFrame, added: DataFrame, removed: DataFrame
) -> DataFrame:
    def to_deltas(positions_df: DataFrame, sign: str) -> DataFrame:
        return positions_df.selectExpr(
            "currency",
            "maturity_date",
            f"{sign}1L AS trades",
            f"{sign}notional AS notional",
        )

    return (
        ladder_df.unionByName(to_deltas(added, "+"))
        .unionByName(to_deltas(removed, "-"))
        .groupBy("currency", "maturity_date")
        .agg(F.sum("trades").alias("trades"), total_notional().alias("notional"))
        .filter(F.col("trades") > 0)
    )
