"""Streaming message audit: verdicts on arrival, the rejection log and rejection alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradesieve import schema
from tradesieve.functions.clock import period_start, ceil_period_index, utc_now
from tradesieve.functions.precedence import (
    CROSS_LOAD_ORDER_COLUMNS,
    PRECEDENCE_SCHEMA,
    has_complete_key,
)
from tradesieve.functions.rules import STANDARD_RULES, Rules
from tradesieve.operators.classification import select_leaders
from tradesieve.operators.skew import HotKeys
from tradesieve.operators.versions import classify_on_arrival
from tradesieve.plans.incremental import judged_against
from tradesieve.plans.marts import log_rejections
from tradesieve.reports.alerts import ALERT_THRESHOLD
from tradesieve.session import cached
from tradesieve.sources.store import Store
from tradesieve.sources.tables import LookupResult, WriterProgress, Table
from tradesieve.streaming.runner import Clock, start

VERDICT_SCHEMA = schema.build_schema(
    *schema.MESSAGE, known_version=schema.INTEGER, verdict=schema.TEXT
)
ALERT_SCHEMA = schema.build_schema(
    tick=schema.TIMESTAMP,
    rejections=schema.INTEGER,
    first_rejected_at=schema.TIMESTAMP,
    last_rejected_at=schema.TIMESTAMP,
)


def get_unkeyed_messages_table(store: Store) -> Table:
    """Return the table of streamed messages missing a trade id or version, which the log cannot uniquely identify."""
    return store.table("unkeyed_messages", schema.MESSAGE)


def maintain_rejection_log(
    store: Store,
    messages: DataFrame,
    *,
    rules: Rules = STANDARD_RULES,
    clock: Clock = utc_now,
    interval: str | None = None,
) -> StreamingQuery:
    """Append rejections from the ``messages`` stream, including earlier messages superseded by an amendment.

    A trade can have an unbounded number of these, so they are stored in a table rather than in per-key state.
    """
    candidates_table = store.table("audited_contenders", schema.MESSAGE, ["trade_id"])

    def append_rejections(batch_df: DataFrame, step: WriterProgress) -> None:
        get_unkeyed_messages_table(store).append(
            batch_df.filter(~has_complete_key()), step
        )
        with judged_against(
            candidates_table, batch_df.filter(has_complete_key()), rules, step
        ) as classified_df:
            log_rejections(store, classified_df, clock())

    return start(
        store,
        "rejection_log",
        messages,
        append_rejections,
        last_written=candidates_table,
        interval=interval,
    )


def get_verdicts_table(store: Store) -> Table:
    """Return the table of streamed messages with their verdicts on arrival. Verdicts are never revised."""
    return store.table("verdicts", VERDICT_SCHEMA)


def answer_arrivals(
    store: Store,
    messages: DataFrame,
    *,
    rules: Rules = STANDARD_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Append a verdict for each message. ``messages`` must arrive in load-time order, with each load in one batch.

    The only state kept between batches is the version and timestamps of each trade's highest-precedence messages.
    """
    verdicts_table = get_verdicts_table(store)
    leaders_table = store.table("verdict_leaders", PRECEDENCE_SCHEMA, ["trade_id"])

    def append_verdicts(batch_df: DataFrame, step: WriterProgress) -> None:
        with cached(batch_df.select("trade_id")) as trade_ids_df, cached(
            leaders_table.look_up(trade_ids_df)
        ) as prior_leaders_df:
            is_replay = verdicts_table.has_done(step)
            prior_version = verdicts_table.version
            verdicts_table.append(
                classify_on_arrival(
                    batch_df,
                    prior_leaders_df,
                    rules,
                    HotKeys.find(trade_ids_df, ["trade_id"]),
                ),
                step,
            )
            # Column pruning works on the stored verdicts, but not on the micro-batch.
            incoming_df = (
                batch_df if is_replay else verdicts_table.appended(prior_version)
            ).select(*PRECEDENCE_SCHEMA.names)
            leaders_table.upsert(
                select_leaders(
                    prior_leaders_df.unionByName(incoming_df), CROSS_LOAD_ORDER_COLUMNS
                ),
                step=step,
                found=LookupResult(trade_ids_df, prior_leaders_df),
            )

    return start(
        store,
        "verdicts",
        messages,
        append_verdicts,
        last_written=leaders_table,
        interval=interval,
    )


def get_alerts_table(store: Store) -> Table:
    """Return the alerts table, with one row per hour whose rejection count exceeds the threshold."""
    return store.table("alerts", ALERT_SCHEMA, ["tick"])


def watch_rejections(
    store: Store,
    log: DataFrame,
    *,
    threshold: int = ALERT_THRESHOLD,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain :func:`get_alerts_table` from the ``log`` stream. A late entry updates the hour it belongs to."""
    table = get_alerts_table(store)
    hourly_alerts_df = (
        log.groupBy(ceil_period_index(F.col("rejected_at")).alias("tick"))
        .agg(
            F.count("*").alias("rejections"),
            F.min("rejected_at").alias("first_rejected_at"),
            F.max("rejected_at").alias("last_rejected_at"),
        )
        .filter(F.col("rejections") > threshold)
        .withColumn("tick", period_start(F.col("tick")))
    )

    def upsert_alerts(batch_df: DataFrame, step: WriterProgress) -> None:
        table.upsert(batch_df, step=step)

    return start(
        store,
        "alerts",
        hourly_alerts_df,
        upsert_alerts,
        last_written=table,
        interval=interval,
    )
