"""Deduplication and burst detection for booking system feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradesieve import schema
from tradesieve.operators.bursts import BURST_SCHEMA, DEFAULT_GAP_MINUTES, update_bursts
from tradesieve.sources.store import Store
from tradesieve.sources.tables import WriterProgress, Table
from tradesieve.streaming.runner import LARGE_STATE_SETTINGS, start


def distinct_messages(store: Store) -> Table:
    """Return the table of deduplicated messages, each with the source file and load time of its first occurrence."""
    return store.table("distinct_messages", schema.MESSAGE)


def drop_resends(
    store: Store, messages: DataFrame, *, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate ``messages`` on the twelve payload fields and append them to :func:`distinct_messages`.

    ``dropDuplicates`` would shuffle every copy of a message to one task, whereas an aggregation combines
    them map-side. A message is new as long as all its copies have the same batch timestamp.
    """
    table = distinct_messages(store)
    deduplicated_df = (
        messages.withColumn("batch_time", F.current_timestamp())
        .groupBy(*schema.PAYLOAD.names)
        .agg(
            F.min(F.struct("batch_time", "loaded_at", "source_file_name")).alias(
                "first"
            ),
            F.max("batch_time").alias("last_batch_time"),
        )
        .filter(F.col("first.batch_time") == F.col("last_batch_time"))
        .select(*schema.PAYLOAD.names, "first.source_file_name", "first.loaded_at")
    )
    return start(
        store,
        "resends",
        deduplicated_df,
        table.append,
        last_written=table,
        interval=interval,
        settings=LARGE_STATE_SETTINGS,
    )


def get_bursts_table(store: Store) -> Table:
    """Return the table of bursts (closely spaced messages per trade). Short bursts are kept because they can grow."""
    return store.table("bursts", BURST_SCHEMA, ["trade_id"])


def track_bursts(
    store: Store,
    messages: DataFrame,
    *,
    gap_minutes: int = DEFAULT_GAP_MINUTES,
    interval: str | None = None
) -> StreamingQuery:
    """Sessionize ``messages`` into :func:`get_bursts_table`. A late message can extend a burst or merge two."""
    table = get_bursts_table(store)

    def upsert_bursts(batch_df: DataFrame, step: WriterProgress) -> None:
        table.upsert(
            update_bursts(table.look_up(batch_df), batch_df, gap_minutes), step=step
        )

    events_df = messages.select("trade_id", "version", "event_timestamp")
    return start(
        store, "bursts", events_df, upsert_bursts, last_written=table, interval=interval
    )


def find_suspicious_bursts(store: Store, min_messages: int = 5) -> DataFrame:
    """Return bursts of at least ``min_messages`` messages, which may indicate a booking system stuck in a loop."""
    return get_bursts_table(store).read().filter(F.col("messages") >= min_messages)
