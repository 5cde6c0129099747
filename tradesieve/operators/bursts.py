"""Sessionise each trade's messages into bursts separated by inactivity gaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradesieve import schema
from tradesieve.functions.clock import minute_interval, period_index

DEFAULT_GAP_MINUTES = 30

BURST_SCHEMA = schema.build_schema(
    trade_id=schema.TEXT,
    first_event=schema.TIMESTAMP,
    last_event=schema.TIMESTAMP,
    messages=schema.INTEGER,
    lowest_version=schema.INTEGER,
    highest_version=schema.INTEGER,
)


def _merge_bursts(bursts: DataFrame, group_key: Column) -> DataFrame:
    merged = bursts.groupBy("trade_id", group_key.alias("_group")).agg(
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
        F.sum("messages").alias("messages"),
        F.min("lowest_version").alias("lowest_version"),
        F.max("highest_version").alias("highest_version"),
    )
    return merged.drop("_group")


def update_bursts(
    existing: DataFrame, messages: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES
) -> DataFrame:
    """Merge ``messages`` into the ``existing`` bursts. More than ``gap_minutes`` of inactivity ends a burst.

    Messages in the same time bucket of that length always share a burst, so they are pre-aggregated map-side.
    The window then processes one row per bucket and existing burst, however many messages a trade has.
    """
    message_bursts = messages.dropna(subset=["trade_id", "event_timestamp"]).selectExpr(
        "trade_id",
        "event_timestamp AS first_event",
        "event_timestamp AS last_event",
        "1L AS messages",
        "version AS lowest_version",
        "version AS highest_version",
    )
    partial_bursts = existing.unionByName(
        _merge_bursts(message_bursts, period_index(F.col("first_event"), gap_minutes))
    )

    window = Window.partitionBy("trade_id").orderBy("first_event")
    cutoff = F.max("last_event").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + minute_interval(gap_minutes)
    with_burst_ids = partial_bursts.withColumn(
        "_opens", F.col("first_event") > cutoff
    ).withColumn("_burst", F.count_if("_opens").over(window))
    return _merge_bursts(with_burst_ids, F.col("_burst"))
