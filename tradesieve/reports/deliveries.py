"""Data quality and timeliness reports for booking system deliveries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradesieve import schema
from tradesieve.functions.clock import (
    load_day,
    minute_interval,
    period_index,
    seconds_between,
)
from tradesieve.functions.measures import percent
from tradesieve.operators.classification import is_rejected

# Sources deliver hourly, so over three hours between files, or between creating and loading one, is a failure.
MAX_DELAY_MINUTES = 180

DISPOSITION_COUNTS = {
    "valid_current": schema.VALID_CURRENT,
    "superseded": schema.SUPERSEDED,
    "lower_version": schema.LOWER_VERSION,
    "invalid_notional": schema.INVALID_NOTIONAL,
    "invalid_currency": schema.INVALID_CURRENCY,
    "invalid_dates": schema.INVALID_DATES,
    "past_maturity": schema.PAST_MATURITY,
}


def count_dispositions_by_file(classified: DataFrame) -> DataFrame:
    """Count the messages in each source file by disposition."""
    return classified.groupBy("source_file_name").agg(
        F.min("loaded_at").alias("first_loaded_at"),
        F.count("*").alias("messages"),
        *(
            F.count_if(F.col("disposition") == code).alias(name)
            for name, code in DISPOSITION_COUNTS.items()
        ),
    )


def build_source_scorecard(classified: DataFrame, trend_days: int = 7) -> DataFrame:
    """Report volume, corrections, rejections and the daily and rolling invalid rates per source and load day."""
    window = (
        Window.partitionBy("source_system")
        .orderBy(F.unix_date("load_day"))
        .rangeBetween(1 - trend_days, 0)
    )
    return (
        classified.groupBy("source_system", load_day().alias("load_day"))
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct("trade_id").alias("trades"),
            F.count_if(F.col("disposition") == schema.SUPERSEDED).alias("superseded"),
            F.count_if(is_rejected()).alias("rejected"),
            F.count_if(
                is_rejected() & (F.col("disposition") != schema.LOWER_VERSION)
            ).alias("invalid"),
        )
        .withColumn("invalid_pct", percent(F.col("invalid"), F.col("messages")))
        .withColumn(
            f"invalid_pct_{trend_days}d",
            percent(F.sum("invalid").over(window), F.sum("messages").over(window)),
        )
    )


def find_late_files(
    messages: DataFrame, max_delay_minutes: int = MAX_DELAY_MINUTES
) -> DataFrame:
    """Find file loads more than ``max_delay_minutes`` after their latest event. Future event times are ignored."""
    event_time = F.col("event_timestamp")
    loaded_at = F.col("loaded_at")
    delay = seconds_between(F.col("newest_event"), loaded_at)
    return (
        messages.groupBy(*schema.LINEAGE.names)
        .agg(
            F.max(F.when(event_time <= loaded_at, event_time)).alias("newest_event"),
            F.count("*").alias("messages"),
        )
        .filter(loaded_at > F.col("newest_event") + minute_interval(max_delay_minutes))
        .select(
            *schema.LINEAGE.names,
            "newest_event",
            delay.alias("delay_seconds"),
            "messages",
        )
    )


def find_delivery_gaps(
    messages: DataFrame, max_gap_minutes: int = MAX_DELAY_MINUTES
) -> DataFrame:
    """Find each source's delivery gaps longer than ``max_gap_minutes``, up to the latest load of any source.

    Such a gap cannot fit inside a time bucket of ``max_gap_minutes``, so only the first and last load
    of each bucket are sorted, regardless of how many loads a source has.
    """
    max_loaded_at = messages.agg(F.max("loaded_at")).scalar()
    next_load = F.lead("first_load").over(
        Window.partitionBy("source_system").orderBy("silent_from")
    )
    gap_start = F.col("silent_from")
    gap_end = F.col("silent_until")
    return (
        messages.filter(F.col("source_system").isNotNull())
        .groupBy("source_system", "loaded_at")
        .count()
        .groupBy("source_system", period_index(F.col("loaded_at"), max_gap_minutes))
        .agg(
            F.min(F.struct("loaded_at", "count")).alias("first_load"),
            F.max("loaded_at").alias("silent_from"),
        )
        .withColumn("next_load", next_load)
        .withColumn("silent_until", F.coalesce("next_load.loaded_at", max_loaded_at))
        .filter(gap_end > gap_start + minute_interval(max_gap_minutes))
        .select(
            "source_system",
            gap_start,
            gap_end,
            seconds_between(gap_start, gap_end).alias("silent_seconds"),
            F.zeroifnull("next_load.count").alias("resumed_messages"),
        )
    )


def count_duplicate_messages(messages: DataFrame) -> DataFrame:
    """Count duplicate payloads per source and report the longest time between a payload's first and last load."""
    return (
        messages.groupBy(*schema.PAYLOAD.names)
        .agg(
            F.count("*").alias("copies"),
            seconds_between(F.min("loaded_at"), F.max("loaded_at")).alias("spread"),
        )
        .groupBy("source_system")
        .agg(
            F.sum("copies").alias("messages"),
            F.sum(F.col("copies") - 1).alias("resends"),
            F.max("copies").alias("most_copies"),
            F.max("spread").alias("longest_spread_seconds"),
        )
        .withColumn("resend_pct", percent(F.col("resends"), F.col("messages")))
    )
