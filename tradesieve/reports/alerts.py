"""Rejection alerts. A spike usually indicates a single upstream change rather than many bad trades."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradesieve import schema
from tradesieve.functions.clock import (
    MINUTES_PER_HOUR,
    load_day,
    minute_interval,
    moment,
    period_index,
    period_start,
    ceil_period_index,
)
from tradesieve.functions.measures import percent, combine_totals
from tradesieve.functions.rules import STANDARD_RULES, Rules, passes_rules
from tradesieve.operators.classification import is_rejected, is_valid
from tradesieve.operators.replay import spans_to_events, get_written_spans

# The alert fires when the rejection count within the window exceeds the threshold.
ALERT_THRESHOLD = 10
ALERT_WINDOW_MINUTES = 60

# The ratio alert fires when a run's new rejections exceed this percentage of the valid trade count.
RATIO_LIMIT_PERCENT = 10


def evaluate_rejection_alert(
    log: DataFrame,
    checked_at: datetime,
    window_minutes: int = ALERT_WINDOW_MINUTES,
    threshold: int = ALERT_THRESHOLD,
) -> DataFrame:
    """Return one row if more than ``threshold`` rejections are less than ``window_minutes`` old, else no rows."""
    return (
        log.filter(
            F.col("rejected_at") > moment(checked_at) - minute_interval(window_minutes)
        )
        .agg(moment(checked_at).alias("checked_at"), F.count("*").alias("rejections"))
        .filter(F.col("rejections") > threshold)
    )


def build_alert_history(
    log: DataFrame,
    interval_minutes: int = MINUTES_PER_HOUR,
    window_minutes: int = ALERT_WINDOW_MINUTES,
    threshold: int = ALERT_THRESHOLD,
    period: tuple[datetime, datetime] | None = None,
) -> DataFrame:
    """Return the alert state at each evaluation time (tick) in ``period``, including ticks with no rejections.

    ``period`` defaults to the log's full time range. Each tick counts the entries in the
    ``window_minutes`` up to and including it. The log is pre-aggregated to per-minute counts,
    and ticks are computed as minute indexes.
    """
    if period:
        start, end = map(moment, period)
        log = log.filter(
            F.col("rejected_at").between(start - minute_interval(window_minutes), end)
        )
    minute_index = ceil_period_index(F.col("rejected_at"), every=1)
    minute_counts = log.groupBy(minute_index.alias("minute")).agg(
        F.count("*").alias("rejections")
    )

    step = F.lit(interval_minutes)
    next_tick = F.col("minute") + F.pmod(-F.col("minute"), step)
    last_window_end = F.col("minute") + (window_minutes - 1)
    covering_ticks = F.when(
        next_tick <= last_window_end, F.sequence(next_tick, last_window_end, step)
    )
    bounds = [F.min(next_tick), F.max(next_tick)]
    if period:
        bounds = [
            ceil_period_index(time, interval_minutes) * step for time in (start, end)
        ]
    all_ticks = minute_counts.agg(
        F.sequence(*bounds, step).alias("ticks"), F.lit(0).alias("rejections")
    )

    history = (
        minute_counts.select(covering_ticks.alias("ticks"), "rejections")
        .unionByName(all_ticks)
        .select(F.explode("ticks").alias("tick"), "rejections")
        .groupBy(period_start(F.col("tick"), length=1).alias("tick"))
        .agg(F.sum("rejections").alias("rejections"))
        .withColumn(
            "state",
            F.when(F.col("rejections") > threshold, "TRIGGERED").otherwise(
                "CONDITION_FALSE"
            ),
        )
    )
    return history.filter(F.col("tick").between(start, end)) if period else history


def find_spike_causes(log: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Return the most frequent rejection reason and its most frequent source for each hour the alert fires."""
    source_sort_key = F.struct(
        -F.col("count"), F.col("source_system").isNull(), "source_system"
    )
    reason_sort_key = F.struct(
        -F.col("reason_rejections"),
        "top_reason",
        "reason_rejections",
        "top_source",
        "source_rejections",
    )
    return (
        log.groupBy(
            ceil_period_index(F.col("rejected_at")).alias("tick"),
            "rejection_reason",
            "source_system",
        )
        .count()
        .groupBy("tick", F.col("rejection_reason").alias("top_reason"))
        .agg(
            F.sum("count").alias("reason_rejections"),
            F.min_by("source_system", source_sort_key).alias("top_source"),
            F.max("count").alias("source_rejections"),
        )
        .groupBy("tick")
        .agg(
            F.sum("reason_rejections").alias("rejections"),
            F.min(reason_sort_key).alias("top"),
        )
        .filter(F.col("rejections") > threshold)
        .withColumn("tick", period_start(F.col("tick")))
        .selectExpr(
            "tick",
            "rejections",
            "top.top_reason",
            "top.reason_rejections",
            "top.reason_rejections / rejections AS reason_share",
            "top.top_source",
            "top.source_rejections",
        )
    )


def _with_rejection_ratio(runs: DataFrame, limit_percent: float) -> DataFrame:
    valid = F.col("valid_trades")
    rejected = F.col("new_rejections")
    return runs.withColumns(
        {
            "pct": percent(rejected, valid),
            "triggered": rejected * 100 > valid * limit_percent,
        }
    )


def compute_latest_run_ratio(
    trades: DataFrame, log: DataFrame, limit_percent: float = RATIO_LIMIT_PERCENT
) -> DataFrame:
    """Check whether the latest run's rejections exceed ``limit_percent`` of the valid trade count.

    The latest run is the last one that wrote to either fact table. Returns one row, or no rows if
    both tables are empty. Each table is scanned once, reading a single column.
    """
    trade_stats = trades.agg(
        F.max("processed_at").alias("processed_at"), F.count("*").alias("valid_trades")
    )
    log_stats = (
        log.groupBy("rejected_at")
        .count()
        .agg(F.max(F.struct("rejected_at", "count")).alias("last"))
    )
    run_at = F.greatest("processed_at", "last.rejected_at")
    new_rejections = F.when(
        F.col("last.rejected_at") == run_at, F.col("last.count")
    ).otherwise(0)
    totals = combine_totals(trade_stats, log_stats).filter(run_at.isNotNull())
    latest_run = totals.select(
        run_at.alias("run_at"), "valid_trades", new_rejections.alias("new_rejections")
    )
    return _with_rejection_ratio(latest_run, limit_percent)


def compute_rejection_ratios(
    messages: DataFrame,
    limit_percent: float = RATIO_LIMIT_PERCENT,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Check whether each daily run's new rejections exceed ``limit_percent`` of the valid trade count.

    Messages are shuffled once, by trade. All downstream steps operate on one row per day.
    """
    metrics = {
        "valid_trades": is_valid().cast("int"),
        "new_rejections": is_rejected().cast("int"),
    }
    load_days = messages.select(load_day().alias("day"), F.lit(True).alias("has_run"))
    runs = (
        spans_to_events(
            get_written_spans(messages, schema.LOG_KEY_COLUMNS, rules), [], **metrics
        )
        .unionByName(load_days, allowMissingColumns=True)
        .groupBy(F.col("day").alias("load_day"))
        .agg(
            *(F.sum(name).alias(name) for name in metrics),
            F.bool_or("has_run").alias("has_run")
        )
        .filter(F.col("load_day").isNotNull())
        .withColumns(
            {
                name: F.zeroifnull(F.sum(name).over(Window.orderBy("load_day")))
                for name in metrics
            }
        )
    )
    return _with_rejection_ratio(runs.filter("has_run").drop("has_run"), limit_percent)


def detect_rate_spikes(
    messages: DataFrame,
    lookback_hours: int = 168,
    num_stddevs: float = 4,
    threshold: int = ALERT_THRESHOLD,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Flag the hours in which a source's invalid message count is far above its own rolling baseline.

    The ``baseline`` rate is Laplace-smoothed towards 0.5, and the limit is a binomial control limit.
    """
    lookback = (
        Window.partitionBy("source_system")
        .orderBy("load_hour")
        .rangeBetween(-lookback_hours, -1)
    )
    expected = F.col("messages") * F.col("baseline")
    return (
        messages.groupBy(
            "source_system", period_index(F.col("loaded_at")).alias("load_hour")
        )
        .agg(
            F.count("*").alias("messages"),
            F.count_if(~passes_rules(rules)).alias("invalid"),
        )
        .withColumn(
            "baseline",
            (F.zeroifnull(F.sum("invalid").over(lookback)) + 1)
            / (F.zeroifnull(F.sum("messages").over(lookback)) + 2),
        )
        .withColumn(
            "limit_count",
            expected + num_stddevs * F.sqrt(expected * (1 - F.col("baseline"))),
        )
        .withColumn(
            "spike",
            (F.col("invalid") > threshold) & (F.col("invalid") > F.col("limit_count")),
        )
        .withColumn("load_hour", period_start(F.col("load_hour")))
    )
