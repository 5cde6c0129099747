"""Approximate metrics from fixed-size sketches and samples, where exact results would need a full shuffle."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradesieve import schema
from tradesieve.functions.clock import load_day, seconds_between
from tradesieve.operators.skew import join_null_safe

# 2^15 registers: a standard error of about 0.6%.
HLL_PRECISION = 15

# Per-task sketches are merged in this many groups first, so that no task receives all of them.
MERGE_GROUPS = 64

# At or above this amount, a double is not guaranteed to preserve cent precision.
EXACT_IN_DOUBLE_BELOW = 10**13

COPIES_PER_CHUNK = 10_000


def estimate_distinct_counts(messages: DataFrame) -> DataFrame:
    """Estimate distinct trades and counterparties per load day, plus 7-day rolling and cumulative distinct trades.

    The rolling and cumulative counts merge the daily HyperLogLog sketches, so messages are scanned once.
    """

    def build_sketch(column: str) -> Column:
        # Hash first so that empty strings are counted; the sketch would otherwise skip them.
        return F.hll_sketch_agg(
            F.when(F.col(column).isNotNull(), F.xxhash64(column)), HLL_PRECISION
        )

    def estimate_trades_since(frame_start: int) -> Column:
        window = Window.orderBy(F.unix_date("load_day")).rangeBetween(
            frame_start, Window.currentRow
        )
        return F.hll_sketch_estimate(F.hll_union_agg("ids").over(window))

    return (
        messages.groupBy(load_day().alias("load_day"))
        .agg(
            F.count("*").alias("messages"),
            build_sketch("trade_id").alias("ids"),
            build_sketch("counterparty").alias("names"),
        )
        .select(
            "load_day",
            "messages",
            F.hll_sketch_estimate("ids").alias("trades"),
            F.hll_sketch_estimate("names").alias("counterparties"),
            estimate_trades_since(-6).alias("trades_7d"),
            estimate_trades_since(Window.unboundedPreceding).alias("trades_to_date"),
        )
    )


def _quantile_columns(
    value: Column, quantiles: Mapping[str, float], rank_error: float
) -> list[Column]:
    """Return one named column per quantile, all computed from a single sketch."""
    estimates = F.percentile_approx(
        value, list(quantiles.values()), math.ceil(1 / rank_error)
    )
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def estimate_notional_quantiles(
    trades: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate notional quantiles per currency and instrument type. Each estimate is a value from the input.

    The sketch stores doubles. Amounts large enough to lose precision are recovered by an additional
    scan, where Parquet predicate pushdown can skip the remaining data.
    """
    keys = ["currency", "instrument_type"]
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    notional = F.col("notional")
    large_notionals = (
        trades.filter(
            (notional >= EXACT_IN_DOUBLE_BELOW) | (notional <= -EXACT_IN_DOUBLE_BELOW)
        )
        .groupBy(*keys, notional.cast("double").alias("estimate"))
        .agg(F.min(notional).alias("exact"))
    )
    stats = (
        trades.filter(notional.isNotNull())
        .groupBy(*keys)
        .agg(
            F.count("*").alias("trades"),
            F.max(notional).alias("largest"),
            *_quantile_columns(notional.cast("double"), quantiles, rank_error),
        )
    )
    for name in quantiles:
        joined = join_null_safe(
            stats,
            large_notionals.withColumnRenamed("estimate", name),
            [*keys, name],
            "left",
        )
        stats = joined.withColumn(
            name, F.coalesce("exact", F.col(name).try_cast(schema.MONEY))
        ).drop("exact")
    return stats


def estimate_load_delay_quantiles(
    messages: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate quantiles of event-to-load latency in seconds, per source and load day."""
    delay = seconds_between(F.col("event_timestamp"), F.col("loaded_at"))
    return (
        messages.filter(F.col("event_timestamp") <= F.col("loaded_at"))
        .groupBy("source_system", load_day().alias("load_day"))
        .agg(
            F.count("*").alias("messages"),
            F.max(delay).alias("longest"),
            *_quantile_columns(
                delay, {"p50": 0.5, "p95": 0.95, "p99": 0.99}, rank_error
            ),
        )
    )


def find_heavy_hitter_trades(messages: DataFrame, support: float = 0.001) -> DataFrame:
    """Find every trade id whose fraction of the messages exceeds ``support``, and none below half of that.

    A frequent-items sketch with ``sketch_size`` counters has an error of at most 3.5 / ``sketch_size``
    of the row count, regardless of row order. Here that is less than a quarter of ``support``.
    """
    sketch_size = math.ceil(16 / support)
    report_threshold = 0.75 * support
    # Spark raises an error when combining zero sketches; grouping by a constant returns no rows instead.
    return (
        messages.filter(F.col("trade_id").isNotNull())
        .groupBy(F.spark_partition_id() % MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(trade_id, {sketch_size}) AS sketch"),
            F.count("*").alias("messages"),
        )
        .groupBy(F.lit(True))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {sketch_size}) AS sketch"),
            F.sum("messages").alias("total_messages"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / support)}))",
            "total_messages",
        )
        .toDF("trade_id", "estimated_messages", "total_messages")
        .filter(
            F.col("estimated_messages") > F.col("total_messages") * report_threshold
        )
    )


def _number_duplicates(df: DataFrame) -> DataFrame:
    """Add a ``copy`` sequence number that distinguishes duplicate rows, independent of row order.

    Heavily duplicated rows are numbered in chunks repartitioned across tasks to avoid skew.
    """
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    small_groups = row_counts.filter(F.col("copies") <= COPIES_PER_CHUNK).withColumn(
        "start", F.lit(1)
    )
    large_group_chunks = (
        row_counts.filter(F.col("copies") > COPIES_PER_CHUNK)
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), "copies", F.lit(COPIES_PER_CHUNK)))
        )
        .repartition(*df.columns, "start")
    )
    copy_numbers = F.sequence(
        "start", F.least("copies", F.col("start") + (COPIES_PER_CHUNK - 1))
    )
    return small_groups.unionByName(large_group_chunks).select(
        *df.columns, F.explode(copy_numbers).alias("copy")
    )


def stratified_sample(
    df: DataFrame, strata: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample ``size`` rows uniformly from each stratum, or all of its rows if it has fewer.

    Rows are selected by content hash, so the sample is deterministic for a given input. ``weight`` is
    the number of input rows each sampled row represents. Each task shuffles only its top-ranked candidates.
    """
    window = Window.partitionBy(*strata).orderBy(
        F.xxhash64(F.lit(seed), *df.columns, "copy"), *df.columns
    )
    sampled = (
        _number_duplicates(df)
        .withColumn("draw", F.row_number().over(window))
        .filter(F.col("draw") <= size)
    )
    stratum_sizes = df.groupBy(*strata).agg(F.count("*").alias("stratum_rows"))
    return join_null_safe(sampled, stratum_sizes, strata).select(
        *strata,
        F.col("draw").cast("bigint"),
        "stratum_rows",
        (F.col("stratum_rows") / F.least("stratum_rows", F.lit(size))).alias("weight"),
        *(name for name in df.columns if name not in strata),
    )


def sample_log_for_review(log: DataFrame, size: int = 25, seed: int = 0) -> DataFrame:
    """Return a reproducible sample of the rejection log for compliance review, stratified by month and reason."""
    month = F.trunc(F.col("rejected_at").cast("date"), "month").alias("rejected_month")
    entries = log.select(
        month, "rejection_reason", *schema.LOG_KEY_COLUMNS, "rejected_at"
    )
    return stratified_sample(
        entries, ["rejected_month", "rejection_reason"], size, seed
    )
