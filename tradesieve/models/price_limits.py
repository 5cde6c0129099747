"""Estimate plausible price ranges per instrument by sigma clipping, since no business rule checks the price."""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradesieve import schema
from tradesieve.operators.skew import Groups, KeySet, by_group
from tradesieve.session import checkpoint_dataframe

# Limits are inclusive; this tolerance stops rounding error from excluding a price exactly on the limit.
_TOLERANCE_FACTOR = 1 + 1e-11


def _count_prices(rows: DataFrame, instruments: Groups) -> DataFrame:
    """Return each distinct price with its count and its ``offset`` from the instrument's median.

    Centring keeps the moments numerically stable even when the spread is tiny relative to the price level.
    """
    median = F.percentile_approx(F.col("price").cast("double"), 0.5, 100)
    offset = F.coalesce(
        F.try_subtract("price", F.col("centre").try_cast(schema.PRICE)).cast("double"),
        F.col("price") - F.col("centre"),
    )
    counts = (
        instruments.annotate(rows, centre=median)
        .groupBy("instrument_type", "price", "centre")
        .count()
    )
    return counts.withColumn("offset", offset)


def _compute_price_stats(price_counts: DataFrame) -> DataFrame:
    def weighted_mean(value: Column) -> Column:
        return F.sum(value * F.col("count")) / F.sum("count")

    offset = F.col("offset")
    variance = F.greatest(
        weighted_mean(offset * offset) - weighted_mean(offset) * weighted_mean(offset),
        F.lit(0.0),
    )
    return price_counts.groupBy("instrument_type", "centre").agg(
        F.sum("count").alias("kept"),
        weighted_mean(offset).alias("mean_offset"),
        F.when(F.min("price") < F.max("price"), F.sqrt(variance))
        .otherwise(0.0)
        .alias("deviation"),
        F.min(offset).alias("lowest_offset"),
        F.max(offset).alias("highest_offset"),
        F.min("price").alias("lowest_kept"),
        F.max("price").alias("highest_kept"),
    )


def compute_price_limits(trades: DataFrame, num_stddevs: float = 3) -> DataFrame:
    """Drop prices more than ``num_stddevs`` standard deviations from their instrument's mean, until convergence.

    The retained prices always form a contiguous range, so the state is one row per instrument. Each iteration
    is one aggregation over the distinct prices of the instruments that have not yet converged.
    """
    prices = trades.select("instrument_type", "price").dropna()
    price_counts = checkpoint_dataframe(
        by_group(prices, ["instrument_type"], _count_prices)
    )

    max_distance = F.col("deviation") * (num_stddevs * _TOLERANCE_FACTOR)
    lower = F.greatest("lowest_offset", F.col("mean_offset") - max_distance)
    upper = F.least("highest_offset", F.col("mean_offset") + max_distance)
    has_outliers = (F.col("deviation") > 0) & (
        (lower > F.col("lowest_offset")) | (upper < F.col("highest_offset"))
    )

    stats = initial_stats = checkpoint_dataframe(_compute_price_stats(price_counts))
    instruments = KeySet(initial_stats, "instrument_type")
    converged = []
    for iteration in count():
        converged.append(
            stats.filter(~has_outliers).withColumn(
                "rounds", F.lit(iteration).cast("bigint")
            )
        )
        bounds = stats.filter(has_outliers).select(
            "instrument_type", lower.alias("low"), upper.alias("high")
        )
        if bounds.isEmpty():
            break
        inliers = instruments.attach(price_counts, bounds).filter(
            F.col("offset").between(F.col("low"), F.col("high"))
        )
        stats = checkpoint_dataframe(_compute_price_stats(inliers))

    return (
        reduce(DataFrame.unionByName, converged)
        .join(
            initial_stats.select("instrument_type", F.col("kept").alias("prices")),
            "instrument_type",
        )
        .selectExpr(
            "instrument_type",
            "prices",
            "prices - kept AS outliers",
            "rounds",
            "centre + mean_offset AS mean_price",
            "deviation",
            "lowest_kept",
            "highest_kept",
        )
    )
