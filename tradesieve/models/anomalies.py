"""Detect booking errors that pass every rule, such as a misplaced decimal point or a mistyped name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradesieve.functions.measures import make_struct
from tradesieve.operators.skew import KeySet, join_null_safe
from tradesieve.session import checkpoint_dataframe

# The trade count at which an instrument's quartiles and the book-wide quartiles have equal weight.
_SHRINKAGE_WEIGHT = 5

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
_MIN_SPREAD = 0.01
_DEGREES_OF_FREEDOM = 4

# Pseudo-count, in trades, of the book-wide prior on a counterparty's instrument mix.
_PRIOR_TRADES = 5


def _log_scale(value: Column) -> Column:
    """Apply asinh, a log-like transform also defined for values <= 0, rounded to keep exact quartiles cheap."""
    return F.rint(F.asinh(value.cast("double")) * 1000) / 1000


def _feature_columns() -> dict[str, Column]:
    return {
        "size": _log_scale(F.col("notional")),
        "price": _log_scale(F.col("price") * 100.0),
        "term": _log_scale(F.datediff("maturity_date", "trade_date")),
    }


def _robust_z(value: Column, quartiles: Column) -> Column:
    robust_stddev = F.greatest(
        (quartiles[2] - quartiles[0]) / _NORMAL_IQR, F.lit(_MIN_SPREAD)
    )
    return (value - quartiles[1]) / robust_stddev


def _negative_log_density(z: Column) -> Column:
    """Return the Student's t negative log density, so that several moderate outliers outweigh one extreme one."""
    return F.coalesce(
        (_DEGREES_OF_FREEDOM + 1) / 2 * F.log1p(z * z / _DEGREES_OF_FREEDOM), F.lit(0.0)
    )


def _compute_instrument_baselines(trades: DataFrame) -> DataFrame:
    """Compute each instrument's share of the book and its quartiles for each feature.

    Instruments with fewer trades have their quartiles shrunk further towards the book-wide ones, so a
    trade with a misspelt instrument is compared with all trades rather than with itself.
    """
    aggregations = [F.count("*").alias("peers")]
    for name, value in _feature_columns().items():
        aggregations += [
            F.count(value).alias(f"known_{name}"),
            F.percentile(value, [0.25, 0.5, 0.75]).alias(name),
        ]
    book_stats = trades.agg(*aggregations).select(F.struct("*")).scalar()

    def shrink_quartiles(name: str) -> Column:
        weight = 1 / (
            1 + F.pow(F.try_divide(F.lit(_SHRINKAGE_WEIGHT), f"known_{name}"), 2)
        )
        return F.zip_with(
            name,
            f"book.{name}",
            lambda observed, prior: weight * observed + (1 - weight) * prior,
        )

    return (
        trades.groupBy("instrument_type")
        .agg(*aggregations)
        .withColumn("book", book_stats)
        .select(
            "instrument_type",
            (F.col("peers") / F.col("book.peers")).alias("book_share"),
            *(
                shrink_quartiles(name).alias(f"usual_{name}")
                for name in _feature_columns()
            ),
        )
    )


def _count_counterparty_trades(trades: DataFrame) -> DataFrame:
    """Count trades per counterparty and instrument, alongside each counterparty's total."""
    pair_counts = trades.groupBy("counterparty", "instrument_type").agg(
        F.count("*").alias("alike")
    )
    totals = pair_counts.groupBy("counterparty").agg(F.sum("alike").alias("dealings"))
    return join_null_safe(pair_counts, totals, ["counterparty"])


def score_trade_anomalies(trades: DataFrame) -> DataFrame:
    """Compute each row's anomaly ``score`` (0 for a fully typical trade) and its top contributor, ``main_factor``.

    The score sums four components. Size, price and term each use a robust z-score against the instrument's
    median, on a log scale. The counterparty component is high if the counterparty has few other trades or
    rarely trades this instrument. Null values contribute nothing.
    """
    join_keys = ["counterparty", "instrument_type"]
    baselines = checkpoint_dataframe(_compute_instrument_baselines(trades))
    counts = checkpoint_dataframe(_count_counterparty_trades(trades))
    enriched = KeySet(counts, *join_keys).attach(
        KeySet(baselines, "instrument_type").attach(trades, baselines), counts
    )

    book_share = F.col("book_share")
    counterparty_total = F.col("dealings")
    smoothed_share = (F.col("alike") - 1 + book_share * _PRIOR_TRADES) / (
        counterparty_total - 1 + _PRIOR_TRADES
    )
    rarity_score = 2 * F.log1p(1 / counterparty_total) + F.greatest(
        F.log(book_share / smoothed_share), F.lit(0.0)
    )
    metrics = {
        f"{name}_z": _robust_z(value, F.col(f"usual_{name}"))
        for name, value in _feature_columns().items()
    }
    metrics["counterparty_surprise"] = F.when(
        F.col("counterparty").isNotNull(), rarity_score
    ).otherwise(0.0)

    components = {
        name: _negative_log_density(F.col(f"{name}_z")) for name in _feature_columns()
    }
    components["counterparty"] = F.col("counterparty_surprise")
    top_component = F.greatest(
        *(
            make_struct(surprise=score, factor=name)
            for name, score in components.items()
        )
    )
    return enriched.withColumns(metrics).select(
        "trade_id",
        "version",
        *join_keys,
        "currency",
        "notional",
        "price",
        F.datediff("maturity_date", "trade_date").cast("bigint").alias("term_days"),
        *metrics,
        sum(components.values()).alias("score"),
        top_component["factor"].alias("main_factor"),
    )
