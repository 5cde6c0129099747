"""Queries for model training and scoring."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tradesieve.models import amendment_risk, anomalies, price_limits, segments, volume
from tradesieve.queries.defaults import MONTH_END, TRAINING_END
from tradesieve.sources.datasets import read_messages, read_trades


def price_outlier_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price limits for each instrument using iterative outlier removal."""
    return price_limits.compute_price_limits(read_trades(spark, data_dir))


def amendment_risk_model(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAINING_END
) -> DataFrame:
    """Predict the probability that each new booking will be amended."""
    return amendment_risk.predict_amendment_risk(
        read_messages(spark, data_dir), train_before
    )


def feed_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = TRAINING_END,
    until: datetime = MONTH_END,
) -> DataFrame:
    """Return forecast and actual hourly message counts for each source system."""
    return volume.forecast_volumes(read_messages(spark, data_dir), train_before, until)


def counterparty_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster counterparties into five segments by the mix of instruments they trade."""
    return segments.cluster_counterparties(read_trades(spark, data_dir))


def unusual_trade_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each valid trade from its notional, price, tenor and counterparty."""
    return anomalies.score_trade_anomalies(read_trades(spark, data_dir))
