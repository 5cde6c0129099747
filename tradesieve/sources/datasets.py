"""Readers for a data directory containing exports of the feed and its tables, each as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tradesieve import schema
from tradesieve.session import ensure_min_partitions

DATASET_SCHEMAS = {
    "raw_trades": schema.LANDING,
    "incoming_files": schema.FILE_LISTING,
    "incoming_lines": schema.FILE_LINE,
    "trade_messages": schema.MESSAGE,
    "trade_book": schema.VALID_TRADE,
    "rejection_log": schema.REJECTION,
}


def get_dataset_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset from ``data_dir`` using its declared schema."""
    return spark.read.schema(DATASET_SCHEMAS[name]).parquet(
        get_dataset_path(data_dir, name)
    )


def read_raw_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw JSON payloads with enough partitions to parse them on all cores."""
    return ensure_min_partitions(read_dataset(spark, data_dir, "raw_trades"))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed trade messages."""
    return read_dataset(spark, data_dir, "trade_messages")


def read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid trades table written by previous runs."""
    return read_dataset(spark, data_dir, "trade_book")


def read_rejection_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rejection log written by previous runs."""
    return read_dataset(spark, data_dir, "rejection_log")
