"""Compaction, clustering and bucketing of large tables to minimize I/O for lookups and reloads."""

import math
from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradesieve import schema
from tradesieve.operators.skew import HotKeys, deterministic_salt, get_salt_bucket_count
from tradesieve.operators.staging import stage_messages, with_trade_id
from tradesieve.plans.marts import renamed_keys, stage_landed
from tradesieve.sources.filesystem import HadoopFileSystem
from tradesieve.sources.store import Store
from tradesieve.sources.tables import PARTITION_COLUMN, Table

TARGET_FILE_BYTES = 256 * 1024 * 1024

# Each file is sorted by a single task, and rows are at least 10x larger in memory than in Parquet.
ROWS_PER_SORT = 2_000_000

# On sorted data, small row groups and pages let min/max statistics skip nearly all of a file.
LOOKUP_OPTIONS = {
    "parquet.block.size": str(32 * 1024 * 1024),
    "parquet.page.row.count.limit": "2000",
}


def cluster_by_range(
    df: DataFrame, *columns: str, ranges: int | None = None
) -> DataFrame:
    """Range-partition ``df`` by ``columns`` and sort each partition. Salting spreads hot keys across partitions."""
    return df.repartitionByRange(
        *([ranges] if ranges else []), *columns, deterministic_salt(df)
    ).sortWithinPartitions(*columns)


def _make_clustering_transform(
    table: Table, ranges: int | None = None
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that clusters each partition of ``table`` by trade ID, falling back to the first column."""

    def cluster(df: DataFrame) -> DataFrame:
        keyed_df = with_trade_id(df) if table.schema == schema.LANDING else df
        cluster_column = "trade_id" if "trade_id" in keyed_df.columns else df.columns[0]
        return cluster_by_range(
            keyed_df, PARTITION_COLUMN, cluster_column, ranges=ranges
        ).select(df.columns)

    return cluster


def _estimate_file_count(
    table: Table, folders: Iterable[str], target_file_bytes: int
) -> int:
    return math.ceil(
        sum(HadoopFileSystem(table.spark, folder).size(folder) for folder in folders)
        / target_file_bytes
    )


def compact_table(table: Table, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact partitions fragmented by appends into sorted files of roughly the target size.

    The data is unchanged, already compacted partitions are skipped, and streaming and incremental readers do
    not treat rewritten rows as new. A keyed table is rebucketed once its buckets exceed twice the target size,
    so the cost of updating one key does not grow with the table.

    Files are smaller than the target size if reaching it would take more than about ``ROWS_PER_SORT`` rows.
    """
    if (
        table.key
        and (
            num_buckets := _estimate_file_count(
                table, table.folders(), target_file_bytes
            )
        )
        > 2 * table.buckets
    ):
        table.rebucket(num_buckets)
    elif fragmented_partitions := table.untidy_partitions():
        num_files_by_size = _estimate_file_count(
            table, table.folders(fragmented_partitions), target_file_bytes
        )
        num_files_by_rows = math.ceil(
            table.read_partitions(fragmented_partitions).count() / ROWS_PER_SORT
        )
        table.rewrite(
            fragmented_partitions,
            lambda df: df,
            arrange=_make_clustering_transform(
                table, max(num_files_by_size, num_files_by_rows)
            ),
        )


def compact_store(store: Store, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Run :func:`compact_table` on every table that grows with the feed."""
    history_tables = (
        store.landing,
        store.load_history,
        store.messages,
        store.contenders,
    )
    for table in (
        *history_tables,
        store.valid_trades,
        store.rejections,
        store.archive,
        store.archived_keys,
    ):
        compact_table(table, target_file_bytes)


def _replace_partitions(
    table: Table, partitions: set[str], replacement_df: DataFrame
) -> None:
    in_other_partition = ~table.partition.isin(partitions)
    table.rewrite(
        partitions,
        lambda existing_df: existing_df.filter(in_other_partition).unionByName(
            replacement_df
        ),
        arrange=_make_clustering_transform(table),
    )


def overwrite_load_days(store: Store, landing_df: DataFrame) -> None:
    """Overwrite the load-day partitions in ``landing_df`` in the landing table and, if it exists, the message table.

    Other partitions are unchanged. The fact tables are updated by the next full build.
    """
    load_days = store.landing.partitions_of(landing_df)
    if store.messages.version:
        stage_landed(store)
        _replace_partitions(
            store.messages,
            load_days,
            stage_messages(landing_df, aliases=renamed_keys(store)),
        )
    _replace_partitions(store.landing, load_days, landing_df)


def list_load_days(store: Store) -> list[date]:
    """Return the load days that have a partition in the landing table, oldest first."""
    return [date.fromisoformat(day) for day in store.landing.partitions()]


def read_load_days(store: Store, days: Iterable[date]) -> DataFrame:
    """Read the landing rows for ``days``, scanning only those partitions."""
    partitions = {day.isoformat() for day in days}
    return store.landing.read_partitions(partitions).filter(
        store.landing.partition.isin(partitions)
    )


def get_clustered_history_table(store: Store) -> Table:
    """Return the table holding a copy of the message history, clustered by trade ID across all load days."""
    return Table(
        store.spark,
        store.path("history_by_trade"),
        schema.MESSAGE,
        parquet_options=LOOKUP_OPTIONS,
    )


def cluster_history(store: Store, messages_df: DataFrame) -> None:
    """Rebuild the table from :func:`get_clustered_history_table` with all of ``messages_df``, including null IDs."""
    table = get_clustered_history_table(store)
    table.rewrite(
        table.partitions(),
        lambda _: messages_df,
        arrange=_make_clustering_transform(table),
    )


def look_up_trade(store: Store, trade_id: str) -> DataFrame:
    """Return one trade's messages. Predicate pushdown skips the Parquet row groups and pages of other trades."""
    return (
        get_clustered_history_table(store).read().filter(F.col("trade_id") == trade_id)
    )


def bucket_history(store: Store, messages_df: DataFrame, table_name: str) -> DataFrame:
    """Save ``messages_df`` as a new catalog table bucketed by trade ID, and return that table.

    Classification and the per-trade reports can then read it without a shuffle, which pays off once a
    few of them run on the same history. The bucket count equals the number of shuffle partitions. Each
    bucket is written by one task, except that rows with hot keys are written without repartitioning.
    """
    num_buckets = get_salt_bucket_count(messages_df)
    hot_key_predicate = HotKeys.find(messages_df, ["trade_id"]).test
    is_hot_key = F.lit(False) if hot_key_predicate is None else hot_key_predicate
    output_df = (
        messages_df.filter(~is_hot_key)
        .repartition(num_buckets, "trade_id")
        .unionByName(messages_df.filter(is_hot_key))
    )
    output_df.write.bucketBy(num_buckets, "trade_id").sortBy("trade_id").saveAsTable(
        table_name, "parquet", path=store.path(table_name)
    )
    return store.spark.table(table_name)
