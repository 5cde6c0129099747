"""Shared streaming utilities: sources, checkpointing and exactly-once writes.

Spark can replay a micro-batch after a restart. Each write therefore records the batch id as its
:class:`~tradesieve.sources.tables.WriterProgress`, and tables skip batches they have already committed.

No stream uses a watermark, because a message can arrive weeks late and must still be classified.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tradesieve.errors import WriteConflictError
from tradesieve.session import default_settings
from tradesieve.sources.store import Store
from tradesieve.sources.tables import WriterProgress, Table

# Use RocksDB so that state growing with the number of trades stays on disk, not on the executor heap.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# By default, file streams skip files a week older than the newest, which would drop late-arriving files.
UNBOUNDED_AGE = "36500d"

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"

Clock = Callable[[], datetime]
BatchHandler = Callable[[DataFrame, WriterProgress], None]


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive under ``folder``.

    ``files_per_batch`` splits a backlog into micro-batches, so that a restart replays only one of them.
    """
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge=UNBOUNDED_AGE, **rate_limit_options
    )
    return reader.parquet(str(folder))


def read_table_stream(table: Table, files_per_batch: int | None = None) -> DataFrame:
    """Stream the rows appended to ``table``. Each row is read once, and only after its append is committed."""
    return read_parquet_stream(
        table.spark, table.appends_folder(), table.schema, files_per_batch
    )


def trigger(interval: str | None) -> dict[str, str | bool]:
    """Return trigger options: ``processingTime`` if ``interval`` is given, otherwise ``availableNow``."""
    return {"processingTime": interval} if interval else {"availableNow": True}


@contextmanager
def _inherit_adaptive_execution(
    spark: SparkSession, batch: DataFrame
) -> Iterator[None]:
    """Temporarily apply the AQE setting of ``spark`` to the ``batch`` session, since stateful streams disable AQE.

    Without AQE, Spark ignores rebalance hints and every task writes a file to every table partition.
    """
    batch_conf = batch.sparkSession.conf
    original_value = batch_conf.get(_AQE_ENABLED_KEY)
    batch_conf.set(_AQE_ENABLED_KEY, spark.conf.get(_AQE_ENABLED_KEY))
    try:
        yield
    finally:
        batch_conf.set(_AQE_ENABLED_KEY, original_value)


def start(
    store: Store,
    name: str,
    stream: DataFrame,
    batch_handler: BatchHandler,
    *,
    last_written: Table | None = None,
    interval: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start or resume the stream ``name`` in ``store``, passing each batch of updated rows to ``batch_handler``.

    The query triggers every ``interval``, or processes all available data and stops if none is given. A
    replayed batch skips the handler if it is already committed to ``last_written``, the last table the
    handler writes. ``settings`` are defaults for this stream; values set on the session take precedence.
    """

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        step = WriterProgress(f"stream {name}", batch_id)
        committed_batch_id = (
            last_written.progress(step.writer) if last_written else None
        )
        if committed_batch_id is None or committed_batch_id < batch_id:
            with _inherit_adaptive_execution(store.spark, batch):
                batch_handler(batch, step)
        elif committed_batch_id == batch_id:
            # Stateful operators commit their state only when their output is fully consumed.
            batch.write.format("noop").mode("append").save()
        else:
            raise WriteConflictError(
                f"{last_written.path} is at batch {committed_batch_id}; the checkpoint of {name} was reset"
            )

    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", store.path(f"_streams/{name}"))
        .trigger(**trigger(interval))
        .foreachBatch(process_batch_once)
    )
    with default_settings(stream.sparkSession, settings or {}):
        return writer.start()
