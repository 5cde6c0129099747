"""Streaming file ingestion from a drop folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tradesieve.functions.clock import utc_now
from tradesieve.plans.load import FILES_PER_PORTION, Shelves, load_folder
from tradesieve.session import new_scratch_path
from tradesieve.sources.dropfolder import ENDINGS, DropFolder
from tradesieve.sources.store import Store
from tradesieve.streaming.runner import Clock, trigger


def ingest_files(
    store: Store,
    drop_folder: str,
    *,
    clock: Clock = utc_now,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_PORTION,
    endings: Sequence[str] = ENDINGS,
    shelves: Shelves | None = None,
) -> StreamingQuery:
    """Poll ``drop_folder`` and ingest each new file once. Bad files are quarantined without stopping the stream.

    Spark's file source never reports empty files or names it treats as hidden. Each trigger therefore lists
    the folder once, and starts no job if the listing is unchanged. With ``shelves``, processed files are
    moved out, so the folder holds only new ones. The load history is the only state and is shared with the
    batch loader, so either can resume from the other.
    """
    last_listing: list[str] | None = None

    def ingest_new_files(trigger_df: DataFrame, batch_id: int) -> None:
        nonlocal last_listing
        folder = DropFolder(store.spark, drop_folder, endings)
        if folder.names != last_listing:
            load_folder(store, folder, clock(), shelves, files_per_batch)
            last_listing = [] if shelves else folder.names

    rate_stream = (
        store.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    writer = rate_stream.writeStream.option(
        "checkpointLocation", new_scratch_path(store.spark, "ticks")
    )
    return writer.trigger(**trigger(interval)).foreachBatch(ingest_new_files).start()
