"""Incrementally update the fact tables without scanning the history or reclassifying unaffected trades.

New messages are only compared with the stored *contenders* for their trades: the messages with the highest
version, valid or not, and the few others that a run may still need to log. Once a message is logged as a
lower version it is never read again, even if its trade is updated in every run.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradesieve import schema
from tradesieve.functions.clock import load_day, moment
from tradesieve.functions.precedence import has_complete_key
from tradesieve.functions.rules import STANDARD_RULES, Rules
from tradesieve.operators.classification import (
    classify,
    is_leader,
    is_valid,
    is_contender,
)
from tradesieve.operators.facts import to_messages, to_trades, rejected_trades
from tradesieve.plans.expiry import expire_trades, build_expiry_update
from tradesieve.plans.load import SMALL_FILE_ROWS
from tradesieve.plans.marts import (
    append_unlogged,
    get_last_built_version,
    log_rejections,
    exclude_withdrawn_files,
)
from tradesieve.session import cached
from tradesieve.sources.store import Store
from tradesieve.sources.tables import LookupResult, WriterProgress, Table

_HIGH_WATER_MARK_KEY = "loaded through"
_PROCESSED_VERSION_KEY = "messages version"
_MERGED_BATCHES_KEY = "merged batches"


class HighWaterMark(NamedTuple):
    """The latest ingested load time and the number of messages up to it."""

    loaded_at: datetime
    messages: int


def get_high_water_mark(store: Store) -> HighWaterMark | None:
    """Return the high-water mark saved by :func:`import_messages`, or None if nothing has been imported."""
    position = store.messages.progress(_HIGH_WATER_MARK_KEY)
    if position is None:
        return None
    loaded_at, message_count = position.split()
    return HighWaterMark(datetime.fromisoformat(loaded_at), int(message_count))


def import_messages(store: Store, feed: DataFrame) -> None:
    """Append the messages in an external typed ``feed`` that were loaded after the high-water mark.

    Late data loaded at or before the mark raises an error instead of being skipped. The messages are
    repartitioned only if writing them with their input partitioning would produce small files.
    """
    watermark = get_high_water_mark(store)
    is_new = (
        F.col("loaded_at") > moment(watermark.loaded_at) if watermark else F.lit(True)
    )
    output_file_id = F.when(is_new, F.xxhash64(F.spark_partition_id(), load_day()))
    aggregates = (
        F.max("loaded_at"),
        F.count("*"),
        F.count_if(~is_new),
        F.approx_count_distinct("_file"),
    )
    max_loaded_at, total_count, old_count, file_count = (
        feed.withColumn("_file", output_file_id).agg(*aggregates).first()
    )
    if watermark and old_count > watermark.messages:
        raise ValueError(
            f"{old_count - watermark.messages} message(s) landed behind the high-water mark {watermark.loaded_at}"
        )
    if old_count < total_count:
        new_messages = feed.filter(is_new)
        to_append = (
            store.messages.by_partition(new_messages)
            if total_count - old_count < file_count * SMALL_FILE_ROWS
            else new_messages
        )
        store.messages.append(
            to_append,
            WriterProgress(
                _HIGH_WATER_MARK_KEY, f"{max_loaded_at.isoformat()} {total_count:020d}"
            ),
        )


def get_contenders_at_version(store: Store, version: int) -> DataFrame:
    """Compute the contenders from the given ``version`` of the message table."""
    return classify(
        exclude_withdrawn_files(store, store.messages.read(version))
    ).filter(is_contender())


def resolve_processed_version(store: Store) -> int:
    """Return the message table version the stored contenders reflect, refreshing them first after a full build."""
    last_build = WriterProgress(_PROCESSED_VERSION_KEY, get_last_built_version(store))
    if last_build.position and not store.contenders.has_done(last_build):
        store.contenders.replace(
            get_contenders_at_version(store, last_build.position), last_build
        )
    return store.contenders.progress(_PROCESSED_VERSION_KEY) or 0


def run_increment(
    store: Store, run_time: datetime, rules: Rules = STANDARD_RULES
) -> None:
    """Expire matured trades and process the messages added since the last incremental or full build.

    The valid trades table ends up with the same trades as after a full rebuild. New messages come from the
    message table's latest appends, regardless of load time, so no other files are scanned. Progress
    is committed with the final write, so an interrupted run can simply be retried.
    """
    processed_version = resolve_processed_version(store)
    step = WriterProgress(_PROCESSED_VERSION_KEY, store.messages.version)
    if processed_version == step.position:
        expire_trades(store, run_time)
        return
    new_messages = exclude_withdrawn_files(
        store, store.messages.appended(processed_version, step.position)
    )
    with judged_against(store.contenders, new_messages, rules, step) as classified:
        log_rejections(store, classified, run_time)
        _upsert_trades(store, classified, run_time)


@contextmanager
def judged_against(
    contenders: Table, fresh: DataFrame, rules: Rules, step: WriterProgress
) -> Iterator[DataFrame]:
    """Classify ``fresh`` messages with their trades' ``contenders``, and upsert the new contenders on a clean exit."""
    with (
        cached(fresh.select("trade_id")) as trade_ids,
        cached(contenders.look_up(trade_ids)) as prior_contenders,
        cached(classify(prior_contenders.unionByName(fresh), rules)) as classified,
    ):
        yield classified
        contenders.upsert(
            classified.filter(is_contender()),
            step=step,
            found=LookupResult(trade_ids, prior_contenders),
        )


def merge_messages(
    store: Store, batch: DataFrame, run_time: datetime, rules: Rules = STANDARD_RULES
) -> None:
    """Upsert ``batch`` into the valid trades table, comparing it with that table instead of with the history.

    This needs no other state, but the table keeps no tombstone for a trade deleted by an invalid message, so
    a stale message can reinsert it. Rejections are logged first, because the upsert discards the
    superseded rows.

    A batch is identified by its content hash. Rejections with an incomplete key are logged for every batch,
    unless the merge is a retry of one made at the latest run time.
    """
    with cached(
        classify(
            to_messages(store.valid_trades.look_up(batch)).unionByName(batch), rules
        )
    ) as classified:
        rejections = rejected_trades(classified, run_time)
        step = _get_step_if_unmerged(store, batch, run_time)
        append_unlogged(
            store, rejections if step else rejections.filter(has_complete_key()), step
        )
        _upsert_trades(store, classified, run_time)


def _get_step_if_unmerged(
    store: Store, batch: DataFrame, run_time: datetime
) -> WriterProgress | None:
    """Return the progress marker that records ``batch`` as merged at ``run_time``, or None if already recorded."""
    # xxhash64 skips nulls, so include null indicators to capture their positions.
    row_hash = F.xxhash64(
        *schema.MESSAGE.names, *map(F.isnull, schema.MESSAGE.names)
    ).cast("decimal(28,0)")
    fingerprint = str(batch.agg(F.sum(row_hash)).first()[0])
    merge_state = (store.rejections.progress(_MERGED_BATCHES_KEY) or "").split()[1:]
    if merge_state[:1] != [run_time.isoformat()]:
        merge_state = [run_time.isoformat()]
    if fingerprint in merge_state:
        return None
    return WriterProgress(
        _MERGED_BATCHES_KEY,
        " ".join([f"{store.rejections.version:012d}", *merge_state, fingerprint]),
    )


def _upsert_trades(store: Store, classified: DataFrame, run_time: datetime) -> None:
    trades = to_trades(classified.filter(is_leader()), run_time)
    store.valid_trades.upsert(
        trades, keep=is_valid(), others=build_expiry_update(run_time)
    )
