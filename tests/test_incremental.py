from datetime import datetime, timedelta
from unittest.mock import Mock

import pytest

from tests import brute_force
from tests.support import (
    RUN_TIME,
    to_multiset,
    counted_jobs,
    message,
    messages,
    count_shuffled_rows,
    stopped_before_commit_to,
    make_trade,
    trades,
    make_dirty_feed,
)
from tradesieve.functions.rules import STANDARD_RULES
from tradesieve.operators.facts import to_messages
from tradesieve.plans.backout import back_out_bad_batches
from tradesieve.plans.expiry import expire_trades
from tradesieve.plans.incremental import (
    get_high_water_mark,
    import_messages,
    judged_against,
    merge_messages,
    run_increment,
)
from tradesieve.plans.layout import compact_store
from tradesieve.plans.marts import build_marts
from tradesieve.schema import INVALID_NOTIONAL, LOWER_VERSION
from tradesieve.sources.store import Store
from tradesieve.sources.tables import WriterProgress


def ingest_increment(store, feed, run_time):
    import_messages(store, messages(store.spark, feed))
    run_increment(store, run_time)


def test_incremental_runs_match_full_refreshes(spark, store, either_plan):
    feed = make_dirty_feed(5, count=200)
    run_times = (datetime(2024, 1, 10), datetime(2024, 1, 19, 1), datetime(2024, 2, 1))
    runs = [
        (cutoff, brute_force.filter_loaded_by(feed, cutoff)) for cutoff in run_times
    ]
    for run_time, history in runs:
        ingest_increment(Store(spark, store.root), history, run_time)

    rejections = store.rejections.read().collect()
    assert to_multiset(to_messages(store.valid_trades.read())) == to_multiset(
        brute_force.get_current_messages(feed)
    )
    assert to_multiset(rejections) == to_multiset(
        brute_force.expected_rejection_log(
            brute_force.get_incremental_run_inputs(feed, run_times)
        )
    )
    assert to_multiset(brute_force.filter_complete_keys(rejections)) == to_multiset(
        brute_force.filter_complete_keys(brute_force.expected_rejection_log(runs))
    )
    assert get_high_water_mark(store) == (
        max(record["loaded_at"] for record in feed),
        len(feed),
    )

    table_versions = store.valid_trades.version, store.rejections.version
    ingest_increment(store, feed, runs[-1][0])
    assert (store.valid_trades.version, store.rejections.version) == table_versions


def test_stale_version_does_not_restore_deleted_trade_after_restart(spark, store):
    history = [
        message("A", 3, notional=0),
        message("A", 2, loaded_at="2024-03-11"),
        message("B", loaded_at="2024-03-12"),
    ]
    ingest_increment(store, history[:1], RUN_TIME)
    with stopped_before_commit_to("contenders"):
        ingest_increment(store, history[:2], RUN_TIME)
    ingest_increment(Store(spark, store.root), history, RUN_TIME)

    assert to_multiset(store.valid_trades.read(), "trade_id") == {("B",): 1}
    assert to_multiset(
        store.rejections.read(), "version", "rejection_reason"
    ) == to_multiset([(3, INVALID_NOTIONAL), (2, LOWER_VERSION)])


def test_load_behind_high_water_mark_raises(spark, store):
    ingest_increment(store, [message("A")], RUN_TIME)
    with pytest.raises(ValueError, match="1 message.* behind the high-water mark"):
        ingest_increment(store, [message("A"), message("B")], RUN_TIME)


def test_appended_messages_are_detected_regardless_of_load_date_or_compaction(
    spark, store
):
    store.messages.append(
        messages(spark, [message("A"), message("B", loaded_at="2024-03-12")])
    )
    run_increment(store, RUN_TIME)
    store.messages.append(messages(spark, [message("A", 2, loaded_at="2024-03-09")]))
    compact_store(store)
    assert len(store.messages.appended(1).inputFiles()) == 1

    run_increment(store, RUN_TIME + timedelta(days=1))
    assert to_multiset(
        store.valid_trades.read(), "trade_id", "version", "processed_at"
    ) == to_multiset([("A", 2, RUN_TIME + timedelta(days=1)), ("B", 1, RUN_TIME)])


def test_incremental_run_logs_superseded_messages_without_scanning_history(
    spark, store, tmp_path
):
    store.messages.append(
        messages(
            spark, [message("A"), message("A"), message("A", source_file_name="f2")]
        )
    )
    run_increment(store, RUN_TIME)
    for path in (tmp_path / "store/messages").rglob("*.parquet"):
        path.write_text("out of reach")
    store.messages.append(messages(spark, [message("A", 2, loaded_at="2024-03-11")]))
    run_increment(store, RUN_TIME)
    assert to_multiset(store.rejections.read(), "version", "source_file_name") == {
        (1, "f1"): 2,
        (1, "f2"): 1,
    }


def test_backout_persists_across_incremental_runs_and_full_builds(spark, store):
    bad_batch = [
        message("restored", 2, notional=0),
        message("junk", notional=0),
        message("removed"),
    ]
    half_invalid_batch = [
        message("kept", source_file_name="half"),
        message("junk too", notional=0, source_file_name="half"),
    ]
    bad_batch = [record | {"source_file_name": "bad"} for record in bad_batch]
    store.messages.append(
        messages(spark, [message("restored"), *half_invalid_batch, *bad_batch])
    )
    run_increment(store, RUN_TIME)

    changes_df = back_out_bad_batches(store, store.messages.read(), RUN_TIME)
    assert to_multiset(
        changes_df, "trade_id", "version", "change", "old_file", "new_file"
    ) == to_multiset(
        [
            ("restored", 1, "RESTORED", None, "f1"),
            ("removed", 1, "REMOVED", "bad", None),
        ]
    )
    store.messages.append(messages(spark, [message("restored", 0)]))
    for job in (run_increment, build_marts):
        job(store, RUN_TIME)
        assert to_multiset(
            store.valid_trades.read(), "trade_id", "version"
        ) == to_multiset([("restored", 1), ("kept", 1)])


def test_merge_logs_null_key_rejections_once_per_distinct_batch(spark, store):
    null_key_records = [message(None, notional=0), message("A", None, notional=0)]
    first_df, second_df = (
        messages(spark, [*null_key_records, message(trade_id, notional=0)])
        for trade_id in "BC"
    )
    for batch_df in (first_df, second_df, second_df, first_df):
        merge_messages(store, batch_df, RUN_TIME)
    assert to_multiset(store.rejections.read(), "trade_id") == {
        (None,): 2,
        ("A",): 2,
        ("B",): 1,
        ("C",): 1,
    }


def test_batches_differing_only_in_nulls_are_not_deduplicated(spark, store):
    value_pairs = [(None, "BOND"), ("null", "BOND"), ("BOND", None)]
    for counterparty, instrument in value_pairs:
        null_key_record = message(
            None, notional=0, counterparty=counterparty, instrument_type=instrument
        )
        merge_messages(store, messages(spark, [null_key_record]), RUN_TIME)
    assert to_multiset(
        store.rejections.read(), "counterparty", "instrument_type"
    ) == to_multiset(value_pairs)


def test_merge_inserts_updates_retains_and_deletes_trades(spark, store):
    book = [
        make_trade("replaced"),
        make_trade("kept", 5),
        make_trade("deleted"),
        make_trade("untouched"),
        make_trade("untouched"),
    ]
    store.valid_trades.replace(trades(spark, book))
    batch_df = messages(
        spark,
        [
            message("new"),
            message("replaced", 2),
            message("kept", 4),
            message("deleted", 2, notional=0),
        ],
    )
    merge_time = RUN_TIME + timedelta(days=1)

    with stopped_before_commit_to("valid_trades"):
        merge_messages(store, batch_df, merge_time)
    assert to_multiset(store.valid_trades.read()) == to_multiset(book)
    merge_messages(store, batch_df, merge_time)

    assert to_multiset(
        store.valid_trades.read(), "trade_id", "version", "processed_at"
    ) == to_multiset(
        [
            ("new", 1, merge_time),
            ("replaced", 2, merge_time),
            ("kept", 5, merge_time),
            *[("untouched", 1, RUN_TIME)] * 2,
        ]
    )
    assert to_multiset(store.rejections.read(), "trade_id", "version") == to_multiset(
        [("replaced", 1), ("kept", 4), ("deleted", 1), ("deleted", 2)]
    )


@pytest.mark.parametrize("trade_id", ["A", None])
def test_expiry_rewrites_only_buckets_with_matured_trades_and_preserves_other_rows(
    spark, store, trade_id
):
    matured_trade = make_trade(trade_id, maturity_date="2024-03-14")
    other_trades = [make_trade(trade_id, None), make_trade("B"), make_trade("C")]
    store.valid_trades.replace(
        trades(spark, [matured_trade, matured_trade, *other_trades])
    )
    dirs_before = set(store.valid_trades.folders())

    expire_trades(store, RUN_TIME)
    expire_trades(store, RUN_TIME)

    assert to_multiset(store.valid_trades.read()) == to_multiset(
        [matured_trade | {"trade_status": "EXPIRED"}] * 2 + other_trades
    )
    assert (
        store.valid_trades.version == 2
        and len(dirs_before - set(store.valid_trades.folders())) == 1
    )


@pytest.mark.parametrize(
    ("day", "is_shuffled"), [("id DIV 15000", False), ("id % 4", True)]
)
def test_import_shuffles_only_to_avoid_small_files(spark, store, day, is_shuffled):
    load_times_df = spark.range(0, 60_000, numPartitions=4).selectExpr(
        f"CAST(date_add(DATE '2024-03-01', int({day})) AS TIMESTAMP_NTZ) AS loaded_at"
    )
    feed_df = load_times_df.crossJoin(
        messages(spark, [message()]).drop("loaded_at").hint("broadcast")
    )
    with counted_jobs(spark) as job_ids:
        import_messages(store, feed_df)
    assert (count_shuffled_rows(spark, job_ids) >= 60_000) == is_shuffled
    assert (
        store.messages.read().count() == 60_000
        and len(store.messages.read().inputFiles()) == 4
    )


def test_candidate_lookup_is_evaluated_once_per_batch(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    stored_df = messages(spark, [message("A"), message("B")])
    candidates_table = Mock(
        **{"look_up.return_value": stored_df.mapInArrow(count_rows, stored_df.schema)}
    )
    incoming_df = messages(spark, [message("A", 2), message("B", 2)])
    with judged_against(
        candidates_table, incoming_df, STANDARD_RULES, WriterProgress("job", 1)
    ) as classified_df:
        assert to_multiset(classified_df.filter("version = 1"), "disposition") == {
            (LOWER_VERSION,): 2
        }
    assert rows_read.value == 2
