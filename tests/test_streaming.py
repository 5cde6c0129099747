"""Test each streaming job with incremental input and a simulated mid-batch failure."""

import time
from collections import Counter
from datetime import datetime, timedelta
from itertools import count

import pytest

from tests import brute_force
from tests.support import (
    RUN_TIME,
    to_multiset,
    write_feed_file,
    make_rejections_df,
    make_rejection,
    line,
    message,
    stopped_before_commit_to,
    make_dirty_feed,
    write_parquet,
)
from tradesieve import schema
from tradesieve.operators.facts import to_messages
from tradesieve.plans.layout import compact_store
from tradesieve.plans.load import LoadResult, Shelves, load_files
from tradesieve.sources.store import Store
from tradesieve.streaming import audit, feed, ingest, trades
from tradesieve.streaming.runner import read_parquet_stream, read_table_stream

MONTH_END = datetime(2024, 2, 1)


@pytest.fixture
def send(spark, store, drop):
    """Return a helper that writes input rows and runs a stream until all available data is processed.

    If ``stopped_at`` names a table, the stream first fails before committing to it and is then restarted.
    """
    file_counter = count()

    def write_and_run(
        start_stream, rows, stopped_at=None, columns=schema.MESSAGE, **options
    ):
        def run_stream():
            start_stream(
                Store(spark, store.root),
                read_parquet_stream(spark, drop, columns),
                **options,
            ).awaitTermination()

        write_parquet(drop / f"{next(file_counter)}.parquet", rows, columns)
        if stopped_at:
            with stopped_before_commit_to(stopped_at):
                run_stream()
        run_stream()

    return write_and_run


def split_by_load_time(messages, cutoff):
    earlier = brute_force.filter_loaded_by(messages, cutoff)
    return earlier, [record for record in messages if record["loaded_at"] > cutoff]


def test_ingest_loads_files_exactly_once_and_quarantines_malformed_file(
    spark, store, drop
):
    def run_ingest():
        ingest.ingest_files(
            Store(spark, store.root), drop, files_per_batch=2
        ).awaitTermination()

    write_feed_file(drop, "batch loaded.jsonl", line("A"))
    load_files(store, drop, RUN_TIME)
    write_feed_file(drop, "first.jsonl", line("B"), "", line("B"))
    with stopped_before_commit_to("load_history"):
        run_ingest()
    # The malformed line is synthetic test data.
    write_feed_file(drop, "bad.jsonl", line("C"), "broken")
    write_feed_file(drop, "last.jsonl", line("D"))
    write_feed_file(drop, "half.jsonl.tmp", line("E"))
    run_ingest()

    assert to_multiset(store.landing.read(), "raw_payload") == to_multiset(
        [line(trade_id)] for trade_id in "ABBD"
    )
    assert to_multiset(store.load_history.read(), "status") == {
        ("LOADED",): 3,
        ("QUARANTINED",): 1,
    }
    assert load_files(store, drop, RUN_TIME) == LoadResult()


def test_running_ingest_detects_hidden_file_arriving_alone(store, drop, tmp_path):
    query = ingest.ingest_files(
        store, drop, interval="100 milliseconds", shelves=Shelves.under(tmp_path)
    )
    try:
        for file_name in ("a.jsonl", "_b.jsonl"):
            write_feed_file(drop, "partial", line(file_name))
            (drop / "partial").rename(drop / file_name)
            deadline = time.monotonic() + 120
            while (drop / file_name).exists() and time.monotonic() < deadline:
                query.awaitTermination(0.1)
    finally:
        query.stop()
    assert to_multiset(store.landing.read(), "source_file_name") == to_multiset(
        [("a.jsonl",), ("_b.jsonl",)]
    )


def test_table_stream_ignores_uncommitted_appends_and_compaction(spark, store):
    rejections_df = make_rejections_df(spark, [make_rejection()] * 6)
    with stopped_before_commit_to("rejections"):
        store.rejections.append(rejections_df)
    store.rejections.append(rejections_df)
    compact_store(store)
    audit.watch_rejections(
        store, read_table_stream(store.rejections)
    ).awaitTermination()
    assert audit.get_alerts_table(store).read().isEmpty()

    store.rejections.append(rejections_df)
    audit.watch_rejections(
        store, read_table_stream(store.rejections)
    ).awaitTermination()
    assert to_multiset(audit.get_alerts_table(store).read(), "rejections") == {(12,): 1}


def test_streaming_valid_trades_match_full_rebuild(store, send):
    messages = make_dirty_feed(8)
    send(
        trades.maintain_valid_trades, messages[:350], clock=lambda: datetime(2024, 1, 2)
    )
    send(
        trades.maintain_valid_trades,
        messages[350:],
        stopped_at="valid_trades",
        clock=lambda: MONTH_END,
    )

    stored_df = store.valid_trades.read()
    assert to_multiset(to_messages(stored_df)) == to_multiset(
        brute_force.get_current_messages(messages)
    )
    for row in stored_df.collect():
        assert (row.trade_status == "EXPIRED") == (
            row.maturity_date is not None and row.maturity_date < MONTH_END.date()
        )


def test_running_stream_processes_backlog_in_batches_then_new_files(spark, store, drop):
    messages = make_dirty_feed(14)

    def write_input_file(index):
        write_parquet(drop / ".partial", messages[index::4], schema.MESSAGE)
        (drop / ".partial").rename(drop / f"{index}.parquet")

    for index in range(3):
        write_input_file(index)
    source = read_parquet_stream(spark, drop, schema.MESSAGE, files_per_batch=1)
    query = trades.maintain_valid_trades(
        store, source, clock=lambda: MONTH_END, interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        write_input_file(3)
        query.processAllAvailable()
    finally:
        query.stop()

    assert store.valid_trades.progress("stream valid_trades") == 3
    assert to_multiset(to_messages(store.valid_trades.read())) == to_multiset(
        brute_force.get_current_messages(messages)
    )


def test_batch_replay_is_idempotent_when_checkpoint_commit_is_missing(
    store, send, tmp_path
):
    send(feed.drop_resends, [message("A")])
    for commit_file in (tmp_path / "store/_streams/resends/commits").iterdir():
        commit_file.unlink()
    send(feed.drop_resends, [message("A", source_file_name="f2"), message("B")])
    send(feed.drop_resends, [])
    assert to_multiset(feed.distinct_messages(store).read()) == to_multiset(
        [message("A"), message("B")]
    )


def test_stream_with_missing_checkpoint_fails_instead_of_skipping_rows(send, tmp_path):
    for _ in range(2):
        send(audit.watch_rejections, [make_rejection()], columns=schema.REJECTION)
    (tmp_path / "store/_streams").rename(tmp_path / "elsewhere")
    with pytest.raises(Exception, match="checkpoint of alerts was reset"):
        send(audit.watch_rejections, [make_rejection()], columns=schema.REJECTION)


def test_active_notional_totals_retract_superseded_trades(store, send):
    messages = make_dirty_feed(9)
    send(
        trades.maintain_active_notional,
        messages[:200],
        clock=lambda: datetime(2024, 1, 2),
    )
    send(
        trades.maintain_active_notional,
        messages[200:],
        stopped_at="positions",
        clock=lambda: MONTH_END,
    )

    counts, sums = Counter(), Counter()
    for record in brute_force.get_current_messages(messages):
        if (
            record["currency"] is not None
            and (record["maturity_date"] or MONTH_END.date()) >= MONTH_END.date()
        ):
            counts[record["currency"]] += 1
            sums[record["currency"]] += record["notional"] or 0
    assert to_multiset(trades.get_active_notional_table(store).read()) == to_multiset(
        (currency, counts[currency], sums[currency]) for currency in counts
    )


@pytest.mark.parametrize("stopped_at", ["rejections", "audited_contenders"])
def test_streaming_rejection_log_matches_sequential_batch_runs(store, send, stopped_at):
    messages = make_dirty_feed(11, count=200)
    cutoff = datetime(2024, 1, 16)
    earlier, later = split_by_load_time(messages, cutoff)
    send(audit.maintain_rejection_log, earlier, clock=lambda: cutoff)
    send(
        audit.maintain_rejection_log,
        later,
        stopped_at=stopped_at,
        clock=lambda: MONTH_END,
    )

    keyed_messages = brute_force.filter_complete_keys(messages)
    runs = [
        (cutoff, brute_force.filter_complete_keys(earlier)),
        (MONTH_END, keyed_messages),
    ]
    assert to_multiset(store.rejections.read()) == to_multiset(
        brute_force.expected_rejection_log(runs)
    )
    assert to_multiset(audit.get_unkeyed_messages_table(store).read()) == to_multiset(
        messages
    ) - to_multiset(keyed_messages)


def test_verdicts_match_classification_as_of_load_time(store, send, either_plan):
    messages = make_dirty_feed(12, count=200)
    earlier, later = split_by_load_time(messages, datetime(2024, 1, 16))
    send(audit.answer_arrivals, earlier)
    send(audit.answer_arrivals, later, stopped_at="verdict_leaders")

    expected = []
    for load_time in {record["loaded_at"] for record in messages}:
        loaded_messages = brute_force.filter_loaded_by(messages, load_time)
        for record, verdict in zip(
            loaded_messages, brute_force.classify_messages(loaded_messages)
        ):
            if record["loaded_at"] == load_time:
                versions = {
                    other["version"]
                    for other in loaded_messages
                    if other["trade_id"] == record["trade_id"]
                } - {None}
                expected.append(
                    record
                    | {"known_version": max(versions, default=None), "verdict": verdict}
                )
    assert to_multiset(audit.get_verdicts_table(store).read()) == to_multiset(expected)


def test_late_rejections_upsert_alert_for_their_hourly_window(store, send):
    before = RUN_TIME - timedelta(minutes=59)
    after = RUN_TIME + timedelta(microseconds=1)
    send(
        audit.watch_rejections,
        [make_rejection()] * 10 + [make_rejection(rejected_at=after)] * 11,
        columns=schema.REJECTION,
    )
    assert to_multiset(audit.get_alerts_table(store).read(), "rejections") == {(11,): 1}
    send(
        audit.watch_rejections,
        [make_rejection(rejected_at=before), make_rejection(rejected_at=after)],
        "alerts",
        schema.REJECTION,
    )
    assert to_multiset(audit.get_alerts_table(store).read()) == to_multiset(
        [
            (RUN_TIME, 11, before, RUN_TIME),
            (RUN_TIME + timedelta(hours=1), 12, after, after),
        ]
    )


def test_deduplicates_messages_across_batches(store, send):
    messages = make_dirty_feed(13)
    send(feed.drop_resends, messages[:250])
    send(feed.drop_resends, messages[200:], stopped_at="distinct_messages")
    deduplicated_df = feed.distinct_messages(store).read()
    assert to_multiset(deduplicated_df, *schema.PAYLOAD.names) == dict.fromkeys(
        to_multiset(messages, *schema.PAYLOAD.names), 1
    )
    assert to_multiset(deduplicated_df) <= to_multiset(messages)


def test_late_message_merges_two_bursts(store, send):
    def to_event_time(minutes):
        return RUN_TIME + timedelta(minutes=minutes)

    def make_messages(trade_id, version, *minutes):
        return [
            message(trade_id, version, event_timestamp=to_event_time(minute))
            for minute in minutes
        ]

    ignored_messages = [
        *make_messages(None, 1, 0, 0, 0, 0, 0),
        message("A", event_timestamp=None),
    ]
    send(
        feed.track_bursts,
        [
            *make_messages("A", 1, 0, 29, 59),
            *make_messages("A", 4, 119, 119, 149.01),
            *make_messages("B", None, *range(5)),
            *ignored_messages,
        ],
    )
    assert to_multiset(feed.find_suspicious_bursts(store), "trade_id") == {("B",): 1}
    send(feed.track_bursts, make_messages("A", None, 10, 89), stopped_at="bursts")
    assert to_multiset(feed.find_suspicious_bursts(store)) == to_multiset(
        [
            ("A", to_event_time(0), to_event_time(119), 7, 1, 4),
            ("B", to_event_time(0), to_event_time(4), 5, None, None),
        ]
    )


def test_backlog_is_written_as_one_file_per_bucket(store, send):
    send(
        trades.maintain_valid_trades,
        [message(f"T{i}") for i in range(400)],
        clock=lambda: MONTH_END,
    )
    table = store.valid_trades
    assert table.read().count() == 400 and len(table.read().inputFiles()) == len(
        table.partitions()
    )
