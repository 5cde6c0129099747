"""All malformed files and invalid values in this module are synthetic test data."""

from datetime import timedelta

import pytest

from tests.support import (
    RUN_TIME,
    to_multiset,
    write_feed_file,
    make_landing_df,
    line,
    stopped_before_commit_to,
)
from tradesieve.functions.rules import trade_rules
from tradesieve.plans import daily
from tradesieve.plans.daily import run_daily
from tradesieve.plans.daily_increment import run_daily_increment
from tradesieve.plans.marts import build_marts
from tradesieve.plans.repair import repair_renamed_keys
from tradesieve.schema import (
    INVALID_CURRENCY,
    INVALID_NOTIONAL,
    LOWER_VERSION,
    VALID_CURRENT,
)
from tradesieve.sources.store import Store

DAY_1, DAY_2, DAY_3 = (RUN_TIME + timedelta(days=days) for days in range(3))
REJECTION_COLUMNS = ("trade_id", "version", "rejection_reason", "rejected_at")


def test_rejection_log_retains_entries_from_each_run(store, drop):
    correction = line("Z", notional=0, event_timestamp="2024-03-10 09:05")
    write_feed_file(
        drop,
        "f1.jsonl",
        line("X"),
        line("X"),
        line("Y", notional=0),
        line("Z"),
        correction,
    )
    assert run_daily(store, drop, DAY_1).succeeded
    assert to_multiset(store.valid_trades.read(), "trade_id", "version") == {
        ("X", 1): 1
    }

    run_daily(store, drop, DAY_2)
    write_feed_file(drop, "f2.jsonl", line("X", 2), line("Y", 2), line("Z", 2))
    run_daily(store, drop, DAY_3)

    assert to_multiset(
        store.valid_trades.read(), "trade_id", "version", "processed_at"
    ) == to_multiset((trade_id, 2, DAY_3) for trade_id in "XYZ")
    assert to_multiset(store.rejections.read(), *REJECTION_COLUMNS) == {
        ("Y", 1, INVALID_NOTIONAL, DAY_1): 1,
        ("Z", 1, INVALID_NOTIONAL, DAY_1): 1,
        ("X", 1, LOWER_VERSION, DAY_3): 2,
    }
    assert to_multiset(store.check_history.read(), "status") == {("PASS",): 3 * 16}
    assert to_multiset(store.run_history.read(), "run_time", "status") == to_multiset(
        (day, "SUCCEEDED") for day in (DAY_1, DAY_2, DAY_3)
    )


def test_bad_data_fails_run_only_after_tables_are_written(store, drop, monkeypatch):
    monkeypatch.setattr(
        daily,
        "expire_trades",
        lambda *_: pytest.fail("expiry must wait for passing checks"),
    )
    write_feed_file(drop, "a.jsonl", line("A", currency=None), line("B", notional=0))
    write_feed_file(drop, "b.jsonl", "broken")

    result = run_daily(store, drop, DAY_1)

    assert result.problems == [
        "1 file(s) quarantined: b.jsonl",
        "check not_null on staged.currency found 1 failure(s)",
    ]
    assert to_multiset(store.valid_trades.read(), "trade_id") == {("A",): 1}
    assert to_multiset(store.rejections.read(), "trade_id") == {("B",): 1}
    assert to_multiset(store.run_history.read(), "status") == {("FAILED",): 1}


def test_quality_gate_preserves_previous_tables_when_check_fails(store, drop):
    write_feed_file(drop, "a.jsonl", line("A"))
    assert run_daily(store, drop, DAY_1, gate=True).succeeded
    write_feed_file(drop, "b.jsonl", line("A", None), line("B", notional=0))
    assert not run_daily(store, drop, DAY_2, gate=True).succeeded
    assert to_multiset(store.valid_trades.read(), "trade_id", "processed_at") == {
        ("A", DAY_1): 1
    }
    assert store.rejections.read().isEmpty()


def test_strict_mode_raises_on_unparseable_value(store, drop):
    write_feed_file(drop, "a.jsonl", '{"trade_id": "A", "trade_date": "2024-02-30"}')
    with pytest.raises(Exception, match="unreadable trade_date in a.jsonl"):
        run_daily(store, drop, DAY_1, strict=True)
    assert store.landing.read().count() == 1
    assert store.valid_trades.version == 0


@pytest.mark.parametrize("stopped_at", ["messages", "rejections", "check_history"])
def test_restarted_run_matches_uninterrupted_run(spark, store, drop, stopped_at):
    write_feed_file(drop, "a.jsonl", line("A"), line("A", 2), line(None, notional=0))
    with stopped_before_commit_to(stopped_at):
        run_daily(store, drop, DAY_1)
    run_daily(Store(spark, store.root), drop, DAY_1)

    assert store.messages.read().count() == 3
    assert to_multiset(store.valid_trades.read(), "trade_id", "version") == {
        ("A", 2): 1
    }
    assert to_multiset(store.rejections.read(), *REJECTION_COLUMNS) == to_multiset(
        [("A", 1, LOWER_VERSION, DAY_1), (None, 1, INVALID_NOTIONAL, DAY_1)]
    )


@pytest.mark.parametrize("job", [run_daily, run_daily_increment])
def test_restart_logs_null_key_rejections_from_newly_arrived_file(
    spark, store, drop, job
):
    write_feed_file(
        drop,
        "a.jsonl",
        line(None, 1),
        line(None, 1),
        line(None, 2),
        line("A", None, notional=0),
    )
    with stopped_before_commit_to("check_history"):
        job(store, drop, DAY_1)
    write_feed_file(drop, "b.jsonl", line(None, 1), line("B", None, notional=0))
    job(Store(spark, store.root), drop, DAY_1)
    assert to_multiset(store.rejections.read(), "trade_id", "version") == {
        (None, 1): 3,
        ("A", None): 1,
        ("B", None): 1,
    }


def test_incremental_run_records_all_changes_after_restart(spark, store, drop):
    initial_lines = [
        line("updated"),
        line("deleted"),
        line("kept", 2),
        line("maturing", maturity_date=DAY_1.date()),
    ]
    store.landing.append(
        make_landing_df(
            spark, [*initial_lines, line("untouched and incomplete", currency=None)]
        )
    )
    build_marts(store, DAY_1)
    write_feed_file(
        drop,
        "a.jsonl",
        line("new"),
        line("updated", 2, notional=5),
        line("deleted", 2, notional=0),
        line("kept"),
    )
    write_feed_file(drop, "bad.jsonl", "broken")
    write_feed_file(drop, "empty.jsonl")
    with stopped_before_commit_to("check_history"):
        run_daily_increment(store, drop, DAY_2)

    assert run_daily_increment(Store(spark, store.root), drop, DAY_2).problems == [
        "1 file(s) quarantined: bad.jsonl"
    ]
    assert to_multiset(store.run_changes.read()) == {
        (DAY_2, 2, 1, 4, 4, 1, 1, 1, 4, 1, 3005): 1
    }


def test_repair_maps_renamed_keys_in_history_and_later_loads(spark, store, drop):
    payloads = [
        '{"trade_id": "corrected", "version": 1, "ccy": "EUR", "notional": null, "Notional": 1.5e1}',
        '{"trade_id": "removed", "version": 1, "ccy": "XXX"}',
        '{"trade_id": "own keys win", "version": 1, "currency": "USD", "ccy": "XXX", "notional": "?", "Notional": 0}',
        '{"trade_id": "other case", "version": 1, "CCY": "XXX"}',
    ]
    store.landing.append(make_landing_df(spark, payloads))
    run_daily_increment(store, drop, DAY_1)

    changes_df = repair_renamed_keys(
        store, {"ccy": "currency", "Notional": "notional"}, DAY_2
    )
    assert to_multiset(changes_df) == to_multiset(
        [
            ("corrected", 1, "CORRECTED", None, None, "EUR", 15, VALID_CURRENT),
            ("removed", 1, "REMOVED", None, None, None, None, INVALID_CURRENCY),
        ]
    )
    write_feed_file(
        drop,
        "a.jsonl",
        '{"trade_id": "later", "version": 1, "ccy": "GBP"}',
        line("corrected", 0),
    )
    run_daily_increment(Store(spark, store.root), drop, DAY_3)
    assert to_multiset(
        store.valid_trades.read(), "trade_id", "currency"
    ) == to_multiset(
        [
            ("corrected", "EUR"),
            ("own keys win", "USD"),
            ("other case", None),
            ("later", "GBP"),
        ]
    )
    assert to_multiset(store.rejections.read(), *REJECTION_COLUMNS) == to_multiset(
        [
            ("removed", 1, INVALID_CURRENCY, DAY_2),
            ("corrected", 0, LOWER_VERSION, DAY_3),
        ]
    )


def test_backdated_build_logs_removed_trades(spark, store):
    store.landing.append(make_landing_df(spark, [line("A"), line(None, notional=0)]))
    build_marts(store, DAY_2)
    build_marts(store, DAY_1, trade_rules(["EUR"]))
    assert store.valid_trades.read().isEmpty()
    assert to_multiset(
        store.rejections.read(), "trade_id", "rejected_at"
    ) == to_multiset([(None, DAY_2), (None, DAY_1), ("A", DAY_1)])


def test_build_registers_views_and_logs_null_key_rejections_every_run(spark, store):
    store.landing.append(
        make_landing_df(spark, [line("A"), line("A"), line("B", None, notional=0)])
    )
    build_marts(store, DAY_1)
    build_marts(store, DAY_2)
    views = ("staged_trades", "classified_trades", "valid_trades", "rejected_trades")
    assert [spark.table(view).count() for view in views] == [3, 3, 1, 2]
    assert [len(spark.table(view).columns) for view in views] == [14, 15, 16, 16]
