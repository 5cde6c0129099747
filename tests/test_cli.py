"""Tests for the CLI. The malformed file in this module is synthetic test data."""

import pytest

from tests.support import to_multiset, write_feed_file, line, message, write_parquet
from tradesieve import schema
from tradesieve.cli import EXIT_DATA_QUALITY_FAILURE, main
from tradesieve.streaming import audit, feed


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args])


def test_daily_workflow_with_individual_commands(run, store, drop, tmp_path, capsys):
    write_feed_file(drop, "a.jsonl", line("A", currency="CNY"), line("B"))
    write_feed_file(drop, "bad.jsonl", line("C"), "broken")
    time_args = ("--at", "2024-03-15T13:00+01:00")
    currency_args = ("--currencies", "CNY", "EUR")

    assert (
        run("load", drop, store.root, *time_args, "--move-to", tmp_path)
        == EXIT_DATA_QUALITY_FAILURE
    )
    assert "quarantined: bad.jsonl" in capsys.readouterr().err
    assert (
        run("salvage", tmp_path / "quarantine", store.root, tmp_path / "salvage") == 0
    )
    assert run("build", store.root, *time_args, *currency_args) == 0
    assert run("check", store.root, *time_args, *currency_args) == 0
    assert run("alert", store.root, *time_args) == 0
    assert (
        run("alert", store.root, "--at", "2024-03-15T12:59", "--threshold", 0)
        == EXIT_DATA_QUALITY_FAILURE
    )
    assert run("ratio-alert", store.root, "--percent", 100) == 0
    assert (
        run("ratio-alert", store.root, "--percent", 99.9) == EXIT_DATA_QUALITY_FAILURE
    )
    assert run("repair", store.root, "ccy=currency", *time_args, *currency_args) == 0
    assert run("stream", "alerts", store.root, "--threshold", 0) == 0
    assert run("expire", store.root, "--at", "2025-03-09") == 0
    assert run("archive", store.root, "--at", "2025-03-16") == 0
    assert run("cluster", store.root) == 0
    assert run("compact", store.root) == 0
    assert run("dashboard", store.root) == 0
    assert (
        run(
            "sql",
            store.root,
            "SELECT concat(trade_id, ' is ', trade_status) FROM valid_trades",
        )
        == 0
    )

    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in ("16 of 16 checks passed", "Expired (100%)", "A is EXPIRED")
    )
    assert to_multiset(store.archive.read(), "trade_id") == {("B",): 1}
    assert to_multiset(audit.get_alerts_table(store).read(), "rejections") == {(1,): 1}


def test_streams_consume_landing_table(run, store, drop):
    write_feed_file(drop, "a.jsonl", *[line("A", maturity_date="2999-01-01")] * 5)
    assert run("watch", drop, store.root) == 0
    assert run("stream", "valid-trades", store.root) == 0
    assert run("stream", "bursts", store.root, "--files-per-batch", 1) == 0
    assert to_multiset(store.valid_trades.read(), "trade_id", "trade_status") == {
        ("A", "ACTIVE"): 1
    }
    assert to_multiset(feed.find_suspicious_bursts(store), "messages") == {(5,): 1}


@pytest.mark.parametrize(
    ("command", "valid", "rejected"),
    [
        *(
            (command, 1, 1)
            for command in ("daily", "daily-increment", "increment", "merge")
        ),
        ("backfill", 0, 1),
        ("log", 0, 1),
        ("back-out", 1, 0),
    ],
)
def test_build_commands_populate_fact_tables(
    run, store, drop, tmp_path, command, valid, rejected
):
    batch_path = tmp_path / "batch.parquet"
    write_parquet(batch_path, [message("A"), message("A", 2)], schema.MESSAGE)
    store.messages.adopt(str(batch_path))
    inputs = {"daily": [drop], "daily-increment": [drop], "merge": [batch_path]}.get(
        command, []
    )
    assert run(command, *inputs, store.root) == 0
    assert (store.valid_trades.read().count(), store.rejections.read().count()) == (
        valid,
        rejected,
    )


@pytest.mark.parametrize("command", ["check", "alert"])
def test_missing_store_exits_with_error(run, tmp_path, capsys, command):
    with pytest.raises(SystemExit, match="2"):
        run(command, tmp_path / "mistyped")
    assert "there is no store" in capsys.readouterr().err


def test_query_writes_full_result(spark, run, data_root, tmp_path):
    assert (
        run(
            "query",
            "status_breakdown",
            data_root / "sf0.001",
            "--output",
            tmp_path / "out",
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3
