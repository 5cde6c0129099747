from datetime import datetime, time, timedelta

import pytest

from tests import brute_force
from tests.support import (
    RUN_TIME,
    to_multiset,
    make_rejections_df,
    make_rejection,
    message,
    messages,
    stopped_before_commit_to,
    make_dirty_feed,
)
from tradesieve.operators.classification import classify
from tradesieve.operators.replay import find_log_discrepancies, find_merge_drift
from tradesieve.plans.marts import backfill_log, log_rejections
from tradesieve.plans.retention import (
    archive_rejections,
    read_entries_by_tier,
    log_with_retention,
    get_retention_cutoff,
)
from tradesieve.sources.store import Store

CUTOFF = RUN_TIME.replace(year=2023)
BEFORE_CUTOFF = CUTOFF - timedelta(microseconds=1)


def get_load_dates(feed):
    return sorted({record["loaded_at"].date() for record in feed})


def test_backfill_matches_daily_runs(spark, store, either_plan):
    feed = make_dirty_feed(6, count=250)
    daily_runs = [
        (
            datetime.combine(day + timedelta(days=1), time.min),
            brute_force.filter_loaded_by(feed, datetime.combine(day, time.max)),
        )
        for day in get_load_dates(feed)
    ]
    backfill_log(store, messages(spark, feed))
    assert to_multiset(store.rejections.read()) == to_multiset(
        brute_force.expected_rejection_log(daily_runs)
    )
    with pytest.raises(ValueError, match="already has a rejection log"):
        backfill_log(store, messages(spark, feed))


def test_merge_drift_matches_daily_merges(spark):
    feed = brute_force.filter_complete_keys(make_dirty_feed(7))
    merged_records = []
    for day in get_load_dates(feed):
        merged_records = brute_force.get_current_messages(
            merged_records
            + [record for record in feed if record["loaded_at"].date() == day]
        )
    full_refresh_ids = {
        record["trade_id"] for record in brute_force.get_current_messages(feed)
    }
    expected_drift = [
        record
        for record in merged_records
        if record["trade_id"] not in full_refresh_ids
    ]

    columns = (
        "trade_id",
        "version",
        "notional",
        "currency",
        "source_file_name",
        "loaded_at",
    )
    assert expected_drift and to_multiset(
        find_merge_drift(messages(spark, feed)), *columns
    ) == to_multiset(expected_drift, *columns)


def test_reconciliation_reports_each_discrepancy_type(spark):
    next_day = {"loaded_at": "2024-03-11", "source_file_name": "f2"}
    feed = [
        *[
            message("missing"),
            message("missing", 2),
            message("missing", loaded_at="2024-03-11"),
        ],
        *[message("surplus", notional=0), message("surplus", **next_day)],
        *[message("changed", notional=0), message("changed", 2, **next_day)],
        *[message("in order"), message("in order", 2, **next_day)],
    ]
    assert to_multiset(
        find_log_discrepancies(messages(spark, feed)),
        "trade_id",
        "logged",
        "rejected_now",
        "finding",
    ) == to_multiset(
        [
            ("missing", 1, 2, "MISSING_ENTRIES"),
            ("surplus", 1, 0, "SURPLUS_ENTRIES"),
            ("changed", 1, 1, "REASON_CHANGED"),
        ]
    )


def test_archived_keys_are_not_logged_again(spark, store):
    store.rejections.append(
        make_rejections_df(spark, [make_rejection("A", rejected_at=BEFORE_CUTOFF)])
    )
    archive_rejections(store, RUN_TIME)
    log_rejections(
        store,
        classify(messages(spark, [message("A", notional=0), message("B", notional=0)])),
        RUN_TIME,
    )
    assert to_multiset(read_entries_by_tier(store), "trade_id", "tier") == to_multiset(
        [("A", "cold"), ("B", "hot")]
    )


def test_retention_rewrites_only_cutoff_partition_without_reading_archive(
    spark, store, tmp_path
):
    rejection_times = {
        "old": datetime(2022, 5, 1),
        "too old": BEFORE_CUTOFF,
        "on the cutoff": CUTOFF,
        "newer": datetime(2023, 9, 1),
    }
    store.rejections.append(
        make_rejections_df(
            spark,
            [
                make_rejection(trade_id, rejected_at=time)
                for trade_id, time in rejection_times.items()
            ],
        )
    )
    september_paths = store.rejections.folders({"2023-09-01"})
    archive_rejections(store, RUN_TIME)
    assert store.rejections.partitions() == ["2023-03-01", "2023-09-01"]
    assert store.archive.partitions() == ["2022-05-01", "2023-03-01"]

    for path in (tmp_path / "store/archive").rglob("*.parquet"):
        path.write_text("out of reach")
    log_with_retention(
        store,
        messages(
            spark,
            [message(trade_id, notional=0) for trade_id in (*rejection_times, "new")],
        ),
        RUN_TIME,
    )
    assert to_multiset(store.rejections.read(), "trade_id") == to_multiset(
        [("on the cutoff",), ("newer",), ("new",)]
    )
    assert store.rejections.folders({"2023-09-01"}) == september_paths


@pytest.mark.parametrize("stopped_at", ["archive", "archived_keys", "rejections"])
def test_interrupted_archival_recovers_without_loss_or_duplicates(
    spark, store, stopped_at
):
    old_rejection = make_rejection("old", rejected_at=BEFORE_CUTOFF)
    store.rejections.append(
        make_rejections_df(
            spark,
            [
                old_rejection,
                old_rejection,
                make_rejection("on the cutoff", rejected_at=CUTOFF),
            ],
        )
    )
    with stopped_before_commit_to(stopped_at):
        archive_rejections(store, RUN_TIME)
    assert store.rejections.read().count() == 3
    store.rejections.append(
        make_rejections_df(
            spark,
            [
                make_rejection("old, logged meanwhile", rejected_at=BEFORE_CUTOFF),
                make_rejection("new"),
            ],
        )
    )

    for _ in range(2):
        archive_rejections(Store(spark, store.root), RUN_TIME)

    assert to_multiset(read_entries_by_tier(store), "trade_id", "tier") == to_multiset(
        [
            ("old", "cold"),
            ("old", "cold"),
            ("old, logged meanwhile", "cold"),
            ("on the cutoff", "hot"),
            ("new", "hot"),
        ]
    )


def test_retention_cutoff_handles_leap_day():
    assert get_retention_cutoff(datetime(2024, 2, 29, 6), 1) == datetime(2023, 2, 28, 6)
