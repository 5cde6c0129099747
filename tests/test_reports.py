from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import (
    RUN_TIME,
    to_multiset,
    make_rejections_df,
    make_rejection,
    message,
    messages,
    make_trade,
    trades,
)
from tradesieve.functions import display
from tradesieve.reports import alerts, amendments, dashboard, deliveries, exposure

MICROSECOND = timedelta(microseconds=1)

# This local time does not exist in the test session's time zone (DST gap).
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30, 59)


def test_format_compact_money(spark):
    expected_labels = {
        "0": "$0",
        "2.5": "$2",
        "999.6": "$1,000",
        "1000": "$1.0K",
        "1250": "$1.2K",
        "1750": "$1.8K",
        "999999": "$1,000.0K",
        "-2500000": "$-2.5M",
        "1500000000000": "$1,500.0B",
    }
    row = (
        spark.range(1)
        .select(
            *(
                display.format_compact_money(F.lit(Decimal(amount)))
                for amount in expected_labels
            )
        )
        .first()
    )
    assert list(row) == list(expected_labels.values())


def test_dashboard_panels_for_small_trade_book(spark):
    trade_rows = [
        make_trade("A", notional="1250.25"),
        make_trade("B", notional=3 * 10**9, currency="JPY"),
        make_trade("C", notional=None, currency="EUR"),
        make_trade("D", notional="-2.75", trade_status="EXPIRED"),
        make_trade(
            "E", notional=1, trade_status="active", processed_at=RUN_TIME + MICROSECOND
        ),
    ]
    rejection_rows = [make_rejection(None, rejected_at=DST_GAP_TIME)] + [
        make_rejection("Z", reason="OTHER", rejected_at=DST_GAP_TIME)
    ] * 3
    panels = dashboard.build_panels(
        trades(spark, trade_rows), make_rejections_df(spark, rejection_rows)
    )

    assert tuple(panels["headline"].first()) == (
        3,
        1,
        4,
        8,
        Decimal("3000001248.50"),
        "3",
        "1",
        "4",
        "$3,000,001,248",
    )
    assert [row.legend for row in panels["status_breakdown"].collect()] == [
        "Active (38%)",
        "Expired (12%)",
        "Rejected (50%)",
    ]
    assert [row.label for row in panels["rejection_reasons"].collect()] == [
        "Lower version",
        "OTHER",
    ]
    assert [row.label for row in panels["notional_by_currency"].collect()] == [
        "$3.0B",
        "$1.3K",
        "$0",
    ]
    assert [
        (row.trade_id, row.rejected_text)
        for row in panels["recent_rejections"].collect()
    ] == [(trade_id, "2024-03-10 02:30") for trade_id in ("Z", "Z", "Z", None)]
    assert [row.notional_text for row in panels["recent_trades"].collect()] == [
        "$1.00",
        "$1,250.25",
        "$3,000,000,000.00",
        None,
        "$-2.75",
    ]


def test_dashboard_panels_for_empty_tables(spark):
    panels = dashboard.build_panels(trades(spark, []), make_rejections_df(spark, []))
    assert tuple(panels.pop("headline").first()) == (0, 0, 0, 0, 0, "0", "0", "0", "$0")
    assert to_multiset(panels.pop("status_breakdown"), "n", "pct") == {(0, 0.0): 3}
    assert all(panel.isEmpty() for panel in panels.values())


@pytest.mark.parametrize(
    ("age_of_eleventh", "counted"),
    [
        (timedelta(minutes=60), []),
        (timedelta(minutes=60) - MICROSECOND, [11]),
        (timedelta(minutes=-5), [11]),
    ],
)
def test_alert_window_start_is_exclusive(spark, age_of_eleventh, counted):
    rejections_df = make_rejections_df(
        spark,
        [make_rejection()] * 10
        + [make_rejection(rejected_at=RUN_TIME - age_of_eleventh)],
    )
    assert [
        row.rejections
        for row in alerts.evaluate_rejection_alert(rejections_df, RUN_TIME).collect()
    ] == counted


@pytest.mark.parametrize(("every", "window"), [(60, 60), (15, 60), (60, 20)])
def test_alert_history_matches_reference_counts_per_tick(spark, every, window):
    start = datetime(2024, 3, 10)
    rejection_times = [
        start + timedelta(minutes=minutes) + offset
        for minutes in (0, 40, 120, 121, 400)
        for offset in (timedelta(0), MICROSECOND)
    ]
    history_df = alerts.build_alert_history(
        make_rejections_df(
            spark, [make_rejection(rejected_at=time) for time in rejection_times]
        ),
        every,
        window,
        threshold=1,
    )

    ticks = [start + timedelta(minutes=minutes) for minutes in range(0, 600, every)]
    counts = {
        tick: sum(
            tick - timedelta(minutes=window) < time <= tick for time in rejection_times
        )
        for tick in ticks
    }
    last_tick = min(tick for tick in ticks if tick >= max(rejection_times))
    assert to_multiset(history_df) == to_multiset(
        (tick, count, "TRIGGERED" if count > 1 else "CONDITION_FALSE")
        for tick, count in counts.items()
        if count or tick <= last_tick
    )


def test_alert_history_is_limited_to_requested_period(spark):
    hours = [RUN_TIME + timedelta(hours=offset) for offset in range(4)]
    rejections_df = make_rejections_df(
        spark,
        [
            make_rejection(rejected_at=time)
            for time in (hours[0], hours[0] + MICROSECOND, hours[3])
        ],
    )
    history_df = alerts.build_alert_history(
        rejections_df, period=(hours[1], hours[3] - MICROSECOND)
    )
    assert to_multiset(history_df, "tick", "rejections") == to_multiset(
        [(hours[1], 1), (hours[2], 0)]
    )


def test_exactly_three_hours_is_not_a_late_file_or_delivery_gap(spark):
    event_time = datetime(2024, 3, 10, 0, 30)
    on_time_arrival = event_time + timedelta(hours=3)
    late_arrival = on_time_arrival + timedelta(hours=3) + MICROSECOND
    messages_df = messages(
        spark,
        [
            message(event_timestamp=event_time, loaded_at=event_time),
            message(
                event_timestamp=event_time,
                loaded_at=event_time,
                source_system="stopped",
            ),
            message(event_timestamp=event_time, loaded_at=on_time_arrival),
            message(event_timestamp=on_time_arrival, loaded_at=late_arrival),
            message(event_timestamp=late_arrival + MICROSECOND, loaded_at=late_arrival),
        ],
    )
    assert to_multiset(deliveries.find_late_files(messages_df)) == {
        ("f1", late_arrival, on_time_arrival, 10_800, 2): 1
    }
    assert to_multiset(deliveries.find_delivery_gaps(messages_df)) == to_multiset(
        [
            ("SYS_0", on_time_arrival, late_arrival, 10_800, 2),
            ("stopped", event_time, late_arrival, 21_600, 0),
        ]
    )


def test_version_gap_can_span_full_int64_range(spark):
    gaps_df = amendments.version_gaps(
        messages(spark, [message(version=-(2**63)), message(version=2**63 - 1)])
    )
    assert to_multiset(gaps_df, "first_missing", "last_missing") == {
        (1 - 2**63, 2**63 - 2): 1
    }


def test_changed_amounts_are_formatted_without_scientific_notation(spark):
    changes_df = amendments.find_field_changes(
        messages(
            spark,
            [message(price=0), message(version=3, price="0.000001", notional=None)],
        )
    )
    assert to_multiset(changes_df, "field", "old_value", "new_value") == to_multiset(
        [("price", "0.000000", "0.000001"), ("notional", "1000.00", None)]
    )


def test_movements_reconcile_opening_and_closing_notional(spark):
    next_run = {"loaded_at": "2024-03-12 10:00"}
    feed = [
        *[
            message("amended", notional=100),
            message("amended", 2, notional=130, **next_run),
        ],
        *[
            message("invalidated", notional=20),
            message("invalidated", 2, notional=0, **next_run),
        ],
        *[
            message("rolled", notional=3, maturity_date="2024-03-11"),
            message("rolled", 2, notional=4, **next_run),
        ],
    ]
    movements_df = exposure.compute_notional_movements(messages(spark, feed))
    assert to_multiset(
        movements_df, "opening", *exposure.MOVEMENT_TYPES, "closing"
    ) == to_multiset([(0, 123, 0, 0, 0, 123), (123, 4, 30, -20, -3, 134)])
