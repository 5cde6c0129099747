from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import (
    RUN_TIME,
    to_multiset,
    message,
    messages,
    make_trade,
    trades,
    make_dirty_feed,
)
from tradesieve.functions.rules import STANDARD_RULES, require_positive, trade_rules
from tradesieve.operators.classification import (
    classify,
    current_messages,
    rank_versions,
)
from tradesieve.operators.facts import mark_expired, rejected_trades, valid_trades
from tradesieve.schema import (
    INVALID_CURRENCY,
    INVALID_DATES,
    INVALID_NOTIONAL,
    LOWER_VERSION,
    PAST_MATURITY,
    SUPERSEDED,
    VALID_CURRENT,
)

LATER = "2024-03-10 09:05"
NEXT_DAY = "2024-03-11 10:00"

# Each trade ID describes the scenario under test.
CLASSIFICATION_CASES = [
    (message("plain"), VALID_CURRENT),
    (message("amended", 1), LOWER_VERSION),
    (message("amended", 1), LOWER_VERSION),
    (message("amended", 2), VALID_CURRENT),
    (message("corrected", notional=0), SUPERSEDED),
    (message("corrected", event_timestamp=LATER), VALID_CURRENT),
    (message("event time beats load time", event_timestamp=LATER), VALID_CURRENT),
    (message("event time beats load time", loaded_at=NEXT_DAY), SUPERSEDED),
    (message("load time breaks a tie", source_file_name="z"), SUPERSEDED),
    (message("load time breaks a tie", loaded_at=NEXT_DAY), VALID_CURRENT),
    (message("no event time is newest", event_timestamp=LATER), SUPERSEDED),
    (message("no event time is newest", event_timestamp=None), VALID_CURRENT),
    (message("text by code point", counterparty="Ａ"), SUPERSEDED),
    (message("text by code point", counterparty="😀"), VALID_CURRENT),
    (message("one copy wins"), SUPERSEDED),
    (message("one copy wins"), VALID_CURRENT),
    (message("no fallback", 1), LOWER_VERSION),
    (message("no fallback", 2, notional=-5), INVALID_NOTIONAL),
    (message("zero notional", notional=0), INVALID_NOTIONAL),
    (message("currency case matters", currency="usd"), INVALID_CURRENCY),
    (message("notional before currency", notional=0, currency="CNY"), INVALID_NOTIONAL),
    (
        message("currency before dates", currency="CNY", maturity_date="2024-03-01"),
        INVALID_CURRENCY,
    ),
    (message("dates before past maturity", maturity_date="2024-03-07"), INVALID_DATES),
    (message("past maturity", maturity_date="2024-03-09"), PAST_MATURITY),
    (
        message(
            "matures on the load day",
            trade_date="2024-03-10",
            maturity_date="2024-03-10",
        ),
        VALID_CURRENT,
    ),
    (
        message(
            "nulls pass",
            notional=None,
            currency=None,
            trade_date=None,
            maturity_date=None,
        ),
        VALID_CURRENT,
    ),
    (message("no version is a lane of its own", None), VALID_CURRENT),
    (message("no version is a lane of its own", 2**40), VALID_CURRENT),
    (message(None, 1), LOWER_VERSION),
    (message(None, 2, counterparty="someone else"), VALID_CURRENT),
]


def test_assigns_expected_dispositions(spark, either_plan):
    classified_df = classify(
        messages(spark, [record for record, _ in CLASSIFICATION_CASES])
    )
    assert to_multiset(classified_df) == to_multiset(
        record | {"disposition": code} for record, code in CLASSIFICATION_CASES
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_brute_force_reference(spark, either_plan, seed):
    feed = make_dirty_feed(seed)
    expected = [
        record | {"disposition": code}
        for record, code in zip(feed, brute_force.classify_messages(feed))
    ]
    assert to_multiset(classify(messages(spark, feed).repartition(5))) == to_multiset(
        expected
    )
    assert to_multiset(current_messages(messages(spark, feed[::-1]))) == to_multiset(
        brute_force.get_current_messages(feed)
    )


def test_hot_key_duplicates_yield_one_current_record_without_task_skew(spark):
    duplicates_df = (
        spark.range(0, 60_000, numPartitions=8)
        .join(F.broadcast(messages(spark, [message()])))
        .drop("id")
    )
    task_counts = (
        classify(duplicates_df)
        .groupBy(F.spark_partition_id(), "disposition")
        .count()
        .collect()
    )
    assert sum(row["count"] for row in task_counts) == 60_000
    assert [
        row["count"] for row in task_counts if row.disposition == VALID_CURRENT
    ] == [1]
    assert max(row["count"] for row in task_counts) <= 60_000 / 8 + 8


def test_currencies_and_rules_are_configurable(spark):
    messages_df = messages(
        spark,
        [
            message("A", currency="CNY"),
            message("B"),
            message("C", currency=None, price=0),
        ],
    )
    assert to_multiset(
        classify(messages_df, trade_rules(["CNY"])), "trade_id", "disposition"
    ) == to_multiset(
        [("A", VALID_CURRENT), ("B", INVALID_CURRENCY), ("C", VALID_CURRENT)]
    )
    strict_rules = [
        *STANDARD_RULES,
        require_positive("REJECTED_INVALID_PRICE", "price"),
    ]
    assert to_multiset(
        rejected_trades(classify(messages_df, strict_rules), RUN_TIME),
        "trade_id",
        "rejection_reason",
    ) == to_multiset([("A", INVALID_CURRENCY), ("C", "REJECTED_INVALID_PRICE")])


def test_ties_get_consecutive_ranks(spark, either_plan):
    feed = [message(version=1)] * 40 + [
        message(version=1, event_timestamp=None),
        message(version=None),
        message(version=3),
    ]
    ranked = rank_versions(messages(spark, feed)).collect()
    assert {row.max_version for row in ranked} == {3}
    assert sorted(row.version_rank for row in ranked if row.version == 1) == list(
        range(1, 42)
    )
    assert [row.version_rank for row in ranked if row.event_timestamp is None] == [1]


def test_trade_expires_day_after_maturity(spark):
    feed = [message(day, maturity_date=day) for day in ("2024-03-14", "2024-03-15")] + [
        message("open", maturity_date=None)
    ]
    assert to_multiset(
        valid_trades(messages(spark, feed), RUN_TIME),
        "trade_id",
        "trade_status",
        "processed_at",
    ) == to_multiset(
        [
            ("2024-03-14", "EXPIRED", RUN_TIME),
            ("2024-03-15", "ACTIVE", RUN_TIME),
            ("open", "ACTIVE", RUN_TIME),
        ]
    )


def test_mark_expired_only_updates_status_and_never_reactivates(spark):
    trade_book = [
        make_trade("due", maturity_date="2024-03-15"),
        make_trade("odd status", trade_status="on hold", maturity_date="2024-03-15"),
        make_trade("expired early", trade_status="EXPIRED"),
        make_trade("today", maturity_date="2024-03-16"),
        make_trade("no status", trade_status=None, maturity_date="2024-03-15"),
    ]
    expected = [
        row | {"trade_status": "EXPIRED"} for row in trade_book[:2]
    ] + trade_book[2:]
    assert to_multiset(
        mark_expired(trades(spark, trade_book), datetime(2024, 3, 16))
    ) == to_multiset(expected)
