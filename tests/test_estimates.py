"""Compare approximate results with exact values computed in plain Python."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support import to_multiset, make_rejection, message, make_trade
from tradesieve.queries.audit import rejection_review_sample
from tradesieve.queries.deliveries import (
    approx_distinct_trades,
    approx_load_delay_quantiles,
    runaway_trades,
)
from tradesieve.queries.exposure import approx_notional_quantiles
from tradesieve.reports import estimates

START = datetime(2024, 1, 1)


def assert_is_quantile(estimate, values, probability, tolerance):
    assert estimate in values
    assert (
        sum(value < estimate for value in values)
        <= (probability + tolerance) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (probability - tolerance) * len(values) - 1
    )


def test_approx_distinct_counts_are_within_tolerance(run_on):
    rng = random.Random(1)
    feed = [
        message(
            f"T{rng.randrange(30_000)}",
            counterparty=f"C{rng.randrange(900)}",
            loaded_at=START + timedelta(days=day),
        )
        for day in (0, 1, 6, 7, 20)
        for _ in range(6_000)
    ]
    feed += [
        message(None, counterparty=None, loaded_at="2024-02-10"),
        message("", counterparty="", loaded_at="2024-02-11"),
    ]

    rows = run_on(approx_distinct_trades, trade_messages=feed)

    assert len(rows) == 7
    for row in rows:
        metrics = [
            ("trades", "trade_id", 0),
            ("counterparties", "counterparty", 0),
            ("trades_7d", "trade_id", 6),
        ]
        for metric, column, lookback_days in [
            *metrics,
            ("trades_to_date", "trade_id", 99),
        ]:
            distinct_values = {
                record[column]
                for record in feed
                if 0
                <= (row.load_day - record["loaded_at"].date()).days
                <= lookback_days
            }
            assert math.isclose(
                row[metric], len(distinct_values - {None}), rel_tol=0.03
            )


def test_notional_quantiles_return_input_values_beyond_double_precision(run_on):
    rng = random.Random(2)
    notionals_by_currency = {
        "USD": [Decimal(rng.randrange(-(10**4), 10**11)) / 100 for _ in range(20_000)],
        "JPY": [Decimal(rng.randrange(10**24)) / 100 for _ in range(300)],
        None: [Decimal("0.10")],
    }
    book = [
        make_trade(currency=currency, notional=value)
        for currency, values in notionals_by_currency.items()
        for value in [*values, None]
    ]
    rows = run_on(approx_notional_quantiles, trade_book=book)
    assert len(rows) == len(notionals_by_currency)
    for row in rows:
        values = notionals_by_currency[row.currency]
        assert (row.trades, row.largest) == (len(values), max(values))
        for estimate, probability in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert_is_quantile(estimate, values, probability, 0.001)


def test_load_delay_quantiles_are_within_tolerance(run_on):
    rng = random.Random(3)
    delays_by_source = defaultdict(list)
    feed = [message(event_timestamp=None), message(event_timestamp="2030-01-01")]
    for _ in range(10_000):
        source = rng.choice([None, "SYS_0"])
        seconds = round(rng.expovariate(1 / 4000), 3)
        delays_by_source[source].append(math.floor(seconds))
        feed.append(
            message(
                source_system=source,
                loaded_at=START,
                event_timestamp=START - timedelta(seconds=seconds),
            )
        )
    rows = run_on(approx_load_delay_quantiles, trade_messages=feed)
    assert len(rows) == 2
    for row in rows:
        values = delays_by_source[row.source_system]
        assert (row.messages, row.longest) == (len(values), max(values))
        for estimate, probability in ((row.p50, 0.5), (row.p95, 0.95), (row.p99, 0.99)):
            assert_is_quantile(estimate, values, probability, 0.002)


def test_heavy_hitter_counts_are_exact_at_low_cardinality(run_on):
    feed = [
        message(trade_id)
        for trade_id in [None] * 500
        + [""] * 3
        + ["flood"] * 1_500
        + list(map(str, range(997)))
    ]
    assert to_multiset(run_on(runaway_trades, trade_messages=feed)) == to_multiset(
        [("flood", 1_500, 2_500), ("", 3, 2_500)]
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    total = 400_000
    feed_df = spark.range(total + 5_000, numPartitions=3).selectExpr(
        f"""CASE WHEN id >= {total} THEN NULL WHEN id % 4 = 0 THEN 'flood' WHEN id % 800 = 1 THEN 'busy'
                 WHEN id % 2400 = 2 THEN 'lively' ELSE CAST(id AS STRING) END AS trade_id"""
    )
    heavy_hitters = {
        row.trade_id: row
        for row in estimates.find_heavy_hitter_trades(feed_df).collect()
    }
    assert heavy_hitters.keys() == {"flood", "busy"}
    for trade_id, expected_count in (("flood", total // 4), ("busy", total // 800)):
        assert (
            abs(heavy_hitters[trade_id].estimated_messages - expected_count)
            <= total / 4000
        )
        assert heavy_hitters[trade_id].total_messages == total
    assert estimates.find_heavy_hitter_trades(
        feed_df.filter("trade_id IS NULL")
    ).isEmpty()


def test_review_sample_is_deterministic_and_samples_duplicates_proportionally(
    run_on, monkeypatch
):
    monkeypatch.setattr(estimates, "COPIES_PER_CHUNK", 30)
    rejections = [make_rejection(None, None, reason="RARE", rejected_at=START)] * 3
    for month in range(1, 13):
        rejected_at = START.replace(month=month)
        rejections += [
            make_rejection(f"T{i}", rejected_at=rejected_at) for i in range(100)
        ]
        rejections += [make_rejection("copied", rejected_at=rejected_at)] * 100

    sample = run_on(rejection_review_sample, rejection_log=rejections)

    assert to_multiset(sample) == to_multiset(
        run_on(rejection_review_sample, rejection_log=rejections[::-1])
    )
    assert to_multiset(sample, "draw", "stratum_rows", "weight") == to_multiset(
        [(draw, 200, 8.0) for draw in range(1, 26)] * 12
        + [(draw, 3, 1.0) for draw in (1, 2, 3)]
    )
    assert to_multiset(sample, "trade_id", "rejected_at") <= to_multiset(
        rejections, "trade_id", "rejected_at"
    )
    assert abs(Counter(row.trade_id for row in sample)["copied"] - 150) <= 30
