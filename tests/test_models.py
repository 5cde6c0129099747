"""Test models on synthetic data with a known structure, against exact results or holdout data."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from tests.support import to_multiset, message, make_trade
from tradesieve import schema
from tradesieve.queries import models
from tradesieve.sources.datasets import get_dataset_path

START = datetime(2024, 1, 1)
SPLIT = datetime(2024, 1, 22)
END = datetime(2024, 2, 1)


def reference_sigma_clip(prices):
    remaining, iterations = [Fraction(price) for price in prices], 0
    while True:
        mean = sum(remaining) / len(remaining)
        variance = sum((price - mean) ** 2 for price in remaining) / len(remaining)
        inliers = [price for price in remaining if (price - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(remaining):
            moments = pytest.approx(float(mean), rel=1e-12), pytest.approx(
                float(variance) ** 0.5, rel=1e-9
            )
            return (
                len(prices),
                len(prices) - len(remaining),
                iterations,
                *moments,
                min(remaining),
                max(remaining),
            )
        remaining, iterations = inliers, iterations + 1


def test_price_outlier_limits_match_exact_reference(run_on, either_plan):
    rng = random.Random(1)
    prices_by_case = {
        "heavy tails": [f"{rng.gauss(100, 2):.4f}" for _ in range(300)]
        + ["130", "1000", "-50", "0", "1e15"],
        "exactly on the limit": ["0.1"] * 9 + ["0.7"],
        "just beyond it": ["0.1"] * 10 + ["0.7"],
        "tiny spread": [f"1000000000.00000{digit}" for digit in "1112223339"],
        "alone": ["5"],
    }
    book = [
        make_trade(instrument_type=name, price=price)
        for name, prices in prices_by_case.items()
        for price in [*prices, None]
    ]
    rows = run_on(
        models.price_outlier_limits,
        trade_book=[*book, make_trade(instrument_type=None)],
    )
    assert {row[0]: tuple(row[1:]) for row in rows} == {
        name: reference_sigma_clip(prices) for name, prices in prices_by_case.items()
    }


def roc_auc(scores, labels):
    ranks = pd.Series(scores).rank()
    labels = np.array(labels)
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_amendment_risk_holdout_auc_is_near_optimal(run_on):
    rng = random.Random(2)
    feed = [message(None), message("no booking", 2, loaded_at=END)]
    true_probabilities = {}
    for i in range(4_000):
        instrument = rng.choice([None, "BOND", "CDS"])
        source = rng.choice([None, "SYS_0"])
        log_notional = rng.uniform(4, 8)
        true_probabilities[str(i)] = probability = 1 / (
            1
            + np.exp(
                4 - 0.4 * log_notional - (instrument == "CDS") - 0.7 * (source is None)
            )
        )
        loaded_at = START if i % 2 else SPLIT
        notional = round(10**log_notional) if i % 100 else rng.choice([None, 0])
        feed.append(
            message(
                str(i),
                instrument_type=instrument,
                source_system=source,
                notional=notional,
                loaded_at=loaded_at,
            )
        )
        if rng.random() < probability:
            feed.append(message(str(i), 2, loaded_at=loaded_at))

    rows = run_on(models.amendment_risk_model, trade_messages=feed)

    assert len(rows) == 2_000 and all(0 <= row.risk <= 1 for row in rows)
    labels = [row.amended for row in rows]
    optimal_auc = roc_auc([true_probabilities[row.trade_id] for row in rows], labels)
    assert roc_auc([row.risk for row in rows], labels) > optimal_auc - 0.02

    feed_without_holdout_labels = [
        record
        for record in feed
        if record["version"] == 1 or record["loaded_at"] < SPLIT
    ]
    unlabeled_rows = run_on(
        models.amendment_risk_model, trade_messages=feed_without_holdout_labels[::-1]
    )
    assert to_multiset(unlabeled_rows, "trade_id", "risk") == to_multiset(
        rows, "trade_id", "risk"
    )


@pytest.mark.parametrize("history", [[], [message("old", loaded_at=START)]])
def test_amendment_risk_handles_insufficient_training_data(run_on, history):
    (row,) = run_on(
        models.amendment_risk_model,
        trade_messages=[*history, message("new", loaded_at=END)],
    )
    assert 0 <= row.risk <= 0.5


def test_forecast_ignores_outage_and_captures_weekly_seasonality(run_on):
    def get_baseline_volume(source, hour):
        if source == "weekly":
            return 6 * (hour.weekday() == 2)
        return 4 if hour.weekday() < 5 and 8 <= hour.hour < 18 else 1

    hours = [START + timedelta(hours=offset) for offset in range(31 * 24)]
    feed = [
        message(source_system=source, loaded_at=hour + timedelta(minutes=59))
        for source in ("office", "weekly")
        for hour in hours
        if hour.day not in (9, 23)
        for _ in range(get_baseline_volume(source, hour))
    ]
    feed += [
        message(source_system=None, loaded_at=START),
        message(source_system="newcomer", loaded_at=SPLIT),
    ]

    assert to_multiset(
        run_on(models.feed_volume_forecast, trade_messages=feed)
    ) == to_multiset(
        (
            source,
            hour,
            get_baseline_volume(source, hour) * (hour.day != 23),
            float(get_baseline_volume(source, hour)),
        )
        for source in ("office", "weekly")
        for hour in hours
        if hour >= SPLIT
    )


def test_segments_have_lower_inertia_than_grouping_by_top_instrument(run_on):
    rng = np.random.default_rng(3)
    instrument_counts = {
        f"C{i}": rng.multinomial(12, rng.dirichlet([2, 1, 0.5, 0.2, 0.2]))
        for i in range(120)
    }
    instrument_counts["twin"] = instrument_counts["C0"] * 2
    book = [
        make_trade(counterparty=counterparty, instrument_type=instrument)
        for counterparty, counts in instrument_counts.items()
        for instrument in np.repeat(schema.INSTRUMENTS, counts).tolist()
    ]
    book += [make_trade(counterparty="small")] * 4 + [
        make_trade(counterparty="small", instrument_type="bond"),
        *[make_trade(counterparty=None)] * 9,
    ]

    def compute_inertia(get_cluster):
        clusters = defaultdict(list)
        for counterparty, counts in instrument_counts.items():
            clusters[get_cluster(counterparty)].append(counts / counts.sum())
        return sum(
            np.var(vectors, axis=0).sum() * len(vectors)
            for vectors in clusters.values()
        )

    segments = {
        row.counterparty: row.segment
        for row in run_on(models.counterparty_segments, trade_book=book)
    }

    assert segments.keys() == instrument_counts.keys() and set(segments.values()) <= {
        1,
        2,
        3,
        4,
        5,
    }
    assert segments["twin"] == segments["C0"]
    assert compute_inertia(segments.get) < compute_inertia(
        lambda counterparty: instrument_counts[counterparty].argmax()
    )
    assert run_on(models.counterparty_segments) == []

    shares = {
        counterparty: counts / counts.sum()
        for counterparty, counts in instrument_counts.items()
    }
    centroids = {
        segment: np.mean(
            [
                shares[counterparty]
                for counterparty in shares
                if segments[counterparty] == segment
            ],
            0,
        )
        for segment in segments.values()
    }
    for counterparty, vector in shares.items():
        distances = {
            segment: np.square(vector - centroid).sum()
            for segment, centroid in centroids.items()
        }
        assert distances[segments[counterparty]] == pytest.approx(
            min(distances.values())
        )


@pytest.mark.parametrize("peers", [0, 1, 8, 9])
def test_outlier_trade_scores_high_even_for_rare_instrument(run_on, peers):
    rng = random.Random(5)
    instruments = ["BOND"] * 100 + ["BNOD"] * peers
    book = [
        make_trade(instrument_type=instrument, notional=rng.randrange(10**6, 3 * 10**6))
        for instrument in instruments
    ]
    book.append(make_trade("wild", instrument_type="BNOD", notional=10**15))
    rows = run_on(models.unusual_trade_scores, trade_book=book)
    outlier, runner_up = sorted(rows, key=lambda row: -row.score)[:2]
    assert (outlier.trade_id, outlier.main_factor) == (
        "wild",
        "size",
    ) and outlier.score > max(8, 4 * runner_up.score)


def test_injected_booking_errors_get_highest_anomaly_scores(run_on, either_plan):
    rng = random.Random(4)

    def make_typical_trade(trade_id, instrument, **overrides):
        defaults = {
            "instrument_type": instrument,
            "counterparty": f"{instrument} house {rng.randrange(4)}",
            "notional": round(rng.uniform(1e6, 3e6)),
            "price": f"{rng.uniform(0.95, 1.05) * (100 if instrument == 'BOND' else 3):.4f}",
            "maturity_date": message()["trade_date"]
            + timedelta(days=rng.randrange(300, 700)),
        }
        return make_trade(trade_id, **defaults | overrides)

    book = [make_typical_trade(str(i), rng.choice(["BOND", "IRS"])) for i in range(600)]
    book += [
        make_typical_trade("size", "BOND", notional=2 * 10**9),
        make_typical_trade("price", "IRS", price=100),
        make_typical_trade("term", "BOND", maturity_date="2099-12-31"),
        make_typical_trade("counterparty", "BOND", counterparty="IRS house 0"),
        make_typical_trade(
            None, None, notional=None, price=None, trade_date=None, counterparty=None
        ),
    ]
    rows = sorted(
        run_on(models.unusual_trade_scores, trade_book=book), key=lambda row: -row.score
    )

    assert len(rows) == len(book)
    assert {(row.trade_id, row.main_factor) for row in rows[:4]} == {
        (factor, factor) for factor in ("size", "price", "term", "counterparty")
    }
    assert (rows[-1].trade_id, rows[-1].score) == (None, 0)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_amendment_risk_matches_or_beats_group_mean_baseline_on_sample_data(
    spark, data_root, size
):
    feed_pdf = pd.read_parquet(
        get_dataset_path(data_root / size, "trade_messages")
    ).dropna(subset="trade_id")
    bookings_pdf = (
        feed_pdf[feed_pdf.version == 1]
        .sort_values("loaded_at")
        .drop_duplicates("trade_id")
        .set_index("trade_id")
    )
    bookings_pdf["amended"] = feed_pdf.groupby("trade_id").version.max() > 1
    bookings_pdf["desk"] = (
        bookings_pdf.instrument_type.astype(str)
        + "/"
        + bookings_pdf.source_system.astype(str)
    )
    train_pdf = bookings_pdf[bookings_pdf.loaded_at < SPLIT]
    holdout_pdf = bookings_pdf[bookings_pdf.loaded_at >= SPLIT]
    baseline_scores = holdout_pdf.desk.map(
        train_pdf.groupby("desk").amended.mean()
    ).fillna(train_pdf.amended.mean())

    predictions_pdf = (
        models.amendment_risk_model(spark, data_root / size)
        .toPandas()
        .set_index("trade_id")
    )

    assert predictions_pdf.amended.to_dict() == holdout_pdf.amended.to_dict()
    assert roc_auc(predictions_pdf.risk, predictions_pdf.amended) >= roc_auc(
        baseline_scores, holdout_pdf.amended
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_beats_weekday_mean_baseline_on_sample_data(spark, data_root, size):
    feed_pdf = pd.read_parquet(get_dataset_path(data_root / size, "trade_messages"))
    volumes = (
        feed_pdf.groupby(["source_system", feed_pdf.loaded_at.dt.floor("h")])
        .size()
        .to_dict()
    )

    def compute_weekday_mean(row):
        hours = [row.load_hour - timedelta(weeks=weeks) for weeks in range(1, 5)]
        return np.mean(
            [
                volumes.get((row.source_system, hour), 0)
                for hour in hours
                if START <= hour < SPLIT
            ]
        )

    rows = models.feed_volume_forecast(spark, data_root / size).collect()

    assert len(rows) == 240 * feed_pdf.source_system.nunique()
    assert all(
        row.actual == volumes.get((row.source_system, row.load_hour), 0) for row in rows
    )
    assert sum(abs(row.forecast - row.actual) for row in rows) < sum(
        abs(compute_weekday_mean(row) - row.actual) for row in rows
    )
