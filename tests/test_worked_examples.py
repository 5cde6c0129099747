"""Query tests on small synthetic datasets with hand-computed results, covering nulls, ties and boundaries."""

import json
from datetime import date, datetime, timedelta

import pytest

from tests.support import to_multiset, make_rejection, message, make_trade
from tradesieve.queries.catalogue import get_library_queries
from tradesieve.schema import (
    INVALID_CURRENCY,
    INVALID_DATES,
    INVALID_NOTIONAL,
    SUPERSEDED,
    VALID_CURRENT,
)

MICROSECOND = timedelta(microseconds=1)


def day(day_of_month, hour=0):
    return datetime(2024, 1, day_of_month, hour)


def make_landed_message(load_day, trade_id="A", version=1, **overrides):
    """Build a message loaded on the given day of January 2024, with a source file named after that day."""
    defaults = {
        "trade_date": "2024-01-01",
        "loaded_at": day(load_day),
        "source_file_name": f"f{load_day}",
    }
    return message(trade_id, version, **defaults | overrides)


def make_file_datasets(lines_by_file, arrivals=None):
    """Build the incoming file and line datasets. ``arrivals`` maps file names to arrival days (default: the 1st)."""
    return {
        "incoming_files": [
            {"file_name": name, "arrived_at": day((arrivals or {}).get(name, 1))}
            for name in lines_by_file
        ],
        "incoming_lines": [
            {"file_name": name, "line_no": line_no, "line_text": text}
            for name, lines in lines_by_file.items()
            for line_no, text in enumerate(lines, 1)
        ],
    }


@pytest.fixture
def answer(run_on):
    """Return a function that runs a named query and collects its rows, or selected columns, as a multiset."""
    return lambda query_name, *columns, **datasets: to_multiset(
        run_on(get_library_queries()[query_name], **datasets), *columns
    )


def test_file_load_report(answer):
    files = {
        "ok.jsonl": ["1", " ", "1"],
        "bad.jsonl": ["", "{}", "x", "1 2"],
        "old.jsonl": ["x"],
        "A.JSONL": ["x"],
    }
    already_loaded = [
        {"raw_payload": "1", "source_file_name": name, "loaded_at": day(1)}
        for name in ("old.jsonl", "A.JSONL")
    ]
    assert answer(
        "file_load_report",
        raw_trades=already_loaded,
        **make_file_datasets(files | {"none.jsonl": []}),
    ) == to_multiset(
        [
            ("ok.jsonl", "LOADED", 2, 2, 0, None),
            ("bad.jsonl", "QUARANTINED", 3, 0, 2, 3),
            ("old.jsonl", "ALREADY_LOADED", 0, 0, 0, None),
            ("A.JSONL", "IGNORED", 0, 0, 0, None),
            ("none.jsonl", "LOADED", 0, 0, 0, None),
        ]
    )


def test_find_duplicate_files(answer):
    files = {
        "a": ["1", "2"],
        "b": ["2", "\t", "1"],
        "c.tmp": ["1", "2"],
        "twice": ["1", "2", "2"],
    }
    datasets = make_file_datasets(
        files | {"padded": ["1 ", "2"], "blank": [" "], "blank too": [" "]},
        arrivals={"a": 2},
    )
    assert answer("resent_files", **datasets) == to_multiset(
        [("a", "b", 2, day(2)), ("c.tmp", "b", 2, day(1))]
    )


def test_payload_schema_drift(answer):
    payloads = [
        {"source_system": "S", "price": 1},
        {"source_system": "S", "price": 2.5},
        {"source_system": "S", "price": "3"},
        {"source_system": 7, "Price": None, "origin": {"price": 1}},
        [{"price": 1}],
    ]
    raw_trades = [
        {
            "raw_payload": json.dumps(payload),
            "source_file_name": "f",
            "loaded_at": day(load_day),
        }
        for load_day, payload in enumerate(payloads, 1)
    ]
    assert answer("payload_schema_drift", raw_trades=raw_trades) == to_multiset(
        [
            ("S", "source_system", "string", 3, day(1), day(3), True),
            ("S", "price", "number", 2, day(1), day(2), True),
            ("S", "price", "string", 1, day(3), day(3), False),
            (None, "source_system", "number", 1, day(4), day(4), False),
            (None, "Price", "null", 1, day(4), day(4), False),
            (None, "origin", "object", 1, day(4), day(4), False),
        ]
    )


def test_currency_list_change_impact(answer):
    feed = [
        *[make_landed_message(2, "out", currency="INR")] * 2,
        make_landed_message(2, "in", currency="CNY"),
        make_landed_message(2, "uncovered", currency="CNY", maturity_date="2023-01-01"),
        make_landed_message(2, "worthless", currency="INR", notional=0),
        *[
            make_landed_message(2, "amended", currency="INR"),
            make_landed_message(2, "amended", 2, currency=None),
        ],
    ]
    columns = ("trade_id", "old_disposition", "new_disposition")
    assert answer("currency_list_change_impact", *columns, trade_messages=feed) == {
        ("out", VALID_CURRENT, INVALID_CURRENCY): 1,
        ("in", INVALID_CURRENCY, VALID_CURRENT): 1,
        ("uncovered", INVALID_CURRENCY, INVALID_DATES): 1,
    }


def test_valid_trades_as_of(answer):
    feed = [
        make_landed_message(16, "A", maturity_date="2024-01-16"),
        make_landed_message(16, "A", 2, loaded_at=day(16) + MICROSECOND),
        make_landed_message(2, "A", None, maturity_date=None),
        *[make_landed_message(2, "B", maturity_date="2024-01-15")] * 2,
    ]
    columns = ("trade_id", "version", "trade_status", "processed_at")
    assert answer("valid_trades_as_of", *columns, trade_messages=feed) == to_multiset(
        [
            ("A", 1, "ACTIVE", day(16)),
            ("A", None, "ACTIVE", day(16)),
            ("B", 1, "EXPIRED", day(16)),
        ]
    )


def test_revalidate_trade_book(answer):
    book = [
        *[make_trade("twice")] * 2,
        make_trade("edited", maturity_date="2024-03-07"),
        make_trade("fine"),
        make_trade("fine", None),
    ]
    assert answer(
        "revalidate_trade_book", "trade_id", "disposition", trade_book=book
    ) == to_multiset([("twice", SUPERSEDED), ("edited", INVALID_DATES)])


def test_back_out_bad_files(answer):
    bad_file_messages = [
        make_landed_message(3, "replaced", notional=7),
        *[make_landed_message(3, "junk", notional=0)] * 2,
    ]
    assert answer(
        "back_out_bad_files",
        trade_messages=[
            make_landed_message(2, "replaced"),
            make_landed_message(2, "half", notional=0),
            *bad_file_messages,
        ],
    ) == to_multiset([("replaced", 1, "REPLACED", "f3", 7, "f2", 1000)])


def test_find_unaccepted_values(answer):
    feed = [
        make_landed_message(2, currency="usd"),
        make_landed_message(5, currency="usd", status=""),
        make_landed_message(3, currency=None, instrument_type="IRS "),
    ]
    assert answer("unaccepted_values", trade_messages=feed) == to_multiset(
        [
            ("currency", "usd", 2, day(2), day(5)),
            ("status", "", 1, day(5), day(5)),
            ("instrument_type", "IRS ", 1, day(3), day(3)),
        ]
    )


def test_message_column_profile(answer):
    feed = [
        make_landed_message(2, counterparty=name)
        for name in (None, "", "  ", "\t", "a", "a", "A")
    ]
    profile = answer(
        "message_column_profile",
        trade_messages=[*feed, make_landed_message(2, source_system=None)],
    )
    assert profile.total() == 22
    for row in [
        ("SYS_0", "counterparty", 7, 1, 2, 5),
        ("SYS_0", "price", 7, 0, 0, 1),
        (None, "version", 1, 0, 0, 1),
    ]:
        assert row in profile


def test_rule_overlap_counts(answer):
    feed = [
        *[
            make_landed_message(
                9, "A", notional=0, currency="usd", maturity_date="2023-12-31"
            )
        ]
        * 2,
        make_landed_message(9, None, maturity_date="2024-01-08"),
        make_landed_message(9, "B", maturity_date="2024-01-09"),
        make_landed_message(9, "C", notional=None, currency=None, maturity_date=None),
    ]
    assert answer("rule_overlap_counts", trade_messages=feed) == to_multiset(
        [
            (True, True, True, True, 2, 1),
            (False, False, False, True, 1, 0),
            (False, False, False, False, 2, 2),
        ]
    )


def test_rejection_spike_drivers(answer):
    rejections = [
        *[make_rejection(reason="B", rejected_at=day(1, 4) + MICROSECOND)] * 6,
        *[
            make_rejection(reason="A", rejected_at=day(1, 5), source_system=source)
            for source in (None, "Z") * 3
        ],
        *[make_rejection(rejected_at=day(1, 4))] * 10,
    ]
    assert answer("rejection_spike_drivers", rejection_log=rejections) == {
        (day(1, 5), 12, "A", 6, 0.5, "Z", 3): 1
    }


def test_rejection_ratio_alert(answer):
    feed = [
        make_landed_message(1, "unnumbered", None, notional=0),
        *(make_landed_message(2, f"T{i}") for i in range(10)),
        make_landed_message(5, "T0", 2),
        make_landed_message(6, "unnumbered", None),
    ]
    assert answer("rejection_ratio_alert", trade_messages=feed) == to_multiset(
        [
            (date(2024, 1, 1), 0, 1, None, True),
            (date(2024, 1, 2), 10, 1, 10.0, False),
            (date(2024, 1, 5), 10, 2, 20.0, True),
            (date(2024, 1, 6), 11, 0, 0.0, False),
        ]
    )


@pytest.mark.parametrize(
    ("valid", "written_on", "logged", "expected"),
    [
        (100, 1, 10, (day(2), 100, 10, 10.0, False)),
        (100, 2, 11, (day(2), 100, 11, 11.0, True)),
        (100, 3, 11, (day(3), 100, 0, 0.0, False)),
        (0, 1, 1, (day(2), 0, 1, None, True)),
    ],
)
def test_latest_run_ratio_alert(answer, valid, written_on, logged, expected):
    book = [make_trade(processed_at=day(written_on))] * valid
    rejections = [make_rejection(rejected_at=day(1))] * 30 + [
        make_rejection(None, rejected_at=day(2))
    ] * logged
    assert answer(
        "latest_run_ratio_alert", trade_book=book, rejection_log=rejections
    ) == {expected: 1}


def test_rejection_rate_spikes(answer):
    feed = (
        [make_landed_message(1)] * 98
        + [make_landed_message(8, notional=0)] * 11
        + [make_landed_message(8, notional=0, loaded_at=day(8, 1))] * 11
    )
    feed += [make_landed_message(1, source_system=None)] * 98 + [
        make_landed_message(2, source_system=None, notional=0)
    ] * 10
    actual = answer(
        "rejection_rate_spikes",
        "source_system",
        "load_hour",
        "baseline",
        "spike",
        trade_messages=feed,
    )
    assert actual == to_multiset(
        [
            *((source, day(1), 0.5, False) for source in ("SYS_0", None)),
            ("SYS_0", day(8), 0.01, True),
            ("SYS_0", day(8, 1), 12 / 13, False),
            (None, day(2), 0.01, False),
        ]
    )


REJECTED_AND_CORRECTED_FEED = [
    *[make_landed_message(2, "A", 1)] * 2,
    make_landed_message(3, "A", 1),
    make_landed_message(4, "A", 3, notional=0),
    make_landed_message(5, "A", 2),
    make_landed_message(6, "A", 4, currency="usd"),
    make_landed_message(7, "A", 5),
    make_landed_message(2, "never mended", notional=0),
    make_landed_message(2, None),
    make_landed_message(2, "unnumbered", None),
]


def test_valid_trade_history(answer):
    assert answer(
        "valid_trade_history",
        "version",
        "valid_from",
        "valid_to",
        trade_messages=REJECTED_AND_CORRECTED_FEED,
    ) == to_multiset([(1, day(2), day(3)), (1, day(3), day(4)), (5, day(7), None)])


def test_rejection_repair_times(answer):
    assert answer(
        "rejection_repair_times", trade_messages=REJECTED_AND_CORRECTED_FEED
    ) == to_multiset(
        [
            ("A", day(7), day(4), "SYS_0", INVALID_NOTIONAL, 2, 3 * 86_400),
            ("never mended", None, day(2), "SYS_0", INVALID_NOTIONAL, 1, None),
        ]
    )


def test_valid_trade_changes(answer):
    maturities = ("2024-01-15", "2024-01-16", "2024-01-31", "2024-02-01")
    feed = [
        make_landed_message(16, "new", loaded_at=day(16) + MICROSECOND),
        *[
            make_landed_message(16, "gone"),
            make_landed_message(17, "gone", 2, notional=0),
        ],
        *[make_landed_message(2, "resent"), make_landed_message(17, "resent")],
        *[
            make_landed_message(2, "stale", 2),
            make_landed_message(17, "stale"),
            make_landed_message(17, None),
        ],
        *(
            make_landed_message(2, maturity, maturity_date=maturity)
            for maturity in maturities
        ),
    ]
    columns = ("trade_id", "change", "old_version", "new_version")
    assert answer("valid_trade_changes", *columns, trade_messages=feed) == to_multiset(
        [
            ("new", "INSERT", None, 1),
            ("gone", "DELETE", 1, None),
            ("resent", "UPDATE", 1, 1),
            *((maturity, "EXPIRE", 1, 1) for maturity in maturities[1:3]),
        ]
    )


def test_find_invalidated_trades(answer):
    feed = [
        *[
            make_landed_message(2, "A", 1),
            make_landed_message(9, "A", 2, notional=5),
            make_landed_message(3, "A", 3, currency="usd"),
            make_landed_message(4, "A", 4, notional=0),
        ],
        *[
            make_landed_message(2, "corrected"),
            make_landed_message(3, "corrected", currency="usd"),
        ],
        *[
            make_landed_message(2, "never sound", notional=0),
            make_landed_message(2, "never sound", None),
            make_landed_message(2, None),
            make_landed_message(3, None, notional=0),
        ],
    ]
    assert answer("vanished_trades", trade_messages=feed) == to_multiset(
        [
            ("A", 4, INVALID_NOTIONAL, "f4", 2, 5, "USD", "f9"),
            ("corrected", 1, INVALID_CURRENCY, "f3", 1, 1000, "USD", "f2"),
        ]
    )


def test_classify_lower_version_causes(answer):
    feed = [make_landed_message(load_day, None, 1) for load_day in (2, 3, 4, 4)]
    feed += [
        make_landed_message(3, None, 2, notional=0),
        make_landed_message(9, None, 3),
        make_landed_message(1, None, None),
    ]
    assert answer(
        "lower_version_causes",
        "version",
        "loaded_at",
        "overtaken_at",
        "cause",
        trade_messages=feed,
    ) == {
        (1, day(2), day(3), "AMENDED_LATER"): 1,
        (1, day(3), day(3), "SAME_LOAD"): 1,
        (1, day(4), day(3), "STALE_ON_ARRIVAL"): 2,
        (2, day(3), day(9), "AMENDED_LATER"): 1,
    }


def test_find_conflicting_corrections(answer):
    feed = [
        *[
            make_landed_message(2, "late", event_timestamp=day(2)),
            *[make_landed_message(3, "late", event_timestamp=day(1), price=None)] * 2,
        ],
        *(
            make_landed_message(2, "tied", event_timestamp=None, notional=amount)
            for amount in (1, 2)
        ),
        make_landed_message(2, "same terms", event_timestamp=day(2)),
        make_landed_message(3, "same terms", event_timestamp=day(1), status="AMENDED"),
        *[
            make_landed_message(2, "orderly"),
            make_landed_message(3, "orderly", notional=5),
        ],
    ]
    assert answer("contested_corrections", trade_messages=feed) == to_multiset(
        [("late", 1, 3, 2, 0, "f2", 1000), ("tied", 1, 2, 0, 1, "f2", 2)]
    )


def test_clustered_version_lookback(answer):
    feed = [
        *[
            make_landed_message(2, "A", 7),
            make_landed_message(8, "A", 1, loaded_at=day(9) - MICROSECOND),
            *[make_landed_message(9, "A", 3, notional=0)] * 2,
        ],
        *[
            make_landed_message(9, "B", None, loaded_at=day(9, 23)),
            make_landed_message(9, None),
            make_landed_message(2, "only earlier"),
        ],
    ]
    assert answer("clustered_version_lookback", trade_messages=feed) == to_multiset(
        [("A", 2, 3, 2, 7, day(2)), ("B", 1, None, 0, None, day(9, 23))]
    )


def test_compute_daily_active_notional(answer):
    feed = [
        make_landed_message(2, "maturing", notional=1, maturity_date="2024-01-03"),
        *[
            make_landed_message(2, "moved", notional=10),
            make_landed_message(3, "moved", 2, notional=None, currency="EUR"),
        ],
        make_landed_message(5, "moved", 3, notional=0),
        make_landed_message(5, None, notional=100, maturity_date=None),
        make_landed_message(5, "X", currency=None),
    ]
    expected = [
        (2, "USD", 2, 11),
        (3, "USD", 1, 1),
        (3, "EUR", 1, 0),
        (5, "USD", 1, 100),
    ]
    assert answer("daily_active_notional", trade_messages=feed) == to_multiset(
        (date(2024, 1, day_of_month), *rest) for day_of_month, *rest in expected
    )


def test_build_maturity_ladder(answer):
    notional_by_maturity = {
        "2020-01-31": 1,
        "2020-01-01": 2,
        "2030-02-01": None,
        None: 40,
    }
    book = [
        make_trade(maturity_date=maturity, notional=amount)
        for maturity, amount in notional_by_maturity.items()
    ]
    assert answer(
        "maturity_ladder",
        trade_book=[
            *book,
            make_trade(trade_status="active"),
            make_trade(currency=None),
        ],
    ) == to_multiset(
        [
            ("USD", date(2020, 1, 1), 2, 3, 40),
            ("USD", date(2030, 2, 1), 1, 0, 40),
            ("USD", None, 1, 40, 0),
        ]
    )


def test_top_counterparty_exposure(answer):
    book = [make_trade(counterparty=name, notional=1) for name in "kjihgfedcb"]
    book += [
        make_trade(counterparty=name, notional=5)
        for name in (" ÉCU  SA", "écu sa ", "  ", None)
    ]
    book += [
        make_trade(counterparty="k", notional=None),
        make_trade(currency="EUR", notional=0),
    ]
    assert answer("top_counterparty_exposure", trade_book=book) == to_multiset(
        [
            ("USD", 1, "écu sa", 2, 10, 0.5),
            *(
                ("USD", rank, name, 1, 1, 0.05)
                for rank, name in enumerate("bcdefghij", 2)
            ),
            ("EUR", 1, "cp-1", 1, 0, None),
        ]
    )


def test_book_notional_cube(answer):
    book = [
        make_trade(),
        make_trade(),
        make_trade(currency=None, counterparty=None, notional=None),
    ]
    cube = answer("book_notional_cube", trade_book=book)
    assert cube.total() == 12
    assert {
        (False, False, False, None, None, None, 3, 1, 2000),
        (True, False, False, None, None, None, 1, 0, 0),
        (True, True, True, "USD", "BOND", "ACTIVE", 2, 1, 2000),
    } < set(cube)


def test_find_duplicate_bookings(answer):
    book = [
        make_trade("b"),
        make_trade("b"),
        make_trade("C", 2, "EXPIRED"),
        make_trade(None),
        make_trade("other name", counterparty="cp-1"),
    ]
    book += [
        *[make_trade("repeated", notional=5)] * 2,
        make_trade("X", price=None),
        make_trade("Y", price=None),
    ]
    assert answer(
        "duplicate_bookings", "trade_id", "bookings", "first_trade_id", trade_book=book
    ) == to_multiset([("b", 2, "C"), ("C", 2, "C")])


def test_counterparty_group_exposure_sums_to_active_notional(answer):
    feed = [
        *[
            make_landed_message(2, "respelt", counterparty="Acme"),
            make_landed_message(3, "respelt", 2, counterparty="ACME", notional=1),
        ],
        make_landed_message(2, "old spelling", counterparty="Acme", notional=20),
        make_landed_message(2, "nameless", counterparty=None, notional=300),
        make_landed_message(2, "blank", counterparty=" ", notional=4),
        make_landed_message(
            2, "expired", counterparty="Acme", maturity_date="2024-01-31"
        ),
    ]
    assert answer("counterparty_group_exposure", trade_messages=feed) == to_multiset(
        [("ACME", "USD", 2, 2, 21, 20), (None, "USD", 1, 2, 304, 300)]
    )


def test_file_disposition_reconciliation(answer):
    invalid_overrides = [
        {"notional": 0},
        {"currency": ""},
        {"maturity_date": "2023-12-31"},
        {"maturity_date": "2024-01-01"},
    ]
    feed = [
        make_landed_message(2),
        *(
            make_landed_message(2, f"T{i}", **overrides)
            for i, overrides in enumerate(invalid_overrides)
        ),
    ]
    feed += [
        make_landed_message(3, "A", 2),
        make_landed_message(4, "A", 2, source_file_name="f3"),
    ]
    assert answer(
        "file_disposition_reconciliation", trade_messages=feed
    ) == to_multiset(
        [("f2", day(2), 5, 0, 0, 1, 1, 1, 1, 1), ("f3", day(3), 2, 1, 1, 0, 0, 0, 0, 0)]
    )


def test_source_daily_scorecard(answer):
    feed = [
        make_landed_message(1, None, notional=0),
        make_landed_message(7, "A"),
        *[make_landed_message(7, "A", 2)] * 2,
    ]
    feed += [
        make_landed_message(8, "B"),
        make_landed_message(8, "C", source_system=None),
    ]
    assert answer("source_daily_scorecard", trade_messages=feed) == to_multiset(
        [
            ("SYS_0", date(2024, 1, 1), 1, 0, 0, 1, 1, 100.0, 100.0),
            ("SYS_0", date(2024, 1, 7), 3, 1, 1, 1, 0, 0.0, 25.0),
            *(
                (source, date(2024, 1, 8), 1, 1, 0, 0, 0, 0.0, 0.0)
                for source in ("SYS_0", None)
            ),
        ]
    )


def test_source_resend_counts(answer):
    feed = [
        *(make_landed_message(load_day, price=None) for load_day in (2, 2, 4)),
        make_landed_message(9, price=1),
        make_landed_message(2, source_system=None),
    ]
    assert answer("source_resend_counts", trade_messages=feed) == to_multiset(
        [("SYS_0", 4, 2, 3, 2 * 86_400, 50.0), (None, 1, 0, 1, 0, 0.0)]
    )
