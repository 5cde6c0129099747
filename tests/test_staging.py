"""Tests for JSON parsing and type casting in staging. All malformed documents and values are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    to_multiset,
    make_landing_df,
    line,
    message,
    payload,
    make_dirty_feed,
)
from tradesieve import schema
from tradesieve.operators.staging import (
    find_cast_failures,
    stage_messages,
    with_document,
    with_trade_id,
)

PARSEABLE_CASES = [
    ("version", "1.5", 2),
    ("version", "-2.5", -3),
    ("version", '"7"', 7),
    ("version", "9223372036854775807", 2**63 - 1),
    ("notional", "0.004", Decimal("0.00")),
    ("notional", "10.005", Decimal("10.01")),
    ("notional", '"-10.005"', Decimal("-10.01")),
    ("notional", "2.5e6", Decimal("2500000.00")),
    (
        "notional",
        "123456789012345678901234567890.125",
        Decimal("123456789012345678901234567890.13"),
    ),
    ("notional", "1.2345678901234567891e17", Decimal("123456789012345678.91")),
    ("notional", f"0.004{'9' * 40}", Decimal("0.00")),
    ("notional", "0.0049999999999999999999999999999999999", Decimal("0.00")),
    ("notional", '"1e00002"', Decimal("100.00")),
    ("notional", "1e-999999999999", Decimal("0.00")),
    (
        "notional",
        r'7E0, "note": "a \\\": 1e5", "more": [1, {"deep": -2.5}, true]',
        Decimal("7.00"),
    ),
    ("version", "9007199254740993e0", 9007199254740993),
    ("counterparty", "1234567890" * 4, "1234567890" * 4),
    ("counterparty", '"rate: 1e5, 7"', "rate: 1e5, 7"),
    ("price", "1.0000005", Decimal("1.000001")),
    ("price", "1E-7", Decimal(0)),
    ("price", "null", None),
    ("trade_date", '"2024-02-29"', date(2024, 2, 29)),
    (
        "event_timestamp",
        '"2024-03-10T02:30:00.123456Z"',
        datetime(2024, 3, 10, 2, 30, 0, 123456),
    ),
    ("event_timestamp", '"2024-03-10 10:00:00+05:30"', datetime(2024, 3, 10, 10)),
    (
        "event_timestamp",
        '"2024-03-10T10:00:00.5-0800"',
        datetime(2024, 3, 10, 10, 0, 0, 500000),
    ),
    ("counterparty", "70412", "70412"),
    ("counterparty", r'" Crédit \"A\" "', ' Crédit "A" '),
    ("currency", '""', ""),
]

UNPARSEABLE_CASES = [
    ("version", '"v2"'),
    ("version", "9223372036854775808"),
    ("version", "true"),
    ("notional", '""'),
    ("notional", '"1,000.00"'),
    ("notional", '"NaN"'),
    ("notional", "1e36"),
    ("notional", "1e400"),
    ("notional", '"1e999999999999"'),
    ("notional", '{"amount": 1}'),
    ("price", "[1]"),
    ("trade_date", '"2024-02-30"'),
    ("trade_date", '"31/01/2024"'),
    ("maturity_date", '"2024"'),
    ("event_timestamp", '"2024-01-15T25:61:00+00:00"'),
    ("event_timestamp", '"10:30:00"'),
]


def make_single_field_payloads(spark, cases):
    return make_landing_df(
        spark,
        [
            f'{{"trade_id": "{i}", "{case[0]}": {case[1]}}}'
            for i, case in enumerate(cases)
        ],
    )


def test_messages_round_trip_through_json(spark):
    feed = make_dirty_feed(3)
    assert to_multiset(
        stage_messages(make_landing_df(spark, map(payload, feed))),
        *schema.PAYLOAD.names,
    ) == to_multiset(feed, *schema.PAYLOAD.names)


def test_parseable_values_are_cast_in_strict_mode(spark):
    rows_by_case = {
        int(row.trade_id): row
        for row in stage_messages(
            make_single_field_payloads(spark, PARSEABLE_CASES), strict=True
        ).collect()
    }
    assert [
        (field, text, rows_by_case[i][field])
        for i, (field, text, _) in enumerate(PARSEABLE_CASES)
    ] == PARSEABLE_CASES
    assert find_cast_failures(
        make_single_field_payloads(spark, PARSEABLE_CASES)
    ).isEmpty()


def test_unparseable_values_become_null_and_are_reported(spark):
    landing_df = make_single_field_payloads(spark, UNPARSEABLE_CASES)
    assert to_multiset(stage_messages(landing_df), *schema.PAYLOAD.names[1:]) == {
        (None,) * 11: len(UNPARSEABLE_CASES)
    }
    assert to_multiset(
        find_cast_failures(landing_df), "field", "bad_text"
    ) == to_multiset(
        (field, text.strip('"') if text.startswith('"') else None)
        for field, text in UNPARSEABLE_CASES
    )


def test_strict_mode_error_includes_unparseable_value(spark):
    with pytest.raises(PySparkException, match="unreadable notional in f1: n/a"):
        stage_messages(
            make_landing_df(spark, ['{"notional": "n/a"}']), strict=True
        ).collect()


def test_extracts_only_top_level_object_keys(spark):
    documents = [
        "17",
        "null",
        '"text"',
        f"[{line()}]",
        '{"Notional": 1, "origin": {"trade_id": "X"}}',
        f"{line()} junk",
        "",
    ]
    assert to_multiset(
        stage_messages(make_landing_df(spark, documents)), *schema.PAYLOAD.names
    ) == {(None,) * 12: len(documents)}


def test_supports_custom_payload_schema(spark):
    staged_df = stage_messages(
        make_landing_df(spark, ['{"desk": "D1", "fee": "1.005"}']),
        schema.build_schema(desk=schema.TEXT, fee=schema.MONEY),
    )
    assert to_multiset(staged_df) == to_multiset(
        [("D1", Decimal("1.01"), "f1", message()["loaded_at"])]
    )


def test_document_must_be_exactly_one_strict_json_value(spark):
    well_formed = [
        '{"a": 1}',
        ' \t{"a": {"a": 1}} ',
        "17",
        "null",
        '"x"',
        "[]",
        '[{"a": 1}, {"a": 1}]',
        '{"a": 1, "A": 2}',
    ]
    malformed = [
        "",
        "1 2",
        "1,2",
        "1,",
        "{}{}",
        "{} junk",
        "{}]",
        "{},0]",
        "1],[2",
        "[1",
        '{"a": "cut',
        "prose",
        "{} // note",
    ]
    malformed += [
        "NaN",
        "01",
        "{'a': 1}",
        "{a: 1}",
        '{"a": 1,}',
        '"tab\there"',
        '[{"a": 1, "a": 1}]',
        r'{"a": 1, "a": 2}',
    ]
    parsed_df = with_document(
        make_landing_df(spark, well_formed + malformed), "raw_payload"
    )
    assert to_multiset(
        parsed_df.filter("document IS NOT NULL"), "raw_payload"
    ) == to_multiset([text] for text in well_formed)


def test_landing_trade_id_must_be_json_string(spark):
    documents = [
        '{"trade_id": "7"}',
        '{"trade_id": 8}',
        '{"trade_id": null}',
        '["trade_id"]',
    ]
    assert to_multiset(
        with_trade_id(make_landing_df(spark, documents)), "trade_id"
    ) == {("7",): 1, (None,): 3}
