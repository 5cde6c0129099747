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
from tradesieve.operators.checks import (
    REQUIRED_FIELDS,
    Check,
    get_failing_rows,
    run_checks,
    standard_suite,
    unique,
)
from tradesieve.plans.quality import (
    get_incomplete_messages_table,
    validate_and_publish,
    quarantine_incomplete_messages,
)


def test_all_16_checks_detect_injected_defects(spark):
    incomplete_messages = [message() | {field: None} for field in REQUIRED_FIELDS]
    trade_book = [
        *[make_trade(None)] * 2,
        *[make_trade("thrice")] * 3,
        make_trade("THRICE", trade_status=None),
        *(make_trade(trade_id, trade_status="active") for trade_id in "BC"),
        make_trade("D", maturity_date="2024-03-07"),
        make_trade("E", maturity_date="2024-03-08"),
    ]
    relations = {
        "staged": messages(spark, [*incomplete_messages, message(counterparty="")]),
        "classified": messages(spark, incomplete_messages).withColumn(
            "disposition", F.col("currency")
        ),
        "valid": trades(spark, trade_book),
        "rejected": make_rejections_df(
            spark, [make_rejection(reason=None), make_rejection()]
        ),
    }
    results = {
        tuple(row[:3]): tuple(row[3:])
        for row in run_checks(relations, standard_suite()).collect()
    }
    assert results.pop(("valid", "not_null", "trade_id")) == (2, "FAIL")
    assert list(results.values()) == [(1, "FAIL")] * 15


def test_supports_custom_check_conditions(spark):
    suite = [
        Check("plausible", "price", lambda: F.col("price") > 150),
        unique("counterparty"),
    ]
    trades_df = trades(
        spark,
        [
            make_trade("A", price=151),
            make_trade("B"),
            make_trade("C", counterparty=None),
            make_trade("D", counterparty=None),
        ],
    )
    assert to_multiset(
        run_checks({"book": trades_df}, {"book": suite}), "check_name", "failures"
    ) == to_multiset([("plausible", 1), ("unique", 1)])
    assert to_multiset(
        get_failing_rows(trades_df, suite), "check_name", "trade_id"
    ) == to_multiset([("plausible", "A"), ("unique", "A"), ("unique", "B")])


def test_publishes_only_after_validation_passes(spark, store):
    store.valid_trades.replace(trades(spark, [make_trade("published")]))
    messages_df = messages(spark, [message("A"), message("B", notional=None)])

    assert not validate_and_publish(store, messages_df, RUN_TIME).succeeded
    assert store.valid_trades.version == 1

    assert validate_and_publish(
        store, quarantine_incomplete_messages(store, messages_df), RUN_TIME
    ).succeeded
    assert to_multiset(store.valid_trades.read(), "trade_id") == {("A",): 1}
    assert to_multiset(get_incomplete_messages_table(store).read(), "trade_id") == {
        ("B",): 1
    }
