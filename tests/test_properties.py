"""Property-based tests for invariants that must hold for any feed."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.support import RUN_TIME, to_multiset, message, messages
from tradesieve import schema
from tradesieve.operators.classification import classify, current_messages
from tradesieve.operators.facts import filter_unlogged_entries, rejected_trades

FEED_STRATEGY = st.lists(
    st.builds(
        message,
        trade_id=st.sampled_from([None, "A", "B"]),
        version=st.none() | st.integers(0, 2),
        notional=st.sampled_from([None, 0, 5]),
        counterparty=st.none() | st.text(max_size=2),
        event_timestamp=st.sampled_from([None, "2024-03-09", "2024-03-10"]),
        source_file_name=st.sampled_from(["f1", "f2"]),
    ),
    min_size=8,
    max_size=30,
)

property_test_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


@property_test_settings
@given(feed=FEED_STRATEGY)
def test_input_order_and_duplicates_do_not_affect_valid_trades(spark, feed):
    assert to_multiset(
        current_messages(messages(spark, feed[::-1] + feed[::2]))
    ) == to_multiset(brute_force.get_current_messages(feed))


@property_test_settings
@given(feed=FEED_STRATEGY)
def test_classify_preserves_messages_with_at_most_one_current_per_key(spark, feed):
    classified_rows = classify(messages(spark, feed)).collect()
    assert to_multiset(classified_rows, *schema.MESSAGE.names) == to_multiset(feed)
    current_keys = [
        (row.trade_id, row.version is None)
        for row in classified_rows
        if row.disposition == schema.VALID_CURRENT
    ]
    assert len(current_keys) == len(set(current_keys))


@property_test_settings
@given(feed=FEED_STRATEGY)
def test_rerun_logs_only_rejections_with_incomplete_keys(spark, feed):
    rejections_df = rejected_trades(classify(messages(spark, feed)), RUN_TIME)
    entries = rejections_df.collect()
    assert to_multiset(
        filter_unlogged_entries(rejections_df, rejections_df)
    ) == to_multiset(entries) - to_multiset(brute_force.filter_complete_keys(entries))
