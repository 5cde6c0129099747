"""Check that each query with a SQL equivalent returns the same rows as that SQL."""

import pytest

from tests.support import (
    FORCE_SKEW_HANDLING_CONF,
    assert_matches_sql,
    session_settings,
    write_dirty_data_folder,
)
from tradesieve.queries.catalogue import get_equivalent_sql, get_library_queries

QUERIES = get_library_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_equivalent_sql(query)]

QUERIES_WITH_HOT_KEY_PLAN = [
    "amendment_field_changes",
    "append_rejection_log",
    "back_out_bad_files",
    "backfill_rejection_log",
    "contested_corrections",
    "daily_merge_drift",
    "duplicate_bookings",
    "mark_expired_trades",
    "rejection_repair_times",
    "salvage_quarantined_files",
    "trade_book_check_failures",
    "valid_trade_history",
    "version_gaps",
    "version_ranking",
]


@pytest.fixture(scope="module")
def unruly_dir(tmp_path_factory):
    return write_dirty_data_folder(tmp_path_factory.mktemp("unruly"), seed=10)


def assert_query_matches_sql(spark, name, data_dir):
    assert_matches_sql(
        QUERIES[name](spark, str(data_dir)), get_equivalent_sql(QUERIES[name]), data_dir
    )


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_sample_export(spark, data_root, name):
    assert_query_matches_sql(spark, name, data_root / "sf0.001")


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_with_ties_duplicates_and_nulls(spark, unruly_dir, name):
    assert_query_matches_sql(spark, name, unruly_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_HOT_KEY_PLAN)
def test_matches_sql_with_skew_handling(spark, unruly_dir, name):
    with session_settings(spark, FORCE_SKEW_HANDLING_CONF):
        assert_query_matches_sql(spark, name, unruly_dir)
