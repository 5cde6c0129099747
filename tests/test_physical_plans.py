"""Tests for the physical plan and file layout properties that determine performance at scale."""

from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    NO_BROADCAST_CONF,
    to_multiset,
    make_landing_df,
    line,
    message,
    messages,
    get_executed_plan,
    session_settings,
)
from tradesieve.operators.classification import classify, current_messages
from tradesieve.operators.facts import filter_unlogged_entries
from tradesieve.operators.skew import (
    BROADCAST_BYTES_SETTING,
    HOT_ROWS_SETTING,
    HOT_SHARE_SETTING,
)
from tradesieve.operators.versions import validity_periods
from tradesieve.plans import layout
from tradesieve.plans.marts import stage_landed
from tradesieve.queries import alerts, dashboard, history, loading, validation
from tradesieve.session import new_scratch_path, get_checkpoint_dir
from tradesieve.sources.datasets import read_rejection_log, read_messages

# One hot trade accounts for 10% of the messages in the sample export.
SINGLE_HOT_KEY_CONF = {HOT_ROWS_SETTING: "500", HOT_SHARE_SETTING: "0.3"}


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.mark.parametrize(
    "query",
    [
        validation.classify_messages,
        validation.version_ranking,
        validation.valid_trades_as_of,
        history.valid_trade_history,
        history.valid_trade_changes,
        history.amendment_field_changes,
        history.contested_corrections,
        history.daily_merge_drift,
    ],
)
def test_plan_has_one_shuffle_and_no_python_udfs(spark, data_dir, query):
    plan = get_executed_plan(query(spark, data_dir))
    assert plan.count("Exchange ") == 1
    assert "Python" not in plan and "Arrow" not in plan


def test_hot_key_is_filtered_at_scan_and_not_shuffled(spark, data_dir):
    with session_settings(spark, SINGLE_HOT_KEY_CONF):
        plan = get_executed_plan(validation.classify_messages(spark, data_dir))
    assert plan.count("FileScan") == 1 and "Not(EqualTo(trade_id" in plan
    # One shuffle is for the non-skewed messages; the other has one row per task and hot trade.
    assert plan.count("Exchange hashpartitioning") == 2


def test_full_replay_shuffles_messages_once(spark, data_dir):
    plan = get_executed_plan(alerts.rejection_ratio_alert(spark, data_dir))
    assert (
        plan.count("FileScan") == 2
        and plan.count("Exchange hashpartitioning(trade_id") == 1
    )
    with session_settings(spark, SINGLE_HOT_KEY_CONF):
        assert (
            get_executed_plan(alerts.rejection_ratio_alert(spark, data_dir)).count(
                "FileScan"
            )
            == 2
        )


def test_large_append_shuffles_logged_keys_once(spark, data_dir):
    with session_settings(spark, {**NO_BROADCAST_CONF, BROADCAST_BYTES_SETTING: "0"}):
        plan = get_executed_plan(
            filter_unlogged_entries(
                read_messages(spark, data_dir), read_rejection_log(spark, data_dir)
            )
        )
    assert plan.count("Exchange") == 2


def test_top_ranked_rows_are_selected_before_shuffle(spark, data_dir):
    plan = get_executed_plan(validation.valid_trades_as_of(spark, data_dir))
    assert "row_number(), 1, Partial" in plan
    assert "LessThanOrEqual(loaded_at" in plan


@pytest.mark.parametrize(
    "query",
    [
        loading.stage_trades,
        loading.stage_cast_failures,
        loading.landing_to_currency_exposure,
    ],
)
def test_each_document_is_parsed_once(spark, data_dir, query):
    assert get_executed_plan(query(spark, data_dir)).count("parseJson") == 1


def test_reports_use_pushdown_and_column_pruning(spark, data_dir):
    alert_plan = get_executed_plan(alerts.rejection_alert(spark, data_dir))
    assert (
        "GreaterThan(rejected_at" in alert_plan
        and "ReadSchema: struct<rejected_at:timestamp_ntz>" in alert_plan
    )
    assert "EqualTo(trade_status,ACTIVE)" in get_executed_plan(
        dashboard.active_notional_by_currency(spark, data_dir)
    )
    assert "TakeOrderedAndProject" in get_executed_plan(
        dashboard.recent_valid_trades(spark, data_dir)
    )


def test_clustered_history_is_sorted_by_trade_id(spark, store, data_dir):
    messages_df = read_messages(spark, data_dir)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        layout.cluster_history(store, messages_df)
    stored_df = layout.get_clustered_history_table(store).read()

    ids_per_file = [
        pq.read_table(urlparse(uri).path)["trade_id"].drop_null().to_pylist()
        for uri in sorted(stored_df.inputFiles())
    ]
    ids = [trade_id for file_ids in ids_per_file for trade_id in file_ids]
    assert len(ids_per_file) == 8 and ids == sorted(ids)
    assert to_multiset(stored_df) == to_multiset(messages_df)
    lookup_df = layout.look_up_trade(store, ids[0])
    assert f"EqualTo(trade_id,{ids[0]})" in get_executed_plan(lookup_df)
    assert to_multiset(lookup_df) == to_multiset(
        messages_df.filter(F.col("trade_id") == ids[0])
    )


def test_bucketed_history_is_classified_without_shuffle(spark, store, data_dir):
    messages_df = read_messages(spark, data_dir)
    with session_settings(spark, SINGLE_HOT_KEY_CONF):
        bucketed_df = layout.bucket_history(store, messages_df, "bucketed_history")
    for operator in (classify, current_messages, validity_periods):
        assert "Exchange" not in get_executed_plan(operator(bucketed_df))
    assert to_multiset(classify(bucketed_df)) == to_multiset(classify(messages_df))


def test_overwriting_load_day_preserves_other_partitions(spark, store):
    documents = [line("C"), "17", line("A"), line("B"), line("A")]
    layout.overwrite_load_days(
        store,
        make_landing_df(spark, documents, datetime(2024, 1, 1)).union(
            make_landing_df(spark, documents, datetime(2024, 1, 2))
        ),
    )
    first_day_dir = Path(urlparse(store.landing.folders()[0]).path)
    assert pq.read_table(first_day_dir)["raw_payload"].to_pylist() == sorted(documents)

    stage_landed(store)
    layout.overwrite_load_days(
        store, make_landing_df(spark, [line("Z")], datetime(2024, 1, 2, 23))
    )

    assert layout.list_load_days(store) == [date(2024, 1, 1), date(2024, 1, 2)]
    assert f"file:{first_day_dir}" in store.landing.folders()
    assert to_multiset(
        layout.read_load_days(store, [date(2024, 1, 2)]), "raw_payload"
    ) == {(line("Z"),): 1}
    assert store.landing.read().count() == store.messages.read().count() == 6


def test_compaction_merges_and_sorts_only_fragmented_partitions(spark, store):
    batches = [
        [message(trade_id, loaded_at=day) for day in ("2024-03-01", "2024-03-02")]
        for trade_id in ("C", None, "A", "C")
    ]
    for batch in batches:
        store.messages.append(messages(spark, batch))
    layout.compact_store(store)
    first_day_dirs = store.messages.folders({"2024-03-01"})
    late_message = message("B", loaded_at="2024-03-02")
    store.messages.append(messages(spark, [late_message]))
    for _ in range(2):
        layout.compact_store(store)

    stored_df = store.messages.read()
    ids_per_file = [
        pq.ParquetFile(urlparse(uri).path).read()["trade_id"].to_pylist()
        for uri in sorted(stored_df.inputFiles())
    ]
    assert ids_per_file == [[None, "A", "C", "C"], [None, "A", "B", "C", "C"]]
    assert (
        store.messages.version == 7
        and store.messages.folders({"2024-03-01"}) == first_day_dirs
    )
    assert to_multiset(stored_df) == to_multiset(
        [*(record for batch in batches for record in batch), late_message]
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    first_path = new_scratch_path(spark, "trial")
    second_path = new_scratch_path(spark, "trial")
    assert first_path != second_path
    assert second_path.startswith(
        configured_dir or spark.sparkContext.getCheckpointDir()
    )


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_compaction_limits_rows_per_sort_regardless_of_compression(spark, store):
    df = spark.range(2_500_000).selectExpr("id DIV 1000 AS value")
    table = store.table("values", df.schema)
    table.append(df)
    layout.compact_table(table)
    row_counts = [
        pq.read_metadata(urlparse(uri).path).num_rows
        for uri in table.read().inputFiles()
    ]
    assert (
        sum(row_counts) == 2_500_000
        and len(row_counts) == 2
        and max(row_counts) <= 2_000_000
    )
