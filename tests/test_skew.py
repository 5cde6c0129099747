import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.support import (
    FORCE_SKEW_HANDLING_CONF,
    NO_BROADCAST_CONF,
    to_multiset,
    counted_jobs,
    max_task_null_key_fraction,
    get_executed_plan,
    session_settings,
    count_shuffled_rows,
)
from tradesieve import schema
from tradesieve.operators import skew
from tradesieve.operators.components import connected_components
from tradesieve.operators.skew import (
    HotKeys,
    KeySet,
    annotate,
    by_group,
    max_aggregate,
    join_skew_aware,
    sum_aggregate,
)
from tradesieve.session import create_small_dataframe


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 90,000 rows, a third of which have a null key."""
    return spark.range(0, 90_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, NULL, CAST(id % 1000 AS STRING)) AS key"
    )


def test_only_high_frequency_keys_are_hot(lopsided):
    assert to_multiset(
        lopsided.filter(HotKeys.find(lopsided, ["key"]).test), "key"
    ) == {(None,): 30_000}
    assert HotKeys.find(lopsided, ["id"]).test is None


def test_hot_key_is_distributed_across_tasks(spark, lopsided):
    with session_settings(spark, NO_BROADCAST_CONF):
        assert (
            max_task_null_key_fraction(annotate(lopsided, ["key"], size=F.count("*")))
            <= 0.5
        )
        assert (
            max_task_null_key_fraction(
                join_skew_aware(lopsided, lopsided.groupBy("key").count(), ["key"])
            )
            <= 0.5
        )
        running_totals_df = by_group(
            lopsided,
            ["key"],
            lambda df, groups: groups.preceding(df, ["id"], total=sum_aggregate("id")),
        )
        assert max_task_null_key_fraction(running_totals_df) <= 0.2


def test_hot_key_threshold_is_relative_to_partition_size(spark):
    df = spark.range(100_000).selectExpr("if(id < 5000, 0, id) AS key")
    assert HotKeys.find(df, ["key"]).test is None
    with session_settings(spark, {"spark.sql.shuffle.partitions": "100"}):
        assert df.filter(HotKeys.find(df, ["key"]).test).count() == 5000


def test_detects_all_hot_keys_when_many_exist(spark):
    df = spark.range(3000).selectExpr("if(id < 2000, id % 100, id) AS key")
    with session_settings(spark, FORCE_SKEW_HANDLING_CONF):
        assert df.filter(HotKeys.find(df, ["key"]).test).count() == 2000


def test_running_aggregates_are_exact_for_mixed_hot_and_regular_keys(spark):
    df = spark.range(17).selectExpr("id", "nullif(id % 5, 0) AS key")

    def add_running_aggregates(subset_df, groups):
        return groups.preceding(
            subset_df, ["id"], previous=max_aggregate("id"), total=sum_aggregate("id")
        )

    expected = []
    for key in range(5):
        ids = range(key, 17, 5)
        expected += zip(
            ids, [key or None] * len(ids), [None, *ids], [None, *accumulate(ids)]
        )
    with session_settings(spark, FORCE_SKEW_HANDLING_CONF):
        assert to_multiset(
            by_group(df, ["key"], add_running_aggregates)
        ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("limit", "join"), [("1000", "BroadcastHashJoin"), ("10", "SortMergeJoin")]
)
def test_key_set_is_broadcast_only_below_threshold(spark, lopsided, limit, join):
    with session_settings(
        spark, {**NO_BROADCAST_CONF, skew.BROADCAST_BYTES_SETTING: limit}
    ):
        matched_df = KeySet(lopsided.filter("id < 2"), "key").pick(lopsided)
        assert join in get_executed_plan(matched_df)
        assert to_multiset(matched_df, "key") == {(None,): 30_000, ("1",): 60}


def test_connected_components_of_chain_star_and_pair(spark):
    chain = [f"chain {i}" for i in random.Random(1).sample(range(60), 60)]
    star = ["hub", *(f"spoke {i}" for i in range(30))]
    edges = [
        *zip(chain, chain[1:]),
        *(("hub", spoke) for spoke in star),
        ("a", "b"),
        ("b", "a"),
        ("alone", "alone"),
    ]
    edge_schema = schema.build_schema(node=schema.TEXT, other=schema.TEXT)
    with session_settings(spark, {skew.HOT_ROWS_SETTING: "10"}):
        components_df = connected_components(
            create_small_dataframe(
                spark,
                [dict(zip(edge_schema.names, edge)) for edge in edges],
                edge_schema,
            )
        )
        groups = (
            components_df.groupBy("component")
            .agg(F.sort_array(F.collect_list("node")))
            .collect()
        )
    assert sorted(members for _, members in groups) == [
        ["a", "b"],
        sorted(chain),
        sorted(star),
    ]


@pytest.mark.parametrize("shared", [0, 100, 5000])
def test_large_key_set_does_not_shuffle_unmatched_keys(spark, shared):
    keys_df = spark.range(60_000, numPartitions=2).selectExpr(
        "string(nullif(id, 0)) AS key"
    )
    stored_df = spark.range(-10_000, shared).selectExpr(
        "id", "string(nullif(id, 0)) AS key"
    )
    with session_settings(
        spark, {**NO_BROADCAST_CONF, skew.BROADCAST_BYTES_SETTING: "200000"}
    ):
        with counted_jobs(spark) as job_ids:
            matched_ids = to_multiset(
                KeySet(keys_df, "key").pick(stored_df.union(stored_df)), "id"
            )
    assert matched_ids == to_multiset([(i,) for i in range(shared)] * 2)
    assert count_shuffled_rows(spark, job_ids) < 60_000
