"""Results must not change when shuffle output is lost and recomputed."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    FORCE_SKEW_HANDLING_CONF,
    to_multiset,
    collect_with_shuffle_loss,
    session_settings,
    make_dirty_feed,
    write_parquet,
)
from tradesieve import schema
from tradesieve.operators.classification import classify, rank_versions
from tradesieve.operators.versions import overtaken_messages
from tradesieve.plans.layout import cluster_by_range

FEW_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def feed(spark, tmp_path):
    for i in range(3):
        write_parquet(tmp_path / f"{i}.parquet", make_dirty_feed(i % 2), schema.MESSAGE)
    with session_settings(spark, FORCE_SKEW_HANDLING_CONF | FEW_PARTITIONS_CONF):
        yield spark.read.parquet(str(tmp_path))


def cluster_by_trade(messages):
    return cluster_by_range(messages, "trade_id")


@pytest.mark.parametrize(
    "operator", [classify, rank_versions, overtaken_messages, cluster_by_trade]
)
def test_skew_handling_results_are_unchanged_after_shuffle_loss(spark, feed, operator):
    assert to_multiset(collect_with_shuffle_loss(spark, operator(feed))) == to_multiset(
        operator(feed)
    )


def test_nondeterministic_salt_changes_results_after_shuffle_loss(spark, feed):
    salted_df = feed.repartition(3, F.expr("reflect('java.lang.Math', 'random')"))
    assert to_multiset(collect_with_shuffle_loss(spark, salted_df)) != to_multiset(feed)
