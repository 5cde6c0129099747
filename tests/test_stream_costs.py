"""Check that streaming shuffle volume scales with the micro-batch size, not with accumulated state."""

from datetime import datetime

from tests.support import (
    to_multiset,
    message,
    messages,
    session_settings,
    count_shuffled_rows,
)
from tradesieve import schema
from tradesieve.operators.skew import BROADCAST_BYTES_SETTING
from tradesieve.sources.tables import NUM_BUCKETS_KEY
from tradesieve.streaming.audit import answer_arrivals, get_verdicts_table
from tradesieve.streaming.runner import read_table_stream

LARGE_BATCH_CONF = {
    NUM_BUCKETS_KEY: "1",
    BROADCAST_BYTES_SETTING: "20000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_verdict_stream_does_not_shuffle_state_of_unrelated_trades(spark, store):
    template_df = (
        messages(spark, [message()]).drop("trade_id", "version").hint("broadcast")
    )
    with session_settings(spark, LARGE_BATCH_CONF):
        for version, count in ((2, 50_000), (1, 1000)):
            keys_df = spark.range(count).selectExpr(
                "md5(string(id)) AS trade_id", f"{version}L AS version"
            )
            store.messages.append(keys_df.crossJoin(template_df))
            query = answer_arrivals(store, read_table_stream(store.messages))
            query.awaitTermination()

    job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId))
    assert 1000 <= count_shuffled_rows(spark, job_ids) < 50_000
    assert to_multiset(
        get_verdicts_table(store).read().groupBy("known_version", "verdict").count()
    ) == to_multiset(
        [(2, schema.VALID_CURRENT, 50_000), (2, schema.LOWER_VERSION, 1000)]
    )


def test_verdict_stream_scans_large_skewed_batch_three_times(spark, store):
    template_df = (
        messages(spark, [message()]).drop("trade_id", "version").hint("broadcast")
    )
    with session_settings(spark, LARGE_BATCH_CONF):
        for version in (1, 2):
            keys_df = spark.range(6000).selectExpr(
                "string(greatest(id, 3999)) AS trade_id", f"{version}L AS version"
            )
            store.messages.append(keys_df.crossJoin(template_df))
            query = answer_arrivals(store, read_table_stream(store.messages))
            query.awaitTermination()

    assert sum(progress.numInputRows for progress in query.recentProgress) == 3 * 6000
    assert to_multiset(get_verdicts_table(store).read(), "verdict") == {
        (schema.VALID_CURRENT,): 4002,
        (schema.SUPERSEDED,): 7998,
    }


def test_verdict_stream_resumes_from_full_row_state_and_stores_only_ranking_columns(
    spark, store
):
    state_table = store.table("verdict_leaders", schema.MESSAGE, ["trade_id"])
    state_table.replace(
        messages(spark, [message(version=2, loaded_at=datetime(2024, 1, 10))])
    )
    new_messages = [
        message(version=version, loaded_at=datetime(2024, 1, 11))
        for version in (1, 2, 2)
    ]
    store.messages.append(messages(spark, new_messages))
    answer_arrivals(store, read_table_stream(store.messages)).awaitTermination()

    assert to_multiset(
        get_verdicts_table(store).read(), "version", "known_version", "verdict"
    ) == to_multiset(
        [
            (1, 2, schema.LOWER_VERSION),
            (2, 2, schema.VALID_CURRENT),
            (2, 2, schema.SUPERSEDED),
        ]
    )
    state_df = spark.read.parquet(*state_table.folders())
    assert state_df.columns == ["trade_id", "version", "event_timestamp", "loaded_at"]
    assert to_multiset(state_df, "version", "loaded_at") == {
        (2, datetime(2024, 1, 11)): 1
    }
