import random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.support import (
    to_multiset,
    counted_jobs,
    get_executed_plan,
    session_settings,
    count_shuffled_rows,
    stopped_before_commit_to,
    write_parquet,
)
from tradesieve import schema
from tradesieve.errors import WriteConflictError
from tradesieve.operators.skew import BROADCAST_BYTES_SETTING
from tradesieve.plans.layout import compact_table
from tradesieve.session import create_small_dataframe
from tradesieve.sources.filesystem import HadoopFileSystem
from tradesieve.sources.tables import (
    NUM_BUCKETS_KEY,
    LookupResult,
    WriterProgress,
    RowUpdate,
)

KEY_VALUE_SCHEMA = schema.build_schema(key=schema.TEXT, value=schema.INTEGER)


def pairs(spark, *rows):
    return create_small_dataframe(
        spark,
        [dict(zip(KEY_VALUE_SCHEMA.names, row)) for row in rows],
        KEY_VALUE_SCHEMA,
    ).coalesce(1)


def test_new_table_is_empty_with_declared_schema(store):
    df = store.table("pairs", KEY_VALUE_SCHEMA).read()
    assert df.isEmpty() and df.schema == KEY_VALUE_SCHEMA


def test_table_supports_self_overwrite_and_time_travel(spark, store):
    table = store.table("pairs", KEY_VALUE_SCHEMA)
    table.append(pairs(spark, ("a", 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", F.col("value") + 1))
    assert to_multiset(store.table("pairs", KEY_VALUE_SCHEMA).read()) == {("a", 2): 1}
    assert (
        to_multiset(snapshot_df) == to_multiset(table.read(version=1)) == {("a", 1): 1}
    )


def test_writes_are_atomic_and_retries_are_idempotent(spark, store):
    table = store.table("pairs", KEY_VALUE_SCHEMA)
    table.append(pairs(spark, ("a", 1)))
    with stopped_before_commit_to("pairs"):
        table.append(pairs(spark, ("b", 2)), WriterProgress("job", 1))
    with pytest.raises(Exception, match="task died"):
        table.replace(
            table.read().withColumn("value", F.raise_error("task died").cast("bigint"))
        )
    assert to_multiset(table.read()) == {("a", 1): 1}

    for position in (1, 1, 0):
        store.table("pairs", KEY_VALUE_SCHEMA).append(
            pairs(spark, ("b", 2)), WriterProgress("job", position)
        )
    assert to_multiset(table.read()) == {("a", 1): 1, ("b", 2): 1}
    assert to_multiset(table.appended(1, table.version)) == {("b", 2): 1}


def test_adopted_source_files_are_not_modified(spark, store, tmp_path):
    source_path = tmp_path / "old.parquet"
    write_parquet(
        source_path,
        [{"key": "a", "value": 1}, {"key": "b", "value": 1}],
        KEY_VALUE_SCHEMA,
    )
    original_bytes = source_path.read_bytes()
    table = store.table("pairs", KEY_VALUE_SCHEMA, ["key"])
    table.adopt(str(source_path))
    table.upsert(pairs(spark, ("a", 2)))
    assert to_multiset(table.read()) == {("a", 2): 1, ("b", 1): 1}
    assert source_path.read_bytes() == original_bytes
    with pytest.raises(WriteConflictError):
        table.adopt(str(source_path))


@pytest.mark.parametrize("bulk_rows", [0, 20_000])
def test_repeated_upserts_match_reference_dict(spark, store, either_plan, bulk_rows):
    table = store.table("pairs", KEY_VALUE_SCHEMA, ["key"])
    table.replace(
        spark.range(bulk_rows)
        .selectExpr("CAST(id AS STRING) AS key", "id + 1 AS value")
        .coalesce(1)
    )
    expected = {str(i): [i + 1] for i in range(bulk_rows)}
    rng = random.Random(4)
    for _ in range(6):
        updates = [
            (rng.choice([None, "", "1", "2", "3", "4"]), rng.randrange(-2, 3))
            for _ in range(4)
        ]
        table.upsert(pairs(spark, *updates), keep=F.col("value") > 0)
        expected |= {
            key: [
                value
                for update_key, value in updates
                if update_key == key and value > 0
            ]
            for key, _ in updates
        }

    expected_rows = [
        (key, value) for key, values in expected.items() for value in values
    ]
    assert to_multiset(table.read()) == to_multiset(expected_rows)
    assert to_multiset(table.look_up(pairs(spark, ("1", 0), ("2", 0)))) == to_multiset(
        row for row in expected_rows if row[0] in ("1", "2")
    )


def test_upsert_rewrites_only_affected_buckets_and_read_is_single_scan(spark, store):
    with session_settings(spark, {NUM_BUCKETS_KEY: "40"}):
        initial_df = spark.range(2000).selectExpr(
            "CAST(id AS STRING) AS key", "id AS value"
        )
        store.table("pairs", KEY_VALUE_SCHEMA, ["key"]).replace(initial_df)
    table = store.table("pairs", KEY_VALUE_SCHEMA, ["key"])
    folders_before = set(table.folders())
    table.upsert(pairs(spark, ("7", -7)))

    with counted_jobs(spark) as jobs:
        plan = get_executed_plan(store.table("pairs", KEY_VALUE_SCHEMA, ["key"]).read())
    assert (
        jobs == []
        and plan.count("Scan") == 1
        and "Join" not in plan
        and "Exchange" not in plan
    )
    assert (
        len(folders_before) == len(table.folders()) == 40
        and len(folders_before - set(table.folders())) == 1
    )
    assert to_multiset(table.read().filter("key = '7'")) == {("7", -7): 1}


def test_compaction_increases_bucket_count_for_large_table(spark, store):
    initial_df = spark.range(30_000).selectExpr(
        "nullif(CAST(id AS STRING), '0') AS key", "xxhash64(id) AS value"
    )
    with session_settings(spark, {NUM_BUCKETS_KEY: "2"}):
        table = store.table("pairs", KEY_VALUE_SCHEMA, ["key"])
    table.replace(initial_df, WriterProgress("job", 1))
    with stopped_before_commit_to("pairs"):
        compact_table(table, target_file_bytes=40_000)
    assert table.buckets == 2

    for _ in range(2):
        compact_table(
            store.table("pairs", KEY_VALUE_SCHEMA, ["key"]), target_file_bytes=40_000
        )
    assert (
        table.version == 2
        and table.buckets == len(table.folders()) > 4
        and table.has_done(WriterProgress("job", 1))
    )
    assert to_multiset(table.read()) == to_multiset(initial_df)

    folders_before = set(table.folders())
    updates_df = pairs(spark, ("7", -7), (None, 0))
    table.upsert(updates_df)
    assert (
        to_multiset(table.look_up(updates_df)) == to_multiset(updates_df)
        and table.read().count() == 30_000
    )
    assert len(folders_before - set(table.folders())) <= 2


def test_upsert_splits_skewed_key_across_files(spark, store):
    table = store.table("pairs", KEY_VALUE_SCHEMA, ["key"])
    ids_df = spark.range(0, 60_000, numPartitions=8)
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.files.maxPartitionBytes": "64k",
    }
    with session_settings(spark, small_partition_conf):
        table.replace(
            ids_df.selectExpr(
                "if(id % 2 = 0, NULL, CAST(id AS STRING)) AS key",
                "xxhash64(id) AS value",
            )
        )
        table.upsert(pairs(spark, *((str(i), 0) for i in range(1, 200, 2))))
    null_key_files_df = table.read().filter("key IS NULL").select(F.input_file_name())
    assert (
        table.read().count() == 60_000
        and max(to_multiset(null_key_files_df).values()) <= 15_000
    )


def test_next_reader_recovers_append_interrupted_after_commit(spark, store):
    with patch.object(
        HadoopFileSystem, "move_once", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        store.table("pairs", KEY_VALUE_SCHEMA).append(pairs(spark, ("a", 1)))
    table = store.table("pairs", KEY_VALUE_SCHEMA)
    stream_source_df = spark.read.parquet(
        table.appends_folder(), recursiveFileLookup=True
    )
    assert to_multiset(stream_source_df) == to_multiset(table.read()) == {("a", 1): 1}


def test_rejects_schema_mismatch_and_unsupported_write_modes(spark, store):
    with pytest.raises(TypeError, match="value:bigint"):
        store.table("pairs", KEY_VALUE_SCHEMA).append(
            spark.sql("SELECT 'a' AS key, 'one' AS value")
        )
    with pytest.raises(ValueError, match="no key"):
        store.table("pairs", KEY_VALUE_SCHEMA).upsert(pairs(spark, ("a", 1)))
    with pytest.raises(ValueError, match="has a key"):
        store.table("pairs", KEY_VALUE_SCHEMA, ["key"]).append(pairs(spark, ("a", 1)))


@pytest.mark.parametrize(
    ("broadcast_bytes", "most_shuffled"),
    [(10**6, 10_000), (20_000, 50_000), (0, 650_000)],
)
def test_upsert_into_large_files_is_correct_with_bounded_shuffle(
    spark, store, broadcast_bytes, most_shuffled
):
    def to_key_value_df(ids_df, value_expr):
        return ids_df.selectExpr(
            "nullif(CAST(id AS STRING), '0') AS key", f"{value_expr} AS value"
        )

    with session_settings(
        spark, {NUM_BUCKETS_KEY: "2", "spark.sql.adaptive.enabled": "false"}
    ):
        table = store.table("pairs", KEY_VALUE_SCHEMA, ["key"])
        table.replace(to_key_value_df(spark.range(200_000).coalesce(1), "xxhash64(id)"))
    updates_df = to_key_value_df(spark.range(0, 220_000, 100), "id")
    clamp_negatives = RowUpdate(
        F.col("value") < 0,
        lambda df: df.withColumn("value", F.greatest("value", F.lit(0))),
    )
    broadcast_conf = {
        BROADCAST_BYTES_SETTING: str(broadcast_bytes),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, broadcast_conf):
        with counted_jobs(spark) as jobs:
            matched_rows = to_multiset(table.look_up(updates_df))
            table.upsert(updates_df, keep=F.col("value") != 500, others=clamp_negatives)
        assert count_shuffled_rows(spark, jobs) < most_shuffled
        table.upsert(updates_df, keep=F.col("value") != 500)

    assert matched_rows == to_multiset(
        to_key_value_df(spark.range(0, 200_000, 100), "xxhash64(id)")
    )
    remaining_ids_df = spark.range(220_000).filter(
        "(id < 200000 OR id % 100 = 0) AND id != 500"
    )
    expected_df = to_key_value_df(
        remaining_ids_df, "if(id % 100 = 0, id, greatest(xxhash64(id), 0))"
    )
    assert (
        table.read().count() == expected_df.count()
        and expected_df.exceptAll(table.read()).isEmpty()
    )
    assert all(
        table.partitions_of(table.read_partitions({partition})) == {partition}
        for partition in table.partitions()
    )
    assert table.untidy_partitions() == {"0", "1"}


def test_upsert_replaces_rows_matched_by_precomputed_lookup(spark, store, either_plan):
    def make_df(*records):
        return create_small_dataframe(
            spark,
            [dict(zip(KEY_VALUE_SCHEMA.names, record)) for record in records],
            KEY_VALUE_SCHEMA,
        )

    table = store.table("looked_up", KEY_VALUE_SCHEMA, ["key"])
    table.replace(
        make_df(("other", 1), ("twice", 1), ("twice", 2), ("gone", 1), (None, 1))
    )
    updates_df = make_df(("twice", 3), ("gone", 0), (None, 4), ("new", 5), ("new", 5))
    lookup_result = LookupResult(updates_df, table.look_up(updates_df))
    assert to_multiset(lookup_result.stored) == to_multiset(
        [("twice", 1), ("twice", 2), ("gone", 1), (None, 1)]
    )
    table.upsert(updates_df, keep=F.col("value") > 0, found=lookup_result)
    assert to_multiset(table.read()) == to_multiset(
        [("other", 1), ("twice", 3), (None, 4), ("new", 5), ("new", 5)]
    )
