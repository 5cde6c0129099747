"""Builders for synthetic trade data, and helpers for comparing results."""

import json
import random
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tradesieve import schema
from tradesieve.operators.skew import (
    BROADCAST_BYTES_SETTING,
    HOT_ROWS_SETTING,
    HOT_SHARE_SETTING,
)
from tradesieve.session import create_small_dataframe
from tradesieve.sources.datasets import DATASET_SCHEMAS, get_dataset_path
from tradesieve.sources.filesystem import HadoopFileSystem

RUN_TIME = datetime(2024, 3, 15, 12)

FORCE_SKEW_HANDLING_CONF = {
    HOT_ROWS_SETTING: "3",
    HOT_SHARE_SETTING: "0.001",
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

VALID_MESSAGE = {
    "trade_id": "A",
    "version": 1,
    "trade_date": date(2024, 3, 8),
    "maturity_date": date(2025, 3, 8),
    "counterparty": "CP-1",
    "instrument_type": "BOND",
    "notional": Decimal("1000.00"),
    "currency": "USD",
    "price": Decimal("99.5"),
    "status": "NEW",
    "source_system": "SYS_0",
    "event_timestamp": datetime(2024, 3, 10, 9),
    "source_file_name": "f1",
    "loaded_at": datetime(2024, 3, 10, 10),
}

_PARSERS_BY_TYPE = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Decimal: Decimal,
}


def message(trade_id="A", version=1, **changes):
    """Build a message from valid defaults and field overrides. Dates, timestamps and decimals may be strings."""
    record = {**VALID_MESSAGE, "trade_id": trade_id, "version": version}
    for name, value in changes.items():
        parser = _PARSERS_BY_TYPE.get(type(VALID_MESSAGE[name]))
        record[name] = parser(str(value)) if parser and value is not None else value
    return record


def to_fact_record(fields, **extra):
    return {
        "booking_status" if name == "status" else name: value
        for name, value in fields.items()
    } | extra


def make_trade(
    trade_id="A",
    version=1,
    trade_status=schema.ACTIVE,
    processed_at=RUN_TIME,
    **changes,
):
    return to_fact_record(
        message(trade_id, version, **changes),
        trade_status=trade_status,
        processed_at=processed_at,
    )


def make_rejection(
    trade_id="A",
    version=1,
    reason=schema.LOWER_VERSION,
    rejected_at=RUN_TIME,
    **changes,
):
    return to_fact_record(
        message(trade_id, version, **changes),
        rejection_reason=reason,
        rejected_at=rejected_at,
    )


def payload(fields) -> str:
    return json.dumps(
        {name: fields[name] for name in schema.PAYLOAD.names}, default=str
    )


def line(trade_id="A", version=1, **changes) -> str:
    return payload(message(trade_id, version, **changes))


def write_feed_file(directory: Path, name: str, *lines: str) -> None:
    (directory / name).write_bytes("".join(f"{text}\n" for text in lines).encode())


def messages(spark, records):
    return create_small_dataframe(spark, records, schema.MESSAGE)


def trades(spark, records):
    return create_small_dataframe(spark, records, schema.VALID_TRADE)


def make_rejections_df(spark, records):
    return create_small_dataframe(spark, records, schema.REJECTION)


def make_landing_df(spark, payloads, loaded_at=VALID_MESSAGE["loaded_at"]):
    records = [
        {"raw_payload": text, "source_file_name": "f1", "loaded_at": loaded_at}
        for text in payloads
    ]
    return create_small_dataframe(spark, records, schema.LANDING)


def make_dirty_feed(seed: int, count: int = 400, trade_ids: int = 40):
    """Generate low-cardinality messages for January 2024 with frequent ties, duplicates, nulls and invalid values."""
    rng = random.Random(seed)
    load_times = [
        datetime(2024, 1, day) + offset
        for day in (2, 3, 10, 11, 16, 19, 20, 25, 31)
        for offset in (
            timedelta(0),
            timedelta(hours=3),
            timedelta(hours=23, minutes=59, seconds=59.999999),
        )
    ]
    feed = []
    while len(feed) < count:
        if feed and rng.random() < 0.15:
            resend_overrides = rng.choice(
                [
                    {},
                    {"loaded_at": rng.choice(load_times)},
                    {"price": None},
                    {"counterparty": "Ａ"},
                ]
            )
            feed.append(rng.choice(feed) | resend_overrides)
            continue
        feed.append(
            message(
                rng.choice(
                    [
                        None,
                        "",
                        "HOT",
                        "HOT",
                        *(f"T{rng.randrange(trade_ids)}" for _ in range(6)),
                    ]
                ),
                rng.choice([None, -1, 0, 1, 1, 1, 2, 2, 3, 7]),
                trade_date=rng.choice([None, *["2024-01-01"] * 6, "2024-01-20"]),
                maturity_date=rng.choice(
                    [
                        None,
                        "2024-01-10",
                        "2024-01-16",
                        "2024-01-31",
                        "2024-02-01",
                        *["2025-06-30"] * 5,
                    ]
                ),
                counterparty=rng.choice(
                    [
                        None,
                        "",
                        "  ",
                        "Acme",
                        " ACME ",
                        "Ébène  SA",
                        "😀",
                        f"CP-{rng.randrange(30)}",
                    ]
                ),
                instrument_type=rng.choice([None, "bond", *schema.INSTRUMENTS]),
                notional=rng.choice(
                    [
                        None,
                        0,
                        -5,
                        "0.01",
                        1250,
                        1250,
                        999999,
                        "2500000.50",
                        3 * 10**9,
                        10**6,
                    ]
                ),
                currency=rng.choice([None, "usd", "CNY", "INR", *["USD", "EUR"] * 4]),
                price=rng.choice([None, 0, "0.000001", "-1.5", "99.5", "99.5"]),
                status=rng.choice([None, "NEW", "AMENDED", "new"]),
                source_system=rng.choice([None, "", "SYS_0", "SYS_1"]),
                event_timestamp=rng.choice(
                    [None, datetime(1970, 1, 1), *load_times[:8]]
                ),
                source_file_name=f"f{rng.randrange(rng.choice([3, 60]))}",
                loaded_at=rng.choice(load_times),
            )
        )
    return feed


def write_parquet(path, records, spark_schema) -> None:
    pq.write_table(
        pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema)), path
    )


def write_data_folder(data_dir: Path, **datasets) -> str:
    """Write every dataset to ``data_dir`` and return its path. Unspecified datasets are written empty."""
    for name, spark_schema in DATASET_SCHEMAS.items():
        write_parquet(
            get_dataset_path(data_dir, name), datasets.get(name, []), spark_schema
        )
    return str(data_dir)


def write_dirty_data_folder(data_dir: Path, seed: int) -> str:
    """Write all six datasets using :func:`make_dirty_feed`. The malformed lines are synthetic test data."""
    rng = random.Random(seed)
    run_times = [
        datetime(2022, 12, 31, 23, 59),
        datetime(2023, 1, 1),
        datetime(2023, 12, 31, 23),
        datetime(2024, 1, 1),
    ]
    trade_book = [
        to_fact_record(
            fields,
            trade_status=rng.choice(["ACTIVE", "ACTIVE", "EXPIRED", "active"]),
            processed_at=rng.choice(run_times),
        )
        for fields in make_dirty_feed(seed + 1, 300, trade_ids=200)
    ]
    trade_book += [
        row | {"trade_id": f"TWIN{i % 40}"} for i, row in enumerate(trade_book[:60])
    ]
    rejection_log = [
        to_fact_record(
            fields,
            rejection_reason=rng.choice([schema.LOWER_VERSION, "OTHER"]),
            rejected_at=rng.choice(run_times),
        )
        for fields in make_dirty_feed(seed + 2, 120)
    ]
    edge_case_payloads = [
        "17",
        "null",
        '"ping"',
        "[1]",
        "{}",
        '{"trade_id": 7, "notional": "n/a", "price": [1], "version": "2.5"}',
    ]
    raw_records = [
        fields
        | {"raw_payload": rng.choice([payload(fields)] * 30 + edge_case_payloads)}
        for fields in make_dirty_feed(seed + 3, 200)
    ]
    raw_records[0]["source_file_name"] = "d0.jsonl"

    valid_lines = (
        [payload(fields) for fields in make_dirty_feed(seed + 4, 60)]
        + edge_case_payloads
        + ["", " \t"] * 3
    )
    malformed_lines = [
        '{"a": 1} junk',
        '{"a": {"b": 1, "b": 2}}',
        '{"trade_id": "cut',
        "plain prose",
    ]
    lines_by_file = {
        f"d{i}.jsonl": rng.choices(valid_lines + malformed_lines, k=rng.randrange(8))
        for i in range(24)
    }
    lines_by_file |= {
        "again.jsonl": valid_lines[:3],
        "again 100%+é.jsonl": ["", *reversed(valid_lines[:3])],
        "more.jsonl": valid_lines[:3] * 2,
    }
    lines_by_file |= {
        "half.jsonl.tmp": valid_lines[:3],
        "LOUD.JSONL": malformed_lines,
        "empty.jsonl": [],
    }
    arrival_times = [
        datetime(2024, 1, 29),
        datetime(2024, 1, 30),
        datetime(2024, 1, 30, 12),
        datetime(2024, 2, 3),
    ]
    return write_data_folder(
        data_dir,
        trade_messages=make_dirty_feed(seed),
        trade_book=trade_book,
        rejection_log=rejection_log,
        raw_trades=raw_records,
        incoming_files=[
            {"file_name": name, "arrived_at": rng.choice(arrival_times)}
            for name in lines_by_file
        ],
        incoming_lines=[
            {"file_name": name, "line_no": line_no, "line_text": text}
            for name, lines in {
                **lines_by_file,
                "unlisted.jsonl": valid_lines[:3],
            }.items()
            for line_no, text in enumerate(lines, 1)
        ],
    )


def to_multiset(rows, *columns) -> Counter:
    """Convert a DataFrame or records to a multiset of tuples, rounding floats to 10 significant digits."""
    if hasattr(rows, "collect"):
        rows = (rows.select(*columns) if columns else rows).collect()
    elif columns:
        rows = [[row[name] for name in columns] for row in rows]
    values = (row.values() if isinstance(row, dict) else row for row in rows)
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in values
    )


def assert_matches_sql(result_df, statement: str, data_dir) -> None:
    with duckdb.connect() as conn:
        for name in DATASET_SCHEMAS:
            conn.read_parquet(get_dataset_path(data_dir, name)).create_view(name)
        expected = conn.sql(statement)
        assert result_df.columns == expected.columns
        assert to_multiset(result_df) == to_multiset(expected.fetchall())


def max_task_null_key_fraction(df) -> float:
    """Return the largest fraction (0 to 1) of rows with a null ``key`` handled by one task in the final stage."""
    task_stats_df = df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("key").isNull()), F.max(df.columns[-1])
    )
    null_counts = [task[1] for task in task_stats_df.collect()]
    return max(null_counts) / sum(null_counts)


def collect_with_shuffle_loss(spark, df):
    """Yield the rows of ``df`` one partition at a time, invalidating all shuffle output before each task."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    for partition in range(df.rdd.getNumPartitions()):
        tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))
        yield from spark.sparkContext.runJob(df.rdd, list, [partition])


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def counted_jobs(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs started in the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


def count_shuffled_rows(spark, job_ids) -> int:
    """Count the shuffle records written by the given completed jobs.

    Long-running sessions evict skipped stages from the status store, but those wrote no records.
    """
    tracker = spark.sparkContext.statusTracker()
    jvm_sc = spark.sparkContext._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
        if tracker.getStageInfo(stage_id)
    }
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopped_before_commit_to(table_name: str):
    """Inject a failure after the table's new rows are written but before the commit, and expect the block to raise."""
    original_create_text = HadoopFileSystem.create_text

    def create_text_or_fail(fs, path, text):
        if f"/{table_name}/" in path:
            raise InterruptedError("simulated stop")
        original_create_text(fs, path, text)

    with patch.object(
        HadoopFileSystem, "create_text", create_text_or_fail
    ), pytest.raises(Exception, match="simulated stop"):
        yield
