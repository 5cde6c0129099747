"""All malformed files in this module are synthetic test data."""

import gzip
from datetime import timedelta
from unittest.mock import patch

import pytest

from tests.support import (
    RUN_TIME,
    to_multiset,
    counted_jobs,
    write_feed_file,
    make_landing_df,
    line,
    session_settings,
    stopped_before_commit_to,
)
from tradesieve import schema
from tradesieve.errors import DataQualityError
from tradesieve.operators.files import build_load_report
from tradesieve.plans import load
from tradesieve.plans.load import LoadResult, Shelves, load_files, salvage_quarantined
from tradesieve.session import create_small_dataframe
from tradesieve.sources import dropfolder
from tradesieve.sources.dropfolder import ENDINGS, DropFolder
from tradesieve.sources.filesystem import HadoopFileSystem
from tradesieve.sources.store import Store
from tradesieve.streaming.ingest import ingest_files

NEXT_RUN = RUN_TIME + timedelta(days=1)
LOAD_RESULT_COLUMNS = (
    "file_name",
    "status",
    "rows_parsed",
    "rows_loaded",
    "errors",
    "first_error_line",
)


def test_each_file_loads_atomically(store, drop):
    write_feed_file(drop, "good.jsonl", line("A"), line("A"), '{"unknown": true}')
    write_feed_file(drop, "blank.jsonl", line("B"), "", " \t", "[1, 2]")
    write_feed_file(drop, "empty.jsonl")
    write_feed_file(drop, "prose.jsonl", "The export has stopped.")
    write_feed_file(
        drop, "cut.jsonl", line("C"), "", line("D")[:40], f"{line('E')} again"
    )
    write_feed_file(drop, "notes.txt", line("F"))
    write_feed_file(drop, "LOUD.JSONL", line("G"))
    write_feed_file(drop, "half.jsonl.tmp", line("H"))

    result = load_files(store, drop, RUN_TIME)

    assert result == LoadResult(
        files_loaded=3, rows_loaded=5, quarantined=("cut.jsonl", "prose.jsonl")
    )
    assert to_multiset(store.load_history.read(), *LOAD_RESULT_COLUMNS) == to_multiset(
        [
            ("good.jsonl", "LOADED", 3, 3, 0, None),
            ("blank.jsonl", "LOADED", 2, 2, 0, None),
            ("empty.jsonl", "LOADED", 0, 0, 0, None),
            ("prose.jsonl", "QUARANTINED", 1, 0, 1, 1),
            ("cut.jsonl", "QUARANTINED", 3, 0, 2, 3),
        ]
    )
    assert to_multiset(store.landing.read()) == to_multiset(
        [
            (payload, "good.jsonl", RUN_TIME)
            for payload in (line("A"), line("A"), '{"unknown": true}')
        ]
        + [(payload, "blank.jsonl", RUN_TIME) for payload in (line("B"), "[1, 2]")]
    )
    with pytest.raises(DataQualityError, match="2 file"):
        result.raise_if_failed()


def test_skips_processed_files_and_loads_late_arriving_files(store, drop):
    (drop / "b.jsonl.gz").write_bytes(gzip.compress(line("B").encode()))
    write_feed_file(drop, "c.jsonl", "broken")
    load_files(store, drop, RUN_TIME)

    (drop / "b.jsonl.gz").write_bytes(b"no longer gzip")
    write_feed_file(drop, "c.jsonl", line("C"))
    table_versions = store.landing.version, store.load_history.version
    assert load_files(store, drop, NEXT_RUN) == LoadResult()
    assert (store.landing.version, store.load_history.version) == table_versions

    write_feed_file(drop, "a.jsonl", line("A"))
    assert load_files(store, drop, NEXT_RUN).succeeded
    assert to_multiset(store.landing.read()) == to_multiset(
        [(line("B"), "b.jsonl.gz", RUN_TIME), (line("A"), "a.jsonl", NEXT_RUN)]
    )


@pytest.mark.parametrize("in_memory", [0, 10**6])
def test_compression_and_encoding_errors_quarantine_only_affected_files(
    store, drop, tmp_path, monkeypatch, in_memory
):
    monkeypatch.setattr(dropfolder, "GZIP_BYTES_IN_MEMORY", in_memory)
    compressed = gzip.compress("\n".join(line(f"T{i}") for i in range(500)).encode())
    (drop / "whole.jsonl.gz").write_bytes(compressed)
    (drop / "cut off.jsonl.gz").write_bytes(compressed[:-100])
    (drop / "plain.jsonl.gz").write_bytes(line("A").encode())
    (drop / "latin.jsonl").write_bytes('{"counterparty": "Crédit"}'.encode("latin-1"))
    quarantined = ("cut off.jsonl.gz", "latin.jsonl", "plain.jsonl.gz")
    assert load_files(store, drop, RUN_TIME) == LoadResult(1, 500, quarantined)
    assert to_multiset(
        salvage_quarantined(store, drop, str(tmp_path / "salvage")), "file_name"
    ) == {("latin.jsonl",): 1}


def test_file_can_be_retried_after_transient_read_failure(spark, store, drop):
    write_feed_file(drop, "a.jsonl", line("A"))
    folder = DropFolder(spark, drop)
    (drop / "a.jsonl").rename(drop / "away")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        load.load_file_batch(store, folder, folder.names, RUN_TIME)
    (drop / "away").rename(drop / "a.jsonl")
    assert load_files(store, drop, RUN_TIME) == LoadResult(1, 1)


def test_job_count_does_not_grow_with_corrupt_file_count(spark, drop):
    compressed = gzip.compress(f"{line('A')}\n".encode())
    (drop / "two members.jsonl.gz").write_bytes(compressed * 2)
    job_counts = []
    for num_corrupt in (1, 6):
        for i in range(num_corrupt):
            (drop / f"{i}.jsonl.gz").write_bytes(compressed[: -1 - i])
        folder = DropFolder(spark, drop)
        with counted_jobs(spark) as job_ids:
            file_batch = folder.open(folder.names)
        assert (
            len(file_batch.unreadable) == num_corrupt and file_batch.lines.count() == 2
        )
        job_counts.append(len(job_ids))
    assert job_counts[0] == job_counts[1]


def test_batch_load_streaming_and_report_agree_on_file_results(
    spark, store, drop, tmp_path
):
    lines_by_file = {
        "_a.jsonl": [line("A")],
        ".b.jsonl": [line("B"), "broken"],
        "trades_2024-01-29T10:00:00.jsonl": [line("C"), line("C")],
        "{any}*?.jsonl": [line("D")],
        "marked.jsonl": [f"\ufeff{line('E')}"],
        "marked later.jsonl": [line("F"), f"\ufeff{line('F')}"],
        "_empty.jsonl": [],
    }
    for file_name, lines in lines_by_file.items():
        write_feed_file(drop, file_name, *lines)
    streaming_store = Store(spark, tmp_path / "watched")
    ingest_files(streaming_store, drop).awaitTermination()
    assert load_files(store, drop, RUN_TIME) == LoadResult(
        5, 5, (".b.jsonl", "marked later.jsonl")
    )

    numbered_lines = [
        (file_name, *pair)
        for file_name, lines in lines_by_file.items()
        for pair in enumerate(lines, 1)
    ]
    report_df = build_load_report(
        create_small_dataframe(
            spark,
            [{"file_name": file_name} for file_name in lines_by_file],
            schema.FILE_LISTING,
        ),
        create_small_dataframe(
            spark,
            [dict(zip(schema.FILE_LINE.names, row)) for row in numbered_lines],
            schema.FILE_LINE,
        ),
        make_landing_df(spark, []),
        ENDINGS,
    )
    assert (
        to_multiset(report_df)
        == to_multiset(store.load_history.read(), *LOAD_RESULT_COLUMNS)
        == to_multiset(streaming_store.load_history.read(), *LOAD_RESULT_COLUMNS)
    )
    assert (line("C"), "trades_2024-01-29T10:00:00.jsonl", RUN_TIME) in to_multiset(
        store.landing.read()
    )


def test_processed_files_are_archived_unmodified_after_restart(store, drop, tmp_path):
    write_feed_file(drop, "10:00.jsonl", line("A"))
    write_feed_file(drop, "_bad.jsonl", "broken")
    write_feed_file(drop, "notes.txt", "stays")
    (drop / "folder.jsonl").mkdir()
    archive_dirs = Shelves.under(tmp_path)
    with patch.object(DropFolder, "move", side_effect=InterruptedError), pytest.raises(
        InterruptedError
    ):
        load_files(store, drop, RUN_TIME, shelves=archive_dirs)
    assert load_files(store, drop, RUN_TIME, shelves=archive_dirs) == LoadResult()
    write_feed_file(drop, "10:00.jsonl", line("sent again"))
    assert load_files(store, drop, NEXT_RUN, shelves=archive_dirs) == LoadResult()

    assert [path.name for path in drop.iterdir()] == ["notes.txt"]
    assert sorted(path.name for path in (tmp_path / "quarantine").iterdir()) == [
        "_bad.jsonl",
        "folder.jsonl",
    ]
    assert len(list((tmp_path / "processed").iterdir())) == 2
    assert (tmp_path / "processed/10:00.jsonl").read_text() == f"{line('A')}\n"
    assert to_multiset(store.landing.read(), "raw_payload") == {(line("A"),): 1}


def test_empty_folder_returns_empty_result(store, drop):
    assert load_files(store, drop, RUN_TIME) == LoadResult()


def test_loads_single_file_by_path(store, drop):
    write_feed_file(drop, "a.jsonl", line("A"))
    write_feed_file(drop, "b.jsonl", line("B"))
    load_files(store, drop / "b.jsonl", RUN_TIME)
    assert to_multiset(store.landing.read(), "source_file_name") == {("b.jsonl",): 1}


def test_handles_special_file_names_and_crlf_line_endings(store, drop):
    file_name = "desk 'A'+B 100%20é[1].jsonl"
    (drop / file_name).write_bytes(f"\ufeff{line('A')}\r\n\r\n{line('B')}".encode())
    load_files(store, drop, RUN_TIME)
    assert to_multiset(
        store.landing.read(), "raw_payload", "source_file_name"
    ) == to_multiset([(line("A"), file_name), (line("B"), file_name)])
    assert load_files(store, drop, NEXT_RUN) == LoadResult()


def test_backlog_is_loaded_in_batches(store, drop, monkeypatch):
    monkeypatch.setattr(load, "FILES_PER_PORTION", 2)
    for trade_id in "ABC":
        write_feed_file(drop, f"{trade_id}.jsonl", line(trade_id))
    assert load_files(store, drop, RUN_TIME) == LoadResult(
        files_loaded=3, rows_loaded=3
    )
    assert store.landing.read().count() == 3


def test_files_already_in_landing_table_are_skipped(spark, store, drop):
    store.landing.append(make_landing_df(spark, [line("A")]).replace("f1", "a.jsonl"))
    write_feed_file(drop, "a.jsonl", line("A"), "broken")
    assert load_files(store, drop, RUN_TIME) == LoadResult()


@pytest.mark.parametrize("stopped_at", ["landing", "load_history"])
def test_interrupted_load_resumes_without_data_loss_or_duplication(
    spark, store, drop, stopped_at
):
    write_feed_file(drop, "a.jsonl", line("A"), line("A"))
    write_feed_file(drop, "bad.jsonl", "broken")
    with stopped_before_commit_to(stopped_at):
        load_files(store, drop, RUN_TIME)
    write_feed_file(drop, "meanwhile.jsonl", line("B"))

    assert load_files(Store(spark, store.root), drop, RUN_TIME).quarantined == (
        "bad.jsonl",
    )

    assert to_multiset(store.landing.read(), "source_file_name") == {
        ("a.jsonl",): 2,
        ("meanwhile.jsonl",): 1,
    }
    assert to_multiset(
        store.load_history.read(), "file_name", "rows_loaded", "settled_at"
    ) == to_multiset(
        [
            ("a.jsonl", 2, RUN_TIME),
            ("bad.jsonl", 0, RUN_TIME),
            ("meanwhile.jsonl", 1, RUN_TIME),
        ]
    )


def test_line_numbering_and_salvage_span_input_splits(spark, store, drop, tmp_path):
    lines = [
        (
            "broken"
            if line_no in (151, 200)
            else line(f"T{line_no}") if line_no % 7 else ""
        )
        for line_no in range(1, 201)
    ]
    write_feed_file(drop, "large.jsonl", *lines)
    write_feed_file(drop, "good.jsonl", line("A"))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        load_files(store, drop, RUN_TIME)
        line_results_df = salvage_quarantined(store, drop, str(tmp_path / "salvage"))

    assert ("large.jsonl", "QUARANTINED", 172, 0, 2, 151) in to_multiset(
        store.load_history.read(), *LOAD_RESULT_COLUMNS
    )
    assert to_multiset(line_results_df, "line_no", "line_text") == to_multiset(
        pair for pair in enumerate(lines, 1) if pair[1]
    )
    assert to_multiset(
        spark.read.json(str(tmp_path / "salvage/repair")), "file_name", "line_no"
    ) == to_multiset([("large.jsonl", 151), ("large.jsonl", 200)])
    reload_result = load_files(store, tmp_path / "salvage/resend", NEXT_RUN)
    assert reload_result.succeeded and reload_result.rows_loaded == 170


def count_tasks(spark, job_ids) -> int:
    tracker = spark.sparkContext.statusTracker()
    stages = (
        tracker.getStageInfo(stage_id)
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    return sum(stage.numTasks for stage in stages if stage)


def test_listing_and_moving_avoid_per_file_tasks_and_jvm_calls(spark, drop, tmp_path):
    for i in range(1100):
        write_feed_file(drop, f"{i}.jsonl", line("A"))
    session = spark.newSession()
    session.conf.unset("spark.sql.sources.parallelPartitionDiscovery.parallelism")
    folder = DropFolder(session, drop)
    with counted_jobs(spark) as job_ids:
        assert not folder.open(folder.names).unreadable
    assert count_tasks(spark, job_ids) <= 2 * spark.sparkContext.defaultParallelism

    client = spark.sparkContext._gateway._gateway_client
    with patch.object(
        client, "send_command", wraps=client.send_command
    ) as send_command_spy:
        folder.move(folder.names, str(tmp_path / "moved"))
    assert send_command_spy.call_count < len(folder.names)
    assert sorted(path.name for path in (tmp_path / "moved").iterdir()) == folder.names


def test_files_with_special_names_are_read_without_copying(store, drop):
    write_feed_file(drop, "_a.jsonl", line("A"))
    (drop / "10:00.jsonl.gz").write_bytes(gzip.compress(line("B").encode()))
    with patch.object(HadoopFileSystem, "copy", side_effect=AssertionError):
        assert load_files(store, drop, RUN_TIME) == LoadResult(2, 2)
    assert to_multiset(store.landing.read(), "source_file_name") == {
        ("_a.jsonl",): 1,
        ("10:00.jsonl.gz",): 1,
    }


def test_files_with_special_names_load_without_symlink_support(store, drop):
    write_feed_file(drop, "_a.jsonl", line("A"))
    with patch("os.symlink", side_effect=PermissionError):
        assert load_files(store, drop, RUN_TIME) == LoadResult(1, 1)


def test_small_files_are_coalesced_into_fewer_tasks(spark, store, drop):
    for i in range(300):
        write_feed_file(drop, f"{i}.jsonl", line("A"))
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "4m"}
    ), counted_jobs(spark) as job_ids:
        assert load_files(store, drop, RUN_TIME) == LoadResult(300, 300)
    assert max(count_tasks(spark, [job_id]) for job_id in job_ids) < 300
