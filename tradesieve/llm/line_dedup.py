"""Deduplicate groups of lines, such as menus, footers and pasted paragraphs, using content-defined chunking.

A rolling hash is computed over each document's line hashes, and a chunk ends at every strict local
minimum. Boundaries depend only on nearby lines, so a passage is chunked the same way wherever it
appears. The average chunk has three lines.

Fingerprints only identify candidate duplicates. Candidates are then compared byte by byte, so a hash
collision never causes a chunk to be removed.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradesieve.llm.corpus import join_on_id, prepare_documents, deduplicate_by_id
from tradesieve.llm.texts import GOLDEN_GAMMA, Spans, Texts, mix64, ranks_within_groups
from tradesieve.llm.workers import with_memory_release
from tradesieve.operators.skew import annotate
from tradesieve.session import ensure_min_partitions, materialize_as_parquet

WINDOW_LINES = 2
MAX_CHUNK_LINES = 8

_CHUNK = "doc_id long, line long, lines long, start long, size long, fingerprint long"


def _split_lines(texts: Texts) -> Spans:
    """Return the line spans of each text, excluding newlines. A text with n newlines has n + 1 lines."""
    newlines = np.flatnonzero(texts.data == ord("\n"))
    starts = np.sort(np.concatenate([texts.offsets[:-1], newlines + 1]))
    ends = np.sort(np.concatenate([texts.offsets[1:], newlines]))
    return Spans(starts, ends, np.diff(np.searchsorted(newlines, texts.offsets)) + 1)


def _find_chunk_starts(
    line_hashes: np.ndarray, counts: np.ndarray, window: int, max_lines: int
) -> np.ndarray:
    """Return the index of each chunk's first line, given all ``line_hashes`` and the line ``counts`` per text."""
    lines_before = ranks_within_groups(counts)
    lines_after = np.repeat(counts, counts) - lines_before - 1
    rolling_hash = np.zeros_like(line_hashes)
    for lag in reversed(range(window)):
        rolling_hash = rolling_hash * GOLDEN_GAMMA + np.roll(line_hashes, lag) * (
            lines_before >= lag
        )
    rolling_hash = mix64(rolling_hash)
    is_local_min = (rolling_hash < np.roll(rolling_hash, 1)) & (
        rolling_hash < np.roll(rolling_hash, -1)
    )
    starts = np.flatnonzero(
        (lines_before == 0)
        | np.roll(is_local_min & (lines_before > 0) & (lines_after > 1), 1)
    )
    return np.flatnonzero(
        ranks_within_groups(np.diff(starts, append=len(line_hashes))) % max_lines == 0
    )


def _chunks(
    batches: Iterator[pa.RecordBatch], window: int, max_lines: int
) -> Iterator[pa.RecordBatch]:
    """Yield the location and fingerprint of each chunk with at least two non-blank lines."""
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        for rows, texts in Texts.of(batch["text"]).slices():
            lines = _split_lines(texts)
            hashes = texts.hashes(lines.starts, lines.ends)
            chunk_starts = _find_chunk_starts(hashes, lines.counts, window, max_lines)
            counts = np.diff(chunk_starts, append=len(hashes))
            is_visible = np.append(texts.data > ord(" "), False)
            is_non_blank = np.logical_or.reduceat(is_visible, lines.starts) & (
                lines.ends > lines.starts
            )
            fingerprints = np.add.reduceat(
                mix64(hashes + ranks_within_groups(counts).astype(np.uint64)),
                chunk_starts,
            )
            chunks = {
                "doc_id": doc_ids[rows][lines.rows[chunk_starts]],
                "line": ranks_within_groups(lines.counts)[chunk_starts],
                "lines": counts,
                "start": lines.starts[chunk_starts]
                - texts.offsets[lines.rows[chunk_starts]],
                "size": lines.ends[chunk_starts + counts - 1]
                - lines.starts[chunk_starts],
                "fingerprint": fingerprints.view(np.int64),
            }
            yield pa.record_batch(chunks).filter(
                np.add.reduceat(is_non_blank, chunk_starts, dtype=np.int64) > 1
            )


def find_duplicate_chunks(
    texts: DataFrame, window: int = WINDOW_LINES, max_lines: int = MAX_CHUNK_LINES
) -> DataFrame:
    """Return ``(doc_id, line, lines)`` for each chunk of the prepared ``texts`` that duplicates an earlier one."""
    chunk_batches = with_memory_release(
        partial(_chunks, window=window, max_lines=max_lines)
    )
    chunks = materialize_as_parquet(
        ensure_min_partitions(texts).mapInArrow(chunk_batches, _CHUNK)
    )
    candidates = (
        annotate(chunks, ["fingerprint"], alike=F.count("*"))
        .filter("alike > 1")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("line", "lines", "start", "size")).alias("chunks"))
    )

    def with_content(chunk: Column) -> Column:
        content = F.substring("data", chunk.start + 1, chunk.size)
        return F.struct(
            chunk.line.alias("line"),
            chunk.lines.alias("lines"),
            content.alias("content"),
        )

    contents = materialize_as_parquet(
        join_on_id(
            texts.select("doc_id", F.col("text").cast("binary").alias("data")),
            candidates,
        ).select("doc_id", F.inline(F.transform("chunks", with_content)))
    )
    position = F.struct("doc_id", "line")
    with_earliest = annotate(contents, ["content"], earliest=F.min(position))
    return with_earliest.filter(position != F.col("earliest")).select(
        "doc_id", "line", "lines"
    )


def _remove_line_ranges(lines: Column, ranges: Column) -> Column:
    """Return ``lines`` without the given line ``ranges``, which must be sorted."""
    starts = F.concat(
        F.array(F.lit(0)),
        F.transform(ranges, lambda line_range: line_range.line + line_range.lines),
    )
    stops = F.concat(ranges["line"], F.array(F.size(lines)))
    return F.flatten(
        F.zip_with(
            starts, stops, lambda start, stop: F.slice(lines, start + 1, stop - start)
        )
    )


def remove_repeated_lines(
    docs: DataFrame, window: int = WINDOW_LINES, max_lines: int = MAX_CHUNK_LINES
) -> DataFrame:
    """Remove duplicate chunks from ``text`` and add ``n_removed_chunks`` and ``n_removed_lines`` columns.

    The first occurrence of each chunk, ordered by ``doc_id`` and then line, is kept. Isolated duplicate
    lines are also kept. ``window`` is the rolling hash window in lines. ``max_lines`` caps the chunk size
    when no boundary is found, such as in a run of identical lines.

    Null texts, empty texts and rows with a null ID pass through unchanged. Rows are deduplicated by ID
    (see ``deduplicate_by_id``). Long texts are not truncated. Other columns are preserved unless they
    share a name with one of the two count columns. Empty input produces an empty result.
    """
    duplicate_ranges = (
        find_duplicate_chunks(prepare_documents(docs), window, max_lines)
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("line", "lines"))).alias("cuts"))
    )
    unique_docs = deduplicate_by_id(docs).select("doc_id", F.struct("*").alias("row"))
    has_duplicates = F.col("cuts").isNotNull()
    deduplicated_text = F.array_join(
        _remove_line_ranges(F.col("lines"), F.col("cuts")), "\n"
    )
    n_removed_lines = F.aggregate(
        "cuts.lines", F.lit(0).cast("long"), lambda acc, lines: acc + lines
    )
    updated_row = (
        F.col("row")
        .withField(
            "text",
            F.when(has_duplicates, deduplicated_text).otherwise(F.col("row.text")),
        )
        .withField(
            "n_removed_chunks",
            F.when(has_duplicates, F.size("cuts")).otherwise(0).cast("long"),
        )
        .withField(
            "n_removed_lines", F.when(has_duplicates, n_removed_lines).otherwise(0)
        )
    )
    return (
        join_on_id(unique_docs, duplicate_ranges, "left")
        .withColumn("lines", F.when(has_duplicates, F.split("row.text", "\n")))
        .select(updated_row.alias("row"))
        .select("row.*")
    )
