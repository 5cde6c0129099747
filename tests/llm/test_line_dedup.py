import random

import numpy as np
import pyarrow as pa

from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_table,
    make_documents_df,
    random_paragraphs,
    make_dirty_documents_df,
)
from tradesieve.llm import line_dedup
from tradesieve.llm.line_dedup import (
    MAX_CHUNK_LINES,
    WINDOW_LINES,
    remove_repeated_lines,
)


def get_chunk_ranges(text):
    """Return the line range of each chunk when ``text`` is the only document in its batch."""
    batches = line_dedup._chunks(
        make_documents_table([text]).to_batches(), WINDOW_LINES, MAX_CHUNK_LINES
    )
    return [
        range(chunk["line"], chunk["line"] + chunk["lines"])
        for batch in batches
        for chunk in batch.to_pylist()
    ]


def reference_line_dedup(texts):
    seen, result = set(), {}
    for doc_id, text in enumerate(texts):
        lines, removed_indices = (text or "").split("\n"), set()
        for chunk in get_chunk_ranges(text):
            content = tuple(lines[chunk.start : chunk.stop])
            removed_indices.update(chunk if content in seen else ())
            seen.add(content)
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        result[doc_id] = (
            deduped_text if removed_indices else text,
            len(removed_indices),
        )
    return result


def test_removes_duplicate_chunks_after_first_occurrence(spark, either_plan):
    rng = random.Random(1)
    passage = random_paragraphs(rng, 30)
    duplicated_text = "\n".join(random_paragraphs(rng, 9))
    padded_passages = [
        random_paragraphs(rng, rng.randrange(5))
        + passage
        + random_paragraphs(rng, rng.randrange(5))
        for _ in range(8)
    ]
    long_text = "\n".join(random_paragraphs(rng, 10_000) + passage * 2)
    texts = [
        duplicated_text,
        *map("\n".join, padded_passages),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        duplicated_text,
        "again\n" * 50,
        long_text,
    ]
    result_df = remove_repeated_lines(make_dirty_documents_df(spark, texts))
    assert result_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "n_removed_chunks",
        "n_removed_lines",
    ]
    actual = collect_by_id(result_df, "text", "n_removed_lines")
    assert actual == {**reference_line_dedup(texts), None: (duplicated_text, 0)}
    assert actual[0] == (duplicated_text, 0) and actual[len(texts) - 3] == ("", 9)
    assert all(actual[doc_id][1] >= 18 for doc_id in range(2, 9))


def test_chunk_boundaries_are_stable_when_lines_are_prepended():
    rng = random.Random(2)
    lines = random_paragraphs(rng, 200)
    original_starts = {chunk.start for chunk in get_chunk_ranges("\n".join(lines))}
    for num_prepended in range(1, 6):
        shifted_starts = {
            chunk.start - num_prepended
            for chunk in get_chunk_ranges(
                "\n".join(random_paragraphs(rng, num_prepended) + lines)
            )
        }
        assert {
            start
            for start in original_starts ^ shifted_starts
            if start > MAX_CHUNK_LINES
        } == set()


def test_single_and_blank_lines_produce_no_chunks():
    assert (
        get_chunk_ranges("Home")
        == get_chunk_ranges("Home\n")
        == get_chunk_ranges("\n \n\n\n")
        == get_chunk_ranges("\nHome\n\n")
        == []
    )
    assert get_chunk_ranges("Home\nAbout") == [range(2)]


def test_fingerprint_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    original_chunks = line_dedup._chunks

    def chunk_with_constant_fingerprint(batches, **kwargs):
        for batch in original_chunks(batches, **kwargs):
            yield batch.set_column(
                5, "fingerprint", pa.array(np.zeros(len(batch), np.int64))
            )

    monkeypatch.setattr(line_dedup, "_chunks", chunk_with_constant_fingerprint)
    result_df = remove_repeated_lines(
        make_documents_df(spark, ["a\nb", "a\nB", "a\nb"])
    )
    assert collect_by_id(result_df, "text") == {0: "a\nb", 1: "a\nB", 2: ""}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).collect() == []
