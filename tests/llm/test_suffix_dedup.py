import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    sha256_hex,
    make_documents_df,
    random_text,
    read_sample_texts,
    make_dirty_documents_df,
)
from tests.support import session_settings
from tradesieve.llm.queries import repeated_substring_cuts
from tradesieve.llm.suffix_dedup import remove_repeated_substrings
from tradesieve.llm.suffix_sort import multikey_quicksort, compute_lcp_array
from tradesieve.llm.texts import Texts


def reference_suffix_dedup(texts: dict, window: int):
    encoded_texts = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        hash(data[i : i + window])
        for data in encoded_texts.values()
        for i in range(len(data) - window + 1)
    )
    result = {}
    for doc_id, data in encoded_texts.items():
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if counts[hash(data[i : i + window])] > 1:
                duplicate_mask[i : i + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        result[doc_id] = (
            len(data),
            spans,
            bytes(
                byte
                for byte, is_duplicate in zip(data, duplicate_mask)
                if not is_duplicate
            ),
        )
    return result


def test_removes_only_repeats_of_at_least_window_length(spark):
    rng = random.Random(1)
    passage = random_text(rng, 300).encode("ascii", "ignore").decode()
    texts = [
        f"1{passage[:400]}1",
        f"2{passage[:400]}2",
        f"3{passage[:399]}3",
        f"{passage[500:950]}|{random_text(rng, 90)}#{passage[500:950]}",
        passage[1000:1200],
        passage[1200:1400],
        passage[1000:1400],
        *("z" * 400, "y" * 401, "word " * 500, "é" * 300 + "a", "è" + "é" * 250 + "è"),
        random_text(rng, 90_000) + passage[:450],
        *EDGE_CASE_TEXTS,
    ]
    result_df = remove_repeated_substrings(make_dirty_documents_df(spark, texts))
    assert collect_by_id(
        result_df, "n_bytes", "spans", "kept"
    ) == reference_suffix_dedup(dict(enumerate(texts)), 400)


@pytest.mark.parametrize(
    ("window", "bucket_suffixes"), [(1, 1000), (13, 40), (14, 1000), (25, 6)]
)
def test_handles_skewed_prefixes_across_many_buckets(spark, window, bucket_suffixes):
    rng = random.Random(window)
    fragments = (
        ["a", "b", "a", "b", "ab" * 9, "aaaaaaaaaaaaaaaa", "bbabaabbbaabab"]
        if window > 20
        else "ab"
    )
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(20 if window > 20 else 150)))
        for _ in range(40)
    ] + ["q"]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result_df = remove_repeated_substrings(
            make_documents_df(spark, texts), window, bucket_suffixes, block_bytes=1000
        )
    assert collect_by_id(
        result_df, "n_bytes", "spans", "kept"
    ) == reference_suffix_dedup(dict(enumerate(texts)), window)


def test_sample_corpus_matches_reference(spark, data_root):
    expected = {
        doc_id: (
            size,
            size - len(retained_bytes),
            len(spans),
            sha256_hex(retained_bytes),
        )
        for doc_id, (size, spans, retained_bytes) in reference_suffix_dedup(
            read_sample_texts(data_root), 400
        ).items()
    }
    result_df = repeated_substring_cuts(spark, data_root / "sf0.001")
    assert (
        collect_by_id(result_df, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(make_documents_df(spark, [])).collect() == []


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"aaaaaaa"]), max_size=8).map(
            b"".join
        ),
        max_size=30,
    )
)
def test_multikey_quicksort_matches_builtin_sort(strings):
    texts = Texts.of(pa.array(strings, pa.binary()))
    order = multikey_quicksort(
        texts, texts.offsets[:-1], texts.sizes, np.zeros(len(strings), bool)
    )
    sorted_strings = [strings[index] for index in order]
    assert sorted_strings == sorted(strings)
    lcp = compute_lcp_array(texts, texts.offsets[order], texts.sizes[order])
    assert lcp.tolist() == [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *sorted_strings], sorted_strings)
    ]


def test_repeat_length_is_measured_in_bytes_not_words(spark):
    short_text, long_text = (
        " ".join(f"{letter}{number:0{digits}d}" for number in range(60))
        for letter, digits in ("a4", "b6")
    )
    result_df = remove_repeated_substrings(
        make_documents_df(
            spark,
            [f"1{short_text}", f"2{short_text}", f"3{long_text}", f"4{long_text}"],
        )
    )
    assert collect_by_id(result_df, "n_bytes", "kept") == {
        0: (360, f"1{short_text}".encode()),
        1: (360, f"2{short_text}".encode()),
        2: (480, b"3"),
        3: (480, b"4"),
    }
