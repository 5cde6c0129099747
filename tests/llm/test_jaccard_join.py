import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    tokenize_on_whitespace,
    collect_by_id,
    make_documents_df,
    random_text,
    read_sample_texts,
    make_dirty_documents_df,
    words,
)
from tests.support import FORCE_SKEW_HANDLING_CONF, session_settings
from tradesieve.llm import blocks, incidence, jaccard_join
from tradesieve.llm.incidence import Incidence
from tradesieve.llm.jaccard_join import jaccard_components
from tradesieve.llm.queries import near_duplicate_components

COLUMNS = ("n_shingles", "component_id", "n_links")


def reference_jaccard_components(texts: dict, size=5, percent=75):
    shingles = {}
    for doc_id, text in texts.items():
        tokens = tokenize_on_whitespace(text)
        shingles[doc_id] = {
            tuple(tokens[start : start + size])
            for start in range(max(len(tokens) - size + 1, bool(tokens)))
        }
    components, link_counts = {doc_id: doc_id for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= percent * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            link_counts[left], link_counts[right] = (
                link_counts[left] + 1,
                link_counts[right] + 1,
            )
            min_id, max_id = sorted([components[left], components[right]])
            components = {
                doc_id: min_id if component_id == max_id else component_id
                for doc_id, component_id in components.items()
            }
    return {
        doc_id: (len(shingles[doc_id]), components[doc_id], link_counts[doc_id])
        for doc_id in shingles
    }


def apply_random_edits(rng, original, num_edits):
    edited = list(original)
    for _ in range(num_edits):
        edited[rng.randrange(len(edited))] = random_text(rng, rng.randrange(3))
    return edited


def make_near_duplicate_texts(seed):
    """Generate variants of two originals at varying edit distances, a chain of small edits, and texts sharing boilerplate."""
    rng = random.Random(seed)
    originals = [words(rng, 120), words(rng, 60)]
    chain = [words(rng, 100)]
    boilerplate = words(rng, 70)
    for _ in range(6):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    variants = [
        apply_random_edits(rng, rng.choice(originals), rng.randrange(6))
        for _ in range(90)
    ]
    boilerplate_texts = [
        boilerplate + words(rng, rng.choice([0, 3, 10, 12, 25, 90])) for _ in range(30)
    ]
    return [" ".join(text) for text in variants + chain + boilerplate_texts]


def test_links_and_components_match_all_pairs_reference(spark):
    rng = random.Random(1)
    long_doc_words = words(rng, 150_000)
    threshold_texts = [
        "a b c d e f g",
        "A b\tc d\ne f g h",
        "a b c d e f g h i j",
        "one two",
        "ONE  two",
        "one two three",
    ]
    texts = [
        *make_near_duplicate_texts(1),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *threshold_texts,
        " ".join(long_doc_words),
        " ".join(apply_random_edits(rng, long_doc_words, 900)),
    ]
    assert collect_by_id(
        jaccard_components(make_dirty_documents_df(spark, texts)), *COLUMNS
    ) == reference_jaccard_components(dict(enumerate(texts)))


def test_matches_reference_with_small_blocks_tiles_and_block_groups(spark, monkeypatch):
    monkeypatch.setattr(blocks, "TEAM_BLOCKS", 3)
    texts = make_near_duplicate_texts(2)
    with session_settings(spark, FORCE_SKEW_HANDLING_CONF):
        result_df = jaccard_components(
            make_documents_df(spark, texts), 3, 60, tile_rows=8, block_bytes=10_000
        )
        assert collect_by_id(result_df, *COLUMNS) == reference_jaccard_components(
            dict(enumerate(texts)), 3, 60
        )


def test_large_near_duplicate_cluster_skips_matrix_multiplication(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_multiply", None)
    original = words(random.Random(3), 100)
    texts = [
        " ".join([*original[: n % 100], f"edit{n}", *original[n % 100 + 1 :]])
        for n in range(3000)
    ]
    result_df = jaccard_components(make_documents_df(spark, texts), tile_rows=50)
    assert collect_by_id(result_df, "component_id", "n_links") == dict.fromkeys(
        range(3000), (0, 2999)
    )


def test_sample_corpus_matches_reference(spark, data_root):
    result_df = near_duplicate_components(spark, data_root / "sf0.001")
    assert collect_by_id(result_df, *COLUMNS) == reference_jaccard_components(
        read_sample_texts(data_root)
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("work_cells", [50, 10**6])
def test_overlaps_match_matrix_product_for_sparse_and_dense_columns(
    monkeypatch, work_cells
):
    monkeypatch.setattr(incidence, "_WORK_CELLS", work_cells)
    dense = np.random.default_rng(0).random((200, 300)) < np.geomspace(0.002, 0.9, 300)
    rows, columns = np.nonzero(dense)
    matrix = Incidence.of(columns.astype(np.uint64), rows, 200)
    row_mask = np.arange(200) < 120
    expected = dense[row_mask].astype(int) @ dense[~row_mask].T
    assert np.array_equal(
        matrix.of_rows(row_mask).overlaps(matrix.of_rows(~row_mask)), expected
    )
