import math
import random
from collections import Counter, defaultdict
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    tokenize_on_whitespace,
    collect_by_id,
    make_documents_df,
    random_text,
    read_sample_texts,
    make_dirty_documents_df,
)
from tradesieve.llm import blocks
from tradesieve.llm.lm_scoring import score_documents
from tradesieve.llm.queries import language_model_scores


class ReferenceContextTree:
    """Sequential, bitwise context-tree weighting as published. Each node stores the log odds of its local estimate."""

    def __init__(self, depth):
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.log_odds = defaultdict(float)

    def log10_probability(self, text, learn=False):
        data = (
            b"\xff" * self.depth
            + "".join(f"{word} " for word in tokenize_on_whitespace(text)).encode()
            + b"\xff"
        )
        log_prob = 0.0
        for offset in range(self.depth, len(data)):
            bits = f"{data[offset]:08b}"
            for bit_index in range(8):
                path = [
                    (data[offset - depth : offset], bits[:bit_index])
                    for depth in range(self.depth, -1, -1)
                ]
                log_prob += math.log10(self._chance(path, int(bits[bit_index]), learn))
        return log_prob

    def _chance(self, path, bit, learn):
        weighted_prob = None
        for node in path:
            local_prob = (self.counts[node][bit] + 0.5) / (sum(self.counts[node]) + 1)
            child_prob = weighted_prob or local_prob
            weight = (1 + math.tanh(self.log_odds[node] / 2)) / 2
            weighted_prob = weight * local_prob + (1 - weight) * child_prob
            if learn:
                self.counts[node][bit] += 1
                self.log_odds[node] += math.log(local_prob / child_prob)
        return weighted_prob


def reference_unigram_scores(texts: dict, train_ids):
    tokens_by_id = {
        doc_id: [*tokenize_on_whitespace(text), None] for doc_id, text in texts.items()
    }
    counts = Counter(token for doc_id in train_ids for token in tokens_by_id[doc_id])
    total = counts.total()
    return {
        doc_id: pytest.approx(
            (
                len(tokens),
                sum(token in counts for token in tokens),
                total,
                math.fsum(
                    math.log10(
                        (counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1))
                    )
                    for token in tokens
                ),
            ),
            rel=1e-9,
        )
        for doc_id, tokens in tokens_by_id.items()
    }


BASELINE_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score")


@pytest.mark.parametrize(("depth", "team_blocks"), [(4, 1024), (2, 2), (5, 3)])
def test_scores_match_sequential_reference(spark, monkeypatch, depth, team_blocks):
    monkeypatch.setattr(blocks, "TEAM_BLOCKS", team_blocks)
    rng = random.Random(depth)
    texts = [
        *(
            f" {random_text(rng, 15).title()}\n\n{random_text(rng, 9)}"
            for _ in range(24)
        ),
        *EDGE_CASE_TEXTS,
    ]
    train_ids = [doc_id for doc_id in range(len(texts)) if doc_id % 3]
    tree = ReferenceContextTree(depth)
    for doc_id in train_ids:
        tree.log10_probability(texts[doc_id], learn=True)

    scores_df = score_documents(
        make_dirty_documents_df(spark, texts),
        F.col("doc_id") % 3 != 0,
        depth,
        block_bytes=1000,
    )
    actual = collect_by_id(scores_df, "score", *BASELINE_COLUMNS)
    assert [actual[doc_id][0] for doc_id in range(len(texts))] == pytest.approx(
        list(map(tree.log10_probability, texts))
    )
    assert {
        doc_id: row[1:] for doc_id, row in actual.items()
    } == reference_unigram_scores(dict(enumerate(texts)), train_ids)


def test_untrained_model_scores_long_text_at_eight_bits_per_byte(spark):
    long_text = random_text(random.Random(1), 200_000)
    actual = collect_by_id(
        score_documents(make_documents_df(spark, [long_text, None]), F.lit(False)),
        "n_bytes",
        "bits_per_byte",
    )
    assert actual == {
        0: pytest.approx((len(long_text.encode()) + 2, 8)),
        1: pytest.approx((1, 8)),
    }


def test_scores_sample_corpus(spark, data_root):
    actual = collect_by_id(
        language_model_scores(spark, data_root / "sf0.001"),
        "held_out",
        "bits_per_byte",
        *BASELINE_COLUMNS,
    )
    train_ids = [doc_id for doc_id, row in actual.items() if not row[0]]
    assert {
        doc_id: row[2:] for doc_id, row in actual.items()
    } == reference_unigram_scores(read_sample_texts(data_root), train_ids)
    assert mean(row[1] for row in actual.values() if row[0]) < 3.5


def test_empty_input_returns_no_scores(spark):
    assert score_documents(make_documents_df(spark, []), F.lit(True)).collect() == []
