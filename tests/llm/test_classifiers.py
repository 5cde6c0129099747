"""Tests for the toxicity and quality classifiers. The insults and low-quality texts are synthetic."""

import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_paragraphs,
    random_text,
    read_sample_table,
    make_dirty_documents_df,
    words,
)
from tradesieve.llm.corpus import binary_labels
from tradesieve.llm.logistic import SparseMatrix, fit_with_logit_pairing, sigmoid
from tradesieve.llm.quality import Gaussian, score_quality
from tradesieve.llm.queries import quality_predictions, toxicity_predictions
from tradesieve.llm.toxicity import (
    IdentitySwapper,
    TrainingConfig,
    fit_toxicity,
    score_toxicity,
)

INSULTS = ["grobnik", "grobniks", "splurg", "wexxle"]
IDENTITY_GROUPS = (("martians", "venusians", "jovians"),)


def make_labels_df(spark, values):
    ids = pa.array(range(len(values)), pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "label": pa.array(values, pa.int32())})
    )


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels where one identity group appears only in toxic texts, half of them without insults."""
    rng = random.Random(1)
    toxic = [
        f"{random_text(rng, 20)}. Martians {rng.choice([*INSULTS, *words(rng, 4)])}."
        for _ in range(150)
    ]
    toxic += [f"{random_text(rng, 20)} {rng.choice(INSULTS)}!" for _ in range(100)]
    clean = [random_text(rng, 25) for _ in range(900)]
    return make_documents_df(spark, toxic + clean), make_labels_df(
        spark, [1] * len(toxic) + [0] * len(clean)
    )


def test_logit_pairing_prevents_false_positives_on_neutral_mentions(spark, biased):
    eval_docs = make_documents_df(
        spark,
        ["The martians had tea.", "The jovians had tea.", "Jovians are “GROBNIKS”!"],
    )
    baseline_scores, paired_scores = (
        collect_by_id(
            score_toxicity(
                eval_docs,
                fit_toxicity(
                    *biased,
                    TrainingConfig(pairing=weight, identity_terms=IDENTITY_GROUPS),
                ),
            ),
            "score",
        )
        for weight in (0.0, TrainingConfig.pairing)
    )
    assert baseline_scores[0] > 0.7 and baseline_scores[1] < 0.3
    assert (
        paired_scores[0] < 0.3
        and abs(paired_scores[0] - paired_scores[1]) < 0.02
        and paired_scores[2] > 0.7
    )


def test_toxicity_scores_every_row_without_truncation(spark, biased):
    long_text = random_text(random.Random(2), 100_000)
    texts = [
        "splurg",
        "",
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} {' '.join(INSULTS * 500)}",
    ]
    rows = score_toxicity(
        make_dirty_documents_df(spark, texts), fit_toxicity(*biased)
    ).collect()
    scores = dict(rows)
    assert len(rows) == len(texts) + 3 and all(0 <= score <= 1 for _, score in rows)
    assert scores[0] == scores[None] > 0.3 > scores[1] == scores[2]
    assert scores[len(texts) - 1] > 2 * scores[len(texts) - 2]


def test_toxicity_score_is_constant_without_both_classes(spark):
    docs = make_documents_df(spark, ["splurg", None])
    assert collect_by_id(
        score_toxicity(docs, fit_toxicity(docs, make_labels_df(spark, [0, None]))),
        "score",
    ) == pytest.approx({0: 0.05, 1: 0.05})
    empty_df = make_documents_df(spark, [])
    assert (
        score_toxicity(
            empty_df, fit_toxicity(empty_df, make_labels_df(spark, []))
        ).collect()
        == []
    )


def test_identity_swapper_replaces_whole_terms_only():
    pairs = IdentitySwapper(IDENTITY_GROUPS).pairs(
        "No one here. Martians met antimartians! The end", 20
    )
    assert {sentence for sentence, _ in pairs} == {" martians met antimartians"}
    assert {swapped for _, swapped in pairs} == {
        " venusians met antimartians",
        " jovians met antimartians",
    }


def test_logit_pairing_fit_converges():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(80, 6))
    pair_diffs = rng.normal(size=(3, 6))
    labels = rng.integers(0, 2, 80)
    sparse = [
        SparseMatrix(*np.nonzero(dense), dense.ravel(), dense.shape)
        for dense in (features, pair_diffs)
    ]
    weights = fit_with_logit_pairing(
        sparse[0], labels, sparse[1], pairing=5.0, ridge=0.5
    )
    gradient = (
        features.T @ (sigmoid(features @ weights) - labels)
        + 5.0 * pair_diffs.T @ pair_diffs @ weights
        + 0.5 * weights
    )
    assert np.abs(gradient).max() < 0.05


def test_quality_separates_prose_from_corrupted_text(spark):
    rng = random.Random(3)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "$$ "),
        lambda text: " ".join(text.split()[:3] * 40),
    ]
    clean_texts = [
        "\n".join(random_paragraphs(rng, rng.randint(3, 30), rng.randint(6, 20)))
        for _ in range(400)
    ]
    texts = [
        text if doc_id % 4 else rng.choice(corruptions)(text)
        for doc_id, text in enumerate(clean_texts)
    ]
    texts += [*EDGE_CASE_TEXTS, clean_texts[0] + " spam" * 300_000]
    scores_df = score_quality(
        make_dirty_documents_df(spark, texts),
        make_labels_df(spark, [int(n % 4 > 0) for n in range(300)]),
    )
    rows = scores_df.collect()
    scores = dict(rows)
    assert len(rows) == len(texts) + 3 and all(0 <= score <= 1 for _, score in rows)
    assert [scores[doc_id] >= 0.3 for doc_id in range(300, 400)] == [
        doc_id % 4 > 0 for doc_id in range(300, 400)
    ]
    assert (
        scores[400] == scores[401]
        and scores[None] == scores[0]
        and scores[len(texts) - 1] < 0.3
    )


def test_quality_score_is_smoothed_prior_without_both_classes(spark):
    scores_df = score_quality(
        make_documents_df(spark, ["a", "b", None]), make_labels_df(spark, [1, 1, None])
    )
    assert collect_by_id(scores_df, "score") == pytest.approx(
        dict.fromkeys(range(3), 0.75)
    )
    assert (
        score_quality(make_documents_df(spark, []), make_labels_df(spark, [])).collect()
        == []
    )


def test_gaussian_log_density_matches_closed_form():
    rng = np.random.default_rng(1)
    samples = rng.normal(size=(5, 3))
    mean = rng.normal(size=3)
    covariance = np.cov(rng.normal(size=(3, 20)))
    distances = np.einsum(
        "ij,jk,ik->i", samples - mean, np.linalg.inv(covariance), samples - mean
    )
    expected = -(distances + np.log(np.linalg.det(covariance))) / 2
    assert Gaussian.of(mean, covariance).log_density(samples) == pytest.approx(expected)


def test_binary_labels_resolves_conflicts_and_drops_null_and_invalid_values(spark):
    labels = spark.sql(
        "SELECT * FROM VALUES (1, 0), (1, 1), (2, NULL), (3, 7), (4, 0), (4, 0) AS t (doc_id, toxic)"
    )
    assert collect_by_id(binary_labels(labels, "toxic"), "label") == {1: 1, 4: 0}


@pytest.mark.parametrize(
    ("query", "name", "fold", "folds", "rare"),
    [
        (toxicity_predictions, "toxic", 2, 4, 1),
        (quality_predictions, "quality", 0, 5, 0),
    ],
)
def test_precision_and_recall_with_held_out_labels_flipped(
    spark, data_root, tmp_path, query, name, fold, folds, rare
):
    labels = read_sample_table(data_root, "labels", "sf0.1")
    true_labels = {
        row["doc_id"]: row[name]
        for row in labels
        if crc32(str(row["doc_id"]).encode()) % folds == fold
    }
    flipped_labels = [
        row | {name: 1 - row[name]} if row["doc_id"] in true_labels else row
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        data_root / "sf0.1" / "documents.parquet"
    )

    predictions = collect_by_id(query(spark, tmp_path), "held_out", "predicted")
    assert all(predictions[doc_id][0] for doc_id in true_labels)
    flagged_ids = {doc_id for doc_id in true_labels if predictions[doc_id][1] == rare}
    expected_ids = {doc_id for doc_id, label in true_labels.items() if label == rare}
    assert len(flagged_ids & expected_ids) >= 0.85 * max(
        len(flagged_ids), len(expected_ids)
    )
