"""Score text quality with regularised quadratic discriminant analysis (Friedman, 1989).

Each class is modelled as a Gaussian over twelve document statistics. High-quality prose has low variance,
while low-quality text varies widely, which a linear decision boundary cannot capture. Moments are computed
from all labelled rows, and each text is scanned only once, to extract its statistics.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradesieve.llm.corpus import text_or_empty
from tradesieve.llm.logistic import sigmoid
from tradesieve.llm.texts import (
    GOLDEN_GAMMA,
    SLICE_ROWS,
    Texts,
    mix64,
    sizes_to_offsets,
    ranks_within_groups,
    run_start_mask,
)
from tradesieve.session import ensure_min_partitions, materialize_as_parquet

STATISTICS = (
    "words",
    "word_length",
    "capitals",
    "symbols",
    "digits",
    "sentence_marks",
    "line_breaks",
    "short_words",
    "words_ending_in_symbols",
    "stutters",
    "repeated_words",
    "repeated_trigrams",
)

# Weights for shrinking each class covariance towards the pooled covariance, and then towards a diagonal target.
POOLING = 0.2
SHRINKAGE = 0.05

# The quadratic discriminant is unreliable far from both classes, so each statistic is clipped to the range
# spanning this many standard deviations around the class means.
_TRUSTED_DEVIATIONS = 4

# Smooth ratios with a pseudocount of plain words so that very short texts do not produce extreme values.
_PRIOR_WORDS = 10
_PRIOR_WORD_BYTES = 6

_PLAIN, _CAPITAL, _DIGIT, _SENTENCE_MARK, _LINE_BREAK, _SYMBOL = range(6)


def _classify_byte(byte: int) -> int:
    character = chr(byte)
    if byte >= 0x80 or character.islower() or character in " \t\r'\"()-":
        return _PLAIN
    if character.isalnum():
        return _DIGIT if character.isdigit() else _CAPITAL
    return (
        _SENTENCE_MARK
        if character in ".,;:?"
        else _LINE_BREAK if character == "\n" else _SYMBOL
    )


_BYTE_CLASSES = np.array([_classify_byte(byte) for byte in range(256)], np.uint8)


def _count_duplicates(hashes: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """Count the duplicate ``hashes`` within each row, excluding the first occurrence of each value."""
    row_bits = (SLICE_ROWS - 1).bit_length()
    keys = np.sort((hashes << row_bits) | rows.astype(np.uint64))
    return np.bincount(
        (keys[~run_start_mask(keys)] & (2**row_bits - 1)).astype(np.int64),
        minlength=n_rows,
    )


def _compute_statistics(texts: Texts) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text, log-transforming counts and arcsine-square-root-transforming ratios."""
    words = texts.words()
    byte_classes = _BYTE_CLASSES[texts.data]
    rows = words.rows
    positions = ranks_within_groups(words.counts)
    lengths = words.ends - words.starts
    hashes = texts.lowered().hashes(words.starts, words.ends)
    trigrams = mix64(
        (np.roll(hashes, 2) * GOLDEN_GAMMA + np.roll(hashes, 1)) * GOLDEN_GAMMA + hashes
    )

    def count_bytes(byte_class: int) -> np.ndarray:
        return np.diff(
            np.searchsorted(np.flatnonzero(byte_classes == byte_class), texts.offsets)
        )

    def sum_over_words(values: np.ndarray) -> np.ndarray:
        return np.diff(sizes_to_offsets(values)[sizes_to_offsets(words.counts)])

    word_count = words.counts + _PRIOR_WORDS
    byte_count = texts.sizes + _PRIOR_WORDS * _PRIOR_WORD_BYTES
    byte_features = [
        count_bytes(byte_class)
        for byte_class in (_CAPITAL, _SYMBOL, _DIGIT, _SENTENCE_MARK, _LINE_BREAK)
    ]
    word_features = [
        sum_over_words(lengths <= 3),
        sum_over_words(byte_classes[words.ends - 1] == _SYMBOL),
        sum_over_words((hashes == np.roll(hashes, 1)) & (positions > 0)),
        _count_duplicates(hashes, rows, len(texts)),
        _count_duplicates(trigrams[positions > 1], rows[positions > 1], len(texts)),
    ]
    mean_length = (
        sum_over_words(lengths) + _PRIOR_WORDS * _PRIOR_WORD_BYTES
    ) / word_count
    ratios = np.concatenate([byte_features / byte_count, word_features / word_count])
    return np.column_stack(
        [np.log(word_count), np.log(mean_length), *np.arcsin(np.sqrt(ratios))]
    )


def _to_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, statistics)`` for each row, with the transformed ``STATISTICS`` of its full text."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in Texts.of(batch["text"]).slices():
                offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(STATISTICS)
                values = pa.ListArray.from_arrays(
                    offsets, _compute_statistics(texts).ravel()
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][rows], "statistics": values}
                )

    texts = ensure_min_partitions(
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    )
    return texts.mapInArrow(extract_features, "doc_id long, statistics array<double>")


def _class_moments(labelled: DataFrame) -> np.ndarray:
    """Compute the moment matrix for labels 0 and 1: the sum of x x^T, where x = [1, *statistics]."""
    size = len(STATISTICS) + 1

    def sum_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, size, size))
        for batch in batches:
            features, labels = (
                np.insert(_to_matrix(batch["statistics"]), 0, 1.0, axis=1),
                batch["label"].to_numpy(),
            )
            sums += [
                features[labels == label].T @ features[labels == label]
                for label in (0, 1)
            ]
        yield pa.record_batch({"cell": np.arange(sums.size), "part": sums.ravel()})

    partial_sums = labelled.select("label", "statistics").mapInArrow(
        sum_partition_moments, "cell long, part double"
    )
    moments = np.zeros(2 * size * size)
    for cell, total in partial_sums.groupBy("cell").sum("part").collect():
        moments[cell] = total
    return moments.reshape(2, size, size)


def _mean_and_scatter(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] - moments[0, 0] * np.outer(mean, mean)


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian.

    Stores the inverse Cholesky factor of the covariance, so evaluating the density takes one matrix product.
    """

    mean: np.ndarray
    inverse_factor: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density of each row, up to an additive constant shared by all classes."""
        mahalanobis_sq = np.square((features - self.mean) @ self.inverse_factor.T).sum(
            axis=1
        )
        return np.log(np.diag(self.inverse_factor)).sum() - mahalanobis_sq / 2


@dataclass(frozen=True)
class QualityModel:
    """A quality classifier with the prior log odds of label 1. ``classes`` is empty unless both labels were seen."""

    prior_log_odds: float
    classes: tuple[Gaussian, ...] = ()
    trusted_range: tuple[np.ndarray, ...] = ()

    @classmethod
    def fit(
        cls, labelled: DataFrame, pooling: float = POOLING, shrinkage: float = SHRINKAGE
    ) -> "QualityModel":
        """Fit on all ``(label, statistics)`` rows. The diagonal shrinkage target holds each statistic's variance."""
        moments = _class_moments(labelled)
        counts = moments[:, 0, 0]
        prior_log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
        if not counts.all():
            return cls(prior_log_odds)
        means, scatters = zip(*map(_mean_and_scatter, moments))
        pooled = sum(scatters) / counts.sum()
        shrinkage_target = np.diag(
            np.diag(_mean_and_scatter(moments.sum(axis=0))[1]) / counts.sum() + 1e-6
        )
        blended = (
            (1 - pooling) * scatter / count + pooling * pooled
            for scatter, count in zip(scatters, counts)
        )
        covariances = (
            (1 - shrinkage) * covariance + shrinkage * shrinkage_target
            for covariance in blended
        )
        margin = _TRUSTED_DEVIATIONS * np.sqrt(
            np.abs(np.diagonal(scatters, axis1=1, axis2=2)) / counts[:, None]
        )
        clip_bounds = (means - margin).min(axis=0), (means + margin).max(axis=0)
        return cls(
            prior_log_odds, tuple(map(Gaussian.of, means, covariances)), clip_bounds
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of ``features``."""
        log_odds = np.full(len(features), self.prior_log_odds)
        if self.classes:
            features = np.clip(features, *self.trusted_range)
            log_odds += self.classes[1].log_density(features) - self.classes[
                0
            ].log_density(features)
        return sigmoid(log_odds)

    def score(self, statistics: DataFrame) -> DataFrame:
        """Score the output of :func:`document_statistics`, returning ``(doc_id, score)``."""

        @F.arrow_udf("double")
        def predict_probability(values: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(_to_matrix(values)))

        return statistics.select(
            "doc_id", predict_probability("statistics").alias("score")
        )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    pooling: float = POOLING,
    shrinkage: float = SHRINKAGE,
) -> DataFrame:
    """Train on the ``(doc_id, label)`` rows in ``labels`` and return ``(doc_id, score)`` for each row of ``docs``.

    The score is the probability of label 1 and depends only on the text. Null texts are treated as empty,
    and long texts are not truncated. Rows with a null or duplicate ID are scored normally. If fewer than
    two classes are present, every score is the prior probability of label 1 with add-one smoothing. Other
    columns are ignored. Empty input produces an empty result.
    """
    statistics = materialize_as_parquet(document_statistics(docs))
    labelled = statistics.join(
        labels.select("doc_id", "label").filter("label IN (0, 1)"), "doc_id"
    )
    return QualityModel.fit(labelled, pooling, shrinkage).score(statistics)
