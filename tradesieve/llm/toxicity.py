"""A toxicity classifier trained with counterfactual logit pairing to reduce identity-term bias.

In labelled data, some identity terms appear mostly in abusive text, so a naive classifier learns to flag
the terms themselves. To counter this, labelled sentences with an identity term are paired with copies that
substitute another, and training penalises the difference between their logits (Garg et al., "Counterfactual
fairness in text classification through robustness", 2019).

The model is a logistic regression on words and word prefixes. Spark selects the discriminative features
and builds the training rows. Scoring is one pass over the texts, without a shuffle.
"""

import random
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradesieve.llm.corpus import prepare_documents, text_or_empty
from tradesieve.llm.logistic import SparseMatrix, fit_with_logit_pairing, sigmoid
from tradesieve.llm.texts import GOLDEN_GAMMA, Spans, Texts
from tradesieve.llm.workers import with_memory_release
from tradesieve.session import ensure_min_partitions, materialize_as_parquet

# Lowercase identity terms. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "straight",
        "heterosexual",
        "homosexual",
        "transgender",
        "nonbinary",
    ),
    (
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "protestant",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "hispanic",
        "latino",
        "arab",
        "indigenous",
    ),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "japanese",
        "nigerian",
        "german",
        "french",
        "turkish",
    ),
    ("women", "men", "girls", "boys", "immigrants", "refugees", "citizens"),
    ("woman", "man", "girl", "boy", "immigrant", "refugee", "citizen"),
    ("deaf", "blind", "disabled", "autistic", "elderly", "young"),
    (
        "mujeres",
        "hombres",
        "musulmanes",
        "judíos",
        "cristianos",
        "inmigrantes",
        "homosexuales",
    ),
    ("femmes", "hommes", "musulmans", "juifs", "chrétiens", "immigrés", "homosexuels"),
    ("frauen", "männer", "muslime", "juden", "christen", "einwanderer", "homosexuelle"),
)

# Byte lengths of the word prefixes used as features, so that inflected forms share features.
_STEM_BYTES = (4, 5, 6, 7)

# A feature's evidence is its absolute log rate ratio minus this many standard errors, and must exceed the minimum.
_CONFIDENCE_Z_SCORE = 2.3
_MIN_EVIDENCE = 0.25

# If either class is missing, the score is the toxic rate smoothed with one pseudo-observation of this value.
_PRIOR_TOXICITY = 0.1

# The value of the constant feature. It is large so that the ridge penalty barely shrinks the intercept.
_INTERCEPT = 10.0
_FILTER_BITS = 20


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    Up to ``max_examples`` labelled documents are sampled by id hash and read in full. Each yields up to
    ``pairs_per_example`` counterfactual pairs. Together with ``max_features``, these bound the data collected
    to the driver. ``pairing`` weights the mean squared logit difference relative to the mean log loss.
    """

    max_examples: int = 20_000
    max_features: int = 4_096
    pairs_per_example: int = 4
    pairing: float = 1.0
    ridge: float = 1.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


def _find_word_spans(texts: Texts) -> Spans:
    """Find runs of letters and digits. Outside ASCII, only Latin-1 symbols and general punctuation are delimiters."""
    is_word_byte = (
        texts.between("a", "z") | texts.between("0", "9") | (texts.data >= 0x80)
    )
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        is_word_byte[
            np.add.outer(np.flatnonzero(texts.data == lead_byte), np.arange(length))
        ] = False
    return texts.runs(is_word_byte)


def _extract_features(
    texts: Texts, words: Spans
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each feature type, yield every word's key and a mask of the words that have that feature."""
    lengths = words.ends - words.starts
    yield texts.hashes(words.starts, words.ends), lengths > 0
    prefixes = texts.lanes(words.starts, lengths)
    for size in _STEM_BYTES:
        yield (prefixes & (256**size - 1)) * GOLDEN_GAMMA, lengths >= size


def _lowercase_slices(column: pa.Array) -> Iterator[tuple[slice, Texts]]:
    return Texts.of(pc.utf8_lower(column)).slices()


@dataclass(frozen=True)
class Vocabulary:
    """The selected feature ``keys`` in ascending order, and the ``evidence`` used to scale each feature."""

    keys: np.ndarray
    evidence: np.ndarray

    @cached_property
    def _may_hold(self) -> np.ndarray:
        """A membership prefilter indexed by a key's high bits, used to skip lookups that cannot match."""
        return (
            np.bincount(
                (self.keys >> (64 - _FILTER_BITS)).astype(np.int64),
                minlength=2**_FILTER_BITS,
            )
            > 0
        )

    def rows(self, column: pa.Array) -> SparseMatrix:
        """Vectorise each text into a sparse row, with sublinear term frequency and length normalisation."""
        num_features = len(self.keys)
        entries = [(np.zeros(0, np.int64), np.zeros(0))]
        for row_slice, texts in _lowercase_slices(column):
            words, indices = _find_word_spans(texts), []
            word_rows = words.rows
            for keys, has_feature in _extract_features(texts, words):
                candidates = np.flatnonzero(
                    self._may_hold[(keys >> (64 - _FILTER_BITS)).view(np.int64)]
                    & has_feature
                )
                columns = np.minimum(
                    np.searchsorted(self.keys, keys[candidates]), num_features - 1
                )
                indices.append(
                    (word_rows[candidates] * num_features + columns)[
                        self.keys[columns] == keys[candidates]
                    ]
                )
            indices, counts = np.unique(np.concatenate(indices), return_counts=True)
            values = (
                np.log1p(counts)
                * self.evidence[indices % num_features]
                / np.sqrt(1 + words.counts[indices // num_features] / 100)
            )
            entries.append((indices + row_slice.start * num_features, values))
        indices, values = map(np.concatenate, zip(*entries))
        return SparseMatrix(
            indices // num_features,
            indices % num_features,
            values,
            (len(column), num_features),
        )


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: Vocabulary
    weights: np.ndarray
    intercept: float

    def score(self) -> Column:
        """Return the probability that a row's ``text`` is toxic. Null is scored as an empty string."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    self.vocabulary.rows(texts).times(self.weights) + self.intercept
                )
            )

        return toxicity(F.make_valid_utf8(text_or_empty()))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count feature occurrences in the toxic and clean texts of each slice. A word counts once per text."""
    for batch in batches:
        labels = batch["label"].to_numpy()
        for row_slice, texts in _lowercase_slices(batch["text"]):
            words = _find_word_spans(texts)
            features, is_toxic = (
                list(_extract_features(texts, words)),
                labels[row_slice][words.rows] == 1,
            )
            is_first = np.zeros(len(is_toxic), bool)
            is_first[
                np.unique(
                    features[0][0] + words.rows.astype(np.uint64), return_index=True
                )[1]
            ] = True
            occurrences = [
                (keys[has_feature & is_first], is_toxic[has_feature & is_first])
                for keys, has_feature in features
            ]
            keys, toxic_mask = map(np.concatenate, zip(*occurrences))
            unique_keys, inverse, counts = np.unique(
                keys, return_inverse=True, return_counts=True
            )
            toxic_counts = np.bincount(inverse[toxic_mask], minlength=len(unique_keys))
            yield pa.record_batch(
                {
                    "key": unique_keys.view(np.int64),
                    "toxic": toxic_counts,
                    "clean": counts - toxic_counts,
                }
            )


def _select_vocabulary(
    sample: DataFrame, num_toxic: int, num_clean: int, size: int
) -> Vocabulary:
    toxic_count = F.sum("toxic") + 0.5
    clean_count = F.sum("clean") + 0.5
    log_rate_ratio = F.log(toxic_count / num_toxic) - F.log(clean_count / num_clean)
    evidence = F.abs(log_rate_ratio) - _CONFIDENCE_Z_SCORE * F.sqrt(
        1 / toxic_count + 1 / clean_count
    )
    top_features = (
        sample.mapInArrow(
            with_memory_release(_count_features), "key long, toxic long, clean long"
        )
        .groupBy("key")
        .agg(evidence.alias("evidence"))
        .filter(F.col("evidence") > _MIN_EVIDENCE)
        .orderBy(F.desc("evidence"), "key")
        .take(size)
    )
    keys = np.array([row.key for row in top_features], np.int64).view(np.uint64)
    return Vocabulary(
        np.sort(keys),
        np.array([row.evidence for row in top_features])[np.argsort(keys)],
    )


class IdentitySwapper:
    """Generates counterfactual sentences by replacing identity terms with others from the same category."""

    def __init__(self, term_groups: Sequence[Sequence[str]]):
        self._others = {
            term: [other for other in group if other != term]
            for group in term_groups
            for term in group
        }
        terms = "|".join(
            re.escape(term)
            for term, replacements in self._others.items()
            if replacements
        )
        self._pattern = re.compile(rf"\b(?:{terms or '(?!)'})\b")

    def pairs(self, text: str, num_pairs: int) -> list[tuple[str, str]]:
        """Deterministically sample ``num_pairs`` sentences with identity terms and pair each with a counterfactual."""
        text = text.lower()
        if self._others.keys().isdisjoint(re.findall(r"\w+", text)):
            return []
        sentences = [
            sentence
            for sentence in re.split(r"[.!?\n]+", text)
            if self._pattern.search(sentence)
        ]
        rng = random.Random(text)
        return [
            (
                sentence,
                self._pattern.sub(
                    lambda match: rng.choice(self._others[match[0]]), sentence
                ),
            )
            for sentence in (rng.choices(sentences, k=num_pairs) if sentences else [])
        ]


def _build_training_rows(
    sample: DataFrame, vocabulary: Vocabulary, config: TrainingConfig
) -> pa.Table:
    """Build a labelled sparse row per example and an unlabelled difference row per counterfactual pair."""
    swapper = IdentitySwapper(config.identity_terms)

    def to_record_batch(
        labels: pa.Array, rows: np.ndarray, columns: np.ndarray, values: np.ndarray
    ) -> pa.RecordBatch:
        offsets = np.searchsorted(rows, np.arange(len(labels) + 1)).astype(np.int32)
        list_arrays = (
            pa.ListArray.from_arrays(offsets, items)
            for items in (columns.astype(np.int32), values)
        )
        return pa.record_batch([labels, *list_arrays], ["label", "columns", "values"])

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            examples = vocabulary.rows(batch["text"])
            yield to_record_batch(
                batch["label"], examples.rows, examples.columns, examples.values
            )
            pairs = [
                pair
                for text in batch["text"]
                for pair in swapper.pairs(text.as_py(), config.pairs_per_example)
            ]
            pair_matrix = vocabulary.rows(
                pa.array([sentence for pair in pairs for sentence in pair], pa.string())
            )
            signed_values = np.where(
                pair_matrix.rows % 2, -pair_matrix.values, pair_matrix.values
            )
            yield to_record_batch(
                pa.nulls(len(pairs), pa.int32()),
                pair_matrix.rows // 2,
                pair_matrix.columns,
                signed_values,
            )

    return sample.mapInArrow(
        with_memory_release(vectorise),
        "label int, columns array<int>, values array<double>",
    ).toArrow()


def _to_sparse_matrix(
    rows: pa.Table, num_features: int, constant: float
) -> SparseMatrix:
    """Convert Arrow ``rows`` to a sparse matrix, appending an intercept column filled with ``constant``."""
    column_indices = rows["columns"].combine_chunks()
    row_indices = np.arange(len(rows))
    return SparseMatrix(
        np.append(
            np.repeat(row_indices, column_indices.value_lengths().to_numpy()),
            row_indices,
        ),
        np.append(
            column_indices.flatten().to_numpy(), np.full(len(rows), num_features)
        ),
        np.append(
            rows["values"].combine_chunks().flatten().to_numpy(),
            np.full(len(rows), constant),
        ),
        (len(rows), num_features + 1),
    )


def _sample_by_hash(examples: DataFrame, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` examples with the lowest id hashes. A loose prefilter keeps the sort small."""
    normalised_hash = F.xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = examples.filter(
        normalised_hash * examples.count() <= 2 * sample_size + 100
    )
    return candidates.orderBy(normalised_hash, "label").limit(sample_size)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on a bounded sample of the ``docs`` labelled 0 or 1 in ``labels``, which holds ``(doc_id, label)``.

    Rows with the same id count as one example, and rows with a null id are ignored. Unless both classes are
    present, the model predicts a constant score, which is 0.1 if there are no labels.
    """
    texts = prepare_documents(docs)
    examples = labels.select("doc_id", F.col("label").cast("int")).filter(
        "label IN (0, 1)"
    )
    sampled_labels = _sample_by_hash(
        examples.join(texts, "doc_id", "left_semi"), config.max_examples
    )
    labelled = texts.join(F.broadcast(sampled_labels), "doc_id").select(
        "label", F.make_valid_utf8("text").alias("text")
    )
    sample = ensure_min_partitions(materialize_as_parquet(labelled))
    num_toxic, num_examples = sample.agg(
        F.count_if(F.col("label") == 1), F.count("*")
    ).first()
    if num_toxic in (0, num_examples):
        base_rate = (num_toxic + _PRIOR_TOXICITY) / (num_examples + 1)
        return ToxicityModel(
            Vocabulary(np.zeros(0, np.uint64), np.zeros(0)),
            np.zeros(0),
            np.log(base_rate / (1 - base_rate)),
        )

    vocabulary = _select_vocabulary(
        sample, num_toxic, num_examples - num_toxic, config.max_features
    )
    rows = _build_training_rows(sample, vocabulary, config)
    num_features = len(vocabulary.keys)
    examples = rows.filter(rows["label"].is_valid())
    pair_diffs = rows.filter(rows["label"].is_null())
    weights = fit_with_logit_pairing(
        _to_sparse_matrix(examples, num_features, _INTERCEPT),
        examples["label"].to_numpy(),
        _to_sparse_matrix(pair_diffs, num_features, 0.0),
        config.pairing * len(examples) / max(len(pair_diffs), 1),
        config.ridge,
    )
    return ToxicityModel(vocabulary, weights[:-1], weights[-1] * _INTERCEPT)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score)`` for every row, based only on its full text.

    Null and empty texts score the same as fully out-of-vocabulary text. Rows with a null or duplicate id
    are scored like any other. Other columns are ignored, and empty input gives an empty result.
    """
    return ensure_min_partitions(docs.select("doc_id", "text")).select(
        "doc_id", model.score().alias("score")
    )
