"""Score documents by their likelihood under language models trained on the corpus itself.

Two models are fitted on all training documents: the ``context_tree`` model and a smoothed unigram
baseline. Both treat a text as its words followed by an end-of-text token. Neither model is broadcast;
each document block looks up only the values for its own words and byte n-grams.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradesieve.llm.blocks import BLOCK_BYTES, DocumentBlocks
from tradesieve.llm.context_tree import SPLIT_DEPTH, gram_probabilities
from tradesieve.llm.corpus import prepare_documents
from tradesieve.llm.texts import Spans, Texts, mix64, sizes_to_offsets
from tradesieve.operators.skew import join_skew_aware
from tradesieve.session import materialize_as_parquet

CONTEXT_BYTES = 4
MAX_CONTEXT_BYTES = 5

# This byte never occurs in valid UTF-8. It marks the end of a text and pads the context of its first bytes.
_BOUNDARY_BYTE = 0xFF
_END_TOKEN = 0

# An item's lowest bit tags its type: 0 for a word hash, 1 for an n-gram. N-gram keys add a hash in the high bits.
_GRAM_BITS = 8 * (MAX_CONTEXT_BYTES + 1) + 1

_SCORES_SCHEMA = "doc_id long, n_tokens long, n_known long, base_score double, n_bytes long, score double"


def _token_keys(texts: Texts, words: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded items for all words and end-of-text tokens, and the token count per text."""
    items = texts.hashes(words.starts, words.ends) >> 1 << 1
    return np.insert(items, np.cumsum(words.counts), _END_TOKEN), words.counts + 1


def _ngram_keys(
    texts: Texts, words: Spans, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded n-gram item for each byte, and the n-gram count per text.

    Texts are normalised to have one space after each word and a boundary byte at the end.
    """
    spaced = np.insert(
        np.where(texts.between("\t", "\r"), ord(" "), texts.data),
        texts.offsets[1:],
        ord(" "),
    )
    blank = spaced == ord(" ")
    sizes = np.diff(
        sizes_to_offsets(words.ends - words.starts + 1)[sizes_to_offsets(words.counts)]
    )
    pad_idx = np.concatenate(
        [np.zeros(depth, np.int64), np.repeat(np.cumsum(sizes), depth + 1)]
    )
    stream = np.append(
        np.insert(spaced[~(blank & np.roll(blank, 1))], pad_idx, _BOUNDARY_BYTE),
        np.zeros(8, np.uint8),
    )
    in_text = np.repeat(
        np.tile([True, False], len(sizes)),
        np.column_stack([sizes + 1, [depth] * len(sizes)]).ravel(),
    )
    byte_windows = np.ndarray(len(in_text), ">u8", stream, strides=(1,)).astype(
        np.uint64
    )[in_text]
    return (byte_windows >> (64 - 8 * (depth + 1)) << 1) | 1, sizes + 1


@dataclass(frozen=True)
class _Items:
    """The dictionary-encoded items of a block: distinct ``keys`` and their training ``counts``.

    For each slice of texts, ``tokens`` and ``grams`` hold the items' indices into ``keys`` and the item count
    per text.
    """

    keys: np.ndarray
    counts: np.ndarray
    tokens: list[tuple[np.ndarray, np.ndarray]]
    grams: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, docs: pa.Table, depth: int) -> "_Items":
        training = docs["training"].to_numpy()
        items = []
        layouts = []
        for rows, texts in Texts.of(docs["text"]).slices():
            texts, words = texts.lowered(), texts.words()
            for slice_items, lengths in (
                _token_keys(texts, words),
                _ngram_keys(texts, words, depth),
            ):
                items.append(slice_items)
                layouts.append((lengths, training[rows]))
        encoded = pa.chunked_array(items).dictionary_encode().chunks
        distinct = encoded[-1].dictionary.to_numpy()
        counts = np.zeros(len(distinct), np.int64)
        slices = []
        for chunk, (lengths, is_training) in zip(encoded, layouts, strict=True):
            indices = chunk.indices.to_numpy()
            counts += np.bincount(
                indices[np.repeat(is_training, lengths)], minlength=len(distinct)
            )
            slices.append((indices, lengths))
        keys = distinct | (mix64(distinct) >> _GRAM_BITS << _GRAM_BITS) * (distinct & 1)
        return cls(keys, counts, slices[0::2], slices[1::2])


def _sum_per_document(
    values: np.ndarray, slices: list[tuple[np.ndarray, np.ndarray]]
) -> Iterator[np.ndarray]:
    for indices, lengths in slices:
        yield np.add.reduceat(values[indices], sizes_to_offsets(lengths)[:-1])


def _score_block(
    docs: pa.Table, items: _Items, values: np.ndarray, smoothed_total: float
) -> pa.Table:
    """Score each document from ``values``: training counts for tokens and log probabilities for n-grams."""
    counts = np.maximum(values, 0)
    column_chunks = {
        "n_tokens": (lengths for _, lengths in items.tokens),
        "n_known": _sum_per_document((counts > 0).astype(np.int64), items.tokens),
        "base_score": _sum_per_document(
            np.log10((counts + 0.5) / smoothed_total), items.tokens
        ),
        "n_bytes": (lengths for _, lengths in items.grams),
        "score": _sum_per_document(values, items.grams),
    }
    columns = {
        name: np.concatenate(list(chunks)) for name, chunks in column_chunks.items()
    }
    return pa.table({"doc_id": docs["doc_id"], **columns})


def score_documents(
    docs: DataFrame,
    training: Column,
    context_bytes: int = CONTEXT_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the ``docs`` that match the ``training`` predicate, then score all documents.

    Words are split on ASCII whitespace, lowercased (A-Z only) and identified by a 63-bit hash. The result
    has these columns for each ``doc_id``:

    - ``score``: the context tree's log10 probability of the words, each followed by a space, and the
      end-of-text marker. ``n_bytes`` counts those bytes, and ``bits_per_byte`` is their mean code length.
    - ``base_score``: the sum of log10((c + 0.5) / (N + 0.5 (V + 1))) over the words and the end-of-text
      token, where c is the token's training count, N the number of training tokens and V the vocabulary size.
    - ``n_tokens``, ``n_known`` (tokens with c > 0) and ``train_tokens`` (N).

    A null, empty or blank text consists of only the end-of-text token. Long texts are not truncated. With
    no training data, every byte costs eight bits. Rows are deduplicated by ID, rows with a null ID are
    dropped, and other columns are ignored (see ``prepare_documents``). Empty input produces an empty result.
    """
    if not SPLIT_DEPTH <= context_bytes <= MAX_CONTEXT_BYTES:
        raise ValueError(
            f"the context must be from {SPLIT_DEPTH} to {MAX_CONTEXT_BYTES} bytes"
        )
    texts = prepare_documents(docs, training=training.eqNullSafe(True))
    blocks = DocumentBlocks(texts, partial(_Items.of, depth=context_bytes), block_bytes)
    lookup_requests = materialize_as_parquet(blocks.questions())
    is_ngram = F.col("item").bitwiseAND(1) == 1
    item = F.when(
        F.col("key").bitwiseAND(1) == 1, F.col("key").bitwiseAND(2**_GRAM_BITS - 1)
    ).otherwise(F.col("key"))
    partial_counts = materialize_as_parquet(
        blocks.tallies(lookup_requests).withColumn("item", item)
    )
    total_counts = partial_counts.groupBy("item").agg(F.sum("count").alias("count"))

    tokens = total_counts.filter(~is_ngram)
    train_tokens, vocab_size = tokens.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)
    ).first()
    ngrams = total_counts.filter(is_ngram).select(
        F.shiftright("item", 1).alias("gram"), "count"
    )
    values = (
        gram_probabilities(ngrams, context_bytes, blocks.count)
        .selectExpr("2 * gram + 1 AS item", "log10_probability AS value")
        .unionByName(tokens.selectExpr("item", "double(count) AS value"))
    )
    lookup_results = join_skew_aware(partial_counts, values, ["item"])
    score_block = partial(
        _score_block, smoothed_total=train_tokens + 0.5 * (vocab_size + 1)
    )
    return blocks.with_answers(
        lookup_requests, lookup_results, score_block, _SCORES_SCHEMA
    ).withColumns(
        {
            "train_tokens": F.lit(train_tokens).cast("long"),
            "bits_per_byte": -F.col("score") * math.log2(10) / F.col("n_bytes"),
        }
    )
