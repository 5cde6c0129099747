"""Look up corpus-wide statistics for each document's keys without creating a row per occurrence.

There are hundreds of shingles, words or byte contexts per document. Documents are therefore hash-partitioned
into *blocks* of bounded size, and each block looks up each of its distinct 64-bit keys once. Lookup requests
(``questions``) are shuffled as packed arrays to key-range shards (the ``desk`` column), and the responses
are shuffled back in the same format.

A block requests a key once regardless of its frequency, and a shard serves at most ``TEAM_BLOCKS`` blocks,
so a shard holds about as much data as a block. A larger corpus is split into several block groups, each
with its own shards, and their partial counts are merged by a regular aggregation.
"""

import math
from collections.abc import Callable
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tradesieve.llm.texts import sizes_to_offsets, run_start_mask
from tradesieve.llm.workers import release_memory_and_return
from tradesieve.operators.skew import annotate, get_salt_bucket_count
from tradesieve.session import materialize_as_parquet

BLOCK_BYTES = 8 * 1024 * 1024
TEAM_BLOCKS = 1024

# A small corpus gets smaller blocks, down to this size, so that it still uses all cores.
_SMALLEST_BLOCK_BYTES = 512 * 1024
_ROW_BYTES = 64


class KeyCounts(Protocol):
    """A block's unsigned 64-bit ``keys``, uniformly distributed in their high bits, and their ``counts`` in it."""

    keys: np.ndarray
    counts: np.ndarray


def _encode_byte_planes(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Byte-shuffle each slice of 8-byte ``values`` (all first bytes, then all second, etc.) to compress better."""
    planes = values.view(np.uint8).reshape(-1, 8).T
    return pa.array(
        [planes[:, start:stop].tobytes() for start, stop in zip(offsets, offsets[1:])],
        pa.binary(),
    )


def _decode_byte_planes(
    column: pa.ChunkedArray, kind: type
) -> tuple[np.ndarray, np.ndarray]:
    segments = [
        np.frombuffer(segment.as_buffer(), np.uint8).reshape(8, -1)
        for segment in column
    ]
    planes = np.concatenate([np.zeros((8, 0), np.uint8), *segments], axis=1)
    return np.ascontiguousarray(planes.T).view(kind).ravel(), sizes_to_offsets(
        [part.shape[1] for part in segments]
    )


def _aggregate_counts(
    questions: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sum a shard's counts by key. Return the distinct keys, totals, inverse indices and request offsets."""
    keys, offsets = _decode_byte_planes(questions["keys"], np.uint64)
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return (
        unique_keys,
        np.bincount(inverse, _decode_byte_planes(questions["counts"], np.int64)[0]),
        inverse,
        offsets,
    )


def _aggregate_counts_table(questions: pa.Table) -> pa.Table:
    keys, totals, _, _ = _aggregate_counts(questions)
    shard_ids = pa.repeat(questions["desk"][0], len(keys))
    return pa.table(
        {
            "desk": shard_ids,
            "key": keys.view(np.int64),
            "count": totals.astype(np.int64),
        }
    )


def _build_responses(
    questions: pa.Table, values: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    return questions.select(["block", "desk"]).append_column(
        "values", _encode_byte_planes(values, offsets)
    )


def _lookup_totals(questions: pa.Table) -> pa.Table:
    _, totals, inverse, offsets = _aggregate_counts(questions)
    return _build_responses(questions, totals[inverse], offsets)


def _lookup_values(questions: pa.Table, answers: pa.Table) -> pa.Table:
    keys, offsets = _decode_byte_planes(questions["keys"], np.int64)
    answers = answers.sort_by("key")
    return _build_responses(
        questions,
        answers["value"].to_numpy()[np.searchsorted(answers["key"].to_numpy(), keys)],
        offsets,
    )


_QUESTION = "block int, desk int, keys binary, counts binary"
_REPLY = "block int, desk int, values binary"


class DocumentBlocks:
    """Partitions ``texts`` into blocks by ``doc_id``; ``count_keys`` counts the keys in a block's Arrow table.

    Block assignment depends only on the document id, so any step can be recomputed after an executor is lost.
    """

    def __init__(
        self,
        texts: DataFrame,
        count_keys: Callable[[pa.Table], KeyCounts],
        block_bytes: int = BLOCK_BYTES,
    ):
        self.total_bytes = (
            texts.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 1
        )
        min_blocks = min(
            get_salt_bucket_count(texts),
            math.ceil(self.total_bytes / _SMALLEST_BLOCK_BYTES),
        )
        self.count = max(math.ceil(self.total_bytes / block_bytes), min_blocks)
        self._team_size = min(self.count, TEAM_BLOCKS)
        self._census = count_keys
        block_id = F.pmod(F.xxhash64("doc_id"), self.count).cast("int")
        self._blocks = self.grouped(texts.withColumn("block", block_id), "block")

    def grouped(self, df: DataFrame, number: str) -> GroupedData:
        """Group ``df`` by the zero-based id column ``number``, spreading the groups evenly across partitions."""
        return df.repartitionById(
            min(self.count, get_salt_bucket_count(df)), number
        ).groupBy(number)

    def questions(self, key_bits: int = 64) -> DataFrame:
        """Build one lookup request per block and shard, with keys truncated to their top ``key_bits`` bits."""
        count_keys = self._census
        group_size = self._team_size

        def build_requests(block: pa.Table) -> pa.Table:
            key_counts = count_keys(block)
            order = np.argsort(key_counts.keys, kind="stable")
            keys = key_counts.keys[order] >> (64 - key_bits) << (64 - key_bits)
            range_ids = ((keys >> 32) * group_size >> 32).astype(np.int32)
            range_starts = np.flatnonzero(run_start_mask(range_ids))
            offsets = np.append(range_starts, len(keys))
            block_id = block["block"][0]
            return pa.table(
                {
                    "block": pa.repeat(block_id, len(range_starts)),
                    "desk": block_id.as_py() // group_size * group_size
                    + range_ids[range_starts],
                    "keys": _encode_byte_planes(keys, offsets),
                    "counts": _encode_byte_planes(
                        key_counts.counts[order].astype(np.int64), offsets
                    ),
                }
            )

        return self._blocks.applyInArrow(
            lambda block: release_memory_and_return(build_requests(block)), _QUESTION
        )

    def tallies(self, questions: DataFrame) -> DataFrame:
        """Aggregate lookup requests into one ``(desk, key, count)`` row per shard and key."""
        return self.grouped(questions, "desk").applyInArrow(
            _aggregate_counts_table, "desk int, key long, count long"
        )

    def with_answers(
        self, questions: DataFrame, answers: DataFrame, finalize: Callable, schema: str
    ) -> DataFrame:
        """Look up each block's keys in ``answers`` and return the rows of ``finalize(block, key_counts, values)``.

        ``answers`` must have a ``(desk, key, value)`` row for every row returned by ``tallies``.
        """
        answers = answers.select("desk", "key", F.col("value").cast("double"))
        shards = self.grouped(questions, "desk").cogroup(self.grouped(answers, "desk"))
        return self._finish(
            shards.applyInArrow(_lookup_values, _REPLY), finalize, schema
        )

    def with_corpus_counts(self, finalize: Callable, schema: str) -> DataFrame:
        """Return the rows of ``finalize(block, key_counts, counts)``, where ``counts`` are corpus-wide key counts.

        Keys are truncated to a width based on the corpus size. Fewer than one in 500 then collide with
        another key, so a count may be overestimated, but is never underestimated and is the same in every block.
        """
        requests_df = self.questions(min(64, self.total_bytes.bit_length() + 9))
        if self.count == self._team_size:
            responses_df = self.grouped(requests_df, "desk").applyInArrow(
                _lookup_totals, _REPLY
            )
            return self._finish(responses_df, finalize, schema)
        requests_df = materialize_as_parquet(requests_df)
        totals_df = annotate(
            materialize_as_parquet(self.tallies(requests_df)),
            ["key"],
            value=F.sum("count"),
        )
        return self.with_answers(requests_df, totals_df, finalize, schema)

    def _finish(
        self, responses_df: DataFrame, finalize: Callable, schema: str
    ) -> DataFrame:
        count_keys = self._census

        def apply_responses(block: pa.Table, responses: pa.Table) -> pa.Table:
            key_counts = count_keys(block)
            values = np.empty(len(key_counts.keys))
            values[np.argsort(key_counts.keys, kind="stable")] = _decode_byte_planes(
                responses.sort_by("desk")["values"], np.float64
            )[0]
            return finalize(block, key_counts, values)

        cogrouped = self._blocks.cogroup(self.grouped(responses_df, "block"))
        return cogrouped.applyInArrow(
            lambda block, responses: release_memory_and_return(
                apply_responses(block, responses)
            ),
            schema,
        )
