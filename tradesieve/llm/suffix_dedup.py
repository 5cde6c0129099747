"""Remove long duplicate substrings using a distributed sparse suffix array.

Follows the criterion of Lee et al., "Deduplicating training data makes language models better" (2022). The
result is exact, although only about one suffix in 140 is sorted:

1. Each window selects its minimizer: the suffix whose fixed-length *prefix* has the smallest hash. Identical
   windows select the same minimizer, so the selected suffixes are enough to find every duplicate. Each suffix
   carries its *context*: the bytes covered by the windows that selected it.
2. A suffix whose prefix is unique in the corpus cannot be part of a duplicate and is dropped before the shuffle.
3. The remaining suffixes are range-partitioned into buckets by prefix, using sampled boundaries. Each bucket
   is sorted by multikey quicksort, and adjacent suffixes are compared to find duplicate windows.
4. Suffixes at both ends of each bucket are compared across bucket boundaries. Boundaries can fall between
   equal prefixes, which avoids skew: a passage in a third of all documents is still spread over many buckets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradesieve.llm.blocks import BLOCK_BYTES, DocumentBlocks
from tradesieve.llm.corpus import join_on_id, prepare_documents
from tradesieve.llm.suffix_sort import SuffixArray
from tradesieve.llm.texts import Texts, run_start_mask
from tradesieve.operators.skew import annotate, get_salt_bucket_count
from tradesieve.session import materialize_as_parquet

WINDOW_BYTES = 400
BUCKET_SUFFIXES = 32_768

# Maximum number of sort tasks per shuffle partition configured for the session.
_TASKS_PER_PARTITION = 4

_SUFFIX_SCHEMA = "doc_id long, position long, before long, context binary"
_SPAN_SCHEMA = "doc_id long, start long, end long"


def _prefix_length(window: int) -> int:
    """Return the largest power of two that fits in a third of ``window``, with a minimum of 1.

    Longer prefixes produce fewer chance matches but cause more suffixes to be selected.
    """
    return 1 << (max(1, window // 3).bit_length() - 1)


def _minimizer_positions(data: np.ndarray, window: int) -> np.ndarray:
    """Return the position of the minimum-hash prefix in each sliding window of ``data``, taking the leftmost on ties."""
    prefix_length = _prefix_length(window)
    hashes, width = data.astype(np.uint32), 1
    while width < prefix_length:
        hashes = hashes[:-width] * np.uint32(0x85EBCA6B) + hashes[width:]
        hashes = (hashes ^ (hashes >> 15)) * np.uint32(0xC2B2AE35)
        width *= 2
    minima = (hashes.astype(np.int64) << 31) | np.arange(len(hashes))
    width = 1
    while step := min(width, window - prefix_length + 1 - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    return minima & (2**31 - 1)


def _select_suffixes(texts: Texts, window: int) -> np.ndarray:
    """Return the selected suffixes as four rows: position, context start, context end and periodic region end (or 0).

    In text with a short period, every period selects a suffix with the same context. Only the first is
    kept, and it records where the periodic region ends.
    """
    counts = np.maximum(texts.sizes - window + 1, 0)
    in_bounds = np.repeat(
        np.tile([True, False], len(texts)),
        np.column_stack([counts, texts.sizes - counts]).ravel(),
    )
    windows = np.flatnonzero(in_bounds)
    minimizers = _minimizer_positions(texts.data, window)[windows]
    is_first = run_start_mask(minimizers)
    positions = minimizers[is_first]
    starts = windows[is_first]
    ends = windows[np.roll(is_first, -1)] + window

    periodic_ends = np.zeros_like(positions)
    keep_mask = np.ones(len(positions), bool)
    text_numbers = np.searchsorted(texts.offsets, positions, "right")
    run_starts = np.flatnonzero(
        run_start_mask(text_numbers, positions - starts, ends - starts)
    )
    run_ends = np.append(run_starts, len(positions))[1:] - 1
    for first, last in zip(
        run_starts[run_ends > run_starts], run_ends[run_ends > run_starts]
    ):
        region = texts.data[starts[first] : ends[last]]
        period = starts[first + 1] - starts[first]
        if np.array_equal(region[period:], region[:-period]):
            periodic_ends[first], keep_mask[first + 1 : last + 1] = ends[last], False
    return np.stack([positions, starts, ends, periodic_ends])[:, keep_mask]


@dataclass(frozen=True)
class _Picked:
    """The selected suffixes of a block, stored as offsets into ``texts``, with their prefix hashes as ``keys``."""

    texts: Texts
    places: np.ndarray
    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, docs: pa.Table, window: int) -> "_Picked":
        texts = Texts.of(docs["text"])
        suffix_offsets = []
        keys = []
        for rows, text_slice in texts.slices():
            selected = _select_suffixes(text_slice, window)
            keys.append(
                text_slice.hashes(selected[0], selected[0] + _prefix_length(window))
            )
            selected[:3] += texts.offsets[rows.start]
            selected[3] += texts.offsets[rows.start] * (selected[3] > 0)
            suffix_offsets.append(selected)
        suffix_offsets = np.concatenate(suffix_offsets, axis=1)
        return cls(
            texts, suffix_offsets, np.concatenate(keys), 1 + (suffix_offsets[3] > 0)
        )


def _filter_repeated_prefixes(
    docs: pa.Table, picked: _Picked, occurrences: np.ndarray
) -> pa.Table:
    positions, starts, ends, periodic_ends = picked.places[:, occurrences > 1]
    rows = np.searchsorted(picked.texts.offsets, positions, "right") - 1
    doc_offsets = picked.texts.offsets[rows]
    data = picked.texts.data.tobytes()
    return pa.table(
        {
            "doc_id": docs["doc_id"].take(rows),
            "position": positions - doc_offsets,
            "before": positions - starts,
            "context": pa.array(
                [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
                pa.binary(),
            ),
            "periodic_end": pa.array(
                periodic_ends - doc_offsets, mask=periodic_ends == 0
            ),
        }
    )


def _sorted(suffixes: pa.Table, window: int) -> SuffixArray:
    return SuffixArray(
        Texts.of(suffixes["context"]),
        suffixes["before"].to_numpy(),
        _prefix_length(window),
    )


def _build_span_table(
    suffixes: pa.Table, suffix_array: SuffixArray, window: int
) -> pa.Table:
    rows, before, after = suffix_array.repeated_windows(window)
    positions = suffixes["position"].to_numpy()[rows]
    return pa.table(
        {
            "doc_id": suffixes["doc_id"].take(rows),
            "start": positions - before,
            "end": positions + after,
        }
    )


def _sort_bucket(suffixes: pa.Table, window: int) -> pa.Table:
    """Return a bucket's duplicate spans, followed by one suffix per distinct context in its first and last runs."""
    suffix_array = _sorted(suffixes, window)
    boundary_suffixes = suffixes.take(
        suffix_array.order[np.isin(suffix_array.runs, suffix_array.runs[[0, -1]])]
    )
    indexed = boundary_suffixes.append_column(
        "row", pa.array(np.arange(len(boundary_suffixes)))
    )
    distinct = boundary_suffixes.take(
        indexed.group_by(["before", "context"]).aggregate([("row", "min")])["row_min"]
    )
    return pa.concat_tables(
        [_build_span_table(suffixes, suffix_array, window), distinct],
        promote_options="default",
    )


def _sort_buckets(
    batches: Iterator[pa.RecordBatch], window: int, full_at: float
) -> Iterator[pa.RecordBatch]:
    bucket = []
    for batch in batches:
        bucket.append(batch)
        if sum(map(len, bucket)) >= full_at:
            yield from _sort_bucket(pa.Table.from_batches(bucket), window).to_batches()
            bucket = []
    if bucket:
        yield from _sort_bucket(pa.Table.from_batches(bucket), window).to_batches()


def _prefix_column(window: int) -> Column:
    return F.substring("context", F.col("before") + 1, _prefix_length(window))


def _find_spans_within_buckets(
    suffixes: DataFrame, window: int, bucket_suffixes: int
) -> DataFrame:
    """Range-partition the suffixes into buckets and apply :func:`_sort_bucket` to each.

    If the bucket count exceeds the task limit, each task sorts a larger partition by prefix and splits it
    into buckets locally.
    """
    parallelism = suffixes.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(math.ceil(suffixes.count() / bucket_suffixes), parallelism)
    n_tasks = min(n_buckets, _TASKS_PER_PARTITION * get_salt_bucket_count(suffixes))
    partitioned = suffixes.repartitionByRange(
        n_tasks, _prefix_column(window), "doc_id", "position"
    )
    full_at = math.inf
    if n_tasks < n_buckets:
        partitioned = partitioned.sortWithinPartitions(_prefix_column(window))
        full_at = bucket_suffixes
    schema = f"{_SPAN_SCHEMA}, position long, before long, context binary"
    return partitioned.mapInArrow(
        partial(_sort_buckets, window=window, full_at=full_at), schema
    )


def _find_spans_across_buckets(
    boundary_suffixes: DataFrame, window: int, bucket_suffixes: int
) -> DataFrame:
    """Find duplicate spans in runs of equal prefixes that may cross a bucket boundary.

    Runs that fit in one bucket are regrouped and sorted. Larger runs are exploded into windows, which are
    matched by SHA-256 digest.
    """

    def find_spans(run: pa.Table) -> pa.Table:
        return _build_span_table(run, _sorted(run, window), window)

    runs = annotate(
        boundary_suffixes.withColumn("lead", _prefix_column(window)),
        ["lead"],
        members=F.count("*"),
    )
    small_run_spans = (
        runs.filter(F.col("members").between(2, bucket_suffixes))
        .groupBy("lead")
        .applyInArrow(find_spans, _SPAN_SCHEMA)
    )
    windows = (
        runs.filter(F.col("members") > bucket_suffixes)
        .withColumn(
            "skipped", F.explode(F.sequence(F.lit(0), F.length("context") - window))
        )
        .select(
            "doc_id",
            F.expr("position - before + skipped").alias("start"),
            F.unhex(
                F.sha2(F.substring("context", F.col("skipped") + 1, window), 256)
            ).alias("digest"),
        )
    )
    duplicates = annotate(
        materialize_as_parquet(windows), ["digest"], alike=F.count("*")
    ).filter("alike > 1")
    return small_run_spans.unionByName(
        duplicates.select("doc_id", "start", (F.col("start") + window).alias("end"))
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans, returning ``(doc_id, spans)`` with the spans sorted."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("stretch", F.count_if("after_gap").over(doc_window))
        .groupBy("doc_id", "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _find_duplicate_spans(
    texts: DataFrame, window: int, bucket_suffixes: int, block_bytes: int
) -> DataFrame:
    blocks = DocumentBlocks(texts, partial(_Picked.of, window=window), block_bytes)
    suffixes = materialize_as_parquet(
        blocks.with_corpus_counts(
            _filter_repeated_prefixes, f"{_SUFFIX_SCHEMA}, periodic_end long"
        )
    )
    periodic_spans = suffixes.filter("periodic_end > 0").selectExpr(
        "doc_id", "position - before AS start", "periodic_end AS end"
    )

    bucket_results = materialize_as_parquet(
        _find_spans_within_buckets(
            suffixes.drop("periodic_end"), window, bucket_suffixes
        )
    )
    bucket_spans = bucket_results.filter("start IS NOT NULL").select(
        "doc_id", "start", "end"
    )
    boundary_spans = _find_spans_across_buckets(
        bucket_results.filter("start IS NULL").drop("start", "end"),
        window,
        bucket_suffixes,
    )
    return _merge_spans(
        bucket_spans.unionByName(boundary_spans).unionByName(periodic_spans)
    )


def _remove_byte_spans(data: Column, spans: Column) -> Column:
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    stops = F.concat(spans["start"], F.array(F.length(data)))
    segments = F.zip_with(
        starts, stops, lambda start, stop: F.substring(data, start + 1, stop - start)
    )
    # concat_ws requires an array of strings. The casts preserve the bytes, even if a UTF-8 character was split.
    return F.concat_ws("", segments.cast("array<string>")).cast("binary")


def remove_repeated_substrings(
    docs: DataFrame,
    window_bytes: int = WINDOW_BYTES,
    bucket_suffixes: int = BUCKET_SUFFIXES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove duplicate substrings and return ``(doc_id, n_bytes, spans, kept)`` for each document.

    A byte of the UTF-8 text is removed if it is part of a substring of ``window_bytes`` bytes that also
    occurs elsewhere, including in the same document. All occurrences are removed, even overlapping ones,
    and substrings never cross document boundaries. ``spans`` holds the maximal removed ranges
    ``[start, end)``. ``kept`` holds the remaining text as binary, since a removal can split a character.
    ``bucket_suffixes`` and ``block_bytes`` control task size and do not affect the result.

    Null texts are treated as empty, and long texts are not truncated. Rows are deduplicated by ID, rows
    with a null ID are dropped, and other columns are ignored (see ``prepare_documents``). Empty input
    produces an empty result.
    """
    if window_bytes < 1:
        raise ValueError("a window needs at least one byte")
    texts = prepare_documents(docs)
    spans = _find_duplicate_spans(texts, window_bytes, bucket_suffixes, block_bytes)
    data_col = F.col("data")
    spans_col = F.col("spans")
    return join_on_id(
        texts.select("doc_id", F.col("text").cast("binary").alias("data")),
        spans,
        "left",
    ).select(
        "doc_id",
        F.length(data_col).cast("long").alias("n_bytes"),
        F.coalesce(spans_col, F.array()).alias("spans"),
        F.when(spans_col.isNull(), data_col)
        .otherwise(_remove_byte_spans(data_col, spans_col))
        .alias("kept"),
    )
