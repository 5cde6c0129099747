"""Represent a text column as one UTF-8 byte array, so tasks can use vectorised numpy operations instead of row loops."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

# Intermediate arrays take tens of bytes per byte of text. Slicing keeps them small enough for the CPU cache.
SLICE_BYTES = 512 * 1024
SLICE_ROWS = 4096

# 2^64 divided by the golden ratio: an odd multiplier that spreads consecutive numbers evenly.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_LANE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive groups of the given ``sizes``, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranks_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within consecutive groups of the given ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous one in any of the ``columns``."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes`` total at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per slice of ``data`` between consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


@dataclass(frozen=True)
class Spans:
    """Ordered byte ranges within :class:`Texts`, with the span count per text."""

    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The row index of the text containing each span."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


@dataclass(frozen=True)
class Texts:
    """Texts packed into one byte buffer, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create an instance from a string or binary ``column``, treating nulls as empty."""
        column = column.cast(pa.large_binary())
        if column.null_count:
            column = column.fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def slices(self, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[slice, "Texts"]]:
        """Yield ``(rows, texts)`` chunks of at most ``max_bytes``. A longer text gets its own chunk and is not split."""
        for rows in chunk_by_size(
            np.maximum(self.sizes, SLICE_BYTES // SLICE_ROWS), max_bytes
        ):
            offsets = self.offsets[rows.start : rows.stop + 1]
            yield rows, Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def between(self, first: str, last: str) -> np.ndarray:
        """Return a mask of the bytes in the ASCII range ``first`` to ``last``, inclusive."""
        return self.data - np.uint8(ord(first)) <= ord(last) - ord(first)

    def lowered(self) -> "Texts":
        """Return a copy with A-Z lowercased and all other bytes unchanged."""
        return Texts(self.data + self.between("A", "Z") * np.uint8(32), self.offsets)

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by ``mask``. Runs never cross text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        last_indices = np.flatnonzero(mask & ~continues_run[1:])
        return Spans(
            starts, last_indices + 1, np.diff(np.searchsorted(starts, self.offsets))
        )

    def words(self) -> Spans:
        """Return the spans of words delimited by ASCII whitespace."""
        return self.runs((self.data != ord(" ")) & ~self.between("\t", "\r"))

    @cached_property
    def _eight_bytes_from(self) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

    def lanes(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Read ``sizes`` bytes (at most eight) from each of ``starts`` as a little-endian uint64."""
        return self._eight_bytes_from[starts] & _LANE_MASKS[np.minimum(sizes, 8)]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte range."""
        sizes = ends - starts
        hashes = mix64(
            mix64(self.lanes(starts, sizes)) + sizes.astype(np.uint64) + GOLDEN_GAMMA
        )
        long_spans = np.flatnonzero(sizes > 8)
        if len(long_spans):
            extra_lanes = (sizes[long_spans] - 1) >> 3
            span_ids = np.repeat(long_spans, extra_lanes)
            offsets = 8 * ranks_within_groups(extra_lanes) + 8
            lanes = self.lanes(starts[span_ids] + offsets, sizes[span_ids] - offsets)
            hashes[long_spans] += np.add.reduceat(
                mix64(lanes + offsets.astype(np.uint64) * GOLDEN_GAMMA),
                sizes_to_offsets(extra_lanes)[:-1],
            )
        return hashes
