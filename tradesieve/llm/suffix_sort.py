"""Sort a bucket of suffixes with multikey quicksort and find repeated substrings from the sorted order."""

import numpy as np

from tradesieve.llm.texts import Texts, run_start_mask

_DIGIT_BYTES = 7


def multikey_quicksort(
    texts: Texts, starts: np.ndarray, sizes: np.ndarray, groups: np.ndarray
) -> np.ndarray:
    """Return the indices that sort the strings of ``sizes`` bytes at ``starts`` within each run of equal ``groups``.

    Follows Bentley and Sedgewick (1997): partition each range three ways around a pivot digit, and advance
    to the next digit only in the equal partition. Each step is vectorised across all unsorted ranges. A digit
    is up to seven bytes followed by the byte count, so a string sorts before any longer string it is a prefix of.
    """
    order = np.arange(len(starts))
    positions = np.arange(len(starts))
    depths = np.zeros(len(starts), np.int64)
    is_start = run_start_mask(groups)
    rng = np.random.default_rng(0)
    while len(positions):
        indices = order[positions]
        widths = np.minimum(sizes[indices] - depths, _DIGIT_BYTES)
        digits = texts.lanes(
            starts[indices] + depths, widths
        ).byteswap() | widths.astype(np.uint64)
        range_starts = np.flatnonzero(is_start)
        range_ids = np.cumsum(is_start) - 1
        pivots = digits[
            rng.integers(range_starts, np.append(range_starts[1:], len(positions)))
        ][range_ids]
        is_equal = digits == pivots
        partition_ids = 3 * range_ids + is_equal + 2 * (digits > pivots)
        permutation = np.argsort(partition_ids, kind="stable")
        order[positions] = indices[permutation]

        is_start = run_start_mask(partition_ids[permutation])
        is_singleton = is_start & np.append(is_start[1:], True)
        active = ~is_singleton & ~(is_equal & (widths < _DIGIT_BYTES))[permutation]
        positions = positions[active]
        is_start = is_start[active]
        depths = (depths + _DIGIT_BYTES * is_equal)[permutation][active]
    return order


def compute_lcp_array(
    texts: Texts, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return each string's longest common prefix (LCP) with the previous string, in bytes; 0 for the first."""
    lcp = np.zeros(len(starts), np.int64)
    max_lcp, active = np.minimum(sizes, np.roll(sizes, 1)), np.arange(1, len(starts))
    while len(active):
        depths = lcp[active]
        widths = np.minimum(max_lcp[active] - depths, 8)
        current, previous = (
            texts.lanes(starts[rows] + depths, widths) for rows in (active, active - 1)
        )
        diff_bits = current ^ previous
        mismatches = np.flatnonzero(diff_bits)
        widths[mismatches] = (
            diff_bits[mismatches].view(np.uint8).reshape(-1, 8) != 0
        ).argmax(axis=1)
        lcp[active] += widths
        active = active[widths == 8]
    return lcp


def _max_neighbour_lcp(lcp: np.ndarray) -> np.ndarray:
    return np.maximum(lcp, np.append(lcp[1:], -1))


class SuffixArray:
    """Suffix array over the suffixes that start ``before`` bytes into each of the ``contexts``.

    ``order`` holds the sort order and ``runs`` the run ids in that order. A run shares its first ``prefix_length`` bytes.
    """

    def __init__(self, contexts: Texts, before: np.ndarray, prefix_length: int):
        starts = contexts.offsets[:-1] + before
        sizes = contexts.sizes - before
        self.order = multikey_quicksort(
            contexts, starts, sizes, np.zeros(len(starts), bool)
        )
        self._shared = compute_lcp_array(
            contexts, starts[self.order], sizes[self.order]
        )
        self.runs = np.cumsum(self._shared < prefix_length)
        self._data, self._starts, self._before = (
            contexts.data,
            starts[self.order],
            before[self.order],
        )

    def repeated_windows(
        self, window: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the contexts that share a window with another in their run, and the backward and forward match extents.

        Two suffixes share the window starting d bytes before them if they match for d bytes backwards and
        for the remainder forwards. Each condition holds within LCP intervals of one sort order, of the suffixes
        or of their reversed preceding bytes, so a duplicate is two contexts in the same interval of both.
        """
        reversed_texts = Texts(self._data[::-1], np.array([0, len(self._data)]))
        starts = len(self._data) - self._starts
        backward_order = multikey_quicksort(
            reversed_texts, starts, self._before, self.runs
        )
        backward_lcp = compute_lcp_array(
            reversed_texts, starts[backward_order], self._before[backward_order]
        )
        backward_lcp[run_start_mask(self.runs)] = -1
        backward_ranks = np.argsort(backward_order)
        min_shift = window - _max_neighbour_lcp(self._shared)
        max_shift = _max_neighbour_lcp(backward_lcp)[backward_ranks]

        backward_extent = np.full(len(starts), -1)
        forward_extent = np.zeros(len(starts), np.int64)
        for shift in range(max_shift.max(initial=-1) + 1):
            candidates = np.flatnonzero((min_shift <= shift) & (shift <= max_shift))
            forward_interval = np.cumsum(self._shared < window - shift)[candidates]
            keys = (
                forward_interval * (len(starts) + 1)
                + np.cumsum(backward_lcp < shift)[backward_ranks[candidates]]
            )
            key_order = np.argsort(keys, kind="stable")
            is_start = run_start_mask(keys[key_order])
            duplicates = candidates[
                key_order[~(is_start & np.append(is_start[1:], True))]
            ]
            backward_extent[duplicates] = shift
            forward_extent[duplicates] = np.maximum(
                forward_extent[duplicates], window - shift
            )
        has_duplicate = backward_extent >= 0
        return (
            self.order[has_duplicate],
            backward_extent[has_duplicate],
            forward_extent[has_duplicate],
        )
