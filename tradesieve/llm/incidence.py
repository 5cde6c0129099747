"""Sparse binary matrices of documents by hashed features, and multiplication of their row blocks."""

from dataclasses import dataclass

import numpy as np

from tradesieve.llm.texts import (
    sizes_to_offsets,
    chunk_by_size,
    ranks_within_groups,
    run_start_mask,
)

# Dense multiplication processes about this many cells in the time it takes to enumerate one sparse entry pair.
_DENSE_SPEEDUP = 256

# Working-memory budget for one multiplication step, in values, excluding the result.
_WORK_CELLS = 2 * 1024 * 1024


@dataclass(frozen=True)
class Incidence:
    """An incidence matrix in coordinate (COO) format, with distinct ``(rows, columns)`` entries sorted by column.

    Column ``j`` corresponds to ``keys[j]``, and ``keys`` is in ascending order.
    """

    keys: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    height: int

    @classmethod
    def of(cls, keys: np.ndarray, rows: np.ndarray, height: int) -> "Incidence":
        """Build a matrix from occurrences of ``keys`` in ascending ``rows``, removing duplicate entries."""
        order = np.argsort(keys, kind="stable")
        keys, rows = keys[order], rows[order]
        is_new_column = run_start_mask(keys)
        is_distinct = is_new_column | run_start_mask(rows)
        return cls(
            keys[is_new_column],
            rows[is_distinct],
            np.cumsum(is_new_column[is_distinct]) - 1,
            height,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of entries in each column."""
        return np.bincount(self.columns, minlength=len(self.keys))

    @property
    def sizes(self) -> np.ndarray:
        """The number of entries in each row."""
        return np.bincount(self.rows, minlength=self.height)

    def of_rows(self, row_mask: np.ndarray) -> "Incidence":
        """Return the block of rows selected by ``row_mask``, keeping all columns."""
        entry_mask = row_mask[self.rows]
        new_indices = np.cumsum(row_mask) - 1
        return Incidence(
            self.keys,
            new_indices[self.rows[entry_mask]],
            self.columns[entry_mask],
            int(row_mask.sum()),
        )

    def _panel(self, columns: np.ndarray) -> np.ndarray:
        """Return the given ``columns`` as a dense matrix."""
        panel_columns = np.full(len(self.keys), -1)
        panel_columns[columns] = np.arange(len(columns))
        panel_columns = panel_columns[self.columns]
        panel = np.zeros((self.height, len(columns)), np.float32)
        panel[self.rows[panel_columns >= 0], panel_columns[panel_columns >= 0]] = 1
        return panel

    def overlaps(self, other: "Incidence") -> np.ndarray:
        """Multiply this block by the transpose of ``other`` to count the columns shared by each pair of rows.

        Sparse columns are accumulated by enumerating their entry pairs. Dense columns are multiplied as panels.
        """
        product = np.zeros((self.height, other.height), np.int64)
        other_counts = other.counts
        is_dense = self.counts * other_counts * _DENSE_SPEEDUP > product.size

        dense_columns = np.flatnonzero(is_dense)
        panel_width = max(1, _WORK_CELLS // max(product.shape))
        for start in range(0, len(dense_columns), panel_width):
            columns = dense_columns[start : start + panel_width]
            product += (self._panel(columns) @ other._panel(columns).T).astype(np.int64)

        sparse_mask = ((other_counts > 0) & ~is_dense)[self.columns]
        rows = self.rows[sparse_mask]
        columns = self.columns[sparse_mask]
        other_offsets = sizes_to_offsets(other_counts)
        for chunk in chunk_by_size(other_counts[columns], _WORK_CELLS):
            pair_counts = other_counts[columns[chunk]]
            other_entries = np.repeat(
                other_offsets[columns[chunk]], pair_counts
            ) + ranks_within_groups(pair_counts)
            flat_indices = (
                np.repeat(rows[chunk], pair_counts) * other.height
                + other.rows[other_entries]
            )
            product += np.bincount(flat_indices, minlength=product.size).reshape(
                product.shape
            )
        return product
