"""Ragged arrays: variable-length numeric rows, one per text, for vectorised NumPy operations."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        return cls(values, _lengths_to_offsets(lengths))

    @classmethod
    def of_arrow(cls, list_array: pa.ListArray) -> Self:
        return cls.of_lengths(
            list_array.flatten().to_numpy(), list_array.value_lengths().to_numpy()
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def holding(self, values: np.ndarray) -> Self:
        """Return an array with the same row lengths and the given values."""
        return RaggedArray(values, self.offsets)

    def looked_up(self, lookup_table: np.ndarray) -> Self:
        """Replace each value with its entry in ``lookup_table``."""
        return self.holding(lookup_table[self.values])

    def where(self, mask: np.ndarray) -> Self:
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, rows: np.ndarray) -> Self:
        lengths = self.lengths[rows]
        return RaggedArray.of_lengths(
            self.values[concat_ranges(self.offsets[rows], lengths)], lengths
        )

    def expanded(self, lookup_table: Self) -> Self:
        """Replace each value with all values in the ``lookup_table`` row it indexes."""
        gathered = lookup_table.take(self.values)
        return RaggedArray(gathered.values, gathered.offsets[self.offsets])

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row. The values may be vectors."""
        dtype = np.int64 if self.values.dtype.kind in "bi" else self.values.dtype
        sums = np.zeros((len(self), *self.values.shape[1:]), dtype)
        nonempty_rows = np.flatnonzero(self.lengths)
        sums[nonempty_rows] = np.add.reduceat(
            self.values, self.offsets[nonempty_rows], dtype=dtype
        )
        return sums

    def counted(self) -> tuple[Self, np.ndarray]:
        """Return each row's sorted distinct values and their counts. The values must be indices."""
        stride = int(self.values.max(initial=0)) + 1
        keys, counts = np.unique(self.rows * stride + self.values, return_counts=True)
        return (
            RaggedArray(
                keys % stride, np.searchsorted(keys, np.arange(len(self) + 1) * stride)
            ),
            counts,
        )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = _lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
