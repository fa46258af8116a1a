"""NumPy helpers for the work inside a task: ragged arrays and 64-bit hashing."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


@dataclass(frozen=True)
class RaggedArray:
    """Rows of unequal length, end to end: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, array: pa.Array) -> RaggedArray:
        """The bytes of non-null strings, or the numbers in non-null lists with -1 for a null."""
        if len(array) == 0:
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        if isinstance(array, pa.ListArray | pa.LargeListArray):
            offsets = array.offsets.to_numpy().astype(np.int64)
            return cls(array.flatten().fill_null(-1).to_numpy(), offsets - offsets[0])
        array = array.cast(pa.large_binary())
        _, bounds, data = array.buffers()
        offsets = np.frombuffer(bounds, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def from_bytes(
        cls, rows: Sequence[bytes], dtype: DTypeLike = np.uint8
    ) -> RaggedArray:
        """Rows given as the raw bytes of their values."""
        lengths = (
            np.fromiter(map(len, rows), np.int64, len(rows)) // np.dtype(dtype).itemsize
        )
        return cls(np.frombuffer(b"".join(rows), dtype), lengths_to_offsets(lengths))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def take(self, rows: np.ndarray) -> RaggedArray:
        """The given rows, in the given order."""
        starts = self.offsets[rows]
        lengths = self.offsets[1:][rows] - starts
        return RaggedArray(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def joined(self, offsets: np.ndarray) -> RaggedArray:
        """Rows ``offsets[i]`` up to ``offsets[i + 1]`` joined into row ``i``."""
        return RaggedArray(self.values, self.offsets[offsets])

    def to_lists(self) -> pa.Array:
        """The rows as Arrow lists."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """The raw bytes of each row as an Arrow binary value."""
        buffers = [
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), [None, *buffers])


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where rows of these lengths start when laid end to end, followed by their total."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for every start and length, end to end."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Where the runs of equal keys start, followed by the number of keys."""
    is_edge = np.ones(len(keys[0]) + 1, bool)
    is_edge[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_edge)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
