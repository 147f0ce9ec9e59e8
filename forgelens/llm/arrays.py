"""Ragged arrays backed by flat NumPy arrays, for vectorized processing of text batches."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The odd multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective uint64 hash with full avalanche."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


@dataclass(frozen=True)
class Ragged:
    """Flattened variable-length lists: list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, list_array: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged array from an Arrow list column, which must not contain nulls."""
        values = pc.list_flatten(list_array).to_numpy()
        return cls(
            values, lengths_to_offsets(pc.list_value_length(list_array).to_numpy())
        )

    @classmethod
    def ranges(cls, starts: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Build one range of consecutive integers for each start and length."""
        offsets = lengths_to_offsets(lengths)
        return cls(
            np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths), offsets
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def lengths(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the parent list of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.bounds)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values of each list by a flat boolean mask."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def expand(self, lookup_table: pa.LargeListArray) -> "Ragged":
        """Flat-map each value to the elements of the list at that index in ``lookup_table``."""
        expanded = lookup_table.take(self.values)
        return Ragged(
            expanded.values.to_numpy(), expanded.offsets.to_numpy()[self.bounds]
        )

    def reduce(self, ufunc: np.ufunc, dtype=None) -> np.ndarray:
        """Reduce each list to a scalar, such as its sum or minimum; empty lists yield 0."""
        is_nonempty = self.lengths > 0
        result = np.zeros(len(self), dtype or self.values.dtype)
        result[is_nonempty] = ufunc.reduceat(
            self.values, self.bounds[:-1][is_nonempty], dtype=dtype
        )
        return result

    def tally(self) -> tuple["Ragged", np.ndarray]:
        """Return each list's sorted distinct values and their counts within that list."""
        sorted_lists = self.holding(self.values.copy())
        for values in sorted_lists:
            values.sort()
        is_run_start = np.ones(len(self.values) + 1, bool)
        is_run_start[1:-1] = sorted_lists.values[1:] != sorted_lists.values[:-1]
        is_run_start[self.bounds] = True
        return sorted_lists.where(is_run_start[:-1]), np.diff(
            np.flatnonzero(is_run_start)
        )

    def distinct(self) -> "Ragged":
        """Sort and deduplicate each list."""
        return self.tally()[0]

    def to_arrow(self) -> pa.LargeListArray:
        """Convert to an Arrow list column."""
        return pa.LargeListArray.from_arrays(self.bounds, self.values)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary column containing the raw bytes of each list."""
        buffers = [None, pa.py_buffer(self.bounds * self.values.itemsize)]
        buffers.append(pa.py_buffer(np.ascontiguousarray(self.values)))
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def to_ragged_bytes(strings: pa.Array) -> Ragged:
    """Convert a string or binary column, which must not contain nulls, to a ragged byte array."""
    binary_array = strings.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary_array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return Ragged(
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def label_connected_components(
    size: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node in ``range(size)`` with the smallest node ID in its connected component."""
    labels = np.arange(size)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
        is_unmerged = labels[src] != labels[dst]
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
    return labels
