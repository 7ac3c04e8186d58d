"""Ragged arrays: variable-length rows stored in one flat array for vectorized batch processing with NumPy."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split items into consecutive slices, each totaling less than `target_size` when its last item is excluded."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // target_size)
    ).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(sizes)])]


def dense_ids(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode values as consecutive integer IDs starting at 0."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


@dataclass(frozen=True)
class Ragged:
    """A ragged array whose row `i` is `values[offsets[i]:offsets[i + 1]]`. Offsets run from 0 to `len(values)`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> "Ragged":
        """Build rows of bytes from a string or binary array, which must not contain nulls."""
        _, offsets, data = (strings := strings.cast(pa.large_binary())).buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            strings.offset : strings.offset + len(strings) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_code_points(cls, strings: pa.Array) -> "Ragged":
        """Build rows of code points from a string array, which must not contain nulls."""
        utf32_bytes = (
            cls.of_bytes(strings).values.tobytes().decode().encode("utf-32-le")
        )
        return cls(
            np.frombuffer(utf32_bytes, "<i4"),
            lengths_to_offsets(pc.utf8_length(strings).to_numpy()),
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Build rows from numeric Arrow lists, dropping null elements. Null lists become empty rows."""
        items = lists.flatten()
        rows = cls(
            items.fill_null(0).to_numpy(),
            lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy()),
        )
        return rows.keep(np.asarray(items.is_valid())) if items.null_count else rows

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def positions(self) -> np.ndarray:
        """Return the index of each value within its row."""
        return ranges(0, self.lengths)

    def sums(self) -> np.ndarray:
        """Return the sum of each row of integers or booleans."""
        return np.diff(lengths_to_offsets(self.values)[self.offsets])

    def value_counts(self) -> tuple["Ragged", "Ragged"]:
        """Return each row's sorted distinct values and their counts. Values must be in [0, 2^32)."""
        packed_keys, counts = np.unique(
            self.owners() << 32 | self.values, return_counts=True
        )
        offsets = np.searchsorted(packed_keys, np.arange(len(self) + 1) << 32)
        return Ragged(packed_keys & 0xFFFFFFFF, offsets), Ragged(counts, offsets)

    def with_values(self, values: np.ndarray) -> "Ragged":
        return Ragged(values, self.offsets)

    def take(self, row_indices: np.ndarray) -> "Ragged":
        lengths = self.lengths[row_indices]
        return Ragged(
            self.values[ranges(self.starts[row_indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def keep(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        return Ragged(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def spell(self, lookup: "Ragged") -> "Ragged":
        """Replace each value with the `lookup` row at that index, concatenating the results within each row."""
        parts = lookup.take(self.values)
        return Ragged(parts.values, parts.offsets[self.offsets])

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets, self.values)

    def to_binaries(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)
