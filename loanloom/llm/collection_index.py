"""Column-wise construction of the Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of strings.

Implements the algorithm of Bauer, Cox, Rosone and Sciortino ("Lightweight LCP construction for next-generation
sequencing datasets", 2012). Strings are read right to left, and each iteration prepends one symbol to the current
suffix of every string. The new suffix's row comes from the symbol's rank in the partial BWT (LF mapping). Its LCPs with
the adjacent rows come from range minimum queries up to the nearest rows with the same symbol.

Rows are stored in files that are only read and written sequentially. Rewriting them on every iteration would make the
cost per symbol proportional to the string length, so new rows are collected in a sorted buffer and merged periodically.
"""

from collections.abc import Iterator

import numpy as np

from loanloom.llm.ragged import Ragged
from loanloom.sources.files import open_file, overwrite_file, working_folder

# Marks the start of a string in the BWT. This byte never occurs in valid UTF-8.
START_SENTINEL = 0xFF
# LCP values are stored as uint16.
MAX_STRING_LENGTH = np.iinfo(np.uint16).max - 1
# Log2 of the block size. LCP ranges up to two blocks wide are queried directly; wider ones also use per-block minima.
_BLOCK_BITS = 7
_SPARSE_TABLE_LEVELS = np.array(
    [max(width.bit_length() - 1, 0) for width in range(2 << _BLOCK_BITS)]
)
# Sample every 64th occurrence so that most of a binary search stays in the CPU cache.
_SAMPLE_INTERVAL_BITS = 6
_COLUMNS_PER_READ = 256


class CollectionIndex:
    """Sorted suffix index over a collection of byte strings, with ties broken by string order.

    Attributes:
        transform: the BWT: the byte before each suffix, or `START_SENTINEL`. Row `i` is the empty suffix of string `i`.
        common: the LCP of each suffix with the previous one, in bytes. Matches never extend past the end of a string.
    """

    def __init__(self, strings: Ragged, workspace: str):
        """Build the index using temporary files under `workspace`, which are deleted afterwards."""
        if strings.lengths.max(initial=0) > MAX_STRING_LENGTH:
            raise ValueError(
                f"the strings of a collection may have at most {MAX_STRING_LENGTH} bytes each"
            )
        self._strings = strings
        with working_folder(workspace) as temp_dir:
            self.transform, self.common = _build_index(strings, temp_dir)

    def suffix_rows(self) -> np.ndarray:
        """Return the inverse suffix array: the row of the suffix starting at each byte position."""
        lf_mapping = np.empty(len(self.transform), np.int64)
        lf_mapping[np.argsort(self.transform, kind="stable")] = len(
            self._strings
        ) + np.arange(len(lf_mapping))
        inverse_suffix_array = np.empty(len(self._strings.values), np.int64)
        rows = np.arange(len(self._strings))
        positions = self._strings.offsets[1:]
        while len(rows):
            can_extend = self.transform[rows] != START_SENTINEL
            rows = lf_mapping[rows[can_extend]]
            positions = positions[can_extend] - 1
            inverse_suffix_array[positions] = rows
        return inverse_suffix_array


def _build_index(strings: Ragged, temp_dir: str) -> tuple[np.ndarray, np.ndarray]:
    stored = _StoredRows(f"{temp_dir}/rows")
    buffer = _BufferedRows()
    lookup = _StoredRowLookup(*stored.read())
    scan_cost = 0
    string_ids = rows = np.arange(len(strings))
    prev_lcp = next_lcp = np.zeros(len(strings), np.uint16)
    for column in _iter_reversed_columns(strings, f"{temp_dir}/columns"):
        # Each iteration scans the whole buffer. Merge once the cumulative cost exceeds one scan of the stored rows.
        scan_cost += len(buffer.gaps)
        if scan_cost > lookup.size:
            lookup = _StoredRowLookup(*stored.merge(buffer))
            buffer = _BufferedRows()
            scan_cost = 0
        symbols = column[string_ids]
        positions = buffer.insert(rows, symbols, prev_lcp, next_lcp)
        # Sorting by (symbol, row) puts the strings in their row order for the next iteration.
        order = np.argsort(symbols, kind="stable")[
            : np.count_nonzero(symbols != START_SENTINEL)
        ]
        ranks, prev_lcp, next_lcp = _extend_suffixes(lookup, buffer, positions[order])
        string_ids = string_ids[order]
        rows = len(strings) + ranks
    return stored.merge(buffer)


def _iter_reversed_columns(strings: Ragged, path: str) -> Iterator[np.ndarray]:
    """Yield columns of one byte per string, from last to first, padding exhausted strings with `START_SENTINEL`."""
    padded = np.full(
        (len(strings), strings.lengths.max(initial=0) + 1), START_SENTINEL, np.uint8
    )
    padded[np.arange(padded.shape[1], 0, -1) <= strings.lengths[:, None]] = (
        strings.values
    )
    with overwrite_file(path) as file:
        file.write(padded.T[::-1].tobytes())
    with open_file(path) as file:
        while columns := file.read(_COLUMNS_PER_READ * len(strings)):
            yield from np.frombuffer(columns, np.uint8).reshape(-1, len(strings))


class _BufferedRows:
    """Sorted in-memory buffer of the rows added since the last merge.

    Attributes:
        gaps: the number of stored rows preceding each buffered row.
        links: each row's LCPs with the previous and next row (stored or buffered), as flattened pairs.
    """

    def __init__(self) -> None:
        self.gaps = np.empty(0, np.int64)
        self.symbols = np.empty(0, np.uint8)
        self.links = np.empty(0, np.uint16)

    def insert(
        self,
        rows: np.ndarray,
        symbols: np.ndarray,
        prev_lcp: np.ndarray,
        next_lcp: np.ndarray,
    ) -> np.ndarray:
        """Insert rows and return their buffer indices. `rows` holds their ascending global indices after insertion."""
        offsets = np.arange(len(rows))
        indices = np.searchsorted(self.rows(), rows - offsets) + offsets
        old_mask = _complement_mask(indices, len(self.gaps))
        gaps = rows - indices
        self.gaps = _interleave(self.gaps, old_mask, gaps, indices)
        self.symbols = _interleave(self.symbols, old_mask, symbols, indices)
        lcp_pairs = np.empty(len(rows), np.uint32)
        lcp_pairs.view(np.uint16)[::2], lcp_pairs.view(np.uint16)[1::2] = (
            prev_lcp,
            next_lcp,
        )
        self.links = _interleave(
            self.links.view(np.uint32), old_mask, lcp_pairs, indices
        ).view(np.uint16)
        with_prev = np.flatnonzero(
            (self.gaps.take(indices - 1) == gaps) & (indices > 0)
        )
        with_next = np.flatnonzero(
            (self.gaps.take(indices + 1, mode="wrap") == gaps)
            & (indices + 1 < len(self.gaps))
        )
        (
            self.links[2 * indices[with_prev] - 1],
            self.links[2 * indices[with_next] + 2],
        ) = (prev_lcp[with_prev], next_lcp[with_next])
        return indices

    def same_symbol(
        self, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each position's rank in symbol order and the previous and next positions with the same symbol.

        `positions` must be sorted by symbol. A missing neighbour is -1 (previous) or the buffer length (next).
        """
        order = np.argsort(self.symbols, kind="stable")
        query_mask = np.zeros(len(self.symbols), bool)
        query_mask[positions] = True
        ranks = np.flatnonzero(query_mask.take(order))
        symbols = self.symbols.take(positions)
        prev_pos = order.take(ranks - 1)
        next_pos = order.take(ranks + 1, mode="wrap")
        prev_pos[(self.symbols.take(prev_pos) != symbols) | (prev_pos >= positions)] = (
            -1
        )
        next_pos[(self.symbols.take(next_pos) != symbols) | (next_pos <= positions)] = (
            len(order)
        )
        return ranks, prev_pos, next_pos

    def rows(self) -> np.ndarray:
        return self.gaps + np.arange(len(self.gaps))


class _StoredRows:
    """File-backed rows as of the last merge. The file holds the LCP array followed by the partial BWT."""

    def __init__(self, path: str):
        self._location = path
        overwrite_file(path).close()

    def read(self) -> tuple[np.ndarray, np.ndarray]:
        with open_file(self._location) as file:
            lcp = np.frombuffer(bytearray(file.read(file.size() // 3 * 2)), np.uint16)
            return np.frombuffer(file.read(), np.uint8), lcp

    def merge(self, buffer: _BufferedRows) -> tuple[np.ndarray, np.ndarray]:
        """Rewrite the file with the buffered rows merged in, and return the resulting BWT and LCP array."""
        bwt, lcp = self.read()
        is_last_in_gap = buffer.gaps != np.append(buffer.gaps, len(lcp))[1:]
        lcp[buffer.gaps[is_last_in_gap]] = buffer.links[1::2][is_last_in_gap]
        rows = buffer.rows()
        old_mask = _complement_mask(rows, len(bwt))
        bwt = _interleave(bwt, old_mask, buffer.symbols, rows)
        lcp = _interleave(lcp, old_mask, buffer.links[::2], rows)
        with overwrite_file(self._location) as file:
            file.writelines((lcp, bwt))
        return bwt, lcp


class _RangeMinimumTable:
    """Sparse table for range minimum queries. Level i holds the minimum of every range of length 2^i."""

    def __init__(self, values: np.ndarray):
        size = len(values)
        self._table = np.empty((_BLOCK_BITS + 1, size + 1), np.uint16)
        self._table[0, :size], self._table[-1, -1] = values, MAX_STRING_LENGTH
        for level in range(min(_BLOCK_BITS, size.bit_length() - 1)):
            half = 1 << level
            values = np.minimum(
                values[:-half],
                values[half:],
                out=self._table[level + 1, : len(values) - half],
            )
        self._of_blocks = (
            _RangeMinimumTable(values[:: 1 << _BLOCK_BITS])
            if size > 2 << _BLOCK_BITS
            else None
        )
        self._from_start = _SPARSE_TABLE_LEVELS * (size + 1)
        self._from_end = self._from_start - (1 << _SPARSE_TABLE_LEVELS)
        # Empty ranges index out of bounds and are clipped to the sentinel in the last cell.
        self._from_start[0] = self._from_end[0] = self._table.size

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the minimum of each range, or `MAX_STRING_LENGTH` for an empty range."""
        widths = ends - starts
        left_minima = self._table.take(
            starts + self._from_start.take(widths, mode="clip"), mode="clip"
        )
        minima = np.minimum(
            left_minima,
            self._table.take(
                ends + self._from_end.take(widths, mode="clip"), mode="clip"
            ),
        )
        if self._of_blocks and len(
            wide_idx := (widths > 2 << _BLOCK_BITS).nonzero()[0]
        ):
            block_minima = self._of_blocks(
                (starts[wide_idx] >> _BLOCK_BITS) + 1, ends[wide_idx] >> _BLOCK_BITS
            )
            minima[wide_idx] = np.minimum(minima[wide_idx], block_minima)
        return minima


class _StoredRowLookup:
    """Rank/select queries over the stored BWT and range minimum queries over its LCP array."""

    def __init__(self, symbols: np.ndarray, lcp: np.ndarray):
        self.size = len(symbols)
        self.minimum = _RangeMinimumTable(lcp)
        self._row_bits = self.size.bit_length()
        # Bit-packed (symbol, row) pairs in sorted order, with a sentinel at each end.
        self._occurrences = np.empty(
            self.size + 2, np.int32 if self._row_bits < 24 else np.int64
        )
        self._occurrences[0], self._occurrences[-1] = (
            -1,
            START_SENTINEL << self._row_bits | self.size,
        )
        self._occurrences[1:-1] = order = np.argsort(symbols, kind="stable")
        symbol_starts = symbols.searchsorted(
            np.arange(START_SENTINEL + 1, dtype=np.uint8), sorter=order
        )
        symbol_prefixes = (
            np.arange(START_SENTINEL + 1, dtype=self._occurrences.dtype)
            << self._row_bits
        )
        self._occurrences[1:-1] |= np.repeat(
            symbol_prefixes, np.diff(symbol_starts, append=self.size)
        )
        self._signposts = self._occurrences[:: 1 << _SAMPLE_INTERVAL_BITS].copy()

    def rank(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Count the stored rows with a smaller symbol, or with the same symbol and a lower row index."""
        search_keys = (symbols << self._row_bits | rows).astype(self._occurrences.dtype)
        ranks = self._signposts.searchsorted(search_keys) - 1 << _SAMPLE_INTERVAL_BITS
        # Vectorize the final binary search steps across all queries to overlap memory latency.
        for bit in reversed(range(_SAMPLE_INTERVAL_BITS)):
            ranks += (
                self._occurrences.take(ranks + (1 << bit), mode="clip") < search_keys
            ).astype(np.int64) << bit
        return ranks

    def select(self, symbols: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return the row at each rank: negative if its symbol is smaller than requested, at least `size` if larger."""
        return self._occurrences.take(ranks + 1) - (symbols << self._row_bits)


def _extend_suffixes(
    stored: _StoredRowLookup, buffer: _BufferedRows, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Prepend each suffix's BWT symbol at the given buffer `positions`, which must be sorted by (symbol, position).

    Returns each new suffix's rank among the non-empty suffixes and its LCPs with the previous and next rows. These
    neighbours are derived from the nearest rows with the same symbol, whether stored or buffered.
    """
    symbols = buffer.symbols.take(positions).astype(np.int64)
    gaps = buffer.gaps.take(positions)
    stored_ranks, (buffered_ranks, prev_pos, next_pos) = stored.rank(
        symbols, gaps
    ), buffer.same_symbol(positions)
    prev_stored = stored.select(symbols, stored_ranks - 1)
    next_stored = stored.select(symbols, stored_ranks)
    has_prev = (prev_stored >= 0) | (prev_pos >= 0)
    has_next = (next_stored < stored.size) | (next_pos < len(buffer.gaps))

    bounds = np.concatenate(([-1], buffer.gaps, [stored.size]))
    prev_gap = bounds.take(prev_pos + 1, mode="clip")
    next_gap = bounds.take(next_pos + 1, mode="clip")
    # If the nearest occurrence is a stored row, the range must include the LCPs of any buffered rows in between.
    link_start = np.where(prev_stored < prev_gap, 2 * prev_pos + 1, 2 * positions)
    spanning_idx = np.flatnonzero(
        (prev_stored >= prev_gap) & (prev_stored < bounds.take(positions))
    )
    link_start[spanning_idx] = 2 * buffer.gaps.searchsorted(
        prev_stored[spanning_idx], "right"
    )
    link_end = np.where(
        next_stored < next_gap,
        2 * positions + 2,
        np.minimum(2 * next_pos + 1, len(buffer.links)),
    )
    spanning_idx = np.flatnonzero(
        (next_stored < next_gap) & (next_stored >= bounds.take(positions + 2))
    )
    link_end[spanning_idx] = 2 * buffer.gaps.searchsorted(
        next_stored[spanning_idx], "right"
    )

    stored_start = np.maximum(prev_stored, prev_gap) + 1
    stored_end = np.minimum(next_stored + 1, next_gap)
    buffer_rmq = _RangeMinimumTable(buffer.links)
    prev_lcp = np.minimum(
        stored.minimum(stored_start, gaps),
        buffer_rmq(np.maximum(link_start, 0), 2 * positions + 1),
    )
    next_lcp = np.minimum(
        stored.minimum(gaps + 1, stored_end), buffer_rmq(2 * positions + 1, link_end)
    )
    return (
        stored_ranks + buffered_ranks,
        (prev_lcp + 1) * has_prev,
        (next_lcp + 1) * has_next,
    )


def _complement_mask(positions: np.ndarray, num_existing: int) -> np.ndarray:
    mask = np.ones(len(positions) + num_existing, bool)
    mask[positions] = False
    return mask


def _interleave(
    old: np.ndarray, old_mask: np.ndarray, new: np.ndarray, new_positions: np.ndarray
) -> np.ndarray:
    merged = np.empty(len(old) + len(new), old.dtype)
    merged[old_mask], merged[new_positions] = old, new
    return merged
