"""Rolling hashes and minimizers (the minimum hash in each sliding window) over a batch of rows."""

from typing import NamedTuple

import numpy as np

from loanloom.llm.ragged import Ragged, run_start_mask, lengths_to_offsets

# The increment and the two multipliers of the SplitMix64 generator.
HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

# Hashes use 48 bits, leaving 16 for the position within a block. A block's arrays fit in the CPU cache.
_POSITION_MASK = np.uint64(0xFFFF)
_BLOCK_SIZE = 1 << 15


class Minimizers(NamedTuple):
    """Selected n-grams in order, as parallel arrays of row index, first selecting window, position and hash."""

    rows: np.ndarray
    first_windows: np.ndarray
    positions: np.ndarray
    hashes: np.ndarray


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values in place so that every output bit depends on all input bits."""
    for multiplier in _MIX_MULTIPLIERS:
        values *= np.uint64(multiplier)
        values ^= values >> np.uint64(31)
    return values


def compute_minimizers(rows: Ragged, gram: int, window: int) -> Minimizers:
    """Hash every n-gram of `gram` symbols and select the minimum in each sliding window of `window` hashes.

    Ties go to the rightmost n-gram. A row shorter than a window is treated as a single window of all its n-grams. A row
    shorter than an n-gram is padded with the maximum value of its dtype. Empty rows have no minimizers.
    """
    span = gram + window - 1
    if min(gram, window) < 1 or span > _BLOCK_SIZE:
        raise ValueError(
            f"gram and window must be positive and together cover at most {_BLOCK_SIZE} symbols"
        )
    lengths = rows.lengths
    padded_lengths = np.where(lengths > 0, np.maximum(lengths, span), 0)
    symbols = np.insert(
        rows.values,
        np.repeat(rows.offsets[1:], padded_lengths - lengths),
        np.iinfo(rows.values.dtype).max,
    )
    is_ngram, is_window = (
        _prefix_mask(np.clip(lengths - width + 1, 1, padded_lengths), padded_lengths)
        for width in (gram, span)
    )

    powers, inverse_powers = (
        np.cumprod(np.full(_BLOCK_SIZE + span, base, np.uint64))
        for base in (HASH_BASE, pow(HASH_BASE, -1, 1 << 64))
    )
    inverted_positions = _POSITION_MASK - np.arange(
        _BLOCK_SIZE + window, dtype=np.uint64
    )
    block_results = [np.empty((3, 0), np.int64)]
    for block_start in range(0, len(symbols) - span + 1, _BLOCK_SIZE):
        packed_keys = (
            _rolling_hashes(
                symbols[block_start : block_start + _BLOCK_SIZE + span - 1],
                gram,
                powers,
                inverse_powers,
            )
            & ~_POSITION_MASK
        )
        packed_keys |= inverted_positions[: len(packed_keys)]
        packed_keys[~is_ngram[block_start : block_start + len(packed_keys)]] = np.iinfo(
            np.uint64
        ).max
        minima = _sliding_minimum(packed_keys, window)
        is_valid = is_window[block_start : block_start + len(minima)]
        first_windows = np.flatnonzero(
            is_valid & (run_start_mask(minima) | run_start_mask(is_valid))
        )
        positions = ~minima[first_windows] & _POSITION_MASK
        hashes = minima[first_windows] >> np.uint64(16)
        block_results.append(
            np.stack(
                (
                    block_start + first_windows,
                    block_start + positions.view(np.int64),
                    hashes.view(np.int64),
                )
            )
        )
    minimizers = np.concatenate(block_results, axis=1)
    first_windows, positions, hashes = minimizers[:, run_start_mask(minimizers[1])]
    offsets = lengths_to_offsets(padded_lengths)
    row_indices = np.searchsorted(offsets, positions, "right") - 1
    return Minimizers(
        row_indices,
        first_windows - offsets[row_indices],
        positions - offsets[row_indices],
        hashes,
    )


def _rolling_hashes(
    symbols: np.ndarray, gram: int, powers: np.ndarray, inverse_powers: np.ndarray
) -> np.ndarray:
    """Compute Karp-Rabin hashes modulo 2^64 from prefix sum differences, then mix their bits."""
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols.astype(np.uint64) * powers[: len(symbols)], out=prefix_sums[1:])
    hashes = prefix_sums[gram:] - prefix_sums[:-gram]
    hashes *= inverse_powers[: len(hashes)]
    return mix_bits(hashes)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _prefix_mask(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a flat mask selecting the first `counts[i]` elements of each row of length `lengths[i]`."""
    return np.repeat(
        np.tile([True, False], len(counts)),
        np.column_stack((counts, lengths - counts)).ravel(),
    )
