"""Bucket keys that guarantee a collision between any two 64-bit fingerprints within Hamming distance 4.

Each fingerprint is split into three segments, each treated as a received word of the perfect Golay code of length 23.
Every word is within distance 3 of exactly one of the 4096 codewords, and its distance-1 neighbours decode to at most
six. With up to four differing bits, either one segment matches exactly or two segments differ by exactly one bit each.
This gives two kinds of hash table:

- one per segment, keyed by its codeword and error pattern;
- one per segment pair, keyed by their codewords on one side of the join and by all nearby codewords on the other.

A single bit flip changes a segment's parity, so the first segment's parity selects the join side and the second's is
part of the key. A fingerprint has 50 keys on average, and two random fingerprints collide with probability 1/400,000.
"""

from itertools import combinations

import numpy as np

from loanloom.llm.ragged import Ragged, lengths_to_offsets

MAX_HAMMING_DISTANCE = 4

# x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, the generator polynomial of the (23, 12, 7) Golay code.
_GENERATOR_POLYNOMIAL = 0b101011100011
_LENGTH, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
# (bit offset, width) of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


class GolayCode:
    """Syndrome decoding for arrays of 23-bit words. A codeword's index is its upper twelve bits."""

    def __init__(self) -> None:
        self._checks = np.arange(1 << _INDEX_BITS) << _CHECK_BITS
        for bit in reversed(range(_INDEX_BITS)):
            self._checks ^= (self._checks >> bit + _CHECK_BITS & 1) * (
                _GENERATOR_POLYNOMIAL << bit
            )
        bit_masks = 1 << np.arange(_LENGTH)
        errors = np.array(
            [
                sum(error_bits)
                for weight in range(4)
                for error_bits in combinations(bit_masks, weight)
            ]
        )
        self._errors = errors[np.argsort(self.syndrome(errors))]
        # The code is linear, so the XOR deltas from a word's codeword to nearby ones depend only on its error pattern.
        deltas = [np.unique(self.decode(error ^ bit_masks)) for error in self._errors]
        self._steps = Ragged(
            np.concatenate(deltas),
            lengths_to_offsets(np.array([len(row) for row in deltas])),
        )

    def syndrome(self, words: np.ndarray) -> np.ndarray:
        return self._checks[words >> _CHECK_BITS] ^ words & (1 << _CHECK_BITS) - 1

    def decode(self, words: np.ndarray) -> np.ndarray:
        """Return the index of the nearest codeword for each word."""
        return (words ^ self._errors[self.syndrome(words)]) >> _CHECK_BITS

    def nearby(self, words: np.ndarray) -> Ragged:
        """Return the codeword indices (one or six) that each word's distance-1 neighbours decode to."""
        deltas = self._steps.take(self.syndrome(words))
        return deltas.with_values(
            deltas.values ^ np.repeat(self.decode(words), deltas.lengths)
        )


def compute_bucket_keys(
    code: GolayCode, fingerprints: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return bucket keys (below 2^31), join sides and fingerprints. Near-duplicates share a key on opposite sides."""
    segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    odd_parity = [np.bitwise_count(segment) % 2 == 1 for segment in segments]
    entries = []

    def add_keys(
        tables: np.ndarray | int,
        high: np.ndarray,
        low: np.ndarray,
        side: bool,
        hashes: np.ndarray,
    ) -> None:
        entries.append(
            (
                (tables << _INDEX_BITS | high) << _INDEX_BITS | low,
                np.full(len(hashes), side),
                hashes,
            )
        )

    for table, segment in enumerate(segments):
        for side in (False, True):
            add_keys(
                2 * table,
                code.decode(segment),
                code.syndrome(segment),
                side,
                fingerprints,
            )
    for table, (i, j) in enumerate(
        combinations(range(len(segments)), 2), len(segments)
    ):
        rows = np.flatnonzero(odd_parity[i])
        highs = code.decode(segments[i][rows])
        lows = code.decode(segments[j][rows])
        add_keys(
            2 * table + odd_parity[j][rows], highs, lows, False, fingerprints[rows]
        )

        highs = code.nearby(segments[i][~odd_parity[i]])
        rows = np.flatnonzero(~odd_parity[i])[highs.owners()]
        lows = code.nearby(segments[j][rows])
        rows = rows[lows.owners()]
        add_keys(
            2 * table + ~odd_parity[j][rows],
            highs.values[lows.owners()],
            lows.values,
            True,
            fingerprints[rows],
        )
    keys, sides, hashes = (np.concatenate(column) for column in zip(*entries))
    return keys, sides, hashes
