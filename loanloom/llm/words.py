"""Vectorized word splitting and encoding for batches of text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanloom.llm.ragged import Ragged, run_start_mask, dense_ids, lengths_to_offsets
from loanloom.llm.rolling import mix_bits

# Non-ASCII code point ranges treated as punctuation or whitespace. All other non-ASCII code points count as letters.
_PUNCTUATION_RANGES = ((0x80, 0xBF), (0x2000, 0x206F), (0x3000, 0x303F))


def factorize_strings(string_lists: pa.Array) -> Ragged:
    """Encode lists of strings as lists of integer ids, where equal strings share an id. Blank strings are dropped."""
    strings = string_lists.flatten()
    is_non_blank = pc.binary_length(pc.ascii_trim_whitespace(strings)).to_numpy() > 0
    return Ragged(
        dense_ids(strings),
        lengths_to_offsets(pc.list_value_length(string_lists).to_numpy()),
    ).keep(is_non_blank)


def hash_words(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Split texts into lowercase alphanumeric words and return their hashes and each text's word offsets.

    Each word is represented by its 64-bit prefix hashes, one per character.
    """
    is_letter = np.ones(_PUNCTUATION_RANGES[-1][1] + 2, bool)
    is_letter[:128] = [chr(code).isalnum() for code in range(128)]
    for first, last in _PUNCTUATION_RANGES:
        is_letter[first : last + 1] = False

    chars = Ragged.of_code_points(pc.utf8_lower(texts))
    is_word_char = is_letter.take(chars.values, mode="clip")
    is_run_start = run_start_mask(is_word_char)
    is_run_start[chars.starts[chars.lengths > 0]] = True
    char_indices = np.flatnonzero(is_word_char)
    words = Ragged(
        chars.values[char_indices],
        np.append(np.flatnonzero(is_run_start[char_indices]), len(char_indices)),
    )

    prefix_sums = np.zeros(len(char_indices) + 1, np.uint64)
    np.cumsum(
        mix_bits((words.positions() << 32 | words.values).view(np.uint64)),
        out=prefix_sums[1:],
    )
    hashes = prefix_sums[1:] - np.repeat(prefix_sums[words.starts], words.lengths)
    return words.with_values(hashes), np.searchsorted(
        char_indices[words.starts], chars.offsets
    )
