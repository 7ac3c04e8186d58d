"""Keyword-based topic pseudo-labels for unlabeled corpora."""

import numpy as np
import pyarrow as pa

from loanloom.llm.ragged import Ragged
from loanloom.llm.words import hash_words

# Shorter words are mostly stop words, which carry no topic information.
_MIN_KEYWORD_LENGTH = 6


def assign_keyword_topics(texts: pa.Array, num_topics: int = 16) -> pa.Array:
    """Assign each text one of `num_topics` ids by hashing its most frequent long word, or null if it has none.

    Texts with the same keyword share a topic, regardless of the rest of the corpus. Frequency ties are broken by
    hash.
    """
    words, offsets = hash_words(texts)
    hashes = (words.values[words.offsets[1:] - 1] >> np.uint64(32)).view(np.int64)
    distinct_hashes, counts = (
        Ragged(hashes, offsets)
        .keep(words.lengths >= _MIN_KEYWORD_LENGTH)
        .value_counts()
    )
    keywords = np.maximum.reduceat(
        np.append(counts.values << 32 | distinct_hashes.values, 0), counts.starts
    )
    return pa.array(
        (keywords & 0xFFFFFFFF) % num_topics, pa.int32(), mask=counts.lengths == 0
    )
