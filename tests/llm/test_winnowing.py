"""Test winnowing against a naive per-window implementation and verify its match detection guarantee."""

from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from loanloom.llm.ragged import Ragged
from loanloom.llm.rolling import compute_minimizers
from loanloom.llm.winnowing import (
    GRAM_SIZE,
    WINDOW_SIZE,
    fingerprint_documents,
    format_fingerprint,
    matched_positions,
    jaccard_similarity,
    winnow,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    random_text,
    with_conflicting_columns,
)
from tests.samples import to_row_counter


def reference_hash(gram: str) -> int:
    symbols = [*map(ord, gram), *[2**31 - 1] * (GRAM_SIZE - len(gram))]
    value = (
        sum(
            symbol * pow(0x9E3779B97F4A7C15, i, 2**64)
            for i, symbol in enumerate(symbols)
        )
        % 2**64
    )
    for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        value = value * multiplier % 2**64
        value ^= value >> 31
    return value >> 16


def plain_winnow(text: str | None) -> tuple[list[int], list[int]]:
    if not text:
        return [], []
    hashes = [
        reference_hash(text[i : i + GRAM_SIZE])
        for i in range(max(len(text) - GRAM_SIZE + 1, 1))
    ]
    windows = (
        range(len(hashes))[i : i + WINDOW_SIZE]
        for i in range(max(len(hashes) - WINDOW_SIZE + 1, 1))
    )
    positions = sorted(
        {min(reversed(window), key=hashes.__getitem__) for window in windows}
    )
    return [hashes[i] for i in positions], positions


def test_selects_rightmost_minimum_hash_and_position_per_window(spark):
    boundary_texts = [
        random_text(1, 40)[:length]
        for length in (
            GRAM_SIZE - 1,
            GRAM_SIZE,
            GRAM_SIZE + WINDOW_SIZE - 2,
            GRAM_SIZE + WINDOW_SIZE - 1,
            GRAM_SIZE + WINDOW_SIZE,
        )
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        "a" * 100,
        "abc" * 50,
        random_text(2, 15_000),
        "🙂é" + random_text(3, 30),
    ]
    actual = collect_by_doc_id(
        fingerprint_documents(documents(spark, texts)), "fingerprint"
    )
    assert list(map(tuple, actual)) == list(map(plain_winnow, texts))


def test_locates_matches_of_guaranteed_length_and_ignores_those_below_gram_size(spark):
    rng = Random(4)
    source = "".join(rng.choices("abcdefgh", k=400))
    match_length = GRAM_SIZE + WINDOW_SIZE - 1
    texts = [
        "X" * start + source[start : start + match_length] + "Y" * 70
        for start in range(300)
    ]
    docs_df = fingerprint_documents(
        documents(spark, [*texts, "X" * 50 + source[: GRAM_SIZE - 1], None])
    )
    matched_df = docs_df.withColumn(
        "at", matched_positions("fingerprint", winnow(lit(source)))
    )
    *matches, too_short, empty = collect_by_doc_id(matched_df, "at")
    assert all(
        positions
        and start <= positions[0] <= positions[-1] <= start + match_length - GRAM_SIZE
        for start, positions in enumerate(matches)
    )
    assert too_short == empty == []


def test_jaccard_similarity_decreases_with_edited_fraction(spark):
    text = random_text(5, 3000)
    texts = [
        text,
        text[: len(text) * 2 // 3] + random_text(6, 1000),
        random_text(7, 3000),
        None,
    ]
    docs_df = fingerprint_documents(documents(spark, texts))
    docs_df = docs_df.withColumn(
        "near", jaccard_similarity("fingerprint", winnow(lit(text)))
    )
    docs_df = docs_df.withColumn(
        "own", jaccard_similarity("fingerprint", "fingerprint")
    )
    assert collect_by_doc_id(docs_df, "near") == pytest.approx([1, 0.5, 0, 0], abs=0.05)
    assert collect_by_doc_id(docs_df, "own") == [1, 1, 1, 1]


def test_handles_duplicate_rows_null_ids_conflicting_columns_and_empty_input(spark):
    docs_df = fingerprint_documents(
        with_conflicting_columns(
            documents(spark, ["a", "a", ""], [1, 1, None]), "fingerprint", "hashes"
        )
    )
    formatted_df = docs_df.select("doc_id", format_fingerprint("fingerprint"), "hashes")
    assert to_row_counter(formatted_df) == {
        (1, f"0:{reference_hash('a'):X}", "own"): 2,
        (None, "", "own"): 1,
    }
    assert fingerprint_documents(documents(spark, [])).collect() == []


def test_rejects_zero_window_size():
    with pytest.raises(ValueError, match="positive"):
        compute_minimizers(Ragged.of_bytes(pa.array(["text"])), gram=2, window=0)
