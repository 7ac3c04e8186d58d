"""Test the column-wise index against a full suffix sort, and substring deduplication against brute force."""

import os
from collections import Counter
from itertools import groupby, pairwise
from random import Random

import pyarrow as pa
import pytest

from loanloom.llm.collection_index import START_SENTINEL, CollectionIndex
from loanloom.llm.ragged import Ragged
from loanloom.llm.repeats import remove_duplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    random_text,
    with_conflicting_columns,
)
from tests.samples import to_row_counter


def reference_remove_repeats(
    texts: list[str | None], min_bytes: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + min_bytes]
        for data in encoded_texts
        for i in range(len(data) - min_bytes + 1)
    )
    results = []
    for data in encoded_texts:
        removed_mask = bytearray(len(data))
        for i in range(len(data) - min_bytes + 1):
            if window_counts[data[i : i + min_bytes]] > 1:
                removed_mask[i : i + min_bytes] = b"\1" * min_bytes
        runs = [
            list(run)
            for removed, run in groupby(range(len(data)), removed_mask.__getitem__)
            if removed
        ]
        results.append(
            (
                [(run[0], run[-1] + 1) for run in runs],
                bytes(b for b, removed in zip(data, removed_mask) if not removed),
            )
        )
    return results


def random_letters(seed: int, length: int, alphabet: str = "abcdefghijklmnop") -> str:
    return "".join(Random(seed).choices(alphabet, k=length))


@pytest.mark.parametrize("seed", range(25))
def test_index_matches_naive_suffix_sort(seed, tmp_path):
    rng = Random(seed)
    alphabet = b"a\x00\xfeb"[: rng.randint(1, 4)]
    strings = [
        bytes(rng.choices(alphabet, k=rng.randrange(130)))
        for _ in range(rng.randrange(8))
    ]
    # Add a duplicate string and a rare symbol whose index rows are far apart.
    strings += [*strings[:1], b"?\x00", b"?\xfe"][: seed % 4]
    suffixes = sorted(
        (data[i:], string_id, i)
        for string_id, data in enumerate(strings)
        for i in range(len(data) + 1)
    )
    index = CollectionIndex(
        Ragged.of_bytes(pa.array(strings, pa.binary())), tmp_path.as_uri()
    )
    assert not list(tmp_path.iterdir())
    assert index.transform.tolist() == [
        strings[string_id][i - 1] if i else START_SENTINEL
        for _, string_id, i in suffixes
    ]
    assert index.common.tolist()[1:] == [
        len(os.path.commonprefix([a[0], b[0]])) for a, b in pairwise(suffixes)
    ]
    row_by_position = {
        (string_id, i): row
        for row, (suffix, string_id, i) in enumerate(suffixes)
        if suffix
    }
    assert index.suffix_rows().tolist() == [
        row for _, row in sorted(row_by_position.items())
    ]


def test_removes_all_repeats_of_at_least_400_bytes_and_keeps_shorter_ones(spark):
    at_threshold = random_letters(1, 400)
    short = random_letters(2, 399)
    split_text = random_letters(3, 500)
    long = random_text(4, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{separator}{at_threshold}{separator}{short}{separator}"
            for separator in "123"
        ),
        at_threshold,
        *(short, short),
        *(split_text[:250], split_text[250:], split_text),
        *("x" * 400, "y" * 401, "ab" * 201, "z" * 5000),
        f"{random_letters(5, 450)} between {random_letters(5, 450)}",
        *(f"é{random_letters(6, 420)}é", f"©{random_letters(6, 420)}è"),
        *(
            random_letters(7, 400) + random_letters(8, 400),
            random_letters(7, 400) + "!" + random_letters(8, 400),
        ),
        *(long, f"{long[1000:4000]}#{long[4001:4300]}#{long[4301:90_000]}"),
    ]
    deduplicated_df = remove_duplicate_substrings(documents(spark, texts))
    actual = [
        ([tuple(span) for span in spans], kept)
        for spans, kept in collect_by_doc_id(deduplicated_df, "removed", "kept")
    ]
    assert actual == reference_remove_repeats(texts, 400)
    assert "��" in collect_by_doc_id(deduplicated_df, "kept_text")


def test_splits_oversized_shards_without_missing_duplicates(cluster_like):
    passage = random_letters(1, 70, "abc")
    texts = [
        random_letters(seed, 30, "abc")
        + passage[seed % 20 :]
        + random_letters(-seed, 40, "ab")
        for seed in range(2, 60)
    ]
    texts += [
        random_letters(9, 41),
        random_letters(9, 41),
        "k" * 45,
        random_letters(10, 200),
    ]
    deduplicated_df = remove_duplicate_substrings(
        documents(cluster_like, texts), min_bytes=40, shard_bytes=100
    )
    actual = [
        ([tuple(span) for span in spans], kept)
        for spans, kept in collect_by_doc_id(deduplicated_df, "removed", "kept")
    ]
    assert actual == reference_remove_repeats(texts, 40)


def test_handles_duplicate_rows_null_or_duplicate_ids_and_conflicting_columns(spark):
    rows = [
        (1, "twice the same"),
        (1, "twice the same"),
        (1, "once, and no more"),
        (None, "<same>"),
        (None, "unnamed"),
    ]
    ids, texts = zip(*rows)
    docs_df = with_conflicting_columns(
        documents(spark, texts, ids),
        "document",
        "spans",
        "data",
        "owner",
        "kept",
        "removed",
    )
    assert to_row_counter(
        remove_duplicate_substrings(docs_df, min_bytes=4),
        "doc_id",
        "kept_text",
        "spans",
    ) == {
        (1, "", "own"): 2,
        (1, "once, and no more", "own"): 1,
        (None, "<>", "own"): 1,
        (None, "unnamed", "own"): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
