"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from loanloom.llm.golay import GolayCode, compute_bucket_keys
from loanloom.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
)
from loanloom.operators.relational import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    get_executed_plan,
    random_text,
    with_conflicting_columns,
)
from tests.samples import to_row_counter

GOLAY_CODE = GolayCode()
UINT64_MASK = (1 << 64) - 1


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def flip_bits(value: int, bits) -> int:
    return value ^ sum(1 << bit for bit in bits)


def test_golay_decodes_to_codeword_within_three_bits():
    codewords = np.arange(4096) << 11 | GOLAY_CODE.syndrome(np.arange(4096) << 11)
    assert np.bitwise_count(codewords[1:]).min() == 7
    words = np.random.default_rng(1).integers(0, 1 << 23, 5000)
    assert np.bitwise_count(words ^ codewords[GOLAY_CODE.decode(words)]).max() == 3
    assert set(GOLAY_CODE.nearby(words).lengths) == {1, 6}


def test_fingerprints_within_four_bits_share_bucket_key_on_opposite_sides():
    rng = Random(2)
    for _ in range(3000):
        fingerprint = rng.getrandbits(64)
        pair = np.array(
            [
                fingerprint,
                flip_bits(
                    fingerprint, rng.sample(range(64), rng.choice([1, 2, 3, 4, 4, 4]))
                ),
            ],
            np.uint64,
        )
        keys, sides, source_fingerprints = compute_bucket_keys(
            GOLAY_CODE, pair.view(np.int64)
        )
        is_first = source_fingerprints == to_signed_int64(fingerprint)
        assert set(zip(keys[is_first], sides[is_first])) & set(
            zip(keys[~is_first], ~sides[~is_first])
        )


@pytest.mark.parametrize(("distance", "block"), [(4, 512), (4, 16), (2, 512)])
def test_connected_components_match_brute_force_including_tiled_buckets(
    cluster_like, distance, block
):
    rng = Random(3)
    dense_cluster = [
        flip_bits(UINT64_MASK, rng.sample(range(64), rng.randrange(6)))
        for _ in range(300)
    ]
    chain = [rng.getrandbits(64)]
    for _ in range(150):
        chain.append(
            flip_bits(chain[-1], rng.sample(range(64), rng.choice([2, 4, 4, 5])))
        )
    fingerprints = {to_signed_int64(value) for value in dense_cluster + chain}
    edges = find_near_duplicate_edges(
        create_small_dataframe(cluster_like, zip(fingerprints), "fingerprint long"),
        distance,
        block,
    ).collect()
    pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) & UINT64_MASK).bit_count() <= distance
    ]
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, pairs
    )
    assert len(edges) < len(pairs)


def test_fingerprints_and_groups_match_brute_force(spark):
    original = random_text(1, 600)
    near_duplicates = [
        f"{original} {random_text(seed, seed)}" for seed in range(1, 60, 3)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        original.upper(),
        *near_duplicates,
        original,
        "a b c d e",
        "a b c d " * 9,
        random_text(2, 70_000),
    ]
    fingerprints = list(map(plain_fingerprint, texts))
    pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in pairs)
    components = reference_components(range(len(texts)), pairs)
    actual = collect_by_doc_id(
        find_near_duplicate_groups(documents(spark, texts)),
        "fingerprint",
        "component_id",
    )
    assert actual == [
        (to_signed_int64(value), components[doc_id])
        for doc_id, value in enumerate(fingerprints)
    ]


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(cluster_like):
    rows = [
        (7, "same"),
        (7, "same"),
        (8, "SAME"),
        (None, "same"),
        (8, "other"),
        (None, "unnamed"),
        (3, None),
        (4, ""),
    ]
    ids, texts = zip(*rows)
    docs_df = with_conflicting_columns(
        documents(cluster_like, texts, ids),
        "document",
        "_document",
        "fingerprint",
        "leader",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert (
        deduplicated_df.columns == docs_df.columns
        and get_executed_plan(deduplicated_df).count(
            "Exchange hashpartitioning(__document"
        )
        == 2
    )
    assert to_row_counter(
        deduplicated_df, "doc_id", "text", "document"
    ) == dict.fromkeys(
        [
            (7, "same", "own"),
            (8, "other", "own"),
            (None, "unnamed", "own"),
            (3, None, "own"),
        ],
        1,
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_rejects_distance_above_supported_maximum(spark):
    with pytest.raises(ValueError, match="between 0 and 4"):
        find_near_duplicate_edges(
            create_small_dataframe(spark, [], "fingerprint long"), distance=5
        )
