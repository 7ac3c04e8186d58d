"""Near-duplicate document detection using SimHash (Charikar, STOC 2002) and Golay-code bucketing.

Only fingerprints are shuffled to find the groups, and identical fingerprints are deduplicated up front.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from loanloom.functions.expressions import ColumnOrName, aliased_columns
from loanloom.llm.columns import (
    make_chunked_udf,
    document_key,
    unique_column_name,
    rebatch_by_group,
    to_valid_utf8,
)
from loanloom.llm.golay import MAX_HAMMING_DISTANCE, GolayCode, compute_bucket_keys
from loanloom.llm.ragged import Ragged, run_start_mask, ranges, slice_by_size
from loanloom.operators.components import connected_components
from loanloom.operators.joins import lookup_join
from loanloom.operators.lineage import materialize

SHINGLE_WORDS = 4

_SEED = 42
# Each side of a bucket is split into blocks of about this many fingerprints. A tile pairs one block from each side.
_BLOCK_SIZE = 512
_PAIR_BATCH_SIZE = 1 << 20
_HASH_BATCH_SIZE = 1 << 15


def simhash(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of `text` as a long, setting each bit that is set in over half of its XXH64 shingle hashes.

    Text is lowercased (A-Z only) and split on ASCII whitespace. Every occurrence of a shingle counts. Text with fewer
    than `shingle_words` words forms a single shingle. Null or blank text has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        buffer = b"".join(
            _compute_fingerprint(data, shingle_words)
            for data in texts.cast(pa.large_binary()).to_pylist()
        )
        return pa.array(np.frombuffer(buffer, np.int64))

    return make_chunked_udf(compute_fingerprints, "long")(to_valid_utf8(text))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the minimum `doc_id` in its group.

    Groups are the connected components of fingerprints that differ in at most `distance` bits, so null and blank texts
    share a group. Duplicate rows are preserved. `component_id` is null only if every `doc_id` in the group is null.
    """
    return _assign_groups(docs, shingle_words, distance).select(
        "document.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row per group from `find_near_duplicate_groups`, choosing one with the minimum `doc_id`."""
    key_col = unique_column_name(docs, "document")
    representatives = (
        _assign_groups(docs, shingle_words, distance)
        .where("document = leader")
        .select(col("leader").alias(key_col))
    )
    # Drop duplicate rows before the shuffle to avoid hot keys. The join reuses that shuffle as long as both join keys
    # have exactly the same type.
    keyed_docs = docs.withColumn(
        key_col, document_key().cast(representatives.schema[key_col].dataType)
    )
    return (
        keyed_docs.dropDuplicates([key_col])
        .join(representatives.distinct(), key_col)
        .drop(key_col)
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    distance: int = MAX_HAMMING_DISTANCE,
    block_size: int = _BLOCK_SIZE,
) -> DataFrame:
    """Return edges (`a`, `b`) between distinct fingerprints with the same connectivity as all pairs within `distance` bits.

    Candidate pairs are verified within their bucket, and only a spanning forest of the matches is emitted.
    """
    if not 0 <= distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(f"distance must lie between 0 and {MAX_HAMMING_DISTANCE}")
    code = GolayCode()

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(compute_bucket_keys(code, batch[0].to_numpy())),
                ["key", "side", "fingerprint"],
            )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_group(batches, "tile"):
            for src, dst in _find_near_pairs(
                *(column.to_numpy() for column in tiles.columns), distance
            ):
                yield pa.record_batch(list(_spanning_forest(src, dst)), ["a", "b"])

    entries = fingerprints.select("fingerprint").mapInArrow(
        assign_buckets, "key long, side boolean, fingerprint long"
    )
    tiled = (
        _split_buckets_into_tiles(entries, block_size)
        .repartition("tile")
        .sortWithinPartitions("tile", "side")
    )
    return tiled.mapInArrow(verify_candidates, "a long, b long")


def _assign_groups(docs: DataFrame, shingle_words: int, distance: int) -> DataFrame:
    """Return each row's `document` key, its `fingerprint` and the key of its group's representative (`leader`)."""
    fingerprints = docs.select(
        document_key().alias("document"),
        simhash("text", shingle_words).alias("fingerprint"),
    )
    fingerprints = materialize(fingerprints)
    first_doc_expr = "min(struct(document.doc_id IS NULL AS unnamed, document))"
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(*aliased_columns(first=first_doc_expr))
    )
    components = connected_components(
        find_near_duplicate_edges(distinct, distance)
    ).withColumnRenamed("node", "fingerprint")
    representatives = (
        distinct.join(components, "fingerprint")
        .groupBy("component")
        .agg(*aliased_columns(leader="min(first).document"))
    )
    labeled_components = lookup_join(
        components, materialize(representatives), "component"
    )
    assignments = distinct.join(labeled_components, "fingerprint", "left").select(
        "fingerprint", *aliased_columns(leader="coalesce(leader, first.document)")
    )
    return lookup_join(fingerprints, assignments, "fingerprint")


def _split_buckets_into_tiles(entries: DataFrame, block_size: int) -> DataFrame:
    """Salt bucket keys to split oversized buckets into tiles of bounded size. Other buckets remain a single tile."""
    block_counts = aliased_columns(
        across=f"int(ceil(count_if(side) / {block_size}))",
        down=f"int(ceil(count_if(NOT side) / {block_size}))",
    )
    oversized_buckets = materialize(
        entries.groupBy("key").agg(*block_counts).where("greatest(across, down) > 1")
    )
    salted = lookup_join(entries, oversized_buckets, "key", "left").select(
        "key",
        "side",
        "fingerprint",
        *aliased_columns(
            own="int(pmod(xxhash64(fingerprint), greatest(IF(side, across, down), 1)))",
            other="explode(sequence(0, greatest(IF(side, down, across), 1) - 1))",
        ),
    )
    # Tile ID collisions are harmless: they only add candidates to verify.
    tile_expr = "IF(own = 0 AND other = 0, key, xxhash64(key, IF(side, own, other), IF(side, other, own)))"
    return salted.select(*aliased_columns(tile=tile_expr), "side", "fingerprint")


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _find_near_pairs(
    tiles: np.ndarray, sides: np.ndarray, fingerprints: np.ndarray, distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cross join the two sides of each tile and yield pairs of distinct fingerprints within `distance` bits.

    Entries must be sorted by tile and side.
    """
    build_side = Ragged(
        ~sides, np.append(np.flatnonzero(run_start_mask(tiles)), len(tiles))
    )
    probes = fingerprints[sides]
    probe_tiles = build_side.owners()[sides]
    starts = build_side.starts[probe_tiles]
    counts = build_side.sums()[probe_tiles]
    for batch_slice in slice_by_size(counts, _PAIR_BATCH_SIZE):
        src = np.repeat(probes[batch_slice], counts[batch_slice])
        dst = fingerprints[ranges(starts[batch_slice], counts[batch_slice])]
        is_match = (np.bitwise_count((src ^ dst).view(np.uint64)) <= distance) & (
            src != dst
        )
        yield src[is_match], dst[is_match]


def _spanning_forest(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to a spanning forest that links each non-root node to the minimum node in its component."""
    nodes, endpoints = np.unique(np.concatenate((src, dst)), return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]
