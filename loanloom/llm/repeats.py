"""Exact substring deduplication across a corpus using suffix arrays (Lee et al., ACL 2022).

A window is a substring of `min_bytes` bytes. It is a duplicate if its suffix shares a prefix of that length with an
adjacent suffix in sorted order. A single suffix array of the corpus would have to fit on one machine, so the corpus is
partitioned into shards that hold all copies of their windows, and each shard gets its own `CollectionIndex`:

1. A window's anchor is its minimizer, the minimum hash of its n-grams. Equal windows have equal anchors, so a window
   whose anchor is unique in the corpus does not need indexing. This prunes most of the text.
2. Every other anchor is assigned to the shard of the first document that contains it. Adjacent windows usually map to
   the same shard, so they are shuffled together as long pieces.
3. Identical pieces are deduplicated and indexed once, with a copy count.
4. An oversized shard, such as one for a passage found in a third of all documents, is resharded using anchors of longer
   n-grams. At the final level an n-gram is a whole window, and each shard has only one distinct piece.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    get,
    inline,
    least,
    lit,
    make_valid_utf8,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

from loanloom.functions.expressions import aliased_columns
from loanloom.llm.collection_index import CollectionIndex
from loanloom.llm.columns import (
    make_chunked_udf,
    document_key,
    let,
    to_struct_array,
    unique_column_name,
    rebatch_by_group,
    to_valid_utf8,
)
from loanloom.llm.ragged import Ragged, run_start_mask, slice_by_size
from loanloom.llm.rolling import compute_minimizers
from loanloom.operators.joins import lookup_join
from loanloom.operators.lineage import materialize, create_temp_dir
from loanloom.operators.relational import union_by_name
from loanloom.session import unless_set

MIN_BYTES = 400

# Fraction of a window outside its anchor n-gram, for the initial pass and each resharding pass.
_SLACK_RATIOS = (1 / 2, 1 / 8, 1 / 40, 0)
# Long documents get one shard per 64 KB.
_HOME_BITS = 16
# Longer pieces overlap less, but take more steps to index.
_WINDOWS_PER_PIECE = 1024
# Shards are batched up to this size so that each indexing step has enough strings to process.
_COLLECTION_BYTES = 3 << 20
_SHARD_BYTES = 1 << 20
_RANGES_SCHEMA = "array<struct<start: int, end: int>>"
# Each step is materialized, so its shuffle files can be deleted as soon as it finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = _SHARD_BYTES
) -> DataFrame:
    """Remove every substring of `text` that is at least `min_bytes` long and occurs more than once in the corpus.

    All occurrences are removed, including the first. They may overlap but never cross row boundaries. A duplicate row
    therefore loses all its text, unless that is shorter than `min_bytes`. Null text is treated as empty. `doc_id` may
    be null or non-unique. Adds:

    - `removed`: the maximal removed ranges, as `start` and `end` byte offsets;
    - `kept`: the remaining bytes;
    - `kept_text`: the remaining bytes as text, with U+FFFD replacing partially removed characters.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    data = to_valid_utf8("text").cast("binary")
    with unless_set(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        duplicate_spans = _DuplicateSubstringSearch(min_bytes, shard_bytes).spans(
            docs.select(document_key().alias("owner"), data.alias("data"))
        )
    key_col = unique_column_name(docs, "document")
    spans_col = unique_column_name(docs, "spans")
    joined = docs.withColumn(key_col, document_key()).join(
        duplicate_spans.toDF(key_col, spans_col), key_col, "left"
    )
    removed = coalesce(spans_col, array().cast(_RANGES_SCHEMA))
    kept_parts = let(data, lambda text_bytes: _split_around_spans(text_bytes, removed))
    kept_bytes = array_join(kept_parts, "").cast("binary")
    kept_text = array_join(transform(kept_parts, make_valid_utf8), "")
    return joined.withColumns(
        {"removed": removed, "kept": kept_bytes, "kept_text": kept_text}
    ).drop(key_col, spans_col)


@dataclass(frozen=True)
class _DuplicateSubstringSearch:
    """Sharded search for duplicate substrings.

    In intermediate DataFrames, `start` and `end` delimit a range of window start offsets within an `owner`.
    """

    min_bytes: int
    shard_bytes: int

    def spans(self, texts: DataFrame) -> DataFrame:
        """Return the maximal duplicate byte ranges in `data` for each `owner` that has any."""
        initial_ngram_size, *reshard_ngram_sizes = (
            self.min_bytes - int(self.min_bytes * slack) for slack in _SLACK_RATIOS
        )
        windows = self._repeated(
            self._suspects(texts, initial_ngram_size), reshard_ngram_sizes
        )
        byte_ranges = sort_array(
            collect_set(struct("start", (col("end") + self.min_bytes - 1).alias("end")))
        )
        spans = _merge_adjacent_ranges(
            byte_ranges, lambda prev, curr: curr["start"] <= prev["end"]
        )
        return _collect_ranges_by_document(windows, spans.alias("spans"))

    def _suspects(self, texts: DataFrame, ngram_size: int) -> DataFrame:
        """Return candidate pieces covering every window whose anchor is not unique."""
        segments = materialize(
            texts.select("owner", inline(self._segments(ngram_size)))
        )
        shard_expr = f"min(shiftleft(xxhash64(owner), {32 - _HOME_BITS}) | shiftright(start, {_HOME_BITS}))"
        anchors = segments.groupBy("anchor").agg(
            *aliased_columns(shard=shard_expr, shared="count(*) > 1 OR bool_or(recurs)")
        )
        sharded_segments = lookup_join(
            segments, materialize(anchors.where("shared").drop("shared")), "anchor"
        )
        merged_ranges = _merge_adjacent_ranges(
            sort_array(
                collect_set(struct("start", "end", "shard", lit(True).alias("recurs")))
            ),
            lambda prev, curr: (curr["start"] == prev["end"])
            & (curr["shard"] == prev["shard"]),
        )
        candidate_ranges = _collect_ranges_by_document(
            sharded_segments, merged_ranges.alias("stretches")
        )
        candidate_texts = texts.join(candidate_ranges, "owner").withColumn(
            "copies", lit(1)
        )
        return materialize(self._pieces(candidate_texts, "shard"))

    def _repeated(
        self, pieces: DataFrame, reshard_ngram_sizes: Sequence[int]
    ) -> DataFrame:
        """Find the duplicate windows in `pieces`, recursively splitting oversized shards."""
        distinct_pieces = pieces.groupBy("shard", "data").agg(
            *aliased_columns(copies="sum(copies)", recurs="bool_or(recurs)")
        )
        distinct_pieces = materialize(
            distinct_pieces.select(
                "*", *aliased_columns(piece="sha2(data, 256)", size="length(data)")
            )
        )
        resharded_windows = []
        if reshard_ngram_sizes:
            shard_sizes = distinct_pieces.groupBy("shard").agg(
                *aliased_columns(size="sum(size)")
            )
            oversized_shards = materialize(
                shard_sizes.where(col("size") > self.shard_bytes).select("shard")
            )
            if not oversized_shards.isEmpty():
                resegmented = lookup_join(
                    distinct_pieces, oversized_shards, "shard"
                ).select(
                    col("piece").alias("owner"),
                    "data",
                    "copies",
                    self._segments(reshard_ngram_sizes[0]).alias("stretches"),
                )
                resharded_windows.append(
                    self._repeated(
                        self._pieces(resegmented, "anchor"), reshard_ngram_sizes[1:]
                    )
                )
                distinct_pieces = lookup_join(
                    distinct_pieces, oversized_shards, "shard", "left_anti"
                )
        windows = union_by_name([self._indexed(distinct_pieces), *resharded_windows])
        ranges = sort_array(collect_list(struct("start", "end")))
        ranges = _merge_adjacent_ranges(
            ranges, lambda prev, curr: curr["start"] == prev["end"]
        )
        ranges_by_piece = materialize(
            windows.groupBy(col("owner").alias("piece")).agg(ranges.alias("ranges"))
        )
        piece_offsets = pieces.select(
            "owner", *aliased_columns(offset="start", piece="sha2(data, 256)")
        )
        relative_ranges = lookup_join(piece_offsets, ranges_by_piece, "piece").select(
            "owner", "offset", inline("ranges")
        )
        return relative_ranges.select(
            "owner", *aliased_columns(start="offset + start", end="offset + end")
        )

    def _indexed(self, distinct_pieces: DataFrame) -> DataFrame:
        """Index the shards and return the duplicate windows of each piece."""
        min_bytes = self.min_bytes
        temp_dir = create_temp_dir(distinct_pieces.sparkSession, "indexes")

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shards in rebatch_by_group(batches, "shard"):
                for collection in _iter_collections(shards):
                    yield _find_repeated_windows(collection, min_bytes, temp_dir)

        # Indexing costs far more than reading, so set the partition count to stop AQE from coalescing small partitions.
        num_partitions = int(
            distinct_pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        partitioned = distinct_pieces.repartition(
            num_partitions, "shard"
        ).sortWithinPartitions("shard")
        return partitioned.mapInArrow(
            search_partition, "owner string, start int, end int"
        )

    def _segments(self, ngram_size: int) -> Column:
        """Split `data` into runs of windows that share an `anchor`, flagging whether it `recurs` within the run."""
        min_bytes = self.min_bytes
        result_type = (
            "array<struct<anchor: long, start: int, end: int, recurs: boolean>>"
        )
        return make_chunked_udf(
            lambda strings: _build_anchored_segments(strings, ngram_size, min_bytes),
            result_type,
        )(col("data"))

    def _pieces(self, texts: DataFrame, shard_field: str) -> DataFrame:
        """Slice `data` into pieces covering the window ranges in `stretches`. Each window is in exactly one piece."""

        def split_range(data: Column, window_range: Column) -> Column:
            def build_piece(start: Column) -> Column:
                length = (
                    least(window_range["end"] - start, lit(_WINDOWS_PER_PIECE))
                    + self.min_bytes
                    - 1
                )
                return struct(
                    window_range[shard_field].alias("shard"),
                    window_range["recurs"].alias("recurs"),
                    start.alias("start"),
                    substring(data, start + 1, length).alias("data"),
                )

            return transform(
                sequence(
                    window_range["start"],
                    window_range["end"] - 1,
                    lit(_WINDOWS_PER_PIECE),
                ),
                build_piece,
            )

        pieces = let(
            col("data"),
            lambda data: flatten(
                transform(
                    "stretches", lambda window_range: split_range(data, window_range)
                )
            ),
        )
        return texts.select("owner", "copies", inline(pieces))


def _collect_ranges_by_document(df: DataFrame, ranges: Column) -> DataFrame:
    """Aggregate `ranges` by `owner` and add a shuffle hash join hint.

    The result grows with the corpus, and a hash join avoids sorting the texts. Only duplicate rows can make an owner a
    hot key on the text side, and AQE splits skewed partitions on that side of the join.
    """
    return materialize(df.groupBy("owner").agg(ranges)).hint("shuffle_hash")


def _merge_adjacent_ranges(
    ranges: Column, should_merge: Callable[[Column, Column], Column]
) -> Column:
    """Merge consecutive sorted `ranges` wherever `should_merge(prev, curr)` is true."""

    def merge(items: Column) -> Column:
        run_starts = F.filter(
            items,
            lambda item, i: ~should_merge(get(items, i - 1), item).eqNullSafe(True),
        )
        run_ends = F.filter(
            items,
            lambda item, i: ~should_merge(item, get(items, i + 1)).eqNullSafe(True),
        )
        return zip_with(
            run_starts,
            run_ends,
            lambda first, last: first.withField("end", last["end"]),
        )

    return let(ranges, merge)


def _split_around_spans(data: Column, spans: Column) -> Column:
    """Return the parts of `data` outside `spans`, as strings that may start or end mid-character."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], F.length(data))
    return zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )


def _build_anchored_segments(
    strings: pa.Array, ngram_size: int, min_bytes: int
) -> pa.Array:
    data = Ragged.of_bytes(strings)
    minimizers = compute_minimizers(data, ngram_size, min_bytes - ngram_size + 1)
    run_starts = np.flatnonzero(
        run_start_mask(minimizers.rows) | run_start_mask(minimizers.hashes)
    )
    row_indices = minimizers.rows[run_starts]
    starts = minimizers.first_windows[run_starts]
    ends = np.where(
        np.roll(run_start_mask(row_indices), -1),
        data.lengths[row_indices] - min_bytes + 1,
        np.roll(starts, -1),
    )
    segments = to_struct_array(
        anchor=minimizers.hashes[run_starts],
        start=starts.astype(np.int32),
        end=ends.astype(np.int32),
        recurs=np.diff(run_starts, append=len(minimizers.rows)) > 1,
    )
    is_nonempty = ends > starts
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices[is_nonempty], np.arange(len(data) + 1)),
        segments.filter(is_nonempty),
    )


def _iter_collections(pieces: pa.Table) -> Iterator[pa.Table]:
    """Batch whole shards into similarly sized collections, skipping shards whose anchor occurs only once."""
    weights = pieces["copies"].to_numpy() + pieces["recurs"].to_numpy()
    shards = Ragged(
        weights,
        np.append(
            np.flatnonzero(run_start_mask(pieces["shard"].to_numpy())), len(pieces)
        ),
    )
    piece_indices = shards.with_values(np.arange(len(pieces))).take(
        np.flatnonzero(shards.sums() > 1)
    )
    sizes = piece_indices.with_values(
        pieces["size"].to_numpy()[piece_indices.values]
    ).sums()
    for shard_slice in slice_by_size(
        sizes, sizes.sum() // (sizes.sum() // _COLLECTION_BYTES + 1) + 1
    ):
        yield pieces.take(
            piece_indices.values[
                piece_indices.offsets[shard_slice.start] : piece_indices.offsets[
                    shard_slice.stop
                ]
            ]
        )


def _find_repeated_windows(
    pieces: pa.Table, min_bytes: int, temp_dir: str
) -> pa.RecordBatch:
    strings = Ragged.of_bytes(pieces["data"].combine_chunks())
    index = CollectionIndex(strings, temp_dir)
    # Suffixes that start with the same window form a contiguous interval of the suffix array.
    interval_ids = np.cumsum(index.common < min_bytes)[index.suffix_rows()]
    occurrences = np.bincount(
        interval_ids, np.repeat(pieces["copies"].to_numpy(), strings.lengths)
    )
    is_window = strings.positions() <= np.repeat(
        strings.lengths - min_bytes, strings.lengths
    )
    is_repeated = is_window & (occurrences > 1)[interval_ids]
    is_run_start = run_start_mask(is_repeated)
    is_run_start[strings.starts] = True
    boundaries = np.append(np.flatnonzero(is_run_start), len(is_run_start))
    starts = boundaries[:-1][is_repeated[is_run_start]]
    ends = boundaries[1:][is_repeated[is_run_start]]
    piece_indices = np.searchsorted(strings.offsets, starts, "right") - 1
    relative_offsets = [
        (offsets - strings.offsets[piece_indices]).astype(np.int32)
        for offsets in (starts, ends)
    ]
    return pa.record_batch(
        [pieces["piece"].combine_chunks().take(piece_indices), *relative_offsets],
        ["owner", "start", "end"],
    )
