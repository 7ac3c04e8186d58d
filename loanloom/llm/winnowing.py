"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003). Requires no shuffle."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    arrow_udf,
    coalesce,
    concat,
    concat_ws,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from loanloom.functions.expressions import ColumnOrName, as_column
from loanloom.llm.columns import (
    iter_chunks,
    let,
    to_struct_array,
    prefix_scan,
    to_valid_utf8,
)
from loanloom.llm.ragged import Ragged
from loanloom.llm.rolling import compute_minimizers

GRAM_SIZE = 16
WINDOW_SIZE = 33


def winnow(
    text: ColumnOrName, gram_size: int = GRAM_SIZE, window_size: int = WINDOW_SIZE
) -> Column:
    """Fingerprint the full text, returning the selected k-gram `hashes` and their `positions` in code points.

    The minimum hash of every `window_size` consecutive k-grams is selected, taking the rightmost on ties. A common
    substring of `gram_size + window_size - 1` characters guarantees a shared hash, while matches shorter than
    `gram_size` are not detected. Text shorter than one window has one hash, and null or empty text has none.
    """

    def fingerprint_chunk(texts: pa.Array) -> pa.Array:
        minimizers = compute_minimizers(
            Ragged.of_code_points(texts), gram_size, window_size
        )
        hashes = Ragged(
            minimizers.hashes,
            np.searchsorted(minimizers.rows, np.arange(len(texts) + 1)),
        )
        positions = hashes.with_values(minimizers.positions.astype(np.int32))
        return to_struct_array(hashes=hashes.to_lists(), positions=positions.to_lists())

    # Fingerprints are small enough to return a full batch at a time, which lets several columns share one Python worker.
    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [fingerprint_chunk(chunk) for chunk in iter_chunks(texts)]
        )

    return arrow_udf(fingerprint_batch, "hashes array<long>, positions array<int>")(
        to_valid_utf8(text)
    )


def fingerprint_documents(
    docs: DataFrame, gram_size: int = GRAM_SIZE, window_size: int = WINDOW_SIZE
) -> DataFrame:
    """Add a `fingerprint` column by applying `winnow` to `text`. Deterministic across rows and runs."""
    return docs.withColumn("fingerprint", winnow("text", gram_size, window_size))


def jaccard_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    left_hashes = as_column(left)["hashes"]
    right_hashes = as_column(right)["hashes"]
    intersection_size = size(array_intersect(left_hashes, right_hashes))
    union_size = size(array_union(left_hashes, right_hashes))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def matched_positions(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the start positions of the k-grams in `left` whose hashes also appear in `right`."""
    left_col = as_column(left)
    right_hashes = as_column(right)["hashes"]
    # Right-side hashes get position -1, so each sorts immediately before the left-side entries it matches.
    entries = concat(
        zip_with(
            left_col["hashes"],
            left_col["positions"],
            lambda value, pos: struct(value.alias("hash"), pos.alias("at")),
        ),
        transform(
            right_hashes, lambda value: struct(value.alias("hash"), lit(-1).alias("at"))
        ),
    )

    def find_matches(sorted_entries: Column) -> Column:
        last_right_hashes = prefix_scan(
            transform(
                sorted_entries, lambda entry: when(entry["at"] < 0, entry["hash"])
            ),
            greatest,
        )
        positions = zip_with(
            sorted_entries,
            last_right_hashes,
            lambda entry, right_hash: when(entry["hash"] == right_hash, entry["at"]),
        )
        return sort_array(F.filter(positions, lambda pos: pos >= 0))

    return let(sort_array(entries), find_matches)


def format_fingerprint(fingerprint: ColumnOrName) -> Column:
    """Format a fingerprint as `position:HASH,position:HASH,...`, with hashes in hex."""
    column = as_column(fingerprint)
    entries = zip_with(
        column["positions"],
        column["hashes"],
        lambda pos, value: concat_ws(":", pos, F.hex(value)),
    )
    return array_join(entries, ",")
