"""Skew-resistant joins. Join keys must have the same type on both sides."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from loanloom.operators.frequent import find_heavy_hitters
from loanloom.operators.lineage import materialize
from loanloom.operators.sizing import estimate_input_bytes

# Target size of a hot key's salt buckets, as a fraction of an average shuffle partition.
_SALT_BUCKET_FRACTION = 0.25
# Keys with a smaller share of the rows are left to adaptive query execution; this bounds the number of hot keys.
_MIN_HOT_KEY_SHARE = 0.001
# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
_BLOOM_FILTER_WORDS = 1 << 20
# An id that takes a few bytes in Parquet takes about a hundred in a join's hash table.
_HASHED_KEY_SIZE_FACTOR = 32


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for `rows`, derived from input file sizes. Does not trigger a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of `rows` is within the session's broadcast join threshold."""
    return estimate_size_bytes(rows) <= _get_broadcast_threshold(rows)


def keys_fit_broadcast(rows: DataFrame) -> bool:
    """Return whether a hash table of the keys fits the broadcast threshold, even if the input files hold only keys."""
    input_bytes = estimate_input_bytes(rows)
    return (
        input_bytes is not None
        and input_bytes * _HASHED_KEY_SIZE_FACTOR <= _get_broadcast_threshold(rows)
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    source: DataFrame | None = None,
) -> DataFrame:
    """Join possibly skewed `rows` to a `lookup` of any size. Supports inner, left, left_semi and left_anti joins.

    A lookup within the session's broadcast threshold is left for Spark to broadcast. Otherwise, hot keys in `rows`
    are salted and the matching lookup rows are replicated for each salt. If `rows` is expensive to compute, pass its
    upstream DataFrame as `source` to detect hot keys there instead.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        return rows.join(lookup, join_keys, how)
    if how in ("left_semi", "left_anti"):
        lookup = lookup.select(*join_keys).distinct()
    salt_count_expr = _build_salt_count_expr(source or rows, join_keys)
    if salt_count_expr is None:
        return rows.join(lookup, join_keys, how)
    return (
        _add_salt(rows, salt_count_expr, "_salt")
        .join(
            _replicate_for_salts(lookup, salt_count_expr, "_salt"),
            [*join_keys, "_salt"],
            how,
        )
        .drop("_salt")
    )


def filter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter a large table to the rows whose `key` appears in the comparatively small `keys_df`.

    If there are too many keys to broadcast, a bounded broadcast Bloom filter drops most other rows before the shuffle.
    """
    filter_keys = keys_df.select(key)
    if not fits_broadcast(filter_keys):
        word_index = expr(f"pmod(xxhash64({key}), {_BLOOM_FILTER_WORDS})")
        bit_mask = expr(f"shiftleft(1L, hash({key}) & 63)")
        bloom_filter = filter_keys.groupBy(word_index.alias("_word")).agg(
            bit_or(bit_mask).alias("_bits")
        )
        might_contain = (word_index == col("_word")) & (
            bit_mask.bitwiseAND(col("_bits")) != 0
        )
        rows = rows.join(broadcast(bloom_filter), might_contain, "left_semi")
    return lookup_join(rows, filter_keys, key, "left_semi")


def dimension_join(
    rows: DataFrame, dimension: DataFrame, key: str, source: DataFrame | None = None
) -> DataFrame:
    """Like an inner `lookup_join`, but handle skew on both sides, since the dimension is not deduplicated."""
    if fits_broadcast(dimension) or fits_broadcast(rows):
        return rows.join(dimension, key)
    return _salted_join(
        rows,
        dimension,
        key,
        *(_build_salt_count_expr(side, [key]) for side in (source or rows, dimension)),
    )


def bucketed_join(rows: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Like `dimension_join`, but for materialized `rows` and a dimension bucketed by `key`.

    Salting would shuffle the whole dimension, so hot keys in `rows` are joined separately unless the dimension is
    also skewed. This rescans `rows`, but rereads only the dimension buckets that contain those keys.
    """
    if fits_broadcast(dimension) or fits_broadcast(rows):
        return rows.join(dimension, key)
    hot_keys, row_salt_count_expr = _find_hot_keys(rows, key)
    dim_salt_count_expr = _build_salt_count_expr(dimension, [key])
    if dim_salt_count_expr or not row_salt_count_expr:
        return _salted_join(
            rows, dimension, key, row_salt_count_expr, dim_salt_count_expr
        )
    is_hot_key = col(key).isin(hot_keys)
    hot_joined_df = _salted_join(
        rows.where(is_hot_key),
        dimension.where(is_hot_key),
        key,
        row_salt_count_expr,
        None,
    )
    return rows.where(~is_hot_key).join(dimension, key).unionByName(hot_joined_df)


def _salted_join(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    row_salt_count_expr: str | None,
    dim_salt_count_expr: str | None,
) -> DataFrame:
    if row_salt_count_expr:
        rows, dimension = _add_salt(
            rows, row_salt_count_expr, "_row_salt"
        ), _replicate_for_salts(dimension, row_salt_count_expr, "_row_salt")
    if dim_salt_count_expr:
        rows, dimension = _replicate_for_salts(
            rows, dim_salt_count_expr, "_salt"
        ), _add_salt(dimension, dim_salt_count_expr, "_salt")
    salt_cols = [
        salt_col for salt_col in ("_row_salt", "_salt") if salt_col in rows.columns
    ]
    return rows.join(dimension, [key, *salt_cols]).drop(*salt_cols)


def join_group_results(
    rows: DataFrame, aggregates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join group aggregates back to each row, like a window aggregate but without confining a group to one task.

    `aggregates` has one row per group, and the join is null-safe. Spark cannot estimate the number of groups, so the
    aggregates are materialized first and their actual size determines whether they are broadcast.
    """
    group_key_expr = f"struct({', '.join(keys)}) AS _group"
    lookup = materialize(aggregates).selectExpr("*", group_key_expr).drop(*keys)
    return lookup_join(rows.selectExpr("*", group_key_expr), lookup, "_group").drop(
        "_group"
    )


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _build_salt_count_expr(rows: DataFrame, keys: Sequence[str]) -> str | None:
    """Scan the keys once and return a SQL expression for each key's salt bucket count, or None if no key is hot."""
    key_hash = f"xxhash64({', '.join(keys)})"
    bucket_share = _SALT_BUCKET_FRACTION / int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_keys = find_heavy_hitters(
        rows, key_hash, max(bucket_share, _MIN_HOT_KEY_SHARE)
    ).collect()
    hashes = ", ".join(f"{key.value}L" for key in hot_keys)
    salt_counts_by_hash = ", ".join(
        f"{key.value}L, {math.ceil(key.estimate / key.total / bucket_share)}"
        for key in hot_keys
    )
    return (
        f"IF({key_hash} IN ({hashes}), map({salt_counts_by_hash})[{key_hash}], 1)"
        if hot_keys
        else None
    )


def _find_hot_keys(rows: DataFrame, key: str) -> tuple[list, str | None]:
    """Return a column's hot values, for bucket pruning, and their salt count expression (None if no key is hot)."""
    bucket_share = _SALT_BUCKET_FRACTION / int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    heavy_hitters = find_heavy_hitters(rows, key, max(bucket_share, _MIN_HOT_KEY_SHARE))
    hot_keys = heavy_hitters.selectExpr("*", "xxhash64(value) AS hash").collect()
    salt_counts_by_hash = ", ".join(
        f"{row.hash}L, {math.ceil(row.estimate / row.total / bucket_share)}"
        for row in hot_keys
    )
    salt_count_expr = (
        f"coalesce(try_element_at(map({salt_counts_by_hash}), xxhash64({key})), 1)"
        if hot_keys
        else None
    )
    return [row.value for row in hot_keys], salt_count_expr


def _add_salt(rows: DataFrame, salt_count_expr: str, salt_col: str) -> DataFrame:
    # Salt by partition id: unlike a random number, it is stable across task retries, and unlike a row hash, it also
    # spreads exact duplicates.
    return rows.selectExpr(
        "*", f"pmod(spark_partition_id(), {salt_count_expr}) AS {salt_col}"
    )


def _replicate_for_salts(
    rows: DataFrame, salt_count_expr: str, salt_col: str
) -> DataFrame:
    return rows.selectExpr(
        "*", f"explode(sequence(0, {salt_count_expr} - 1)) AS {salt_col}"
    )
