"""Fuzzy matching of strings at edit distance 1, without pairwise comparison."""

from pyspark.sql import DataFrame

from loanloom.functions.expressions import aliased_columns
from loanloom.operators.joins import lookup_join
from loanloom.operators.lineage import materialize


def find_single_edit_edges(texts: DataFrame) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the graph of all string pairs at edit distance 1.

    `texts` has the columns `block`, `text` and `node`, with one row per block and non-empty string. Only strings with
    the same blocking key (`block`) are matched.

    Two strings differ by one insertion, deletion or substitution if and only if they match the same pattern with a
    single wildcard (`gap`) for zero or one character. All strings matching a pattern are linked to its minimum node, and
    their number is bounded by the alphabet size. A single edit leaves one half of a string unchanged, so patterns are
    generated only for the few candidates that share a half with another string.
    """
    unchanged_half_expr = (
        "IF(head_intact, left(text, middle), right(text, width - middle))"
    )
    # A pattern's `width` includes the wildcard, so it equals the string length or the string length plus one.
    halves = (
        texts.selectExpr("*", "explode(array(length(text), length(text) + 1)) AS width")
        .selectExpr(
            "*",
            "int(width DIV 2) AS middle",
            "explode(array(true, false)) AS head_intact",
        )
        .where("head_intact OR middle > 0")
        .selectExpr(
            "*", f"xxhash64(block, width, head_intact, {unchanged_half_expr}) AS half"
        )
    )
    shared_halves = materialize(
        halves.groupBy("half")
        .agg(
            *aliased_columns(
                texts="count(*)", gap_filled="bool_or(width = length(text))"
            )
        )
        .where("texts > 1 AND gap_filled")
        .select("half")
    )
    return (
        lookup_join(halves, shared_halves, "half", "left_semi")
        .selectExpr(
            "*",
            "explode(IF(head_intact, sequence(middle + 1, width), sequence(1, middle))) AS gap",
        )
        .selectExpr(
            "node",
            "block",
            "gap",
            "left(text, gap - 1) || right(text, width - gap) AS rest",
        )
        # Shuffle on two hashes of the pattern, so the key is 128 bits regardless of string length.
        .selectExpr(
            "node",
            "xxhash64(block, gap, rest) AS high",
            "xxhash64(rest, gap, block) AS low",
        )
        .selectExpr("min(node) OVER (PARTITION BY high, low) AS a", "node AS b")
        .where("a != b")
    )
