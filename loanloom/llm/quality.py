"""Document quality rules based on word counts, repetition and tokenizer fertility.

The public tokenizer's vocabulary was trained on natural text, so natural text has many characters per token, almost no
byte fallback and high token entropy. Low-quality text scores poorly on at least one of these metrics.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    struct,
    when,
)

from loanloom.functions.expressions import aliased_columns
from loanloom.llm.columns import (
    make_chunked_udf,
    to_struct_array,
    unique_column_name,
    to_valid_utf8,
    with_struct_fields,
)
from loanloom.llm.ragged import Ragged, dense_ids
from loanloom.llm.vocabularies import (
    SentencePieceVocabulary,
    load_sentencepiece_vocabulary,
)
from loanloom.llm.words import factorize_strings
from loanloom.operators.joins import join_group_results, lookup_join
from loanloom.operators.lineage import materialize

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_NGRAM_SIZE = 5

# Characters treated as symbols and as word separators.
_SYMBOLS = "#*$%&|<>"
_WHITESPACE = " \t\n\v\f\r"
# Inclusive code point ranges for the letters of each script.
_SCRIPT_RANGES = {
    "Latin": ((0x41, 0x5A), (0x61, 0x7A), (0xC0, 0x24F), (0x1E00, 0x1EFF)),
    "Greek": ((0x370, 0x3FF),),
    "Cyrillic": ((0x400, 0x52F),),
    "Hebrew": ((0x590, 0x5FF),),
    "Arabic": ((0x600, 0x6FF),),
    "Brahmic": ((0x900, 0x109F), (0x1780, 0x17FF)),
    "CJK": ((0x3040, 0x30FF), (0x3400, 0x9FFF), (0xAC00, 0xD7AF)),
    "Other": ((0x530, 0x58F), (0x700, 0x8FF), (0x10A0, 0x177F), (0x1800, 0x1DFF)),
}
# A text of n tokens has at most log2(n) bits of entropy. The entropy of natural text plateaus at this many tokens.
_SATURATING_TOKENS = 256
# Minimum tolerances within a peer group: a ratio of characters per token, a fraction of byte tokens, and entropy bits.
_CHARS_MARGIN = 0.75
_BYTE_MARGIN = 0.1
_ENTROPY_MARGIN = 0.3
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, script string, "
    "n_tokens long, chars_per_token double, fallback_share double, token_entropy double"
)


@dataclass(frozen=True)
class FertilityBounds:
    """Acceptable tokenizer fertility bounds for natural text.

    Attributes:
        least_chars, most_chars: minimum and maximum characters per token.
        most_fallback: maximum fraction of byte-fallback tokens, excluding whitespace.
        least_variety: minimum token entropy, as a fraction of the maximum for the token count.
    """

    least_chars: float
    most_chars: float
    most_fallback: float
    least_variety: float = 0.65

    def holds(self) -> Column:
        max_entropy = log2(least("n_tokens", lit(_SATURATING_TOKENS)))
        return (
            col("chars_per_token").between(self.least_chars, self.most_chars)
            & (col("fallback_share") <= self.most_fallback)
            & (col("token_entropy") >= self.least_variety * max_entropy)
        )


# Loose bounds for the default vocabulary, which has Latin and Cyrillic words but only single letters of other scripts.
SCRIPT_BOUNDS = {
    "Latin": FertilityBounds(1.3, 8.0, 0.25),
    "Cyrillic": FertilityBounds(1.3, 8.0, 0.15),
    "Greek": FertilityBounds(0.7, 4.0, 0.3, 0.5),
    "Hebrew": FertilityBounds(0.7, 4.0, 0.4, 0.5),
    "Arabic": FertilityBounds(0.7, 4.0, 0.4, 0.5),
    "CJK": FertilityBounds(0.4, 4.0, 0.85, 0.5),
    "Brahmic": FertilityBounds(0.3, 4.0, 1.0, 0.35),
    "Other": FertilityBounds(0.3, 4.0, 1.0, 0.35),
}


def add_quality_metrics(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add quality metrics computed over the full `text`, splitting words on ASCII whitespace.

    Numeric metrics are 0 for null or empty text. Adds:

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (any of `#*$%&|<>`);
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words covered by a repeated 5-gram, including its first occurrence;
    - `base_failed`: true if there are fewer than 10 words or more than 20% of them are repeated;
    - `script`: the script with the most letters, with ties going to the first listed; null if there are no letters;
    - `n_tokens`, `chars_per_token`, `fallback_share` and `token_entropy` (bits), from a SentencePiece model.
    """
    vocabulary = load_sentencepiece_vocabulary(model_path)
    metrics_udf = make_chunked_udf(
        lambda texts: to_struct_array(
            **_compute_text_stats(texts), **_compute_fertility(texts, vocabulary)
        ),
        _METRICS_SCHEMA,
    )
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    )
    return with_struct_fields(docs, metrics_udf(to_valid_utf8("text"))).withColumn(
        "base_failed", base_failed
    )


def compute_language_bounds(metrics_df: DataFrame) -> DataFrame:
    """Compute outlier bounds (`band`) for each peer group (`peers`) from the documents that pass the base rules.

    Peer groups are keyed by `lang`, script and length bucket. Each bound lies three interquartile ranges beyond the
    quartile, further for small groups, and at least a fixed margin from the median. Documents with identical metrics
    are deduplicated so that copies do not bias the bounds.

    Frequent low-quality text would widen the bounds enough to pass them. To prevent this, the quartiles exclude values
    more than the margin worse than the group's high-quality quartile. That quartile represents natural text as long as
    natural text makes up more than a quarter of the group.
    """
    metric_cols = ("chars_per_token", "fallback_share", "token_entropy")
    distinct = (
        metrics_df.where("NOT base_failed")
        .select(_peer_group_key().alias("peers"), "n_tokens", *metric_cols)
        .distinct()
    )
    # Rounding leaves a few hundred distinct values per metric, and an exact percentile only stores their counts.
    rounded = materialize(
        distinct.select(
            "peers", *(F.round(name, 2).alias(name) for name in metric_cols)
        )
    )
    cutoffs = aliased_columns(
        least_chars=f"{_CHARS_MARGIN} * percentile(chars_per_token, 0.75)",
        most_fallback=f"percentile(fallback_share, 0.25) + {_BYTE_MARGIN}",
        least_entropy=f"percentile(token_entropy, 0.75) - {_ENTROPY_MARGIN}",
    )
    with_cutoffs = join_group_results(
        rounded, rounded.groupBy("peers").agg(*cutoffs), ["peers"]
    )
    inlier_filters = dict(
        zip(metric_cols, (">= least_chars", "<= most_fallback", ">= least_entropy"))
    )
    quartiles = {
        name: f"percentile({name}, array(0.25, 0.5, 0.75)) FILTER (WHERE {name} {inlier_filters[name]})"
        for name in metric_cols
    }
    scaled_iqr = {
        name: f"3 * (1 + 10 / documents) * ({name}[2] - {name}[0])"
        for name in metric_cols
    }
    bounds = aliased_columns(
        least_chars=f"least(chars_per_token[0] - {scaled_iqr['chars_per_token']}, {_CHARS_MARGIN} * chars_per_token[1])",
        most_fallback=f"greatest(fallback_share[2] + {scaled_iqr['fallback_share']}, {_BYTE_MARGIN} + fallback_share[1])",
        least_entropy=f"least(token_entropy[0] - {scaled_iqr['token_entropy']}, token_entropy[1] - {_ENTROPY_MARGIN})",
    )
    summary = with_cutoffs.groupBy("peers").agg(
        *aliased_columns(documents="count(*)", **quartiles)
    )
    return summary.select("peers", struct(*bounds).alias("band"))


def apply_quality_rules(
    metrics_df: DataFrame,
    language_bounds: DataFrame | None = None,
    script_bands: Mapping[str, FertilityBounds] = SCRIPT_BOUNDS,
) -> DataFrame:
    """Add a `kept` flag and `rejected_by`, the first failed rule, to documents with quality metrics.

    The rules are `base`, the `script` bounds and the `language` bounds, in that order. If `language_bounds` is omitted,
    it is fitted to these documents. Text without letters fails the script rule. A null `lang` is treated as its own
    language, and documents with no matching peer group skip the language rule. Identical rows get identical results.
    """
    if language_bounds is None:
        metrics_df = materialize(metrics_df)
        language_bounds = materialize(compute_language_bounds(metrics_df))
    peers_col = unique_column_name(metrics_df, "peers")
    bounds_col = unique_column_name(metrics_df, "band")
    with_bounds = lookup_join(
        metrics_df.withColumn(peers_col, _peer_group_key()),
        language_bounds.toDF(peers_col, bounds_col),
        peers_col,
        "left",
    )
    within_script_bounds = (
        when(col("script") == script, bounds.holds())
        for script, bounds in script_bands.items()
    )
    outside_language_bounds = (
        (col("chars_per_token") < col(bounds_col)["least_chars"])
        | (col("fallback_share") > col(bounds_col)["most_fallback"])
        | (col("token_entropy") < col(bounds_col)["least_entropy"])
    )
    reason = (
        when(col("base_failed"), "base")
        .when(~coalesce(*within_script_bounds, lit(False)), "script")
        .when(outside_language_bounds, "language")
    )
    return with_bounds.withColumns(
        {"kept": reason.isNull(), "rejected_by": reason}
    ).drop(peers_col, bounds_col)


def filter_by_quality(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return the rows that pass `apply_quality_rules`, with their original columns unchanged."""
    wrapped = docs.select(struct("*").alias("row"), "text", "lang")
    return (
        apply_quality_rules(add_quality_metrics(wrapped, model_path).drop("text"))
        .where("kept")
        .select("row.*")
    )


def _peer_group_key() -> Column:
    size_class = floor(log(math.sqrt(2), greatest("n_tokens", lit(1)) + 0.5))
    return struct(
        col("lang").cast("string").alias("lang"),
        "script",
        size_class.alias("size_class"),
    )


def _compute_text_stats(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
    space_class, symbol_class, other_class = range(
        len(_SCRIPT_RANGES), len(_SCRIPT_RANGES) + 3
    )
    char_classes = np.full(0x10000, other_class, np.uint8)
    (
        char_classes[[ord(char) for char in _WHITESPACE]],
        char_classes[[ord(char) for char in _SYMBOLS]],
    ) = (space_class, symbol_class)
    for script_class, blocks in enumerate(_SCRIPT_RANGES.values()):
        for first, last in blocks:
            char_classes[first : last + 1] = script_class
    chars = Ragged.of_code_points(texts)
    bin_indices = chars.owners() * (other_class + 1) + char_classes.take(
        chars.values, mode="clip"
    )
    counts = np.bincount(bin_indices, minlength=len(texts) * (other_class + 1)).reshape(
        len(texts), -1
    )
    script_counts = counts[:, :space_class]

    words = factorize_strings(pc.ascii_split_whitespace(texts))
    lines = factorize_strings(pc.split_pattern(texts, "\n"))
    return {
        "n_words": words.lengths,
        "word_chars": chars.lengths - counts[:, space_class],
        "n_symbols": counts[:, symbol_class],
        "n_dup_lines": lines.lengths - lines.value_counts()[1].lengths,
        "n_repeat_words": _count_repeated_words(words),
        "script": pa.array(list(_SCRIPT_RANGES)).take(
            pa.array(script_counts.argmax(axis=1), mask=~script_counts.any(axis=1))
        ),
    }


def _count_repeated_words(words: Ragged) -> np.ndarray:
    """Count the words covered by repeated n-grams in each text.

    N-grams are extended one word at a time, pruning those that are unique within their text at each step.
    """
    starts = np.flatnonzero(
        words.positions() <= np.repeat(words.lengths - REPEAT_NGRAM_SIZE, words.lengths)
    )
    ngram_ids = words.owners()[starts]
    for step in range(REPEAT_NGRAM_SIZE):
        ngram_ids = dense_ids(
            ngram_ids * len(words.values) + words.values[starts + step]
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(words.values), bool)
    is_covered[starts[:, None] + np.arange(REPEAT_NGRAM_SIZE)] = True
    return words.with_values(is_covered).sums()


def _compute_fertility(
    texts: pa.Array, vocabulary: SentencePieceVocabulary
) -> dict[str, np.ndarray]:
    tokens = vocabulary.encode(texts)
    totals = np.maximum(tokens.lengths, 1)
    is_fallback = vocabulary.is_byte.copy()
    is_fallback[vocabulary.encode(pa.array([_WHITESPACE])).values] = False
    counts = tokens.value_counts()[1]
    probs = counts.values / np.repeat(totals, counts.lengths)
    return {
        "n_tokens": tokens.lengths,
        "chars_per_token": pc.utf8_length(texts).to_numpy() / totals,
        "fallback_share": tokens.with_values(is_fallback[tokens.values]).sums()
        / totals,
        "token_entropy": np.bincount(
            counts.owners(), -probs * np.log2(probs), len(texts)
        ).astype(np.float64),
    }
