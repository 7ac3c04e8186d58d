"""End-to-end queries for each operator, run on a directory with the Parquet tables `documents` and `labels`.

Each query returns an audit table with one row per document and digests in place of long texts and lists.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from loanloom.functions.expressions import aliased_columns
from loanloom.llm.mixing import add_mixing_features, mix_documents
from loanloom.llm.quality import apply_quality_rules, add_quality_metrics
from loanloom.llm.repeats import remove_duplicate_substrings
from loanloom.llm.simhash import find_near_duplicate_groups
from loanloom.llm.tokens import (
    count_tokens,
    decode_documents,
    encode_documents,
    round_trip_digests,
)
from loanloom.llm.toxicity import fit_toxicity, score_toxicity
from loanloom.operators.lineage import materialize
from loanloom.sources.exports import read_export


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum `doc_id` in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.select(
        "doc_id",
        *aliased_columns(fingerprint="lower(lpad(hex(fingerprint), 16, '0'))"),
        "component_id",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on duplicate substrings of at least 400 bytes, and a digest of the remainder."""
    return remove_duplicate_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        *aliased_columns(
            n_bytes="bigint(coalesce(octet_length(text), 0))",
            n_removed="aggregate(removed, 0L, (total, span) -> total + span.end - span.start)",
            n_spans="bigint(size(removed))",
            kept_sha256="sha2(kept, 256)",
        ),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece token IDs and of the decoded text."""
    return decode_documents(encode_documents(_read_documents(spark, data_dir))).select(
        "doc_id", *round_trip_digests()
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the `held_out` third."""
    docs = _read_documents(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    model = fit_toxicity(docs, read_export(spark, data_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        "n_windows",
        "n_toxic_windows",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 4096-token context window."""
    return count_tokens(_read_documents(spark, data_dir)).drop("text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and tokenizer fertility, and whether it passes the quality rules."""
    results = apply_quality_rules(
        add_quality_metrics(_read_documents(spark, data_dir, "lang")).drop("text")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    fertility_cols = (
        "script",
        "n_tokens",
        "chars_per_token",
        "fallback_share",
        "token_entropy",
    )
    return results.select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by", *fertility_cols
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and outcome for a mixture balanced by source, language and topic."""
    return mix_documents(
        materialize(
            add_mixing_features(
                _read_documents(spark, data_dir, "source", "lang")
            ).drop("text")
        )
    )


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return read_export(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_cols
    )
