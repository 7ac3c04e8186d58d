"""Convert a raw corpus to token ids: filter, deduplicate, redact, mix and encode.

Each stage takes the Spark session, the previous stage's output and the table directory. All stages but the last
preserve the input columns, including extra ones. All columns are nullable, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from loanloom.llm.mixing import sample_mixture
from loanloom.llm.quality import filter_by_quality
from loanloom.llm.secrets import redact_secrets
from loanloom.llm.simhash import drop_near_duplicates
from loanloom.llm.tokens import encode_and_decode, round_trip_digests
from loanloom.operators.lineage import materialize
from loanloom.sources.exports import read_export


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short or repetitive texts, and those outside the token fertility range of their script or language."""
    return filter_by_quality(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs, shingle_words=4, distance=4)


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` if present. No rows are dropped, and null text stays null."""
    redacted = redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))
    return redacted if "n_chars" in docs.columns else redacted.drop("n_chars")


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 60% of the tokens, balanced by source, language and topic. Null is treated as its own category."""
    return sample_mixture(docs)


def sentencepiece_encoding(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Encode each document as token `ids`, with digests and a lossless round-trip flag. Null text yields no tokens."""
    lossless = (col("decoded") == coalesce("text", lit(""))).alias("lossless")
    decoded = encode_and_decode(docs)
    return decoded.select(
        "doc_id", *round_trip_digests(), lossless, "lang", "source", "ids"
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_near_dedup", simhash_near_dedup),
    ("secret_scans", secret_scans),
    ("source_mixing", source_mixing),
    ("sentencepiece_encoding", sentencepiece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in the shared directory."""
    docs = read_export(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
