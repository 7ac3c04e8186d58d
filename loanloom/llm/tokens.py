"""Vectorized tokenization, decoding and token counting. Runs within each task, without a shuffle."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, octet_length

from loanloom.functions.expressions import ColumnOrName, as_column, aliased_columns
from loanloom.llm.columns import (
    make_chunked_udf,
    to_struct_array,
    to_valid_utf8,
    with_struct_fields,
)
from loanloom.llm.ragged import Ragged
from loanloom.llm.vocabularies import load_sentencepiece_vocabulary, load_vocabulary


def token_ids(text: ColumnOrName, vocabulary_path: str | None = None) -> Column:
    """Encode the full text as token ids, without BOS or EOS. Null or empty text yields an empty array."""
    vocabulary = load_vocabulary(vocabulary_path)
    return make_chunked_udf(
        lambda texts: vocabulary.encode(texts).to_lists(), "array<int>"
    )(to_valid_utf8(text))


def decoded_text(ids: ColumnOrName, model_path: str | None = None) -> Column:
    """Decode SentencePiece ids to text. Null yields an empty string; an out-of-range id fails the job."""
    vocabulary = load_sentencepiece_vocabulary(model_path)

    def decode(id_lists: pa.Array) -> pa.Array:
        return vocabulary.decode(Ragged.of_lists(id_lists))

    return make_chunked_udf(decode, "string")(as_column(ids).cast("array<int>"))


def token_count(text: ColumnOrName, vocabulary_path: str | None = None) -> Column:
    """Count the tokens in the full text, excluding BOS and EOS. Null or empty text yields 0."""
    vocabulary = load_vocabulary(vocabulary_path)
    return make_chunked_udf(lambda texts: pa.array(vocabulary.count(texts)), "long")(
        to_valid_utf8(text)
    )


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add `ids`, matching the sentencepiece library's encoding of the full `text`; empty for null or empty text.

    Rows are encoded independently: duplicates get identical ids, and no other column is read.
    """
    return docs.withColumn("ids", token_ids("text", model_path))


def decode_documents(encoded_df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add `decoded`, the text decoded from each row's `ids`; empty if `ids` is null or empty.

    The round trip is lossless, except that U+2581, SentencePiece's space marker, decodes to a space.
    """
    return encoded_df.withColumn("decoded", decoded_text("ids", model_path))


def encode_and_decode(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Combine `encode_documents` and `decode_documents`, using one Python worker per task instead of two."""
    vocabulary = load_sentencepiece_vocabulary(model_path)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts)
        return to_struct_array(ids=ids.to_lists(), decoded=vocabulary.decode(ids))

    return with_struct_fields(
        docs,
        make_chunked_udf(round_trip, "ids array<int>, decoded string")(
            to_valid_utf8("text")
        ),
    )


def round_trip_digests() -> list[Column]:
    """Return columns for `n_tokens` and the SHA-256 digests of `ids` and `decoded`, for comparing runs."""
    return aliased_columns(
        n_tokens="bigint(size(ids))",
        ids_sha256="sha2(array_join(CAST(ids AS ARRAY<STRING>), ','), 256)",
        decoded_sha256="sha2(decoded, 256)",
    )


def count_tokens(
    docs: DataFrame, vocabulary_path: str | None = None, limit: int = 4096
) -> DataFrame:
    """Add `n_bytes` and `n_tokens` for the full `text`, and an `over_limit` flag for more than `limit` tokens.

    Both counts are 0 for null or empty text. Rows are processed independently, and no other column is read.
    """
    size_columns = {
        "n_bytes": octet_length(to_valid_utf8("text")).cast("long"),
        "n_tokens": token_count("text", vocabulary_path),
    }
    return docs.withColumns(size_columns).withColumn(
        "over_limit", col("n_tokens") > limit
    )
