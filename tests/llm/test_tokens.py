"""Test the vectorized BPE tokenizer against the libraries whose vocabulary files it loads."""

import base64
import os
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from loanloom.llm.ragged import Ragged
from loanloom.llm.tokens import count_tokens, decode_documents, encode_documents
from loanloom.llm.vocabularies import (
    DEFAULT_MODEL,
    load_sentencepiece_vocabulary,
    load_vocabulary,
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

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
REFERENCE_TOKENIZER = SentencePieceProcessor(
    model_file=str(TOKENIZER_DIR / DEFAULT_MODEL)
)
LONG_WORDS = [
    " " * 3001,
    "a" * 3001,
    "=-" * 900,
    random_text(1, 900).replace(" ", ""),
    "x" + " " * 47 + "the",
]
TEXTS = [
    text or ""
    for text in (
        *EDGE_CASE_TEXTS,
        *LONG_WORDS,
        random_text(2, 300),
        "it's 1234567 they'll  \n\n  go",
    )
]


def test_token_ids_and_decoded_text_match_sentencepiece(spark):
    texts = [*EDGE_CASE_TEXTS, *LONG_WORDS, random_text(3, 500_000)]
    actual = collect_by_doc_id(
        decode_documents(encode_documents(documents(spark, texts))), "ids", "decoded"
    )
    expected = REFERENCE_TOKENIZER.encode([text or "" for text in texts])
    assert actual == [(ids, REFERENCE_TOKENIZER.decode(ids)) for ids in expected]


@settings(max_examples=150)
@given(st.lists(st.text() | st.text("the an▁\né.", max_size=60), min_size=1))
def test_batch_encode_and_count_match_sentencepiece(texts):
    vocabulary = load_sentencepiece_vocabulary()
    expected = REFERENCE_TOKENIZER.encode(texts)
    assert vocabulary.encode(pa.array(texts)).to_lists().to_pylist() == expected
    assert vocabulary.count(pa.array(texts)).tolist() == list(map(len, expected))


def test_decode_matches_sentencepiece_including_invalid_utf8_and_control_ids():
    rng = Random(4)
    ids = [
        0,
        1,
        2,
        *REFERENCE_TOKENIZER.encode("the   é🧾"),
        *(
            REFERENCE_TOKENIZER.piece_to_id(f"<0x{byte}>")
            for byte in ("20", "C3", "A9")
        ),
    ]
    for _ in range(400):
        rows = [rng.choices(ids, k=rng.randrange(6)) for _ in range(2)]
        decoded = load_sentencepiece_vocabulary().decode(
            Ragged.of_lists(pa.array(rows, pa.list_(pa.int32())))
        )
        assert decoded.to_pylist() == [
            REFERENCE_TOKENIZER.decode(row) for row in rows
        ], rows


def test_decode_skips_null_ids_and_rejects_out_of_range_ids(spark):
    (token_id,) = REFERENCE_TOKENIZER.encode("the")
    encoded_df = create_small_dataframe(
        spark, [(0, None), (1, [None, token_id])], "doc_id long, ids array<long>"
    )
    assert collect_by_doc_id(decode_documents(encoded_df), "decoded") == ["", "the"]
    with pytest.raises(ValueError, match="between 0 and 31999"):
        load_sentencepiece_vocabulary().decode(Ragged.of_lists(pa.array([[32_000]])))


def test_json_vocabulary_ids_match_huggingface_tokenizers():
    tokenizer = Tokenizer.from_file(str(TOKENIZER_DIR / "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(TEXTS, add_special_tokens=False)
    ]
    assert (
        load_vocabulary(TOKENIZER_DIR / "byte_bpe_50k.json")
        .encode(pa.array(TEXTS))
        .to_lists()
        .to_pylist()
        == expected
    )


def test_rank_file_token_counts_match_tiktoken(spark):
    path = TOKENIZER_DIR / "byte_bpe_multi_50k.tiktoken"
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    split_pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    tokenizer = tiktoken.Encoding(
        "test", pat_str=split_pattern, mergeable_ranks=ranks, special_tokens={}
    )
    counts_df = count_tokens(documents(spark, TEXTS), str(path))
    assert collect_by_doc_id(counts_df, "n_tokens") == [
        len(tokenizer.encode_ordinary(text)) for text in TEXTS
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "README.md"])
def test_rejects_unsupported_vocabulary_format(name):
    with pytest.raises(ValueError, match=name):
        load_vocabulary(TOKENIZER_DIR / name)


def test_counts_bytes_and_tokens_with_inclusive_limit(spark):
    texts = [*EDGE_CASE_TEXTS, " ".join(["the"] * 4096), " ".join(["the"] * 4097)]
    counts_df = count_tokens(documents(spark, texts))
    expected = [
        (len((text or "").encode()), len(REFERENCE_TOKENIZER.encode(text or "")))
        for text in texts
    ]
    assert collect_by_doc_id(counts_df, "n_bytes", "n_tokens") == expected
    assert collect_by_doc_id(counts_df, "over_limit") == [False] * (len(texts) - 1) + [
        True
    ]
    assert get_executed_plan(counts_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(counts_df)


def test_invalid_utf8_is_encoded_as_replacement_character(spark):
    invalid_df = spark.range(1).selectExpr("id AS doc_id", "string(X'61FF') AS text")
    assert collect_by_doc_id(encode_documents(invalid_df), "ids") == [
        REFERENCE_TOKENIZER.encode("a�")
    ]


def test_handles_duplicate_rows_null_ids_conflicting_columns_and_empty_input(spark):
    docs_df = documents(spark, ["the"] * 3, [1, 1, None])
    docs_df = with_conflicting_columns(
        docs_df, "ids", "decoded", "n_tokens", "over_limit", "other"
    )
    result_df = count_tokens(decode_documents(encode_documents(docs_df)))
    assert to_row_counter(
        result_df, "doc_id", "decoded", "n_tokens", "over_limit", "other"
    ) == {
        (1, "the", 1, False, "own"): 2,
        (None, "the", 1, False, "own"): 1,
    }
    assert (
        count_tokens(decode_documents(encode_documents(documents(spark, [])))).collect()
        == []
    )
