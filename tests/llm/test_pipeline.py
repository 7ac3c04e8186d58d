"""Tests for each pipeline stage on a synthetic corpus, and for the audit queries on the test tables."""

from hashlib import sha256
from pathlib import Path
from zlib import crc32

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from loanloom.llm import queries
from loanloom.operators.lineage import materialize
from loanloom.operators.relational import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    documents,
    collect_by_doc_id,
    random_text,
    with_conflicting_columns,
)
from tests.llm.test_quality import COUNT_COLUMNS, plain_counts
from tests.llm.test_repeats import reference_remove_repeats
from tests.llm.test_simhash import reference_components, plain_fingerprint
from tests.llm.test_tokens import REFERENCE_TOKENIZER
from tests.samples import to_row_counter


def digest(data: str | bytes) -> str:
    return sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def read_texts(data_dir: str) -> list[str]:
    return (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.fixture(scope="module")
def folder(small_book):
    return str(Path(small_book).with_name("sf0.001"))


@pytest.fixture(scope="module")
def texts(folder):
    return read_texts(folder)


def test_each_stage_transforms_previous_stage_output(spark):
    clean_rows = [
        (
            i,
            random_text(i, 400),
            "en" if i % 5 else None,
            "web" if i % 4 else None,
            None,
        )
        for i in range(80)
    ]
    # Dummy password for the test, not a real credential.
    secret_row = (80, f"{random_text(80, 390)} password=made-up-word", "en", "web", 0)
    duplicate_rows = [
        clean_rows[0],
        (81, clean_rows[1][1] + " more", "en", "web", 0),
        (None, clean_rows[2][1], "en", "web", 0),
    ]
    low_quality_rows = [
        (100 + i, text, None, None, None)
        for i, text in enumerate([*EDGE_CASE_TEXTS, "again and " * 200_000])
    ]
    docs_df = with_conflicting_columns(
        create_small_dataframe(
            spark, [*clean_rows, secret_row, *duplicate_rows, *low_quality_rows], SCHEMA
        ).coalesce(2),
        "kept",
        "topic",
        "ids",
    )
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else docs_df, ""))
        )
    filtered_df, deduplicated_df, redacted_df, mixed_df, encoded_df = results

    assert all(result.columns == docs_df.columns for result in results[:-1])
    assert to_row_counter(filtered_df) == to_row_counter(
        docs_df.where("doc_id < 100 OR doc_id IS NULL")
    )
    assert collect_by_doc_id(deduplicated_df, "text") == [
        row[1] for row in (*clean_rows, secret_row)
    ]
    expected = [
        *(row[1] for row in clean_rows),
        f"{random_text(80, 390)} password=[SECRET]",
    ]
    assert collect_by_doc_id(redacted_df, "text", "n_chars") == [
        (text, len(text)) for text in expected
    ]
    assert 30 < mixed_df.count() < 65 and to_row_counter(mixed_df) < to_row_counter(
        redacted_df
    )
    assert collect_by_doc_id(encoded_df, "ids", "lossless") == [
        (REFERENCE_TOKENIZER.encode(text), True)
        for text in collect_by_doc_id(mixed_df, "text")
    ]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_simhash_groups(spark, folder, texts):
    fingerprints = list(map(plain_fingerprint, texts))
    pairs = [
        (a, b)
        for b in range(len(texts))
        for a in range(b)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    components = reference_components(range(len(texts)), pairs)
    actual = collect_by_doc_id(
        queries.simhash_groups(spark, folder), "fingerprint", "component_id"
    )
    assert actual == [
        (f"{fingerprint:016x}", components[doc_id])
        for doc_id, fingerprint in enumerate(fingerprints)
    ]


def test_repeated_passages(spark, folder, texts):
    actual = collect_by_doc_id(
        queries.repeated_passages(spark, folder),
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    )
    reference = zip(
        (len(text.encode()) for text in texts), reference_remove_repeats(texts, 400)
    )
    assert actual == [
        (size, size - len(retained), len(spans), digest(retained))
        for size, (spans, retained) in reference
    ]


def test_round_trip_and_token_counts(spark, folder, texts):
    encoded = REFERENCE_TOKENIZER.encode(texts)
    actual = collect_by_doc_id(
        queries.piece_round_trip(spark, folder),
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    assert actual == [
        (
            len(ids),
            digest(",".join(map(str, ids))),
            digest(REFERENCE_TOKENIZER.decode(ids)),
        )
        for ids in encoded
    ]
    assert collect_by_doc_id(queries.token_counts(spark, folder), "n_tokens") == list(
        map(len, encoded)
    )


def test_quality_verdicts_keep_high_quality_and_reject_most_low_quality_documents(
    spark, small_book
):
    quality_df = queries.quality_verdicts(spark, small_book)
    assert collect_by_doc_id(quality_df, *COUNT_COLUMNS) == list(
        map(plain_counts, read_texts(small_book))
    )
    labelled_df = quality_df.where("NOT base_failed").join(
        spark.read.parquet(f"{small_book}/labels.parquet"), "doc_id"
    )
    pass_rates = labelled_df.toPandas().groupby("quality").kept.mean()
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.3


def test_toxicity_scores_detect_held_out_toxic_documents(spark, small_book):
    data_dir = str(Path(small_book).with_name("sf0.1"))
    scores_pdf = queries.toxicity_scores(spark, data_dir).toPandas()
    assert list(scores_pdf.held_out) == [
        crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scores_pdf.doc_id
    ]
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(
        pq.read_table(f"{data_dir}/labels.parquet").to_pandas()
    )
    positive_rates = held_out_pdf.groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.01


def test_source_mixture_meets_token_budget(spark, folder, texts):
    mixture_pdf = queries.source_mixture(spark, folder).toPandas()
    assert len(mixture_pdf) == len(texts)
    assert (mixture_pdf.probability * mixture_pdf.n_tokens).sum() == pytest.approx(
        0.6 * mixture_pdf.n_tokens.sum(), rel=0.01
    )
