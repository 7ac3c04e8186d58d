"""Tests for quality metrics against a Python reference, and for quality rules on synthetic prose and corrupted text."""

import math
import os
import re
from collections import Counter
from pathlib import Path
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor

from loanloom.llm.quality import (
    FertilityBounds,
    apply_quality_rules,
    filter_by_quality,
    compute_language_bounds,
    add_quality_metrics,
)
from loanloom.llm.vocabularies import DEFAULT_MODEL
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORDS,
    documents,
    collect_by_doc_id,
    random_text,
    with_conflicting_columns,
)
from tests.samples import to_row_counter

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
SENTENCES = {
    "Latin": "Die alte Brücke über den Fluss wurde im Sommer nach langen Arbeiten wieder für Fußgänger geöffnet.",
    "Cyrillic": "Старый мост через реку снова открыли для пешеходов прошлым летом после долгих и трудных работ.",
    "Greek": "Η παλιά γέφυρα πάνω από το ποτάμι άνοιξε ξανά για τους πεζούς το περασμένο καλοκαίρι.",
    "Arabic": "أعيد فتح الجسر القديم فوق النهر أمام المشاة في الصيف الماضي بعد أعمال طويلة وشاقة.",
    "Brahmic": "नदी पर बना पुराना पुल लंबे काम के बाद पिछली गर्मियों में पैदल चलने वालों के लिए फिर खोला गया।",
    "CJK": "강 위의 오래된 다리는 긴 공사 끝에 지난 여름 보행자들을 위해 다시 문을 열었다.",
}


def plain_counts(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text := text or "")
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_python_reference(spark):
    rng = Random(1)
    random_texts = [
        "".join(
            rng.choices(["a", "b#", " ", " ", "\n", "\t", "é|"], k=rng.randrange(300))
        )
        for _ in range(60)
    ]
    boundary_texts = [
        f"1 2 3 4 5 {' '.join(map(str, range(10, end)))} 1 2 3 4 5" for end in (49, 50)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *boundary_texts,
        "a " * 6,
        "a " * 5,
        random_text(1, 9),
        random_text(1, 10),
        random_text(2, 500_000),
    ]
    actual = collect_by_doc_id(
        add_quality_metrics(documents(spark, texts)), *COUNT_COLUMNS
    )
    assert actual == list(map(plain_counts, texts))
    assert [plain_counts(text)[-1] for text in boundary_texts] == [True, False]


def test_fertility_metrics_match_sentencepiece(spark):
    tokenizer = SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )
    text = "the cat\nand the 🧾"
    ids = tokenizer.encode(text)
    entropy = -sum(
        n / len(ids) * math.log2(n / len(ids)) for n in Counter(ids).values()
    )
    metrics_df = add_quality_metrics(documents(spark, [text, None]))
    text_metrics, null_metrics = collect_by_doc_id(
        metrics_df, "n_tokens", "chars_per_token", "fallback_share", "token_entropy"
    )
    assert text_metrics == pytest.approx(
        (len(ids), len(text) / len(ids), 4 / len(ids), entropy)
    )
    assert null_metrics == (0, 0, 0, 0)


def test_keeps_prose_in_each_script_and_rejects_low_quality_text(spark):
    rng = Random(2)
    low_quality_texts = [
        " ".join(rng.randbytes(12).hex() for _ in range(40)),
        " ".join(f"{word}\x01\x02\U000e0100" for word in random_text(3, 60).split()),
        " ".join(map(str, range(100))),
    ]
    quality_df = apply_quality_rules(
        add_quality_metrics(
            documents(
                spark, [*SENTENCES.values(), *low_quality_texts, "too short", None]
            )
        )
    )
    actual = collect_by_doc_id(quality_df, "script", "kept", "rejected_by")
    assert actual[: len(SENTENCES)] == [(script, True, None) for script in SENTENCES]
    assert [row[1:] for row in actual[len(SENTENCES) :]] == [(False, "script")] * 3 + [
        (False, "base")
    ] * 2


def test_bounds_are_computed_per_language_and_unaffected_by_duplicates(cluster_like):
    table_text = " ".join(
        f"{word} |" if i % 2 else word
        for i, word in enumerate(random_text(0, 280).split())
    )
    docs_df = documents(
        cluster_like,
        [*(random_text(seed, 420) for seed in range(60)), *[table_text] * 91],
    )
    metrics_df = add_quality_metrics(
        docs_df.selectExpr("doc_id", "text", "IF(doc_id = 150, 'tables', NULL) AS lang")
    )
    assert collect_by_doc_id(apply_quality_rules(metrics_df), "rejected_by") == [
        None
    ] * 60 + ["language"] * 90 + [None]
    subset_df = metrics_df.where("doc_id IN (0, 60)")
    assert collect_by_doc_id(
        apply_quality_rules(subset_df, compute_language_bounds(metrics_df)), "kept"
    ) == [True, False]
    assert collect_by_doc_id(
        apply_quality_rules(
            subset_df, script_bands={"Latin": FertilityBounds(7, 8, 1)}
        ),
        "kept",
    ) == [False, False]


@pytest.mark.parametrize("junk_rows", [30, 60])
def test_distinct_spam_documents_do_not_widen_language_bounds(cluster_like, junk_rows):
    # Synthetic keyword stuffing makes up either a third or half of the rows.
    spam_texts = [
        " ".join(Random(seed).choices(WORDS[seed : seed + 45], k=420))
        for seed in range(junk_rows)
    ]
    docs_df = documents(
        cluster_like, [*(random_text(seed, 420) for seed in range(60)), *spam_texts]
    )
    assert (
        collect_by_doc_id(
            apply_quality_rules(add_quality_metrics(docs_df)), "rejected_by"
        )
        == [None] * 60 + ["language"] * junk_rows
    )


def test_filter_preserves_duplicate_rows_null_ids_and_conflicting_columns(spark):
    text = random_text(4, 50)
    docs_df = with_conflicting_columns(
        documents(spark, [text, text, text, ""], [1, 1, None, 2]),
        "kept",
        "row",
        "peers",
        "n_words",
    )
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns and to_row_counter(
        filtered_df
    ) == to_row_counter(docs_df.where("text != ''"))
    quality_df = apply_quality_rules(
        add_quality_metrics(with_conflicting_columns(docs_df, "band", "record"))
    )
    assert to_row_counter(quality_df, "kept", "n_words") == {
        (True, 50): 3,
        (False, 0): 1,
    }
    assert to_row_counter(quality_df, "band", "record") == {("own", "own"): 4}
    assert filter_by_quality(documents(spark, [])).collect() == []
