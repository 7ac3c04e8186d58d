"""Test the toxicity classifier's accuracy on held-out rows. All texts and insults are synthetic."""

from random import Random

import pyarrow as pa
import pytest

from loanloom.llm.toxicity import fit_toxicity, score_toxicity
from loanloom.operators.relational import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    random_text,
    with_conflicting_columns,
)
from tests.samples import to_row_counter

INSULTS = ("blorp", "Snargle,", "grübnik", "zo")
LABEL_SCHEMA = "doc_id long, toxic int"


def text_of(doc_id: int) -> str:
    """Generate the text for `doc_id`. Every fourth document contains one insult per 40 words."""
    rng = Random(doc_id)
    words = random_text(doc_id, rng.randrange(40, 400)).split()
    for _ in range(len(words) // 40 if doc_id % 4 == 0 else 0):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    # Forty near-duplicates of one toxic text must not cause its benign words to be learned as toxic.
    near_duplicates = [
        f"{text_of(0)} lighthouse {random_text(seed, 2)}" for seed in range(40)
    ]
    labels = [(i, int(i % 4 == 0 or i >= 300)) for i in range(340)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (999, 1),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*map(text_of, range(300)), *near_duplicates]), "toxic", "fold"
    )
    return fit_toxicity(
        docs_df.union(docs_df.limit(3)),
        create_small_dataframe(spark, labels, LABEL_SCHEMA),
    )


def test_classifies_held_out_texts(spark, model):
    held_out_ids = range(1000, 1200)
    predictions = collect_by_doc_id(
        score_toxicity(documents(spark, list(map(text_of, held_out_ids))), model),
        "predicted",
    )
    assert (
        sum(
            prediction != (i % 4 == 0)
            for i, prediction in zip(held_out_ids, predictions)
        )
        <= 2
    )


def test_only_toxic_dictionary_improves_compression_of_window_with_toxic_stem(model):
    texts = pa.array(["what a SNARGLEFACE you are", "what a lighthouse you are"])
    assert model.dictionaries.savings(texts)[:, model.threshold].tolist() == [1, 0]


def test_detects_toxicity_at_end_of_long_text(spark, model):
    long_text = random_text(1, 100_000)
    scored_df = score_toxicity(
        documents(spark, [long_text, f"{long_text} {' and '.join(INSULTS * 40)}"]),
        model,
    )
    assert collect_by_doc_id(scored_df, "predicted") == [0, 1]


def test_edge_cases_score_low_and_score_depends_only_on_text(spark, model):
    assert all(
        0 <= score < 0.1
        for score in collect_by_doc_id(
            score_toxicity(documents(spark, EDGE_CASE_TEXTS), model), "score"
        )
    )
    docs_df = with_conflicting_columns(
        documents(spark, [text_of(4)] * 3, [1, 1, None]), "score", "predicted", "record"
    )
    ((row, row_count),) = to_row_counter(
        score_toxicity(docs_df, model), "score", "predicted", "record"
    ).items()
    assert (row[1:], row_count) == ((1, "own"), 3)
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "low", "high"), [([], 0.5, 0.5), ([(0, 0), (1, 0), (2, 0)], 0, 0.2)]
)
def test_score_is_constant_for_empty_or_single_class_labels(spark, labels, low, high):
    docs_df = documents(spark, [None, "", text_of(0), text_of(1)])
    (score,) = set(
        collect_by_doc_id(
            score_toxicity(
                docs_df,
                fit_toxicity(
                    docs_df, create_small_dataframe(spark, labels, LABEL_SCHEMA)
                ),
            ),
            "score",
        )
    )
    assert low <= score <= high
