"""Tests for the invariants of raking (iterative proportional fitting) on a synthetic corpus skewed to one source."""

from random import Random

import numpy as np
import pytest

from loanloom.llm.mixing import (
    Marginal,
    add_mixing_features,
    mix_documents,
    rake,
    sample_mixture,
    allocate_budget,
)
from loanloom.operators.relational import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    random_text,
    with_conflicting_columns,
)
from tests.samples import to_row_counter

SCHEMA = "doc_id long, source string, lang string, topic int, n_tokens long"
WEIGHTS = {
    "source": {"web": 2, "books": 1, None: 1},
    "lang": {"en": 3, "de": 2},
    "topic": {"0": 1, "1": 1},
}


@pytest.fixture(scope="module")
def corpus(spark):
    rng = Random(1)
    sources = rng.choices(["web", "books", None, "spam"], [12, 3, 3, 2], k=6000)
    rows = [
        (
            i,
            source,
            rng.choice(["en", "de", "en" if source == "web" else "de"]),
            i % 3 // 2,
            rng.randrange(200),
        )
        for i, source in enumerate(sources)
    ]
    return create_small_dataframe(spark, rows, SCHEMA).coalesce(2)


def token_shares(mixed_pdf, group_column: str, weight_column: str) -> dict:
    tokens = (
        (mixed_pdf.n_tokens * mixed_pdf[weight_column])
        .groupby(mixed_pdf[group_column].map(str))
        .sum()
    )
    return (tokens[tokens > 0] / tokens.sum()).to_dict()


def test_expected_and_sampled_token_shares_match_target_marginals(corpus):
    marginals = [Marginal(column, weights) for column, weights in WEIGHTS.items()]
    mixed_pdf = mix_documents(corpus, marginals, token_share=0.4).toPandas()
    assert len(mixed_pdf) == 6000 and mixed_pdf.probability.between(0, 1).all()
    assert (mixed_pdf.n_tokens * mixed_pdf.probability).sum() == pytest.approx(
        0.4 * mixed_pdf.n_tokens.sum()
    )
    for column, weights in WEIGHTS.items():
        target_shares = {
            str(value): weight / sum(weights.values())
            for value, weight in weights.items()
        }
        assert token_shares(mixed_pdf, column, "probability") == pytest.approx(
            target_shares
        )
        assert token_shares(mixed_pdf, column, "sampled") == pytest.approx(
            target_shares, abs=0.03
        )


def test_zero_exponent_gives_uniform_token_shares(corpus):
    mixed_pdf = mix_documents(
        corpus, [Marginal("source", exponent=0)], token_share=0.3
    ).toPandas()
    assert list(
        token_shares(mixed_pdf, "source", "probability").values()
    ) == pytest.approx([0.25] * 4)


def test_high_cardinality_sources_are_weighted_individually(spark):
    rows = [
        (0, "large", "en", 0, 49_950),
        *((i, f"site{i}", "en", 0, 100) for i in range(1, 1000)),
    ]
    rate = 0.6 * 149_850 / (49_950**0.5 + 999 * 100**0.5)
    actual = collect_by_doc_id(
        mix_documents(create_small_dataframe(spark, rows, SCHEMA)), "probability"
    )
    assert actual == pytest.approx([rate / 49_950**0.5] + [rate / 100**0.5] * 999)


@pytest.mark.parametrize("with_joins", [False, True])
def test_raking_many_sources_matches_numpy_reference(spark, monkeypatch, with_joins):
    if with_joins:
        monkeypatch.setattr("loanloom.llm.mixing._CELLS_IN_MEMORY", 0)
    rng = np.random.default_rng(1)
    sources = np.maximum(rng.integers(-150, 300, 9000), 0)
    langs = rng.integers(3, size=9000)
    topics = rng.integers(4, size=9000)
    tokens = rng.integers(1, 200, 9000)
    expected = np.ones(9000)
    for levels, exponent in [(sources, 0.5), (langs, 0.7), (topics, 0.7)] * 50:
        weights = np.bincount(levels, tokens) ** exponent
        expected *= (
            0.2
            * tokens.sum()
            * weights
            / weights.sum()
            / np.bincount(levels, tokens * expected)
        )[levels]
    table = np.column_stack([sources, langs, topics, tokens]).tolist()
    rows = [
        (i, f"site{source}" if source else None, str(lang), *rest)
        for i, (source, lang, *rest) in enumerate(table)
    ]
    mixed_df = mix_documents(
        create_small_dataframe(spark, rows, SCHEMA), token_share=0.2
    )
    assert collect_by_doc_id(mixed_df, "probability") == pytest.approx(
        expected.tolist()
    )


@pytest.mark.parametrize(
    "weights", [None, {"a": 1, "b": 1, None: 1, "c": 0, "absent": 5}]
)
def test_join_based_raking_matches_in_memory_for_saturated_empty_and_unlisted_levels(
    cluster_like, monkeypatch, weights
):
    sizes = [
        ("a", 10),
        ("b", 200),
        (None, 3000),
        ("c", 50),
        ("unnamed", 70),
        ("empty", 0),
    ]
    docs_df = create_small_dataframe(
        cluster_like,
        [(i, source, "en", 0, n) for i, (source, n) in enumerate(sizes)],
        SCHEMA,
    )
    marginals = [Marginal("source", weights, exponent=0.5)]
    in_memory = collect_by_doc_id(mix_documents(docs_df, marginals), "probability")
    monkeypatch.setattr("loanloom.llm.mixing._CELLS_IN_MEMORY", 0)
    assert collect_by_doc_id(
        mix_documents(docs_df, marginals), "probability"
    ) == pytest.approx(in_memory)
    assert in_memory[:2] == [1, 1] and (in_memory[3:] == [0, 0, 0]) == bool(weights)


def test_sample_depends_on_seed_but_not_on_partitioning(corpus):
    def sample_doc_ids(df, seed):
        return to_row_counter(
            mix_documents(df, [Marginal("source")], seed=seed).where("sampled"),
            "doc_id",
        )

    assert (
        sample_doc_ids(corpus, 1)
        == sample_doc_ids(corpus.repartition(5), 1)
        != sample_doc_ids(corpus, 2)
    )


def test_raking_preserves_odds_ratio():
    cells = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    tokens = np.array([400, 100, 200, 300])
    row_log_factors, column_log_factors = rake(
        cells, tokens, [np.array([50.0, 50.0]), np.array([30.0, 70.0])]
    )
    a, b, c, d = tokens * np.exp(
        row_log_factors[cells[0]] + column_log_factors[cells[1]]
    )
    assert (a + b, c + d, a + c, a * d / (b * c)) == pytest.approx((50, 50, 30, 6))


def test_first_marginal_takes_precedence_on_conflict():
    cells = [np.array([0, 1])] * 2
    tokens = np.array([100, 100])
    first_log_factors, second_log_factors = rake(
        cells, tokens, [np.array([20.0, 60.0]), np.array([60.0, 20.0])]
    )
    assert tokens * np.exp(first_log_factors + second_log_factors) == pytest.approx(
        [20, 60]
    )


@pytest.mark.parametrize("with_joins", [False, True])
def test_small_sources_are_fully_sampled_despite_conflicting_language_weights(
    spark, monkeypatch, with_joins
):
    if with_joins:
        monkeypatch.setattr("loanloom.llm.mixing._CELLS_IN_MEMORY", 0)
        # These marginals never converge, and the first must take precedence regardless of the iteration limit.
        monkeypatch.setattr("loanloom.llm.mixing._MOST_SWEEPS", 3)
    sizes = [
        ("large", "en", 10_000),
        ("small", "en", 90),
        ("small", "de", 10),
        (None, "en", 900),
        (None, "de", 100),
    ]
    docs_df = create_small_dataframe(
        spark,
        [(i, source, lang, 0, n) for i, (source, lang, n) in enumerate(sizes)],
        SCHEMA,
    )
    marginals = [Marginal("source", exponent=0), Marginal("lang", {"en": 999, "de": 1})]
    actual = collect_by_doc_id(
        mix_documents(docs_df, marginals, token_share=0.5), "probability"
    )
    assert actual == pytest.approx([0.445, 1, 1, 1, 1])


def test_allocate_budget_caps_small_levels_and_redistributes_shortfall():
    assert allocate_budget(
        90, np.array([1.0, 1, 1, 0]), np.array([10.0, 35, 500, 50])
    ) == pytest.approx([10, 35, 45, 0])


def test_handles_invalid_token_counts_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        (1, "a", None, None, 10),
        (1, "a", None, None, 10),
        (None, "a", None, None, -5),
        (2, "b", None, None, None),
    ]
    docs_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, SCHEMA),
        "probability",
        "level_0",
        "level_value",
        "value",
    )
    mixed_rows = mix_documents(docs_df, token_share=0.5).collect()
    assert [row.probability for row in mixed_rows] == pytest.approx([0.5] * 4)
    assert len(set(mixed_rows)) == 3 and {
        (row.level_0, row.level_value) for row in mixed_rows
    } == {("own", "own")}


def test_preserves_input_columns_that_conflict_with_factor_columns(corpus):
    docs_df = with_conflicting_columns(
        corpus, "level", "factor", "factor_0", "value_0", "tokens"
    )
    mixed_df = mix_documents(docs_df)
    assert mixed_df.columns == [
        *docs_df.columns,
        "probability",
        "sampled",
    ] and to_row_counter(mixed_df, *docs_df.columns) == to_row_counter(docs_df)


def test_topic_is_derived_from_most_frequent_long_word(spark):
    texts = [
        "Mountain, mountain weather",
        "the the the kitchen MOUNTAIN mountain",
        "no long word",
        None,
        "kitchen",
    ]
    first, second, short, empty, other = collect_by_doc_id(
        add_mixing_features(documents(spark, texts)), "topic"
    )
    assert first == second != other and short is empty is None


def test_sample_mixture_preserves_all_rows_at_full_budget_and_handles_empty_input(
    spark,
):
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, random_text(1, 100_000)]),
        "row",
        "topic",
        "n_tokens",
        "sampled",
    )
    assert to_row_counter(sample_mixture(docs_df, token_share=1)) == to_row_counter(
        docs_df
    )
    assert sample_mixture(documents(spark, [])).collect() == []


def test_rejects_invalid_token_share_and_negative_weights(corpus):
    with pytest.raises(ValueError, match="token_share"):
        mix_documents(corpus, token_share=1.5)
    with pytest.raises(ValueError, match="negative"):
        Marginal("source", {"web": -1})
