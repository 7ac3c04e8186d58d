"""Test column functions on boundary values. All malformed inputs are synthetic."""

from collections.abc import Callable, Iterable
from datetime import date
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal, localcontext
from functools import partial
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import SparkSession

from loanloom import functions as fn
from loanloom.functions.annuity import amortize, implied_monthly_factor
from loanloom.functions.dates import completed_years, utc_day
from loanloom.operators.relational import create_small_dataframe

to_money = partial(fn.to_decimal, precision=12, scale=2)


def apply_to_strings(
    spark: SparkSession, column_fn: Callable, texts: Iterable[str | None]
) -> dict:
    df = create_small_dataframe(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn("text")).collect())


def test_normalize_code_trims_only_leading_and_trailing_spaces(spark):
    expected = {
        " c001 ": "C001",
        "c1\t": "C1\t",
        "é1\xa0": "É1\xa0",
        "  ": "",
        None: None,
    }
    assert apply_to_strings(spark, fn.normalize_code, expected) == expected


def test_title_case_treats_non_alphanumerics_as_word_boundaries(spark):
    expected = {
        " self-EMPLOYED ": "Self-Employed",
        "o'neil": "O'Neil",
        "a_b": "A_B",
        "1ST": "1st",
        "McDonald": "Mcdonald",
        "иВАН  éLAN\tx": "Иван  Élan\tX",
        "Already Fine": "Already Fine",
        "": "",
        None: None,
    }
    assert apply_to_strings(spark, fn.title_case, expected) == expected


@given(st.lists(st.text("aAzZ09 '-_\t\néÉжЖⅣ🙂", max_size=8), min_size=60))
def test_title_case_matches_reference_and_is_idempotent(spark, texts):
    def reference_title_case(text: str) -> str:
        runs = groupby(text.strip(" "), lambda char: char.isalpha() or char.isdecimal())
        return "".join(
            "".join(run).capitalize() if is_word else "".join(run)
            for is_word, run in runs
        )

    expected = {text: reference_title_case(text) for text in texts}
    expected |= {title_cased: title_cased for title_cased in expected.values()}
    assert apply_to_strings(spark, fn.title_case, expected) == expected


def test_decode_gender_matches_only_whole_words(spark):
    expected = {" male ": "Male", "Female": "Female", "M": "Unknown", None: "Unknown"}
    assert (
        apply_to_strings(
            spark, lambda column: fn.decode_gender(fn.normalize_code(column)), expected
        )
        == expected
    )


def test_surrogate_keys_match_known_hashes(spark):
    expected = {
        "C001": "928c6512b3a8a0dc74a93ee63e77842a",
        None: "f14cc5cdce0420f4a5a6b6d9d7b85f39",
    }
    assert apply_to_strings(spark, fn.surrogate_key, expected) == expected


def test_guarded_date_requires_iso_date_prefix(spark):
    expected_date = date(2024, 3, 5)
    expected = {
        "2024-03-05": expected_date,
        "2024-03-05T23:30:00-05:00": expected_date,
        "2024-03-05x": expected_date,
    }
    expected |= dict.fromkeys(
        ["05/03/2024", "2024-3-5", " 2024-03-05", "2024", "", None]
    )
    assert apply_to_strings(spark, fn.guarded_date, expected) == expected


def test_to_decimal_rounds_half_away_from_zero(spark):
    expected = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1e3": "1000",
        " +.5\t": "0.5",
        "5.": "5",
        "0e99": "0",
    }
    expected = {text: Decimal(value) for text, value in expected.items()}
    expected |= {"1e-999999999": 0, "": None, " \t": None, None: None}
    assert apply_to_strings(spark, to_money, expected) == expected


def test_to_int_rounds_half_to_even_and_accepts_boolean_strings(spark):
    expected = {
        "650.0": 650,
        "650.5": 650,
        "651.5": 652,
        "-0.5": 0,
        "True": 1,
        "FALSE": 0,
        " 7 ": 7,
        "": None,
    }
    expected |= {"2147483647": 2**31 - 1, "0.5" + "0" * 40 + "1": 1}
    assert apply_to_strings(spark, fn.to_int, expected) == expected


@given(
    st.lists(
        st.from_regex(r"[+-]?[0-9]{1,11}\.[045]{0,4}([eE][+-]?[0-9])?", fullmatch=True),
        min_size=60,
    )
)
def test_numeric_casts_match_exact_decimal_arithmetic(spark, texts):
    with localcontext(prec=60):
        decimals = {
            text: Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
            for text in texts
        }
        integers = {
            text: int(Decimal(text).quantize(Decimal(1), ROUND_HALF_EVEN))
            for text in texts
        }
    assert apply_to_strings(spark, partial(to_money, strict=False), texts) == {
        text: value if abs(value) < 10**10 else None for text, value in decimals.items()
    }
    assert apply_to_strings(spark, partial(fn.to_int, strict=False), texts) == {
        text: value if -(2**31) <= value < 2**31 else None
        for text, value in integers.items()
    }


@pytest.mark.parametrize(
    "cast, text, reason",
    [
        (fn.guarded_date, "2024-02-30", "impossible_date"),
        (fn.guarded_date, "0000-01-01", "impossible_date"),
        (to_money, "9999999999.995", "overflow"),
        (to_money, "1,200.00", "not_a_number"),
        (to_money, "١٢", "not_a_number"),
        (fn.to_int, "2147483647.5", "overflow"),
    ],
)
def test_invalid_input_raises_in_strict_mode_and_returns_null_otherwise(
    spark, cast, text, reason
):
    assert apply_to_strings(spark, partial(cast, strict=False), [text]) == {text: None}
    with pytest.raises(SparkRuntimeException, match=reason):
        apply_to_strings(spark, cast, [text])


def test_sum_with_null_returns_zero_and_division_by_zero_returns_null(spark):
    df = create_small_dataframe(
        spark,
        [(1, 0, 32), (-1, 0, 32), (1, None, 32), (1, 1, 0)],
        "a int, b int, divisor int",
    )
    ratio = fn.round_decimal(
        fn.safe_divide(fn.sum_or_zero("a", "b").cast("decimal(6,2)"), "divisor"), 4
    )
    assert [row[0] for row in df.select(ratio).collect()] == [
        Decimal("0.0313"),
        Decimal("-0.0313"),
        0,
        None,
    ]


def test_months_before_clamps_to_month_end(spark):
    assert spark.range(1).select(fn.months_before(date(2025, 8, 31), 6)).first()[
        0
    ] == date(2025, 2, 28)


def test_completed_years_increments_in_march_for_leap_day_birthday(spark):
    age_exprs = (
        completed_years("DATE '2004-02-29'", f"DATE '{day}'")
        for day in ("2022-02-28", "2022-03-01")
    )
    assert tuple(spark.range(1).selectExpr(*age_exprs).first()) == (17, 18)


def test_utc_day_ignores_session_time_zone(cluster_like):
    date_exprs = (
        utc_day(f"TIMESTAMP '{timestamp}Z'")
        for timestamp in ("2025-12-01 23:59:59", "1969-12-31 23:59:59")
    )
    assert tuple(cluster_like.range(1).selectExpr(*date_exprs).first()) == (
        date(2025, 12, 1),
        date(1969, 12, 31),
    )


def test_implied_monthly_factor_discounts_installments_to_principal(spark):
    loans = [
        (1000.0, 88.85, 12),
        (1200.0, 100.0, 12),
        (1000.0, 1.0, 3),
        (0.01, 1e10, 1),
        (1e10, 0.01, 119_000),
    ]
    loans += [(5000.0, 50.0, 900), (0.01, 1e10, 119_000), (1e10, 1e10 / 12 + 0.01, 12)]
    df = create_small_dataframe(
        spark, loans, "amount double, installment double, months int"
    )
    for amount, installment, months, factor in df.select(
        "*", implied_monthly_factor(*df.columns)
    ).collect():
        assert sum(
            installment * factor**-month for month in range(1, months + 1)
        ) == pytest.approx(amount, rel=1e-9)


def test_amortize_rounds_monthly_and_respects_horizon(spark):
    expected = {
        ("100.00", "60.00", "12.00"): (2, 141, 4141),
        ("0.50", "9.00", "12.00"): (1, 1, 51),
        ("360.00", "1.00", "0.00"): (360, 0, 100),
        ("360.01", "1.00", "0.00"): None,
        ("9999999999.99", "0.01", "999.99"): None,
    }
    schema = "balance decimal(12,2), installment decimal(12,2), rate decimal(5,2)"
    df = create_small_dataframe(
        spark, [tuple(map(Decimal, terms)) for terms in expected], schema
    )
    result_rows = df.select("*", amortize(*df.columns, horizon=360)).collect()
    assert {tuple(map(str, row[:3])): row[3] for row in result_rows} == expected
