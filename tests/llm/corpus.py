"""Small corpora for tests. All texts here, including the corrupted ones, are synthetic."""

from collections.abc import Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators.relational import create_small_dataframe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

WORDS = """the of and to in that it was for on are as with they at be this from have or by one had not but what all were
when we there can an your which their said if do will each about how up out them then many some so these would
other into has more two like see time could no make than first been its who now people my made over did down only way
find use may water long little very after words called just where most know through before mountain between
another important children together example country without sometimes question picture against kitchen morning weather
station""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r",
    "a",
    "Two words",
    "  spaces   before and after  ",
    "MiXeD ÉLAN straße İstanbul",
    "no break space\u0085here \x1c\x1f",
    "日本語のテキスト 🙂🧾 é \U0010ffff",
    "nul\x00byte <s> </s> <unk> <0x41> <|endoftext|>",
    "▁sign ▁▁ of a▁space",
    "﻿mark�",
    "line\nline\n\n \n \nline\r\nline",
]


def random_text(seed: int, n_words: int) -> str:
    return " ".join(Random(seed).choices(WORDS, k=n_words))


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Create a DataFrame of documents with one language and source, numbered from 0 unless `ids` are given."""
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in zip(ids, texts, strict=True)
    ]
    return create_small_dataframe(spark, rows, SCHEMA).coalesce(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a constant string column for each of `names`, to test column name collisions."""
    return df.selectExpr("*", *(f"'own' AS `{name}`" for name in names))


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect `columns` in `doc_id` order, as tuples for multiple columns or as values for a single column."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [tuple(row[1:]) if len(columns) > 1 else row[1] for row in rows]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
