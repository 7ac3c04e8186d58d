"""String normalization for ids, names and categories. Nulls propagate unless stated otherwise."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    left,
    lit,
    lower,
    md5,
    regexp_extract_all,
    substr,
    transform,
    trim,
    upper,
    when,
)

from loanloom.functions.expressions import ColumnOrName, as_column

_WORD_OR_SEPARATOR = r"[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+"
_WORD_START = r"\A[\p{L}\p{Nd}]"
_TITLE_CASE_PATTERN = r"\A(?:[A-Z0-9][a-z0-9]*+(?:[ '-]++|\z))*+\z"

# Placeholder for null in surrogate keys. Keys already stored elsewhere depend on this exact string.
NULL_KEY_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"


def to_text(column: ColumnOrName) -> Column:
    """Cast to string without trimming or changing case."""
    return as_column(column).cast("string")


def trim_text(column: ColumnOrName) -> Column:
    """Trim leading and trailing spaces. Tabs and non-breaking spaces are preserved."""
    return trim(column)


def normalize_code(column: ColumnOrName) -> Column:
    """Trim and uppercase an id or code."""
    return upper(trim(column))


def title_case(column: ColumnOrName) -> Column:
    """Trim the string and title-case each run of letters and digits.

    Spark's `initcap` only splits words on spaces, which would give "Self-employed" and "O'neil". Most values are
    already title-cased, so a single regex check lets them skip tokenization.
    """
    text = trim(column)
    tokens = regexp_extract_all(text, lit(_WORD_OR_SEPARATOR), 0)
    return when(text.rlike(_TITLE_CASE_PATTERN), text).otherwise(
        array_join(transform(tokens, _capitalize), "")
    )


def _capitalize(piece: Column) -> Column:
    word = concat(upper(left(piece, lit(1))), lower(substr(piece, lit(2))))
    return when(piece.rlike(_WORD_START), word).otherwise(piece)


def decode_gender(code: ColumnOrName) -> Column:
    """Map the normalized codes MALE and FEMALE to Male and Female, and anything else, including null, to Unknown."""
    code = as_column(code)
    return (
        when(code == "MALE", "Male")
        .when(code == "FEMALE", "Female")
        .otherwise("Unknown")
    )


def surrogate_key(*columns: ColumnOrName) -> Column:
    """Build a deterministic, non-null key from the MD5 hex digest of the hyphen-joined values."""
    return md5(
        concat_ws(
            "-",
            *(
                coalesce(to_text(column), lit(NULL_KEY_PLACEHOLDER))
                for column in columns
            )
        )
    )
