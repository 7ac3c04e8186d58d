"""Casts from exported strings to dates and numbers.

A value is missing (null, blank or, for dates, not in ISO format), valid or invalid. Missing values become null. Invalid
values raise when `strict` and become null otherwise; the `*_fault` functions return the error reason. Results do not
depend on whether the session runs in ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    coalesce,
    concat_ws,
    lit,
    raise_error,
    substring,
    when,
)

from loanloom.functions.expressions import ColumnOrName
from loanloom.functions.text import to_text

ISO_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DIGITS = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_EXPONENT = r"[eE][+-]?+[0-9]++"
NUMBER_PATTERN = rf"[+-]?+{_DIGITS}(?:{_EXPONENT})?+"

# Matches zero with an exponent, or any number with a very large negative exponent. Spark treats the former as an
# overflow and would expand the latter digit by digit.
_ZERO_OR_UNDERFLOW = (
    rf"[+-]?+(?:(?:0++\.?+0*+|\.0++){_EXPONENT}|{_DIGITS}[eE]-0*+[0-9]{{6,}}+)"
)
_BOOLEAN_LITERAL = r"(?i:true|false)"
# Fast paths: nearly all numbers match one of these two cheap patterns.
_PLAIN_DECIMAL = r"\A[0-9.]++\z"
_SHORT_INTEGER = r"\A-?[0-9]{1,9}\z"
# Too many significant digits to be a rounding tie (x.5) within the integer range.
_LONG_MANTISSA = r"[1-9][0-9.]{20,}[1-9]"


def _full_match_pattern(pattern: str) -> str:
    return rf"\A\s*+(?:{pattern})\s*+\z"


def is_iso_date(column: ColumnOrName) -> Column:
    """Check whether the string starts with YYYY-MM-DD, without validating the date itself."""
    return to_text(column).rlike(rf"\A{ISO_DATE}")


def guarded_date(column: ColumnOrName, strict: bool = True) -> Column:
    """Parse a leading YYYY-MM-DD date, ignoring any trailing text. Other formats return null."""
    text = to_text(column)
    day = when(
        text.rlike(rf"\A(?!0000){ISO_DATE}"), substring(text, 1, 10).try_cast("date")
    )
    return _value_or_raise(day, text, date_fault(text, day)) if strict else day


def to_decimal(
    column: ColumnOrName, precision: int, scale: int, strict: bool = True
) -> Column:
    """Parse a decimal from ASCII digits with an optional sign, point and exponent. Ties round away from zero."""
    text = to_text(column)
    target_type = f"decimal({precision},{scale})"
    number = (
        when(text.rlike(_PLAIN_DECIMAL), text.try_cast(target_type))
        .when(
            text.rlike(_full_match_pattern(_ZERO_OR_UNDERFLOW)),
            lit(0).cast(target_type),
        )
        .when(
            text.rlike(_full_match_pattern(NUMBER_PATTERN)), text.try_cast(target_type)
        )
    )
    return (
        _value_or_raise(number, text, number_fault(text, number)) if strict else number
    )


def to_int(column: ColumnOrName, strict: bool = True) -> Column:
    """Parse an integer, rounding half to even and mapping true and false to 1 and 0."""
    text = to_text(column)
    number = (
        when(text.rlike(_SHORT_INTEGER), text.try_cast("int"))
        .when(
            text.rlike(_full_match_pattern(_BOOLEAN_LITERAL)),
            text.rlike("(?i)true").cast("int"),
        )
        .when(
            text.rlike(_LONG_MANTISSA),
            to_decimal(text, 11, 0, strict=False).try_cast("int"),
        )
        .otherwise(bround(to_decimal(text, 37, 26, strict=False)).try_cast("int"))
    )
    return (
        _value_or_raise(number, text, number_fault(text, number)) if strict else number
    )


def date_fault(text: Column, day: Column) -> Column:
    """Return 'impossible_date' if `text` is in ISO format but failed to parse as `day`, otherwise null."""
    return when(day.isNull() & is_iso_date(text), "impossible_date")


def number_fault(text: Column, number: Column) -> Column:
    """Return 'overflow' or 'not_a_number' if non-blank `text` failed to parse as `number`, otherwise null."""
    reason = when(text.rlike(_full_match_pattern(NUMBER_PATTERN)), "overflow").when(
        text.rlike(r"\S"), "not_a_number"
    )
    return when(number.isNull(), reason)


def _value_or_raise(value: Column, text: Column, error: Column) -> Column:
    return coalesce(
        value, when(error.isNotNull(), raise_error(concat_ws(": ", error, text)))
    )
