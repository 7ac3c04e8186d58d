"""Column functions for cleaning values and measuring credit risk."""

from loanloom.functions.arithmetic import round_decimal, safe_divide, sum_or_zero
from loanloom.functions.casts import guarded_date, is_iso_date, to_decimal, to_int
from loanloom.functions.dates import date_parts, months_before
from loanloom.functions.risk import default_status
from loanloom.functions.text import (
    decode_gender,
    normalize_code,
    surrogate_key,
    title_case,
    to_text,
    trim_text,
)

__all__ = [
    "date_parts",
    "decode_gender",
    "default_status",
    "guarded_date",
    "is_iso_date",
    "months_before",
    "normalize_code",
    "round_decimal",
    "safe_divide",
    "sum_or_zero",
    "surrogate_key",
    "title_case",
    "to_decimal",
    "to_int",
    "to_text",
    "trim_text",
]
