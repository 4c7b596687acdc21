"""Column expressions that turn raw feed text into typed values.

All are Spark built-ins, so they run inside whole-stage code generation.  The
raw tables keep every field as text; these expressions decide what parses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-string patterns: \A and \z anchor at the very ends, so a trailing
# newline never slips through the way it can with '$'.
INT_TEXT_PATTERN = r"\A-?[0-9]+\z"
DAY_TEXT_PATTERN = r"\A[0-9]{8}\z"
DAY_FORMAT = "yyyyMMdd"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_text_ok(text: str | Column) -> Column:
    """True when the text is an optional minus sign then digits, within int32."""
    return parse_int_text(text).isNotNull()


def parse_int_text(text: str | Column) -> Column:
    """The 32-bit integer the text spells, or NULL.

    Accepts only an optional minus sign followed by ASCII digits; blanks,
    spaces, decimals, 'NaN' and values outside the int32 range give NULL.
    """
    t = _col(text)
    return F.when(t.rlike(INT_TEXT_PATTERN), t.try_cast("int"))


def parse_day_text(text: str | Column) -> Column:
    """The calendar date for exactly eight digits forming a real yyyyMMdd day, else NULL."""
    t = _col(text)
    return F.when(t.rlike(DAY_TEXT_PATTERN), F.try_to_date(t, DAY_FORMAT))


def url_decode_or_raw(text: str | Column) -> Column:
    """Percent-decode as UTF-8 with '+' as a space; keep the raw text when a
    '%' is not followed by two hex digits."""
    t = _col(text)
    # The decoder itself accepts signs after a '%'.
    return F.when(t.rlike("%(?![0-9A-Fa-f]{2})"), t).otherwise(F.coalesce(F.try_url_decode(t), t))
