"""Lenient text-to-value conversions for raw order fields.

The order load turns text into typed values the way Spark does with ANSI mode
off: bad text becomes null instead of failing the job. Spark 4 turns ANSI mode
on by default and ``try_cast`` differs on inputs such as ``'2.7'``, so the
accepted forms are spelled out here as regular expressions and only validated
text reaches ``try_cast``. The results are the same under either ANSI setting.
All of it is built from JVM-side expressions and stays inside whole-stage
codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with code at most U+0020 (spaces, tabs, line breaks, other
# control characters), which the casts strip from both ends.
_EDGE = r"[\x{0}-\x{20}]"
_EDGE_CONTROL = rf"^{_EDGE}+|{_EDGE}+\z"

# Each accepted form is matched whole, edge characters included, by
# ``regexp_substr``, which gives null when the text does not match; every
# later step then propagates that null. Every cast is therefore a single
# nested chain of functions and evaluates each step once per row.

# Integer text: optional sign, digits, optional fraction; at least one digit.
_INT_TEXT = rf"^{_EDGE}*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+){_EDGE}*\z"

# Floating-point text: optional sign, digits with at most one '.', optional
# exponent, optional trailing type letter d, D, f or F; or NaN and infinity
# spelled 'nan', 'inf' or 'infinity' in any case, with an optional sign.
_DOUBLE_TEXT = (rf"^{_EDGE}*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?"
                rf"|(?i:nan|inf|infinity)){_EDGE}*\z")

# Date text: a year of four to seven digits, then optionally month and day of
# one or two digits; after the day, a space or 'T' and any text may follow.
_DATE_TEXT = rf"^{_EDGE}*[0-9]{{4,7}}(-[0-9]{{1,2}}(-[0-9]{{1,2}}([ T][\s\S]*)?)?)?{_EDGE}*\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_blank(col: Column | str) -> Column:
    """True for null text or text made only of characters up to U+0020."""
    return F.coalesce(_c(col).rlike(rf"^{_EDGE}*\z"), F.lit(True))


def to_int(col: Column | str) -> Column:
    """Quantity text to a 32-bit integer, truncating any fraction toward zero.

    ``' 3 '`` gives 3, ``'2.7'`` 2, ``'-2.7'`` -2, ``'.5'`` 0. Exponents,
    full-width digits, words and values outside the 32-bit range give null.
    """
    valid = F.regexp_substr(_c(col), F.lit(_INT_TEXT))
    whole = F.regexp_replace(valid, rf"{_EDGE_CONTROL}|\.[0-9]*", "")
    return F.regexp_replace(whole, r"^[+-]?\z", "0").try_cast("int")


def to_double(col: Column | str) -> Column:
    """Price text to a double; bad text (``'$19.99'``, ``'19,99'``) gives null."""
    valid = F.regexp_substr(_c(col), F.lit(_DOUBLE_TEXT))
    number = F.regexp_replace(valid, rf"{_EDGE_CONTROL}|(?<=[0-9.])[dDfF]", "")
    # A sign in front of NaN means nothing; Spark's cast only reads it bare.
    return F.regexp_replace(number, r"^[+-](?=(?i:nan)$)", "").try_cast("double")


def to_date_value(col: Column | str) -> Column:
    """Date or timestamp text to a DATE, ignoring any time part and zone."""
    valid = F.regexp_substr(_c(col), F.lit(_DATE_TEXT))
    day_part = F.regexp_extract(valid, rf"^{_EDGE}*([0-9]+(-[0-9]+){{0,2}})", 1)
    return day_part.try_cast("date")


def to_date_key(col: Column | str) -> Column:
    """Date or timestamp text to the ``yyyy-MM-dd`` partition key, else null."""
    # Years past 9999 are written as plain digits rather than with a '+' sign.
    return F.regexp_replace(to_date_value(col).cast("string"), r"^\+", "")


def bad_value(raw: Column | str, parsed: Column) -> Column:
    """True where the raw text is present (not blank) but did not parse."""
    return (~is_blank(raw)) & parsed.isNull()
