"""Lenient parsing of text fields into typed columns.

All helpers are built-in column expressions (no Python UDFs), so they stay in
whole-stage code generation. Text that does not parse becomes NULL, never NaN
and never an error under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# A whole number, optionally written with a trailing ".0".
WHOLE_PATTERN = r"^[+-]?[0-9]+(\.0+)?$"
DIGITS_PATTERN = r"^[0-9]+$"
WHITE_SPACE = " \t\n\r\f\v"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_or_null(c) -> Column:
    """Trimmed text read as a double when it is a plain decimal number, else NULL."""
    t = F.btrim(_col(c), F.lit(WHITE_SPACE))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def whole_or_null(c) -> Column:
    """Trimmed text read as a bigint when it is a whole number (".0" allowed), else NULL."""
    t = F.btrim(_col(c), F.lit(WHITE_SPACE))
    return F.when(t.rlike(WHOLE_PATTERN), F.regexp_replace(t, r"\.0+$", "").try_cast("bigint"))


def digits_id(c) -> Column:
    """An id given as text: trimmed, read as a bigint only when it is all digits."""
    t = F.btrim(_col(c), F.lit(WHITE_SPACE))
    return F.when(t.rlike(DIGITS_PATTERN), t.try_cast("bigint"))


def epoch_ms_to_ts(c) -> Column:
    """Epoch milliseconds as a UTC timestamp."""
    return F.timestamp_millis(_col(c))


def micros_between(later, earlier) -> Column:
    """Exact difference of two timestamps in microseconds (no truncation)."""
    return F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))


MICROS_PER_DAY = 86_400_000_000
MICROS_PER_SECOND = 1_000_000
