"""Text-to-number parsing that turns bad values into NULL instead of failing.

Every expression here is a built-in Spark expression, so it stays inside
whole-stage code generation and does not depend on the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits only, once surrounding blanks are removed.
DIGITS = r"^[0-9]+$"
# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# A whole number, optionally written with a zero fraction such as 4.0.
WHOLE = r"^[+-]?[0-9]+(\.0*)?$"
WHOLE_PART = r"^[+-]?[0-9]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_code(c: Column | str) -> Column:
    """Barcode text to a 64-bit integer: digits only (blanks around allowed), else NULL.

    Leading zeros are dropped; values that overflow 64 bits become NULL.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(DIGITS), t.try_cast("bigint"))


def parse_float(c: Column | str) -> Column:
    """Decimal text to a 32-bit float; 'NaN' gives NaN; anything else gives NULL."""
    t = F.trim(_col(c))
    return F.when(t == F.lit("NaN"), F.lit(float("nan")).cast("float")).when(
        t.rlike(DECIMAL), t.try_cast("float")
    )


def parse_whole(c: Column | str) -> Column:
    """Whole-number text ('4' or '4.0') to a 32-bit integer, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(WHOLE), F.regexp_extract(t, WHOLE_PART, 0).try_cast("int"))


def parse_unix_seconds(c: Column | str) -> Column:
    """Unix-seconds text (digits only, blanks around allowed) to a 64-bit integer."""
    return parse_code(c)
