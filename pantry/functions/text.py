"""Text predicates and keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_ascii(c: Column | str) -> Column:
    """True when the text is non-empty and every character is in U+0000..U+007F.

    UTF-8 encodes exactly those characters in one byte, so the text is plain
    ASCII when its byte length equals its character length. NULL gives NULL.
    """
    x = _col(c)
    return (F.length(x) > 0) & (F.octet_length(x) == F.length(x))


def menu_day_key(menu_id: Column | str, day_of_week: Column | str) -> Column:
    """Text key of a menu day: '<menu_id>_<day_of_week>' in plain decimals."""
    return F.concat(
        _col(menu_id).cast("string"), F.lit("_"), _col(day_of_week).cast("string")
    )
