"""Tokenising and measuring text the way the report jobs define it.

Lines split on the single space U+0020 only.  Leading and inner empty tokens
are kept and trailing ones dropped; an empty line is one empty token and a
line of spaces has none.  Lengths count UTF-16 code units.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points outside the Basic Multilingual Plane take two UTF-16 units.
_SUPPLEMENTARY = r"[\x{10000}-\x{10FFFF}]"
# UTF-16 units from U+0391 to U+FFE5 display double width.
_WIDE_BMP = r"[\x{0391}-\x{FFE5}]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_spaces(c) -> Column:
    """Tokens of a line split on U+0020, trailing empty tokens dropped."""
    line = _col(c)
    trimmed = F.rtrim(line)
    return (
        F.when(line.isNull(), F.lit(None))
        .when((trimmed == "") & (line != ""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def supplementary_count(c) -> Column:
    """Number of code points above U+FFFF (each two UTF-16 units)."""
    return F.regexp_count(_col(c), F.lit(_SUPPLEMENTARY))


def utf16_length(c) -> Column:
    """Length in UTF-16 code units (Spark's ``length`` counts code points)."""
    col = _col(c)
    return (F.length(col) + supplementary_count(col)).cast("long")


def display_width(c) -> Column:
    """Units in U+0391..U+FFE5 count two; a surrogate pair counts four."""
    col = _col(c)
    return (
        F.length(col) + F.regexp_count(col, F.lit(_WIDE_BMP)) + 3 * supplementary_count(col)
    ).cast("long")


def utf16_sort_key(c) -> Column:
    """Binary key whose byte order is UTF-16 code unit order."""
    return F.encode(_col(c), "UTF-16BE")
