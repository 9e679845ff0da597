"""Reading numbers and years out of exported text cells.

Exports carry numbers as decimal text, padded with spaces, blank, or replaced
by markers such as ``NaN``, ``n/a`` or ``-``; some use comma decimals or
full-width digits.  Only plain ASCII decimals are accepted; everything else
reads as null so the caller can quarantine it with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with an optional point (or a leading point), optional exponent.
ASCII_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
FOUR_DIGIT_YEAR = r"^[0-9]{4}\z"
ASCII_INTEGER = r"^[+-]?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Strip U+0020 at both ends; tabs and other white space stay."""
    return F.trim(_col(c))


def finite_decimal(c, trim: bool = True) -> Column:
    """The text as a finite double, or null when it is not an ASCII decimal.

    Overflowing literals such as ``1e999`` read as infinity and are rejected
    with NaN by the final range test.
    """
    t = trim_spaces(c) if trim else _col(c)
    x = F.when(t.rlike(ASCII_DECIMAL), t.cast("double"))
    return F.when(F.abs(x) < F.lit(float("inf")), x)


def valid_year(c) -> Column:
    """Year of a trimmed four-digit ASCII text, else null."""
    t = trim_spaces(c)
    return F.when(t.rlike(FOUR_DIGIT_YEAR), t.cast("int"))


def integer_text(c) -> Column:
    """A trimmed ASCII integer text as int, else null."""
    t = trim_spaces(c)
    return F.when(t.rlike(ASCII_INTEGER), t.try_cast("int"))
