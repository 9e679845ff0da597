"""Predicates over the UTF-8 bytes of text cells.

The wide-column store compares cell values as unsigned bytes.  Spark's binary
string collation is exactly UTF-8 byte order, so plain comparisons give the
same answers; prefixes and bit masks work on the encoded bytes.
"""

from __future__ import annotations

import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPARE_OPS = {
    "<": operator.lt,
    "<=": operator.le,
    "=": operator.eq,
    "!=": operator.ne,
    ">=": operator.ge,
    ">": operator.gt,
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def compare_bytes(c, op: str, constant: str) -> Column:
    """``c <op> constant`` in unsigned UTF-8 byte order."""
    return COMPARE_OPS[op](_col(c), F.lit(constant))


def compare_prefix(c, op: str, prefix: str) -> Column:
    """Compare the first len(prefix) bytes of ``c`` with the prefix bytes."""
    p = prefix.encode("utf-8")
    head = F.substring(F.encode(_col(c), "UTF-8"), 1, len(p))
    return COMPARE_OPS[op](head, F.lit(bytearray(p)))


def bitmask_match(c, op: str, mask: bytes) -> Column:
    """Same length as ``mask`` and some byte of ``value OP mask`` is non-zero."""
    fn = {"AND": Column.bitwiseAND, "OR": Column.bitwiseOR, "XOR": Column.bitwiseXOR}[op.upper()]
    hexed = F.hex(F.encode(_col(c), "UTF-8"))
    same_length = F.length(hexed) == 2 * len(mask)
    nonzero = F.lit(False)
    for i, m in enumerate(mask):
        byte = F.conv(F.substring(hexed, 2 * i + 1, 2), 16, 10).cast("int")
        nonzero = nonzero | (fn(byte, F.lit(m)) != 0)
    return same_length & nonzero
