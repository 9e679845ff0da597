"""Criteria filters over relational tables.

Each builder returns a ``Column`` predicate (or ``None`` when the criterion
is skipped), so criteria compose with ``&`` and Catalyst pushes them into the
scan.  Skipped criteria leave no trace in the plan.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DAY = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def all_of(*predicates) -> Column | None:
    """AND of the given predicates, skipping ``None``; ``None`` when none remain."""
    preds = [p for p in predicates if p is not None]
    if not preds:
        return None
    out = preds[0]
    for p in preds[1:]:
        out = out & p
    return out


def apply(df: DataFrame, predicate: Column | None) -> DataFrame:
    """``df`` filtered by ``predicate``, or unchanged when it is ``None``."""
    return df if predicate is None else df.where(predicate)


def property_equal(props: Mapping) -> Column | None:
    """AND of ``column == value``; an empty map keeps all, a None value none."""
    preds = []
    for name, value in props.items():
        preds.append(F.lit(False) if value is None else (F.col(name) == F.lit(value)))
    return all_of(*preds)


def optional_equal(name: str, value, sentinels=()) -> Column | None:
    """Equality skipped when the value is None, blank text or a sentinel.

    Text values are trimmed of spaces first; stored values are compared as
    they are.
    """
    if value is None:
        return None
    if isinstance(value, str):
        value = value.strip(" ")
        if value == "":
            return None
    if value in sentinels:
        return None
    return F.col(name) == F.lit(value)


def _like_literal(text: str) -> str:
    return text.replace("\\", "\\\\")


def contains_ignore_case(name: str, value: str | None) -> Column | None:
    """Case-insensitive ``LIKE '%value%'`` on the trimmed value.

    ``%`` and ``_`` in the value stay wildcards; a blank value keeps every
    non-null row; None skips the filter.
    """
    if value is None:
        return None
    v = value.strip(" ").lower()
    return F.lower(F.col(name)).like("%" + _like_literal(v) + "%")


def _midnight(day) -> Column:
    if isinstance(day, str):
        day = parse_day(day)
    if isinstance(day, dt.datetime):
        return F.lit(day.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    return F.lit(day.strftime("%Y-%m-%d 00:00:00")).cast("timestamp_ntz")


def parse_day(text: str) -> dt.date:
    """A ``yyyy-MM-dd`` text as a date; anything else raises ``ValueError``."""
    if not _DAY.match(text):
        raise ValueError(f"not a yyyy-MM-dd date: {text!r}")
    return dt.datetime.strptime(text, "%Y-%m-%d").date()


def day_range(name: str, first_day=None, last_day=None) -> Column | None:
    """Whole calendar days, both ends included, each end optional."""
    lo = None if first_day is None else F.col(name) >= _midnight(_as_date(first_day))
    hi = None
    if last_day is not None:
        hi = F.col(name) < _midnight(_as_date(last_day) + dt.timedelta(days=1))
    return all_of(lo, hi)


def _as_date(day) -> dt.date:
    if isinstance(day, str):
        return parse_day(day)
    if isinstance(day, dt.datetime):
        return day.date()
    return day


def time_range(name: str, lo=None, hi=None) -> Column | None:
    """Open interval ``lo < c < hi``; a text bound is that day's midnight."""
    lo_p = None if lo is None else F.col(name) > _midnight(lo)
    hi_p = None if hi is None else F.col(name) < _midnight(hi)
    return all_of(lo_p, hi_p)


def present(df: DataFrame, columns) -> Column | None:
    """Required columns are non-null and, for text, not empty (no trimming)."""
    types = dict(df.dtypes)
    preds = []
    for c in columns:
        p = F.col(c).isNotNull()
        if types[c] == "string":
            p = p & (F.col(c) != "")
        preds.append(p)
    return all_of(*preds)
