"""Parameter filters: report window, id lists.

List parameters are parsed on the driver (they are a handful of tokens), so the
resulting predicate is a plain ``IN`` that Parquet and JDBC scans push down.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = re.compile(r"^[0-9]+$")


def ntz_literal(day: _dt.date) -> Column:
    """Midnight of ``day`` as a zone-less timestamp literal."""
    return F.expr(f"TIMESTAMP_NTZ '{day.isoformat()} 00:00:00'")


def day_window(col: str | Column, start_day: _dt.date, end_day: _dt.date) -> Column:
    """``col`` falls on a day from start_day through end_day, any time of day.

    Written as a half-open range on the raw column so the scan can prune.
    """
    c = F.col(col) if isinstance(col, str) else col
    return (c >= ntz_literal(start_day)) & (c < ntz_literal(end_day + _dt.timedelta(days=1)))


def tolerant_ids(text: str | None) -> list[int] | None:
    """Ids of a comma-separated list, tolerant of blanks and junk.

    Tokens are trimmed; only tokens of digits alone count. ``None`` (no filter)
    for a NULL or empty list; ``[]`` (nothing passes) when a non-empty list has
    no valid token.
    """
    if text is None or text == "":
        return None
    tokens = [t.strip() for t in text.split(",")]
    return [int(t) for t in tokens if _DIGITS.match(t)]


def exact_ids(text: str | None) -> list[int]:
    """Ids whose decimal text equals a comma-separated token exactly.

    No trimming: ``' 6'`` matches nothing. A NULL list passes nothing.
    """
    if text is None:
        return []
    return [int(t) for t in text.split(",") if _DIGITS.match(t) and str(int(t)) == t]


def id_filter(col: str | Column, text: str | None, mode: str = "tolerant") -> Column | None:
    """Predicate for an id list, or ``None`` when the list filters nothing."""
    c = F.col(col) if isinstance(col, str) else col
    if mode == "tolerant":
        ids = tolerant_ids(text)
        if ids is None:
            return None
    elif mode == "exact":
        ids = exact_ids(text)
    else:
        raise ValueError(f"unknown list mode {mode!r}")
    return c.isin(ids) if ids else F.lit(False)


def apply_filter(df, predicate: Column | None):
    return df if predicate is None else df.filter(predicate)
