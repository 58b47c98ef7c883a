"""Ingest of legacy extracts whose dates are ``DD-MON-YY`` text."""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOG = logging.getLogger(__name__)

_LEGACY = r"^\s*([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2})\s*$"
# Two-digit years from this value up belong to the 1900s (69 -> 1969).
CENTURY_PIVOT = 69


def parse_legacy_date(col: str) -> Column:
    """``DD-MON-YY`` text (month name in any case) to a date; NULL when unparseable.

    Two-digit years 69-99 are 19xx, 00-68 are 20xx.
    """
    c = F.col(col)
    day = F.regexp_extract(c, _LEGACY, 1)
    mon = F.regexp_extract(c, _LEGACY, 2)
    yy = F.regexp_extract(c, _LEGACY, 3)
    month_text = F.concat(F.upper(F.substring(mon, 1, 1)), F.lower(F.substring(mon, 2, 2)))
    century = F.when(yy.try_cast("int") >= CENTURY_PIVOT, F.lit("19")).otherwise(F.lit("20"))
    text = F.concat_ws("-", F.lpad(day, 2, "0"), month_text, F.concat(century, yy))
    parsed = F.try_to_timestamp(text, F.lit("dd-MMM-yyyy")).cast("date")
    return F.when(c.rlike(_LEGACY), parsed)


def ingest_legacy_dates(df: DataFrame, cols: dict[str, str], load_ts: _dt.datetime | None = None) -> DataFrame:
    """Parse legacy date columns (``{text column: output column}``), add an ``ok``
    flag per row (all parsed) and one load timestamp for the whole load. The
    number of rows that failed is logged as a warning."""
    stamp = load_ts or _dt.datetime.now(_dt.timezone.utc)
    out = df.withColumns({dst: parse_legacy_date(src) for src, dst in cols.items()})
    ok = F.lit(True)
    for dst in cols.values():
        ok = ok & F.col(dst).isNotNull()
    ingested = out.withColumn("ok", ok).withColumn("load_ts", F.lit(stamp).cast("timestamp"))
    failures = count_failures(ingested)
    if failures:
        LOG.warning("%d rows have dates in %s that can't be parsed", failures, ", ".join(cols))
    return ingested


def count_failures(ingested: DataFrame) -> int:
    """Number of rows whose dates could not be parsed (one aggregation)."""
    return ingested.agg(F.count(F.when(~F.col("ok"), 1))).first()[0]
