"""Report window and id-list parameters."""

from __future__ import annotations

import datetime as dt

import pytest

from catchrecon.functions.filters import day_window, exact_ids, tolerant_ids
from catchrecon.params import ReportParams, parse_window_day


@pytest.mark.parametrize("text,tolerant,exact", [
    (None, None, []),
    ("", None, []),
    ("23, 101", [23, 101], [23]),
    ("23,x,,101", [23, 101], [23, 101]),
    ("abc", [], []),
    (" 5, 6,x,,7", [5, 6, 7], [7]),
    ("5, 6,7", [5, 6, 7], [5, 7]),
    ("05,7", [5, 7], [7]),
])
def test_id_lists(text, tolerant, exact):
    assert tolerant_ids(text) == tolerant
    assert exact_ids(text) == exact


def test_window_parsing_with_and_without_seconds():
    assert parse_window_day("04/01/2020 00:00") == dt.date(2020, 4, 1)
    assert parse_window_day("03/31/2024 23:59:59") == dt.date(2024, 3, 31)
    with pytest.raises(ValueError):
        parse_window_day("2024-03-31")


def test_day_window_keeps_whole_end_day(spark):
    rows = [(1, dt.datetime(2020, 3, 31, 23, 59, 59)), (2, dt.datetime(2020, 4, 1, 0, 0)),
            (3, dt.datetime(2024, 3, 31, 23, 59, 59)), (4, dt.datetime(2024, 4, 1, 0, 0)),
            (5, dt.datetime(2022, 6, 1, 6, 0))]
    df = spark.createDataFrame(rows, "id int, ts timestamp_ntz")
    p = ReportParams(end="03/31/2024 23:59")
    kept = sorted(r.id for r in df.filter(day_window("ts", p.start_day, p.end_day)).collect())
    assert kept == [2, 3, 5]
