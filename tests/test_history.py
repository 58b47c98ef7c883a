"""Past states of the estimate against reports computed anew from what had arrived by then."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from catchrecon.operators.history import FIGURES, STRATUM
from catchrecon.plans import reports
from catchrecon.plans.history import estimate_history, last_run
from tests.conftest import as_multiset
from tests.test_reruns import folder_with

COLUMNS = [*STRATUM, *FIGURES]


def _arrived_before(source, target, moment):
    rows = pq.read_table(os.path.join(source, "catch_report.parquet"))
    return folder_with(source, target, catch_report=[rows.filter(pc.less(rows["received_dtt"], moment))])


def test_history_holds_each_past_report(spark, sf0001, tmp_path):
    history = estimate_history(spark, sf0001).cache()
    for k, moment in enumerate([dt.datetime(2020, 8, 1), dt.datetime(2022, 1, 1), dt.datetime(2030, 1, 1)]):
        valid = history.where((F.col("valid_from") <= F.lit(moment).cast("timestamp_ntz")) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment).cast("timestamp_ntz"))))
        then = reports.fisher_reported_report(spark, _arrived_before(sf0001, tmp_path / str(k), moment))
        assert as_multiset(valid.collect(), COLUMNS) == as_multiset(then.collect(), COLUMNS)
    rows = sorted((tuple(map(str, (r[c] for c in STRATUM))), r.valid_from, r) for r in history.collect())
    for (stratum, _, row), (following, start, later) in zip(rows, rows[1:]):
        assert row.valid_to == (start if stratum == following else None)
        assert stratum != following or any(row[c] != later[c] for c in FIGURES)
        assert row.valid_from.day == 1 and row.valid_from.time() == dt.time(0)


def test_history_goes_on_from_an_earlier_run(spark, sf0001, tmp_path):
    """A store begun in the middle of a month ends up as one built at once, and no closed row changes."""
    store, columns = str(tmp_path / "store"), [*COLUMNS, "valid_from", "valid_to"]
    early = estimate_history(spark, _arrived_before(sf0001, tmp_path / "early", dt.datetime(2021, 8, 17)), store_dir=store).collect()
    assert last_run(spark, store).month == dt.date(2021, 8, 1)
    late = as_multiset(estimate_history(spark, sf0001, store_dir=store).collect(), columns)
    assert late == as_multiset(estimate_history(spark, sf0001).collect(), columns)
    assert as_multiset([r for r in early if r.valid_to and r.valid_to <= dt.datetime(2021, 8, 1)], columns).keys() <= late.keys()


def test_no_reports_have_no_history(spark, sf0001, tmp_path):
    source = _arrived_before(sf0001, tmp_path / "none", dt.datetime(1990, 1, 1))
    assert estimate_history(spark, source, store_dir=str(tmp_path / "store")).count() == 0
    assert last_run(spark, str(tmp_path / "store")) is None
