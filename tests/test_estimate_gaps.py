"""Queries that fill, explain or audit the gap between the two estimates, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from catchrecon.functions.species import CATCH_COLUMNS
from catchrecon.operators import attribution, compare, lookups
from catchrecon.params import DEFAULT_PARAMS
from catchrecon.sources.schemas import SCHEMAS
from catchrecon.sources.tables import SourceTables

D = dt.datetime
REPORT = ("fishery string, estimate_type string, licence_area string, calendar_year int, mgmt_area int, vessel_count bigint, "
          "boat_days double, " + ", ".join(f"{c} double" for c in CATCH_COLUMNS) + ", notes string")


def report(spark, source: str, *rows):
    """Report rows from (fishery, area, vessels, boat-days, sockeye kept, coho kept, notes); other catch is NULL."""
    full = []
    for fishery, area, vessels, days, sockeye, coho, notes in rows:
        catch = [{"sockeye_kept": sockeye, "coho_kept": coho}.get(c) for c in CATCH_COLUMNS]
        full.append((fishery, source, "Area A", 2022, area, vessels, days, *catch, notes))
    return spark.createDataFrame(full, REPORT)


@pytest.fixture(scope="module")
def reports(spark):
    managers = report(spark, "In-season", ("Net", 1, 5, 10.0, 0.0, None, None), ("Net", 2, 5, 0.0, 7.0, None, "incomplete"), (None, 3, 5, 8.0, None, 2.0, "incomplete"))
    fishers = report(spark, "Fisher-reported", ("Net", 1, 2, 4.0, 9.0, 6.0, None), (None, 3, 4, 4.0, 5.0, None, None), ("Net", 4, 9, 9.0, 3.0, None, None))
    return managers, fishers


def test_best_available_catch(reports):
    rows = compare.best_available_catch(*reports).collect()
    assert len(rows) == 4 * len(CATCH_COLUMNS)
    found = {(r.fishery, r.mgmt_area, r.species): (r["catch"], r.source) for r in rows if r.disposition == "Kept"}
    assert found["Net", 1, "Sockeye"] == (0.0, "In-season")  # 0 is a value
    assert found["Net", 1, "Coho"] == (6.0, "Fisher-reported")
    assert found[None, 3, "Sockeye"] == (5.0, "Fisher-reported") and found[None, 3, "Coho"] == (2.0, "In-season")
    assert found["Net", 4, "Sockeye"] == (3.0, "Fisher-reported") and found["Net", 4, "Pink"] == (None, None)


def test_expanded_catch_estimate(reports):
    found = {(r.mgmt_area, r.species): r for r in compare.expanded_catch_estimate(*reports).collect()}
    assert len(found) == 2 * 6 and {area for area, _ in found} == {1, 3}
    assert found[1, "Sockeye"].expanded_kept == 22.5 and not found[1, "Sockeye"].incomplete
    assert found[3, "Sockeye"].expanded_kept == 10.0 and found[3, "Sockeye"].incomplete
    assert (found[3, "Coho"].in_season_kept, found[3, "Coho"].fisher_kept, found[3, "Coho"].expanded_kept) == (2.0, None, None)


def test_no_expansion_without_boat_days(spark):
    managers, fishers = report(spark, "In-season", ("Net", 1, 5, 0.0, 1.0, 1.0, None)), report(spark, "Fisher-reported", ("Net", 1, 5, 2.0, 1.0, 1.0, None))
    assert {r.expanded_kept for r in compare.expanded_catch_estimate(managers, fishers).collect()} == {None}


def test_privacy_exposure_audit(spark, reports):
    rows = compare.privacy_exposure_audit(compare.combined_estimates(*reports)).collect()
    assert {(r.source, r.pfma, r.shown, r.reason) for r in rows} == {
        ("Fisher-reported", "1", 2, "own_counts"), ("In-season", "1", 1, "other_source")}
    hidden = report(spark, "In-season", ("Net", 1, 0, 0.5, None, None, None))
    assert compare.privacy_exposure_audit(compare.combined_estimates(hidden, hidden.limit(0))).count() == 0


def history(spark, *rows):
    return spark.createDataFrame(rows, SCHEMAS["licence_history"])


def test_licence_timeline(spark):
    raw = history(
        spark,
        (1, 10, "Ann", D(2020, 1, 1), D(2020, 12, 1)), (1, 10, "Ann", D(2020, 1, 1), D(2020, 12, 1)),  # a copy
        (1, 11, "Bob", D(2020, 3, 1), D(2020, 4, 1)),  # Ann holds it again afterwards
        (1, 10, "Ann", D(2020, 12, 1), D(2021, 1, 1)), (1, 10, "ann", D(2021, 2, 1), None),
        (2, 12, "Cay", D(2020, 5, 1), D(2020, 5, 1)), (3, 13, "Dee", D(2020, 1, 1), None), (3, 13, "Dee", D(2020, 6, 1), D(2020, 7, 1)),
    )
    timeline = lookups.licence_timeline(raw)
    want = {
        (1, 10, "Ann", D(2020, 1, 1), D(2020, 3, 1)), (1, 11, "Bob", D(2020, 3, 1), D(2020, 4, 1)), (1, 10, "Ann", D(2020, 4, 1), D(2021, 1, 1)),
        (1, 10, "ann", D(2021, 2, 1), None), (3, 13, "Dee", D(2020, 1, 1), None),
    }
    assert sorted(map(str, map(tuple, timeline.collect()))) == sorted(map(str, want))
    assert {tuple(r) for r in lookups.licence_timeline(timeline).collect()} == want
    assert lookups.licence_timeline(raw.limit(0)).count() == 0


def test_timeline_answers_like_the_history(spark, sf0001):
    """Whatever moment is looked up, near each change too."""
    raw = spark.read.parquet(f"{sf0001}/licence_history.parquet")
    moments = raw.selectExpr("lic_id", "explode(array(valid_from, valid_to, valid_from - interval 1 second, valid_to + interval 3 days)) AS at").dropna()
    for column in ("vessel_id", "lic_name"):
        before, after = (lookups.in_force(moments, rows, column) for rows in (raw, lookups.licence_timeline(raw)))
        assert before.exceptAll(after).count() == 0 and before.count() == after.count()


MIDNIGHT, SIX = D(2022, 8, 1), D(2022, 8, 2, 6)
TABLES = {
    "fishry_area": [(1, None, "management area 23"), (2, None, "Offshore zone")],
    "fishry_opening": [(50, 5, 1, None, 1, MIDNIGHT, SIX, None, [], [], []), (80, 8, 1, None, 1, MIDNIGHT, SIX, None, [], [], [])],
    "fishing_period": [(500, 50, 1, MIDNIGHT, SIX), (501, 50, 1, SIX, SIX), (800, 80, 1, MIDNIGHT, SIX)],
    # id, period, licence, logbook number, flag, source, its name, observer, arrival
    "catch_report": [
        (1, 500, 20, None, 0, 3, "LOGBOOK", 1, SIX), (1, 500, 20, None, 0, 3, "LOGBOOK", 1, SIX),  # a copy
        (2, 500, 20, None, 0, 9, "PHONE IN", 1, SIX), (3, 501, 20, None, 0, 9, "Phone In", 1, SIX),
        (4, 500, 21, None, 0, 9, "PHONE IN", None, SIX), (5, 500, 22, None, 0, 14, "ELOG", 1, SIX),
        (6, 500, 22, None, 1, 3, "LOGBOOK", 1, SIX), (7, 800, 20, None, 0, 3, "LOGBOOK", 1, SIX),
    ],
    "fishing_event": [(k, k, 1, 1.0) for k in range(1, 8)] + [(8, 1, 2, 1.0)],
    "catch_line": [
        (1, "118", 1, 0, 1.0), (1, "118", 1, 0, 1.0), (1, " 118", 1, 0, 500.0), (1, "118", 2, 0, 1000.0), (1, "118", 1, 1, 500.0), (1, "115", 1, 0, 3.0),
        (2, "118", 1, 0, 10.0), (2, "115", 3, 0, 3.0), (3, "118", 1, 0, 20.0), (4, "118", 1, 0, 40.0), (5, "118", 1, 0, 80.0), (6, "118", 1, 0, 500.0),
        (7, "118", 1, 0, 500.0), (8, "118", 1, 0, 500.0),
    ],
}


@pytest.fixture(scope="module")
def season(spark):
    return SourceTables.from_frames(spark, {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in TABLES.items()})


def test_discrepancy_attribution(spark, season):
    managers = report(spark, "In-season", ("Net", 23, 5, 9.0, 2000.0, None, None), ("Seine", 23, 5, 9.0, 5.0, None, None), ("Net", 24, 5, 9.0, None, None, None))
    fishers = report(spark, "Fisher-reported", ("Net", 25, 5, 9.0, 7.0, None, None))
    rows = attribution.discrepancy_attribution(season, DEFAULT_PARAMS, managers, fishers).orderBy("mgmt_area", "step").collect()
    assert [(r.mgmt_area, r.step) for r in rows] == [(area, step) for area in (23, 25) for step in range(1, 9)]
    assert [r.sockeye_kept for r in rows[:8]] == [0.0, 12.0, 32.0, 72.0, 152.0, 1152.0, 1142.0, 2005.0]
    assert [r.change for r in rows[:4]] == [None, 12.0, 20.0, 40.0]
    assert [r.sockeye_kept for r in rows[8:]] == [7.0] + 7 * [0.0]


def test_paired_report_comparison(season):
    """Licence 20 has both reports for one period; the other trips have one side only."""
    rows = {r.species: tuple(r)[2:] for r in attribution.paired_report_comparison(season).collect()}
    # The logbook's event offshore counts too.
    assert rows == {"Sockeye": (1, 0, 1502.0, 10.0, 1492.0), "Coho": (1, 1, 3.0, 3.0, 0.0)}
