"""Audits and views on a season small enough to work out by hand; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from catchrecon.operators import compare, enrich, in_season, stats
from catchrecon.params import DEFAULT_PARAMS
from catchrecon.sources.schemas import SCHEMAS
from catchrecon.sources.tables import SourceTables

D = dt.datetime
START, END = D(2022, 1, 1), D(2022, 12, 31, 23, 59, 59)

TABLES = {
    "fishery": [(5, "Seine"), (6, "Troll")],
    "fishry_area": [(1, None, "management area 23"), (2, 1, "Subarea 23-1"), (3, None, "Offshore zone"), (4, None, "management area 24"), (5, 2, "Cove 23-1-1")],
    "season": [(1, 5, START, END), (2, 6, D(2022, 6, 1), END)],
    "licence": [(10, "Area A", 1, 1, 1, 1, 1), (11, "Area B", 2, None, 1, 1, 1), (20, None, 1, 1, 1, 1, 2), (21, None, 2, None, 1, 1, 2)],
    "licence_history": [(20, 100, "Ann", START, None)],
    "fishry_opening": [
        (50, 5, 1, None, 1, D(2022, 8, 1), D(2022, 8, 31), "Commercial", [(2, 1, 1), (3, 2, 1), (4, 3, 0)], [(10, 1), (11, 0)], [7, 8]),
        (60, 6, 2, None, 1, D(2022, 5, 1), D(2022, 8, 31), "Test", [(4, 1, 1)], [(11, 1)], [7]),
        (61, 6, 1, None, 1, D(2022, 8, 1), D(2022, 8, 31), None, [], [], []),  # a season of another fishery
    ],
    "fishing_period": [
        (500, 50, 1, D(2022, 8, 1), D(2022, 8, 2)), (501, 50, 1, D(2022, 8, 1, 6), D(2022, 8, 2)), (502, 50, 2, D(2022, 9, 5), D(2022, 9, 6)),
        (600, 60, 1, D(2022, 8, 1), D(2022, 8, 2)),
    ],
    # id, period, licence, logbook number, flag, source, its name, observer, arrival
    "catch_report": [
        (1, 500, 20, None, 0, 3, "Logbook ", 1, D(2022, 8, 4)), (2, 501, 20, None, 0, 9, "PHONE IN", 1, D(2022, 8, 9)), (3, 500, 20, None, 0, 14, "ELOG", 1, D(2022, 8, 9, 12)),
        (4, 500, 21, None, 1, 3, "LOGBOOK", 1, D(2022, 8, 2)), (5, 600, 21, None, 0, 3, "LOGBOOK", None, D(2022, 12, 2)), (6, 999, 20, None, 0, 3, "LOGBOOK", 1, D(2022, 8, 2)),
        (7, 600, 99, None, 0, 3, "LOGBOOK", 1, D(2022, 8, 2)), (2, 501, 20, None, 0, 9, "PHONE IN", 1, D(2022, 8, 9)),  # a copy
    ],
    "fishing_event": [(1, 1, 2, 1.0), (2, 1, 1, 0.5), (3, 2, 2, 1.0), (4, 3, 3, 1.0), (5, 5, 4, None), (6, 4, 2, 1.0)],
    "catch_line": [
        (1, "118", 1, 0, 10.0), (1, "118", 1, 0, 10.0), (1, "118 ", 1, 0, 500.0), (2, "115", 2, 0, 5.0), (2, "118", 1, 1, 3.0), (3, "118", 1, 0, 8.0),
        (4, "118", 1, 0, 1.0), (5, "124", 1, 0, None), (6, "118", 1, 0, 500.0),
    ],
    "effort": [(1, 500, 2, 7, 10, 1, 3.0), (2, 500, 2, 7, 11, 1, 2.0), (3, 500, 2, 8, 11, 1, 1.5), (4, 600, 4, 7, 11, 1, 0.0), (5, 600, 4, 7, 11, 2, None), (6, 502, 2, 7, 10, 1, None)],
    "total_catch": [(1, 1, "118", 1, 0, None, 1), (2, 4, "999", 4, 2, 7.0, 3), (3, 5, "118", 1, 0, 0.0, 1)],
}


@pytest.fixture(scope="module")
def season(spark):
    return SourceTables.from_frames(spark, {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in TABLES.items()})


def rows(df, *columns) -> set:
    found = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    assert len(set(found)) == len(found)
    return set(found)


def test_missing_effort_cells(season):
    """Listed area and licence only; the offshore zone isn't mapped, and a record without a count is a record."""
    found = rows(in_season.missing_effort_cells(season, DEFAULT_PARAMS), "pd_id", "fa_id", "gear", "lic_id", "mgmt_area")
    assert found == {(500, 2, 8, 10, 23), (501, 2, 7, 10, 23), (501, 2, 8, 10, 23)}


def test_robust_scores(spark):
    """Median 3 and 2.5; deviations' medians 1 and 0; a group without spread has no scores."""
    values = {"a": [1.0, 2.0, 3.0, 4.0, 100.0], "b": [2.0, 3.0], "c": [5.0, 5.0, 5.0, 9.0]}
    df = spark.createDataFrame([(g, v) for g, vs in values.items() for v in vs], "g string, kept double")
    found = {(r.g, r.kept): (r.score, r.outlier) for r in stats.robust_scores(df, ["g"]).collect()}
    assert found["a", 100.0] == (pytest.approx(97 / 1.4826), True) and found["a", 2.0] == (pytest.approx(-1 / 1.4826), False)
    assert found["b", 3.0] == (pytest.approx(1 / 1.4826), False) and found["c", 9.0] == (None, False)


def combined(spark, *given):
    """Combined rows of (source, fishery, area, year, sockeye kept); other measures are NULL."""
    schema = "source string, fishery string, licence_area string, year double, pfma string, vessel_count long, boat_days double, " + ", ".join(
        f"{c} double" for c in compare.CATCH_COLUMNS)
    return spark.createDataFrame([(s, f, "Area A", y, p, 1, 2.0, k, *[None] * 11) for s, f, p, y, k in given], schema)


def test_views_of_the_combined_table(spark):
    table = combined(spark, ("In-season", "Net", "1", 2022.0, 5.0), ("In-season", "Troll", "1", 2022.0, 2.0), ("Fisher-reported", "Net", "1", 2022.0, 10.0),
                     ("In-season", "Net", "2", 2022.0, None), ("Fisher-reported", "Net", "2", 2022.0, 4.0))
    assert rows(compare.chart_feed(table), "pfma", "source", "sockeye_kept") == {("1", "In-season", 7.0), ("1", "Fisher-reported", 10.0), ("2", "Fisher-reported", 4.0)}
    assert rows(compare.annual_totals_by_source(table), "source", "fishery", "strata", "boat_days", "sockeye_kept", "coho_kept") == {
        ("In-season", "Net", 2, 4.0, 5.0, None), ("In-season", "Troll", 1, 2.0, 2.0, None), ("Fisher-reported", "Net", 2, 4.0, 14.0, None)}
    long = compare.species_discrepancy_long(table)
    assert long.count() == 3 * 12
    assert rows(long.where("species = 'Sockeye' AND disposition = 'Kept'"), "fishery", "pfma", "in_season", "fisher", "diff") == {
        ("Net", "1", 5.0, 10.0, -5.0), ("Troll", "1", 2.0, None, None), ("Net", "2", None, 4.0, None)}


def test_calibration_needs_three_pairs_that_differ(spark):
    pairs = [("Coho", x, 2 * x + 1) for x in (1.0, 2.0, 3.0)] + [("Pink", 1.0, 1.0), ("Pink", 2.0, 2.0), ("Pink", None, 3.0)] + [("Chum", 4.0, x) for x in (1.0, 2.0, 3.0)]
    df = spark.createDataFrame([(s, "Kept", f, i) for s, f, i in pairs], "species string, disposition string, fisher double, in_season double")
    (row,) = stats.estimate_calibration_model(df).collect()
    assert (row.species, row.n) == ("Coho", 3) and (row.slope, row.intercept, row.r2) == pytest.approx((2.0, 1.0, 1.0))


def test_catch_per_boat_day_and_gear(spark):
    columns = "fishery string, licence_area string, calendar_year int, mgmt_area int, boat_days double, " + ", ".join(f"{c} double" for c in compare.CATCH_COLUMNS)
    report = spark.createDataFrame([(f, "Area A", 2022, a, d, k, *[None] * 11) for f, a, d, k in [("Salmon SEINE", 1, 4.0, 6.0), ("Seine", 2, 0.0, 6.0), (None, 3, 2.0, None)]], columns)
    assert rows(enrich.catch_per_unit_effort(report).where("species = 'Sockeye'"), "mgmt_area", "cpue") == {(1, 1.5), (2, None), (3, None)}
    gear = enrich.gear_type_catch_summary(enrich.long_catch_labelled(report)).where("species = 'Sockeye'")
    assert rows(gear) == {("Seine", 2022, "Sockeye", 12.0, 2), ("Other", 2022, "Sockeye", None, 1)}
