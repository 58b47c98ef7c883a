"""Both reports and their parts on a season small enough to work out by hand.

The season, its fishers and their catch are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from catchrecon.operators import fisher, in_season, spine
from catchrecon.params import DEFAULT_PARAMS
from catchrecon.sources.schemas import SCHEMAS
from catchrecon.sources.tables import SourceTables

D = dt.datetime
START, END = D(2022, 1, 1), D(2022, 12, 31)

TABLES = {
    "fishery": [(5, "Salmon net"), (8, "Other")],
    "fishry_area": [(1, None, "management area 23"), (2, 1, "Subarea 23-1"), (3, None, "Offshore zone")],
    "season": [(1, 5, START, END), (2, 8, START, END)],
    "licence": [(10, "Area A", 1, 1, 1, 1, 1), (20, None, 1, 1, 1, 1, 2), (21, None, 1, 1, 1, 1, 2), (22, None, 1, None, 1, 1, 2)],
    "licence_history": [(20, 100, "Ann", START, None), (21, 101, "Bob", START, D(2022, 8, 2)), (21, 102, "Cay", D(2022, 8, 2), None)],
    "fishry_opening": [
        (50, 5, 1, "notice", 1, START, END, "Commercial", [(2, 1, 1), (3, 2, 1)], [(10, 1)], [7]),
        (51, 5, 1, None, 1, START, END, None, [(2, 1, 1)], [(10, 0)], [7]),
        (80, 8, 2, "notice", 1, START, END, "Commercial", [(2, 1, 1)], [(10, 1)], [7]),
    ],
    "fishing_period": [
        (500, 50, 1, D(2022, 8, 1), D(2022, 8, 2)), (501, 50, 1, D(2022, 8, 2, 6), D(2022, 8, 3)),  # starts at six
        (502, 50, 2, D(2022, 8, 5), D(2022, 8, 6)),  # another period type
        (800, 80, 1, D(2022, 8, 1), D(2022, 8, 2)),
    ],
    "catch_report": [
        (1000, 500, 20, "a", 0, 3, "LOGBOOK", 1, D(2022, 8, 3)), (1001, 500, 20, None, 0, 9, "PHONE IN", 1, D(2022, 8, 2)),
        (1002, 501, 21, "b", 0, 3, "LOGBOOK", 1, D(2022, 8, 4)), (1003, 500, 21, "c", 1, 3, "LOGBOOK", 1, D(2022, 8, 4)),  # flagged
        (1004, 800, 20, "d", 0, 3, "LOGBOOK", 1, D(2022, 8, 3)),
    ],
    "fishing_event": [(1, 1000, 2, 1.0), (2, 1001, 2, 1.0), (3, 1002, 2, 0.5), (4, 1003, 2, 1.0), (5, 1004, 2, 1.0), (6, 1000, 3, 1.0)],
    "catch_line": [
        (1, "118", 1, 0, 10.0), (1, "118", 1, 0, 10.0), (1, " 118", 1, 0, 99.0), (1, "115", 2, 0, 99.0), (1, "124", 1, 1, None),  # repeated, blank, immature
        (2, "118", 1, 0, 19.0), (3, "112", 1, 1, 4.0), (4, "118", 1, 0, 50.0), (5, "118", 1, 0, 7.0), (6, "118", 1, 0, 8.0),
    ],
    "effort": [(1, 500, 2, 7, 10, 1, 3.0), (2, 500, 2, 7, 10, 1, 1.5), (3, 500, 2, 7, 10, 2, 9.0)],
    "total_catch": [(1, 1, "118", 1, 0, 40.0, 1), (2, 1, "118", 3, 1, 2.0, 1), (3, 2, "118", 4, 0, 99.0, 1), (4, 3, "118", 1, 0, 77.0, 1)],
}


@pytest.fixture(scope="module")
def season(spark):
    return SourceTables.from_frames(spark, {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in TABLES.items()})


def changed(spark, season, **rows):
    """The same season with some tables' rows replaced."""
    frames = {name: season.table(name) for name in TABLES}
    return SourceTables.from_frames(spark, {**frames, **{name: spark.createDataFrame(r, SCHEMAS[name]) for name, r in rows.items()}})


def only(df) -> dict:
    (row,) = df.collect()
    return row.asDict()


def test_opening_spine_and_category(season):
    assert {r.pd_id for r in spine.opening_spine(season, DEFAULT_PARAMS, list_mode="exact", overlap=True).collect()} == {500, 501, 502}
    assert {(r.opng_id, r.fishery, r.licence_area) for r in spine.opening_category(season).collect()} == {(50, "Salmon net", "Area A"), (80, "Other", "Area A")}


def test_effort_summary(season):
    """Two records of the estimate type add up; the period at six has none."""
    row = only(in_season.effort_summary(season, DEFAULT_PARAMS))
    assert (row["fishery_id"], row["calendar_year"], row["mgmt_area"], row["lic_id"]) == (5, 2022, 23, 10)
    assert (row["boat_days"], row["missing_ef"], row["missing_tc"]) == (4.5, 1, 1)


def test_vessel_count(season):
    """Ann's vessel and, from the second of August, Cay's."""
    assert only(in_season.vessel_count(season, DEFAULT_PARAMS))["vessel_count"] == 2


def test_species_catch_estimated(spark, season):
    row = only(in_season.species_catch_estimated(season, DEFAULT_PARAMS))
    assert (row["sockeye_kept"], row["sockeye_reld"], row["coho_kept"]) == (40.0, 2.0, 0.0)
    other = changed(spark, season, total_catch=[(1, 1, "999", 1, 0, 40.0, 1)])
    assert only(in_season.species_catch_estimated(other, DEFAULT_PARAMS))["sockeye_kept"] == 0.0
    young = changed(spark, season, total_catch=[(1, 1, "118", 4, 0, 40.0, 1)])
    assert in_season.species_catch_estimated(young, DEFAULT_PARAMS).count() == 0


def test_in_season_report(spark, season):
    hidden = only(in_season.in_season_report(season, DEFAULT_PARAMS))
    assert (hidden["fishery"], hidden["licence_area"], hidden["vessel_count"], hidden["boat_days"]) == ("Salmon net", "Area A", 2, 4.5)
    assert hidden["sockeye_kept"] is None
    assert hidden["notes"] == "Some estimates are incomplete.  Catch figures omitted due to privacy restrictions."
    shown = only(in_season.in_season_report(season, DEFAULT_PARAMS.with_(privacy=False)))
    assert (shown["sockeye_kept"], shown["coho_kept"], shown["notes"]) == (40.0, 0.0, "Some estimates are incomplete.")
    without = only(in_season.in_season_report(changed(spark, season, total_catch=[]), DEFAULT_PARAMS.with_(privacy=False)))
    assert without["sockeye_kept"] is None and without["coho_reld"] is None and without["boat_days"] == 4.5


def test_fisher_catch_detail(season):
    found = {r.fe_id: r for r in fisher.fisher_catch_detail(season, DEFAULT_PARAMS).collect()}
    assert sorted(found) == [1, 2, 3, 5]  # not the flagged report's, nor the one offshore
    assert (found[1].licence, found[1].sockeye_kept, found[1].coho_kept, found[1].chinook_reld) == ("Ann", 20.0, None, None)
    assert (found[3].licence, found[3].chum_reld) == ("Cay", 4.0)


def test_fisher_reported_report(season):
    """The period at six drops out; both of Ann's reports count."""
    row = only(fisher.fisher_reported_report(season, DEFAULT_PARAMS))
    assert (row["fishery"], row["calendar_year"], row["mgmt_area"]) == ("Salmon net", 2022, 23)
    assert (row["vessel_count"], row["boat_days"], row["sockeye_kept"], row["chum_reld"], row["notes"]) == (1, 2.0, 39.0, None, None)


def test_duplicates_of_any_fishery(season):
    kept = {r.fe_id: r.selection_flag for r in fisher.duplicate_report_resolution(season, DEFAULT_PARAMS).collect()}
    assert kept == {1: "One", 5: "One"}
    assert only(fisher.fisher_reported_deduplicated(season, DEFAULT_PARAMS))["sockeye_kept"] == 20.0


def test_deduplication_compares_each_event_once(spark, season, monkeypatch):
    """However many group licences its opening lists; the report still counts it under each of them."""
    opening, *others = TABLES["fishry_opening"]
    two = changed(spark, season, licence=[*TABLES["licence"], (11, "Area B", 2, 1, 1, 1, 1)],
                  fishry_opening=[(*opening[:9], [(10, 1), (11, 1)], opening[10]), *others])
    compared, resolve = [], fisher.resolve_duplicates

    def counted(rows, *keys):
        compared.extend(r.fe_id for r in rows.collect())
        return resolve(rows, *keys)

    monkeypatch.setattr(fisher, "resolve_duplicates", counted)
    report = fisher.fisher_reported_deduplicated(two, DEFAULT_PARAMS)
    assert {r.licence_area: r.sockeye_kept for r in report.collect()} == {"Area A": 20.0, "Area B": 20.0}
    assert sorted(compared) == [1, 2, 5]
