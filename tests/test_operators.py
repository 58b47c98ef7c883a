"""Operators on small hand-made tables, one case per rule."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from catchrecon.functions.privacy import (INCOMPLETE_NOTE, PRIVACY_NOTE, has_any_measure, notes_text,
                                          suppression_flag)
from catchrecon.operators import compare, enrich, fisher, in_season
from catchrecon.operators.areas import area_rollup, area_root_resolution
from catchrecon.operators.ingest import ingest_legacy_dates
from catchrecon.operators.lookups import in_force, licence_group_membership, with_value_in_force
from catchrecon.operators.matching import candidate_pairs
from catchrecon.params import DEFAULT_PARAMS
from catchrecon.plans.common import open_sources

T = dt.datetime


def test_area_rollup_one_level(spark):
    areas = spark.createDataFrame([
        (1, None, "management area 23"), (2, 1, "Subarea 23-1"), (3, 2, "Subarea 23-1-x"),
        (4, None, "Offshore Zone "), (5, 4, "Subarea Offshore-1"), (6, None, "management area 7 "),
        (7, 99, "Subarea with unknown parent")], "fa_id long, fa_fa_id long, fa_nme string")
    got = {(r.fa_id, r.msfa_id, r.mgmt_area) for r in area_rollup(areas).collect()}
    assert got == {(1, 1, 23), (2, 1, 23)}


def test_area_root_resolution_levels_cycles_and_dangling(spark):
    areas = spark.createDataFrame([
        (1, None, "management area 23"), (2, 1, "a"), (3, 2, "b"), (4, 3, "c"),
        (10, 11, "cycle a"), (11, 10, "cycle b"), (20, 99, "dangling"), (30, None, "zone")],
        "fa_id long, fa_fa_id long, fa_nme string")
    got = {r.fa_id: (r.root_id, r.depth, r.mgmt_area) for r in area_root_resolution(areas).collect()}
    assert got[1] == (1, 0, 23) and got[2] == (1, 1, 23) and got[4] == (1, 3, 23)
    assert got[10] == (None, None, None) and got[11] == (None, None, None)
    assert got[20] == (None, None, None)
    assert got[30] == (30, 0, None)


def test_in_force_lookup(spark):
    hist = spark.createDataFrame([
        (1, 100, "A", T(2019, 1, 1), T(2021, 1, 1)),
        (1, 101, "B", T(2021, 1, 1), None),          # change exactly at the lookup time
        (2, 200, "C", T(2019, 1, 1), T(2022, 1, 20)),
        (2, 201, "D", T(2022, 1, 1), None),          # overlaps the previous row: latest start wins
        (3, 300, "E", T(2020, 1, 1), None), (3, 301, "F", T(2020, 1, 1), None)],   # tie: greatest value
        "lic_id long, vessel_id long, lic_name string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    keys = spark.createDataFrame([(1, T(2021, 1, 1)), (2, T(2022, 1, 10)), (3, T(2023, 1, 1)),
                                  (4, T(2023, 1, 1)), (1, T(2018, 1, 1))], "lic_id long, at timestamp_ntz")
    got = {(r.lic_id, r.at): r.vessel_id for r in in_force(keys, hist, "vessel_id").collect()}
    assert got[(1, T(2021, 1, 1))] == 101
    assert got[(2, T(2022, 1, 10))] == 201
    assert got[(3, T(2023, 1, 1))] == 301
    assert got[(4, T(2023, 1, 1))] is None and got[(1, T(2018, 1, 1))] is None


def test_licence_groups_null_never_matches(spark):
    lic = spark.createDataFrame([
        (1, "Area A", 1, 1, 1, 1, 1), (2, "Area B", 2, 1, 1, 1, 1),
        (10, None, 1, 1, 1, 1, 2), (11, None, 1, None, 1, 1, 2), (12, None, 3, 1, 1, 1, 2)],
        "lic_id long, lic_grp_nme string, figr_cde int, grag_id int, lfaa_id int, spag_id int, "
        "lictype_lictype_cde int")
    got = {tuple(r) for r in licence_group_membership(lic).collect()}
    assert got == {(10, 1, "Area A")}


def test_privacy_and_empty_rules(spark):
    rows = [(0, 0.0), (1, 0.0), (2, 0.0), (3, 0.0), (0, 0.5), (0, 2.5), (0, 3.0), (None, None)]
    df = spark.createDataFrame(rows, "vessel_count long, boat_days double")
    got = [r.s for r in df.select(suppression_flag().alias("s")).collect()]
    assert got == [False, True, True, False, True, True, False, False]
    m = spark.createDataFrame([(0.0, 0.0), (None, 0.0), (None, 5.0)], "a double, b double")
    assert [r.k for r in m.select(has_any_measure(("a", "b")).alias("k")).collect()] == [False, False, True]
    flags = spark.createDataFrame([(True, True), (True, False), (False, True), (False, False)], "i boolean, s boolean")
    notes = [r.n for r in flags.select(notes_text(F.col("i"), F.col("s")).alias("n")).collect()]
    assert notes == [INCOMPLETE_NOTE + "  " + PRIVACY_NOTE, INCOMPLETE_NOTE, PRIVACY_NOTE, None]


def _dup_rows(spark, rows):
    # Made-up report rows for the duplicate rule: (fe_id, day, source name, effort, desc)
    data = [(fe, "F", "Area A", desc, "Commercial", "L1", T(2022, 8, 1), 9, "Subarea 5", src, eff)
            for fe, src, eff, desc in rows]
    return spark.createDataFrame(data, "fe_id long, fishery string, licence_area string, opng_desc string, "
                                       "opng_cat string, licence string, pd_start_dtt timestamp_ntz, opng_id long, "
                                       "fa_nme string, "
                                       "data_source string, fe_effort double")


def test_duplicate_resolution_rules(spark):
    cases = {
        "one_logbook": [(1, "LOGBOOK", 1.0, "a"), (2, "PHONE IN", 1.0, "a"), (3, "LOGBOOK", 0.5, "a")],
        "one_no_logbook": [(4, "PHONE IN", 1.0, "b"), (5, "PHONE IN", 0.5, "b")],
        "lt1_logbook": [(6, "LOGBOOK", 0.5, "c"), (7, "PHONE IN", 0.25, "c")],
        "lt1_phone": [(8, "PHONE IN", 0.5, "d"), (9, "DOCKSIDE", 0.5, "d")],
        "other": [(10, "PHONE IN", 2.0, "e"), (11, "LOGBOOK", 2.0, "e")],
        "lost_group": [(12, "LOGBOOK", 0.5, "f"), (13, "PHONE IN", 1.0, "f")],
        "mixed_case": [(14, "Logbook", 0.5, "g"), (15, "PHONE IN", 0.5, "g")],
        "null_key": [(16, "LOGBOOK", 1.0, None)],
    }
    rows = [r for group in cases.values() for r in group]
    got = {r.fe_id: r.selection_flag for r in fisher.resolve_duplicates(_dup_rows(spark, rows)).collect()}
    assert got == {1: "One", 4: "One", 6: "LT1", 8: "LT1", 10: "Other", 11: "Other", 15: "LT1"}


def test_legacy_dates(spark):
    # Made-up legacy extract rows.
    df = spark.createDataFrame([(1, "15-JAN-85"), (2, "15-jan-24"), (3, "xx"), (4, "01-AUG-22"),
                                (5, "31-FEB-22"), (6, None)], "id int, t string")
    out = {r.id: (r.d, r.ok) for r in ingest_legacy_dates(df, {"t": "d"}).collect()}
    assert out[1] == (dt.date(1985, 1, 15), True) and out[2] == (dt.date(2024, 1, 15), True)
    assert out[3] == (None, False) and out[4] == (dt.date(2022, 8, 1), True)
    assert out[5] == (None, False) and out[6] == (None, False)
    stamps = ingest_legacy_dates(df, {"t": "d"}).select("load_ts").distinct().count()
    assert stamps == 1


def test_species_share_guards(spark):
    rows = [("F", "Area A", 2022, 1, "Sockeye", "Kept", 30.0), ("F", "Area A", 2022, 1, "Coho", "Kept", 10.0),
            ("F", "Area A", 2022, 1, "Pink", "Kept", None), ("F", "Area B", 2022, 2, "Sockeye", "Kept", 0.0),
            ("F", None, 2023, 3, "Sockeye", "Kept", 1234.5), ("F", None, 2023, 3, "Chum", "Released", 5.0)]
    df = spark.createDataFrame(rows, "fishery string, licence_area string, calendar_year int, mgmt_area int, "
                                     "species string, disposition string, catch double")
    got = {(r.mgmt_area, r.species): (r.stratum_pct, r.year_pct, r.catch_display)
           for r in enrich.species_share(df).collect()}
    assert got[(1, "Sockeye")] == (75.0, 75.0, "30") and got[(1, "Coho")] == (25.0, 25.0, "10")
    assert got[(1, "Pink")] == (None, None, None)
    assert got[(2, "Sockeye")] == (None, 0.0, "0")
    assert got[(3, "Sockeye")] == (100.0, 100.0, "1,234")


def test_discrepancy_ranking_nulls_and_ties(spark):
    rows = [("In-season", 2022.0, "1", 10.0), ("Fisher-reported", 2022.0, "1", 4.0),
            ("In-season", 2022.0, "2", 1.0), ("Fisher-reported", 2022.0, "2", 7.0),
            ("In-season", 2022.0, "3", 5.0), ("Fisher-reported", 2022.0, "3", None),
            ("Fisher-reported", 2023.0, "4", 2.0), ("In-season", 2023.0, "5", 0.0),
            ("Fisher-reported", 2023.0, "5", 1.0)]
    df = spark.createDataFrame(rows, "source string, year double, pfma string, sockeye_kept double")
    got = {r.pfma: (r.in_season, r.fisher, r.abs_diff, r.rank_no) for r in compare.discrepancy_ranking(df).collect()}
    assert got["1"] == (10.0, 4.0, 6.0, 1) and got["2"] == (1.0, 7.0, 6.0, 1)
    assert got["5"] == (0.0, 1.0, 1.0, 2)
    assert got["3"] == (5.0, None, None, 3) and got["4"] == (None, 2.0, None, 3)


def test_labels(spark):
    df = spark.createDataFrame([("Salmon Seine", "Area B"), ("GILL NET", "Area E"), (None, None),
                                ("salmon troll", "Area X")], "fishery string, licence_area string")
    got = [(r.g, r.a) for r in df.select(enrich.gear_type().alias("g"), enrich.area_label().alias("a")).collect()]
    assert got == [("Seine", "Seine B"), ("Gill net", "Gillnet E"), ("Other", "Other"), ("Troll", "Other")]


def test_top_discrepancies_keep_ties_at_cut(spark):
    rows = [("Sockeye", "Kept", "F", "A", 2022.0, str(i), float(d)) for i, d in
            enumerate([10, -9, 8, 7, 6, 5, 4, 3, 2, 1, -1, 0.5])]
    df = spark.createDataFrame(rows, "species string, disposition string, fishery string, licence_area string, "
                                     "year double, pfma string, diff double")
    got = sorted((r.rank, abs(r.diff)) for r in compare.top_discrepancies_per_species(df).collect())
    assert len(got) == 11 and got[-1] == (10, 1.0) and got[-2] == (10, 1.0)
    assert not any(math.isclose(d, 0.5) for _, d in got)


def test_events_are_not_shuffled_by_area(spark, sf0001):
    """Areas go to every task even where tables are too large for Spark to choose so by itself."""
    t = open_sources(spark, sf0001)
    t.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = fisher.usable_events(t, DEFAULT_PARAMS)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin [fa_id#" in plan


def test_catch_is_joined_to_usable_events_only(spark, sf0001):
    t = open_sources(spark, sf0001)
    plan = fisher.fisher_catch_detail(t, DEFAULT_PARAMS)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join Inner" in line]
    assert "fe_id#" in joins[0] and "crpt_id#" in joins[1]


def test_value_in_force_equals_lookup(spark):
    """The column added to rows says what the lookup by licence and time says, also for repeated rows and missing licences."""
    history = spark.createDataFrame(
        [(1, 10, "2020-01-01", None), (1, 11, "2021-01-01", "2021-06-01"), (1, 12, "2021-01-01", "2021-06-01"), (2, None, "2020-01-01", None), (None, 9, "2020-01-01", None)],
        "lic_id long, vessel_id long, valid_from string, valid_to string")
    rows = spark.createDataFrame([(lic, at) for lic in (1, 1, 2, 3, None) for at in ("2019-01-01", "2021-01-01", "2021-06-01", None)], "lic_id long, at string")
    found = with_value_in_force(rows, history, "vessel_id").collect()
    expected = {(r.lic_id, r.at): r.vessel_id for r in in_force(rows, history, "vessel_id").collect()}
    assert len(found) == 20 and all(r.vessel_id == expected[r.lic_id, r.at] for r in found)
    assert expected[1, "2021-01-01"] == 12 and expected[1, "2021-06-01"] == 10


def _shuffles(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]


def test_reports_are_moved_once_by_period_licence_and_id(spark, sf0001):
    t = open_sources(spark, sf0001)
    t.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for reports in (fisher.report_heads(t, DEFAULT_PARAMS), in_season.report_vessels(t, DEFAULT_PARAMS)):
        assert sum("hashpartitioning(crpt_id#" in line for line in _shuffles(reports)) == 1
        plan = reports._jdf.queryExecution().executedPlan().toString()
        assert plan.count("catch_report.parquet") == 1


def test_repeated_pairs_of_reports_are_dropped_without_their_names(spark):
    reports = spark.createDataFrame([(1, "F12", None, 5)], "id long, name string, day date, area long")
    pairs = candidate_pairs(reports, reports)
    last = pairs._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert last[0].startswith("Aggregate [l_id#") and "_name#" not in last[0]
