"""Post-season revision of the managers' estimate: hand-made strata and a
brute force over the sf0.001 reports."""

from __future__ import annotations

import math

from catchrecon.functions.species import CATCH_COLUMNS
from catchrecon.operators import compare, in_season
from catchrecon.params import ReportParams
from catchrecon.plans.common import open_sources
from catchrecon.plans.comparison import post_season_vs_in_season

STRATUM = list(compare.STRATUM)
MEASURES = list(compare.REVISED_MEASURES)


def _report(spark, rows):
    cols = STRATUM + MEASURES
    schema = ("fishery string, licence_area string, calendar_year int, mgmt_area int, "
              + ", ".join(f"{m} double" for m in MEASURES))
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, schema)


def test_one_sided_and_null_keys(spark):
    ins = _report(spark, [
        {"fishery": "F", "licence_area": "A", "calendar_year": 2021, "mgmt_area": 1, "boat_days": 4.0},
        {"fishery": "F", "licence_area": "A", "calendar_year": 2021, "mgmt_area": None, "boat_days": 2.0},
    ])
    post = _report(spark, [
        {"fishery": "F", "licence_area": "A", "calendar_year": 2021, "mgmt_area": 1, "boat_days": 5.5},
        {"fishery": "F", "licence_area": "A", "calendar_year": 2021, "mgmt_area": None, "boat_days": 3.0},
        {"fishery": "F", "licence_area": "B", "calendar_year": 2022, "mgmt_area": 2, "boat_days": 1.0},
    ])
    out = {(r.licence_area, r.mgmt_area): r for r in
           compare.post_season_revision(ins, post).filter("measure = 'boat_days'").collect()}
    assert out[("A", 1)].change == 1.5
    assert out[("A", None)].in_season == 2.0 and out[("A", None)].change == 1.0
    assert out[("B", 2)].in_season is None and out[("B", 2)].post_season == 1.0 and out[("B", 2)].change is None
    assert len(out) == 3
    nulls = compare.post_season_revision(ins, post).filter("measure = 'sockeye_kept'").collect()
    assert all(r.in_season is None and r.post_season is None for r in nulls)


def test_matches_brute_force(spark, sf0001):
    t = open_sources(spark, sf0001)
    p = ReportParams()
    sides = {"in": in_season.in_season_report(t, p).collect(),
             "post": in_season.in_season_report(t, p.with_(estimate_type=2)).collect()}
    want = {}
    for side, rows in sides.items():
        for r in rows:
            for m in MEASURES:
                key = tuple(r[c] for c in STRATUM) + (m,)
                cell = want.setdefault(key, {"in": None, "post": None})
                if r[m] is not None:
                    cell[side] = (cell[side] or 0.0) + float(r[m])
    got = {tuple(r[c] for c in STRATUM) + (r.measure,): r
           for r in post_season_vs_in_season(spark, sf0001, p).collect()}
    assert got.keys() == want.keys() and len(MEASURES) == 2 + len(CATCH_COLUMNS)
    for k, v in want.items():
        for side, col in (("in", "in_season"), ("post", "post_season")):
            g = got[k][col]
            assert (v[side] is None and g is None) or math.isclose(g, v[side], rel_tol=1e-9, abs_tol=1e-9)
        if v["in"] is not None and v["post"] is not None:
            assert math.isclose(got[k].change, v["post"] - v["in"], rel_tol=1e-9, abs_tol=1e-9)
