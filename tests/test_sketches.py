"""Approximate distinct counts and quantiles against exact pandas answers."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd

from catchrecon.functions.species import SPECIES_CODES
from catchrecon.operators import stats
from catchrecon.plans.common import open_sources


def _read(src: str, name: str, cols: list[str]) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(src, f"{name}.parquet"), columns=cols)


def _periods(src: str) -> pd.DataFrame:
    pd_ = _read(src, "fishing_period", ["pd_id", "opng_opng_id", "pd_start_dtt"])
    pd_["calendar_year"] = pd_.pd_start_dtt.dt.year
    return pd_.rename(columns={"pd_id": "pd_pd_id"})


def test_approx_distinct_licences_within_error(spark, sf001):
    rep = _read(sf001, "catch_report", ["pd_pd_id", "lic_lic_id", "crpt_flag"])
    op = _read(sf001, "fishry_opening", ["opng_id", "fshry_fishery_id"])
    j = (rep[rep.crpt_flag == 0].merge(_periods(sf001), on="pd_pd_id")
         .merge(op, left_on="opng_opng_id", right_on="opng_id"))
    exact = j.groupby(["fshry_fishery_id", "calendar_year"]).lic_lic_id.nunique().to_dict()
    got = {(r.fishery_id, r.calendar_year): r.licences
           for r in stats.approx_distinct_licences(open_sources(spark, sf001)).collect()}
    assert got.keys() == exact.keys()
    # rsd 0.01: allow four standard errors
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(1.0, 0.04 * n), (k, got[k], n)


def test_approx_catch_quantiles_rank_bounds(spark, sf001):
    names = {code: name.capitalize() for name, code in SPECIES_CODES}
    lines = _read(sf001, "catch_line", ["fe_fe_id", "species_species_cde", "catch_qty"])
    lines = lines[lines.catch_qty.notna() & lines.species_species_cde.isin(list(names))]
    ev = _read(sf001, "fishing_event", ["fe_id", "crpt_crpt_id"])
    rep = _read(sf001, "catch_report", ["crpt_id", "pd_pd_id"]).drop_duplicates("crpt_id")
    j = (lines.merge(ev, left_on="fe_fe_id", right_on="fe_id")
         .merge(rep, left_on="crpt_crpt_id", right_on="crpt_id")
         .merge(_periods(sf001), on="pd_pd_id"))
    j["species"] = j.species_species_cde.map(names)
    groups = {k: np.sort(g.catch_qty.to_numpy()) for k, g in j.groupby(["species", "calendar_year"])}
    got = {(r.species, r.calendar_year): r for r in stats.approx_catch_quantiles(open_sources(spark, sf001)).collect()}
    assert got.keys() == groups.keys()
    for k, values in groups.items():
        n = len(values)
        for q, v in ((0.5, got[k].p50), (0.9, got[k].p90), (0.99, got[k].p99)):
            # the returned value is one of the data, and its rank lies within
            # n / accuracy of the target rank
            assert v in values
            below, upto = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
            slack = math.ceil(n / 10_000) + 1
            assert below <= q * n + slack and upto >= q * n - slack, (k, q, v)
