"""Spark jobs against the reference SQL (DuckDB) on the sf0.01 tables."""

from __future__ import annotations

import pytest

from catchrecon.plans import reports
from catchrecon.plans.sql import reference_sql
from catchrecon.sources.schemas import SOURCE_TABLES
from tests.conftest import as_multiset, duckdb_rows

JOBS = {
    "in_season_report": reports.in_season_report,
    "fisher_reported_report": reports.fisher_reported_report,
    "effort_summary": reports.effort_summary,
    "vessel_count": reports.vessel_count,
    "species_catch_estimated": reports.species_catch_estimated,
    "fisher_catch_detail": reports.fisher_catch_detail,
    "area_rollup": reports.area_rollup,
    "opening_spine": reports.opening_spine,
    "date_window_filter": reports.date_window_filter,
    "licence_name_in_force": reports.licence_name_in_force,
    "vessel_asof": reports.vessel_asof,
    "opening_category": reports.opening_category,
}


@pytest.mark.parametrize("name", sorted(n for n in reference_sql() if n in JOBS))
def test_matches_reference_sql(spark, sf001, name):
    expected, cols = duckdb_rows(sf001, reference_sql()[name], SOURCE_TABLES)
    df = JOBS[name](spark, sf001)
    assert df.columns == cols
    got = [r.asDict() for r in df.collect()]
    assert len(got) == len(expected)
    assert as_multiset(got, cols) == as_multiset(expected, cols)
