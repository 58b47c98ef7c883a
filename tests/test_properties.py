"""Properties of the jobs on the smallest tables, and brute-force checks."""

from __future__ import annotations

import os

import duckdb
import pandas as pd
from pyspark.sql import functions as F

from catchrecon.functions.species import CATCH_COLUMNS
from catchrecon.operators import compare, fisher
from catchrecon.params import ReportParams
from catchrecon.plans import audits, comparison, reports
from tests.conftest import as_multiset

KEY = ("fishery", "licence_area", "calendar_year", "mgmt_area")


def _rows(df):
    return [r.asDict() for r in df.collect()]


def test_combined_keeps_every_row(spark, sf0001):
    a = reports.in_season_report(spark, sf0001)
    b = reports.fisher_reported_report(spark, sf0001)
    c = compare.combined_estimates(a, b)
    assert c.count() == a.count() + b.count()
    assert {r.source for r in c.select("source").distinct().collect()} <= {"In-season", "Fisher-reported"}


def test_suppression_changes_only_catch_and_notes(spark, sf0001):
    on = {tuple(r[k] for k in KEY): r for r in _rows(reports.in_season_report(spark, sf0001))}
    off = {tuple(r[k] for k in KEY): r for r in _rows(reports.in_season_report_unsuppressed(spark, sf0001))}
    assert on.keys() == off.keys()
    changed = 0
    for key, row in on.items():
        other = off[key]
        for col in row:
            if col not in CATCH_COLUMNS and col != "notes":
                assert row[col] == other[col], (key, col)
        if row["sockeye_kept"] is None and other["sockeye_kept"] is not None:
            changed += 1
            assert "privacy" in row["notes"]
    assert changed > 0


def _split_catch_lines(src: str, dst, parts: int) -> str:
    """A copy of the source folder whose catch lines are ``parts`` files, rows
    dealt round-robin so an event's lines arrive in different files."""
    import os

    import pyarrow.parquet as pq
    dst.mkdir()
    for name in os.listdir(src):
        if name.endswith(".parquet") and name != "catch_line.parquet":
            os.symlink(os.path.join(src, name), dst / name)
    lines = pq.read_table(os.path.join(src, "catch_line.parquet"))
    (dst / "catch_line.parquet").mkdir()
    for k in range(parts):
        rows = list(range(k, lines.num_rows, parts))
        pq.write_table(lines.take(rows), dst / "catch_line.parquet" / f"part-{k}.parquet")
    return str(dst)


def test_comparison_run_restarts_without_duplicates(spark, sf0001, tmp_path):
    run_dir = str(tmp_path / "run")
    first = _rows(comparison.estimate_comparison_run(spark, sf0001, run_dir=run_dir))
    # Simulate a stop after the first two stages: later stages are missing.
    import shutil
    for stage in ("combined_estimates", "discrepancy_ranking", "estimate_export"):
        shutil.rmtree(os.path.join(run_dir, stage))
    second = _rows(comparison.estimate_comparison_run(spark, sf0001, run_dir=run_dir))
    cols = list(first[0])
    assert as_multiset(first, cols) == as_multiset(second, cols)
    csv = [f for f in os.listdir(os.path.join(run_dir, "estimate_export")) if f.endswith(".csv")]
    assert len(csv) == 1
    exported = pd.read_csv(os.path.join(run_dir, "estimate_export", csv[0]))
    assert len(exported) == len(first)
    assert list(exported["rank_no"]) == sorted(exported["rank_no"])


def test_repeated_rows_against_pandas(spark, sf0001, tmp_path):
    summary = {r.table_name: r for r in audits.repeated_row_audit(spark, sf0001, str(tmp_path / "side")).collect()}
    for name in ("catch_report", "catch_line", "licence_history"):
        pdf = pd.read_parquet(os.path.join(sf0001, f"{name}.parquet"))
        distinct = len(pdf.astype(str).drop_duplicates())
        assert summary[name].rows == len(pdf)
        assert summary[name].distinct_rows == distinct
    side = spark.read.parquet(str(tmp_path / "side" / "catch_line"))
    assert side.agg(F.sum(F.col("copies") - 1)).first()[0] == summary["catch_line"].repeated


def test_referential_integrity_against_sql(spark, sf0001):
    got = {r.reference: (r.orphans, r.nulls) for r in audits.referential_integrity_audit(spark, sf0001).collect()}
    con = duckdb.connect()
    for t in ("fishing_event", "catch_line", "fishry_area", "catch_report"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf0001}/{t}.parquet'")
    orphans = con.execute("SELECT count(*) FROM catch_line l WHERE NOT EXISTS "
                          "(SELECT 1 FROM fishing_event e WHERE e.fe_id = l.fe_fe_id)").fetchone()[0]
    assert got["line.event"] == (orphans, 0)
    area = con.execute("SELECT count(*) FILTER (WHERE fa_fa_id IS NOT NULL AND fa_fa_id NOT IN "
                       "(SELECT fa_id FROM fishry_area)), count(*) FILTER (WHERE fa_fa_id IS NULL) "
                       "FROM fishing_event").fetchone()
    assert got["event.area"] == tuple(area)


def test_corrected_keeps_off_midnight_events(spark, sf0001):
    base = reports.fisher_reported_report(spark, sf0001).agg(F.sum("boat_days")).first()[0]
    fixed = reports.fisher_reported_corrected(spark, sf0001).agg(F.sum("boat_days")).first()[0]
    lost = reports.off_midnight_events(spark, sf0001).agg(F.sum("lost_effort")).first()[0] or 0
    assert fixed >= base - 1e-9 and lost > 0


def test_month_grain_adds_up_to_years(spark, sf0001):
    p = ReportParams(privacy=False)
    monthly = reports.in_season_monthly(spark, sf0001, p).withColumn("calendar_year", F.year("month"))
    by_year = monthly.groupBy("fishery", "licence_area", "calendar_year", "mgmt_area").agg(F.sum("boat_days").alias("b"))
    yearly = reports.in_season_report_unsuppressed(spark, sf0001, p).select(*KEY, F.col("boat_days").alias("y"))
    j = by_year.join(yearly, [by_year[k].eqNullSafe(yearly[k]) for k in KEY])
    assert j.filter(F.abs(F.col("b") - F.col("y")) > 1e-9).count() == 0


def test_area_list_modes(spark, sf0001):
    p = ReportParams(area_list="23, 101")
    in_season = {r.mgmt_area for r in reports.in_season_report_unsuppressed(spark, sf0001, p).collect()}
    fisher = {r.mgmt_area for r in reports.fisher_reported_corrected(spark, sf0001, p).collect()}
    assert in_season <= {23}
    assert fisher <= {23, 101} and 23 in fisher
