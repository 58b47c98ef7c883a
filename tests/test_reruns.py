"""Jobs that run again, over changed sources, or over a stream in any order."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from catchrecon.operators.ingest import ingest_legacy_dates
from catchrecon.params import DEFAULT_PARAMS
from catchrecon.plans import audits, comparison, reports
from catchrecon.sources.tables import MissingColumnsError
from catchrecon.streaming import trips


def folder_with(source: str, target, **tables) -> str:
    """A folder with the tables of ``source`` where ``tables`` gives some of them anew, each as a list of files."""
    target.mkdir()
    for file in os.listdir(source):
        if file.removesuffix(".parquet") not in tables:
            os.symlink(os.path.join(source, file), target / file)
    for name, parts in tables.items():
        (target / f"{name}.parquet").mkdir()
        for k, part in enumerate(parts):
            path = target / f"{name}.parquet" / f"part-{k}.parquet"
            pq.write_table(part, path)
            os.utime(path, (1_000_000 + k, 1_000_000 + k))  # a file stream reads the oldest first
    return str(target)


def files_in(folder) -> int:
    return sum(name.endswith(".parquet") for _, _, names in os.walk(folder) for name in names)


def test_trips_are_kept_in_few_files(spark, sf0001, tmp_path):
    trips.streaming_trip_pairing(spark, sf0001, run_dir=str(tmp_path))
    assert 0 < files_in(tmp_path / "trips") <= 8


def test_repeats_and_quantiles_by_hand(spark, sf0001, tmp_path):
    lines = pq.read_table(os.path.join(sf0001, "catch_line.parquet"))
    few = pa.table({"fe_fe_id": [7] * 12, "species_species_cde": ["118"] * 12, "mat_mat_cde": [1] * 11 + [None],
                    "catch_released": [0] * 12, "catch_qty": [float(min(k, 9)) for k in range(1, 12)] + [None]}).cast(lines.schema)
    source = folder_with(sf0001, tmp_path / "in", catch_line=[few])
    found = {row.table_name: row for row in audits.repeated_row_audit(spark, source).collect()}["catch_line"]
    assert (found.rows, found.distinct_rows, found.repeated) == (12, 10, 2)
    (row,) = audits.approx_catch_quantiles(spark, source).collect()
    assert (row.species, row.p50, row.p90, row.p99) == ("Sockeye", 6.0, 9.0, 9.0)


def test_changed_sources_give_a_new_comparison(spark, sf0001, tmp_path):
    lines = pq.read_table(os.path.join(sf0001, "catch_line.parquet"))
    source = folder_with(sf0001, tmp_path / "in", catch_line=[lines])
    before = comparison.run_key(spark, source, DEFAULT_PARAMS)
    assert before == comparison.run_key(spark, source, DEFAULT_PARAMS)
    doubled = lines.set_column(lines.schema.get_field_index("catch_qty"), "catch_qty", pc.multiply(lines["catch_qty"], 2.0))
    pq.write_table(doubled, tmp_path / "in" / "catch_line.parquet" / "part-0.parquet")
    assert before != comparison.run_key(spark, source, DEFAULT_PARAMS)


def test_reports_of_two_calls_stay_readable(spark, sf0001):
    first = reports.fisher_reported_report(spark, sf0001)
    second = reports.fisher_reported_report(spark, sf0001, DEFAULT_PARAMS.with_(fishery_list="5"))
    assert first.count() > second.count() > 0


def test_missing_columns_stop_the_jobs(spark, sf0001, tmp_path):
    lines = pq.read_table(os.path.join(sf0001, "catch_line.parquet"))
    source = folder_with(sf0001, tmp_path / "in", catch_line=[lines.rename_columns([c.replace("catch_qty", "amount") for c in lines.column_names])])
    for job in (reports.fisher_reported_report, audits.source_load_audit):
        with pytest.raises(MissingColumnsError, match="catch_qty"):
            job(spark, source)


def test_jobs_leave_the_session_as_it_is(spark, sf0001):
    key = "spark.sql.constraintPropagation.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        reports.area_rollup(spark, sf0001).count()
        assert spark.conf.get(key) == "true"
    finally:
        spark.conf.set(key, before)


def test_legacy_load_time_and_failures(spark, caplog):
    now = dt.datetime.now(dt.timezone.utc)
    loaded = ingest_legacy_dates(spark.createDataFrame([("01-AUG-22",), ("n/a",), (None,)], "t string"), {"t": "day"})
    (seconds,) = {row[0] for row in loaded.selectExpr("unix_seconds(load_ts)").collect()}
    assert abs(seconds - now.timestamp()) < 120
    assert "2 rows" in caplog.text
