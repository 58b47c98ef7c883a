"""Audit, data-quality and statistics jobs over a folder of source tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchrecon.operators import audits, imputation, stats
from catchrecon.params import DEFAULT_PARAMS, ReportParams
from catchrecon.session import fresh_dir
from catchrecon.sources.schemas import SOURCE_TABLES
from catchrecon.sources.sinks import read_table, write_table
from catchrecon.plans.common import open_sources
from catchrecon.sources.tables import SourceTables, read_source


def referential_integrity_audit(spark, source_dir):
    return audits.referential_integrity_audit(open_sources(spark, source_dir))


def repeated_row_audit(spark: SparkSession, source_dir: str, side_dir: str | None = None) -> DataFrame:
    """Counts of exact repeats per table; the repeated rows with their copies are
    written to a side table per relation."""
    t = open_sources(spark, source_dir)
    base = (side_dir or fresh_dir(spark, "repeated_rows")).rstrip("/")
    parts = []
    for name in audits.REPEAT_TABLES:
        stored = read_table(t.spark, write_table(audits.repeated_rows(t.table(name)), f"{base}/{name}"))
        parts.append(audits.repeat_summary(name, t.table(name), stored))
    return reduce(DataFrame.unionByName, parts)


def late_report_audit(spark, source_dir):
    return audits.late_report_audit(open_sources(spark, source_dir))


def report_quarantine(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write clean reports and quarantined reports (with reason); return the
    quarantined (crpt_id, reason)."""
    classified = audits.classify_reports(open_sources(spark, source_dir))
    base = (out_dir or fresh_dir(spark, "report_quarantine")).rstrip("/")
    stored = read_table(spark, write_table(classified, f"{base}/classified"))
    write_table(stored.filter(F.col("reason").isNull()).drop("reason"), f"{base}/clean")
    quarantined = stored.filter(F.col("reason").isNotNull())
    write_table(quarantined, f"{base}/quarantined")
    return quarantined.select("crpt_id", "reason")


def opening_season_check(spark, source_dir):
    return audits.opening_season_check(open_sources(spark, source_dir))


def effort_catch_consistency(spark, source_dir):
    return audits.effort_catch_consistency(open_sources(spark, source_dir))


def observer_coverage(spark, source_dir):
    return audits.observer_coverage(open_sources(spark, source_dir))


def silent_group_periods(spark, source_dir):
    return audits.silent_group_periods(open_sources(spark, source_dir))


def report_source_breakdown(spark, source_dir, params: ReportParams = DEFAULT_PARAMS):
    return audits.report_source_breakdown(open_sources(spark, source_dir), params)


def vessel_season_profile(spark, source_dir):
    return audits.vessel_season_profile(open_sources(spark, source_dir))


def report_anomaly_scores(spark, source_dir):
    return stats.report_anomaly_scores(open_sources(spark, source_dir))


def approx_vessel_count(spark, source_dir):
    return stats.approx_vessel_count(open_sources(spark, source_dir))


def approx_catch_quantiles(spark, source_dir):
    return stats.approx_catch_quantiles(open_sources(spark, source_dir))


def approx_distinct_licences(spark, source_dir):
    return stats.approx_distinct_licences(open_sources(spark, source_dir))


def boat_days_imputation(spark, source_dir, params: ReportParams = DEFAULT_PARAMS):
    return imputation.boat_days_imputation(open_sources(spark, source_dir), params)


def _table_stats(name: str, df: DataFrame) -> DataFrame:
    first = df.columns[0]
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(F.col(first).isNull(), F.col("_n"))).alias("null_key_rows")).select(
        F.lit(name).alias("table_name"), F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
        F.col("distinct_rows").cast("long"),
        F.coalesce(F.col("null_key_rows"), F.lit(0)).cast("long").alias("null_key_rows"))


def source_load_audit(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Load every source with its fixed schema (failing on missing columns),
    write it to the lake and report row counts, distinct rows and NULL keys of
    the stored copies."""
    lake = (lake_dir or fresh_dir(spark, "lake")).rstrip("/")
    parts = []
    for name in SOURCE_TABLES:
        stored = read_table(spark, write_table(read_source(spark, source_dir, name), f"{lake}/{name}"))
        parts.append(_table_stats(name, stored))
    return reduce(DataFrame.unionByName, parts)


def source_snapshot_extract(spark: SparkSession, source_dir: str, lake_dir: str | None = None,
                            reader=None) -> DataFrame:
    """Copy every source relation into the lake with its fixed schema.

    ``reader(spark, name)`` supplies a relation; by default the Parquet extract
    in ``source_dir``. For the operational database pass a reader built on
    :func:`catchrecon.sources.read_jdbc_source`, which splits each read into
    parallel key-range queries. Returns table_name, row_count, path.
    """
    lake = (lake_dir or fresh_dir(spark, "snapshot")).rstrip("/")
    read = reader or (lambda s, name: read_source(s, source_dir, name))
    parts = []
    for name in SOURCE_TABLES:
        path = write_table(read(spark, name), f"{lake}/{name}")
        parts.append(read_table(spark, path).agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "row_count", F.lit(path).alias("path")))
    return reduce(DataFrame.unionByName, parts)
