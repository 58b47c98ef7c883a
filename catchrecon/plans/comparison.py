"""Comparison jobs: both reports stacked, ranked, exported; the end-to-end run."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from catchrecon.operators import attribution, compare, enrich, fisher, in_season, intervals, reconcile, release, stats
from catchrecon.params import DEFAULT_PARAMS, ReportParams
from catchrecon.session import fresh_dir, materialise, output_dir
from catchrecon.sources.schemas import SOURCE_TABLES
from catchrecon.sources.sinks import file_states, is_complete, read_table, write_sorted_csv, write_table
from catchrecon.plans.common import open_sources
from catchrecon.sources.tables import source_path


def _reports(spark: SparkSession, source_dir: str, params: ReportParams):
    t = open_sources(spark, source_dir)
    return in_season.in_season_report(t, params), fisher.fisher_reported_report(t, params)


def post_season_vs_in_season(spark, source_dir, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Per stratum and measure: managers' in-season and post-season values and the change."""
    t = open_sources(spark, source_dir)
    return compare.post_season_revision(in_season.in_season_report(t, params),
                                        in_season.in_season_report(t, params.with_(estimate_type=2)))


def combined_estimates(spark, source_dir, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Both reports on one schema: source, pfma (text), year (double)."""
    return compare.combined_estimates(*_reports(spark, source_dir, params))


def chart_feed(spark, source_dir, params: ReportParams = DEFAULT_PARAMS):
    return compare.chart_feed(combined_estimates(spark, source_dir, params))


def discrepancy_ranking(spark, source_dir, params: ReportParams = DEFAULT_PARAMS):
    return compare.discrepancy_ranking(combined_estimates(spark, source_dir, params))


def export_order():
    from pyspark.sql import functions as F
    return [F.col("rank_no").asc_nulls_last(), F.col("year").desc_nulls_last(), F.col("pfma").asc_nulls_last()]


def estimate_export(spark, source_dir, params: ReportParams = DEFAULT_PARAMS, path: str | None = None):
    """Write the ranking as one sorted CSV file (a given ``path`` is overwritten); return the rows sorted."""
    run_dir = fresh_dir(spark, "estimate_export")
    ranking = read_table(spark, write_table(discrepancy_ranking(spark, source_dir, params), f"{run_dir}/ranking"))
    write_sorted_csv(ranking, path or f"{run_dir}/csv", export_order())
    return compare.sort_for_export(ranking)


def species_discrepancy_long(spark, source_dir, params: ReportParams = DEFAULT_PARAMS):
    return compare.species_discrepancy_long(combined_estimates(spark, source_dir, params))


def top_discrepancies_per_species(spark, source_dir, params: ReportParams = DEFAULT_PARAMS):
    return compare.top_discrepancies_per_species(species_discrepancy_long(spark, source_dir, params))


def unmatched_strata(spark, source_dir, params: ReportParams = DEFAULT_PARAMS):
    return compare.unmatched_strata(*_reports(spark, source_dir, params))


def annual_totals_by_source(spark, source_dir, params: ReportParams = DEFAULT_PARAMS):
    return compare.annual_totals_by_source(combined_estimates(spark, source_dir, params))


def estimate_calibration_model(spark, source_dir, params: ReportParams = DEFAULT_PARAMS):
    return stats.estimate_calibration_model(species_discrepancy_long(spark, source_dir, params))


def _unsuppressed_reports(t, params: ReportParams):
    return in_season.in_season_report(t, params.with_(privacy=False)), fisher.fisher_reported_report(t, params)


def best_available_catch(spark, source_dir, params: ReportParams = DEFAULT_PARAMS):
    """In-season catch for internal use, filled from the fisher-reported estimate."""
    return compare.best_available_catch(*_unsuppressed_reports(open_sources(spark, source_dir), params))


def expanded_catch_estimate(spark, source_dir, params: ReportParams = DEFAULT_PARAMS):
    """Fishers' catch per boat-day applied to the managers' boat-days, beside both estimates."""
    return compare.expanded_catch_estimate(*_unsuppressed_reports(open_sources(spark, source_dir), params))


def public_release(spark, source_dir, params: ReportParams = DEFAULT_PARAMS, path: str | None = None):
    """Both estimates with their totals for publication, written to a table of its own (or to ``path``, which is overwritten).

    Private figures are hidden, and as many others as it takes that no private one can be worked out. Nothing is written
    if the check of the finished tables finds one that can.
    """
    reports = map(materialise, _unsuppressed_reports(open_sources(spark, source_dir), params))  # each is read twice
    figures = materialise(release.release_figures(*reports))
    exposed = release.exposed_figures(figures).count()
    if exposed:
        raise ValueError(f"{exposed} private figures could be worked out from the release")
    return read_table(spark, write_table(release.published(figures), path or fresh_dir(spark, "public_release")))


def estimate_intervals(spark, source_dir, params: ReportParams = DEFAULT_PARAMS):
    """95 % intervals of the figures of both estimates."""
    t = open_sources(spark, source_dir)
    managers, fishers = _unsuppressed_reports(t, params)
    contributions = materialise(intervals.report_contributions(t, params).unionByName(intervals.effort_contributions(t, params)))
    return intervals.estimate_intervals(managers.unionByName(fishers), contributions)


def reconciled_estimate(spark, source_dir, params: ReportParams = DEFAULT_PARAMS):
    """The managers' totals, split over strata as the fishers report."""
    return reconcile.reconciled_estimate(*_unsuppressed_reports(open_sources(spark, source_dir), params))


def privacy_exposure_audit(spark, source_dir, params: ReportParams = DEFAULT_PARAMS):
    """Catch figures of the combined table that the privacy rule would hide."""
    return compare.privacy_exposure_audit(combined_estimates(spark, source_dir, params))


def discrepancy_attribution(spark, source_dir, params: ReportParams = DEFAULT_PARAMS):
    """The gap between the two sockeye estimates, rule by rule."""
    t = open_sources(spark, source_dir)
    return attribution.discrepancy_attribution(t, params, *_unsuppressed_reports(t, params))


def paired_report_comparison(spark, source_dir):
    """Agreement of phone-in reports with the logbooks of the same trips."""
    return attribution.paired_report_comparison(open_sources(spark, source_dir))


def _fisher(spark, source_dir, params):
    return fisher.fisher_reported_report(open_sources(spark, source_dir), params)


def long_catch_labelled(spark, source_dir, params: ReportParams = DEFAULT_PARAMS):
    return enrich.long_catch_labelled(_fisher(spark, source_dir, params))


def species_share(spark, source_dir, params: ReportParams = DEFAULT_PARAMS):
    return enrich.species_share(long_catch_labelled(spark, source_dir, params))


def catch_per_unit_effort(spark, source_dir, params: ReportParams = DEFAULT_PARAMS):
    return enrich.catch_per_unit_effort(_fisher(spark, source_dir, params))


def gear_type_catch_summary(spark, source_dir, params: ReportParams = DEFAULT_PARAMS):
    return enrich.gear_type_catch_summary(long_catch_labelled(spark, source_dir, params))


def run_key(spark: SparkSession, source_dir: str, params: ReportParams) -> str:
    """Names a run by its parameters and the state of the source files, so changed sources start a new run."""
    files = [state for name in SOURCE_TABLES for state in file_states(spark, source_path(source_dir, name))]
    return hashlib.sha1(f"{source_dir}|{params!r}|{files}".encode()).hexdigest()[:16]


def estimate_comparison_run(spark: SparkSession, source_dir: str, params: ReportParams = DEFAULT_PARAMS,
                            run_dir: str | None = None) -> DataFrame:
    """End-to-end comparison, restartable.

    Stages: in-season report table, fisher-reported report table, combined
    table, ranking table and the sorted ranking CSV. Each stage writes with
    overwrite and is skipped on a rerun once its ``_SUCCESS`` marker exists,
    so a run stopped anywhere and started again gives the same outputs as one
    uninterrupted run; changed source files start a new one (a half-written stage is simply written again). Later
    stages read the stored tables of earlier ones.
    """
    run_dir = (run_dir or output_dir(spark, f"estimate_comparison_run/{run_key(spark, source_dir, params)}")).rstrip("/")
    paths = {name: f"{run_dir}/{name}" for name in
             ("in_season_report", "fisher_reported_report", "combined_estimates", "discrepancy_ranking",
              "estimate_export")}
    t = open_sources(spark, source_dir)

    def stage(name, build, writer=write_table):
        if not is_complete(spark, paths[name]):
            writer(build(), paths[name])

    stage("in_season_report", lambda: in_season.in_season_report(t, params))
    stage("fisher_reported_report", lambda: fisher.fisher_reported_report(t, params))
    stage("combined_estimates", lambda: compare.combined_estimates(
        read_table(spark, paths["in_season_report"]), read_table(spark, paths["fisher_reported_report"])))
    stage("discrepancy_ranking", lambda: compare.discrepancy_ranking(read_table(spark, paths["combined_estimates"])))
    stage("estimate_export", lambda: read_table(spark, paths["discrepancy_ranking"]),
          writer=lambda df, path: write_sorted_csv(df, path, export_order()))
    return compare.sort_for_export(read_table(spark, paths["discrepancy_ranking"]))
