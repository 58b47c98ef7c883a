"""Report jobs over a folder of source tables.

Every function takes ``(spark, source_dir)`` (plus optional parameters) and
returns a DataFrame. Defaults: period start days 2020-04-01 to 2024-03-31,
fisheries 5, 6 and 7, all management areas, privacy on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchrecon.operators import areas, breaks, fisher, fisher_views, fleets, in_season, lookups, open_time, projection, spine, vessel_windows
from catchrecon.operators.in_season import order_report
from catchrecon.params import DEFAULT_PARAMS, ReportParams
from catchrecon.session import fresh_dir, materialise
from catchrecon.sources.sinks import read_table, write_table
from catchrecon.plans.common import open_sources
from catchrecon.sources.tables import SourceTables


def sources(spark: SparkSession, source_dir: str) -> SourceTables:
    return open_sources(spark, source_dir)


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a report table and hand back the stored rows in report order."""
    path = write_table(df, fresh_dir(spark, name))
    return order_report(read_table(spark, path))


def in_season_report(spark: SparkSession, source_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Managers' in-season estimate (written to the report table)."""
    return _written(spark, in_season.in_season_report(sources(spark, source_dir), params), "in_season_report")


def in_season_report_unsuppressed(spark, source_dir, params: ReportParams = DEFAULT_PARAMS):
    """In-season estimate with the privacy switch off, for internal use."""
    return in_season.in_season_report(sources(spark, source_dir), params.with_(privacy=False))


def post_season_report(spark, source_dir, params: ReportParams = DEFAULT_PARAMS):
    """Managers' post-season estimate from estimate-type-2 records."""
    return in_season.in_season_report(sources(spark, source_dir), params.with_(estimate_type=2))


def in_season_monthly(spark, source_dir, params: ReportParams = DEFAULT_PARAMS):
    return in_season.in_season_monthly(sources(spark, source_dir), params)


def effort_summary(spark, source_dir, params: ReportParams = DEFAULT_PARAMS):
    return in_season.effort_summary(sources(spark, source_dir), params)


def vessel_count(spark, source_dir, params: ReportParams = DEFAULT_PARAMS):
    t = sources(spark, source_dir)
    names = areas.area_map(t).select("msfa_id", "mgmt_area").distinct()
    return in_season.vessel_count(t, params).join(names, "msfa_id").select(
        "fishery_id", F.col("stratum").alias("calendar_year"), "mgmt_area", "lic_id", "vessel_count")


def species_catch_estimated(spark, source_dir, params: ReportParams = DEFAULT_PARAMS):
    return in_season.species_catch_estimated(sources(spark, source_dir), params)


def completeness_notes(spark, source_dir, params: ReportParams = DEFAULT_PARAMS):
    return in_season.completeness_notes(sources(spark, source_dir), params)


def empty_stratum_audit(spark, source_dir, params: ReportParams = DEFAULT_PARAMS):
    return in_season.empty_stratum_audit(sources(spark, source_dir), params)


def report_ordering(spark, source_dir, params: ReportParams = DEFAULT_PARAMS):
    return in_season.report_ordering(in_season.in_season_report(sources(spark, source_dir), params))


def missing_effort_cells(spark, source_dir, params: ReportParams = DEFAULT_PARAMS):
    return in_season.missing_effort_cells(sources(spark, source_dir), params)


def fisher_reported_report(spark: SparkSession, source_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Fisher-reported estimate (written to the report table)."""
    return _written(spark, fisher.fisher_reported_report(sources(spark, source_dir), params),
                    "fisher_reported_report")


def fisher_reported_corrected(spark, source_dir, params: ReportParams = DEFAULT_PARAMS):
    return fisher.fisher_reported_corrected(sources(spark, source_dir), params)


def fisher_reported_deduplicated(spark, source_dir, params: ReportParams = DEFAULT_PARAMS):
    return fisher.fisher_reported_deduplicated(sources(spark, source_dir), params)


def fisher_report_suppressed(spark, source_dir, params: ReportParams = DEFAULT_PARAMS):
    return fisher_views.fisher_report_suppressed(fisher.fisher_reported_report(sources(spark, source_dir), params))


def fisher_catch_detail(spark, source_dir, params: ReportParams = DEFAULT_PARAMS):
    d = fisher.fisher_catch_detail(sources(spark, source_dir), params)
    return d.drop("fishery_id", "pd_start_dtt", "copies")


def duplicate_report_resolution(spark, source_dir, params: ReportParams = DEFAULT_PARAMS):
    return fisher.duplicate_report_resolution(sources(spark, source_dir), params)


def fisher_report_by_category(spark, source_dir, params: ReportParams = DEFAULT_PARAMS):
    return fisher_views.fisher_report_by_category(sources(spark, source_dir), params)


def off_midnight_events(spark, source_dir, params: ReportParams = DEFAULT_PARAMS):
    return fisher_views.off_midnight_events(sources(spark, source_dir), params)


def opening_category(spark, source_dir):
    return spine.opening_category(sources(spark, source_dir))


def opening_spine(spark, source_dir, params: ReportParams = DEFAULT_PARAMS):
    s = spine.opening_spine(sources(spark, source_dir), params, list_mode="exact", overlap=True)
    return s.drop("pd_end_dtt")


def date_window_filter(spark, source_dir, params: ReportParams = DEFAULT_PARAMS):
    t = sources(spark, source_dir)
    return spine.date_window_filter(t.fishing_period, params).select("pd_id", "opng_opng_id", "pd_start_dtt")


FISHERY_LIST_TOLERANT = " 5, 6,x,,7"
FISHERY_LIST_EXACT = "5, 6,7"


def fishery_list_filter(spark, source_dir, fishery_list: str | None = FISHERY_LIST_TOLERANT):
    t = sources(spark, source_dir)
    return spine.fishery_list_filter(t.fishry_opening, fishery_list, "tolerant").select("opng_id", "fshry_fishery_id")


def fishery_list_filter_exact(spark, source_dir, fishery_list: str | None = FISHERY_LIST_EXACT):
    t = sources(spark, source_dir)
    return spine.fishery_list_filter(t.fishry_opening, fishery_list, "exact").select("opng_id", "fshry_fishery_id")


def area_rollup(spark, source_dir):
    return areas.area_rollup(sources(spark, source_dir).fishry_area)


def area_root_resolution(spark, source_dir):
    return areas.area_root_resolution(sources(spark, source_dir).fishry_area)


def vessel_asof(spark, source_dir):
    return lookups.vessel_asof(sources(spark, source_dir))


def licence_name_in_force(spark, source_dir):
    return lookups.licence_name_in_force(sources(spark, source_dir))


def licence_timeline(spark, source_dir):
    """Licence history without overlaps and copies."""
    return lookups.licence_timeline(sources(spark, source_dir).licence_history)


def licence_group_membership(spark, source_dir):
    return lookups.licence_group_membership(sources(spark, source_dir).licence)


def fisher_catch_deep_rollup(spark, source_dir, params: ReportParams = DEFAULT_PARAMS):
    return fisher_views.fisher_catch_deep_rollup(sources(spark, source_dir), params)


def estimate_as_of_receipt(spark, source_dir):
    return fisher_views.estimate_as_of_receipt(sources(spark, source_dir))


def cumulative_catch_by_day(spark, source_dir):
    return fisher_views.cumulative_catch_by_day(sources(spark, source_dir))


def expected_final_catch(spark, source_dir):
    """Kept catch at the season's cut, as projected then and as finally reported."""
    t = sources(spark, source_dir)
    return projection.expected_final_catch(materialise(projection.season_reports(t)), projection.kept_by_report(t))


def area_open_time(spark, source_dir):
    """Hours that each management area was open in each year, and the most openings at once."""
    return open_time.area_open_time(open_time.opening_spans(sources(spark, source_dir)))


def licence_fleets(spark, source_dir):
    """Licences that share vessels, per year."""
    vessels = lookups.vessel_asof(sources(spark, source_dir))
    return fleets.licence_fleets(materialise(vessels.select(F.year("pd_start_dtt").alias("calendar_year"), "lic_id", "vessel_id").distinct()))


def catch_rate_breaks(spark, source_dir):
    """Stretches of days with a steady sockeye catch per boat-day, per management area."""
    return breaks.catch_rate_breaks(breaks.daily_catch_rate(sources(spark, source_dir)))


def rolling_vessel_count(spark, source_dir, path: str | None = None):
    """Vessels of the last week, four weeks and season, answered from daily sketches stored in ``path`` or a new folder."""
    stored = write_table(vessel_windows.daily_vessels(sources(spark, source_dir)), path or fresh_dir(spark, "daily_vessels"))
    return vessel_windows.rolling_vessel_count(vessel_windows.with_all_areas(read_table(spark, stored)))
