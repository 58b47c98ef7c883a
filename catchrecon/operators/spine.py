"""Season, opening and period spine of a report window, and opening fan-outs.

An opening carries its opening areas, group licences and gear codes as arrays;
``opening_areas``/``opening_licences``/``opening_gears`` explode them into
relations (one row per array element, repeats kept).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchrecon.functions.filters import apply_filter, day_window, id_filter, ntz_literal
from catchrecon.params import ReportParams
from catchrecon.sources.tables import SourceTables


def date_window_filter(periods: DataFrame, params: ReportParams) -> DataFrame:
    """Periods whose start day lies in the window (inclusive, any time of day)."""
    return periods.filter(day_window("pd_start_dtt", params.start_day, params.end_day))


def fishery_list_filter(openings: DataFrame, fishery_list: str | None,
                        mode: str = "tolerant") -> DataFrame:
    """Openings whose fishery is in the list (``tolerant`` or ``exact`` tokens)."""
    return apply_filter(openings, id_filter("fshry_fishery_id", fishery_list, mode))


def windowed_openings(t: SourceTables, params: ReportParams, list_mode: str,
                      overlap: bool) -> DataFrame:
    """Openings of the listed fisheries joined to their season (same id and fishery).

    With ``overlap`` the season and the opening must overlap the window days.
    """
    start_day: _dt.date = params.start_day
    after_end = ntz_literal(params.end_day + _dt.timedelta(days=1))
    season = t.season.select("season_id", "fshry_fishery_id", "season_start_dtt", "season_end_dtt")
    openings = fishery_list_filter(t.fishry_opening, params.fishery_list, list_mode)
    if overlap:
        season = season.filter((F.col("season_end_dtt") >= ntz_literal(start_day))
                               & (F.col("season_start_dtt") < after_end))
        openings = openings.filter((F.col("opng_end_dtt") >= ntz_literal(start_day))
                                   & (F.col("opng_start_dtt") < after_end))
    return openings.join(season.select("season_id", "fshry_fishery_id"),
                         ["season_id", "fshry_fishery_id"])


def opening_spine(t: SourceTables, params: ReportParams, list_mode: str = "exact",
                  overlap: bool = True) -> DataFrame:
    """One row per period of a windowed opening.

    Columns: pd_id, opng_id, fshry_fishery_id, season_id, pd_start_dtt,
    pd_end_dtt, calendar_year, same_type (period type equals opening type).
    """
    openings = windowed_openings(t, params, list_mode, overlap).select(
        "opng_id", "fshry_fishery_id", "season_id",
        F.col("pdtype_pdtype_id").alias("opng_pdtype"))
    periods = date_window_filter(t.fishing_period, params).select(
        "pd_id", F.col("opng_opng_id").alias("opng_id"), "pdtype_pdtype_id",
        "pd_start_dtt", "pd_end_dtt")
    return (periods.join(openings, "opng_id")
            .select("pd_id", "opng_id", "fshry_fishery_id", "season_id", "pd_start_dtt",
                    "pd_end_dtt", F.year("pd_start_dtt").alias("calendar_year"),
                    (F.col("pdtype_pdtype_id") == F.col("opng_pdtype")).alias("same_type")))


def opening_areas(openings: DataFrame) -> DataFrame:
    """opng_id, fa_id, oaa_id, oaa_est_ind: one row per opening-area entry."""
    return (openings.select("opng_id", F.explode("areas").alias("a"))
            .select("opng_id", F.col("a.fa_id").alias("fa_id"), F.col("a.oaa_id").alias("oaa_id"),
                    F.col("a.oaa_est_ind").alias("oaa_est_ind")))


def opening_licences(openings: DataFrame) -> DataFrame:
    """opng_id, lic_id, tot_catch_ind: one row per listed group licence."""
    return (openings.select("opng_id", F.explode("licences").alias("l"))
            .select("opng_id", F.col("l.lic_id").alias("lic_id"),
                    F.col("l.tot_catch_ind").alias("tot_catch_ind")))


def opening_gears(openings: DataFrame) -> DataFrame:
    """opng_id, gear: one row per listed gear code."""
    return openings.select("opng_id", F.explode("gears").alias("gear"))


def opening_category(t: SourceTables) -> DataFrame:
    """Openings with a category, one row per listed group licence found in licence.

    Columns: opng_id, lic_id, fishery, licence_area, opng_desc, opng_cat.
    """
    openings = t.fishry_opening.filter(F.col("opng_cat").isNotNull())
    fishery = t.fishery.select(F.col("fishery_id").alias("fshry_fishery_id"),
                               F.col("fishery_nme").alias("fishery"))
    lic = t.licence.select("lic_id", F.col("lic_grp_nme").alias("licence_area"))
    base = openings.select("opng_id", "fshry_fishery_id", "opng_desc", "opng_cat", "licences")
    return (opening_licences(base).join(base.drop("licences"), "opng_id")
            .join(fishery, "fshry_fishery_id").join(lic, "lic_id")
            .select("opng_id", "lic_id", "fishery", "licence_area", "opng_desc", "opng_cat"))
