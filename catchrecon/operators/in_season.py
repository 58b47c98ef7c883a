"""Managers' in-season (and post-season) estimate.

Expected cells are period x opening area (in estimates) x gear x group licence
(total catch estimated) of the windowed openings. The effort and total-catch
records are probed on the cell keys once: total catch is pre-aggregated per
effort record, effort per cell key, and a single left join from the cells
gives boat-days, the missing-effort and missing-catch flags and the 12 catch
sums. Strata are fishery x temporal stratum x management area x group licence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchrecon.functions.privacy import (has_any_measure, notes_text, suppress,
                                          suppression_flag)
from catchrecon.functions.species import CATCH_COLUMNS, SALMON_CODES, catch_sums, resum, zero_filled
from catchrecon.functions.filters import apply_filter, id_filter
from catchrecon.operators.areas import area_map
from catchrecon.operators.lookups import licence_groups_of, with_value_in_force
from catchrecon.operators.spine import (opening_areas, opening_gears, opening_licences,
                                        opening_spine)
from catchrecon.params import ReportParams
from catchrecon.sources.tables import SourceTables, memoised

CELL_KEYS = ("pd_id", "fa_id", "gear", "lic_id")
STRATUM_KEYS = ("fishery_id", "stratum", "msfa_id", "lic_id")
ESTIMATE_TYPE_NAMES = {1: "In-season", 2: "Post-season"}
VESSEL_SOURCES = (1, 3, 9, 14)


def temporal_stratum(col: str, grain: str) -> Column:
    """Report grain of a timestamp: calendar year (int) or first day of the month."""
    if grain == "year":
        return F.year(col)
    if grain == "month":
        return F.trunc(F.col(col).cast("date"), "month")
    if grain == "day":
        return F.col(col).cast("date")
    raise ValueError(f"unknown grain {grain!r}")


@memoised
def report_areas(t: SourceTables, params: ReportParams) -> DataFrame:
    """The area map restricted to the listed management areas.

    The in-season side matches the list exactly (untrimmed tokens); ``None``
    means every management area.
    """
    amap = area_map(t)
    if params.area_list is None:
        return amap
    return apply_filter(amap, id_filter("mgmt_area", params.area_list, "exact"))


def expected_cells(t: SourceTables, params: ReportParams) -> DataFrame:
    """Expected cells of the report window (repeats of list entries kept).

    Columns: pd_id, opng_id, fa_id, gear, lic_id, lic_grp_nme, fishery_id,
    pd_start_dtt, stratum, msfa_id, mgmt_area.
    """
    spine = (opening_spine(t, params, list_mode="exact").filter("same_type")
             .select("pd_id", "opng_id", F.col("fshry_fishery_id").alias("fishery_id"),
                     "pd_start_dtt", temporal_stratum("pd_start_dtt", params.grain).alias("stratum")))
    openings = t.fishry_opening.select("opng_id", "areas", "licences", "gears")
    areas = (opening_areas(openings).filter(F.col("oaa_est_ind") == 1)
             .join(report_areas(t, params), "fa_id").select("opng_id", "fa_id", "msfa_id", "mgmt_area"))
    lics = (opening_licences(openings).filter(F.col("tot_catch_ind") == 1)
            .join(t.licence.select("lic_id", "lic_grp_nme"), "lic_id").select("opng_id", "lic_id", "lic_grp_nme"))
    gears = opening_gears(openings)
    per_opening = areas.join(gears, "opng_id").join(lics, "opng_id")
    return spine.join(per_opening, "opng_id")


def effort_records(t: SourceTables, estimate_type: int) -> DataFrame:
    """Effort records of one estimate type with their total catch.

    Columns: efrt_id, the cell keys, efrt_cnt, n_tc (total-catch rows), n_mature (those of maturity
    1-3), n_match (of these, a salmon species) and the 12 catch sums; all NULL without total catch.
    """
    tc = t.total_catch
    mature = F.col("mat_mat_cde").isin(1, 2, 3)
    in_scope = F.col("species_species_cde").isin(*SALMON_CODES) & mature
    per_record = (tc.groupBy("efrt_id")
                  .agg(F.count(F.lit(1)).alias("n_tc"),
                       F.count(F.when(mature, F.lit(1))).alias("n_mature"),
                       F.count(F.when(in_scope, F.lit(1))).alias("n_match"),
                       *catch_sums("species_species_cde", "catch_disposition_id", "totctch_cnt",
                                   extra="mat_mat_cde IN (1, 2, 3)")))
    eff = (t.effort.filter(F.col("tctype_tctype_cde") == estimate_type)
           .select("efrt_id", F.col("pd_pd_id").alias("pd_id"), "fa_fa_id", "gear_gear_cde",
                   "lic_lic_id", "efrt_cnt")
           .withColumnsRenamed({"fa_fa_id": "fa_id", "gear_gear_cde": "gear", "lic_lic_id": "lic_id"}))
    return eff.join(per_record, "efrt_id", "left")


def effort_by_cell(t: SourceTables, estimate_type: int) -> DataFrame:
    """Effort records of one estimate type, aggregated on the cell keys.

    Columns: pd_id, fa_id, gear, lic_id, ec (sum of efrt_cnt), has_tc (some
    record has a total-catch row), n_mature (total-catch rows of maturity 1-3),
    n_match (those of a salmon species) and the 12 catch sums.
    """
    return (effort_records(t, estimate_type)
            .groupBy(*CELL_KEYS)
            .agg(F.sum("efrt_cnt").alias("ec"),
                 F.max(F.coalesce(F.col("n_tc"), F.lit(0)) > 0).alias("has_tc"),
                 *[F.sum(F.coalesce(F.col(n), F.lit(0))).alias(n) for n in ("n_mature", "n_match")],
                 *resum()))


@memoised
def cell_facts(t: SourceTables, params: ReportParams) -> DataFrame:
    """Expected cells with their effort facts (left join on the cell keys)."""
    return expected_cells(t, params).join(effort_by_cell(t, params.estimate_type), list(CELL_KEYS), "left")


@memoised
def stratum_measures(t: SourceTables, params: ReportParams) -> DataFrame:
    """Per stratum: boat_days (NULL when no record), missing_ef, missing_tc,
    n_mature, n_match and the 12 catch sums (NULL when no total-catch row)."""
    cells = cell_facts(t, params)
    return (cells.groupBy("fishery_id", "stratum", "msfa_id", "mgmt_area", "lic_id", "lic_grp_nme")
            .agg(F.sum("ec").alias("boat_days"),
                 F.max(F.when(F.col("has_tc").isNull(), 1).otherwise(0)).alias("missing_ef"),
                 F.max(F.when(F.coalesce(F.col("has_tc"), F.lit(False)), 0).otherwise(1)).alias("missing_tc"),
                 *[F.sum(F.coalesce(F.col(n), F.lit(0))).alias(n) for n in ("n_mature", "n_match")],
                 *resum()))


def effort_summary(t: SourceTables, params: ReportParams) -> DataFrame:
    """Boat-days and missing-record flags per in-season stratum."""
    m = stratum_measures(t, params)
    return m.select("fishery_id", F.col("stratum").alias("calendar_year"), "mgmt_area", "lic_id",
                    "boat_days", F.col("missing_ef").cast("int"), F.col("missing_tc").cast("int"))


def species_catch_estimated(t: SourceTables, params: ReportParams) -> DataFrame:
    """Managers' kept and released salmon per stratum (strata with catch
    rows of maturity 1-3 only, whatever their species)."""
    m = stratum_measures(t, params).filter(F.col("n_mature") > 0)
    return m.select("fishery_id", F.col("stratum").alias("calendar_year"), "mgmt_area", "lic_id",
                    *zero_filled())


@memoised
def report_vessels(t: SourceTables, params: ReportParams) -> DataFrame:
    """Usable reports of the window with the vessel in force at the period start.

    Columns: crpt_id, rep_lic_id, fishery_id, stratum, vessel_id.
    """
    reports = (t.catch_report.filter((F.col("crpt_flag") == 0) & F.col("cdsrc_cdsrc_id").isin(*VESSEL_SOURCES))
               .select("crpt_id", "pd_pd_id", F.col("lic_lic_id").alias("rep_lic_id")))
    spine = opening_spine(t, params, list_mode="exact", overlap=True).select(
        F.col("pd_id").alias("pd_pd_id"), F.col("fshry_fishery_id").alias("fishery_id"), "pd_start_dtt")
    heads = with_value_in_force(reports.join(spine, "pd_pd_id"), t.licence_history, "vessel_id",
                                key="rep_lic_id", at="pd_start_dtt")
    return (heads.select("crpt_id", "rep_lic_id", "fishery_id",
                         temporal_stratum("pd_start_dtt", params.grain).alias("stratum"), "vessel_id")
            .dropDuplicates(["crpt_id"]))


@memoised
def vessel_count(t: SourceTables, params: ReportParams) -> DataFrame:
    """Distinct vessels (in force at period start) per fishery, stratum, area and group.

    Events of usable reports are reduced to distinct (report, management area)
    and joined to the report's vessel; report licences join every group licence
    sharing the four attributes. A stratum whose reports have no vessel on
    file is kept with a count of 0.
    Columns: fishery_id, stratum, msfa_id, lic_id, vessel_count.
    """
    events = (t.fishing_event.select(F.col("crpt_crpt_id").alias("crpt_id"), F.col("fa_fa_id").alias("fa_id"))
              .join(report_areas(t, params), "fa_id").select("crpt_id", "msfa_id").distinct())
    with_vessel = (events.join(report_vessels(t, params), "crpt_id")
                   .select("fishery_id", "stratum", "msfa_id", "rep_lic_id", "vessel_id").distinct())
    grouped = licence_groups_of(t.licence, with_vessel, lic_col="rep_lic_id")
    return (grouped.groupBy("fishery_id", "stratum", "msfa_id", F.col("group_lic_id").alias("lic_id"))
            .agg(F.countDistinct("vessel_id").alias("vessel_count")))


@memoised
def stratum_table(t: SourceTables, params: ReportParams) -> DataFrame:
    """All in-season strata before the empty-stratum rule, with unsuppressed measures.

    Columns: fishery, licence_area, stratum, mgmt_area, vessel_count,
    boat_days, 12 catch columns (0 when none, all NULL without any salmon row
    of maturity 1-3), missing_ef, missing_tc.
    """
    m = stratum_measures(t, params)
    vc = vessel_count(t, params)
    fishery = t.fishery.select("fishery_id", F.col("fishery_nme").alias("fishery"))
    return (m.join(vc, list(STRATUM_KEYS), "left").join(fishery, "fishery_id")
            .select("fishery", F.col("lic_grp_nme").alias("licence_area"), "stratum", "mgmt_area",
                    F.coalesce(F.col("vessel_count"), F.lit(0)).cast("long").alias("vessel_count"),
                    F.coalesce(F.col("boat_days"), F.lit(0.0)).alias("boat_days"),
                    *[F.when(F.col("n_match") > 0, filled).alias(name)
                      for name, filled in zip(CATCH_COLUMNS, zero_filled(), strict=True)],
                    "missing_ef", "missing_tc"))


def order_report(df: DataFrame, stratum: str = "calendar_year") -> DataFrame:
    """Presentation order: stratum descending, licence area and management area
    ascending with NULLs last (strata-sized output only)."""
    return df.orderBy(F.col(stratum).desc_nulls_first(), F.col("licence_area").asc_nulls_last(),
                      F.col("mgmt_area").asc_nulls_last())


def in_season_report(t: SourceTables, params: ReportParams) -> DataFrame:
    """The managers' estimate on the 20-column report schema.

    The empty-stratum rule sees unsuppressed measures; suppression then NULLs
    the catch of strata with 0 < vessels < 3 or 0 < boat-days < 3 (if on).
    """
    s = stratum_table(t, params).filter(has_any_measure())
    flag = suppression_flag() if params.privacy else F.lit(False)
    incomplete = (F.col("missing_ef") == 1) | (F.col("missing_tc") == 1)
    s = s.withColumn("_suppress", flag)
    out = (suppress(s, F.col("_suppress"))
           .withColumn("notes", notes_text(incomplete, F.col("_suppress")))
           .select("fishery", F.lit(ESTIMATE_TYPE_NAMES.get(params.estimate_type, str(params.estimate_type)))
                   .alias("estimate_type"), "licence_area",
                   F.col("stratum").alias("calendar_year"), "mgmt_area", "vessel_count", "boat_days",
                   *CATCH_COLUMNS, "notes"))
    return order_report(out)


def completeness_notes(t: SourceTables, params: ReportParams) -> DataFrame:
    """Why each stratum (before the empty-stratum rule) is incomplete or suppressed."""
    s = stratum_table(t, params)
    incomplete = (F.col("missing_ef") == 1) | (F.col("missing_tc") == 1)
    suppressed = suppression_flag()
    return s.select("fishery", "licence_area", F.col("stratum").alias("calendar_year"), "mgmt_area",
                    incomplete.alias("incomplete"), suppressed.alias("suppressed"),
                    notes_text(incomplete, suppressed).alias("notes"))


def empty_stratum_audit(t: SourceTables, params: ReportParams) -> DataFrame:
    """Strata the empty-stratum rule removes, with their missing-record flags."""
    s = stratum_table(t, params).filter(~has_any_measure())
    return s.select("fishery", "licence_area", F.col("stratum").alias("calendar_year"), "mgmt_area",
                    F.col("missing_ef").cast("int"), F.col("missing_tc").cast("int"))


def in_season_monthly(t: SourceTables, params: ReportParams) -> DataFrame:
    """The in-season estimate at month grain: no suppression, no notes."""
    p = params.with_(grain="month")
    s = stratum_table(t, p).filter(has_any_measure())
    return s.select("fishery", "licence_area", F.col("stratum").alias("month"), "mgmt_area",
                    "vessel_count", "boat_days", *CATCH_COLUMNS)


def missing_effort_cells(t: SourceTables, params: ReportParams) -> DataFrame:
    """Expected cells with no effort record of the estimate type."""
    eff = (t.effort.filter(F.col("tctype_tctype_cde") == params.estimate_type)
           .select(F.col("pd_pd_id").alias("pd_id"), F.col("fa_fa_id").alias("fa_id"),
                   F.col("gear_gear_cde").alias("gear"), F.col("lic_lic_id").alias("lic_id")))
    cells = expected_cells(t, params)
    return (cells.join(eff, list(CELL_KEYS), "left_anti")
            .select("pd_id", "opng_id", "fa_id", "gear", "lic_id", "mgmt_area", "pd_start_dtt"))


def report_ordering(report: DataFrame) -> DataFrame:
    """Number the report rows in presentation order (strata-sized output)."""
    from pyspark.sql import Window
    w = Window.orderBy(F.col("calendar_year").desc_nulls_first(), F.col("licence_area").asc_nulls_last(),
                       F.col("mgmt_area").asc_nulls_last(), F.col("fishery").asc_nulls_last())
    return report.select("fishery", "licence_area", "calendar_year", "mgmt_area",
                         F.row_number().over(w).cast("int").alias("row_no"))
