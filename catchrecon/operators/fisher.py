"""Fisher-reported estimate from logbook and phone-in catch reports.

Catch lines are pivoted per fishing event first (partial aggregation collapses
even a very hot event before the shuffle), then joined to their report,
period and area. The report joins each event to its opening's rows (opening x
period x opening area x group licence) and rolls up to fishery x licence area x
year x management area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchrecon.functions.filters import apply_filter, id_filter
from catchrecon.functions.species import CATCH_COLUMNS, catch_sums, resum
from catchrecon.operators.areas import area_map
from catchrecon.operators.in_season import order_report
from catchrecon.operators.lookups import with_value_in_force
from catchrecon.operators.spine import (date_window_filter, fishery_list_filter,
                                        opening_areas, opening_licences,
                                         opening_category)
from catchrecon.params import ReportParams
from catchrecon.session import materialise
from catchrecon.sources.tables import SourceTables, memoised

FISHER_SOURCES = (3, 9)
ESTIMATE_TYPE = "Fisher-reported"


def event_catch(catch_line: DataFrame) -> DataFrame:
    """Per fishing event: the 12 adult (maturity 1) catch sums, NULL when no row.

    Every event with at least one catch row appears; repeated rows add twice.
    """
    return (catch_line.groupBy(F.col("fe_fe_id").alias("fe_id"))
            .agg(*catch_sums("species_species_cde", "catch_released", "catch_qty",
                             extra="mat_mat_cde = 1")))


def _usable_rows(t: SourceTables) -> DataFrame:
    """Rows of unflagged, observed reports of the fishers' own sources, copies included."""
    return t.catch_report.filter((F.col("crpt_flag") == 0) & F.col("cdsrc_cdsrc_id").isin(*FISHER_SOURCES)
                                 & F.col("obsvr_obsvr_id").isNotNull())


@memoised
def windowed_periods(t: SourceTables, params: ReportParams) -> DataFrame:
    """Periods in the window whose opening has a season of the same fishery.
    Columns: pd_id, opng_id, fishery_id, pd_start_dtt."""
    openings = t.fishry_opening.select("opng_id", "season_id", "fshry_fishery_id")
    season = t.season.select("season_id", "fshry_fishery_id")
    periods = date_window_filter(t.fishing_period, params).select(
        "pd_id", F.col("opng_opng_id").alias("opng_id"), "pd_start_dtt")
    return (periods.join(openings.join(season, ["season_id", "fshry_fishery_id"]), "opng_id")
            .select("pd_id", "opng_id", F.col("fshry_fishery_id").alias("fishery_id"), "pd_start_dtt"))


def report_heads(t: SourceTables, params: ReportParams) -> DataFrame:
    """Usable reports of windowed periods with the licence name in force at the
    period start, one row per crpt_id with ``copies`` (how many times the exact row is repeated).

    Copies are counted last, where events join by crpt_id, so reports are not moved once more for it.
    Columns: crpt_id, pd_id, opng_id, fishery_id, pd_start_dtt, licence,
    data_source, copies.
    """
    def build():
        rows = (_usable_rows(t).select("crpt_id", F.col("pd_pd_id").alias("pd_id"), F.col("lic_lic_id").alias("lic_id"),
                                       F.col("cdsrc_nme").alias("data_source"))
                .join(windowed_periods(t, params), "pd_id"))
        named = with_value_in_force(rows, t.licence_history, "lic_name", at="pd_start_dtt", out="licence")
        columns = ("pd_id", "opng_id", "fishery_id", "pd_start_dtt", "licence", "data_source")
        return named.groupBy("crpt_id").agg(*[F.first(c).alias(c) for c in columns], F.count(F.lit(1)).alias("copies"))
    return t.memo(("report_heads", params), build)


def _events_with_area(t: SourceTables) -> DataFrame:
    return (t.fishing_event.select("fe_id", F.col("crpt_crpt_id").alias("crpt_id"),
                                   F.col("fa_fa_id").alias("fa_id"), "fe_effort")
            .join(area_map(t), "fa_id"))


def usable_events(t: SourceTables, params: ReportParams) -> DataFrame:
    """Events of the usable reports of the window with their report's columns, before any catch is joined."""
    return _events_with_area(t).join(report_heads(t, params), "crpt_id")


def fisher_catch_detail(t: SourceTables, params: ReportParams) -> DataFrame:
    """One row per usable fishing event of the window with its catch pivot.

    Columns: fe_id, crpt_id, pd_id, opng_id, licence, data_source, fa_id,
    mgmt_area, fe_effort, 12 catch sums (already multiplied by the copies of a
    repeated report row); plus fishery_id, pd_start_dtt and copies for the
    roll-ups.
    """
    def build(base):
        return base.select("fe_id", "crpt_id", "pd_id", "opng_id", "licence", "data_source", "fa_id",
                           "mgmt_area", "fe_effort",
                           *[(F.col(c) * F.col("copies")).alias(c) for c in CATCH_COLUMNS],
                           "fishery_id", "pd_start_dtt", "copies")
    # Events of unusable reports are dropped before the wide catch rows are joined.
    return t.memo(("fisher_catch_detail", params), lambda: build(usable_events(t, params).join(event_catch(t.catch_line), "fe_id")))


@memoised
def opening_rows(t: SourceTables, params: ReportParams) -> DataFrame:
    """Opening rows the events join to: period (in window) x opening area x group
    licence of categorised openings of the listed fisheries.

    Columns: opng_id, pd_id, day (period start day at midnight), fa_id,
    lic_id, fishery, licence_area, opng_desc, opng_cat.
    """
    openings = fishery_list_filter(t.fishry_opening.filter(F.col("opng_cat").isNotNull()),
                                   params.fishery_list, "tolerant")
    openings = openings.join(t.season.select("season_id", "fshry_fishery_id"),
                             ["season_id", "fshry_fishery_id"])
    fishery = t.fishery.select(F.col("fishery_id").alias("fshry_fishery_id"),
                               F.col("fishery_nme").alias("fishery"))
    head = openings.select("opng_id", "fshry_fishery_id", "opng_desc", "opng_cat").join(fishery, "fshry_fishery_id")
    lics = (opening_licences(openings.select("opng_id", "licences"))
            .join(t.licence.select("lic_id", F.col("lic_grp_nme").alias("licence_area")), "lic_id"))
    areas = opening_areas(openings.select("opng_id", "areas")).select("opng_id", "fa_id")
    periods = date_window_filter(t.fishing_period, params).select(
        F.col("opng_opng_id").alias("opng_id"), "pd_id",
        F.col("pd_start_dtt").cast("date").cast("timestamp_ntz").alias("day"))
    return (head.join(lics, "opng_id").join(areas, "opng_id").join(periods, "opng_id")
            .select("opng_id", "pd_id", "day", "fa_id", "lic_id", "fishery", "licence_area",
                    "opng_desc", "opng_cat"))


def licence_partials(joined: DataFrame, weight: str | None, *by: str) -> DataFrame:
    """Sums per (stratum, licence) and the columns ``by``: boat-days and the 12 catch sums.

    Additive: partials of disjoint event sets (or catch-line sets) sum to the
    partial of their union, as long as an event's effort enters only once.
    """
    w = F.col(weight) if weight else F.lit(1)
    return (joined.groupBy("fishery", "licence_area", F.year("day").alias("calendar_year"),
                           "mgmt_area", "licence", *by)
            .agg(F.sum(F.col("fe_effort") * w).alias("boat_days"), *resum(weight=weight)))


def _strata(per_licence: DataFrame) -> DataFrame:
    return (per_licence.groupBy("fishery", "licence_area", "calendar_year", "mgmt_area")
            .agg(F.count("licence").alias("vessel_count"), F.sum("boat_days").alias("boat_days"),
                 *resum())
            .select("fishery", F.lit(ESTIMATE_TYPE).alias("estimate_type"), "licence_area",
                    "calendar_year", "mgmt_area", "vessel_count", "boat_days", *CATCH_COLUMNS,
                    F.lit(None).cast("string").alias("notes")))


def strata_from_partials(partials: DataFrame) -> DataFrame:
    """The 20-column stratum rows from per-licence partials that may repeat a
    (stratum, licence), e.g. one set per micro-batch."""
    merged = (partials.groupBy("fishery", "licence_area", "calendar_year", "mgmt_area", "licence")
              .agg(F.sum("boat_days").alias("boat_days"), *resum()))
    return _strata(merged)


def _rollup(joined: DataFrame, weight: str | None) -> DataFrame:
    """Stratum totals in two aggregations: per (stratum, licence) first, then
    per stratum, so the distinct licence count needs no row expansion and the
    event-level shuffle carries one partial row per licence and map task."""
    return _strata(licence_partials(joined, weight))


def _area_filter(detail: DataFrame, params: ReportParams) -> DataFrame:
    return apply_filter(detail, id_filter("mgmt_area", params.area_list, "tolerant"))


def fisher_reported_report(t: SourceTables, params: ReportParams,
                           detail: DataFrame | None = None) -> DataFrame:
    """The fisher-reported estimate on the 20-column report schema.

    An event joins its opening's rows on opening, day and area, where the day
    is the period start day at midnight and must equal the event's own period
    start (periods starting later in the day drop out). Each matching opening
    row counts (an event counts once under each listed group licence). Catch
    of a repeated report row counts each time; an event's effort counts once.
    """
    detail = detail if detail is not None else fisher_catch_detail(t, params)
    return order_report(_rollup(opening_join(t, params, detail), "mult"))


def opening_join(t: SourceTables, params: ReportParams, detail: DataFrame) -> DataFrame:
    """Event detail (listed areas only) joined to its opening rows on opening,
    day and area, each distinct opening row set carried as a multiplicity
    ``mult``."""
    detail = _area_filter(detail, params)
    op = (opening_rows(t, params)
          .groupBy("opng_id", "day", "fa_id", "fishery", "licence_area")
          .agg(F.count(F.lit(1)).alias("mult")))
    return detail.withColumnRenamed("pd_start_dtt", "day").join(op, ["opng_id", "day", "fa_id"])


def fisher_reported_corrected(t: SourceTables, params: ReportParams) -> DataFrame:
    """Fisher-reported estimate with day matching on the period itself and each
    event counted at most once per stratum."""
    detail = _area_filter(fisher_catch_detail(t, params), params)
    op = (opening_rows(t, params).select("pd_id", "fa_id", "fishery", "licence_area", "day")
          .dropDuplicates(["pd_id", "fa_id", "fishery", "licence_area"]))
    ev = detail.select("pd_id", "fa_id", "mgmt_area", "licence",
                       "fe_effort", *CATCH_COLUMNS)
    joined = ev.join(op, ["pd_id", "fa_id"])
    return order_report(_rollup(joined, None))


def source_code(col: str = "data_source"):
    """Capital letters of the source name only, then upper-cased ('Logbook' -> 'L')."""
    return F.upper(F.regexp_replace(F.col(col), "[^A-Z]", ""))


def candidate_openings(t: SourceTables) -> DataFrame:
    """Category rows of each opening, once per entry of its areas: opng_id, fa_id, fishery,
    licence_area, opng_desc, opng_cat."""
    areas = opening_areas(t.fishry_opening.select("opng_id", "areas")).select("opng_id", "fa_id")
    return areas.join(opening_category(t).drop("lic_id"), "opng_id")


def duplicate_candidates(t: SourceTables, params: ReportParams, detail: DataFrame | None = None,
                         openings: DataFrame | None = None) -> DataFrame:
    """Usable events of any fishery with the category rows of their opening, once per
    entry of the opening's areas that names the event's (the input of duplicate
    resolution). Events of periods that start later than midnight are left out.
    ``openings`` replaces :func:`candidate_openings`."""
    detail = detail if detail is not None else fisher_catch_detail(t, params)
    openings = openings if openings is not None else candidate_openings(t)
    names = t.fishry_area.select("fa_id", "fa_nme").dropDuplicates(["fa_id"])
    events = detail.filter(F.date_trunc("day", "pd_start_dtt") == F.col("pd_start_dtt")).select(
        "fe_id", "opng_id", "pd_start_dtt", "fa_id", "licence", "data_source", "fe_effort")
    return events.join(openings, ["opng_id", "fa_id"]).join(names, "fa_id")


OPENING_KEYS = ("fishery", "opng_cat", "opng_desc")
EVENT_KEYS = ("opng_id", "pd_start_dtt", "fa_nme", "licence")
DEDUPE_KEYS = OPENING_KEYS + EVENT_KEYS


def resolve_duplicates(rows: DataFrame, keys=DEDUPE_KEYS) -> DataFrame:
    """Choose among duplicate reports of one group (licence, day, area, ...).

    Full-day (effort 1) records first, logbook over phone-in:
    effort 1 present -> logbook effort-1 rows if the group has a logbook row,
    else all effort-1 rows ('One'); else effort < 1 present -> logbook rows if
    any, else phone-in rows ('LT1'); else all rows ('Other').
    Rows with a NULL key are dropped. The group flags are a partial-aggregated
    ``groupBy`` joined back on the keys, so a very large group is reduced
    map-side and its join can be split by AQE.
    """
    rows = rows.dropna(subset=list(keys)).withColumn("_code", source_code())
    is_logbook = F.col("_code") == "LOGBOOK"
    is_phone = F.col("_code") == "PHONEIN"
    flags = (rows.groupBy(*keys)
             .agg(F.max((F.col("fe_effort") == 1).cast("int")).alias("_one"),
                  F.max((F.col("fe_effort") < 1).cast("int")).alias("_lt1"),
                  F.max(is_logbook.cast("int")).alias("_logbook")))
    one, lt1, logbook = (F.coalesce(F.col(c), F.lit(0)) == 1 for c in ("_one", "_lt1", "_logbook"))
    effort_one = F.coalesce(F.col("fe_effort") == 1, F.lit(False))
    flag = (F.when(one, F.when((logbook & is_logbook & effort_one) | (~logbook & effort_one), "One"))
            .when(lt1, F.when((logbook & is_logbook) | (~logbook & is_phone), "LT1"))
            .otherwise("Other"))
    return (rows.join(flags, list(keys)).withColumn("selection_flag", flag)
            .filter(F.col("selection_flag").isNotNull())
            .drop("_code", "_one", "_lt1", "_logbook"))


def duplicate_report_resolution(t: SourceTables, params: ReportParams) -> DataFrame:
    """Events kept by duplicate resolution, with their selection flag.

    The candidates are read by the group flags and by the join back, so they
    are materialised once.
    """
    kept = resolve_duplicates(materialise(duplicate_candidates(t, params)))
    return kept.select("fe_id", "licence_area", "licence", "fa_id", "data_source", "fe_effort",
                       "selection_flag")


def fisher_reported_deduplicated(t: SourceTables, params: ReportParams) -> DataFrame:
    """Fisher-reported estimate over the events duplicate resolution keeps.

    The event detail feeds the candidates, the group flags and the report, so
    it is materialised once. All events of an opening share its category rows, so
    each event is a candidate once and its group needs no key of the opening but the id.
    """
    detail = materialise(fisher_catch_detail(t, params).select(
        "fe_id", "opng_id", "pd_start_dtt", "fa_id", "mgmt_area", "licence", "data_source", "fe_effort", *CATCH_COLUMNS))
    openings = candidate_openings(t).dropna(subset=list(OPENING_KEYS)).select("opng_id", "fa_id").distinct()
    kept = resolve_duplicates(duplicate_candidates(t, params, detail, openings), EVENT_KEYS).select("fe_id").distinct()
    return fisher_reported_report(t, params, detail.join(kept, "fe_id", "left_semi"))
