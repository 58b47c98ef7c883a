"""Where the estimates and the fishers' own reports part ways.

``discrepancy_attribution`` walks from the fisher-reported sockeye figure to the in-season one, one
rule at a time; ``paired_report_comparison`` compares the two reports that fishers file for one trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchrecon.functions.species import SPECIES_CODES, SPECIES_NAMES, catch_sums
from catchrecon.operators.areas import area_map
from catchrecon.operators.spine import date_window_filter, fishery_list_filter
from catchrecon.params import ReportParams
from catchrecon.sources.tables import SourceTables

LOGBOOK, PHONE_IN = 3, 9
#: Sources that the managers' in-season figures draw on: dockside, logbook, phone-in and electronic logs.
IN_SEASON_SOURCES = (1, 3, 9, 14)

#: The rule that each step changes, in order.
RULES = ("fisher-reported", "events once", "any start time", "any observer", "in-season sources", "all maturities",
         "no double reports", "in-season")


def _unflagged_reports(t: SourceTables) -> DataFrame:
    return (t.catch_report.filter(F.col("crpt_flag") == 0)
            .select("crpt_id", F.col("pd_pd_id").alias("pd_id"), F.col("lic_lic_id").alias("lic_id"),
                    F.col("cdsrc_cdsrc_id").alias("source"), F.col("obsvr_obsvr_id").isNotNull().alias("observed"))
            .dropDuplicates(["crpt_id"]))


def _sockeye_by_rule(t: SourceTables, params: ReportParams) -> DataFrame:
    """Per year and management area: kept sockeye under the rules of steps 2 to 7, as columns named by step."""
    lines = t.catch_line.filter((F.col("species_species_cde") == dict(SPECIES_CODES)["sockeye"]) & (F.col("catch_released") == 0)
                                & F.col("mat_mat_cde").isin(1, 2, 3))
    caught = lines.groupBy(F.col("fe_fe_id").alias("fe_id")).agg(
        F.sum(F.when(F.col("mat_mat_cde") == 1, F.col("catch_qty"))).alias("adults"), F.sum("catch_qty").alias("all"))
    openings = fishery_list_filter(t.fishry_opening, params.fishery_list).select(F.col("opng_id").alias("opng_opng_id"))
    periods = date_window_filter(t.fishing_period, params).join(openings, "opng_opng_id").select("pd_id", "pd_start_dtt")
    reports = _unflagged_reports(t)
    logbooks = reports.filter(F.col("source") == LOGBOOK).select("lic_id", "pd_id", F.lit(True).alias("logged")).distinct()
    reports = reports.filter(F.col("source").isin(*IN_SEASON_SOURCES)).join(periods, "pd_id").join(logbooks, ["lic_id", "pd_id"], "left")
    events = (t.fishing_event.select("fe_id", F.col("crpt_crpt_id").alias("crpt_id"), F.col("fa_fa_id").alias("fa_id"))
              .join(caught, "fe_id").join(area_map(t), "fa_id").join(reports, "crpt_id"))

    fishers = F.col("source").isin(LOGBOOK, PHONE_IN)
    midnight = F.date_trunc("day", "pd_start_dtt") == F.col("pd_start_dtt")
    doubled = (F.col("source") == PHONE_IN) & F.col("logged").isNotNull()
    counted = {2: (fishers & F.col("observed") & midnight, "adults"), 3: (fishers & F.col("observed"), "adults"),
               4: (fishers, "adults"), 5: (F.lit(True), "adults"), 6: (F.lit(True), "all"), 7: (~doubled, "all")}
    return (events.groupBy(F.year("pd_start_dtt").alias("calendar_year"), "mgmt_area")
            .agg(*[F.sum(F.when(rule, F.col(catch))).alias(str(step)) for step, (rule, catch) in counted.items()]))


def discrepancy_attribution(t: SourceTables, params: ReportParams, in_season: DataFrame, fisher: DataFrame) -> DataFrame:
    """How far each rule on which the two estimates differ moves the kept sockeye of a year and area.

    ``in_season`` (unsuppressed) and ``fisher`` are the two reports for ``params``. Step 1 is the
    fisher-reported figure; step 2 counts each event of a report once; steps 3 to 7 each also loosen one
    rule on which reports count; step 8 is the in-season figure. Each year and area with a value at any
    step has all eight rows: step, rule, sockeye_kept (0 if nothing counts) and change from the step before.
    """
    keys = ["calendar_year", "mgmt_area"]
    steps = [str(step + 1) for step in range(len(RULES))]

    def total(report: DataFrame, step: str) -> DataFrame:
        return report.groupBy(*keys).agg(F.sum("sockeye_kept").alias(step))

    stacked = (_sockeye_by_rule(t, params).unionByName(total(fisher, steps[0]), allowMissingColumns=True)
               .unionByName(total(in_season, steps[-1]), allowMissingColumns=True))
    sums = stacked.groupBy(*keys).agg(*[F.sum(s).alias(s) for s in steps]).dropna("all", subset=steps).fillna(0.0, subset=steps)
    rows = F.explode(F.array(*[
        F.struct(F.lit(k + 1).alias("step"), F.lit(rule).alias("rule"), F.col(steps[k]).alias("sockeye_kept"),
                 (F.col(steps[k]) - F.col(steps[k - 1]) if k else F.lit(None).cast("double")).alias("change"))
        for k, rule in enumerate(RULES)]))
    return sums.select(*keys, rows.alias("_r")).select(*keys, "_r.*")


def paired_report_comparison(t: SourceTables) -> DataFrame:
    """How far phone-in reports agree with the logbooks of the same trips, per year and species.

    A trip is a licence and period with unflagged reports of both sources; a side's catch is what all its
    reports kept, of any maturity. Trips where neither side kept a species don't count for it. Columns:
    calendar_year, species, trips, equal_trips, logbook_kept, phonein_kept, mean_abs_diff.
    """
    kept = [f"{name}_kept" for name in SPECIES_NAMES]
    caught = t.catch_line.groupBy(F.col("fe_fe_id").alias("fe_id")).agg(*catch_sums("species_species_cde", "catch_released", "catch_qty"))
    by_report = (t.fishing_event.select("fe_id", F.col("crpt_crpt_id").alias("crpt_id")).join(caught, "fe_id")
                 .groupBy("crpt_id").agg(*[F.sum(c).alias(c) for c in kept]))
    reports = _unflagged_reports(t).filter(F.col("source").isin(LOGBOOK, PHONE_IN) & F.col("lic_id").isNotNull())
    trips = (reports.join(by_report, "crpt_id", "left").groupBy("lic_id", "pd_id")
             .agg(F.countDistinct("source").alias("_sides"),
                  *[F.coalesce(F.sum(F.when(F.col("source") == source, F.col(c))), F.lit(0.0)).alias(f"{side}_{c}")
                    for source, side in ((LOGBOOK, "logbook"), (PHONE_IN, "phonein")) for c in kept])
             .filter(F.col("_sides") == 2))
    species = F.explode(F.array(*[
        F.struct(F.lit(name.capitalize()).alias("species"), F.col(f"logbook_{name}_kept").alias("logbook"),
                 F.col(f"phonein_{name}_kept").alias("phonein")) for name in SPECIES_NAMES]))
    years = t.fishing_period.select("pd_id", F.year("pd_start_dtt").alias("calendar_year"))
    return (trips.join(years, "pd_id").select("calendar_year", species.alias("_s")).select("calendar_year", "_s.*")
            .filter((F.col("logbook") != 0) | (F.col("phonein") != 0))
            .groupBy("calendar_year", "species")
            .agg(F.count(F.lit(1)).alias("trips"), F.count_if(F.col("logbook") == F.col("phonein")).alias("equal_trips"),
                 F.sum("logbook").alias("logbook_kept"), F.sum("phonein").alias("phonein_kept"),
                 F.avg(F.abs(F.col("logbook") - F.col("phonein"))).alias("mean_abs_diff")))
