"""Imputing managers' boat-days for expected cells without effort records.

Where patrols counted the boats of a period and area, or fishers reported effort there, the cell gets its licence
group's share of these boats. Patrols also see boats that file no report; how many more, is learned per fishery and area
and fills in for patrols that did not go out.

Elsewhere the managers' own records decide. A line fitted over all recorded cells says what the fishers' effort in a cell (events of usable
reports by member licences of the cell's group, in its period and area; 0 without any) tells of the
managers' boat-days, beyond what chance would. Each area, group and gear then adds its own past deviation from that line, drawn
towards 0 by as much as chance alone would scatter it: with few records, or where groups don't truly
differ, the line decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catchrecon.operators.areas import area_map
from catchrecon.operators.in_season import cell_facts
from catchrecon.operators.lookups import licence_groups_of
from catchrecon.params import ReportParams
from catchrecon.session import materialise
from catchrecon.sources.tables import SourceTables


def fisher_effort_by_cell(t: SourceTables) -> DataFrame:
    """Sum of fishers' event effort per (period, area, group licence)."""
    rep = (t.catch_report.filter((F.col("crpt_flag") == 0) & F.col("cdsrc_cdsrc_id").isin(3, 9))
           .select(F.col("crpt_id").alias("crpt_crpt_id"), F.col("pd_pd_id").alias("pd_id"),
                   F.col("lic_lic_id").alias("rep_lic_id")).dropDuplicates(["crpt_crpt_id"]))
    ev = (t.fishing_event.select("crpt_crpt_id", F.col("fa_fa_id").alias("fa_id"), "fe_effort")
          .join(rep, "crpt_crpt_id")
          .groupBy("pd_id", "fa_id", "rep_lic_id").agg(F.sum("fe_effort").alias("fe_effort")))
    grouped = licence_groups_of(t.licence, ev, lic_col="rep_lic_id")
    return (grouped.groupBy("pd_id", "fa_id", F.col("group_lic_id").alias("lic_id"))
            .agg(F.sum("fe_effort").alias("fisher_effort")))


def imputation_cells(t: SourceTables, params: ReportParams) -> DataFrame:
    """Expected cells with recorded boat-days (``ec``), the total-catch marker
    (``has_tc``) and the fishers' effort of the cell."""
    return (cell_facts(t, params)
            .select("pd_id", "opng_id", "fa_id", "gear", "lic_id", "mgmt_area", "ec", "has_tc")
            .join(fisher_effort_by_cell(t), ["pd_id", "fa_id", "lic_id"], "left"))


HISTORY = ("mgmt_area", "lic_id", "gear")


def _certainty(r2: float, n: int) -> float:
    """The share of a fitted slope to keep: 0 where chance alone gives one as steep, near 1 where it can't."""
    if n <= 2:
        return 0.0
    return max(0.0, 1 - (1 - r2) / (r2 * (n - 2))) if r2 > 0 else 0.0


def _spread(groups: DataFrame) -> tuple[float, float]:
    """Variance of single cells within their group, and of the groups' true means, from each group's
    count ``n``, mean ``deviation`` and sum of squares ``squares``."""
    between = F.sum(F.col("n") * F.col("deviation") ** 2)
    row = groups.agg(F.count(F.lit(1)).alias("groups"), F.sum("n").alias("cells"), F.sum(F.col("n") ** 2).alias("n2"),
                     F.sum("squares").alias("squares"), between.alias("between")).first()
    if not row.groups or row.cells <= row.groups or row.groups < 2:
        return 0.0, 0.0
    within = max(0.0, row.squares - row.between) / (row.cells - row.groups)
    return within, max(0.0, (row.between - (row.groups - 1) * within) / (row.cells - row.n2 / row.cells))


def predict_boat_days(targets: DataFrame, known: DataFrame) -> DataFrame:
    """Predict boat-days of ``targets`` from the recorded cells ``known``.

    Both carry mgmt_area, lic_id, gear and fisher_effort; ``known`` also ``ec``. Adds
    predicted_boat_days (never negative; NULL without recorded cells) and method: whether the
    fishers' effort had a part in it or the records alone (``none`` without any).
    """
    effort = F.coalesce(F.col("fisher_effort"), F.lit(0.0))
    fit = known.agg(F.count("ec").alias("n"), F.avg("ec").alias("mean"), F.avg(effort).alias("effort"),
                    F.regr_slope("ec", effort).alias("slope"), F.regr_r2("ec", effort).alias("r2")).first()
    slope = (fit["slope"] or 0.0) * _certainty(fit["r2"] or 0.0, fit["n"])
    line = (F.lit(fit["mean"]) + slope * (effort - F.lit(fit["effort"]))).cast("double")

    off = F.col("ec") - line
    groups = known.groupBy(*HISTORY).agg(F.count(F.lit(1)).alias("n"), F.avg(off).alias("deviation"), F.sum(off * off).alias("squares"))
    within, among = _spread(groups)
    trust = F.col("n") * among / (F.col("n") * among + within) if among else F.lit(0.0)
    own = groups.select(*HISTORY, (F.col("deviation") * trust).alias("_own"))
    return targets.join(own, list(HISTORY), "left").withColumns({
        "predicted_boat_days": F.when(line.isNotNull(), F.greatest(F.lit(0.0), line + F.coalesce("_own", F.lit(0.0)))),
        "method": F.when(line.isNull(), "none").when((effort > 0) & F.lit(slope != 0), "fisher_effort").otherwise("history")}).drop("_own")


#: Boat-days of reported effort that an area needs before its own ratio counts as much as its fishery's.
OWN_RATIO_EFFORT = 20.0


def fished_places(t: SourceTables) -> DataFrame:
    """Per period and area: the patrol's count (NULL if none went out) and the fishers' effort, with fishery and management area."""
    reports = (t.catch_report.where((F.col("crpt_flag") == 0) & F.col("cdsrc_cdsrc_id").isin(3, 9))
               .select(F.col("crpt_id").alias("crpt_crpt_id"), F.col("pd_pd_id").alias("pd_id")).dropDuplicates(["crpt_crpt_id"]))
    effort = t.fishing_event.select("crpt_crpt_id", F.col("fa_fa_id").alias("fa_id"), "fe_effort").join(reports, "crpt_crpt_id").groupBy("pd_id", "fa_id").agg(F.sum("fe_effort").alias("effort"))
    counts = t.patrol_count.groupBy(F.col("pd_pd_id").alias("pd_id"), F.col("fa_fa_id").alias("fa_id")).agg(F.avg("boat_cnt").alias("counted"))
    openings = t.fishry_opening.select(F.col("opng_id").alias("opng_opng_id"), F.col("fshry_fishery_id").alias("fishery_id"))
    periods = t.fishing_period.select("pd_id", "opng_opng_id").join(openings, "opng_opng_id").drop("opng_opng_id")
    return counts.join(effort, ["pd_id", "fa_id"], "full").join(periods, "pd_id").join(area_map(t).drop("msfa_id"), "fa_id")


def boats_out(places: DataFrame) -> DataFrame:
    """Add ``boats`` to each period and area: the patrol's count, or else what the fishers' effort lets expect.

    Boats seen per reported boat-day are learned where both are known, for each management area of a fishery and, as far
    as an area has little effort, for the fishery. NULL where there is neither a count nor effort.
    """
    both = places.where("counted IS NOT NULL AND effort > 0")
    by_area = both.groupBy("fishery_id", "mgmt_area").agg(F.sum("counted").alias("_seen"), F.sum("effort").alias("_reported"))
    by_fishery = by_area.groupBy("fishery_id").agg((F.sum("_seen") / F.sum("_reported")).alias("_usual"))
    ratio = (F.coalesce("_seen", F.lit(0.0)) + OWN_RATIO_EFFORT * F.coalesce("_usual", F.lit(1.0))) / (F.coalesce("_reported", F.lit(0.0)) + OWN_RATIO_EFFORT)
    return (places.join(by_area, ["fishery_id", "mgmt_area"], "left").join(by_fishery, "fishery_id", "left")
            .withColumn("boats", F.coalesce("counted", ratio * F.col("effort"))).drop("_seen", "_reported", "_usual"))


def share_boats(cells: DataFrame, boats: DataFrame) -> DataFrame:
    """Each expected cell's share of the boats in its period and area: by its licence group's effort, evenly over gears.

    Where no group reported effort, all cells share alike. Adds ``counted`` and ``boats`` (NULL if unknown).
    """
    place = Window.partitionBy("pd_id", "fa_id")
    group = Window.partitionBy("pd_id", "fa_id", "lic_id")
    effort = F.coalesce("fisher_effort", F.lit(0.0)) / F.count("*").over(group)
    total = F.sum("_effort").over(place)
    share = F.when(total > 0, F.col("_effort") / total).otherwise(1 / F.count("*").over(place))
    return (cells.withColumn("_effort", effort).withColumn("_share", share).join(boats.select("pd_id", "fa_id", "counted", "boats"), ["pd_id", "fa_id"], "left")
            .withColumn("boats", F.col("boats") * F.col("_share")).drop("_effort", "_share"))


def boat_days_imputation(t: SourceTables, params: ReportParams) -> DataFrame:
    """Predicted boat-days of the expected cells that have no effort record.

    Columns: pd_id, opng_id, fa_id, gear, lic_id, mgmt_area, fisher_effort, predicted_boat_days and method: ``patrol``
    (a share of the boats counted), ``fisher_effort``, ``history`` (the managers' other records) or ``none``.
    """
    cells = materialise(share_boats(imputation_cells(t, params), boats_out(fished_places(t))))
    known = cells.filter(F.col("has_tc").isNotNull() & F.col("ec").isNotNull())
    missing = predict_boat_days(cells.filter(F.col("has_tc").isNull()), known)
    method = F.when(F.col("boats").isNull(), F.col("method")).when(F.col("counted").isNotNull(), "patrol").otherwise("fisher_effort")
    return missing.select(
        "pd_id", "opng_id", "fa_id", "gear", "lic_id", "mgmt_area", "fisher_effort",
        F.coalesce("boats", "predicted_boat_days").alias("predicted_boat_days"), method.alias("method"))
