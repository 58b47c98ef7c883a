"""Statistical views: calibration fit, robust anomaly scores, approximate counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catchrecon.functions.species import SPECIES_CODES
from catchrecon.operators.areas import area_map
from catchrecon.operators.audits import salmon_kept
from catchrecon.operators.lookups import vessel_asof

MAD_SCALE = 1.4826
OUTLIER_SCORE = 3.5


def estimate_calibration_model(discrepancies: DataFrame, min_pairs: int = 3) -> DataFrame:
    """Per species: least-squares line in_season = intercept + slope * fisher over
    matched kept-catch strata, with r2 and the number of pairs."""
    pairs = discrepancies.filter((F.col("disposition") == "Kept") & F.col("in_season").isNotNull()
                                 & F.col("fisher").isNotNull())
    fit = (pairs.groupBy("species")
           .agg(F.count(F.lit(1)).alias("n"), F.covar_pop("fisher", "in_season").alias("_cov"),
                F.var_pop("fisher").alias("_var"), F.var_pop("in_season").alias("_vary"),
                F.avg("fisher").alias("_mx"), F.avg("in_season").alias("_my")))
    fit = fit.filter((F.col("n") >= min_pairs) & (F.col("_var") > 0))
    slope = F.col("_cov") / F.col("_var")
    r2 = F.when(F.col("_vary") > 0, F.col("_cov") * slope / F.col("_vary"))
    return fit.select("species", F.col("n").cast("long"), slope.alias("slope"),
                      (F.col("_my") - slope * F.col("_mx")).alias("intercept"), r2.alias("r2"))


def report_kept(t) -> DataFrame:
    """Distinct unflagged reports with kept salmon (0 if none) and their peer group
    (fishery, year, management area of the first mapped event by fe_id)."""
    lines = t.catch_line.groupBy(F.col("fe_fe_id").alias("fe_id")).agg(F.sum(salmon_kept()).alias("kept"))
    ev = t.fishing_event.select("fe_id", F.col("crpt_crpt_id").alias("crpt_id"), F.col("fa_fa_id").alias("fa_id"))
    kept = ev.join(lines, "fe_id").groupBy("crpt_id").agg(F.sum("kept").alias("kept"))
    first_area = (ev.join(area_map(t), "fa_id").groupBy("crpt_id")
                  .agg(F.min_by("mgmt_area", "fe_id").alias("mgmt_area")))
    pd = t.fishing_period.select(F.col("pd_id").alias("pd_pd_id"), F.col("opng_opng_id").alias("opng_id"),
                                 "pd_start_dtt")
    op = t.fishry_opening.select("opng_id", F.col("fshry_fishery_id").alias("fishery_id"))
    rep = (t.catch_report.filter(F.col("crpt_flag") == 0).select("crpt_id", "pd_pd_id").dropDuplicates(["crpt_id"])
           .join(pd, "pd_pd_id").join(op, "opng_id"))
    return (rep.join(first_area, "crpt_id").join(kept, "crpt_id", "left")
            .select("crpt_id", "fishery_id", F.year("pd_start_dtt").alias("calendar_year"), "mgmt_area",
                    F.coalesce(F.col("kept"), F.lit(0.0)).alias("kept")))


def group_medians(df: DataFrame, group, value: str, out: str) -> DataFrame:
    """The exact median of each group; an even count takes the mean of the middle two.

    Equal values are counted first and then ranked in a sorted window, so a large group spills
    instead of being held in memory.
    """
    whole = Window.partitionBy(*group)
    ranked = (df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_upto", F.sum("_n").over(whole.orderBy(value))).withColumn("_all", F.sum("_n").over(whole)))
    middle = [F.min(F.when(2 * F.col("_upto") >= F.col("_all") + more, F.col(value))) for more in (0, 1)]
    return ranked.groupBy(*group).agg(((middle[0] + middle[1]) / 2).alias(out))


def robust_scores(df: DataFrame, group, value: str = "kept") -> DataFrame:
    """Modified z-score of ``value`` against its group's median and median absolute deviation."""
    dev = (df.join(group_medians(df, group, value, "_med"), list(group))
           .withColumn("_dev", F.abs(F.col(value) - F.col("_med"))))
    mad = group_medians(dev, group, "_dev", "_mad")
    scored = dev.join(mad, list(group))
    score = F.when(F.col("_mad") != 0, (F.col(value) - F.col("_med")) / (F.lit(MAD_SCALE) * F.col("_mad")))
    return scored.withColumn("score", score).withColumn(
        "outlier", F.coalesce(F.abs(F.col("score")) > OUTLIER_SCORE, F.lit(False)))


def report_anomaly_scores(t) -> DataFrame:
    scored = robust_scores(report_kept(t), ("fishery_id", "calendar_year", "mgmt_area"))
    return scored.select("crpt_id", "kept", "score", "outlier")


def _unflagged_reports_with_period(t) -> DataFrame:
    pd = t.fishing_period.select(F.col("pd_id").alias("pd_pd_id"), F.col("opng_opng_id").alias("opng_id"),
                                 "pd_start_dtt")
    return (t.catch_report.filter(F.col("crpt_flag") == 0).select("crpt_id", "pd_pd_id", "lic_lic_id")
            .dropDuplicates(["crpt_id"]).join(pd, "pd_pd_id")
            .withColumn("calendar_year", F.year("pd_start_dtt")))


def approx_vessel_count(t, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct vessels per year and management area (HyperLogLog++)."""
    vessels = vessel_asof(t).select("crpt_id", "vessel_id")
    rep = _unflagged_reports_with_period(t).select("crpt_id", "calendar_year").join(vessels, "crpt_id")
    areas = (t.fishing_event.select(F.col("crpt_crpt_id").alias("crpt_id"), F.col("fa_fa_id").alias("fa_id"))
             .join(area_map(t), "fa_id").select("crpt_id", "mgmt_area"))
    return (rep.join(areas, "crpt_id").groupBy("calendar_year", "mgmt_area")
            .agg(F.approx_count_distinct("vessel_id", rsd).cast("double").alias("vessels")))


def approx_distinct_licences(t, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting licences per fishery and year."""
    op = t.fishry_opening.select("opng_id", F.col("fshry_fishery_id").alias("fishery_id"))
    rep = t.catch_report.filter(F.col("crpt_flag") == 0).select("pd_pd_id", "lic_lic_id")
    pd = t.fishing_period.select(F.col("pd_id").alias("pd_pd_id"), F.col("opng_opng_id").alias("opng_id"),
                                 F.year("pd_start_dtt").alias("calendar_year"))
    return (rep.join(pd, "pd_pd_id").join(op, "opng_id").groupBy("fishery_id", "calendar_year")
            .agg(F.approx_count_distinct("lic_lic_id", rsd).cast("double").alias("licences")))


def approx_catch_quantiles(t) -> DataFrame:
    """p50, p90 and p99 of salmon catch-line quantities per species and year.

    Lines are counted per event, species and quantity before the join, so an
    event with very many lines joins as a few rows; a quantile is the lowest
    quantity that its share of the lines doesn't exceed.
    """
    names = F.create_map(*[F.lit(x) for code_name in SPECIES_CODES for x in (code_name[1], code_name[0].capitalize())])
    lines = (t.catch_line.filter(F.col("catch_qty").isNotNull()
                                 & F.col("species_species_cde").isin(*[c for _, c in SPECIES_CODES]))
             .groupBy(F.col("fe_fe_id").alias("fe_id"), names[F.col("species_species_cde")].alias("species"), "catch_qty")
             .agg(F.count(F.lit(1)).alias("n")))
    ev = t.fishing_event.select("fe_id", "crpt_crpt_id").join(_all_reports_with_year(t), "crpt_crpt_id")
    counts = lines.join(ev, "fe_id").groupBy("species", "calendar_year", "catch_qty").agg(F.sum("n").alias("n"))
    group = Window.partitionBy("species", "calendar_year")
    below = F.sum("n").over(group.orderBy("catch_qty")) / F.sum("n").over(group)
    return (counts.withColumn("_share", below).groupBy("species", "calendar_year")
            .agg(*[F.min(F.when(F.col("_share") >= share, F.col("catch_qty"))).alias(name)
                   for name, share in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))]))


def _all_reports_with_year(t) -> DataFrame:
    pd = t.fishing_period.select(F.col("pd_id").alias("pd_pd_id"), F.year("pd_start_dtt").alias("calendar_year"))
    return (t.catch_report.select(F.col("crpt_id").alias("crpt_crpt_id"), "pd_pd_id")
            .dropDuplicates(["crpt_crpt_id"]).join(pd, "pd_pd_id").select("crpt_crpt_id", "calendar_year"))
