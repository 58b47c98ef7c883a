"""Comparing the two estimates.

All inputs here are report-sized (one row per fishery x licence area x year x
management area, bounded by the area and licence-group dimensions), so the
global rankings below sort a bounded number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catchrecon.functions.privacy import suppression_flag
from catchrecon.functions.species import CATCH_COLUMNS, DISPOSITIONS, SPECIES_NAMES

IN_SEASON = "In-season"
FISHER = "Fisher-reported"
STRATUM = ("fishery", "licence_area", "calendar_year", "mgmt_area")


def combined_estimates(in_season: DataFrame, fisher: DataFrame) -> DataFrame:
    """Stack both reports: estimate_type -> source, mgmt_area -> pfma (text),
    calendar_year -> year (double). No row is merged or dropped."""
    stacked = in_season.unionByName(fisher, allowMissingColumns=True)
    return stacked.select(
        "fishery", F.col("estimate_type").alias("source"), "licence_area",
        F.col("calendar_year").cast("double").alias("year"),
        F.col("mgmt_area").cast("string").alias("pfma"),
        "vessel_count", "boat_days", *CATCH_COLUMNS, "notes")


def chart_feed(combined: DataFrame, measure: str = "sockeye_kept") -> DataFrame:
    """Per pfma x year x source: the sum of non-NULL ``measure`` (rows with NULL ignored)."""
    return (combined.filter(F.col(measure).isNotNull())
            .groupBy("pfma", "year", "source").agg(F.sum(measure).alias(measure)))


def _side_sum(source: str, measure: str):
    return F.sum(F.when(F.col("source") == source, F.col(measure)))


def discrepancy_ranking(combined: DataFrame, measure: str = "sockeye_kept") -> DataFrame:
    """Per year x pfma: in-season and fisher sums of ``measure``, their absolute
    difference and a dense rank (1 = greatest; NULL differences share the last rank)."""
    per = (combined.groupBy("year", "pfma")
           .agg(_side_sum(IN_SEASON, measure).alias("in_season"), _side_sum(FISHER, measure).alias("fisher"))
           .withColumn("abs_diff", F.abs(F.col("in_season") - F.col("fisher"))))
    w = Window.orderBy(F.col("abs_diff").desc_nulls_last())
    return per.select("year", "pfma", "in_season", "fisher", "abs_diff",
                      F.dense_rank().over(w).cast("int").alias("rank_no"))


def sort_for_export(ranking: DataFrame) -> DataFrame:
    """rank_no ascending, then year descending, then pfma ascending as text."""
    return ranking.orderBy(F.col("rank_no").asc_nulls_last(), F.col("year").desc_nulls_last(),
                           F.col("pfma").asc_nulls_last())


def long_catch(df: DataFrame, keys, value: str = "catch") -> DataFrame:
    """Unpivot the 12 catch columns into (species, disposition, value) rows."""
    parts = []
    for name in SPECIES_NAMES:
        for suffix, _, label in DISPOSITIONS:
            parts.append(F.struct(F.lit(name.capitalize()).alias("species"), F.lit(label).alias("disposition"),
                                  F.col(f"{name}_{suffix}").alias(value)))
    return (df.select(*keys, F.explode(F.array(*parts)).alias("_c"))
            .select(*keys, "_c.species", "_c.disposition", f"_c.{value}"))


def species_discrepancy_long(combined: DataFrame) -> DataFrame:
    """Per fishery, licence area, year, pfma, species and disposition: the two
    sources' sums (NULL if that source has none) and their difference."""
    keys = ("fishery", "licence_area", "year", "pfma")
    longf = long_catch(combined, keys + ("source",))
    agg = (longf.groupBy(*keys, "species", "disposition")
           .agg(_side_sum(IN_SEASON, "catch").alias("in_season"), _side_sum(FISHER, "catch").alias("fisher")))
    return agg.withColumn("diff", F.col("in_season") - F.col("fisher"))


def top_discrepancies_per_species(discrepancies: DataFrame, k: int = 10) -> DataFrame:
    """Per species, the kept-catch rows with the k greatest |diff| (ties at the cut kept)."""
    rows = discrepancies.filter((F.col("disposition") == "Kept") & F.col("diff").isNotNull())
    w = Window.partitionBy("species").orderBy(F.abs(F.col("diff")).desc())
    return (rows.withColumn("rank", F.rank().over(w).cast("int")).filter(F.col("rank") <= k)
            .select("species", "fishery", "licence_area", "year", "pfma", "diff", "rank"))


def unmatched_strata(in_season: DataFrame, fisher: DataFrame) -> DataFrame:
    """Stratum keys found in exactly one report (NULL key parts equal each other)."""
    tagged = (in_season.select(*STRATUM, F.lit(IN_SEASON).alias("present_in"))
              .unionByName(fisher.select(*STRATUM, F.lit(FISHER).alias("present_in"))))
    return (tagged.groupBy(*STRATUM)
            .agg(F.min("present_in").alias("present_in"), F.countDistinct("present_in").alias("_n"))
            .filter(F.col("_n") == 1).drop("_n"))


def annual_totals_by_source(combined: DataFrame) -> DataFrame:
    """Per source x fishery x year: strata and the sums of boat-days and catch."""
    return (combined.groupBy("source", "fishery", "year")
            .agg(F.count(F.lit(1)).alias("strata"), F.sum("boat_days").alias("boat_days"),
                 *[F.sum(c).alias(c) for c in CATCH_COLUMNS]))


POST_SEASON = "Post-season"
REVISED_MEASURES = ("vessel_count", "boat_days") + tuple(CATCH_COLUMNS)


def post_season_revision(in_season: DataFrame, post_season: DataFrame) -> DataFrame:
    """How far the managers' post-season figures move from the in-season ones.

    Per stratum and measure (vessel count, boat-days and the 12 catch sums):
    the in-season value, the post-season value (NULL where that report has no
    row or the value is NULL) and post-season minus in-season. The two reports
    are stacked and grouped, so strata found in only one report are kept and
    NULL key parts group together.
    """
    def long(report: DataFrame, source: str) -> DataFrame:
        return (report.select(*STRATUM, *[F.col(m).cast("double").alias(m) for m in REVISED_MEASURES])
                .unpivot(list(STRATUM), list(REVISED_MEASURES), "measure", "value")
                .withColumn("source", F.lit(source)))
    stacked = long(in_season, IN_SEASON).unionByName(long(post_season, POST_SEASON))
    return (stacked.groupBy(*STRATUM, "measure")
            .agg(_side_sum(IN_SEASON, "value").alias("in_season"),
                 _side_sum(POST_SEASON, "value").alias("post_season"))
            .withColumn("change", F.col("post_season") - F.col("in_season")))


def best_available_catch(in_season: DataFrame, fisher: DataFrame) -> DataFrame:
    """Per stratum, species and disposition: the in-season catch, or where that is NULL
    or missing the fishers' one, and which of the two it is (NULL if neither has a
    value). A catch of 0 is a value. Rows of one stratum in one report are added up."""
    longf = long_catch(in_season.unionByName(fisher), STRATUM + ("estimate_type",))
    sides = (longf.withColumnRenamed("estimate_type", "source").groupBy(*STRATUM, "species", "disposition")
             .agg(_side_sum(IN_SEASON, "catch").alias("_managers"), _side_sum(FISHER, "catch").alias("_fishers")))
    return sides.select(
        *STRATUM, "species", "disposition", F.coalesce("_managers", "_fishers").alias("catch"),
        F.when(F.col("_managers").isNotNull(), IN_SEASON).when(F.col("_fishers").isNotNull(), FISHER).alias("source"))


def expanded_catch_estimate(in_season: DataFrame, fisher: DataFrame) -> DataFrame:
    """The fishers' kept catch per boat-day applied to the managers' boat-days.

    One row per stratum found in both reports (NULL key parts equal each other) and
    species. ``expanded_kept`` is NULL where the fishers' catch or either boat-days are
    NULL, or either boat-days are 0; ``incomplete`` says that the in-season row has notes.
    """
    kept = [f"{name}_kept" for name in SPECIES_NAMES]
    stacked = in_season.unionByName(fisher).withColumnRenamed("estimate_type", "source")
    both = (stacked.groupBy(*STRATUM)
            .agg(*[_side_sum(source, c).alias(f"{side}_{c}") for source, side in ((IN_SEASON, "managers"), (FISHER, "fishers"))
                   for c in ("boat_days", *kept)],
                 F.countDistinct("source").alias("_reports"),
                 F.max((F.col("source") == IN_SEASON) & F.col("notes").isNotNull()).alias("incomplete"))
            .filter(F.col("_reports") == 2))
    species = F.explode(F.array(*[
        F.struct(F.lit(name.capitalize()).alias("species"), F.col(f"managers_{name}_kept").alias("in_season_kept"),
                 F.col(f"fishers_{name}_kept").alias("fisher_kept")) for name in SPECIES_NAMES]))
    worked = (F.col("managers_boat_days") != 0) & (F.col("fishers_boat_days") != 0)
    return (both.select(*STRATUM, "managers_boat_days", "fishers_boat_days", "incomplete", species.alias("_s"))
            .select(*STRATUM, "_s.*",
                    F.when(worked, F.col("_s.fisher_kept") / F.col("fishers_boat_days") * F.col("managers_boat_days"))
                    .alias("expanded_kept"), "incomplete"))


def privacy_exposure_audit(combined: DataFrame) -> DataFrame:
    """Rows that still show catch although the privacy rule would hide their stratum.

    A row counts as small by its own vessels or boat-days (``own_counts``), else by those
    of the other source's row for the same stratum (``other_source``). ``shown`` counts
    its catch columns with a value, 0 included.
    """
    stratum = Window.partitionBy("fishery", "licence_area", "year", "pfma")
    small = F.col("_small")
    small_in = {source: F.max(small & (F.col("source") == source)).over(stratum) for source in (IN_SEASON, FISHER)}
    other = F.when(F.col("source") == IN_SEASON, small_in[FISHER]).otherwise(small_in[IN_SEASON])
    shown = sum((F.col(c).isNotNull().cast("int") for c in CATCH_COLUMNS), F.lit(0))
    return (combined.withColumn("_small", suppression_flag())
            .withColumn("reason", F.when(small, "own_counts").when(other, "other_source"))
            .withColumn("shown", shown)
            .filter((F.col("shown") > 0) & F.col("reason").isNotNull())
            .select("source", "fishery", "licence_area", "year", "pfma", "vessel_count", "boat_days", "shown", "reason"))
