"""Projecting, in mid-season, the catch that fishers will have reported in the end.

How long reports take to arrive is learned from past seasons: the share that has come in by a given age. Reports of
recent periods that are known at the cut therefore stand for others still on their way, each with the typical catch of
its area. Only what had been received by the cut is used, so a projection never changes afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catchrecon.functions.species import SPECIES_CODES
from catchrecon.operators.areas import area_map
from catchrecon.operators.fisher import FISHER_SOURCES
from catchrecon.sources.tables import SourceTables

CUT_MONTH = 9
#: Catches of one report above this percentile of its species count as that much, as they may be typing errors.
TYPICAL = 0.98


def season_cut(year):
    return F.make_timestamp_ntz(year, F.lit(CUT_MONTH), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def season_reports(t: SourceTables) -> DataFrame:
    """Distinct usable reports of periods before their year's cut: crpt_id, calendar_year, day, received_dtt."""
    periods = t.fishing_period.select(F.col("pd_id").alias("pd_pd_id"), F.col("pd_start_dtt").alias("start"))
    usable = (F.col("crpt_flag") == 0) & F.col("cdsrc_cdsrc_id").isin(*FISHER_SOURCES)
    reports = t.catch_report.where(usable).groupBy("crpt_id").agg(F.min("pd_pd_id").alias("pd_pd_id"), F.min("received_dtt").alias("received_dtt"))
    return (reports.join(periods, "pd_pd_id").withColumn("calendar_year", F.year("start")).where(F.col("start") < season_cut(F.col("calendar_year")))
            .select("crpt_id", "calendar_year", F.to_date("start").alias("day"), "received_dtt"))


def kept_by_report(t: SourceTables) -> DataFrame:
    """Adult salmon kept per report, management area and species; rows only where there are such lines."""
    names = F.create_map(*[F.lit(part) for name, code in SPECIES_CODES for part in (code, name.capitalize())])
    lines = t.catch_line.where((F.col("catch_released") == 0) & (F.col("mat_mat_cde") == 1) & F.col("species_species_cde").isin(*[code for _, code in SPECIES_CODES]))
    per_event = lines.groupBy(F.col("fe_fe_id").alias("fe_id"), "species_species_cde").agg(F.coalesce(F.sum("catch_qty"), F.lit(0.0)).alias("kept"))
    events = t.fishing_event.select("fe_id", F.col("crpt_crpt_id").alias("crpt_id"), F.col("fa_fa_id").alias("fa_id")).join(area_map(t), "fa_id")
    return (per_event.join(events, "fe_id").groupBy("crpt_id", "mgmt_area", names[F.col("species_species_cde")].alias("species"))
            .agg(F.sum("kept").alias("kept")))


def arrival_shares(reports: DataFrame) -> DataFrame:
    """For each year, the share of past seasons' reports that had arrived by each age in days, as known at the year's cut.

    Bounded by days and years, not by reports.
    """
    counts = reports.groupBy("calendar_year", F.greatest(F.lit(0), F.date_diff(F.to_date("received_dtt"), "day")).alias("delay"), F.to_date("received_dtt").alias("received")).count()
    years = reports.select(F.col("calendar_year").alias("year")).distinct()
    past = counts.join(years, (F.col("calendar_year") < F.col("year")) & (F.col("received") < season_cut(F.col("year"))))
    by_delay = past.groupBy("year", "delay").agg(F.sum("count").alias("n"))
    so_far = F.sum("n").over(Window.partitionBy("year").orderBy("delay"))
    return by_delay.select("year", "delay", (so_far / F.sum("n").over(Window.partitionBy("year"))).alias("share"))


def expected_final_catch(reports: DataFrame, catch: DataFrame) -> DataFrame:
    """Kept catch per year, management area and species: known at the cut, projected at the cut, and final.

    ``reports`` comes from :func:`season_reports`, ``catch`` from :func:`kept_by_report`; both are read several times.
    A report received at age ``a`` was one of 1 / share(a) to come, so each known one of that period adds the rest
    times the typical catch of a report in its area. The first year has nothing to learn from and is left out.
    """
    known = F.col("received_dtt") < season_cut(F.col("calendar_year"))
    rows = catch.join(reports, "crpt_id").withColumn("known", known)
    caps = rows.where("known").groupBy("calendar_year", "species").agg(F.percentile_approx("kept", TYPICAL, 1000).alias("cap"))
    # A report that reaches the cut at age a (received before it) had a days to arrive.
    age = F.date_diff(F.to_date(season_cut(F.col("calendar_year"))), "day")
    days = reports.select("calendar_year", "day").distinct().withColumn("age", age)
    shares = arrival_shares(reports)
    arrived = (days.join(shares, (days["calendar_year"] == shares["year"]) & (shares["delay"] < days["age"]), "left")
               .groupBy("calendar_year", "day").agg(F.max("share").alias("share")))
    missing = F.when(F.col("known") & (F.col("share") > 0), 1 / F.col("share") - 1).otherwise(0.0)
    sums = (rows.join(caps, ["calendar_year", "species"], "left").join(arrived, ["calendar_year", "day"], "left")
            .groupBy("calendar_year", "mgmt_area", "species")
            .agg(F.coalesce(F.sum(F.when(F.col("known"), F.col("kept"))), F.lit(0.0)).alias("known_kept"),
                 F.coalesce(F.avg(F.when(F.col("known"), F.least("kept", "cap"))), F.lit(0.0)).alias("typical"),
                 F.sum(missing).alias("missing"), F.sum("kept").alias("final_kept")))
    first = reports.agg(F.min("calendar_year").alias("first_year"))
    return (sums.join(F.broadcast(first), F.col("calendar_year") > F.col("first_year"))  # one row
            .select("calendar_year", "mgmt_area", "species", "known_kept", (F.col("known_kept") + F.col("missing") * F.col("typical")).alias("expected_kept"), "final_kept"))
