"""Labelled long catch tables and derived shares for presentation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchrecon.functions.species import SPECIES_NAMES
from catchrecon.operators.compare import long_catch

STRATUM = ("fishery", "licence_area", "calendar_year", "mgmt_area")

# Licence area of a group licence -> gear label used in charts.
AREA_LABELS = {
    "Area A": "Seine A", "Area B": "Seine B",
    "Area C": "Gillnet C", "Area D": "Gillnet D", "Area E": "Gillnet E",
    "Area F": "Troll F", "Area G": "Troll G", "Area H": "Troll H",
}


def gear_type(col: str = "fishery"):
    """Gear type from a fishery name, case-insensitive; NULL and others -> 'Other'."""
    name = F.lower(F.col(col))
    return (F.when(name.contains("seine"), "Seine").when(name.contains("gill"), "Gill net")
            .when(name.contains("troll"), "Troll").otherwise("Other"))


def area_label(col: str = "licence_area"):
    mapping = F.create_map(*[F.lit(x) for kv in AREA_LABELS.items() for x in kv])
    return F.coalesce(mapping[F.col(col)], F.lit("Other"))


def long_catch_labelled(report: DataFrame) -> DataFrame:
    """12 labelled rows per report row: species, disposition, catch, gear_type, area_label."""
    return (long_catch(report, STRATUM)
            .withColumn("gear_type", gear_type()).withColumn("area_label", area_label()))


def _guarded_pct(num, den, digits: int = 1):
    ok = den.isNotNull() & (den != 0) & ~F.isnan(den) & num.isNotNull()
    return F.when(ok, F.bround(num / den * 100, digits))


def species_share(long_labelled: DataFrame, digits: int = 1) -> DataFrame:
    """Each species' share of its stratum's and its year's kept catch.

    Denominators are aggregated separately and joined back (one row per
    stratum / per year), so no window has to hold a whole year.
    """
    kept = long_labelled.filter(F.col("disposition") == "Kept")
    per_stratum = (kept.groupBy(*STRATUM).agg(F.sum("catch").alias("_stratum_total"))
                   .select(*[F.col(c).alias(f"_s_{c}") for c in STRATUM], "_stratum_total"))
    per_year = (kept.groupBy("calendar_year").agg(F.sum("catch").alias("_year_total"))
                .withColumnRenamed("calendar_year", "_y_calendar_year"))
    on_stratum = [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in STRATUM]
    joined = (kept.join(per_stratum, on_stratum)
              .join(per_year, F.col("calendar_year").eqNullSafe(F.col("_y_calendar_year")), "left"))
    return joined.select(
        *STRATUM, "species", "catch",
        _guarded_pct(F.col("catch"), F.col("_stratum_total"), digits).alias("stratum_pct"),
        _guarded_pct(F.col("catch"), F.col("_year_total"), digits).alias("year_pct"),
        F.when(F.col("catch").isNotNull(), F.format_number(F.bround(F.col("catch"), 0), 0)).alias("catch_display"))


def catch_per_unit_effort(report: DataFrame) -> DataFrame:
    """Kept catch per boat-day for each species and stratum (NULL when undefined)."""
    parts = [F.struct(F.lit(n.capitalize()).alias("species"), F.col(f"{n}_kept").alias("kept"))
             for n in SPECIES_NAMES]
    rows = report.select(*STRATUM, "boat_days", F.explode(F.array(*parts)).alias("_s"))
    ok = F.col("_s.kept").isNotNull() & F.col("boat_days").isNotNull() & (F.col("boat_days") != 0)
    return rows.select(*STRATUM, F.col("_s.species").alias("species"),
                       F.when(ok, F.col("_s.kept") / F.col("boat_days")).alias("cpue"))


def gear_type_catch_summary(long_labelled: DataFrame) -> DataFrame:
    """Kept catch per gear type, year and species with the number of strata rows."""
    kept = long_labelled.filter(F.col("disposition") == "Kept")
    return (kept.groupBy("gear_type", "calendar_year", "species")
            .agg(F.sum("catch").alias("kept"), F.count(F.lit(1)).alias("strata")))
