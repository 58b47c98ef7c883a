"""Licences that are fished as one fleet because they share vessels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchrecon.operators.components import connected_components

#: Room for the year in a node's number, so that licences of different years never meet.
YEARS = 10_000


def licence_fleets(fished: DataFrame) -> DataFrame:
    """The fleet of each licence in each year: licences that one vessel fished, directly or through other licences.

    ``fished`` has calendar_year, lic_id and vessel_id, repeats allowed; it is read several times. Every licence
    is linked with the lowest one of each of its vessels, so a vessel with many licences makes one link for each.
    Returns calendar_year, lic_id, fleet_id (the fleet's smallest lic_id), licences and vessels.
    """
    pairs = fished.dropna().distinct()
    lowest = pairs.groupBy("calendar_year", "vessel_id").agg(F.min("lic_id").alias("first"))
    links = pairs.join(lowest, ["calendar_year", "vessel_id"])
    fleets = connected_components(links.select((F.col("lic_id") * YEARS + F.col("calendar_year")).alias("a"), (F.col("first") * YEARS + F.col("calendar_year")).alias("b")))
    named = fleets.select((F.col("node") % YEARS).cast("int").alias("calendar_year"), F.expr(f"node div {YEARS}").alias("lic_id"), F.expr(f"component div {YEARS}").alias("fleet_id"))
    members = pairs.join(named, ["calendar_year", "lic_id"], "left").withColumn("fleet_id", F.coalesce("fleet_id", "lic_id"))
    sizes = members.groupBy("calendar_year", "fleet_id").agg(F.countDistinct("lic_id").alias("licences"), F.countDistinct("vessel_id").alias("vessels"))
    return members.select("calendar_year", "lic_id", "fleet_id").distinct().join(sizes, ["calendar_year", "fleet_id"]).select("calendar_year", "lic_id", "fleet_id", "licences", "vessels")
