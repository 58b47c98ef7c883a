"""Distinct vessels in any stretch of days, from one small sketch per management area and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catchrecon.operators.areas import area_map
from catchrecon.operators.lookups import vessel_asof
from catchrecon.sources.tables import SourceTables

#: 2 ** 12 registers keep the standard error at 1.6 %; sketches of few vessels are exact and far smaller.
PRECISION = 12


def daily_vessels(t: SourceTables) -> DataFrame:
    """Sketches of the vessels that fished: mgmt_area (NULL for all together), day, vessels."""
    usable = t.catch_report.where("crpt_flag = 0").select("crpt_id").distinct()
    reports = vessel_asof(t).where("vessel_id IS NOT NULL").join(usable, "crpt_id").select("crpt_id", F.to_date("pd_start_dtt").alias("day"), "vessel_id")
    events = t.fishing_event.select(F.col("crpt_crpt_id").alias("crpt_id"), F.col("fa_fa_id").alias("fa_id")).join(area_map(t), "fa_id").select("crpt_id", "mgmt_area")
    by_area = events.join(reports, "crpt_id").groupBy("mgmt_area", "day").agg(F.hll_sketch_agg("vessel_id", F.lit(PRECISION)).alias("vessels"))
    return by_area


def with_all_areas(by_area: DataFrame) -> DataFrame:
    """The same sketches, and for each day one of all areas."""
    every = by_area.groupBy("day").agg(F.hll_union_agg("vessels").alias("vessels"))
    return by_area.unionByName(every, allowMissingColumns=True)


def rolling_vessel_count(sketches: DataFrame) -> DataFrame:
    """Vessels of the last 7 and 28 days and of the year so far, for each stored area and day.

    Only the stored sketches are merged; an area has at most one for each day.
    """
    day = F.unix_date("day")

    def vessels(window) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg("vessels").over(window)).cast("double")

    area = Window.partitionBy("mgmt_area").orderBy(day)
    year = Window.partitionBy("mgmt_area", F.year("day")).orderBy(day).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return sketches.select("mgmt_area", "day", vessels(area.rangeBetween(-6, 0)).alias("vessels_7d"), vessels(area.rangeBetween(-27, 0)).alias("vessels_28d"), vessels(year).alias("vessels_season"))
