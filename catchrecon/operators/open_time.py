"""How long management areas were open, and how many openings ran at once: a sweep over the ends of periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catchrecon.operators.areas import area_map
from catchrecon.operators.spine import opening_areas
from catchrecon.sources.tables import SourceTables


def _levels(spans: DataFrame, keys: list[str]) -> DataFrame:
    """How many spans cover each stretch between two ends: ``start``, ``end`` and ``level`` per keys.

    Ends at the same moment are added up first, so a span that ends when another starts doesn't overlap it, and only
    distinct moments are sorted.
    """
    moments = spans.select(*keys, F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
                                                    F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))).alias("e"))
    changes = moments.groupBy(*keys, F.col("e.at").alias("start")).agg(F.sum("e.change").alias("change"))
    order = Window.partitionBy(*keys).orderBy("start")
    return changes.select(*keys, "start", F.lead("start").over(order).alias("end"), F.sum("change").over(order).alias("level")).where("end IS NOT NULL")


def opening_spans(t: SourceTables) -> DataFrame:
    """Stretches during which an opening had a management area open, without overlaps: mgmt_area, opng_id, start, end."""
    areas = opening_areas(t.fishry_opening.select("opng_id", "areas")).join(area_map(t), "fa_id").select("opng_id", "mgmt_area").distinct()
    periods = t.fishing_period.where("pd_end_dtt > pd_start_dtt").select(F.col("opng_opng_id").alias("opng_id"), F.col("pd_start_dtt").alias("start"), F.col("pd_end_dtt").alias("end"))
    # An opening's own periods are merged before its areas multiply them.
    return _levels(periods, ["opng_id"]).where("level > 0").drop("level").join(areas, "opng_id")


def area_open_time(spans: DataFrame) -> DataFrame:
    """Per management area and year: hours with any opening, the most openings at once, and since when.

    Spans that run past a year's end are split there. A ``most_from`` is the first moment of the year at which the
    greatest number is reached.
    """
    new_year = F.make_timestamp_ntz(F.col("calendar_year"), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    next_year = F.make_timestamp_ntz(F.col("calendar_year") + 1, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    split = (spans.withColumn("calendar_year", F.explode(F.sequence(F.year("start"), F.year("end"))))
             .withColumns({"start": F.greatest("start", new_year), "end": F.least("end", next_year)}).where("start < end"))
    length = F.expr("end - start")
    hours = F.extract(F.lit("DAY"), length) * 24 + F.extract(F.lit("HOUR"), length) + F.extract(F.lit("MINUTE"), length) / 60 + F.extract(F.lit("SECOND"), length).cast("double") / 3600
    return (_levels(split, ["mgmt_area", "calendar_year"]).where("level > 0").groupBy("mgmt_area", "calendar_year")
            .agg(F.sum(hours).alias("open_hours"), F.max("level").alias("most_at_once"), F.min_by("start", F.struct(-F.col("level"), F.col("start"))).alias("most_from")))
