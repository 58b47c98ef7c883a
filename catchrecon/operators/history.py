"""Past states of the fisher-reported estimate, from one pass over the reports.

Each report changes the estimate from the first month start after its arrival. Its figures are summed per stratum,
licence and that month, so every monthly state is a running total of report-sized sums, and no state is computed anew.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catchrecon.functions.species import CATCH_COLUMNS, resum
from catchrecon.operators.fisher import fisher_catch_detail, licence_partials, opening_join
from catchrecon.params import ReportParams
from catchrecon.sources.tables import SourceTables

STRATUM = ("fishery", "licence_area", "calendar_year", "mgmt_area")
FIGURES = ("vessel_count", "boat_days", *CATCH_COLUMNS)


def month_of(received: str):
    return F.trunc(F.to_date(received), "month")


def monthly_arrivals(t: SourceTables, params: ReportParams) -> DataFrame:
    """Boat-days and catch per stratum, licence and ``known_from``, the first month start after the reports arrived.

    Reports without a time of arrival are in no state.
    """
    months = (t.catch_report.where(F.col("received_dtt").isNotNull()).groupBy("crpt_id")
              .agg(F.add_months(month_of(F.min("received_dtt")), 1).cast("timestamp_ntz").alias("known_from")))
    joined = opening_join(t, params, fisher_catch_detail(t, params)).join(months, "crpt_id")
    return licence_partials(joined, "mult", "known_from")


def estimate_states(arrivals: DataFrame) -> DataFrame:
    """One row per stratum and stretch of months in which its figures stay the same.

    A row holds from ``valid_from`` until before ``valid_to``, which is null for the figures of today.
    """
    licence_first = F.min("known_from").over(Window.partitionBy(*STRATUM, "licence"))
    new_licence = F.col("licence").isNotNull() & (F.col("known_from") == licence_first)
    monthly = (arrivals.withColumn("new_licence", new_licence).groupBy(*STRATUM, "known_from")
               .agg(F.count_if("new_licence").alias("vessel_count"), F.sum("boat_days").alias("boat_days"), *resum()))
    months = Window.partitionBy(*STRATUM).orderBy("known_from")
    totals = monthly.select(*STRATUM, F.col("known_from").alias("valid_from"), *[F.sum(c).over(months).alias(c) for c in FIGURES])
    months = Window.partitionBy(*STRATUM).orderBy("valid_from")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lag(c).over(months)) for c in FIGURES])
    changed = totals.withColumn("same", same & F.lag("valid_from").over(months).isNotNull()).where(~F.col("same"))
    return changed.withColumn("valid_to", F.lead("valid_from").over(months)).select(*STRATUM, "valid_from", "valid_to", *FIGURES)
