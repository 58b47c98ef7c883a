"""Lasting changes in an area's catch per boat-day: the best cut of its days into level segments."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchrecon.operators.areas import area_map
from catchrecon.operators.fisher import FISHER_SOURCES
from catchrecon.sources.tables import SourceTables

SOCKEYE = "118"
#: Costs that differ by less than this, relative to their size, are equal.
ROUNDING = 1e-10


def daily_catch_rate(t: SourceTables) -> DataFrame:
    """ln(1 + kept sockeye / boat-days) per management area and start day of the period, for days with boat-days: mgmt_area, day, x."""
    usable = (F.col("crpt_flag") == 0) & F.col("cdsrc_cdsrc_id").isin(*FISHER_SOURCES)
    reports = t.catch_report.where(usable).groupBy(F.col("crpt_id").alias("crpt_crpt_id")).agg(F.min("pd_pd_id").alias("pd_id"))
    days = reports.join(t.fishing_period.select("pd_id", F.to_date("pd_start_dtt").alias("day")), "pd_id")
    lines = t.catch_line.where((F.col("species_species_cde") == SOCKEYE) & (F.col("catch_released") == 0) & (F.col("mat_mat_cde") == 1))
    kept = lines.groupBy(F.col("fe_fe_id").alias("fe_id")).agg(F.sum("catch_qty").alias("kept"))
    events = t.fishing_event.withColumnRenamed("fa_fa_id", "fa_id").join(area_map(t), "fa_id").join(days, "crpt_crpt_id").join(kept, "fe_id", "left")
    sums = events.groupBy("mgmt_area", "day").agg(F.coalesce(F.sum("kept"), F.lit(0.0)).alias("kept"), F.sum("fe_effort").alias("boat_days"))
    return sums.where("boat_days > 0").select("mgmt_area", "day", F.log1p(F.col("kept") / F.col("boat_days")).alias("x"))


def segment_starts(x: np.ndarray) -> list[int]:
    """Where the segments start that cost least: squared distances from each one's mean, and a price for each segment.

    The price is twice the variance of the noise between neighbours times ln(n). For each number of first values
    the best last segment is kept, so all cuts are covered. Ties go to fewer segments, then to earlier breaks.
    """
    n, scale = len(x), float((x**2).sum())
    x = x - x.mean()
    noise = np.mean(np.diff(x) ** 2) / 2 if n > 1 else 0.0
    price = 2 * noise * np.log(n)
    sums, squares = np.concatenate([[0.0], np.cumsum(x)]), np.concatenate([[0.0], np.cumsum(x**2)])
    tie = ROUNDING * (squares[-1] + ROUNDING * scale)
    # Costs from the end backwards, so that the first break can be chosen as the earliest one.
    cost, count, following = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for start in range(n - 1, -1, -1):
        ends = np.arange(start + 1, n + 1)
        spread = np.maximum(squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start), 0)
        total = spread + price + cost[ends]
        best = ends[total <= total.min() + tie]
        fewest = best[count[best] == count[best].min()]
        following[start] = fewest[0]
        cost[start], count[start] = total[fewest[0] - start - 1], count[fewest[0]] + 1
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def _segments(table: pa.Table) -> pa.Table:
    table = table.sort_by("day")
    x, days = table["x"].to_numpy(), table["day"]
    starts = segment_starts(x)
    ends = [*starts[1:], len(x)]
    return pa.table({
        "mgmt_area": pa.array([table["mgmt_area"][0].as_py()] * len(starts), pa.int32()), "first_day": days.take(starts), "last_day": days.take([end - 1 for end in ends]),
        "days": pa.array([end - start for start, end in zip(starts, ends, strict=True)], pa.int64()), "level": [float(x[start:end].mean()) for start, end in zip(starts, ends, strict=True)],
    })


def catch_rate_breaks(rates: DataFrame) -> DataFrame:
    """Segments of days with one level each, per management area. An area's days, at most 366 a year, are cut in one task."""
    return rates.groupBy("mgmt_area").applyInArrow(_segments, "mgmt_area int, first_day date, last_day date, days long, level double")
