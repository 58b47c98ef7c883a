"""Reconciling both estimates: the managers' totals, split over strata as the fishers report."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchrecon.operators.compare import FISHER, IN_SEASON, STRATUM, long_catch

#: Largest relative error of a total, and rounds of fitting after which a table counts as impossible.
TOLERANCE, MOST_ROUNDS = 1e-9, 1_000_000
TABLE = ("fishery", "calendar_year", "species")
COLUMNS = ("fishery string, licence_area string, calendar_year int, mgmt_area int, species string, in_season_kept double, "
           "fisher_kept double, reconciled_kept double")


def fit_to_totals(start: np.ndarray, known: np.ndarray, tolerance: float = TOLERANCE) -> np.ndarray:
    """Scale rows and columns of ``start`` until they add up as those of ``known`` do.

    Both have a positive number in the same cells and 0 elsewhere, so there is exactly one such table.
    """
    cells = known > 0
    fitted = np.where(cells, start, 0.0)
    rows, columns = known.sum(axis=1), known.sum(axis=0)
    for _ in range(MOST_ROUNDS):
        fitted *= (rows / fitted.sum(axis=1))[:, None]
        found = fitted.sum(axis=0)
        if np.abs(found / columns - 1).max() <= tolerance:
            return fitted
        fitted *= columns / found
    raise ArithmeticError(f"totals not met after {MOST_ROUNDS} rounds")


def _places(keys: list) -> tuple[np.ndarray, int]:
    order = {key: k for k, key in enumerate(dict.fromkeys(keys))}
    return np.array([order[key] for key in keys]), len(order)


def _reconcile(table: pa.Table) -> pa.Table:
    rows, row_count = _places(table["mgmt_area"].to_pylist())
    columns, column_count = _places(table["licence_area"].to_pylist())
    known, start = np.zeros((row_count, column_count)), np.zeros((row_count, column_count))
    known[rows, columns] = table["in_season_kept"].to_numpy()
    reported = np.nan_to_num(table["fisher_kept"].to_numpy().astype(float))
    start[rows, columns] = np.where(reported > 0, reported, 1.0)
    return table.append_column("reconciled_kept", pa.array(fit_to_totals(start, known)[rows, columns]))


def reconciled_estimate(in_season: DataFrame, fisher: DataFrame) -> DataFrame:
    """Kept catch that meets the managers' totals per area and per licence area and otherwise follows the fishers.

    One row per in-season stratum and species with kept catch above 0. The fishers' figure, or 1 where they have none or
    0, is multiplied by one factor for its area and one for its licence area. Tables of one fishery, year
    and species are bounded by the numbers of areas and licence areas, so each is fitted in one task.
    """
    kept = long_catch(in_season.unionByName(fisher), (*STRATUM, "estimate_type")).where("disposition = 'Kept'")
    sides = kept.groupBy(*STRATUM, "species").agg(
        F.sum(F.when(F.col("estimate_type") == IN_SEASON, F.col("catch"))).alias("in_season_kept"),
        F.sum(F.when(F.col("estimate_type") == FISHER, F.col("catch"))).alias("fisher_kept"))
    cells = sides.where("in_season_kept > 0").select(*[column.split()[0] for column in COLUMNS.split(", ")[:-1]])
    return cells.groupBy(*TABLE).applyInArrow(_reconcile, COLUMNS)
