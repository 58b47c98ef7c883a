"""Boat-days imputation: known patterns are found, and held-out cells of the test tables
are predicted no worse than by the overall mean."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from catchrecon.operators.imputation import imputation_cells, predict_boat_days
from catchrecon.params import ReportParams
from catchrecon.plans.common import open_sources

CELLS = "mgmt_area int, lic_id long, gear int, fisher_effort double, ec double"


def predicted(spark, targets, known) -> list:
    rows = predict_boat_days(spark.createDataFrame([(*t, None) for t in targets], CELLS), spark.createDataFrame(known, CELLS)).collect()
    found = {(r.mgmt_area, r.fisher_effort): (r.predicted_boat_days, r.method) for r in rows}
    return [found[t[0], t[3]] for t in targets]


def test_effort_and_history_both_count(spark):
    """Boat-days are 2 + 3 x effort, and 4 more in area 2."""
    known = [(area, 1, 1, float(x), 2 + 3.0 * x + 4 * (area == 2)) for area in (1, 2) for x in range(1, 9)]
    one, two, other = predicted(spark, [(1, 1, 1, 10.0), (2, 1, 1, 10.0), (3, 1, 1, 10.0)], known)
    assert one == (pytest.approx(32, abs=0.2), "fisher_effort") and two[0] == pytest.approx(36, abs=0.2) and other[0] == pytest.approx(34, abs=0.2)


def test_groups_that_differ_by_chance_get_the_mean(spark):
    rng = random.Random(1)
    known = [(area, 1, 1, None, float(rng.randint(0, 20))) for area in range(40) for _ in range(5)]
    mean = sum(row[-1] for row in known) / len(known)
    found = predicted(spark, [(area, 1, 1, None) for area in range(40)], known)
    assert all(abs(value - mean) < 1.5 and method == "history" for value, method in found)


def test_little_or_nothing_to_learn_from(spark):
    target = [(1, 1, 1, 2.0), (2, 1, 1, None)]
    assert predicted(spark, target, []) == [(None, "none")] * 2
    assert predicted(spark, target, [(1, 1, 1, None, 6.0)]) == [(6.0, "history")] * 2
    falling = [(1, 1, 1, float(x), 5.0 - x) for x in range(5)]
    assert predicted(spark, [(1, 1, 1, 9.0)], falling) == [(0.0, "fisher_effort")]


def test_held_out_cells(spark, sf001):
    """Hide a fifth of the recorded cells, predict them from the rest."""
    cells = imputation_cells(open_sources(spark, sf001), ReportParams())
    known = cells.filter(F.col("has_tc").isNotNull() & F.col("ec").isNotNull()).cache()
    fold = F.abs(F.xxhash64("pd_id", "fa_id", "gear", "lic_id")) % 5
    train, test = known.filter(fold != 0), known.filter(fold == 0)
    mean = train.agg(F.avg("ec")).first()[0]
    error = predict_boat_days(test, train).agg(
        F.count("predicted_boat_days").alias("n"), F.avg(F.abs(F.col("predicted_boat_days") - F.col("ec"))).alias("own"),
        F.avg(F.abs(F.lit(mean) - F.col("ec"))).alias("mean")).first()
    assert error.n == test.count() > 0
    assert error.own <= error["mean"]
