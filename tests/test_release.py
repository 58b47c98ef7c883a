"""Publishing, reconciling and intervals, on figures made up for the tests."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from catchrecon.functions.species import CATCH_COLUMNS
from catchrecon.operators import reconcile, release
from catchrecon.operators.release import Figure, HiddenFigures, hidden_figures, with_totals
from tests.test_estimate_gaps import report

SIDES = (("A", "B"), (1, 2))


def possible(figures, hidden):
    """All tables of whole numbers that agree with the shown figures; cells may exceed their value by 3."""
    cells = [k for k, f in enumerate(figures) if f.scope == "stratum"]
    choices = [range(int(figures[k].value) + 4) if k in hidden else [int(figures[k].value)] for k in cells]
    for values in itertools.product(*choices):
        table = with_totals([Figure("stratum", figures[k].licence_area, figures[k].mgmt_area, v) for k, v in zip(cells, values, strict=True)])
        if all(k in hidden or f.value == table[k].value for k, f in enumerate(figures)):
            yield table


def protected(figures, hidden):
    tables = list(possible(figures, hidden))
    return all(min(t[k].value for t in tables) <= 0.8 * f.value and max(t[k].value for t in tables) >= 1.2 * f.value
               for k, f in enumerate(figures) if f.private)


def test_hidden_figures_protect_and_none_is_needless():
    draw = random.Random(6)
    for _ in range(25):
        keys = [key for key in itertools.product(*SIDES) if draw.random() < 0.9]
        figures = with_totals([Figure("stratum", *key, float(draw.choice([0, 5, 10])), draw.random() < 0.4) for key in keys])
        hidden = hidden_figures(figures)
        extra = {k for k in hidden if not figures[k].private}
        assert {k for k, f in enumerate(figures) if f.private} <= hidden
        assert protected(figures, hidden)
        assert not any(protected(figures, hidden - {k}) for k in extra)
        assert not HiddenFigures(figures, hidden).exposed()


def test_figures_that_can_be_worked_out_are_found():
    figures = with_totals([Figure("stratum", "A", 1, 10.0, True), Figure("stratum", "A", 2, 30.0)])
    assert [f.mgmt_area for f in HiddenFigures(figures, {0}).exposed()] == [1, 1]  # neither higher nor lower


def test_release_of_both_reports(spark):
    managers = report(spark, "In-season", ("Net", 1, 5, 9.0, 10.0, None, None), ("Net", 2, 5, 9.0, 40.0, None, None), (None, 3, 1, 9.0, 4.0, None, None))
    fishers = report(spark, "Fisher-reported", ("Net", 1, 2, 9.0, 20.0, None, None))
    figures = release.release_figures(managers, fishers)
    rows = {(r.source, r.fishery, r.scope, r.mgmt_area): r for r in figures.where("measure = 'sockeye_kept'").collect()}
    assert figures.count() == 12 * (2 + 2 + 1 + 1 + 4 + 4)
    assert rows["In-season", "Net", "stratum", 1].status == "private"  # because of the fishers' two vessels
    assert rows["In-season", "Net", "stratum", 2].status == "extra" and rows["In-season", "Net", "all", None].status == "shown"
    assert rows["In-season", "Net", "all", None].value == 50 and rows["In-season", None, "stratum", 3].status == "private"
    assert {r.status for r in figures.where("measure = 'coho_kept' AND status <> 'private'").collect()} == {"shown"}  # nothing to protect in zeros
    shown = release.published(figures)
    assert shown.where("(value IS NULL) = (status = 'shown')").count() == 0
    assert release.exposed_figures(figures).count() == 0
    assert release.exposed_figures(figures.replace("extra", "shown", "status")).count() > 0


def test_reconciled_estimate_meets_the_managers_totals(spark):
    rows = [(1, 100.0, 10.0), (2, 50.0, None), (3, 0.0, 9.0)]
    managers = report(spark, "In-season", *[("Net", a, 9, 9.0, s, None, None) for a, s, _ in rows])
    fishers = report(spark, "Fisher-reported", *[("Net", a, 9, 9.0, f, None, None) for a, _, f in rows])
    found = {r.mgmt_area: (r.in_season_kept, r.fisher_kept, r.reconciled_kept) for r in reconcile.reconciled_estimate(managers, fishers).collect()}
    assert found == {1: (100, 10, pytest.approx(100)), 2: (50, None, pytest.approx(50))}


def test_fit_is_the_scaled_table():
    draw = np.random.default_rng(7)
    known = draw.integers(1, 1000, (9, 5)) * (draw.random((9, 5)) < 0.7) + np.eye(9, 5)
    start = draw.integers(1, 50, (9, 5)).astype(float)
    fitted = reconcile.fit_to_totals(start, known)
    assert np.allclose(fitted.sum(0), known.sum(0), rtol=1e-7) and np.allclose(fitted.sum(1), known.sum(1), rtol=1e-7)
    assert ((fitted > 0) == (known > 0)).all()
    ratio = np.log(fitted[:2, :2] / start[:2, :2]) if (known[:2, :2] > 0).all() else np.zeros((2, 2))
    assert abs(ratio[0, 0] + ratio[1, 1] - ratio[0, 1] - ratio[1, 0]) < 1e-6  # one factor for each row and column
    assert np.allclose(reconcile.fit_to_totals(7 * start, known), fitted, rtol=1e-6)
