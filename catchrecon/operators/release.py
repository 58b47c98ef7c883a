"""Publishing catch figures with their totals, so that hidden ones can't be worked out.

A table of strata with totals by management area and by licence area is a network: every figure is an edge between an
equation for an area and one for a licence area. A hidden figure can be higher or lower than it is by as much as other
hidden figures can take up along paths between its two ends; how much that is, is a maximum flow. Each table is bounded
by the numbers of areas and licence areas, so each is worked out in one task.
"""

from __future__ import annotations

from collections import defaultdict, deque
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchrecon.functions.joins import join_with_nulls
from catchrecon.functions.privacy import suppression_flag
from catchrecon.functions.species import CATCH_COLUMNS
from catchrecon.operators.compare import STRATUM

#: Every private figure must still seem possible at this much, relative to its value, above and below it.
UNCERTAIN = 0.2
ROUNDING = 1e-9

TABLE = ("source", "fishery", "calendar_year", "measure")
FIGURES = ("source string, fishery string, calendar_year int, measure string, scope string, licence_area string, "
           "mgmt_area int, value double, status string")
#: Totals are the last figures to be hidden, the widest one above all.
SCOPES = ("all", "area", "licence", "stratum")


@dataclass(frozen=True)
class Figure:
    scope: str
    licence_area: str | None
    mgmt_area: int | None
    value: float
    private: bool = False

    @property
    def ends(self) -> tuple:
        """The equations that the figure is in: it leaves the first one and enters the second."""
        area, licence = ("area", self.mgmt_area), ("licence", self.licence_area)
        return {"stratum": (area, licence), "area": ("areas", area), "licence": (licence, "licences"), "all": ("licences", "areas")}[self.scope]


class HiddenFigures:
    """Which figures are hidden, and how far private ones can move."""

    def __init__(self, figures: list[Figure], hidden: set[int]) -> None:
        self.figures, self.hidden = figures, hidden
        self.at = defaultdict(list)
        for k, figure in enumerate(figures):
            tail, head = figure.ends
            self.at[tail].append((k, head, 1))
            self.at[head].append((k, tail, -1))
        #: What must be possible: a private figure, and whether it is to be higher (1) or lower (-1).
        self.needs = [(k, way) for k, figure in enumerate(figures) if figure.private and figure.value > 0 for way in (1, -1)]

    def _path(self, start, end, changes: dict[int, float], without: int) -> list[tuple[int, int]] | None:
        """The shortest way from ``start`` to ``end`` over hidden figures that can still change."""
        came, waiting = {start: None}, deque([start])
        while waiting:
            node = waiting.popleft()
            for k, other, way in self.at[node]:
                if other in came or k == without or k not in self.hidden:
                    continue
                if way < 0 and self.figures[k].value + changes.get(k, 0.0) <= ROUNDING:  # already at 0
                    continue
                came[other] = node, k, way
                if other == end:
                    path = []
                    while came[other] is not None:
                        other, k, way = came[other]
                        path.append((k, way))
                    return path
                waiting.append(other)
        return None

    def changes_for(self, need: tuple[int, int]) -> set[int] | None:
        """Hidden figures whose changes make up for that of a private one, or None if they can't."""
        private, way = need
        tail, head = self.figures[private].ends
        start, end = (head, tail) if way > 0 else (tail, head)
        left = UNCERTAIN * self.figures[private].value
        least, changes = ROUNDING * left, {}
        while left > least:
            path = self._path(start, end, changes, private)
            if path is None:
                return None
            step = min([left, *(self.figures[k].value + changes.get(k, 0.0) for k, sign in path if sign < 0)])
            for k, sign in path:
                changes[k] = changes.get(k, 0.0) + sign * step
            left -= step
        return {k for k, change in changes.items() if change}

    def exposed(self) -> list[Figure]:
        """Private figures that can be told more closely than they should."""
        return [self.figures[k] for k, way in self.needs if self.changes_for((k, way)) is None]


def hidden_figures(figures: list[Figure]) -> set[int]:
    """The private figures and a smallest choice of others that protects them.

    At first everything is hidden, which protects all. Figures are then shown one by one, totals and large ones first,
    as long as the private ones stay protected. Showing more never protects better, so none of those that
    stay hidden could be shown in the end.
    """
    state = HiddenFigures(figures, set(range(len(figures))))
    used = {need: state.changes_for(need) for need in state.needs}
    order = sorted(range(len(figures)), key=lambda k: (SCOPES.index(figures[k].scope), -figures[k].value, str(figures[k].ends)))
    for k in order:
        if figures[k].private:
            continue
        state.hidden.discard(k)
        again = {}
        for need in [need for need, changes in used.items() if k in changes]:
            again[need] = state.changes_for(need)
            if again[need] is None:
                state.hidden.add(k)
                break
        else:
            used |= again
    return state.hidden


def with_totals(strata: list[Figure]) -> list[Figure]:
    sums = defaultdict(float)
    for figure in strata:
        for key in (("area", None, figure.mgmt_area), ("licence", figure.licence_area, None), ("all", None, None)):
            sums[key] += figure.value
    return strata + [Figure(*key, value) for key, value in sums.items()]


def _figures_of(table: pa.Table) -> list[Figure]:
    return [Figure(row.get("scope", "stratum"), row["licence_area"], row["mgmt_area"], row["value"], row["private"]) for row in table.to_pylist()]


def _release(table: pa.Table) -> pa.Table:
    """One table's strata with their totals, and what of it is hidden."""
    figures = with_totals(_figures_of(table))
    hidden = hidden_figures(figures)
    size, head = len(figures), table.slice(0, 1)
    status = ["private" if f.private else "extra" if k in hidden else "shown" for k, f in enumerate(figures)]
    columns = {name: pa.array([head[name][0].as_py()] * size, table.schema.field(name).type) for name in TABLE}
    columns |= {
        "scope": [f.scope for f in figures], "licence_area": pa.array([f.licence_area for f in figures], pa.string()),
        "mgmt_area": pa.array([f.mgmt_area for f in figures], pa.int32()), "value": pa.array([f.value for f in figures], pa.float64()), "status": status,
    }
    return pa.table(columns)


def _exposed(table: pa.Table) -> pa.Table:
    """Private figures of a finished table that are not protected."""
    state = HiddenFigures(_figures_of(table), {k for k, shown in enumerate(table["shown"].to_pylist()) if not shown})
    found = state.exposed()
    return pa.table({"licence_area": pa.array([f.licence_area for f in found], pa.string()), "mgmt_area": pa.array([f.mgmt_area for f in found], pa.int32())})


def release_figures(in_season: DataFrame, fisher: DataFrame) -> DataFrame:
    """Every figure of both unsuppressed reports and of their totals, with the status it is to be published with.

    A stratum is private if its row in either report has vessels or boat-days strictly between 0 and 3. Values are still
    those of the reports here, also of hidden figures; NULL ones count as 0.
    """
    rows = in_season.unionByName(fisher).withColumnRenamed("estimate_type", "source")
    private = rows.groupBy(*STRATUM).agg(F.max(suppression_flag()).alias("private"))
    strata = join_with_nulls(rows, private, STRATUM).select("source", *STRATUM, "private", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in CATCH_COLUMNS])
    figures = strata.unpivot(["source", *STRATUM, "private"], list(CATCH_COLUMNS), "measure", "value")
    return figures.groupBy(*TABLE).applyInArrow(_release, FIGURES)


def exposed_figures(figures: DataFrame) -> DataFrame:
    """Private strata whose figure can be told from the shown ones; none in a sound release."""
    marked = figures.withColumns({"private": F.col("status") == "private", "shown": F.col("status") == "shown"})
    return marked.groupBy(*TABLE).applyInArrow(_exposed, "licence_area string, mgmt_area int")


def published(figures: DataFrame) -> DataFrame:
    return figures.withColumn("value", F.when(F.col("status") == "shown", F.col("value")))
