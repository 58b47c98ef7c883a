"""Species codes and the 12 catch columns shared by both reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Salmon species codes of the source system, in report column order.
SPECIES_CODES: tuple[tuple[str, str], ...] = (
    ("sockeye", "118"),
    ("coho", "115"),
    ("pink", "108"),
    ("chum", "112"),
    ("chinook", "124"),
    ("steelhead", "128"),
)
SPECIES_NAMES: tuple[str, ...] = tuple(name for name, _ in SPECIES_CODES)
SALMON_CODES: tuple[str, ...] = tuple(code for _, code in SPECIES_CODES)

# Disposition suffixes: kept (released flag / disposition 0) and released (1).
DISPOSITIONS: tuple[tuple[str, int, str], ...] = (("kept", 0, "Kept"), ("reld", 1, "Released"))

CATCH_COLUMNS: tuple[str, ...] = tuple(
    f"{name}_{suffix}" for name in SPECIES_NAMES for suffix, _, _ in DISPOSITIONS)
MEASURE_COLUMNS: tuple[str, ...] = ("vessel_count", "boat_days") + CATCH_COLUMNS

REPORT_COLUMNS: tuple[str, ...] = (
    ("fishery", "estimate_type", "licence_area", "calendar_year", "mgmt_area")
    + MEASURE_COLUMNS + ("notes",))


def catch_sums(species_col: str, disposition_col: str, qty_col: str,
               extra: str | None = None, default_zero: bool = False) -> list[Column]:
    """The 12 conditional sums in one aggregation pass.

    Codes compare exactly (a code with blanks counts nowhere); ``extra`` is an
    additional SQL condition. Without ``default_zero`` a column with no
    matching row is NULL. Each sum is one SQL expression, so building the
    plan costs one call per column.
    """
    out = []
    for name, code in SPECIES_CODES:
        for suffix, disp, _ in DISPOSITIONS:
            cond = f"{species_col} = '{code}' AND {disposition_col} = {disp}"
            if extra:
                cond = f"{cond} AND ({extra})"
            agg = f"sum(CASE WHEN {cond} THEN {qty_col} END)"
            if default_zero:
                agg = f"coalesce({agg}, 0D)"
            out.append(F.expr(f"{agg} AS {name}_{suffix}"))
    return out


def resum(cols=CATCH_COLUMNS, weight: str | None = None) -> list[Column]:
    """Sum already pivoted catch columns again (optionally times a weight column)."""
    return [F.expr(f"sum({c}{' * ' + weight if weight else ''}) AS {c}") for c in cols]


def zero_filled(cols=CATCH_COLUMNS) -> list[Column]:
    return [F.expr(f"coalesce({c}, 0D) AS {c}") for c in cols]
