"""Privacy suppression, completeness notes and the empty-stratum rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchrecon.functions.species import CATCH_COLUMNS, MEASURE_COLUMNS

INCOMPLETE_NOTE = "Some estimates are incomplete."
PRIVACY_NOTE = "Catch figures omitted due to privacy restrictions."
PRIVACY_MIN = 3


def small_count(col: str, k: int = PRIVACY_MIN) -> Column:
    """Strictly between 0 and k, NULL counted as 0 (fractional values count)."""
    v = F.coalesce(F.col(col), F.lit(0))
    return (v > 0) & (v < k)


def suppression_flag(vessels: str = "vessel_count", boat_days: str = "boat_days",
                     k: int = PRIVACY_MIN) -> Column:
    return small_count(vessels, k) | small_count(boat_days, k)


def suppress(df: DataFrame, flag: Column, cols=CATCH_COLUMNS) -> DataFrame:
    """NULL the catch columns where ``flag`` holds, in one projection."""
    return df.withColumns({c: F.when(flag, F.lit(None).cast("double")).otherwise(F.col(c))
                           for c in cols})


def notes_text(incomplete: Column, suppressed: Column) -> Column:
    """'incomplete' text, then the privacy text, two spaces between; NULL if neither."""
    return (F.when(incomplete & suppressed, F.lit(INCOMPLETE_NOTE + "  " + PRIVACY_NOTE))
            .when(incomplete, F.lit(INCOMPLETE_NOTE))
            .when(suppressed, F.lit(PRIVACY_NOTE)))


def has_any_measure(cols=MEASURE_COLUMNS) -> Column:
    """Some measure is non-zero; NULL measures never keep a stratum."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(F.col(c) != 0, F.lit(False))
    return cond
