"""Report parameters.

The report window is given as ``MM/dd/yyyy HH:mm`` text (seconds optional), as
the managers type it; both ends are cut to whole days. Fishery and area lists
are comma-separated id lists.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, replace

_WINDOW_FORMATS = ("%m/%d/%Y %H:%M", "%m/%d/%Y %H:%M:%S")


def parse_window_day(text: str) -> _dt.date:
    """Parse ``MM/dd/yyyy HH:mm[:ss]`` and cut it to the day."""
    value = text.strip()
    for fmt in _WINDOW_FORMATS:
        try:
            return _dt.datetime.strptime(value, fmt).date()
        except ValueError:
            continue
    raise ValueError(f"window bound {text!r} is not MM/dd/yyyy HH:mm[:ss]")


@dataclass(frozen=True)
class ReportParams:
    """Parameters shared by both reports.

    start, end      report window (period start day, inclusive on both ends)
    fishery_list    comma-separated fishery ids
    area_list       comma-separated management area numbers; None = all
    privacy         suppress catch of strata with fewer than 3 vessels/boat-days
    estimate_type   1 in-season, 2 post-season managers' records
    grain           'year', 'month' or 'day' temporal stratum of the in-season report
    """

    start: str = "04/01/2020 00:00"
    end: str = "03/31/2024 23:59"
    fishery_list: str | None = "5,6,7"
    area_list: str | None = None
    privacy: bool = True
    estimate_type: int = 1
    grain: str = "year"

    @property
    def start_day(self) -> _dt.date:
        return parse_window_day(self.start)

    @property
    def end_day(self) -> _dt.date:
        return parse_window_day(self.end)

    def with_(self, **changes) -> "ReportParams":
        return replace(self, **changes)


DEFAULT_PARAMS = ReportParams()
