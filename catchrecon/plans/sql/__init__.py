"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

Each ``<query>.sql`` file computes the named query over the raw source
tables registered as views under their own names; tests compare the Spark
job with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return out
