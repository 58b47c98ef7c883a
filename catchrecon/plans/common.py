"""Opening a folder of sources for a job."""

from __future__ import annotations

from pyspark.sql import SparkSession

from catchrecon.session import own_session
from catchrecon.sources.tables import SourceTables

# SQL settings the jobs plan with, in a session of their own. Constraint propagation is off: the
# report plans carry many derived predicates over the same columns, and
# inferring constraints from them costs far more planning time than the few
# filters it could add (every filter the jobs need is written explicitly).
JOB_SQL_CONF = {
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def open_sources(spark: SparkSession, source_dir: str) -> SourceTables:
    return SourceTables(own_session(spark, JOB_SQL_CONF), source_dir)
