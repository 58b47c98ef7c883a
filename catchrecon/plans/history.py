"""Keeping every past state of the fisher-reported estimate.

A store holds, for each run, the sums of all arrivals so far and the history made from them. A later run reads only the
reports received since the month in which the last one ended; states of earlier months stay as they were quoted.
A run counts once its line in ``commits`` is written, so one that was stopped is simply done again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from catchrecon.operators.history import estimate_states, month_of, monthly_arrivals
from catchrecon.params import DEFAULT_PARAMS, ReportParams
from catchrecon.plans.common import open_sources
from catchrecon.session import fresh_dir
from catchrecon.sources.sinks import path_exists, read_table, write_table


def last_run(spark: SparkSession, store_dir: str) -> Row | None:
    """The last finished run: its folder and the month in which its latest report arrived."""
    if not path_exists(spark, f"{store_dir}/commits"):
        return None
    return spark.read.parquet(f"{store_dir}/commits").orderBy(F.desc("number")).first()


def estimate_history(spark: SparkSession, source_dir: str, params: ReportParams = DEFAULT_PARAMS, store_dir: str | None = None) -> DataFrame:
    """The estimate as it stood at each month start, one row per stratum and stretch without change.

    ``store_dir`` continues the history of earlier runs there; it must have been built with the same ``params``.
    """
    store_dir = (store_dir or fresh_dir(spark, "estimate_history")).rstrip("/")
    t, last = open_sources(spark, source_dir), last_run(spark, store_dir)
    month = t.catch_report.agg(month_of(F.max("received_dtt"))).first()[0]
    if last is None:
        arrivals = monthly_arrivals(t, params)
    else:
        recent = t.catch_report.where(F.col("received_dtt") >= F.lit(last.month).cast("timestamp_ntz"))
        earlier = read_table(spark, f"{store_dir}/{last.run}/arrivals").where(F.col("known_from") <= F.lit(last.month).cast("timestamp_ntz"))
        arrivals = earlier.unionByName(monthly_arrivals(t.replace(catch_report=recent), params))
    run = uuid.uuid4().hex
    write_table(arrivals, f"{store_dir}/{run}/arrivals")
    write_table(estimate_states(read_table(spark, f"{store_dir}/{run}/arrivals")), f"{store_dir}/{run}/history")
    if month is not None:
        commit = [(last.number + 1 if last else 1, run, month)]
        spark.createDataFrame(commit, "number int, run string, month date").write.mode("append").parquet(f"{store_dir}/commits")
    return read_table(spark, f"{store_dir}/{run}/history")
