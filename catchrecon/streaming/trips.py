"""Pairing phone-ins with the logbooks of the same trips while reports stream in.

A micro-batch leaves the earliest arrival of each kind of report per trip, and the latest arrival of any report, which
is the clock that deadlines are measured by. These parts can be merged in any order, so neither the order of files nor a
restart changes a trip. Parts are overwritten by batch id when a batch is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchrecon.session import fresh_dir
from catchrecon.sources.sinks import path_exists, write_table
from catchrecon.streaming.jobs import run_stream, stream_source

PHONE_IN, LOGBOOK = 9, 3
DUE_DAYS = 30
TRIP = ("lic_id", "pd_id")
PARTS = "lic_id long, pd_id long, phonein_dtt timestamp_ntz, logbook_dtt timestamp_ntz, phonein_day date, batch long"
CLOCK = "latest timestamp_ntz, batch long"


def trip_parts(reports: DataFrame) -> DataFrame:
    """The earliest usable phone-in and logbook of each trip."""
    usable = reports.where((F.col("crpt_flag") == 0) & F.col("cdsrc_cdsrc_id").isin(PHONE_IN, LOGBOOK))
    earliest = [F.min(F.when(F.col("cdsrc_cdsrc_id") == source, F.col("received_dtt"))).alias(name) for source, name in ((PHONE_IN, "phonein_dtt"), (LOGBOOK, "logbook_dtt"))]
    return usable.groupBy(F.col("lic_lic_id").alias("lic_id"), F.col("pd_pd_id").alias("pd_id")).agg(*earliest)


def merged_trips(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*TRIP).agg(F.min("phonein_dtt").alias("phonein_dtt"), F.min("logbook_dtt").alias("logbook_dtt")).where("phonein_dtt IS NOT NULL")


def with_status(trips: DataFrame, clock) -> DataFrame:
    """``paired`` or ``late`` by when the logbook came, else ``overdue`` or ``waiting`` by the clock."""
    due = F.col("phonein_dtt") + F.expr(f"INTERVAL {DUE_DAYS} DAYS")
    status = (F.when(F.col("logbook_dtt") <= due, "paired").when(F.col("logbook_dtt").isNotNull(), "late")
              .when(F.lit(clock).cast("timestamp_ntz") > due, "overdue").otherwise("waiting"))
    return trips.withColumn("status", status)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _overdue_now(spark: SparkSession, run_dir: str, batch_id: int) -> DataFrame:
    """Trips that became overdue with this batch: its own, and those whose logbook was due since the batch before.

    Only phone-ins of the days whose deadline has just passed are read, to be checked against the logbooks so far.
    """
    clocks = _read(spark, f"{run_dir}/clock", CLOCK).where(F.col("batch") <= batch_id)
    now, before = clocks.agg(F.max("latest"), F.max(F.when(F.col("batch") < batch_id, F.col("latest")))).first()
    parts = _read(spark, f"{run_dir}/trips", PARTS).where(F.col("batch") <= batch_id)
    first_day = F.date_sub(F.to_date(F.lit(before)), DUE_DAYS) if before else F.lit("0001-01-01").cast("date")
    passed = F.col("phonein_day").between(first_day, F.date_sub(F.to_date(F.lit(now)), DUE_DAYS)) if now else F.lit(False)
    touched = parts.where(passed | (F.col("batch") == batch_id)).select(*TRIP).distinct()
    overdue = with_status(merged_trips(parts.join(touched, list(TRIP), "left_semi")), now).where("status = 'overdue'")
    known = _read(spark, f"{run_dir}/overdue", "lic_id long, pd_id long, phonein_dtt timestamp_ntz, batch long").where(F.col("batch") < batch_id)
    return overdue.select(*TRIP, "phonein_dtt").join(known, list(TRIP), "left_anti")


def streaming_trip_pairing(spark: SparkSession, source_dir: str, run_dir: str | None = None, available_now: bool = True) -> DataFrame:
    """Trips with a phone-in and the state of their logbook, from the stream of catch reports.

    While the stream runs, each batch writes the trips that have become overdue to ``<run_dir>/overdue``, each trip once.
    Started again with the same ``run_dir``, it goes on after the last batch. Returns lic_id, pd_id, phonein_dtt,
    logbook_dtt and status as of the latest arrival.
    """
    run_dir = (run_dir or fresh_dir(spark, "streaming_trip_pairing")).rstrip("/")

    def sink(batch: DataFrame, batch_id: int) -> None:
        parts = trip_parts(batch).withColumn("phonein_day", F.to_date("phonein_dtt"))
        write_table(parts.sort("phonein_day", *TRIP), f"{run_dir}/trips/batch={batch_id}")  # files of other days are skipped
        write_table(batch.agg(F.max("received_dtt").alias("latest")), f"{run_dir}/clock/batch={batch_id}")
        write_table(_overdue_now(spark, run_dir, batch_id), f"{run_dir}/overdue/batch={batch_id}")

    run_stream(stream_source(spark, source_dir, "catch_report").writeStream.foreachBatch(sink), run_dir, available_now)
    clock = _read(spark, f"{run_dir}/clock", CLOCK).agg(F.max("latest")).first()[0]
    return with_status(merged_trips(_read(spark, f"{run_dir}/trips", PARTS)), clock)
