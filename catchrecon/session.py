"""Spark session helpers: building a session and locating shared folders."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.catchrecon.output.dir"


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "catchrecon", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    ``master`` and ``shuffle_partitions`` are left to the cluster (spark-submit,
    defaults file) unless given, as in local tests: on a cluster the initial
    shuffle partition count should be sized to the input (about one per
    128-256 MB shuffled) and AQE coalesces what turns out small. AQE stays on
    so skewed join partitions are split at run time; Spark removes the
    checkpoints of intermediates once they are no longer referenced; the UI is
    off (no server).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = (
        builder
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.constraintPropagation.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). When
    neither is set, a session on one machine gets a private folder; on a cluster
    each machine would see its own, so that is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("spark.checkpoint.dir must name a folder that all machines of the cluster share")
        configured = tempfile.mkdtemp(prefix="catchrecon-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Used where one job reads an expensive intermediate from several branches
    whose plans differ after pruning (so no exchange is reused): the source
    tables are scanned once, the lineage is cut, and a lost executor re-reads
    the checkpoint instead of recomputing it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_dir(spark: SparkSession, name: str) -> str:
    """Folder for a job's written tables.

    ``spark.catchrecon.output.dir`` names the lake root; when unset the outputs go
    next to the checkpoints, which the cluster shares as well.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = checkpoint_dir(spark).rstrip("/") + "/catchrecon-output"
    return root.rstrip("/") + "/" + name


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the output root (one per run)."""
    return output_dir(spark, f"{name}/{uuid.uuid4().hex}")


def own_session(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """A session of the same application with the caller's settings and ``settings``
    on top; the caller's own session stays as it is."""
    own = spark.newSession()
    for key, value in {**spark.conf.getAll, **settings}.items():
        if own.conf.isModifiable(key):
            own.conf.set(key, value)
    return own
