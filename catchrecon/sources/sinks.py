"""Writing results: lake tables, single sorted CSV files, completion markers.

Writes use ``overwrite`` so a rerun replaces a partial or older output, and a
stage counts as done only when Spark's ``_SUCCESS`` marker exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def file_states(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, size and change time of every file under ``path``, sorted; none if it doesn't exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    found, files = [], fs.listFiles(p, True)
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return sorted(found)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a table was fully written (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a Parquet table, replacing what was there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_sorted_csv(df: DataFrame, path: str, order) -> str:
    """Write a bounded (report-sized) result as ONE CSV file with a header, sorted.

    All rows go to one partition and are sorted there, so the single part file
    holds the rows in ``order``.
    """
    (df.repartition(1).sortWithinPartitions(*order)
     .write.mode("overwrite").option("header", "true").csv(path))
    return path


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
