"""Intermediate tables in the cluster's shared checkpoint folder.

A job that reads an expensive intermediate more than once, or that numbers rows, writes
it here first: lost executors then read the written rows again instead of making new ones.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from catchrecon.session import checkpoint_dir

#: Folders that this process has written here and not deleted, by table while it is held.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_WRITTEN: list[str] = []


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new Parquet folder of the shared checkpoint folder and read it back."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/stage-{uuid.uuid4().hex}"
    _WRITTEN.append(path)
    df.write.parquet(path)
    written = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[written] = path
    return written


def _delete(spark: SparkSession, paths: list[str]) -> None:
    context = spark.sparkContext
    for path in paths:
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
        _WRITTEN.remove(path)


def discard(staged: DataFrame) -> None:
    """Delete the folder of a table that :func:`stage` returned, once nothing reads it any more; other tables stay."""
    if path := _FOLDERS.pop(staged, None):
        _delete(staged.sparkSession, [path])


def stage_alone(build: Callable[[], DataFrame]) -> DataFrame:
    """Write what ``build`` returns, then delete whatever else was staged on the way to it."""
    before = len(_WRITTEN)
    written = stage(build())
    _delete(written.sparkSession, _WRITTEN[before:-1])
    return written
