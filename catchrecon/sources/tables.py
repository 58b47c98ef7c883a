"""Reading the source relations with fixed schemas.

Each relation is read once per :class:`SourceTables`; the same DataFrame object
is handed to every operator, so Spark can reuse scans and exchanges inside one
plan. Column names are normalised to lower snake case, required columns are
checked, and every column is cast to its fixed type. Projection and filters of
the operators still reach the Parquet scan (Catalyst prunes through the casts).
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catchrecon.sources.schemas import PRIMARY_KEYS, SCHEMAS, SOURCE_TABLES


class MissingColumnsError(ValueError):
    """A source relation lacks columns the jobs need."""


def snake_case(name: str) -> str:
    """Lower-case a column name and turn every run of other characters into '_'."""
    cleaned = re.sub(r"[^0-9a-zA-Z]+", "_", name.strip()).strip("_")
    cleaned = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", cleaned)
    return cleaned.lower()


def conform(df: DataFrame, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Rename to snake case, check required columns and cast to the fixed schema."""
    schema = schema or SCHEMAS[name]
    by_norm: dict[str, str] = {}
    for col in df.columns:
        by_norm.setdefault(snake_case(col), col)
    missing = [f.name for f in schema.fields if f.name not in by_norm]
    if missing:
        raise MissingColumnsError(f"{name}: missing required columns {missing}")
    cols = []
    for field in schema.fields:
        src = df[by_norm[field.name]]
        actual = df.schema[by_norm[field.name]].dataType
        cols.append((src if actual == field.dataType else src.cast(field.dataType)).alias(field.name))
    return df.select(cols)


def source_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet``, normalising names, checking required columns
    against the files' own schema and casting to the fixed schema."""
    return conform(spark.read.parquet(source_path(base, name)), name)


def read_jdbc_source(spark: SparkSession, url: str, name: str, *, schema_name: str | None = None,
                     lower: int | None = None, upper: int | None = None,
                     num_partitions: int = 64, fetch_size: int = 50_000,
                     properties: dict | None = None) -> DataFrame:
    """Read one relation from the operational database over JDBC.

    With ``lower``/``upper`` bounds the read is split into ``num_partitions``
    parallel range queries on the relation's key column; the default schema is
    set per connection with ``sessionInitStatement``.
    """
    reader = (spark.read.format("jdbc").option("url", url)
              .option("dbtable", f"{schema_name}.{name}" if schema_name else name)
              .option("fetchsize", str(fetch_size)))
    if schema_name:
        reader = reader.option("sessionInitStatement",
                               f"ALTER SESSION SET CURRENT_SCHEMA = {schema_name}")
    if lower is not None and upper is not None:
        reader = (reader.option("partitionColumn", PRIMARY_KEYS[name])
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(num_partitions)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return conform(reader.load(), name)


class SourceTables:
    """Lazily loaded, memoised source relations of one source folder.

    ``SourceTables.from_frames`` wraps DataFrames built elsewhere (tests,
    JDBC extracts, streams) so every operator can run on them unchanged.
    """

    def __init__(self, spark: SparkSession, base: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base = base
        self._frames: dict[str, DataFrame] = {}
        self._memo: dict = {}
        for name, df in (frames or {}).items():
            self._frames[name] = conform(df, name)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "SourceTables":
        return cls(spark, None, frames)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.base is None:
                raise KeyError(f"no source relation {name!r}")
            self._frames[name] = read_source(self.spark, self.base, name)
        return self._frames[name]

    def memo(self, key, build):
        """Build a derived frame once per source set, so every operator that needs
        it shares one plan object (and Spark can reuse its exchanges)."""
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def replace(self, **frames: DataFrame) -> "SourceTables":
        """A copy with some relations swapped (e.g. a streamed catch_line)."""
        clone = SourceTables(self.spark, self.base)
        clone._frames = dict(self._frames)
        for name, df in frames.items():
            clone._frames[name] = df
        return clone

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    def names(self) -> Iterable[str]:
        return SOURCE_TABLES


def memoised(fn):
    """Memoise ``fn(t, params)`` on the source set ``t`` (one plan object per params)."""
    import functools

    @functools.wraps(fn)
    def wrapper(t, params, *args, **kwargs):
        if args or kwargs:
            return fn(t, params, *args, **kwargs)
        return t.memo((fn.__module__, fn.__name__, params), lambda: fn(t, params))
    return wrapper
