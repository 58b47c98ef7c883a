"""Whitening embeddings: covariances from exact variances of dimensions and of their pairwise sums.

Components become whole numbers on a fixed grid, so their squares can be summed without any rounding, in any
order. The variance of a sum of two dimensions exceeds the sum of their variances by twice their covariance;
one pass over the distinct vectors adds up the squares behind all of these variances, and only those totals, one
for each pair of dimensions, reach the driver. The eigenvectors of the covariance matrix then
turn vectors into uncorrelated components of variance 1.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchrecon.llm.columns import unused_name
from catchrecon.llm.staging import stage

#: Grid steps in a distance of 1, and what is added to each grid number.
GRID, OFFSET = 64, 1_000_000
#: Components with a smaller share of the variance than this are rounding errors and can't be whitened.
LEAST_SHARE = 1e-12
COMPONENTS = 16
#: Whole numbers up to this size can be squared and summed over a batch in 64 bits.
SMALL = 1 << 23


def _matrix(column: pa.Array) -> np.ndarray:
    """Whole vectors of a batch, as Python's own whole numbers where 64 bits might not hold their squares."""
    values = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return values if np.abs(values - OFFSET).max(initial=0) < SMALL else values.astype(object)


def _totals(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """What ``measure`` makes of a batch of vectors, added up over all of them."""
    arrow = pa.float64() if kind == "double" else pa.decimal128(38, 0)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: np.ndarray | int = 0
        for batch in batches:
            if batch.num_rows:
                found = measure(_matrix(batch.column(0)))
                total = total + (found if kind == "double" else found.astype(object))
        if not isinstance(total, int):
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(total)), "value": pa.array(total.tolist(), arrow)})

    rows = vectors.select("x").mapInArrow(partial, f"place long, value {kind}").groupBy("place").agg(F.sum("value")).orderBy("place")
    return [float(row[1]) if kind == "double" else int(row[1]) for row in rows.collect()]


@dataclass
class Whitening:
    """Mean and components of ``count`` distinct grid vectors.

    ``sums`` has each dimension's total, ``axes`` a unit eigenvector of the covariance in each column, by falling
    ``variances``, and ``shares`` what part of the whole variance each explains. ``identity_error`` is the largest
    entry by which the covariance of the whitened vectors differs from the identity.
    """

    count: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    shares: np.ndarray
    identity_error: float = 0.0

    def _centred(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Vectors less the nearest whole numbers to the mean, and what is left of the mean, times ``count``."""
        centre = [_nearest(total, self.count) for total in self.sums]
        return x - np.array(centre), np.array([total - self.count * c for total, c in zip(self.sums, centre, strict=True)])

    def whiten(self, x: np.ndarray) -> np.ndarray:
        near, left = self._centred(x)
        return (near.astype(float) - left / self.count) @ self.axes / np.sqrt(self.variances)

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """The squared length of ``count`` * x - ``sums``, exactly; None beyond 64 bits."""
        near, left = self._centred(x)
        n, rest = self.count, sum(int(value) ** 2 for value in left)
        found = (n * n * int(square) - 2 * n * int(across) + rest for square, across in zip((near**2).sum(axis=1), near @ left, strict=True))
        return [value if value < 1 << 63 else None for value in found]

    def apply(self, column: pa.Array) -> pa.Array:
        x = _matrix(column)
        whitened = self.whiten(x) if len(x) else np.empty((0, len(self.variances)))
        places = np.arange(0, whitened.size + 1, len(self.variances), dtype=np.int32)
        return pa.StructArray.from_arrays(
            [pa.array(self.deviation(x) if len(x) else [], pa.int64()), pa.ListArray.from_arrays(places, pa.array(whitened.ravel()))],
            ["deviation", "whitened"],
        )


def _nearest(total: int, count: int) -> int:
    return (2 * total + count) // (2 * count)


def grid_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Add ``x``, the vector on the grid; rows whose vector is null or holds null or non-finite components are left out.

    So are vectors whose length isn't the most common one. A column named x is replaced.
    """
    finite = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = vectors.where(finite & (F.size(column) > 0))
    common = whole.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), "size").first()
    steps = F.transform(column, lambda c: F.floor(c.cast("double") * GRID) + OFFSET)
    return whole.where(F.size(column) == (common["size"] if common else 0)).withColumn("x", steps)


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on each distinct vector of the column ``x`` once; None without vectors that differ.

    Squares are taken of centred values: the nearest whole number to the mean is subtracted beforehand, and the
    exact effect of the fraction that remains afterwards.
    """
    distinct = stage(vectors.select("x").distinct())
    found = _totals(distinct, lambda x: np.append(x.sum(axis=0), len(x)), "decimal(38,0)")
    if not found:
        return None
    *sums, count = found
    size, centre = len(sums), [_nearest(total, count) for total in sums]

    def squares(x: np.ndarray) -> np.ndarray:
        near = x - np.array(centre)
        pairs = [((near[:, k + 1 :] + near[:, k : k + 1]) ** 2).sum(axis=0) for k in range(size - 1)]
        return np.concatenate([(near**2).sum(axis=0), *pairs])

    total = iter(_totals(distinct, squares, "decimal(38,0)"))
    left = [s - count * c for s, c in zip(sums, centre, strict=True)]

    def variance(rest: int) -> Fraction:
        return Fraction(count * next(total) - rest**2, count**2)

    own = [variance(rest) for rest in left]
    covariance = np.diag([float(v) for v in own])
    for a in range(size):
        for b in range(a + 1, size):
            covariance[a, b] = covariance[b, a] = float((variance(left[a] + left[b]) - own[a] - own[b]) / 2)
    variances, axes = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    shares = variances[order] / max(float(sum(own)), 1e-300)
    order, shares = order[shares > LEAST_SHARE], shares[shares > LEAST_SHARE]
    if not len(order):
        return None
    model = Whitening(count, sums, axes[:, order], variances[order], shares)

    def products(x: np.ndarray) -> np.ndarray:
        whitened = model.whiten(x)
        return (whitened.T @ whitened).ravel()

    whitened = np.array(_totals(distinct, products, "double")).reshape(len(order), -1) / count
    model.identity_error = float(np.abs(whitened - np.eye(len(order))).max())
    return model


def whiten_vectors(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Add ``whitening`` to each row of :func:`grid_vectors`: the vector's deviation from the mean and whitened components."""
    name = unused_name(vectors, "_found")
    found = F.arrow_udf(model.apply, "deviation long, whitened array<double>").asNondeterministic()("x")  # computed once for both fields
    return vectors.withColumn(name, found).withColumn("whitening", F.col(name)).drop(name)


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first 16 whitened components of each of ``embeddings``, one row for each, with how far the fit holds.

    Components without variance aren't listed, so a table of equal vectors gives no rows.
    """
    vectors = grid_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet").select("vec_id", "embedding"))
    model = fit_whitening(vectors)
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], columns)
    shares = F.array(*[F.lit(float(share)) for share in model.shares])
    return (
        whiten_vectors(vectors.select("vec_id", "x"), model)
        .select("vec_id", "whitening.deviation", F.posexplode("whitening.whitened").alias("place", "whitened"))
        .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
                shares[F.col("place")].alias("explained"), F.lit(model.identity_error).alias("identity_error"))
    )
