"""Nearest neighbours by inner product from randomly rotated one-bit codes.

A vector is rotated at random and keeps the signs of its components, packed into bits, its length, and its
alignment: the inner product of the rotated direction with the direction of its signs. From these
the inner product with a query is estimated without bias, within an error bound that holds for almost
all pairs. A task compares a block of queries with a block of vectors on the codes; only vectors
whose bound reaches the best exact scores found so far are measured on the original components.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catchrecon.llm.staging import stage

#: Standard errors in the bound of an estimate.
BOUND = 2.5
#: Queries and vectors that meet in one task.
QUERY_BLOCK, VECTOR_BLOCK = 4096, 8192
#: Queries estimated at a time within a task.
STEP = 128


@functools.cache
def rotation(size: int) -> np.ndarray:
    """A random rotation, the same in every process; ``size`` is a multiple of 8."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def _matrix(vectors: pa.Array) -> np.ndarray:
    return np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)


def _rotated(vectors: np.ndarray) -> np.ndarray:
    """Rotated vectors, filled up with zeros to a multiple of 8 components beforehand."""
    size = -(-vectors.shape[1] // 8) * 8
    return np.pad(vectors, ((0, 0), (0, size - vectors.shape[1]))) @ rotation(size)


def encode(vectors: pa.Array) -> pa.Array:
    """Each vector's sign bits, length and alignment."""
    if not len(vectors):
        return pa.array([], pa.struct([("bits", pa.binary()), ("length", pa.float64()), ("alignment", pa.float64())]))
    rotated = _rotated(_matrix(vectors))
    length = np.linalg.norm(rotated, axis=1)
    alignment = np.abs(rotated).sum(axis=1) / length / math.sqrt(rotated.shape[1])
    bits = [row.tobytes() for row in np.packbits(rotated > 0, axis=1)]
    return pa.StructArray.from_arrays([pa.array(bits, pa.binary()), pa.array(length), pa.array(alignment)], ["bits", "length", "alignment"])


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products along the last axis, summed in the order of the components."""
    total = np.zeros(vectors.shape[:-1])
    for k in range(vectors.shape[-1]):
        total += queries[..., k] * vectors[..., k]
    return total


def _best(query: np.ndarray, vectors: np.ndarray, slack: float, count: int) -> np.ndarray:
    """Places of the vectors that may be among the ``count`` best, by products that are off by less than ``slack``."""
    if len(vectors) <= count:
        return np.arange(len(vectors))
    products = vectors @ query
    return np.flatnonzero(~(products < np.partition(products, -count)[-count] - slack))


def _search(count: int):
    """The ``count`` best vectors of a block for each of its queries."""

    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        asks = table["query"].to_numpy(zero_copy_only=False)
        ids, vectors = table["vec_id"].to_numpy(), _matrix(table["embedding"].combine_chunks())
        query_ids, queries = ids[asks], vectors[asks]
        known = table.filter(pa.array(~asks)).combine_chunks()
        ids, vectors = ids[~asks], vectors[~asks]
        found: list[tuple[np.ndarray, ...]] = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(ids) and len(query_ids):
            codes = np.frombuffer(b"".join(known["bits"].to_pylist()), np.uint8).reshape(len(ids), -1)
            length, alignment = known["length"].to_numpy(), known["alignment"].to_numpy()
            size = codes.shape[1] * 8
            signs = np.where(np.unpackbits(codes, axis=1), np.float32(1), np.float32(-1))
            scale = (length / alignment / math.sqrt(size)).astype(np.float32)
            spread = BOUND * length * np.sqrt(np.maximum(1 - alignment**2, 0)) / alignment / math.sqrt(size - 1)
        for at in range(0, len(query_ids) if len(ids) else 0, STEP):
            part, part_ids = queries[at : at + STEP], query_ids[at : at + STEP]
            estimate = _rotated(part).astype(np.float32) @ signs.T
            estimate *= scale
            estimate[part_ids[:, None] == ids] = -np.inf
            sizes = np.linalg.norm(part, axis=1)
            slacks = 4 * size * np.finfo(np.float64).eps * sizes * length.max()
            others = ~np.isneginf(estimate)
            first = np.argpartition(-estimate, min(2 * count, len(ids) - 1))[:, : 2 * count]
            exact = np.where(np.take_along_axis(others, first, 1), _scores(part[:, None], vectors[first]), -np.inf)
            reached = np.sort(exact)[:, -count] if first.shape[1] >= count else np.full(len(part), -np.inf)
            for q, row in enumerate(estimate):
                near = row + spread * sizes[q] >= reached[q]
                near[first[q]] = True
                near = np.flatnonzero(near & others[q])
                near = near[_best(part[q], vectors[near], slacks[q], count)]
                exact = _scores(part[q], vectors[near])
                best = np.lexsort((ids[near], -exact))[:count]
                found.append((np.full(len(best), part_ids[q]), ids[near][best], exact[best]))
        return pa.table({name: np.concatenate([f[k] for f in found]) for k, name in enumerate(("query_id", "vec_id", "score"))})

    return search


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 20) -> DataFrame:
    """The ``count`` vectors with the largest inner product with each query, other than the query itself.

    ``vectors`` and ``queries`` have vec_id and embedding. Vectors that are null, zero, without id, or
    hold null or non-finite components take no part, nor do those whose length isn't the most common one.
    Of several vectors with one vec_id, the lowest counts. Returns query_id, rank (from 1; ties go to
    the smaller vec_id), vec_id and score, in double precision on the original components; a query with
    fewer candidates has fewer rows.
    """
    usable = (
        F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )

    def clean(rows: DataFrame) -> DataFrame:
        return rows.where(usable).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("embedding"))

    known = clean(vectors.select("vec_id", "embedding"))
    common = known.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = common["size"] if common else 0
    code = F.arrow_udf(encode, "bits binary, length double, alignment double")
    index = stage(known.where(F.size("embedding") == size).withColumn("code", code("embedding")).select("vec_id", "embedding", "code.*"))
    asked = stage(clean(queries.select("vec_id", "embedding")).where(F.size("embedding") == size))
    vector_blocks, query_blocks = -(-index.count() // VECTOR_BLOCK) or 1, -(-asked.count() // QUERY_BLOCK) or 1

    def block(blocks: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")

    def every(blocks: int):
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    meeting = index.withColumn("query", F.lit(False)).withColumn("vectors", block(vector_blocks)).withColumn("queries", every(query_blocks)).unionByName(
        asked.withColumn("query", F.lit(True)).withColumn("queries", block(query_blocks)).withColumn("vectors", every(vector_blocks)), allowMissingColumns=True
    )
    best = meeting.groupBy("vectors", "queries").applyInArrow(_search(count), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest of all ``embeddings`` for each one whose vec_id is divisible by 20."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
