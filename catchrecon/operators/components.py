"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchrecon.session import materialise

#: Nodes that a task connects before it sends their links on.
MOST_NODES = 500_000


def _connect_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from each node to the lowest one that the task's links connect it with."""
    above: dict[int, int] = {}

    def lowest(node: int) -> int:
        low = node
        while (up := above.get(low, low)) != low:
            low = up
        while (up := above.get(node, node)) != low:
            above[node], node = low, up
        return low

    def links() -> pa.RecordBatch:
        found = [(node, lowest(node)) for node in above]
        return pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            a, b = lowest(a), lowest(b)
            if a != b:
                above[max(a, b)] = min(a, b)
        if len(above) >= MOST_NODES:
            yield links()
            above.clear()
    yield links()


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    """Each link (a, b) with the lowest node among a and its neighbours, as ``low``."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    return links.join(lowest, "a").withColumn("low", F.least("a", "low"))


def _all_stars(links: DataFrame) -> bool:
    """Whether every node either has one link down, or only links from above."""
    ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("down")), F.struct(F.col("b").alias("node"), F.lit(0).alias("down")))).alias("end"))
    return ends.groupBy("end.node").agg(F.sum("end.down").alias("down"), F.count("*").alias("links")).where("down > 0 AND links > 1").isEmpty()


def connected_components(links: DataFrame, keep: Callable[[DataFrame], DataFrame] = materialise) -> DataFrame:
    """Label every linked node with the lowest node that it reaches.

    ``links`` has long columns ``a`` and ``b``; direction, repeats and self-links don't
    matter, and links with a null end are left out. Returns ``node`` and ``component``
    for each node that has a link to another one; no links give an empty table. ``keep`` stores the links
    after each pass where all executors can read them.

    Each task first connects what its own links connect. Each pass then hangs every node's higher neighbours, then its
    lower ones, on the lowest node around it, until all components are stars. Only sums per node and links move;
    no component is gathered in one task.
    """
    links = keep(links.where("a <> b").select("a", "b").mapInArrow(_connect_task, "a long, b long").distinct())
    while not _all_stars(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        higher = _lowest_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lower = _lowest_neighbour(higher)
        links = keep(
            lower.select("a", F.col("low").alias("b"))
            .unionByName(lower.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")))
            .distinct()
        )
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
