"""Contiguous shards of nearly equal bytes, cut along global prefix sums of document sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catchrecon.llm.staging import stage

#: monotonically_increasing_id() keeps the partition above these bits and the row's place in it below.
PLACE_BITS = 33

#: Bytes that a document takes besides its text.
OVERHEAD = 16


def document_size(text: str = "text"):
    """Bytes of the UTF-8 text (null: none) plus the fixed overhead of a document."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + OVERHEAD


def balanced_shards(docs: DataFrame, shards: int, size) -> DataFrame:
    """Add ``shard`` and ``slot``: the documents, in their given order, cut into ``shards`` runs of equal bytes.

    ``size`` is a column or column name of non-negative bytes (null: 0). Bytes are summed per
    partition, the sums of all partitions are added up in order, and a document goes to the
    shard in which its middle byte lies, so a shard's bytes differ from the target by at most one
    document's size. ``slot`` counts the documents of a shard from 0. Repeated rows are
    documents of their own. A document larger than the target may leave its neighbours empty; an
    empty table gives an empty one. Existing columns named shard or slot are replaced.

    The rows are written once with their place, so every pass sees the same order.
    """
    size = docs[size] if isinstance(size, str) else size
    numbered = stage(
        docs.select(F.struct("*").alias("own"), F.coalesce(size.cast("long"), F.lit(0)).alias("_size"), F.monotonically_increasing_id().alias("_row"))
    ).withColumn("_part", F.shiftright("_row", PLACE_BITS))
    totals = numbered.groupBy("_part").agg(F.sum("_size").alias("bytes"), F.count("*").alias("rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the input: a few dozen bytes for each file block.
    starts = F.broadcast(
        totals.select(
            "_part",
            F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("_bytes_before"),
            F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_rows_before"),
            F.sum("bytes").over(Window.partitionBy()).alias("_total"),
        )
    )
    within = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("_bytes_before") + F.sum("_size").over(within) - F.col("_size") / 2
    cuts = (
        numbered.select("_part", "_row", "_size")
        .join(starts, "_part")
        .select("_row", F.least(F.floor(middle * shards / F.greatest("_total", F.lit(1))), F.lit(shards - 1)).cast("int").alias("shard"),
                (F.col("_rows_before") + _place()).alias("first"))
        .groupBy("shard")
        .agg(F.min("_row").alias("_row"), F.min("first").alias("first"))
        .orderBy("shard")
        .collect()  # at most one row per shard
    )
    if not cuts:
        return docs.withColumn("shard", F.lit(0)).withColumn("slot", F.lit(0).cast("long"))
    table = F.array(*[F.struct(F.lit(c["_row"]).alias("row"), F.lit(c["shard"]).alias("shard"), F.lit(c["first"]).alias("first")) for c in cuts])
    return (
        numbered.join(starts, "_part")
        .withColumn("_cut", F.element_at(F.filter(table, lambda c: c["row"] <= F.col("_row")), -1))
        .withColumn("shard", F.col("_cut.shard"))
        .withColumn("slot", F.col("_rows_before") + _place() - F.col("_cut.first"))
        .select(*[F.col("own")[c].alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")], "shard", "slot")
    )


def _place():
    return F.col("_row").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document of ``documents`` lies when they are written as 40 shards of equal bytes.

    Returns doc_id, size, text_crc32, law ('bytes': sizes are near equal), shard, slot and
    grown_shard (null: with one more shard, all cuts move).
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    rows = docs.select("doc_id", document_size().alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return balanced_shards(rows, 40, "size").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
