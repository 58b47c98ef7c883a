"""Exact duplicates, found in an index of live text digests behind a cuckoo filter.

The index is cut into buckets of bounded size by digest. A bucket keeps its live digests and, in front of
them, a cuckoo filter: a short fingerprint of each digest in one of two nests. A digest whose fingerprint is in
neither nest is new; a hit is verified against the bucket's stored digests. When no free seat is left, the nests are
laid out anew, twice as many, from the stored digests.

Copies are merged twice by the same index: first within each task that reads documents, so that a text which fills a
third of the table sends on one entry for each task, then within the bucket of the digest.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchrecon.llm.rows import join_groups
from catchrecon.llm.staging import stage

#: Fingerprints that a nest holds, and how many of them may be moved on to make room for one.
SEATS, MOVES = 4, 200
#: Digests in one bucket, about; also the most that a task merges before it sends them on.
BUCKET_DIGESTS = 200_000

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
STORED, WITHDRAWN, ADDED = range(3)
_ENTRIES = "digest binary, doc_id long, copies long"


class DigestIndex:
    """Live digests with their largest doc_id and number of copies."""

    def __init__(self, nests: int = 256) -> None:
        self.digests: list[bytes | None] = []
        self.doc_ids: list[int | None] = []
        self.copies: list[int] = []
        self._lay_out(nests)

    def _lay_out(self, nests: int) -> None:
        """Seat the fingerprints of all stored digests in ``nests`` nests, or in as many more as they need."""
        while True:
            self.last = nests - 1  # nests are a power of two
            self.prints, self.rows = array("H", bytes(2 * SEATS * nests)), array("i", bytes(4 * SEATS * nests))
            if all(self._seat(digest, row) for row, digest in enumerate(self.digests) if digest is not None):
                return
            nests *= 2

    def _places(self, digest: bytes) -> tuple[int, int]:
        """A digest's fingerprint, never 0, and its first nest."""
        number = int.from_bytes(digest[:8], "big")
        return (number & 0xFFFF) or 1, (number >> 16) & self.last

    def _other(self, nest: int, fingerprint: int) -> int:
        return nest ^ (fingerprint * 0x5BD1E995 & self.last)

    def _seat(self, digest: bytes, row: int) -> bool:
        fingerprint, nest = self._places(digest)
        for move in range(MOVES):
            for place in (nest, self._other(nest, fingerprint)):
                for seat in range(SEATS * place, SEATS * place + SEATS):
                    if not self.prints[seat]:
                        self.prints[seat], self.rows[seat] = fingerprint, row
                        return True
            seat = SEATS * place + move % SEATS
            fingerprint, self.prints[seat] = self.prints[seat], fingerprint
            row, self.rows[seat] = self.rows[seat], row
            nest = self._other(place, fingerprint)
        return False

    def _find(self, digest: bytes) -> int | None:
        """The seat of a live digest."""
        fingerprint, nest = self._places(digest)
        for place in (nest, self._other(nest, fingerprint)):
            for seat in range(SEATS * place, SEATS * place + SEATS):
                if self.prints[seat] == fingerprint and self.digests[self.rows[seat]] == digest:
                    return seat
        return None

    def add(self, digest: bytes, doc_id: int | None, copies: int = 1) -> None:
        seat = self._find(digest)
        if seat is None:
            self.digests.append(digest)
            self.doc_ids.append(doc_id)
            self.copies.append(copies)
            if not self._seat(digest, len(self.digests) - 1):
                self._lay_out(2 * (self.last + 1))
            return
        row = self.rows[seat]
        self.copies[row] += copies
        if doc_id is not None and (self.doc_ids[row] is None or doc_id > self.doc_ids[row]):
            self.doc_ids[row] = doc_id

    def remove(self, digest: bytes) -> None:
        """Forget a digest with all its copies; one that isn't live changes nothing."""
        seat = self._find(digest)
        if seat is not None:
            self.digests[self.rows[seat]] = None
            self.prints[seat] = 0

    def entries(self) -> pa.Table:
        live = [row for row, digest in enumerate(self.digests) if digest is not None]
        return pa.table({
            "digest": pa.array([self.digests[row] for row in live], pa.binary()),
            "doc_id": pa.array([self.doc_ids[row] for row in live], pa.int64()),
            "copies": pa.array([self.copies[row] for row in live], pa.int64()),
        })


def _merge_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry for each digest that the task reads; very long tasks send several."""
    index = DigestIndex()
    for batch in batches:
        for digest, doc_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            index.add(digest, doc_id)
        if len(index.digests) >= BUCKET_DIGESTS:
            yield from index.entries().to_batches()
            index = DigestIndex()
    yield from index.entries().to_batches()


def _merge_bucket(changes: pa.Table) -> pa.Table:
    """What is live in a bucket after its changes: stored digests, then withdrawals, then additions."""
    index = DigestIndex()
    for change in (STORED, WITHDRAWN, ADDED):
        rows = changes.filter(pa.compute.equal(changes["change"], change))
        for digest, doc_id, copies in zip(*(rows[name].to_pylist() for name in ("digest", "doc_id", "copies")), strict=True):
            if change == WITHDRAWN:
                index.remove(digest)
            else:
                index.add(digest, doc_id, copies)
    return index.entries()


def text_digest(text: str = "text"):
    """SHA-256 of the text with A-Z as a-z; null counts as empty."""
    return F.unhex(F.sha2(F.translate(F.coalesce(F.col(text), F.lit("")), CAPITALS, SMALL), 256))


def update_digests(added: DataFrame, stored: DataFrame | None = None, withdrawn: DataFrame | None = None) -> DataFrame:
    """The live digests after a batch of documents, to be stored for the next batch.

    ``added`` has digest and doc_id, ``stored`` is an earlier result, and ``withdrawn`` has the digests of texts to
    forget, all copies of them, before the new ones come in. Returns digest, doc_id (the largest of its
    documents; null if none has one) and copies.
    """
    spark = added.sparkSession
    changes = added.select("digest", "doc_id").mapInArrow(_merge_task, _ENTRIES).withColumn("change", F.lit(ADDED))
    size = added.count()
    if stored is not None:
        changes = changes.unionByName(stored.select("digest", "doc_id", "copies").withColumn("change", F.lit(STORED)))
        size += stored.count()
    if withdrawn is not None:
        gone = withdrawn.select("digest").distinct()
        changes = changes.unionByName(gone.withColumn("change", F.lit(WITHDRAWN)), allowMissingColumns=True)
    # Enough buckets for the digests, and no fewer than the tasks that are there for them.
    buckets = max(-(-size // BUCKET_DIGESTS), int(spark.conf.get("spark.sql.shuffle.partitions")))
    bucket = F.pmod(F.xxhash64("digest"), F.lit(buckets))
    return changes.groupBy(bucket.alias("bucket")).applyInArrow(_merge_bucket, _ENTRIES)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group the documents whose texts are identical after lower-casing A-Z.

    ``docs`` has doc_id and text; null texts count as empty. Returns one row per row of ``docs``: doc_id, digest
    (SHA-256 of the text so lowered), keep_id (the group's largest doc_id), group_size (rows) and kept (whether
    the document is that one). Rows that repeat a doc_id share its fate. A row without doc_id counts as a copy; it
    is kept only in a group where no row has one. An empty table gives an empty result.
    """
    keyed = stage(docs.select("doc_id", text_digest().alias("digest")))
    repeated = stage(update_digests(keyed)).where("copies > 1").withColumnRenamed("doc_id", "keep_id")
    return join_groups(keyed, repeated, "digest", "copies").select(
        "doc_id", "digest", F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of equal texts of ``documents``; see :func:`exact_duplicates`."""
    found = exact_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
