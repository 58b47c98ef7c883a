"""Bounded samples of labelled rows, to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labelled: DataFrame, rows: int, even: bool = False) -> DataFrame:
    """Texts of at most ``rows`` labelled documents: all of them, or those with the lowest hashed doc_id.

    With ``even``, each label gives as many documents as the others, or all it has, so that rare labels are in the
    sample however large the table is; otherwise labels keep their shares.

    ``docs`` has doc_id and text, ``labelled`` has doc_id and ``label``. A document labelled
    more than once takes its highest label; null ids, texts and labels are left out and equal texts
    count once. Returns text and label.
    """
    labels = labelled.where("doc_id IS NOT NULL AND label IS NOT NULL").groupBy("doc_id").agg(F.max("label").alias("label"))
    place = F.xxhash64("doc_id")
    if even:
        # The hash as a fraction, times the label's documents: about the place that a document has among them.
        labels = labels.join(F.broadcast(labels.groupBy("label").agg(F.count("*").alias("size"))), "label")
        place = F.shiftrightunsigned(place, 11) / float(1 << 53) * F.col("size")
    chosen = labels.orderBy(place, "doc_id").limit(rows).select("doc_id", "label")
    # At most ``rows`` ids and labels.
    found = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
    return found.select("text", "label").dropDuplicates(["text"])
