"""Joining and dropping rows of large tables without moving what need not move."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchrecon.llm.columns import unused_name
from catchrecon.llm.staging import stage

#: A key is frequent if at least one in so many rows has it; no more than this many keys can be.
FREQUENT = 1000
#: Row keys, of 8 bytes each, that are sent to every task; longer lists are joined by shuffling.
MOST_SENT = 2_000_000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Left join of ``rows`` with ``groups`` on ``key``, where a key may stand in a large share of the rows.

    ``groups`` has each key once, with the number of its rows in the column ``size``. The few frequent keys go to every
    task, so only keys with few rows are shuffled. Both tables are read twice and should be staged.
    """
    frequent = F.broadcast(groups.where(F.col(size) * FREQUENT >= rows.count()))  # at most FREQUENT rows
    return rows.join(frequent, key).unionByName(rows.join(frequent, key, "left_anti").join(groups, key, "left"))


def row_key(doc_id: Column | str = "doc_id", text_key: Column | str | None = None) -> Column:
    """Names a document by its id and text, as ids may repeat; ``text_key`` is xxhash64 of the text."""
    return F.xxhash64(doc_id, F.xxhash64("text") if text_key is None else text_key)


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without those whose :func:`row_key` is in the only column of ``dropped``.

    The list is written first; as long as its measured length allows, it goes to the documents and not they to it.
    """
    key = unused_name(docs, "_key")
    listed = stage(dropped.toDF(key).distinct())
    if listed.count() <= MOST_SENT:
        listed = F.broadcast(listed)
    return docs.withColumn(key, row_key()).join(listed, key, "left_anti").drop(key)
