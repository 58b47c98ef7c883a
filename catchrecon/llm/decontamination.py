"""Benchmark passages in training documents, found by winnowing.

Of the hashes of all runs of ``RUN_WORDS`` words in a window of ``WINDOW_WORDS`` words, the lowest is
the window's fingerprint. Equal windows have equal fingerprints at the same place, so joining the fingerprints of documents
and benchmark meets every shared window. Each hit is then extended word by word to both sides, and
counts if the shared span is as long as a window. A fixed-size filter of the benchmark's fingerprints goes to every
task beforehand, so that few others are joined.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catchrecon.llm.rows import row_key, without_rows
from catchrecon.llm.staging import stage
from catchrecon.llm.wordhash import LETTERS_AND_DIGITS, hash_runs, hash_words, text_buffer

WINDOW_WORDS, RUN_WORDS = 13, 8
#: Bits of the filter; more fingerprints than these let more windows through to the join, which decides.
FILTER_BITS = 1 << 24
#: Fingerprints of the benchmark that are sent to every task; with more of them, hits are shuffled to be joined.
MOST_SENT = 200_000
#: Share of a document's words in benchmark windows from which it counts as contaminated.
CONTAMINATED = 20

#: Words on either side of a fingerprint that its window can reach to.
REACH = WINDOW_WORDS - RUN_WORDS
#: ``span`` is how many words must be shared, ``before`` and ``after`` have the nearest words' hashes, nearest first.
_PRINTS = "prints array<struct<start: int, span: int, hash: long, before: array<long>, after: array<long>>>"


def _fingerprints(words: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the fingerprints of all windows of ``span`` words start, and their hashes; a short window is its own one."""
    if span < WINDOW_WORDS:
        whole = hash_runs(words, span)
        return np.arange(len(whole)), whole
    runs = hash_runs(words, RUN_WORDS)
    count = max(0, len(words) - WINDOW_WORDS + 1)
    lowest, at = runs[:count].copy(), np.arange(count)
    for k in range(1, REACH + 1):
        lower = runs[k : k + count] < lowest  # the first one of equal runs
        lowest[lower], at[lower] = runs[k : k + count][lower], np.flatnonzero(lower) + k
    at = np.unique(at)
    return at, runs[at]


def _place_in_filter(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(FILTER_BITS - 1)).astype(np.int64)


def _neighbours(words: np.ndarray, at: np.ndarray, span: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    if span < WINDOW_WORDS:
        return [words[:0]] * len(at), [words[:0]] * len(at)
    return [words[max(0, k - REACH) : k][::-1] for k in at], [words[k + RUN_WORDS : k + WINDOW_WORDS] for k in at]


def _print_lists(rows: list[list[tuple[np.ndarray, int, np.ndarray, np.ndarray]]]) -> pa.Array:
    """An Arrow list of fingerprint structs for each row, from start, span, hash and the row's words."""
    ends = np.cumsum([0, *(sum(len(found[0]) for found in row) for row in rows)]).astype(np.int32)
    found = [part for row in rows for part in row]
    sides = [_neighbours(words, at, span) for at, span, _, words in found]

    def joined(parts: list, kind: type) -> np.ndarray:
        return np.concatenate([np.empty(0, kind), *parts]).astype(kind)

    def lists(side: int) -> pa.Array:
        parts = [words for pair in sides for words in pair[side]]
        values = np.concatenate([np.empty(0, np.uint64), *parts]).view(np.int64)
        return pa.ListArray.from_arrays(np.cumsum([0, *map(len, parts)]).astype(np.int32), pa.array(values))

    hashes = np.concatenate([np.empty(0, np.uint64), *(part[2] for part in found)]).view(np.int64)
    values = pa.StructArray.from_arrays(
        [pa.array(joined([part[0] for part in found], np.int32)), pa.array(joined([np.full(len(part[0]), part[1]) for part in found], np.int32)), pa.array(hashes), lists(0), lists(1)],
        ["start", "span", "hash", "before", "after"],
    )
    return pa.ListArray.from_arrays(pa.array(ends), values)


def _split_words(texts: pa.Array) -> list[np.ndarray]:
    words = hash_words(*text_buffer(texts), LETTERS_AND_DIGITS)
    return [words.hashes[a:b] for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]


def _item_prints(texts: pa.Array) -> pa.Array:
    rows = []
    for words in _split_words(texts):
        span = min(WINDOW_WORDS, len(words))
        at, hashes = _fingerprints(words, span) if span else (np.empty(0, int), words)
        rows.append([(at, span, hashes, words)])
    return _print_lists(rows)


def _document_prints(known: np.ndarray, spans: list[int]):
    """Fingerprints of windows of the given lengths that are in the filter ``known``, packed bits."""

    def find(texts: pa.Array) -> pa.Array:
        counts, rows = [], []
        for words in _split_words(texts):
            counts.append(len(words))
            found = []
            for span in spans:
                if len(words) >= span:
                    at, hashes = _fingerprints(words, span)
                    places = _place_in_filter(hashes)
                    met = np.flatnonzero((known[places >> 3] >> (places & 7).astype(np.uint8)) & 1)
                    if len(met):
                        found.append((at[met], span, hashes[met], words))
            rows.append(found)
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), _print_lists(rows)], ["n_words", "prints"])

    return find


def _shared(side: str) -> Column:
    """How many words next to a fingerprint are the same in document and item."""
    same = F.zip_with(F.col(side), F.col(f"item_{side}"), lambda a, b: F.coalesce(a == b, F.lit(False)))
    first = F.array_position(same, F.lit(False))
    return F.when(first == 0, F.size(same)).otherwise(first - 1).cast("int")


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document lies in passages of 13 consecutive words of a benchmark item.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Words are runs of letters and
    digits (all characters beyond ASCII are letters), A-Z count as a-z. An item with fewer than 13
    words counts as one passage; null and wordless texts have none. Returns one row per row of
    ``docs``: doc_id, text_key (xxhash64 of the text), n_words, n_hit (words in any passage),
    items (sorted ids, as text, of the items met; null ids aren't listed) and contaminated (n_hit > 0 and a
    twentieth of the words or more).
    """
    items = stage(
        benchmark.select("item_id", F.explode(F.arrow_udf(_item_prints, _PRINTS.removeprefix("prints "))("text")).alias("print"))
        .select("item_id", "print.span", "print.hash", F.col("print.before").alias("item_before"), F.col("print.after").alias("item_after"))
        .distinct()
    )
    # At most FILTER_BITS numbers and WINDOW_WORDS lengths, however large the benchmark is.
    known = np.zeros(FILTER_BITS, np.uint8)
    known[items.select(F.col("hash").bitwiseAND(FILTER_BITS - 1).alias("place")).distinct().toPandas()["place"].to_numpy(np.int64)] = 1
    spans_asked = sorted(row[0] for row in items.select("span").distinct().collect())
    find = F.arrow_udf(_document_prints(np.packbits(known, bitorder="little"), spans_asked), f"n_words long, {_PRINTS}")
    scanned = stage(
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), find("text").alias("found"))
        .select("doc_id", "text_key", "found.*")
        .withColumn("row", F.monotonically_increasing_id())
    )
    # A short item may stand very often in the documents; a benchmark of checked size goes to them and not they to it.
    sought = F.broadcast(items) if items.count() <= MOST_SENT else items
    hit = scanned.select("row", F.explode("prints").alias("print")).select("row", "print.*").join(sought, ["span", "hash"])
    run = F.when(F.col("span") < WINDOW_WORDS, F.col("span")).otherwise(RUN_WORDS)
    met = (hit.withColumns({"left": _shared("before"), "right": _shared("after")})
           .select("row", "item_id", "span", (F.col("start") - F.col("left")).alias("start"), (F.col("left") + run + F.col("right")).alias("length"))
           .where("length >= span"))
    # The words from a passage's start to its end or to the next passage's start.
    spans = F.array_sort(F.collect_set(F.struct("start", "length")))
    hits = met.groupBy("row").agg(spans.alias("spans"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda so_far, span: F.struct(
            (so_far["n"] + F.greatest(F.lit(0), span["start"] + span["length"] - F.greatest(so_far["end"], span["start"]))).alias("n"),
            F.greatest(so_far["end"], (span["start"] + span["length"]).cast("long")).alias("end"),
        ),
        lambda so_far: so_far["n"],
    )
    return (
        scanned.drop("prints")
        .join(hits.select("row", covered.alias("n_hit"), "items"), "row", "left")
        .select("doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                F.coalesce("items", F.array().cast("array<string>")).alias("items"))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (CONTAMINATED * F.col("n_hit") >= F.col("n_words")))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that aren't contaminated; see :func:`contaminated_documents`."""
    dropped = contaminated_documents(docs, benchmark).where("contaminated")
    return without_rows(docs, dropped.select(row_key("doc_id", "text_key")))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of ``benchmark`` in each of ``documents``, with a digest of the items met."""
    docs, items = (spark.read.parquet(f"{source_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return contaminated_documents(docs, items).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )
