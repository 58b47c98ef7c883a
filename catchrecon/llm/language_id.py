"""Language identification by prediction by partial matching (PPM) over bytes.

Each language has a tree of byte contexts of up to ``ORDER`` bytes. In each context, a byte
seen there takes its share of the counts; the rest is an escape, divided over the unseen bytes
as the next shorter context has them. With the counts frozen after training, this gives every
text an exact code length in each language; the shortest one names the language.

All languages share the shape of the tree, so a text is walked once: from each byte backwards
through the bytes before it, for all places of a block at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchrecon.llm.columns import unused_name
from catchrecon.llm.samples import labelled_sample
from catchrecon.llm.staging import stage
from catchrecon.llm.wordhash import text_buffer

ORDER = 4
#: Labelled documents that the trees are trained on, at most.
TRAINING_ROWS = 8000
#: Share of a language's bytes from which a context is kept. Each language so has at most 1 / LEAST_SHARE contexts of any
#: length, however many others there are.
LEAST_SHARE = 1 / 5000
#: Code lengths are summed as whole numbers of 1 / UNIT bits, so their sum doesn't depend on its order.
UNIT = 4096
BLOCK = 1 << 17
UNKNOWN = "und"


def _symbols() -> np.ndarray:
    """A letter's number by byte: a-z with A-Z, then all bytes beyond ASCII; 0 is everything else."""
    table = np.zeros(256, np.uint8)
    for k in range(26):
        table[[ord("a") + k, ord("A") + k]] = 1 + k
    table[128:] = 27 + np.arange(128)
    return table


SYMBOLS = _symbols()
ALPHABET = int(SYMBOLS.max()) + 1


def _symbol_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all texts, ``ORDER`` zeros before each; and where each text starts and ends."""
    data, offsets = text_buffer(texts)
    symbols = SYMBOLS[data]
    stream = np.zeros(len(data) + ORDER * len(texts), np.uint8)
    starts = offsets[:-1] + ORDER * np.arange(1, len(texts) + 1)
    ends = starts + np.diff(offsets)
    for start, end, at in zip(starts.tolist(), ends.tolist(), offsets.tolist(), strict=False):
        stream[start:end] = symbols[at : at + end - start]
    return stream, np.stack([starts, ends], axis=1)


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts by language of each byte with the ``ORDER`` bytes before it, packed into one number."""
    for batch in batches:
        texts, labels = batch.column(0), np.array(batch.column(1).to_pylist(), object)
        for label in sorted(set(labels)):
            stream, spans = _symbol_stream(texts.filter(pa.array(labels == label)))
            runs = np.zeros(len(stream), np.int64)
            for k in range(ORDER + 1):
                runs[k:] += stream[: len(stream) - k].astype(np.int64) << (8 * k)
            inside = np.zeros(len(stream) + 1, np.int8)
            np.add.at(inside, spans[:, 0], 1)
            np.add.at(inside, spans[:, 1], -1)
            values, counts = np.unique(runs[np.cumsum(inside[:-1]) > 0], return_counts=True)
            yield pa.RecordBatch.from_pydict({"label": pa.array([label] * len(values), pa.string()), "run": values, "n": counts})


@dataclass
class LanguageModel:
    """Frozen context trees: ``step`` leads from a context and an earlier byte to the longer context, ``costs`` has code lengths."""

    languages: list[str]
    step: np.ndarray
    costs: np.ndarray

    def code_lengths(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bits of each text in each language, and its length in bytes."""
        stream, spans = _symbol_stream(texts)
        nodes = self.costs.shape[1] // ALPHABET
        bits = np.zeros((len(texts), len(self.languages)), np.int64)
        filled = np.flatnonzero(spans[:, 1] > spans[:, 0])
        for at in range(ORDER, len(stream), BLOCK):
            end = min(at + BLOCK, len(stream))
            node = np.zeros(end - at, np.int32)
            for k in range(1, ORDER + 1):
                node = self.step[node * ALPHABET + stream[at - k : end - k]]
            place = np.where(node >= nodes, node - nodes, node) * ALPHABET + stream[at:end]
            rows = filled[(spans[filled, 0] < end) & (spans[filled, 1] > at)]
            if not len(rows):
                continue
            first, last = np.maximum(spans[rows, 0], at) - at, np.minimum(spans[rows, 1], end) - at
            for k, costs in enumerate(self.costs):
                total = np.concatenate([[0], np.cumsum(costs[place], dtype=np.int64)])
                bits[rows, k] += total[last] - total[first]
        return bits / UNIT, spans[:, 1] - spans[:, 0]

    def identify(self, texts: pa.Array) -> pa.Array:
        bits, size = self.code_lengths(texts)
        best = bits.argmin(axis=1)
        least = bits.min(axis=1)
        score = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array([self.languages[k] for k in best], pa.string()), pa.array(score), pa.array(least / np.maximum(size, 1))],
            ["lang_pred", "score", "bits_per_byte"],
        )


def _build(runs: pa.Table) -> LanguageModel:
    """Context trees from the counted bytes of each context: label, depth, run (context and byte) and n."""
    names = np.array(runs["label"].to_pylist(), object)
    languages = sorted(set(names))
    label = np.searchsorted(languages, names.astype(str)) if languages else np.empty(0, int)
    depth, run, n = (runs[name].to_numpy() for name in ("depth", "run", "n"))

    # Contexts in order of length; a shorter context is at least as frequent as those it ends, so it is there, too.
    kept, node = np.unique(np.stack([depth, run >> 8], axis=1), axis=0, return_inverse=True)
    ids = {(int(d), int(value)): k for k, (d, value) in enumerate(kept)}

    # Entries from ``size`` on are contexts that can't grow any more; each leads to itself.
    size = len(kept)
    stay = np.repeat(np.arange(size, 2 * size, dtype=np.int32), ALPHABET)
    step, parents = np.concatenate([stay, stay]), np.zeros(size, np.int64)
    for (depth, value), k in ids.items():
        if depth:
            parents[k] = ids[depth - 1, value & ((1 << 8 * (depth - 1)) - 1)]
            step[parents[k] * ALPHABET + (value >> 8 * (depth - 1))] = k

    costs = np.zeros((len(languages), size * ALPHABET), np.int32)
    for language in range(len(languages)):
        own = label == language
        counts = np.zeros((size, ALPHABET))
        counts[node[own], run[own] & 0xFF] = n[own]
        costs[language] = np.round(-np.log2(np.maximum(_chances(counts, parents), 1e-30)) * UNIT).ravel()
    return LanguageModel(languages, step, costs)


def _chances(counts: np.ndarray, parents: np.ndarray) -> np.ndarray:
    """Each byte's chance in each context; a context comes after the shorter one, its parent."""
    chances = np.full_like(counts, 1 / ALPHABET)
    for k, seen in enumerate(counts > 0):
        lower, kinds, total = chances[parents[k]], seen.sum(), counts[k].sum()
        if kinds:
            escape = np.where(seen, 0, lower)
            left = escape.sum()
            share = kinds / (total + kinds) if left > 0 else 0.0  # nothing to escape to once all bytes are seen
            chances[k] = counts[k] / total * (1 - share) + escape * (share / max(left, 1e-300))
        else:
            chances[k] = lower
    return chances


def train_language_model(docs: DataFrame, labelled: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Train on at most ``rows`` labelled documents: ``docs`` has doc_id and text, ``labelled`` doc_id and label."""
    sample = labelled_sample(docs, labelled, rows, even=True)
    counted = sample.mapInArrow(_count_runs, "label string, run long, n long")
    # The same counts for every shorter context: a context of ``depth`` bytes and the byte after it.
    cut = F.col("run").bitwiseAND(F.element_at(F.array(*[F.lit((1 << 8 * (depth + 1)) - 1) for depth in range(ORDER + 1)]), F.col("depth") + 1))
    levels = stage(
        counted.groupBy("label", "run").agg(F.sum("n").alias("n")).withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(ORDER))))
        .groupBy("label", "depth", cut.alias("run")).agg(F.sum("n").alias("n")).withColumn("context", F.shiftright("run", 8))
    )
    sizes = levels.where("depth = 0").groupBy("label").agg(F.sum("n").alias("bytes"))
    contexts = levels.groupBy("label", "depth", "context").agg(F.sum("n").alias("n")).join(F.broadcast(sizes), "label")  # one row for each language
    kept = contexts.where(F.col("n") >= LEAST_SHARE * F.col("bytes")).select("depth", "context").distinct()
    return _build(levels.join(kept, ["depth", "context"]).select("label", "depth", "run", "n").toArrow())


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``language``, a struct of lang_pred, score and bits_per_byte, to each row.

    score is the chance of the language given the text when all are equally likely beforehand.
    Texts that are null or have no letter get ``und`` and a score of 0, as do all texts when
    no labelled rows were there to learn from. A column named language is replaced.
    """
    kind = "lang_pred string, score double, bits_per_byte double"
    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0.0).alias("bits_per_byte"))
    if not model.languages:
        return docs.withColumn("language", unknown)
    found = F.arrow_udf(model.identify, kind).asNondeterministic()(F.col(text))  # so that a later filter doesn't run it twice
    name = unused_name(docs, "_found")
    return docs.withColumn(name, found).withColumn(
        "language", F.when(F.col(text).rlike(r"\p{L}"), F.col(name)).otherwise(unknown)
    ).drop(name)


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose text is in some learned language, with the columns they came with.

    Left out are null and letterless texts, and those that no language codes shorter than byte by
    byte, as random strings. A model without languages rejects nothing.
    """
    if not model.languages:
        return docs
    own = F.struct("*").alias("own")
    found = identify_languages(docs.select(own, F.col("text")), model)
    written = (F.col("language.lang_pred") != UNKNOWN) & (F.col("language.bits_per_byte") < float(np.log2(ALPHABET)))
    return found.where(written).select("own.*")


def held_out(parts: int, part: int):
    """Whether a document is kept apart from training, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of each text of ``documents``, learned from three quarters of its labelled rows."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = train_language_model(docs, docs.where(~held_out(4, 2)).select("doc_id", F.col("lang").alias("label")))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "language.lang_pred", "language.score")
