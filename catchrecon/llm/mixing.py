"""Mixing documents to target domain weights by soft membership.

A classifier trained on labelled texts says how far each document belongs to each domain. A
document's rate says how often it is to be read; the rates are fitted by projected-gradient least
squares so that the tokens expected of each domain, over all documents, meet their targets. A
pass over the documents gives the few domain totals that the next step needs; a document's own rate
follows from the steps so far and its membership, so no state is kept between passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchrecon.llm.columns import unused_name
from catchrecon.llm.samples import labelled_sample
from catchrecon.llm.staging import stage
from catchrecon.llm.wordhash import LETTERS_AND_DIGITS, hash_words, text_buffer

#: Hash buckets for words, and labelled documents that the classifier is trained on, at most.
BUCKETS, TRAINING_ROWS = 1 << 18, 8000
#: Words of one text depend on each other; together they count as so many independent ones, at most.
EVIDENCE_WORDS = 20
MOST_STEPS, TOLERANCE = 50, 1e-6


def _word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = hash_words(*text_buffer(texts), LETTERS_AND_DIGITS)
    return (words.hashes % np.uint64(BUCKETS)).astype(np.int64), words.bounds


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = np.array(batch.column(1).to_pylist(), object)
        for label in sorted(set(labels)):
            words, _ = _word_buckets(batch.column(0).filter(pa.array(labels == label)))
            values, counts = np.unique(words, return_counts=True)
            yield pa.RecordBatch.from_pydict({"domain": pa.array([label] * len(values), pa.string()), "word": values, "n": counts})


def _log_chances(counts: pa.Table) -> pa.Table:
    """One domain's counted words as the log-probability of every bucket, in one binary value."""
    words = np.full(BUCKETS, 0.1)
    words[counts["word"].to_numpy()] += counts["n"].to_numpy()
    return pa.table({"domain": counts["domain"][:1], "words": pa.array([np.log(words / words.sum()).astype(np.float32).tobytes()], pa.binary())})


@dataclass
class Mixer:
    """Domains with each word's log-probability in them, and the steps taken from rates of 1."""

    domains: list[str]
    words: np.ndarray
    steps: list[np.ndarray] = field(default_factory=list)

    def membership(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each text's share in each domain, and its number of words; wordless texts belong to all alike."""
        words, bounds = _word_buckets(texts)
        count = np.diff(bounds)
        fit = np.zeros((len(texts), len(self.domains)))
        for k, table in enumerate(self.words):
            total = np.concatenate([[0.0], np.cumsum(table[words], dtype=np.float64)])
            fit[:, k] = (total[bounds[1:]] - total[bounds[:-1]]) * np.minimum(1, EVIDENCE_WORDS / np.maximum(count, 1))
        share = np.exp(fit - fit.max(axis=1, keepdims=True))
        return share / share.sum(axis=1, keepdims=True), count

    def rates(self, membership: np.ndarray) -> np.ndarray:
        rates = np.ones(len(membership))
        for step in self.steps:
            rates = np.maximum(0, rates - membership @ step)
        return rates

    def describe(self, texts: pa.Array) -> pa.Array:
        membership, count = self.membership(texts)
        shares = pa.ListArray.from_arrays(np.arange(0, membership.size + 1, len(self.domains), dtype=np.int32), pa.array(membership.ravel()))
        return pa.StructArray.from_arrays([pa.array(count, pa.int64()), shares, pa.array(self.rates(membership))], ["tokens", "membership", "rate"])


def train_mixer(docs: DataFrame, labelled: DataFrame, rows: int = TRAINING_ROWS) -> Mixer:
    """Naive Bayes on at most ``rows`` labelled documents: ``docs`` has doc_id and text, ``labelled`` doc_id and label."""
    counted = labelled_sample(docs, labelled, rows, even=True).mapInArrow(_count_words, "domain string, word long, n long")
    # At most BUCKETS rows for each domain go into its task, and BUCKETS numbers come out.
    tables = counted.groupBy("domain", "word").agg(F.sum("n").alias("n")).groupBy("domain").applyInArrow(_log_chances, "domain string, words binary")
    found = sorted(tables.collect())
    return Mixer([row.domain for row in found], np.stack([np.frombuffer(row.words, np.float32) for row in found]) if found else np.zeros((0, BUCKETS), np.float32))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(-1, width)


def fit_rates(docs: DataFrame, mixer: Mixer, weights: dict[str, float]) -> dict[str, float]:
    """Add the steps to ``mixer`` that bring the expected tokens of each domain to its share of all tokens.

    ``weights`` has the domains' target weights, of any sum; a domain left out has weight 0. The squared
    distance is measured relative to how the domains' totals answer to the rates, for which a step
    of 1 always descends. Rates never fall below 0, so targets that the documents can't meet are met as nearly
    as they can. Returns how much each domain has to grow: its target by its tokens at rates of 1.
    """
    width = len(mixer.domains)
    described = stage(docs.select(F.arrow_udf(mixer.describe, "tokens long, membership array<double>, rate double")("text").alias("d")).select("d.tokens", "d.membership"))

    def sums(of) -> np.ndarray:
        """The sum over all documents of the numbers that ``of`` makes of membership and tokens."""

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total: np.ndarray | float = 0.0
            for batch in batches:
                total = total + of(_matrix(batch.column(1), width), batch.column(0).to_numpy())
            if not isinstance(total, float):
                yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "value": total.ravel()})

        rows = described.mapInArrow(partial, "place long, value double").groupBy("place").agg(F.sum("value")).orderBy("place").collect()
        return np.array([row[1] for row in rows])

    answer = sums(lambda share, tokens: (share * tokens[:, None]).T @ share).reshape(-1, width)
    if not answer.any():
        return dict.fromkeys(mixer.domains, 1.0)
    tokens = answer.sum(axis=1)  # memberships of a document add up to 1
    target = np.array([weights.get(domain, 0.0) for domain in mixer.domains])
    target = target / target.sum() * tokens.sum()
    inverse, missed, before = np.linalg.pinv(answer), tokens - target, np.inf
    for _ in range(MOST_STEPS):
        distance = float(missed @ inverse @ missed)
        if np.abs(missed).max() <= TOLERANCE * tokens.sum() or distance > before * (1 - TOLERANCE):
            break
        before = distance
        mixer.steps.append(inverse @ missed)
        missed = sums(lambda share, n: (mixer.rates(share) * n) @ share) - target
    return {domain: float(t / max(n, 1e-9)) for domain, t, n in zip(mixer.domains, target, tokens, strict=True)}


def flattened_weights(labelled: DataFrame, power: float = 0.7) -> dict[str, float]:
    """Target weights for the labels in ``labelled``: their counts to a power below 1, which lifts the rare ones."""
    return {row["label"]: row["count"] ** power for row in labelled.where("label IS NOT NULL").groupBy("label").count().collect()}


def repeat_documents(docs: DataFrame, mixer: Mixer, growth: dict[str, float]) -> DataFrame:
    """Each document as often as its rate says, in whole copies, where the domain that grows least is read once.

    Fractions are drawn by the hash of doc_id; every document stays at least once. Returns the columns of ``docs``.
    """
    least = max(min(growth.values(), default=1.0), 1e-9)
    rate = F.arrow_udf(mixer.describe, "tokens long, membership array<double>, rate double")(F.col("text"))["rate"]
    draw = F.pmod(F.xxhash64("doc_id", F.lit("mixing")), F.lit(1 << 20)) / (1 << 20)
    copies = F.greatest(F.lit(1), F.floor(rate / least + draw).cast("int"))
    copy = unused_name(docs, "_copy")
    return docs.withColumn(copy, F.explode(F.sequence(F.lit(1), copies))).drop(copy)


def document_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often to read each of ``documents`` so that the languages' token totals meet flattened weights.

    Returns doc_id, n_tokens, membership (share by language) and rate. Without labelled rows, all rates are 1.
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "lang")
    labelled = docs.select("doc_id", F.col("lang").alias("label"))
    mixer = train_mixer(docs, labelled)
    if not mixer.domains:
        return docs.select("doc_id", F.lit(0).cast("long").alias("n_tokens"), F.lit(None).cast("map<string,double>").alias("membership"), F.lit(1.0).alias("rate"))
    fit_rates(docs, mixer, flattened_weights(labelled))
    described = F.arrow_udf(mixer.describe, "tokens long, membership array<double>, rate double")("text").alias("d")
    names = F.array(*[F.lit(domain) for domain in mixer.domains])
    return docs.select("doc_id", described).select("doc_id", F.col("d.tokens").alias("n_tokens"), F.map_from_arrays(names, "d.membership").alias("membership"), "d.rate")
