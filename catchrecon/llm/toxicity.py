"""Toxicity scores from a factorization machine over hashed terms.

A term's weight says how far its presence alone points to toxicity; the product of two terms'
factor vectors adds what their meeting in one text says, such as an insult with the mention of a
group, which a sum of weights can't hold. Terms are chosen by how unevenly they are spread over
the labels, and both parts are fitted together by gradient descent on the log loss.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchrecon.llm.language_id import held_out
from catchrecon.llm.samples import labelled_sample
from catchrecon.llm.staging import stage
from catchrecon.llm.wordhash import LETTERS_AND_DIGITS, hash_words, mix, text_buffer

#: Hash buckets for terms.
BUCKETS = 1 << 20
#: First bytes that make a longer word's stem: inflected and compound insults share one.
STEM_BYTES = (4, 5, 6, 7)
#: Log-likelihood ratio from which a term's spread over the labels is no chance.
LEAST_UNEVEN = 5.0
#: Labelled documents that the machine is fitted on, at most.
TRAINING_ROWS = 20_000
#: Documents that must hold a term before it can be chosen.
LEAST_DOCUMENTS = 3
FACTORS, STEPS, RATE = 4, 500, 0.05
#: Factors decay faster than weights, so that pairs only explain what single terms can't.
WEIGHT_DECAY, FACTOR_DECAY = 1e-5, 3e-3
TOXIC = 0.7
#: Texts that one step of the fit learns from.
STEP_TEXTS = 4096
#: Texts whose words are held in memory together.
AT_A_TIME = 256


def _terms_by_row(texts: pa.Array) -> Iterator[np.ndarray]:
    """The buckets of each text's terms: its words, and the stems that one, two, or three of its different words share."""
    for at in range(0, len(texts), AT_A_TIME):
        words = hash_words(*text_buffer(texts.slice(at, AT_A_TIME)), LETTERS_AND_DIGITS, STEM_BYTES)
        for start, end in zip(words.bounds[:-1], words.bounds[1:], strict=True):
            distinct, first = np.unique(words.hashes[start:end], return_index=True)
            stems, shared = np.unique(np.concatenate([s[start:end][first] for s in words.stems]), return_counts=True)
            shared[stems == 0] = 0
            terms = [distinct, *(mix(stems[shared >= n] + np.uint64(n)) for n in (1, 2, 3))]
            yield np.unique(np.concatenate(terms) % np.uint64(BUCKETS)).astype(np.int32)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents by term and label; the term -1 counts all of them."""
    for batch in batches:
        found = np.zeros((2, BUCKETS), np.int64)
        labels = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
        for terms, label in zip(_terms_by_row(batch.column(0)), labels, strict=True):
            found[label, terms] += 1
        seen = np.flatnonzero(found.sum(axis=0))
        n = np.append(found[:, seen], np.bincount(labels, minlength=2)[:, None], axis=1)
        yield pa.RecordBatch.from_pydict({"term": np.append(seen, -1), "clean": n[0], "toxic": n[1]})


@dataclass
class FactorizationMachine:
    """``column`` has each term's place among the learned ones, or ``len(weights)``."""

    column: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        known, scores = len(self.weights), []
        for terms in _terms_by_row(texts):
            at = self.column[terms]
            at = at[at < known]
            factors = self.factors[at]
            pairs = (factors.sum(axis=0) ** 2 - (factors**2).sum(axis=0)).sum() / 2
            scores.append(self.bias + self.weights[at].sum() + pairs)
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(scores, float), -500, 500))))


def _uneven(clean, toxic, all_clean: int, all_toxic: int) -> np.ndarray:
    """Log-likelihood ratio between a term's shares in both labels and one common share."""

    def likelihood(n, total, share):
        share = np.clip(share, 1e-12, 1 - 1e-12)
        return n * np.log(share) + (total - n) * np.log(1 - share)

    common = (clean + toxic) / (all_clean + all_toxic)
    return sum(likelihood(n, total, n / total) - likelihood(n, total, common) for n, total in ((clean, all_clean), (toxic, all_toxic)))


def _fit(texts: np.ndarray, places: np.ndarray, terms: int, labels: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Adam on the log loss, ``STEP_TEXTS`` texts at a time; text ``texts[k]`` holds the term ``places[k]``, one of ``terms``."""
    draw = np.random.default_rng(0)
    parts = max(1, -(-len(labels) // STEP_TEXTS))
    part = draw.permutation(len(labels)) % parts
    batches = []
    for k in range(parts):
        own = np.flatnonzero(part == k)
        held = part[texts] == k
        batches.append((np.searchsorted(own, texts[held]), places[held], labels[own]))

    state = np.concatenate([[0.0], np.zeros(terms), draw.normal(0, 0.05, terms * FACTORS)])
    decay = np.concatenate([[0.0], np.full(terms, WEIGHT_DECAY), np.full(terms * FACTORS, FACTOR_DECAY)])
    slope, size = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, STEPS + 1):
        at, held, truth = batches[step % parts]
        weights, factors = state[1 : terms + 1], state[terms + 1 :].reshape(terms, FACTORS)
        # Sums over each text's terms, then over each term's texts.
        linear, squares, *together = (np.bincount(at, values[held], len(truth)) for values in (weights, (factors**2).sum(axis=1), *factors.T))
        pairs = (sum(column**2 for column in together) - squares) / 2
        error = 1 / (1 + np.exp(-np.clip(state[0] + linear + pairs, -30, 30))) - truth
        by_term, *by_factor = (np.bincount(held, values[at], terms) for values in (error, *(error * column for column in together)))
        gradient = np.concatenate([[error.sum()], by_term, (np.stack(by_factor, axis=1) - by_term[:, None] * factors).ravel()]) / len(truth)
        gradient += decay * state
        slope += 0.1 * (gradient - slope)
        size += 0.001 * (gradient**2 - size)
        state -= RATE * (slope / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.999**step)) + 1e-8)
    return float(state[0]), state[1 : terms + 1], state[terms + 1 :].reshape(terms, FACTORS)


def train_toxicity(docs: DataFrame, labelled: DataFrame, rows: int = TRAINING_ROWS) -> FactorizationMachine:
    """Fit on at most ``rows`` labelled documents: ``docs`` has doc_id and text, ``labelled`` doc_id and label (1: toxic).

    With no labelled rows, every text scores 0.5; with one label only, scores follow the term-free share.
    """
    sample = stage(labelled_sample(docs, labelled.withColumn("label", (F.col("label") == 1).cast("int")), rows))
    counted = sample.mapInArrow(_count_terms, "term long, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    counts = counted.where(f"term < 0 OR clean + toxic >= {LEAST_DOCUMENTS}").toPandas().sort_values("term")  # at most one row per bucket
    if counts.empty:
        return FactorizationMachine(np.zeros(BUCKETS, np.int32), 0.0, np.zeros(0), np.zeros((0, FACTORS)))
    total, counts = counts.iloc[0], counts.iloc[1:]
    if total.clean and total.toxic:
        uneven = _uneven(counts["clean"].to_numpy(), counts["toxic"].to_numpy(), total.clean, total.toxic)
        chosen = counts["term"].to_numpy()[uneven >= LEAST_UNEVEN]
    else:
        chosen = np.empty(0, np.int64)
    column = np.full(BUCKETS, len(chosen), np.int32)
    column[chosen] = np.arange(len(chosen))

    def chosen_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [column[terms][column[terms] < len(chosen)].astype(np.int32) for terms in _terms_by_row(batch.column(0))]
            yield pa.RecordBatch.from_pydict({"label": batch.column(1), "terms": pa.array(found, pa.list_(pa.int32()))})

    fitted = sample.mapInArrow(chosen_terms, "label int, terms array<int>").toArrow()  # at most ``rows`` rows, with each chosen term once
    listed = fitted["terms"].combine_chunks()
    texts = np.repeat(np.arange(len(fitted)), listed.value_lengths().to_numpy())
    return FactorizationMachine(column, *_fit(texts, listed.flatten().to_numpy(), len(chosen), fitted["label"].to_numpy().astype(float)))


def score_toxicity(docs: DataFrame, machine: FactorizationMachine, text: str = "text") -> DataFrame:
    """Add ``toxicity``, from 0 to 1, to each row; null and wordless texts get the score of no terms."""
    return docs.withColumn("toxicity", F.arrow_udf(machine.score, "double")(F.col(text)))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of each text of ``documents``, learned from two thirds of the rows of ``labels``."""
    docs, labels = (spark.read.parquet(f"{source_dir}/{name}.parquet") for name in ("documents", "labels"))
    machine = train_toxicity(docs, labels.where(~held_out(3, 1)).select("doc_id", F.col("toxic").alias("label")))
    return score_toxicity(docs.select("doc_id", "text"), machine).select(
        "doc_id", held_out(3, 1).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC).cast("int").alias("predicted")
    )
