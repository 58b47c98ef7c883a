"""From raw documents to training shards, in five stages.

Each stage takes the documents that the one before it kept, as they were written, and returns
documents with the same columns; the last one adds their shard and their place in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchrecon.llm.decontamination import drop_contaminated
from catchrecon.llm.language_id import keep_identified, train_language_model
from catchrecon.llm.mixing import fit_rates, flattened_weights, repeat_documents, train_mixer
from catchrecon.llm.near_duplicates import drop_near_duplicates
from catchrecon.llm.sharding import balanced_shards, document_size
from catchrecon.llm.staging import discard, stage_alone

SHARDS = 40


def _languages(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.col("lang").alias("label"))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are in none of the languages labelled in the documents."""
    return keep_identified(docs, train_language_model(docs, _languages(docs)))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the table ``benchmark``."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of rarer languages until the languages' tokens stand as flattened weights ask; none is dropped."""
    mixer = train_mixer(docs, _languages(docs))
    if not mixer.domains:
        return docs
    return repeat_documents(docs, mixer, fit_rates(docs, mixer, flattened_weights(_languages(docs))))


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents out in contiguous shards of equal bytes."""
    return balanced_shards(docs, SHARDS, document_size())


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmarks),
    ("language mixing", mix_languages),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``, each written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, apply in STAGES:
        before, docs = docs, stage_alone(lambda apply=apply, docs=docs: apply(spark, docs, sf_dir))
        discard(before)
    return docs
