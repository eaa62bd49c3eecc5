"""From raw documents to packed training sequences.

STAGES lists the steps in order. Each takes (spark, docs, folder) and returns
the documents that it keeps with all their columns; the last returns the pieces
of the documents with their places in the sequences. ``folder`` holds the other
tables: labels to learn from and benchmark items to keep out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.llm import decontaminate, language, simhash, toxicity
from stockwise.llm.queries import pack
from stockwise.sources.tables import stage


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents that aren't rejected. The rejected ids are written first, so
    Spark knows their size before it joins, and leaves the documents where they
    are if the ids are few."""
    return docs.join(stage(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is under the threshold."""
    model = toxicity.learn_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return _without(docs, toxicity.score_toxicity(docs, model).where("predicted = 1"))


def drop_unknown_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that can be told."""
    return _without(docs, language.identify_languages(docs, language.learn_languages(docs)).where("rejected"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates."""
    return _without(docs, simhash.near_duplicates(docs).where("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark items."""
    return _without(docs, decontaminate.find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the documents in pieces, each with its sequence and its place there."""
    return pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, folder), name.replace(" ", "_"))
    return docs
