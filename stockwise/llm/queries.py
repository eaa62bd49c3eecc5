"""Jobs that apply the text operators to the tables of one folder.

Every job takes (spark, folder), reads whole tables and returns a DataFrame.
Tokenizer files are taken from the folder in the environment variable
TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.llm import decontaminate, html_text, language, language_model, packing, repeats, simhash, syncmers, token_count, token_store, toxicity
from stockwise.llm.text import id_remainder
from stockwise.sources.tables import stage, stage_path

WORD_TOKENIZER, WORD_END = "word_bpe_49k.json", 2
BYTE_TOKENIZER, BYTE_END = "byte_bpe_50k.json", 0
SEQUENCE_TOKENS = 2048


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to an ORC store and read back each document's place, size and checksum."""
    path = stage_path(spark, "tokens")
    token_store.write_tokens(_table(spark, folder, "documents"), path, _tokenizer(WORD_TOKENIZER), WORD_END)
    return token_store.with_checksums(token_store.read_tokens(spark, path))


def pack(docs: DataFrame, summed: bool = False) -> DataFrame:
    """Encode documents and pack them into sequences; one row for each piece with its place and its ids, or their checksum."""
    pieces = stage(packing.token_pieces(docs, _tokenizer(BYTE_TOKENIZER), BYTE_END, SEQUENCE_TOKENS, summed), "pieces")
    return packing.place_pieces(pieces, SEQUENCE_TOKENS)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return pack(_table(spark, folder, "documents"), summed=True)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Syncmer fingerprint of every document and of an edited copy, with their likeness."""
    return syncmers.edited_fingerprints(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled texts of four fifths of the documents."""
    docs = _table(spark, folder, "documents")
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    learned = language.learn_languages(docs.where(~held_out))
    return language.identify_languages(docs, learned).withColumn("held_out", held_out)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of the documents."""
    docs = _table(spark, folder, "documents")
    held_out = id_remainder(F.col("doc_id"), 3) == 1
    model = toxicity.learn_toxicity(docs.where(~held_out), _table(spark, folder, "labels"))
    return toxicity.score_toxicity(docs, model).withColumn("held_out", held_out)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page with its length."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, with the share of the item's words found in order."""
    return decontaminate.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of greedy longest-match tokens of every document."""
    return token_count.count_tokens(_table(spark, folder, "documents"), _tokenizer(BYTE_TOKENIZER))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document by a language model of nine tenths of them."""
    docs = _table(spark, folder, "documents")
    held_out = id_remainder(F.col("doc_id"), 10) == 0
    return language_model.PitmanYor(docs.where(~held_out)).score(docs).withColumn("held_out", held_out)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document, what goes because it stands elsewhere already, and a digest of what is left."""
    cut = repeats.remove_repeats(_table(spark, folder, "documents"))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
