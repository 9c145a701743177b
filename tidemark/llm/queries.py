"""The corpus operators applied to a folder of tables.

Each function takes a session and a folder holding ``documents.parquet``,
``labels.parquet`` and ``embeddings.parquet``.  Tokenizer files are read from the
folder named by the environment variable ``TOKENIZER_DIR`` unless one is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import exact_duplicates, language, neighbours, packing, personal_data, quality, repeated_passages, secret_scan, simhash, subwords, toxicity
from tidemark.plans.catalog_queries import read_table

SEQUENCE_TOKENS = 2048


def _vocabulary(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def word_vocabulary(folder: str | None = None) -> str:
    """The lower-case vocabulary that training sequences are packed with."""
    return _vocabulary("word_bpe_49k.json", folder)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document under a model of those labelled good, and whether its language keeps it."""
    trusted = read_table(spark, tables_dir, "labels").where("quality = 1")
    return quality.quality_scores(read_table(spark, tables_dir, "documents"), trusted)


def personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emails, IP addresses, payment cards and phone numbers in every document."""
    return personal_data.personal_data_digest(read_table(spark, tables_dir, "documents"))


def copied_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stands for each document's text."""
    return exact_duplicates.exact_duplicates(read_table(spark, tables_dir, "documents"))


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    vocabulary = _vocabulary("byte_bpe_50k.json", tokenizer_dir)
    decoded = subwords.decode_ids(subwords.encode_texts(read_table(spark, tables_dir, "documents"), vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def repeated_passages_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document in passages of 35 words that also occur elsewhere."""
    return repeated_passages.repeated_passages(read_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document from a model that has not seen the labels of a fifth of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    scores = toxicity.toxicity_scores(read_table(spark, tables_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, keys and tokens in every document."""
    return secret_scan.secrets_digest(read_table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every piece of every document in training sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), word_vocabulary(tokenizer_dir), SEQUENCE_TOKENS, keep_ids=False)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document from a network that has not seen those of a quarter of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, tables_dir, "documents")
    found = language.languages_of(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
