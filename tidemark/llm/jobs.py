"""Each corpus operator applied to a whole table of ``tables_dir``, with its settings for
production runs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (clustering, exact_dedup, language_id, packing, perspectives, piece_tokenizer,
                          pii, ranked_search, repeated_passages, secrets, simhash_dedup, toxicity, vector_search)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of equal texts and whether it is the one to keep."""
    return exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash and the near-duplicate component it belongs to."""
    return simhash_dedup.simhash_components(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as tokens, packed into sequences of 4096."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def speaker_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation rendered from each participant's point of view."""
    return perspectives.rotate_perspectives(_table(spark, tables_dir, "conversations"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's predicted language, learnt from three quarters of the labels."""
    return language_id.identify_languages(_table(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return vector_search.nearest_vectors(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's personal data as spans."""
    return pii.personal_data_digest(pii.find_personal_data(_table(spark, tables_dir, "documents")))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's secrets as spans."""
    return secrets.secrets_digest(secrets.find_secrets(_table(spark, tables_dir, "documents")))


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without its repeated passages, as a digest and as text.

    A passage may end within a character; what is left of it reads as a replacement character.
    """
    kept = repeated_passages.remove_repeated_passages(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                       F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SentencePiece ids, and the digest of the text decoded from them."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    encoded = piece_tokenizer.encode_documents(_table(spark, tables_dir, "documents"), model)
    return piece_tokenizer.decode_documents(encoded, model).select(
        "doc_id", F.size("ids").alias("n_ids"), "ids", F.sha2("text", 256).alias("decoded_sha256"))


def benchmark_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity, learnt from four fifths of the labels."""
    return toxicity.score_toxicity(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings in 40 clusters."""
    return clustering.cluster_vectors(_table(spark, tables_dir, "embeddings"))
