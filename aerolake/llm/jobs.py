"""One job per corpus operator, over the Parquet tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm import (
    bpe,
    collocations,
    exact_dedup,
    language_id,
    packing,
    quality_classifier,
    quality_rules,
    sharding,
    simhash_dedup,
    substring_dedup,
    toxicity,
    vector_search,
    whitening,
)

TOKENIZER_FILE = "word_bpe_49k.json"


def tokenizer_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def toxicity_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected toxicity grade of every document, learned from the labelled ones."""
    docs = _table(spark, folder, "documents")
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, _table(spark, folder, "labels")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document. A quarter, chosen by checksum of the id, is held out of training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)))
    network = language_id.fit_network(docs.where(~F.col("held_out")))
    found = language_id.identify_languages(docs.select("doc_id", "held_out", "text"), network)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of near-equal bytes, with each document's slot."""
    return sharding.shard_documents(_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal text, white space apart."""
    return exact_dedup.group_duplicates(_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts behind the quality rules, and the verdict, for every document."""
    return quality_rules.judge_quality(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_path())


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints are at most four bits apart."""
    return simhash_dedup.near_duplicates(_table(spark, folder, "documents"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count, and digests of ids and decoded text, of every document."""
    return bpe.round_trip(_table(spark, folder, "documents"), tokenizer_path())


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected quality grade of every document, learned from the labelled ones."""
    docs = _table(spark, folder, "documents")
    return quality_classifier.grade_quality(
        docs, quality_classifier.fit_quality(docs, _table(spark, folder, "labels")))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when passages of 35 words or more that repeat are removed."""
    return substring_dedup.measure_repeats(_table(spark, folder, "documents"))


def closest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector."""
    return vector_search.best_matches(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.collocations(_table(spark, folder, "documents"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector along the eight directions of largest variance, made equally wide."""
    vectors = _table(spark, folder, "embeddings")
    return whitening.whiten(vectors, whitening.fit_whitening(vectors))
