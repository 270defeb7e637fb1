"""Clean a document corpus and pack it for training, stage by stage.

``run`` applies :data:`STAGES` to the ``documents`` table of a folder. Each
stage works on all that the one before it kept, written as Parquet between
them. Rows may share a ``doc_id`` or have none; each stays or goes by itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm import exact_dedup, language_id, packing, simhash_dedup, substring_dedup
from aerolake.llm.jobs import tokenizer_path
from aerolake.llm.workspace import Workspace

# A text in one language has about 0.9 of its probability in it, one half in another about 0.5.
MIN_LANGUAGE_SCORE = 0.65


def _free_name(docs: DataFrame, name: str) -> str:
    while name in docs.columns:
        name += "_"
    return name


def _keep_one(spark: SparkSession, docs: DataFrame, choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows of ``docs`` that ``choose`` returns, each told apart by a number written with it.

    ``choose`` gets ``text`` and a ``doc_id`` that is unique and never null. It
    sorts like the document's own id, null last.
    """
    row = _free_name(docs, "row_number")
    with Workspace(spark) as work:
        rows = work.table(docs.withColumn(row, F.monotonically_increasing_id()))
        unique = F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"), F.col(row).alias("row"))
        kept = choose(rows.select(unique.alias("doc_id"), "text")).select(F.col("doc_id.row").alias(row))
        return work.result(rows.join(kept, row, "left_semi").select(*(F.col(f"`{c}`") for c in docs.columns)))


def keep_identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not clearly in one language, and name missing languages.

    Those are texts without a letter, texts that mix languages and texts that are like none of
    the languages that documents name. A null ``lang`` becomes the predicted one. If no document
    names its language, all texts with a letter stay, and ``lang`` stays null.
    """
    label = _free_name(docs, "lang_pred")
    score = _free_name(docs, f"{label}_score")
    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify_languages(lettered, language_id.fit_network(docs), label, score)
    clear = found.where((F.col(label) == language_id.UNKNOWN) | (F.col(score) >= MIN_LANGUAGE_SCORE))
    named = F.coalesce("lang", F.when(F.col(label) != language_id.UNKNOWN, F.col(label))).alias("lang")
    return clear.select(*(named if c == "lang" else F.col(f"`{c}`") for c in docs.columns))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, of each group of equal texts."""
    return _keep_one(spark, docs, lambda rows: exact_dedup.group_duplicates(rows).where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, of each group of near duplicates."""
    return _keep_one(spark, docs, lambda rows: simhash_dedup.near_duplicates(rows).where("doc_id = component_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that occur more than once; ``n_chars`` follows the text."""
    cleaned = substring_dedup.remove_repeats(docs)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        cleaned = cleaned.withColumn("n_chars", F.char_length("text").cast(kind))
    return cleaned


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place what is left in training sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("language", keep_identified_languages),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sequences packed from the cleaned ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with Workspace(spark) as work:
        for _, stage in STAGES[:-1]:
            docs = work.table(stage(spark, docs, sf_dir))
        return STAGES[-1][1](spark, docs, sf_dir)
