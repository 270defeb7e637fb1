"""The corpus pipeline, stage by stage, on odd rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import prose


def test_stages_keep_columns_and_clean_documents(spark, odd_docs, no_docs, tmp_path):
    for name, docs in (("odd", odd_docs), ("none", no_docs)):
        kept = [docs.count()]
        for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
            out = stage(spark, docs, str(tmp_path))
            assert out.columns == docs.columns
            out.write.parquet(str(tmp_path / f"{name}{i}"))
            docs = spark.read.parquet(str(tmp_path / f"{name}{i}"))
            kept.append(docs.count())
        assert kept == sorted(kept, reverse=True)
        packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
        assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
        if name == "odd":
            left = {r.doc_id: r.text for r in docs.collect()}
            texts = [r.text for r in odd_docs.collect() if r.doc_id in left]
            assert len(texts) >= 70 and "12 34 ###" not in texts


def test_texts_stay_when_no_language_is_known(spark, odd_docs):
    docs = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_identified_languages(spark, docs, "")
    assert kept.count() == docs.where(F.col("text").rlike(r"\p{L}")).count() > 70


def test_one_copy_of_a_repeated_row_reaches_packing(spark):
    rng = random.Random(8)
    first, second, third = (" ".join(prose(rng, 200)) for _ in range(3))
    rows = [(1, first)] * 3 + [(None, second)] * 3 + [(None, third), (2, third)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for stage in (corpus_pipeline.drop_exact_duplicates, corpus_pipeline.drop_near_duplicates):
        alone = stage(spark, docs, "")
        assert sorted(alone.collect(), key=str) == sorted([(1, first), (2, third), (None, second)], key=str)
    docs = corpus_pipeline.drop_near_duplicates(spark, corpus_pipeline.drop_exact_duplicates(spark, docs, ""), "")
    left = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert {r.text for r in left.collect()} == {first, second, third}


def test_missing_languages_are_named(spark, odd_docs):
    kept = corpus_pipeline.keep_identified_languages(spark, odd_docs, "")
    assert odd_docs.where("lang is null").count() and not kept.where("lang is null").count()


def test_texts_in_mixed_languages_are_dropped(spark):
    """Two made-up languages, of different syllables; some texts are half in either."""
    rng = random.Random(3)

    def words(syllables: list[str], n: int) -> str:
        return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n))

    first, second = ["ba", "ne", "ti"], ["ko", "ru", "vy"]
    rows = [(i, words(s, 60), lang) for i, (s, lang) in enumerate([(first, "x"), (second, "y")] * 40)]
    mixed = [(100 + i, f"{words(first, 30)} {words(second, 30)}", lang) for i, lang in enumerate(["x", "y", None])]
    docs = spark.createDataFrame([*rows, *mixed], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_identified_languages(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == rows
