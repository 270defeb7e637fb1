"""Small corpora for the operator tests, all made up here."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, keep_id string, shard string, rank int"


def prose(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice(["ba", "ne", "ti", "so", "lu", "the"]) for _ in range(rng.randint(1, 3))) for _ in range(n)]


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Nulls, blanks, copies, near copies, shared passages, long and repetitive texts."""
    rng = random.Random(5)
    passage, base = prose(rng, 60), prose(rng, 400)
    texts: list[str | None] = [
        None, None, "", "", "   ", "\n\t ", "one", "One", "a b c", "a  b\tc", "12 34 ###", " ", "x y",
        "same line\nsame line\n\nsame line", "loop " * 200, "ab cd " * 90, "ab cd " * 90, " ".join(prose(rng, 9000)),
        "İstanbul ΣΣ it's WE'LL <|endoftext|> naïve\x1cz", "IDIOT! idiot, trash."]
    texts += [" ".join(base)] * 12
    for _ in range(25):  # near copies of one text, a few words apart
        words = list(base)
        for _ in range(rng.randint(1, 3)):
            words[rng.randrange(400)] = "changed"
        texts.append(" ".join(words))
    texts += [" ".join(prose(rng, 20) + passage + prose(rng, rng.randint(0, 30))) for _ in range(15)]
    texts += [" ".join(prose(rng, rng.randint(1, 120))) for _ in range(60)]
    return texts


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts with columns that share names with results, and one row twice."""
    rows = [(i * 3 + 1, t, None if i % 7 == 0 else "en", None, None, "k", "s", i) for i, t in enumerate(odd_texts)]
    return spark.createDataFrame([*rows, rows[-1]], SCHEMA).repartition(5, F.col("rank"))


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def vocabulary_file() -> str:
    from aerolake.llm.jobs import tokenizer_path
    return tokenizer_path()


@pytest.fixture(scope="session")
def corpus(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
