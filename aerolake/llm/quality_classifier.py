"""Quality grades by cumulative-link regression on hashed text features."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm import ordinal
from aerolake.llm.samples import labelled_texts
from aerolake.llm.words import Words, map_batches, split_words, string_hashes, text_slices

BUCKETS = 2048
GRADES = 3
# Shares of words are small numbers; this brings features to about one.
SCALE = 10.0


def word_buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Two buckets for each word of the vocabulary: of the word, and of its shape.

    The shape has ``A``, ``a`` and ``0`` for runs of capitals, other letters
    and digits, and keeps the other characters.
    """
    half = np.uint64(BUCKETS // 2 - 1)
    shapes = words.vocabulary
    for pattern, sign in ((r"\p{Lu}+", "A"), (r"[\p{Ll}\p{Lo}\p{Lt}\p{Lm}]+", "a"), (r"\p{N}+", "0")):
        shapes = pc.replace_substring_regex(shapes, pattern, sign)
    coded = shapes.dictionary_encode()
    shape = (string_hashes(coded.dictionary) % half)[np.asarray(coded.indices, np.int64)]
    word = string_hashes(pc.utf8_lower(words.vocabulary)) % half + half
    return word.astype(np.int64), shape.astype(np.int64)


def repeats(words: Words) -> np.ndarray:
    """Whether each word equals the one before it in its text."""
    same = np.zeros(len(words.codes), bool)
    same[1:] = words.codes[1:] == words.codes[:-1]
    same[words.bounds[:-1][np.diff(words.bounds) > 0]] = False
    return same


def features(words: Words) -> np.ndarray:
    """Share of a text's words in each bucket; the last bucket counts repeats."""
    found = np.zeros((len(words.bounds) - 1, BUCKETS), np.float32)
    if len(words.codes):
        owner = words.owner()
        for bucket in word_buckets(words):
            np.add.at(found, (owner, bucket[words.codes]), 1)
        found[:, -1] = words.per_text(repeats(words).astype(np.int64))
    return SCALE * found / np.maximum(np.diff(words.bounds), 1)[:, None]


def scores(words: Words, weights: np.ndarray) -> np.ndarray:
    """``features(words) @ weights`` without the matrix."""
    if not len(words.codes):
        return np.zeros(len(words.bounds) - 1)
    word, shape = word_buckets(words)
    each = (weights[word] + weights[shape])[words.codes] + weights[-1] * repeats(words)
    return SCALE * words.per_text(each) / np.maximum(np.diff(words.bounds), 1)


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 1000) -> ordinal.OrdinalModel:
    """Learn from about ``per_class`` labelled documents of each grade.

    The rating joins both labels: 0 for poor quality, 1 for good but toxic
    text, 2 for good and clean text.
    """
    rating = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    sample = labelled_texts(docs, labels.select("doc_id", rating.alias("rating")), "rating", per_class)
    words = split_words(sample["text"].combine_chunks().cast(pa.string()))
    return ordinal.fit(features(words), np.asarray(sample["rating"], np.int64), GRADES)


def grade_quality(docs: DataFrame, model: ordinal.OrdinalModel, cut: float = 0.5) -> DataFrame:
    """Grade every whole text: ``doc_id``, ``expected_grade`` (0 to 2), ``p_good``
    (chance of grade 1 at least), ``p_best`` and ``kept`` (``p_good`` above ``cut``).

    Texts without words, null ones included, have expected grade 0 and are not kept.
    """

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = split_words(batch.column("text"))
            tails = model.tails(scores(words, model.weights)) * (np.diff(words.bounds) > 0)[:, None]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "expected_grade": tails.sum(1), "p_good": tails[:, 0],
                "p_best": tails[:, 1], "kept": tails[:, 0] > cut})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), grade,
                       f"doc_id {kind}, expected_grade double, p_good double, p_best double, kept boolean")
