"""Toxicity severity by cumulative-link regression on words and parts of words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from aerolake.llm import ordinal
from aerolake.llm.samples import texts_by_language
from aerolake.llm.words import BYTE_VALUES, Words, map_batches, span_hashes, split_words, string_hashes, text_slices

PUNCTUATION = "".join(map(chr, [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]))
BUCKETS = 1 << 20
# Beginnings of words have 2 to 8 characters, pieces from anywhere in a word 3 to 5.
BEGINNINGS = range(2, 9)
PIECES = range(3, 6)
# Features that each language contributes, the most telling first.
PER_LANGUAGE = 200
# What each grade counts in the fit. Clean texts count most, so that few of them are taken for toxic.
GRADE_WEIGHTS = (4, 1, 1)
# Words whose parts are held at once.
BLOCK_WORDS = 1 << 15


def plain_words(vocabulary: pa.Array) -> pa.Array:
    """Words in lower case without the punctuation around them."""
    return pc.utf8_trim(pc.utf8_lower(vocabulary), PUNCTUATION)


def word_features(plain: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """:func:`_block_features` of a vocabulary of any size."""
    for first in range(0, len(plain), BLOCK_WORDS):
        for word, bucket in _block_features(plain[first:first + BLOCK_WORDS]):
            yield word + first, bucket


def _block_features(plain: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of each word, its beginnings and its pieces, as pairs of word number and bucket.

    Beginnings find inflected words; pieces find them where no spaces part
    words. A feature that a word has twice is listed twice.
    """
    space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    marked = pc.binary_join_element_wise(space, plain.cast(pa.large_string()), nothing, nothing)
    marked = pa.concat_arrays([marked.cast(pa.large_binary())])
    offsets = np.frombuffer(marked.buffers()[1], np.int64)[:len(marked) + 1]
    raw = np.frombuffer(marked.buffers()[2], np.uint8)[:offsets[-1]]
    chars = np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))
    edges = np.searchsorted(chars, offsets)
    values = BYTE_VALUES[raw]

    def buckets(first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return (span_hashes(values, first, last) % np.uint64(BUCKETS)).astype(np.int64)

    full = np.flatnonzero(np.diff(edges) > 1)
    yield full, (string_hashes(plain.take(pa.array(full))) % np.uint64(BUCKETS)).astype(np.int64)
    for n in BEGINNINGS:
        word = np.flatnonzero(np.diff(edges) > n)
        yield word, buckets(chars[edges[word]], chars[edges[word] + n + 1])
    owner = np.repeat(np.arange(len(marked)), np.diff(edges))
    inner = np.flatnonzero(np.diff(owner, prepend=-1) == 0)
    for n in PIECES:
        first = inner[inner + n <= edges[owner[inner] + 1]]
        yield owner[first], buckets(chars[first], chars[first + n])


def telling_features(words: Words, toxic: np.ndarray, language: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets typical of toxic texts in some language, in order, and how telling each is (up to 1).

    A bucket's support is the number of different pairs of a word in it and
    the word before, so a passage copied into many texts counts once.
    """
    if not len(words.codes):
        return np.zeros(0, np.int64), np.zeros(0)
    plain = plain_words(words.vocabulary).dictionary_encode()
    code = np.asarray(plain.indices, np.int64)[words.codes]
    before = np.concatenate([[-1], code[:-1]])
    before[words.bounds[:-1][np.diff(words.bounds) > 0]] = -1
    width = len(plain.dictionary) + 1
    owner = words.owner()
    strength = np.zeros(BUCKETS)
    for each in np.unique(language):
        seen = []
        for label in (0, 1):
            mine = (language[owner] == each) & (toxic[owner] == label)
            contexts = np.unique(code[mine] * width + before[mine] + 1)
            seen.append(np.bincount(contexts // width, minlength=width))
        if not seen[0].any() or not seen[1].any():
            continue
        base = seen[1].sum() / (seen[0].sum() + seen[1].sum())
        used = np.flatnonzero(seen[0] + seen[1])
        outside, inside = np.zeros(BUCKETS), np.zeros(BUCKETS)
        for word, bucket in word_features(plain.dictionary.take(pa.array(used))):
            outside += np.bincount(bucket, seen[0][used[word]], BUCKETS)
            inside += np.bincount(bucket, seen[1][used[word]], BUCKETS)
        share = inside / np.maximum(inside + outside, 1)
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = (np.where(inside > 0, inside * np.log(share / base), 0)
                    + np.where(outside > 0, outside * np.log((1 - share) / (1 - base)), 0))
        gain[share <= base] = 0
        best = np.argsort(-gain, kind="stable")[:PER_LANGUAGE]
        strength[best] = np.maximum(strength[best], gain[best] / max(gain[best[0]], 1e-9))
    chosen = np.flatnonzero(strength)
    return chosen, strength[chosen]


@dataclass
class SparseRows:
    """A matrix given by the places and values of its cells, for products with vectors."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]

    @property
    def T(self) -> "SparseRows":
        return SparseRows(self.column, self.row, self.value, self.shape[::-1])

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * vector[self.column], self.shape[0])


@dataclass
class ToxicityModel:
    """Telling buckets, how far each counts, and the ordinal regression on them."""

    buckets: np.ndarray
    strength: np.ndarray
    regression: ordinal.OrdinalModel

    def features(self, words: Words) -> SparseRows:
        """Logarithm of how often each text has each telling bucket, times its strength.

        A weak bucket thus needs a larger weight, which regularisation holds down.
        """
        texts, width = len(words.bounds) - 1, len(self.buckets)
        if not width or not len(words.codes):
            return SparseRows(*np.zeros((2, 0), np.int64), np.zeros(0), (texts, width))
        place = np.full(BUCKETS, -1, np.int32)
        place[self.buckets] = np.arange(width)
        found = [(word[hit], at[hit]) for word, bucket in word_features(plain_words(words.vocabulary))
                 for at in [place[bucket]] for hit in [at >= 0]]
        word, column = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(word, kind="stable")
        column, first = column[order], np.searchsorted(word[order], np.arange(len(words.vocabulary) + 1))
        many = np.diff(first)[words.codes]
        start = np.repeat(first[words.codes] - np.cumsum(many) + many, many)
        cells = np.repeat(words.owner(), many) * width + column[start + np.arange(len(start))]
        cells, count = np.unique(cells, return_counts=True)
        return SparseRows(cells // width, cells % width, np.log1p(count) * self.strength[cells % width], (texts, width))

    def tails(self, words: Words) -> np.ndarray:
        return self.regression.tails(self.features(words) @ self.regression.weights)


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 3000) -> ToxicityModel:
    """Learn from labelled documents, at most about ``per_class`` toxic and as many clean ones.

    Languages (``lang`` of ``docs``) share the sample evenly, and each brings
    its own telling features. The labels tell toxic from clean only; how
    severe a toxic text is comes from its words, see :func:`severity_grades`.
    """
    sample = texts_by_language(docs, labels, "toxic", per_class)
    words = split_words(sample["text"].combine_chunks().cast(pa.string()))
    return fit_words(words, np.asarray(sample["toxic"], np.int64), np.array(sample["lang"].to_pylist(), str))


def severity_grades(features: SparseRows, toxic: np.ndarray) -> np.ndarray:
    """Grade 0 for clean texts, 2 for toxic ones with more telling matter than the median toxic text, else 1.

    The matter of a text is the plain sum of its features, before any weight is learned.
    """
    matter = features @ np.ones(features.shape[1])
    usual = np.median(matter[toxic == 1]) if toxic.any() else 0
    return toxic * (1 + (matter > usual))


def fit_words(words: Words, toxic: np.ndarray, language: np.ndarray) -> ToxicityModel:
    """:func:`fit_toxicity` on texts in hand; the thresholds of all grades are fitted together."""
    model = ToxicityModel(*telling_features(words, toxic, language), ordinal.OrdinalModel(np.zeros(0), np.zeros(2)))
    features = model.features(words)
    model.regression = ordinal.fit(features, severity_grades(features, toxic), len(GRADE_WEIGHTS), l2=1e-4,
                                   weight=GRADE_WEIGHTS)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Severity of every whole text: ``doc_id``, ``severity`` (expected grade, 0 to 2),
    ``p_toxic`` and ``p_severe`` (chances of grade 1 and 2 at least), ``toxic``.

    Null and empty texts have no features and are scored as such.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            tails = model.tails(split_words(batch.column("text")))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "severity": tails.sum(1), "p_toxic": tails[:, 0],
                "p_severe": tails[:, 1], "toxic": tails[:, 0] > 0.5})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), score,
                       f"doc_id {kind}, severity double, p_toxic double, p_severe double, toxic boolean")
