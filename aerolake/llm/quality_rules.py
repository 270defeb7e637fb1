"""Quality rules as a short-circuit cascade: the best value for its cost goes first."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.words import Words, map_batches, split_words, text_slices

SYMBOLS = "[#*$%&|<>]"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    lines = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    offsets = np.asarray(lines.offsets, np.int64) - lines.offsets[0].as_py()
    coded = lines.flatten().dictionary_encode()
    worded = np.asarray(pc.match_substring_regex(coded.dictionary, r"[^\x20\x09-\x0D]"), bool)
    code = np.asarray(coded.indices, np.int64)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    keep = worded[code]
    later = pd.Series(owner[keep] * (len(worded) + 1) + code[keep]).duplicated().to_numpy()
    return np.bincount(owner[keep][later], minlength=len(texts))


def repeated_words(words: Words, window: int = WINDOW) -> np.ndarray:
    """Words inside a window of words that the same text has twice or more."""
    n = len(words.codes)
    if n < window:
        return np.zeros(len(words.bounds) - 1, np.int64)
    owner = words.owner()
    # Number the windows by content and text, one word longer at a time.
    width = len(words.vocabulary)
    number = pd.factorize(owner * width + words.codes)[0]
    for step in range(1, window):
        number = pd.factorize(number[:-1] * width + words.codes[step:])[0]
    inside = owner[:n - window + 1] == owner[window - 1:]
    twice = np.zeros(n - window + 1, bool)
    twice[inside] = np.bincount(number[inside])[number[inside]] > 1
    edges = np.zeros(n + 1, np.int64)
    edges[:n - window + 1] += twice
    edges[window:] -= twice
    return words.per_text((np.cumsum(edges[:-1]) > 0).astype(np.int64))


def base_counts(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """The counts that every text gets, whatever the rules decide."""
    symbols = np.asarray(pc.count_substring_regex(words.vocabulary, SYMBOLS), np.int64)
    chars = np.asarray(pc.utf8_length(words.vocabulary), np.int64)
    return dict(zip(COUNTS, (np.diff(words.bounds), words.per_text(chars[words.codes]),
                             words.per_text(symbols[words.codes]), duplicate_lines(texts), repeated_words(words))))


def _share(words: Words, hit: pa.Array) -> np.ndarray:
    """Share of each text's words for which ``hit``, given by vocabulary, is true."""
    return words.per_text(np.asarray(hit, np.int64)[words.codes]) / np.maximum(np.diff(words.bounds), 1)


def odd_word_length(texts: pa.Array, words: Words) -> np.ndarray:
    """Words of fewer than 2 or more than 20 characters on average."""
    chars = words.per_text(np.asarray(pc.utf8_length(words.vocabulary), np.int64)[words.codes])
    mean = chars / np.maximum(np.diff(words.bounds), 1)
    return (mean < 2) | (mean > 20)


def many_symbols(texts: pa.Array, words: Words) -> np.ndarray:
    """A symbol in more than a fifth of the words."""
    return _share(words, pc.match_substring_regex(words.vocabulary, SYMBOLS)) > 0.2


def few_letters(texts: pa.Array, words: Words) -> np.ndarray:
    """More than two fifths of the words without a letter."""
    return _share(words, pc.match_substring_regex(words.vocabulary, r"\pL")) < 0.6


def shouting(texts: pa.Array, words: Words) -> np.ndarray:
    """More than half of the words in capitals."""
    return _share(words, pc.match_substring_regex(words.vocabulary, r"^\P{Ll}*\p{Lu}\P{Ll}*\p{Lu}\P{Ll}*$")) > 0.5


def repeated_lines(texts: pa.Array, words: Words) -> np.ndarray:
    """More than three tenths of the lines are copies of earlier ones."""
    lines = np.asarray(pc.count_substring(pc.fill_null(texts, ""), "\n"), np.int64) + 1
    return duplicate_lines(texts) > 0.3 * lines


Rule = Callable[[pa.Array, Words], np.ndarray]
RULES: dict[str, Rule] = {rule.__name__: rule for rule in
                          (odd_word_length, many_symbols, few_letters, shouting, repeated_lines)}


def plan_cascade(sample: pa.Array, rules: dict[str, Rule] = RULES) -> list[str]:
    """Names of ``rules`` by rejected texts per second on ``sample``, best first.

    The order changes the cost only: a text is kept if no rule rejects it.
    """
    worth = {}
    for name, rule in rules.items():
        words = split_words(sample)
        start = time.perf_counter()
        rejected = int(rule(sample, words).sum()) if len(sample) else 0
        worth[name] = (rejected + 0.5) / (time.perf_counter() - start + 1e-6)
    return sorted(worth, key=worth.get, reverse=True)


def run_cascade(texts: pa.Array, alive: np.ndarray, order: list[str],
                rules: dict[str, Rule] = RULES) -> np.ndarray:
    """Which texts marked in ``alive`` pass every rule; each rule sees the survivors only."""
    alive = alive.copy()
    words, at = None, np.zeros(0, np.int64)
    for name in order:
        left = np.flatnonzero(alive)
        if not len(left):
            break
        if words is None or len(left) < len(at) // 2:
            at, mine = left, texts.take(pa.array(left))
            words = split_words(mine)
        alive[at[rules[name](mine, words)]] = False
    return alive


def judge_quality(docs: DataFrame, sample_rows: int = 400) -> DataFrame:
    """Counts and verdict for every whole text of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, the counts of :data:`COUNTS`, ``base_failed`` (fewer
    than 10 words, or over a fifth of them in repeated windows) and ``kept``.
    The rules' costs are estimated on about ``sample_rows`` texts. Null texts
    have no words and fail.
    """
    total = docs.count()
    share = int((1 << 30) * min(1.0, sample_rows / max(total, 1)))
    sample = docs.where(F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(1 << 30)) < share).select("text").toArrow()
    order = plan_cascade(sample["text"].combine_chunks().cast(pa.string()))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = batch.column("text")
            counts = base_counts(texts, split_words(texts))
            failed = ((counts["n_words"] < MIN_WORDS)
                      | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), **counts, "base_failed": failed,
                "kept": run_cascade(texts, ~failed, order)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), judge,
                       f"doc_id {kind}, {', '.join(f'{name} long' for name in COUNTS)}, base_failed boolean, kept boolean")
