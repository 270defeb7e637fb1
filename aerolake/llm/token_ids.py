"""Token ids of whole texts from an encoder that sees each different word once.

The word-level vocabularies served here never join characters across white
space, so a text's ids are those of its words in order.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aerolake.llm.words import Words, split_words

# A word of plain letters with ASCII punctuation behind it falls into two parts
# that are encoded apart. Apostrophes may start a contraction and stay out.
PLAIN = r"^(?P<core>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<tail>[!-&(-/:-@\[-`{-~]*)$"
CACHED_WORDS = 250_000


# Lower-case letters in composed form: already normalised, and one word to the tokenizer.
PLAIN_WORD = re.compile("[a-zß-öø-ÿ]+")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


BYTE_TABLE = dict(enumerate(byte_characters()))


def spelled(word: str) -> str:
    """A word with each of its UTF-8 bytes as the vocabulary writes it."""
    return word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(BYTE_TABLE)


class TokenIds:
    """Remembers the ids of up to ``cached`` strings between batches of a task."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], cached: int = CACHED_WORDS):
        self.encode, self.cached = encode, cached
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {"": 0}
        self.ids, self.starts, self.sizes = array("I"), array("q", [0]), array("q", [0])

    def _lookup(self, strings: list[str]) -> np.ndarray:
        missing = [s for s in strings if s not in self.places]
        for s, ids in zip(missing, self.encode(missing)):
            self.places[s] = len(self.starts)
            self.starts.append(len(self.ids))
            self.sizes.append(len(ids))
            self.ids.extend(ids)
        return np.fromiter(map(self.places.__getitem__, strings), np.int64, len(strings))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``texts`` in one array; text ``i`` owns ``bounds[i]`` to ``bounds[i + 1]``."""
        return self.of_words(split_words(texts))

    def of_words(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        if len(self.places) > self.cached:
            self._forget()
        if not len(words.codes):
            return np.zeros(0, np.uint32), np.zeros(len(words.bounds), np.int64)
        parts = pc.extract_regex(words.vocabulary, PLAIN)
        heads = pc.if_else(parts.is_valid(), pc.utf8_lower(pc.struct_field(parts, "core")),
                           words.vocabulary).dictionary_encode()
        tails = pc.fill_null(pc.if_else(parts.is_valid(), pc.struct_field(parts, "tail"), ""), "").dictionary_encode()
        places = np.stack([self._lookup(x.dictionary.to_pylist())[np.asarray(x.indices, np.int64)]
                           for x in (heads, tails)], 1)
        spans = places[words.codes].ravel()
        sizes = np.frombuffer(self.sizes, np.int64)[spans]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(np.frombuffer(self.starts, np.int64)[spans] - ends + sizes, sizes)
        bounds = np.concatenate([[0], ends[1::2]])[words.bounds]
        return np.frombuffer(self.ids, np.uint32)[at] if len(self.ids) else np.zeros(0, np.uint32), bounds
