"""Byte-pair encoding by backtracking over longest matches, and decoding by offsets."""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from aerolake.llm.token_ids import PLAIN_WORD, TokenIds, spelled
from aerolake.llm.words import map_batches, text_slices

WORD_END = "</w>"
# In the automaton, the last character of a word is written this far up in Unicode.
END_SHIFT = 0x1000


class Codec:
    """Encoder and decoder for a word-level BPE vocabulary in the tokenizers format.

    A text is normalised (NFC, lower case), split into words by the file's own
    pattern, and every word is encoded by itself. All longest token matches of a
    word come from one pass of an Aho-Corasick automaton. The encoder takes the
    longest token that may follow the one before it, and steps back where none
    may; every position is given up at most once, so the time is linear. Two
    tokens may stand side by side if merging in order would never have joined
    characters across their border, which ``compatible`` reads off the merges.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pattern = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        # Tokens are numbered in the order in which merging makes them.
        merged = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        made = {a + b for a, b in merged}
        base = [t for t in vocabulary if t not in made]
        number = {t: i for i, t in enumerate(base)}
        self.halves = [(i, i) for i in range(len(base))]
        self.joined: dict[tuple[int, int], int] = {}
        for a, b in merged:
            whole = a + b
            if whole not in number:
                number[whole] = len(self.halves)
                self.halves.append((number[a], number[b]))
            self.joined.setdefault((number[a], number[b]), number[whole])
        self.token_id = [vocabulary[t] for t in number]
        self.known: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for token, i in number.items():
            symbols = self._symbols(token[:-len(WORD_END)]) if token.endswith(WORD_END) and token != WORD_END else token
            self.automaton.add_word(symbols, (i, len(symbols)))
        self.automaton.make_automaton()
        # Decoding joins the tokens' strings with spaces.
        strings = {**{i: t for t, i in vocabulary.items()}, **{i: t for t, i in self.special.items()}}
        pieces = [(strings.get(i, "") + " ").encode() for i in range(max(strings) + 1)]
        self.offsets = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])
        self.text = np.frombuffer(b"".join(pieces), np.uint8)

    @staticmethod
    def _symbols(word: str) -> str:
        return word[:-1] + chr(ord(word[-1]) + END_SHIFT)

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging in order can leave ``left`` and ``right`` side by side."""
        found = self.known.get((left, right))
        if found is None:
            if len(self.known) > 1_000_000:
                self.known.clear()
            found = self.known[left, right] = self._compatible(left, right)
        return found

    def _compatible(self, left: int, right: int) -> bool:
        # Undo the later of the two tokens' last merges, again and again; a merge
        # across the border that came before the merge just undone would have won.
        undone = len(self.halves)
        while True:
            across = self.joined.get((left, right))
            if across is not None and across < undone:
                return False
            left_half, right_half = self.halves[left][1], self.halves[right][0]
            if left_half == left and right_half == right:
                return True
            # At equal numbers the left one was merged first.
            if left_half != left and (left > right or right_half == right):
                undone, left = left, left_half
            else:
                undone, right = right + 1, right_half

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word of byte characters."""
        symbols = self._symbols(word)
        matches: list[list[tuple[int, int]]] = [[] for _ in symbols]
        for last, (token, size) in self.automaton.iter(symbols):
            matches[last + 1 - size].append((token, last + 1))
        reachable = [True] * (len(symbols) + 1)
        at, tokens = 0, []
        while at < len(symbols):
            for token, end in reversed(matches[at]):
                if reachable[end] and (not tokens or self.compatible(tokens[-1][0], token)):
                    tokens.append((token, at))
                    at = end
                    break
            else:
                reachable[at] = False
                at = tokens.pop()[1]
        return [self.token_id[token] for token, _ in tokens]

    def encode(self, text: str) -> list[int]:
        if PLAIN_WORD.fullmatch(text):
            return self.encode_word(spelled(text))
        ids: list[int] = []
        for part in self.special_pattern.split(text):
            if part in self.special:
                ids.append(self.special[part])
                continue
            # Lower case one by one: a final sigma is no special case here.
            lower = "".join(map(str.lower, unicodedata.normalize("NFC", part)))
            for word in self.pattern.findall(lower):
                ids += self.encode_word(spelled(word))
        return ids

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 text of ``ids``: a table of offsets says where each token's bytes lie."""
        starts, sizes = self.offsets[ids], self.offsets[ids.astype(np.int64) + 1] - self.offsets[ids]
        ends = np.cumsum(sizes)
        if not len(ends):
            return b""
        return self.text[np.arange(ends[-1]) + np.repeat(starts - ends + sizes, sizes)].tobytes()[:-1]


@lru_cache(maxsize=1)
def _shared(path: str) -> tuple[Codec, TokenIds]:
    """One codec for all tasks of a worker process."""
    codec = Codec(path)
    return codec, TokenIds(lambda strings: [codec.encode(s) for s in strings])


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode every whole text of ``docs`` (``doc_id``, ``text``; null is empty).

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (ids as little-endian
    32-bit integers) and ``decoded_sha256``. An empty text has no tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, ids_of = _shared(tokenizer_path)
        for batch in text_slices(batches):
            ids, bounds = ids_of(batch.column("text"))
            own = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_tokens": np.diff(bounds),
                "ids_sha256": [hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in own],
                "decoded_sha256": [hashlib.sha256(codec.decode(x)).hexdigest() for x in own]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), run,
                       f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
