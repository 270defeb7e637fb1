"""Language identification with a bidirectional recurrent network over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from aerolake.llm.samples import class_sample
from aerolake.llm.words import Words, map_batches, split_words, text_slices

UNKNOWN = "und"
HIDDEN = 16
# The network reads one word at a time; longer words are read in pieces.
PIECE_BYTES = 32
BLOCK_WORDS = 4096
# Larger slices repeat more words, each of which is read once.
SLICE_BYTES = 4 << 20


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.float32(0.5) * (1 + np.tanh(np.float32(0.5) * x))


@dataclass
class ByteNetwork:
    """Gated recurrent units in both directions, with a language for every byte.

    ``weights`` has, for each direction, the gates' inputs by byte value
    (``inputs``) and by state (``states``), and the output layer.
    """

    languages: list[str]
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def create(cls, languages: list[str], seed: int = 0) -> "ByteNetwork":
        draw = np.random.default_rng(seed)
        n = len(languages)
        return cls(languages, {
            "inputs": draw.normal(0, 0.3, (2, 256, 3 * HIDDEN)).astype(np.float32),
            "states": draw.normal(0, 0.25, (2, HIDDEN, 3 * HIDDEN)).astype(np.float32),
            "outputs": draw.normal(0, 0.2, (2, HIDDEN, n)).astype(np.float32),
            "bias": np.zeros(n, np.float32)})

    def run(self, words: np.ndarray, trace: list | None = None) -> np.ndarray:
        """Language probabilities at every byte of equally long ``words`` (n by length)."""
        length = words.shape[1]
        both = np.stack([words, words[:, ::-1]])
        state = np.zeros((2, len(words), HIDDEN), np.float32)
        seen = np.empty((2, length, len(words), HIDDEN), np.float32)
        rows = np.arange(2)[:, None]
        for t in range(length):
            given = self.weights["inputs"][rows, both[:, :, t]]
            held = state @ self.weights["states"]
            gates = _sigmoid(given[..., :2 * HIDDEN] + held[..., :2 * HIDDEN])
            keep, reset = gates[..., :HIDDEN], gates[..., HIDDEN:]
            new = np.tanh(given[..., 2 * HIDDEN:] + reset * held[..., 2 * HIDDEN:])
            if trace is not None:
                trace.append((state, keep, reset, new, held[..., 2 * HIDDEN:]))
            state = new + keep * (state - new)
            seen[:, t] = state
        seen[1] = seen[1, ::-1].copy()
        if trace is not None:
            trace.append(seen)
        logits = seen[0] @ self.weights["outputs"][0] + seen[1] @ self.weights["outputs"][1] + self.weights["bias"]
        odds = np.exp(logits - logits.max(-1, keepdims=True))
        return odds / odds.sum(-1, keepdims=True)

    def gradients(self, words: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss over all bytes, and its slopes by backpropagation through time."""
        trace: list = []
        chance = self.run(words, trace)
        seen = trace.pop()
        n, length = words.shape
        target = chance[:, np.arange(n), labels]
        error = chance.copy()
        error[:, np.arange(n), labels] -= 1
        error /= n * length
        slopes = {k: np.zeros_like(v) for k, v in self.weights.items()}
        slopes["bias"] = error.sum((0, 1))
        for d in range(2):
            slopes["outputs"][d] = np.tensordot(seen[d], error, ((0, 1), (0, 1)))
        back = np.stack([error @ self.weights["outputs"][0].T, (error @ self.weights["outputs"][1].T)[::-1]])
        both = np.stack([words, words[:, ::-1]])
        carried = np.zeros((2, n, HIDDEN), np.float32)
        for t in range(length - 1, -1, -1):
            state, keep, reset, new, held = trace[t]
            total = back[:, t] + carried
            d_new = total * (1 - keep) * (1 - new**2)
            d_keep = total * (state - new) * keep * (1 - keep)
            d_reset = d_new * held * reset * (1 - reset)
            by_state = np.concatenate([d_keep, d_reset, d_new * reset], -1)
            slopes["states"] += state.transpose(0, 2, 1) @ by_state
            by_input = np.concatenate([d_keep, d_reset, d_new], -1)
            for d in range(2):
                np.add.at(slopes["inputs"][d], both[d, :, t], by_input[d])
            carried = total * keep + by_state @ self.weights["states"].transpose(0, 2, 1)
        return float(-np.log(np.maximum(target, 1e-9)).mean()), slopes


def word_pieces(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of equally long words as bytes, with their places in ``vocabulary``."""
    strings = pa.concat_arrays([vocabulary.cast(pa.large_binary())])
    if not len(strings) or strings.buffers()[2] is None:
        return
    offsets = np.frombuffer(strings.buffers()[1], np.int64)[strings.offset:strings.offset + len(strings) + 1]
    raw = np.frombuffer(strings.buffers()[2], np.uint8)
    sizes = np.diff(offsets)
    pieces = -(-sizes // PIECE_BYTES)
    word = np.repeat(np.arange(len(strings)), pieces)
    step = np.arange(len(word)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = offsets[word] + step * PIECE_BYTES
    lengths = np.minimum(PIECE_BYTES, offsets[word + 1] - starts)
    order = np.argsort(lengths, kind="stable")
    cuts = np.searchsorted(lengths[order], np.arange(1, PIECE_BYTES + 2))
    for length in range(1, PIECE_BYTES + 1):
        for first in range(cuts[length - 1], cuts[length], BLOCK_WORDS):
            mine = order[first:min(first + BLOCK_WORDS, cuts[length])]
            yield raw[starts[mine][:, None] + np.arange(length)], word[mine]


def _lettered(words: Words) -> tuple[pa.Array, np.ndarray]:
    """The vocabulary in lower case, and which of its words have a letter."""
    return pc.utf8_lower(words.vocabulary), np.asarray(pc.match_substring_regex(words.vocabulary, r"\pL"), bool)


def fit_network(docs: DataFrame, per_language: int = 400, steps: int = 900, batch: int = 384,
                seed: int = 0) -> ByteNetwork:
    """Train on the words of about ``per_language`` documents of each ``lang`` of ``docs``.

    Every language gives as many words, in proportion to their frequency in it.
    Documents are told apart by id and text, so they need no ids.
    """
    sample = class_sample(docs.select("doc_id", "text", "lang"), "lang", per_language, "doc_id", "text").toArrow()
    languages = sorted(set(sample["lang"].to_pylist()))
    network = ByteNetwork.create(languages, seed)
    words = split_words(sample["text"].combine_chunks().cast(pa.string()))
    if not len(words.codes):
        return ByteNetwork([])
    lower, lettered = _lettered(words)
    label = np.searchsorted(np.array(languages), np.array(sample["lang"].to_pylist()))[words.owner()]
    draw = np.random.default_rng(seed)
    chosen = []
    for i in range(len(languages)):
        mine = words.codes[(label == i) & lettered[words.codes]]
        if len(mine):
            chosen.append((draw.choice(mine, 30_000), np.full(30_000, i)))
    if not chosen:
        return ByteNetwork([])
    codes, labels = (np.concatenate(x) for x in zip(*chosen))
    blocks = [(block, labels[place]) for block, place in word_pieces(lower.take(pa.array(codes)))]
    weight = np.array([block.size for block, _ in blocks], float)
    first = {k: np.zeros_like(v) for k, v in network.weights.items()}
    second = {k: np.zeros_like(v) for k, v in network.weights.items()}
    for step in range(1, steps + 1):
        block, langs = blocks[draw.choice(len(blocks), p=weight / weight.sum())]
        pick = draw.integers(0, len(block), min(batch, len(block)))
        _, slopes = network.gradients(block[pick], langs[pick])
        rate = 0.02 * (1 - step / (steps + 1))
        for k, slope in slopes.items():
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.99 * second[k] + 0.01 * slope**2
            network.weights[k] -= (rate * first[k] / (1 - 0.9**step)
                                   / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return network


def pooled(network: ByteNetwork, words: Words) -> np.ndarray:
    """Mean language probabilities over all bytes of each text's words with a letter.

    Each different word is read once. Texts without a letter have a row of zeros.
    """
    lower, lettered = _lettered(words)
    total = np.zeros((len(lower), len(network.languages) + 1))
    keep = np.flatnonzero(lettered)
    for block, place in word_pieces(lower.take(pa.array(keep))):
        np.add.at(total[:, :-1], keep[place], network.run(block).sum(0))
        np.add.at(total[:, -1], keep[place], block.shape[1])
    sums = np.stack([words.per_text(column[words.codes]) for column in total.T], 1)
    return sums[:, :-1] / np.maximum(sums[:, -1:], 1)


def identify_languages(docs: DataFrame, network: ByteNetwork, label: str = "lang_pred",
                       score: str = "score") -> DataFrame:
    """``docs`` (with ``text``) plus the predicted language and its pooled probability.

    They go to the columns ``label`` and ``score``, in place of any of these
    names; all other columns pass unchanged.
    Null texts and texts without a letter are ``und`` with score 0, as is
    everything when the network learned no language.
    """
    kept = docs.drop(label, score)
    names = np.array([*network.languages, UNKNOWN])

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=SLICE_BYTES):
            chance = np.zeros((batch.num_rows, 1))
            if network.languages:
                chance = pooled(network, split_words(batch.column("text")))
            top = chance.max(1)
            best = np.where(top > 0, chance.argmax(1), len(names) - 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names[best].tolist(), pa.string()), pa.array(np.minimum(top, 1.0))],
                names=[*batch.schema.names, label, score])

    schema = StructType([*kept.schema.fields]).add(label, "string").add(score, "double")
    return map_batches(kept, identify, schema)
