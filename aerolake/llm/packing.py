"""Pack documents into fixed-length training sequences with little padding."""

from __future__ import annotations

import bisect
import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.ranks import number_rows
from aerolake.llm.token_ids import PLAIN_WORD, TokenIds, spelled
from aerolake.llm.words import map_batches, text_slices
from aerolake.llm.workspace import Workspace

CAPACITY = 2048
END_ID = 0
# Pieces longer than this share of a sequence are packed by configurations.
LARGE = 1 / 8
GROUPS = 64
# A configuration is given up where actual pieces leave more room than this; best fit takes over.
SPARE = 2


def library_encoder(path: str) -> Callable[[list[str]], list[list[int]]]:
    """Encode strings with the tokenizers library and the vocabulary file at ``path``."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    model = tokenizer.model

    def encode(strings: list[str]) -> list[list[int]]:
        # Plain words need none of the steps before the model.
        return [[token.id for token in model.tokenize(spelled(s))] if PLAIN_WORD.fullmatch(s)
                else tokenizer.encode(s, add_special_tokens=False).ids for s in strings]

    return encode


@lru_cache(maxsize=1)
def _shared(path: str) -> TokenIds:
    """One encoder for all tasks of a worker process."""
    return TokenIds(library_encoder(path))


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Token counts of ``docs``, each document ended by id 0 and cut only if above ``capacity``.

    One row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = _shared(tokenizer_path)
        for batch in text_slices(batches):
            ids, bounds = ids_of(batch.column("text"))
            out: dict[str, list] = {"row": [], "piece": [], "start": [], "length": [], "ids_crc32": []}
            for row, (first, last) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                own = np.append(ids[first:last], np.uint32(END_ID)).astype("<u4")
                for piece, start in enumerate(range(0, len(own), capacity)):
                    part = own[start:start + capacity]
                    for name, value in zip(out, (row, piece, start, len(part), zlib.crc32(part.tobytes()))):
                        out[name].append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(out.pop("row"))), pa.array(out["piece"], pa.int32()),
                 *(pa.array(out[name], pa.int64()) for name in ("start", "length", "ids_crc32"))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), cut,
                       f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, float]]:
    """Fewest sequences that hold ``demand[i]`` pieces of ``sizes[i]`` each, fractions allowed.

    Returns configurations (pieces of each size in one sequence) and how often
    each is used. New ones are found as the most valuable filling of one
    sequence at the current worth of each size.
    """
    n = len(sizes)
    basis = np.diag((capacity // sizes).astype(float))
    before = np.arange(capacity + 1)[None] - sizes[:, None]
    for _ in range(40 * n):
        worth = np.linalg.solve(basis.T, np.ones(n))
        # Layer k holds the best value of each room with up to k pieces.
        value, picks = np.zeros(capacity + 1), []
        while True:
            gain = np.where(before >= 0, worth[:, None] + value[np.maximum(before, 0)], -1.0)
            best, pick = gain.max(0), gain.argmax(0)
            better = best > value + 1e-12
            if not better.any():
                break
            picks.append(np.where(better, pick, -1))
            value = np.where(better, best, value)
        if value[capacity] <= 1 + 1e-7:
            break
        new, room = np.zeros(n), capacity
        for pick in reversed(picks):
            if pick[room] >= 0:
                new[pick[room]] += 1
                room -= int(sizes[pick[room]])
        used, change = np.linalg.solve(basis, demand), np.linalg.solve(basis, new)
        ratio = np.where(change > 1e-9, np.maximum(used, 0) / np.maximum(change, 1e-9), np.inf)
        basis[:, int(ratio.argmin())] = new
    used = np.linalg.solve(basis, demand)
    return [(basis[:, i].astype(int), float(used[i])) for i in range(n)]


class _Plan:
    """Sequences told apart only by the lengths they hold.

    ``open`` lists, by room left, batches of like sequences: their number and
    the pieces in each, as (length, rank of the first piece, pieces a sequence).
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left, self.ranks, self.capacity = dict(counts), dict.fromkeys(counts, 0), capacity
        self.open: dict[int, list[tuple[int, list]]] = {}
        self.rooms: list[int] = []

    def take(self, length: int, n: int) -> int:
        """Use up ``n`` pieces of a length; returns the rank of the first."""
        first = self.ranks[length]
        self.ranks[length] += n
        self.left[length] -= n
        return first

    def add(self, n: int, pieces: list, room: int) -> None:
        if room not in self.open:
            bisect.insort(self.rooms, room)
            self.open[room] = []
        self.open[room].append((n, pieces))

    def substitute(self, places: list[int], times: int, lengths: list[int]) -> None:
        """Fill up to ``times`` sequences that have ``places`` of these rounded sizes.

        Each place goes to the longest piece left that its size allows, the
        last one to the longest that still fits. ``lengths`` has what is left, in order.
        """
        while times > 0:
            room, chosen = self.capacity, {}
            for i, size in enumerate(places):
                at = bisect.bisect_right(lengths, room if i == len(places) - 1 else size) - 1
                while at >= 0 and self.left[lengths[at]] <= chosen.get(lengths[at], 0):
                    at -= 1
                if at < 0:
                    return
                chosen[lengths[at]] = chosen.get(lengths[at], 0) + 1
                room -= lengths[at]
            if room > SPARE:
                return
            n = min(times, *(self.left[length] // k for length, k in chosen.items()))
            self.add(n, [(length, self.take(length, n * k), k) for length, k in chosen.items()], room)
            for length in chosen:
                if not self.left[length]:
                    lengths.remove(length)
            times -= n

    def best_fit(self, length: int) -> None:
        """Put all pieces of ``length`` where the least room is left over."""
        while self.left[length]:
            at = bisect.bisect_left(self.rooms, length)
            if at == len(self.rooms):
                room, n, pieces = self.capacity, self.left[length], []
            else:
                room = self.rooms[at]
                n, pieces = self.open[room].pop()
                if not self.open[room]:
                    del self.open[room], self.rooms[at]
            each = min(room // length, self.left[length])
            full = min(n, self.left[length] // each)
            if pieces and n > full:
                self.add(n - full, [(size, first + full * k, k) for size, first, k in pieces], room)
            self.add(full, [*pieces, (length, self.take(length, full * each), each)], room - each * length)


def pack_lengths(counts: dict[int, int], capacity: int = CAPACITY, groups: int = GROUPS,
                 large: float = LARGE) -> list[tuple[int, int, int, int, int, int]]:
    """Plan sequences for ``counts[length]`` pieces of every length.

    Large pieces are put into groups of about equal cardinality and rounded up
    to the longest of their group. The few sizes that remain are packed by the
    best configurations, whose places then go to actual pieces. What rounding
    left over and all small pieces are added by best fit, longest first.

    Works on the number of pieces of each length, so its cost depends on
    ``capacity`` and not on the number of documents. Returns rows (length,
    first rank, end rank, pieces a sequence, offset, first sequence): the
    pieces of a length with ranks in that range fill consecutive sequences.
    """
    plan = _Plan(counts, capacity)
    lengths = sorted(x for x in counts if large * capacity < x < capacity)
    if lengths:
        upto = np.cumsum([counts[x] for x in lengths])
        group = np.ceil(upto / upto[-1] * min(groups, len(lengths))).astype(int)
        sizes = np.array([max(np.array(lengths)[group == g]) for g in np.unique(group)])
        demand = np.array([sum(counts[x] for x, y in zip(lengths, group) if y == g) for g in np.unique(group)], float)
        configurations = best_configurations(sizes, demand, capacity)
        for wanted, times in sorted(configurations, key=lambda c: -sizes[np.flatnonzero(c[0])].max()):
            plan.substitute(np.repeat(sizes, wanted)[::-1].tolist(), int(times + 1e-6), lengths)
    for length in sorted(counts, reverse=True):
        plan.best_fit(length)
    rows, sequence = [], 0
    for batches in plan.open.values():
        for n, pieces in batches:
            offset = 0
            for length, first, k in pieces:
                rows.append((length, first, first + n * k, k, offset, sequence))
                offset += length * k
            sequence += n
    return rows


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Place every piece of ``docs`` (``doc_id``, ``text``) in a sequence of ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``. The driver plans with one count per length,
    at most ``capacity`` numbers; executors number the pieces of each length
    and look up their places. Null and empty texts are a single id 0.
    """
    spark = docs.sparkSession
    with Workspace(spark) as work:
        pieces = work.table(token_pieces(docs, tokenizer_path, capacity))
        counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
        plan = spark.createDataFrame(
            pack_lengths(counts, capacity) or [(0,) * 6],
            "length long, first long, last long, each long, base long, sequence long")
        ranked = number_rows(pieces, "length", ["doc_id", "piece"], "rank")
        step = F.col("rank") - F.col("first")
        placed = ranked.join(F.broadcast(plan), (ranked["length"] == plan["length"])
                             & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last"))).drop(plan["length"])
        return work.result(placed.select(
            "doc_id", "piece", "start", "length", "ids_crc32",
            (F.col("sequence") + F.floor(step / F.col("each"))).cast("long").alias("sequence_id"),
            (F.col("base") + step % F.col("each") * F.col("length")).cast("long").alias("offset")))
