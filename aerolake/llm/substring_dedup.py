"""Remove passages that occur more than once, after a count-min prefilter."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerolake.llm.words import Words, map_batches, mix, span_hashes, split_words, string_hashes, text_slices
from aerolake.llm.workspace import Workspace

WINDOW = 35
GRAM = 8
# The sketch has two rows of counters, each with so many for every counted gram of the corpus.
COUNTERS_PER_GRAM = 16
BLOCK = 1 << 22
# Counters that a task raises before it hands them on.
HELD = 1 << 21


def _reduce_span(values: np.ndarray, span: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over ``values[i:i + span]`` for every i, by doubling."""
    done = 1
    while done < span:
        step = min(done, span - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


class Windows:
    """All windows of ``window`` words in some texts, each with its least gram.

    A window's key is the smallest hash among its grams of eight words. Equal
    windows have equal keys, at places that differ, so the number of places of
    a key is never below the number of times one of its windows occurs.
    """

    def __init__(self, words: Words, window: int):
        n = len(words.codes)
        self.words, self.window = words, window
        self.values = string_hashes(words.vocabulary)[words.codes]
        gram = min(GRAM, window)
        ends = np.repeat(words.bounds[1:], np.diff(words.bounds))
        count = max(n - window + 1, 0)
        self.whole = np.arange(count) + window <= ends[:count]
        at = np.arange(max(n - gram + 1, 0))
        self.grams = span_hashes(self.values, at, at + gram) | np.uint64(1)
        self.span = window - gram + 1
        self.keys = _reduce_span(self.grams, self.span, np.minimum) if count else np.zeros(0, np.uint64)

    def counted(self) -> np.ndarray:
        """Places of grams that are the least of some whole window."""
        if not len(self.keys):
            return np.zeros(0, np.int64)
        pad = np.zeros(self.span - 1, np.uint64)
        reach = _reduce_span(np.concatenate([pad, np.where(self.whole, self.keys, np.uint64(0)), pad]),
                             self.span, np.maximum)
        return np.flatnonzero(reach == self.grams)

    def candidates(self, repeated: np.ndarray) -> np.ndarray:
        """Starts of the whole windows whose key is among ``repeated``."""
        known = pc.is_in(pa.array(self.keys), pa.array(repeated))
        return np.flatnonzero(self.whole & np.asarray(known, bool))

    def hashes(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """96 bits for the word sequence of each window."""
        second = span_hashes(mix(self.values), starts, starts + self.window)
        return span_hashes(self.values, starts, starts + self.window), second >> np.uint64(33)


def _gram_keys(rows: DataFrame, window: int) -> DataFrame:
    """The counted grams of every text, as one list a row."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            windows = Windows(split_words(batch.column("text")), window)
            places = windows.counted()
            offsets = np.searchsorted(places, windows.words.bounds).astype(np.int32)
            keys = pa.ListArray.from_arrays(pa.array(offsets), pa.array(windows.grams[places].view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("row_key"), keys], names=["row_key", "grams"])

    return map_batches(rows.select("row_key", "text"), collect, "row_key long, grams array<long>")


def _cells(gram: Column, width: int) -> list[Column]:
    """The gram's counter in each row of the sketch, as in :func:`_partition_sketch`."""
    half = F.shiftright(gram, 1)
    return [F.pmod(half, F.lit(width)), F.pmod(half, F.lit(width - 1)) + width]


def _partition_sketch(found: DataFrame, width: int) -> DataFrame:
    """Blocks of each partition's own sketch: ``places`` are the counters to raise, each at most twice.

    All grams are odd, so their last bit tells nothing. The rows have
    ``width`` and ``width - 1`` counters, which have no common factor: grams
    that meet in one row are no likelier to meet in the other.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            half = np.asarray(batch.column("grams").flatten(), np.int64) >> 1
            held += [half % width, half % (width - 1) + width]
            size += 2 * len(half)
            if size >= HELD:
                yield _raised_counters(np.concatenate(held))
                held, size = [], 0
        if size:
            yield _raised_counters(np.concatenate(held))

    return map_batches(found.select("grams"), fill, "block long, places array<int>")


def _raised_counters(cells: np.ndarray) -> pa.RecordBatch:
    cells.sort()
    # Two is all it takes to be repeated, so further ones need not be sent.
    cells = cells[np.append([True, True], cells[2:] != cells[:-2])[:len(cells)]]
    blocks, first = np.unique(cells // BLOCK, return_index=True)
    places = pa.ListArray.from_arrays(pa.array(np.append(first, len(cells)).astype(np.int32)),
                                      pa.array((cells % BLOCK).astype(np.int32)))
    return pa.RecordBatch.from_arrays([pa.array(blocks), places], names=["block", "places"])


def _merge_block(parts: pa.Table) -> pa.Table:
    """Add up a block over all partitions: its counters that reach two."""
    counters = np.bincount(pc.list_flatten(parts.column("places")).to_numpy(), minlength=BLOCK)
    return pa.table({"cell": parts.column("block")[0].as_py() * BLOCK + np.flatnonzero(counters > 1)})


def repeated_grams(work: Workspace, rows: DataFrame, window: int) -> DataFrame:
    """``row_key`` and ``grams``: the grams of each row that the sketch counts twice or more.

    Each partition fills a count-min sketch of its own, and the sketches are
    merged in blocks of :data:`BLOCK` counters. The number of blocks follows
    the corpus, and no task holds more than one. The sketch may count too much,
    never too little.
    """
    found = work.table(_gram_keys(rows, window))
    total = found.agg(F.coalesce(F.sum(F.size("grams")), F.lit(0))).first()[0]
    width = max(1024, COUNTERS_PER_GRAM * total)
    each = found.select("row_key", F.explode("grams").alias("gram"))
    # Written out, so that the joins below may split a gram that very many rows share.
    sketch = work.table(_partition_sketch(found, width).groupBy("block").applyInArrow(_merge_block, "cell long"))
    first, second = _cells(F.col("gram"), width)
    return work.result(
        each.join(sketch, first == sketch["cell"], "left_semi").join(sketch, second == sketch["cell"], "left_semi")
        .groupBy("row_key").agg(F.collect_set("gram").alias("grams")))


def _lone_windows(rows: DataFrame, grams: DataFrame, window: int) -> DataFrame:
    """``row_key`` and ``lone``: starts of candidate windows that occur nowhere else."""

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            windows = Windows(split_words(batch.column("text")), window)
            starts = windows.candidates(_flat(batch.column("grams")))
            first, second = windows.hashes(starts)
            owner = np.searchsorted(windows.words.bounds, starts, "right") - 1
            yield pa.RecordBatch.from_pydict({
                "row_key": batch.column("row_key").take(pa.array(owner)), "first": first.view(np.int64),
                "second": second.astype(np.int32), "start": (starts - windows.words.bounds[owner]).astype(np.int32)})

    hashed = map_batches(rows.join(grams, "row_key"), hash_windows, "row_key long, first long, second int, start int")
    return (hashed.groupBy("first", "second")
            .agg(F.count("*").alias("n"), F.min("row_key").alias("row_key"), F.min("start").alias("start"))
            .where("n = 1").groupBy("row_key").agg(F.collect_list("start").alias("lone")))


def _flat(lists: pa.Array) -> np.ndarray:
    return np.asarray(lists.flatten(), np.int64).view(np.uint64)


def _covered(batch: pa.RecordBatch, window: int) -> tuple[Words, np.ndarray]:
    """The batch's words, and which of them a repeated window covers."""
    words = split_words(batch.column("text"))
    repeated = _flat(batch.column("grams"))
    edges = np.zeros(len(words.codes) + 1, np.int64)
    if len(repeated):
        starts = Windows(words, window).candidates(repeated)
        lists = batch.column("lone")
        lone = np.repeat(words.bounds[:-1], np.asarray(lists.value_lengths().fill_null(0), np.int64))
        starts = np.setdiff1d(starts, lone + np.asarray(lists.flatten(), np.int64), assume_unique=True)
        edges[starts] += 1
        edges[starts + window] -= 1
    return words, np.cumsum(edges[:-1]) > 0


def _kept_words(text: str | None, covered: np.ndarray) -> bytes:
    words = (text or "").encode().split()
    return b" ".join(compress(words, (~covered).tolist()) if covered.any() else words)


def _matched(docs: DataFrame, window: int, carried: Column) -> DataFrame:
    """``text`` and ``carried`` of every row, with what :func:`_covered` needs."""
    rows = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "text", carried)
    with Workspace(docs.sparkSession) as work:
        grams = repeated_grams(work, rows, window)
    # Both joins take the same columns of ``rows``, so Spark shuffles the texts once for the two.
    return rows.join(grams, "row_key", "left").join(_lone_windows(rows, grams, window), "row_key", "left")


def measure_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """What removing repeated passages does to each row of ``docs`` (``doc_id``, ``text``).

    A word goes if a window of ``window`` words covers it whose sequence also
    starts somewhere else, in the same text or another. Returns ``doc_id``,
    ``n_words``, ``n_removed`` and ``kept_sha256``, of the words left over,
    joined by one space. Null and empty texts have no words; texts shorter
    than a window lose none.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, covered = _covered(batch, window)
            kept = [_kept_words(text, covered[a:b]) for text, a, b in
                    zip(batch.column("text").to_pylist(), words.bounds[:-1], words.bounds[1:])]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_words": np.diff(words.bounds),
                "n_removed": words.per_text(covered.astype(np.int64)),
                "kept_sha256": [hashlib.sha256(x).hexdigest() for x in kept]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(_matched(docs, window, F.col("doc_id")), measure,
                       f"doc_id {kind}, n_words long, n_removed long, kept_sha256 string")


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with all columns, repeated passages cut out of ``text``.

    Texts that lose no word stay as they are; the others have their words
    joined by one space, and may be empty. See :func:`measure_repeats`.
    """

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, covered = _covered(batch, window)
            kept = [_kept_words(text, covered[a:b]).decode() if covered[a:b].any() else text for text, a, b in
                    zip(batch.column("text").to_pylist(), words.bounds[:-1], words.bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(kept, pa.string())], names=["row", "text"])

    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    matched = _matched(docs, window, F.struct(*others).alias("row"))
    cleaned = map_batches(matched, remove, StructType([matched.schema["row"]]).add("text", "string"))
    return cleaned.select(*(F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))
