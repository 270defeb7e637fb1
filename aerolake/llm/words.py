"""Words and hashes of whole Arrow batches, without a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 250


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: StructType | str) -> DataFrame:
    """``df.mapInArrow`` with batches of few rows, unless the session sets their size.

    Texts may be long, and a batch is held several times on its way to Python
    and back. The setting stays with the session.
    """
    if df.sparkSession.conf.get(BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_SETTING, str(BATCH_ROWS))
    return df.mapInArrow(function, schema)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Join and cut batches so that each holds about ``limit`` bytes of text, or one row."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.column(column).nbytes
        if size >= limit:
            yield from _cut(held, column, limit)
            held, size = [], 0
    yield from _cut(held, column, limit)
    held.clear()
    pa.default_memory_pool().release_unused()


def _cut(held: list[pa.RecordBatch], column: str, limit: int) -> Iterator[pa.RecordBatch]:
    for batch in pa.Table.from_batches(held).combine_chunks().to_batches() if held else ():
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), np.int64)
        part = np.cumsum(sizes) // (2 * limit)
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for first, last in zip(cuts[:-1], cuts[1:]):
            if last > first:
                yield batch.slice(first, last - first)


@dataclass
class Words:
    """Words of a list of texts: ``codes`` index ``vocabulary``; text ``i`` owns
    ``codes[bounds[i]:bounds[i + 1]]``."""

    codes: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum of one value per word over each text."""
        total = np.concatenate([np.zeros((1, *values.shape[1:]), values.dtype), np.cumsum(values, 0)])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    def owner(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split_words(texts: pa.Array) -> Words:
    """Maximal runs of characters other than space and \\x09-\\x0D; null has none."""
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    offsets = np.asarray(parts.offsets, np.int64)
    flat = parts.flatten()
    full = np.asarray(pc.greater(pc.binary_length(flat), 0))
    seen = np.concatenate([[0], np.cumsum(full)])
    coded = flat.filter(pa.array(full)).dictionary_encode()
    return Words(np.asarray(coded.indices, np.int64), seen[offsets - offsets[0]], coded.dictionary)


_STEP = 0x9E3779B97F4A7C15 | 1
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for i, step in enumerate((_STEP, _STEP_INVERSE)):
            steps = np.full(size, step, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for every pair, equal for equal contents.

    A polynomial modulo 2^64, taken from running sums, so that overlapping
    spans cost no more than separate ones.
    """
    up, down = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def string_hashes(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string's UTF-8 bytes, the same in every task."""
    strings = pa.concat_arrays([strings.cast(pa.large_binary())])
    offsets = np.frombuffer(strings.buffers()[1], np.int64)[strings.offset:strings.offset + len(strings) + 1]
    data = strings.buffers()[2]
    if data is None or not len(strings):
        return span_hashes(np.zeros(0, np.uint64), np.zeros(len(strings), np.int64), np.zeros(len(strings), np.int64))
    raw = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]
    return span_hashes(BYTE_VALUES[raw], offsets[:-1] - offsets[0], offsets[1:] - offsets[0])
