"""Numeric vectors as matrices of whole numbers, batch by batch."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
# Sums of products of scaled entries below this stay within 64 bits.
LARGEST = float(1 << 20)


def usable(vector: str = "embedding") -> Column:
    """Whether a vector is there and all its entries are finite numbers.

    An entry of a million or more, whose products could pass 64 bits, counts
    as infinite.
    """
    return F.coalesce(F.forall(vector, lambda entry: F.abs(entry) < LARGEST), F.lit(False))


def width_of(rows: DataFrame, vector: str = "embedding") -> int:
    """Entries of the longest vector."""
    return rows.agg(F.max(F.size(vector))).first()[0] or 0


def blocks(batches: Iterator[pa.RecordBatch], rows: int = BLOCK_ROWS) -> Iterator[pa.RecordBatch]:
    """Join small batches until each holds at least ``rows`` rows."""
    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count >= rows:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, count = [], 0
    if count:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def whole_numbers(vectors: pa.Array, scale: int, width: int) -> np.ndarray:
    """``floor(scale * c)`` of every entry, a row for each vector.

    Vectors shorter than ``width`` go on with zeros.
    """
    lengths = np.asarray(vectors.value_lengths(), np.int64)
    entries = np.floor(scale * np.asarray(vectors.flatten(), np.float64))
    if (lengths == width).all():
        return entries.reshape(len(vectors), width)
    out = np.zeros((len(vectors), width))
    row = np.repeat(np.arange(len(vectors)), lengths)
    out[row, np.arange(len(entries)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = entries
    return out
