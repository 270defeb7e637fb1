"""Near duplicates by SimHash, joined on a grid of bit counts."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.components import connected_components
from aerolake.llm.words import map_batches, text_slices
from aerolake.llm.workspace import Workspace

SEED = 42
# Every other bit of 64, as a signed long.
EVEN_BITS = 0x5555555555555555
GROUPS = 8


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the text's word shingles; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    starts, ends = np.concatenate([[0], gaps + 1]), np.concatenate([gaps, [len(line)]])
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[i:j], SEED) for i, j in zip(starts[:n].tolist(), ends[-n:].tolist())], ">u8")
    ones = np.zeros(64, np.int64)
    for first in range(0, n, 1 << 16):
        ones += np.unpackbits(hashes[first:first + (1 << 16)].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = np.array([fingerprint(t, shingle) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "fingerprint": found.view(np.int64)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), compute, f"doc_id {kind}, fingerprint long")


def segment_counts(bits: Column) -> Column:
    """Bit counts of the 32 two-bit segments, each written in unary in its own two bits.

    In unary, the Manhattan distance between two vectors of counts is the
    number of differing bits, and it is never above the distance between the
    fingerprints themselves.
    """
    other = F.shiftrightunsigned(bits, 1)
    some, both = bits.bitwiseOR(other), bits.bitwiseAND(other)
    return some.bitwiseAND(F.lit(EVEN_BITS)).bitwiseOR(F.shiftleft(both.bitwiseAND(F.lit(EVEN_BITS)), 1))


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def near_pairs(points: DataFrame, max_distance: int, groups: int = GROUPS) -> DataFrame:
    """Pairs of distinct fingerprints at most ``max_distance`` bits apart.

    ``points`` has ``id`` and ``fingerprint``, each fingerprint once. The
    vector of counts is cut into ``groups`` groups of segments. A Manhattan
    distance of d touches at most d groups, so near vectors share a grid cell
    on some ``groups - d`` of them. A pair is taken only in the first cell that
    it shares, hence once, and then checked bit by bit.

    Spark judges the cells by the size of ``points``, of which they are many
    times as many, so the join is told not to send them to every executor.
    """
    width = 64 // groups
    cells = []
    for chosen in combinations(range(groups), groups - max_distance):
        mask = sum(((1 << width) - 1) << (width * g) for g in chosen)
        cells.append(F.struct(F.lit(sum(1 << g for g in chosen)).alias("chosen"),
                              F.lit((2 << chosen[-1]) - 1).alias("upto"),
                              F.col("counts").bitwiseAND(F.lit(_signed(mask))).alias("cell")))
    placed = (points.withColumn("counts", segment_counts(F.col("fingerprint")))
              .select("id", "fingerprint", F.explode(F.array(*cells)).alias("at"))
              .select("id", "fingerprint", "at.*"))
    a, b = placed.alias("a"), placed.alias("b")
    apart = segment_counts(F.col("a.fingerprint")).bitwiseXOR(segment_counts(F.col("b.fingerprint")))
    # Groups on which the pair agrees, up to the last chosen one: the first shared cell has no others.
    equal = sum((F.when(apart.bitwiseAND(F.lit(_signed(((1 << width) - 1) << (width * g)))) == 0, 1 << g).otherwise(0)
                 for g in range(groups)), F.lit(0))
    # ``upto`` follows from ``chosen``. As a key it gives both sides the same columns, so they share one shuffle.
    return a.join(b.hint("merge"), (F.col("a.chosen") == F.col("b.chosen")) & (F.col("a.upto") == F.col("b.upto"))
                  & (F.col("a.cell") == F.col("b.cell"))
                  & (F.col("a.id") < F.col("b.id"))
                  & (F.bit_count(apart) <= max_distance)
                  & (F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_distance)
                  & (equal.bitwiseAND(F.col("a.upto")) == F.col("a.chosen"))
                  ).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))


def near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """Link documents whose fingerprints differ in at most ``max_distance`` bits.

    Returns one row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest
    id reachable over links. Equal fingerprints are one point of the join, so
    a large group of copies adds no pairs. Null, empty and blank texts have
    fingerprint zero and link like any other; rows without an id take part
    and reach the smallest id of their component, null if it has none. Repeated
    rows share their fingerprint; an empty table gives an empty result.
    """
    with Workspace(docs.sparkSession) as work:
        prints = work.table(fingerprints(docs, shingle))
        points = work.table(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
        members = connected_components(work, near_pairs(
            points.select(F.col("fingerprint").alias("id"), "fingerprint"), max_distance))
        linked = (points.join(members, points["fingerprint"] == members["node"], "left")
                  .select("fingerprint", "id", F.coalesce("component", "fingerprint").alias("component")))
        least = linked.groupBy("component").agg(F.min("id").alias("component_id"))
        classes = linked.join(least, "component").select("fingerprint", "component_id")
        found = prints.join(classes, "fingerprint")
        return work.result(found.select(
            "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
