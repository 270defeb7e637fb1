"""Exact duplicates by sorting normalised text and comparing neighbours."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.words import map_batches
from aerolake.llm.workspace import Workspace

SPACE = r"[\x20\x09-\x0D]+"
# Splitters hold this many characters and a hash, never whole texts, so what
# Spark samples for them stays small however long the texts are.
PREFIX_CHARS = 32


def normalised(text: Column) -> Column:
    """The text with every run of white space made one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " ")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find runs of equal neighbours in one sorted partition.

    Only the ids of the run that is still open are held back, and one copy of
    its text. A run that touches either end of the partition is marked
    ``edge``, as its group may go on in another one.
    """
    part, first_run = TaskContext.get().partitionId(), True
    held: list[pa.Array] = []
    text = None

    def closed(ids: pa.Array, starts: np.ndarray, digests: list[str], edge: list[bool]) -> pa.RecordBatch:
        sizes = np.diff([*starts, len(ids)])
        run = np.repeat(np.arange(len(starts)), sizes)
        lead = np.zeros(len(ids), bool)
        lead[starts] = True
        return pa.RecordBatch.from_pydict({
            "doc_id": ids, "keep_id": ids.take(pa.array(starts[run])), "group_size": pa.array(sizes[run]),
            "lead": pa.array(lead), "edge": pa.array(np.asarray(edge, bool)[run]),
            "part": pa.array(np.full(len(ids), part, np.int32)),
            "text_sha256": pa.array(digests).take(pa.array(run))})

    def digest(value: str) -> str:
        return hashlib.sha256(value.encode()).hexdigest()

    for batch in batches:
        if not batch.num_rows:
            continue
        ids, texts = batch.column("doc_id"), batch.column("norm")
        same = np.asarray(pc.equal(texts[1:], texts[:-1]), bool)
        starts = np.concatenate([[0], np.flatnonzero(~same) + 1]).astype(np.int64)
        if text is not None and texts[0].as_py() == text:
            starts = starts[1:]
        if not len(starts):
            held.append(ids)
            continue
        if text is not None:
            held.append(ids[:starts[0]])
            yield closed(pa.concat_arrays(held), np.zeros(1, np.int64), [digest(text)], [first_run])
            first_run = False
        if len(starts) > 1:
            inner = ids[starts[0]:starts[-1]]
            edge = [first_run, *[False] * (len(starts) - 2)]
            yield closed(inner, starts[:-1] - starts[0], [digest(texts[int(i)].as_py()) for i in starts[:-1]], edge)
            first_run = False
        held, text = [ids[starts[-1]:]], texts[int(starts[-1])].as_py()
    if text is not None:
        yield closed(pa.concat_arrays(held), np.zeros(1, np.int64), [digest(text)], [True])


def group_duplicates(docs: DataFrame) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) with equal normalised text.

    Sampled splitters deal the rows into ranges of text, each range is sorted
    externally, and neighbours are compared in full. The id is part of the
    splitters, so a very large group spreads over many tasks; its pieces are
    put together by digest, at most two for each task.

    Returns one row per input row: ``doc_id``, ``keep_id`` (smallest id of the
    group), ``group_size``, ``kept`` and ``text_sha256``. Exactly one row of a
    group is kept, also where a row is repeated with its id. Null and empty
    texts form one group; null ids sort last.
    """
    with Workspace(docs.sparkSession) as work:
        keyed = docs.select("doc_id", normalised(F.col("text")).alias("norm"))
        order = [F.substring("norm", 1, PREFIX_CHARS), F.xxhash64("norm")]
        ranged = keyed.repartitionByRange(*order, F.col("doc_id").asc_nulls_last())
        ranged = ranged.sortWithinPartitions(*order, "norm", F.col("doc_id").asc_nulls_last())
        kind = docs.schema["doc_id"].dataType.simpleString()
        runs = work.table(map_batches(
            ranged, _runs, f"doc_id {kind}, keep_id {kind}, group_size long, lead boolean, edge boolean, "
                           "part int, text_sha256 string"))
        pieces = runs.where("edge").groupBy("text_sha256").agg(
            F.min(F.struct(F.col("keep_id").isNull(), "keep_id", "part")).alias("_first"),
            F.count("*").alias("_size"))
        whole = runs.join(F.broadcast(pieces), "text_sha256", "left")
        return work.result(whole.select(
            "doc_id",
            F.when(F.col("_size").isNull(), F.col("keep_id")).otherwise(F.col("_first.keep_id")).alias("keep_id"),
            F.coalesce("_size", "group_size").alias("group_size"),
            (F.col("lead") & (F.col("_size").isNull() | (F.col("part") == F.col("_first.part")))).alias("kept"),
            "text_sha256"))
