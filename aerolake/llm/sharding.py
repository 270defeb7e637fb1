"""Even shards by histogram sort, in DataFrame operations only."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.ranks import number_rows
from aerolake.llm.workspace import Workspace

# The sort key has 40 bits of the text's hash above 22 bits of the id's, so
# equal texts lie side by side and a large group of them can still be cut.
ID_BITS = 22
KEY_BITS = 62
# Bits of the key that the probes of each pass resolve; the first three passes
# end where the text's bits do, so they never cut a group of equal texts.
PROBE_BITS = (12, 14, 14, 11, 11)


def sort_key(text: Column, row_id: Column) -> Column:
    by_text = F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 64 - KEY_BITS + ID_BITS)
    return F.shiftleft(by_text, ID_BITS) + F.shiftrightunsigned(F.xxhash64(row_id), 64 - ID_BITS)


def find_splitters(keyed: DataFrame, shards: int, tolerance: float) -> list[int]:
    """Keys that cut ``keyed`` (columns ``key`` and ``size``) into near-equal sizes.

    Each pass counts the exact bytes between evenly spaced probes, but only
    inside the ranges where a splitter is still open, and stops when every
    splitter is within ``tolerance`` of its target, as a share of a shard, or
    no probe can come closer. The driver sees at most 2^14 counts per splitter.
    """
    # For each open splitter: the leading bits of its range, and the bytes below that range.
    open_ranges, best, total, shift = {i: (0, 0) for i in range(1, shards)}, {}, None, KEY_BITS
    for bits in PROBE_BITS:
        inside = keyed if total is None else keyed.where(
            F.shiftright("key", shift).isin(sorted({lead for lead, _ in open_ranges.values()})))
        shift -= bits
        counts = inside.groupBy(F.shiftright("key", shift)).agg(F.sum("size")).collect()
        if not counts:
            return []
        cells, sizes = np.array(sorted(map(tuple, counts)), np.int64).T
        total = total or int(sizes.sum())
        for i, (lead, below) in list(open_ranges.items()):
            mine, target = cells >> bits == lead, total * i / shards
            upto = below + np.cumsum(sizes[mine])
            at = min(int(np.searchsorted(upto, target)), len(upto) - 1)
            cell, end = int(cells[mine][at]), int(upto[at])
            start = end - int(sizes[mine][at])
            probes = [(abs(start - target), cell << shift), (abs(end - target), (cell + 1) << shift)]
            best[i] = min([*probes, *([best[i]] if i in best else [])])
            open_ranges[i] = (cell, start)
            if best[i][0] <= tolerance * total / shards:
                del open_ranges[i]
        if not open_ranges:
            break
    return sorted(key for _, key in best.values())


def shard_documents(docs: DataFrame, shards: int = 8, tolerance: float = 0.01) -> DataFrame:
    """Put every row of ``docs`` (``doc_id``, ``text``) into one of ``shards`` shards.

    Shards hold near-equal bytes, a row counting its UTF-8 bytes plus 1 (null:
    just 1). Equal texts stay together unless their group is too large for the
    tolerance. Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and
    ``slot``, the row's place in its shard, counted from 0 without gaps. An
    empty input gives an empty result; a repeated row gets a slot each time.
    """
    with Workspace(docs.sparkSession) as work:
        text = F.coalesce(F.col("text"), F.lit(""))
        keyed = work.table(docs.select(
            "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"), sort_key(F.col("text"), F.col("doc_id")).alias("key")))
        cuts = find_splitters(keyed, shards, tolerance)
        shard = sum((F.when(F.col("key") >= cut, 1).otherwise(0) for cut in cuts), F.lit(0))
        placed = number_rows(keyed.withColumn("shard", shard.cast("int")), "shard", ["key", "doc_id"], "slot")
        return work.result(placed.select("doc_id", "size", "text_crc32", "shard", "slot"))
