"""Gapless row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_PART = 100_000


def number_rows(df: DataFrame, group: str, ids: list[str], name: str,
                rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``group``, in no set order.

    A group is dealt by a hash of ``ids`` into parts of about ``rows_per_part``
    rows, each numbered by its own task on top of the counts of the parts
    before it, so a group that holds most rows is no hot key. ``group`` must
    have few values: their counts, one row per value and part, are broadcast.
    """
    parts = df.groupBy(group).agg(F.ceil(F.count("*") / rows_per_part).alias("_parts"))
    dealt = (df.join(F.broadcast(parts), group)
             .withColumn("_part", F.pmod(F.xxhash64(*ids), F.col("_parts"))).drop("_parts"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy(group, "_part").agg(F.count("*").alias("_rows"))
               .select(group, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")))
    within = Window.partitionBy(group, "_part").orderBy(*ids)
    return (dealt.withColumn("_row", F.row_number().over(within))
            .join(F.broadcast(offsets), [group, "_part"])
            .withColumn(name, (F.col("_row") - 1 + F.col("_before")).cast("long"))
            .drop("_part", "_row", "_before"))
