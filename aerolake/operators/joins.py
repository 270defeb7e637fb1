"""Join and shuffle helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lookup tables up to this many rows are broadcast to every task.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after checking that ``df`` has at most ``max_rows`` rows.

    Meant for lookup tables that are cheap to count (catalogs, configuration,
    seeds). A larger table is returned unhinted and joined by shuffle.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def cluster(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Shuffle ``df`` by ``keys`` into as many partitions as the session sets.

    Adaptive execution merges small partitions until there is one per core, so
    that a task's memory grows with the table; it keeps an explicit number.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def on_days(df: DataFrame, day: str, days: DataFrame) -> DataFrame:
    """Rows of ``df`` whose date ``day`` is an ``observed_date`` of ``days``.

    The first and last day are literals in the filter, so a table partitioned
    by ``day`` is read only between them. ``days`` has at most one row per
    calendar day.
    """
    first, last = days.agg(F.min("observed_date"), F.max("observed_date")).first()
    if first is None:
        return df.limit(0)
    few = F.broadcast(days.select(F.col("observed_date").alias(day)).distinct())
    return df.filter(F.col(day).between(F.lit(first), F.lit(last))).join(few, day, "left_semi")
