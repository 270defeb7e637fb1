"""Date ranges as rows: chunking, exclusions, padding, bisection and backfill plans.

Every generator works on a table of any number of ranges. Chunks come from
``sequence`` + ``posexplode`` on each range's own row, so a plan for many
sources is one narrow transformation with no join between sources and chunks.
All ranges are inclusive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Failed fetch windows of at most this many days are not split.
MIN_SPLIT_DAYS = 7


def _days(start: Column, end: Column) -> Column:
    return F.datediff(end, start) + 1


def chunk_range(start: Column, end: Column, n: Column | int) -> Column:
    """Array of (chunk_index, chunk_start, chunk_end) covering [start, end] once."""
    n = F.lit(n) if isinstance(n, int) else n
    count = F.ceil(_days(start, end) / n).cast("int")
    idx = F.sequence(F.lit(0), count - 1)
    chunks = F.transform(idx, lambda i: F.struct(
        i.alias("chunk_index"),
        F.date_add(start, i * n).alias("chunk_start"),
        F.least(F.date_add(F.date_add(start, i * n), n - 1), end).alias("chunk_end")))
    return F.when(start <= end, chunks).otherwise(F.array())


def date_chunks(ranges: DataFrame, start: str, end: str, n: int, keys: list[str]) -> DataFrame:
    """Cut each range into consecutive windows of at most ``n`` days."""
    if n < 1:
        raise ValueError("chunk size must be at least 1 day")
    exploded = ranges.select(*keys, F.explode(chunk_range(F.col(start), F.col(end), n)).alias("c"))
    return exploded.select(*keys, "c.chunk_index", "c.chunk_start", "c.chunk_end")


def guarded_windows(sources: DataFrame, excluded: DataFrame, start: dt.date,
                    end: dt.date) -> DataFrame:
    """Per source: the days of [start, end] minus its excluded dates, as maximal
    runs, each chunked by the source's window size from the run's first day.

    A source with no day left keeps one row with null window bounds.
    """
    s, e = F.lit(start), F.lit(end)
    src = sources.select("source_key", "max_window_days")
    excl = (excluded.filter(F.col("excluded_date").between(s, e))
            .select("source_key", F.col("excluded_date").alias("day")).distinct())
    counts = excl.groupBy("source_key").agg(F.count(F.lit(1)).cast("int").alias("excluded_days"))
    days = src.select("source_key", "max_window_days",
                      F.explode(F.sequence(s, e)).alias("day"))
    kept = days.join(excl, ["source_key", "day"], "left_anti")
    # Consecutive kept days share day - row_number (gaps and islands).
    rn = F.row_number().over(Window.partitionBy("source_key").orderBy("day"))
    runs = (kept.withColumn("_run", F.date_sub(F.col("day"), rn))
            .groupBy("source_key", "max_window_days", "_run")
            .agg(F.min("day").alias("run_start"), F.max("day").alias("run_end")))
    windows = runs.select("source_key", F.explode(chunk_range(
        F.col("run_start"), F.col("run_end"), F.col("max_window_days"))).alias("c"))
    windows = windows.select("source_key", F.col("c.chunk_start").alias("window_start"),
                             F.col("c.chunk_end").alias("window_end"))
    out = src.select("source_key").join(windows, "source_key", "left")
    out = out.join(counts, "source_key", "left")
    return out.select("source_key", "window_start", "window_end",
                      F.coalesce("excluded_days", F.lit(0)).cast("int").alias("excluded_days"))


def pad_windows(payloads: DataFrame, sources: DataFrame) -> DataFrame:
    """Each configured payload's requested window widened by its source's padding."""
    src = sources.select("source_key", "request_padding_days")
    rows = payloads.join(src, "source_key", "inner")
    pad = F.col("request_padding_days")
    return rows.select("payload_id", F.date_sub("requested_start", pad).alias("padded_start"),
                       F.date_add("requested_end", pad).alias("padded_end"))


def bisect_windows(failed: DataFrame, limit_days: int = 10, max_rounds: int | None = None) -> DataFrame:
    """Halve failed windows until every piece is assumed fetchable or too small.

    A window of s > 7 days splits into s div 2 days and the rest; a half longer
    than ``limit_days`` is assumed to fail and splits again. Each round is a
    narrow explode; the number of rounds is the bit length of the longest span.
    """
    pieces = failed.select("payload_id", F.col("fetch_start").alias("piece_start"),
                           F.col("fetch_end").alias("piece_end"), F.lit(0).alias("depth"),
                           F.lit(True).alias("failing"))
    if max_rounds is None:
        longest = failed.agg(F.max(_days(F.col("fetch_start"), F.col("fetch_end")))).first()[0]
        max_rounds = int(longest or 1).bit_length() + 1
    for _ in range(max_rounds):
        span = _days(F.col("piece_start"), F.col("piece_end"))
        splits = F.col("failing") & (span > MIN_SPLIT_DAYS)
        left_days = F.floor(span / 2).cast("int")
        left = F.struct(F.col("piece_start").alias("piece_start"),
                        F.date_add("piece_start", left_days - 1).alias("piece_end"))
        right = F.struct(F.date_add("piece_start", left_days).alias("piece_start"),
                         F.col("piece_end").alias("piece_end"))
        halves = F.when(splits, F.array(left, right)).otherwise(
            F.array(F.struct("piece_start", "piece_end")))
        pieces = pieces.select("payload_id", F.explode(halves).alias("h"), "depth", "failing",
                               splits.alias("_split"))
        new_span = _days(F.col("h.piece_start"), F.col("h.piece_end"))
        pieces = pieces.select(
            "payload_id", "h.piece_start", "h.piece_end",
            F.when(F.col("_split"), F.col("depth") + 1).otherwise(F.col("depth")).alias("depth"),
            F.when(F.col("_split"), new_span > limit_days).otherwise(F.col("failing"))
            .alias("failing"))
    return pieces.select("payload_id", "piece_start", "piece_end", "depth",
                         F.when(F.col("failing"), "failed").otherwise("ok").alias("status"))


def backfill_windows(sources: DataFrame, start: dt.date, end: dt.date, chunk_days: int = 30,
                     source_keys: list[str] | None = None) -> DataFrame:
    """Every selected source paired with every chunk of [start, end]."""
    if chunk_days < 1:
        raise ValueError("chunk_days must be at least 1")
    src = sources
    if source_keys:
        src = src.filter(F.col("source_key").isin(list(source_keys)))
    chunks = chunk_range(F.lit(start), F.lit(end), chunk_days)
    out = src.select("source_key", "source_type", "station_id", F.explode(chunks).alias("c"))
    return out.select("source_key", "source_type", "station_id", "c.chunk_start", "c.chunk_end")


def parse_source_keys(spark: SparkSession, requests: list[str]) -> DataFrame:
    """Requested keys: split on commas, trimmed, blanks dropped, repeats once."""
    req = spark.createDataFrame([(r,) for r in requests], "request string")
    pieces = req.select(F.explode(F.split("request", ",")).alias("k"))
    pieces = pieces.select(F.regexp_replace("k", r"(?U)^\s+|\s+$", "").alias("source_key"))
    return pieces.filter(F.col("source_key") != "").distinct()


def unknown_source_keys(requested: DataFrame, sources: DataFrame) -> DataFrame:
    return requested.join(sources.select("source_key"), "source_key", "left_anti")
