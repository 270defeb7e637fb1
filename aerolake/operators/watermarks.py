"""Load progress per source: looking up watermarks, planning incremental
windows, and advancing them.

A watermark is the last fully closed day loaded for ``<pipeline>:<source_key>``;
a global one is kept under the bare pipeline name. Both may still sit under an
older (legacy) pipeline name, which is used when the current one is absent.
Watermarks are one row per source, so every step here is a lookup join on a
small table. The global watermark is a single date, read once as a plan
parameter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIPELINE = "hourly_ingest"
LEGACY_PIPELINE = "hourly_ingest_v1"
DEFAULT_MAX_DAYS = 31
DEFAULT_BOOTSTRAP = dt.date(2024, 1, 1)


def _lookup(df: DataFrame, watermarks: DataFrame, name: F.Column, alias: str) -> DataFrame:
    wm = watermarks.select(F.col("pipeline_name").alias(f"_{alias}_name"),
                           F.col("watermark_date").alias(f"_{alias}_date"))
    return (df.withColumn(f"_{alias}_key", name)
            .join(wm, F.col(f"_{alias}_key") == F.col(f"_{alias}_name"), "left")
            .drop(f"_{alias}_key"))


def resolve_watermarks(sources: DataFrame, watermarks: DataFrame, pipeline: str = PIPELINE,
                       legacy: str = LEGACY_PIPELINE) -> DataFrame:
    """Each source's watermark (current name, else legacy) and the global one."""
    key = F.col("source_key")
    df = sources.select("source_key")
    df = _lookup(df, watermarks, F.concat(F.lit(pipeline + ":"), key), "p")
    df = _lookup(df, watermarks, F.concat(F.lit(legacy + ":"), key), "l")
    glob = global_watermark(watermarks, pipeline, legacy)
    return df.select(
        "source_key",
        F.coalesce("_p_date", "_l_date").alias("source_watermark"),
        F.when(F.col("_p_date").isNotNull(), F.col("_p_name"))
        .when(F.col("_l_date").isNotNull(), F.col("_l_name")).alias("source_watermark_name"),
        F.lit(glob).cast("date").alias("global_watermark"))


def global_watermark(watermarks: DataFrame, pipeline: str = PIPELINE,
                     legacy: str = LEGACY_PIPELINE) -> dt.date | None:
    """The global watermark under the current name, else the legacy one."""
    rows = (watermarks.filter(F.col("pipeline_name").isin(pipeline, legacy))
            .select("pipeline_name", "watermark_date").limit(2).collect())
    found = {r.pipeline_name: r.watermark_date for r in rows}
    current = found.get(pipeline)
    return current if current is not None else found.get(legacy)


def incremental_windows(resolved: DataFrame, today: dt.date, max_days: int = DEFAULT_MAX_DAYS,
                        bootstrap: dt.date = DEFAULT_BOOTSTRAP) -> DataFrame:
    """Next window per source from its watermark S, the global one G and today."""
    s, g, t = F.col("source_watermark"), F.col("global_watermark"), F.lit(today)
    promoted = s.isNotNull() & g.isNotNull() & (g > s)
    anchor = F.when(promoted, g).otherwise(s)
    rule = (F.when(s.isNull() & g.isNotNull(), "legacy_global_watermark")
            .when(s.isNull(), "bootstrap_start")
            .when(promoted, "stored_watermark_promoted_from_legacy")
            .otherwise("stored_watermark"))
    start = (F.when(s.isNull() & g.isNotNull(), F.date_add(g, 1))
             .when(s.isNull(), F.lit(bootstrap))
             .otherwise(F.date_add(anchor, 1)))
    clamp = s.isNotNull() & (start > t)
    out = resolved.select(
        "source_key",
        F.when(clamp, t).otherwise(start).alias("from_date"),
        F.when(clamp, F.concat(rule, F.lit("_clamped_today"))).otherwise(rule)
        .alias("watermark_source"))
    work = F.col("from_date") <= t
    to_date = F.when(work, F.least(t, F.date_add("from_date", max_days - 1))).otherwise(t)
    out = out.withColumns({"has_work": work, "to_date": to_date})
    out = out.withColumn("target_date",
                         F.when(work, F.least(F.col("to_date"), F.date_sub(t, 1))))
    return out.select("source_key", "from_date", "to_date", "target_date", "has_work",
                      "watermark_source")


def advance_watermarks(watermarks: DataFrame, candidates: DataFrame, mode: str,
                       updated_at) -> DataFrame:
    """Merge candidate dates (pipeline_name, candidate_date) into the watermarks.

    Incremental runs overwrite (even moving a watermark back); backfills keep
    the greater date. Rows with a candidate get ``updated_at``.
    """
    if mode not in ("incremental", "backfill"):
        raise ValueError(f"unknown mode {mode!r}")
    old = watermarks.select("pipeline_name", "watermark_date", "updated_at")
    merged = old.join(candidates.select("pipeline_name", "candidate_date"), "pipeline_name", "full")
    has = F.col("candidate_date").isNotNull()
    new_date = (F.col("candidate_date") if mode == "incremental"
                else F.greatest("watermark_date", "candidate_date"))
    return merged.select(
        "pipeline_name",
        F.when(has, new_date).otherwise(F.col("watermark_date")).alias("watermark_date"),
        F.when(has, F.lit(updated_at).cast("timestamp")).otherwise(F.col("updated_at"))
        .alias("updated_at"))


def incremental_candidates(windows: DataFrame, pipeline: str = PIPELINE) -> DataFrame:
    return windows.filter(F.col("has_work")).select(
        F.concat(F.lit(pipeline + ":"), F.col("source_key")).alias("pipeline_name"),
        F.col("target_date").alias("candidate_date"))


def backfill_candidates(sources: DataFrame, end: dt.date, today: dt.date,
                        pipeline: str = PIPELINE) -> DataFrame:
    cand = min(end, today - dt.timedelta(days=1))
    return sources.select(F.concat(F.lit(pipeline + ":"), F.col("source_key")).alias("pipeline_name"),
                          F.lit(cand).alias("candidate_date"))
