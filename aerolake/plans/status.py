"""The warehouse status report: every read-only report in one long table.

Each section is one of the status reports; rows are flattened to
(section, key, metric, value) so that a single DataFrame carries totals,
per-source coverage, per-series completeness, recent runs and watermarks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.operators import reports


def _long(df: DataFrame, section: str, keys: list[str]) -> DataFrame:
    metrics = [c for c in df.columns if c not in keys]
    key = F.concat_ws("|", *[F.col(k).cast("string") for k in keys]) if keys else F.lit("")
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("string").alias("value"))
                      for m in metrics])
    return df.select(F.lit(section).alias("section"), key.alias("key"),
                     F.explode(pairs).alias("p")).select("section", "key", "p.metric", "p.value")


def warehouse_status(raw: DataFrame, audit: DataFrame | None, watermarks: DataFrame | None,
                     recent: int = reports.DEFAULT_RECENT_RUNS) -> DataFrame:
    parts = [
        _long(reports.measurement_totals(raw), "totals", []),
        _long(reports.coverage_by_source(raw), "coverage", ["source_type", "station_id"]),
        _long(reports.indicator_completeness(raw), "completeness",
              ["source_type", "station_id", "indicator_code"]),
    ]
    if audit is not None:
        parts.append(_long(reports.recent_runs(audit, recent), "recent_runs",
                           ["ingestion_audit_id"]))
    if watermarks is not None:
        parts.append(_long(reports.watermark_listing(watermarks), "watermarks", ["pipeline_name"]))
    return reduce(lambda a, b: a.unionByName(b), parts)
