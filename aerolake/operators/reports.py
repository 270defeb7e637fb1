"""Read-only warehouse status reports.

All are single aggregations over the raw table (exact distinct counts, not
approximations) or ordered listings of small tables; top-k listings use
``orderBy().limit()``, which Spark plans as a per-task top-k followed by a
merge of k rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.operators.store import NATURAL_KEY

DEFAULT_COMPLETENESS_LIMIT = 500
DEFAULT_RECENT_RUNS = 10

AUDIT_LISTING_COLUMNS = ["ingestion_audit_id", "created_at", "batch_id", "source_key",
                         "source_type", "station_id", "window_start", "window_end", "rows_read",
                         "records_upserted", "duplicate_records", "split_events", "status"]


def measurement_totals(raw: DataFrame) -> DataFrame:
    """One row: rows, distinct source types, stations and codes, span, null readings."""
    return raw.agg(
        F.count(F.lit(1)).alias("measurement_rows"),
        F.countDistinct("source_type").cast("int").alias("source_type_count"),
        F.countDistinct("station_id").cast("int").alias("station_count"),
        F.countDistinct("indicator_code").cast("int").alias("indicator_count"),
        F.min("observed_at").alias("first_observed_at"),
        F.max("observed_at").alias("last_observed_at"),
        F.count_if(F.col("value_numeric").isNull()).alias("null_value_rows"))


def coverage_by_source(raw: DataFrame) -> DataFrame:
    """Per source type and station: rows, codes, null readings and time span."""
    out = raw.groupBy("source_type", "station_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("indicator_code").cast("int").alias("indicator_count"),
        F.count_if(F.col("value_numeric").isNull()).alias("null_value_rows"),
        F.min("observed_at").alias("first_observed_at"),
        F.max("observed_at").alias("last_observed_at"))
    return out.orderBy("source_type", "station_id")


def _pct(part, whole):
    """100 * part / whole rounded half away from zero to 2 places, as decimal(5,2)."""
    ratio = F.try_divide(part.cast("decimal(20,0)") * F.lit(100), whole.cast("decimal(20,0)"))
    return F.round(ratio, 2).cast("decimal(5,2)")


def indicator_completeness(raw: DataFrame) -> DataFrame:
    """Per series: expected rows from the wall-clock span, missing and null shares."""
    series = ["source_type", "station_id", "indicator_code"]
    stats = raw.groupBy(*series).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("value_numeric").isNull()).alias("null_value_rows"),
        F.min("observed_at").alias("first_observed_at"),
        F.max("observed_at").alias("last_observed_at"))
    grain_seconds = F.when(F.col("source_type") == "pollen", 86400).otherwise(3600)
    span = F.timestamp_diff("SECOND", F.col("first_observed_at"), F.col("last_observed_at"))
    # round() on decimals rounds half away from zero, as the report requires.
    expected = (F.round(span.cast("decimal(20,0)") / grain_seconds, 0) + 1).cast("long")
    out = stats.withColumns({
        "expected_grain": F.when(F.col("source_type") == "pollen", "daily").otherwise("hourly"),
        "expected_rows": expected,
    })
    out = out.withColumn("missing_rows",
                         F.greatest(F.col("expected_rows") - F.col("row_count"), F.lit(0)))
    out = out.withColumns({
        "missing_pct": _pct(F.col("missing_rows"), F.nullif(F.col("expected_rows"), F.lit(0))),
        "null_value_pct": _pct(F.col("null_value_rows"), F.nullif(F.col("row_count"), F.lit(0))),
    })
    return out.select(*series, "row_count", "expected_grain", "expected_rows", "missing_rows",
                      "missing_pct", "null_value_rows", "null_value_pct", "first_observed_at",
                      "last_observed_at")


def completeness_top_k(raw: DataFrame, k: int = DEFAULT_COMPLETENESS_LIMIT) -> DataFrame:
    """The first k completeness rows in key order."""
    if k < 1:
        raise ValueError("k must be at least 1")
    return indicator_completeness(raw).orderBy("source_type", "station_id",
                                               "indicator_code").limit(k)


def watermark_listing(watermarks: DataFrame | None) -> DataFrame | None:
    """All watermarks in name order (None when the table is absent)."""
    if watermarks is None:
        return None
    return watermarks.select("pipeline_name", "watermark_date", "updated_at").orderBy(
        "pipeline_name")


def recent_runs(audit: DataFrame, k: int = DEFAULT_RECENT_RUNS) -> DataFrame:
    """The k newest audit rows, ties to the greater id, newest first."""
    return audit.select(*AUDIT_LISTING_COLUMNS).orderBy(
        F.col("created_at").desc(), F.col("ingestion_audit_id").desc()).limit(k)


def reconcile_feed(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare delivered readings with the stored ones by natural key.

    One row per station and day with a delivered reading: rows on each side,
    keys missing from the store, keys that only the store has, and keys whose
    value differs (a null equals only a null). Both sides are grouped by key
    in one shuffle, so nothing is joined.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        value = F.struct(F.col("value_numeric").alias("v"))
        return df.select(*NATURAL_KEY, *[(value if name == other else F.lit(None).cast("struct<v:double>"))
                                         .alias(other) for other in ("_feed", "_store")])

    keys = (side(delivered, "_feed").unionByName(side(stored, "_store")).groupBy(*NATURAL_KEY)
            .agg(F.max("_feed").alias("_feed"), F.max("_store").alias("_store"),
                 F.count("_store").alias("_copies")))
    in_feed, in_store = F.col("_feed").isNotNull(), F.col("_store").isNotNull()
    days = keys.groupBy("source_type", "station_id", F.to_date("observed_at").alias("observed_date")).agg(
        F.count_if(in_feed).alias("delivered_rows"),
        F.sum("_copies").alias("stored_rows"),
        F.count_if(in_feed & ~in_store).alias("missing_rows"),
        F.count_if(in_store & ~in_feed).alias("extra_rows"),
        F.count_if(in_feed & in_store & ~F.col("_feed.v").eqNullSafe(F.col("_store.v"))).alias("changed_rows"))
    return days.filter(F.col("delivered_rows") > 0)
