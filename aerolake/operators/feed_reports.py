"""Reports and simple-path steps over staged feed elements.

Window coverage, per-source run summaries, stagger detection and repair, and
the allow-list filter of the single-station loader. Per-payload results group
on the payload clustering that staging already paid for; per-source results
aggregate first and then join a handful of small per-source rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.operators.feed_rows import NATURAL_KEY, PRECEDENCE
from aerolake.operators.ranges import MIN_SPLIT_DAYS

# The single-station loader's allow-list: indicator id -> code.
DEFAULT_ALLOWED_INDICATORS = {7: "pm10", 8: "pm2_5", 11: "co", 12: "no2", 13: "so2", 14: "o3",
                              31: "wd10", 32: "ws10", 33: "temp"}
WINDOW_KEY = ["batch_seq", "source_key", "requested_start", "requested_end"]


def window_coverage(payloads_with_source: DataFrame, staged: DataFrame) -> DataFrame:
    """Whether each requested window's stitched rows reach both of its ends.

    Also carries the batch_id of each window's batch.
    """
    windows = (payloads_with_source.filter(F.col("configured"))
               .select(*WINDOW_KEY, "batch_id", "source_type").distinct())
    spans = staged.groupBy(*WINDOW_KEY).agg(F.min("observed_at").alias("first_observed_at"),
                                            F.max("observed_at").alias("last_observed_at"))
    out = windows.join(spans, WINDOW_KEY, "left")
    first, last = F.col("first_observed_at"), F.col("last_observed_at")
    hourly = F.col("source_type") == "air_quality"
    start_ts = F.col("requested_start").cast("timestamp_ntz")
    end_ts = F.col("requested_end").cast("timestamp_ntz") + F.expr("INTERVAL 23 HOURS")
    miss_start = F.when(hourly, first > start_ts).otherwise(F.to_date(first) > F.col("requested_start"))
    miss_end = F.when(hourly, last < end_ts).otherwise(F.to_date(last) < F.col("requested_end"))
    status = (F.when(first.isNull(), "no_rows")
              .when(miss_start & miss_end, "missing_both")
              .when(miss_start, "missing_start")
              .when(miss_end, "missing_end")
              .otherwise("covered"))
    return out.select(*WINDOW_KEY, "first_observed_at", "last_observed_at", status.alias("status"),
                      "batch_id")


def span_days(start: str, end: str):
    return F.datediff(F.col(end), F.col(start)) + 1


def failed_for_good(all_errors: bool = True) -> Column:
    """Whether a payload has no text and its request was not split: the window
    is too short or, with ``all_errors``, the client was at fault."""
    final = span_days("fetch_start", "fetch_end") <= MIN_SPLIT_DAYS
    if all_errors:
        final |= F.col("http_status").between(400, 499)
    return F.col("payload").isNull() & final


def run_summary(payloads_with_source: DataFrame, rejections: DataFrame, accepted: DataFrame,
                dedup: DataFrame, coverage: DataFrame,
                keys: list[str] | None = None, all_errors: bool = False) -> DataFrame:
    """Per configured source (or per ``keys``, e.g. batch and source): windows,
    failed and split fetches, rejected payloads, rows read, kept and trimmed,
    duplicates and coverage warnings.

    A fetch without text has failed if its window is too short to split. With
    ``all_errors``, client errors have failed at any length, and timeouts
    (status 0) count as split like server errors.
    """
    keys = keys or ["source_key"]
    p = payloads_with_source.filter(F.col("configured"))
    split = F.col("http_status").between(500, 599)
    if all_errors:
        split |= F.col("http_status") == 0
    per_payload = p.groupBy(*keys).agg(
        F.count_distinct(F.struct("batch_seq", "requested_start", "requested_end"))
        .alias("windows_requested"),
        F.count_if(failed_for_good(all_errors)).alias("failed_fetches"),
        F.count_if(split & (span_days("fetch_start", "fetch_end") > MIN_SPLIT_DAYS)).alias("split_events"))
    rejected = (rejections.filter(F.col("reason").isin("invalid_json", "not_list", "invalid_rows",
                                                       "unknown_indicator"))
                .groupBy(*keys).agg(F.count(F.lit(1)).alias("rejected_payloads")))
    rows = accepted.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("trim_label") == "kept").alias("rows_kept"),
        F.count_if(F.col("trim_label") == "padding").alias("trimmed_from_padding"),
        F.count_if(F.col("trim_label") == "outside").alias("trimmed_out_of_window"))
    dups = dedup.select(*keys, F.col("displaced").alias("duplicates"))
    warnings = (coverage.filter(F.col("status") != "covered").groupBy(*keys)
                .agg(F.count(F.lit(1)).alias("coverage_warnings")))
    out = reduce(lambda a, b: a.join(b, keys, "left"),
                 [per_payload, rejected, rows, dups, warnings])
    counts = ["windows_requested", "failed_fetches", "split_events", "rejected_payloads",
              "rows_read", "rows_kept", "trimmed_from_padding", "trimmed_out_of_window",
              "duplicates", "coverage_warnings"]
    return out.select(*keys, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                               for c in counts])


def dedup_summary(staged: DataFrame, winners: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per source (or ``keys``): staged rows, natural keys won, and rows displaced."""
    keys = keys or ["source_key"]
    staged_n = staged.groupBy(*keys).agg(F.count(F.lit(1)).alias("staged_rows"))
    kept = winners.groupBy(*keys).agg(F.count(F.lit(1)).alias("kept_rows"))
    out = staged_n.join(kept, keys, "left")
    return out.select(*keys, "staged_rows",
                      F.coalesce("kept_rows", F.lit(0)).cast("long").alias("kept_rows"),
                      (F.col("staged_rows") - F.coalesce("kept_rows", F.lit(0))).alias("displaced"))


def detect_stagger(validated: DataFrame) -> DataFrame:
    """Per accepted air-quality payload: distinct times against 24 per fetched day."""
    ok = validated.filter((F.col("source_type") == "air_quality") & (F.col("error_count") == 0))
    per = ok.groupBy("payload_id", "fetch_start", "fetch_end").agg(
        F.countDistinct("observed_at").alias("distinct_times"))
    expected = (span_days("fetch_start", "fetch_end") * 24).cast("int")
    return per.select("payload_id", "distinct_times", expected.alias("expected_max"),
                      (F.col("distinct_times") > expected).alias("is_staggered"))


def repair_stagger(validated: DataFrame, stagger: DataFrame, station_catalog: DataFrame) -> DataFrame:
    """Move readings of staggered payloads back by their indicator's 1-based
    position in the station's catalog order, in hours; times stay wall-clock."""
    ok = validated.filter((F.col("source_type") == "air_quality") & (F.col("error_count") == 0))
    order = station_catalog.select("station_id", F.col("indicator_ids").alias("_order"))
    rows = (ok.join(stagger.select("payload_id", "is_staggered"), "payload_id", "left")
            .join(order, "station_id", "left"))
    position = F.coalesce(F.array_position(F.col("_order"), F.col("indicator_int")), F.lit(0))
    shift = F.when(F.col("is_staggered"), position).otherwise(F.lit(0)).cast("int")
    rows = rows.withColumn("shift_hours", shift)
    return rows.select("payload_id", "ordinal",
                       (F.col("observed_at") - F.make_dt_interval(F.lit(0), F.col("shift_hours")))
                       .alias("observed_at"), "shift_hours")


def filter_known_indicators(elements: DataFrame, allowed: dict[int, str] | None = None) -> DataFrame:
    """Allow-listed indicator elements of air-quality payloads without foreign stations."""
    allowed = DEFAULT_ALLOWED_INDICATORS if allowed is None else allowed
    spark = elements.sparkSession
    allow = F.broadcast(spark.createDataFrame(
        sorted(allowed.items()), "indicator_id int, indicator_code string"))
    aq = elements.filter(F.col("source_type") == "air_quality")
    foreign = (F.col("station_int").isNotNull() & (F.col("station_int") != F.col("station_id")))
    aq = aq.withColumn("_foreign", F.count_if(foreign).over(Window.partitionBy("payload_id")))
    ok = aq.filter((F.col("_foreign") == 0) & F.col("is_object"))
    ok = ok.withColumn("indicator_id", F.col("indicator_int").try_cast("int"))
    return ok.join(allow, "indicator_id", "inner").select("payload_id", "ordinal", "indicator_id",
                                                          "indicator_code")


def reading_revisions(staged: DataFrame) -> DataFrame:
    """Readings that the feed delivered again with another value.

    Deliveries of a natural key are compared in the order of their precedence;
    a null equals only a null. ``last_value`` is what a load of all batches
    stores.
    """
    order = F.struct(*PRECEDENCE, "payload_id")
    before = Window.partitionBy(*NATURAL_KEY).orderBy(*PRECEDENCE, "payload_id")
    revised = (F.row_number().over(before) > 1) & ~F.col("value_numeric").eqNullSafe(F.lag("value_numeric").over(before))
    return (staged.select(*NATURAL_KEY, *PRECEDENCE, "payload_id", "value_numeric", revised.alias("revised"))
            .groupBy(*NATURAL_KEY).agg(
                F.count(F.lit(1)).alias("deliveries"), F.count_if("revised").alias("revisions"),
                F.min_by("value_numeric", order).alias("first_value"), F.max_by("value_numeric", order).alias("last_value"),
                F.max(F.when(F.col("revised"), F.col("batch_seq"))).alias("last_revised_seq"))
            .filter("revisions > 0"))
