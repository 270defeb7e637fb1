"""The single-station loader: payloads straight to a wide hourly table.

Each air-quality source's payloads are requests in (batch_seq, fetch_start,
payload_id) order. Only nine known indicators are kept; a payload that is
missing, unparsable, carries another station's rows or holds a bad reading
of a kept indicator contributes nothing. Requests whose timestamps are
staggered by indicator position are repaired, and readings are pivoted with
the last one winning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.operators.feed_reports import DEFAULT_ALLOWED_INDICATORS
from aerolake.operators.feed_rows import cluster_by_payload, spread_payloads, with_values
from aerolake.operators.pivots import WIDE_INDICATORS, pivot_last_wins
from aerolake.sources.feed import explode_elements, parse_payloads

SOURCE_KEY_PATTERN = r"^air_quality_station_([0-9]+)$"


def simple_station_rows(payloads: DataFrame, station_catalog: DataFrame,
                        allowed: dict[int, str] | None = None) -> DataFrame:
    """Kept, repaired long readings with their request order."""
    allowed = DEFAULT_ALLOWED_INDICATORS if allowed is None else allowed
    spark = payloads.sparkSession
    allow = F.broadcast(spark.createDataFrame(sorted(allowed.items()),
                                              "indicator_id int, indicator_code string"))
    aq = payloads.withColumn("station_id", F.regexp_extract("source_key", SOURCE_KEY_PATTERN, 1)
                             .try_cast("int")).filter(F.col("station_id").isNotNull())
    parsed = parse_payloads(spread_payloads(aq))
    parsed = parsed.filter(F.col("parse_error").isNull()).drop("payload")
    elements = with_values(cluster_by_payload(explode_elements(parsed)))
    elements = elements.withColumn("indicator_id", F.col("indicator_int").try_cast("int"))
    known = elements.join(allow, "indicator_id", "left").withColumn(
        "_kept", F.col("is_object") & F.col("indicator_code").isNotNull())
    foreign = F.col("station_int").isNotNull() & (F.col("station_int") != F.col("station_id"))
    bad = F.col("_kept") & (F.col("observed_at").isNull() | F.col("value_invalid"))
    payload = Window.partitionBy("payload_id")
    checked = known.withColumn("_bad", F.count_if(foreign | bad).over(payload))
    kept = checked.filter(F.col("_kept") & (F.col("_bad") == 0))
    days = F.datediff("fetch_end", "fetch_start") + 1
    # Distinct times per request: grouped on the payload clustering, joined back
    # without another shuffle.
    times = kept.groupBy("payload_id").agg(F.countDistinct("observed_at").alias("_times"))
    kept = kept.join(times, "payload_id").withColumn("_staggered", F.col("_times") > days * 24)
    order = station_catalog.select("station_id", F.col("indicator_ids").alias("_order"))
    kept = kept.join(order, "station_id", "left")
    shift = F.when(F.col("_staggered"), F.coalesce(
        F.array_position(F.col("_order"), F.col("indicator_id")), F.lit(0))).otherwise(F.lit(0))
    moved = F.col("observed_at") - F.make_dt_interval(F.lit(0), shift.cast("int"))
    return kept.withColumn("observed_at", moved)


def simple_wide_rows(payloads: DataFrame, station_catalog: DataFrame, loaded_at) -> DataFrame:
    rows = simple_station_rows(payloads, station_catalog)
    wide = pivot_last_wins(rows, ["batch_seq", "fetch_start", "payload_id", "ordinal"])
    return wide.withColumn("loaded_at", F.lit(loaded_at).cast("timestamp")).select(
        "station_id", "observed_at", *WIDE_INDICATORS, "loaded_at")
