"""Feed elements: validation, window trimming, indicator lookup, occurrence
numbering and row fingerprints.

Work on one payload's elements is keyed by ``payload_id``. Parsed elements
are clustered by payload once (:func:`cluster_by_payload`), which satisfies
every per-payload window that follows: error counts, unknown-indicator counts
and occurrence numbering. A payload is one bounded fetch window, so no cluster can
grow with the data however skewed the sources are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.hashing import row_hash
from aerolake.functions.numbers import parse_localized_number, raw_value_text
from aerolake.functions.timestamps import parse_feed_time
from aerolake.operators.joins import broadcast_if_small

AIR_QUALITY = "air_quality"

# Validation failures in the order they are checked; an element reports the first.
ERROR_KINDS = ["not_object", "bad_station", "wrong_station", "bad_timestamp", "bad_indicator",
               "bad_number"]

# How many failing element positions a rejected payload reports.
FIRST_ERRORS = 8

NATURAL_KEY = ["source_type", "station_id", "observed_at", "indicator_code",
               "local_hour_occurrence"]
PRECEDENCE = ["batch_seq", "fetch_start", "ordinal"]


def _width(df: DataFrame) -> int:
    """Partitions for payload work: the session's shuffle setting."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread_payloads(payloads: DataFrame) -> DataFrame:
    """Deal payload rows out evenly: they are few and large, and a file may hold many."""
    return payloads.repartition(_width(payloads))


def cluster_by_payload(rows: DataFrame) -> DataFrame:
    """Hash-cluster rows by payload_id into the session's shuffle width.

    The count is explicit so that adaptive execution does not merge the
    partitions by size: elements are small rows carrying a lot of work.
    """
    return rows.repartition(_width(rows), "payload_id")


def with_values(elements: DataFrame) -> DataFrame:
    """Parsed time, trimmed raw value text, number and number validity."""
    raw = raw_value_text(F.col("value"))
    out = elements.withColumns({"observed_at": parse_feed_time(F.col("measured")),
                                "raw_value": raw})
    value, invalid = parse_localized_number(F.col("raw_value"))
    return out.withColumns({"value_numeric": value, "value_invalid": invalid})


def error_kind(expected_station: Column) -> Column:
    """First validation failure of an element, or null."""
    return (F.when(~F.col("is_object"), "not_object")
            .when(F.col("station_int").isNull(), "bad_station")
            .when(F.col("station_int") != expected_station, "wrong_station")
            .when(F.col("observed_at").isNull(), "bad_timestamp")
            .when(F.col("indicator_int").isNull(), "bad_indicator")
            .when(F.col("value_invalid"), "bad_number"))


def validate(elements: DataFrame) -> DataFrame:
    """Add error_kind, the payload's error_count and payload_rejected.

    ``elements`` are parsed elements of configured payloads with the source's
    station_id; the count is a window over the payload.
    """
    kind = F.when(F.col("ordinal").isNotNull(), error_kind(F.col("station_id")))
    out = with_values(elements).withColumn("error_kind", kind)
    payload = Window.partitionBy("payload_id")
    out = out.withColumn("error_count", F.count("error_kind").over(payload))
    return out.withColumn("payload_rejected", F.col("error_count") > 0)


def payload_failures(checked: DataFrame) -> DataFrame:
    """Per payload: parse status, counts of failing and unknown-id elements, and
    the first few failing positions in list order.

    The positions are ranked before grouping, so no payload's full list of
    failures is ever collected; ranks and groups are keyed by payload.
    """
    invalid = F.col("error_kind").isNotNull()
    unknown = F.col("found") == F.lit(False)
    by_ordinal = Window.partitionBy("payload_id", invalid.alias("_i")).orderBy("ordinal")
    by_ordinal_unknown = Window.partitionBy("payload_id", unknown.alias("_u")).orderBy("ordinal")
    ranked = checked.withColumns({
        "_inv_rank": F.when(invalid, F.row_number().over(by_ordinal)),
        "_unk_rank": F.when(unknown, F.row_number().over(by_ordinal_unknown)),
    })
    first_invalid = F.when(F.col("_inv_rank") <= FIRST_ERRORS, F.struct("ordinal", "error_kind"))
    first_unknown = F.when(F.col("_unk_rank") <= FIRST_ERRORS, F.col("ordinal"))
    return ranked.groupBy("payload_id").agg(
        F.first("parse_error", ignorenulls=True).alias("parse_error"),
        F.count_if(invalid).alias("n_invalid"),
        F.count_if(unknown).alias("n_unknown"),
        F.array_sort(F.collect_list(first_invalid)).alias("first_invalid"),
        F.array_sort(F.collect_list(first_unknown)).alias("first_unknown"))


def in_window(source_type: Column, ts: Column, start: Column, end: Column) -> Column:
    """Hourly windows hold [start 00:00, end 23:00]; daily ones compare dates."""
    hourly = (ts >= start.cast("timestamp_ntz")) & \
        (ts <= end.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(23)))
    daily = F.to_date(ts).between(start, end)
    return F.when(source_type == AIR_QUALITY, hourly).otherwise(daily)


def trim_label(df: DataFrame) -> DataFrame:
    """'outside' the fetch window, else 'padding' outside the requested one, else 'kept'."""
    st, ts = F.col("source_type"), F.col("observed_at")
    label = (F.when(~in_window(st, ts, F.col("fetch_start"), F.col("fetch_end")), "outside")
             .when(~in_window(st, ts, F.col("requested_start"), F.col("requested_end")), "padding")
             .otherwise("kept"))
    return df.withColumn("trim_label", label)


def lookup_indicators(validated: DataFrame, indicator_catalog: DataFrame) -> DataFrame:
    """Attach code and name from the API type's catalog to elements without errors.

    The catalog has one row per (api_type, id) of a fixed document set; it is
    broadcast once its size is checked.
    """
    cat = broadcast_if_small(indicator_catalog.select(
        "api_type", F.col("indicator_id").alias("_cat_id"), "indicator_code", "indicator_name",
        F.lit(True).alias("_found")))
    joined = validated.join(
        cat,
        (validated["api_type"] == cat["api_type"])
        & (validated["indicator_int"] == cat["_cat_id"]) & validated["error_kind"].isNull(),
        "left").drop(cat["api_type"]).drop("_cat_id")
    found = F.when(F.col("error_kind").isNull(), F.coalesce(F.col("_found"), F.lit(False)))
    out = joined.withColumn("found", found).drop("_found")
    payload = Window.partitionBy("payload_id")
    return out.withColumn("unknown_count", F.count_if(F.col("found") == F.lit(False)).over(payload))


def number_occurrences(kept: DataFrame) -> DataFrame:
    """1-based rank by list position among a payload's kept elements sharing a
    local time and indicator code; never spans payloads."""
    w = Window.partitionBy("payload_id", "observed_at", "indicator_code").orderBy("ordinal")
    return kept.withColumn("local_hour_occurrence", F.row_number().over(w).cast("int"))


def with_row_hash(df: DataFrame) -> DataFrame:
    return df.withColumn("source_row_hash", row_hash(
        F.col("source_type"), F.col("station_id"), F.col("observed_at"), F.col("indicator_code"),
        F.col("local_hour_occurrence"), F.col("raw_value")))


def last_wins(staged: DataFrame, carry: list[str]) -> DataFrame:
    """One row per natural key: the greatest (batch_seq, fetch_start, ordinal).

    ``displaced`` counts the other staged rows of the key. max_by aggregates
    partially before the shuffle, so repeated keys collapse map-side.
    """
    order = F.struct(*PRECEDENCE)
    best = F.max_by(F.struct(*carry, *PRECEDENCE), order)
    grouped = staged.groupBy(*NATURAL_KEY).agg(best.alias("w"), F.count(F.lit(1)).alias("_n"))
    return grouped.select(*NATURAL_KEY, *[F.col(f"w.{c}").alias(c) for c in carry + PRECEDENCE],
                          (F.col("_n") - 1).alias("displaced"))
