"""The star schema's staging, intermediate and fact models.

Raw long measurements are staged with station and indicator keys and local
calendar fields; air-quality readings get their series-day statistics and
daylight-saving completeness flags (the hourly fact); hourly readings are
pivoted into one wide row per station, date, clock hour and occurrence; pollen
readings roll up to one row per day.

Every series-day statistic is a window over (station, indicator, date). The
hourly chain first clusters rows by (station_key, observed_date), which
satisfies the day windows, the slot pivot and the wide-row numbering, so the
whole chain costs one shuffle. A series-day holds at most a few dozen rows, so
no key can grow hot however skewed stations or indicators are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions import calendar as cal

SOURCE_TIMEZONE = "Europe/Tallinn"
AIR_QUALITY = "air_quality"
POLLEN = "pollen"

# The thirteen indicator columns of the wide hourly slots, in output order.
SLOT_INDICATORS = ["so2", "no2", "co", "o3", "pm10", "pm2_5", "temp", "hum", "rain",
                   "press", "rad", "wd10", "ws10"]

DAY_KEYS = ["station_key", "indicator_key", "observed_date"]
SLOT_KEYS = ["station_key", "station_id", "observed_date", "date_key", "hour_key",
             "hour_occurrence_in_day"]

STAGED_COLUMNS = ["source_type", "station_key", "indicator_key", "station_id", "observed_at",
                  "observed_at_local", "observed_date", "date_key", "observed_clock_hour",
                  "local_hour_occurrence", "source_timezone_name", "indicator_code",
                  "indicator_name", "value_numeric", "source_row_hash", "extracted_at"]

FACT_HOURLY_COLUMNS = [
    "station_key", "indicator_key", "source_type", "station_id", "observed_at",
    "observed_at_local", "observed_date", "date_key", "hour_key", "hour_occurrence_in_day",
    "slot_sequence_in_day", "observed_clock_hour", "source_timezone_name", "indicator_code",
    "value_numeric", "source_row_hash", "extracted_at", "measurements_in_day",
    "distinct_clock_hours_in_day", "expected_measurements_in_day",
    "expected_distinct_clock_hours_in_day", "is_spring_forward_day", "is_autumn_fallback_day",
    "is_expected_dst_transition_day", "is_complete_day_series", "has_repeated_clock_hour",
    "has_missing_clock_hour", "has_repeated_or_skipped_clock_hour",
    "has_unexpected_clock_pattern",
]


def stage_measurements(raw: DataFrame) -> DataFrame:
    """Add station/indicator keys, local date, date key, clock hour and zone label."""
    d = F.to_date("observed_at")
    return raw.select(
        "source_type",
        F.concat("source_type", F.lit(":"), F.col("station_id").cast("string")).alias("station_key"),
        F.concat("source_type", F.lit(":"), "indicator_code").alias("indicator_key"),
        "station_id",
        "observed_at",
        F.col("observed_at").alias("observed_at_local"),
        d.alias("observed_date"),
        cal.date_key(d).alias("date_key"),
        F.hour("observed_at").cast("int").alias("observed_clock_hour"),
        "local_hour_occurrence",
        F.lit(SOURCE_TIMEZONE).alias("source_timezone_name"),
        "indicator_code",
        "indicator_name",
        "value_numeric",
        "source_row_hash",
        "extracted_at",
    )


def _dst_flags(d: Column) -> tuple[Column, Column]:
    return d == cal.spring_forward_date(d), d == cal.autumn_fallback_date(d)


def with_expectations(df: DataFrame, date_col: str = "observed_date") -> DataFrame:
    """Add the DST day flags and the expected rows and hours of that day."""
    spring, autumn = _dst_flags(F.col(date_col))
    return (df
            .withColumn("is_spring_forward_day", spring)
            .withColumn("is_autumn_fallback_day", autumn)
            .withColumn("expected_measurements_in_day",
                        F.when(F.col("is_spring_forward_day"), 23)
                        .when(F.col("is_autumn_fallback_day"), 25).otherwise(24).cast("int"))
            .withColumn("expected_distinct_clock_hours_in_day",
                        F.when(F.col("is_spring_forward_day"), 23).otherwise(24).cast("int")))


def with_day_flags(df: DataFrame) -> DataFrame:
    """Completeness verdicts from the day's counts and expectations."""
    n, h = F.col("measurements_in_day"), F.col("distinct_clock_hours_in_day")
    complete = ((n == F.col("expected_measurements_in_day"))
                & (h == F.col("expected_distinct_clock_hours_in_day")))
    return (df
            .withColumn("is_expected_dst_transition_day",
                        F.col("is_spring_forward_day") | F.col("is_autumn_fallback_day"))
            .withColumn("is_complete_day_series", complete)
            .withColumn("has_repeated_clock_hour", n > h)
            .withColumn("has_missing_clock_hour", h < 24)
            .withColumn("has_repeated_or_skipped_clock_hour",
                        F.col("has_repeated_clock_hour") | F.col("has_missing_clock_hour"))
            .withColumn("has_unexpected_clock_pattern", ~complete))


def dst_calendar(raw: DataFrame) -> DataFrame:
    """Spring-forward and autumn-fallback Sundays for each distinct observed date."""
    dates = raw.select(F.to_date("observed_at").alias("observed_date")).distinct()
    d = F.col("observed_date")
    return dates.select(
        "observed_date",
        cal.spring_forward_date(d).alias("spring_forward_date"),
        cal.autumn_fallback_date(d).alias("autumn_fallback_date"),
        (d == cal.spring_forward_date(d)).alias("is_spring_forward_day"),
        (d == cal.autumn_fallback_date(d)).alias("is_autumn_fallback_day"),
    )


def air_quality_staged(staged: DataFrame) -> DataFrame:
    return staged.filter(F.col("source_type") == AIR_QUALITY)


def daily_series_stats(staged: DataFrame) -> DataFrame:
    """Rows and distinct clock hours per air-quality station, indicator and day."""
    # A day has at most 24 clock hours, so a set per group is bounded and, unlike
    # a distinct count, aggregates partially with a single shuffle.
    stats = (air_quality_staged(staged)
             .groupBy(*DAY_KEYS)
             .agg(F.count(F.lit(1)).alias("measurements_in_day"),
                  F.size(F.collect_set("observed_clock_hour")).cast("long")
                  .alias("distinct_clock_hours_in_day")))
    return with_expectations(stats).select(
        *DAY_KEYS, "measurements_in_day", "distinct_clock_hours_in_day",
        "expected_measurements_in_day", "expected_distinct_clock_hours_in_day",
        "is_spring_forward_day", "is_autumn_fallback_day")


def clock_anomaly_days(staged: DataFrame) -> DataFrame:
    """Series-days whose row or hour count differs from the DST expectation."""
    days = with_day_flags(daily_series_stats(staged))
    return days.filter(~F.col("is_complete_day_series")).select(
        *DAY_KEYS, "measurements_in_day", "distinct_clock_hours_in_day",
        "expected_measurements_in_day", "expected_distinct_clock_hours_in_day",
        "has_repeated_clock_hour", "has_missing_clock_hour", "is_expected_dst_transition_day")


def cluster_by_station_day(df: DataFrame) -> DataFrame:
    """Hash-cluster rows by (station_key, observed_date).

    Every later window and grouping of the hourly chain is keyed by a superset
    of these columns, so this is the chain's only shuffle.
    """
    return df.repartition("station_key", "observed_date")


def hourly_enriched(staged: DataFrame, clustered: bool = True) -> DataFrame:
    """The hourly fact: air-quality readings with day statistics and DST flags."""
    aq = air_quality_staged(staged)
    if clustered:
        aq = cluster_by_station_day(aq)
    # The date comes first, so that rows leave in the order in which a table by day is written.
    day = Window.partitionBy("observed_date", "station_key", "indicator_key")
    ordered = day.orderBy("observed_at", "local_hour_occurrence", "source_row_hash")
    enriched = (aq
                .withColumn("measurements_in_day", F.count(F.lit(1)).over(day))
                .withColumn("distinct_clock_hours_in_day",
                            F.size(F.collect_set("observed_clock_hour").over(day)).cast("long"))
                .withColumn("slot_sequence_in_day", (F.row_number().over(ordered) - 1).cast("long"))
                .withColumn("hour_key", F.col("observed_clock_hour"))
                .withColumn("hour_occurrence_in_day", F.col("local_hour_occurrence")))
    return with_day_flags(with_expectations(enriched)).select(*FACT_HOURLY_COLUMNS)


def slot_sequence(staged: DataFrame) -> DataFrame:
    """0-based position of each reading in its series-day by time, occurrence and hash."""
    aq = air_quality_staged(staged)
    w = Window.partitionBy(*DAY_KEYS).orderBy("observed_at", "local_hour_occurrence",
                                              "source_row_hash")
    return aq.select("station_key", "indicator_key", "observed_at", "local_hour_occurrence",
                     (F.row_number().over(w) - 1).cast("long").alias("slot_sequence_in_day"))


def attach_daily_stats(staged: DataFrame) -> DataFrame:
    """Each air-quality reading with its own day's counts and completeness verdict."""
    aq = air_quality_staged(staged)
    day = Window.partitionBy(*DAY_KEYS)
    out = (aq
           .withColumn("measurements_in_day", F.count(F.lit(1)).over(day))
           .withColumn("distinct_clock_hours_in_day",
                       F.size(F.collect_set("observed_clock_hour").over(day)).cast("long")))
    out = with_day_flags(with_expectations(out))
    return out.select("station_id", "observed_at", "indicator_code", "local_hour_occurrence",
                      "measurements_in_day", "distinct_clock_hours_in_day",
                      "is_complete_day_series")


def pivot_hourly_slots(fact: DataFrame) -> DataFrame:
    """One wide row per station, date, clock hour and occurrence, numbered within the day.

    ``fact`` is :func:`hourly_enriched` output; when it came clustered by
    station and day, neither the pivot nor the numbering shuffles again.
    """
    value_cols = [F.max(F.when(F.col("indicator_code") == c, F.col("value_numeric"))).alias(c)
                  for c in SLOT_INDICATORS]
    slots = fact.groupBy(*SLOT_KEYS).agg(
        F.min("observed_at").alias("slot_first_observed_at"),
        F.max("observed_at").alias("slot_last_observed_at"),
        F.bool_and("is_complete_day_series").alias("all_loaded_indicators_have_complete_day_series"),
        F.bool_or("has_repeated_or_skipped_clock_hour").alias("any_indicator_has_clock_anomaly"),
        F.bool_or("has_unexpected_clock_pattern").alias("any_indicator_has_unexpected_clock_pattern"),
        F.bool_or("is_expected_dst_transition_day").alias("is_expected_dst_transition_day"),
        F.count(F.lit(1)).alias("indicators_present_in_slot"),
        *value_cols,
    )
    w = Window.partitionBy("station_key", "observed_date").orderBy(
        "slot_first_observed_at", "hour_key", "hour_occurrence_in_day")
    return slots.withColumn("slot_sequence_in_day", (F.row_number().over(w) - 1).cast("long"))


def wide_slot_sequence(slots: DataFrame) -> DataFrame:
    return slots.select("station_key", "observed_date", "hour_key", "hour_occurrence_in_day",
                        "slot_sequence_in_day")


def pollen_daily(staged: DataFrame) -> DataFrame:
    """Daily pollen roll-up: independent maxima of time, value and load instant."""
    keys = ["station_key", "indicator_key", "source_type", "station_id", "observed_date",
            "date_key", "indicator_code", "indicator_name"]
    rolled = (staged.filter(F.col("source_type") == POLLEN)
              .groupBy(*keys)
              .agg(F.max("observed_at").alias("observed_at"),
                   F.max("value_numeric").alias("value_numeric"),
                   F.count(F.lit(1)).alias("measurements_in_day"),
                   F.max("extracted_at").alias("extracted_at")))
    return rolled.select("station_key", "indicator_key", "date_key", "source_type", "station_id",
                         "observed_date", "observed_at", "indicator_code", "indicator_name",
                         "value_numeric", "measurements_in_day", "extracted_at")
