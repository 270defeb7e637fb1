"""Dimension tables of the star and flat schemas, and their type-1 refreshes.

Dimensions are small by construction (dates observed, 24 hours, stations,
indicator codes, eight wind sectors), but they are always computed with
distributed aggregations so that building them never pulls measurement rows
to one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions import calendar as cal

DIM_STATION_COLUMNS = ["station_key", "source_type", "station_id", "station_name", "city_name",
                       "station_type", "station_code", "is_default_station"]
DIM_WIND_COLUMNS = ["sector_id", "sector_code", "sector_name", "min_degree", "max_degree",
                    "wraps_around"]


def dim_date(raw: DataFrame) -> DataFrame:
    """One row per distinct observed date; dates without readings get none."""
    dates = raw.select(F.to_date("observed_at").alias("d")).distinct()
    return dates.select(*cal.date_attributes(F.col("d")))


def dim_time_hour(spark: SparkSession) -> DataFrame:
    """The 24 clock hours with an 'HH:00' label."""
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour_key"))
    return hours.select("hour_key", F.col("hour_key").alias("hour_number"),
                        hour_label(F.col("hour_key")).alias("hour_label"))


def hour_label(h: Column) -> Column:
    return F.concat(F.lpad(h.cast("string"), 2, "0"), F.lit(":00"))


def canonical_names(df: DataFrame, keys: list[str], name_col: str = "indicator_name") -> DataFrame:
    """One name per key: the longest, ties to the greatest in code point order.

    Also counts the distinct names per key. Names are de-duplicated before the
    shuffle (partial aggregation), so a hot indicator costs no more than a rare one.
    """
    names = df.select(*keys, name_col).distinct()
    return names.groupBy(*keys).agg(
        F.max(F.struct(F.length(name_col).alias("n"), F.col(name_col).alias("s")))["s"]
        .alias(name_col),
        F.count(name_col).alias("source_name_variant_count"))


def dim_indicator(staged: DataFrame) -> DataFrame:
    """Indicator dimension with the canonical name, variant count and grain."""
    named = canonical_names(staged, ["indicator_key", "source_type", "indicator_code"])
    return named.select(
        "indicator_key", "source_type", "indicator_code", "indicator_name",
        F.when(F.col("source_type") == "pollen", "daily").otherwise("hourly").alias("expected_grain"),
        "source_name_variant_count")


def dim_station(station_list: DataFrame) -> DataFrame:
    """The curated station list, values unchanged."""
    return station_list.select(*DIM_STATION_COLUMNS)


def dim_wind_direction(wind_sectors: DataFrame) -> DataFrame:
    return wind_sectors.select(*DIM_WIND_COLUMNS)


def refresh_dim_indicator(old_dim: DataFrame, measurements: DataFrame) -> DataFrame:
    """Type-1 merge of indicator names into an existing (source_type, code) dimension.

    Unseen pairs are inserted, changed names updated; nothing is deleted.
    ``old_dim`` has source_type, indicator_code and indicator_name.
    """
    new = canonical_names(measurements, ["source_type", "indicator_code"]).drop(
        "source_name_variant_count")
    old = old_dim.select("source_type", "indicator_code",
                         F.col("indicator_name").alias("old_name"))
    merged = new.join(old, ["source_type", "indicator_code"], "full")
    action = (F.when(F.col("old_name").isNull() & F.col("indicator_name").isNotNull(), "inserted")
              .when(F.col("indicator_name").isNull(), "unchanged")
              .when(F.col("indicator_name") != F.col("old_name"), "updated")
              .otherwise("unchanged"))
    return merged.select("source_type", "indicator_code",
                         F.coalesce("indicator_name", "old_name").alias("indicator_name"),
                         action.alias("action"))


DATETIME_ATTRS = ["date_value", "year_number", "quarter_number", "month_number", "month_name",
                  "month_short", "day_number", "hour_number", "iso_week_number",
                  "day_of_week_number", "day_name", "day_short"]


def datetime_attributes(ts: Column) -> list[Column]:
    """Flat-schema calendar attributes of a local timestamp.

    day_name is the three-letter weekday and the short labels are padded so
    that they sort in calendar order; they are never trimmed.
    """
    d = F.to_date(ts)
    return [
        d.alias("date_value"),
        F.year(d).cast("int").alias("year_number"),
        F.quarter(d).cast("int").alias("quarter_number"),
        F.month(d).cast("int").alias("month_number"),
        cal.month_name(d).alias("month_name"),
        cal.month_short_sorted(d).alias("month_short"),
        F.dayofmonth(d).cast("int").alias("day_number"),
        F.hour(ts).cast("int").alias("hour_number"),
        F.weekofyear(d).cast("int").alias("iso_week_number"),
        cal.iso_weekday(d).alias("day_of_week_number"),
        cal.day_short(d).alias("day_name"),
        cal.day_short_sorted(d).alias("day_short"),
    ]


def dim_datetime(measurements: DataFrame) -> DataFrame:
    """Flat datetime dimension: one row per distinct observed timestamp."""
    ts = measurements.select("observed_at").distinct()
    return ts.select("observed_at", *datetime_attributes(F.col("observed_at")))


def refresh_dim_datetime(old_dim: DataFrame, measurements: DataFrame) -> DataFrame:
    """Insert unseen timestamps and repair rows whose attributes differ (null-safe)."""
    fresh = dim_datetime(measurements)
    old = old_dim.select("observed_at", *[F.col(c).alias(f"old_{c}") for c in DATETIME_ATTRS],
                         F.lit(True).alias("_in_old"))
    joined = fresh.join(old, "observed_at", "left")
    differs = F.lit(False)
    for c in DATETIME_ATTRS:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"old_{c}"))
    action = (F.when(F.col("_in_old").isNull(), "inserted")
              .when(differs, "repaired").otherwise("unchanged"))
    return joined.select("observed_at", *DATETIME_ATTRS, action.alias("action"))
