"""Presentation views over the star schema, and dashboard summaries on them.

Calendar and clock-hour attributes are functions of the date and hour keys,
and the date and hour dimensions hold every observed date and all 24 hours,
so the views compute them in place instead of joining those dimensions; the
result is the same and the plan skips two joins. Stations and canonical
indicator names are looked up with left joins on small dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions import calendar as cal
from aerolake.operators.dimensions import datetime_attributes, hour_label
from aerolake.operators.marts import POLLEN
from aerolake.operators.wind import assign_sectors

CALENDAR_COLUMNS = ["year_number", "quarter_number", "month_number", "month_name", "month_short",
                    "day_number", "iso_week_number", "day_of_week_number", "day_name", "day_short"]

AIR_QUALITY_HOURLY_COLUMNS = [
    "station_key", "station_id", "station_name", "city_name", "observed_date", "date_key",
    *CALENDAR_COLUMNS, "hour_key", "hour_occurrence_in_day", "slot_sequence_in_day",
    "hour_number", "hour_label", "observed_at", "slot_last_observed_at",
    "indicators_present_in_slot", "all_loaded_indicators_have_complete_day_series",
    "any_indicator_has_clock_anomaly", "any_indicator_has_unexpected_clock_pattern",
    "is_expected_dst_transition_day", "so2", "no2", "co", "o3", "pm10", "pm2_5", "temp", "wd10",
    "ws10", "wind_sector", "wind_sector_name", "hum", "rain", "press", "rad",
]


def _with_calendar(df: DataFrame, date_col: str = "observed_date") -> DataFrame:
    """Add the date dimension's calendar columns, computed from the date itself."""
    names = ["date_key", "date_value", *CALENDAR_COLUMNS]
    attrs = dict(zip(names, cal.date_attributes(F.col(date_col))))
    return df.withColumns({n: attrs[n] for n in CALENDAR_COLUMNS})


def _stations(dim_station: DataFrame) -> DataFrame:
    return dim_station.select("station_key", "station_id", "station_name", "city_name")


def air_quality_hourly(slots: DataFrame, dim_station: DataFrame, sectors: DataFrame) -> DataFrame:
    """Wide hourly rows with station, calendar, hour label and wind sector."""
    rows = (slots.drop("station_id")
            .join(_stations(dim_station), "station_key", "left")
            .withColumnRenamed("slot_first_observed_at", "observed_at"))
    rows = _with_calendar(rows).withColumns({
        "hour_number": F.col("hour_key"),
        "hour_label": hour_label(F.col("hour_key")),
    })
    rows = assign_sectors(rows, sectors, "wd10", "wind_sector", "wind_sector_name")
    return rows.select(*AIR_QUALITY_HOURLY_COLUMNS)


def pollen_daily_view(daily: DataFrame, dim_station: DataFrame, dim_indicator: DataFrame) -> DataFrame:
    """Daily pollen fact with station attributes, canonical name and calendar."""
    ind = dim_indicator.select("indicator_key", F.col("indicator_code").alias("_code"),
                               F.col("indicator_name").alias("_name"))
    rows = (daily.withColumnRenamed("indicator_name", "fact_indicator_name")
            .drop("station_id", "indicator_code")
            .join(_stations(dim_station), "station_key", "left")
            .join(ind, "indicator_key", "left"))
    rows = _with_calendar(rows)
    return rows.select(
        "station_key", "station_id", "station_name", "city_name", "observed_date", "date_key",
        *CALENDAR_COLUMNS, "indicator_key", F.col("_code").alias("indicator_code"),
        F.col("_name").alias("indicator_name"), "observed_at", "value_numeric",
        "measurements_in_day", "fact_indicator_name")


def measurements_long(staged: DataFrame, dim_station: DataFrame, dim_indicator: DataFrame,
                      fact: DataFrame) -> DataFrame:
    """Every staged reading with station and canonical indicator attributes and,
    matched on the row hash, the hourly fact's slot fields (null for pollen)."""
    ind = dim_indicator.select("indicator_key", F.col("indicator_code").alias("_code"),
                               F.col("indicator_name").alias("_name"))
    f = fact.select(F.col("source_row_hash").alias("_hash"), "hour_key", "hour_occurrence_in_day",
                    "slot_sequence_in_day", "is_expected_dst_transition_day",
                    "is_complete_day_series", "has_repeated_or_skipped_clock_hour",
                    "has_unexpected_clock_pattern")
    rows = (staged.drop("station_id")
            .join(_stations(dim_station), "station_key", "left")
            .join(ind, "indicator_key", "left")
            .join(f, (F.col("source_type") == "air_quality")
                  & (F.col("source_row_hash") == F.col("_hash")), "left"))
    return rows.select(
        "source_type", "station_key", "station_id", "station_name", "city_name", "indicator_key",
        F.col("_code").alias("indicator_code"), F.col("_name").alias("indicator_name"),
        "observed_at", "observed_date", "date_key", "hour_key", "hour_occurrence_in_day",
        "slot_sequence_in_day", "observed_clock_hour", "source_timezone_name",
        "is_expected_dst_transition_day", "is_complete_day_series",
        "has_repeated_or_skipped_clock_hour", "has_unexpected_clock_pattern", "value_numeric",
        "source_row_hash", "extracted_at")


def raw_long_view(raw: DataFrame) -> DataFrame:
    return raw.select("source_type", "station_id", "observed_at", "indicator_code",
                      "indicator_name", "value_numeric", "extracted_at")


def pollen_station_view(raw: DataFrame, station_ids: list[int] | None = None,
                        dataset_scope: str = "pollen_all_stations") -> DataFrame:
    """Pollen readings of the chosen stations (all when None), with their date."""
    rows = raw.filter(F.col("source_type") == POLLEN)
    if station_ids is not None:
        rows = rows.filter(F.col("station_id").isin(list(station_ids)))
    return rows.select(F.lit(dataset_scope).alias("dataset_scope"), "station_id", "observed_at",
                       F.to_date("observed_at").alias("observed_date"), "indicator_code",
                       "indicator_name", "value_numeric")


def quality_filters(hourly: DataFrame) -> DataFrame:
    """The dashboard's data-quality flags on each hourly row."""
    return hourly.select(
        "station_key", "observed_date", "hour_key", "hour_occurrence_in_day",
        F.col("ws10").isNotNull().alias("has_ws10"),
        (F.col("pm2_5").isNotNull() & F.col("pm10").isNotNull()).alias("has_pm_pair"),
        F.col("hum").isNotNull().alias("has_hum"),
        F.col("rain").isNotNull().alias("has_rain"),
        F.coalesce(F.col("wd10").between(0, 360), F.lit(False)).alias("valid_wd10"))


def pollen_season_summary(view: DataFrame) -> DataFrame:
    """Per station, indicator, year and season: days, peak value and date, mean."""
    keys = ["station_key", "indicator_key", "year_number", "season"]
    rows = view.withColumn("season", cal.season(F.col("month_name")))
    value = F.col("value_numeric")
    # Highest value first, then the earliest date: one aggregate, no self-join.
    peak = F.max(F.when(value.isNotNull(),
                        F.struct(value.alias("v"), (-F.unix_date("observed_date")).alias("d"))))
    # A season has at most 92 days, so day sets are bounded and need no extra
    # shuffle for the distinct counts.
    grouped = rows.groupBy(*keys).agg(
        F.size(F.collect_set("observed_date")).cast("long").alias("days_reported"),
        F.size(F.collect_set(F.when(value.isNotNull(), F.col("observed_date")))).cast("long")
        .alias("days_with_value"),
        peak.alias("_peak"),
        F.avg(value).alias("mean_value"))
    return grouped.select(*keys, "days_reported", "days_with_value",
                          F.col("_peak.v").alias("peak_value"),
                          F.date_from_unix_date(-F.col("_peak.d")).alias("peak_date"),
                          "mean_value")


FLAT_HOURLY_COLUMNS = ["station_id", "observed_at", "date_value", "year_number", "month_number",
                       "month_name", "day_number", "day_name", "day_of_week_number",
                       "hour_number", "so2", "no2", "co", "o3", "pm10", "pm2_5", "temp", "wd10",
                       "ws10", "wind_sector", "wind_sector_name", "month_short", "day_short"]


def air_quality_hourly_flat(wide_max: DataFrame, sectors: DataFrame) -> DataFrame:
    """Flat hourly view: MAX-merged readings with datetime attributes and wind sector.

    The flat datetime dimension is a function of the timestamp, so its
    attributes are computed in place.
    """
    rows = wide_max.select("*", *datetime_attributes(F.col("observed_at")))
    rows = assign_sectors(rows, sectors, "wd10", "wind_sector", "wind_sector_name")
    return rows.select(*FLAT_HOURLY_COLUMNS)
