"""Exceedances of the European limit values for air quality.

Particulates are judged by daily means, nitrogen dioxide by hourly values and
ozone by each day's greatest 8-hour mean. A limit value may be exceeded in a
set number of days or hours a year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Indicator code -> (limit value in micrograms per cubic metre, exceedances allowed a year).
LIMITS = {"pm10": (50.0, 35), "no2": (200.0, 18), "o3": (120.0, 25)}

# A day counts with this many hourly values or 8-hour means, an 8-hour mean with this many values.
HOURS_FOR_A_DAY = 18
MEAN_HOURS = 8
HOURS_FOR_A_MEAN = 6

SERIES_DAY = ["station_id", "indicator_code", "day"]


def hourly_values(measurements: DataFrame) -> DataFrame:
    """Greatest reading of each station, pollutant and clock hour; repeated hours merge."""
    rows = measurements.filter((F.col("source_type") == "air_quality")
                               & F.col("indicator_code").isin(*LIMITS) & F.col("value_numeric").isNotNull())
    return rows.groupBy("station_id", "indicator_code", F.to_date("observed_at").alias("day"),
                        F.hour("observed_at").alias("hour")).agg(F.max("value_numeric").alias("value"))


def eight_hour_means(hourly: DataFrame) -> DataFrame:
    """Mean of each hour with a value and the seven clock hours before it.

    A day's last hours are also dealt to the next day, as hours below 0, so
    windows hold one day of one station instead of its whole history.
    """
    carried = F.col("hour") > 24 - MEAN_HOURS
    own = F.struct("day", "hour")
    next_day = F.struct(F.date_add("day", 1).alias("day"), (F.col("hour") - 24).alias("hour"))
    dealt = hourly.select("station_id", "indicator_code", "value", F.explode(
        F.when(carried, F.array(own, next_day)).otherwise(F.array(own))).alias("at"))
    dealt = dealt.select("station_id", "indicator_code", "at.day", "at.hour", "value")
    span = Window.partitionBy(*SERIES_DAY).orderBy("hour").rangeBetween(1 - MEAN_HOURS, 0)
    means = dealt.withColumns({"mean": F.avg("value").over(span), "_values": F.count("value").over(span)})
    return means.filter((F.col("hour") >= 0) & (F.col("_values") >= HOURS_FOR_A_MEAN)).select(
        *SERIES_DAY, F.round("mean", 6).alias("value"))


def _by_code(position: int) -> Column:
    return F.element_at(F.create_map(*[F.lit(x) for code, limit in LIMITS.items()
                                       for x in (code, limit[position])]), F.col("indicator_code"))


def limit_value_report(measurements: DataFrame) -> DataFrame:
    """Per station, year and pollutant: valid periods, exceedances, the highest
    figure, and whether the exceedances are still allowed."""
    hourly = hourly_values(measurements)
    days = (hourly.filter("indicator_code = 'pm10'").groupBy(*SERIES_DAY)
            .agg(F.count("*").alias("_hours"), F.round(F.avg("value"), 6).alias("figure")))
    ozone = (eight_hour_means(hourly.filter("indicator_code = 'o3'")).groupBy(*SERIES_DAY)
             .agg(F.count("*").alias("_hours"), F.max("value").alias("figure")))
    valid_days = days.unionByName(ozone).filter(F.col("_hours") >= HOURS_FOR_A_DAY).drop("_hours")
    hours = hourly.filter("indicator_code = 'no2'").select(*SERIES_DAY, F.col("value").alias("figure"))
    periods = valid_days.unionByName(hours)
    years = periods.groupBy("station_id", F.year("day").alias("year_number"), "indicator_code").agg(
        F.count("*").alias("valid_periods"),
        F.count_if(F.col("figure") > _by_code(0)).alias("exceedances"),
        F.max("figure").alias("highest_figure"))
    return years.withColumn("allowed", _by_code(1)).withColumn(
        "within_limit", F.col("exceedances") <= F.col("allowed"))
