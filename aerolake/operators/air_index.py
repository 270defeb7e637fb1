"""Air quality index: how clean the air of each station and hour is, in six levels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Upper bounds of the levels 1 to 5 in micrograms per cubic metre; level 6 has none.
BOUNDS = {
    "pm2_5": [10, 20, 25, 50, 75],
    "pm10": [20, 40, 50, 100, 150],
    "no2": [40, 90, 120, 230, 340],
    "o3": [50, 100, 130, 240, 380],
    "so2": [100, 200, 350, 500, 750],
}
LEVEL_NAMES = ["good", "fair", "moderate", "poor", "very poor", "extremely poor"]
# Particulates count by their mean of a day, if enough of its hours have a value.
DAY_MEANS = ["pm10", "pm2_5"]
MEAN_HOURS, LEAST_HOURS = 24, 18


def air_quality_index(measurements: DataFrame) -> DataFrame:
    """``index_level`` (1 best, 6 worst), its name and the pollutant that decides
    it, for every station and clock hour with a figure.

    A repeated clock hour counts once, with its greatest value. Of pollutants
    on the same level the first of :data:`BOUNDS` is named.
    """
    values = (measurements.filter((F.col("source_type") == "air_quality") & F.col("indicator_code").isin(list(BOUNDS))
                                  & F.col("value_numeric").isNotNull())
              .groupBy("station_id", "indicator_code", F.date_trunc("hour", "observed_at").cast("timestamp_ntz")
                       .alias("observed_hour")).agg(F.max("value_numeric").alias("value")))
    hour_number = F.datediff("observed_hour", F.lit("1970-01-01").cast("date")) * 24 + F.hour("observed_hour")
    day = (Window.partitionBy("station_id", "indicator_code").orderBy("_hour").rangeBetween(1 - MEAN_HOURS, 0))
    means = values.withColumn("_hour", hour_number).withColumns({
        "mean": F.round(F.avg("value").over(day), 6), "hours": F.count("value").over(day)})
    daily = F.col("indicator_code").isin(DAY_MEANS)
    figure = F.when(~daily, F.col("value")).when(F.col("hours") >= LEAST_HOURS, F.col("mean"))
    figures = means.select("station_id", "observed_hour", "indicator_code", figure.alias("figure")).filter("figure is not null")
    level = reduce(lambda found, code: found.when(F.col("indicator_code") == code, 1 + sum(
        (F.col("figure") > bound).cast("int") for bound in BOUNDS[code])), BOUNDS, F)
    place = F.array_position(F.array(*map(F.lit, BOUNDS)), F.col("indicator_code"))
    worst = F.max(F.struct(level.alias("level"), (-place).alias("place"), "indicator_code")).alias("worst")
    return figures.groupBy("station_id", "observed_hour").agg(worst).select(
        "station_id", "observed_hour", F.col("worst.level").cast("int").alias("index_level"),
        F.array(*map(F.lit, LEVEL_NAMES))[F.col("worst.level") - 1].alias("index_name"),
        F.col("worst.indicator_code").alias("main_pollutant"))
