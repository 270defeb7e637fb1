"""Stretches in which an air-quality sensor was silent or stuck on one value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.operators.joins import cluster

MIN_HOURS = 6
SERIES = ["station_id", "indicator_code"]


def _fault(kind: str, first: Column, last: Column, value: Column) -> Column:
    return F.struct(first.alias("first"), last.alias("last"), F.lit(kind).alias("fault"), value.alias("stuck_value"))


def sensor_fault_log(measurements: DataFrame, min_hours: int = MIN_HOURS) -> DataFrame:
    """One row per fault of at least ``min_hours`` clock hours, between a series' first and last row.

    A sensor is silent while hours have no value, and stuck while consecutive
    hours have the same value other than 0. A repeated clock hour counts once,
    with its greatest value. Missing hours are told from the hours around them,
    so no calendar is generated, and windows hold one row per hour of a series.
    Readings are shuffled once, by series.
    """
    # Hours are numbered by wall clock, so none is skipped or repeated.
    number = F.datediff("observed_at", F.lit("1970-01-01").cast("date")).cast("long") * 24 + F.hour("observed_at")
    readings = measurements.filter("source_type = 'air_quality'").select(*SERIES, number.alias("hour"), "value_numeric")
    hourly = cluster(readings, *SERIES).groupBy(*SERIES, "hour").agg(F.max("value_numeric").alias("value"))
    series = Window.partitionBy(*SERIES)
    ordered = series.orderBy("hour")
    valued = F.col("value").isNotNull()
    heard = F.when(valued, F.col("hour"))
    continues = (F.lag("hour").over(ordered) == F.col("hour") - 1) & F.lag("value").over(ordered).eqNullSafe(F.col("value"))
    marked = hourly.withColumns({
        "start": F.min("hour").over(series), "end": F.max("hour").over(series),
        "heard": F.last(heard, ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, -1)),
        "opens": F.when(~F.coalesce(continues, F.lit(False)), F.col("hour"))})
    # A silence is reported by the value that ends it, or by the series' last row.
    silence_last = F.when(valued, F.col("hour") - 1).when(F.col("hour") == F.col("end"), F.col("hour"))
    runs = (marked.withColumn("run", F.last("opens", ignorenulls=True).over(ordered))
            .withColumns({"silence_first": F.coalesce(F.col("heard") + 1, F.col("start")), "silence_last": silence_last})
            .groupBy(*SERIES, "run").agg(
                F.max("hour").alias("last"), F.max("value").alias("value"),
                F.max_by(F.struct("silence_first", "silence_last"), F.when(
                    F.col("silence_last") >= F.col("silence_first"), F.col("hour"))).alias("silence")))
    stuck = F.when(F.col("value") != 0, _fault("stuck", F.col("run"), F.col("last"), F.col("value")))
    silent = F.when(F.col("silence").isNotNull(), _fault(
        "silent", F.col("silence.silence_first"), F.col("silence.silence_last"), F.lit(None).cast("double")))
    faults = runs.select(*SERIES, F.explode(F.array(stuck, silent)).alias("at")).select(*SERIES, "at.*")
    hours = F.col("last") - F.col("first") + 1

    def clock(hour: str) -> Column:
        return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col(hour).cast("int"))

    return faults.filter(hours >= min_hours).select(
        *SERIES, clock("first").alias("first_hour"), clock("last").alias("last_hour"), hours.alias("hours"),
        "fault", "stuck_value")
