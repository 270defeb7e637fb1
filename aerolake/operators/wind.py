"""Compass sectors of wind bearings, and wind roses.

A sector holds bearings in [min_degree, max_degree); the one sector that
wraps around north holds bearings >= min_degree or < max_degree. Bearings are
not normalized, so negative values and values from 337.5 up fall in north.

Sectors are matched through integer degree buckets: an equi-join on the
bucket (a broadcast hash join against at most 362 rows per sector) and then
the exact range test, so the match stays linear in the readings and never
compares every reading with every sector.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.operators.joins import broadcast_if_small

SECTOR_CODES = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]


def _contains(value: Column, lo: Column, hi: Column, wraps: Column) -> Column:
    inside = (value >= lo) & (value < hi)
    wrapped = (value >= lo) | (value < hi)
    return F.when(wraps, wrapped).otherwise(inside)


def _bucket(v: Column) -> Column:
    """Integer degree bucket, with everything below 0 in -1 and from 360 up
    (and NaN, which compares above every number) in 360."""
    return (F.when(v >= 360, F.lit(360)).when(v < 0, F.lit(-1))
            .otherwise(F.floor(v)).cast("int"))


def sector_buckets(sectors: DataFrame, code_alias: str = "sector_code",
                   name_alias: str = "sector_name") -> DataFrame:
    """Each sector once per integer degree bucket it overlaps (at most 362)."""
    sec = sectors.select(
        F.col("min_degree").alias("_lo"), F.col("max_degree").alias("_hi"),
        F.col("wraps_around").alias("_wraps"),
        F.col("sector_code").alias(code_alias), F.col("sector_name").alias(name_alias))
    lo_b, hi_b = _bucket(F.col("_lo")), _bucket(F.col("_hi"))
    span = F.when(F.col("_wraps"), F.array_union(F.sequence(lo_b, F.lit(360)),
                                                  F.sequence(F.lit(-1), hi_b)))
    span = span.otherwise(F.sequence(F.least(lo_b, hi_b), F.greatest(lo_b, hi_b)))
    return sec.withColumn("_bucket", F.explode(span))


def assign_sectors(df: DataFrame, sectors: DataFrame, value_col: str,
                   code_alias: str = "sector_code", name_alias: str = "sector_name") -> DataFrame:
    """Left-join each row to the sector containing ``value_col``; no row is dropped.

    The match is an equi-join on the integer degree bucket followed by the
    exact range test, so it plans as a hash join. The bucketed sector table
    holds at most 362 rows per sector and is broadcast once its size is
    checked. A null bearing, or one no sector contains, gets null sector columns.
    """
    buckets = broadcast_if_small(sector_buckets(sectors, code_alias, name_alias))
    keyed = df.withColumn("_value_bucket", _bucket(F.col(value_col)))
    cond = ((F.col("_value_bucket") == F.col("_bucket"))
            & _contains(F.col(value_col), F.col("_lo"), F.col("_hi"), F.col("_wraps")))
    joined = keyed.join(buckets, cond, "left")
    return joined.drop("_lo", "_hi", "_wraps", "_bucket", "_value_bucket")


def wind_sector_join(measurements: DataFrame, sectors: DataFrame) -> DataFrame:
    """Each air-quality wd10 reading with its compass sector."""
    wd = measurements.filter((F.col("source_type") == "air_quality")
                             & (F.col("indicator_code") == "wd10"))
    wd = wd.select("station_id", "observed_at", "local_hour_occurrence", "value_numeric")
    return assign_sectors(wd, sectors, "value_numeric")


def wind_rose(hourly: DataFrame, group_cols: list[str]) -> DataFrame:
    """Mean non-null ws10 per sector for each group of hourly rows."""
    aggs = [F.avg(F.when(F.col("wind_sector") == code, F.col("ws10"))).alias(
        f"ws10_avg_{code.lower()}") for code in SECTOR_CODES]
    return hourly.groupBy(*group_cols).agg(*aggs)
