"""The flat warehouse: one wide hourly view over a datetime dimension.

Older flat warehouses keep weekday labels in ``weekday_short`` and have no
``month_short``; :func:`upgrade_flat_warehouse` brings them to the current form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.operators import dimensions as dims
from aerolake.operators import views
from aerolake.operators.marts import AIR_QUALITY, SLOT_INDICATORS
from aerolake.operators.pivots import pivot_max
from aerolake.operators.wind import assign_sectors
from aerolake.plans.service_loads import INDICATOR_NAMES, OBSERVED_TIMES, refresh_flat_dimensions
from aerolake.warehouse import Warehouse

# The nine readings of the older view stay in place; the newer four follow the wind sector.
NEWER_INDICATORS = ["hum", "rain", "press", "rad"]


def current_datetime_columns(dimension: DataFrame) -> DataFrame:
    """A datetime dimension with today's column names; a missing label is null until refreshed."""
    if "weekday_short" in dimension.columns and "day_short" not in dimension.columns:
        dimension = dimension.withColumnRenamed("weekday_short", "day_short")
    if "month_short" not in dimension.columns:
        dimension = dimension.withColumn("month_short", F.lit(None).cast("string"))
    return dimension.select("observed_at", *dims.DATETIME_ATTRS)


def hourly_view(measurements: DataFrame, times: DataFrame, sectors: DataFrame) -> DataFrame:
    """Hourly air quality of all stations with thirteen indicators, calendar and wind sector."""
    readings = pivot_max(measurements.filter(F.col("source_type") == AIR_QUALITY), indicators=SLOT_INDICATORS)
    rows = assign_sectors(readings.join(times, "observed_at", "left"), sectors, "wd10",
                          "wind_sector", "wind_sector_name")
    labels = ["month_short", "day_short"]
    older = [c for c in views.FLAT_HOURLY_COLUMNS if c not in labels]
    return rows.select(*older, *NEWER_INDICATORS, *labels)


def upgrade_flat_warehouse(warehouse: Warehouse, measurements: DataFrame, wind_sectors: DataFrame) -> DataFrame:
    """Upgrade the stored datetime dimension, refresh the other dimensions and
    expose the long, hourly and pollen views; return the hourly one.

    Running it again changes nothing.
    """
    warehouse.rewrite(OBSERVED_TIMES, current_datetime_columns(warehouse.read(OBSERVED_TIMES)))
    refresh_flat_dimensions(warehouse, measurements)
    sectors = warehouse.replace("wind_sectors", dims.dim_wind_direction(wind_sectors))
    hourly = hourly_view(measurements, warehouse.read(OBSERVED_TIMES), sectors)
    views.raw_long_view(measurements).createOrReplaceTempView("measurements_flat")
    views.pollen_station_view(measurements).createOrReplaceTempView("pollen_flat")
    hourly.createOrReplaceTempView("air_quality_flat")
    return hourly
