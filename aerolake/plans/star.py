"""Build and publish the star schema from the raw measurement table.

:class:`StarSchema` wires the models together lazily. ``publish`` writes the
five dimensions and two facts as tables, replacing earlier contents, and
registers the other models as temporary views over those tables, so readers
of the views never recompute the facts.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.operators import dimensions as dims
from aerolake.operators import marts, views
from aerolake.operators.joins import cluster, on_days
from aerolake.warehouse import Warehouse

TABLES = ["dim_station", "dim_wind_direction", "dim_date", "dim_time_hour", "dim_indicator",
          "fct_air_quality_hourly", "fct_pollen_daily"]
VIEWS = ["stage_measurements", "hourly_enriched", "pivot_hourly_slots", "pollen_daily_rollup",
         "air_quality_hourly", "pollen_daily_view", "measurements_long",
         "measurements_long_alias"]

# Partition layout of the written facts: by local day of the reading. Every
# fact row depends only on readings of its own day, so a load can rebuild just
# the days it touched.
FACT_PARTITION = "observed_date"


class StarSchema:
    """Lazily built relations of the star schema over one raw table."""

    def __init__(self, raw: DataFrame, station_list: DataFrame, wind_sectors: DataFrame):
        self.raw = raw
        self.station_list = station_list
        self.wind_sectors = wind_sectors
        self._tables: dict[str, DataFrame] = {}

    @cached_property
    def stage_measurements(self) -> DataFrame:
        return marts.stage_measurements(self.raw)

    def _table(self, name: str, build) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = build()
        return self._tables[name]

    @property
    def dim_station(self) -> DataFrame:
        return self._table("dim_station", lambda: dims.dim_station(self.station_list))

    @property
    def dim_wind_direction(self) -> DataFrame:
        return self._table("dim_wind_direction", lambda: dims.dim_wind_direction(self.wind_sectors))

    @property
    def dim_date(self) -> DataFrame:
        return self._table("dim_date", lambda: dims.dim_date(self.raw))

    @property
    def dim_time_hour(self) -> DataFrame:
        return self._table("dim_time_hour", lambda: dims.dim_time_hour(self.raw.sparkSession))

    @property
    def dim_indicator(self) -> DataFrame:
        return self._table("dim_indicator", lambda: dims.dim_indicator(self.stage_measurements))

    @property
    def fct_air_quality_hourly(self) -> DataFrame:
        return self._table("fct_air_quality_hourly",
                           lambda: marts.hourly_enriched(self.stage_measurements))

    def _hourly_fact_by_day(self) -> DataFrame:
        """The hourly fact with each day in one task, as its windows and its partitions both allow.

        So it is shuffled once, and as raw readings, which are narrower than staged ones.
        """
        days = cluster(self.raw, F.to_date("observed_at"))
        return marts.hourly_enriched(marts.stage_measurements(days), clustered=False)

    @property
    def fct_pollen_daily(self) -> DataFrame:
        return self._table("fct_pollen_daily", lambda: marts.pollen_daily(self.stage_measurements))

    @property
    def hourly_enriched(self) -> DataFrame:
        return self.fct_air_quality_hourly

    @property
    def pollen_daily_rollup(self) -> DataFrame:
        return self.fct_pollen_daily

    @property
    def pivot_hourly_slots(self) -> DataFrame:
        return marts.pivot_hourly_slots(self.fct_air_quality_hourly)

    @property
    def air_quality_hourly(self) -> DataFrame:
        return views.air_quality_hourly(self.pivot_hourly_slots, self.dim_station,
                                        self.dim_wind_direction)

    @property
    def pollen_daily_view(self) -> DataFrame:
        return views.pollen_daily_view(self.fct_pollen_daily, self.dim_station, self.dim_indicator)

    @property
    def measurements_long(self) -> DataFrame:
        return views.measurements_long(self.stage_measurements, self.dim_station,
                                       self.dim_indicator, self.fct_air_quality_hourly)

    @property
    def measurements_long_alias(self) -> DataFrame:
        return self.measurements_long

    def _raw_of(self, days: DataFrame) -> DataFrame:
        """Raw readings of the given days, pruned where the table is stored by day."""
        raw = self.raw
        if "observed_day" not in raw.columns:
            raw = raw.withColumn("observed_day", F.to_date("observed_at"))
        return on_days(raw, "observed_day", days)

    def for_days(self, days: DataFrame) -> "StarSchema":
        """The same schema seen through the given local days only.

        Dimensions stay whole; the raw table and the stored facts are pruned
        to the days' partitions, so checks over the result cost in proportion
        to those days. Every fact row and every grain key belongs to one day.
        """
        scoped = StarSchema(self._raw_of(days), self.station_list, self.wind_sectors)
        for name in TABLES:
            table = getattr(self, name)
            if name.startswith("fct_"):
                table = on_days(table, FACT_PARTITION, days)
            scoped._tables[name] = table
        return scoped

    def relations(self) -> dict[str, DataFrame]:
        """Every relation the quality checks read, by name (raw is the raw table)."""
        names = ["stage_measurements", *TABLES, "air_quality_hourly", "pollen_daily_view",
                 "measurements_long"]
        out = {"raw": self.raw}
        out.update({n: getattr(self, n) for n in names})
        return out

    def publish(self, warehouse: Warehouse, register_views: bool = True,
                touched_days: DataFrame | None = None) -> DataFrame:
        """Write the seven tables, expose the eight views, and count every relation.

        With ``touched_days`` (a frame of ``observed_date``), the facts are
        rebuilt only for those days from the readings of those days, and only
        their partitions are replaced; dimensions are always rebuilt whole.
        """
        days_star = None
        if touched_days is not None:
            days_star = StarSchema(self._raw_of(touched_days), self.station_list, self.wind_sectors)
        for name in TABLES:
            if name.startswith("fct_"):
                if days_star is None or not warehouse.exists(name):
                    # No earlier fact to patch: build it whole.
                    hourly = name == "fct_air_quality_hourly"
                    stored = warehouse.replace(name, self._hourly_fact_by_day() if hourly else getattr(self, name),
                                               partition_by=[FACT_PARTITION], placed=hourly)
                else:
                    stored = warehouse.rewrite(name, getattr(days_star, name),
                                               partition_by=[FACT_PARTITION],
                                               only_touched_partitions=True)
                self._tables[name] = stored
            else:
                self._tables[name] = warehouse.replace(name, getattr(self, name))
        if register_views:
            for name in VIEWS:
                getattr(self, name).createOrReplaceTempView(name)
        counts = [getattr(self, n).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("relation"), F.lit(kind).alias("materialization"), "row_count")
            for kind, names in (("table", TABLES), ("view", VIEWS)) for n in names]
        return reduce(lambda a, b: a.unionByName(b), counts)
