"""Read the warehouse's Parquet tables from a folder.

Each table is ``<root>/<name>.parquet``. Reads are lazy, so Catalyst prunes
columns and pushes filters into the scan of whatever a job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "measurements", "feed_payloads", "catalog_responses", "station_list",
    "wind_sectors", "source_config", "excluded_dates", "watermarks",
    "ingestion_audit", "service_days",
)


class Tables:
    """Lazy accessor for the tables stored under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def exists(self, name: str) -> bool:
        path = self.path(name)
        hpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return self.read(name)
        raise AttributeError(name)
