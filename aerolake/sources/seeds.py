"""Ad-hoc CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Query a headed CSV file in place with inferred column types."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)
