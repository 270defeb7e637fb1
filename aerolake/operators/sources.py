"""Configured sources resolved against the station catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class MissingStationError(RuntimeError):
    """A configured station is absent from the station catalog."""


def resolve_sources(source_config: DataFrame, station_catalog: DataFrame,
                    source_keys: list[str] | None = None) -> DataFrame:
    """Each selected source with its catalog name, code and ordered indicator ids.

    The key filter applies before the lookup; ``found`` is false when the
    catalog lacks the station.
    """
    cfg = source_config
    if source_keys is not None:
        cfg = cfg.filter(F.col("source_key").isin(list(source_keys)))
    cat = station_catalog.select("station_id", "station_name", "station_code",
                                 F.col("indicator_ids").alias("ordered_indicator_ids"),
                                 F.lit(True).alias("_found"))
    out = cfg.join(cat, "station_id", "left")
    return out.select(
        "source_key", "source_type", "station_id", "api_type", "station_name", "station_code",
        "ordered_indicator_ids",
        F.array_join(F.transform("ordered_indicator_ids", lambda x: x.cast("string")), ",")
        .alias("indicator_list"),
        "max_window_days", "request_padding_days",
        F.coalesce("_found", F.lit(False)).alias("found"))


def require_found(resolved: DataFrame) -> None:
    """Raise when any resolved source's station is missing from the catalog."""
    missing = resolved.filter(~F.col("found")).select("source_key").orderBy("source_key").collect()
    if missing:
        keys = ", ".join(r.source_key for r in missing)
        raise MissingStationError(f"stations missing from the catalog for sources: {keys}")
