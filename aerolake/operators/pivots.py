"""Long readings to wide hourly rows.

Three pivots with different rules: last reading wins (even a null), maximum
per timestamp merging a repeated autumn hour, and maximum per occurrence (the
star schema's slots, in :mod:`aerolake.operators.marts`). Each is one
``groupBy`` with conditional aggregates over a fixed column list, so it needs
no extra pass to discover pivot values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The nine readings of the single-station wide table, in column order.
WIDE_INDICATORS = ["so2", "no2", "co", "o3", "pm10", "pm2_5", "temp", "wd10", "ws10"]


def pivot_last_wins(long: DataFrame, order: list[str], keys: list[str] | None = None) -> DataFrame:
    """Per key, each code's value from the last row in ``order``, even when null.

    ``max_by`` keeps the value of the greatest ordering, null values included,
    and rows of other codes have a null ordering and are skipped.
    """
    keys = keys or ["station_id", "observed_at"]
    ordering: Column = F.struct(*order)
    cols = [F.max_by(F.col("value_numeric"), F.when(F.col("indicator_code") == c, ordering))
            .alias(c) for c in WIDE_INDICATORS]
    return long.groupBy(*keys).agg(*cols).select(*keys, *WIDE_INDICATORS)


def pivot_max(long: DataFrame, keys: list[str] | None = None,
              indicators: list[str] | None = None) -> DataFrame:
    """Per key, each code's maximum non-null value over all occurrences."""
    keys = keys or ["station_id", "observed_at"]
    indicators = indicators or WIDE_INDICATORS
    cols = [F.max(F.when(F.col("indicator_code") == c, F.col("value_numeric"))).alias(c)
            for c in indicators]
    return long.groupBy(*keys).agg(*cols).select(*keys, *indicators)
