"""aerolake: Spark jobs for hourly air-quality and daily pollen monitoring data.

The library turns landed monitoring feed payloads into a long measurement
table, loads it idempotently, builds a daylight-saving aware star schema and
serves reports and data-quality checks. Every job is a function from
DataFrames to DataFrames; only the store and load jobs write.
"""

__all__ = ["session", "warehouse"]
