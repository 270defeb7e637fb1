"""Silent and stuck sensors on small series that the tests build."""

from __future__ import annotations

import datetime as dt

from aerolake.operators.sensor_faults import sensor_fault_log

START = dt.datetime(2025, 3, 29, 20)


def _faults(spark, values, min_hours=3, source="air_quality"):
    """Faults of a series given by hour; hours left out have no row."""
    rows = [(source, 1, "o3", START + dt.timedelta(hours=h), v) for h, v in values]
    table = spark.createDataFrame(
        rows, "source_type string, station_id int, indicator_code string, observed_at timestamp_ntz, value_numeric double")
    hour = lambda t: int((t - START).total_seconds() // 3600)
    return sorted((hour(r.first_hour), hour(r.last_hour), r.hours, r.fault, r.stuck_value)
                  for r in sensor_fault_log(table, min_hours).collect())


def test_silence_joins_null_and_missing_hours(spark):
    assert _faults(spark, [(0, 1.0), (1, None), (4, None), (6, 2.0), (9, 3.0)]) == [(1, 5, 5, "silent", None)]


def test_silence_at_both_ends_and_throughout(spark):
    assert _faults(spark, [(0, None), (3, 1.0), (4, None), (6, None)]) == [
        (0, 2, 3, "silent", None), (4, 6, 3, "silent", None)]
    assert _faults(spark, [(0, None), (5, None)]) == [(0, 5, 6, "silent", None)]


def test_stuck_values_end_at_gaps_and_zero_is_no_fault(spark):
    series = [(h, 7.5) for h in (0, 1, 2, 4, 5)] + [(h, 0.0) for h in range(6, 12)] + [(h, 4.0) for h in range(12, 16)]
    assert _faults(spark, series) == [(0, 2, 3, "stuck", 7.5), (12, 15, 4, "stuck", 4.0)]


def test_repeated_hours_take_the_greatest_value(spark):
    assert _faults(spark, [(0, 5.0), (1, 5.0), (1, 4.0), (1.5, None), (2, 5.0)]) == [(0, 2, 3, "stuck", 5.0)]
    assert _faults(spark, [(h, 5.0) for h in range(9)], source="pollen") == []


def test_readings_are_shuffled_once_in_partitions_that_stay(spark):
    """Merged partitions would make a task's memory grow with the table."""
    rows = [("air_quality", 1, "o3", START, 1.0)]
    table = spark.createDataFrame(
        rows, "source_type string, station_id int, indicator_code string, observed_at timestamp_ntz, value_numeric double")
    plan = sensor_fault_log(table)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == plan.count("REPARTITION_BY_NUM") == 1
