"""Loads from the monitoring service, and the comparison of feed and store."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from aerolake.operators.air_index import air_quality_index
from aerolake.operators.limits import limit_value_report
from aerolake.operators.reports import reconcile_feed
from aerolake.plans import flat, jobs
from aerolake.sources.tables import Tables

D, T = dt.date, dt.datetime
RUN = T(2026, 1, 1, tzinfo=dt.timezone.utc)
START, END = D(2025, 10, 1), D(2025, 11, 30)


def test_reloaded_gaps_keep_complete_days(spark, sf001):
    report = jobs.reload_gaps(spark, sf001).collect()
    assert {r.status for r in report} >= {"healed", "open"}
    assert all(r.hours_after >= r.hours_before for r in report)
    assert all((r.status == "open") == (r.hours_after == r.hours_before) for r in report)


def test_feed_and_store_are_compared_by_key(spark):
    schema = ("source_type string, station_id int, observed_at timestamp_ntz, indicator_code string, "
              "local_hour_occurrence int, value_numeric double")

    def rows(*values):
        return spark.createDataFrame([("air_quality", 1, T(2025, 1, day, hour), "o3", 1, value)
                                      for day, hour, value in values], schema)

    fed = rows((1, 0, 1.0), (1, 1, None), (1, 2, 3.0), (1, 3, None))
    stored = rows((1, 0, 1.0), (1, 1, None), (1, 2, None), (1, 5, 1.0), (2, 0, 1.0))
    assert [tuple(r) for r in reconcile_feed(fed, stored).collect()] == [
        ("air_quality", 1, D(2025, 1, 1), 4, 4, 1, 1, 1)]


def test_old_flat_dimension_is_upgraded_once(spark, sf001, warehouse):
    t = Tables(spark, sf001)
    old = spark.createDataFrame(
        [(T(2025, 1, 6), "Mon")], "observed_at timestamp_ntz, weekday_short string")
    for name, kind in flat.dims.dim_datetime(t.measurements.limit(0)).dtypes:
        if name not in ("observed_at", "day_short", "month_short"):
            old = old.selectExpr("*", f"cast(null as {kind}) as {name}")
    warehouse.replace("observed_times", old)
    first = flat.upgrade_flat_warehouse(warehouse, t.measurements, t.wind_sectors).collect()
    again = flat.upgrade_flat_warehouse(warehouse, t.measurements, t.wind_sectors).collect()
    assert Counter(map(str, first)) == Counter(map(str, again))
    hourly = {(r.station_id, r.observed_at): r for r in first}
    stored = t.measurements.where("source_type = 'air_quality'").collect()
    assert set(hourly) == {(r.station_id, r.observed_at) for r in stored}
    highest = max(r.value_numeric for r in stored if r.indicator_code == "hum" and r.value_numeric is not None)
    assert max(r.hum for r in first if r.hum is not None) == highest
    assert all(r.day_short.strip() == r.day_name and r.month_short.strip() == r.month_name[:3] for r in first)


def test_eight_hour_means_reach_over_midnight(spark):
    """Ozone of two made-up days: 100, but 200 in the four hours before and after midnight."""
    start = T(2025, 6, 1)
    rows = [("air_quality", 1, start + dt.timedelta(hours=h), "o3", 200.0 if 20 <= h < 28 else 100.0)
            for h in range(48)]
    table = spark.createDataFrame(rows, "source_type string, station_id int, observed_at timestamp_ntz, "
                                        "indicator_code string, value_numeric double")
    # The first day has 19 means, as five hours lack values before them, and peaks at 150.
    assert [tuple(r) for r in limit_value_report(table).collect()] == [(1, 2025, "o3", 2, 2, 200.0, 25, True)]
    short = table.where("observed_at >= timestamp_ntz'2025-06-01 02:00:00'")
    assert [r.valid_periods for r in limit_value_report(short).collect()] == [1]


def test_index_takes_the_worst_pollutant(spark):
    """Made-up hours: particulates at 45 count from the 18th hour on; ozone is on the same level once, and worse once."""
    start = T(2025, 6, 1)
    rows = [("air_quality", 1, start + dt.timedelta(hours=h), "pm10", 45.0) for h in range(20)]
    rows += [("air_quality", 1, start + dt.timedelta(hours=h), "o3", v) for h, v in ((0, 50.0), (18, 130.0), (19, 381.0))]
    rows += [("pollen", 1, start, "o3", 999.0), ("air_quality", 1, start, "o3", None), ("air_quality", 1, start, "co", 9.0)]
    table = spark.createDataFrame(rows, "source_type string, station_id int, observed_at timestamp_ntz, "
                                        "indicator_code string, value_numeric double")
    assert sorted(tuple(r)[1:] for r in air_quality_index(table).collect()) == [
        (start, 1, "good", "o3"), (T(2025, 6, 1, 17), 3, "moderate", "pm10"),
        (T(2025, 6, 1, 18), 3, "moderate", "pm10"), (T(2025, 6, 1, 19), 6, "extremely poor", "o3")]
