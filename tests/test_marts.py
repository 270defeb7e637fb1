"""Star-schema models: day flags, pivots, wind sectors, dimensions and reports.

The readings below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from aerolake.operators import dimensions as dims
from aerolake.operators import marts, pivots, quality, reports, wind
from aerolake.operators.views import air_quality_hourly

RAW_DDL = ("source_type string, station_id int, observed_at timestamp_ntz, "
           "local_hour_occurrence int, indicator_code string, indicator_name string, "
           "value_numeric double, source_row_hash string, extracted_at timestamp")
LOADED = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _raw(spark, rows):
    full = [(st, sid, ts, occ, code, name, val, f"h{i}", LOADED)
            for i, (st, sid, ts, occ, code, name, val) in enumerate(rows)]
    return spark.createDataFrame(full, RAW_DDL)


def _day(date, hours, repeat=(), station=1, code="pm10"):
    rows = [("air_quality", station, dt.datetime.combine(date, dt.time(h)), 1, code, "PM10", 1.0)
            for h in hours]
    rows += [("air_quality", station, dt.datetime.combine(date, dt.time(h)), 2, code, "PM10", 2.0)
             for h in repeat]
    return rows


def test_day_flags(spark):
    all_hours = list(range(24))
    rows = (_day(dt.date(2025, 1, 6), all_hours, station=1)
            + _day(dt.date(2025, 1, 6), [h for h in all_hours if h != 5], station=2)
            + _day(dt.date(2025, 1, 6), [h for h in all_hours if h != 5], repeat=[7], station=3)
            + _day(dt.date(2025, 3, 30), [h for h in all_hours if h != 3], station=4)
            + _day(dt.date(2025, 10, 26), all_hours, repeat=[3], station=5)
            + _day(dt.date(2025, 10, 26), all_hours, station=6))
    fact = marts.hourly_enriched(marts.stage_measurements(_raw(spark, rows)))
    got = {r.station_id: (r.measurements_in_day, r.distinct_clock_hours_in_day,
                          r.is_complete_day_series, r.has_repeated_clock_hour,
                          r.has_missing_clock_hour, r.has_unexpected_clock_pattern)
           for r in fact.select("station_id", "measurements_in_day", "distinct_clock_hours_in_day",
                                "is_complete_day_series", "has_repeated_clock_hour",
                                "has_missing_clock_hour", "has_unexpected_clock_pattern")
           .distinct().collect()}
    assert got == {1: (24, 24, True, False, False, False), 2: (23, 23, False, False, True, True),
                   3: (24, 23, False, True, True, True), 4: (23, 23, True, False, True, False),
                   5: (25, 24, True, True, False, False), 6: (24, 24, False, False, False, True)}
    seq = {(r.observed_at.hour, r.local_hour_occurrence): r.slot_sequence_in_day
           for r in marts.slot_sequence(marts.stage_measurements(_raw(spark, rows)))
           .filter(F.col("station_key") == "air_quality:5").collect()}
    assert seq[(3, 1)] == 3 and seq[(3, 2)] == 4 and seq[(4, 1)] == 5


def test_three_pivots(spark):
    ts = dt.datetime(2025, 10, 26, 3)
    rows = [("air_quality", 1, ts, 1, "pm10", "PM10", 5.0),
            ("air_quality", 1, ts, 2, "pm10", "PM10", None),
            ("air_quality", 1, ts, 1, "xyz", "Other", 9.0)]
    raw = _raw(spark, rows)
    last = pivots.pivot_last_wins(raw, ["observed_at", "local_hour_occurrence"]).collect()
    assert len(last) == 1 and last[0].pm10 is None
    mx = pivots.pivot_max(raw).collect()
    assert len(mx) == 1 and mx[0].pm10 == 5.0
    fact = marts.hourly_enriched(marts.stage_measurements(raw))
    slots = marts.pivot_hourly_slots(fact).orderBy("hour_occurrence_in_day").collect()
    assert [(s.pm10, s.indicators_present_in_slot, s.slot_sequence_in_day) for s in slots] == [
        (5.0, 2, 0), (None, 1, 1)]


def test_wind_sectors(spark):
    sectors = spark.createDataFrame(
        [(1, "N", "North", 337.5, 22.5, True), (2, "NE", "Northeast", 22.5, 67.5, False),
         (8, "NW", "Northwest", 292.5, 337.5, False)],
        "sector_id int, sector_code string, sector_name string, min_degree double, "
        "max_degree double, wraps_around boolean")
    values = [0.0, 22.49, 337.5, 360.0, 400.0, -5.0, 22.5, 337.49, None, 200.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    got = {r.i: r.sector_code for r in wind.assign_sectors(df, sectors, "v").collect()}
    assert [got[i] for i in range(len(values))] == ["N", "N", "N", "N", "N", "N", "NE", "NW",
                                                    None, None]
    nan = spark.createDataFrame([(0, float("nan")), (1, float("inf")), (2, float("-inf"))],
                                "i int, v double")
    assert {r.i: r.sector_code for r in wind.assign_sectors(nan, sectors, "v").collect()} == {
        0: "N", 1: "N", 2: "N"}


def test_canonical_indicator_names(spark):
    rows = [("air_quality", 1, dt.datetime(2025, 1, 1, h), 1, "temp", n, 1.0)
            for h, n in enumerate(["Temp", "Temperature", "Temp"])]
    rows += [("air_quality", 1, dt.datetime(2025, 1, 1, h), 1, "abc", n, 1.0)
             for h, n in enumerate(["Abc", "Abd"])]
    out = {r.indicator_key: (r.indicator_name, r.source_name_variant_count, r.expected_grain)
           for r in dims.dim_indicator(marts.stage_measurements(_raw(spark, rows))).collect()}
    assert out == {"air_quality:temp": ("Temperature", 2, "hourly"),
                   "air_quality:abc": ("Abd", 2, "hourly")}


def test_indicator_completeness(spark):
    rows = [("air_quality", 1, dt.datetime(2025, 1, 1, h), 1, "pm10", "PM10", v)
            for h, v in [(0, 1.0), (1, None), (3, 2.0)]]
    rows += [("pollen", 9, dt.datetime(2025, 1, 1, 0), 1, "betula", "Birch", 1.0),
             ("pollen", 9, dt.datetime(2025, 1, 2, 12), 1, "betula", "Birch", 1.0)]
    out = {r.indicator_code: r for r in reports.indicator_completeness(_raw(spark, rows)).collect()}
    aq = out["pm10"]
    assert (aq.expected_rows, aq.missing_rows, aq.missing_pct, aq.null_value_pct) == (
        4, 1, Decimal("25.00"), Decimal("33.33"))
    assert out["betula"].expected_rows == 3


def test_flagship_view_keeps_unseeded_stations(spark):
    rows = _day(dt.date(2025, 1, 6), range(24), station=1) + [
        ("air_quality", 1, dt.datetime(2025, 1, 6, h), 1, "wd10", "WD", 350.0) for h in range(24)]
    rows += _day(dt.date(2025, 1, 6), range(2), station=77)
    raw = _raw(spark, rows)
    stations = spark.createDataFrame(
        [("air_quality:1", "air_quality", 1, "One", None, "URBAN", None, True)],
        "station_key string, source_type string, station_id int, station_name string, "
        "city_name string, station_type string, station_code string, is_default_station boolean")
    sectors = spark.createDataFrame([(1, "N", "North", 337.5, 22.5, True)],
                                    "sector_id int, sector_code string, sector_name string, "
                                    "min_degree double, max_degree double, wraps_around boolean")
    slots = marts.pivot_hourly_slots(marts.hourly_enriched(marts.stage_measurements(raw)))
    out = air_quality_hourly(slots, stations, sectors).collect()
    assert len(out) == 26
    one = [r for r in out if r.station_key == "air_quality:1"][0]
    assert one.station_name == "One" and one.wind_sector == "N" and one.day_name == "Monday"
    assert one.all_loaded_indicators_have_complete_day_series is True
    other = [r for r in out if r.station_key == "air_quality:77"][0]
    assert other.station_id is None and other.wind_sector is None


def test_repeated_keys_are_found_in_partitions_that_stay(spark):
    """Merged partitions would make a task's memory grow with the table."""
    tables = {name: spark.createDataFrame([(1,) * len(keys)] * 2 + [(2,) * len(keys)], ", ".join(f"{k} int" for k in keys))
              for name, keys in quality.GRAINS.items()}
    found = quality.check_grain(tables)
    assert {(r.check_name, r.key_text, r.occurrences) for r in found.collect()} == {
        (f"grain:{name}", "|".join("1" * len(keys)), 2) for name, keys in quality.GRAINS.items()}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == len(quality.GRAINS)
