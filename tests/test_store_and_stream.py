"""Loads: idempotent upserts, partition-scoped rewrites, wide loads, and the
stream ingest matching a batch load across a restart.

The readings and payloads below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re

from pyspark.sql import functions as F
from aerolake.plans import jobs, loads
from aerolake.warehouse import Warehouse

RAW_DDL = ("source_type string, station_id int, observed_at timestamp_ntz, "
           "local_hour_occurrence int, indicator_code string, indicator_name string, "
           "value_numeric double, source_row_hash string, extracted_at timestamp")
T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
T1 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def _rows(spark, items):
    return spark.createDataFrame([("air_quality", 8, ts, occ, "pm10", "PM10", v, f"h{v}", T0)
                                  for ts, occ, v in items], RAW_DDL)


PAYLOAD_DDL = ("payload_id string, batch_id string, batch_seq bigint, source_key string, "
               "requested_start date, requested_end date, fetch_start date, fetch_end date, "
               "fetched_at timestamp, http_status int, attempts int, payload string")


def _payloads(spark):
    def elems(value, hours):
        return json.dumps([{"measured": f"2026-03-10 {h:02d}:00:00", "value": value,
                            "station": 8, "indicator": 21} for h in hours])
    d = dt.date
    rows = [("new", "b2", 2, "air_quality_station_8", d(2026, 3, 10), d(2026, 3, 10),
             d(2026, 3, 9), d(2026, 3, 11), T0, 200, 1, elems("9", range(0, 6))),
            ("old", "b1", 1, "air_quality_station_8", d(2026, 3, 10), d(2026, 3, 10),
             d(2026, 3, 9), d(2026, 3, 11), T0, 200, 1, elems("1", range(3, 9)))]
    return spark.createDataFrame(rows, PAYLOAD_DDL)


def _config(spark):
    sources = spark.createDataFrame([("air_quality_station_8", "air_quality", 8, "INDICATOR", 300, 1)],
                                    "source_key string, source_type string, station_id int, "
                                    "api_type string, max_window_days int, "
                                    "request_padding_days int")
    catalog = spark.createDataFrame(
        [(1, "indicator", "INDICATOR", "en", T0, 200, json.dumps([{"id": 21, "name": "PM10"}]))],
        "response_id bigint, endpoint string, api_type string, locale string, "
        "fetched_at timestamp, http_status int, body string")
    return sources, catalog


def test_rejected_payloads_are_quarantined_once(spark, warehouse):
    sources, catalog = _config(spark)
    broken = _payloads(spark).withColumn("payload", F.lit("[1,"))
    for _ in range(2):
        loads.ingest_range(loads.LoadInputs(broken, sources, catalog), warehouse, T1)
    assert sorted(r.payload_id for r in warehouse.read("quarantine").collect()) == ["new", "old"]


def _exchanges_of_last_write(spark, table):
    """How many shuffles Spark planned for the last write into ``table``."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = [runs.apply(i).physicalPlanDescription() for i in range(runs.size())]
    written = [p for p in plans if "InsertIntoHadoopFsRelationCommand" in p and f"/{table}," in p]
    return len(re.findall(r"^\W*Exchange \(\d+\)$", written[-1].split("== Initial Plan ==")[1], re.M))


def test_a_whole_hourly_fact_is_shuffled_once(spark, sf001, tmp_path):
    """For its windows and for its folders by day."""
    from aerolake.plans.star import StarSchema
    from aerolake.sources.tables import Tables
    t = Tables(spark, sf001)
    star = StarSchema(t.measurements, t.station_list, t.wind_sectors)
    expected = star.fct_air_quality_hourly
    wh = Warehouse(spark, str(tmp_path / "whole"))
    StarSchema(t.measurements, t.station_list, t.wind_sectors).publish(wh, register_views=False)
    assert _exchanges_of_last_write(spark, "fct_air_quality_hourly") == 1
    stored = wh.read_as("fct_air_quality_hourly", expected)
    assert stored.exceptAll(expected).isEmpty() and stored.count() == expected.count()


def test_nulls_of_the_long_view_are_counted_without_joining_all_readings(spark):
    """Made-up readings, of which one lacks its station and shares its hash with another."""
    from aerolake.operators import quality
    from aerolake.plans.star import StarSchema
    stations = spark.createDataFrame([], "station_key string, source_type string, station_id int, station_name string, "
                                     "city_name string, station_type string, station_code string, "
                                     "is_default_station boolean")
    sectors = spark.createDataFrame([], "sector_id int, sector_code string, sector_name string, min_degree double, "
                                    "max_degree double, wraps_around boolean")
    rows = [(station, dt.datetime(2025, 1, 1, hour), value)
            for station, hour, value in ((8, 1, "same"), (None, 2, "same"), (8, 3, "other"))]
    raw = spark.createDataFrame([("air_quality", s, at, 1, "pm10", "PM10", 1.0, h, T0) for s, at, h in rows], RAW_DDL)
    relations = StarSchema(raw, stations, sectors).relations()
    findings = quality.day_findings(relations)
    long_view = F.col("check_name").startswith("not_null:measurements_long.")
    found = {r.check_name: r.occurrences for r in findings.where(long_view).collect() if r.occurrences}
    whole = {r.check_name: r.violations for r in quality.check_not_null(relations).where(long_view).collect() if r.violations}
    assert found == whole == {"not_null:measurements_long.station_key": 2}
    # Facts are cut to the hashes of incomplete readings before they are shuffled.
    assert re.search(r"BroadcastHashJoin \[source_row_hash#\d+\], \[source_row_hash#\d+\], LeftSemi",
                     findings._jdf.queryExecution().executedPlan().toString())


def test_touched_partitions_are_written_once(spark, tmp_path, monkeypatch):
    """A table may be computed from itself without a second copy of its new rows."""
    wh = Warehouse(spark, str(tmp_path / "wh"))
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "n int, part string")
    table = wh.replace("t", rows, partition_by=["part"])
    written = []
    monkeypatch.setattr("aerolake.warehouse._delete_own", lambda spark, path: written.append(path))
    changed = table.filter("part = 'a'").withColumn("n", F.col("n") + 10)
    out = wh.rewrite("t", changed, partition_by=["part"], only_touched_partitions=True)
    assert sorted(map(tuple, out.collect())) == [(2, "b"), (11, "a")] and not written


def test_number_of_micro_batches_does_not_follow_the_files(spark, sf001, tmp_path, monkeypatch):
    root = tmp_path / "tables"
    root.mkdir()
    for name in os.listdir(sf001):
        if name != "feed_payloads.parquet":
            (root / name).symlink_to(os.path.join(sf001, name))
    payloads = spark.read.parquet(os.path.join(sf001, "feed_payloads.parquet"))
    payloads.repartition(40).write.parquet(str(root / "feed_payloads.parquet"))
    asked = {}

    def ingest(spark, landing, schema, *args, files_per_trigger=1, **others):
        asked.update(files=len(spark.read.parquet(landing).inputFiles()), each=files_per_trigger)

    monkeypatch.setattr(jobs, "MICRO_BATCHES", 2)
    monkeypatch.setattr(jobs.ingest_stream, "stream_ingest", ingest)
    jobs.stream_ingest_payloads(spark, str(root))
    assert asked["files"] > jobs.MICRO_BATCHES >= asked["files"] / asked["each"]
