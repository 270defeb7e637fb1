"""The fetch job with injected fetchers, and the single-station wide loader.

The fetchers, payloads and catalog below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from aerolake.plans import jobs
from aerolake.plans.simple import simple_wide_rows
from aerolake.sources.catalogs import read_station_catalog

D = dt.date
T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


REQUESTS = ("source_key string, station_id int, api_type string, requested_start date, "
            "requested_end date, fetch_start date, fetch_end date")


class FlakyFetcher:
    """Fails with 503 on the first two calls per window, then answers; station 4 gets 404."""

    def __init__(self):
        self.calls = {}

    @staticmethod
    def unavailable(*request):
        return 503, None

    def __call__(self, source_key, station_id, api_type, start, end):
        if station_id == 4:
            return 404, None
        if station_id == 5:
            raise TimeoutError("no answer")
        n = self.calls.get(source_key, 0) + 1
        self.calls[source_key] = n
        return (503, None) if n <= 2 else (200, f"[{station_id}]")


def long_requests_fail(source_key, station_id, api_type, start, end):
    return (200, f"[{start}]") if (end - start).days < 9 else (503, None)


PAYLOAD_DDL = ("payload_id string, batch_id string, batch_seq bigint, source_key string, "
               "requested_start date, requested_end date, fetch_start date, fetch_end date, "
               "fetched_at timestamp, http_status int, attempts int, payload string")

# Catalog order of station 8's indicators: pm10, pm2_5, co, no2, so2, o3, wd10, ws10, temp.
ORDER = [7, 8, 11, 12, 13, 14, 31, 32, 33]


def test_simple_loader_repairs_staggered_requests(spark):
    # Each indicator's readings are shifted forward by its 1-based catalog position.
    elems = [{"measured": (dt.datetime(2026, 3, 10, h) + dt.timedelta(hours=pos))
              .strftime("%Y-%m-%d %H:%M:%S"), "value": float(h), "station": 8, "indicator": ind}
             for pos, ind in enumerate(ORDER, start=1) for h in range(24)]
    elems.append({"measured": "2026-03-10 05:00:00", "value": 1, "station": 8, "indicator": 99})
    rows = [("p", "b", 1, "air_quality_station_8", D(2026, 3, 10), D(2026, 3, 10),
             D(2026, 3, 10), D(2026, 3, 10), T0, 200, 1, json.dumps(elems))]
    stations = {"features": [{"id": 8, "properties": {"name": "Eight", "indicators": ORDER}}]}
    catalog = spark.createDataFrame(
        [(1, "station", None, "en", T0, 200, json.dumps(stations))],
        "response_id bigint, endpoint string, api_type string, locale string, "
        "fetched_at timestamp, http_status int, body string")
    wide = simple_wide_rows(spark.createDataFrame(rows, PAYLOAD_DDL),
                            read_station_catalog(catalog), T0).collect()
    assert len(wide) == 24
    assert all(r.pm10 == r.temp == float(r.observed_at.hour) for r in wide)


def test_simple_loader_last_reading_wins_and_foreign_station_drops_payload(spark):
    first = [{"measured": "2026-03-10 01:00:00", "value": 5, "station": 8, "indicator": 7}]
    second = [{"measured": "2026-03-10 01:00:00", "value": None, "station": 8, "indicator": 7}]
    foreign = [{"measured": "2026-03-10 02:00:00", "value": 1, "station": 8, "indicator": 7},
               {"measured": "2026-03-10 02:00:00", "value": 1, "station": 9, "indicator": 7}]
    rows = [(pid, "b", seq, "air_quality_station_8", D(2026, 3, 10), D(2026, 3, 10),
             D(2026, 3, 10), D(2026, 3, 10), T0, 200, 1, json.dumps(e))
            for pid, seq, e in [("a", 1, first), ("b", 2, second), ("c", 3, foreign)]]
    catalog = spark.createDataFrame([], "response_id bigint, endpoint string, api_type string, "
                                        "locale string, fetched_at timestamp, http_status int, "
                                        "body string")
    wide = simple_wide_rows(spark.createDataFrame(rows, PAYLOAD_DDL),
                            read_station_catalog(catalog), T0).collect()
    assert [(r.observed_at.hour, r.pm10) for r in wide] == [(1, None)]


def test_landed_texts_are_source_texts(spark, sf001):
    landed = jobs.fetch_windows(spark, sf001).where("payload is not null").collect()
    days = {(r.source_key, r.service_day): r for r in spark.read.parquet(f"{sf001}/service_days.parquet").collect()}
    assert landed
    for r in landed:
        held = [days.get((r.source_key, r.fetch_start + dt.timedelta(days=i)))
                for i in range((r.fetch_end - r.fetch_start).days + 1)]
        bodies = [d.fail_body for d in held if d and d.fail_status == 200 and d.fail_tries]
        texts = [text for d in held if d for text in d.elements]
        assert r.payload in bodies or (not bodies and r.payload == f"[{', '.join(texts)}]")
