"""Feed payloads: parsing, validation, trimming, lookup, numbering and rejections.

The payloads, catalogs and sources below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from aerolake.functions.timestamps import parse_feed_time
from aerolake.plans.staging import FeedStaging
from aerolake.sources.feed import read_monitoring_json

PAYLOAD_DDL = ("payload_id string, batch_id string, batch_seq bigint, source_key string, "
               "requested_start date, requested_end date, fetch_start date, fetch_end date, "
               "fetched_at timestamp, http_status int, attempts int, payload string")
D = dt.date


def _payload(pid, key, req, fetch, text, batch_seq=1, status=200):
    return (pid, f"b{batch_seq}", batch_seq, key, req[0], req[1], fetch[0], fetch[1],
            dt.datetime(2026, 3, 13, tzinfo=dt.timezone.utc), status, 1, text)


def _elem(measured, value, station=8, indicator=21):
    return {"measured": measured, "value": value, "station": station, "indicator": indicator}


@pytest.fixture
def sources(spark):
    return spark.createDataFrame(
        [("air_quality_station_8", "air_quality", 8, "INDICATOR", 300, 1),
         ("pollen_station_25", "pollen", 25, "POLLEN", 365, 1)],
        "source_key string, source_type string, station_id int, api_type string, "
        "max_window_days int, request_padding_days int")


@pytest.fixture
def catalog(spark):
    indicators = [{"id": 21, "name": "PM10", "formula": "PM10"},
                  {"id": "23", "name": "PM<sub>2.5</sub>", "formula": "PM2.5"},
                  {"id": 66, "name": "Temperature", "formula": "Temperature at 10 m"},
                  {"id": 77, "name": "PM10 duplicate code", "formula": "PM10"}]
    pollen = [{"id": 48, "name": "Birch", "formula": "Betula"}]
    stations = {"features": [{"id": 8, "properties": {"name": " Tartu ", "type": "URBAN",
                                                      "site_code": "T8",
                                                      "indicators": [21, "23", 66]}}]}
    rows = [(1, "indicator", "INDICATOR", "en", dt.datetime(2026, 1, 1), 200, json.dumps(indicators)),
            (2, "indicator", "POLLEN", "en", dt.datetime(2026, 1, 1), 200, json.dumps(pollen)),
            (3, "station", None, "en", dt.datetime(2026, 1, 1), 200, json.dumps(stations))]
    return spark.createDataFrame(rows, "response_id bigint, endpoint string, api_type string, "
                                       "locale string, fetched_at timestamp, http_status int, "
                                       "body string")


def test_read_monitoring_json_shapes(spark):
    good = json.dumps([_elem("2026-03-10 00:00:00", "0,5"),
                       {"measured": "2026-03-10 01:00:00", "value": 1.50, "station": "8",
                        "indicator": 21.0}, 5, None])
    rows = [_payload("ok", "k", (D(2026, 3, 10),) * 2, (D(2026, 3, 9), D(2026, 3, 11)), good),
            _payload("bom", "k", (D(2026, 3, 10),) * 2, (D(2026, 3, 9), D(2026, 3, 11)),
                     "﻿" + json.dumps([_elem("2026-03-10 00:00:00", None)])),
            _payload("cut", "k", (D(2026, 3, 10),) * 2, (D(2026, 3, 9), D(2026, 3, 11)), good[:-5]),
            _payload("obj", "k", (D(2026, 3, 10),) * 2, (D(2026, 3, 9), D(2026, 3, 11)), "{}"),
            _payload("none", "k", (D(2026, 3, 10),) * 2, (D(2026, 3, 9), D(2026, 3, 11)), None),
            _payload("empty", "k", (D(2026, 3, 10),) * 2, (D(2026, 3, 9), D(2026, 3, 11)), "[]")]
    out = read_monitoring_json(spark.createDataFrame(rows, PAYLOAD_DDL))
    got = {(r.payload_id, r.ordinal): r for r in out.collect()}
    assert got[("ok", 1)].value == "0,5" and got[("ok", 1)].station == "8"
    assert got[("ok", 2)].value == "1.5" and got[("ok", 2)].indicator == "21.0"
    assert got[("ok", 3)].is_object is False and got[("ok", 4)].is_object is False
    assert got[("bom", 1)].value is None and got[("bom", 1)].parse_error is None
    assert got[("cut", None)].parse_error == "invalid_json"
    assert got[("obj", None)].parse_error == "not_list"
    assert got[("none", None)].parse_error == "missing"
    assert not any(k[0] == "empty" for k in got)


def _staging(spark, payload_rows, sources, catalog):
    return FeedStaging(spark.createDataFrame(payload_rows, PAYLOAD_DDL), sources, catalog)


def test_first_failure_and_payload_rejection(spark, sources, catalog):
    elems = [_elem("2026-03-10 00:00:00", "1"),
             {"measured": "bad", "value": "1", "station": 9, "indicator": 21},
             _elem("2026-03-10 01:00:00", "1,234.5"),
             _elem("2026-03-10 02:00:00", "1", indicator="x")]
    elems += [_elem("2026-03-10 03:00:00", "zz")] * 10
    rows = [_payload("p", "air_quality_station_8", (D(2026, 3, 10),) * 2,
                     (D(2026, 3, 9), D(2026, 3, 11)), json.dumps(elems))]
    fs = _staging(spark, rows, sources, catalog)
    kinds = {r.ordinal: r.error_kind for r in fs.validated.collect()}
    assert kinds[1] is None and kinds[2] == "wrong_station" and kinds[3] == "bad_number"
    assert kinds[4] == "bad_indicator"
    assert {r.error_count for r in fs.validated.collect()} == {13}
    rej = fs.rejections.collect()
    assert len(rej) == 1 and rej[0].reason == "invalid_rows" and rej[0].error_count == 13
    assert rej[0].first_error_ordinals == [2, 3, 4, 5, 6, 7, 8, 9]
    assert fs.staged_rows().count() == 0


def test_trim_occurrence_hash_and_lookup(spark, sources, catalog):
    elems = [_elem("2026-03-12 23:00:00", "1"), _elem("2026-03-12 23:30:00", "2"),
             _elem("2026-03-09 00:00:00", "3"), _elem("2026-03-14 00:00:00", "4"),
             _elem("2026-03-10 05:00:00", "5"), _elem("2026-03-10 05:00:00", "6"),
             _elem("2026-03-10 05:00:00", "7", indicator=77)]
    rows = [_payload("p", "air_quality_station_8", (D(2026, 3, 10), D(2026, 3, 12)),
                     (D(2026, 3, 9), D(2026, 3, 13)), json.dumps(elems))]
    fs = _staging(spark, rows, sources, catalog)
    labels = {r.ordinal: r.trim_label for r in fs.accepted_elements.collect()}
    assert labels == {1: "kept", 2: "padding", 3: "padding", 4: "outside", 5: "kept", 6: "kept",
                      7: "kept"}
    staged = {r.ordinal: r for r in fs.staged_rows().collect()}
    # Ids 21 and 77 share the code pm10, so all three 05:00 rows are repeats.
    assert [staged[o].local_hour_occurrence for o in (5, 6, 7)] == [1, 2, 3]
    assert staged[5].indicator_code == "pm10" and staged[5].value_numeric == 5.0


def test_unknown_indicator_rejects_even_trimmed_rows(spark, sources, catalog):
    elems = [_elem("2026-03-10 00:00:00", "1"), _elem("2026-03-20 00:00:00", "1", indicator=999)]
    rows = [_payload("p", "air_quality_station_8", (D(2026, 3, 10),) * 2,
                     (D(2026, 3, 9), D(2026, 3, 11)), json.dumps(elems))]
    fs = _staging(spark, rows, sources, catalog)
    rej = fs.rejections.collect()
    assert [(r.reason, r.error_count, r.first_error_ordinals) for r in rej] == [
        ("unknown_indicator", 1, [2])]


def test_pollen_window_compares_dates_and_last_wins(spark, sources, catalog):
    first = [{"measured": "2026-03-12 23:30:00", "value": 1, "station": 25, "indicator": 48}]
    second = [{"measured": "2026-03-12 23:30:00", "value": None, "station": 25, "indicator": 48}]
    rows = [_payload("a", "pollen_station_25", (D(2026, 3, 10), D(2026, 3, 12)),
                     (D(2026, 3, 9), D(2026, 3, 13)), json.dumps(first), batch_seq=1),
            _payload("b", "pollen_station_25", (D(2026, 3, 12), D(2026, 3, 12)),
                     (D(2026, 3, 11), D(2026, 3, 13)), json.dumps(second), batch_seq=2)]
    fs = _staging(spark, rows, sources, catalog)
    winners = fs.winners().collect()
    assert len(winners) == 1 and winners[0].payload_id == "b" and winners[0].value_numeric is None
    assert winners[0].displaced == 1


def test_station_catalog_last_feature_wins(spark, catalog):
    from aerolake.sources.catalogs import read_station_catalog
    rows = read_station_catalog(catalog).collect()
    assert [(r.station_id, r.station_name, r.indicator_ids) for r in rows] == [
        (8, "Tartu", [21, 23, 66])]


def test_window_coverage_and_run_summary(spark, sources, catalog):
    from aerolake.operators import feed_reports
    full = [_elem(f"2026-03-{d} {h:02d}:00:00", "1") for d in (10, 11) for h in range(24)]
    late = [_elem(f"2026-03-11 {h:02d}:00:00", "1") for h in range(5, 24)]
    rows = [
        # A covered window, then a second window starting late; one failed nine-day
        # fetch (split) and one failed short fetch (final).
        _payload("ok", "air_quality_station_8", (D(2026, 3, 10), D(2026, 3, 11)),
                 (D(2026, 3, 9), D(2026, 3, 12)), json.dumps(full), batch_seq=1),
        _payload("late", "air_quality_station_8", (D(2026, 3, 11), D(2026, 3, 11)),
                 (D(2026, 3, 10), D(2026, 3, 12)), json.dumps(late), batch_seq=2),
        _payload("split", "air_quality_station_8", (D(2026, 3, 1), D(2026, 3, 7)),
                 (D(2026, 2, 28), D(2026, 3, 8)), None, batch_seq=3, status=503),
        _payload("short", "air_quality_station_8", (D(2026, 3, 1), D(2026, 3, 1)),
                 (D(2026, 2, 28), D(2026, 3, 2)), None, batch_seq=4, status=500),
        _payload("bad", "air_quality_station_8", (D(2026, 3, 1), D(2026, 3, 1)),
                 (D(2026, 2, 28), D(2026, 3, 2)), "[1,", batch_seq=5),
    ]
    fs = _staging(spark, rows, sources, catalog)
    cov = {r.batch_seq: r.status
           for r in feed_reports.window_coverage(fs.with_source, fs.staged).collect()}
    assert cov == {1: "covered", 2: "missing_start", 3: "no_rows", 4: "no_rows", 5: "no_rows"}
    dedup = feed_reports.dedup_summary(fs.staged, fs.winners())
    summary = feed_reports.run_summary(fs.with_source, fs.rejections, fs.accepted_elements,
                                       dedup, feed_reports.window_coverage(fs.with_source,
                                                                           fs.staged)).first()
    assert summary.windows_requested == 5 and summary.split_events == 1
    assert summary.failed_fetches == 1 and summary.rejected_payloads == 1
    assert summary.rows_read == 48 + 19 and summary.rows_kept == 48 + 19
    assert summary.duplicates == 19 and summary.coverage_warnings == 4


def test_client_errors_and_timeouts_of_long_windows(spark, sources, catalog):
    """They neither failed for good nor were split, unless a load counts all errors."""
    from aerolake.operators import feed_reports
    span = (D(2026, 3, 1), D(2026, 3, 20))
    fs = _staging(spark, [_payload(str(status), "air_quality_station_8", span, span, None, status=status)
                          for status in (404, 0)], sources, catalog)
    parts = (fs.with_source, fs.rejections, fs.accepted_elements, feed_reports.dedup_summary(fs.staged, fs.winners()),
             feed_reports.window_coverage(fs.with_source, fs.staged))
    counts = [(r.failed_fetches, r.split_events) for r in (
        feed_reports.run_summary(*parts).first(), feed_reports.run_summary(*parts, all_errors=True).first())]
    assert counts == [(0, 0), (1, 1)]


def test_stagger_is_found_and_repaired(spark, sources, catalog):
    """Twenty-six different times in a one-day request; PM10 stands first and temperature third in the catalog."""
    from aerolake.operators import feed_reports
    day = (D(2026, 3, 10),) * 2
    times = [f"2026-03-10 {h:02d}:00:00" for h in range(1, 24)] + [f"2026-03-11 {h:02d}:00:00" for h in range(3)]
    rows = [_payload("odd", "air_quality_station_8", day, day, json.dumps(
                [_elem(t, "1", indicator=66 if i >= 20 else 21) for i, t in enumerate(times)])),
            _payload("even", "air_quality_station_8", day, day, json.dumps([_elem(t, "1") for t in times[:23]]))]
    fs = _staging(spark, rows, sources, catalog)
    found = feed_reports.detect_stagger(fs.validated)
    assert {(r.payload_id, r.distinct_times, r.expected_max, r.is_staggered) for r in found.collect()} == {
        ("odd", 26, 24, True), ("even", 23, 24, False)}
    moved = {(r.payload_id, r.ordinal): (r.observed_at, r.shift_hours)
             for r in feed_reports.repair_stagger(fs.validated, found, fs.station_catalog).collect()}
    assert moved["odd", 1] == (dt.datetime(2026, 3, 10, 0), 1)
    assert moved["odd", 26] == (dt.datetime(2026, 3, 10, 23), 3)
    assert moved["even", 1] == (dt.datetime(2026, 3, 10, 1), 0)


def test_only_allowed_indicators_of_the_own_station_stay(spark, sources, catalog):
    from aerolake.operators import feed_reports
    day = (D(2026, 3, 10),) * 2
    own = [_elem("2026-03-10 00:00:00", "1", indicator=i) for i in (7, 99, "33")]
    rows = [_payload("own", "air_quality_station_8", day, day, json.dumps([*own, 5])),
            _payload("foreign", "air_quality_station_8", day, day,
                     json.dumps([*own, _elem("2026-03-10 00:00:00", "1", station=9)])),
            _payload("pollen", "pollen_station_25", day, day, json.dumps(own))]
    kept = feed_reports.filter_known_indicators(_staging(spark, rows, sources, catalog).elements)
    assert sorted(tuple(r) for r in kept.collect()) == [("own", 1, 7, "pm10"), ("own", 3, 33, "temp")]


def test_payload_text_is_one_json_value_and_last_repeat_counts(spark):
    # Deliberately damaged texts, made up for the test.
    texts = {"two_lists": '[{"value":1}][{"value":2}]', "junk": '[{"value":1}] junk', "closed": '[1]] x',
             "member": '[{"value":1}],"x":1', "second": '[{"value":1}],"text":[{"value":2}]', "reopened": '[1],[2',
             "repeat": '[{"value":1,"value":"2"}]', "space": '[{"value":3}] \n'}
    rows = read_monitoring_json(spark.createDataFrame(list(texts.items()), "payload_id string, payload string"))
    found = {r.payload_id: (r.parse_error, r.value) for r in rows.collect()}
    assert found == {"two_lists": ("invalid_json", None), "junk": ("invalid_json", None),
                     "closed": ("invalid_json", None), "member": ("invalid_json", None),
                     "second": ("invalid_json", None), "reopened": ("invalid_json", None), "repeat": (None, "2"), "space": (None, "3")}


def test_leap_seconds_are_no_times(spark):
    df = spark.createDataFrame([("2025-01-01 00:00:60",), ("2025-01-01 00:00:59",)], "t string")
    times = [r[0] for r in df.select(parse_feed_time(F.col("t"))).collect()]
    assert times == [None, dt.datetime(2025, 1, 1, 0, 0, 59)]


def test_revisions_are_changes_between_deliveries(spark, sources, catalog):
    from aerolake.operators import feed_reports
    day, times = (D(2026, 3, 10),) * 2, [f"2026-03-10 0{h}:00:00" for h in range(4)]
    # Same number in another spelling; changed; taken back; to null and on to a number.
    deliveries = [("1,0", "2", "3", None), ("1.0", "2.5", "4", None), ("1", "2.5", "3", "5")]
    rows = [_payload(f"p{seq}", "air_quality_station_8", day, day,
                     json.dumps([_elem(t, v) for t, v in zip(times, values)]), batch_seq=seq)
            for seq, values in enumerate(deliveries, 1)]
    found = feed_reports.reading_revisions(_staging(spark, rows, sources, catalog).staged).collect()
    assert {(r.observed_at.hour, r.deliveries, r.revisions, r.first_value, r.last_value, r.last_revised_seq)
            for r in found} == {(1, 3, 1, 2.0, 2.5, 2), (2, 3, 2, 3.0, 3.0, 3), (3, 3, 1, None, 5.0, 3)}


def test_stored_winners_are_not_computed_again(spark, sources, catalog, warehouse):
    element = {"measured": "2026-03-12 23:30:00", "value": "0,5", "station": 25, "indicator": 48}
    rows = [_payload("a", "pollen_station_25", (D(2026, 3, 10), D(2026, 3, 12)), (D(2026, 3, 9), D(2026, 3, 13)),
                     json.dumps([element]))]
    fs = _staging(spark, rows, sources, catalog)
    before = fs.winners().collect()
    assert before[0].source_row_hash == fs.staged.first().source_row_hash
    with warehouse.scratch() as keep:
        assert fs.store_winners(keep).collect() == fs.winners().collect() == before
        assert "max_by" not in fs.winners()._jdf.queryExecution().optimizedPlan().toString()
