"""Date-range generators and watermark planning.

The sources, exclusions and watermarks below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerolake.operators import ranges
from aerolake.operators import watermarks as wms

D = dt.date


def _sources(spark, keys=("s1",), window=4):
    return spark.createDataFrame([(k, "air_quality", i + 1, "INDICATOR", window, 1)
                                  for i, k in enumerate(keys)],
                                 "source_key string, source_type string, station_id int, "
                                 "api_type string, max_window_days int, request_padding_days int")


def test_date_chunks_cover_once(spark):
    df = spark.createDataFrame([("a", D(2026, 1, 1), D(2026, 1, 10)),
                                ("b", D(2026, 1, 5), D(2026, 1, 4))],
                               "payload_id string, fetch_start date, fetch_end date")
    out = ranges.date_chunks(df, "fetch_start", "fetch_end", 4, ["payload_id"]).collect()
    assert [(r.chunk_index, r.chunk_start.day, r.chunk_end.day) for r in out] == [
        (0, 1, 4), (1, 5, 8), (2, 9, 10)]
    with pytest.raises(ValueError):
        ranges.date_chunks(df, "fetch_start", "fetch_end", 0, ["payload_id"])


def test_guarded_windows(spark):
    src = _sources(spark, ("s1", "s2", "s3"), window=300)
    excl = spark.createDataFrame([("s1", D(2025, 10, 26), "x"), ("s1", D(2025, 10, 26), None),
                                  ("s2", D(2025, 10, 26), None), ("zz", D(2025, 10, 25), None)],
                                 "source_key string, excluded_date date, reason string")
    out = ranges.guarded_windows(src, excl, D(2025, 10, 24), D(2025, 10, 28))
    got = sorted((r.source_key, r.window_start, r.window_end, r.excluded_days)
                 for r in out.collect())
    assert got == [("s1", D(2025, 10, 24), D(2025, 10, 25), 1),
                   ("s1", D(2025, 10, 27), D(2025, 10, 28), 1),
                   ("s2", D(2025, 10, 24), D(2025, 10, 25), 1),
                   ("s2", D(2025, 10, 27), D(2025, 10, 28), 1),
                   ("s3", D(2025, 10, 24), D(2025, 10, 28), 0)]
    alone = ranges.guarded_windows(_sources(spark), excl.filter("source_key = 'zz'")
                                   .withColumn("source_key", F.lit("s1")),
                                   D(2025, 10, 25), D(2025, 10, 25)).collect()
    assert [(r.window_start, r.window_end, r.excluded_days) for r in alone] == [(None, None, 1)]


def test_bisect(spark):
    failed = spark.createDataFrame([("nine", D(2026, 1, 1), D(2026, 1, 9)),
                                    ("seven", D(2026, 1, 1), D(2026, 1, 7)),
                                    ("long", D(2026, 1, 1), D(2026, 2, 14))],
                                   "payload_id string, fetch_start date, fetch_end date")
    out = ranges.bisect_windows(failed, limit_days=10).collect()
    by = {}
    for r in out:
        by.setdefault(r.payload_id, []).append(((r.piece_end - r.piece_start).days + 1, r.depth,
                                                r.status))
    assert sorted(by["nine"]) == [(4, 1, "ok"), (5, 1, "ok")]
    assert by["seven"] == [(7, 0, "failed")]
    assert sum(p[0] for p in by["long"]) == 45 and all(p[0] <= 10 for p in by["long"])


def test_incremental_windows_table(spark):
    today = D(2026, 3, 28)
    cases = [(None, None, D(2020, 1, 1), D(2020, 1, 31), D(2020, 1, 31), "bootstrap_start"),
             (None, D(2026, 3, 20), D(2026, 3, 21), today, D(2026, 3, 27), "legacy_global_watermark"),
             (D(2026, 3, 27), None, today, today, D(2026, 3, 27), "stored_watermark"),
             (D(2026, 3, 1), D(2026, 3, 20), D(2026, 3, 21), today, D(2026, 3, 27),
              "stored_watermark_promoted_from_legacy"),
             (D(2026, 3, 28), None, today, today, D(2026, 3, 27), "stored_watermark_clamped_today"),
             (None, D(2026, 3, 28), D(2026, 3, 29), today, None, "legacy_global_watermark")]
    for i, (s, g, frm, to, target, rule) in enumerate(cases):
        resolved = spark.createDataFrame([(f"s{i}", s, g)], "source_key string, "
                                         "source_watermark date, global_watermark date")
        r = wms.incremental_windows(resolved, today, 31, D(2020, 1, 1)).first()
        assert (r.from_date, r.to_date, r.target_date, r.watermark_source) == (frm, to, target, rule)
        assert r.has_work == (frm <= today)


def test_resolve_and_advance(spark):
    src = _sources(spark, ("a", "b", "c"))
    instant = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    wm = spark.createDataFrame(
        [("hourly_ingest:a", D(2026, 3, 20), instant), ("hourly_ingest_v1:a", D(2026, 3, 1), instant),
         ("hourly_ingest_v1:b", D(2026, 3, 5), instant), ("hourly_ingest_v1", D(2026, 2, 1), instant)],
        "pipeline_name string, watermark_date date, updated_at timestamp")
    res = {r.source_key: r for r in wms.resolve_watermarks(src, wm).collect()}
    assert res["a"].source_watermark == D(2026, 3, 20)
    assert res["b"].source_watermark_name == "hourly_ingest_v1:b"
    assert res["c"].source_watermark is None and res["c"].global_watermark == D(2026, 2, 1)
    cand = spark.createDataFrame([("hourly_ingest:a", D(2026, 3, 10))],
                                 "pipeline_name string, candidate_date date")
    later = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    inc = {r.pipeline_name: r.watermark_date
           for r in wms.advance_watermarks(wm, cand, "incremental", later).collect()}
    back = {r.pipeline_name: r.watermark_date
            for r in wms.advance_watermarks(wm, cand, "backfill", later).collect()}
    assert inc["hourly_ingest:a"] == D(2026, 3, 10) and back["hourly_ingest:a"] == D(2026, 3, 20)
    assert len(inc) == 4


def test_unknown_source_keys(spark):
    req = ranges.parse_source_keys(spark, ["a, b", " zz ,,a"])
    out = [r.source_key for r in ranges.unknown_source_keys(req, _sources(spark, ("a", "b")))
           .collect()]
    assert out == ["zz"]


def test_backfill_windows(spark):
    out = ranges.backfill_windows(_sources(spark, ("a", "b")), D(2026, 1, 1), D(2026, 1, 10), 4)
    assert out.count() == 6
    assert ranges.backfill_windows(_sources(spark), D(2026, 1, 2), D(2026, 1, 1), 4).count() == 0
