"""Feed-side jobs over the small tables with nulls, repeated rows and keys."""

from __future__ import annotations

import os

import pytest

from aerolake.plans import jobs

FEED_JOBS = ["read_monitoring_json", "stage_payload_rows", "payload_rejections",
             "simple_station_load", "detect_stagger", "repair_stagger",
             "filter_known_indicators", "read_station_catalog", "read_indicator_catalog"]


@pytest.mark.parametrize("name", FEED_JOBS)
def test_feed_job_runs_on_odd_tables(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "odd"))
    assert df.count() > 0 and len(df.columns) == len(set(df.columns))


def test_staged_rows_are_accounted_for(spark, data_root):
    root = os.path.join(data_root, "odd")
    fs = jobs._feed(spark, root)
    accepted = fs.accepted_elements.groupBy("trim_label").count().collect()
    counts = {r.trim_label: r["count"] for r in accepted}
    assert counts.get("kept", 0) == fs.staged_rows().count()
    assert sum(counts.values()) == fs.accepted_elements.count()
