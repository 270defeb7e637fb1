"""Listings, dimensions, checks and load jobs against results worked out with pandas."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pandas as pd
import pytest

from aerolake.operators import dimensions, quality, sources
from aerolake.plans import jobs, loads
from aerolake.plans.star import StarSchema
from aerolake.sources.tables import Tables

D = dt.date
RUN = dt.datetime(2025, 12, 31, 0, 15, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def measurements(sf001) -> pd.DataFrame:
    return pd.read_parquet(f"{sf001}/measurements.parquet")


def test_every_missing_station_is_named(spark, sf001):
    found = jobs.resolve_sources(spark, sf001).collect()
    config = pd.read_parquet(f"{sf001}/source_config.parquet")
    assert {r.source_key for r in found} == set(config.source_key) and all(r.found for r in found)
    assert all(r.indicator_list == ",".join(map(str, r.ordered_indicator_ids)) for r in found)
    absent = spark.createDataFrame([(f"s{i:02}", False) for i in range(30)], "source_key string, found boolean")
    with pytest.raises(sources.MissingStationError, match="s00, .*s29"):
        sources.require_found(absent)


def test_seed_dimensions_and_csv_hold_the_station_list(spark, sf001):
    stations = pd.read_parquet(f"{sf001}/station_list.parquet")
    stored = jobs.load_seed_dimensions(spark, sf001)
    assert dict(stored.dtypes)["station_id"] == "int"
    assert {(r.station_key, r.station_name) for r in stored.collect()} == set(
        zip(stations.station_key, stations.station_name))
    scanned = jobs.scan_csv(spark, sf001)
    assert dict(scanned.dtypes)["station_id"] == "int"
    assert {r.station_key for r in scanned.collect()} == set(stations.station_key)


def test_flat_hourly_view_takes_the_greatest_reading(spark, sf001, measurements):
    air = measurements[measurements.source_type == "air_quality"]
    expected = air[air.indicator_code == "o3"].groupby(["station_id", "observed_at"]).value_numeric.max()
    rows = jobs.air_quality_hourly_flat(spark, sf001).collect()
    assert len(rows) == len(air.drop_duplicates(["station_id", "observed_at"]))
    got = {(r.station_id, r.observed_at): r.o3 for r in rows if r.o3 is not None}
    assert got == {(k[0], k[1].to_pydatetime()): v for k, v in expected.dropna().items()}


def test_completeness_listing_is_in_key_order(spark, sf001, measurements):
    series = ["source_type", "station_id", "indicator_code"]
    counts = measurements.groupby(series).size()
    rows = jobs.completeness_top_k(spark, sf001).collect()
    assert [((r.source_type, r.station_id, r.indicator_code), r.row_count) for r in rows] == list(counts.items())[:500]
    report = jobs.warehouse_status(spark, sf001).where("section = 'completeness' and metric = 'row_count'")
    assert report.count() == len(counts)


def test_indicator_names_are_inserted_updated_or_kept(spark):
    old = spark.createDataFrame([("a", "x", "Old"), ("a", "y", "Same"), ("a", "z", "Gone")],
                                "source_type string, indicator_code string, indicator_name string")
    new = spark.createDataFrame([("a", "x", "Longer"), ("a", "x", "Short"), ("a", "y", "Same"), ("a", "w", "New")],
                                old.schema)
    assert {tuple(r)[1:] for r in dimensions.refresh_dim_indicator(old, new).collect()} == {
        ("x", "Longer", "updated"), ("y", "Same", "unchanged"), ("z", "Gone", "unchanged"), ("w", "New", "inserted")}


def test_checks_find_nulls_and_unknown_stations(spark, sf001):
    """A reading without a station and one of an unlisted station are added for the test."""
    t = Tables(spark, sf001)
    few = t.measurements.where("source_type = 'air_quality'").limit(20)
    one = few.limit(1)
    raw = few.unionByName(one.selectExpr(*[c if c != "station_id" else "cast(null as int) station_id"
                                           for c in one.columns]))
    raw = raw.unionByName(one.selectExpr(*[c if c != "station_id" else "-5 station_id" for c in one.columns]))
    star = StarSchema(spark.createDataFrame(raw.collect(), raw.schema), t.station_list, t.wind_sectors)
    nulls = {r.check_name: r.violations for r in quality.check_not_null(star.relations()).collect()}
    assert nulls["not_null:raw.station_id"] == nulls["not_null:stage_measurements.station_key"] == 1
    assert nulls["not_null:raw.observed_at"] == 0
    unknown = [(r.check_name, r.value, r.occurrences) for r in quality.check_relationships(star.relations()).collect()]
    assert unknown == [("relationships:fct_air_quality_hourly.station_key", "air_quality:-5", 1)]
    gate = quality.run_quality_gate(star.relations()).collect()
    assert not any(r.gate_open for r in gate)
    assert {r.check_name for r in gate if not r.passed} >= {"not_null:raw.station_id", unknown[0][0]}


def test_dry_run_counts_are_the_loaded_rows(spark, sf001):
    counts = {(r.source_key, r.indicator_code): r.staged_rows for r in jobs.ingest_dry_run(spark, sf001).collect()}
    loaded = jobs.ingest_range(spark, sf001).where(f"extracted_at = timestamp'{RUN.isoformat()}'").count()
    assert sum(counts.values()) == loaded > 0


def test_backfill_audits_every_chunk_and_only_moves_watermarks_forward(spark, sf001, warehouse):
    # The warehouse starts empty: the stored table has repeated hours, which would close the gate.
    inputs = replace(jobs._load_inputs(Tables(spark, sf001)), measurements=None)
    old = {r.pipeline_name: r.watermark_date for r in inputs.watermarks.collect()}
    keys = [r.source_key for r in inputs.source_config.collect()]
    closed = loads.backfill_load(inputs, warehouse, D(2025, 9, 1), None, D(2025, 12, 31), RUN)
    assert {r.pipeline_name: r.watermark_date for r in closed.collect()} == old
    # One station has readings but is not listed, which closes the gate; the test lists it.
    names = [c for c in inputs.station_list.columns if c not in ("station_key", "source_type", "station_id")]
    unlisted = inputs.source_config.selectExpr(
        "concat(source_type, ':', station_id) as station_key", "source_type", "station_id").join(
        inputs.station_list, "station_key", "left_anti").join(inputs.station_list.select(*names).limit(1))
    inputs = replace(inputs, station_list=inputs.station_list.unionByName(unlisted))
    out = loads.backfill_load(inputs, warehouse, D(2025, 9, 1), None, D(2025, 12, 31), RUN)
    moved = {r.pipeline_name: r.watermark_date for r in out.collect()}
    target = dict.fromkeys((f"hourly_ingest:{k}" for k in keys), D(2025, 12, 30))
    assert moved == {n: max(old.get(n, D.min), target.get(n, D.min)) for n in {*old, *target}}
    chunk = inputs.feed_payloads.toPandas()
    first = chunk.requested_start.map(lambda d: (d - D(2025, 9, 1)).days)
    last = chunk.requested_end.map(lambda d: (d - D(2025, 9, 1)).days)
    inside = chunk[(first >= 0) & (first // 30 == last // 30) & chunk.source_key.isin(keys)]
    expected = set(zip(inside.source_key, first[inside.index] // 30))
    assert warehouse.read("ingestion_audit").count() == len(expected)
    kept = loads.backfill_load(replace(inputs, watermarks=out), warehouse, D(2025, 9, 1), None, D(2025, 12, 31),
                               RUN, advance=False)
    assert {r.pipeline_name: r.watermark_date for r in kept.collect()} == moved
