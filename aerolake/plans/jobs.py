"""Runnable jobs: each takes a session and the folder holding the warehouse's
input tables, and returns the job's result as a DataFrame.

Jobs that write put their tables in the session's warehouse
(:func:`aerolake.warehouse.session_warehouse`), in a namespace named after
the input folder and the job, and return what they stored.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions import calendar as cal
from aerolake.functions.timestamps import feed_range_text, parse_feed_time
from aerolake.operators import dimensions as dims
from aerolake.operators import (
    air_index, feed_reports, limits, marts, pivots, quality, ranges, reports, sensor_faults, views, wind,
)
from aerolake.operators import watermarks as wms
from aerolake.operators import feed_rows as fr
from aerolake.operators import sources as sources_ops
from aerolake.operators import store
from aerolake.plans import loads, service_loads, simple, status
from aerolake.plans.staging import FeedStaging
from aerolake.plans.star import FACT_PARTITION, StarSchema
from aerolake.streaming import ingest as ingest_stream
from aerolake.sources import archive, catalogs, feed, seeds
from aerolake.sources.tables import Tables
from aerolake.warehouse import Warehouse, session_warehouse


DEFAULT_SERVICE_START, DEFAULT_SERVICE_END = dt.date(2024, 12, 1), dt.date(2025, 11, 30)
DEFAULT_SERVICE_INSTANT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
# Defaults of the scheduled jobs: the open day, the run instant and backfill range.
DEFAULT_TODAY = dt.date(2025, 12, 31)
DEFAULT_RUN_INSTANT = dt.datetime(2025, 12, 31, 0, 15, tzinfo=dt.timezone.utc)
DEFAULT_BACKFILL_START = dt.date(2025, 9, 1)
# A micro-batch may touch every stored day, so their number does not grow with the payloads.
MICRO_BATCHES = 4
DEFAULT_AUDIT_BATCH = "manual-audit"
DEFAULT_SOURCE_KEY_REQUESTS = ["air_quality_station_101, pollen_station_801",
                               " air_quality_station_9999 ,,air_quality_station_101"]


def _tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def _warehouse(spark: SparkSession, root: str, job: str) -> Warehouse:
    return session_warehouse(spark, f"{os.path.basename(root.rstrip('/'))}/{job}")


def _star(spark: SparkSession, root: str) -> StarSchema:
    t = _tables(spark, root)
    return StarSchema(t.measurements, t.station_list, t.wind_sectors)


def _staged(spark: SparkSession, root: str) -> DataFrame:
    return marts.stage_measurements(_tables(spark, root).measurements)


# ---------------------------------------------------------------- star schema

def stage_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Raw readings with station/indicator keys and local calendar fields."""
    return _staged(spark, root).select(*marts.STAGED_COLUMNS)


def dst_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Daylight-saving Sundays of every observed date's year."""
    return marts.dst_calendar(_tables(spark, root).measurements)


def daily_series_stats(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct clock hours per air-quality series-day with DST expectations."""
    return marts.daily_series_stats(_staged(spark, root))


def attach_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Each air-quality reading with its day's counts and completeness verdict."""
    return marts.attach_daily_stats(_staged(spark, root))


def slot_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Position of each air-quality reading within its series-day."""
    return marts.slot_sequence(_staged(spark, root))


def fct_air_quality_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the hourly air-quality fact."""
    fact = marts.hourly_enriched(_staged(spark, root))
    wh = _warehouse(spark, root, "fct_air_quality_hourly")
    return wh.replace("fct_air_quality_hourly", fact, partition_by=[FACT_PARTITION])


def pivot_hourly_slots(spark: SparkSession, root: str) -> DataFrame:
    """Wide hourly rows per station, date, clock hour and occurrence."""
    return marts.pivot_hourly_slots(marts.hourly_enriched(_staged(spark, root)))


def wide_slot_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Position of each wide hourly row within its station and date."""
    return marts.wide_slot_sequence(pivot_hourly_slots(spark, root))


def fct_pollen_daily(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the daily pollen fact."""
    daily = marts.pollen_daily(_staged(spark, root))
    wh = _warehouse(spark, root, "fct_pollen_daily")
    return wh.replace("fct_pollen_daily", daily, partition_by=[FACT_PARTITION])


def dim_indicator(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the indicator dimension."""
    wh = _warehouse(spark, root, "dim_indicator")
    return wh.replace("dim_indicator", dims.dim_indicator(_staged(spark, root)))


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Date dimension of the observed dates."""
    return dims.dim_date(_tables(spark, root).measurements)


def load_seed_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Replace the station and wind-sector dimensions from the curated lists."""
    t = _tables(spark, root)
    wh = _warehouse(spark, root, "load_seed_dimensions")
    wh.replace("dim_wind_direction", dims.dim_wind_direction(t.wind_sectors))
    return wh.replace("dim_station", dims.dim_station(t.station_list))


def wind_sector_join(spark: SparkSession, root: str) -> DataFrame:
    """Compass sector of every wd10 reading."""
    t = _tables(spark, root)
    return wind.wind_sector_join(t.measurements, t.wind_sectors)


def air_quality_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Flagship hourly view: readings, wind sector, calendar and day completeness."""
    return _star(spark, root).air_quality_hourly


def pollen_daily_view(spark: SparkSession, root: str) -> DataFrame:
    """Daily pollen with station, canonical indicator name and calendar."""
    return _star(spark, root).pollen_daily_view


def measurements_long(spark: SparkSession, root: str) -> DataFrame:
    """Long view of every staged reading with hourly-fact fields by row hash."""
    return _star(spark, root).measurements_long


def raw_long_view(spark: SparkSession, root: str) -> DataFrame:
    return views.raw_long_view(_tables(spark, root).measurements)


def pollen_station_view(spark: SparkSession, root: str) -> DataFrame:
    return views.pollen_station_view(_tables(spark, root).measurements)


def quality_filters(spark: SparkSession, root: str) -> DataFrame:
    return views.quality_filters(_star(spark, root).air_quality_hourly)


def wind_rose(spark: SparkSession, root: str) -> DataFrame:
    return wind.wind_rose(_star(spark, root).air_quality_hourly, ["station_key"])


def monthly_wind_rose(spark: SparkSession, root: str) -> DataFrame:
    return wind.wind_rose(_star(spark, root).air_quality_hourly,
                          ["station_key", "year_number", "month_number"])


def clock_anomaly_days(spark: SparkSession, root: str) -> DataFrame:
    return marts.clock_anomaly_days(_staged(spark, root))


def pollen_season_summary(spark: SparkSession, root: str) -> DataFrame:
    return views.pollen_season_summary(_star(spark, root).pollen_daily_view)


def publish_marts(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild and publish the star schema; one row per relation with its size."""
    return _star(spark, root).publish(_warehouse(spark, root, "publish_marts"))


# ------------------------------------------------------------ quality checks

def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null(_star(spark, root).relations())


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique(_star(spark, root).relations())


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_accepted_values(_star(spark, root).relations())


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_relationships(_star(spark, root).relations())


def check_grain(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_grain(_star(spark, root).relations())


def run_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Publish the marts, then evaluate every declared check over them."""
    star = _star(spark, root)
    star.publish(_warehouse(spark, root, "run_quality_gate"), register_views=False)
    return quality.run_quality_gate(star.relations())


# ------------------------------------------------------------------ feed side

def _stored(spark: SparkSession, root: str, job: str, fs: FeedStaging, build) -> DataFrame:
    """Build a result from several outputs of one staging, store it, and return
    the stored rows.

    The branches of such a job prune different columns, so they would not
    share one parse; storing the checked elements first parses the payloads once.
    """
    wh = _warehouse(spark, root, job)
    with wh.scratch() as keep:
        return wh.replace(job, build(fs.store(keep)))


def _feed(spark: SparkSession, root: str) -> FeedStaging:
    t = _tables(spark, root)
    return FeedStaging(t.feed_payloads, t.source_config, t.catalog_responses)


def read_monitoring_json(spark: SparkSession, root: str) -> DataFrame:
    """Every landed payload as list elements, or one row naming why it is unusable."""
    return feed.read_monitoring_json(_tables(spark, root).feed_payloads)


def _all_object_elements(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    parsed = feed.parse_payloads(t.feed_payloads).drop("payload")
    return feed.explode_elements(parsed).filter(F.col("is_object"))


def parse_localized_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Every object element's value text parsed with local number conventions."""
    rows = fr.with_values(_all_object_elements(spark, root))
    return rows.select("payload_id", "ordinal", "raw_value", "value_numeric",
                       F.col("value_invalid").alias("is_invalid"))


def parse_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Every object element's time parsed as local wall-clock time, and the
    request's range as the feed expects it."""
    rows = _all_object_elements(spark, root)
    return rows.select("payload_id", "ordinal", parse_feed_time(F.col("measured")).alias("observed_at"),
                       feed_range_text(F.col("fetch_start"), F.col("fetch_end")).alias("range_text"))


def read_station_catalog(spark: SparkSession, root: str) -> DataFrame:
    return catalogs.read_station_catalog(_tables(spark, root).catalog_responses)


def read_indicator_catalog(spark: SparkSession, root: str) -> DataFrame:
    return catalogs.read_indicator_catalog(_tables(spark, root).catalog_responses)


def strip_html(spark: SparkSession, root: str) -> DataFrame:
    return catalogs.strip_html_report(_tables(spark, root).catalog_responses)


def indicator_codes(spark: SparkSession, root: str) -> DataFrame:
    return catalogs.indicator_codes_report(_tables(spark, root).catalog_responses)


def validate_rows(spark: SparkSession, root: str) -> DataFrame:
    """First validation failure of every element, and whether its payload is rejected.

    Also writes the validation report: each rejected payload's error count and
    first failures.
    """
    fs = _feed(spark, root)
    wh = _warehouse(spark, root, "validate_rows")

    def build(fs: FeedStaging) -> DataFrame:
        report = fs.payload_checks.filter(F.col("n_invalid") > 0).select(
            "payload_id", F.col("n_invalid").alias("error_count"),
            F.col("first_invalid").alias("first_errors"))
        wh.replace("validation_report", report)
        return fs.validated.select("payload_id", "ordinal", "error_kind", "error_count",
                                   "payload_rejected")
    return _stored(spark, root, "validate_rows", fs, build)


def trim_to_window(spark: SparkSession, root: str) -> DataFrame:
    fs = _feed(spark, root)
    ok = fr.trim_label(fs.validated.filter(F.col("error_count") == 0))
    return ok.select("payload_id", "ordinal", "observed_at", "trim_label")


def lookup_indicator(spark: SparkSession, root: str) -> DataFrame:
    fs = _feed(spark, root)
    # 'found' is set exactly on elements without a validation error. Testing the
    # payload's error count too keeps the test after the payload shuffle, where
    # the element texts are already computed.
    rows = fs.looked_up.filter(F.col("found").isNotNull() & (F.col("error_count") >= 0))
    return rows.select("payload_id", "ordinal", F.col("indicator_int").cast("int")
                       .alias("indicator_id"), "found", "indicator_code", "indicator_name")


def hour_occurrence(spark: SparkSession, root: str) -> DataFrame:
    return _feed(spark, root).staged.select("payload_id", "ordinal", "local_hour_occurrence")


def row_hash(spark: SparkSession, root: str) -> DataFrame:
    return _feed(spark, root).staged.select("payload_id", "ordinal", "source_row_hash")


def stage_payload_rows(spark: SparkSession, root: str) -> DataFrame:
    """Validated, trimmed, numbered and hashed rows of every accepted payload.

    Rejected payloads go to the quarantine table with their reasons.
    """
    wh = _warehouse(spark, root, "stage_payload_rows")
    with wh.scratch() as keep:
        fs = _feed(spark, root).store(keep)
        wh.replace("quarantine", fs.rejections)
        return wh.replace("staged_rows", fs.staged_rows())


def payload_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine report of every payload that cannot be loaded."""
    fs = _feed(spark, root)
    stored = _warehouse(spark, root, "payload_rejections").replace("quarantine", fs.rejections)
    stored = stored.drop("batch_id")
    return stored.select("payload_id", "source_key", "http_status", "reason", "error_count",
                         "first_error_ordinals")


def stitch_windows(spark: SparkSession, root: str) -> DataFrame:
    """One row per natural key across all windows and split halves, last record winning."""
    w = _feed(spark, root).winners()
    return w.select("source_type", "station_id", "observed_at", "local_hour_occurrence",
                    "indicator_code", "indicator_name", "value_numeric", "source_row_hash",
                    "payload_id", "displaced")


def dedup_last_wins(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, root, "dedup_last_wins", _feed(spark, root),
                   lambda fs: feed_reports.dedup_summary(fs.staged, fs.winners()))


def window_coverage(spark: SparkSession, root: str) -> DataFrame:
    fs = _feed(spark, root)
    cov = feed_reports.window_coverage(fs.with_source, fs.staged)
    return cov.drop("batch_id")


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, root, "run_summary", _feed(spark, root), _run_summary)


def _run_summary(fs: FeedStaging) -> DataFrame:
    coverage = feed_reports.window_coverage(fs.with_source, fs.staged)
    dedup = feed_reports.dedup_summary(fs.staged, fs.winners())
    return feed_reports.run_summary(fs.with_source, fs.rejections, fs.accepted_elements, dedup,
                                    coverage)


def detect_stagger(spark: SparkSession, root: str) -> DataFrame:
    return feed_reports.detect_stagger(_feed(spark, root).validated)


def repair_stagger(spark: SparkSession, root: str) -> DataFrame:
    def build(fs: FeedStaging) -> DataFrame:
        stagger = feed_reports.detect_stagger(fs.validated)
        return feed_reports.repair_stagger(fs.validated, stagger, fs.station_catalog)
    return _stored(spark, root, "repair_stagger", _feed(spark, root), build)


def filter_known_indicators(spark: SparkSession, root: str) -> DataFrame:
    return feed_reports.filter_known_indicators(_feed(spark, root).elements)


def resolve_sources(spark: SparkSession, root: str) -> DataFrame:
    """Configured sources resolved against the station catalog; fails when a
    selected station is missing from it."""
    fs = _feed(spark, root)
    resolved = sources_ops.resolve_sources(fs.source_config, fs.station_catalog)
    sources_ops.require_found(resolved)
    return resolved


# ------------------------------------------------------------------- reports

def measurement_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.measurement_totals(_tables(spark, root).measurements)


def coverage_by_source(spark: SparkSession, root: str) -> DataFrame:
    return reports.coverage_by_source(_tables(spark, root).measurements)


def indicator_completeness(spark: SparkSession, root: str) -> DataFrame:
    return reports.indicator_completeness(_tables(spark, root).measurements)


def completeness_top_k(spark: SparkSession, root: str) -> DataFrame:
    return reports.completeness_top_k(_tables(spark, root).measurements)


def watermark_listing(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    if not t.exists("watermarks"):
        return spark.createDataFrame([], "pipeline_name string, watermark_date date, "
                                         "updated_at timestamp")
    return reports.watermark_listing(t.watermarks)


def recent_runs(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    if not t.exists("ingestion_audit"):
        return spark.createDataFrame([], ", ".join(
            f"{c} {typ}" for c, typ in zip(reports.AUDIT_LISTING_COLUMNS, [
                "bigint", "timestamp", "string", "string", "string", "int", "timestamp",
                "timestamp", "int", "int", "int", "int", "string"])))
    return reports.recent_runs(t.ingestion_audit)


def warehouse_status(spark: SparkSession, root: str) -> DataFrame:
    """Totals, coverage, completeness, recent runs and watermarks in one table."""
    t = _tables(spark, root)
    audit = t.ingestion_audit if t.exists("ingestion_audit") else None
    wm = t.watermarks if t.exists("watermarks") else None
    return status.warehouse_status(t.measurements, audit, wm)


def sortable_labels(spark: SparkSession, root: str) -> DataFrame:
    dates = _tables(spark, root).measurements.select(
        F.to_date("observed_at").alias("observed_date")).distinct()
    d = F.col("observed_date")
    return dates.select("observed_date", cal.month_short_sorted(d).alias("month_short_sorted"),
                        cal.day_short_sorted(d).alias("day_short_sorted"),
                        cal.month_label(d).alias("month_label"), cal.day_label(d).alias("day_label"))


def season_label(spark: SparkSession, root: str) -> DataFrame:
    months = _tables(spark, root).measurements.select(
        cal.month_name(F.to_date("observed_at")).alias("month_name")).distinct()
    return months.select("month_name", cal.season(F.col("month_name")).alias("season"))


# -------------------------------------------------------------------- pivots

def pivot_last_wins(spark: SparkSession, root: str) -> DataFrame:
    """Nine-column wide rows where the last reading in (time, occurrence) order wins."""
    aq = _tables(spark, root).measurements.filter(F.col("source_type") == "air_quality")
    return pivots.pivot_last_wins(aq, ["observed_at", "local_hour_occurrence"])


def pivot_max(spark: SparkSession, root: str) -> DataFrame:
    aq = _tables(spark, root).measurements.filter(F.col("source_type") == "air_quality")
    return pivots.pivot_max(aq)


def air_quality_hourly_flat(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    aq = t.measurements.filter(F.col("source_type") == "air_quality")
    return views.air_quality_hourly_flat(pivots.pivot_max(aq), t.wind_sectors)


# -------------------------------------------------------- ranges and cursors

def date_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Each payload's fetch window cut into windows of at most 7 days."""
    return ranges.date_chunks(_tables(spark, root).feed_payloads, "fetch_start", "fetch_end", 7,
                              ["payload_id"])


def guarded_windows(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return ranges.guarded_windows(t.source_config, t.excluded_dates, dt.date(2025, 10, 1),
                                  dt.date(2025, 10, 31))


def pad_windows(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return ranges.pad_windows(t.feed_payloads, t.source_config)


def bisect_windows(spark: SparkSession, root: str) -> DataFrame:
    failed = _tables(spark, root).feed_payloads.filter(F.col("http_status").between(500, 599))
    return ranges.bisect_windows(failed)


def backfill_windows(spark: SparkSession, root: str) -> DataFrame:
    return ranges.backfill_windows(_tables(spark, root).source_config, DEFAULT_BACKFILL_START,
                                   DEFAULT_TODAY, 30)


def unknown_source_keys(spark: SparkSession, root: str) -> DataFrame:
    requested = ranges.parse_source_keys(spark, DEFAULT_SOURCE_KEY_REQUESTS)
    return ranges.unknown_source_keys(requested, _tables(spark, root).source_config)


def resolve_watermarks(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return wms.resolve_watermarks(t.source_config, t.watermarks)


def incremental_windows(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return wms.incremental_windows(wms.resolve_watermarks(t.source_config, t.watermarks),
                                   DEFAULT_TODAY)


def advance_watermarks(spark: SparkSession, root: str, checks_passed: bool = True) -> DataFrame:
    """Incremental advance of every source with work, as of the default day.

    Where the run's checks did not pass, the watermarks stay as they are.
    """
    t = _tables(spark, root)
    if not checks_passed:
        return t.watermarks
    windows = wms.incremental_windows(wms.resolve_watermarks(t.source_config, t.watermarks),
                                      DEFAULT_TODAY)
    advanced = wms.advance_watermarks(t.watermarks, wms.incremental_candidates(windows),
                                      "incremental", DEFAULT_RUN_INSTANT)
    return _warehouse(spark, root, "advance_watermarks").replace("watermarks", advanced)


# --------------------------------------------------------------------- loads

def _load_inputs(t: Tables) -> loads.LoadInputs:
    return loads.LoadInputs(t.feed_payloads, t.source_config, t.catalog_responses,
                            t.station_list, t.wind_sectors, t.watermarks, t.measurements)


def _recorded_service(t: Tables) -> service_loads.Service:
    return partial(archive.answer_requests, days=t.service_days)


def _new_warehouse(spark: SparkSession, root: str, job: str) -> tuple[Tables, Warehouse]:
    """The given tables and an empty warehouse for one run of a load job.

    The run starts from the given measurement table and writes only the days
    it changes. Each run has its own folder, so runs never see each other's tables.
    """
    return _tables(spark, root), _warehouse(spark, root, f"{job}/{uuid.uuid4().hex}")


def ingest_range(spark: SparkSession, root: str) -> DataFrame:
    """Load every landed batch into the measurement table; audit and quarantine."""
    t, wh = _new_warehouse(spark, root, "ingest_range")
    return loads.ingest_range(_load_inputs(t), wh, DEFAULT_RUN_INSTANT)


def ingest_dry_run(spark: SparkSession, root: str) -> DataFrame:
    """Rows each source and code would load from every batch; writes nothing."""
    t = _tables(spark, root)
    return loads.ingest_range(_load_inputs(t), _warehouse(spark, root, "ingest_dry_run"),
                              DEFAULT_RUN_INSTANT, dry_run=True)


def incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """One scheduled hourly run as of the default day; returns the watermarks after it."""
    t, wh = _new_warehouse(spark, root, "incremental_load")
    return loads.incremental_load(_load_inputs(t), wh, DEFAULT_TODAY, DEFAULT_RUN_INSTANT)


def backfill_load(spark: SparkSession, root: str) -> DataFrame:
    """Backfill from the default start to today in 30-day chunks; returns the watermarks."""
    t, wh = _new_warehouse(spark, root, "backfill_load")
    return loads.backfill_load(_load_inputs(t), wh, DEFAULT_BACKFILL_START, None, DEFAULT_TODAY,
                               DEFAULT_RUN_INSTANT)


def append_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit rows of a load over every landed payload, appended to the audit log."""
    t = _tables(spark, root)
    wh = _warehouse(spark, root, f"append_audit/{uuid.uuid4().hex}")
    existing = wh.replace("ingestion_audit", t.ingestion_audit)
    fs = _feed(spark, root)
    summary = _stored(spark, root, "append_audit_summary", fs, _run_summary)
    window = (fs.with_source.filter(F.col("configured")).groupBy("source_key")
              .agg(F.min("requested_start").alias("first_requested"),
                   F.max("requested_end").alias("last_requested"),
                   F.lit(None).cast("string").alias("warning_text")))
    rows = store.audit_rows(summary, fs.source_config, DEFAULT_AUDIT_BATCH, DEFAULT_RUN_INSTANT,
                            window)
    new = store.append_new_audit(existing, rows)
    return wh.append("ingestion_audit", new.select(*store.AUDIT_COLUMNS))


def simple_station_load(spark: SparkSession, root: str) -> DataFrame:
    """Load every air-quality source the simple way into the wide hourly table."""
    t = _tables(spark, root)
    wh = _warehouse(spark, root, "simple_station_load")
    station_catalog = catalogs.read_station_catalog(t.catalog_responses)
    wide = simple.simple_wide_rows(t.feed_payloads, station_catalog, DEFAULT_RUN_INSTANT)
    return wh.replace("air_quality_wide", wide)


def stream_ingest_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Land the payloads as files, stream them into the measurement table in
    micro-batches, and return the table afterwards."""
    t, wh = _new_warehouse(spark, root, "stream_ingest_payloads")
    run = uuid.uuid4().hex
    landing = wh.path(f"_landing/{run}")
    payloads = t.feed_payloads
    payloads.write.mode("overwrite").parquet(landing)
    files = len(spark.read.schema(payloads.schema).parquet(landing).inputFiles())
    ingest_stream.stream_ingest(spark, landing, payloads.schema, wh, t.source_config,
                                t.catalog_responses, wh.path(f"_checkpoints/{run}"),
                                files_per_trigger=max(1, math.ceil(files / MICRO_BATCHES)), base=t.measurements)
    return store.MeasurementStore(wh, t.measurements).read()


def fetch_windows(spark: SparkSession, root: str) -> DataFrame:
    """Fetch every source's safe windows of the default range and land the texts.

    The archive of recorded days answers, so the job runs without network access.
    """
    t = _tables(spark, root)
    requests = service_loads.range_requests(t.source_config, t.excluded_dates, DEFAULT_SERVICE_START,
                                            DEFAULT_SERVICE_END)
    fetched = _recorded_service(t)(requests)
    return _warehouse(spark, root, "fetch_windows").replace("landed_payloads", fetched)


def load_date_range(spark: SparkSession, root: str) -> DataFrame:
    """Load the default range of every source from the recorded service; return the measurements."""
    t, wh = _new_warehouse(spark, root, "load_date_range")
    return service_loads.load_date_range(
        _load_inputs(t), t.excluded_dates, wh, _recorded_service(t), DEFAULT_SERVICE_START,
        DEFAULT_SERVICE_END, DEFAULT_SERVICE_INSTANT, refresh_dimensions=True)


def reload_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Refetch the days of the default range that lack hours; report what healed."""
    t, wh = _new_warehouse(spark, root, "reload_gaps")
    return service_loads.reload_gaps(
        _load_inputs(t), t.excluded_dates, wh, _recorded_service(t), DEFAULT_SERVICE_START,
        DEFAULT_SERVICE_END, DEFAULT_SERVICE_INSTANT)


def preview_service_load(spark: SparkSession, root: str) -> DataFrame:
    """Per source, what loading the default range from the service would read, trim, reject and store."""
    t, wh = _new_warehouse(spark, root, "preview_service_load")
    with wh.scratch() as keep:
        report = service_loads.preview_load(_load_inputs(t), t.excluded_dates, _recorded_service(t),
                                            DEFAULT_SERVICE_START, DEFAULT_SERVICE_END, keep)
        # One row per source; the answers do not outlive the run.
        return spark.createDataFrame(report.toArrow())


def service_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Replay three months from the service in 30-day chunks; return an audit row per source and chunk."""
    t, wh = _new_warehouse(spark, root, "service_backfill")
    return service_loads.backfill_from_service(
        _load_inputs(t), t.excluded_dates, wh, _recorded_service(t), DEFAULT_BACKFILL_START, DEFAULT_SERVICE_END,
        DEFAULT_TODAY, "service-backfill", DEFAULT_SERVICE_INSTANT)


def reconcile_feed(spark: SparkSession, root: str) -> DataFrame:
    """Per station and day, how the stored readings differ from the delivered ones."""
    return reports.reconcile_feed(_feed(spark, root).winners(), _tables(spark, root).measurements)


def limit_value_report(spark: SparkSession, root: str) -> DataFrame:
    """Exceedances of the European air-quality limit values per station and year."""
    return limits.limit_value_report(_tables(spark, root).measurements)


def air_quality_index(spark: SparkSession, root: str) -> DataFrame:
    """Index level and deciding pollutant of every station and hour."""
    return air_index.air_quality_index(_tables(spark, root).measurements)


def sensor_fault_log(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of six hours or more in which a sensor was silent or stuck on one value."""
    return sensor_faults.sensor_fault_log(_tables(spark, root).measurements)


def reading_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Readings that the feed corrected after first delivering them."""
    revisions = feed_reports.reading_revisions(_feed(spark, root).staged)
    return revisions.select("source_type", "station_id", "observed_at", "local_hour_occurrence", "indicator_code",
                            "deliveries", "revisions", "first_value", "last_value", "last_revised_seq")


def scan_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export the station list as a headed CSV file and query it in place."""
    t = _tables(spark, root)
    wh = _warehouse(spark, root, "scan_csv")
    path = wh.path("station_list_csv")
    t.station_list.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    return seeds.scan_csv(spark, path)
