"""End-to-end loads: range ingest, dry run, incremental run and backfill.

A load stages the chosen payloads (:class:`FeedStaging`), keeps the last
record per natural key, upserts the winners into the measurement table
(rewriting only touched partitions), quarantines rejected payloads and
appends one audit row per batch and source. The incremental and backfill runs
then rebuild the marts, run every quality check and advance watermarks only
when all checks pass. ``today`` and instants are parameters, so runs are
repeatable.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.operators import feed_reports, quality, ranges
from aerolake.operators import store as st
from aerolake.operators import watermarks as wms
from aerolake.operators.joins import broadcast_if_small
from aerolake.plans.staging import FeedStaging
from aerolake.plans.star import StarSchema
from aerolake.warehouse import Warehouse

# What the quality checks found on each day.
LEDGER = "quality_ledger"
AUDIT_KEYS = ["batch_id", "source_key"]
# A warning has over 25 characters, so more of them would be cut from the message anyway.
WARNING_SAMPLE = 20


@dataclass
class LoadInputs:
    """The tables a load reads.

    ``measurements`` is the measurement table as it was before the warehouse
    took over; see :class:`aerolake.operators.store.MeasurementStore`.
    """

    feed_payloads: DataFrame
    source_config: DataFrame
    catalog_responses: DataFrame
    station_list: DataFrame | None = None
    wind_sectors: DataFrame | None = None
    watermarks: DataFrame | None = None
    measurements: DataFrame | None = None


def _staging(inputs: LoadInputs, payloads: DataFrame) -> FeedStaging:
    return FeedStaging(payloads, inputs.source_config, inputs.catalog_responses)


def dry_run_counts(fs: FeedStaging) -> DataFrame:
    """Rows each source and indicator code would load; nothing is written."""
    return fs.winners().groupBy("source_key", "indicator_code").agg(
        F.count(F.lit(1)).alias("staged_rows"))


def _audit(fs: FeedStaging, created_at) -> DataFrame:
    """One audit row per batch and source of the staged payloads."""
    coverage = feed_reports.window_coverage(fs.with_source, fs.staged)
    dedup = feed_reports.dedup_summary(fs.staged, fs.winners(), AUDIT_KEYS)
    summary = feed_reports.run_summary(fs.with_source, fs.rejections, fs.accepted_elements, dedup,
                                       coverage, AUDIT_KEYS, all_errors=True)
    bad = coverage.filter(F.col("status") != "covered")
    rank = F.row_number().over(Window.partitionBy(*AUDIT_KEYS).orderBy("requested_start"))
    sample = (bad.withColumn("_r", rank).filter(F.col("_r") <= WARNING_SAMPLE)
              .groupBy(*AUDIT_KEYS).agg(F.array_join(F.array_sort(F.collect_list(F.concat_ws(
                  " ", F.col("status"), F.col("requested_start").cast("string"),
                  F.col("requested_end").cast("string")))), " | ").alias("warning_text")))
    spans = (fs.with_source.filter(F.col("configured")).groupBy(*AUDIT_KEYS)
             .agg(F.min("requested_start").alias("first_requested"),
                  F.max("requested_end").alias("last_requested")))
    window = spans.join(sample, AUDIT_KEYS, "left")
    sources = fs.source_config.select("source_key", "source_type", "station_id")
    rows = summary.join(window, AUDIT_KEYS, "left").join(sources, "source_key", "left")
    failed = (F.col("rejected_payloads") > 0) | (F.col("failed_fetches") > 0)
    status = F.when(failed, "failed").otherwise("success")
    message = F.when(failed, F.concat(F.lit("rejected payloads: "),
                                      F.col("rejected_payloads").cast("string"),
                                      F.lit(", failed fetches: "),
                                      F.col("failed_fetches").cast("string")))
    warning = F.when(F.col("coverage_warnings") > 0, F.concat_ws(
        " | ", F.concat(F.lit("coverage warnings: "), F.col("coverage_warnings").cast("string")),
        F.col("warning_text")))
    rows = rows.withColumn("status", status)
    return rows.select(
        F.xxhash64("batch_id", "source_key", "status").alias("ingestion_audit_id"),
        "batch_id", "source_key", "source_type", "station_id",
        st.utc_start_of_day(F.col("first_requested")).alias("window_start"),
        st.utc_end_of_day(F.col("last_requested")).alias("window_end"),
        F.col("rows_read").cast("int").alias("rows_read"),
        F.col("rows_kept").cast("int").alias("records_upserted"),
        F.col("duplicates").cast("int").alias("duplicate_records"),
        F.col("split_events").cast("int").alias("split_events"),
        "status",
        F.substring(F.coalesce(message, warning), 1, st.MESSAGE_LIMIT).alias("message"),
        F.lit(created_at).cast("timestamp").alias("created_at"))


def ingest_range(inputs: LoadInputs, warehouse: Warehouse, load_instant,
                 batch_seqs: list[int] | None = None,
                 payload_filter=None, dry_run: bool = False,
                 audit: Callable[[FeedStaging], DataFrame] | None = None) -> DataFrame:
    """Load the chosen payloads into the measurement table; return the table after
    the load (or, on a dry run, the per-source and code counts, writing nothing).

    The local days the load touched are added to the ``touched_days`` table,
    so marts can be rebuilt for those days only. Days stay there until marts
    that include them are published and pass their checks. ``audit`` makes the
    audit rows of the staged payloads, by default one per batch and source.
    """
    payloads = inputs.feed_payloads
    if batch_seqs is not None:
        payloads = payloads.filter(F.col("batch_seq").isin(list(batch_seqs)))
    if payload_filter is not None:
        payloads = payloads.filter(payload_filter)
    fs = _staging(inputs, payloads)
    if dry_run:
        return dry_run_counts(fs)
    store = st.MeasurementStore(warehouse, inputs.measurements)
    with warehouse.scratch() as keep:
        fs.store(keep)
        winners = fs.store_winners(keep)
        touched = winners.select(F.to_date("observed_at").alias("observed_date"))
        if warehouse.exists("touched_days"):
            touched = touched.unionByName(warehouse.read("touched_days"))
        warehouse.rewrite("touched_days", touched.distinct())
        merged = store.upsert(winners, load_instant)
        rejected = fs.rejections
        if warehouse.exists("quarantine"):
            known = warehouse.read("quarantine").select("batch_id", "payload_id", "reason")
            rejected = rejected.join(known, ["batch_id", "payload_id", "reason"], "left_anti")
        warehouse.append("quarantine", rejected.withColumn(
            "quarantined_at", F.lit(load_instant).cast("timestamp")))
        rows = audit(fs) if audit else _audit(fs, load_instant)
        if warehouse.exists("ingestion_audit"):
            rows = st.append_new_audit(warehouse.read("ingestion_audit"), rows)
        warehouse.append("ingestion_audit", rows.select(*st.AUDIT_COLUMNS))
    return merged


def publish_and_check(inputs: LoadInputs, warehouse: Warehouse) -> bool:
    """Rebuild the marts from the stored measurements and run every check.

    Facts are rebuilt and checked only for the days that loads have touched.
    The findings of all other days come from the ``quality_ledger`` table, so
    the verdict is that of a check of the whole warehouse.
    """
    measurements = st.MeasurementStore(warehouse, inputs.measurements)
    star = StarSchema(measurements.read_partitioned(), inputs.station_list, inputs.wind_sectors)
    touched = warehouse.read("touched_days") if warehouse.exists("touched_days") else None
    star.publish(warehouse, register_views=False, touched_days=touched)
    patched = touched is not None and warehouse.exists(LEDGER)
    findings = quality.day_findings((star.for_days(touched) if patched else star).relations())
    ledger = warehouse.rewrite(LEDGER, findings, partition_by=["observed_date"], only_touched_partitions=patched)
    warehouse.replace("quality_gate", quality.gate_from_findings(ledger, star.relations()))
    passed = bool(warehouse.read("quality_gate").agg(F.bool_and("passed")).first()[0])
    if passed and touched is not None:
        warehouse.rewrite("touched_days", touched.limit(0))
    return passed


def incremental_load(inputs: LoadInputs, warehouse: Warehouse, today: dt.date, run_instant,
                     max_days: int = wms.DEFAULT_MAX_DAYS) -> DataFrame:
    """Plan, load, rebuild, check, and only then advance the watermarks."""
    resolved = wms.resolve_watermarks(inputs.source_config, inputs.watermarks)
    windows = wms.incremental_windows(resolved, today, max_days)
    plan = windows.filter(F.col("has_work")).select("source_key", "from_date", "to_date")
    payloads = inputs.feed_payloads.join(broadcast_if_small(plan), "source_key", "inner").filter(
        (F.col("requested_start") >= F.col("from_date"))
        & (F.col("requested_end") <= F.col("to_date"))).drop("from_date", "to_date")
    ingest_range(replace(inputs, feed_payloads=payloads), warehouse, run_instant)
    if not publish_and_check(inputs, warehouse):
        return inputs.watermarks
    advanced = wms.advance_watermarks(inputs.watermarks, wms.incremental_candidates(windows),
                                      "incremental", run_instant)
    return warehouse.rewrite("watermarks", advanced)


def backfill_load(inputs: LoadInputs, warehouse: Warehouse, start: dt.date, end: dt.date | None,
                  today: dt.date, run_instant, chunk_days: int = 30,
                  source_keys: list[str] | None = None, advance: bool = True) -> DataFrame:
    """Replay [start, end] in chunks, rebuild and check once, then optionally
    move watermarks forward monotonically."""
    end = end or today
    chunks = ranges.backfill_windows(inputs.source_config, start, end, chunk_days, source_keys)
    chunk_rows = chunks.select("source_key", "chunk_start", "chunk_end")
    payloads = inputs.feed_payloads.join(broadcast_if_small(chunk_rows), "source_key", "inner").filter(
        (F.col("requested_start") >= F.col("chunk_start"))
        & (F.col("requested_end") <= F.col("chunk_end")))
    # Each chunk is a batch of this run, with its own audit row per source.
    payloads = payloads.withColumn("batch_id", F.concat(
        F.lit(f"backfill {run_instant} "), F.col("chunk_start").cast("string"))).drop("chunk_start", "chunk_end")
    ingest_range(replace(inputs, feed_payloads=payloads), warehouse, run_instant)
    gate_open = publish_and_check(inputs, warehouse)
    if not (advance and gate_open):
        return inputs.watermarks
    sources = inputs.source_config
    if source_keys:
        sources = sources.filter(F.col("source_key").isin(list(source_keys)))
    cands = wms.backfill_candidates(sources, end, today)
    advanced = wms.advance_watermarks(inputs.watermarks, cands, "backfill", run_instant)
    return warehouse.rewrite("watermarks", advanced)
