"""Declared data-quality checks over the raw table and the star schema.

Each check returns its violating rows (or, for required columns, the null
count per column) as a DataFrame. Counting checks aggregate before they join
or collect anything: a relationship check groups fact keys first and then
anti-joins the small distinct set against the dimension.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_
from typing import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.operators.joins import broadcast_if_small, cluster
from aerolake.operators.views import measurements_long

# Required columns per relation.
NOT_NULL = {
    "raw": ["source_type", "station_id", "observed_at", "local_hour_occurrence", "indicator_code",
            "source_row_hash"],
    "stage_measurements": ["source_type", "station_key", "indicator_key", "observed_at",
                           "observed_at_local", "observed_date", "date_key",
                           "local_hour_occurrence", "indicator_code", "source_row_hash"],
    "fct_air_quality_hourly": ["station_key", "indicator_key", "date_key", "hour_key",
                               "hour_occurrence_in_day", "observed_at", "source_row_hash"],
    "fct_pollen_daily": ["station_key", "indicator_key", "date_key", "observed_at"],
    "dim_date": ["date_key", "date_value"],
    "dim_time_hour": ["hour_key", "hour_label"],
    "dim_station": ["station_key", "station_id"],
    "dim_indicator": ["indicator_key", "indicator_code", "indicator_name"],
    "dim_wind_direction": ["sector_id", "sector_code"],
    "air_quality_hourly": ["station_key", "date_key", "hour_key", "hour_occurrence_in_day",
                           "observed_at"],
    "pollen_daily_view": ["station_key", "date_key", "indicator_key"],
    "measurements_long": ["source_type", "station_key", "indicator_key", "observed_at"],
}

# Columns whose non-null values must not repeat.
UNIQUE = [("dim_date", "date_key"), ("dim_date", "date_value"), ("dim_time_hour", "hour_key"),
          ("dim_station", "station_key"), ("dim_indicator", "indicator_key"),
          ("dim_wind_direction", "sector_id"), ("dim_wind_direction", "sector_code")]

ACCEPTED_SOURCE_TYPES = ["air_quality", "pollen"]

# Fact column -> (dimension, dimension column).
RELATIONSHIPS = [
    ("fct_air_quality_hourly", "station_key", "dim_station", "station_key"),
    ("fct_air_quality_hourly", "indicator_key", "dim_indicator", "indicator_key"),
    ("fct_air_quality_hourly", "date_key", "dim_date", "date_key"),
    ("fct_air_quality_hourly", "hour_key", "dim_time_hour", "hour_key"),
    ("fct_pollen_daily", "station_key", "dim_station", "station_key"),
    ("fct_pollen_daily", "indicator_key", "dim_indicator", "indicator_key"),
    ("fct_pollen_daily", "date_key", "dim_date", "date_key"),
]

FACTS = ["fct_air_quality_hourly", "fct_pollen_daily"]

# Composite keys that must not repeat.
GRAINS = {
    "raw": ["source_type", "station_id", "observed_at", "indicator_code", "local_hour_occurrence"],
    "fct_air_quality_hourly": ["station_key", "indicator_key", "date_key", "hour_key",
                               "hour_occurrence_in_day"],
    "fct_pollen_daily": ["station_key", "indicator_key", "date_key"],
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _as_text(df: DataFrame, col: str):
    dtype = df.schema[col].dataType.simpleString()
    c = F.col(col)
    if dtype.startswith("timestamp"):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def _null_counts(relations: Mapping[str, DataFrame], names: Iterable[str], by: list[str]) -> DataFrame:
    frames = []
    for rel in names:
        cols = NOT_NULL[rel]
        # Prefixed, as a required column may also be one of the grouping columns.
        counts = relations[rel].groupBy(*by).agg(*[F.count_if(F.col(c).isNull()).alias(f"_n_{c}") for c in cols])
        stacked = counts.select(*by, F.explode(F.array(*[
            F.struct(F.lit(f"not_null:{rel}.{c}").alias("check_name"),
                     F.col(f"_n_{c}").cast("long").alias("violations")) for c in cols])).alias("r"))
        frames.append(stacked.select(*by, "r.check_name", "r.violations"))
    return _union(frames)


def check_not_null(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Null count per declared required column; one aggregate pass per relation."""
    return _null_counts(relations, NOT_NULL, [])


def check_unique(relations: Mapping[str, DataFrame]) -> DataFrame:
    frames = []
    for rel, col in UNIQUE:
        df = relations[rel]
        rep = (df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
               .filter(F.col("n") > 1))
        frames.append(rep.select(F.lit(f"unique:{rel}.{col}").alias("check_name"),
                                 _as_text(df, col).alias("value"),
                                 F.col("n").alias("occurrences")))
    return _union(frames)


def _unaccepted_values(relations: Mapping[str, DataFrame], by: list[str]) -> DataFrame:
    staged = relations["stage_measurements"]
    bad = (staged.filter(F.col("source_type").isNotNull()
                         & ~F.col("source_type").isin(ACCEPTED_SOURCE_TYPES))
           .groupBy(*by, "source_type").agg(F.count(F.lit(1)).alias("occurrences")))
    return bad.select(*by, F.lit("accepted_values:stage_measurements.source_type").alias("check_name"),
                      F.col("source_type").alias("value"), "occurrences")


def check_accepted_values(relations: Mapping[str, DataFrame]) -> DataFrame:
    return _unaccepted_values(relations, [])


def _used_keys(relations: Mapping[str, DataFrame], fact: str, by: list[str]) -> DataFrame:
    """Every non-null dimension key of a fact, read once for all its keys."""
    f = relations[fact]
    keys = f.select(*by, F.explode(F.array(*[
        F.struct(F.lit(f"relationships:{fact}.{col}").alias("check_name"),
                 _as_text(f, col).alias("value")) for own, col, _, _ in RELATIONSHIPS if own == fact])).alias("k"))
    return (keys.select(*by, "k.*").filter(F.col("value").isNotNull()).groupBy(*by, "check_name", "value")
            .agg(F.count(F.lit(1)).alias("occurrences")))


def _without_dimension(used: DataFrame, relations: Mapping[str, DataFrame], fact: str) -> DataFrame:
    known = _union([relations[dim].select(F.lit(f"relationships:{fact}.{col}").alias("check_name"),
                                          _as_text(relations[dim], dim_col).alias("value"))
                    for own, col, dim, dim_col in RELATIONSHIPS if own == fact])
    return used.join(known, ["check_name", "value"], "left_anti")


def check_relationships(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Fact keys without a row in their dimension."""
    return _union([_without_dimension(_used_keys(relations, fact, []), relations, fact) for fact in FACTS])


def _repeated(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys held by more than one row. Nearly all are single, so rows are not counted before the shuffle."""
    return (cluster(df.select(*keys), *keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def check_grain(relations: Mapping[str, DataFrame]) -> DataFrame:
    frames = []
    for rel, keys in GRAINS.items():
        df = relations[rel]
        rep = _repeated(df, keys)
        text = F.concat_ws("|", *[_as_text(df, k) for k in keys])
        frames.append(rep.select(F.lit(f"grain:{rel}").alias("check_name"),
                                 text.alias("key_text"), "occurrences"))
    return _union(frames)


def _incomplete_long_rows(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Rows of the long view that lack a required column.

    All these columns come from the staged reading, so only incomplete readings
    and the fact rows that share their hashes are joined.
    """
    lacking = reduce(or_, [F.col(c).isNull() for c in NOT_NULL["measurements_long"]])
    staged = relations["stage_measurements"].filter(lacking)
    hashes = broadcast_if_small(staged.select("source_row_hash"))
    fact = relations["fct_air_quality_hourly"].join(hashes, "source_row_hash", "left_semi")
    return measurements_long(staged, relations["dim_station"], relations["dim_indicator"], fact)


def day_findings(relations: Mapping[str, DataFrame]) -> DataFrame:
    """What the checks of facts, views and raw rows find on each day.

    Returns ``observed_date``, ``check_name``, ``value`` and ``occurrences``:
    null counts and repeated keys (without a value), values that are not
    accepted, and all dimension keys in use. Every row and every key that may
    not repeat belongs to one day, so days can be replaced one by one.
    """
    by = ["observed_date"]
    dated = {**relations, "raw": relations["raw"].withColumn("observed_date", F.to_date("observed_at"))}
    dated["measurements_long"] = _incomplete_long_rows(relations)
    nulls = _null_counts(dated, [n for n in NOT_NULL if not n.startswith("dim_")], by)
    repeated = [_repeated(dated[rel], [*by, *keys])
                .groupBy(*by).agg(F.count(F.lit(1)).alias("occurrences"))
                .select(*by, F.lit(f"grain:{rel}").alias("check_name"), F.lit(None).cast("string").alias("value"),
                        "occurrences") for rel, keys in GRAINS.items()]
    return _union([nulls.select(*by, "check_name", F.lit(None).cast("string").alias("value"),
                                F.col("violations").alias("occurrences")),
                   _unaccepted_values(dated, by), *[_used_keys(dated, fact, by) for fact in FACTS], *repeated])


def gate_from_findings(findings: DataFrame, relations: Mapping[str, DataFrame]) -> DataFrame:
    """The quality gate over all days of ``findings`` and the dimensions among ``relations``."""
    kind = F.substring_index("check_name", ":", 1)
    counted = findings.filter(kind.isin("not_null", "grain")).groupBy("check_name").agg(
        F.sum("occurrences").alias("violations"))
    values = findings.filter(kind.isin("accepted_values", "relationships")).select("check_name", "value").distinct()
    unaccepted = values.filter(F.col("check_name").startswith("accepted_values"))
    unknown = [_without_dimension(values.filter(F.col("check_name").startswith(f"relationships:{fact}.")), relations, fact)
               for fact in FACTS]
    dimensions = _null_counts(relations, [n for n in NOT_NULL if n.startswith("dim_")], [])
    rows = _union([unaccepted, *unknown, check_unique(relations).select("check_name", "value")])
    return _verdict(_union([counted, dimensions, rows.groupBy("check_name").agg(F.count(F.lit(1)).alias("violations"))]))


def check_catalog() -> list[tuple[str, str]]:
    """Every declared check as (check_name, kind)."""
    out = [(f"not_null:{r}.{c}", "not_null") for r, cols in NOT_NULL.items() for c in cols]
    out += [(f"unique:{r}.{c}", "unique") for r, c in UNIQUE]
    out += [("accepted_values:stage_measurements.source_type", "accepted_values")]
    out += [(f"relationships:{f}.{c}", "relationships") for f, c, _, _ in RELATIONSHIPS]
    out += [(f"grain:{r}", "grain") for r in GRAINS]
    return out


def run_quality_gate(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Violation count per declared check; the gate is open only if all pass."""
    not_null = check_not_null(relations).select("check_name", "violations")
    return _verdict(_union([not_null, *[
        check(relations).groupBy("check_name").agg(F.count(F.lit(1)).alias("violations"))
        for check in (check_unique, check_accepted_values, check_relationships, check_grain)]]))


def _verdict(found: DataFrame) -> DataFrame:
    """Every declared check with its violations in ``found``, if any."""
    catalog = found.sparkSession.createDataFrame(check_catalog(), "check_name string, kind string")
    gate = catalog.join(found, "check_name", "left").select(
        "check_name", "kind", F.coalesce("violations", F.lit(0)).cast("long").alias("violations"))
    gate = gate.withColumn("passed", F.col("violations") == 0)
    # The catalog holds a few dozen rows, so one window over all of them is cheap.
    everything = Window.partitionBy(F.lit(0))
    return gate.withColumn("gate_open", F.bool_and("passed").over(everything))
