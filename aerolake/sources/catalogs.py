"""Station and indicator catalog documents, flattened into lookup tables.

Catalog responses are a handful of JSON documents. They are parsed with
``try_parse_json`` and exploded like payloads; repeated ids are resolved with
``max_by`` over (fetched_at, response_id, position), a partial aggregation, so
the latest snapshot wins without any sort of the whole input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.functions.text import indicator_code, strip_html, strip_space
from aerolake.sources.feed import member_integer, member_text, variant_type

_LIST_OR_EMPTY = "array<variant>"


def _responses(catalog: DataFrame, endpoint: str, only_ok: bool = True) -> DataFrame:
    rows = catalog.filter(F.col("endpoint") == endpoint)
    if only_ok:
        rows = rows.filter(F.col("http_status") == 200)
    return rows.withColumn("_doc", F.try_parse_json(F.regexp_replace("body", "^﻿", "")))


def _blank_to(c: Column, fallback: Column) -> Column:
    return F.when(c.isNull() | (strip_space(c) == ""), fallback).otherwise(strip_space(c))


def read_station_catalog(catalog: DataFrame) -> DataFrame:
    """One row per station id: name, type, code and ordered indicator ids."""
    docs = _responses(catalog, "station")
    features = F.coalesce(F.try_variant_get("_doc", "$.features", _LIST_OR_EMPTY), F.array())

    def indicator_id(x: Column) -> Column:
        t = variant_type(x)
        text = strip_space(x.cast("string"))
        number = t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | \
            t.startswith("DECIMAL")
        return (F.when(t == "STRING", F.when(text != "", text.try_cast("int")))
                .when(number, F.try_variant_get(x, "$", "double").try_cast("int")))

    def feature_fields(f: Column, i: Column) -> Column:
        obj = F.try_variant_get(f, "$", "map<string,variant>")
        props = F.try_variant_get(obj.getItem("properties"), "$", "map<string,variant>")
        station_id = member_integer(obj.getItem("id")).try_cast("int")
        items = F.coalesce(F.try_variant_get(props.getItem("indicators"), "$", _LIST_OR_EMPTY),
                           F.array())
        return F.struct(
            i.alias("pos"),
            (obj.isNotNull() & props.isNotNull() & station_id.isNotNull()).alias("counts"),
            station_id.alias("station_id"),
            _blank_to(member_text(props.getItem("name")),
                      F.concat(F.lit("station_"), station_id.cast("string"))).alias("station_name"),
            F.coalesce(strip_space(member_text(props.getItem("type"))), F.lit(""))
            .alias("station_type"),
            F.coalesce(strip_space(member_text(props.getItem("site_code"))), F.lit(""))
            .alias("station_code"),
            F.filter(F.transform(items, indicator_id), lambda x: x.isNotNull())
            .alias("indicator_ids"))

    rows = docs.select("response_id", "fetched_at",
                       F.explode(F.transform(features, feature_fields)).alias("f"))
    rows = rows.select("response_id", "fetched_at", "f.*").filter(F.col("counts"))
    order = F.struct("fetched_at", "response_id", "pos")
    latest = rows.groupBy("station_id").agg(
        F.max_by(F.struct("station_name", "station_type", "station_code", "indicator_ids"), order)
        .alias("s"))
    return latest.select("station_id", "s.station_name", "s.station_type", "s.station_code",
                         "s.indicator_ids")


def indicator_items(catalog: DataFrame, only_ok: bool = True) -> DataFrame:
    """Object items of every indicator catalog list, with raw name and formula.

    Item fields are derived inside ``transform`` before exploding, so later
    filters on them compare plain fields.
    """
    docs = _responses(catalog, "indicator", only_ok)
    items = F.coalesce(F.try_variant_get("_doc", "$", _LIST_OR_EMPTY), F.array())

    def item_fields(x: Column, i: Column) -> Column:
        obj = F.try_variant_get(x, "$", "map<string,variant>")
        return F.struct(
            (i + 1).cast("int").alias("position"),
            obj.isNotNull().alias("is_object"),
            F.map_contains_key(obj, "id").alias("has_id"),
            member_integer(obj.getItem("id")).try_cast("int").alias("indicator_id"),
            member_text(obj.getItem("name")).alias("name"),
            member_text(obj.getItem("formula")).alias("formula"))

    exploded = docs.select("response_id", "api_type", "fetched_at",
                           F.explode(F.transform(items, item_fields)).alias("it"))
    return exploded.select("response_id", "api_type", "fetched_at", "it.*").filter(
        F.col("is_object")).drop("is_object")


def strip_html_report(catalog: DataFrame) -> DataFrame:
    """Every name and formula of every indicator item, raw and cleaned, whatever
    the response status."""
    items = indicator_items(catalog, only_ok=False)
    fields = items.select("response_id", "position", F.explode(F.array(
        F.struct(F.lit("name").alias("field"), F.col("name").alias("raw")),
        F.struct(F.lit("formula").alias("field"), F.col("formula").alias("raw")))).alias("f"))
    return fields.select("response_id", "position", "f.field", "f.raw",
                         strip_html(F.col("f.raw")).alias("cleaned"))


def indicator_codes_report(catalog: DataFrame) -> DataFrame:
    """Each distinct cleaned catalog text with its derived code."""
    texts = strip_html_report(catalog).select(F.col("cleaned").alias("text")).distinct()
    return texts.select("text", indicator_code(F.col("text")).alias("code"))


def read_indicator_catalog(catalog: DataFrame) -> DataFrame:
    """One row per (api_type, indicator id) with a stable code and display name."""
    items = indicator_items(catalog).filter(F.col("has_id") & F.col("indicator_id").isNotNull())
    name = strip_html(F.col("name"))
    formula = strip_html(F.col("formula"))
    items = items.withColumns({"_name": name, "_formula": formula})
    seed = (F.when(F.col("_formula") != "", F.col("_formula"))
            .when(F.col("_name") != "", F.col("_name"))
            .otherwise(F.concat(F.lit("indicator_"), F.col("indicator_id").cast("string"))))
    items = items.withColumn("_seed", seed)
    display = (F.when(F.col("_name") != "", F.col("_name"))
               .when(F.col("_formula") != "", F.col("_formula")).otherwise(F.col("_seed")))
    items = items.withColumn("indicator_name", display)
    order = F.struct("fetched_at", "response_id", "position")
    latest = items.groupBy("api_type", "indicator_id").agg(
        F.max_by(F.struct("_seed", "indicator_name"), order).alias("s"))
    return latest.select("api_type", "indicator_id",
                         indicator_code(F.col("s._seed")).alias("indicator_code"),
                         F.col("s.indicator_name").alias("indicator_name"))
