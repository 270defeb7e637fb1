"""Landed monitoring payloads: JSON text to one row per list element.

Each payload is one fetch window's response, kept as one text value. It is
parsed on the JVM with ``try_parse_json`` into a variant, so invalid JSON
gives null instead of failing the job, and member types (string, integer,
decimal, double, null, nested) stay known. Elements keep their 1-based list
position (``ordinal``), which fixes arrival order for every later step.

Exploding happens inside the task that holds the payload; nothing here
shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.functions.numbers import INTEGER_TEXT_PATTERN, python_float_text

MEMBERS = ["measured", "station", "indicator", "value"]


def variant_type(v: Column) -> Column:
    """Top-level type name of a variant: STRING, BIGINT, DECIMAL(p,s), DOUBLE, VOID, ..."""
    return F.schema_of_variant(v)


def _is_big_integer(t: Column) -> Column:
    # Integer literals beyond 64 bits are kept as scale-0 decimals of 19+ digits.
    return t.rlike(r"^DECIMAL\((19|[2-9][0-9]),0\)$")


def decimal_float_text(v: Column, t: Column) -> Column:
    """Python's float text of a JSON decimal literal held as a variant decimal.

    The variant keeps the literal's digits without trailing zeros, which is
    what Python prints for up to 15 significant digits between 1e-4 and 1e16;
    a whole number gets '.0'.
    """
    text = v.cast("string")
    return F.when(t.endswith(",0)"), F.concat(text, F.lit(".0"))).otherwise(text)


def member_text(v: Column, t: Column | None = None, java_text: Column | None = None,
                exact_floats: bool = True) -> Column:
    """Text of a JSON member as the feed's reader sees it.

    A string's content unchanged; an integer in decimal; any other number as
    Python prints the float; null or absent as null; objects, lists and
    booleans as compact JSON. ``t`` is the member's :func:`variant_type` and
    ``java_text`` its double cast to string, when already computed. Without
    ``exact_floats``, numbers outside Python's fixed-notation range keep
    Spark's layout; that is enough for members that are only checked as
    integers.
    """
    t = variant_type(v) if t is None else t
    integer = t.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | _is_big_integer(t)
    d = F.try_variant_get(v, "$", "double")
    plain_decimal = t.startswith("DECIMAL") & (F.abs(d) < 1e16) & \
        ((F.abs(d) >= 1e-4) | (d == 0)) & (F.length(v.cast("string")) <= 16)
    floating = t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")
    java = d.cast("string") if java_text is None else java_text
    other_float = python_float_text(d, java) if exact_floats else java
    return (F.when(v.isNull() | (t == "VOID"), F.lit(None).cast("string"))
            .when(t == "STRING", v.cast("string"))
            .when(integer, v.cast("string"))
            .when(plain_decimal, decimal_float_text(v, t))
            .when(floating, other_float)
            .otherwise(F.to_json(v)))


def member_integer(v: Column, t: Column | None = None) -> Column:
    """The member as an integer when it is an integer text, else null.

    Integer texts: a JSON integer, a number with zero fraction, or a string of
    an optional sign and digits with surrounding white space.
    """
    t = variant_type(v) if t is None else t
    numeric = t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | \
        t.startswith("DECIMAL")
    d = F.try_variant_get(v, "$", "double")
    whole = numeric & (d == F.floor(d)) & ~F.isnan(d) & (F.abs(d) < float("inf"))
    as_text = v.cast("string")
    from_text = (t == "STRING") & as_text.rlike(INTEGER_TEXT_PATTERN)
    return (F.when(whole, F.try_variant_get(v, "$", "bigint"))
            .when(from_text, F.regexp_replace(as_text, r"(?U)\s", "").try_cast("bigint")))


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Payload rows with a ``parse_error`` and the parsed element list.

    parse_error is 'missing' (null text), 'invalid_json', 'not_list', or null;
    one leading byte-order mark is ignored. The text must be one JSON value and
    nothing else; of a member that an object repeats, the last one counts.
    """
    payloads.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.regexp_replace(F.col("payload"), "^﻿", "")
    # Spark's parser stops after the first value. The text stands in a list
    # before its own hash: only a text of one whole value leaves the hash second.
    mark = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    whole = F.try_variant_get(pair, "$[1]", "bigint") == mark
    parsed = payloads.withColumn("_json", F.when(whole, F.try_variant_get(pair, "$[0]", "variant")))
    parsed = parsed.withColumn("_elements", F.try_variant_get("_json", "$", "array<variant>"))
    error = (F.when(F.col("payload").isNull(), "missing")
             .when(F.col("_json").isNull(), "invalid_json")
             .when(F.col("_elements").isNull(), "not_list"))
    return parsed.withColumn("parse_error", error).drop("_json")


def explode_elements(parsed: DataFrame, with_texts: bool = True) -> DataFrame:
    """One row per list element (1-based ``ordinal``); failed payloads keep one row.

    Adds ``is_object`` and each member's variant and type, derived inside
    ``transform`` before exploding so that every later expression refers to
    plain fields. With ``with_texts`` also the member texts and integers (see
    :func:`member_texts`); jobs that shuffle elements add those after the shuffle.
    """
    def element_fields(x: Column, i: Column) -> Column:
        obj = F.try_variant_get(x, "$", "map<string,variant>")
        members = []
        for m in MEMBERS:
            v = obj.getItem(m)
            members += [v.alias(f"_v_{m}"), variant_type(v).alias(f"_t_{m}")]
        return F.struct((i + 1).cast("int").alias("ordinal"), obj.isNotNull().alias("is_object"),
                        *members)

    base = [c for c in parsed.columns if c != "_elements"]
    exploded = parsed.select(*base, F.explode_outer(F.transform("_elements", element_fields))
                             .alias("_e"))
    # A parsed empty list has no elements and so no rows.
    exploded = exploded.filter(F.col("parse_error").isNotNull() | F.col("_e").isNotNull())
    out = exploded.select(*base, "_e.*")
    return member_texts(out) if with_texts else out


def member_texts(elements: DataFrame) -> DataFrame:
    """Member texts, and station and indicator as integers (null unless integer texts)."""
    out = elements.withColumns({f"_s_{m}": F.try_variant_get(F.col(f"_v_{m}"), "$", "double")
                                .cast("string") for m in MEMBERS})
    out = out.withColumns({m: member_text(F.col(f"_v_{m}"), F.col(f"_t_{m}"), F.col(f"_s_{m}"),
                                          exact_floats=(m == "value"))
                           for m in MEMBERS})
    out = out.withColumns({
        "station_int": member_integer(F.col("_v_station"), F.col("_t_station")),
        "indicator_int": member_integer(F.col("_v_indicator"), F.col("_t_indicator")),
    })
    return out.drop(*[f"_{k}_{m}" for k in "vts" for m in MEMBERS])


def read_monitoring_json(payloads: DataFrame) -> DataFrame:
    """Contract view: one row per element, or one error row per unusable payload."""
    elements = explode_elements(parse_payloads(payloads))
    return elements.select("payload_id", "ordinal", "is_object", *MEMBERS, "parse_error")
