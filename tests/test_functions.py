"""Column functions: numbers, times, hashes, text and calendar."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from aerolake.functions import calendar as cal
from aerolake.functions.hashing import row_hash
from aerolake.functions.numbers import parse_localized_number, python_float_text
from aerolake.functions.text import indicator_code, strip_html
from aerolake.functions.timestamps import feed_range_text, parse_feed_time


def _one_column(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_localized_numbers(spark):
    cases = {"0,5": (0.5, False), "3 061": (3061.0, False), "3\u00a0061": (3061.0, False),
             "3\u202f061": (3061.0, False), '"7"': (7.0, False), "1,234": (1.234, False),
             "-": (None, False), "NA": (None, False), "N/A": (None, False), "": (None, False),
             "null": (None, False), "NULL": (None, False), "1,234.5": (None, True),
             "n/a": (None, True), "1d": (None, True), "1_000": (1000.0, False),
             "1__0": (None, True), "-Infinity": (float("-inf"), False), ".5": (0.5, False),
             "1e3": (1000.0, False), "Null": (None, True)}
    df = _one_column(spark, list(cases), "raw string")
    value, invalid = parse_localized_number(F.col("raw"))
    got = {r.raw: (r.v, r.inv) for r in df.select("raw", value.alias("v"), invalid.alias("inv")).collect()}
    assert got == cases


@pytest.mark.parametrize("x", [1.5, 1000.0, 5e-05, 0.0005, 12345678.9, 1e16, 1e22, -2.5e-07,
                               0.0, -0.0, 123456789012345.6, 0.1, 2.0 / 3])
def test_python_float_text_matches_repr(spark, x):
    df = _one_column(spark, [x], "d double")
    assert df.select(python_float_text(F.col("d"))).first()[0] == repr(x)


def test_feed_time_parsing(spark):
    cases = {"2025-03-30 03:00:00": dt.datetime(2025, 3, 30, 3), " 2025-1-2 3:4:5 ":
             dt.datetime(2025, 1, 2, 3, 4, 5), "2025-03-30": None, "2025-03-30T03:00:00": None,
             "2025-02-30 01:00:00": None, "2025-01-01  01:00:00": None, "": None}
    df = _one_column(spark, list(cases), "t string")
    got = {r.t: r.ts for r in df.select("t", parse_feed_time(F.col("t")).alias("ts")).collect()}
    assert got == cases


def test_range_text(spark):
    df = spark.createDataFrame([(dt.date(2025, 3, 9), dt.date(2025, 3, 13))], "a date, b date")
    assert df.select(feed_range_text(F.col("a"), F.col("b"))).first()[0] == "09.03.2025,13.03.2025"


def test_row_hash_example_and_python_equivalence(spark):
    df = spark.createDataFrame(
        [("air_quality", 8, dt.datetime(2025, 10, 26, 3), "pm10", 2, "0,5"),
         ("pollen", 801, dt.datetime(2025, 1, 2, 0, 0, 0, 250), "betula", 1, "")],
        "st string, sid int, ts timestamp_ntz, code string, occ int, raw string")
    got = [r[0] for r in df.select(row_hash(F.col("st"), F.col("sid"), F.col("ts"), F.col("code"),
                                            F.col("occ"), F.col("raw"))).collect()]
    assert got[0] == "45f9fc333647c933266212e13273d3907407b123"
    text = "pollen|801|2025-01-02T00:00:00.000250|betula|1|"
    assert got[1] == hashlib.sha1(text.encode()).hexdigest()


def test_strip_html(spark):
    cases = {"PM<sub>2.5</sub>": "PM2.5", "a &lt; b": "a < b", None: "", "": "",
             " x <b>y</b> &amp; z ": "x y & z", "a > b": "a  b", "&#x41;&#66;": "AB"}
    df = _one_column(spark, list(cases), "raw string")
    got = {r.raw: r.c for r in df.select("raw", strip_html(F.col("raw")).alias("c")).collect()}
    assert got == cases


def test_indicator_codes(spark):
    cases = {"PM2.5": "pm2_5", "NO₂": "no2", "Õhk %": "ohk_pct", "10 m wind": "i_10_m_wind",
             "Temperature at 10 m": "temp", "TEMP10": "temp", "µ": "unknown_indicator",
             "": "unknown_indicator", "__Wind  speed__": "wind_speed"}
    df = _one_column(spark, list(cases), "t string")
    got = {r.t: r.c for r in df.select("t", indicator_code(F.col("t")).alias("c")).collect()}
    assert got == cases


def test_dst_sundays_and_labels(spark):
    df = _one_column(spark, [dt.date(2024, 6, 1), dt.date(2025, 3, 30), dt.date(2026, 10, 25)],
                     "d date")
    d = F.col("d")
    rows = df.select(cal.spring_forward_date(d), cal.autumn_fallback_date(d),
                     cal.month_short_sorted(d), cal.day_short_sorted(d), cal.month_label(d),
                     cal.day_label(d), cal.season(cal.month_name(d))).collect()
    assert [tuple(r)[:2] for r in rows] == [
        (dt.date(2024, 3, 31), dt.date(2024, 10, 27)), (dt.date(2025, 3, 30), dt.date(2025, 10, 26)),
        (dt.date(2026, 3, 29), dt.date(2026, 10, 25))]
    # 2024-06-01 is a Saturday; 2025-03-30 a Sunday.
    assert tuple(rows[0])[2:] == ("      Jun", " Sat", "06 - June", "6 - Sat", "Summer")
    assert tuple(rows[1])[2:] == ("         Mar", "Sun", "03 - March", "7 - Sun", "Spring")
