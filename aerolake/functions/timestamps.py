"""Feed time texts and request ranges.

Times are local wall-clock times read without a zone: a non-existent spring
03:00 stays 03:00, because nothing is converted. Parsing builds the value from
its fields with ``try_make_timestamp_ntz`` behind a strict pattern, so bare
dates, 'T' separators and impossible dates give null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerolake.functions.text import strip_space

FEED_TIME_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-5]?[0-9])$"


def parse_feed_time(text: Column) -> Column:
    """'yyyy-m-d h:m:s' (leading zeros optional) as timestamp_ntz, else null."""
    t = strip_space(F.coalesce(text, F.lit("")))
    numbers = F.regexp_extract_all(t, F.lit("[0-9]+"), 0)
    parts = [F.get(numbers, i).try_cast("int") for i in range(6)]
    built = F.try_make_timestamp_ntz(*parts)
    return F.when(t.rlike(FEED_TIME_PATTERN), built)


def feed_range_text(start: Column, end: Column) -> Column:
    """A request's date range as the feed expects it: dd.MM.yyyy,dd.MM.yyyy."""
    return F.concat(F.date_format(start, "dd.MM.yyyy"), F.lit(","),
                    F.date_format(end, "dd.MM.yyyy"))
