"""Calendar attributes of local dates and times, as Spark column expressions.

Daylight-saving days follow the EU rule by formula: clocks jump forward on the
last Sunday of March and fall back on the last Sunday of October. No time-zone
database is consulted, and local times are never converted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month and weekday names used by every label (Monday is ISO day 1).
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]
WEEKDAY_SHORT = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Meteorological seasons by full month name.
SEASON_BY_MONTH = {
    "December": "Winter", "January": "Winter", "February": "Winter",
    "March": "Spring", "April": "Spring", "May": "Spring",
    "June": "Summer", "July": "Summer", "August": "Summer",
    "September": "Autumn", "October": "Autumn", "November": "Autumn",
}


def _lookup(values: list[str], index: Column) -> Column:
    """1-based lookup into a fixed list of labels."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), index)


def spring_forward_date(d: Column) -> Column:
    """Last Sunday of March of the year of date ``d``."""
    return F.next_day(F.make_date(F.year(d), F.lit(3), F.lit(24)), "Sun")


def autumn_fallback_date(d: Column) -> Column:
    """Last Sunday of October of the year of date ``d``."""
    return F.next_day(F.make_date(F.year(d), F.lit(10), F.lit(24)), "Sun")


def date_key(d: Column) -> Column:
    """yyyymmdd as an integer."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def iso_weekday(d: Column) -> Column:
    """ISO day of week, Monday 1 to Sunday 7."""
    return (F.weekday(d) + 1).cast("int")


def month_name(d: Column) -> Column:
    return _lookup(MONTH_NAMES, F.month(d))


def month_short(d: Column) -> Column:
    return F.substring(month_name(d), 1, 3)


def day_name(d: Column) -> Column:
    return _lookup(WEEKDAY_NAMES, iso_weekday(d))


def day_short(d: Column) -> Column:
    return _lookup(WEEKDAY_SHORT, iso_weekday(d))


def month_short_sorted(d: Column) -> Column:
    """Month abbreviation after (12 - month) spaces, so text order is calendar order."""
    return F.concat(F.repeat(F.lit(" "), 12 - F.month(d)), month_short(d))


def day_short_sorted(d: Column) -> Column:
    """Weekday abbreviation after (7 - ISO weekday) spaces."""
    return F.concat(F.repeat(F.lit(" "), 7 - iso_weekday(d)), day_short(d))


def month_label(d: Column) -> Column:
    """'03 - March'."""
    return F.concat(F.lpad(F.month(d).cast("string"), 2, "0"), F.lit(" - "), month_name(d))


def day_label(d: Column) -> Column:
    """'1 - Mon'."""
    return F.concat(iso_weekday(d).cast("string"), F.lit(" - "), day_short(d))


def season(month_name_col: Column) -> Column:
    """Season of an English full month name; any other text gives null."""
    mapping = F.create_map(*[F.lit(x) for kv in SEASON_BY_MONTH.items() for x in kv])
    return F.try_element_at(mapping, month_name_col)


def date_attributes(d: Column) -> list[Column]:
    """Star-schema date dimension attributes of date ``d`` (full names, no padding)."""
    return [
        date_key(d).alias("date_key"),
        d.alias("date_value"),
        F.year(d).cast("int").alias("year_number"),
        F.quarter(d).cast("int").alias("quarter_number"),
        F.month(d).cast("int").alias("month_number"),
        month_name(d).alias("month_name"),
        month_short(d).alias("month_short"),
        F.dayofmonth(d).cast("int").alias("day_number"),
        F.weekofyear(d).cast("int").alias("iso_week_number"),
        iso_weekday(d).alias("day_of_week_number"),
        day_name(d).alias("day_name"),
        day_short(d).alias("day_short"),
    ]
