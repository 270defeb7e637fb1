"""Row fingerprints of staged measurements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_local_time(ts: Column) -> Column:
    """A timestamp_ntz as yyyy-MM-ddTHH:mm:ss, with .ffffff only when non-zero."""
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.date_format(ts, "SSSSSS")
    return F.when(micros == "000000", base).otherwise(F.concat(base, F.lit("."), micros))


def row_hash(source_type: Column, station_id: Column, observed_at: Column,
             indicator_code: Column, occurrence: Column, raw_value: Column) -> Column:
    """Lower-case hex SHA-1 of 'type|station|time|code|occurrence|raw value'.

    The raw value text is hashed as received, so '0,5' and '0.5' differ.
    """
    text = F.concat_ws("|", source_type, station_id.cast("string"), iso_local_time(observed_at),
                       indicator_code, occurrence.cast("string"),
                       F.coalesce(raw_value, F.lit("")))
    return F.sha1(text.cast("binary"))
