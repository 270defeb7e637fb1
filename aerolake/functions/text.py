"""Text cleaning: white space, HTML in catalog names, and stable indicator codes.

Spark has no HTML-entity decoder and no Unicode NFKD normalization, so those
two steps run as small Arrow-batched pandas UDFs over the standard library;
they only ever see catalog texts, never measurement rows. Everything else is
built-in column expressions.
"""

from __future__ import annotations

import sys

import html
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Executors run this module's functions; ship them with the task so that
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Unicode-aware white space at either end, as Python's str.strip() removes it.
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# Codes that all mean air temperature.
TEMPERATURE_ALIASES = ["temp10", "temp_10", "temperature_at_10_m"]


def strip_space(c: Column) -> Column:
    """Trim Unicode white space at both ends (Spark's trim removes only spaces)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


@pandas_udf(StringType())
def _unescape_html(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else html.unescape(v))


@pandas_udf(StringType())
def _nfkd(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFKD", v))


def strip_html(c: Column) -> Column:
    """Drop tags, then stray angle brackets, then decode entities, then trim.

    Null or empty text gives ''.
    """
    no_tags = F.regexp_replace(F.regexp_replace(F.coalesce(c, F.lit("")), "<[^>]*>", ""),
                               "[<>]", "")
    decoded = F.when(no_tags.contains("&"), _unescape_html(no_tags)).otherwise(no_tags)
    return strip_space(decoded)


def indicator_code(c: Column) -> Column:
    """Stable ASCII code of an indicator formula or name.

    NFKD, drop non-ASCII, '%' -> 'pct', '.' -> '_', other non-alphanumeric
    runs -> '_', trim '_', lower-case; empty -> 'unknown_indicator', a leading
    digit gets 'i_', and the temperature aliases become 'temp'.
    """
    ascii_only = F.regexp_replace(_nfkd(c), r"[^\x00-\x7F]", "")
    code = F.replace(F.replace(ascii_only, F.lit("%"), F.lit("pct")), F.lit("."), F.lit("_"))
    code = F.regexp_replace(code, "[^A-Za-z0-9]+", "_")
    code = F.lower(F.regexp_replace(code, "^_+|_+$", ""))
    return (F.when(code == "", F.lit("unknown_indicator"))
            .when(code.rlike("^[0-9]"), F.concat(F.lit("i_"), code))
            .when(code.isin(TEMPERATURE_ALIASES), F.lit("temp"))
            .otherwise(code))
