"""Numbers as the feed writes them, and numbers as text.

Feed values come as JSON numbers or as text with local conventions: comma
decimals, thousands grouped by spaces (including U+00A0 and U+202F), quotes,
and null tokens. Parsing is a regex guard plus ``try_cast`` so that
unparsable text is flagged instead of silently becoming null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerolake.functions.text import strip_space

# Value texts that mean "no reading" (compared exactly, case-sensitive).
NULL_TOKENS = ["", "-", "NA", "N/A", "null", "NULL"]

_DIGITS = r"[0-9](?:_?[0-9])*"
DECIMAL_PATTERN = (rf"^[+-]?(?:(?:{_DIGITS})?\.{_DIGITS}|{_DIGITS}\.?)(?:[eE][+-]?{_DIGITS})?$")
SPECIAL_PATTERN = r"(?i)^[+-]?(?:nan|inf|infinity)$"
INTEGER_TEXT_PATTERN = r"(?U)^\s*[+-]?[0-9]+\s*$"


def raw_value_text(value_text: Column) -> Column:
    """The value text as hashed and parsed: '' for null, trimmed of white space."""
    return strip_space(F.coalesce(value_text, F.lit("")))


def parse_localized_number(raw: Column) -> tuple[Column, Column]:
    """(value, is_invalid) of a trimmed value text."""
    unquoted = F.regexp_replace(raw, '^"+|"+$', "")
    is_null_token = unquoted.isin(NULL_TOKENS)
    cleaned = F.replace(F.translate(unquoted, " \u00a0\u202f", ""), F.lit(","), F.lit("."))
    valid = cleaned.rlike(DECIMAL_PATTERN) | cleaned.rlike(SPECIAL_PATTERN)
    parsed = F.replace(cleaned, F.lit("_"), F.lit("")).try_cast("double")
    value = F.when(~is_null_token & valid, parsed)
    return value, ~is_null_token & ~valid


def python_float_text(d: Column, java_text: Column | None = None) -> Column:
    """A double printed the way Python's ``repr(float)`` prints it.

    Spark prints doubles like Java: fixed notation from 1e-3 up to 1e7,
    otherwise 'd.dddE[-]n'. Python uses fixed notation from 1e-4 up to 1e16,
    otherwise 'd.ddde[+-]XX'. The digits agree; only the layout is rewritten.
    """
    s = d.cast("string")
    sci = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(s, sci, 1)
    lead = F.regexp_extract(s, sci, 2)
    frac_raw = F.regexp_extract(s, sci, 3)
    exp = F.regexp_extract(s, sci, 4).try_cast("int")
    frac = F.when(frac_raw == "0", F.lit("")).otherwise(frac_raw)
    digits = F.concat(lead, frac)
    nd = F.length(digits)
    one = F.lit(1)
    fixed_big = F.when(nd <= exp + 1,
                       F.concat(digits, F.repeat(F.lit("0"), exp + 1 - nd), F.lit(".0"))
                       ).otherwise(F.concat(F.substr(digits, one, exp + 1), F.lit("."),
                                            F.substr(digits, exp + 2, nd)))
    fixed_small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    scientific = F.concat(lead, F.when(frac == "", F.lit("")).otherwise(F.concat(F.lit("."), frac)),
                          F.lit("e"), F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
                          F.lpad(F.abs(exp).cast("string"), 2, "0"))
    python_layout = F.concat(sign, F.when((exp >= 0) & (exp < 16), fixed_big)
                             .when((exp < 0) & (exp >= -4), fixed_small)
                             .otherwise(scientific))
    return (F.when(d.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(d), F.lit("nan"))
            .when(d == float("inf"), F.lit("inf"))
            .when(d == float("-inf"), F.lit("-inf"))
            .when(s.rlike(sci), python_layout)
            .otherwise(s))
