"""Column expressions shared by the operators.

Everything here builds native Spark expressions, so that the work stays inside
whole-stage code generation and never crosses into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .vocab import CALM, UNICODE_MINUS, UNKNOWN, WIND_UNIT

# White space as str.split() sees it: ASCII, no-break and other Unicode spaces.
WS_CHARS = "\\s\\x1c-\\x1f\\u0085\\u00a0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
WS = f"[{WS_CHARS}]"
NON_WS = f"[^{WS_CHARS}]"
YMD_PATTERN = "^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\\z"


def parse_ymd(c: Column | str) -> Column:
    """Year-month-day text with a four-digit year and one- or two-digit month
    and day, such as 2014-01-5; anything else, or an impossible date, is null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(YMD_PATTERN), c.try_cast("date"))


def parse_month_label(c: Column | str) -> Column:
    """First day of the month written as MM.YYYY (one- or two-digit month)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike("^[0-9]{1,2}\\.[0-9]{4}$"),
                  F.try_to_date(F.concat(F.lit("1."), c), "d.M.yyyy"))


def strip_ws(c: Column) -> Column:
    return F.regexp_replace(c, f"^{WS}+|{WS}+$", "")


# Every white-space character once, to be turned into a plain space.
_SPACES = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def spaced(c: Column) -> Column:
    """The text with plain spaces for all white space and none at its ends, so that
    plain text functions find its tokens; a pattern search takes ten times as long."""
    return F.trim(F.translate(c, _SPACES, " " * len(_SPACES)))


def first_token(c: Column) -> Column:
    """First white-space-separated token, or the empty string."""
    return F.substring_index(spaced(F.coalesce(c, F.lit(""))), " ", 1)


def last_token(c: Column) -> Column:
    """Last white-space-separated token, or the empty string."""
    return F.substring_index(spaced(F.coalesce(c, F.lit(""))), " ", -1)


def plain_number(c: Column) -> Column:
    """The number that a text spells in digits; null for any other text, such
    as ``5d`` or ``NaN``, which a cast would take."""
    # The text is named once: Spark would work out a longer expression again for each mention.
    return F.regexp_extract(c, r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z", 0).try_cast("double")


def parse_temperature(c: Column | str, missing: float | None = 0.0) -> Column:
    """RAW temperature text to °C: '+' dropped, U+2212 read as '-'; text that
    is not a number, such as the word for unknown, gives ``missing``."""
    c = F.col(c) if isinstance(c, str) else c
    text = F.replace(F.replace(c, F.lit("+"), F.lit("")), F.lit(UNICODE_MINUS), F.lit("-"))
    if missing is not None:
        text = F.replace(text, F.lit(UNKNOWN), F.lit("0"))
    return F.coalesce(plain_number(text), F.lit(missing).cast("double"))


def parse_pressure(c: Column | str, missing: float | None = 0.0) -> Column:
    """RAW pressure text to a number; anything unparsable gives ``missing``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(plain_number(c), F.lit(missing).cast("double"))


def parse_wind_speed(c: Column | str, missing: float | None = 0.0) -> Column:
    """Speed in m/s from RAW wind text such as 'СЗ 3м/с': the last token
    without the unit when the text holds the unit, 0 for a calm, else ``missing``."""
    c = F.col(c) if isinstance(c, str) else c
    value = plain_number(F.replace(last_token(c), F.lit(WIND_UNIT), F.lit("")))
    return F.coalesce(F.when(c.contains(WIND_UNIT), value).when(spaced(c) == CALM, F.lit(0.0)),
                      F.lit(missing).cast("double"))


def flag(c: Column, value: str) -> Column:
    """1 when the text equals value exactly, else 0 (null included)."""
    return F.coalesce((c == F.lit(value)).cast("int"), F.lit(0))


def exact_avg(c: Column | str) -> Column:
    """Mean summed exactly in decimal, then rounded once to a double.

    A double sum depends on the order of the rows, so on partitioning; a mean
    that is later rounded to two places could then flip at a tie. An exact sum
    gives the same double whatever the plan. Where a value or the sum is too
    large for the decimal, the mean is that of the doubles.
    """
    c = F.col(c) if isinstance(c, str) else c
    exact = c.try_cast("decimal(38,18)")
    return F.coalesce(F.when(F.count(exact) == F.count(c), F.try_avg(exact).cast("double")), F.avg(c))


def exact_sum(name: str) -> Column:
    """Sum of a column of readings as an exact decimal, whatever the order of the
    rows; 0 without any.

    Readings of up to three decimal places are added as whole thousandths, which takes
    a small part of the time. For values below a million."""
    thousandths = F.rint(F.col(name) * 1000)
    whole = F.sum(F.when(thousandths / 1000 == F.col(name), thousandths.cast("long"))).cast("decimal(38,18)") / 1000
    rest = F.expr(f"sum(CAST({name} AS decimal(38,18))) FILTER (WHERE rint({name} * 1000) / 1000 != {name})")
    return (F.coalesce(whole, F.lit(0)) + F.coalesce(rest, F.lit(0))).cast("decimal(38,18)")


def round2(c: Column) -> Column:
    """Round to two decimals, halves to even on the binary double."""
    return F.rint(c * 100) / 100


def fahrenheit(c: Column) -> Column:
    return c * 9 / 5 + 32


def month_key(date_col: Column) -> Column:
    return F.date_format(date_col, "yyyy-MM")
