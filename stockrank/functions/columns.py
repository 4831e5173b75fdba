"""Native Spark column expressions for the parsing rules of the scoring jobs.

Everything here returns a ``Column`` so that it stays inside whole-stage
codegen; nothing runs in Python per row.
"""
from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lead time in whole weeks: ASCII digits, optional white space, then the
# case-sensitive word "Week" ("8-10 Weeks" -> 10, "1.5 Weeks" -> 5).
LEADTIME_WEEKS_PATTERN = r"([0-9]+)\s*Week"
# JSON paths of the first demand period's index and of the period list.
DEMAND_INDEX_PATH = "$.demand_totals[0].demand_index"
DEMAND_LIST_PATH = "$.demand_totals"
# A calendar month such as 2026-12.
MONTH_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"
# JSON path of the unit price of the first price break.
FIRST_PRICE_PATH = "$.pricing[0].price"
# Whole-number text: optional minus sign and ASCII digits only.
INTEGER_TEXT_PATTERN = r"^-?[0-9]+$"
# Decimal text: optional sign, digits, optional fraction, optional exponent.
DECIMAL_TEXT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# Leading or trailing white space, removed before numbers are parsed.
EDGE_SPACE_PATTERN = r"^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def leadtime_weeks(c="leadtime") -> Column:
    """Integer weeks from lead-time text; NULL when the pattern is absent."""
    return F.regexp_extract(_col(c), LEADTIME_WEEKS_PATTERN, 1).try_cast("bigint")


def trimmed(c) -> Column:
    """Text with leading and trailing white space of any kind removed."""
    return F.regexp_replace(_col(c), EDGE_SPACE_PATTERN, "")


def _json_number(c, path: str) -> Column:
    return trimmed(F.get_json_object(_col(c), path)).try_cast("double")


def demand_index_from_json(c="demand_totals") -> Column:
    """First period's demand index as a double; quoted numeric text counts.

    NULL when the text is NULL, not valid JSON (including truncated text), the
    list is empty, the key is missing or the value is not a number.
    """
    return _json_number(c, DEMAND_INDEX_PATH)


def demand_periods_from_json(c="demand_totals") -> Column:
    """Number of demand periods; NULL when the list is not a readable array."""
    return F.json_array_length(F.get_json_object(_col(c), DEMAND_LIST_PATH)).cast("bigint")


def demand_by_month(c="demand_totals") -> Column:
    """All usable demand periods as a list of ``period`` (YYYY-MM) and ``demand_index``, one for each month.

    Of several for one month the first counts. Periods without a valid month
    or a finite index are left out; text that is not valid JSON has none.
    """
    periods = F.from_json(F.get_json_object(_col(c), DEMAND_LIST_PATH), "array<struct<period:string,demand_index:string>>")
    typed = F.transform(periods, lambda p: F.struct(p["period"].alias("period"), trimmed(p["demand_index"]).try_cast("double").alias("demand_index")))
    usable = F.filter(typed, lambda p: p["period"].rlike(MONTH_PATTERN) & (F.abs(p["demand_index"]) < float("inf")))
    return F.filter(usable, lambda p, i: F.array_position(usable["period"], p["period"]) == i + 1)


def nested_demand_index(c="demand_totals") -> Column:
    """Demand index of the first element of a list of period structs."""
    return F.get(_col(c), 0).getField("demand_index")


def nested_demand_periods(c="demand_totals") -> Column:
    """Number of elements of a list of period structs; NULL for a NULL list."""
    return F.array_size(_col(c)).cast("bigint")


def first_price_from_json(c="pricing") -> Column:
    """Unit price of the first price break, or NULL."""
    return _json_number(c, FIRST_PRICE_PATH)


def strict_integer(c) -> Column:
    """Parse stock text; returns (value, failed) as a struct.

    Trimmed text must be an optional minus sign and digits. NULL or empty
    text gives NULL without failing.
    """
    t = trimmed(c)
    empty = t.isNull() | (t == "")
    ok = t.rlike(INTEGER_TEXT_PATTERN)
    value = F.when(ok, t.try_cast("bigint"))
    failed = ~empty & (~ok | value.isNull())
    return F.struct(F.when(~empty, value).alias("value"), failed.alias("failed"))


def strict_decimal(c) -> Column:
    """Parse MOQ text; returns (value, failed) as a struct.

    Trimmed text must be a decimal number with optional sign, fraction and
    exponent. NULL or empty text gives NULL without failing.
    """
    t = trimmed(c)
    empty = t.isNull() | (t == "")
    ok = t.rlike(DECIMAL_TEXT_PATTERN)
    value = F.when(ok, t.try_cast("double"))
    failed = ~empty & (~ok | value.isNull())
    return F.struct(F.when(~empty, value).alias("value"), failed.alias("failed"))


def flag(cond: Column) -> Column:
    """1 where the condition is true, 0 where it is false or NULL."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def utc_date(c) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_col(c), F.current_timezone()))


def as_date(d) -> dt.date:
    if isinstance(d, dt.datetime):
        return d.date()
    if isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d)[:10])


def utc_day_start(d, minus_days: int = 0) -> dt.datetime:
    """Midnight UTC of ``d - minus_days`` as an aware datetime.

    Comparing a timestamp column with this literal keeps the filter
    pushable to the Parquet scan, unlike a filter on a derived date.
    """
    day = as_date(d) - dt.timedelta(days=minus_days)
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def as_instant(t) -> dt.datetime:
    """An aware UTC datetime from a datetime, date or ISO text."""
    if isinstance(t, dt.datetime):
        return t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)
    if isinstance(t, dt.date):
        return dt.datetime(t.year, t.month, t.day, tzinfo=dt.timezone.utc)
    v = dt.datetime.fromisoformat(str(t))
    return v if v.tzinfo else v.replace(tzinfo=dt.timezone.utc)
