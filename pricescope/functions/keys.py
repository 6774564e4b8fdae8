"""Keys, days and missing values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# An item key written as text: digits, optionally followed by ".0".
ITEM_KEY_PATTERN = r"^[0-9]+(\.0)?\z"


def item_key(text: Column) -> Column:
    """Integer item id from its text form; null when the text is not one.

    ``'42'`` and ``'42.0'`` both give 42.  Anything else (signs, spaces,
    other decimals, values beyond bigint) gives null.
    """
    digits = F.regexp_extract(text, r"^([0-9]+)", 1)
    return F.when(text.rlike(ITEM_KEY_PATTERN), digits.try_cast("bigint"))


def nan_to_null(value: Column) -> Column:
    """NaN becomes null; every other value, null included, is kept."""
    return F.nanvl(value, F.lit(None).cast("double"))


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def day_lit(value: str | dt.date) -> Column:
    return F.lit(as_date(value))


def ts_before_day_end(ts: Column, day: str | dt.date,
                      ts_type: str = "timestamp_ntz") -> Column:
    """``ts`` falls on or before calendar ``day``.

    Written as ``ts < day + 1`` on the raw timestamp, so Parquet row-group
    statistics can skip later data (the filter reaches ``PushedFilters``).
    """
    bound = (as_date(day) + dt.timedelta(days=1)).isoformat() + " 00:00:00"
    return ts < F.lit(bound).cast(ts_type)


def ts_on_or_after_day(ts: Column, day: str | dt.date,
                       ts_type: str = "timestamp_ntz") -> Column:
    bound = as_date(day).isoformat() + " 00:00:00"
    return ts >= F.lit(bound).cast(ts_type)
