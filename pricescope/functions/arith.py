"""Null-safe arithmetic: a zero or missing denominator yields null, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: Column, den: Column) -> Column:
    """``num / den``; null when ``den`` is null or 0."""
    return F.try_divide(num, den)


def change_ratio(new: Column, old: Column) -> Column:
    """Relative change ``(new - old) / old``; null when ``old`` is null or 0."""
    return F.try_divide(new - old, old)


def ape(pred: Column, actual: Column) -> Column:
    """Absolute percentage error as a fraction; null for a null or 0 actual."""
    return F.try_divide(F.abs(pred - actual), actual)


def sign(value: Column) -> Column:
    """-1, 0 or +1 (null for null)."""
    return F.signum(value).cast("int")
