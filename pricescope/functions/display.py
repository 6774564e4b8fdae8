"""Display text for reports.

Rounding is half away from zero on the shortest decimal text of the double
(1.005 -> 1.01): the double is rendered as text, read back as an exact
decimal, and rounded there, all with built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "N/A"


def _decimal(value: Column) -> Column:
    return value.cast("string").try_cast("decimal(38,20)")


def fixed(value: Column, places: int) -> Column:
    """Absolute value rounded half away from zero, as plain text."""
    return F.round(F.abs(_decimal(value)), places).cast("string")


def money(value: Column) -> Column:
    """'$1,234.50', '-$1,234.50' or 'N/A'."""
    rounded = F.round(F.abs(_decimal(value)), 2)
    text = F.concat(F.when(value < 0, "-").otherwise(""), F.lit("$"),
                    F.format_number(rounded, 2))
    return F.when(value.isNull(), MISSING).otherwise(text)


def percent(ratio_value: Column) -> Column:
    """Ratio shown x100 with two decimals: '+12.34%', '-5.00%' or 'N/A'."""
    pct = ratio_value * 100
    text = F.concat(F.when(ratio_value >= 0, "+").otherwise("-"), fixed(pct, 2), F.lit("%"))
    return F.when(ratio_value.isNull(), MISSING).otherwise(text)


def percent_of(ratio_value: Column, places: int) -> Column:
    """A ratio's size as percent, rounded from the ratio's own text: '3.2%'."""
    return F.concat(F.round(F.abs(_decimal(ratio_value)) * 100, places).cast("string"), F.lit("%"))


def decimals(value: Column, places: int) -> Column:
    """Plain number with ``places`` decimals, or 'N/A'."""
    text = F.concat(F.when(value < 0, "-").otherwise(""), fixed(value, places))
    return F.when(value.isNull(), MISSING).otherwise(text)


def direction(change: Column) -> Column:
    """'up' for a change of at least 0, 'down' below, null when unknown."""
    return F.when(change >= 0, "up").when(change < 0, "down")


# Date text styles: short day, medium date and long date.
DATE_STYLES = {"short": "MM/dd", "medium": "MMM dd, yyyy", "long": "MMMM dd, yyyy"}


def date_text(day: Column, style: str = "medium") -> Column:
    """'03/05', 'Mar 05, 2024' or 'March 05, 2024'."""
    return F.date_format(day, DATE_STYLES[style])
