"""Text conventions that the corpus operators share.

White space is the six ASCII characters space, tab, line feed, vertical tab,
form feed and carriage return; a word is a maximal run of anything else.  A
null text counts as an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def filled(text: Column | str) -> Column:
    """The text, or an empty one for null."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def single_spaced(text: Column | str) -> Column:
    """Every run of white space replaced by one space (ends are not trimmed)."""
    return F.regexp_replace(filled(text), SPACES, " ")


def word_count(text: Column | str) -> Column:
    return F.regexp_count(filled(text), F.lit(WORD)).cast("long")
