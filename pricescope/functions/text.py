"""Catalog text: cleaning, display labels, folder slugs and asset paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that the catalog export uses for "no value" after trimming.
MISSING_TEXT = ["", "NA"]

# Root folder of the card images.
IMAGE_ROOT = "card_photos"


def clean_text(value: Column) -> Column:
    """Trimmed text; empty text and the literal 'NA' become null."""
    trimmed = F.trim(value)
    return F.when(~trimmed.isin(*MISSING_TEXT), trimmed)


def label(name: Column, version: Column, rarity: Column) -> Column:
    """``name - version - rarity``; a missing part is empty text, so both
    separators always stay and a label is never null."""
    name, version, rarity = (F.coalesce(c, F.lit("")) for c in (name, version, rarity))
    return F.concat(name, F.lit(" - "), version, F.lit(" - "), rarity)


def slug(set_name: Column) -> Column:
    """Folder name of a set: every space and apostrophe becomes '_'."""
    return F.translate(set_name, " '", "__")


def image_path(slug_col: Column, catalog_id: Column) -> Column:
    return F.concat(F.lit(IMAGE_ROOT + "/"), slug_col, F.lit("/"), catalog_id,
                    F.lit(".avif"))


def contains_text(haystack: Column, needle: str) -> Column:
    """Case-insensitive literal substring test; empty ``needle`` matches all.

    Both sides are lower-cased by the same Spark function, and ``contains``
    compares literally, so ``%``, ``_``, ``.`` and quotes only match
    themselves.
    """
    if needle == "":
        return F.lit(True)
    return F.lower(haystack).contains(F.lower(F.lit(needle)))
