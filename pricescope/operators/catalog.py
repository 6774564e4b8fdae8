"""Catalog cleaning: one row per market item with display label and asset path.

The raw catalog is a spreadsheet export.  A listing id may repeat with other
details and one market item may have two listings; the earliest row of the
export wins in both cases.  Both dedups are ``min(struct(row_no, ...))``
aggregates, which combine map-side, instead of windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricescope.functions import text

TEXT_COLUMNS = ["catalog_id", "name", "version", "rarity", "set_name"]
CLEAN_COLUMNS = ["item_id", "catalog_id", "name", "version", "rarity",
                 "set_name", "label", "slug", "image_path"]


def trimmed_catalog(raw: DataFrame) -> DataFrame:
    """Raw rows with every text field trimmed and 'NA' / '' read as null."""
    return raw.select(
        "row_no", "item_id",
        *[text.clean_text(F.col(c)).alias(c) for c in TEXT_COLUMNS])


def _first_per(df: DataFrame, key: str) -> DataFrame:
    cols = [c for c in df.columns if c != "row_no"]
    first = F.min(F.struct("row_no", *cols)).alias("first")
    return df.groupBy(key).agg(first).select("first.*")


def survivors(raw: DataFrame) -> DataFrame:
    """Rows that survive both dedups (columns of ``trimmed_catalog``)."""
    rows = trimmed_catalog(raw).where(F.col("item_id").isNotNull())
    per_listing = _first_per(rows, "catalog_id")
    return _first_per(per_listing, "item_id")


def clean_catalog(raw: DataFrame) -> DataFrame:
    """One row per item_id with label, slug and image path."""
    slug = text.slug(F.col("set_name"))
    return survivors(raw).select(
        "item_id", "catalog_id", "name", "version", "rarity", "set_name",
        text.label(F.col("name"), F.col("version"), F.col("rarity")).alias("label"),
        slug.alias("slug"),
        text.image_path(slug, F.col("catalog_id")).alias("image_path"))


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Raw rows the clean catalog drops, with the first reason that applies.

    Reasons, in order: ``null_item_id``; ``duplicate_catalog_id`` (an earlier
    row with an item id has the same listing id); ``duplicate_item_id`` (an
    earlier surviving listing has the same item id).  Clean rows plus these
    rows are all raw rows, each once.
    """
    rows = trimmed_catalog(raw).select("row_no", "catalog_id", "item_id")
    keyed = rows.where(F.col("item_id").isNotNull())
    first_listing = keyed.groupBy(F.col("catalog_id").alias("_id")).agg(
        F.min("row_no").alias("keep_row"))
    # Listings without an id are one listing, as in the clean catalog.
    listings = keyed.join(first_listing, F.col("catalog_id").eqNullSafe(F.col("_id"))).drop("_id")
    dup_listing = listings.where(F.col("row_no") != F.col("keep_row")).select(
        "row_no", "catalog_id", "item_id", F.lit("duplicate_catalog_id").alias("reason"))
    kept = listings.where(F.col("row_no") == F.col("keep_row")).drop("keep_row")
    first_item = kept.groupBy("item_id").agg(F.min("row_no").alias("keep_row"))
    dup_item = kept.join(first_item, "item_id").where(
        F.col("row_no") != F.col("keep_row")).select(
        "row_no", "catalog_id", "item_id", F.lit("duplicate_item_id").alias("reason"))
    null_item = rows.where(F.col("item_id").isNull()).select(
        "row_no", "catalog_id", "item_id", F.lit("null_item_id").alias("reason"))
    return null_item.unionByName(dup_listing).unionByName(dup_item)
