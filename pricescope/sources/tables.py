"""Declared-schema scans of the raw tables.

Each raw table is one Parquet dataset ``<base_dir>/<name>.parquet`` (a file or
a folder of part files).  Reading with a declared schema keeps column pruning
and filter pushdown intact and fails fast when a producer changes a type.
"""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricescope import schemas
from pricescope.functions.keys import item_key
from pricescope.functions.text import clean_text


def table_path(base_dir: str, name: str) -> str:
    return posixpath.join(base_dir.rstrip("/"), f"{name}.parquet")


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one raw table with its declared schema."""
    return spark.read.schema(schemas.RAW[name]).parquet(table_path(base_dir, name))


def read_optional(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan a table that may be absent; an absent table reads as empty.

    Only a missing path becomes empty.  Any other failure (bad schema,
    unreadable file) propagates, so real problems are not hidden.
    """
    schema = schemas.RAW[name]
    try:
        return read_raw(spark, base_dir, name)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


UNREADABLE = "_unreadable"


def _csv_rows(spark: SparkSession, path: str) -> DataFrame:
    """All fields as text under their header names, and the line itself where its
    number of fields is wrong.

    A quoted field may hold commas, doubled quotes and line breaks.
    """
    reader = spark.read.options(header=True, multiLine=True, quote='"', escape='"', encoding="UTF-8")
    names = reader.csv(path).columns
    text = T.StructType([T.StructField(n, T.StringType()) for n in [*names, UNREADABLE]])
    return reader.schema(text).options(mode="PERMISSIVE", columnNameOfCorruptRecord=UNREADABLE).csv(path)


def _csv_field(rows: DataFrame, field: T.StructField) -> Column:
    """One catalog column from its text; null if the export lacks it or it can't be cast."""
    if field.name not in rows.columns:
        return F.lit(None).cast(field.dataType)
    text = F.col(field.name)
    if field.name == "item_id":
        return item_key(text)
    return clean_text(text) if field.dataType == T.StringType() else F.trim(text).try_cast(field.dataType)


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """The catalog spreadsheet exported as CSV with a header line.

    Columns are found by their names, so their order and further ones don't
    matter.  Empty and ``NA`` fields are missing.  An item id is digits, perhaps
    followed by ``.0``, and anything else is missing.  The result has the
    ``card_catalog`` schema and feeds ``operators.catalog.clean_catalog``; lines
    that can't be read are left to ``unreadable_catalog_lines``.
    """
    rows = _csv_rows(spark, path)
    return rows.where(F.col(UNREADABLE).isNull()).select(
        *[_csv_field(rows, f).alias(f.name) for f in schemas.CARD_CATALOG.fields])


def unreadable_catalog_lines(spark: SparkSession, path: str) -> DataFrame:
    """(reason, row_no, item_id, line) of the export's lines that give no card.

    ``line`` is the text of a line with too few or too many fields
    (``wrong_fields``); other lines lack a valid item id (``no_item_id``) and
    come with the id as written.
    """
    rows = _csv_rows(spark, path)
    fields = {f.name: _csv_field(rows, f) for f in schemas.CARD_CATALOG.fields}
    wrong = F.col(UNREADABLE).isNotNull()
    written = F.col("item_id") if "item_id" in rows.columns else F.lit(None).cast("string")
    return rows.select(F.when(wrong, "wrong_fields").when(fields["item_id"].isNull(), "no_item_id").alias("reason"),
                       fields["row_no"].alias("row_no"), written.alias("item_id"), F.col(UNREADABLE).alias("line")
                       ).where("reason is not null")
