"""The external per-item series-metrics snapshot, cleaned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricescope.functions.keys import item_key, nan_to_null

METRIC_COLUMNS = ["samp_ent_30d", "hurst_30d", "cv_30d", "skewness_30d",
                  "days_in_30d", "lifetime_days"]
_DOUBLES = ["samp_ent_30d", "hurst_30d", "cv_30d", "skewness_30d"]


def clean_metrics(raw: DataFrame) -> DataFrame:
    """Integer item keys, NaN read as null, one row per item_id.

    Rows whose key is not an integer are dropped.  An item_id given by two
    rows is dropped entirely: neither row is trusted.
    """
    rows = raw.select(
        item_key(F.col("item_ref")).alias("item_id"),
        *[nan_to_null(F.col(c)).alias(c) for c in _DOUBLES],
        "days_in_30d", "lifetime_days").where(F.col("item_id").isNotNull())
    one = rows.groupBy("item_id").agg(
        F.count("*").alias("n"), F.first(F.struct(*METRIC_COLUMNS)).alias("m"))
    return one.where(F.col("n") == 1).select("item_id", "m.*")
