"""Running totals over orders that no single task could hold."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, within: list[str], place: Column, order: list[str],
                  value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` up to and with each row.

    ``order`` is a total order of the rows of each ``within`` group, and
    ``place`` a number in [0, 1) that never falls along it.  Rows are cut into
    about sqrt(n) buckets by their place; bucket sums are added up first, and
    rows only within their bucket.  So neither step holds more than about
    sqrt(n) rows of one group, as far as places are spread evenly.  ``df`` is
    read three times and must return the same rows each time.
    """
    buckets = math.isqrt(df.count()) + 1
    cut = df.withColumn("_bucket", F.floor(place * buckets).cast("long"))
    keys = [*within, "_bucket"]
    before = (cut.groupBy(*keys).agg(F.sum(value).alias("_sum"))
                 .select(*keys, F.coalesce(F.sum("_sum").over(
                     Window.partitionBy(*within).orderBy("_bucket")
                     .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before")))
    inside = F.sum(value).over(Window.partitionBy(*keys).orderBy(*order)
                               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (cut.join(before, keys).withColumn(name, F.col("_before") + inside)
               .drop("_bucket", "_before"))
