"""Cutting lineage before multi-pass operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from pricescope.session import work_path


def materialize(df: DataFrame, name: str = "staged", compression: str = "snappy") -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Operators that read their input several times (exact pooled medians,
    global ranks) would otherwise recompute the whole upstream plan for each
    pass, and could see rows in another order.  The table lies below
    ``spark.checkpoint.dir``, which the cluster shares, so a lost executor
    does not lose it.
    """
    spark = df.sparkSession
    path = work_path(spark, f"{name}-{uuid.uuid4().hex}")
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
