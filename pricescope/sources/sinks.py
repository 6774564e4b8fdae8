"""Idempotent table writers.

Every write replaces what it owns: a whole table, or exactly the partitions a
batch touched.  Rerunning a job after a stop therefore leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                fmt: str = "parquet") -> None:
    """Replace the table at ``path`` with ``df``.

    A partition's rows are brought together first, so it gets one file, or a few
    where it is large.
    """
    if partition_by:
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``; others stay untouched.

    ``df`` must not be a lazy read of ``path`` itself: write it elsewhere
    first, because Spark cannot overwrite a path that the same plan reads.
    """
    (df.hint("rebalance", *[F.col(c) for c in partition_by]).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .parquet(path))
