"""Top-k selections.

Global top-k uses ``orderBy(...).limit(k)``, which Spark runs as
``TakeOrderedAndProject``: each task keeps its own k best rows and only those
reach the final merge, so the cost does not depend on how the data is keyed.
Top-1 per group is a ``min(struct(score, tie, payload))`` aggregate, which also
reduces map-side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricescope.operators.lineage import materialize


@dataclass(frozen=True)
class Category:
    name: str
    measure: str
    descending: bool

    def score(self) -> Column:
        """Smaller is better."""
        return -F.col(self.measure) if self.descending else F.col(self.measure)


MOVER_CATEGORIES = (
    Category("Top % Gainer", "change_pct", True),
    Category("Top % Loser", "change_pct", False),
    Category("Top $ Gainer", "change_usd", True),
    Category("Top $ Loser", "change_usd", False),
)


def top_k_by_category(df: DataFrame, categories, k: int,
                      tie: str = "item_id") -> DataFrame:
    """Rows ranked 1..k per category; null measures are never chosen.

    Adds ``category`` and ``rank``; ties go to the smaller ``tie`` value.
    """
    parts = []
    for cat in categories:
        part = (df.where(F.col(cat.measure).isNotNull())
                  .withColumn("_score", cat.score())
                  .orderBy("_score", tie).limit(k)
                  .withColumn("category", F.lit(cat.name)))
        parts.append(part)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    w = Window.partitionBy("category").orderBy("_score", tie)
    return out.withColumn("rank", F.row_number().over(w)).drop("_score")


def top_1_per_group(df: DataFrame, group: list[str], categories,
                    payload: list[str], tie: str = "item_id") -> DataFrame:
    """Best row per (group, category); one aggregate for all categories."""
    aggs = []
    for i, cat in enumerate(categories):
        best = F.struct(cat.score().alias("s"), F.col(tie).alias("t"),
                        *[F.col(c) for c in payload])
        aggs.append(F.min(F.when(F.col(cat.measure).isNotNull(), best)).alias(f"c{i}"))
    wide = df.groupBy(*group).agg(*aggs)
    picks = F.explode(F.array(*[
        F.struct(F.lit(cat.name).alias("category"), F.col(f"c{i}").alias("best"))
        for i, cat in enumerate(categories)])).alias("p")
    return (wide.select(*group, picks)
                .where(F.col("p.best").isNotNull())
                .select(*group, F.col("p.category").alias("category"),
                        *[F.col(f"p.best.{c}").alias(c) for c in payload]))


def global_rank(df: DataFrame, order: list[Column], within: list[str] | None = None,
                name: str = "rank") -> DataFrame:
    """1-based position of each row in ``order`` (per ``within`` group).

    An unpartitioned ``row_number`` window moves every row to one task.
    Instead the rows are range-partitioned on the order (Spark samples the
    boundaries, so a large group spans many tasks), numbered inside each
    range, and shifted by the row count of all earlier ranges.  ``order``
    must be a total order (end it with a unique key).
    """
    within = within or []
    keys = [F.col(c).asc() for c in within] + list(order)
    # Range boundaries are sampled anew on every run, so the ranges are stored
    # once: their sizes and the rows' places must come from the same cut.
    ranged = materialize(df.repartitionByRange(*keys)
                           .withColumn("_pid", F.spark_partition_id()), "ranges")
    local = F.row_number().over(Window.partitionBy("_pid", *within).orderBy(*order))
    ranged = ranged.withColumn("_local", local)
    sizes = ranged.groupBy("_pid", *within).agg(F.count("*").alias("_n"))
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(
        Window.partitionBy(*within).orderBy("_pid")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (ranged.join(offsets.select("_pid", *within, "_offset"), ["_pid", *within])
                  .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
                  .drop("_pid", "_local", "_offset"))


def first_match(df: DataFrame, column: str, value, tie: str = "item_id") -> DataFrame:
    """The first row (smallest ``tie``) whose ``column`` equals ``value``."""
    return df.where(F.col(column) == F.lit(value)).orderBy(tie).limit(1)


def order_series(df: DataFrame, keys=("item_id", "model", "run_id", "day")) -> DataFrame:
    """Final output in series order (item, run, day); use only on results."""
    present = [k for k in keys if k in df.columns]
    return df.orderBy(*[F.asc_nulls_first(k) for k in present])
