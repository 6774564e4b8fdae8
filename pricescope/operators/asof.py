"""As-of matches between forecast points and daily prices.

Spark has no as-of join in the DataFrame API and a plain inequality join is
quadratic per item.  Both matches here are equi-joins or per-item windows
over *daily* rows, where an item holds at most one row per calendar day, so
no task ever sees more than one item's calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricescope.operators.forecasts import dealt


def prior_price(probes: DataFrame, daily: DataFrame, probe_day: str,
                keys: list[str], parts: int | None = None) -> DataFrame:
    """For each probe, the latest daily row strictly before its ``probe_day``.

    ``probes`` has ``item_id``, ``probe_day`` and the ``keys`` identifying a
    probe; ``daily`` has ``item_id, obs_date, price``.  Probes and daily rows
    are stacked and ordered per item by day, probes first on a tie, so the
    last daily row seen before a probe is strictly earlier.  Adds
    ``anchor_date`` and ``anchor_price`` (both null when nothing precedes).
    ``parts`` sets the number of partitions (``forecasts.dealt``).
    """
    p = probes.select(
        "item_id", F.col(probe_day).alias("_day"), F.lit(0).alias("_kind"),
        F.struct(*keys, probe_day).alias("_probe"),
        F.lit(None).cast("struct<obs_date:date,price:double>").alias("_obs"))
    d = daily.select(
        "item_id", F.col("obs_date").alias("_day"), F.lit(1).alias("_kind"),
        F.lit(None).cast(p.schema["_probe"].dataType).alias("_probe"),
        F.struct("obs_date", "price").alias("_obs"))
    w = (Window.partitionBy("item_id").orderBy("_day", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    seen = dealt(p.unionByName(d), parts, "item_id").withColumn("_prior", F.last("_obs", ignorenulls=True).over(w))
    return (seen.where(F.col("_kind") == 0)
                .select("item_id", "_probe.*",
                        F.col("_prior.obs_date").alias("anchor_date"),
                        F.col("_prior.price").alias("anchor_price")))


def nearest_price(points: DataFrame, daily: DataFrame, keys: list[str],
                  tolerance: int = 2) -> DataFrame:
    """For each point, the daily row nearest its ``target_date`` within
    ``tolerance`` days either side; the earlier day wins a tie.

    Each daily row is offered to the ``2 * tolerance + 1`` target days it can
    serve, which turns the range match into an equi-join on
    (item_id, target_date).  The pick then groups by the point key, which
    contains the join key, so it needs no further shuffle.  Adds
    ``matched_date``, ``actual_price`` and ``distance_days`` (null when no
    day is within reach).  A daily row with a null price is still a match.
    """
    offers = daily.select(
        "item_id", "obs_date", "price",
        F.explode(F.sequence(F.lit(-tolerance), F.lit(tolerance))).alias("k"))
    # Preference code: nearer first, then earlier (0, -1, +1, -2, +2, ...),
    # a plain integer so the pick is a hash aggregate.
    code = 2 * F.abs("k") + F.when(F.col("k") > 0, 1).otherwise(0)
    offers = offers.select(
        "item_id", F.date_sub("obs_date", F.col("k")).alias("target_date"),
        code.alias("code"), F.col("price").alias("offer_price"))
    group = list(dict.fromkeys(keys + ["item_id", "target_date"]))
    others = [c for c in points.columns if c not in group]
    joined = points.join(offers, ["item_id", "target_date"], "left")
    best = joined.groupBy(*group).agg(
        F.min("code").alias("code"), F.min_by("offer_price", "code").alias("actual_price"),
        *[F.first(c).alias(c) for c in others])
    far = F.floor(F.col("code") / 2).cast("int")
    distance = F.when(F.col("code") % 2 == 1, far).otherwise(-far)
    return best.select(*group, *others,
                       F.date_add("target_date", distance).alias("matched_date"),
                       "actual_price", distance.alias("distance_days"))
