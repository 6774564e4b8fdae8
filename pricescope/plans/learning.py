"""One price model for the whole market, learned from every item's history.

The model is a linear regression of an item's future log price change on how
far its price lies from its own averages.  All it needs of the history are the
sums behind the normal equations, 30 rows of them, which Spark adds up.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricescope.functions.keys import as_date
from pricescope.operators import prices
from pricescope.operators.lineage import materialize
from pricescope.plans.common import Raw
from pricescope.sources.sinks import write_table

CUTOFF = "2025-05-31"
HORIZON = 30
# Averages that a price is compared with, in days back; None is the whole history.
LOOKBACKS = (3, 7, 30, 90, None)
# Days between the origins that the model learns from.
ORIGIN_STEP = 7
RIDGE = 1.0


def price_states(daily: DataFrame) -> DataFrame:
    """(item_id, obs_date, log_price, gaps): distances to the item's trailing averages.

    ``daily`` holds one price above 0 per item and day; the window of an item
    never exceeds its calendar.
    """
    day, log_price = F.unix_date("obs_date"), F.log("price")
    window = Window.partitionBy("item_id").orderBy(day)
    gaps = [F.avg(log_price).over(window.rangeBetween(Window.unboundedPreceding if back is None else 1 - back, 0))
            - log_price for back in LOOKBACKS]
    return daily.select("item_id", "obs_date", log_price.alias("log_price"), F.array(F.lit(1.0), *gaps).alias("gaps"))


def normal_sums(states: DataFrame, cutoff: dt.date, horizon: int) -> DataFrame:
    """Per days ahead: sums of products of the gaps, and of the gaps with the log price change.

    Origins lie ``ORIGIN_STEP`` days apart, counted back from the cutoff.  Each
    price offers itself to the origins that look ahead to it.
    """
    ahead = F.filter(F.sequence(F.lit(1), F.lit(horizon)),
                     lambda h: (F.datediff(F.lit(cutoff), "obs_date") + h) % ORIGIN_STEP == 0)
    later = states.select("item_id", F.col("log_price").alias("later"), "obs_date", F.explode(ahead).alias("ahead"))
    pairs = later.withColumn("obs_date", F.date_sub("obs_date", F.col("ahead"))).join(states, ["item_id", "obs_date"])
    n = len(LOOKBACKS) + 1
    x = [F.col("gaps")[i] for i in range(n)]
    change = F.col("later") - F.col("log_price")
    return pairs.groupBy("ahead").agg(
        F.array(*[F.sum(x[i] * x[j]) for i in range(n) for j in range(n) if j >= i]).alias("xx"),
        F.array(*[F.sum(v * change) for v in x]).alias("xy"))


def fit_weights(sums: list, horizon: int) -> np.ndarray:
    """Weight of each gap for 1 to ``horizon`` days ahead.

    A weight is a smooth function of the days ahead, a sum of three shapes, so
    all horizons are learned together.  Without any sums all weights are 0.
    """
    ahead = np.arange(1, horizon + 1) / horizon
    shapes = np.stack([np.ones(horizon), np.sqrt(ahead), ahead], axis=1)
    n = len(LOOKBACKS) + 1
    left, right = np.eye(3 * n) * RIDGE, np.zeros(3 * n)
    for row in sums:
        own = np.zeros((n, n))
        own[np.triu_indices(n)] = row["xx"]
        own = own + np.triu(own, 1).T
        shape = shapes[row["ahead"] - 1]
        left += np.kron(own, np.outer(shape, shape))
        right += np.kron(row["xy"], shape)
    return shapes @ np.linalg.solve(left, right).reshape(n, 3).T


def forecast_market(pulls: DataFrame, cutoff, horizon: int = HORIZON) -> DataFrame:
    """(item_id, target_date, pred_price) for the ``horizon`` days after ``cutoff``."""
    cutoff = as_date(cutoff)
    daily = prices.daily_prices(pulls, as_of=cutoff).where("price > 0")
    states = materialize(price_states(daily), "states")
    weights = fit_weights(normal_sums(states, cutoff, horizon).collect(), horizon)
    table = F.array(*[F.array(*[F.lit(float(w)) for w in row]) for row in weights])
    latest = states.groupBy("item_id").agg(*[F.max_by(c, "obs_date").alias(c) for c in ("log_price", "gaps")])

    def change(ahead: Column) -> Column:
        own = F.get(table, ahead - 1)
        total = F.lit(0.0)
        for i in range(len(LOOKBACKS) + 1):
            total = total + own[i] * F.col("gaps")[i]
        return total
    days = latest.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("ahead"))
    return days.select("item_id", F.date_add(F.lit(cutoff), F.col("ahead")).alias("target_date"),
                       F.exp(F.col("log_price") + change(F.col("ahead"))).alias("pred_price"))


def learned_forecasts(spark: SparkSession, base_dir: str, cutoff=CUTOFF, horizon: int = HORIZON) -> DataFrame:
    """Every priced item's next days, forecast by one model learned up to ``cutoff``."""
    return forecast_market(Raw(spark, base_dir).pulls, cutoff, horizon)


def learned_forecast_errors(spark: SparkSession, base_dir: str, cutoff=CUTOFF, horizon: int = HORIZON) -> DataFrame:
    """The model's error on the days after ``cutoff``, beside that of no change.

    One row per days ahead: ``n_rows`` with an actual price above 0, and the root
    mean square of the log of forecast over actual price for the model
    (``model_error``) and for the latest price (``naive_error``).
    """
    pulls, cutoff = Raw(spark, base_dir).pulls, as_date(cutoff)
    actual = prices.daily_prices(pulls, since=cutoff + dt.timedelta(days=1)).where("price > 0").select(
        "item_id", F.col("obs_date").alias("target_date"), F.col("price").alias("actual"))
    known = prices.daily_prices(pulls, as_of=cutoff).where("price > 0").groupBy("item_id").agg(
        F.max_by("price", "obs_date").alias("last"))
    scored = forecast_market(pulls, cutoff, horizon).join(actual, ["item_id", "target_date"]).join(known, "item_id")

    def error(pred: str) -> Column:
        miss = F.log(F.col(pred) / F.col("actual"))
        return F.sqrt(F.avg(miss * miss))
    return scored.groupBy(F.datediff("target_date", F.lit(cutoff)).alias("days_ahead")).agg(
        F.count("*").alias("n_rows"), error("pred_price").alias("model_error"), error("last").alias("naive_error"))


def publish_learned_forecasts(spark: SparkSession, base_dir: str, out_path: str, cutoff=CUTOFF,
                              horizon: int = HORIZON) -> None:
    """Write the forecast table, replacing an earlier one."""
    write_table(learned_forecasts(spark, base_dir, cutoff, horizon), out_path)
