"""Baseline forecasters evaluated from each run date (rolling origin).

For every registered run and every item with a price on or before the run
date, three models predict run_date + 1 .. run_date + horizon:

* ``persistence``   – the latest non-null daily price;
* ``trailing_mean`` – mean of the non-null prices in (run_date - 7, run_date],
  with their min and max as the band;
* ``drift``         – the line through the first and the latest price.

Matching runs to prices is an as-of problem.  The run register is one row
per run (a weekly cadence), so it travels as one small sorted array; each
daily row is offered to the runs inside its validity interval
``[obs_date, next obs_date)``, which yields exactly one (item, run) row per
pair without any pairwise join.  Only prices up to a run date reach that
run's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricescope.operators.forecasts import run_dates

TRAILING_DAYS = 7
MODELS = ("persistence", "trailing_mean", "drift")


def _run_array(runs: DataFrame) -> DataFrame:
    """One row: all runs as a sorted array of (run_date, run_id).

    It is joined to daily rows by broadcast; its size is the number of
    registered runs (one per week), not the data volume.
    """
    return run_dates(runs).where(F.col("run_date").isNotNull()).agg(
        F.sort_array(F.collect_list(F.struct("run_date", "run_id"))).alias("runs"))


def run_states(daily: DataFrame, runs: DataFrame) -> DataFrame:
    """Per (item_id, run_id): run_date, latest and first non-null prices."""
    seen = daily.where(F.col("price").isNotNull())
    w = Window.partitionBy("item_id").orderBy("obs_date")
    series = seen.select(
        "item_id", "obs_date", "price",
        F.lead("obs_date").over(w).alias("next_day"),
        F.first("obs_date").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("first_day"),
        F.first("price").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("first_price"))
    offered = series.crossJoin(F.broadcast(_run_array(runs))).select(
        "*", F.explode(F.filter(
            "runs", lambda r: (r["run_date"] >= F.col("obs_date"))
            & (F.col("next_day").isNull() | (r["run_date"] < F.col("next_day"))))).alias("run"))
    return offered.select(
        "item_id", F.col("run.run_id").alias("run_id"), F.col("run.run_date").alias("run_date"),
        F.col("obs_date").alias("last_day"), F.col("price").alias("last_price"),
        "first_day", "first_price")


def run_calendar(runs: DataFrame, first: int, last: int, day: str) -> DataFrame:
    """(run_id, run_date, ``day``) for every day from run_date + ``first``
    to run_date + ``last``.

    Its size is runs x (last - first + 1), independent of the data volume,
    so it is broadcast and matched to daily rows by an equi-join on the day.
    """
    return run_dates(runs).where(F.col("run_date").isNotNull()).select(
        "run_id", "run_date", F.explode(F.sequence(
            F.date_add("run_date", first), F.date_add("run_date", last))).alias(day))


def trailing_stats(daily: DataFrame, runs: DataFrame) -> DataFrame:
    """Per (item_id, run_id): mean, min and max of non-null prices in the
    ``TRAILING_DAYS`` days ending on the run date."""
    seen = daily.where(F.col("price").isNotNull())
    days = F.broadcast(run_calendar(runs, 1 - TRAILING_DAYS, 0, "obs_date"))
    return seen.join(days, "obs_date").groupBy("item_id", "run_id").agg(
        F.avg("price").alias("mean"), F.min("price").alias("low"),
        F.max("price").alias("high"))


def _states(daily: DataFrame, runs: DataFrame) -> DataFrame:
    return run_states(daily, runs).join(trailing_stats(daily, runs), ["item_id", "run_id"],
                                        "left")


def _predictions(rows: DataFrame, keep: list[str]) -> DataFrame:
    """Explode state rows with a ``target_date`` into one row per model.

    A model without a value (no trailing prices) gives no row.
    """
    span = F.datediff("last_day", "first_day")
    slope = F.when(span > 0, (F.col("last_price") - F.col("first_price")) / span).otherwise(0.0)
    drift = F.col("last_price") + F.datediff("target_date", "last_day") * slope
    none = F.lit(None).cast("double")
    preds = F.array(
        F.struct(F.lit("persistence").alias("model"), F.col("last_price").alias("pred_price"),
                 none.alias("conf_low"), none.alias("conf_high")),
        F.struct(F.lit("trailing_mean").alias("model"), F.col("mean").alias("pred_price"),
                 F.col("low").alias("conf_low"), F.col("high").alias("conf_high")),
        F.struct(F.lit("drift").alias("model"), drift.alias("pred_price"),
                 none.alias("conf_low"), none.alias("conf_high")))
    return (rows.select(*keep, F.explode(preds).alias("p"))
                .where(F.col("p.pred_price").isNotNull())
                .select(F.col("p.model").alias("model"), *keep, "p.pred_price", "p.conf_low",
                        "p.conf_high"))


def baseline_forecasts(daily: DataFrame, runs: DataFrame, horizon: int = 30) -> DataFrame:
    """Forecast rows: model, item_id, run_id, run_date, target_date,
    pred_price, conf_low, conf_high."""
    steps = _states(daily, runs).withColumn("target_date", F.explode(F.sequence(
        F.date_add("run_date", 1), F.date_add("run_date", horizon))))
    return _predictions(steps, ["item_id", "run_id", "run_date", "target_date"])


def scored_baselines(daily: DataFrame, actuals: DataFrame, runs: DataFrame,
                     horizon: int = 30) -> DataFrame:
    """Baseline forecasts that have an actual price, with that price.

    Instead of building every forecast row and joining actuals, each actual
    (item, day, price) is offered to the runs whose horizon covers that day
    (an equi-join with the broadcast run calendar), and only those (item,
    run, day) rows get predictions.  ``actuals`` has ``item_id, obs_date,
    price``.  Adds ``actual`` to the rows of ``baseline_forecasts``.
    """
    covered = F.broadcast(run_calendar(runs, 1, horizon, "target_date").drop("run_date"))
    offered = actuals.select("item_id", F.col("obs_date").alias("target_date"),
                             F.col("price").alias("actual")).join(covered, "target_date")
    rows = offered.join(_states(daily, runs), ["item_id", "run_id"])
    return _predictions(rows, ["item_id", "run_id", "run_date", "target_date", "actual"])


CUSTOM_SCHEMA = ("model string, item_id bigint, run_id bigint, run_date date, "
                 "target_date date, pred_price double, conf_low double, conf_high double")


def custom_forecasts(daily: DataFrame, runs: DataFrame, model_fn, name: str,
                     horizon: int = 30) -> DataFrame:
    """Run a per-item model at every run date, from prices up to that date.

    ``model_fn(history, run_date, horizon)`` receives one item's non-null
    daily prices up to the run date (a pandas frame with ``obs_date`` and
    ``price``, in day order) and returns a pandas frame with ``target_date``,
    ``pred_price`` and optionally ``conf_low`` / ``conf_high``.  Items are
    grouped with ``applyInPandas``; a group holds one item's calendar of
    daily prices and its runs, so its size does not grow with the pull
    volume.  Only prices on or before a run date reach that run's model.
    """
    import pandas as pd

    seen = daily.where(F.col("price").isNotNull()).select(
        "item_id", "obs_date", "price", F.lit(None).cast("bigint").alias("run_id"))
    probes = run_states(daily, runs).select(
        "item_id", F.col("run_date").alias("obs_date"), F.lit(None).cast("double").alias("price"),
        "run_id")
    columns = ["model", "item_id", "run_id", "run_date", "target_date", "pred_price",
               "conf_low", "conf_high"]

    def per_item(pdf: pd.DataFrame) -> pd.DataFrame:
        hist = pdf[pdf["run_id"].isna()].sort_values("obs_date")[["obs_date", "price"]]
        out = []
        for row in pdf[pdf["run_id"].notna()].itertuples(index=False):
            known = hist[hist["obs_date"] <= row.obs_date].reset_index(drop=True)
            pred = model_fn(known, row.obs_date, horizon)
            if pred is None or len(pred) == 0:
                continue
            pred = pred.copy()
            for col in ("conf_low", "conf_high"):
                if col not in pred:
                    pred[col] = float("nan")
            pred["model"] = name
            pred["item_id"] = row.item_id
            pred["run_id"] = int(row.run_id)
            pred["run_date"] = row.obs_date
            out.append(pred[columns])
        if not out:
            return pd.DataFrame({c: pd.Series([], dtype=object) for c in columns})
        return pd.concat(out, ignore_index=True)

    return (seen.unionByName(probes).groupBy("item_id")
                .applyInPandas(per_item, CUSTOM_SCHEMA)
                .withColumn("conf_low", F.nanvl("conf_low", F.lit(None).cast("double")))
                .withColumn("conf_high", F.nanvl("conf_high", F.lit(None).cast("double"))))
