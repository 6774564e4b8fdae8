"""A caller-supplied model run through custom_forecasts."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from pricescope.operators import baselines, prices
from pricescope.sources.tables import read_raw
from tests.compare import assert_same, data_dir

BASE = data_dir("sf0.001")


def last_value(history: pd.DataFrame, run_date, horizon: int) -> pd.DataFrame:
    days = [run_date + dt.timedelta(days=h) for h in range(1, horizon + 1)]
    return pd.DataFrame({"target_date": days, "pred_price": history["price"].iloc[-1]})


def test_persistence_through_custom_model_equals_builtin(spark):
    daily = prices.daily_prices(read_raw(spark, BASE, "price_pulls"))
    runs = read_raw(spark, BASE, "model_runs")
    got = baselines.custom_forecasts(daily, runs, last_value, "persistence", 5)
    want = baselines.baseline_forecasts(daily, runs, 5).where(F.col("model") == "persistence")
    key = ["model", "item_id", "run_id", "target_date"]
    assert_same(got.select(*want.columns).toPandas(), want.toPandas(), key)


def test_later_prices_never_reach_a_run(spark):
    daily = prices.daily_prices(read_raw(spark, BASE, "price_pulls"))
    runs = read_raw(spark, BASE, "model_runs").where(F.col("run_id") == 120)
    cut = dt.date(2025, 1, 13)  # run 120 is on this day
    shifted = daily.withColumn(
        "price", F.when(F.col("obs_date") > F.lit(cut), F.col("price") * 3).otherwise(F.col("price")))
    a = baselines.custom_forecasts(daily, runs, last_value, "p", 3).toPandas()
    b = baselines.custom_forecasts(shifted, runs, last_value, "p", 3).toPandas()
    assert len(a) > 0
    assert_same(a, b, ["item_id", "run_id", "target_date"])
