"""Laws: dedup is idempotent, results ignore row order and partitioning, and
the persistence forecast reproduces the no-change anchor."""

from pyspark.sql import functions as F

from pricescope.operators import baselines, prices
from pricescope.operators.forecasts import clean_forecasts
from pricescope.plans import backtest
from pricescope.sources.tables import read_raw
from tests.compare import assert_same, data_dir

BASE = data_dir("sf0.001")


def test_daily_dedup_is_idempotent_and_order_free(spark):
    pulls = read_raw(spark, BASE, "price_pulls")
    once = prices.daily_prices(pulls, with_counts=True).toPandas()
    twice = prices.daily_prices(pulls.unionByName(pulls), with_counts=True).toPandas()
    shuffled = prices.daily_prices(pulls.orderBy(F.rand(3)).repartition(7),
                                   with_counts=True).toPandas()
    assert_same(twice, once, ["item_id", "obs_date"])
    assert_same(shuffled, once, ["item_id", "obs_date"])


def test_forecast_dedup_is_idempotent(spark):
    c = read_raw(spark, BASE, "chronos_predictions")
    g = read_raw(spark, BASE, "gru_predictions")
    key = ["model", "item_id", "run_id", "target_date"]
    once = clean_forecasts(c, g).toPandas()
    twice = clean_forecasts(c.unionByName(c).repartition(5), g.unionByName(g)).toPandas()
    assert_same(twice, once, key)


def test_persistence_equals_the_no_change_anchor(spark):
    base = data_dir("sf0.01")
    pulls = read_raw(spark, base, "price_pulls")
    runs = read_raw(spark, base, "model_runs")
    persistence = (baselines.baseline_forecasts(prices.daily_prices(pulls), runs, 30)
                   .where(F.col("model") == "persistence")
                   .select("item_id", "run_id", "target_date",
                           F.col("pred_price").alias("persist")))
    scored = backtest.scored_forecasts(spark, base).where(F.col("anchor_price").isNotNull())
    both = scored.join(persistence, ["item_id", "run_id", "target_date"])
    assert both.count() > 0
    assert both.where(F.col("persist") != F.col("anchor_price")).count() == 0
