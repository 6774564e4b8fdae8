"""Merge laws of the stored tables and restart behaviour of the streams."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pricescope import schemas
from pricescope.operators.forecasts import stack_predictions
from pricescope.operators.upsert import DailyPriceStore, ForecastStore
from pricescope.plans import ingest
from pricescope.plans.common import Raw
from pricescope.sources.tables import read_raw
from pricescope.streaming import breaches, jobs
from tests.compare import assert_same, compare_with_sql, data_dir

BASE = data_dir("sf0.001")
DAILY_KEY = ["item_id", "obs_date"]


def _split(src: str, out: str, parts: int) -> list[str]:
    table = pq.read_table(src)
    os.makedirs(out, exist_ok=True)
    paths = []
    n = table.num_rows
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        path = os.path.join(out, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        paths.append(path)
    return paths


def _reader(spark):
    def read(path):
        return spark.read.schema(schemas.PRICE_PULLS).parquet(path)
    return read


def _assert_daily(spark, store):
    exp = ingest.ingest_price_pulls(spark, BASE).toPandas()
    assert_same(store.daily().toPandas()[list(exp.columns)], exp, DAILY_KEY)


def test_daily_store_any_order_and_repeats(spark, workdir):
    parts = _split(os.path.join(BASE, "price_pulls.parquet"), f"{workdir}/in", 3)
    store = DailyPriceStore(spark, f"{workdir}/store")
    read = _reader(spark)
    store.merge(read(parts[2]), "b0")
    store.merge(read(parts[0]), "b1")
    store.merge(read(parts[2]), "b2")      # the same rows again, under a new id
    store.merge(read(parts[1]), "b3")
    store.merge(read(parts[1]), "b3")      # the same merge repeated
    _assert_daily(spark, store)


def test_daily_store_finishes_a_stopped_merge(spark, workdir):
    parts = _split(os.path.join(BASE, "price_pulls.parquet"), f"{workdir}/in", 2)
    read = _reader(spark)
    store = DailyPriceStore(spark, f"{workdir}/store")
    assert store.daily().count() == 0
    store.merge(read(parts[0]), "b0")
    before = store.daily().toPandas()
    # Made-up failure for the test: the batch stops in its second half.
    broken = read(parts[1]).withColumn("market_price", F.when(
        F.col("pull_id") % 2 == 1, F.raise_error(F.lit("stopped")).cast("double")).otherwise(F.col("market_price")))
    with pytest.raises(Exception, match="stopped"):
        store.merge(broken, "b1")
    assert_same(store.daily().toPandas(), before, DAILY_KEY)
    store.merge(read(parts[1]), "b1")
    store.merge(read(parts[1]), "b2")      # the same pulls, sent again
    _assert_daily(spark, store)


def test_forecast_store_any_order(spark, workdir):
    runs = read_raw(spark, BASE, "model_runs")
    store = ForecastStore(spark, f"{workdir}/store", runs)
    c = _split(os.path.join(BASE, "chronos_predictions.parquet"), f"{workdir}/c", 2)
    g = _split(os.path.join(BASE, "gru_predictions.parquet"), f"{workdir}/g", 2)
    for i, k in enumerate([1, 0, 1]):
        rows = stack_predictions(
            spark.read.schema(schemas.CHRONOS_PREDICTIONS).parquet(c[k]),
            spark.read.schema(schemas.GRU_PREDICTIONS).parquet(g[k]))
        store.merge(rows, f"b{i}")
    exp = ingest.ingest_forecasts(spark, BASE).toPandas()
    assert_same(store.forecasts().toPandas(), exp, ["model", "item_id", "run_id", "target_date"])


def test_daily_stream_restart_loses_and_repeats_nothing(spark, workdir):
    src = f"{workdir}/arrivals"
    parts = _split(os.path.join(BASE, "price_pulls.parquet"), f"{workdir}/all", 4)
    os.makedirs(src)
    paths = jobs.store_paths(workdir, "daily")
    store = DailyPriceStore(spark, paths["store"])
    for p in parts[:2]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    jobs.start_daily_prices(spark, src, store, paths["checkpoint"]).awaitTermination()
    # More files arrive after a stop; the restarted query picks up only those.
    for p in parts[2:]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    jobs.start_daily_prices(spark, src, store, paths["checkpoint"],
                            max_files_per_trigger=1).awaitTermination()
    _assert_daily(spark, store)
    # A new checkpoint folder sends everything again, in other micro-batches.
    jobs.start_daily_prices(spark, src, store, f"{workdir}/other").awaitTermination()
    _assert_daily(spark, store)


def test_movers_stream_restart(spark, workdir):
    from pricescope.plans import market

    src = f"{workdir}/arrivals"
    parts = _split(os.path.join(BASE, "price_pulls.parquet"), f"{workdir}/all", 3)
    os.makedirs(src)
    out, ck = f"{workdir}/movers", f"{workdir}/movers_ck"
    catalog = Raw(spark, BASE).catalog()
    os.link(parts[0], os.path.join(src, os.path.basename(parts[0])))
    jobs.start_market_movers(spark, src, catalog, out, ck, "2025-06-30").awaitTermination()
    for p in parts[1:]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    jobs.start_market_movers(spark, src, catalog, out, ck, "2025-06-30",
                             max_files_per_trigger=1).awaitTermination()
    want = market.market_movers(spark, BASE).toPandas()
    assert_same(spark.read.parquet(out).select(*want.columns).toPandas(), want, ["category"])


def test_forecast_stream_restart(spark, workdir):
    c = _split(os.path.join(BASE, "chronos_predictions.parquet"), f"{workdir}/c_all", 2)
    g = _split(os.path.join(BASE, "gru_predictions.parquet"), f"{workdir}/g_all", 2)
    cs, gs = f"{workdir}/c", f"{workdir}/g"
    os.makedirs(cs)
    os.makedirs(gs)
    paths = jobs.store_paths(workdir, "forecasts")
    store = ForecastStore(spark, paths["store"], read_raw(spark, BASE, "model_runs"))
    for i in range(2):
        os.link(c[i], os.path.join(cs, os.path.basename(c[i])))
        os.link(g[i], os.path.join(gs, os.path.basename(g[i])))
        jobs.start_forecasts(spark, cs, gs, store, paths["checkpoint"]).awaitTermination()
    exp = ingest.ingest_forecasts(spark, BASE).toPandas()
    assert_same(store.forecasts().toPandas(), exp, ["model", "item_id", "run_id", "target_date"])


def test_breaches_stream_restart_and_late_pulls(spark, workdir):
    parts = _split(os.path.join(BASE, "price_pulls.parquet"), f"{workdir}/all", 3)
    src, out = f"{workdir}/arrivals", f"{workdir}/breaches"
    os.makedirs(src)
    store = DailyPriceStore(spark, f"{workdir}/store")
    forecasts = Raw(spark, BASE).forecasts(models=("chronos",))
    for some in (parts[1:], parts[:1]):    # the oldest pulls arrive last
        for p in some:
            os.link(p, os.path.join(src, os.path.basename(p)))
        breaches.start_forecast_breaches(spark, src, forecasts, store, out, f"{workdir}/ck",
                                         max_files_per_trigger=1).awaitTermination()
    assert compare_with_sql(spark.read.parquet(out), breaches.FORECAST_BREACHES_SQL, BASE, None) > 0


def test_breaches_by_hand(spark):
    day = lambda n: dt.date(2025, 1, n)
    prices = {1: 12.0, 2: 13.0, 3: None, 4: 12.5, 5: 5.0, 6: 10.0, 7: 4.0, 8: 3.0, 9: 99.0}
    daily = spark.createDataFrame([(1, day(n), p) for n, p in prices.items()], "item_id long, obs_date date, price double")
    # Made-up intervals of 9 to 11 dollars; day 8 has none, and day 9 only one made on the day itself.
    rows = [(1, day(n), day(1) - dt.timedelta(days=7), 1, 9.0, 11.0) for n in range(1, 8)]
    rows += [(1, day(2), day(1) - dt.timedelta(days=9), 9, 0.0, 99.0), (1, day(9), day(9), 2, 9.0, 11.0),
             (1, day(8), day(1), 2, float("nan"), 11.0)]
    ranges = breaches.expected_ranges(spark.createDataFrame(
        rows, "item_id long, target_date date, run_date date, run_id long, conf_low double, conf_high double"))
    got = sorted(tuple(r) for r in breaches.find_breaches(daily, ranges).collect())
    assert got == [(1, day(1), "above", day(4), 3, 2.0, False), (1, day(5), "below", day(5), 1, 4.0, False),
                   (1, day(7), "below", day(7), 1, 5.0, True)]
