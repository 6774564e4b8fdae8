"""Every writer leaves the same table when run twice, equal to its job."""

import os

from pyspark.sql import functions as F

from pricescope.plans import  ingest, snapshot
from tests.compare import assert_same, data_dir

BASE = data_dir("sf0.001")


def _same(spark, path, df, key):
    got = spark.read.parquet(path).select(*df.columns).toPandas()
    assert_same(got, df.toPandas(), key)


def test_ingest_writers_twice(spark, workdir):
    for _ in range(2):
        ingest.publish_catalog(spark, BASE, workdir)
        ingest.publish_daily_prices(spark, BASE, workdir)
        ingest.publish_forecasts(spark, BASE, workdir)
        ingest.publish_metrics(spark, BASE, workdir)
    _same(spark, f"{workdir}/catalog", ingest.ingest_catalog(spark, BASE), ["item_id"])
    _same(spark, f"{workdir}/catalog_rejects", ingest.catalog_validation(spark, BASE), ["row_no"])
    _same(spark, f"{workdir}/daily_prices", ingest.ingest_price_pulls(spark, BASE),
          ["item_id", "obs_date"])
    _same(spark, f"{workdir}/forecasts", ingest.ingest_forecasts(spark, BASE),
          ["model", "item_id", "run_id", "target_date"])
    _same(spark, f"{workdir}/card_metrics", ingest.ingest_card_metrics(spark, BASE), ["item_id"])
    assert spark.read.parquet(f"{workdir}/pull_quarantine").where(
        F.col("item_id").isNotNull() & F.col("pull_ts").isNotNull()).count() == 0


def test_dashboard_writer(spark, workdir):
    for _ in range(2):
        snapshot.publish_dashboard(spark, BASE, workdir)
    assert sorted(os.listdir(workdir)) == ["default_card", "facets", "forecasts", "history",
                                           "items", "movers"]
    _same(spark, f"{workdir}/items", snapshot.dashboard_snapshot(spark, BASE), ["item_id"])
    # One file a day, not one for every task that had rows of the day.
    days = [os.listdir(f"{workdir}/history/{d}") for d in os.listdir(f"{workdir}/history") if "=" in d]
    assert len(days) > 300 and all(sum(f.endswith(".parquet") for f in files) == 1 for files in days)
    labelled = spark.read.parquet(f"{workdir}/forecasts")
    assert labelled.where(F.col("label").isNull()).count() == 0
    assert set(labelled.columns) >= {"is_shadow", "label", "run_date"}
