"""Per-item jobs called for some items equal the all-item result filtered."""

import pytest
from pyspark.sql import functions as F

from pricescope.plans import backtest, forecasting, views
from tests.compare import assert_same, data_dir

BASE = data_dir("sf0.01")
ITEMS = [399871, 442456, 9000000001]

JOBS = [
    (forecasting.item_status, ["item_id"]),
    (views.forecast_view_zoom, ["item_id", "kind", "model", "run_id", "day"]),
    (views.forecast_view_all, ["item_id", "kind", "model", "run_id", "day"]),
    (backtest.backtest_calendar, ["model", "item_id", "horizon_days"]),
]


@pytest.mark.parametrize("job,key", JOBS)
def test_filtered_call_equals_filtered_result(spark, job, key):
    some = job(spark, BASE, items=ITEMS).toPandas()
    every = job(spark, BASE).where(F.col("item_id").isin(ITEMS)).toPandas()
    assert len(every) > 0
    assert_same(some, every, key)
