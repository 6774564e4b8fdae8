"""Large tables are dealt to more tasks instead of larger ones."""

import re

import pytest

from pricescope.operators import prices
from pricescope.plans import backtest, common, forecasting, ingest, model_data, views
from tests.compare import assert_same, data_dir

BASE = data_dir("sf0.001")


@pytest.mark.parametrize("job", [ingest.ingest_forecasts, forecasting.live_forecasts, forecasting.shadow_forecasts,
                                 backtest.scored_forecasts, backtest.backtest_ordinal])
def test_a_task_holds_a_fixed_number_of_rows(spark, monkeypatch, job):
    want = {tuple(r) for r in job(spark, BASE).collect()}
    monkeypatch.setattr(common, "ROWS_PER_TASK", 100)
    raw = common.Raw(spark, BASE)
    rows = sum(raw.table(t).count() for t in ("price_pulls", "chronos_predictions", "gru_predictions"))
    assert raw.parts == rows // 100 + 1
    df = job(spark, BASE)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert re.search(rf"hashpartitioning\(item_id#\d+L, {raw.parts}\), REPARTITION_BY_NUM", plan)
    assert {tuple(r) for r in df.collect()} == want


def test_scoring_joins_fixed_shares(spark, monkeypatch):
    monkeypatch.setattr(common, "ROWS_PER_TASK", 100)
    parts = common.Raw(spark, BASE).parts
    plan = backtest.scored_forecasts(spark, BASE)._jdf.queryExecution().executedPlan().toString()
    for day in ("target_date", "run_date"):
        assert re.search(rf"hashpartitioning\(item_id#\d+L, {day}#\d+, {parts}\), REPARTITION_BY_NUM", plan)


def test_anchors_are_looked_up_in_fixed_shares(spark, monkeypatch):
    monkeypatch.setattr(common, "ROWS_PER_TASK", 100)
    parts = common.Raw(spark, BASE).parts
    plan = backtest.run_anchor_prior(spark, BASE)._jdf.queryExecution().executedPlan().toString()
    sorted_by_day = plan[plan.index("Window"):plan.index("Union")]
    assert re.search(rf"hashpartitioning\(item_id#\d+L, {parts}\), REPARTITION_BY_NUM", sorted_by_day)


# Jobs that sum up price pulls by day.
DAILY_PRICE_JOBS = [backtest.scored_forecasts, forecasting.item_status, views.forecast_view_all,
                    views.forecast_view_zoom, model_data.predictability_check]


@pytest.mark.parametrize("job", DAILY_PRICE_JOBS)
def test_pulls_are_summed_up_in_fixed_shares(spark, monkeypatch, job):
    want = job(spark, BASE).toPandas()
    monkeypatch.setattr(common, "ROWS_PER_TASK", 500)
    parts, shares = common.Raw(spark, BASE).parts, []

    def summed(pulls, *args):
        shares.append(pulls.rdd.getNumPartitions())
        return per_day(pulls, *args)
    per_day = prices.per_day
    monkeypatch.setattr(prices, "per_day", summed)
    got = job(spark, BASE).toPandas()
    assert set(shares) == {parts}
    assert_same(got, want, None)
