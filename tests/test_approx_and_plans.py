"""Error bounds of the approximate jobs, and the shape of key physical plans."""

import math

import pandas as pd
from pyspark.sql import functions as F

from pricescope.plans import backtest, diagnostics, market
from pricescope.plans.common import Raw
from tests.compare import data_dir

BASE = data_dir("sf0.01")


def _within_rank(values, got, q):
    vals = sorted(values)
    k = len(vals)
    target = math.ceil(q * k)
    slack = math.ceil(0.01 * k)
    ok = [i + 1 for i, v in enumerate(vals) if v == got]
    return any(abs(pos - target) <= slack for pos in ok)


def test_approx_set_medians_rank_error(spark):
    outlook = diagnostics.outlook(Raw(spark, BASE), "2025-06-30").toPandas()
    rows = outlook[outlook.set_name.notna() & outlook.rarity.notna()
                   & (outlook.set_name != "Promo Set 2") & (outlook.rarity != "Epic")]
    got = diagnostics.approx_set_medians(spark, BASE).toPandas().set_index("set_name")
    for dst, src in diagnostics.SET_MEASURES.items():
        for name, grp in rows.groupby("set_name"):
            vals = grp[src].dropna().tolist()
            value = got.loc[name, dst]
            if not vals:
                assert pd.isna(value)
            else:
                assert _within_rank(vals, value, 0.5), (name, dst)


def test_approx_error_quantiles_rank_error(spark):
    s = backtest.scored_forecasts(spark, BASE).toPandas()
    got = backtest.approx_horizon_error_quantiles(spark, BASE).toPandas()
    for _, r in got.iterrows():
        vals = s[(s.model == r.model) & (s.horizon_days == r.horizon_days)].ape.dropna().tolist()
        assert r.n_scored == len(vals)
        assert _within_rank(vals, r.p50_ape, 0.5) and _within_rank(vals, r.p90_ape, 0.9)


def test_approx_daily_active_items(spark):
    got = market.approx_daily_active_items(spark, BASE).toPandas().set_index("obs_date")
    pulls = Raw(spark, BASE).pulls.where("item_id IS NOT NULL AND pull_ts IS NOT NULL")
    exact = (pulls.groupBy(F.to_date("pull_ts").alias("obs_date"))
             .agg(F.countDistinct("item_id").alias("n"), F.countDistinct("pull_id").alias("p"))
             .toPandas().set_index("obs_date"))
    assert set(got.index) == set(exact.index)
    for day, r in exact.iterrows():
        assert got.loc[day, "n_pulls"] == r.p
        assert abs(got.loc[day, "approx_items"] - r.n) <= 0.05 * r.n


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_as_of_filter_reaches_the_scan(spark):
    plan = _plan(market.market_snapshots(spark, BASE))
    assert "PushedFilters: [IsNotNull(item_id), IsNotNull(pull_ts), LessThan(pull_ts," in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(backtest.scored_forecasts(spark, BASE).select("naive_ape"))
    schemas = [part.split("]")[0] for part in plan.split("ReadSchema: ")[1:]]
    chronos = [s for s in schemas if "card_id" in s]
    assert chronos and all("pred_price" not in s and "conf_low" not in s for s in chronos)


def test_no_python_workers_or_cartesian_products(spark):
    for df in [market.market_movers(spark, BASE), backtest.backtest_ordinal(spark, BASE),
               backtest.terminal_mape(spark, BASE), diagnostics.screener(spark, BASE)]:
        plan = _plan(df)
        for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                     "FlatMapGroupsInPandas"):
            assert node not in plan
