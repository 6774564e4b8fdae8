"""Hand-checked answers on a tiny made-up market (see tests/fixtures.py)."""

import datetime as dt

import pytest

from pricescope.plans import backtest, diagnostics, ingest, market
from tests.fixtures import golden_tables, write_tables

AS_OF = "2024-03-31"


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    return write_tables(spark, folder, golden_tables())


def rows(df, *cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def approx(x, digits=6):
    return None if x is None else round(x, digits)


def test_clean_catalog(spark, golden):
    cat = {r["item_id"]: r for r in ingest.ingest_catalog(spark, golden).collect()}
    assert sorted(cat) == [1, 2, 3, 4, 5]
    assert cat[1]["version"] == "Swift"
    assert cat[2]["label"] == "Owl -  - Rare"
    assert cat[3]["slug"] == "Queen_s_Gate"
    assert cat[3]["image_path"] == "card_photos/Queen_s_Gate/a3.avif"
    rejected = rows(ingest.catalog_validation(spark, golden), "row_no", "reason")
    assert rejected == {(6, "duplicate_catalog_id")}


def test_market_movers(spark, golden):
    got = rows(market.market_movers(spark, golden, as_of=AS_OF),
               "category", "item_id", "change_usd")
    assert {(c, i) for c, i, _ in got} == {
        ("Top % Gainer", 3), ("Top % Loser", 9), ("Top $ Gainer", 1), ("Top $ Loser", 2)}
    snap = {r["item_id"]: r for r in market.market_snapshots(spark, golden, as_of=AS_OF).collect()}
    assert snap[4]["current_price"] == snap[4]["past7_price"] == 500.0
    assert snap[1]["past7_price"] == 100.0


def test_backtest_calendar(spark, golden):
    got = {r["horizon_days"]: r for r in backtest.backtest_calendar(spark, golden, as_of=AS_OF)
           .where("model = 'chronos' AND item_id = 1").collect()}
    expect = {1: (0.1, 0.1, 0.1, 0.054545, 1), 2: (0.034615, 0.019231, 0.05, 0.039231, 2),
              3: (0.1, 0.1, 0.1, 0.090909, 1)}
    assert sorted(got) == [1, 2, 3]
    for h, (med, lo, hi, naive, n) in expect.items():
        r = got[h]
        assert (approx(r["median_ape"]), approx(r["min_ape"]), approx(r["max_ape"]),
                approx(r["median_naive_ape"]), r["n_scored"]) == (med, lo, hi, naive, n)


def test_backtest_ordinal(spark, golden):
    got = {r["horizon"]: r for r in backtest.backtest_ordinal(spark, golden, as_of=AS_OF)
           .where("model = 'chronos' AND item_id = 1").collect()}
    expect = {1: (0.059615, 0.019231, 0.1, 0.046503, 2), 2: (0.05, 0.019231, 0.08, 0.038462, 3),
              3: (0.1, 0.1, 0.1, 0.090909, 1)}
    for h, (med, lo, hi, naive, n) in expect.items():
        r = got[h]
        assert (approx(r["median_ape"]), approx(r["min_ape"]), approx(r["max_ape"]),
                approx(r["median_naive_ape"]), r["n"]) == (med, lo, hi, naive, n)


def test_terminal_mape(spark, golden):
    got = {(r["model"], r["item_id"]): r for r in
           backtest.terminal_mape(spark, golden, as_of=AS_OF).collect()}
    r = got[("chronos", 1)]
    assert (r["n_runs"], r["n_scored"], approx(r["mape_pct"])) == (3, 3, 9.333333)


def test_item_diagnostics(spark, golden):
    got = {r["item_id"]: r for r in
           diagnostics.item_diagnostics(spark, golden, as_of=AS_OF).collect()}
    assert got[1]["blended_pred"] == 126.0 and approx(got[1]["blended_change_ratio"]) == 0.05
    assert got[3]["blended_pred"] == 5.0 and approx(got[3]["blended_change_ratio"]) == 0.25
    assert got[2]["blended_pred"] is None and got[4]["blended_pred"] is None
    assert sorted(r["entropy_rank"] for r in got.values()) == [1, 2, 3, 4, 5]


def test_set_diagnostics(spark, golden):
    got = diagnostics.set_diagnostics(spark, golden, as_of=AS_OF).collect()
    assert [r["set_name"] for r in got] == ["First Set"]
    r = got[0]
    assert (r["median_change_usd"], approx(r["median_change_ratio"]),
            approx(r["median_chronos_ratio"]), approx(r["median_gru_ratio"]),
            approx(r["median_blended_ratio"]), r["n_items"]) == (10.0, 0.05, 0.1, 0.0, 0.05, 3)
