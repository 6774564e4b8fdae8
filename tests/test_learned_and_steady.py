"""Exact quantiles, learned forecasts, tuned blends, bands, trades and steadiness,
against hand-computed or brute-force answers on made-up prices."""

import datetime as dt
import math
import random
import statistics
from collections import Counter

import numpy as np
import pytest

from pricescope.operators import quantiles
from pricescope.plans import calibration, learning, stability
from tests.fixtures import write_tables

D = dt.date


def noon(day):
    return dt.datetime(day.year, day.month, day.day, 12)


def pulls_of(series):
    """Pull rows of {item: {day: price}}."""
    rows = [(item, day, price) for item, days in series.items() for day, price in days.items()]
    return [(i + 1, item, noon(day), price) for i, (item, day, price) in enumerate(rows)]


@pytest.mark.parametrize("most", [50_000, 40])
def test_pooled_quantiles_equal_numpy(spark, monkeypatch, most):
    monkeypatch.setattr(quantiles, "MOST_VALUES", most)
    rng = random.Random(5)
    groups = {g: [rng.choice([rng.gauss(0, 1), 1.0, float(rng.randint(-2, 2))]) for _ in range(n)]
              for g, n in enumerate([1, 2, 3, 39, 41, 900, 5000])}
    groups[7] = [3.0] * 800  # ties only
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    df = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g int, v double").repartition(5)
    got = {r.g: (r.n, r.quantiles) for r in quantiles.pooled_quantiles(df, ["g"], probs).collect()}
    assert set(got) == set(groups)
    for g, values in groups.items():
        assert got[g][0] == len(values)
        assert np.allclose(got[g][1], np.quantile(values, probs), rtol=1e-12, atol=1e-12), g


def walk(rng, days, start=D(2024, 1, 1)):
    """A made-up price that returns to its mean."""
    log, out = 0.0, {}
    for i in range(days):
        log = 0.9 * log + rng.gauss(0, 0.1)
        if rng.random() > 0.1:
            out[start + dt.timedelta(days=i)] = round(10 * math.exp(log), 2)
    return out


def test_learned_forecasts_ignore_later_prices_and_beat_no_change(spark, tmp_path_factory):
    rng = random.Random(1)
    series = {item: walk(rng, 300) for item in range(60)}
    series[70] = {D(2024, 3, 1): 5.0}  # long without a price
    series[71] = {D(2024, 9, 20): 5.0}  # none before the cutoff
    series[72] = {D(2024, 8, 1): 0.0, D(2024, 8, 2): None}
    cutoff = D(2024, 8, 31)
    whole = write_tables(spark, str(tmp_path_factory.mktemp("whole")), {"price_pulls": pulls_of(series)})
    known = {i: {d: p for d, p in days.items() if d <= cutoff} for i, days in series.items()}
    past = write_tables(spark, str(tmp_path_factory.mktemp("past")), {"price_pulls": pulls_of(known)})
    rows = {(r.item_id, r.target_date): r.pred_price for r in learning.learned_forecasts(spark, whole, cutoff).collect()}
    assert {d for _, d in rows} == {cutoff + dt.timedelta(days=i) for i in range(1, 31)}
    assert {i for i, _ in rows} == {*range(60), 70} and all(math.isfinite(p) and p > 0 for p in rows.values())
    again = {(r.item_id, r.target_date): r.pred_price for r in learning.learned_forecasts(spark, past, cutoff).collect()}
    assert again.keys() == rows.keys() and all(math.isclose(again[k], rows[k], rel_tol=1e-9) for k in rows)
    errors = learning.learned_forecast_errors(spark, whole, cutoff).collect()
    total = sum(r.n_rows for r in errors)
    mean = lambda c: math.sqrt(sum(r.n_rows * r[c] ** 2 for r in errors) / total)
    assert len(errors) == 30 and total > 1000 and mean("model_error") < 0.85 * mean("naive_error")


def test_learned_forecasts_without_history(spark, workdir):
    base = write_tables(spark, workdir, {"price_pulls": pulls_of({1: {D(2024, 1, 1): 4.0}})})
    rows = learning.learned_forecasts(spark, base, "2024-01-05", 3).collect()
    assert [(r.target_date.day, r.pred_price) for r in sorted(rows)] == [(6, pytest.approx(4.0)), (7, pytest.approx(4.0)),
                                                                         (8, pytest.approx(4.0))]
    assert learning.learned_forecasts(spark, base, "2023-12-31").count() == 0


def forecast_tables(rows, prices, runs):
    """Prediction tables from (model, item, run, day, price)."""
    chronos = [(i, str(item), day, p, None, None, run) for i, (m, item, run, day, p) in enumerate(rows) if m == "chronos"]
    gru = [(i, f"{item}.0", noon(day), p, run) for i, (m, item, run, day, p) in enumerate(rows) if m == "gru"]
    return {"price_pulls": pulls_of(prices), "model_runs": [(run, noon(day)) for run, day in runs.items()],
            "chronos_predictions": chronos, "gru_predictions": gru}


RUNS = {1: D(2025, 1, 1), 2: D(2025, 1, 2), 3: D(2025, 4, 7), 9: D(2025, 6, 23)}


def test_tuned_blend_by_hand(spark, workdir):
    day = lambda run: RUNS[run] + dt.timedelta(days=1)
    prices = {1: {RUNS[1]: 10.0, RUNS[2]: 10.0, D(2025, 1, 3): 10.0, RUNS[3]: 8.0, day(3): 10.0}}
    # Misses before the split: chronos +10% and +20%, gru -10% and +20%.
    rows = [("chronos", 1, 1, day(1), 11.0), ("gru", 1, 1, day(1), 9.0), ("chronos", 1, 2, day(2), 12.0),
            ("gru", 1, 2, day(2), 12.0), ("chronos", 1, 3, day(3), 11.0), ("gru", 1, 3, day(3), 13.0),
            ("chronos", 1, 9, day(9), 5.0), ("gru", 1, 9, day(9), 5.0)]
    base = write_tables(spark, workdir, forecast_tables(rows, prices, RUNS))
    (row,) = calibration.tuned_blend(spark, base).collect()
    # (0.2w - 0.1)^2 is smallest at one half; then the blend misses by 20%, as the plain mean does.
    assert (row.horizon_days, row.n_train, row.n_test) == (1, 2, 1)
    assert [row[c] for c in row.__fields__[3:]] == pytest.approx([0.5, 20.0, 20.0, 10.0, 30.0, 20.0])
    assert calibration.tuned_blend(spark, base, split="2025-01-01").count() == 0


def test_bands_by_hand(spark, workdir):
    prices, rows = {}, []
    for item, factor in enumerate([0.8, 1.0, 1.1, 1.3, 2.0]):
        prices[item] = {RUNS[1]: 10.0, RUNS[1] + dt.timedelta(days=1): 10 * factor}
        rows.append(("chronos", item, 1, RUNS[1] + dt.timedelta(days=1), 10.0))
        rows.append(("chronos", item, 9, RUNS[9] + dt.timedelta(days=1 + item % 2), 50.0))
    base = write_tables(spark, workdir, forecast_tables(rows, prices, RUNS))
    got = {r.item_id: r for r in calibration.calibrated_forecast_bands(spark, base).collect()}
    # Position 1 + 0.1 * 4 lies 0.4 of the way from 0.8 to 1.0, and 0.6 of the way from 1.3 to 2.0.
    assert (got[0].band_low, got[0].band_high, got[0].n_past) == (pytest.approx(44.0), pytest.approx(86.0), 5)
    assert (got[1].band_low, got[1].band_high, got[1].n_past, got[1].horizon_days) == (None, None, 0, 2)


def test_trades_by_hand(spark, workdir):
    end = D(2025, 1, 20)
    prices = {1: {RUNS[1]: 10.0, end: 12.0}, 2: {RUNS[1]: 10.0, end: 10.0}, 3: {RUNS[1]: 10.0, end: 5.0},
              4: {RUNS[1]: 0.0, end: 5.0}, 5: {end: 5.0}, 6: {RUNS[1]: 10.0, end: None}}
    rows = [("chronos", i, 1, end, 11.0) for i in (1, 2, 4, 5, 6)] + [("chronos", 3, 1, D(2025, 1, 10), 9.0)]
    rows += [("gru", 1, 1, D(2025, 1, 15), 15.0), ("gru", 3, 1, end, 9.0), ("gru", 1, 77, end, 1.0)]
    base = write_tables(spark, workdir, forecast_tables(rows, prices, RUNS))
    got = {r.signal: r for r in calibration.trend_signal_backtest(spark, base).collect()}
    up, down = got["up"], got["down"]
    assert (up.run_id, up.run_date, up.n_items) == (1, RUNS[1], 2)
    assert [up[c] for c in up.__fields__[4:]] == pytest.approx([20.0, 10.0, 10.0, 50.0])
    assert [down[c] for c in down.__fields__[3:]] == pytest.approx([1, -10.0, -50.0, -50.0, 100.0])


def test_suspect_prices_equal_brute_force(spark, workdir):
    rng = random.Random(6)
    series = {}
    for item in range(12):
        series[item] = {D(2025, 3, 1) + dt.timedelta(days=i): rng.choice([1.1, 1.2, 2.2, 2.3, 2.4, 0.55, 0.0, None])
                        for i in range(60) if rng.random() > 0.4}
    # 0.3 is exactly three times 0.1, but not in binary.
    series[50] = {D(2025, 5, i): 0.1 for i in range(1, 9)} | {D(2025, 5, 5): 0.3}
    base = write_tables(spark, workdir, {"price_pulls": pulls_of(series)})
    for factor in (2, 3):
        want = Counter()
        for item, days in series.items():
            for day, price in days.items():
                near = [round(p * 100) for d, p in days.items() if d != day and abs((d - day).days) <= 7 and p is not None]
                if price is None or len(near) < 3 or statistics.median(near) <= 0:
                    continue
                twice, middle = 2 * round(price * 100), round(2 * statistics.median(near))
                kind = "spike" if twice > factor * middle else "crash" if twice * factor < middle else None
                if kind:
                    want[item, day, price, middle, len(near), kind] += 1
        got = stability.suspect_prices(spark, base, factor=factor).collect()
        assert Counter((r.item_id, r.obs_date, r.price, round(r.near_price * 200), r.n_near, r.kind) for r in got) == want
        assert len(want) > 20 and not any(r.item_id == 50 for r in got) or factor == 2


def test_volatility_regimes_equal_brute_force(spark, workdir):
    rng = random.Random(9)
    series = {}
    for item in range(15):
        series[item] = {}
        for month in range(1, 8):
            spread = rng.choice([0.01, 0.07, 0.3])
            for day in range(1, 32):
                if rng.random() < 0.3 and (item + month) % 6 and (month, day) not in ((2, 30), (2, 31), (4, 31), (6, 31)) \
                        and not (month == 2 and day > 28):
                    series[item][D(2025, month, day)] = rng.choice([None, round(10 * math.exp(rng.gauss(0, spread)), 2)])
    base = write_tables(spark, workdir, {"price_pulls": pulls_of(series)})
    want = {}
    for item, days in series.items():
        before = None
        for month in range(1, 7):
            end = D(2025, month + 1, 1) - dt.timedelta(days=1)
            seen = [p for d, p in days.items() if 0 <= (end - d).days < 30 and p is not None]
            cv = round(statistics.stdev(seen) / statistics.mean(seen), 9) if len(seen) > 1 else None
            band = None if cv is None else "low" if cv < 0.05 else "high" if cv >= 0.1 else "normal"
            if before and band and before != band:
                want[item, end] = (before, band)
            before = band
    got = stability.volatility_regimes(spark, base).collect()
    assert {(r.item_id, r.month_end): (r.prev_band, r.band) for r in got} == want and len(got) == len(want) > 10
