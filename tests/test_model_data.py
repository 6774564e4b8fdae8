"""Model inputs and the predictability check against brute force, on made-up prices."""

import datetime as dt
import math
import random
import statistics
from collections import defaultdict

import pytest

from pricescope.plans import model_data
from tests.fixtures import write_tables

D, DAY = dt.date, dt.timedelta(days=1)
RUNS = {1: D(2025, 2, 3), 2: D(2025, 2, 10), 3: D(2025, 4, 7), 4: D(2025, 6, 23), 5: D(2025, 7, 7)}
AS_OF = D(2025, 6, 30)


def noon(day):
    return dt.datetime(day.year, day.month, day.day, 12)


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    rng = random.Random(2)
    series = {}
    for item in range(14):
        days = [D(2025, 1, 1) + i * DAY for i in range(200) if rng.random() < rng.choice([0.2, 0.7, 0.9])]
        series[item] = {d: rng.choice([None, 0.0] + [round(5 + item + rng.gauss(0, 1), 2)] * 8 + [5.0] * (item % 3) * 9)
                        for d in days}
    pulls = [(i, item, noon(d), p) for i, (item, d, p) in
             enumerate((item, d, p) for item, days in series.items() for d, p in days.items())]
    forecasts = [(item, run, RUNS[run] + h * DAY, 5 + item + rng.gauss(0, 2))
                 for item in range(14) for run in (1, 2, 3, 4) for h in range(1, 31)]
    chronos = [(i, str(item), d, p, None, None, run) for i, (item, run, d, p) in enumerate(forecasts)]
    gru = [(i, str(item), noon(d), p + 1, run) for i, (item, run, d, p) in enumerate(forecasts) if item % 2]
    base = write_tables(spark, str(tmp_path_factory.mktemp("market")), {
        "price_pulls": pulls, "model_runs": [(r, noon(d)) for r, d in RUNS.items()],
        "chronos_predictions": chronos, "gru_predictions": gru})
    return base, series, forecasts


def test_model_inputs_equal_brute_force(spark, market):
    base, series, _ = market
    want = {}
    for run, day in RUNS.items():
        for item, prices in series.items():
            known = {d: p for d, p in prices.items() if p and d <= AS_OF}
            inputs, first = [], day - 14 * DAY
            if day > AS_OF or not any(d <= first for d in known):
                continue
            for i in range(15):
                inputs.append(known[max(d for d in known if d <= first + i * DAY)])
            seen = sum(first + i * DAY in known for i in range(15))
            if seen:
                later = [known.get(day + i * DAY) for i in range(1, 31)]
                want[run, item] = (day, inputs, seen, later, day + 30 * DAY <= AS_OF)
    got = {(r.run_id, r.item_id): tuple(r)[2:] for r in model_data.gru_model_inputs(spark, base, AS_OF).collect()}
    assert got == want and len(want) > 40


def entropy(xs):
    """Sample entropy with templates of two points and 0.2 deviations."""
    n = len(xs)
    if n < 4:
        return None
    r = 0.2 * statistics.stdev(xs)
    pairs = [(i, j) for i in range(n - 2) for j in range(i + 1, n - 2)]
    two = [p for p in pairs if all(abs(xs[p[0] + k] - xs[p[1] + k]) <= r for k in (0, 1))]
    three = [p for p in two if abs(xs[p[0] + 2] - xs[p[1] + 2]) <= r]
    return round(-math.log(len(three) / len(two)), 9) if three else None


def test_predictability_equals_brute_force(spark, market):
    base, series, forecasts = market
    cases = defaultdict(list)
    for item, run, day, pred in forecasts:
        prices = {d: p for d, p in series[item].items() if d <= AS_OF}
        actual, anchor = prices.get(day), prices.get(RUNS[run])
        if run < 4 and actual and anchor is not None:
            for model in ("chronos", "gru")[:1 + item % 2]:
                own = pred + (model == "gru")
                cases[model, item, run].append((abs(own - actual) / actual, abs(anchor - actual) / actual))
    known = defaultdict(list)
    for (model, item, run), errors in cases.items():
        window = [series[item].get(RUNS[run] - i * DAY) for i in range(29, -1, -1)]
        e = entropy([p for p in window if p is not None])
        known[model].append((e, *[statistics.mean(c) for c in zip(*errors)]))
    want = {}
    for model, rows in known.items():
        scored = [r[0] for r in rows if r[0] is not None]
        groups = defaultdict(list)
        for e, *errors in rows:
            group = 0 if e is None else 1 + 5 * sum(x < e for x in scored) // len(scored)
            groups[group].append((e, *errors))
        for group, own in groups.items():
            es = [r[0] for r in own if group]
            want[model, group] = [len(own), min(es, default=None), max(es, default=None),
                                  *[100 * statistics.median(c) for c in list(zip(*own))[1:]]]
    got = {(r.model, r.entropy_group): list(r)[2:] for r in model_data.predictability_check(spark, base, AS_OF).collect()}
    assert got.keys() == want.keys() and len(want) > 6
    for key, row in want.items():
        assert got[key] == pytest.approx(row), key


def test_no_runs_and_no_prices(spark, workdir):
    base = write_tables(spark, workdir, {})
    assert model_data.gru_model_inputs(spark, base).count() == 0
    assert model_data.predictability_check(spark, base).count() == 0


def test_model_inputs_copy_no_price_for_each_run(spark, market):
    plan = model_data.gru_model_inputs(spark, market[0], AS_OF)._jdf.queryExecution().executedPlan().toString()
    generated = [line for line in plan.splitlines() if "Generate explode(" in line]
    assert len(generated) == 1 and "Generate explode(runs" in generated[0] and "obs_date" not in generated[0]
