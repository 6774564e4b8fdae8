"""What past forecast runs teach about the next one: how wide its band should be,
how to weight the models, and whether its direction is worth following."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricescope.functions.arith import ratio
from pricescope.functions.keys import day_lit
from pricescope.operators import forecasts as fc_ops
from pricescope.operators.lineage import materialize
from pricescope.operators.quantiles import pooled_quantiles
from pricescope.plans.backtest import SCORED_FORECASTS_SQL, scored_rows
from pricescope.plans.common import DAILY_PRICES_SQL, DEFAULT_AS_OF, FORECASTS_SQL, Raw, sql_with
from pricescope.plans.forecasting import TERMINAL_FORECAST_SQL


def calibrated_forecast_bands(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                              coverage: float = 0.8) -> DataFrame:
    """Both models' latest forecasts with a band as wide as their past misses.

    A miss is actual over predicted price.  The exact quantiles of all items'
    misses at the same model and horizon stretch the prediction to a band that
    would have held ``coverage`` of them.  Without past misses there is none.
    """
    raw = Raw(spark, base_dir)
    by = ["model", "horizon_days"]
    misses = materialize(scored_rows(raw, as_of).where("actual_price > 0 and pred_price > 0").select(
        *by, (F.col("actual_price") / F.col("pred_price")).alias("v")), "misses")
    factors = pooled_quantiles(misses, by, [(1 - coverage) / 2, (1 + coverage) / 2])
    latest = raw.forecasts(latest_only=True)
    return latest.join(factors, by, "left").select(
        "model", "item_id", "run_id", "target_date", "horizon_days", "pred_price",
        (F.col("pred_price") * F.col("quantiles")[0]).alias("band_low"),
        (F.col("pred_price") * F.col("quantiles")[1]).alias("band_high"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n_past"))


def model_pairs(scored: DataFrame) -> DataFrame:
    """Relative errors of both models, and of the run-day price, on the same target.

    ``c``, ``g`` and ``n`` are prediction over actual price, less 1.
    """
    def of(model: str, column: str) -> Column:
        return F.max(F.when(F.col("model") == model, F.col(column)))
    both = scored.where("actual_price > 0").groupBy(
        "item_id", "run_id", "run_date", "target_date", "horizon_days").agg(
        of("chronos", "pred_price").alias("chronos"), of("gru", "pred_price").alias("gru"),
        F.max("anchor_price").alias("anchor"), F.max("actual_price").alias("actual"))
    return both.where("chronos is not null and gru is not null").select(
        "horizon_days", "run_date", "target_date",
        *[(F.col(p) / F.col("actual") - 1).alias(name) for p, name in (("chronos", "c"), ("gru", "g"), ("anchor", "n"))])


def best_weights(train: DataFrame) -> DataFrame:
    """Per horizon the weight of the first model with the smallest squared error.

    The sum of (w*c + (1-w)*g)**2 is a parabola in w, so two sums give its lowest
    point, and the nearer end of 0 to 1 is best where that lies outside.
    """
    gap = F.col("c") - F.col("g")
    lowest = ratio(-F.sum(F.col("g") * gap), F.sum(gap * gap))
    return train.groupBy("horizon_days").agg(
        F.count("*").alias("n_train"),
        F.coalesce(F.greatest(F.lit(0.0), F.least(F.lit(1.0), lowest)), F.lit(0.5)).alias("chronos_weight"))


def tuned_blend(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, split="2025-04-01") -> DataFrame:
    """The models' best weights before ``split``, tested on the runs since then.

    One row per horizon up to 30 days, with the mean absolute percentage error of
    the tuned blend, the plain mean, each model alone and no change.
    """
    pairs = materialize(model_pairs(scored_rows(Raw(spark, base_dir), as_of)).where(
        F.col("horizon_days").between(1, 30)), "pairs")
    # At most 30 rows.
    weights = materialize(best_weights(pairs.where(F.col("target_date") < day_lit(split))), "weights")
    test = pairs.where(F.col("run_date") >= day_lit(split)).join(weights, "horizon_days")
    w = F.col("chronos_weight")

    def mape(error: Column, name: str) -> Column:
        return (100 * F.avg(F.abs(error))).alias(name)
    tested = test.groupBy("horizon_days").agg(
        F.count("*").alias("n_test"), mape(w * F.col("c") + (1 - w) * F.col("g"), "tuned_mape_pct"),
        mape((F.col("c") + F.col("g")) / 2, "plain_mape_pct"), mape(F.col("c"), "chronos_mape_pct"),
        mape(F.col("g"), "gru_mape_pct"), mape(F.col("n"), "naive_mape_pct"))
    return weights.join(tested, "horizon_days", "left").select(
        "horizon_days", "n_train", F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"), "chronos_weight",
        "tuned_mape_pct", "plain_mape_pct", "chronos_mape_pct", "gru_mape_pct", "naive_mape_pct")


def signal_trades(raw: Raw, as_of) -> DataFrame:
    """One trade per item and run: bought on the run's day, sold on its last target day."""
    finals = fc_ops.final_points(raw.forecasts(with_runs=False)).groupBy("item_id", "run_id").agg(
        F.avg("pred_price").alias("blend"), F.max("target_date").alias("end_day"))
    daily = raw.daily_prices(as_of=as_of)
    buy = daily.select("item_id", F.col("obs_date").alias("run_date"), F.col("price").alias("buy"))
    sell = daily.select("item_id", F.col("obs_date").alias("end_day"), F.col("price").alias("sell"))
    trades = (finals.join(fc_ops.run_dates(raw.runs), "run_id").join(buy, ["item_id", "run_date"])
              .join(sell, ["item_id", "end_day"]).where("buy > 0 and sell is not null"))
    up = F.col("blend") >= F.col("buy")
    return trades.select(
        "run_id", "run_date", F.when(up, "up").otherwise("down").alias("signal"),
        ((F.col("blend") - F.col("buy")) / F.col("buy")).alias("forecast"),
        ((F.col("sell") - F.col("buy")) / F.col("buy")).alias("v"),
        F.when(up, F.col("sell") > F.col("buy")).otherwise(F.col("sell") < F.col("buy")).alias("hit"))


def trend_signal_backtest(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per run, what items forecast to rise and items forecast to fall really returned."""
    trades = materialize(signal_trades(Raw(spark, base_dir), as_of), "trades")
    by = ["run_id", "signal"]
    median = pooled_quantiles(trades.select(*by, "v"), by, [0.5]).select(
        *by, (100 * F.col("quantiles")[0]).alias("median_return_pct"))
    return trades.groupBy(*by).agg(
        F.first("run_date").alias("run_date"), F.count("*").alias("n_items"),
        (100 * F.avg("forecast")).alias("forecast_pct"), (100 * F.avg("v")).alias("return_pct"),
        (100 * F.avg(F.col("hit").cast("double"))).alias("hit_pct")).join(median, by).select(
        *by, "run_date", "n_items", "forecast_pct", "return_pct", "median_return_pct", "hit_pct")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the default parameters.

CALIBRATED_FORECAST_BANDS_SQL = sql_with(
    {"scored": SCORED_FORECASTS_SQL, "fc": FORECASTS_SQL,
     "q": """SELECT model, horizon_days, count(*) AS n, quantile_cont(actual_price / pred_price, 0.1) AS lo,
             quantile_cont(actual_price / pred_price, 0.9) AS hi
             FROM scored WHERE actual_price > 0 AND pred_price > 0 GROUP BY ALL"""},
    """SELECT model, item_id, run_id, target_date, fc.horizon_days, pred_price, pred_price * lo AS band_low,
       pred_price * hi AS band_high, coalesce(n, 0) AS n_past
FROM fc LEFT JOIN q USING (model, horizon_days)
WHERE run_id = (SELECT max(run_id) FROM fc m WHERE m.model = fc.model)""")

TUNED_BLEND_SQL = sql_with(
    {"scored": SCORED_FORECASTS_SQL,
     "p": """SELECT a.horizon_days, a.run_date, a.target_date, a.pred_price / a.actual_price - 1 AS c,
             b.pred_price / a.actual_price - 1 AS g, a.anchor_price / a.actual_price - 1 AS n
             FROM scored a JOIN scored b USING (item_id, run_id, target_date)
             WHERE a.model = 'chronos' AND b.model = 'gru' AND a.actual_price > 0
               AND a.horizon_days BETWEEN 1 AND 30""",
     "w": """SELECT horizon_days, count(*) AS n_train, CASE WHEN sum((c - g) * (c - g)) > 0 THEN
             greatest(0, least(1, sum(g * (g - c)) / sum((c - g) * (c - g)))) ELSE 0.5 END AS w
             FROM p WHERE target_date < DATE '2025-04-01' GROUP BY 1""",
     "t": "SELECT * FROM p WHERE run_date >= DATE '2025-04-01'"},
    """SELECT horizon_days, any_value(n_train) AS n_train, count(c) AS n_test, any_value(w) AS chronos_weight,
       100 * avg(abs(w * c + (1 - w) * g)) AS tuned_mape_pct, 100 * avg(abs((c + g) / 2)) AS plain_mape_pct,
       100 * avg(abs(c)) AS chronos_mape_pct, 100 * avg(abs(g)) AS gru_mape_pct, 100 * avg(abs(n)) AS naive_mape_pct
FROM w LEFT JOIN t USING (horizon_days) GROUP BY 1""")

TREND_SIGNAL_BACKTEST_SQL = sql_with(
    {"final": TERMINAL_FORECAST_SQL, "daily": DAILY_PRICES_SQL,
     "b": """SELECT item_id, run_id, run_date, avg(pred_price) AS blend, max(target_date) AS end_day
             FROM final WHERE run_date IS NOT NULL GROUP BY ALL""",
     "t": """SELECT run_id, run_date, blend, d.price AS buy, e.price AS sell,
             CASE WHEN blend >= d.price THEN 'up' ELSE 'down' END AS signal
             FROM b JOIN daily d ON d.item_id = b.item_id AND d.obs_date = b.run_date
             JOIN daily e ON e.item_id = b.item_id AND e.obs_date = b.end_day
             WHERE b.end_day <= DATE '2025-06-30' AND d.price > 0 AND e.price IS NOT NULL"""},
    """SELECT run_id, signal, run_date, count(*) AS n_items, 100 * avg((blend - buy) / buy) AS forecast_pct,
       100 * avg((sell - buy) / buy) AS return_pct, 100 * median((sell - buy) / buy) AS median_return_pct,
       100 * avg(CASE WHEN (signal = 'up' AND sell > buy) OR (signal = 'down' AND sell < buy) THEN 1.0 ELSE 0 END) AS hit_pct
FROM t GROUP BY ALL""")
