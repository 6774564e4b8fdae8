"""Backtests: earlier-run forecasts scored against actual prices and against
the no-change (persistence) forecast anchored at the run.

Two anchoring rules exist:

* calendar – anchor priced exactly on the run date, horizon in calendar days
  (``scored_forecasts`` and everything built on it);
* ordinal – anchor is the last price strictly before the run's first
  target, horizon is the position within the run (``backtest_ordinal``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricescope.functions.arith import ape, ratio, sign
from pricescope.functions.keys import as_date
from pricescope.operators import forecasts as fc_ops
from pricescope.operators.asof import nearest_price, prior_price
from pricescope.operators.lineage import materialize
from pricescope.operators.quantiles import (approx_quantiles, bounded_median,
                                            pooled_median)
from pricescope.plans.common import (CLEAN_CATALOG_SQL, DAILY_PRICES_SQL,
                                     DEFAULT_AS_OF, FORECASTS_SQL, Raw, sql_with)
from pricescope.sources.sinks import write_table

SCORED_COLUMNS = ["model", "item_id", "run_id", "run_date", "target_date",
                  "horizon_days", "pred_price", "actual_price", "anchor_price",
                  "ape", "naive_ape"]


def score(fc: DataFrame, daily: DataFrame, parts: int | None = None) -> DataFrame:
    """Shadow rows of registered runs matched to the actual price on the
    target day and the anchor price on the run date (both required).

    Keeps ``conf_low`` / ``conf_high`` for interval checks.  ``parts`` sets the
    number of partitions of both joins, into which ``daily`` is already dealt.
    """
    shadow = fc_ops.tag_item_scope(fc).where(
        F.col("is_shadow") & F.col("run_date").isNotNull())
    actual = daily.select("item_id", F.col("obs_date").alias("target_date"),
                          F.col("price").alias("actual_price"))
    anchor = daily.select("item_id", F.col("obs_date").alias("run_date"),
                          F.col("price").alias("anchor_price"))
    matched = fc_ops.dealt(shadow, parts, "item_id", "target_date").join(actual, ["item_id", "target_date"])
    scored = fc_ops.dealt(matched, parts, "item_id", "run_date").join(anchor, ["item_id", "run_date"])
    return scored.select(
        "model", "item_id", "run_id", "run_date", "target_date", "horizon_days",
        "pred_price", "actual_price", "anchor_price",
        ape(F.col("pred_price"), F.col("actual_price")).alias("ape"),
        ape(F.col("anchor_price"), F.col("actual_price")).alias("naive_ape"),
        "conf_low", "conf_high")


def scored_rows(raw: Raw, as_of, models=None) -> DataFrame:
    daily = raw.daily_prices(as_of=as_of)
    return score(raw.forecasts(models=models), daily, raw.parts)


def scored_forecasts(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every earlier-run forecast with its actual and run-date anchor prices."""
    return scored_rows(Raw(spark, base_dir), as_of).select(*SCORED_COLUMNS)


def backtest_calendar(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                      models=fc_ops.MODELS, items=None) -> DataFrame:
    """Per model, item and calendar horizon: APE statistics against persistence.

    Groups hold one item's runs at one horizon, so exact medians are bounded.
    """
    s = scored_rows(Raw(spark, base_dir, items), as_of, tuple(models))
    return s.groupBy("model", "item_id", "horizon_days").agg(
        bounded_median("ape").alias("median_ape"),
        F.min("ape").alias("min_ape"), F.max("ape").alias("max_ape"),
        bounded_median("naive_ape").alias("median_naive_ape"),
        F.count("*").alias("n_rows"), F.count("ape").alias("n_scored"))


def backtest_ordinal(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per model, item and position in the run, with a strictly prior anchor."""
    raw = Raw(spark, base_dir)
    as_of = as_date(as_of)
    daily = raw.daily_prices(as_of=as_of, since=as_of - dt.timedelta(days=365))
    fc = raw.forecasts(with_runs=False)
    pos = F.row_number().over(
        Window.partitionBy("model", "item_id", "run_id").orderBy("target_date"))
    first = F.min("target_date").over(Window.partitionBy("model", "item_id", "run_id"))
    shadow = (fc_ops.tag_model_scope(fc)
              .withColumn("horizon", pos).withColumn("first_target", first)
              .where(F.col("is_shadow") & (F.col("horizon") <= 30)))
    probes = shadow.select("model", "item_id", "run_id", "first_target").distinct()
    anchors = prior_price(probes, daily, "first_target", ["model", "run_id"], raw.parts)
    actual = fc_ops.dealt(daily.select("item_id", F.col("obs_date").alias("target_date"),
                                       F.col("price").alias("actual_price")), raw.parts, "item_id", "target_date")
    run = ["model", "item_id", "run_id"]
    anchored = fc_ops.dealt(shadow, raw.parts, *run).join(
        fc_ops.dealt(anchors.select(*run, "anchor_price"), raw.parts, *run), run)
    rows = (fc_ops.dealt(anchored, raw.parts, "item_id", "target_date").join(actual, ["item_id", "target_date"])
                  .where((F.col("anchor_price") > 0) & (F.col("actual_price") > 0))
                  .select("model", "item_id", "horizon",
                          ape(F.col("pred_price"), F.col("actual_price")).alias("ape"),
                          ape(F.col("anchor_price"), F.col("actual_price")).alias("naive_ape")))
    return rows.groupBy("model", "item_id", F.col("horizon").cast("int").alias("horizon")).agg(
        bounded_median("ape").alias("median_ape"),
        F.min("ape").alias("min_ape"), F.max("ape").alias("max_ape"),
        bounded_median("naive_ape").alias("median_naive_ape"),
        F.count("*").alias("n"))


def run_anchor_prior(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per model, item and run: the last known price before the first target."""
    raw = Raw(spark, base_dir)
    runs = raw.forecasts(with_runs=False).groupBy("model", "item_id", "run_id").agg(
        F.min("target_date").alias("first_target"))
    daily = raw.daily_prices(as_of=as_of)
    return prior_price(runs, daily, "first_target", ["model", "run_id"], raw.parts).select(
        "model", "item_id", "run_id", "first_target", "anchor_date", "anchor_price")


def nearest_actual(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                   tolerance_days: int = 2) -> DataFrame:
    """Every forecast point with the observed price nearest its target day."""
    raw = Raw(spark, base_dir)
    points = raw.forecasts(with_runs=False).select(
        "model", "item_id", "run_id", "target_date", "pred_price")
    daily = raw.daily_prices(as_of=as_of)
    return nearest_price(points, daily, ["model", "item_id", "run_id", "target_date"],
                         tolerance_days)


def terminal_errors(raw: Raw, as_of, fc: DataFrame | None = None) -> DataFrame:
    """Per (model, item_id): terminal MAPE of its shadow runs (model scope).

    ``fc`` may pass in forecast rows already built for the same job.
    """
    as_of = as_date(as_of)
    daily = raw.daily_prices(as_of=as_of, since=as_of - dt.timedelta(days=365))
    fc = raw.forecasts(with_runs=False) if fc is None else fc
    shadow = fc_ops.tag_model_scope(fc).where(
        F.col("is_shadow")).drop("latest_run", "is_shadow")
    finals = fc_ops.final_points(shadow).select(
        "model", "item_id", "run_id", "target_date", "pred_price")
    matched = nearest_price(finals, daily, ["model", "item_id", "run_id"], 2)
    err = F.when(F.col("actual_price") > 0,
                 ape(F.col("pred_price"), F.col("actual_price")))
    return matched.groupBy("model", "item_id").agg(
        F.count("*").alias("n_runs"), F.count(err).alias("n_scored"),
        (F.avg(err) * 100).alias("mape_pct"))


def terminal_mape(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per model and item: MAPE of shadow runs' final points vs nearest actual."""
    return terminal_errors(Raw(spark, base_dir), as_of)


def baseline_curve(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Persistence error curve per model and calendar horizon, all items pooled."""
    s = materialize(scored_rows(Raw(spark, base_dir), as_of).select(
        "model", "horizon_days", "naive_ape"))
    keys = ["model", "horizon_days"]
    med = pooled_median(s, keys, ["naive_ape"], suffix="_median", count_suffix="_n")
    return s.select(*keys).distinct().join(med, keys, "left").select(
        *keys, F.col("naive_ape_median").alias("median_naive_ape"),
        F.coalesce("naive_ape_n", F.lit(0)).alias("n_scored"))


def _complete(s: DataFrame) -> DataFrame:
    return s.where(F.col("pred_price").isNotNull() & F.col("actual_price").isNotNull()
                   & F.col("anchor_price").isNotNull())


def accuracy_rows(s: DataFrame) -> DataFrame:
    """Global accuracy per model and horizon day from scored rows."""
    rows = _complete(s).where(F.col("horizon_days").between(1, 30))
    err = F.abs(F.col("pred_price") - F.col("actual_price"))
    same_trend = (sign(F.col("pred_price") - F.col("anchor_price"))
                  == sign(F.col("actual_price") - F.col("anchor_price")))
    per = rows.groupBy("model", F.col("horizon_days").alias("horizon_day")).agg(
        (100 * ratio(F.sum(err), F.sum("actual_price"))).alias("wmape_error_pct"),
        F.avg(err).alias("mae_error_usd"),
        (100 * F.avg(same_trend.cast("double"))).alias("trend_accuracy_pct"),
        F.count("*").alias("n_rows"))
    last = F.max_by("trend_accuracy_pct", "horizon_day").over(Window.partitionBy("model"))
    return per.select("model", "horizon_day", "wmape_error_pct", "mae_error_usd",
                      "trend_accuracy_pct", last.alias("macro_trend_accuracy_pct"),
                      "n_rows")


def accuracy_report(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """wMAPE, MAE and trend accuracy per model and forecast day."""
    return accuracy_rows(scored_rows(Raw(spark, base_dir), as_of))


def publish_accuracy(spark: SparkSession, base_dir: str, out_path: str,
                     as_of=DEFAULT_AS_OF) -> None:
    """Write the accuracy table."""
    write_table(accuracy_report(spark, base_dir, as_of), out_path)


def interval_coverage(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How often the probabilistic model's interval held the actual price."""
    s = scored_rows(Raw(spark, base_dir), as_of, ("chronos",)).where(
        F.col("actual_price").isNotNull() & F.col("conf_low").isNotNull()
        & F.col("conf_high").isNotNull())
    inside = F.col("actual_price").between(F.col("conf_low"), F.col("conf_high"))
    below = F.col("actual_price") < F.col("conf_low")
    return s.groupBy("horizon_days").agg(
        F.count("*").alias("n_rows"),
        (100 * F.avg(inside.cast("double"))).alias("coverage_pct"),
        F.avg(F.col("conf_high") - F.col("conf_low")).alias("mean_width_usd"),
        (100 * F.avg(below.cast("double"))).alias("below_pct"))


def model_skill_vs_persistence(spark: SparkSession, base_dir: str,
                               as_of=DEFAULT_AS_OF) -> DataFrame:
    """1 - MAE(model) / MAE(no-change) per model and calendar horizon."""
    s = _complete(scored_rows(Raw(spark, base_dir), as_of))
    per = s.groupBy("model", "horizon_days").agg(
        F.avg(F.abs(F.col("pred_price") - F.col("actual_price"))).alias("mae_model"),
        F.avg(F.abs(F.col("anchor_price") - F.col("actual_price"))).alias("mae_naive"),
        F.count("*").alias("n_rows"))
    return per.select("model", "horizon_days", "mae_model", "mae_naive",
                      (1 - ratio(F.col("mae_model"), F.col("mae_naive"))).alias("skill"),
                      "n_rows")


def backtest_by_set(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Shadow-run error and baseline error per card set, model and horizon."""
    raw = Raw(spark, base_dir)
    sets = raw.catalog().where(F.col("set_name").isNotNull()).select("item_id", "set_name")
    keys = ["set_name", "model", "horizon_days"]
    s = materialize(scored_rows(raw, as_of).join(sets, "item_id").select(
        *keys, "ape", "naive_ape"))
    med = pooled_median(s, keys, ["ape", "naive_ape"], suffix="_median", count_suffix="_n")
    return s.select(*keys).distinct().join(med, keys, "left").select(
        *keys, F.col("ape_median").alias("median_ape"),
        F.col("naive_ape_median").alias("median_naive_ape"),
        F.coalesce("ape_n", F.lit(0)).alias("n_scored"))


def approx_horizon_error_quantiles(spark: SparkSession, base_dir: str,
                                   as_of=DEFAULT_AS_OF) -> DataFrame:
    """Approximate p50 and p90 of APE per model and horizon (rank error <= 1%)."""
    s = scored_rows(Raw(spark, base_dir), as_of).where(F.col("ape").isNotNull())
    q = approx_quantiles("ape", [0.5, 0.9])
    return s.groupBy("model", "horizon_days").agg(
        F.count("*").alias("n_scored"), q.alias("q")).select(
        "model", "horizon_days", "n_scored", F.col("q")[0].alias("p50_ape"),
        F.col("q")[1].alias("p90_ape"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the default parameters.

_SCORED = """
SELECT f.model, f.item_id, f.run_id, f.run_date, f.target_date, f.horizon_days, f.pred_price,
       a.price AS actual_price, r.price AS anchor_price,
       CASE WHEN a.price <> 0 THEN abs(f.pred_price - a.price) / a.price END AS ape,
       CASE WHEN a.price <> 0 THEN abs(r.price - a.price) / a.price END AS naive_ape,
       f.conf_low, f.conf_high
FROM (SELECT *, max(run_id) OVER (PARTITION BY model, item_id) AS latest_run FROM fc) f
JOIN (SELECT * FROM daily WHERE obs_date <= DATE '2025-06-30') a
  ON a.item_id = f.item_id AND a.obs_date = f.target_date
JOIN (SELECT * FROM daily WHERE obs_date <= DATE '2025-06-30') r
  ON r.item_id = f.item_id AND r.obs_date = f.run_date
WHERE f.run_id < f.latest_run AND f.run_date IS NOT NULL
"""

_SCORED_CTES = {"daily": DAILY_PRICES_SQL, "fc": FORECASTS_SQL, "scored": _SCORED}

SCORED_FORECASTS_SQL = sql_with(
    _SCORED_CTES,
    """SELECT model, item_id, run_id, run_date, target_date, horizon_days, pred_price,
       actual_price, anchor_price, ape, naive_ape FROM scored""")

BACKTEST_CALENDAR_SQL = sql_with(
    _SCORED_CTES,
    """SELECT model, item_id, horizon_days, median(ape) AS median_ape, min(ape) AS min_ape,
       max(ape) AS max_ape, median(naive_ape) AS median_naive_ape, count(*) AS n_rows,
       count(ape) AS n_scored
FROM scored GROUP BY model, item_id, horizon_days""")

BACKTEST_ORDINAL_SQL = sql_with(
    {"daily0": DAILY_PRICES_SQL,
     "daily": "SELECT * FROM daily0 WHERE obs_date BETWEEN DATE '2025-06-30' - INTERVAL 365 DAY AND DATE '2025-06-30'",
     "fc": FORECASTS_SQL,
     "t": """SELECT *, max(run_id) OVER (PARTITION BY model) AS latest_run,
             row_number() OVER (PARTITION BY model, item_id, run_id ORDER BY target_date) AS horizon,
             min(target_date) OVER (PARTITION BY model, item_id, run_id) AS first_target FROM fc""",
     "s": "SELECT * FROM t WHERE run_id < latest_run AND horizon <= 30",
     "p": "SELECT DISTINCT model, item_id, run_id, first_target FROM s",
     "an": """SELECT p.model, p.item_id, p.run_id, d.price AS anchor_price FROM p
              LEFT JOIN daily d ON d.item_id = p.item_id AND d.obs_date < p.first_target
              QUALIFY row_number() OVER (PARTITION BY p.model, p.item_id, p.run_id
                                         ORDER BY d.obs_date DESC NULLS LAST) = 1""",
     "r": """SELECT s.model, s.item_id, s.horizon,
             abs(s.pred_price - a.price) / a.price AS ape,
             abs(an.anchor_price - a.price) / a.price AS naive_ape
             FROM s JOIN an USING (model, item_id, run_id)
             JOIN daily a ON a.item_id = s.item_id AND a.obs_date = s.target_date
             WHERE an.anchor_price > 0 AND a.price > 0"""},
    """SELECT model, item_id, CAST(horizon AS INTEGER) AS horizon, median(ape) AS median_ape,
       min(ape) AS min_ape, max(ape) AS max_ape, median(naive_ape) AS median_naive_ape,
       count(*) AS n FROM r GROUP BY model, item_id, horizon""")

RUN_ANCHOR_PRIOR_SQL = sql_with(
    {"daily": DAILY_PRICES_SQL, "fc": FORECASTS_SQL,
     "p": "SELECT model, item_id, run_id, min(target_date) AS first_target FROM fc GROUP BY ALL"},
    """SELECT p.model, p.item_id, p.run_id, p.first_target, d.obs_date AS anchor_date,
       d.price AS anchor_price FROM p
LEFT JOIN (SELECT * FROM daily WHERE obs_date <= DATE '2025-06-30') d
  ON d.item_id = p.item_id AND d.obs_date < p.first_target
QUALIFY row_number() OVER (PARTITION BY p.model, p.item_id, p.run_id
                           ORDER BY d.obs_date DESC NULLS LAST) = 1""")

NEAREST_ACTUAL_SQL = sql_with(
    {"daily": DAILY_PRICES_SQL, "fc": FORECASTS_SQL},
    """SELECT f.model, f.item_id, f.run_id, f.target_date, f.pred_price,
       d.obs_date AS matched_date, d.price AS actual_price,
       CAST(d.obs_date - f.target_date AS INTEGER) AS distance_days
FROM fc f LEFT JOIN (SELECT * FROM daily WHERE obs_date <= DATE '2025-06-30') d
  ON d.item_id = f.item_id AND d.obs_date BETWEEN f.target_date - 2 AND f.target_date + 2
QUALIFY row_number() OVER (PARTITION BY f.model, f.item_id, f.run_id, f.target_date
        ORDER BY abs(d.obs_date - f.target_date), d.obs_date) = 1""")

TERMINAL_MAPE_SQL = sql_with(
    {"daily0": DAILY_PRICES_SQL,
     "daily": "SELECT * FROM daily0 WHERE obs_date BETWEEN DATE '2025-06-30' - INTERVAL 365 DAY AND DATE '2025-06-30'",
     "fc": FORECASTS_SQL,
     "t": "SELECT *, max(run_id) OVER (PARTITION BY model) AS latest_run FROM fc",
     "f": """SELECT * FROM t WHERE run_id < latest_run QUALIFY row_number() OVER
             (PARTITION BY model, item_id, run_id ORDER BY target_date DESC) = 1""",
     "m": """SELECT f.model, f.item_id, f.run_id, f.pred_price, d.price AS actual FROM f
             LEFT JOIN daily d ON d.item_id = f.item_id
               AND d.obs_date BETWEEN f.target_date - 2 AND f.target_date + 2
             QUALIFY row_number() OVER (PARTITION BY f.model, f.item_id, f.run_id
               ORDER BY abs(d.obs_date - f.target_date), d.obs_date) = 1"""},
    """SELECT model, item_id, count(*) AS n_runs, count(*) FILTER (WHERE actual > 0) AS n_scored,
       100 * avg(abs(pred_price - actual) / actual) FILTER (WHERE actual > 0) AS mape_pct
FROM m GROUP BY model, item_id""")

BASELINE_CURVE_SQL = sql_with(
    _SCORED_CTES,
    """SELECT model, horizon_days, median(naive_ape) AS median_naive_ape,
       count(naive_ape) AS n_scored FROM scored GROUP BY model, horizon_days""")

ACCURACY_REPORT_SQL = sql_with(
    {**_SCORED_CTES,
     "r": """SELECT * FROM scored WHERE horizon_days BETWEEN 1 AND 30 AND pred_price IS NOT NULL
             AND actual_price IS NOT NULL AND anchor_price IS NOT NULL""",
     "a": """SELECT model, horizon_days AS horizon_day,
             CASE WHEN sum(actual_price) <> 0 THEN 100 * sum(abs(pred_price - actual_price)) / sum(actual_price) END AS wmape_error_pct,
             avg(abs(pred_price - actual_price)) AS mae_error_usd,
             100 * avg(CASE WHEN sign(pred_price - anchor_price) = sign(actual_price - anchor_price) THEN 1.0 ELSE 0.0 END) AS trend_accuracy_pct,
             count(*) AS n_rows FROM r GROUP BY model, horizon_days"""},
    """SELECT model, horizon_day, wmape_error_pct, mae_error_usd, trend_accuracy_pct,
       first_value(trend_accuracy_pct) OVER (PARTITION BY model ORDER BY horizon_day DESC) AS macro_trend_accuracy_pct,
       n_rows FROM a""")

INTERVAL_COVERAGE_SQL = sql_with(
    _SCORED_CTES,
    """SELECT horizon_days, count(*) AS n_rows,
       100 * avg(CASE WHEN actual_price BETWEEN conf_low AND conf_high THEN 1.0 ELSE 0.0 END) AS coverage_pct,
       avg(conf_high - conf_low) AS mean_width_usd,
       100 * avg(CASE WHEN actual_price < conf_low THEN 1.0 ELSE 0.0 END) AS below_pct
FROM scored WHERE model = 'chronos' AND actual_price IS NOT NULL AND conf_low IS NOT NULL
  AND conf_high IS NOT NULL GROUP BY horizon_days""")

MODEL_SKILL_VS_PERSISTENCE_SQL = sql_with(
    _SCORED_CTES,
    """SELECT model, horizon_days, avg(abs(pred_price - actual_price)) AS mae_model,
       avg(abs(anchor_price - actual_price)) AS mae_naive,
       CASE WHEN avg(abs(anchor_price - actual_price)) <> 0
            THEN 1 - avg(abs(pred_price - actual_price)) / avg(abs(anchor_price - actual_price)) END AS skill,
       count(*) AS n_rows
FROM scored WHERE pred_price IS NOT NULL AND actual_price IS NOT NULL AND anchor_price IS NOT NULL
GROUP BY model, horizon_days""")

BACKTEST_BY_SET_SQL = sql_with(
    {**_SCORED_CTES, "catalog": CLEAN_CATALOG_SQL},
    """SELECT c.set_name, s.model, s.horizon_days, median(s.ape) AS median_ape,
       median(s.naive_ape) AS median_naive_ape, count(s.ape) AS n_scored
FROM scored s JOIN catalog c USING (item_id) WHERE c.set_name IS NOT NULL
GROUP BY c.set_name, s.model, s.horizon_days""")


def forecast_bias(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Whether a model runs hot or cold: per model and calendar horizon, the
    mean signed error, the mean signed percent error and the share of
    over-forecasts, over scored rows with a non-null prediction and a
    positive actual price."""
    s = scored_rows(Raw(spark, base_dir), as_of).where(
        F.col("pred_price").isNotNull() & (F.col("actual_price") > 0))
    err = F.col("pred_price") - F.col("actual_price")
    return s.groupBy("model", "horizon_days").agg(
        F.count("*").alias("n_rows"),
        F.avg(err).alias("mean_error_usd"),
        (100 * F.avg(err / F.col("actual_price"))).alias("mean_error_pct"),
        (100 * F.avg((err > 0).cast("double"))).alias("over_forecast_pct"))


FORECAST_BIAS_SQL = sql_with(
    _SCORED_CTES,
    """SELECT model, horizon_days, count(*) AS n_rows,
       avg(pred_price - actual_price) AS mean_error_usd,
       100 * avg((pred_price - actual_price) / actual_price) AS mean_error_pct,
       100 * avg(CASE WHEN pred_price > actual_price THEN 1.0 ELSE 0.0 END) AS over_forecast_pct
FROM scored WHERE pred_price IS NOT NULL AND actual_price > 0
GROUP BY model, horizon_days""")
