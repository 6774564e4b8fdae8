"""Baseline forecasts and their rolling-origin evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricescope.functions.arith import ratio
from pricescope.functions.keys import as_date
from pricescope.operators import baselines, prices
from pricescope.plans.common import DAILY_PRICES_SQL, DEFAULT_AS_OF, Raw, sql_with
from pricescope.sources.sinks import write_table


def baseline_forecasts(spark: SparkSession, base_dir: str, horizon: int = 30) -> DataFrame:
    """No-change, trailing-mean and drift forecasts for every item and run."""
    raw = Raw(spark, base_dir)
    return baselines.baseline_forecasts(raw.daily_prices(), raw.runs, horizon)


def publish_baseline_forecasts(spark: SparkSession, base_dir: str, out_path: str,
                               horizon: int = 30) -> None:
    """Write the baseline forecast table, partitioned by model and run."""
    write_table(baseline_forecasts(spark, base_dir, horizon), out_path,
                partition_by=["model", "run_id"])


def rolling_origin_evaluation(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                              horizon: int = 30) -> DataFrame:
    """Baseline forecasts scored against later actual prices, per model and
    horizon, pooled over items and runs."""
    raw = Raw(spark, base_dir)
    daily = raw.daily_prices()
    actuals = daily.where(F.col("price").isNotNull() & (F.col("price") != 0)
                          & (F.col("obs_date") <= F.lit(as_date(as_of))))
    scored = baselines.scored_baselines(daily, actuals, raw.runs, horizon)
    err = F.abs(F.col("pred_price") - F.col("actual"))
    return scored.groupBy(
        "model", F.datediff("target_date", "run_date").cast("int").alias("horizon_days")).agg(
        F.count("*").alias("n_rows"),
        (100 * ratio(F.sum(err), F.sum("actual"))).alias("wmape_error_pct"),
        F.avg(err).alias("mae_error_usd"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the default parameters.

_BASELINE = """
WITH r AS (SELECT run_id, CAST(run_date AS DATE) AS run_date FROM model_runs),
d AS (SELECT item_id, obs_date, price FROM daily WHERE price IS NOT NULL),
st AS (
  SELECT r.run_id, r.run_date, d.item_id,
         arg_max(d.price, d.obs_date) AS p_l, max(d.obs_date) AS d_l,
         arg_min(d.price, d.obs_date) AS p_f, min(d.obs_date) AS d_f,
         avg(d.price) FILTER (WHERE d.obs_date > r.run_date - 7) AS mean,
         min(d.price) FILTER (WHERE d.obs_date > r.run_date - 7) AS lo,
         max(d.price) FILTER (WHERE d.obs_date > r.run_date - 7) AS hi
  FROM r JOIN d ON d.obs_date <= r.run_date GROUP BY r.run_id, r.run_date, d.item_id),
t AS (SELECT st.*, CAST(st.run_date + CAST(g.h AS INTEGER) AS DATE) AS target_date
      FROM st CROSS JOIN range(1, 31) g(h))
SELECT 'persistence' AS model, item_id, run_id, run_date, target_date, p_l AS pred_price,
       NULL::DOUBLE AS conf_low, NULL::DOUBLE AS conf_high FROM t
UNION ALL
SELECT 'trailing_mean', item_id, run_id, run_date, target_date, mean, lo, hi FROM t WHERE mean IS NOT NULL
UNION ALL
SELECT 'drift', item_id, run_id, run_date, target_date,
       CASE WHEN d_l = d_f THEN p_l ELSE p_l + (target_date - d_l) * (p_l - p_f) / (d_l - d_f) END,
       NULL, NULL FROM t
"""

BASELINE_FORECASTS_SQL = sql_with({"daily": DAILY_PRICES_SQL},
                                  "SELECT * FROM (" + _BASELINE + ")")

ROLLING_ORIGIN_EVALUATION_SQL = sql_with(
    {"daily": DAILY_PRICES_SQL, "b": _BASELINE,
     "a": """SELECT item_id, obs_date, price FROM daily WHERE obs_date <= DATE '2025-06-30'
             AND price IS NOT NULL AND price <> 0"""},
    """SELECT b.model, CAST(b.target_date - b.run_date AS INTEGER) AS horizon_days, count(*) AS n_rows,
       CASE WHEN sum(a.price) <> 0 THEN 100 * sum(abs(b.pred_price - a.price)) / sum(a.price) END AS wmape_error_pct,
       avg(abs(b.pred_price - a.price)) AS mae_error_usd
FROM b JOIN a ON a.item_id = b.item_id AND a.obs_date = b.target_date
GROUP BY b.model, b.target_date - b.run_date""")
