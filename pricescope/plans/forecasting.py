"""Forecast jobs: live and shadow runs, final points, blends and revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricescope.functions.arith import change_ratio, ratio
from pricescope.operators import forecasts as fc_ops
from pricescope.operators import prices
from pricescope.operators.metrics_table import METRIC_COLUMNS, clean_metrics
from pricescope.plans.common import (DAILY_PRICES_SQL, DEFAULT_AS_OF, FORECASTS_SQL,
                                     METRICS_SQL, Raw, sql_with)

FC_COLUMNS = ["model", "item_id", "run_id", "target_date", "pred_price",
              "conf_low", "conf_high"]


def last_days(pulls: DataFrame, as_of) -> DataFrame:
    """(item_id, last_day, current_price): each item's latest daily row."""
    return prices.latest_daily(pulls, as_of).select(
        "item_id", F.col("obs_date").alias("last_day"),
        F.col("price").alias("current_price"))


def live_rows(fc: DataFrame, last: DataFrame, days: int | None = None) -> DataFrame:
    """Rows of each (model, item)'s latest run that lie after its last day."""
    tagged = fc_ops.tag_item_scope(fc).where(~F.col("is_shadow"))
    rows = tagged.join(last, "item_id").where(F.col("target_date") > F.col("last_day"))
    if days is not None:
        rows = rows.where(F.col("target_date") <= F.date_add("last_day", days))
    return rows


def shadow_rows(fc: DataFrame, last: DataFrame, ahead: int) -> DataFrame:
    """Earlier registered runs' rows with run_date < target <= last_day + ahead."""
    tagged = fc_ops.tag_item_scope(fc).where(
        F.col("is_shadow") & F.col("run_date").isNotNull())
    return tagged.join(last, "item_id").where(
        (F.col("target_date") > F.col("run_date"))
        & (F.col("target_date") <= F.date_add("last_day", ahead)))


def live_forecasts(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                   days: int | None = None) -> DataFrame:
    """Current forecast of every item and model after its last observed day."""
    raw = Raw(spark, base_dir)
    rows = live_rows(raw.forecasts(with_runs=False), last_days(raw.pulls, as_of), days)
    return rows.select(*FC_COLUMNS, "last_day")


def shadow_forecasts(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                     ahead: int = 0) -> DataFrame:
    """Earlier runs' forecasts, kept for backtests and shadow lines."""
    raw = Raw(spark, base_dir)
    rows = shadow_rows(raw.forecasts(), last_days(raw.pulls, as_of), ahead)
    return rows.select("model", "item_id", "run_id", "run_date", "target_date",
                       "pred_price", "conf_low", "conf_high")


def latest_run_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    """All rows of each model's most recent run."""
    return Raw(spark, base_dir).forecasts(with_runs=False, latest_only=True).select(*FC_COLUMNS)


def terminal_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run's final prediction per model and item."""
    raw = Raw(spark, base_dir)
    final = fc_ops.final_points(raw.forecasts(with_runs=False))
    return fc_ops.with_run_dates(final, raw.runs).select(
        "model", "item_id", "run_id", "run_date", "target_date", "pred_price",
        "conf_low", "conf_high", "horizon_days")


def blended_forecast_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day-by-day mean of the models' latest-run predictions."""
    fc = Raw(spark, base_dir).forecasts(with_runs=False, latest_only=True)
    wide = fc_ops.pivot_models(fc, "pred_price", "_pred", ["item_id", "target_date"])
    preds = F.array_compact(F.array("chronos_pred", "gru_pred"))
    return wide.select("item_id", "target_date", "chronos_pred", "gru_pred",
                       fc_ops.blend("chronos_pred", "gru_pred").alias("blend"),
                       F.size(preds).cast("int").alias("n_models"))


def forecast_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change of each model's final prediction from one run to the next."""
    final = fc_ops.final_points(Raw(spark, base_dir).forecasts(with_runs=False))
    w = Window.partitionBy("model", "item_id").orderBy("run_id")
    prev = final.select(
        "model", "item_id", "run_id", "pred_price",
        F.lag("run_id").over(w).alias("prev_run_id"),
        F.lag("pred_price").over(w).alias("prev_pred"))
    rev = F.col("pred_price") - F.col("prev_pred")
    return prev.select("model", "item_id", "run_id", "pred_price", "prev_run_id",
                       "prev_pred", rev.alias("revision_usd"),
                       ratio(rev, F.col("prev_pred")).alias("revision_ratio"))


def latest_finals(latest: DataFrame) -> DataFrame:
    """(item_id, chronos_pred, gru_pred): final points of the models' latest runs.

    ``latest`` holds the rows of those runs only."""
    return fc_ops.pivot_models(fc_ops.final_points(latest), "pred_price", "_pred")


def model_disagreement(spark: SparkSession, base_dir: str,
                       as_of=DEFAULT_AS_OF) -> DataFrame:
    """Items where both models have a latest final prediction, and their gap."""
    raw = Raw(spark, base_dir)
    both = latest_finals(raw.forecasts(with_runs=False, latest_only=True)).where(
        F.col("chronos_pred").isNotNull() & F.col("gru_pred").isNotNull())
    cur = raw.latest_daily(as_of).select(
        "item_id", F.col("price").alias("current_price"))
    gap = F.col("chronos_pred") - F.col("gru_pred")
    return both.join(cur, "item_id", "left").select(
        "item_id", "chronos_pred", "gru_pred", "current_price", gap.alias("gap_usd"),
        ratio(gap, F.col("current_price")).alias("gap_ratio"))


def distinct_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The runs each model made for each item, with dates and target span."""
    raw = Raw(spark, base_dir)
    runs = raw.forecasts(with_runs=False).groupBy("model", "item_id", "run_id").agg(
        F.count_distinct("target_date").alias("n_targets"),
        F.min("target_date").alias("first_target"),
        F.max("target_date").alias("last_target"))
    return runs.join(fc_ops.run_dates(raw.runs), "run_id", "left").select(
        "model", "item_id", "run_id", "run_date", "n_targets", "first_target",
        "last_target")


def item_status(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                items=None) -> DataFrame:
    """Status card per priced item: price, last update, live finals, blend,
    trend direction and series metrics (optionally for some items only)."""
    raw = Raw(spark, base_dir, items)
    cur = raw.latest_daily(as_of).select(
        "item_id", F.col("price").alias("current_price"),
        F.col("obs_date").alias("last_update"))
    live = fc_ops.tag_item_scope(raw.forecasts(with_runs=False)).where(~F.col("is_shadow"))
    finals = fc_ops.pivot_models(fc_ops.final_points(live.drop("latest_run", "is_shadow")),
                                 "pred_price", "_final")
    trend = change_ratio(F.col("blend"), F.col("current_price"))
    out = (cur.join(finals, "item_id", "left")
              .withColumn("blend", fc_ops.blend("chronos_final", "gru_final"))
              .withColumn("blend_change_ratio", trend)
              .join(clean_metrics(raw.metrics), "item_id", "left"))
    direction = (F.when(F.col("blend_change_ratio") >= 0, "up")
                 .when(F.col("blend_change_ratio") < 0, "down"))
    return out.select("item_id", "current_price", "last_update", "chronos_final",
                      "gru_final", "blend", "blend_change_ratio",
                      direction.alias("direction"), *METRIC_COLUMNS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the default parameters.

_LAST = ("SELECT item_id, obs_date AS last_day, price AS current_price FROM daily "
         "WHERE obs_date <= DATE '2025-06-30' "
         "QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY obs_date DESC) = 1")
_ITEM_SCOPE = "SELECT *, max(run_id) OVER (PARTITION BY model, item_id) AS latest_run FROM fc"
_MODEL_SCOPE = "SELECT *, max(run_id) OVER (PARTITION BY model) AS latest_run FROM fc"
_FINAL = ("SELECT * FROM {src} QUALIFY row_number() OVER "
          "(PARTITION BY model, item_id, run_id ORDER BY target_date DESC) = 1")

LIVE_FORECASTS_SQL = sql_with(
    {"daily": DAILY_PRICES_SQL, "fc": FORECASTS_SQL, "last": _LAST, "t": _ITEM_SCOPE},
    """SELECT t.model, t.item_id, t.run_id, t.target_date, t.pred_price, t.conf_low,
       t.conf_high, l.last_day
FROM t JOIN last l USING (item_id) WHERE t.run_id = t.latest_run AND t.target_date > l.last_day""")

SHADOW_FORECASTS_SQL = sql_with(
    {"daily": DAILY_PRICES_SQL, "fc": FORECASTS_SQL, "last": _LAST, "t": _ITEM_SCOPE},
    """SELECT t.model, t.item_id, t.run_id, t.run_date, t.target_date, t.pred_price,
       t.conf_low, t.conf_high
FROM t JOIN last l USING (item_id)
WHERE t.run_id < t.latest_run AND t.run_date IS NOT NULL
  AND t.target_date > t.run_date AND t.target_date <= l.last_day""")

LATEST_RUN_FORECASTS_SQL = sql_with(
    {"fc": FORECASTS_SQL, "t": _MODEL_SCOPE},
    """SELECT model, item_id, run_id, target_date, pred_price, conf_low, conf_high
FROM t WHERE run_id = latest_run""")

TERMINAL_FORECAST_SQL = sql_with(
    {"fc": FORECASTS_SQL, "f": _FINAL.format(src="fc")},
    """SELECT model, item_id, run_id, run_date, target_date, pred_price, conf_low,
       conf_high, horizon_days FROM f""")

BLENDED_FORECAST_CURVE_SQL = sql_with(
    {"fc": FORECASTS_SQL, "t": _MODEL_SCOPE,
     "l": "SELECT * FROM t WHERE run_id = latest_run"},
    """SELECT item_id, target_date,
       max(pred_price) FILTER (WHERE model = 'chronos') AS chronos_pred,
       max(pred_price) FILTER (WHERE model = 'gru') AS gru_pred,
       avg(pred_price) AS blend, CAST(count(pred_price) AS INTEGER) AS n_models
FROM l GROUP BY item_id, target_date""")

FORECAST_REVISIONS_SQL = sql_with(
    {"fc": FORECASTS_SQL, "f": _FINAL.format(src="fc"),
     "p": """SELECT model, item_id, run_id, pred_price,
             lag(run_id) OVER (PARTITION BY model, item_id ORDER BY run_id) AS prev_run_id,
             lag(pred_price) OVER (PARTITION BY model, item_id ORDER BY run_id) AS prev_pred FROM f"""},
    """SELECT model, item_id, run_id, pred_price, prev_run_id, prev_pred,
       pred_price - prev_pred AS revision_usd,
       CASE WHEN prev_pred <> 0 THEN (pred_price - prev_pred) / prev_pred END AS revision_ratio
FROM p""")

_LATEST_FINALS = {
    "t": _MODEL_SCOPE, "l": "SELECT * FROM t WHERE run_id = latest_run",
    "f": _FINAL.format(src="l"),
    "w": """SELECT item_id,
            max(pred_price) FILTER (WHERE model = 'chronos') AS chronos_pred,
            max(pred_price) FILTER (WHERE model = 'gru') AS gru_pred FROM f GROUP BY item_id""",
}

MODEL_DISAGREEMENT_SQL = sql_with(
    {"daily": DAILY_PRICES_SQL, "fc": FORECASTS_SQL, "last": _LAST, **_LATEST_FINALS},
    """SELECT w.item_id, w.chronos_pred, w.gru_pred, l.current_price,
       w.chronos_pred - w.gru_pred AS gap_usd,
       CASE WHEN l.current_price <> 0 THEN (w.chronos_pred - w.gru_pred) / l.current_price END AS gap_ratio
FROM w LEFT JOIN last l USING (item_id)
WHERE w.chronos_pred IS NOT NULL AND w.gru_pred IS NOT NULL""")

DISTINCT_RUNS_SQL = sql_with(
    {"fc": FORECASTS_SQL},
    """SELECT model, item_id, run_id, any_value(run_date) AS run_date,
       count(DISTINCT target_date) AS n_targets, min(target_date) AS first_target,
       max(target_date) AS last_target
FROM fc GROUP BY model, item_id, run_id""")

ITEM_STATUS_SQL = sql_with(
    {"daily": DAILY_PRICES_SQL, "fc": FORECASTS_SQL, "last": _LAST, "m": METRICS_SQL,
     "t": _ITEM_SCOPE, "l": "SELECT * FROM t WHERE run_id = latest_run",
     "f": _FINAL.format(src="l"),
     "w": """SELECT item_id,
            max(pred_price) FILTER (WHERE model = 'chronos') AS chronos_final,
            max(pred_price) FILTER (WHERE model = 'gru') AS gru_final FROM f GROUP BY item_id""",
     "b": """SELECT item_id, chronos_final, gru_final,
            CASE WHEN chronos_final IS NULL AND gru_final IS NULL THEN NULL
                 ELSE (coalesce(chronos_final, 0) + coalesce(gru_final, 0))
                      / ((chronos_final IS NOT NULL)::INT + (gru_final IS NOT NULL)::INT) END AS blend
            FROM w"""},
    """SELECT l.item_id, l.current_price, l.last_day AS last_update, b.chronos_final, b.gru_final,
       b.blend,
       CASE WHEN l.current_price <> 0 THEN (b.blend - l.current_price) / l.current_price END AS blend_change_ratio,
       CASE WHEN l.current_price <> 0 AND b.blend IS NOT NULL
            THEN CASE WHEN (b.blend - l.current_price) / l.current_price >= 0 THEN 'up' ELSE 'down' END END AS direction,
       m.samp_ent_30d, m.hurst_30d, m.cv_30d, m.skewness_30d, m.days_in_30d, m.lifetime_days
FROM last l LEFT JOIN b USING (item_id) LEFT JOIN m USING (item_id)""")


def run_item_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model and run: items forecast, and how many of the previous run's
    items it dropped or newly added (runs ordered by run_id per model)."""
    fc = Raw(spark, base_dir).forecasts(with_runs=False)
    items = fc.select("model", "run_id", "item_id").distinct()
    runs = items.select("model", "run_id").distinct()
    prev = runs.withColumn("prev_run_id", F.lag("run_id").over(
        Window.partitionBy("model").orderBy("run_id")))
    cur = items.join(prev, ["model", "run_id"])
    before = items.select("model", F.col("run_id").alias("prev_run_id"), "item_id",
                          F.lit(True).alias("_before"))
    now = items.select("model", "run_id", "item_id", F.lit(True).alias("_now"))
    kept_or_new = cur.join(before, ["model", "prev_run_id", "item_id"], "left")
    dropped = (prev.join(before, ["model", "prev_run_id"])
               .join(now, ["model", "run_id", "item_id"], "left_anti"))
    counts = kept_or_new.groupBy("model", "run_id", "prev_run_id").agg(
        F.count("*").alias("n_items"),
        F.count_if(F.col("_before").isNull() & F.col("prev_run_id").isNotNull()).alias("n_new"))
    lost = dropped.groupBy("model", "run_id").agg(F.count("*").alias("n_dropped"))
    return counts.join(lost, ["model", "run_id"], "left").select(
        "model", "run_id", "prev_run_id", "n_items", "n_new",
        F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"))


RUN_ITEM_COVERAGE_SQL = sql_with(
    {"fc": FORECASTS_SQL,
     "i": "SELECT DISTINCT model, run_id, item_id FROM fc",
     "r": """SELECT model, run_id, lag(run_id) OVER (PARTITION BY model ORDER BY run_id) AS prev_run_id
             FROM (SELECT DISTINCT model, run_id FROM i)"""},
    """SELECT r.model, r.run_id, r.prev_run_id,
       (SELECT count(*) FROM i WHERE i.model = r.model AND i.run_id = r.run_id) AS n_items,
       CASE WHEN r.prev_run_id IS NULL THEN 0 ELSE
         (SELECT count(*) FROM i WHERE i.model = r.model AND i.run_id = r.run_id
            AND i.item_id NOT IN (SELECT item_id FROM i p WHERE p.model = r.model AND p.run_id = r.prev_run_id)) END AS n_new,
       CASE WHEN r.prev_run_id IS NULL THEN 0 ELSE
         (SELECT count(*) FROM i p WHERE p.model = r.model AND p.run_id = r.prev_run_id
            AND p.item_id NOT IN (SELECT item_id FROM i WHERE i.model = r.model AND i.run_id = r.run_id)) END AS n_dropped
FROM r""")
