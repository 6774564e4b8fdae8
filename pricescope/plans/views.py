"""Chart series per item: history, the live forecast bridged from the current
price, and earlier runs bridged from their run-date price."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricescope.functions.keys import as_date
from pricescope.operators import forecasts as fc_ops
from pricescope.operators import prices
from pricescope.plans.common import (CLEAN_CATALOG_SQL, DAILY_PRICES_SQL,
                                     DEFAULT_AS_OF, FORECASTS_SQL, Raw, sql_with)

VIEW_COLUMNS = ["item_id", "kind", "model", "run_id", "day", "price", "conf_low",
                "conf_high"]


def _null(type_name: str):
    return F.lit(None).cast(type_name)


def forecast_view(raw: Raw, as_of, days: int | None) -> DataFrame:
    """Chart series; ``days=None`` is the all-time view."""
    daily = raw.daily_prices(as_of=as_of)
    last = raw.latest_daily(as_of).select(
        "item_id", F.col("obs_date").alias("last_day"),
        F.col("price").alias("current_price"))
    hist = fc_ops.dealt(daily, raw.parts, "item_id").join(last, "item_id")
    if days is not None:
        hist = hist.where(F.col("obs_date") >= F.date_sub("last_day", days))
    history = hist.select("item_id", F.lit("history").alias("kind"), _null("string").alias("model"),
                          _null("bigint").alias("run_id"), F.col("obs_date").alias("day"),
                          "price", _null("double").alias("conf_low"), _null("double").alias("conf_high"))

    return history.unionByName(forecast_points(fc_ops.tag_item_scope(raw.forecasts()).join(last, "item_id"), daily, days))


def forecast_points(fc: DataFrame, daily: DataFrame, days: int | None) -> DataFrame:
    """Visible forecast points, and before each run's first one the price it starts from.

    ``fc`` is tagged by vintage and knows each item's ``last_day`` and
    ``current_price``.  A live run starts from the current price, an earlier one
    from the price on its run date, if there is one.
    """
    target, last_day, shadow = F.col("target_date"), F.col("last_day"), F.col("is_shadow")
    live = ~shadow & (target > last_day)
    earlier = shadow & F.col("run_date").isNotNull() & (target > F.col("run_date"))
    if days is None:
        earlier = earlier & (target <= last_day)
    else:
        live, earlier = (c & (target <= F.date_add("last_day", days)) for c in (live, earlier))
    order = Window.partitionBy("model", "item_id", "run_id").orderBy("target_date")
    first = F.row_number().over(order) == 1
    shown = (fc.where(live | earlier).withColumn("starts_live", first & ~shadow)
             .withColumn("anchor_day", F.when(first & shadow, F.col("run_date"))))
    anchors = daily.select("item_id", F.col("obs_date").alias("anchor_day"), F.col("price").alias("anchor_price"),
                           F.lit(True).alias("anchored"))

    def point(day: str, price: str, low: Column, high: Column) -> Column:
        return F.struct(F.col(day).alias("day"), F.col(price).alias("price"), low.alias("conf_low"), high.alias("conf_high"))
    own_price = F.when(F.col("model") == "chronos", F.col("current_price"))
    bridge = (F.when(F.col("starts_live"), point("last_day", "current_price", own_price, own_price))
              .when(F.col("anchored"), point("anchor_day", "anchor_price", _null("double"), _null("double"))))
    own = point("target_date", "pred_price", F.col("conf_low"), F.col("conf_high"))
    points = F.explode(F.array_compact(F.array(own, bridge))).alias("p")
    return shown.join(anchors, ["item_id", "anchor_day"], "left").select(
        "item_id", F.when(shadow, "shadow").otherwise("live").alias("kind"), "model", "run_id", points).select(
        "item_id", "kind", "model", "run_id", "p.*")


def forecast_view_zoom(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                       days: int = 30, items=None) -> DataFrame:
    """30 days of history, the bridged live forecast and bridged earlier runs."""
    return forecast_view(Raw(spark, base_dir, items), as_of, days)


def forecast_view_all(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                      items=None) -> DataFrame:
    """Full history, the whole bridged live forecast and earlier runs up to
    the last actual."""
    return forecast_view(Raw(spark, base_dir, items), as_of, None)


def static_forecast_window(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                           days: int = 30) -> DataFrame:
    """History and every forecast point within ``days`` of ``as_of``, for
    catalogued items, with the model-scope shadow flag."""
    raw = Raw(spark, base_dir)
    as_of = as_date(as_of)
    lo, hi = as_of - dt.timedelta(days=days), as_of + dt.timedelta(days=days)
    items = raw.catalog().select("item_id")
    daily = prices.daily_prices(raw.pulls, as_of=as_of, since=lo).join(
        items, "item_id", "left_semi")
    history = daily.select("item_id", F.lit("history").alias("kind"),
                           _null("string").alias("model"), _null("bigint").alias("run_id"),
                           F.col("obs_date").alias("day"), "price",
                           _null("double").alias("conf_low"), _null("double").alias("conf_high"),
                           F.lit(None).cast("boolean").alias("is_shadow"))
    fc = fc_ops.tag_model_scope(raw.forecasts(with_runs=False)).where(
        F.col("target_date").between(F.lit(lo), F.lit(hi))).join(items, "item_id", "left_semi")
    forecast = fc.select("item_id", F.lit("forecast").alias("kind"), "model", "run_id",
                         F.col("target_date").alias("day"), F.col("pred_price").alias("price"),
                         "conf_low", "conf_high", "is_shadow")
    return history.unionByName(forecast)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the default parameters.

def _view_sql(days: int | None) -> str:
    hist_cond = "" if days is None else f"AND d.obs_date >= l.last_day - INTERVAL {days} DAY"
    live_cond = "" if days is None else f"AND t.target_date <= l.last_day + INTERVAL {days} DAY"
    shadow_cond = ("AND t.target_date <= l.last_day" if days is None
                   else f"AND t.target_date <= l.last_day + INTERVAL {days} DAY")
    return sql_with(
        {"daily0": DAILY_PRICES_SQL,
         "daily": "SELECT * FROM daily0 WHERE obs_date <= DATE '2025-06-30'",
         "fc": FORECASTS_SQL,
         "l": """SELECT item_id, obs_date AS last_day, price AS current_price FROM daily
                 QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY obs_date DESC) = 1""",
         "t": "SELECT *, max(run_id) OVER (PARTITION BY model, item_id) AS latest_run FROM fc",
         "live": f"""SELECT t.* FROM t JOIN l USING (item_id) WHERE t.run_id = t.latest_run
                     AND t.target_date > l.last_day {live_cond}""",
         "shadow": f"""SELECT t.* FROM t JOIN l USING (item_id) WHERE t.run_id < t.latest_run
                       AND t.run_date IS NOT NULL AND t.target_date > t.run_date {shadow_cond}"""},
        f"""SELECT d.item_id, 'history' AS kind, NULL::VARCHAR AS model, NULL::BIGINT AS run_id,
       d.obs_date AS day, d.price, NULL::DOUBLE AS conf_low, NULL::DOUBLE AS conf_high
FROM daily d JOIN l USING (item_id) WHERE TRUE {hist_cond}
UNION ALL SELECT item_id, 'live', model, run_id, target_date, pred_price, conf_low, conf_high FROM live
UNION ALL SELECT DISTINCT v.item_id, 'live', v.model, v.run_id, l.last_day, l.current_price,
       CASE WHEN v.model = 'chronos' THEN l.current_price END,
       CASE WHEN v.model = 'chronos' THEN l.current_price END
FROM live v JOIN l USING (item_id)
UNION ALL SELECT item_id, 'shadow', model, run_id, target_date, pred_price, conf_low, conf_high FROM shadow
UNION ALL SELECT s.item_id, 'shadow', s.model, s.run_id, s.run_date, d.price, NULL, NULL
FROM (SELECT DISTINCT item_id, model, run_id, run_date FROM shadow) s
JOIN daily d ON d.item_id = s.item_id AND d.obs_date = s.run_date""")


FORECAST_VIEW_ZOOM_SQL = _view_sql(30)
FORECAST_VIEW_ALL_SQL = _view_sql(None)

STATIC_FORECAST_WINDOW_SQL = sql_with(
    {"daily": DAILY_PRICES_SQL, "catalog": CLEAN_CATALOG_SQL, "fc": FORECASTS_SQL,
     "t": "SELECT *, max(run_id) OVER (PARTITION BY model) AS latest_run FROM fc"},
    """SELECT item_id, 'history' AS kind, NULL::VARCHAR AS model, NULL::BIGINT AS run_id,
       obs_date AS day, price, NULL::DOUBLE AS conf_low, NULL::DOUBLE AS conf_high,
       NULL::BOOLEAN AS is_shadow
FROM daily WHERE obs_date BETWEEN DATE '2025-05-31' AND DATE '2025-06-30'
  AND item_id IN (SELECT item_id FROM catalog)
UNION ALL
SELECT item_id, 'forecast', model, run_id, target_date, pred_price, conf_low, conf_high,
       run_id < latest_run
FROM t WHERE target_date BETWEEN DATE '2025-05-31' AND DATE '2025-07-30'
  AND item_id IN (SELECT item_id FROM catalog)""")
