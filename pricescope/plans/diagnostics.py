"""Catalog-wide diagnostics: item outlook, set medians, screener and search.

Each fact is first reduced to one row per item (snapshot aggregate, final
forecast per model, terminal error, metrics) and only then joined to the
catalog, so every join is item-to-item and cannot fan out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricescope.functions import display
from pricescope.functions.arith import change_ratio
from pricescope.functions.text import contains_text
from pricescope.operators import forecasts as fc_ops
from pricescope.operators.forecasts import latest_run_rows
from pricescope.operators.lineage import materialize
from pricescope.operators.metrics_table import clean_metrics
from pricescope.operators.quantiles import approx_quantiles, pooled_median
from pricescope.operators.ranking import global_rank
from pricescope.plans.backtest import terminal_errors
from pricescope.plans.common import (CLEAN_CATALOG_SQL, DAILY_PRICES_SQL,
                                     DEFAULT_AS_OF, FORECASTS_SQL, METRICS_SQL,
                                     Raw, sql_with)
from pricescope.plans.forecasting import latest_finals

# Sets and rarities left out of the per-set diagnostics.
EXCLUDED_SETS = ["Promo Set 2"]
EXCLUDED_RARITIES = ["Epic"]
# Filter value meaning "no filter".
ALL = "All"

OUTLOOK_COLUMNS = [
    "item_id", "label", "set_name", "rarity", "current_price", "price_30d_ago",
    "samp_ent_30d", "chronos_pred", "gru_pred", "blended_pred", "change_30d_usd",
    "change_30d_ratio", "chronos_change_ratio", "gru_change_ratio",
    "blended_change_ratio"]


def outlook(raw: Raw, as_of) -> DataFrame:
    """One row per catalogued item with prices, entropy, latest finals,
    blend and changes."""
    snap = raw.snapshots(as_of, {"past30": 30}).select(
        "item_id", "current_price", F.col("past30_price").alias("price_30d_ago"))
    finals = latest_finals(raw.forecasts(with_runs=False, latest_only=True))
    metrics = clean_metrics(raw.metrics).select("item_id", "samp_ent_30d")
    cur = F.col("current_price")
    blended = fc_ops.blend("chronos_pred", "gru_pred")
    out = (raw.catalog().select("item_id", "label", "set_name", "rarity")
           .join(snap, "item_id", "left")
           .join(metrics, "item_id", "left")
           .join(finals, "item_id", "left")
           .withColumn("blended_pred", blended))
    return out.select(
        "item_id", "label", "set_name", "rarity", "current_price", "price_30d_ago",
        "samp_ent_30d", "chronos_pred", "gru_pred", "blended_pred",
        (cur - F.col("price_30d_ago")).alias("change_30d_usd"),
        change_ratio(cur, F.col("price_30d_ago")).alias("change_30d_ratio"),
        change_ratio(F.col("chronos_pred"), cur).alias("chronos_change_ratio"),
        change_ratio(F.col("gru_pred"), cur).alias("gru_change_ratio"),
        change_ratio(F.col("blended_pred"), cur).alias("blended_change_ratio"))


def item_outlook(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One joined row per catalogued item (see ``outlook``)."""
    return outlook(Raw(spark, base_dir), as_of)


SET_MEASURES = {
    "median_change_usd": "change_30d_usd",
    "median_change_ratio": "change_30d_ratio",
    "median_chronos_ratio": "chronos_change_ratio",
    "median_gru_ratio": "gru_change_ratio",
    "median_blended_ratio": "blended_change_ratio",
}
SET_COLUMNS = ["set_name", *SET_MEASURES, "mean_samp_ent", "n_items"]


def _diagnosable(out: DataFrame) -> DataFrame:
    return out.where(
        F.col("set_name").isNotNull() & F.col("rarity").isNotNull()
        & ~F.col("set_name").isin(*EXCLUDED_SETS)
        & ~F.col("rarity").isin(*EXCLUDED_RARITIES))


def set_diagnostics(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per set: exact medians of realised and forecast changes, mean entropy."""
    rows = materialize(_diagnosable(outlook(Raw(spark, base_dir), as_of)).select(
        "set_name", "samp_ent_30d", *SET_MEASURES.values()))
    base = rows.groupBy("set_name").agg(F.avg("samp_ent_30d").alias("mean_samp_ent"),
                                        F.count("*").alias("n_items"))
    med = pooled_median(rows, ["set_name"], list(SET_MEASURES.values()), suffix="_m")
    return base.join(med, "set_name", "left").select(
        "set_name", *[F.col(src + "_m").alias(dst) for dst, src in SET_MEASURES.items()],
        "mean_samp_ent", "n_items")


def approx_set_medians(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """``set_diagnostics`` with sketch medians (rank error within 1%)."""
    rows = _diagnosable(outlook(Raw(spark, base_dir), as_of))
    aggs = [approx_quantiles(src, [0.5])[0].alias(dst) for dst, src in SET_MEASURES.items()]
    return rows.groupBy("set_name").agg(
        *aggs, F.avg("samp_ent_30d").alias("mean_samp_ent"),
        F.count("*").alias("n_items")).select(*SET_COLUMNS)


DIAGNOSTIC_COLUMNS = ["item_id", "label", "current_price", "blended_pred",
                      "blended_change_ratio", "chronos_change_ratio",
                      "gru_change_ratio", "samp_ent_30d"]


def diagnostics_rows(raw: Raw, as_of) -> DataFrame:
    out = outlook(raw, as_of).select(*DIAGNOSTIC_COLUMNS)
    return global_rank(out, [F.desc_nulls_last("samp_ent_30d"), F.asc("item_id")],
                       name="entropy_rank")


def item_diagnostics(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per catalogued item: price, blend, changes and entropy, ranked by
    entropy (highest first, missing last)."""
    return diagnostics_rows(Raw(spark, base_dir), as_of).select(
        *DIAGNOSTIC_COLUMNS, "entropy_rank")


def _facet(col: str, value: str | None) -> Column:
    if value is None or value == ALL:
        return F.lit(True)
    return F.col(col) == F.lit(value)


def catalog_search(spark: SparkSession, base_dir: str, text: str = "",
                   set_name: str | None = None, rarity: str | None = None) -> DataFrame:
    """Catalogued cards whose label contains ``text`` (any case, literally)."""
    cat = Raw(spark, base_dir).catalog()
    cond = contains_text(F.col("label"), text) & _facet("set_name", set_name) & _facet(
        "rarity", rarity)
    return cat.where(cond).select("item_id", "catalog_id", "label", "set_name", "rarity")


SCREENER_COLUMNS = ["item_id", "label", "set_name", "rarity", "current_price",
                    "chronos_pred", "chronos_change_pct", "gru_pred", "gru_change_pct",
                    "chronos_mape_pct", "gru_mape_pct", "samp_ent_30d", "hurst_30d",
                    "cv_30d"]


def screener_rows(raw: Raw, as_of, text: str = "", set_name: str | None = None,
                  rarity: str | None = None) -> DataFrame:
    cat = raw.catalog().where(contains_text(F.col("label"), text)
                              & _facet("set_name", set_name) & _facet("rarity", rarity))
    cur = raw.latest_daily(as_of).select(
        "item_id", F.col("price").alias("current_price"))
    fc = raw.forecasts(with_runs=False)
    finals = latest_finals(latest_run_rows(fc))
    mape = fc_ops.pivot_models(terminal_errors(raw, as_of, fc), "mape_pct", "_mape_pct")
    metrics = clean_metrics(raw.metrics).select("item_id", "samp_ent_30d", "hurst_30d",
                                                "cv_30d")
    out = (cat.select("item_id", "label", "set_name", "rarity")
              .join(cur, "item_id", "left").join(finals, "item_id", "left")
              .join(mape, "item_id", "left").join(metrics, "item_id", "left"))
    price = F.col("current_price")

    def pct(pred: str) -> Column:
        return F.when((price > 0) & F.col(pred).isNotNull(),
                      100 * (F.col(pred) - price) / price)
    return (out.withColumn("chronos_change_pct", pct("chronos_pred"))
               .withColumn("gru_change_pct", pct("gru_pred"))
               .select(*SCREENER_COLUMNS))


def screener(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, text: str = "",
             set_name: str | None = None, rarity: str | None = None) -> DataFrame:
    """Searchable item table with forecasts, terminal errors and metrics."""
    return screener_rows(Raw(spark, base_dir), as_of, text, set_name, rarity)


PAGE_COLUMNS = ["rank", "item_id", "label", "current_price", "chronos_change_pct",
                "gru_change_pct", "chronos_mape_pct", "gru_mape_pct", "samp_ent_30d",
                "hurst_30d", "cv_30d"]


def sort_key(column: str, descending: bool) -> Column:
    """Sort order for a screener column; null sorts as the smallest value."""
    col = F.collate(F.col(column), "UNICODE") if column == "label" else F.col(column)
    return col.desc_nulls_last() if descending else col.asc_nulls_first()


def screener_page(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, text: str = "",
                  set_name: str | None = None, rarity: str | None = None,
                  sort_by: str = "current_price", descending: bool = True,
                  page: int = 1, size: int = 15) -> DataFrame:
    """One sorted page of the screener table, with its 1-based rank."""
    rows = screener_rows(Raw(spark, base_dir), as_of, text, set_name, rarity)
    order = [sort_key(sort_by, descending), F.asc("item_id")]
    first, last = (page - 1) * size + 1, page * size
    return global_rank(rows, order).where(F.col("rank").between(first, last)).select(
        F.col("rank").cast("int").alias("rank"), *PAGE_COLUMNS[1:])


def facet_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct set names, rarities and labels with their code-point order."""
    cat = Raw(spark, base_dir).catalog()
    facets = F.explode(F.array(*[
        F.struct(F.lit(c).alias("facet"), F.col(c).alias("value"))
        for c in ("set_name", "rarity", "label")])).alias("f")
    values = (cat.select(facets).select("f.facet", "f.value")
                 .where(F.col("value").isNotNull()).distinct())
    return global_rank(values, [F.asc("value")], within=["facet"], name="position").select(
        "facet", "value", "position")


def most_expensive(raw: Raw, as_of) -> DataFrame:
    cur = raw.latest_daily(as_of).where(F.col("price").isNotNull())
    return (raw.catalog().select("item_id", "label").join(cur, "item_id")
               .orderBy(F.desc("price"), F.asc("item_id")).limit(1)
               .select("item_id", "label", F.col("price").alias("current_price"),
                       F.col("obs_date").alias("current_day")))


def most_expensive_item(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The catalogued item with the highest current price (the default card)."""
    return most_expensive(Raw(spark, base_dir), as_of)


def history_by_label(spark: SparkSession, base_dir: str, label: str | None = None,
                     as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily history of every item with the given label (default: the label
    of the most expensive item)."""
    raw = Raw(spark, base_dir)
    cat = raw.catalog()
    if label is None:
        wanted = most_expensive(raw, as_of).select("label")
        items = cat.join(wanted, "label", "left_semi")
    else:
        items = cat.where(F.col("label") == F.lit(label))
    daily = raw.daily_prices(as_of=as_of)
    return daily.join(items.select("item_id"), "item_id", "left_semi").select(
        "item_id", "obs_date", "price")


def format_report(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Item diagnostics with display text for money, percentages and entropy."""
    return outlook(Raw(spark, base_dir), as_of).select(
        "item_id", "label",
        display.money(F.col("current_price")).alias("price_text"),
        display.money(F.col("blended_pred")).alias("blend_text"),
        display.percent(F.col("blended_change_ratio")).alias("trend_text"),
        display.percent(F.col("chronos_change_ratio")).alias("chronos_text"),
        display.percent(F.col("gru_change_ratio")).alias("gru_text"),
        display.decimals(F.col("samp_ent_30d"), 3).alias("entropy_text"),
        display.direction(F.col("blended_change_ratio")).alias("direction"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the default parameters.

_OUTLOOK = """
SELECT c.item_id, c.label, c.set_name, c.rarity, s.current_price, s.price_30d_ago,
       m.samp_ent_30d, w.chronos_pred, w.gru_pred,
       CASE WHEN w.chronos_pred IS NULL AND w.gru_pred IS NULL THEN NULL
            ELSE (coalesce(w.chronos_pred, 0) + coalesce(w.gru_pred, 0))
                 / ((w.chronos_pred IS NOT NULL)::INT + (w.gru_pred IS NOT NULL)::INT) END AS blended_pred
FROM catalog c
LEFT JOIN (
  SELECT cur.item_id, cur.price AS current_price, p30.price AS price_30d_ago
  FROM (SELECT * FROM daily WHERE obs_date <= DATE '2025-06-30'
        QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY obs_date DESC) = 1) cur
  LEFT JOIN (SELECT * FROM daily WHERE obs_date <= DATE '2025-05-31'
        QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY obs_date DESC) = 1) p30 USING (item_id)
) s USING (item_id)
LEFT JOIN m USING (item_id)
LEFT JOIN w USING (item_id)
"""

_OUTLOOK_CTES = {
    "daily": DAILY_PRICES_SQL, "catalog": CLEAN_CATALOG_SQL, "fc": FORECASTS_SQL,
    "m": METRICS_SQL,
    "t": "SELECT *, max(run_id) OVER (PARTITION BY model) AS latest_run FROM fc",
    "l": "SELECT * FROM t WHERE run_id = latest_run",
    "f": """SELECT * FROM l QUALIFY row_number() OVER
            (PARTITION BY model, item_id, run_id ORDER BY target_date DESC) = 1""",
    "w": """SELECT item_id, max(pred_price) FILTER (WHERE model = 'chronos') AS chronos_pred,
            max(pred_price) FILTER (WHERE model = 'gru') AS gru_pred FROM f GROUP BY item_id""",
    "o0": _OUTLOOK,
    "o": """SELECT *, current_price - price_30d_ago AS change_30d_usd,
            CASE WHEN price_30d_ago <> 0 THEN (current_price - price_30d_ago) / price_30d_ago END AS change_30d_ratio,
            CASE WHEN current_price <> 0 THEN (chronos_pred - current_price) / current_price END AS chronos_change_ratio,
            CASE WHEN current_price <> 0 THEN (gru_pred - current_price) / current_price END AS gru_change_ratio,
            CASE WHEN current_price <> 0 THEN (blended_pred - current_price) / current_price END AS blended_change_ratio
            FROM o0""",
}

ITEM_OUTLOOK_SQL = sql_with(_OUTLOOK_CTES, "SELECT " + ", ".join(OUTLOOK_COLUMNS) + " FROM o")

SET_DIAGNOSTICS_SQL = sql_with(
    _OUTLOOK_CTES,
    """SELECT set_name, median(change_30d_usd) AS median_change_usd,
       median(change_30d_ratio) AS median_change_ratio,
       median(chronos_change_ratio) AS median_chronos_ratio,
       median(gru_change_ratio) AS median_gru_ratio,
       median(blended_change_ratio) AS median_blended_ratio,
       avg(samp_ent_30d) AS mean_samp_ent, count(*) AS n_items
FROM o WHERE set_name IS NOT NULL AND rarity IS NOT NULL
  AND set_name <> 'Promo Set 2' AND rarity <> 'Epic'
GROUP BY set_name""")

ITEM_DIAGNOSTICS_SQL = sql_with(
    _OUTLOOK_CTES,
    """SELECT item_id, label, current_price, blended_pred, blended_change_ratio,
       chronos_change_ratio, gru_change_ratio, samp_ent_30d,
       CAST(row_number() OVER (ORDER BY samp_ent_30d DESC NULLS LAST, item_id) AS INTEGER) AS entropy_rank
FROM o""")

CATALOG_SEARCH_SQL = sql_with(
    {"catalog": CLEAN_CATALOG_SQL},
    "SELECT item_id, catalog_id, label, set_name, rarity FROM catalog")

_SCREENER_CTES = {
    **_OUTLOOK_CTES,
    "daily365": "SELECT * FROM daily WHERE obs_date BETWEEN DATE '2025-06-30' - INTERVAL 365 DAY AND DATE '2025-06-30'",
    "sf": """SELECT * FROM t WHERE run_id < latest_run QUALIFY row_number() OVER
             (PARTITION BY model, item_id, run_id ORDER BY target_date DESC) = 1""",
    "mm": """SELECT sf.model, sf.item_id, sf.run_id, sf.pred_price, d.price AS actual FROM sf
             LEFT JOIN daily365 d ON d.item_id = sf.item_id
               AND d.obs_date BETWEEN sf.target_date - 2 AND sf.target_date + 2
             QUALIFY row_number() OVER (PARTITION BY sf.model, sf.item_id, sf.run_id
               ORDER BY abs(d.obs_date - sf.target_date), d.obs_date) = 1""",
    "mape": """SELECT item_id,
               100 * avg(abs(pred_price - actual) / actual) FILTER (WHERE actual > 0 AND model = 'chronos') AS chronos_mape_pct,
               100 * avg(abs(pred_price - actual) / actual) FILTER (WHERE actual > 0 AND model = 'gru') AS gru_mape_pct
               FROM mm GROUP BY item_id""",
    "scr": """SELECT o.item_id, o.label, o.set_name, o.rarity, o.current_price,
              o.chronos_pred,
              CASE WHEN o.current_price > 0 AND o.chronos_pred IS NOT NULL
                   THEN 100 * (o.chronos_pred - o.current_price) / o.current_price END AS chronos_change_pct,
              o.gru_pred,
              CASE WHEN o.current_price > 0 AND o.gru_pred IS NOT NULL
                   THEN 100 * (o.gru_pred - o.current_price) / o.current_price END AS gru_change_pct,
              mape.chronos_mape_pct, mape.gru_mape_pct, m.samp_ent_30d, m.hurst_30d, m.cv_30d
              FROM o LEFT JOIN mape USING (item_id) LEFT JOIN m USING (item_id)""",
}

SCREENER_SQL = sql_with(_SCREENER_CTES, "SELECT * FROM scr")

SCREENER_PAGE_SQL = sql_with(
    _SCREENER_CTES,
    """SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY current_price DESC NULLS LAST, item_id) AS INTEGER) AS rank,
         item_id, label, current_price, chronos_change_pct, gru_change_pct, chronos_mape_pct,
         gru_mape_pct, samp_ent_30d, hurst_30d, cv_30d FROM scr) WHERE rank BETWEEN 1 AND 15""")

FACET_VALUES_SQL = sql_with(
    {"catalog": CLEAN_CATALOG_SQL,
     "v": """SELECT DISTINCT 'set_name' AS facet, set_name AS value FROM catalog WHERE set_name IS NOT NULL
             UNION ALL SELECT DISTINCT 'rarity', rarity FROM catalog WHERE rarity IS NOT NULL
             UNION ALL SELECT DISTINCT 'label', label FROM catalog WHERE label IS NOT NULL"""},
    """SELECT facet, value, CAST(row_number() OVER (PARTITION BY facet ORDER BY value COLLATE "binary") AS INTEGER) AS position FROM v""")

MOST_EXPENSIVE_ITEM_SQL = sql_with(
    {"daily": DAILY_PRICES_SQL, "catalog": CLEAN_CATALOG_SQL,
     "cur": """SELECT * FROM daily WHERE obs_date <= DATE '2025-06-30'
               QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY obs_date DESC) = 1"""},
    """SELECT c.item_id, c.label, cur.price AS current_price, cur.obs_date AS current_day
FROM catalog c JOIN cur USING (item_id) WHERE cur.price IS NOT NULL
ORDER BY cur.price DESC, c.item_id LIMIT 1""")

HISTORY_BY_LABEL_SQL = sql_with(
    {"daily": DAILY_PRICES_SQL, "catalog": CLEAN_CATALOG_SQL,
     "cur": """SELECT * FROM daily WHERE obs_date <= DATE '2025-06-30'
               QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY obs_date DESC) = 1""",
     "top": """SELECT c.label FROM catalog c JOIN cur USING (item_id) WHERE cur.price IS NOT NULL
               ORDER BY cur.price DESC, c.item_id LIMIT 1"""},
    """SELECT d.item_id, d.obs_date, d.price FROM daily d
WHERE d.obs_date <= DATE '2025-06-30'
  AND d.item_id IN (SELECT item_id FROM catalog WHERE label = (SELECT label FROM top))""")

def _money_sql(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL THEN 'N/A' ELSE (CASE WHEN {x} < 0 THEN '-' ELSE '' END) || '$' || "
            f"format('{{:,.2f}}', round(abs(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,12))), 2)) END")


def _pct_sql(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL THEN 'N/A' ELSE (CASE WHEN {x} >= 0 THEN '+' ELSE '-' END) || "
            f"CAST(round(abs(CAST(CAST({x} * 100 AS VARCHAR) AS DECIMAL(38,12))), 2) AS VARCHAR) || '%' END")


FORMAT_REPORT_SQL = sql_with(
    {**_OUTLOOK_CTES},
    f"""SELECT item_id, label, {_money_sql('current_price')} AS price_text,
       {_money_sql('blended_pred')} AS blend_text,
       {_pct_sql('blended_change_ratio')} AS trend_text,
       {_pct_sql('chronos_change_ratio')} AS chronos_text,
       {_pct_sql('gru_change_ratio')} AS gru_text,
       CASE WHEN samp_ent_30d IS NULL THEN 'N/A' ELSE (CASE WHEN samp_ent_30d < 0 THEN '-' ELSE '' END) ||
         CAST(round(abs(CAST(CAST(samp_ent_30d AS VARCHAR) AS DECIMAL(38,12))), 3) AS VARCHAR) END AS entropy_text,
       CASE WHEN blended_change_ratio >= 0 THEN 'up' WHEN blended_change_ratio < 0 THEN 'down' END AS direction
FROM o""")
