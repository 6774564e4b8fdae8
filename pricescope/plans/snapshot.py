"""The denormalised tables a static dashboard loads, published together."""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricescope.functions.keys import as_date
from pricescope.operators import forecasts as fc_ops
from pricescope.operators.metrics_table import clean_metrics
from pricescope.plans.common import (CLEAN_CATALOG_SQL, DAILY_PRICES_SQL,
                                     DEFAULT_AS_OF, METRICS_SQL, Raw, sql_with)
from pricescope.plans.diagnostics import facet_values, most_expensive
from pricescope.plans.market import MOVER_COLUMNS, mover_candidates, movers_from
from pricescope.sources.sinks import write_table

HISTORY_DAYS = 365
ITEM_COLUMNS = ["item_id", "label", "set_name", "rarity", "current_price", "current_day",
                "samp_ent_30d", "hurst_30d", "cv_30d", "skewness_30d"]


def item_info(raw: Raw, as_of) -> DataFrame:
    cur = raw.latest_daily(as_of).select(
        "item_id", F.col("price").alias("current_price"), F.col("obs_date").alias("current_day"))
    metrics = clean_metrics(raw.metrics).drop("days_in_30d", "lifetime_days")
    return (raw.catalog().join(cur, "item_id", "left").join(metrics, "item_id", "left")
               .select(*ITEM_COLUMNS))


def dashboard_snapshot(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Item info table of the dashboard snapshot (see ``publish_dashboard``)."""
    return item_info(Raw(spark, base_dir), as_of)


def dashboard_tables(spark: SparkSession, base_dir: str,
                     as_of=DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """All tables of the snapshot, catalogued items only."""
    raw = Raw(spark, base_dir)
    as_of = as_date(as_of)
    cat = raw.catalog()
    labels = cat.select("item_id", "label")
    cands = mover_candidates(raw.pulls, as_of, 7).join(labels.select("item_id"), "item_id",
                                                       "left_semi")
    history = raw.daily_prices(as_of=as_of, since=as_of - dt.timedelta(days=HISTORY_DAYS)).join(
        labels, "item_id")
    forecasts = (fc_ops.tag_model_scope(raw.forecasts()).drop("latest_run")
                 .join(labels, "item_id"))
    return {
        "items": item_info(raw, as_of),
        "movers": movers_from(cands, cat, 1).select(*MOVER_COLUMNS),
        "history": history.select("item_id", "label", "obs_date", "price"),
        "forecasts": forecasts,
        "facets": facet_values(spark, base_dir),
        "default_card": most_expensive(raw, as_of),
    }


def publish_dashboard(spark: SparkSession, base_dir: str, out_dir: str,
                      as_of=DEFAULT_AS_OF) -> None:
    """Write every snapshot table below ``out_dir`` (each replaced whole)."""
    partitions = {"history": ["obs_date"], "forecasts": ["model"]}
    for name, df in dashboard_tables(spark, base_dir, as_of).items():
        write_table(df, posixpath.join(out_dir, name), partition_by=partitions.get(name))


DASHBOARD_SNAPSHOT_SQL = sql_with(
    {"daily": DAILY_PRICES_SQL, "catalog": CLEAN_CATALOG_SQL, "m": METRICS_SQL,
     "cur": """SELECT * FROM daily WHERE obs_date <= DATE '2025-06-30'
               QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY obs_date DESC) = 1"""},
    """SELECT c.item_id, c.label, c.set_name, c.rarity, cur.price AS current_price,
       cur.obs_date AS current_day, m.samp_ent_30d, m.hurst_30d, m.cv_30d, m.skewness_30d
FROM catalog c LEFT JOIN cur USING (item_id) LEFT JOIN m USING (item_id)""")
