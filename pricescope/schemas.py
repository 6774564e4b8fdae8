"""Declared schemas of the raw market tables and of the clean tables.

Raw tables are always read with these schemas, never inferred, so a drifted
file fails loudly at the boundary instead of deep inside a plan.
"""

from __future__ import annotations

from pyspark.sql import types as T

CARD_CATALOG = T.StructType([
    T.StructField("catalog_id", T.StringType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("rarity", T.StringType()),
    T.StructField("set_name", T.StringType()),
    T.StructField("row_no", T.LongType()),
])

PRICE_PULLS = T.StructType([
    T.StructField("pull_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("pull_ts", T.TimestampNTZType()),
    T.StructField("market_price", T.DoubleType()),
])

MODEL_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("run_date", T.TimestampNTZType()),
])

CHRONOS_PREDICTIONS = T.StructType([
    T.StructField("pred_id", T.LongType()),
    T.StructField("card_id", T.StringType()),
    T.StructField("target_date", T.DateType()),
    T.StructField("pred_price", T.DoubleType()),
    T.StructField("conf_low", T.DoubleType()),
    T.StructField("conf_high", T.DoubleType()),
    T.StructField("run_id", T.LongType()),
])

GRU_PREDICTIONS = T.StructType([
    T.StructField("pred_id", T.LongType()),
    T.StructField("card_id", T.StringType()),
    T.StructField("target_date", T.TimestampNTZType()),
    T.StructField("pred_price", T.DoubleType()),
    T.StructField("run_id", T.LongType()),
])

CARD_METRICS = T.StructType([
    T.StructField("item_ref", T.StringType()),
    T.StructField("samp_ent_30d", T.DoubleType()),
    T.StructField("hurst_30d", T.DoubleType()),
    T.StructField("cv_30d", T.DoubleType()),
    T.StructField("skewness_30d", T.DoubleType()),
    T.StructField("days_in_30d", T.IntegerType()),
    T.StructField("lifetime_days", T.IntegerType()),
])

RAW = {
    "card_catalog": CARD_CATALOG,
    "price_pulls": PRICE_PULLS,
    "model_runs": MODEL_RUNS,
    "chronos_predictions": CHRONOS_PREDICTIONS,
    "gru_predictions": GRU_PREDICTIONS,
    "card_metrics": CARD_METRICS,
}

# Clean tables written by the ingest jobs.
DAILY_PRICES = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("obs_date", T.DateType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("pull_id", T.LongType()),
    T.StructField("n_pulls", T.LongType()),
])

FORECASTS = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("target_date", T.DateType()),
    T.StructField("pred_price", T.DoubleType()),
    T.StructField("conf_low", T.DoubleType()),
    T.StructField("conf_high", T.DoubleType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("horizon_days", T.IntegerType()),
    T.StructField("pred_id", T.LongType()),
])
