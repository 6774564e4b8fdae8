"""Defaults, raw-table access and SQL fragments shared by the jobs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricescope.functions.keys import item_key
from pricescope.operators import catalog as catalog_ops
from pricescope.operators import forecasts as fc_ops
from pricescope.operators import prices
from pricescope.sources.tables import read_optional, read_raw

# Default as-of day: the last day of the price history.
DEFAULT_AS_OF = "2025-06-30"
# Without these there is nothing to show.  Any other table may be absent and
# then reads as empty, so items still appear, without forecasts or metrics.
REQUIRED_TABLES = ("price_pulls", "card_catalog")
# Prices and forecasts that one task should hold.
ROWS_PER_TASK = 500_000


class Raw:
    """Lazy access to the raw tables of one folder.

    ``items`` optionally restricts every table to some item ids.  On
    integer keys the ``IN`` list reaches the Parquet scans; text keys are
    compared by their parsed value, so every written form of a key matches.
    """

    def __init__(self, spark: SparkSession, base_dir: str, items=None):
        self.spark = spark
        self.base_dir = base_dir
        self.items = None if items is None else [int(i) for i in items]

    def table(self, name: str) -> DataFrame:
        read = read_raw if name in REQUIRED_TABLES else read_optional
        df = read(self.spark, self.base_dir, name)
        if self.items is None:
            return df
        if name in ("price_pulls", "card_catalog"):
            return df.where(F.col("item_id").isin(self.items))
        if name in ("chronos_predictions", "gru_predictions"):
            return df.where(item_key(F.col("card_id")).isin(self.items))
        if name == "card_metrics":
            return df.where(item_key(F.col("item_ref")).isin(self.items))
        return df

    @property
    def pulls(self) -> DataFrame:
        return self.table("price_pulls")

    @property
    def raw_catalog(self) -> DataFrame:
        return self.table("card_catalog")

    @property
    def runs(self) -> DataFrame:
        return self.table("model_runs")

    @property
    def metrics(self) -> DataFrame:
        return self.table("card_metrics")

    @cached_property
    def parts(self) -> int | None:
        """Into how many parts to deal prices and forecasts by item, so that the
        memory of a task doesn't grow with the tables.

        None leaves it to Spark, which is right for small tables and chosen items.
        """
        if self.items is not None:
            return None
        rows = sum(self.table(name).count() for name in ("price_pulls", "chronos_predictions", "gru_predictions"))
        parts = rows // ROWS_PER_TASK + 1
        return parts if parts > self.spark.sparkContext.defaultParallelism else None

    def catalog(self) -> DataFrame:
        return catalog_ops.clean_catalog(self.raw_catalog)

    def daily_prices(self, as_of=None, since=None, **columns: bool) -> DataFrame:
        return prices.daily_prices(self.pulls, as_of, since, parts=self.parts, **columns)

    def snapshots(self, as_of, lookbacks: dict[str, int]) -> DataFrame:
        return prices.snapshots(self.pulls, as_of, lookbacks, self.parts)

    def latest_daily(self, as_of) -> DataFrame:
        return prices.latest_daily(self.pulls, as_of, self.parts)

    def forecasts(self, with_runs: bool = True, models=None,
                  latest_only: bool = False) -> DataFrame:
        return fc_ops.clean_forecasts(
            self.table("chronos_predictions"), self.table("gru_predictions"),
            self.runs if with_runs else None, models, latest_only, self.parts)


# ---------------------------------------------------------------------------
# SQL fragments (CTE bodies) used by the reference SQL of the jobs.

DAILY_PRICES_SQL = """
SELECT item_id, obs_date, price, pull_id FROM (
  SELECT item_id, CAST(pull_ts AS DATE) AS obs_date, pull_id,
         CASE WHEN lower(CAST(market_price AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE market_price END AS price,
         row_number() OVER (PARTITION BY item_id, CAST(pull_ts AS DATE)
                            ORDER BY pull_id DESC) AS rn
  FROM price_pulls WHERE item_id IS NOT NULL AND pull_ts IS NOT NULL) d
WHERE rn = 1
"""

CLEAN_CATALOG_SQL = """
WITH t AS (
  SELECT row_no, item_id,
    CASE WHEN trim(catalog_id) IN ('', 'NA') THEN NULL ELSE trim(catalog_id) END AS catalog_id,
    CASE WHEN trim(name) IN ('', 'NA') THEN NULL ELSE trim(name) END AS name,
    CASE WHEN trim(version) IN ('', 'NA') THEN NULL ELSE trim(version) END AS version,
    CASE WHEN trim(rarity) IN ('', 'NA') THEN NULL ELSE trim(rarity) END AS rarity,
    CASE WHEN trim(set_name) IN ('', 'NA') THEN NULL ELSE trim(set_name) END AS set_name
  FROM card_catalog),
l AS (SELECT * FROM t WHERE item_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY catalog_id ORDER BY row_no) = 1),
i AS (SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY row_no) = 1)
SELECT item_id, catalog_id, name, version, rarity, set_name,
  coalesce(name, '') || ' - ' || coalesce(version, '') || ' - ' || coalesce(rarity, '') AS label,
  replace(replace(set_name, ' ', '_'), '''', '_') AS slug,
  'card_photos/' || replace(replace(set_name, ' ', '_'), '''', '_') || '/' || catalog_id || '.avif' AS image_path
FROM i
"""

FORECASTS_SQL = """
WITH s AS (
  SELECT 'chronos' AS model, card_id, run_id, CAST(target_date AS DATE) AS target_date,
         pred_price, conf_low, conf_high, pred_id FROM chronos_predictions
  UNION ALL
  SELECT 'gru', card_id, run_id, CAST(target_date AS DATE), pred_price,
         CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), pred_id FROM gru_predictions),
k AS (
  SELECT model, TRY_CAST(regexp_extract(card_id, '^([0-9]+)', 1) AS BIGINT) AS item_id,
         run_id, target_date, pred_price, conf_low, conf_high, pred_id
  FROM s WHERE regexp_matches(card_id, '^[0-9]+(\\.0)?$')),
d AS (SELECT * FROM k WHERE item_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY model, item_id, run_id, target_date
                                 ORDER BY pred_id DESC) = 1)
SELECT d.model, d.item_id, d.run_id, d.target_date, d.pred_price, d.conf_low, d.conf_high,
       CAST(r.run_date AS DATE) AS run_date,
       CAST(d.target_date - CAST(r.run_date AS DATE) AS INTEGER) AS horizon_days, d.pred_id
FROM d LEFT JOIN model_runs r ON d.run_id = r.run_id
"""

METRICS_SQL = """
WITH k AS (
  SELECT TRY_CAST(regexp_extract(item_ref, '^([0-9]+)', 1) AS BIGINT) AS item_id,
         CASE WHEN lower(CAST(samp_ent_30d AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE samp_ent_30d END AS samp_ent_30d,
         CASE WHEN lower(CAST(hurst_30d AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE hurst_30d END AS hurst_30d,
         CASE WHEN lower(CAST(cv_30d AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE cv_30d END AS cv_30d,
         CASE WHEN lower(CAST(skewness_30d AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE skewness_30d END AS skewness_30d,
         days_in_30d, lifetime_days
  FROM card_metrics WHERE regexp_matches(item_ref, '^[0-9]+(\\.0)?$'))
SELECT * FROM k WHERE item_id IS NOT NULL
  AND item_id IN (SELECT item_id FROM k GROUP BY item_id HAVING count(*) = 1)
"""


def sql_with(ctes: dict[str, str], body: str) -> str:
    """Assemble ``WITH name AS (...), ... body``."""
    parts = ",\n".join(f"{name} AS ({sql})" for name, sql in ctes.items())
    return f"WITH {parts}\n{body}"
