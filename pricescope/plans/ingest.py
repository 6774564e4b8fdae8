"""Ingest jobs: raw tables -> clean tables, plus data-quality reports.

The ``publish_*`` functions write the clean table (and its quarantine) with
overwrite semantics, so a rerun after a stop leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricescope.functions.keys import item_key
from pricescope.operators import catalog as catalog_ops
from pricescope.operators.forecasts import stack_predictions
from pricescope.operators.metrics_table import clean_metrics
from pricescope.plans.common import (CLEAN_CATALOG_SQL, FORECASTS_SQL, METRICS_SQL,
                                     Raw, sql_with)
from pricescope.sources.sinks import write_table
from pricescope.sources.tables import read_catalog_csv, unreadable_catalog_lines

CATALOG_COLUMNS = catalog_ops.CLEAN_COLUMNS


def ingest_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean catalog: one row per item with label, folder slug and image path."""
    return Raw(spark, base_dir).catalog().select(*CATALOG_COLUMNS)


def catalog_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """The same clean catalog from the spreadsheet's CSV export."""
    return catalog_ops.clean_catalog(read_catalog_csv(spark, path)).select(*CATALOG_COLUMNS)


def publish_catalog_from_csv(spark: SparkSession, path: str, out_path: str, quarantine_path: str) -> None:
    """Write the clean catalog, and the export's lines that give no card."""
    write_table(catalog_from_csv(spark, path), out_path)
    write_table(unreadable_catalog_lines(spark, path), quarantine_path)


def ingest_price_pulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily price table: one row per item and day, the latest pull winning."""
    return Raw(spark, base_dir).daily_prices(with_counts=True).select(
        "item_id", "obs_date", "price", "pull_id", "n_pulls")


def ingest_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both models' predictions as one clean table keyed by
    (model, item_id, run_id, target_date), with run dates attached."""
    return Raw(spark, base_dir).forecasts(with_runs=True)


def ingest_card_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """External series-metrics snapshot with integer item keys."""
    return clean_metrics(Raw(spark, base_dir).metrics)


def catalog_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw catalog rows the clean catalog rejects, with the reason."""
    return catalog_ops.rejected_rows(Raw(spark, base_dir).raw_catalog)


PULL_REASONS = ["null_item_id", "null_pull_ts", "missing_price", "zero_price",
                "unknown_item", "repeated_row"]


def price_pull_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw pull counts per data-quality problem; all six reasons, zeros kept.

    Identical rows are grouped first (one shuffle), so every count is a sum
    over the groups and copies are counted without a second pass.
    """
    raw = Raw(spark, base_dir)
    pulls = raw.pulls
    groups = pulls.groupBy(*pulls.columns).agg(F.count("*").alias("c"))
    known = raw.raw_catalog.where(F.col("item_id").isNotNull()).select(
        F.col("item_id").alias("known_id")).distinct()
    g = groups.join(known, groups.item_id == known.known_id, "left")
    price = F.col("market_price")

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("c"))), F.lit(0)).cast("bigint")
    counts = g.agg(
        total(F.col("item_id").isNull()).alias("null_item_id"),
        total(F.col("pull_ts").isNull()).alias("null_pull_ts"),
        total(price.isNull() | F.isnan(price)).alias("missing_price"),
        total(price == 0).alias("zero_price"),
        total(F.col("item_id").isNotNull() & F.col("known_id").isNull()).alias("unknown_item"),
        F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).cast("bigint").alias("repeated_row"))
    pairs = F.explode(F.array(*[
        F.struct(F.lit(r).alias("reason"), F.col(r).alias("n_rows")) for r in PULL_REASONS]))
    return counts.select(pairs.alias("p")).select("p.reason", "p.n_rows")


ORPHAN_REASONS = ["bad_card_id", "unknown_item", "unknown_run"]


def orphan_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prediction rows per model that fail a referential check.

    Six rows (model x reason), zero when none.  Identical repeated raw rows
    count once.
    """
    raw = Raw(spark, base_dir)
    chronos = raw.table("chronos_predictions").distinct()
    gru = raw.table("gru_predictions").distinct()
    rows = stack_predictions(chronos, gru).select("model", "item_id", "run_id")
    items = raw.catalog().select(F.col("item_id").alias("cat_item"))
    runs = raw.runs.select(F.col("run_id").alias("reg_run")).distinct()
    checked = (rows.join(items, rows.item_id == items.cat_item, "left")
                   .join(runs, rows.run_id == runs.reg_run, "left"))
    bad_key = F.col("item_id").isNull()
    per_model = checked.groupBy("model").agg(
        F.count(F.when(bad_key, 1)).alias("bad_card_id"),
        F.count(F.when(~bad_key & F.col("cat_item").isNull(), 1)).alias("unknown_item"),
        F.count(F.when(F.col("reg_run").isNull(), 1)).alias("unknown_run"))
    models = spark.createDataFrame([("chronos",), ("gru",)], "model string")
    pairs = F.explode(F.array(*[
        F.struct(F.lit(r).alias("reason"),
                 F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias("n_rows"))
        for r in ORPHAN_REASONS]))
    return (models.join(per_model, "model", "left")
                  .select("model", pairs.alias("p"))
                  .select("model", "p.reason", "p.n_rows"))


# ---------------------------------------------------------------------------
# Writers


def quarantined_pulls(pulls: DataFrame) -> DataFrame:
    """Raw pulls that cannot be placed on an item and day."""
    return pulls.where(F.col("item_id").isNull() | F.col("pull_ts").isNull())


def quarantined_predictions(chronos: DataFrame, gru: DataFrame) -> DataFrame:
    """Raw prediction rows whose card_id is not an integer key."""
    def bad(df, model):
        return df.where(item_key(F.col("card_id")).isNull()).select(
            F.lit(model).alias("model"), "pred_id", "card_id", "run_id",
            F.col("target_date").cast("string").alias("target_date"), "pred_price")
    return bad(chronos, "chronos").unionByName(bad(gru, "gru"))


def publish_catalog(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write the clean catalog and the rejected rows."""
    write_table(ingest_catalog(spark, base_dir), f"{out_dir}/catalog")
    write_table(catalog_validation(spark, base_dir), f"{out_dir}/catalog_rejects")


def publish_daily_prices(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write the daily price table (partitioned by day) and its quarantine."""
    write_table(ingest_price_pulls(spark, base_dir), f"{out_dir}/daily_prices",
                partition_by=["obs_date"])
    write_table(quarantined_pulls(Raw(spark, base_dir).pulls),
                f"{out_dir}/pull_quarantine")


def publish_forecasts(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write the forecast table (partitioned by model and run) and its quarantine."""
    raw = Raw(spark, base_dir)
    write_table(ingest_forecasts(spark, base_dir), f"{out_dir}/forecasts",
                partition_by=["model", "run_id"])
    write_table(quarantined_predictions(raw.table("chronos_predictions"),
                                        raw.table("gru_predictions")),
                f"{out_dir}/forecast_quarantine")


def publish_metrics(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    write_table(ingest_card_metrics(spark, base_dir), f"{out_dir}/card_metrics")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

INGEST_CATALOG_SQL = CLEAN_CATALOG_SQL

INGEST_PRICE_PULLS_SQL = """
WITH p AS (
  SELECT item_id, CAST(pull_ts AS DATE) AS obs_date, pull_id,
         CASE WHEN lower(CAST(market_price AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE market_price END AS price
  FROM price_pulls WHERE item_id IS NOT NULL AND pull_ts IS NOT NULL),
w AS (SELECT item_id, obs_date, price, pull_id FROM p
      QUALIFY row_number() OVER (PARTITION BY item_id, obs_date ORDER BY pull_id DESC) = 1),
n AS (SELECT item_id, obs_date, count(DISTINCT pull_id) AS n_pulls FROM p GROUP BY 1, 2)
SELECT w.item_id, w.obs_date, w.price, w.pull_id, n.n_pulls FROM w JOIN n USING (item_id, obs_date)
"""

INGEST_FORECASTS_SQL = FORECASTS_SQL

INGEST_CARD_METRICS_SQL = METRICS_SQL

CATALOG_VALIDATION_SQL = """
WITH t AS (
  SELECT row_no, item_id,
    CASE WHEN trim(catalog_id) IN ('', 'NA') THEN NULL ELSE trim(catalog_id) END AS catalog_id
  FROM card_catalog),
k AS (SELECT *, row_number() OVER (PARTITION BY catalog_id ORDER BY row_no) AS rc
      FROM t WHERE item_id IS NOT NULL),
s AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY row_no) AS ri FROM k WHERE rc = 1)
SELECT row_no, catalog_id, item_id, 'null_item_id' AS reason FROM t WHERE item_id IS NULL
UNION ALL
SELECT row_no, catalog_id, item_id, 'duplicate_catalog_id' FROM k WHERE rc > 1
UNION ALL
SELECT row_no, catalog_id, item_id, 'duplicate_item_id' FROM s WHERE ri > 1
"""

PRICE_PULL_VALIDATION_SQL = """
WITH g AS (SELECT pull_id, item_id, pull_ts, market_price, count(*) AS c
           FROM price_pulls GROUP BY ALL),
known AS (SELECT DISTINCT item_id FROM card_catalog WHERE item_id IS NOT NULL),
x AS (SELECT g.*, k.item_id AS known_id FROM g LEFT JOIN known k ON g.item_id = k.item_id)
SELECT reason, n_rows FROM (
  SELECT 1 AS o, 'null_item_id' AS reason, CAST(coalesce(sum(c) FILTER (WHERE item_id IS NULL), 0) AS BIGINT) AS n_rows FROM x
  UNION ALL SELECT 2, 'null_pull_ts', CAST(coalesce(sum(c) FILTER (WHERE pull_ts IS NULL), 0) AS BIGINT) FROM x
  UNION ALL SELECT 3, 'missing_price', CAST(coalesce(sum(c) FILTER (WHERE market_price IS NULL OR lower(CAST(market_price AS VARCHAR)) IN ('nan', '-nan')), 0) AS BIGINT) FROM x
  UNION ALL SELECT 4, 'zero_price', CAST(coalesce(sum(c) FILTER (WHERE market_price = 0), 0) AS BIGINT) FROM x
  UNION ALL SELECT 5, 'unknown_item', CAST(coalesce(sum(c) FILTER (WHERE item_id IS NOT NULL AND known_id IS NULL), 0) AS BIGINT) FROM x
  UNION ALL SELECT 6, 'repeated_row', CAST(coalesce(sum(c - 1), 0) AS BIGINT) FROM x)
"""

ORPHAN_FORECASTS_SQL = sql_with(
    {"catalog": CLEAN_CATALOG_SQL,
     "s": """SELECT 'chronos' AS model, card_id, run_id FROM (SELECT DISTINCT * FROM chronos_predictions)
             UNION ALL SELECT 'gru', card_id, run_id FROM (SELECT DISTINCT * FROM gru_predictions)""",
     "k": """SELECT model, run_id, CASE WHEN regexp_matches(card_id, '^[0-9]+(\\.0)?$')
             THEN TRY_CAST(regexp_extract(card_id, '^([0-9]+)', 1) AS BIGINT) END AS item_id FROM s""",
     "f": """SELECT k.model, k.item_id IS NULL AS bad,
                    k.item_id IS NOT NULL AND c.item_id IS NULL AS unknown_item,
                    r.run_id IS NULL AS unknown_run
             FROM k LEFT JOIN catalog c ON k.item_id = c.item_id
                    LEFT JOIN (SELECT DISTINCT run_id FROM model_runs) r ON k.run_id = r.run_id""",
     "m": "SELECT * FROM (VALUES ('chronos'), ('gru')) v(model)"},
    """SELECT m.model, r.reason, CAST(coalesce(x.n, 0) AS BIGINT) AS n_rows FROM m
CROSS JOIN (VALUES ('bad_card_id'), ('unknown_item'), ('unknown_run')) r(reason)
LEFT JOIN (
  SELECT model, 'bad_card_id' AS reason, count(*) FILTER (WHERE bad) AS n FROM f GROUP BY model
  UNION ALL SELECT model, 'unknown_item', count(*) FILTER (WHERE unknown_item) FROM f GROUP BY model
  UNION ALL SELECT model, 'unknown_run', count(*) FILTER (WHERE unknown_run) FROM f GROUP BY model
) x ON x.model = m.model AND x.reason = r.reason""")
