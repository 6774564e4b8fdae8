"""Catalog CSV reading, item filters, first matches and date text."""

import datetime as dt
import os

from pyspark.sql import functions as F

from pricescope import schemas
from pricescope.functions.display import date_text
from pricescope.operators.catalog import clean_catalog
from pricescope.operators.prices import for_items
from pricescope.operators.ranking import first_match, order_series
from pricescope.plans import diagnostics
from pricescope.sources.tables import read_catalog_csv, read_optional, read_raw
from tests.compare import assert_same, data_dir
from tests.fixtures import golden_tables

BASE = data_dir("sf0.001")


def test_catalog_csv_round_trip(spark, workdir):
    raw = read_raw(spark, BASE, "card_catalog")
    path = os.path.join(workdir, "catalog_csv")
    # Columns written in a different order than the schema: the reader binds by name.
    raw.select("row_no", "set_name", "rarity", "version", "name", "item_id", "catalog_id") \
       .write.option("header", True).csv(path)
    back = read_catalog_csv(spark, path)
    assert back.schema == raw.schema
    want = clean_catalog(raw).toPandas()
    assert_same(clean_catalog(back).toPandas(), want, ["item_id"])


def test_catalog_csv_missing_markers(spark, workdir):
    path = os.path.join(workdir, "cat.csv")
    # Made-up spreadsheet rows with the missing-value markers of an export.
    with open(path, "w") as f:
        f.write("catalog_id,item_id,name,version,rarity,set_name,row_no\n")
        f.write("X-1,12, Fox ,NA,Rare,,1\n")
        f.write("X-2,oops,Owl,,Epic,Promo Set 2,2\n")
    rows = {r["row_no"]: r for r in read_catalog_csv(spark, path).collect()}
    assert rows[1]["name"] == "Fox" and rows[1]["version"] is None
    assert rows[1]["set_name"] is None and rows[1]["item_id"] == 12
    assert rows[2]["item_id"] is None and rows[2]["version"] is None


def test_optional_table_absent(spark, workdir):
    df = read_optional(spark, workdir, "card_metrics")
    assert df.count() == 0 and "samp_ent_30d" in df.columns


def test_for_items_pushes_the_list(spark):
    pulls = read_raw(spark, BASE, "price_pulls")
    df = for_items(pulls, [399871, 5])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "In(item_id" in plan
    assert {r["item_id"] for r in df.select("item_id").distinct().collect()} <= {399871, 5}


def test_first_match_and_order(spark):
    df = spark.createDataFrame([(3, "a"), (1, "a"), (2, "b")], "item_id bigint, c string")
    assert [r["item_id"] for r in first_match(df, "c", "a").collect()] == [1]
    assert [r["item_id"] for r in order_series(df).collect()] == [1, 2, 3]


def test_date_text(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 5),)], "d date")
    r = df.select(date_text(F.col("d"), "short").alias("s"), date_text(F.col("d")).alias("m"),
                  date_text(F.col("d"), "long").alias("l")).collect()[0]
    assert (r["s"], r["m"], r["l"]) == ("03/05", "Mar 05, 2024", "March 05, 2024")


def test_absent_side_tables_read_as_empty(spark, workdir):
    tables = golden_tables()
    for name in ("card_catalog", "price_pulls"):
        spark.createDataFrame(tables[name], schemas.RAW[name]).write.parquet(f"{workdir}/{name}.parquet")
    rows = diagnostics.item_outlook(spark, workdir, as_of="2024-03-31").collect()
    assert {r["item_id"] for r in rows} == {1, 2, 3, 4, 5}
