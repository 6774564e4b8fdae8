"""Hand-made inputs for cases that ordinary tables rarely hold."""

from pyspark.sql import functions as F

from pricescope.functions import display
from pricescope.functions.keys import item_key
from pricescope.operators.catalog import clean_catalog, rejected_rows
from pricescope.operators.ranking import global_rank


def test_global_rank_keeps_every_row_of_a_large_table(spark):
    n = 400_000
    rows = spark.range(n).select((F.col("id") * 7919 % n).alias("k"), F.repeat(F.lit("x"), 60).alias("wide"))
    ranked = global_rank(rows, [F.desc("k")])
    wrong = ranked.where(F.col("rank") != n - F.col("k")).count()
    assert (ranked.count(), wrong) == (n, 0)


def test_display_rounds_once(spark):
    row = spark.range(1).select(display.money(F.lit(1.0049999999999997)).alias("a"),
                                display.money(F.lit(1.005)).alias("b")).first()
    assert (row.a, row.b) == ("$1.00", "$1.01")


def test_item_key_with_a_line_end_is_no_key(spark):
    assert spark.range(1).select(item_key(F.lit("42\n"))).first()[0] is None


def test_listings_without_an_id_are_clean_or_rejected(spark):
    raw = spark.createDataFrame(
        [("", 1, "a", None, "Rare", "S", 1), ("NA", 2, "b", None, "Rare", "S", 2),
         ("C-1", 3, "c", None, "Rare", "S", 3)],
        "catalog_id string, item_id long, name string, version string, rarity string, "
        "set_name string, row_no long")
    assert clean_catalog(raw).count() + rejected_rows(raw).count() == 3
