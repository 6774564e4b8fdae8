"""Mover cards, detail panels and the catalog's CSV import, by hand on a made-up market."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from pricescope import schemas
from pricescope.plans import cards, diagnostics, ingest
from pricescope.sources.tables import unreadable_catalog_lines
from tests.fixtures import golden_tables, write_tables

AS_OF = "2024-03-31"


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    tables = golden_tables()
    tables["card_catalog"] += [("n1", 60, None, "Odd", None, None, 9), ("n2", 61, " ", None, "NA", "First Set", 8),
                               ("a9", 62, "Fox", "Swift", "Rare", "Other Set", 7)]
    tables["card_metrics"] = [("1", 0.123451, 0.5, None, -1.00005, 12, 499), ("60.0", 1.0, None, 0.1, 0.2, 1, 1)]
    return write_tables(spark, str(tmp_path_factory.mktemp("market")), tables)


def test_mover_cards(spark, market):
    got = {r.category: r for r in cards.mover_cards(spark, market, AS_OF).collect()}
    top = got["Top % Gainer"]  # item 3 went from 2 to 4 dollars
    assert (top.item_id, top.price_text, top.change_text, top.period_text) == (
        3, "$4.00", "+$2.00 (100.0%)", "03/24 - 03/31")
    assert top.image_path == "card_photos/Queen_s_Gate/a3.avif" and top.label == "Elk - Bold - Epic"
    assert (top.line_prices, top.line_texts) == ([2.0, 4.0], ["03/24 $2.00", "03/31 $4.00"])
    lost = got["Top % Loser"]  # item 9 has no listing
    assert (lost.label, lost.image_path, lost.change_text) == (None, None, "-$9.00 (-90.0%)")
    dear = got["Top $ Gainer"]
    assert dear.line_prices == [100.0, 104.0, 110.0, 100.0, 120.0] and dear.line_texts[3] == "03/28 $100.00"


def test_mover_without_recent_prices_has_an_empty_line(spark, workdir):
    day = dt.datetime(2024, 3, 1, 9)
    base = write_tables(spark, workdir, {"price_pulls": [(1, 5, day, 0.0), (2, 6, dt.datetime(2024, 3, 30), 1.0)]})
    got = {r.category: r for r in cards.mover_cards(spark, base, AS_OF).collect()}
    assert set(got) == {"Top $ Gainer", "Top $ Loser"}  # a past price of 0 gives no percentage
    row = got["Top $ Gainer"]
    assert (row.item_id, row.change_text, row.line_prices, row.line_texts) == (5, "+$0.00 (N/A)", [], [])
    assert row.period_text == "03/23 - 03/30"


def test_detail_panels(spark, market):
    got = {r.label: r for r in cards.card_detail_panel(spark, market, AS_OF).collect()}
    assert len(got) == 7
    fox = got["Fox - Swift - Rare"]  # item 62 has the same label, but was listed later
    assert (fox.item_id, fox.price_text, fox.updated_text) == (1, "$120.00", "March 31, 2024")
    assert (fox.chronos_text, fox.gru_text, fox.blend_text, fox.trend_text) == ("$132.00", "$120.00", "$126.00", "▲ 5.0%")
    assert (fox.samp_ent_30d, fox.hurst_30d, fox.cv_30d, fox.skewness_30d) == (0.1235, 0.5, None, -1.0001)
    assert fox.lifetime_text == "499 days"
    # Last points 99, 108 and 108 against the nearest prices 110, 100 and 120.
    assert fox.chronos_error_text == "±9.3%" and fox.gru_error_text == "N/A"
    nameless = got[" - Odd - "]
    assert (nameless.price_text, nameless.updated_text, nameless.trend_text, nameless.lifetime_text) == (
        "N/A", "N/A", "N/A", "1 days")
    assert got["Owl -  - Rare"].trend_text == "▲ 10.0%"


def test_panels_survive_absent_tables_but_no_other_error(spark, market, workdir):
    for name in ("card_catalog", "price_pulls"):
        shutil.copytree(f"{market}/{name}.parquet", f"{workdir}/{name}.parquet")
    rows = cards.card_detail_panel(spark, workdir, AS_OF).collect()
    assert len(rows) == 7 and {r.chronos_text for r in rows} == {"N/A"}
    os.mkdir(f"{workdir}/card_metrics.parquet")
    with open(f"{workdir}/card_metrics.parquet/part.parquet", "w") as f:
        f.write("not a table")
    with pytest.raises(Exception):
        cards.card_detail_panel(spark, workdir, AS_OF).collect()


def test_labels_are_never_null(spark, market):
    labels = {r.item_id: r.label for r in ingest.ingest_catalog(spark, market).collect()}
    assert labels[60] == " - Odd - " and labels[61] == " -  - " and None not in labels.values()
    assert " - Odd - " in {r.value for r in diagnostics.facet_values(spark, market).collect()}
    assert {r.item_id for r in diagnostics.catalog_search(spark, market, text="odd").collect()} == {60}


def test_csv_import_keeps_every_text(spark, workdir):
    # Made-up cards whose texts need quotes.
    rows = [("a,1", 1, 'The "Fox", swift', "line one\r\nline two\n\nend", "Rare", "Queen's, Gate", 3),
            ("b", 2, "\\", 'ends with "', "Épic", None, 2), ("c", 3, '"', ",", "\n", "x\\\"y", 4),
            ("a,1", 4, "later row", None, None, "S", 5), (None, 5, "no id", "NA", " ", "S", 6), ("d", None, "z", "", "", "", 7)]
    raw = spark.createDataFrame(rows, schemas.CARD_CATALOG)
    raw.coalesce(1).write.parquet(f"{workdir}/card_catalog.parquet")
    # Other column order, and one more column.
    raw.select("row_no", F.lit("extra, text").alias("note"), "set_name", "rarity", "version", "name", "item_id",
               "catalog_id").write.csv(f"{workdir}/csv", header=True, escape='"', emptyValue="",
                                       ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    got, want = ingest.catalog_from_csv(spark, f"{workdir}/csv"), ingest.ingest_catalog(spark, workdir)
    assert sorted(got.collect()) == sorted(want.collect()) and got.count() == 4


def test_unreadable_lines_are_set_aside(spark, workdir):
    path = os.path.join(workdir, "catalog.csv")
    with open(path, "w", newline="") as f:  # made-up export with broken lines
        f.write("item_id,catalog_id,name,version,rarity,set_name,row_no\n12.0,a,Fox,,,,1\n12.5,b,Owl,,,,2\n"
                '13,c,"Elk, old",,,,3\n14,d,too,few\n15,e,one,,,,4,more\n,f,Yak,,,,5\n')
    out, aside = f"{workdir}/catalog", f"{workdir}/aside"
    for _ in range(2):  # a second run leaves the same tables
        ingest.publish_catalog_from_csv(spark, path, out, aside)
    assert {(r.item_id, r.name) for r in spark.read.parquet(out).collect()} == {(12, "Fox"), (13, "Elk, old")}
    got = sorted((r.reason, r.item_id or "", r.line or "") for r in spark.read.parquet(aside).collect())
    assert got == [("no_item_id", "", ""), ("no_item_id", "12.5", ""), ("wrong_fields", "14", "14,d,too,few"),
                   ("wrong_fields", "15", "15,e,one,,,,4,more")]
    assert unreadable_catalog_lines(spark, path).count() == 4
