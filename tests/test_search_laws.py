"""Laws of the catalog search: case does not matter, and every result for a
longer text is a result for each of its substrings."""

import random

from pricescope.plans import diagnostics
from tests.compare import data_dir

BASE = data_dir("sf0.01")


def _ids(spark, text, **facets):
    return {r["item_id"] for r in
            diagnostics.catalog_search(spark, BASE, text=text, **facets).collect()}


def test_case_and_substring_laws(spark):
    labels = [r["label"] for r in diagnostics.catalog_search(spark, BASE).collect()
              if r["label"]]
    rng = random.Random(17)
    for label in rng.sample(labels, 5):
        i = rng.randrange(len(label))
        text = label[i:i + rng.randint(3, 12)]
        found = _ids(spark, text)
        assert found, text
        assert found == _ids(spark, text.upper()) == _ids(spark, text.swapcase())
        inner = text[1:-1] if len(text) > 2 else text
        assert found <= _ids(spark, inner)


def test_special_characters_match_literally(spark):
    assert _ids(spark, "%") == set()
    assert _ids(spark, "_") == set()
    rows = diagnostics.catalog_search(spark, BASE).collect()
    every = {r["item_id"] for r in rows}
    labelled = {r["item_id"] for r in rows if r["label"] is not None}
    assert _ids(spark, " - ") == labelled
    assert _ids(spark, "", set_name="All", rarity="All") == every
