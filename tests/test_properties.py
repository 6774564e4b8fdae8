"""Column helpers against plain-Python rules on generated inputs."""

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricescope.functions import display
from pricescope.functions.keys import item_key

BIGINT_MAX = 2 ** 63 - 1


def key_rule(text):
    if text is None or not re.fullmatch(r"[0-9]+(\.0)?", text):
        return None
    value = int(text.split(".")[0])
    return value if value <= BIGINT_MAX else None


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(
    st.none(),
    st.text(alphabet="0123456789.-+ e", max_size=8),
    st.integers(min_value=0, max_value=10 ** 20).map(str),
    st.integers(min_value=0, max_value=10 ** 6).map(lambda i: f"{i}.0"),
), min_size=1, max_size=40))
def test_item_key_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["k"] for r in df.select(item_key(F.col("t")).alias("k")).collect()]
    assert got == [key_rule(t) for t in texts]


def money_rule(x):
    if x is None:
        return "N/A"
    d = Decimal(repr(abs(x))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return ("-" if x < 0 else "") + "$" + f"{d:,.2f}"


def percent_rule(x):
    if x is None:
        return "N/A"
    d = Decimal(repr(abs(x * 100))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return ("+" if x >= 0 else "-") + f"{d:.2f}" + "%"


price = st.one_of(
    st.none(),
    st.integers(min_value=-10 ** 9, max_value=10 ** 9).map(lambda c: c / 1000),
    st.integers(min_value=-10 ** 7, max_value=10 ** 7).map(lambda c: c / 10000),
    st.sampled_from([1.005, 2.675, -1234.5, 0.0, 1234567.125, 0.125, -0.004]))


@settings(max_examples=15, deadline=None)
@given(st.lists(price, min_size=1, max_size=40))
def test_money_and_percent_text(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select(display.money(F.col("x")).alias("m"),
                    display.percent(F.col("x")).alias("p")).collect()
    assert [r["m"] for r in got] == [money_rule(v) for v in values]
    assert [r["p"] for r in got] == [percent_rule(v) for v in values]
