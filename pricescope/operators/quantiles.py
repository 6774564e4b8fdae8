"""Exact quantiles that scale with group size.

``F.median`` keeps every value of a group in one task's memory.  That is fine
for groups whose size is bounded by construction (one item's runs, one item's
days), and ``bounded_median`` is used there.

Pooled groups (all items of a model and horizon, all items of a set) grow
with the data.  ``pooled_quantiles`` counts them first.  Where none has more
than ``MOST_VALUES`` values, one aggregate does it.  Otherwise each wanted rank
is found by narrowing the range of values that it can have:

1. a quantile sketch of the values in the range proposes two cuts, one on
   either side of the rank;
2. counting the values below and at both cuts tells exactly where the rank
   lies: at a cut, which is then the answer, or in a smaller range;
3. when no range has more than ``MOST_VALUES`` values left, they are sorted.

Each round leaves about 0.3% of a range, so a group of ten billion values takes
two, and no task ever holds more than a fixed number of values however many
values tie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricescope.operators.lineage import materialize

SKETCH_ACCURACY = 10000
# Values of one group that a task may hold.
MOST_VALUES = 50_000
# Parts into which a sketch cuts a range.
PARTS = 1000


def bounded_median(value: str) -> F.Column:
    """Exact median for groups with a known small bound on their size."""
    return F.median(value)


def _long(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    pairs = F.explode(F.array(*[
        F.struct(F.lit(v).alias("measure"), F.col(v).cast("double").alias("v"))
        for v in values])).alias("p")
    return (df.select(*keys, pairs).select(*keys, "p.measure", "p.v")
              .where(F.col("v").isNotNull() & ~F.isnan("v")))


def _narrow(values: DataFrame, open_: DataFrame, by: list[str]) -> DataFrame:
    """One round: the ranks of ``open_`` with a smaller range, or with their value."""
    v, low, high = F.col("v"), F.col("low"), F.col("high")
    rank = F.col("rank") - F.col("before")
    part = F.floor(rank / F.col("left") * PARTS).cast("int")
    grid = [i / PARTS for i in range(1, PARTS)]
    sketch = _inside(values, open_, by).groupBy(*by, "rank").agg(
        F.percentile_approx("v", grid, SKETCH_ACCURACY).alias("cuts"))
    cut = materialize(open_.join(sketch, [*by, "rank"]).select(
        *open_.columns, F.when(part > 1, F.get("cuts", part - 2)).alias("low"),
        F.when(part < PARTS - 2, F.get("cuts", part + 1)).alias("high")), "cuts")
    counted = _inside(values, cut, by).groupBy(*cut.columns).agg(
        F.count_if(v < low).alias("under_low"), F.count_if(v <= low).alias("to_low"),
        F.count_if(high.isNull() | (v < high)).alias("under_high"),
        F.count_if(high.isNull() | (v <= high)).alias("to_high"))

    def case(below, at_low, between, at_high, above):
        return (F.when(rank <= F.col("under_low"), below).when(rank <= F.col("to_low"), at_low)
                .when(rank <= F.col("under_high"), between).when(rank <= F.col("to_high"), at_high).otherwise(above))
    null, lo, hi, before = F.lit(None).cast("double"), F.col("lo"), F.col("hi"), F.col("before")
    return counted.select(
        *by, "rank", case(lo, null, F.coalesce(low, lo), null, high).alias("lo"),
        case(low, null, F.coalesce(high, hi), null, hi).alias("hi"),
        case(before, F.lit(0), before + F.col("to_low"), F.lit(0), before + F.col("to_high")).alias("before"),
        case(F.col("under_low"), F.lit(0), F.col("under_high") - F.col("to_low"), F.lit(0),
             F.col("left") - F.col("to_high")).alias("left"),
        case(null, low, null, high, null).alias("value"))


def _inside(values: DataFrame, ranges: DataFrame, by: list[str]) -> DataFrame:
    v, lo, hi = F.col("v"), F.col("lo"), F.col("hi")
    return values.join(ranges, by).where((lo.isNull() | (v > lo)) & (hi.isNull() | (v < hi)))


def values_at_ranks(values: DataFrame, ranks: DataFrame, by: list[str]) -> DataFrame:
    """(by, rank, value): the ``rank``-th smallest ``v`` (from 1) of each group.

    ``ranks`` has one row per group and wanted rank, with the group's size ``n``.
    """
    null = F.lit(None).cast("double")
    state = ranks.select(*by, "rank", null.alias("lo"), null.alias("hi"), F.lit(0).cast("long").alias("before"),
                         F.col("n").alias("left"), null.alias("value"))
    known = []
    while True:
        # One row per group and rank.
        state = materialize(state, "ranges")
        known.append(state.where("left = 0").select(*by, "rank", "value"))
        state = state.where("left > 0").drop("value")
        if (state.agg(F.max("left")).first()[0] or 0) <= MOST_VALUES:
            break
        state = _narrow(values, state, by)
    rest = _inside(values, state, by).groupBy(*by, "rank", "before").agg(F.sort_array(F.collect_list("v")).alias("vs"))
    found = rest.select(*by, "rank", F.element_at("vs", (F.col("rank") - F.col("before")).cast("int")).alias("value"))
    for part in known:
        found = found.unionByName(part)
    return found


def pooled_quantiles(values: DataFrame, by: list[str], probs: list[float]) -> DataFrame:
    """(by, n, quantiles) of the column ``v``, which must be neither null nor NaN.

    The quantile p of n values lies at position 1 + p * (n - 1) of the sorted
    values, between two of them in proportion.  ``values`` is read more than
    once; materialize an expensive input first (``operators.lineage.materialize``).
    """
    sizes = values.groupBy(*by).agg(F.count("*").alias("n"))
    if (sizes.agg(F.max("n")).first()[0] or 0) <= MOST_VALUES:
        return values.groupBy(*by).agg(F.count("*").alias("n"), F.percentile("v", probs).alias("quantiles"))
    sizes = materialize(sizes, "sizes")
    place = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), (F.lit(p) * (F.col("n") - 1) + 1).alias("at"))
                                for i, p in enumerate(probs)])).alias("p")
    wanted = sizes.select(*by, "n", place).select(*by, "n", "p.i", "p.at", F.floor("p.at").alias("lower"),
                                                  F.ceil("p.at").alias("upper"))
    ranks = wanted.select(*by, "n", F.explode(F.array("lower", "upper")).alias("rank")).distinct()
    found = materialize(values_at_ranks(values, ranks, by), "ranks")
    lower = found.withColumnsRenamed({"rank": "lower", "value": "a"})
    upper = found.withColumnsRenamed({"rank": "upper", "value": "b"})
    between = F.col("a") + (F.col("at") - F.col("lower")) * (F.col("b") - F.col("a"))
    each = wanted.join(lower, [*by, "lower"]).join(upper, [*by, "upper"]).select(
        *by, "n", F.struct("i", F.when(F.col("a") == F.col("b"), F.col("a")).otherwise(between).alias("v")).alias("q"))
    return each.groupBy(*by, "n").agg(F.sort_array(F.collect_list("q")).alias("q")).select(
        *by, "n", F.transform("q", lambda q: q["v"]).alias("quantiles"))


def pooled_median(df: DataFrame, keys: list[str], values: list[str],
                  suffix: str = "", count_suffix: str | None = None) -> DataFrame:
    """Exact median of each ``values`` column per ``keys`` group.

    Returns one row per group that has at least one non-null value in any
    column, with columns ``keys + [v + suffix for v in values]``, plus the
    count of non-null values ``v + count_suffix`` when ``count_suffix`` is
    given.  The input is read more than once; materialize an expensive input
    first (``operators.lineage.materialize``).
    """
    med = pooled_quantiles(_long(df, keys, values), [*keys, "measure"], [0.5])
    wide = med.groupBy(*keys).pivot("measure", list(values)).agg(
        F.first(F.col("quantiles")[0]).alias("m"), F.first("n").alias("n"))
    cols = [F.col(f"{v}_m").alias(v + suffix) for v in values]
    if count_suffix is not None:
        cols += [F.coalesce(F.col(f"{v}_n"), F.lit(0)).alias(v + count_suffix)
                 for v in values]
    return wide.select(*keys, *cols)


def approx_quantiles(value: str, qs: list[float],
                     accuracy: int = SKETCH_ACCURACY) -> F.Column:
    """Approximate quantiles with rank error at most ``n / accuracy``."""
    return F.percentile_approx(value, qs, accuracy)
