"""Price pulls -> daily prices, snapshots and series windows.

The raw pull table is the largest input and one item can hold a large share
of it, so nothing here windows over raw pulls.  Every reduction of raw pulls
is an aggregate whose partial step runs map-side (``max_by``, ``max`` of a
struct, ``count``), which turns a hot item into one small partial row per
task before the shuffle.  Large tables are dealt by item and day first
(``parts``), since a scan task would sum up ever more days.  Windows only run
over daily rows, where one item holds at most one row per calendar day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricescope.functions.keys import (as_date, day_lit, nan_to_null,
                                       ts_before_day_end, ts_on_or_after_day)
from pricescope.operators.forecasts import dealt


def clean_pulls(pulls: DataFrame, as_of: str | dt.date | None = None,
                since: str | dt.date | None = None) -> DataFrame:
    """Usable pulls: (item_id, obs_date, pull_id, price).

    Pulls with a null item or timestamp are ignored; NaN prices become null;
    null and zero prices are kept.  ``as_of`` / ``since`` bound the calendar
    day and are pushed to the scan as timestamp ranges.
    """
    cond = F.col("item_id").isNotNull() & F.col("pull_ts").isNotNull()
    if as_of is not None:
        cond = cond & ts_before_day_end(F.col("pull_ts"), as_of)
    if since is not None:
        cond = cond & ts_on_or_after_day(F.col("pull_ts"), since)
    return pulls.where(cond).select(
        "item_id",
        F.to_date("pull_ts").alias("obs_date"),
        "pull_id",
        nan_to_null(F.col("market_price")).alias("price"))


def daily_prices(pulls: DataFrame, as_of=None, since=None,
                 with_counts: bool = False, with_pull_id: bool = False,
                 parts: int | None = None) -> DataFrame:
    """One row per (item_id, obs_date): the price of the largest pull_id.

    A null price on the winning pull stays null (it is not replaced by an
    earlier pull).  ``with_pull_id`` adds the winner's ``pull_id``;
    ``with_counts`` also ``n_pulls``, the number of distinct pulls that day.
    ``parts`` sets the number of partitions (``forecasts.dealt``).
    """
    clean = dealt(clean_pulls(pulls, as_of, since), parts, "item_id", "obs_date")
    return per_day(clean, with_counts, with_pull_id)


def per_day(clean: DataFrame, with_counts: bool = False, with_pull_id: bool = False) -> DataFrame:
    """``daily_prices`` of pulls that ``clean_pulls`` has already cleaned."""
    aggs = [F.max_by("price", "pull_id").alias("price")]
    if with_pull_id or with_counts:
        aggs.append(F.max("pull_id").alias("pull_id"))
    if with_counts:
        aggs.append(F.count_distinct("pull_id").alias("n_pulls"))
    return clean.groupBy("item_id", "obs_date").agg(*aggs)


def snapshots(pulls: DataFrame, as_of, lookbacks: dict[str, int], parts: int | None = None) -> DataFrame:
    """Per item: the latest daily price on or before ``as_of`` and on or
    before ``as_of - days`` for each named look-back.

    Two hash aggregates: the day's price is ``max_by(price, pull_id)`` per
    (item, day), then each snapshot is ``max_by(price, day)`` per item over
    the days it may use (a null ordering key is skipped).  Both combine
    map-side, so no task sorts raw pulls and a hot item shrinks to one row
    per day before the shuffle.  Returns ``item_id, current_day,
    current_price`` and ``<name>_date, <name>_price`` per look-back (null
    when no day qualifies).
    """
    as_of = as_date(as_of)
    daily = daily_prices(pulls, as_of=as_of, parts=parts)
    aggs = [F.max("obs_date").alias("current_day"),
            F.max_by("price", "obs_date").alias("current_price")]
    for name, days in lookbacks.items():
        cutoff = as_of - dt.timedelta(days=days)
        day = F.when(F.col("obs_date") <= F.lit(cutoff), F.col("obs_date"))
        aggs += [F.max(day).alias(f"{name}_date"), F.max_by("price", day).alias(f"{name}_price")]
    return daily.groupBy("item_id").agg(*aggs)


def latest_daily(pulls: DataFrame, as_of, parts: int | None = None) -> DataFrame:
    """Per item: the latest daily row on or before ``as_of`` (null price kept)."""
    snap = snapshots(pulls, as_of, {}, parts)
    return snap.select("item_id", F.col("current_day").alias("obs_date"),
                       F.col("current_price").alias("price"))


def price_at(pulls: DataFrame, cutoff) -> DataFrame:
    """Per item: the latest daily row on or before ``cutoff``, with its age."""
    cutoff = as_date(cutoff)
    return latest_daily(pulls, cutoff).withColumn(
        "age_days", F.datediff(F.lit(cutoff), F.col("obs_date")))


def window_values(pulls: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Non-null daily prices on days ``as_of - days < d <= as_of``."""
    as_of = as_date(as_of)
    start = as_of - dt.timedelta(days=days - 1)
    return (daily_prices(pulls, as_of=as_of, since=start)
            .where(F.col("price").isNotNull()))


def in_day_range(col: Column, start, end) -> Column:
    return col.between(day_lit(start), day_lit(end))


def for_items(df: DataFrame, item_ids) -> DataFrame:
    """Rows of the given items; the ``IN`` list reaches the Parquet scan."""
    return df.where(F.col("item_id").isin(list(item_ids)))
