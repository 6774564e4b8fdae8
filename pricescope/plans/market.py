"""Market overview jobs: snapshots, movers, headline, price history.

All of them start from one aggregate over the raw pulls (``snapshots`` or
``daily_prices``), so the raw table is scanned once per job with the as-of
bound pushed into the scan, and the hot item is reduced map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricescope.functions.arith import ratio
from pricescope.functions.keys import as_date
from pricescope.operators import prices
from pricescope.operators.lineage import materialize
from pricescope.operators.quantiles import pooled_median
from pricescope.operators.ranking import (MOVER_CATEGORIES, top_1_per_group,
                                          top_k_by_category)
from pricescope.plans.common import (CLEAN_CATALOG_SQL, DAILY_PRICES_SQL,
                                     DEFAULT_AS_OF, Raw, sql_with)
from pricescope.sources.sinks import overwrite_partitions


# ---------------------------------------------------------------------------
# DataFrame-level building blocks


def mover_candidates(pulls: DataFrame, as_of, days: int) -> DataFrame:
    """Items with both a current and a past price, with both changes.

    ``change_pct`` is x100 and null when the past price is null or 0.
    """
    snap = prices.snapshots(pulls, as_of, {"past": days})
    change = F.col("current_price") - F.col("past_price")
    return (snap.where(F.col("past_date").isNotNull())
                .select("item_id", "current_day", "current_price",
                        F.col("past_date").alias("past_day"), "past_price",
                        change.alias("change_usd"),
                        (ratio(change, F.col("past_price")) * 100).alias("change_pct")))


def movers_from(candidates: DataFrame, catalog: DataFrame, k: int = 1) -> DataFrame:
    """Top-k per mover category, labelled from the clean catalog."""
    top = top_k_by_category(candidates, MOVER_CATEGORIES, k)
    return top.join(catalog.select("item_id", "label"), "item_id", "left")


MOVER_COLUMNS = ["category", "item_id", "label", "current_day", "current_price",
                 "past_day", "past_price", "change_usd", "change_pct"]


# ---------------------------------------------------------------------------
# Jobs


def market_snapshots(spark: SparkSession, base_dir: str,
                     as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per item: latest price and the prices 7 and 30 days before ``as_of``."""
    raw = Raw(spark, base_dir)
    return raw.snapshots(as_of, {"past7": 7, "past30": 30})


def latest_price(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Newest daily price of every item on or before ``as_of``."""
    return Raw(spark, base_dir).latest_daily(as_of)


def price_as_of(spark: SparkSession, base_dir: str, cutoff="2025-05-31") -> DataFrame:
    """Each item's price as it stood at ``cutoff``, with its age in days."""
    return prices.price_at(Raw(spark, base_dir).pulls, cutoff)


def trailing_history(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                     days: int = 365) -> DataFrame:
    """Daily prices of all items from ``as_of - days`` to ``as_of``."""
    as_of = as_date(as_of)
    start = as_of - dt.timedelta(days=days)
    return Raw(spark, base_dir).daily_prices(as_of=as_of, since=start)


def market_movers(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                  days: int = 7) -> DataFrame:
    """The four market movers: biggest percent and dollar gainer and loser."""
    raw = Raw(spark, base_dir)
    cands = mover_candidates(raw.pulls, as_of, days)
    return movers_from(cands, raw.catalog(), 1).select(*MOVER_COLUMNS)


def top_k_movers(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                 days: int = 7, k: int = 10) -> DataFrame:
    """Ranked top-k gainers and losers by percent and by dollars."""
    raw = Raw(spark, base_dir)
    cands = mover_candidates(raw.pulls, as_of, days)
    return movers_from(cands, raw.catalog(), k).select(
        "category", F.col("rank").cast("int").alias("rank"), "item_id", "label",
        "current_price", "past_price", "change_usd", "change_pct")


def movers_by_set(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                  days: int = 7) -> DataFrame:
    """The four movers within each card set (catalogued items only)."""
    raw = Raw(spark, base_dir)
    cat = raw.catalog().where(F.col("set_name").isNotNull()).select(
        "item_id", "set_name", "label")
    cands = mover_candidates(raw.pulls, as_of, days).join(cat, "item_id")
    payload = ["item_id", "label", "current_price", "past_price",
               "change_usd", "change_pct"]
    return top_1_per_group(cands, ["set_name"], MOVER_CATEGORIES, payload).select(
        "set_name", "category", *payload)


def mover_history(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                  days: int = 7) -> DataFrame:
    """Trailing daily prices of the current movers, last point flagged."""
    raw = Raw(spark, base_dir)
    as_of = as_date(as_of)
    movers = (movers_from(mover_candidates(raw.pulls, as_of, days), raw.catalog(), 1)
              .select("item_id").distinct())
    start = as_of - dt.timedelta(days=days)
    hist = prices.daily_prices(raw.pulls, as_of=as_of, since=start).join(
        F.broadcast(movers), "item_id", "left_semi")
    last = F.max("obs_date").over(Window.partitionBy("item_id"))
    return hist.select("item_id", "obs_date", "price",
                       (F.col("obs_date") == last).alias("is_last"))


def market_headline(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                    days: int = 7) -> DataFrame:
    """One row: the market period and its top percent gainer."""
    raw = Raw(spark, base_dir)
    as_of = as_date(as_of)
    end = (prices.clean_pulls(raw.pulls, as_of)
           .agg(F.max("obs_date").alias("period_end")))
    gainer = (movers_from(mover_candidates(raw.pulls, as_of, days), raw.catalog(), 1)
              .where(F.col("category") == "Top % Gainer")
              .select("item_id", "label", "change_pct"))
    # Both sides hold at most one row.
    return (end.join(gainer, how="left")
               .select(F.date_sub("period_end", days).alias("period_start"),
                       "period_end", "item_id", "label", "change_pct"))


def stale_items(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                min_age_days: int = 7) -> DataFrame:
    """Catalogued items whose latest price is at least ``min_age_days`` old
    (or that have no price at all)."""
    raw = Raw(spark, base_dir)
    as_of = as_date(as_of)
    last = prices.latest_daily(raw.pulls, as_of).select(
        "item_id", F.col("obs_date").alias("last_date"))
    age = F.datediff(F.lit(as_of), F.col("last_date"))
    return (raw.catalog().select("item_id", "label").join(last, "item_id", "left")
               .where(F.col("last_date").isNull() | (age >= min_age_days))
               .select("item_id", "label", "last_date", age.alias("age_days")))


def last_observation_day(spark: SparkSession, base_dir: str,
                         as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each item's last observed day and the market's last day overall."""
    raw = Raw(spark, base_dir)
    per_item = (prices.clean_pulls(raw.pulls, as_of).groupBy("item_id")
                .agg(F.max("obs_date").alias("last_day")))
    market = per_item.agg(F.max("last_day").alias("market_last_day"))
    # The market side is a single row, attached to every item by broadcast.
    return per_item.crossJoin(F.broadcast(market))


def recent_history(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                   days: int = 30) -> DataFrame:
    """Each item's daily prices over ``days`` up to its own last day."""
    daily = Raw(spark, base_dir).daily_prices(as_of=as_of)
    last = F.max("obs_date").over(Window.partitionBy("item_id"))
    return (daily.withColumn("last_day", last)
                 .where(F.col("obs_date") >= F.date_sub("last_day", days))
                 .select("item_id", "obs_date", "price", "last_day"))


def price_gaps(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per item: first and last observed day, observed days, longest gap."""
    daily = (Raw(spark, base_dir).daily_prices(as_of=as_of)
             .where(F.col("price").isNotNull()))
    prev = F.lag("obs_date").over(Window.partitionBy("item_id").orderBy("obs_date"))
    gaps = daily.withColumn("gap", F.datediff("obs_date", prev) - 1)
    return gaps.groupBy("item_id").agg(
        F.min("obs_date").alias("first_day"), F.max("obs_date").alias("last_day"),
        F.count("*").cast("int").alias("observed_days"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("longest_gap_days"))


def set_price_index(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily median and mean price of each set's observed items."""
    raw = Raw(spark, base_dir)
    cat = raw.catalog().where(F.col("set_name").isNotNull()).select("item_id", "set_name")
    daily = materialize(raw.daily_prices(as_of=as_of)
                        .where(F.col("price").isNotNull()).join(cat, "item_id")
                        .select("set_name", "obs_date", "price"))
    keys = ["set_name", "obs_date"]
    stats = daily.groupBy(*keys).agg(F.count("*").alias("n_items"),
                                     F.avg("price").alias("mean_price"))
    med = pooled_median(daily, keys, ["price"], suffix="_median")
    return stats.join(med, keys).select(
        *keys, "n_items", F.col("price_median").alias("median_price"), "mean_price")


def approx_daily_active_items(spark: SparkSession, base_dir: str,
                              as_of=DEFAULT_AS_OF) -> DataFrame:
    """Pulls per day (exact) and distinct items per day (HyperLogLog++, ~1% error)."""
    clean = prices.clean_pulls(Raw(spark, base_dir).pulls, as_of)
    # In one aggregate, every distinct pull would carry a sketch of its own.
    pulls = clean.groupBy("obs_date").agg(F.count_distinct("pull_id").alias("n_pulls"))
    items = clean.groupBy("obs_date").agg(
        F.approx_count_distinct("item_id", 0.01).alias("approx_items"))
    return pulls.join(items, "obs_date")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the default parameters.

_MOVER_CANDIDATES = """
SELECT c.item_id, c.obs_date AS current_day, c.price AS current_price,
       p.obs_date AS past_day, p.price AS past_price,
       c.price - p.price AS change_usd,
       CASE WHEN p.price <> 0 THEN 100 * (c.price - p.price) / p.price END AS change_pct
FROM (SELECT * FROM daily WHERE obs_date <= DATE '2025-06-30'
      QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY obs_date DESC) = 1) c
JOIN (SELECT * FROM daily WHERE obs_date <= DATE '2025-06-23'
      QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY obs_date DESC) = 1) p
  ON c.item_id = p.item_id
"""

_RANKED_MOVERS = """
SELECT * FROM (
  SELECT 'Top % Gainer' AS category, row_number() OVER (ORDER BY change_pct DESC, item_id) AS rank, *
    FROM cand WHERE change_pct IS NOT NULL
  UNION ALL
  SELECT 'Top % Loser', row_number() OVER (ORDER BY change_pct ASC, item_id), *
    FROM cand WHERE change_pct IS NOT NULL
  UNION ALL
  SELECT 'Top $ Gainer', row_number() OVER (ORDER BY change_usd DESC, item_id), *
    FROM cand WHERE change_usd IS NOT NULL
  UNION ALL
  SELECT 'Top $ Loser', row_number() OVER (ORDER BY change_usd ASC, item_id), *
    FROM cand WHERE change_usd IS NOT NULL)
"""

MARKET_MOVERS_SQL = sql_with(
    {"daily": DAILY_PRICES_SQL, "catalog": CLEAN_CATALOG_SQL,
     "cand": _MOVER_CANDIDATES, "ranked": _RANKED_MOVERS},
    """SELECT r.category, r.item_id, c.label, r.current_day, r.current_price,
       r.past_day, r.past_price, r.change_usd, r.change_pct
FROM ranked r LEFT JOIN catalog c USING (item_id) WHERE r.rank = 1""")

TOP_K_MOVERS_SQL = sql_with(
    {"daily": DAILY_PRICES_SQL, "catalog": CLEAN_CATALOG_SQL,
     "cand": _MOVER_CANDIDATES, "ranked": _RANKED_MOVERS},
    """SELECT r.category, CAST(r.rank AS INTEGER) AS rank, r.item_id, c.label,
       r.current_price, r.past_price, r.change_usd, r.change_pct
FROM ranked r LEFT JOIN catalog c USING (item_id) WHERE r.rank <= 10""")

MOVERS_BY_SET_SQL = sql_with(
    {"daily": DAILY_PRICES_SQL, "catalog": CLEAN_CATALOG_SQL,
     "cand0": _MOVER_CANDIDATES,
     "cand": "SELECT cand0.*, c.set_name, c.label FROM cand0 JOIN catalog c USING (item_id) "
             "WHERE c.set_name IS NOT NULL"},
    """SELECT set_name, category, item_id, label, current_price, past_price, change_usd, change_pct
FROM (
  SELECT 'Top % Gainer' AS category, row_number() OVER (PARTITION BY set_name ORDER BY change_pct DESC, item_id) AS rank, *
    FROM cand WHERE change_pct IS NOT NULL
  UNION ALL
  SELECT 'Top % Loser', row_number() OVER (PARTITION BY set_name ORDER BY change_pct ASC, item_id), *
    FROM cand WHERE change_pct IS NOT NULL
  UNION ALL
  SELECT 'Top $ Gainer', row_number() OVER (PARTITION BY set_name ORDER BY change_usd DESC, item_id), *
    FROM cand WHERE change_usd IS NOT NULL
  UNION ALL
  SELECT 'Top $ Loser', row_number() OVER (PARTITION BY set_name ORDER BY change_usd ASC, item_id), *
    FROM cand WHERE change_usd IS NOT NULL)
WHERE rank = 1""")

MARKET_SNAPSHOTS_SQL = sql_with(
    {"daily": DAILY_PRICES_SQL},
    """SELECT c.item_id, c.obs_date AS current_day, c.price AS current_price,
       p7.obs_date AS past7_date, p7.price AS past7_price,
       p30.obs_date AS past30_date, p30.price AS past30_price
FROM (SELECT * FROM daily WHERE obs_date <= DATE '2025-06-30'
      QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY obs_date DESC) = 1) c
LEFT JOIN (SELECT * FROM daily WHERE obs_date <= DATE '2025-06-23'
      QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY obs_date DESC) = 1) p7 USING (item_id)
LEFT JOIN (SELECT * FROM daily WHERE obs_date <= DATE '2025-05-31'
      QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY obs_date DESC) = 1) p30 USING (item_id)""")

LATEST_PRICE_SQL = sql_with(
    {"daily": DAILY_PRICES_SQL},
    """SELECT item_id, obs_date, price FROM daily WHERE obs_date <= DATE '2025-06-30'
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY obs_date DESC) = 1""")

PRICE_AS_OF_SQL = sql_with(
    {"daily": DAILY_PRICES_SQL},
    """SELECT item_id, obs_date, price, CAST(DATE '2025-05-31' - obs_date AS INTEGER) AS age_days
FROM daily WHERE obs_date <= DATE '2025-05-31'
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY obs_date DESC) = 1""")

TRAILING_HISTORY_SQL = sql_with(
    {"daily": DAILY_PRICES_SQL},
    """SELECT item_id, obs_date, price FROM daily
WHERE obs_date BETWEEN DATE '2025-06-30' - INTERVAL 365 DAY AND DATE '2025-06-30'""")

MOVER_HISTORY_SQL = sql_with(
    {"daily": DAILY_PRICES_SQL, "catalog": CLEAN_CATALOG_SQL,
     "cand": _MOVER_CANDIDATES, "ranked": _RANKED_MOVERS,
     "movers": "SELECT DISTINCT item_id FROM ranked WHERE rank = 1",
     "h": "SELECT item_id, obs_date, price FROM daily WHERE item_id IN (SELECT item_id FROM movers) "
          "AND obs_date BETWEEN DATE '2025-06-23' AND DATE '2025-06-30'"},
    """SELECT item_id, obs_date, price,
       obs_date = max(obs_date) OVER (PARTITION BY item_id) AS is_last FROM h""")

MARKET_HEADLINE_SQL = sql_with(
    {"daily": DAILY_PRICES_SQL, "catalog": CLEAN_CATALOG_SQL,
     "cand": _MOVER_CANDIDATES, "ranked": _RANKED_MOVERS,
     "g": "SELECT r.item_id, c.label, r.change_pct FROM ranked r LEFT JOIN catalog c USING (item_id) "
          "WHERE r.rank = 1 AND r.category = 'Top % Gainer'",
     "e": "SELECT max(CAST(pull_ts AS DATE)) AS period_end FROM price_pulls "
          "WHERE item_id IS NOT NULL AND pull_ts IS NOT NULL AND CAST(pull_ts AS DATE) <= DATE '2025-06-30'"},
    """SELECT CAST(e.period_end - INTERVAL 7 DAY AS DATE) AS period_start, e.period_end,
       g.item_id, g.label, g.change_pct FROM e LEFT JOIN g ON TRUE""")

STALE_ITEMS_SQL = sql_with(
    {"daily": DAILY_PRICES_SQL, "catalog": CLEAN_CATALOG_SQL,
     "last": "SELECT item_id, max(obs_date) AS last_date FROM daily "
             "WHERE obs_date <= DATE '2025-06-30' GROUP BY item_id"},
    """SELECT c.item_id, c.label, l.last_date,
       CAST(DATE '2025-06-30' - l.last_date AS INTEGER) AS age_days
FROM catalog c LEFT JOIN last l USING (item_id)
WHERE l.last_date IS NULL OR DATE '2025-06-30' - l.last_date >= 7""")

LAST_OBSERVATION_DAY_SQL = """
WITH p AS (SELECT item_id, max(CAST(pull_ts AS DATE)) AS last_day FROM price_pulls
           WHERE item_id IS NOT NULL AND pull_ts IS NOT NULL
             AND CAST(pull_ts AS DATE) <= DATE '2025-06-30' GROUP BY item_id)
SELECT item_id, last_day, max(last_day) OVER () AS market_last_day FROM p
"""

RECENT_HISTORY_SQL = sql_with(
    {"daily": DAILY_PRICES_SQL,
     "d": "SELECT item_id, obs_date, price, max(obs_date) OVER (PARTITION BY item_id) AS last_day "
          "FROM daily WHERE obs_date <= DATE '2025-06-30'"},
    """SELECT item_id, obs_date, price, last_day FROM d
WHERE obs_date >= last_day - INTERVAL 30 DAY""")

PRICE_GAPS_SQL = sql_with(
    {"daily": DAILY_PRICES_SQL,
     "d": "SELECT item_id, obs_date, obs_date - lag(obs_date) OVER (PARTITION BY item_id ORDER BY obs_date) - 1 AS gap "
          "FROM daily WHERE obs_date <= DATE '2025-06-30' AND price IS NOT NULL"},
    """SELECT item_id, min(obs_date) AS first_day, max(obs_date) AS last_day,
       CAST(count(*) AS INTEGER) AS observed_days,
       CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap_days
FROM d GROUP BY item_id""")

SET_PRICE_INDEX_SQL = sql_with(
    {"daily": DAILY_PRICES_SQL, "catalog": CLEAN_CATALOG_SQL},
    """SELECT c.set_name, d.obs_date, count(*) AS n_items, median(d.price) AS median_price,
       avg(d.price) AS mean_price
FROM daily d JOIN catalog c USING (item_id)
WHERE c.set_name IS NOT NULL AND d.price IS NOT NULL AND d.obs_date <= DATE '2025-06-30'
GROUP BY c.set_name, d.obs_date""")


def _breadth(daily: DataFrame, group: list[str], days: int) -> DataFrame:
    daily = (daily.where(F.col("price").isNotNull())
             .withColumn("_day", F.datediff("obs_date", F.lit("1970-01-01"))))
    earlier = (Window.partitionBy("item_id").orderBy("_day")
               .rangeBetween(Window.unboundedPreceding, -days))
    paired = daily.withColumn("past_price", F.last("price").over(earlier)).where(
        F.col("past_price").isNotNull())
    move = F.signum(F.col("price") - F.col("past_price"))
    out = paired.groupBy(*group, "obs_date").agg(
        F.count("*").alias("n_items"), F.count_if(move > 0).alias("n_up"),
        F.count_if(move < 0).alias("n_down"), F.count_if(move == 0).alias("n_flat"))
    return out.withColumn(
        "breadth", (F.col("n_up") - F.col("n_down")) / F.col("n_items"))


def market_breadth(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                   days: int = 7) -> DataFrame:
    """Advancers and decliners per day: items whose daily price is above,
    below or equal to their own latest price at least ``days`` days earlier.

    The earlier price is an as-of lookup inside each item's daily series (a
    range frame over day numbers), so one item's window holds at most one
    row per calendar day.
    """
    daily = Raw(spark, base_dir).daily_prices(as_of=as_of)
    return _breadth(daily, [], days)


def set_breadth(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                days: int = 7) -> DataFrame:
    """``market_breadth`` per card set (catalogued items with a set name)."""
    raw = Raw(spark, base_dir)
    sets = raw.catalog().where(F.col("set_name").isNotNull()).select("item_id", "set_name")
    daily = raw.daily_prices(as_of=as_of).join(sets, "item_id")
    return _breadth(daily, ["set_name"], days)


MARKET_BREADTH_SQL = sql_with(
    {"daily": DAILY_PRICES_SQL,
     "d": "SELECT * FROM daily WHERE price IS NOT NULL AND obs_date <= DATE '2025-06-30'",
     "p": """SELECT a.item_id, a.obs_date, a.price, b.price AS past_price FROM d a
             JOIN d b ON b.item_id = a.item_id AND b.obs_date <= a.obs_date - INTERVAL 7 DAY
             QUALIFY row_number() OVER (PARTITION BY a.item_id, a.obs_date ORDER BY b.obs_date DESC) = 1"""},
    """SELECT obs_date, count(*) AS n_items, count(*) FILTER (WHERE price > past_price) AS n_up,
       count(*) FILTER (WHERE price < past_price) AS n_down,
       count(*) FILTER (WHERE price = past_price) AS n_flat,
       (count(*) FILTER (WHERE price > past_price) - count(*) FILTER (WHERE price < past_price))
         / count(*) AS breadth
FROM p GROUP BY obs_date""")

SET_BREADTH_SQL = sql_with(
    {"daily": DAILY_PRICES_SQL, "catalog": CLEAN_CATALOG_SQL,
     "d": """SELECT d.*, c.set_name FROM daily d JOIN catalog c USING (item_id)
             WHERE d.price IS NOT NULL AND d.obs_date <= DATE '2025-06-30' AND c.set_name IS NOT NULL""",
     "p": """SELECT a.set_name, a.item_id, a.obs_date, a.price, b.price AS past_price FROM d a
             JOIN d b ON b.item_id = a.item_id AND b.obs_date <= a.obs_date - INTERVAL 7 DAY
             QUALIFY row_number() OVER (PARTITION BY a.item_id, a.obs_date ORDER BY b.obs_date DESC) = 1"""},
    """SELECT set_name, obs_date, count(*) AS n_items, count(*) FILTER (WHERE price > past_price) AS n_up,
       count(*) FILTER (WHERE price < past_price) AS n_down,
       count(*) FILTER (WHERE price = past_price) AS n_flat,
       (count(*) FILTER (WHERE price > past_price) - count(*) FILTER (WHERE price < past_price))
         / count(*) AS breadth
FROM p GROUP BY set_name, obs_date""")


def publish_snapshots(spark: SparkSession, base_dir: str, out_path: str,
                      as_of=DEFAULT_AS_OF) -> None:
    """Write the snapshot table for ``as_of`` as its own partition
    (``as_of=<date>``); rerunning replaces only that date."""
    snap = market_snapshots(spark, base_dir, as_of).withColumn(
        "as_of", F.lit(as_date(as_of)))
    overwrite_partitions(snap, out_path, ["as_of"])
