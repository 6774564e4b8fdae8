"""How the market and its cards develop: a price index of everything, and the
weeks after a set's release."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricescope.operators.lineage import materialize
from pricescope.operators.quantiles import bounded_median, pooled_quantiles
from pricescope.plans.common import CLEAN_CATALOG_SQL, DAILY_PRICES_SQL, DEFAULT_AS_OF, Raw, sql_with

# Sets released this soon after the feed began may be older than the feed.
FEED_START_DAYS = 30


def daily_changes(daily: DataFrame) -> DataFrame:
    """Per day: items priced, newly priced, and what prices since the last ones add up to.

    An item counts with its latest price until it gets another, so only items
    priced on a day move that day's sums.
    """
    order = Window.partitionBy("item_id").orderBy("obs_date")
    moved = daily.select("obs_date", "price", F.lag("price").over(order).alias("old"))
    return moved.groupBy("obs_date").agg(
        F.count("*").alias("n_priced"), F.count_if(F.col("old").isNull()).alias("n_new"),
        F.sum(F.col("price") - F.coalesce("old", F.lit(0.0))).alias("added"),
        F.coalesce(F.sum(F.col("price") - F.col("old")), F.lit(0.0)).alias("gained"),
        F.coalesce(F.sum(F.log(F.col("price") / F.col("old"))), F.lit(0.0)).alias("log_gained"))


def market_index(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, base: float = 100.0) -> DataFrame:
    """Two indexes of the whole market's price level, one row per calendar day.

    ``typical_index`` follows the geometric mean of all items' changes,
    ``basket_index`` the price of one of each.  An item joins with its first
    price, which moves neither.
    """
    daily = Raw(spark, base_dir).daily_prices(as_of=as_of).where("price > 0")
    changes = materialize(daily_changes(daily), "changes")
    days = changes.agg(F.min("obs_date").alias("a"), F.max("obs_date").alias("b")).where("a is not null").select(
        F.explode(F.sequence("a", "b")).alias("obs_date"))
    known = days.join(changes, "obs_date", "left").fillna(0)
    # One row per calendar day from here on.
    before = Window.partitionBy(F.lit(0)).orderBy("obs_date").rowsBetween(Window.unboundedPreceding, -1)
    until = Window.partitionBy(F.lit(0)).orderBy("obs_date").rowsBetween(Window.unboundedPreceding, 0)
    steps = (known.withColumn("items_before", F.sum("n_new").over(before))
             .withColumn("basket_before", F.sum("added").over(before))
             .withColumn("n_items", F.sum("n_new").over(until)))

    def index(log_change: Column) -> Column:
        return F.lit(float(base)) * F.exp(F.sum(F.coalesce(log_change, F.lit(0.0))).over(until))
    return steps.withColumn("typical", F.col("log_gained") / F.col("items_before")).withColumn(
        "basket", F.log1p(F.col("gained") / F.col("basket_before"))).select(
        "obs_date", "n_items", F.col("n_priced").cast("long").alias("n_priced"),
        index(F.col("typical")).alias("typical_index"), index(F.col("basket")).alias("basket_index"))


def release_price_curve(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, weeks: int = 26) -> DataFrame:
    """Quartiles of card prices after their set's release, relative to the first week.

    One row per rarity and week, all sets pooled but those that may be older
    than the price feed.
    """
    raw = Raw(spark, base_dir)
    items = raw.catalog().where("set_name is not null and rarity is not null").select("item_id", "set_name", "rarity")
    daily = materialize(raw.daily_prices(as_of=as_of).where("price > 0").join(items, "item_id"), "daily")
    released = daily.groupBy("set_name").agg(F.min("obs_date").alias("released"))
    # One row per set.
    fresh = released.withColumn("first", F.min("released").over(Window.partitionBy(F.lit(0)))).where(
        F.datediff("released", "first") > FEED_START_DAYS)
    week = F.floor(F.datediff("obs_date", "released") / 7).cast("int")
    weekly = (daily.join(fresh, "set_name").withColumn("week", week).where(F.col("week") <= weeks)
              .groupBy("item_id", "rarity", "week").agg(bounded_median("price").alias("price")))
    first = F.max(F.when(F.col("week") == 0, F.col("price"))).over(Window.partitionBy("item_id"))
    ratios = materialize(weekly.withColumn("v", F.col("price") / first).where("v is not null")
                         .select("rarity", "week", "v"), "ratios")
    q = F.col("quantiles")
    return pooled_quantiles(ratios, ["rarity", "week"], [0.25, 0.5, 0.75]).select(
        "rarity", "week", F.col("n").alias("n_items"), q[0].alias("low_ratio"), q[1].alias("median_ratio"),
        q[2].alias("high_ratio"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the default parameters.

MARKET_INDEX_SQL = sql_with(
    {"daily": DAILY_PRICES_SQL,
     "d": "SELECT * FROM daily WHERE price > 0 AND obs_date <= DATE '2025-06-30'",
     "days": """SELECT CAST(unnest(generate_series((SELECT min(obs_date) FROM d), (SELECT max(obs_date) FROM d),
                INTERVAL 1 DAY)) AS DATE) AS obs_date""",
     "grid": """SELECT item_id, days.obs_date, d.price, last_value(d.price IGNORE NULLS) OVER
                (PARTITION BY item_id ORDER BY days.obs_date ROWS UNBOUNDED PRECEDING) AS standing
                FROM days CROSS JOIN (SELECT DISTINCT item_id FROM d) i LEFT JOIN d USING (item_id, obs_date)""",
     "moves": "SELECT *, lag(standing) OVER (PARTITION BY item_id ORDER BY obs_date) AS old FROM grid",
     "steps": """SELECT obs_date, count(standing) AS n_items, count(price) AS n_priced,
                 coalesce(avg(ln(standing / old)), 0) AS typical,
                 coalesce(ln(sum(standing) FILTER (WHERE old IS NOT NULL) / sum(old)), 0) AS basket
                 FROM moves GROUP BY 1"""},
    """SELECT obs_date, n_items, n_priced, 100 * exp(sum(typical) OVER (ORDER BY obs_date)) AS typical_index,
       100 * exp(sum(basket) OVER (ORDER BY obs_date)) AS basket_index FROM steps""")

RELEASE_PRICE_CURVE_SQL = sql_with(
    {"daily": DAILY_PRICES_SQL, "catalog": CLEAN_CATALOG_SQL,
     "d": """SELECT item_id, set_name, rarity, obs_date, price FROM daily JOIN catalog USING (item_id)
             WHERE price > 0 AND obs_date <= DATE '2025-06-30' AND set_name IS NOT NULL AND rarity IS NOT NULL""",
     "r": "SELECT set_name, min(obs_date) AS released FROM d GROUP BY 1",
     "n": """SELECT item_id, rarity, price, CAST(floor((obs_date - released) / 7.0) AS INTEGER) AS week
             FROM d JOIN r USING (set_name) WHERE released > (SELECT min(released) FROM r) + INTERVAL 30 DAY""",
     "w": """SELECT item_id, rarity, week, median(price) AS price FROM n WHERE week <= 26
             GROUP BY item_id, rarity, week"""},
    """SELECT w.rarity, w.week, count(*) AS n_items, quantile_cont(w.price / f.price, 0.25) AS low_ratio,
       quantile_cont(w.price / f.price, 0.5) AS median_ratio, quantile_cont(w.price / f.price, 0.75) AS high_ratio
FROM w JOIN w f ON f.item_id = w.item_id AND f.week = 0 GROUP BY ALL""")
