"""How steady prices are: single days far off their surroundings, and items whose
ups and downs became larger or smaller from one month to the next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricescope.functions.keys import as_date, day_lit
from pricescope.operators.series import dispersion
from pricescope.plans.common import DAILY_PRICES_SQL, DEFAULT_AS_OF, Raw, sql_with

# Days before and after a price, and how many of them must have one.
NEAR_DAYS = 7
MIN_NEAR = 3
WINDOW_DAYS = 30


def near_prices(daily: DataFrame) -> DataFrame:
    """Daily prices with the exact median of those around them, the day itself left out.

    Prices become the decimal numbers that they show, so no binary rounding moves
    a median or a comparison.  At most 14 days are near a day.
    """
    day = F.unix_date("obs_date")
    around = Window.partitionBy("item_id").orderBy(day).rangeBetween(-NEAR_DAYS, NEAR_DAYS)
    shown = F.col("price").cast("string").try_cast("decimal(22,10)")
    seen = F.collect_list(F.struct("obs_date", "shown")).over(around)
    near = F.sort_array(F.transform(F.filter("seen", lambda p: p["obs_date"] != F.col("obs_date")),
                                    lambda p: p["shown"]))
    n = F.size("near")
    middle = (F.get("near", F.floor((n - 1) / 2).cast("int")) + F.get("near", F.floor(n / 2).cast("int")))
    return (daily.where("price is not null").withColumn("shown", shown).withColumn("seen", seen)
            .withColumn("near", near).withColumn("n_near", n)
            .withColumn("near_price", (middle * F.lit("0.5").cast("decimal(2,1)")).cast("decimal(24,11)"))
            .drop("seen", "near"))


def suspect_prices(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, factor: float = 2) -> DataFrame:
    """Daily prices more than ``factor`` times above or below the item's prices around them.

    A price at exactly the factor is none; suspect prices still count for the
    days around them.
    """
    daily = Raw(spark, base_dir).daily_prices(as_of=as_of, with_pull_id=True)
    times = F.lit(str(factor)).cast("decimal(8,4)")
    shown, near = F.col("shown"), F.col("near_price")
    kind = F.when(shown > near * times, "spike").when(shown * times < near, "crash")
    return (near_prices(daily).where((F.col("n_near") >= MIN_NEAR) & (near > 0)).withColumn("kind", kind)
            .where("kind is not null")
            .select("item_id", "obs_date", "price", "pull_id", near.cast("double").alias("near_price"), "n_near", "kind"))


def monthly_dispersion(daily: DataFrame, as_of: dt.date) -> DataFrame:
    """(item_id, month_end, n, cv_30d, ...) over the 30 days up to every month's last day.

    A day lies in the window of its own month or, where the next month is short,
    of both, so all months come from one aggregate.
    """
    ends = F.array(F.last_day("obs_date"), F.last_day(F.add_months("obs_date", 1)))
    inside = F.filter(ends, lambda end: (F.datediff(end, "obs_date") < WINDOW_DAYS) & (end <= F.lit(as_of)))
    return dispersion(daily.where("price is not null").select("item_id", "price", F.explode(inside).alias("month_end")),
                      ("item_id", "month_end"))


def volatility_regimes(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, low: float = 0.05,
                       high: float = 0.10) -> DataFrame:
    """Items whose 30-day coefficient of variation changed its band since the month before."""
    as_of = as_date(as_of)
    months = monthly_dispersion(Raw(spark, base_dir).daily_prices(as_of=as_of), as_of)

    def band(cv: Column) -> Column:
        return F.when(F.round(cv, 9) < low, "low").when(F.round(cv, 9) >= high, "high").otherwise("normal")
    rows = months.where("cv_30d is not null").select("item_id", "month_end", F.col("cv_30d").alias("cv"),
                                                     band(F.col("cv_30d")).alias("band"))
    order = Window.partitionBy("item_id").orderBy("month_end")
    before = rows.select("*", *[F.lag(c).over(order).alias(f"prev_{c}") for c in ("month_end", "cv", "band")])
    return before.where((F.col("prev_month_end") == F.last_day(F.add_months("month_end", -1)))
                        & (F.col("band") != F.col("prev_band"))).select(
        "item_id", "month_end", "prev_cv", "cv", "prev_band", "band")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the default parameters.

SUSPECT_PRICES_SQL = sql_with(
    {"daily": DAILY_PRICES_SQL,
     "d": """SELECT item_id, obs_date, price, pull_id, CAST(price AS DECIMAL(22,10)) AS p FROM daily
             WHERE price IS NOT NULL AND obs_date <= DATE '2025-06-30'""",
     "m": """SELECT a.item_id, a.obs_date, a.price, a.pull_id, a.p, count(*) AS n, median(b.p) AS near
             FROM d a JOIN d b ON a.item_id = b.item_id AND a.obs_date <> b.obs_date
              AND b.obs_date BETWEEN a.obs_date - INTERVAL 7 DAY AND a.obs_date + INTERVAL 7 DAY
             GROUP BY ALL"""},
    """SELECT item_id, obs_date, price, pull_id, CAST(near AS DOUBLE) AS near_price, CAST(n AS INTEGER) AS n_near,
       CASE WHEN p > 2 * near THEN 'spike' ELSE 'crash' END AS kind
FROM m WHERE n >= 3 AND near > 0 AND (p > 2 * near OR 2 * p < near)""")

VOLATILITY_REGIMES_SQL = sql_with(
    {"daily": DAILY_PRICES_SQL,
     "months": """SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS month_end
                  FROM (SELECT unnest(generate_series(DATE '2023-12-01', DATE '2025-06-01', INTERVAL 1 MONTH)) AS m)""",
     "v": """SELECT item_id, month_end, stddev_samp(price) / avg(price) AS cv FROM daily, months
             WHERE price IS NOT NULL AND obs_date <= month_end AND obs_date > month_end - INTERVAL 30 DAY
             GROUP BY ALL HAVING count(*) >= 2 AND avg(price) <> 0""",
     "b": """SELECT *, CASE WHEN round(cv, 9) < 0.05 THEN 'low' WHEN round(cv, 9) >= 0.10 THEN 'high'
             ELSE 'normal' END AS band FROM v"""},
    """SELECT b.item_id, b.month_end, a.cv AS prev_cv, b.cv, a.band AS prev_band, b.band
FROM b JOIN b a ON a.item_id = b.item_id AND a.month_end = last_day(b.month_end - INTERVAL 1 MONTH)
WHERE a.band <> b.band""")
