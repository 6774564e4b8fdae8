"""Warnings when a card's price leaves the interval that was forecast for the day.

Prices arrive as a stream and may come late, so a new pull can start, split,
join or remove a breach.  Every micro-batch therefore goes into the daily price
store first, and the breaches are found anew from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricescope.operators.upsert import DailyPriceStore
from pricescope.plans.common import DAILY_PRICES_SQL, FORECASTS_SQL, sql_with
from pricescope.sources.sinks import write_table
from pricescope.streaming.jobs import batch_name, read_stream, start_batches


def expected_ranges(forecasts: DataFrame) -> DataFrame:
    """(item_id, obs_date, conf_low, conf_high): the newest interval made before each day.

    ``forecasts`` are clean forecast rows with run dates.
    """
    usable = forecasts.where(
        "run_date < target_date and conf_low is not null and conf_high is not null"
        " and not isnan(conf_low) and not isnan(conf_high)")
    newest = F.max(F.struct("run_date", "run_id", "conf_low", "conf_high")).alias("r")
    return usable.groupBy("item_id", F.col("target_date").alias("obs_date")).agg(newest).select(
        "item_id", "obs_date", "r.conf_low", "r.conf_high")


def find_breaches(daily: DataFrame, ranges: DataFrame) -> DataFrame:
    """Unbroken series of an item's checked days on one side of their intervals.

    A day without an interval is not checked and breaks nothing.  ``worst_usd``
    is the largest distance from the broken bound; a breach ``is_open`` if it
    lasts until the item's last checked day.
    """
    price, low, high = F.col("price"), F.col("conf_low"), F.col("conf_high")
    side = F.when(price > high, "above").when(price < low, "below").otherwise("inside")
    checked = daily.where("price > 0").join(ranges, ["item_id", "obs_date"]).select(
        "item_id", "obs_date", side.alias("side"), F.greatest(price - high, low - price).alias("usd"))
    # An item has at most one row per calendar day.
    item = Window.partitionBy("item_id")
    order = item.orderBy("obs_date")
    turned = checked.withColumn("turn", (~F.lag("side").over(order).eqNullSafe(F.col("side"))).cast("int"))
    series = turned.withColumn("series", F.sum("turn").over(order)).withColumn("last", F.max("obs_date").over(item))
    return series.where("side != 'inside'").groupBy("item_id", "series", "side", "last").agg(
        F.min("obs_date").alias("first_day"), F.max("obs_date").alias("last_day"),
        F.count("*").cast("int").alias("n_days"), F.max("usd").alias("worst_usd")).select(
        "item_id", "first_day", "side", "last_day", "n_days", "worst_usd",
        (F.col("last_day") == F.col("last")).alias("is_open"))


def start_forecast_breaches(spark: SparkSession, pulls_folder: str, forecasts: DataFrame, store: DailyPriceStore,
                            out_path: str, checkpoint: str, available_now: bool = True,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the table of breaches at ``out_path`` current as pulls arrive.

    A micro-batch replayed after a stop replaces itself in ``store``, so a
    restart loses and repeats nothing.
    """
    ranges = expected_ranges(forecasts)

    def update(batch: DataFrame, epoch: int) -> None:
        store.merge(batch, batch_name(checkpoint, epoch))
        write_table(find_breaches(store.daily(), ranges), out_path)

    return start_batches(read_stream(spark, pulls_folder, "price_pulls", max_files_per_trigger), checkpoint,
                         update, available_now)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for all pulls.

FORECAST_BREACHES_SQL = sql_with(
    {"daily": DAILY_PRICES_SQL, "fc": FORECASTS_SQL,
     "r": """SELECT item_id, target_date AS obs_date, conf_low, conf_high FROM fc
             WHERE model = 'chronos' AND run_date < target_date AND lower(conf_low::VARCHAR) NOT LIKE '%nan'
               AND lower(conf_high::VARCHAR) NOT LIKE '%nan'
             QUALIFY row_number() OVER (PARTITION BY item_id, target_date ORDER BY run_date DESC, run_id DESC) = 1""",
     "c": """SELECT item_id, obs_date, CASE WHEN price > conf_high THEN 'above' WHEN price < conf_low THEN 'below'
             ELSE 'inside' END AS side, greatest(price - conf_high, conf_low - price) AS usd,
             max(obs_date) OVER (PARTITION BY item_id) AS last FROM daily JOIN r USING (item_id, obs_date) WHERE price > 0""",
     "s": """SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY obs_date)
             - row_number() OVER (PARTITION BY item_id, side ORDER BY obs_date) AS series FROM c"""},
    """SELECT item_id, min(obs_date) AS first_day, side, max(obs_date) AS last_day, CAST(count(*) AS INTEGER) AS n_days,
       max(usd) AS worst_usd, max(obs_date) = any_value(last) AS is_open
FROM s WHERE side <> 'inside' GROUP BY item_id, side, series""")
