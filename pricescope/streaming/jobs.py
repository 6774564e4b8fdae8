"""Streaming ingest.

Sources are folders of Parquet files read as file streams with declared
schemas.  Progress lives in the query's checkpoint folder, so a restart
after a stop resumes at the first unfinished micro-batch.  Sinks go through
``foreachBatch`` into the idempotent stores of ``operators.upsert``, keyed
by checkpoint folder and micro-batch id, so a micro-batch replayed after a failure leaves the
same table.  No day is ever closed: a late pull simply touches its old day
again, and no watermark is needed because the stores, not the streaming
state, hold the history.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricescope import schemas
from pricescope.functions.keys import as_date
from pricescope.operators.forecasts import stack_predictions
from pricescope.operators.prices import clean_pulls
from pricescope.operators.upsert import DailyPriceStore, ForecastStore
from pricescope.plans.market import MOVER_COLUMNS, movers_from
from pricescope.sources.sinks import write_table


def read_stream(spark: SparkSession, folder: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.RAW[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start_batches(df: DataFrame, checkpoint: str, handler, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def batch_name(checkpoint: str, epoch: int) -> str:
    """Micro-batches count from 0 in every checkpoint folder, so its name is part of theirs."""
    return f"{hashlib.sha256(checkpoint.encode()).hexdigest()[:16]}-{epoch}"


def start_daily_prices(spark: SparkSession, pulls_folder: str, store: DailyPriceStore,
                       checkpoint: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep ``store`` equal to the daily price table of all pulls seen."""
    pulls = read_stream(spark, pulls_folder, "price_pulls", max_files_per_trigger)
    return start_batches(pulls, checkpoint,
                  lambda batch, epoch: store.merge(batch, batch_name(checkpoint, epoch)), available_now)


def start_forecasts(spark: SparkSession, chronos_folder: str, gru_folder: str,
                    store: ForecastStore, checkpoint: str, available_now: bool = True,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep ``store`` equal to the clean forecast table of all rows seen."""
    chronos = read_stream(spark, chronos_folder, "chronos_predictions", max_files_per_trigger)
    gru = read_stream(spark, gru_folder, "gru_predictions", max_files_per_trigger)
    rows = stack_predictions(chronos, gru)
    return start_batches(rows, checkpoint,
                  lambda batch, epoch: store.merge(batch, batch_name(checkpoint, epoch)), available_now)


def start_market_movers(spark: SparkSession, pulls_folder: str, catalog: DataFrame,
                        out_path: str, checkpoint: str, as_of, days: int = 7,
                        available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the four market movers at ``out_path`` current.

    The streaming state is one small row per item: the latest (day, pull_id,
    price) on or before ``as_of`` and on or before ``as_of - days``, kept
    with ``max`` so a late pull with a larger pull_id still wins its day.
    Each micro-batch rewrites the four movers from the full per-item state.
    """
    as_of = as_date(as_of)
    past = as_of - dt.timedelta(days=days)
    pulls = read_stream(spark, pulls_folder, "price_pulls", max_files_per_trigger)
    clean = clean_pulls(pulls, as_of)
    point = F.struct("obs_date", "pull_id", "price")
    state = clean.groupBy("item_id").agg(
        F.max(point).alias("cur"),
        F.max(F.when(F.col("obs_date") <= F.lit(past), point)).alias("past"))

    def publish(snap: DataFrame, epoch: int) -> None:
        change = F.col("cur.price") - F.col("past.price")
        cands = snap.where(F.col("past").isNotNull()).select(
            "item_id", F.col("cur.obs_date").alias("current_day"),
            F.col("cur.price").alias("current_price"),
            F.col("past.obs_date").alias("past_day"), F.col("past.price").alias("past_price"),
            change.alias("change_usd"),
            (F.try_divide(change, F.col("past.price")) * 100).alias("change_pct"))
        write_table(movers_from(cands, catalog, 1).select(*MOVER_COLUMNS), out_path)

    writer = (state.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def store_paths(root: str, name: str) -> dict[str, str]:
    """Conventional store and checkpoint folders of one stream."""
    return {"store": posixpath.join(root, name, "store"),
            "checkpoint": posixpath.join(root, name, "checkpoint")}
