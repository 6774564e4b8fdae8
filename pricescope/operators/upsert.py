"""Tables that grow batch by batch and always equal a full rebuild.

A merge writes its batch's cleaned rows to a folder of its own, named after the
batch, and touches nothing else.  The table is one aggregate over all folders,
by rules that don't depend on the order of batches: the largest pull or
prediction id wins, and a repeated pull counts once.  So batches may come in
any order and any number of times, a late row never rewrites old data, and a
merge that stopped is finished by repeating it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricescope import schemas
from pricescope.operators import forecasts as fc_ops
from pricescope.operators import prices
from pricescope.sources.sinks import overwrite_partitions


class _Batches:
    """Rows of all batches merged so far, below ``path/batch=<id>``."""

    row_schema = ""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _write(self, rows: DataFrame, batch_id: str) -> None:
        overwrite_partitions(rows.withColumn("batch", F.lit(str(batch_id))), self.path, ["batch"])

    def rows(self) -> DataFrame:
        """Rows of every batch; none before the first merge."""
        schema = self.row_schema + ", batch string"
        try:
            return self.spark.read.schema(schema).parquet(self.path).drop("batch")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema).drop("batch")


class DailyPriceStore(_Batches):
    """The daily price table of all pulls merged so far."""

    row_schema = "item_id bigint, obs_date date, pull_id bigint, price double"

    def merge(self, batch: DataFrame, batch_id: str) -> None:
        """Add raw pulls; the same ``batch_id`` replaces its earlier merge."""
        self._write(prices.clean_pulls(batch).dropDuplicates(["item_id", "obs_date", "pull_id"]), batch_id)

    def daily(self) -> DataFrame:
        """The daily price table (``schemas.DAILY_PRICES`` columns)."""
        return prices.per_day(self.rows(), with_counts=True).select(*schemas.DAILY_PRICES.fieldNames())


class ForecastStore(_Batches):
    """The clean forecast table of all predictions merged so far, with run
    dates from ``runs`` attached when it is read."""

    row_schema = ("model string, item_id bigint, run_id bigint, target_date date, "
                  "pred_price double, conf_low double, conf_high double, pred_id bigint")

    def __init__(self, spark: SparkSession, path: str, runs: DataFrame):
        super().__init__(spark, path)
        self.runs = runs

    def merge(self, batch: DataFrame, batch_id: str) -> None:
        """Add stacked raw predictions (``stack_predictions``); the same
        ``batch_id`` replaces its earlier merge."""
        self._write(fc_ops.dedupe(batch.where(F.col("item_id").isNotNull())), batch_id)

    def forecasts(self) -> DataFrame:
        return fc_ops.with_run_dates(fc_ops.dedupe(self.rows()), self.runs).select(*schemas.FORECASTS.fieldNames())
