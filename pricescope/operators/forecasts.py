"""Forecast rows: stacking the two models, dedup, vintages and final points.

A forecast row is keyed by (model, item_id, run_id, target_date).  The run
with the largest run_id is *live*; earlier runs are *shadows* used for
backtests.  Two scopes exist for "largest run":

* item scope – the largest run_id of the same (model, item_id);
* model scope – the largest run_id over all of the model's rows.

Model scope reduces to one row per model, which joins back as a tiny table;
it is never a window partitioned by model alone (that would send a whole
model to one task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricescope.functions.keys import item_key

MODELS = ("chronos", "gru")
KEY = ["model", "item_id", "run_id", "target_date"]


def stack_predictions(chronos: DataFrame, gru: DataFrame) -> DataFrame:
    """Both raw prediction tables as one, tagged by model.

    Item keys are parsed from text (unreadable keys give null item_id), the
    target becomes a calendar day, and the model without an interval gets
    null bounds.
    """
    def norm(df: DataFrame, model: str, has_interval: bool) -> DataFrame:
        low = F.col("conf_low") if has_interval else F.lit(None).cast("double")
        high = F.col("conf_high") if has_interval else F.lit(None).cast("double")
        return df.select(
            F.lit(model).alias("model"),
            item_key(F.col("card_id")).alias("item_id"),
            "run_id",
            F.to_date("target_date").alias("target_date"),
            "pred_price", low.alias("conf_low"), high.alias("conf_high"),
            "pred_id")
    return norm(chronos, "chronos", True).unionByName(norm(gru, "gru", False))


def dedupe(rows: DataFrame) -> DataFrame:
    """One row per forecast key: the row with the largest pred_id.

    Rows sharing a pred_id are copies, so ``max_by`` on each column picks
    the same row; the aggregate combines partially before the shuffle.
    """
    return rows.groupBy(*KEY).agg(
        F.max_by("pred_price", "pred_id").alias("pred_price"),
        F.max_by("conf_low", "pred_id").alias("conf_low"),
        F.max_by("conf_high", "pred_id").alias("conf_high"),
        F.max("pred_id").alias("pred_id"))


def run_dates(runs: DataFrame) -> DataFrame:
    """(run_id, run_date) with the run's calendar day."""
    return runs.select("run_id", F.to_date("run_date").alias("run_date"))


def with_run_dates(fc: DataFrame, runs: DataFrame) -> DataFrame:
    """Attach run_date (null for an unregistered run) and horizon_days."""
    return (fc.join(run_dates(runs), "run_id", "left")
              .withColumn("horizon_days",
                          F.datediff("target_date", "run_date").cast("int")))


def dealt(rows: DataFrame, parts: int | None, *keys: str) -> DataFrame:
    """Rows dealt by ``keys`` to ``parts`` partitions; None leaves them to Spark.

    Spark joins shuffled partitions until there is about one for each core, so a
    task's share grows with the tables; it leaves a given number as it is.
    """
    return rows if parts is None else rows.repartition(parts, *keys)


def clean_forecasts(chronos: DataFrame, gru: DataFrame,
                    runs: DataFrame | None = None,
                    models: tuple[str, ...] | None = None,
                    latest_only: bool = False, parts: int | None = None) -> DataFrame:
    """The clean forecast table (see ``schemas.FORECASTS``), dealt by item.

    Without ``runs`` the run_date and horizon columns are omitted.  With
    ``latest_only`` just each model's most recent run is read into the shuffle.
    ``parts`` sets the number of partitions (see ``dealt``).
    """
    rows = stack_predictions(chronos, gru).where(F.col("item_id").isNotNull())
    if models is not None:
        rows = rows.where(F.col("model").isin(*models))
    if latest_only:
        rows = latest_run_rows(rows)
    # One shuffle by item serves the dedup and every later step keyed by
    # (model, item_id[, run_id]): vintage windows, final points, per-run
    # positions, and joins by item.  An item holds at most models x runs x
    # targets rows.
    fc = dedupe(rows.repartition("item_id") if parts is None else dealt(rows, parts, "item_id"))
    if runs is None:
        return fc.select(*KEY, "pred_price", "conf_low", "conf_high", "pred_id")
    return with_run_dates(fc, runs).select(
        *KEY, "pred_price", "conf_low", "conf_high", "run_date",
        "horizon_days", "pred_id")


def model_latest_runs(fc: DataFrame) -> DataFrame:
    """(model, latest_run): one row per model."""
    return fc.groupBy("model").agg(F.max("run_id").alias("latest_run"))


def tag_model_scope(fc: DataFrame) -> DataFrame:
    """Add ``latest_run`` (model scope) and ``is_shadow``."""
    return (fc.join(F.broadcast(model_latest_runs(fc)), "model")
              .withColumn("is_shadow", F.col("run_id") < F.col("latest_run")))


def tag_item_scope(fc: DataFrame) -> DataFrame:
    """Add ``latest_run`` of the same (model, item_id) and ``is_shadow``.

    The window holds one (model, item) series: at most runs x targets rows.
    """
    w = Window.partitionBy("model", "item_id")
    return (fc.withColumn("latest_run", F.max("run_id").over(w))
              .withColumn("is_shadow", F.col("run_id") < F.col("latest_run")))


def latest_run_rows(fc: DataFrame) -> DataFrame:
    """Rows of each model's most recent run (model scope)."""
    return tag_model_scope(fc).where(~F.col("is_shadow")).drop(
        "latest_run", "is_shadow")


def final_points(fc: DataFrame) -> DataFrame:
    """One row per (model, item_id, run_id): the row at its largest target day.

    Target days are unique within a run, so ``max_by`` on each column picks
    the same row; the aggregate is a map-side-combining hash aggregate.
    """
    return fc.groupBy("model", "item_id", "run_id").agg(
        F.max("target_date").alias("target_date"),
        *[F.max_by(c, "target_date").alias(c) for c in ("pred_price", "conf_low", "conf_high")])


def pivot_models(df: DataFrame, value: str, suffix: str,
                 keys: list[str] | None = None) -> DataFrame:
    """One column ``<model><suffix>`` per model from long (model, value) rows."""
    keys = keys or ["item_id"]
    return (df.groupBy(*keys).pivot("model", list(MODELS))
              .agg(F.first(value))
              .select(*keys, *[F.col(m).alias(f"{m}{suffix}") for m in MODELS]))


def blend(*preds) -> F.Column:
    """Unweighted mean of the non-null predictions; null when none.

    A missing model never counts as zero.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in preds]
    total = F.aggregate(F.array_compact(F.array(*cols)), F.lit(0.0),
                        lambda acc, x: acc + x)
    n = F.size(F.array_compact(F.array(*cols)))
    return F.when(n > 0, total / n)
