"""Data for and about the forecasting models: what a model reads at each run, and
whether steady cards are really easier to forecast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricescope.functions.keys import as_date
from pricescope.operators import forecasts as fc_ops
from pricescope.operators.lineage import materialize
from pricescope.operators.quantiles import pooled_median, values_at_ranks
from pricescope.operators.series import sample_entropy
from pricescope.plans.backtest import scored_rows
from pricescope.plans.common import DEFAULT_AS_OF, Raw
from pricescope.sources.sinks import write_table

LOOKBACK = 15
HORIZON = 30
ENTROPY_DAYS = 30


def for_runs(daily: DataFrame, runs: DataFrame, inside) -> DataFrame:
    """Each daily row once for every run that ``inside(run)`` lets it serve.

    ``runs`` (run_id, run_date) has one row per weekly run.  As one array they
    are matched without a join on a range of days.
    """
    every = runs.agg(F.collect_list(F.struct("run_id", "run_date")).alias("runs"))  # one row
    return (daily.join(F.broadcast(every)).withColumn("run", F.explode(F.filter("runs", inside)))
            .select(*daily.columns, "run.*"))


def gru_model_inputs(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, lookback: int = LOOKBACK,
                     horizon: int = HORIZON) -> DataFrame:
    """What the recurrent network reads at each run, and what it should have said.

    One row per run and item: the prices of the last ``lookback`` days, where a
    day without one takes the latest before it, and the prices that followed.
    Prices after the run never reach ``input_prices``.
    """
    raw, as_of = Raw(spark, base_dir), as_date(as_of)
    runs = fc_ops.run_dates(raw.runs).where(F.col("run_date") <= F.lit(as_of)).distinct()
    every = runs.agg(F.collect_list(F.struct("run_id", "run_date")).alias("runs"),  # one row
                     F.date_sub(F.min("run_date"), lookback - 1).alias("begin"),
                     F.date_add(F.max("run_date"), horizon + 1).alias("end"))
    daily = raw.daily_prices(as_of=as_of).where("price > 0")
    # An item has at most one price a day; each stands until the next one.
    items = daily.groupBy("item_id").agg(F.sort_array(F.collect_list(F.struct("obs_date", "price"))).alias("points"))
    stretch = F.transform("points", lambda p, i: F.struct(
        p["price"].alias("price"), (p["obs_date"] >= F.col("begin")).alias("own"),
        F.greatest(p["obs_date"], "begin").alias("since"),
        F.least(F.coalesce(F.get("points", i + 1)["obs_date"], F.col("end")), "end").alias("until")))
    shown = items.join(F.broadcast(every)).select("item_id", "runs", F.filter(
        stretch, lambda s: s["since"] < s["until"]).alias("stretches"))

    # One element a day from the first day on that has a price and can matter to a run.
    def days(s: Column) -> Column:
        return F.datediff(s["until"], s["since"])
    standing = F.flatten(F.transform("stretches", lambda s: F.array_repeat(s["price"], days(s))))
    own = F.flatten(F.transform("stretches", lambda s: F.concat(
        F.array(F.when(s["own"], s["price"])), F.array_repeat(F.lit(None).cast("double"), days(s) - 1))))
    # Built before the runs are, so once for each item.
    rows = shown.select("item_id", "runs", F.get("stretches", F.lit(0))["since"].alias("first_day"),
                        standing.alias("standing"), own.alias("own")).withColumn("run", F.explode("runs")).select(
        "item_id", "first_day", "standing", "own", "run.*")
    at = F.datediff(F.date_sub("run_date", lookback - 1), "first_day") + 1  # place of the first input day
    seen = F.size(F.array_compact(F.slice("own", F.col("at"), lookback)))
    return rows.withColumn("at", at).where("at > 0").withColumn("n_observed", seen).where("n_observed > 0").select(
        "run_id", "item_id", "run_date", F.slice("standing", F.col("at"), lookback).alias("input_prices"), "n_observed",
        F.slice("own", F.col("at") + lookback, horizon).alias("later_prices"),
        (F.date_add("run_date", horizon) <= F.lit(as_of)).alias("is_complete"))


def publish_gru_model_inputs(spark: SparkSession, base_dir: str, out_path: str, as_of=DEFAULT_AS_OF) -> None:
    """Write the table of model inputs, replacing an earlier one."""
    write_table(gru_model_inputs(spark, base_dir, as_of), out_path)


def entropy_at_runs(daily: DataFrame, runs: DataFrame) -> DataFrame:
    """(item_id, run_id, entropy): sample entropy of the 30 days up to each run."""
    def inside(run: Column) -> Column:
        return F.datediff(run["run_date"], "obs_date").between(0, ENTROPY_DAYS - 1)
    windows = for_runs(daily.where("price is not null"), runs, inside)
    return sample_entropy(windows, by=("item_id", "run_id")).select(
        "item_id", "run_id", F.round("samp_ent_30d", 9).alias("entropy"))


def predictability_check(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, groups: int = 5) -> DataFrame:
    """Forecast error by how regular a card's prices were when the run was made.

    Each model's cases (one item in one run) are cut into ``groups`` of about the
    same size by entropy, the most regular first; group 0 has no entropy.
    """
    raw = Raw(spark, base_dir)
    scored = scored_rows(raw, as_of).where("ape is not null and naive_ape is not null")
    errors = materialize(scored.groupBy("model", "item_id", "run_id").agg(
        F.avg("ape").alias("error"), F.avg("naive_ape").alias("naive_error")), "errors")
    daily = raw.daily_prices(as_of=as_of).join(errors.select("item_id"), "item_id", "left_semi")
    entropy = entropy_at_runs(daily, fc_ops.run_dates(raw.runs))
    cases = materialize(errors.join(entropy, ["item_id", "run_id"], "left"), "cases")

    # Group j + 1 begins above the entropy at rank ceil(j * n / groups).
    known = cases.where("entropy is not null").select("model", F.col("entropy").alias("v"))
    sizes = known.groupBy("model").agg(F.count("*").alias("n"))
    ranks = sizes.select("model", "n", F.explode(F.transform(
        F.sequence(F.lit(1), F.lit(groups)), lambda j: F.ceil(j * F.col("n") / groups))).alias("rank")).distinct()
    repeats = sizes.select("model", F.explode(F.transform(
        F.sequence(F.lit(1), F.lit(groups)), lambda j: F.ceil(j * F.col("n") / groups))).alias("rank"))
    edges = (repeats.join(values_at_ranks(known, ranks, ["model"]), ["model", "rank"])
             .groupBy("model").agg(F.collect_list("value").alias("edges")))  # one row per model
    below = F.size(F.filter("edges", lambda edge: edge < F.col("entropy")))
    grouped = materialize(cases.join(edges, "model", "left").withColumn(
        "entropy_group", F.when(F.col("entropy").isNull(), 0).otherwise(1 + below)).drop("edges"), "grouped")
    by = ["model", "entropy_group"]
    medians = pooled_median(grouped, by, ["error", "naive_error"])
    return grouped.groupBy(*by).agg(F.count("*").alias("n_cases"), F.min("entropy").alias("min_entropy"),
                                    F.max("entropy").alias("max_entropy")).join(medians, by).select(
        *by, "n_cases", "min_entropy", "max_entropy", (100 * F.col("error")).alias("median_error_pct"),
        (100 * F.col("naive_error")).alias("median_naive_error_pct"))
