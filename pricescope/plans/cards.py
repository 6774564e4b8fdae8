"""Cards as a reader sees them: finished texts, pictures and price lines.

The front page shows the market's movers, the detail page one panel per label.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricescope.functions import text
from pricescope.functions.arith import change_ratio
from pricescope.functions.display import MISSING, date_text, decimals, money, percent_of
from pricescope.functions.keys import as_date
from pricescope.operators import catalog as catalog_ops
from pricescope.operators import forecasts as fc_ops
from pricescope.operators import prices
from pricescope.operators.lineage import materialize
from pricescope.operators.metrics_table import clean_metrics
from pricescope.plans.backtest import terminal_errors
from pricescope.plans.common import DEFAULT_AS_OF, Raw
from pricescope.plans.market import mover_candidates, movers_from


def price_lines(pulls: DataFrame, items: DataFrame, as_of, days: int) -> DataFrame:
    """(item_id, line): an item's daily prices since ``as_of - days``, in day order.

    A line holds at most ``days + 1`` points.
    """
    as_of = as_date(as_of)
    daily = prices.daily_prices(pulls, as_of=as_of, since=as_of - dt.timedelta(days=days))
    return daily.join(items, "item_id", "left_semi").groupBy("item_id").agg(
        F.sort_array(F.collect_list(F.struct("obs_date", "price"))).alias("line"))


def mover_cards(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """The market movers with picture, texts and the price line of the last days."""
    raw = Raw(spark, base_dir)
    catalog = raw.catalog().select("item_id", "label", "image_path")
    # At most four rows, needed twice.
    movers = materialize(movers_from(mover_candidates(raw.pulls, as_of, days), catalog), "movers")
    lines = price_lines(raw.pulls, movers.select("item_id"), as_of, days)
    last = prices.clean_pulls(raw.pulls, as_of).agg(F.max("obs_date").alias("period_end"))
    line = F.coalesce("line", F.array().cast("array<struct<obs_date:date,price:double>>"))
    usd, pct = F.col("change_usd"), F.col("change_pct")
    in_brackets = F.when(pct.isNull(), MISSING).otherwise(F.concat(decimals(pct, 1), F.lit("%")))
    return movers.join(catalog.select("item_id", "image_path"), "item_id", "left").join(lines, "item_id", "left").join(
        F.broadcast(last)).select(  # one row
        "category", "item_id", "label", "image_path", money(F.col("current_price")).alias("price_text"),
        F.concat(F.when(usd >= 0, "+").otherwise(""), money(usd), F.lit(" ("), in_brackets, F.lit(")")).alias("change_text"),
        F.concat_ws(" - ", date_text(F.date_sub("period_end", days), "short"),
                    date_text(F.col("period_end"), "short")).alias("period_text"),
        F.transform(line, lambda p: p["price"]).alias("line_prices"),
        F.transform(line, lambda p: F.concat(date_text(p["obs_date"], "short"), F.lit(" "), money(p["price"])))
        .alias("line_texts"))


def selectable_cards(raw_catalog: DataFrame) -> DataFrame:
    """(label, item_id, image_path): the item behind each label, the first one listed."""
    rows = catalog_ops.survivors(raw_catalog)
    first = F.min(F.struct("row_no", "item_id", text.image_path(text.slug(F.col("set_name")), F.col("catalog_id"))
                           .alias("image_path"))).alias("first")
    return rows.groupBy(text.label(F.col("name"), F.col("version"), F.col("rarity")).alias("label")).agg(first).select(
        "label", "first.item_id", "first.image_path")


def card_detail_panel(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One panel per label: price, forecasts, their past errors and the series metrics.

    Cards without prices, forecasts or metrics keep their panel.  A table of
    predictions or metrics may be absent; any other read error stops the job.
    """
    raw = Raw(spark, base_dir)
    price = raw.latest_daily(as_of)
    fc = raw.forecasts(with_runs=False)
    live = fc_ops.tag_item_scope(fc).where(~F.col("is_shadow"))
    finals = fc_ops.pivot_models(fc_ops.final_points(live), "pred_price", "_final")
    errors = fc_ops.pivot_models(terminal_errors(raw, as_of, fc), "mape_pct", "_mape")
    panel = selectable_cards(raw.raw_catalog)
    for part in (price, finals, errors, clean_metrics(raw.metrics)):
        panel = panel.join(part, "item_id", "left")
    panel = panel.withColumn("blend", fc_ops.blend("chronos_final", "gru_final")).withColumn(
        "trend", change_ratio(F.col("blend"), F.col("price")))

    def shown(value: Column, shown_text: Column) -> Column:
        return F.when(value.isNull(), MISSING).otherwise(shown_text)

    def error(model: str) -> Column:
        mape = F.col(f"{model}_mape")
        return shown(mape, F.concat(F.lit("±"), decimals(mape, 1), F.lit("%"))).alias(f"{model}_error_text")
    arrow = F.when(F.col("trend") >= 0, "▲ ").otherwise("▼ ")
    return panel.select(
        "label", "item_id", "image_path", money(F.col("price")).alias("price_text"),
        shown(F.col("obs_date"), date_text(F.col("obs_date"), "long")).alias("updated_text"),
        money(F.col("chronos_final")).alias("chronos_text"), money(F.col("gru_final")).alias("gru_text"),
        money(F.col("blend")).alias("blend_text"),
        shown(F.col("trend"), F.concat(arrow, percent_of(F.col("trend"), 1))).alias("trend_text"),
        error("chronos"), error("gru"),
        *[F.round(c, 4).alias(c) for c in ("samp_ent_30d", "hurst_30d", "cv_30d", "skewness_30d")], "days_in_30d",
        shown(F.col("lifetime_days"), F.concat(F.col("lifetime_days").cast("string"), F.lit(" days")))
        .alias("lifetime_text"))
