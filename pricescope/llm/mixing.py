"""Mixing sources to target weights by weighted fair queueing.

Each source queues its documents in a fixed random order, and the whole queue
once more for each further epoch.  A document's virtual finish time is the
number of words its source has sent once it is through, divided by the
source's target.  Sorting all sources' documents by that time interleaves
them in proportion to the targets at every point, and cutting the order at
the total budget gives each source about its target.  Where a long document
doesn't fit any more, shorter ones behind it fill the gap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricescope.llm.ordering import running_total
from pricescope.llm.text import word_count
from pricescope.operators.lineage import materialize

# Weights dealt to the sources in turn, in order of their names.
WEIGHTS = (5, 2, 1)
# Words in the mix as a share of all words.
BUDGET = 1.5
# How often the mix may repeat a document.
EPOCHS = 2
# Share of its target that a source may lack before later documents go first.
SHORT_OF = 0.01
_COPY = ["number", "row", "epoch", "key", "size", "finish_time"]


def source_targets(sources: DataFrame, weights=WEIGHTS, budget: float = BUDGET,
                   epochs: int = EPOCHS) -> DataFrame:
    """Words that each source gives to the mix.

    ``sources`` has one row per source: ``source`` and ``source_size``.
    Weights are dealt in turn in code point order of the names, null last.
    A target stops at ``epochs`` times the source's size, and what is left is
    shared by weight among the others until no target is above its limit.

    That end state is ``min(limit, level * weight)`` for one common level.  A
    source is at its limit exactly if filling all sources to the level at
    which it gets there takes no more than the budget; one running sum over
    the sources in order of that level decides it without repeated sharing.
    """
    # These windows hold one row per source, never documents.
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    fill = Window.orderBy("full_at", "number")
    up_to = fill.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    limit = F.col("source_size") * F.lit(float(epochs))
    rows = (sources.withColumn("weight", weight).withColumn("number", F.row_number().over(by_name))
            .withColumn("limit", limit).withColumn("full_at", limit / F.col("weight"))
            .withColumn("total", F.sum("source_size").over(everything) * F.lit(budget))
            .withColumn("needed", F.sum("limit").over(up_to) + F.col("full_at") *
                        (F.sum("weight").over(everything) - F.sum("weight").over(up_to))))
    full = F.col("needed") <= F.col("total")
    level = ((F.col("total") - F.coalesce(F.sum(F.when(full, F.col("limit"))).over(everything), F.lit(0.0)))
             / F.sum(F.when(~full, F.col("weight"))).over(everything))
    return (rows.withColumn("target", F.when(full, F.col("limit")).otherwise(
                F.least("limit", level * F.col("weight"))))
            .select("source", "number", "source_size", "target", "weight"))


def _in_queue_order(copies: DataFrame, within: list[str], name: str) -> DataFrame:
    """Add the words sent up to and with each copy."""
    time = F.col("finish_time")
    return running_total(copies, within, time / (time + 1), ["finish_time", "key", "row", "epoch"], "size", name)


def fill_up(mixed: DataFrame, waiting: DataFrame, targets: DataFrame) -> DataFrame:
    """``mixed``, and what waiting copies fit into the targets that it falls short of.

    Where a source's next document is too long for what its target has left, the
    later ones that fit go before it, in their order.  It ends when no source
    lacks more than ``SHORT_OF`` of its target, or nothing fits.
    """
    used = mixed.groupBy("number").agg(F.sum("size").alias("used"))
    lack = F.col("target") - F.coalesce("used", F.lit(0))
    # One row per source.
    short = materialize(targets.join(used, "number", "left").select("number", "target", lack.alias("lack")), "lack")
    while True:
        fitting = materialize(waiting.join(short.where(F.col("lack") > SHORT_OF * F.col("target")), "number")
                              .where("size <= lack").select(*_COPY, "target", "lack"), "waiting")
        if fitting.isEmpty():
            return mixed
        sent = materialize(_in_queue_order(fitting, ["number"], "sent"), "waiting")
        added = sent.where("sent <= lack")
        mixed = mixed.select(*_COPY).unionByName(added.select(*_COPY))
        waiting = sent.where("sent > lack").select(*_COPY)
        short = materialize(added.groupBy("number").agg(
            F.first("target").alias("target"), (F.first("lack") - F.sum("size")).alias("lack")), "lack")


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", source: str = "source",
                text: str = "text", weights=WEIGHTS, budget: float = BUDGET,
                epochs: int = EPOCHS, seed: int = 0, row: str | None = None) -> DataFrame:
    """How much of each document the mix takes, and when.

    Returns one row per input row: ``doc_id``, ``size`` in words,
    ``source_size``, ``target`` of its source, ``taken`` (words in the mix,
    repeats counted), ``copies`` (how often the document is in the mix) and
    ``finish_time`` of its first copy.  Documents without words take no part:
    0 words, 0 copies.  Null is a source like any other.  The order depends on
    ``seed`` and the ids only (the text, where there is no id), so reruns agree;
    rows that repeat an id keep their own places.  ``row`` names a column that
    numbers the rows; it is then returned first, as ``row``.
    """
    shuffled = F.when(F.col(doc_id).isNull(), F.xxhash64(F.lit(seed), F.col(text))).otherwise(
        F.xxhash64(F.lit(seed), F.col(doc_id)))
    number = F.col(row) if row else F.monotonically_increasing_id()
    sized = materialize(docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(text).alias("size"),
        shuffled.alias("key"), number.alias("row")), "sizes")
    targets = materialize(source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, budget, epochs),
        "targets")
    rows = sized.join(targets.withColumnRenamed("source", "_source"),
                      F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "source")
    place = F.col("key") / F.lit(2.0 ** 64) + 0.5
    queued = running_total(rows.where("size > 0"), ["number"],
                           F.least(place, F.lit(1 - 1e-12)), ["key", "row"], "size", "sent")
    epoch = F.explode(F.sequence(F.lit(0), F.lit(epochs - 1)))
    sent = F.col("sent") + F.col("epoch") * F.col("source_size")
    copies = materialize(queued.withColumn("epoch", epoch)
                         .withColumn("finish_time", sent / F.col("target"))
                         .select("number", "row", "epoch", "key", "size", "finish_time"), "queue")
    total = float(targets.agg(F.sum("source_size") * F.lit(budget)).first()[0] or 0.0)
    ordered = materialize(_in_queue_order(copies, [], "words"), "queue")
    taken = (fill_up(ordered.where(F.col("words") <= total), ordered.where(F.col("words") > total), targets)
             .groupBy("row").agg(F.count("*").alias("copies"), F.sum("size").alias("taken"),
                                 F.min("finish_time").alias("finish_time")))
    return rows.join(taken, "row", "left").select(
        *["row"] * bool(row), "doc_id", "size", "source_size", "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
        F.coalesce("copies", F.lit(0)).cast("int").alias("copies"), "finish_time")
