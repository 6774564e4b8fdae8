"""Pipeline steps: each applies one corpus operator's decisions to the documents.

A step takes (spark, docs, folder of tables) and returns the documents that go
on, with all their columns.  Ids may be missing or repeat, so decisions never
find their documents by ``doc_id`` alone: duplicates are told apart by id and
text, and the mix by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricescope.llm.exact_dedup import exact_duplicates
from pricescope.llm.mixing import mix_sources
from pricescope.llm.packing import pack_sequences
from pricescope.llm.quality import quality_score, train_quality_model
from pricescope.llm.simhash import fingerprint_groups, fingerprints
from pricescope.llm.text import filled, single_spaced
from pricescope.operators.lineage import materialize


def _chosen(docs: DataFrame, text: Column, kept: DataFrame) -> DataFrame:
    """Documents whose id and SHA-256 of ``text`` are a row of ``kept``.

    Rows that agree in both are copies; one of them stays.
    """
    # Within a struct, the documents' columns can't clash with others.
    rows = docs.select(F.struct("*").alias("doc"), F.sha2(text, 256).alias("sha256"))
    kept = kept.toDF("id", "kept")
    return (rows.join(kept, (F.col("sha256") == F.col("kept")) & F.col("doc.doc_id").eqNullSafe(F.col("id")),
                      "left_semi")
                .dropDuplicates(["sha256"]).select("doc.*"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the classifier takes for good ones stay."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    return docs.where(quality_score(train_quality_model(docs, labels))("text") >= 0.5)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each set of equal texts stays."""
    return _chosen(docs, single_spaced("text"),
                   exact_duplicates(docs).where("kept").select("doc_id", "text_sha256"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each near-duplicate group stays, the one with the smallest id.

    A document without an id stays only where its whole group has none.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id",
                   F.sha2(filled("text"), 256).alias("sha256"))
    prints = materialize(fingerprints(docs.select(key.alias("key"), "text"), "key"), "fingerprints")
    return _chosen(docs, filled("text"),
                   fingerprint_groups(prints).select("first.doc_id", "first.sha256").distinct())


def mix_to_targets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The mix, in its order: each document as often as its source's target takes it."""
    # Written once, so that a row has the same number each time it is read.
    numbered = materialize(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")),
                           "numbered", "zstd")
    mix = mix_sources(numbered.select("row", "doc.doc_id", "doc.source", "doc.text"), row="row").where("copies > 0")
    # A document's further copies follow once its source has sent all others.
    turns = F.explode(F.transform(F.sequence(F.lit(0), F.col("copies") - 1), lambda turn:
                                  F.col("finish_time") + turn * F.col("source_size") / F.col("target")))
    times = mix.select("row", turns.alias("time"))
    return numbered.join(times, "row").orderBy("time", "doc.doc_id", "row").select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The packing plan of the documents that are left."""
    return pack_sequences(docs)
