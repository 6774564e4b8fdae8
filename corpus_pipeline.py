"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each is a function of (spark, docs,
folder of tables) that returns the documents it keeps, with the columns of
``documents``; the last returns the packing plan.  ``run`` applies them all
and writes what each step returns as a table, so a later step never repeats
an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricescope.llm import stages
from pricescope.operators.lineage import materialize

STAGES = [
    ("quality classifier", stages.drop_low_quality),
    ("exact dedup", stages.drop_exact_duplicates),
    ("near dedup", stages.drop_near_duplicates),
    ("mixing sources", stages.mix_to_targets),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "corpus")
    return docs
