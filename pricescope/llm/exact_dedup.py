"""Exact duplicates through counting quotient filters.

1. Every partition builds a counting quotient filter of its documents'
   64-bit fingerprints.  A fingerprint is cut into a quotient, which names
   its run, and a remainder, which is stored in that run in sorted order with
   a counter.  Nothing is lost: run and remainder give the fingerprint back.
2. Filters of all partitions merge slice by slice (a slice is a range of
   quotients): equal remainders of a run meet in sorted order and their
   counters add up.
3. Only documents whose fingerprint has a counter above one can have a copy.
   Their texts are compared byte by byte, by grouping on the text itself.

A group of copies of any size costs one row per task after map-side
aggregation, and the joins around it carry no aggregate, so adaptive
execution can split a fingerprint that holds a third of all rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricescope.llm.text import single_spaced
from pricescope.operators.lineage import materialize

QUOTIENT_BITS = 24
REMAINDER_BITS = 64 - QUOTIENT_BITS
# Fingerprints that one merge task handles on average.
SLICE_ROWS = 8192

FILTER_SCHEMA = ("slice int, quotient array<int>, run array<int>, remainder array<long>, "
                 "counter array<long>")


def build_filter(fingerprints: np.ndarray, counters: np.ndarray | None = None) -> dict:
    """Quotients in use, run lengths, and the runs' remainders with counters.

    ``fingerprints`` are unsigned 64-bit integers in any order, repeats
    included.
    """
    if counters is None:
        keys, totals = np.unique(fingerprints, return_counts=True)
    else:
        order = np.argsort(fingerprints, kind="stable")
        keys, first = np.unique(fingerprints[order], return_index=True)
        totals = np.add.reduceat(counters[order], first) if len(keys) else counters[:0]
    quotient, run = np.unique((keys >> np.uint64(REMAINDER_BITS)).astype(np.int64),
                              return_counts=True)
    return {"quotient": quotient, "run": run,
            "remainder": (keys & np.uint64((1 << REMAINDER_BITS) - 1)).astype(np.int64),
            "counter": totals.astype(np.int64)}


def filter_fingerprints(part: dict) -> np.ndarray:
    """The fingerprints of a filter, in ascending order."""
    quotient = np.repeat(np.asarray(part["quotient"], np.uint64), np.asarray(part["run"], np.int64))
    return (quotient << np.uint64(REMAINDER_BITS)) | np.asarray(part["remainder"], np.uint64)


def merge_filters(parts: list[dict]) -> dict:
    """One filter with the counters of all ``parts`` added up."""
    return build_filter(np.concatenate([filter_fingerprints(p) for p in parts]),
                        np.concatenate([np.asarray(p["counter"], np.int64) for p in parts]))


def repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Distinct values of the one long column that occur more than once."""
    column = fingerprints.columns[0]
    slice_bits = min(QUOTIENT_BITS, max(0, math.ceil(
        math.log2(max(1, fingerprints.count()) / SLICE_ROWS))))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = [b.column(0).to_numpy(zero_copy_only=False) for b in batches]
        if not values:
            return
        keys = np.sort(np.concatenate(values).view(np.uint64))
        slices = (keys >> np.uint64(64 - slice_bits)).astype(np.int64) if slice_bits else \
            np.zeros(len(keys), np.int64)
        names, starts = np.unique(slices, return_index=True)
        rows = [{"slice": int(s), **{k: v.tolist() for k, v in build_filter(part).items()}}
                for s, part in zip(names, np.split(keys, starts[1:]))]
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
            [("slice", pa.int32()), ("quotient", pa.list_(pa.int32())), ("run", pa.list_(pa.int32())),
             ("remainder", pa.list_(pa.int64())), ("counter", pa.list_(pa.int64()))]))

    def merge(table: pa.Table) -> pa.Table:
        merged = merge_filters(table.to_pylist())
        repeated = filter_fingerprints(merged)[merged["counter"] > 1]
        return pa.table({column: pa.array(repeated.view(np.int64))})

    filters = fingerprints.mapInArrow(build, FILTER_SCHEMA)
    return filters.groupBy("slice").applyInArrow(merge, f"`{column}` long")


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Which document stays of each set of equal texts.

    Two texts are equal when they are identical after every run of white
    space became one space; null counts as empty.  Returns one row per input
    row: ``doc_id``, ``keep_id`` (smallest id of the equal texts),
    ``group_size`` (rows with that text), ``kept`` and ``text_sha256`` of the
    normalised text.  Rows that repeat an id are all reported; a null id never
    stays when another row of its group has an id.  Other columns of ``docs``
    are ignored, and an empty table gives an empty result.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), single_spaced(text).alias("text"))
    digests = materialize(texts.select(
        "doc_id", F.xxhash64("text").alias("fingerprint"),
        F.sha2("text", 256).alias("text_sha256")), "digests")
    repeated = repeated_fingerprints(digests.select("fingerprint"))
    candidates = materialize(
        texts.withColumn("fingerprint", F.xxhash64("text"))
             .join(repeated, "fingerprint", "left_semi").select("doc_id", "text"), "candidates")
    equal = (candidates.groupBy("text")
             .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
             .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    # Groups are made of equal bytes.  The join back uses their digests, so two
    # groups with one digest would be an error rather than a silent mix.
    groups = equal.groupBy("text_sha256").agg(
        F.when(F.count("*") == 1, F.min("keep_id")).otherwise(
            F.raise_error(F.lit("two different texts have the same SHA-256"))).alias("keep_id"),
        F.min("group_size").alias("group_size"))
    joined = digests.join(groups, "text_sha256", "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return joined.select(
        "doc_id", keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256")
