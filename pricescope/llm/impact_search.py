"""Ranked keyword search that reads postings by falling impact (NRA).

Every shard of documents keeps, for each query term, its documents in the order
of what the term adds to their score.  A query reads all its lists from the top,
in steps.  What has been read of a document is the lower end of its score; the
upper end assumes that each list in which it hasn't been met goes on at the
value that comes next.  Reading stops when no document that could be among the
best, or tie with them, has an open interval: the scores are then final.  No
document is ever looked up by itself.

Term weights and lengths use the whole corpus, and scores are integers, so the
shards' lists merge into the exact result.  Texts are read and cut into terms
once, however many queries there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricescope.llm.tokens import in_slices
from pricescope.operators.lineage import materialize

# A term is a run of ASCII letters, ASCII digits and characters beyond ASCII.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
# Size of the map of query terms that every task gets, whatever their number.
MAP_BITS = 1 << 22
# Postings that a shard holds on average.
SHARD_POSTINGS = 2_000_000
# Postings of each list that the first step reads; every further one reads four times as many.
FIRST_STEP = 256
_NO_ID = (1 << 63) - 1

_SEGMENT = ("doc_ids array<long>, sizes array<int>, terms array<long>, counts array<int>, docs array<int>, "
            "frequencies array<int>, n_docs long, n_terms long")


def text_terms(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(numbers, hashes, lengths): every text's terms one after another, as places in ``hashes``."""
    split = [(t or "").encode().translate(_TERM_BYTES).split() for t in texts]
    lengths = np.fromiter(map(len, split), np.int64, len(split))
    coded = pa.array(chain.from_iterable(split), pa.binary()).dictionary_encode()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    return coded.indices.to_numpy().astype(np.int64), hashes.view(np.int64), lengths


def item_terms(items: DataFrame) -> DataFrame:
    """Distinct (item_id, term) of the query texts."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in in_slices(batch.column(1)):
                number, hashes, lengths = text_terms(texts.to_pylist())
                row = pa.array(np.repeat(np.arange(at, at + len(lengths)), lengths))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(row), pa.array(hashes[number])],
                                                 ["item_id", "term"])

    id_type = items.schema["item_id"].dataType.simpleString()
    return items.mapInArrow(cut, f"item_id {id_type}, term long").distinct()


def index_segments(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """Postings of the documents, one row for some thousand of them.

    ``wanted`` is a map of the terms' last bits; terms outside it are only
    counted in the lengths.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in in_slices(batch.column(1)):
                number, hashes, lengths = text_terms(texts.to_pylist())
                known = np.flatnonzero(wanted[hashes & (MAP_BITS - 1)]) if len(hashes) else number
                place = np.full(len(hashes), -1)
                place[known] = np.arange(len(known))
                pair = np.repeat(np.arange(len(lengths)), lengths) + place[number] * len(lengths)
                pair, frequency = np.unique(pair[place[number] >= 0], return_counts=True)
                row = {"doc_ids": batch.column(0).slice(at, len(texts)), "sizes": lengths, "terms": hashes[known],
                       "counts": np.bincount(pair // len(lengths), minlength=len(known)),
                       "docs": pair % len(lengths), "frequencies": frequency}
                types = {f.name: f.type for f in schema}
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), pa.array(v).cast(types[k].value_type))
                     for k, v in row.items()] + [pa.array([int((lengths > 0).sum())]), pa.array([int(lengths.sum())])],
                    schema=schema)

    schema = pa.schema([(name, pa.list_(pa.int64() if "long" in kind else pa.int32()) if "<" in kind else pa.int64())
                        for name, kind in (c.split() for c in _SEGMENT.split(", "))])
    return docs.mapInArrow(build, _SEGMENT)


class ImpactLists:
    """One shard's postings: for every term, documents by falling impact."""

    def __init__(self, segments: list[dict], n_docs: int, n_terms: int):
        """``n_docs`` and ``n_terms`` are those of the whole corpus."""
        self.doc_ids = np.concatenate([s["doc_ids"] for s in segments])
        size = np.concatenate([s["sizes"] for s in segments]).astype(np.int64)
        before = np.cumsum([0, *(len(s["sizes"]) for s in segments)])
        doc = np.concatenate([s["docs"].astype(np.int64) + at for s, at in zip(segments, before)])
        term = np.concatenate([np.repeat(s["terms"], s["counts"]) for s in segments])
        frequency = np.concatenate([s["frequencies"] for s in segments]).astype(np.int64)
        damping = 10 + 90 * size * n_docs // max(n_terms, 1)
        impact = 1_000_000_000 * frequency // (1000 * frequency + 8 * damping[doc])
        order = np.lexsort((-impact, term))
        self.doc, self.impact = doc[order], impact[order]
        self.terms, self.start = np.unique(term[order], return_index=True)
        self.end = np.append(self.start[1:], len(term))

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(rows, scores) of the k best documents with a score above zero, and of all that tie with the last."""
        place = np.searchsorted(self.terms, terms)
        known = place < len(self.terms)
        known[known] = self.terms[place[known]] == terms[known]
        start, end, weights = self.start[place[known]], self.end[place[known]], weights[known]
        n, at, step = len(self.doc_ids), start.copy(), FIRST_STEP
        lower = np.zeros(n)  # whole numbers below 2**53, so sums are exact
        docs, lists = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        while True:
            until = np.minimum(at + step, end)
            own = np.repeat(np.arange(len(at)), until - at)
            read = np.arange(len(own)) + np.repeat(at - np.cumsum(until - at) + until - at, until - at)
            lower += np.bincount(self.doc[read], self.impact[read] * weights[own], n)
            docs.append(self.doc[read])
            lists.append(own)
            at, step = until, step * 4
            more = at < end
            following = np.zeros(len(at))
            following[more] = self.impact[at[more]] * weights[more]
            least = max(np.partition(lower, -k)[-k] if n > k else 0, 1)
            if following.sum() < least or not more.any():
                # No document outside the lists' read parts can be among the best.
                met = np.bincount(np.concatenate(docs), following[np.concatenate(lists)], n)
                upper = lower + following.sum() - met
                if not ((upper >= least) & (upper > lower)).any():
                    found = np.flatnonzero(lower >= least)
                    return found, lower[found].astype(np.int64)


def search_stream(batches: Iterator[pa.RecordBatch], n_docs: int, n_terms: int, k: int) -> Iterator[pa.RecordBatch]:
    """Best documents for every query row, which follow the segments of their shard."""
    shard, segments, lists = None, [], None
    arrays = ["doc_ids", "sizes", "terms", "counts", "docs", "frequencies"]
    for batch in batches:
        item, doc_id, score = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        columns = {c: batch.column(c) for c in (*arrays, "weights")}
        for row, (own, asks) in enumerate(zip(batch.column("shard").to_pylist(), batch.column("asks").to_pylist())):
            if own != shard:
                shard, segments, lists = own, [], None
            if not asks:
                segments.append({c: columns[c][row].values.to_numpy(zero_copy_only=False).copy() for c in arrays})
                continue
            if not segments and lists is None:
                continue
            if lists is None:
                lists, segments = ImpactLists(segments, n_docs, n_terms), []
            rows, scores = lists.best(columns["terms"][row].values.to_numpy(),
                                      columns["weights"][row].values.to_numpy(), k)
            ids = lists.doc_ids[rows]
            first = np.lexsort((ids, -scores))[:k]
            item += [row] * len(first)
            doc_id.append(ids[first])
            score.append(scores[first])
        yield pa.RecordBatch.from_arrays(
            [batch.column("item_id").take(pa.array(item, pa.int64())), pa.array(np.concatenate(doc_id)),
             pa.array(np.concatenate(score))], ["item_id", "doc_id", "score"])


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id",
                     item_id: str = "item_id", text: str = "text") -> DataFrame:
    """The k documents with the highest score for each item's text.

    Both tables have a column ``text``.  Returns ``item_id``, ``rank`` (from 1),
    ``doc_id`` and ``score``, an integer above zero.  Ties go to the smaller
    ``doc_id``, which must be an integer; documents without one come last.  Rows with the same ``item_id``, or without
    one, are one item with all their terms.  Null texts have no terms, and an
    item without a match has no rows.
    """
    wanted = materialize(item_terms(items.select(F.col(item_id).alias("item_id"), F.col(text).alias("text"))), "terms")
    # At most MAP_BITS small numbers, however many terms there are.
    bits = wanted.select(F.col("term").bitwiseAND(F.lit(MAP_BITS - 1)).cast("int").alias("bit")).distinct()
    known = np.zeros(MAP_BITS, bool)
    known[bits.toArrow().column("bit").to_numpy()] = True
    texts = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.col(text).alias("text"))
    segments = materialize(index_segments(texts, known), "segments", "zstd")
    n_docs, n_terms, postings = (x or 0 for x in segments.agg(
        F.sum("n_docs"), F.sum("n_terms"), F.sum(F.size("docs"))).first())

    held = (segments.select(F.explode(F.arrays_zip("terms", "counts")).alias("t")).groupBy("t.terms")
            .agg(F.sum("t.counts").alias("n")).withColumnRenamed("terms", "term"))
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2 * F.col("n") + 1))).cast("long")
    shards = postings // SHARD_POSTINGS + 1
    asked = (wanted.join(held, "term").groupBy("item_id")
             .agg(F.collect_list(F.struct("term", weight.alias("weight"))).alias("t"))
             .select("item_id", F.col("t.term").alias("terms"), F.col("t.weight").alias("weights"),
                     F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"),
                     F.lit(True).alias("asks")))
    dealt = segments.drop("n_docs", "n_terms").withColumn(
        "shard", F.pmod(F.xxhash64("doc_ids", "sizes"), F.lit(shards))).withColumn("asks", F.lit(False))
    found = (dealt.unionByName(asked, allowMissingColumns=True).repartition("shard")
             .sortWithinPartitions("shard", "asks")
             .mapInArrow(lambda b: search_stream(b, n_docs, n_terms, k),
                         f"item_id {wanted.schema['item_id'].dataType.simpleString()}, doc_id long, score long"))
    # At most k rows per shard and item.
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("item_id", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score"))
