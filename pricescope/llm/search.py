"""Exact BM25 top-k search with block-max pruning.

Documents are dealt to shards of bounded size.  Each shard cuts its documents
into blocks of neighbours and keeps the largest score of each frequent term in
every block.  For one query, the sum of its terms' block maxima bounds every
score in a block.  The most promising blocks are scored first; the k-th best
score so far is the threshold, which rises from step to step, and blocks whose
bound is below it are never opened.

Most of a query's postings belong to a few hundred frequent terms.  Their scores
lie in a table of documents and terms, so a block is scored for many queries by
one matrix product.  The short lists of all other terms are added up beforehand.

Term weights use document frequencies and lengths of the whole corpus, so the
shards' scores are comparable and merging their lists gives the exact result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricescope.llm.tokens import in_slices
from pricescope.operators.lineage import materialize

K1, B = 1.2, 0.75
SHARD_BYTES = 24_000_000
QUERY_BLOCK = 4096  # queries that one task answers over one shard
BLOCK_DOCS = 64
TABLE_CELLS = 4_000_000  # scores of frequent terms that a shard keeps as a table
SLICE_CELLS = 3_000_000  # documents and postings that one slice of queries goes through
COUNTED_TERMS = 1_000_000  # counts that a task holds before it hands them on

PACKED = ("part long, query_ids array<long>, sizes array<long>, places array<int>, terms array<long>, "
          "frequencies array<long>")


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, term, count) of every distinct term of each text, and text lengths.

    A term is the 64-bit hash of a lower-cased word.
    """
    words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = words.flatten().dictionary_encode()
    letters, ends = coded.dictionary.buffers()[2].to_pybytes(), np.cumsum(pc.binary_length(coded.dictionary))
    hashes = np.fromiter((xxhash.xxh64_intdigest(letters[a:b]) for a, b in pairwise([0, *ends.tolist()])),
                         np.uint64, len(ends)).view(np.int64)
    # Space at either end of a text gives an empty word.
    full = np.flatnonzero(pc.binary_length(words.flatten()))
    row, place = pc.list_parent_indices(words).to_numpy()[full], coded.indices.to_numpy()[full]
    size = max(1, len(hashes))
    pairs, counts = np.unique(row * size + place, return_counts=True)
    return (pairs // size, hashes[pairs % size] if len(pairs) else pairs, counts,
            np.bincount(row, minlength=len(texts)))


def document_frequencies(batches: Iterator[pa.RecordBatch], most: int = COUNTED_TERMS) -> Iterator[pa.RecordBatch]:
    """(term, n, docs, words) of the texts in the first column: how many documents
    have each term, and one row of term 0 with the numbers of documents and words.

    Counts are handed on once more than ``most`` are held, so a task needs the same
    memory however many texts it reads; a term's rows are to be summed.
    """
    def counted() -> pa.RecordBatch:
        distinct, place = np.unique(np.concatenate([np.zeros(0, np.int64), *terms]), return_inverse=True)
        n = np.bincount(place, np.concatenate([np.zeros(0, np.int64), *counts]), len(distinct))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.append(distinct, 0)), pa.array(np.append(n, 0).astype(np.int64)),
             pa.array([0] * len(distinct) + [n_docs]), pa.array([0] * len(distinct) + [n_words])],
            ["term", "n", "docs", "words"])

    terms, counts, held, n_docs, n_words = [], [], 0, 0, 0
    for batch in batches:
        for _, texts in in_slices(batch.column(0)):
            _, term, _, lengths = text_terms(texts)
            distinct, count = np.unique(term, return_counts=True)
            terms.append(distinct)
            counts.append(count)
            held, n_docs, n_words = held + len(distinct), n_docs + len(texts), n_words + int(lengths.sum())
            if held > most:
                yield counted()
                terms, counts, held, n_docs, n_words = [], [], 0, 0, 0
    yield counted()


class ShardIndex:
    """Term scores of one shard's documents, for the terms that its queries use."""

    def __init__(self, texts: pa.Array, terms: np.ndarray, weights: np.ndarray, mean_length: float):
        """``terms`` are sorted and distinct; ``weights`` are their idf."""
        parts, lengths, at = [], [], 0
        for _, part in in_slices(texts):
            row, term, count, length = text_terms(part)
            place = np.searchsorted(terms, term).clip(max=len(terms) - 1)
            own = terms[place] == term
            parts.append((row[own] + at, place[own], count[own]))
            lengths.append(length)
            at += len(length)
        doc, term, count = (np.concatenate(x) for x in zip(*parts))
        length = np.concatenate(lengths)
        # Documents with the same leading word, and so mostly of one language,
        # become neighbours; that keeps block maxima close to the scores.
        leading = np.zeros(at, np.int64)
        by_count = np.lexsort((count, doc))
        last = np.flatnonzero(np.append(np.diff(doc[by_count]) > 0, True)) if len(doc) else by_count
        leading[doc[by_count][last]] = term[by_count][last] + 1
        self.order = np.lexsort((length, leading))
        self.place = np.empty(at, np.int64)
        self.place[self.order] = np.arange(at)
        norm = K1 * (1 - B + B * length / mean_length)
        score = weights[term] * count * (K1 + 1) / (count + norm[doc])
        doc = self.place[doc]
        self.n_blocks = -(-at // BLOCK_DOCS)
        self.width = self.n_blocks * BLOCK_DOCS
        frequent = np.argsort(-np.bincount(term, minlength=len(terms)), kind="stable")[:TABLE_CELLS // self.width]
        self.column = np.full(len(terms), -1)
        self.column[frequent] = np.arange(len(frequent))
        column = self.column[term]
        self.table = np.zeros((self.width, len(frequent)))
        self.table[doc[column >= 0], column[column >= 0]] = score[column >= 0]
        self.table = self.table.reshape(self.n_blocks, BLOCK_DOCS, len(frequent))
        self.most = self.table.max(1)
        others = np.flatnonzero(column < 0)
        others = others[np.argsort(term[others], kind="stable")]
        self.doc, self.score = doc[others], score[others]
        self.start = np.searchsorted(term[others], np.arange(len(terms) + 1))

    def slices(self, sizes: np.ndarray, places: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """(queries, their terms) in slices that need a bounded amount of memory."""
        ends = np.cumsum(sizes)
        postings = np.cumsum(np.diff(self.start)[places])[ends - 1]
        cells = postings + np.arange(1, len(sizes) + 1) * (self.width + len(self.most[0]))
        cuts = np.flatnonzero(np.diff(cells // SLICE_CELLS)) + 1
        for a, b in pairwise([0, *cuts.tolist(), len(sizes)]):
            yield slice(a, b), places[ends[a] - sizes[a]:ends[b - 1]]

    def top(self, sizes: np.ndarray, places: np.ndarray, own: tuple[np.ndarray, np.ndarray],
            k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, document row, score) of each query's k best with a score above
        zero, and of all that tie with the last.

        The queries' terms follow one another in ``places``.  ``own`` are pairs of a
        query and a document row that is no answer to it.
        """
        n = len(sizes)
        query, column = np.repeat(np.arange(n), sizes), self.column[places]
        asked = np.zeros((n, len(self.most[0])))
        asked[query[column >= 0], column[column >= 0]] = 1
        query, places = query[column < 0], places[column < 0]
        size = self.start[places + 1] - self.start[places]
        at = np.repeat(self.start[places] - np.cumsum(size) + size, size) + np.arange(size.sum())
        flat = np.bincount(np.repeat(query * self.width, size) + self.doc[at], self.score[at], n * self.width).astype(float, copy=False)
        scores = flat.reshape(n, self.n_blocks, BLOCK_DOCS)
        own = own[0] * self.width + self.place[own[1]]
        bound = asked @ self.most.T + scores.max(2)
        order = np.argsort(-bound, axis=1)
        best, done, step = np.zeros((n, k)), 0, -(-4 * k // BLOCK_DOCS)
        while done < self.n_blocks:
            blocks = order[:, done:done + step]
            # Sums in another order may differ in the last digits.
            least = best.min(1, keepdims=True) * (1 - 1e-9)
            row, nth = np.nonzero(np.take_along_axis(bound, blocks, 1) >= least)
            if not len(row):
                break
            opened = blocks[row, nth]
            by_block = np.argsort(opened, kind="stable")
            for rows in np.split(row[by_block], np.flatnonzero(np.diff(opened[by_block])) + 1):
                block = opened[by_block[0]]
                scores[rows, block] += asked[rows] @ self.table[block].T
                by_block = by_block[len(rows):]
            flat[own] = 0
            seen = np.take_along_axis(scores, blocks[:, :, None], 1).reshape(n, -1)
            best = np.partition(np.concatenate([best, seen], 1), -k, axis=1)[:, -k:]
            done, step = done + step, step * 4
        least = best.min(1, keepdims=True) * (1 - 1e-9)
        row, doc = np.nonzero((flat.reshape(n, -1) >= least) & (flat.reshape(n, -1) > 0))
        return row, self.order[doc], flat[row * self.width + doc]


def pack_queries(rows: pa.Table) -> pa.Table:
    """One row for a block of queries, made from its (query, term, frequency) rows.

    Queries share most of their words, so the block lists each term once and
    its queries refer to terms by place.
    """
    query = rows.column("query_id").to_numpy()
    terms, first, place = np.unique(rows.column("term").to_numpy(), return_index=True, return_inverse=True)
    ids, sizes = np.unique(query, return_counts=True)
    values = {"query_ids": ids, "sizes": sizes, "places": place[np.argsort(query, kind="stable")].astype(np.int32),
              "terms": terms, "frequencies": rows.column("n").to_numpy()[first]}
    return pa.table({"part": rows.column("part").slice(0, 1), **{k: pa.array([v]) for k, v in values.items()}})


def search_shard(docs: pa.Table, queries: pa.Table, n_docs: int, mean_length: float, k: int) -> pa.Table:
    """The k best documents of one shard for every query of one packed block."""
    out = {"query_id": [], "doc_id": [], "score": []}
    if len(docs) and len(queries):
        block = {name: queries.column(name)[0].values.to_numpy()
                 for name in ("query_ids", "sizes", "places", "terms", "frequencies")}
        idf = np.log(1 + (n_docs - block["frequencies"] + 0.5) / (block["frequencies"] + 0.5))
        index = ShardIndex(docs.column("text").combine_chunks(), block["terms"], idf, mean_length)
        ids = docs.column("doc_id").to_numpy()
        by_id = np.argsort(ids, kind="stable")
        for rows, places in index.slices(block["sizes"], block["places"]):
            queries = block["query_ids"][rows]
            first, last = (np.searchsorted(ids, queries, side, sorter=by_id) for side in ("left", "right"))
            own = np.repeat(np.arange(len(queries)), last - first)
            own_rows = by_id[np.repeat(last - np.cumsum(last - first), last - first) + np.arange(len(own))]
            query, doc, score = index.top(block["sizes"][rows], places, (own, own_rows), k)
            score = np.round(score, 9)
            order = np.lexsort((ids[doc], -score, query))
            query, doc, score = query[order], doc[order], score[order]
            best = np.arange(len(query)) - np.searchsorted(query, query) < k
            out["query_id"].append(queries[query[best]])
            out["doc_id"].append(ids[doc[best]])
            out["score"].append(score[best])
    return pa.table({name: np.concatenate([np.zeros(0, np.float64 if name == "score" else np.int64), *values])
                     for name, values in out.items()})


def similar_documents(docs: DataFrame, queries: DataFrame, k: int = 10, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """The k documents with the highest BM25 score for each query text.

    ``queries`` has the same two columns; a query's distinct words are its
    terms, and a document is no answer to itself.  Returns ``query_id``,
    ``rank`` (from 1), ``doc_id`` and ``score``, rounded to nine digits.  Ties go to
    the smaller id.  Only documents that share a word are returned, so null and
    empty texts have no answers.  Ids must be integers; rows without one are
    left out, as nothing could refer to them.
    """
    docs = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("doc_id"),
                                                        F.coalesce(text, F.lit("")).alias("text"))
    queries = queries.where(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).cast("long").alias("query_id"), F.coalesce(text, F.lit("")).alias("text"))

    def query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in in_slices(batch.column(1)):
                row, term, _, _ = text_terms(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)).take(pa.array(row)), pa.array(term)],
                    ["query_id", "term"])

    terms = materialize(docs.select("text").mapInArrow(
        document_frequencies, "term long, n long, docs long, words long"), "terms", "zstd")
    total = terms.agg(F.sum("docs"), F.sum("words"), F.count("*")).first()
    n_docs, mean_length = total[0] or 0, (total[1] or 0) / max(1, total[0] or 0) or 1.0
    wanted = materialize(queries.mapInArrow(query_terms, "query_id long, term long").distinct(), "queries")
    known = terms.groupBy("term").agg(F.sum("n").alias("n"))
    blocks = wanted.select("query_id").distinct().count() // QUERY_BLOCK + 1
    packed = materialize(
        wanted.join(known, "term").withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))
        .groupBy("part").applyInArrow(pack_queries, PACKED), "queries")

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = size // SHARD_BYTES + 1

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    dealt = (docs.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards)))
             .withColumn("part", each(blocks)))
    asked = packed.withColumn("shard", each(shards))
    found = dealt.groupBy("shard", "part").cogroup(asked.groupBy("shard", "part")).applyInArrow(
        lambda d, q: search_shard(d, q, n_docs, mean_length, k), "query_id long, doc_id long, score double")
    # At most k rows per shard and query.
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "doc_id", "score"))
