"""Removing passages that repeat across documents, by sliding sentence spans.

A span is a stretch of ``min_words`` words that holds at least one whole
sentence; it may begin and end inside others.  Taken are the spans that begin
or end with a sentence, and of every ``STEP`` neighbouring ones the one with
the smallest hash, so equal passages give equal spans wherever their sentences
are cut off.  A longer sentence is a span by itself.  Together they cover

* every whole sentence of a repeated passage of ``min_words + STEP - 1`` words, and
* every repeated run of whole sentences with ``min_words`` words.

Spans are joined by hash over the whole corpus.  The first occurrence of each,
by document id and place, stays; whole sentences under any later occurrence
are removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricescope.operators.lineage import materialize

MIN_WORDS = 40
# Neighbouring spans of which one is taken.
STEP = 12
# Odd, so that its powers can be divided by modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
# A sentence ends behind its closing marks and the white space after them, and
# at every line end.
_SENTENCE_END = re.compile(rb"[.!?]+[\"')\]]*[\x20\x09-\x0D]+|\n[\x20\x09-\x0D]*")


def sentence_edges(text: bytes) -> list[int]:
    """Where sentences begin, and the text's length last."""
    edges = [0, *(m.end() for m in _SENTENCE_END.finditer(text))]
    return edges if edges[-1] == len(text) else [*edges, len(text)]


def sentence_spans(text: bytes, min_words: int = MIN_WORDS) -> tuple[list[int], list[int], list[int]]:
    """(hash, first whole sentence, last whole sentence) of every span of a text.

    A-Z count as a-z and white space doesn't count.
    """
    edges = sentence_edges(text)
    lowered = text.lower()
    words = [lowered[a:b].split() for a, b in zip(edges, edges[1:])]
    length = np.fromiter(map(len, words), np.int64, len(words))
    total = int(length.sum())
    if total < min_words:
        return [], [], []
    full = np.flatnonzero(length)  # blank lines don't separate or shift spans
    end = np.cumsum(length[full])
    start = end - length[full]
    # Rolling hash: the words from p to q have (sums[q] - sums[p]) / _BASE**p.
    own = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(words)), np.uint64, total)
    power, inverse = (np.full(total + 1, x, np.uint64) for x in (_BASE, pow(_BASE, -1, 1 << 64)))
    power[0] = inverse[0] = 1
    power, inverse = np.cumprod(power), np.cumprod(inverse)
    sums = np.zeros(total + 1, np.uint64)
    np.cumsum(own * power[:-1], out=sums[1:])

    every = (sums[min_words:] - sums[:-min_words]) * inverse[:total - min_words + 1]
    near = np.lib.stride_tricks.sliding_window_view(every, min(STEP, len(every)))
    begin = np.concatenate([start, end - min_words, np.arange(len(near)) + near.argmin(axis=1)])
    begin = np.unique(begin[(begin >= 0) & (begin < len(every))])
    long = end - start > min_words
    begin, until = np.concatenate([begin, start[long]]), np.concatenate([begin + min_words, end[long]])
    first, last = np.searchsorted(start, begin), np.searchsorted(end, until, side="right") - 1
    whole = first <= last
    begin, until, first, last = begin[whole], until[whole], first[whole], last[whole]
    hashes = ((sums[until] - sums[begin]) * inverse[begin]).view(np.int64)
    return hashes.tolist(), full[first].tolist(), full[last].tolist()


def document_spans(docs: DataFrame, min_words: int) -> DataFrame:
    """All spans of the texts of ``docs`` (row, text)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, hashes, first, last = [], [], [], []
            for row, value in enumerate(batch.column(1).to_pylist()):
                found = sentence_spans((value or "").encode(), min_words)
                rows += [row] * len(found[0])
                for column, values in zip((hashes, first, last), found):
                    column += values
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(hashes, pa.int64()),
                 pa.array(first, pa.int32()), pa.array(last, pa.int32())], ["row", "span", "first", "last"])

    return docs.select("row", "text").mapInArrow(cut, "row long, span long, first int, last int")


def without_sentences(text: str, spans: list[dict]) -> tuple[str, int, int]:
    """(text without the sentences under ``spans``, sentences removed, words removed)."""
    data = text.encode()
    edges = sentence_edges(data)
    gone = np.zeros(len(edges), np.int64)
    for span in spans:
        gone[span["first"]] += 1
        gone[span["last"] + 1] -= 1
    gone = np.cumsum(gone[:-1]) > 0
    pieces = [data[a:b] for a, b in zip(edges, edges[1:])]
    return (b"".join(p for p, g in zip(pieces, gone) if not g).decode(), int(gone.sum()),
            sum(len(p.split()) for p, g in zip(pieces, gone) if g))


def remove_repeated_spans(docs: DataFrame, min_words: int = MIN_WORDS, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """Every document without the passages that an earlier one has already.

    Returns one row per input row: ``doc_id``, ``text`` with repeated sentences
    removed, ``removed_sentences`` and ``removed_words``.  A passage repeated
    within one document also stays once.  Null texts come back empty.  Every row
    is a document of its own; ids only decide which comes first, and rows
    without one come last.
    """
    # Written once, so that a row has the same number each time it is read.
    numbered = materialize(docs.select(F.col(doc_id).alias("doc_id"), F.monotonically_increasing_id().alias("row"),
                                       F.col(text).alias("text")), "numbered", "zstd")
    spans = materialize(document_spans(numbered, min_words), "spans", "zstd")
    # Most spans occur once.  Their bare hashes are enough to tell, so only the
    # others are sent with their places.  As tables of their own, sizes are known
    # before each join: Spark broadcasts what is small, and splits frequent spans.
    repeated = materialize(spans.groupBy("span").agg(F.count("*").alias("n")).where("n > 1").select("span"),
                           "spans", "zstd")
    found = materialize(spans.join(repeated, "span").join(numbered.select("row", "doc_id"), "row"), "spans", "zstd")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row", "first")
    kept = materialize(found.groupBy("span").agg(F.min(place).alias("kept"))
                       .select("span", "kept.row", "kept.first").toDF("span", "kept_row", "kept_first"), "spans", "zstd")
    later = (found.join(kept, "span").where("row != kept_row or first != kept_first")
             .groupBy("row").agg(F.collect_set(F.struct("first", "last")).alias("spans")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [without_sentences(t or "", s) if s else (t or "", 0, 0)
                    for t, s in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([r[0] for r in rows], pa.string()),
                 pa.array([r[1] for r in rows], pa.int32()), pa.array([r[2] for r in rows], pa.int32())],
                ["doc_id", "text", "removed_sentences", "removed_words"])

    id_type = docs.schema[doc_id].dataType.simpleString()
    return (numbered.join(later, "row", "left").select("doc_id", "text", "spans")
            .mapInArrow(remove, f"doc_id {id_type}, text string, removed_sentences int, removed_words int"))
