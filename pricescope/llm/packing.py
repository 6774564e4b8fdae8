"""Packing documents into training sequences by minimum bin slack.

A sequence holds at most ``capacity`` tokens.  Only longer documents are cut.
Each sequence starts with the longest piece left, and subset-sum dynamic
programming over the lengths still available (one bit per reachable sum)
finds the combination that fills it best; those pieces are then removed.

Pieces of one length are alike, so the plan only needs how many there are of
each length: at most ``capacity`` numbers, however large the corpus.  A
combination is used as often as its lengths last.  The plan then says, for
the n-th piece of a length, which sequence it goes to and where it starts;
numbering pieces within their length is a count per task and a running sum.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricescope.llm.tokens import END_ID, default_tokenizer, encoder, in_slices
from pricescope.operators.lineage import materialize

CAPACITY = 1024
# Encoded cut-outs that a worker keeps.  It holds them until it ends, beside the
# stages that follow, so they are fewer than where encoding is all there is to do.
CACHED = 500_000


def fullest_combination(available: dict[int, int], capacity: int) -> Counter:
    """Lengths, with repeats, that fill a bin best, the longest one among them.

    ``available`` maps each length to how many pieces have it.
    """
    longest = max(available)
    room = capacity - longest
    reachable, steps = 1, []
    for length in sorted(available, reverse=True):
        left = min(available[length] - (length == longest), room // length)
        group = 1
        while left > 0 and not reachable >> room:
            # Groups of 1, 2, 4, ... pieces make every number of them reachable.
            take = min(group, left)
            steps.append((reachable, length, take))
            reachable |= (reachable << take * length) & ((2 << room) - 1)
            left, group = left - take, group * 2
    total, chosen = reachable.bit_length() - 1, Counter({longest: 1})
    for before, length, take in reversed(steps):
        if not before >> total & 1:
            chosen[length] += take
            total -= take * length
    return chosen


def packing_plan(available: dict[int, int], capacity: int = CAPACITY) -> dict[str, np.ndarray]:
    """Where the pieces of each length go, as runs sorted by (length, first).

    The pieces number ``first`` and up of ``length`` fill ``copies`` places in
    each of the sequences from ``sequence`` on, the first place at ``offset``.
    """
    left = {length: n for length, n in available.items() if n}
    placed, runs, sequence = Counter(), [], 0
    while left:
        chosen = fullest_combination(left, capacity)
        times = min(left[length] // n for length, n in chosen.items())
        offset = 0
        for length, n in chosen.items():
            runs.append((length, placed[length], n, sequence, offset))
            placed[length] += n * times
            offset += n * length
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequence += times
    columns = np.array(sorted(runs), np.int64).reshape(-1, 5).T
    return dict(zip(("length", "first", "copies", "sequence", "offset"), columns))


def place_pieces(plan: dict[str, np.ndarray], length: np.ndarray,
                 number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of the pieces with these lengths and numbers."""
    runs = np.rec.fromarrays([plan["length"], plan["first"]], names="length,first")
    run = np.zeros(len(length), np.int64)
    for value in np.unique(length):  # at most ``capacity`` values
        own = length == value
        lo, hi = np.searchsorted(runs["length"], [value, value + 1])
        run[own] = lo + np.searchsorted(plan["first"][lo:hi], number[own], side="right") - 1
    since, copies = number - plan["first"][run], plan["copies"][run]
    return (plan["sequence"][run] + since // copies,
            plan["offset"][run] + since % copies * length)


def token_pieces(docs: DataFrame, capacity: int, tokenizer: str, doc_id: str, text: str) -> DataFrame:
    """Every document's pieces with their token ranges and checksums.

    ``part`` and ``place`` number pieces of one length within each task.
    """
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for at, texts in in_slices(batch.column(1)):
                ids, starts = encoder(tokenizer, CACHED).encode(texts)
                rows, piece, start, length, crc = [], [], [], [], []
                for row, (a, b) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist())):
                    n = b - a + 1
                    edges = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                    for k, (x, y) in enumerate(zip(edges, edges[1:])):
                        rows.append(row)
                        piece.append(k)
                        start.append(x)
                        length.append(y - x)
                        value = zlib.crc32(np.ascontiguousarray(ids[a + x:min(a + y, b)], "<u4"))
                        crc.append(zlib.crc32(end, value) if y == n else value)
                size = np.array(length)
                order = np.argsort(size, kind="stable")
                values, first, count = np.unique(size[order], return_index=True, return_counts=True)
                place = np.empty(len(size), np.int64)
                place[order] = np.arange(len(size)) - np.repeat(first - seen[values], count)
                seen[values] += count
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)).take(pa.array(rows)),
                     pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(crc, pa.int64()),
                     pa.array([part] * len(rows), pa.int32()), pa.array(place)],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "part", "place"])

    id_type = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), text).mapInArrow(
        cut, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, "
             "part int, place long")


def pack_sequences(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity``.

    A document is its ids followed by the end id; a null text is empty.  A
    longer one is cut into full pieces behind a first one that may be shorter.
    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the
    document's ids before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset`` in the sequence, which has no gaps.  Rows that repeat an id are
    all packed.
    """
    pieces = materialize(token_pieces(docs, capacity, tokenizer or default_tokenizer(), doc_id, text),
                         "pieces")
    counts = pieces.groupBy("part", "length").count()
    # One row per task and length, so every window is short.
    before = counts.select("part", "length", (F.sum("count").over(
        Window.partitionBy("length").orderBy("part")) - F.col("count")).alias("before"))
    plan = packing_plan({r["length"]: r["n"] for r in  # at most ``capacity`` rows
                         counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}, capacity)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = place_pieces(plan, batch.column("length").to_numpy(),
                                            batch.column("number").to_numpy())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                [*batch.schema.names[:5], "sequence_id", "offset"])

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    numbered = (pieces.join(before, ["part", "length"])
                .select(*columns, (F.col("before") + F.col("place")).alias("number")))
    types = ", ".join(f"{c} {t}" for c, t in numbered.select(*columns).dtypes)
    return numbered.mapInArrow(place, f"{types}, sequence_id long, offset long")
