"""Near duplicates by circulant MinHash, confirmed by exact Jaccard similarity.

A text's set holds its distinct word shingles.  Two permutations make the
whole signature: the first scatters the shingles over a ring, the second ranks
the places of that ring, and turning the ring by one more step gives the next
coordinate.  Coordinates are cut into bands, and sets that agree in a band meet
there.

1. Texts with equal sets are one node from the start, so copies cost nothing.
2. In a band, short sketches of the signatures tell which sets may be similar
   enough; what they connect is a family.  No true link is lost but by a chance
   of about one in a million.
3. A family's texts are sent to one place once, and every two of its sets are
   compared in full.  Only confirmed links count.

A crowded band or family is cut into blocks, and every two blocks meet in a
group of their own.  Groups return a star for each set of linked nodes, never
all their pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricescope.llm.components import connected_components
from pricescope.llm.tokens import in_slices
from pricescope.operators.lineage import materialize

SHINGLE_WORDS = 5
MIN_PERCENT = 85
BANDS = 30
BAND_ROWS = 6
# Nodes, and shingles of their texts, that a block holds.
BLOCK_NODES = 2048
BLOCK_SHINGLES = 1_000_000
# Index rows that one task reads on average.
TASK_ROWS = 200_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_TURN = 0x9E3779B1  # odd, so the ring turns through all its places


def _scatter(x: np.ndarray) -> np.ndarray:
    """A permutation of the 64-bit integers (the final step of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingle_sets(texts: list[str | None], words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, sizes): every text's distinct shingles in ascending order, one text after another.

    A-Z count as a-z.  Fewer words than a shingle form one shingle; a text
    without words has none.
    """
    split = [(t or "").encode().lower().split() for t in texts]
    length = np.fromiter(map(len, split), np.int64, len(split))
    if not length.sum():
        return np.zeros(0, np.uint64), np.zeros(len(split), np.int64)
    coded = pa.array(chain.from_iterable(split), pa.binary()).dictionary_encode()
    known = np.fromiter(map(xxhash.xxh64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    word = np.append(known[coded.indices.to_numpy()], np.zeros(words, np.uint64))
    end = np.cumsum(length)
    per_text = np.where(length > 0, np.maximum(length - words + 1, 1), 0)
    row = np.repeat(np.arange(len(split)), per_text)
    start = np.arange(len(row)) + np.repeat(end - length - np.cumsum(per_text) + per_text, per_text)
    hashes = np.zeros(len(row), np.uint64)
    for i in range(words):
        inside = start + i < end[row]
        hashes = np.where(inside, hashes * _BASE + word[start + i], hashes)
    hashes = _scatter(hashes)
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])])
    return hashes[new], np.bincount(row[new], minlength=len(split))


def signatures(hashes: np.ndarray, starts: np.ndarray, coordinates: int) -> Iterator[np.ndarray]:
    """One coordinate after another: for every set, the smallest rank of its places on the ring.

    ``starts`` says where each set begins; none may be empty.
    """
    place = (_scatter(hashes ^ _BASE) >> np.uint64(32)).astype(np.uint32)
    rank, shifted = np.empty_like(place), np.empty_like(place)
    for turn in range(coordinates):
        np.add(place, np.uint32(turn * _TURN & 0xFFFFFFFF), out=rank)
        for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
            np.right_shift(rank, np.uint32(shift), out=shifted)
            np.bitwise_xor(rank, shifted, out=rank)
            np.multiply(rank, np.uint32(factor), out=rank)
        np.right_shift(rank, np.uint32(16), out=shifted)
        np.bitwise_xor(rank, shifted, out=rank)
        yield np.minimum.reduceat(rank, starts)


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """Size, digest, band hashes and sketch of every text's set (docs: doc_id, row, text)."""
    def sketch(texts: pa.Array) -> list[pa.Array]:
        hashes, sizes = shingle_sets(texts.to_pylist(), words)
        full = np.flatnonzero(sizes)
        starts = (np.cumsum(sizes) - sizes)[full]
        digest = np.zeros((2, len(sizes)), np.uint64)
        bands = np.zeros((len(sizes), BANDS), np.uint64)
        low = np.zeros((len(sizes), BANDS * BAND_ROWS), np.uint8)
        if len(full):
            for i in (0, 1):
                digest[i, full] = np.add.reduceat(_scatter(hashes + np.uint64(i + 1)), starts)
            for i, least in enumerate(signatures(hashes, starts, BANDS * BAND_ROWS)):
                bands[full, i // BAND_ROWS] = _scatter(bands[full, i // BAND_ROWS] + least)
                low[full, i] = least & np.uint32(255)
        offsets = pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * BANDS)
        return [pa.array(sizes), *(pa.array(d.view(np.int64)) for d in digest),
                pa.ListArray.from_arrays(offsets, pa.array(bands.reshape(-1).view(np.int64))),
                pa.array([r.tobytes() for r in low], pa.binary())]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in in_slices(batch.column(2)):
                own = [batch.column(i).slice(at, len(texts)) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays(
                    own + sketch(texts), ["doc_id", "row", "size", "digest", "digest2", "bands", "sketch"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "row", "text").mapInArrow(
        each, f"doc_id {id_type}, row long, size long, digest long, digest2 long, bands array<long>, sketch binary")


def star(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every linked node of a symmetric matrix but the first of its component, with that first one."""
    label = np.arange(len(near))
    while True:
        # Each node takes the smallest label among its neighbours, then that label's own.
        new = np.minimum(label, np.where(near, label[None, :], len(near)).min(axis=1))
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = np.flatnonzero(label != np.arange(len(near)))
    return moved, label[moved]


def _groups(table: pa.Table) -> Iterator[np.ndarray]:
    """Row numbers of each (key, pair) group of a task."""
    key, pair, node = (table.column(c).to_numpy() for c in ("key", "pair", "node"))
    order = np.lexsort((node, pair, key))
    new = np.flatnonzero((np.diff(key[order]) != 0) | (np.diff(pair[order]) != 0)) + 1
    return (rows for rows in np.split(order, new) if len(rows) > 1)


def _as_links(node: np.ndarray, found: list[tuple[np.ndarray, np.ndarray]]) -> pa.Table:
    none = [np.zeros(0, np.int64)]
    return pa.table({name: node[np.concatenate(none + [f[i] for f in found])] for i, name in enumerate("ab")})


def likely_links(table: pa.Table, percent: int) -> pa.Table:
    """Links of a task's band groups by the share of equal sketch bytes.

    The share may fall six standard deviations below ``percent``.
    """
    node, size = (table.column(c).to_numpy() for c in ("node", "size"))
    sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(len(node), -1)
    n, p = sketch.shape[1], percent / 100
    least = n * p - 6 * math.sqrt(n * p * (1 - p))
    found = []
    for rows in _groups(table):
        own, sizes = sketch[rows], size[rows]
        near = np.stack([(own == one).sum(axis=1, dtype=np.int32) >= least for one in own])
        near &= np.minimum.outer(sizes, sizes) * 100 >= np.maximum.outer(sizes, sizes) * percent
        a, b = star(near)
        found.append((rows[a], rows[b]))
    return _as_links(node, found)


def shared_counts(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Matrix of how many shingles every two sets have in common.

    Shingles that occur in the same sets are one column with a weight, so
    near copies need few columns however long they are.
    """
    n = len(sizes)
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(hashes, kind="stable")
    hashes, owner = hashes[order], owner[order]
    start = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    count = np.diff(np.append(start, len(hashes)))
    sign = np.add.reduceat(_scatter(owner.astype(np.uint64) + _BASE), start)
    _, first, weight = np.unique(sign, return_index=True, return_counts=True)
    weight, first = weight[count[first] > 1], first[count[first] > 1]
    shared = np.diag(np.asarray(sizes, np.float64))
    for at in range(0, len(first), 2048):
        part = first[at:at + 2048]
        column = np.repeat(np.arange(len(part)), count[part])
        place = np.repeat(start[part] - np.cumsum(count[part]) + count[part], count[part]) + np.arange(len(column))
        member = np.zeros((len(part), n), np.float32)
        member[column, owner[place]] = 1
        product = (member * weight[at:at + 2048, None].astype(np.float32)).T @ member
        np.fill_diagonal(product, 0)
        shared += product
    return shared


def confirmed_links(table: pa.Table, percent: int, words: int) -> pa.Table:
    """Links of a task's families between sets whose similarity reaches ``percent``."""
    node, texts = table.column("node").to_numpy(), table.column("text")
    found = []
    for rows in _groups(table):
        hashes, sizes = shingle_sets(texts.take(pa.array(rows)).to_pylist(), words)
        shared = shared_counts(hashes, sizes)
        a, b = star(100 * shared >= percent * (np.add.outer(sizes, sizes) - shared))
        found.append((rows[a], rows[b]))
    return _as_links(node, found)


def _in_blocks(rows: DataFrame, blocks: Column) -> DataFrame:
    """Repeat each row for every two blocks of its key that it takes part in (column ``pair``)."""
    own = F.pmod(F.xxhash64("node"), F.col("_blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1), lambda other:
                        F.least(own, other) * F.col("_blocks") + F.greatest(own, other))
    return rows.withColumn("_blocks", blocks.cast("long")).withColumn("pair", F.explode(pairs)).drop("_blocks")


def _in_tasks(rows: DataFrame, tasks: int):
    return rows.withColumn("_task", F.pmod(F.xxhash64("key", "pair"), F.lit(tasks))).groupBy("_task")


def near_duplicate_sets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Group documents whose sets of word shingles are at least ``min_percent`` similar.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (distinct ones),
    ``component_id`` (the smallest id reachable over confirmed links) and
    ``kept`` (whether that is the row's own).  Null texts count as empty; a text
    without words is linked with nothing.  ``doc_id`` must be an integer; a row
    without one joins its component but never names it, and is kept only where
    the whole component has no id.  Rows that repeat an id are all reported.
    """
    # Written once, so that a row has the same number each time it is read.
    numbered = materialize(docs.select(F.col(doc_id).alias("doc_id"), F.monotonically_increasing_id().alias("row"),
                                       F.col(text).alias("text")), "numbered", "zstd")
    sets = materialize(sketches(numbered, shingle_words), "sketches")
    digest = ["digest", "digest2"]
    nodes = materialize(sets.where("size > 0").groupBy(*digest).agg(
        F.min("row").alias("node"), F.min("doc_id").alias("own"), F.first("size").alias("size"),
        F.first("bands").alias("bands"), F.first("sketch").alias("sketch")), "nodes")

    index = nodes.select("node", F.explode(F.transform("bands", lambda b, i: F.xxhash64(i, b))).alias("key"))
    met = materialize(index.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "bands")
    meeting = index.join(met, "key").groupBy("node").agg(F.collect_list(F.struct("key", "n")).alias("met"))
    entries = materialize(nodes.select("node", "size", "sketch").join(meeting, "node"), "meeting")
    banded = _in_blocks(entries.select("node", "size", "sketch", F.explode("met").alias("m"))
                        .select("node", "size", "sketch", "m.key", "m.n"), F.ceil(F.col("n") / BLOCK_NODES)).drop("n")
    tasks = (entries.agg(F.sum(F.size("met"))).first()[0] or 0) // TASK_ROWS + 1
    likely = connected_components(
        _in_tasks(banded, tasks).applyInArrow(lambda t: likely_links(t, min_percent), "a long, b long"))

    family = likely.unionByName(likely.select(F.col("root").alias("node"), "root").distinct())
    family = materialize(family.join(nodes.select("node", "size"), "node"), "families")
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_NODES), F.ceil(F.sum("size") / BLOCK_SHINGLES))
    sized = materialize(family.groupBy("root").agg(blocks.alias("blocks")), "families")
    texts = numbered.select(F.col("row").alias("node"), "text").join(
        family.join(sized, "root").select("node", F.col("root").alias("key"), "blocks"), "node")
    tasks = (family.agg(F.sum("size")).first()[0] or 0) // BLOCK_SHINGLES + 1
    links = connected_components(_in_tasks(_in_blocks(texts, F.col("blocks")).drop("blocks"), tasks).applyInArrow(
        lambda t: confirmed_links(t, min_percent, shingle_words), "a long, b long"))

    root = F.coalesce("root", "node")
    rooted = materialize(nodes.select("node", "own", *digest).join(links, "node", "left")
                         .select(*digest, "own", root.alias("root")), "components")
    first = rooted.groupBy("root").agg(F.min("own").alias("first"))
    named = rooted.join(first, "root").select(*digest, "first")
    component = F.when(F.col("size") > 0, F.col("first")).otherwise(F.col("doc_id"))
    return (sets.select("doc_id", "size", *digest).join(named, digest, "left")
            .select("doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
