"""Near duplicates by SimHash with deletion-variant signatures.

Two 64-bit fingerprints that differ in at most three bits agree in one of
their two halves but for one bit at most.  So each half is indexed 32 times,
each time with another bit blanked out: halves that differ in at most one bit
share a variant.  An equality join on the variants finds every pair within
reach, and counting the differing bits of the whole fingerprints verifies it.

Only distinct fingerprints take part, so copies cost nothing.  A variant that
very many fingerprints share is cut into blocks, and every two blocks meet in
a group of their own: nothing is left out, and no group exceeds two blocks.
Within a group the links are reduced to a star per component, so groups never
return all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricescope.llm.components import connected_components
from pricescope.operators.lineage import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Distinct fingerprints of one variant that a block holds.
BLOCK_ROWS = 2048
# Index rows that one task reads on average.
TASK_ROWS = 400_000
_SHINGLES_AT_ONCE = 1 << 16


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a UTF-8 text: majority vote over its shingles' hashes.

    A-Z count as a-z.  Fewer words than a shingle form one shingle; a text
    without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle_words, len(words))
    pairs = list(zip(starts[:len(words) - k + 1].tolist(), ends[k - 1:].tolist()))
    votes = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(pairs), _SHINGLES_AT_ONCE):
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in pairs[at:at + _SHINGLES_AT_ONCE]],
                          dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                               bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(pairs), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint as a signed long), one row per input row."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((simhash(t.encode() if t else b"", shingle_words)
                                  for t in batch.column(1).to_pylist()), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    id_type = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), text).mapInArrow(
        hashed, f"doc_id {id_type}, fingerprint long")


def variant_masks(distance: int = MAX_DISTANCE) -> list[int]:
    """Bits that each variant keeps: one segment without one of its bits.

    The fingerprint is cut into the fewest segments for which ``distance``
    differing bits leave one segment with at most one of them.
    """
    segments = distance // 2 + 1
    edges = [64 * i // segments for i in range(segments + 1)]
    return [((1 << hi) - (1 << lo)) & ~(1 << bit)
            for lo, hi in zip(edges, edges[1:]) for bit in range(lo, hi)]


def star_links(values: np.ndarray, nodes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """For one group: every node that is linked, with its component's smallest node."""
    order = np.argsort(nodes, kind="stable")
    values, nodes = values[order], nodes[order]
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= distance
    label = np.arange(len(values))
    while True:
        # Each row takes the smallest label among its neighbours, then that label's own.
        new = np.where(near, label[None, :], len(values)).min(axis=1)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = label != np.arange(len(values))
    return nodes[moved], nodes[label[moved]]


def _links(table: pa.Table, distance: int) -> pa.Table:
    """Links of all groups (variant, blocks) that one task holds."""
    group, values, nodes = (table.column(c).to_numpy() for c in ("key", "fingerprint", "node"))
    pair = table.column("pair").to_numpy()
    order = np.lexsort((pair, group))
    group, pair, values, nodes = group[order], pair[order], values[order].view(np.uint64), nodes[order]
    new = np.flatnonzero(np.concatenate([[True], (group[1:] != group[:-1]) | (pair[1:] != pair[:-1])]))
    size = np.diff(np.append(new, len(group)))
    a, b = [], []
    twos = new[size == 2]
    near = twos[np.bitwise_count(values[twos] ^ values[twos + 1]) <= distance]
    a.append(nodes[near])
    b.append(nodes[near + 1])
    for at, n in zip(new[size > 2].tolist(), size[size > 2].tolist()):
        x, y = star_links(values[at:at + n], nodes[at:at + n], distance)
        a.append(x)
        b.append(y)
    return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})


def fingerprint_links(distinct: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``distance`` bits apart.

    ``distinct`` has one row per fingerprint: ``fingerprint`` and ``node``
    (both long).  Every two fingerprints within the distance end up connected,
    directly or through others that are linked.
    """
    masks = [m - (1 << 64) if m >> 63 else m for m in variant_masks(distance)]
    variants = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(m).alias("mask"))
                         for i, m in enumerate(masks)])
    index = (distinct.withColumn("v", F.explode(variants))
             .withColumn("key", F.xxhash64("v.i", F.col("fingerprint").bitwiseAND(F.col("v.mask"))))
             .select("key", "fingerprint", "node"))
    crowded = (index.groupBy("key").count().where(F.col("count") > BLOCK_ROWS)
               .select("key", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other:
                        F.least(own, other) * F.col("blocks") + F.greatest(own, other))
    spread = (index.join(crowded, "key", "left")
              .withColumn("pair", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("long")))
                                            .otherwise(pairs))))
    tasks = distinct.count() * len(masks) // TASK_ROWS + 1
    return (spread.withColumn("task", F.pmod(F.xxhash64("key", "pair"), F.lit(tasks)))
            .select("task", "key", "pair", "fingerprint", "node")
            .groupBy("task").applyInArrow(lambda t: _links(t, distance), "a long, b long"))


def fingerprint_groups(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """(fingerprint, first) of every distinct fingerprint of ``prints``.

    ``first`` is the smallest ``doc_id`` reachable over links of at most
    ``distance`` bits.  Fingerprints are linked by themselves, so missing and
    repeated ids neither break nor make a link.
    """
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("own")), "distinct")
    roots = connected_components(fingerprint_links(
        distinct.select("fingerprint", F.col("fingerprint").alias("node")), distance))
    members = roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
    # As a table of its own, a group with very many fingerprints can be split in the join.
    first = materialize(members.join(distinct, F.col("node") == F.col("fingerprint"))
                        .groupBy("root").agg(F.min("own").alias("first")), "first")
    return (distinct.join(roots, F.col("fingerprint") == F.col("node"), "left")
            .withColumn("root", F.coalesce("root", "fingerprint")).join(first, "root", "left")
            .select("fingerprint", F.coalesce("first", "own").alias("first")))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """Group documents whose fingerprints are linked by small bit distances.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest id reachable over links of at most
    ``distance`` bits.  ``doc_id`` must be an integer.  Null texts count as
    empty.  A null id joins its fingerprint's component but never names one.
    """
    prints = materialize(fingerprints(docs, doc_id, text, shingle_words), "fingerprints")
    named = fingerprint_groups(prints, distance).select(
        "fingerprint", F.col("first").cast("long").alias("component_id"))
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
