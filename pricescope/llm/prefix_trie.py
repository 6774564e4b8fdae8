"""The prefix trie of conversations: which openings they share, and how much that saves.

A turn becomes a 16-byte id, a conversation the sequence of its turns' ids.
Distinct sequences are dealt to shards by their order, so a shard holds one
range of the trie.  There

* sequences are sorted as padded matrices of turn numbers, some columns at a
  time, and only those that go on take part in the next columns;
* the first column in which a row differs from the one before says from which
  depth on it begins nodes of its own;
* every depth is one set of sums over the rows between those beginnings.

A node that reaches over the edge of its shard comes out in parts.  These are
few, at most a path per edge; their figures add up to the whole node's.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricescope.operators.lineage import materialize

ID_BYTES = 16
# Turns that a shard holds on average, and columns of a matrix.
SHARD_TURNS = 1_000_000
COLUMNS = 16
# Conversation ids that are written as one piece of text.
PIECE_IDS = 50_000

NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
_SUMS = ["n_convs", "n_children", "n_leaves", "weight"]
_PARTS = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
          "weight long, sequence binary, parent binary, whole boolean")


class Trie(NamedTuple):
    """``nodes``: one row per distinct opening; ``ends``: where each conversation ends."""
    nodes: DataFrame
    ends: DataFrame


def conversation_sequences(turns: DataFrame) -> DataFrame:
    """(conv_id, path): the ids of a conversation's turns in their order, as bytes.

    The last four bytes of an id are the number of characters of the turn's text.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    turn_id = F.unhex(F.concat(F.substring(digest, 1, 24), F.lpad(F.hex(F.length(text)), 8, "0")))
    # Turns with the same number go by the beginnings of role and text.
    place = F.struct("turn", F.substring(role, 1, 32).alias("role"), F.substring(text, 1, 32).alias("text"),
                     turn_id.alias("id"))
    return turns.select("conv_id", place.alias("t")).groupBy("conv_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("t")), lambda t: F.hex(t["id"])), "").alias("path")
    ).select("conv_id", F.unhex("path").alias("path"))


def shared_turns(a: bytes, b: bytes) -> int:
    """Turns that two sequences have in common at their beginning."""
    n = min(len(a), len(b)) // ID_BYTES
    x, y = (np.frombuffer(p, f"V{ID_BYTES}", n) for p in (a, b))
    differ = np.flatnonzero(x != y)
    return int(differ[0]) if len(differ) else n


def sorted_sequences(turn: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, new): rows in the order of their sequences, and the depth from
    which each begins nodes of its own, as it differs there from the one before.

    ``turn`` holds all rows' turn numbers one after another; rows are distinct.
    """
    begin = np.cumsum(length) - length
    order = np.argsort(length > 0, kind="stable")  # a row without turns comes first
    new = np.full(len(length), -1)
    new[:1] = 0
    group = np.zeros(len(length), np.int64)  # by place: rows that agree so far
    at, places = 0, np.flatnonzero(length[order] > 0)
    while len(places):
        rows = order[places]
        column = at + np.arange(COLUMNS)
        inside = column < length[rows, None]
        matrix = np.where(inside, turn[np.where(inside, begin[rows, None] + column, 0)], -1)
        longer = length[rows] > at + COLUMNS
        rank = np.lexsort((longer, *matrix.T[::-1], group[places]))
        order[places], matrix, longer = rows[rank], matrix[rank], longer[rank]
        # A change in one column is a change in all columns behind it.
        change = np.ones((len(places), COLUMNS + 1), bool)
        change[1:, 0] = group[places[1:]] != group[places[:-1]]
        change[1:, 1:] = matrix[1:] != matrix[:-1]
        change = np.logical_or.accumulate(change, axis=1)
        first = np.where(change[:, 0], at + 1, at + change.argmax(axis=1))
        open_ = (new[places] < 0) & change[:, -1]
        new[places[open_]] = first[open_]
        group[places] = np.cumsum(change[:, -1])
        places, at = places[longer], at + COLUMNS
    return order, new


def trie_nodes(paths: list[bytes], conv_id: np.ndarray, count: np.ndarray, before: bytes | None,
               after: bytes | None) -> pa.Table:
    """Nodes of one shard's distinct sequences.

    ``before`` and ``after`` are the neighbouring shards' last and first
    sequence.  A node that they share is not whole here.  ``weight`` adds up
    to the tokens saved.
    """
    length = np.fromiter(map(len, paths), np.int64, len(paths)) // ID_BYTES
    data = np.frombuffer(b"".join(paths), f"V{ID_BYTES}")
    _, turn = np.unique(data, return_inverse=True) if len(data) else (data, np.zeros(0, np.int64))
    order, new = sorted_sequences(np.append(turn, 0), length)
    begin = (np.cumsum(length) - length)[order]
    length, conv_id, count = length[order], conv_id[order], count[order]
    tokens = np.frombuffer(b"".join(paths), ">u4")[3::4].astype(np.int64)
    until = np.concatenate([[0], np.cumsum(tokens)])
    first, last = paths[order[0]], paths[order[-1]]
    left = -1 if before is None else shared_turns(before, first)
    right = -1 if after is None else shared_turns(last, after)
    new[0] = left + 1
    leaf = np.append(new[1:] != length[:-1] + 1, right < length[-1]).astype(np.int64)

    out, rows, parent = [], np.arange(len(length)), np.zeros(len(length), np.int64)
    for depth in range(int(length.max()) + 1):
        keep = length[rows] >= depth
        rows, parent = rows[keep], parent[keep]
        start = np.flatnonzero(new[rows] <= depth)
        if not len(start) or start[0]:
            start = np.concatenate([[0], start])  # goes on from the shard before
        # Texts below this depth count once per conversation, less once per node.
        end = until[begin[rows] + length[rows]]
        deep = end - until[begin[rows] + max(depth - 1, 0)]
        own = end - until[begin[rows] + np.minimum(np.maximum(np.maximum(depth, new[rows]) - 1, 0), length[rows])]
        values = {"conv_id": np.minimum.reduceat(conv_id[rows], start),
                  "n_convs": np.add.reduceat(count[rows], start),
                  "n_children": np.add.reduceat(((length[rows] > depth) & (new[rows] <= depth + 1)).astype(np.int64), start),
                  "n_leaves": np.add.reduceat(leaf[rows], start),
                  "weight": np.add.reduceat(count[rows] * deep - own, start)}
        whole = np.ones(len(start), bool)
        whole[0] = not (rows[0] == 0 and depth <= left)
        whole[-1] &= not (rows[-1] == len(length) - 1 and depth <= right)
        # Names are needed where conversations end and where parts meet.
        at = rows[start]
        named = np.flatnonzero((length[at] == depth) | ~whole)
        out.append(values | {"depth": np.full(len(start), depth), "parent_conv_id": parent[start], "whole": whole,
                             "row": at, "named": named})
        parent = np.repeat(values["conv_id"], np.diff(np.append(start, len(rows))))
    return _named(out, paths, order)


def _named(levels: list[dict], paths: list[bytes], order: np.ndarray) -> pa.Table:
    """One table of all levels' nodes, with the digests of sequences that others refer to."""
    split = {}  # depth -> digests of nodes that are not whole, by first row
    tables = []
    for depth, level in enumerate(levels):
        name = np.full(len(level["row"]), None, object)
        for i in level["named"].tolist():
            name[i] = hashlib.md5(paths[order[level["row"][i]]][:depth * ID_BYTES]).digest()
        above = split.get(depth - 1, [])
        parent = np.full(len(name), None, object)
        for begin, until, digest in above:
            parent[(level["row"] >= begin) & (level["row"] < until)] = digest
        ends = np.append(level["row"][1:], len(order))
        split[depth] = [(level["row"][i], ends[i], name[i]) for i in np.flatnonzero(~level["whole"])]
        tables.append(pa.table({
            **{k: level[k] for k in ("conv_id", "depth", "parent_conv_id", *_SUMS)},
            "sequence": pa.array(name, pa.binary()), "parent": pa.array(parent, pa.binary()), "whole": level["whole"]}))
    return pa.concat_tables(tables).select([c.split()[0] for c in _PARTS.split(", ")])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """Every distinct opening of the conversations in ``turns``.

    ``turns`` has ``conv_id`` (an integer), ``turn``, ``role`` and ``text``;
    other columns are ignored.  Turns go by number, those without one first;
    equal numbers go by the first characters of role
    and text, and repeated rows are repeated turns.
    Null roles and texts count as empty.  Rows without a ``conv_id`` belong to
    no conversation and are left out.  ``conversations`` may list ids
    (``conv_id``) that count even if they have no turns.

    ``nodes`` has the smallest id of a node's conversations (``conv_id``),
    ``depth``, the parent's ``parent_conv_id`` (null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` below it (or itself) and ``saved_tokens``: how
    many characters of it and the nodes below need not be repeated.
    ``ends`` has for each conversation (``member_id``) the node at which it
    ends (``conv_id``, ``depth``).  Without conversations both are empty.
    """
    paths = conversation_sequences(turns.where(F.col("conv_id").isNotNull()))
    if conversations is not None:
        ids = conversations.where(F.col("conv_id").isNotNull()).select("conv_id").distinct()
        paths = ids.join(paths, "conv_id", "left").select("conv_id", F.coalesce("path", F.lit(b"")).alias("path"))
    paths = materialize(paths.select(F.col("conv_id").cast("long").alias("conv_id"), "path",
                                     F.unhex(F.md5("path")).alias("sequence")), "conversations")
    distinct = paths.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n"))
    total = paths.agg(F.sum(F.length("path"))).first()[0] or 0
    # Ranges are cut by a sample that changes from run to run, so they are stored.
    shards = materialize(distinct.repartitionByRange(total // ID_BYTES // SHARD_TURNS + 1, "path")
                         .withColumn("shard", F.spark_partition_id()), "shards")
    edges = shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    order = Window.partitionBy(F.lit(0)).orderBy("shard")  # one row per shard
    edges = edges.select("shard", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))

    def build(rows: pa.Table, edge: pa.Table) -> pa.Table:
        return trie_nodes(rows.column("path").to_pylist(), rows.column("conv_id").to_numpy(),
                          rows.column("n").to_numpy(), edge.column("before")[0].as_py(), edge.column("after")[0].as_py())

    parts = materialize(shards.groupBy("shard").cogroup(edges.groupBy("shard")).applyInArrow(build, _PARTS), "trie")
    joined = materialize(parts.where("not whole").groupBy("sequence", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.first("parent").alias("parent"),
        *[F.sum(c).alias(c) for c in _SUMS]), "trie")
    above = joined.select(F.col("sequence").alias("parent"), F.col("conv_id").alias("_above"))
    every = (parts.where("whole").drop("whole")
             .unionByName(joined.withColumn("parent_conv_id", F.lit(None).cast("long"))).join(above, "parent", "left"))
    parent = F.when(F.col("depth") > 0, F.coalesce("_above", "parent_conv_id"))
    nodes = every.withColumn("parent_conv_id", parent).withColumnRenamed("weight", "saved_tokens")
    ends = (paths.select(F.col("conv_id").alias("member_id"), "sequence")
            .join(nodes.where("sequence is not null").select("sequence", "conv_id", "depth"), "sequence")
            .select("member_id", "conv_id", "depth"))
    return Trie(nodes.select(*NODE_COLUMNS), ends)


def member_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids, in ascending order and joined by commas, that end at each node.

    Ids are written as text range by range.  A digest has to read its text in
    order, so a node's pieces go through one task, one at a time.
    """
    key = ["conv_id", "depth"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            conv, depth, member = (c.to_numpy() for c in batch.columns)
            cut = np.flatnonzero((np.diff(conv) != 0) | (np.diff(depth) != 0)) + 1
            starts = np.unique(np.concatenate([[0], cut, np.arange(0, len(conv), PIECE_IDS)])) if len(conv) else cut
            pieces = [",".join(map(str, ids.tolist())) for ids in np.split(member, starts[1:])] if len(conv) else []
            yield pa.RecordBatch.from_arrays([pa.array(x[starts]) for x in (conv, depth, member)]
                                             + [pa.array(pieces, pa.string())], [*key, "member_id", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for conv, depth, ids in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3))):
                if (conv, depth) == node:
                    state.update(b",")
                else:
                    done += [(*node, state.hexdigest())] if node else []
                    node, state = (conv, depth), hashlib.sha256()
                state.update(ids.encode())
            yield _digests(done)
        yield _digests([(*node, state.hexdigest())] if node else [])

    pieces = (ends.select(*key, "member_id").repartitionByRange(*key, "member_id").sortWithinPartitions(*key, "member_id")
              .mapInArrow(write, "conv_id long, depth long, member_id long, ids string"))
    return (pieces.repartition(*key).sortWithinPartitions(*key, "member_id")
            .mapInArrow(digest, "conv_id long, depth long, ends_sha256 string"))


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    conv, depth, digest = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(conv, pa.int64()), pa.array(depth, pa.int64()), pa.array(digest, pa.string())],
        ["conv_id", "depth", "ends_sha256"])
