"""Token ids in compact files: canonical length-limited Huffman codes.

Ids are counted over the whole corpus, and frequent ones get short codes of
at most ``MAX_BITS`` bits.  Codes are canonical: code lengths alone define
them, so the file set stores one number per id.  A document's codes are cut
into independent blocks, and the bit offset of every block is stored, so
decoding can start at any of them.  Decoding looks up the next ``MAX_BITS``
bits in a table that gives the id and its length, for all blocks of a batch at
once.

The files are a Parquet table, sorted by document id across files, with one
row per document; the code lengths lie beside it.
"""

from __future__ import annotations

import posixpath
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricescope.llm.tokens import END_ID, default_tokenizer, encoder, in_slices
from pricescope.operators.lineage import materialize

MAX_BITS = 20
BLOCK_IDS = 256


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Optimal code length of each id, at most ``limit``; 0 for unused ids.

    Package-merge: at each bit level the leaves and the pairs of the level
    below are sorted by weight, and the cheapest ones are kept.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids don't fit codes of {limit} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[used].astype(np.float64)
    levels, pairs = [], leaves[:0]
    for _ in range(limit):
        items = np.concatenate([leaves, pairs])
        order = np.argsort(items, kind="stable")
        levels.append(order < len(leaves))
        pairs = items[order][:len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
    keep = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        n = int(is_leaf[:keep].sum())
        lengths[used[:n]] += 1
        keep = 2 * (keep - n)
    return lengths


def canonical_codes(lengths: np.ndarray, limit: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """(code of each id, decoding table of ``2 ** limit`` entries).

    Codes ascend by (length, id).  A table entry is ``id * 32 + length`` of the
    code that the index starts with.
    """
    used = np.flatnonzero(lengths)
    used = used[np.argsort(lengths[used], kind="stable")]
    own = lengths[used].astype(np.int64)
    span = 1 << (limit - own)
    codes = np.zeros(len(lengths), np.uint64)
    codes[used] = (np.cumsum(span) - span) >> (limit - own)
    table = np.zeros(1 << limit, np.uint32)
    table[:span.sum()] = np.repeat(used * 32 + own, span)
    return codes, table


def encode_ids(ids: np.ndarray, starts: np.ndarray, codes: np.ndarray,
               lengths: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Each document's codes and the bit offsets of its blocks.

    ``starts`` says where each document's ids begin, with the total last.
    """
    bits = lengths[ids].astype(np.int64)
    after = np.concatenate([[0], np.cumsum(bits)])
    size = (after[starts[1:]] - after[starts[:-1]] + 7) // 8
    first_byte = np.concatenate([[0], np.cumsum(size)])
    begin = np.repeat(first_byte[:-1] * 8 - after[starts[:-1]], np.diff(starts))
    at = after[:-1] + begin
    words = np.zeros(first_byte[-1] // 4 + 2, np.uint64)
    if len(ids):
        value = codes[ids] << (64 - (at & 31) - bits).astype(np.uint64)
        word = at >> 5
        new = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        words[word[new]] |= np.bitwise_or.reduceat(value >> np.uint64(32), new)
        words[word[new] + 1] |= np.bitwise_or.reduceat(value & np.uint64(0xFFFFFFFF), new)
    data = pa.py_buffer(words.astype(">u4").tobytes())
    coded = pa.Array.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(first_byte), data])
    blocks = -(-np.diff(starts) // BLOCK_IDS)
    edge = np.concatenate([[0], np.cumsum(blocks)])
    nth = np.arange(edge[-1]) - np.repeat(edge[:-1], blocks)
    head = np.repeat(starts[:-1], blocks) + nth * BLOCK_IDS
    offsets = at[head] - np.repeat(first_byte[:-1] * 8, blocks) if len(ids) else head
    return coded.cast(pa.binary()), pa.ListArray.from_arrays(
        pa.array(edge, pa.int32()), pa.array(offsets, pa.int64()))


def decode_ids(coded: pa.Array, blocks: pa.Array, counts: np.ndarray,
               table: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """All documents' ids in a row; ``counts`` says how many each has."""
    coded = pa.concat_arrays([coded.cast(pa.large_binary())])
    first_byte = np.frombuffer(coded.buffers()[1], np.int64)[coded.offset:coded.offset + len(coded) + 1]
    data = np.frombuffer(coded.buffers()[2], np.uint8)[first_byte[0]:first_byte[-1]]
    data = np.concatenate([data, np.zeros(4, np.uint8)]).astype(np.uint32)
    window = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
    per_doc = -(-counts // BLOCK_IDS)
    edge = np.concatenate([[0], np.cumsum(per_doc)])
    nth = np.arange(edge[-1]) - np.repeat(edge[:-1], per_doc)
    out_at = np.repeat(np.cumsum(counts) - counts, per_doc) + nth * BLOCK_IDS
    left = np.minimum(BLOCK_IDS, np.repeat(counts, per_doc) - nth * BLOCK_IDS)
    bit = blocks.flatten().to_numpy() + np.repeat((first_byte[:-1] - first_byte[0]) * 8, per_doc)
    order = np.argsort(-left, kind="stable")
    bit, out_at, left = bit[order], out_at[order], -left[order]
    ids = np.zeros(int(counts.sum()), np.uint32)
    for step in range(BLOCK_IDS):
        active = int(np.searchsorted(left, -step))  # blocks with more than ``step`` ids
        if not active:
            break
        at = bit[:active]
        entry = table[(window[at >> 3] << (at & 7).astype(np.uint32)) >> np.uint32(32 - limit)]
        ids[out_at[:active] + step] = entry >> 5
        at += entry & 31
    return ids


def _tokenized(docs: DataFrame, tokenizer: str, doc_id: str, text: str) -> DataFrame:
    """(doc_id, n_tokens, ids as little-endian integers), the end id included."""
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in in_slices(batch.column(1)):
                ids, starts = encoder(tokenizer).encode(texts)
                ids = np.insert(ids, starts[1:], END_ID)
                starts = starts + np.arange(len(starts))
                data = pa.Array.from_buffers(pa.large_binary(), len(texts), [
                    None, pa.py_buffer(starts * 4), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(np.diff(starts)),
                     data.cast(pa.binary())], ["doc_id", "n_tokens", "ids"])

    id_type = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), text).mapInArrow(
        tokenize, f"doc_id {id_type}, n_tokens long, ids binary")


def _id_counts(tokens: DataFrame) -> np.ndarray:
    """How often each id occurs; one number per entry of the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4"))
            if len(found) > len(total):
                found[:len(total)] += total
                total = found
            else:
                total[:len(found)] += found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    rows = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").sum("n").toPandas()
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.int64)
    counts[rows["id"]] = rows["sum(n)"]
    return counts


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Tokenize ``docs`` and write the ids below ``path`` in ascending id order.

    Every document ends with the end id; null counts as an empty text, and
    rows without an id come first.  ``path`` must not exist yet.
    """
    tokens = materialize(_tokenized(docs, tokenizer or default_tokenizer(), doc_id, text),
                         "ids", compression="zstd")
    lengths = code_lengths(_id_counts(tokens))
    docs.sparkSession.createDataFrame([(bytearray(lengths.tobytes()),)], "lengths binary").write.parquet(
        posixpath.join(path, "codes"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, _ = canonical_codes(lengths)
        for batch in batches:
            for at, data in in_slices(batch.column(2), 8_000_000):
                ids = np.frombuffer(b"".join(data.to_pylist()), "<u4")
                counts = batch.column(1).slice(at, len(data)).to_numpy()
                coded, blocks = encode_ids(ids, np.concatenate([[0], np.cumsum(counts)]), codes, lengths)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(data)), pa.array(counts), coded, blocks],
                    ["doc_id", "n_tokens", "coded", "blocks"])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            counts = batch.column(1).to_numpy()
            ends = total + np.cumsum(counts)
            total = int(ends[-1]) if len(ends) else total
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([part] * len(batch), pa.int32()), pa.array(ends - counts)],
                [*batch.schema.names, "part", "part_start"])

    id_type = tokens.schema["doc_id"].dataType.simpleString()
    row = f"doc_id {id_type}, n_tokens long, coded binary, blocks array<long>"
    ordered = (tokens.mapInArrow(encode, row).repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id"))
    (ordered.mapInArrow(number, f"{row}, part int, part_start long")
            .write.option("compression", "uncompressed").parquet(posixpath.join(path, "documents")))


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Documents of a file set: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens``, ``ids_crc32`` of the ids as little-endian unsigned
    32-bit integers and, with ``with_ids``, the ``ids`` themselves."""
    lengths = np.frombuffer(spark.read.parquet(posixpath.join(path, "codes")).first()["lengths"], np.uint8)
    rows = spark.read.parquet(posixpath.join(path, "documents"))
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row per file
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    placed = rows.join(F.broadcast(before), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "coded", "blocks")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, table = canonical_codes(lengths)
        for batch in batches:
            for at, coded in in_slices(batch.column(3), 4_000_000):
                part = batch.slice(at, len(coded))
                counts = part.column(2).to_numpy()
                ids = decode_ids(coded, part.column(4), counts, table).astype("<u4", copy=False)
                ends = np.concatenate([[0], np.cumsum(counts)])
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
                columns = [*part.columns[:3], pa.array(crc, pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(
                        pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(
                    columns, ["doc_id", "start", "n_tokens", "ids_crc32", "ids"][:len(columns)])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return placed.mapInArrow(decode, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long"
                                     + ", ids array<int>" * with_ids)
